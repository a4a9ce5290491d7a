"""Steps of the document pipeline on rows without ids, repeated rows and clashing column names."""

import random
from collections import Counter

import pytest

from claimflow.llm.decontaminate import without_benchmark
from claimflow.llm.ngram_join import one_of_each_group
from claimflow.llm.quality import good_documents
from claimflow.llm.secret_scan import MARK, without_secrets

# Columns named like those that the steps work with.
COLUMNS = "doc_id long, source string, lang string, text string, n_chars int, secrets string, row int, part int, id int"


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(3, 8))) for _ in range(n))


def documents(spark, texts):
    return spark.createDataFrame([(i, "web", "en", t, None if t is None else len(t), "kept", 1, 2, 3) for i, t in texts], COLUMNS)


def kept(df):
    return Counter((r["doc_id"], r["text"]) for r in df.collect())


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(1)
    a, b, c, d = (prose(rng, 80) for _ in range(4))
    near = a + " end"
    docs = documents(spark, [(5, a), (5, a), (3, near), (None, a), (7, b), (7, b), (7, c), (None, d), (None, d),
                             (8, None), (9, ""), (None, None), (None, "")])
    out = one_of_each_group(spark, docs, "")
    assert out.columns == docs.columns
    assert kept(out) == Counter([(3, near), (7, b), (7, c), (None, d), (8, None), (9, ""), (None, None), (None, "")])
    assert one_of_each_group(spark, docs.limit(0), "").count() == 0


def test_only_rows_with_an_item_go(spark, scratch):
    rng = random.Random(2)
    item, a, b = prose(rng, 20), prose(rng, 60), prose(rng, 60)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    held = f"{a} {item} {b}"
    docs = documents(spark, [(1, held), (1, a), (None, held), (None, b), (2, b), (2, b), (3, None)])
    out = without_benchmark(spark, docs, scratch)
    assert out.columns == docs.columns
    assert kept(out) == Counter([(1, a), (None, b), (2, b), (2, b), (3, None)])


def test_secrets_go_from_every_row_and_place(spark):
    rng = random.Random(3)
    keys = ["".join(rng.choice("0123456789abcdef") for _ in range(40)) for _ in range(30)]  # made up
    texts = [(i, f'{prose(rng, 9)} token = "{k}" {prose(rng, 3)} x{k}y') for i, k in enumerate(keys)]
    texts += [(i + 100, f"{prose(rng, 9)} id{i}-amber-cedar-dune-flint") for i in range(30)]
    short = f'{prose(rng, 5)} password = "kb-7" then kb-7, not akb-7 {prose(rng, 5)}'  # made up
    odd = [(None, f'say token = "{keys[0]}" twice'), (0, "no secret here"), (None, None), (200, short), (200, short)]
    docs = documents(spark, texts + odd)
    out = without_secrets(spark, docs, "")
    rows = out.collect()
    assert out.schema == docs.schema and len(rows) == len(texts) + len(odd)
    assert not any(k in (r["text"] or "") for r in rows for k in keys)
    assert all(r["n_chars"] == (None if r["text"] is None else len(r["text"])) and r["secrets"] == "kept" for r in rows)
    left = kept(out)
    assert left[None, f'say token = "{MARK}" twice'] == left[0, "no secret here"] == left[None, None] == 1
    assert left[200, short.replace(" kb-7", f" {MARK}").replace('"kb-7"', f'"{MARK}"')] == 2
    assert all(left[row] == 1 for row in texts[30:])


@pytest.mark.parametrize("labelled", [True, False])
def test_bad_rows_go_with_or_without_ids(spark, scratch, labelled):
    rng = random.Random(4)
    texts = [(i, prose(rng, 40) + (" buy cheap pills now" * 9 if i % 3 == 0 else "")) for i in range(240)]
    labels = [(i, int(i % 3 > 0), 0) for i in range(240)] if labelled else []
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    extra = [(None, texts[0][1] + " " + prose(rng, 3)), (None, texts[1][1]), (0, texts[2][1]), (1, texts[1][1])]
    out = good_documents(spark, documents(spark, texts + extra), scratch)
    bad = {row for row in texts + extra if "pills" in row[1]} if labelled else set()
    assert kept(out) == Counter(row for row in texts + extra if row not in bad)
