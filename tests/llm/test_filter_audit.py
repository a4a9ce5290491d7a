"""Filter orders against a plain walk over documents made up for the tests."""

from itertools import permutations

import pytest

from claimflow.llm.filter_audit import audit_documents

DOCS = "doc_id long, text string, lang string, id string, part string, E string"
PROSE = " ".join(f"word{i}" for i in range(120))


def failures(docs, row):
    words = (row[1] or "").encode().split()
    text = row[1] or ""
    return {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * sum(c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" for c in text) > 10 * len(text),
            "D": any(c in text for c in "#$%&*|"),
            "E": row[0] is not None and any(o[0] is not None and o[0] < row[0] and (o[1] or "") == text for o in docs)}


def test_every_order_equals_a_walk_over_the_documents(spark):
    docs = [(1, PROSE, "en"), (2, PROSE, "fr"), (3, PROSE, "en"), (3, PROSE, "en"), (4, None, None), (5, "", ""),
            (6, "A B C", "en"), (7, PROSE + " $", "en"), (8, "stop " * 150, "en"), (9, "STOP | " * 150, "en"),
            (None, PROSE, "en"), (10, "a\x0bb c d " + PROSE, "fr"), (11, "$" + "X" * 100000, "fr")]
    labels = [(1, 1, 0), (6, 0, 1), (7, 1, None), (7, None, 1), (None, 1, 1), (99, 1, 1)]
    found = audit_documents(spark.createDataFrame([(*d, "x", "y", "z") for d in docs], DOCS),
                            spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    good = {i for i, q, _ in labels if q == 1 and i is not None}
    toxic = {i for i, _, t in labels if t == 1 and i is not None}
    wanted = []
    for part in ("", "en", "fr"):
        rows = [(d[0], failures(docs, d)) for d in docs if (d[2] or "") == part]
        by_filter = dict.fromkeys("ABCDE", 0)
        steps = []
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                here = [r for r in left if r[1][name]]
                before = [r for r in rows if r[1][name] and r not in left]
                left = [r for r in left if not r[1][name]]
                by_filter[name] += len(here)
                steps.append((part, "".join(order), step, len(left), len(here), len(before),
                              sum(r[1][name] and sum(r[1].values()) == 1 for r in rows),
                              sum(r[0] in good for r in here), sum(r[0] in toxic for r in here)))
        wanted += [(*s, by_filter[s[1][s[2] - 1]]) for s in steps]
    assert sorted(map(tuple, found)) == sorted(wanted)


@pytest.mark.parametrize("rows", [0, 1])
def test_tables_without_rows(spark, rows):
    docs = spark.createDataFrame([(1, PROSE, "en", "", "", "")], DOCS).limit(rows)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_documents(docs, labels).count() == 600 * rows
