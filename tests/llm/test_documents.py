"""Joins, fingerprints, shards, archives and filters on rows made up for the tests."""

import random
from collections import defaultdict

import pytest

from claimflow.llm import ngram_join
from claimflow.llm.components import components
from claimflow.llm.decontaminate import find_passages, nearest
from claimflow.llm.fingerprints import fingerprint_edits
from claimflow.llm.ngram_join import least_difference, parities, similar_groups
from claimflow.llm.quality import classify
from claimflow.llm.secret_scan import MARK, find_candidates, scan, without_secrets
from claimflow.llm.sharding import shard_by_size
from claimflow.llm.shingles import shingle_sets
from claimflow.llm.warc import read_warc, write_warc

DOCS = "doc_id long, text string, lang string, source string, component_id string"
WORDS = "amber birch cedar dune ember flint grove heath inlet jetty kelp larch moss".split()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(n))


def rows(spark, texts):
    return spark.createDataFrame([(i, t, None, "a", "x") for i, t in texts], DOCS)


def test_groups_equal_brute_force(spark):
    rng = random.Random(3)
    passage, texts = prose(rng, 60), []
    for base in range(25):
        words = prose(rng, rng.choice([3, 5, 9, 60, 200])).split()
        for _ in range(rng.choice([1, 1, 2, 9])):
            copy = list(words)
            for _ in range(rng.choice([0, 1, 2, len(copy) // 40])):
                copy[rng.randrange(len(copy))] = "edited"
            texts.append(" ".join(copy) + (" " + passage if base % 3 == 0 else ""))
    texts += [None, "", " \t", "One Two", "one two", "one two"]
    sets = [set(s.tolist()) for s in shingle_sets([t or "" for t in texts])]
    group = list(range(len(texts)))
    for _ in texts:  # spread the least number over links until nothing changes
        before = list(group)
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = min(group[i], group[j])
        if group == before:
            break
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"])
             for r in similar_groups(rows(spark, list(enumerate(texts)))).collect()}
    assert found == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}
    assert similar_groups(rows(spark, [(1, "a")]).limit(0)).count() == 0


def test_large_groups_of_near_copies_need_few_comparisons(spark, monkeypatch):
    rng, compared = random.Random(8), []
    words, texts = prose(rng, 230).split(), []
    for i in range(500):  # most pairs of these copies are a little below the least similarity
        copy = list(words)
        for _ in range(3):
            copy[rng.randrange(len(copy))] = f"edited{i}"
        texts.append(" ".join(copy))
    every_pair = ngram_join._pairs

    def counted(*lists):
        pairs = every_pair(*lists)
        compared.append(pairs.count())
        return pairs

    monkeypatch.setattr(ngram_join, "_pairs", counted)
    found = [r["component_id"] for r in similar_groups(rows(spark, list(enumerate(texts)))).collect()]
    assert set(found) == {0}
    assert compared[0] < len(texts)


def test_parities_never_exceed_the_difference():
    a, b = shingle_sets([" ".join(map(str, range(300))), " ".join(map(str, range(40, 420)))])
    assert least_difference(parities(a), parities(b)) <= len(set(a.tolist()) ^ set(b.tolist()))


def test_components_of_chains_and_stars(spark):
    links = [(i + 1, i) for i in range(10, 40)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(10, 41), 10), **dict.fromkeys(range(100, 120), 100)}


def test_edited_passages_are_found(spark):
    assert nearest(b"kitten", b"xxsittingxx")[0] == 2
    rng = random.Random(4)
    items = [prose(rng, 30) for _ in range(20)]
    docs = [prose(rng, 50) + " " + t.upper().replace("AMBER", "AMBR", 2) + "!! " + prose(rng, 50) for t in items]
    df = rows(spark, [*enumerate(docs), (90, None), (91, ""), (92, prose(rng, 300))])
    bench = spark.createDataFrame([*enumerate(items), (None, "x"), (99, None)], "item_id long, text string")
    found = find_passages(df, bench).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, i) for i in range(20)}
    assert find_passages(df, bench.limit(0)).count() == 0


def test_heavily_edited_and_short_items_are_found(spark):
    rng, letters = random.Random(6), "abcdefghijklmnopqrstuvwxyz"

    def words(n):
        return " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(n))

    def edited(text):  # a fifth of the letters, damaged on purpose
        at = [i for i, c in enumerate(text) if c != " "]
        out = list(text)
        for i in rng.sample(at, len(at) // 5):
            out[i] = rng.choice(["", "q", text[i] + "z"])
        return "".join(out)

    items = [words(rng.choice([14, 30, 60])) for _ in range(100)] + [words(n) for n in (1, 2, 3, 4, 8, 12) * 5]
    texts = [f"{words(40)} {edited(t)} {words(40)}" for t in items] + [f"{words(9)} {t} {words(9)}" for t in items]
    found = {(r["doc_id"] % len(items), r["item_id"], r["doc_id"] < len(items)) for r in find_passages(
        rows(spark, list(enumerate(texts))), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    ).collect()}
    assert all((i, i, False) in found for i in range(len(items)))
    assert all((i, i, True) in found for i in range(100, len(items)))
    assert sum((i, i, True) in found for i in range(100)) >= 97


def test_fingerprints_follow_edits(spark):
    rng = random.Random(5)
    texts = [prose(rng, 200) for _ in range(6)]
    df = rows(spark, [*enumerate(texts), (10, texts[0]), (11, None), (None, "a")])
    found = {r["doc_id"]: r for r in fingerprint_edits(df).collect()}
    assert len(found) == 9 and found[10]["fingerprint"] == found[0]["fingerprint"]
    assert all(found[i]["near_edited"] > 0.4 > found[i]["near_next"] for i in range(1, 6))
    assert fingerprint_edits(df.limit(0)).count() == 0


def test_shards_are_even_and_slots_gapless(spark):
    rng = random.Random(6)
    texts = [(i, prose(rng, rng.randrange(1, 60)) if i % 3 else "same text") for i in range(900)]
    found = shard_by_size(rows(spark, [*texts, (None, None), (5, None)]), shards=7).collect()
    size, slots = defaultdict(int), defaultdict(list)
    for r in found:
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert len(found) == 902 and max(size.values()) - min(size.values()) < 1000
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_archives_round_trip(spark, scratch):
    long = "é<p>\r\n\r\nWARC/1.1\r\n" * 20000
    pages = [(1, "u", long), (2, "u", long), (3, None, None), (4, "a\nb", "x" * 999), (5, "", "x" * 999),
             (9, "", "y" * 1000), (9, "", "y" * 1000), (None, "u", "q" * 2000)]
    write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), scratch + "/warc")
    found = sorted((r["id"] or "", r["type"], r["refers_to"], bytes(r["payload"]).decode())
                   for r in read_warc(spark, scratch + "/warc").collect())
    wanted = [(str(i or ""), *(("revisit", "2", "") if i == 1 else ("response", None, html or "")))
              for i, _, html in pages]
    assert found == sorted(wanted, key=lambda r: (r[0], r[1]))


def test_secrets_are_replaced(spark):
    rng = random.Random(7)
    key = ["".join(rng.choice("0123456789abcdef") for _ in range(40)) for _ in range(40)]  # made up
    texts = [f'{prose(rng, 9)} token = "{k}" {prose(rng, 9)}' if i % 2 else f"{prose(rng, 9)} id{i}-amber-cedar-dune-flint"
             for i, k in enumerate(key)]
    df = rows(spark, [*enumerate(texts), (90, None), (91, "")])
    assert {r["doc_id"] for r in scan(df).where("is_secret").collect()} == set(range(1, 40, 2))
    clean = {r["doc_id"]: r["text"] for r in without_secrets(spark, df, "").collect()}
    assert len(clean) == 42 and clean[1] == texts[1].replace(key[1], MARK) and clean[0] == texts[0]
    assert scan(df.limit(0)).count() == 0


def test_assigned_values_of_any_form_are_judged(spark):
    rng = random.Random(9)
    made_up = ["hunter2!", "Zq-7", "correct horse battery", "QwErTyUiOpAsDfGhJk"]  # no real passwords
    forms = ['password = "{}"', "'passwd': '{}'", 'api_key="{}"']
    texts = [f"{prose(rng, 5)} {forms[i % 3].format(made_up[i % 4])} {prose(rng, 5)}" if i % 2 == 0 or i % 3 == 0
             else f"{prose(rng, 5)} id{i}-amber-cedar-dune-flint {prose(rng, 5)}" for i in range(120)]
    df = rows(spark, list(enumerate(texts)))
    found = {(r["doc_id"], r["candidate"]) for r in scan(df).where("is_secret").collect()}
    assert found == {(i, made_up[i % 4]) for i in range(120) if i % 2 == 0 or i % 3 == 0}
    clean = without_secrets(spark, df, "").collect()
    assert all(r["text"] == texts[r["doc_id"]].replace(made_up[r["doc_id"] % 4], MARK) for r in clean)
    assert [r["candidate"] for r in find_candidates(rows(spark, [(1, "token: ab1, QwErTyUiOpAsDfGhJk")])).collect()] == [
        "ab1", "QwErTyUiOpAsDfGhJk"]


def test_each_place_of_a_repeated_string_is_judged(spark):
    rng = random.Random(8)
    key = ["".join(rng.choice("0123456789abcdef") for _ in range(40)) for _ in range(60)]  # made up
    texts = [f'x{k}\u00e9 \U0001f600 list {k} {prose(rng, 5)} ' + (f'token = "{k}"' if i % 2 else f"build {k}")
             for i, k in enumerate(key)]
    df = rows(spark, list(enumerate(texts)))
    found = find_candidates(df).collect()
    assert len(found) == 180
    assert all(texts[r["id"]][r["start"] - 1:].startswith(r["candidate"]) for r in found)
    assert all(texts[r["id"]][:r["start"] - 1].endswith(r["before"]) for r in found)
    judged = [r for r in scan(df).collect() if r["candidate"] in key]
    assert len(judged) == 120 and all(r["is_secret"] == bool(r["doc_id"] % 2) for r in judged)


@pytest.mark.parametrize("labelled", [True, False])
def test_quality_on_held_out_documents(spark, labelled):
    rng = random.Random(8)
    texts = [(i, " ".join(["stop"] * 80) if i % 5 == 0 else prose(rng, 80)) for i in range(300)]
    marks = [(i, int(i % 5 > 0), 0) for i in range(0, 200)] if labelled else []
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    found = {r["doc_id"]: r["keep"] for r in classify(rows(spark, [*texts, (900, None)]), labels).collect()}
    assert len(found) == 301
    assert [found[i] for i in range(200, 300)] == [not labelled or i % 5 > 0 for i in range(200, 300)]
