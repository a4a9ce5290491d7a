"""Runs of texts made up for the tests, against a search by definition."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from claimflow.llm.periodic_runs import find_runs, mismatches, periodic_runs, run_report


def by_definition(words):
    """Every stretch that keeps a period and cannot be extended, with its smallest period."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(24, 3 * period):
                found.setdefault((start, end), period)
            start = max(start + 1, end - period + 1)
    return sorted((start, end - start, period) for (start, end), period in found.items())


def looping(rng):
    words = []
    for _ in range(rng.randrange(5)):
        letters = "abcdefghijklmnop"[:rng.choice([1, 2, 3, 16])]
        part = [rng.choice(letters) for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 30, 40]))]
        words += part * rng.choice([1, 1, 2, 3, 4, 9]) + part[:rng.randrange(len(part))]
    return words


def test_runs_equal_a_search_by_definition():
    rng = random.Random(1)
    for _ in range(300):
        texts = [looping(rng) for _ in range(rng.randrange(1, 6))]
        words = np.array([ord(w) for text in texts for w in text], np.int64) - 96
        found = find_runs(words, np.cumsum([0, *map(len, texts)]).tolist())
        assert found == [by_definition(text) for text in texts]


def test_mismatches_are_sums_of_squared_differences():
    rng = np.random.default_rng(2)
    blocks, windows = rng.integers(0, 900, (5, 8), np.uint64), rng.integers(0, 900, (5, 23), np.uint64)
    for block, window, found in zip(blocks.astype(int), windows.astype(int), mismatches(blocks, windows), strict=True):
        assert found.tolist() == [((block - window[i:i + 8]) ** 2).sum() for i in range(16)]


def test_texts_keep_one_period_of_each_run(spark):
    song = "we go round "
    texts = [None, "", " \t ", "one two", f"now\x0b{song * 9}and stop", "la " * 30000, "x " * 24, "x " * 23,
             f"{'a b ' * 12}{'b c ' * 12}"]
    rows = spark.createDataFrame([*enumerate(texts), (None, song * 9), (6, "x " * 24)], "doc_id long, text string")
    rows = rows.withColumns({"id": F.lit(0), "runs": F.lit(1), "start": F.lit(2)})
    found = {r["doc_id"]: r for r in periodic_runs(rows).collect()}
    assert len(found) == 10 and periodic_runs(rows).count() == 11 and periodic_runs(rows.limit(0)).count() == 0
    assert [found[i]["collapsed"] for i in (0, 1, 2, 3, 7)] == ["", "", "", "one two", " ".join("x" * 23)]
    assert found[4]["collapsed"] == "now we go round and stop" and tuple(found[4]["longest"]) == (1, 27, 3)
    assert found[5]["collapsed"] == "la" and found[6]["collapsed"] == "x" and found[None]["collapsed"] == song.strip()
    assert [tuple(r) for r in found[8]["runs"]] == by_definition(texts[8].split())
    report = {r["doc_id"]: r for r in run_report(rows).collect()}
    assert report[4]["runs_sha256"] == hashlib.sha256(b"1,27,3\n").hexdigest()
    assert report[4]["exponent_milli"] == 9000 and report[0]["start"] is None and report[0]["n_runs"] == 0
    assert report[0]["runs_sha256"] == report[0]["collapsed_sha256"] == hashlib.sha256(b"").hexdigest()
