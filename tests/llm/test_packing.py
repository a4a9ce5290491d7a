"""Packing of pieces made up for the tests, and of ids as the tokenizer library gives them."""

import os
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimflow.llm.packing import TOKENIZER_FILE, best_fit, packed_sequences, token_pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
TEXTS = [None, "", " ", "one", " one  two", "a \n b\n\n c\td", "x<|endoftext|> y", "it's 12 o'clock,  isn't it?  ",
         "　wide   space \x1c \x85 end", "日本語 😀 ok", "long " * 3000, "z" * 5000, "one", "a" + " " * 1_200_000 + "b"]


def best_fit_decreasing(lengths, size):
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= length]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else size) - length)
    return len(rooms)


def test_sequences_are_gapless_and_as_few_as_by_best_fit(spark):
    rng = random.Random(1)
    for most in (100, 60, 7):
        lengths = [rng.randrange(1, most + 1) for _ in range(900)] + [33] * 700
        odd = [(-1, None), (-2, 0), (-3, 101)]
        rows = spark.createDataFrame([*enumerate(lengths), *odd], "number int, length int").repartition(5)
        found = defaultdict(list)
        for r in best_fit(rows.withColumns({"place": F.lit(1), "at": F.lit(2), "row": F.lit(3)}), 100).collect():
            found[r["sequence_id"]].append((r["offset"], r["length"], r["number"]))
        assert sorted(r[2] for r in found.pop(None)) == [-3, -2, -1]
        assert sorted(r[2] for part in found.values() for r in part) == list(range(len(lengths)))
        for part in found.values():
            part.sort()
            ends = [o + n for o, n, _ in part]
            assert [o for o, _, _ in part] == [0, *ends[:-1]] and ends[-1] <= 100
        assert len(found) == best_fit_decreasing(lengths, 100)
    assert best_fit(rows.limit(0), 100).count() == 0


def test_pieces_hold_the_ids_of_the_library(spark):
    library = Tokenizer.from_file(PATH)
    docs = spark.createDataFrame([*enumerate(TEXTS), (None, "no id")], "doc_id long, text string")
    pieces = token_pieces(docs.withColumns({"id": F.lit(1), "ids": F.lit(2)}), PATH, size=64)
    found = defaultdict(list)
    for r in pieces.orderBy("doc_id", "piece").collect():
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] <= 64 and (r["length"] == 64 or r["piece"] == 0)
        assert r["start"] == len(found[r["doc_id"]])
        found[r["doc_id"]] += ids
    assert found == {i: [*library.encode(t or "", add_special_tokens=False).ids, 2]
                     for i, t in [*enumerate(TEXTS), (None, "no id")]}
    packed = packed_sequences(best_fit(pieces, 64)).collect()
    assert sum(len(r["ids"]) for r in packed) == 4 * sum(map(len, found.values()))
    assert all(len(r["ids"]) <= 4 * 64 for r in packed)
    assert token_pieces(docs.limit(0), PATH).count() == 0
