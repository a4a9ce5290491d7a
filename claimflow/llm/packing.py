"""Packing tokenized documents into training sequences of a fixed length, by best fit.

Documents are cut only if they are longer than a sequence. The pieces are then sorted by length
over the cluster, which gives each one its place in the order of all. Pieces of one length and
sequences with equal room left are interchangeable, so the rounds of best fit need only their
numbers: in each round the pieces of one length, the longest first, go to the sequences with the
smallest sufficient gap, the first pieces by rank to the first sequences, and the gaps are updated.
Which sequence a piece falls into then follows from its place, in every task alone.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimflow.llm.batches import document_texts, read_bytes, text_slices
from claimflow.llm.token_counts import WORDS, byte_alphabet
from claimflow.operators.materialize import materialize
from claimflow.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
SEQUENCE_TOKENS = 1024


class TextEncoder:
    """The ids that the byte-level BPE tokenizer ``spec`` (its JSON) gives to whole texts.

    Merges rank in the order of their ids, so that tiktoken gives the same ids several times faster.
    """

    def __init__(self, spec: bytes):
        self.spec = spec
        parts = json.loads(spec)
        special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        octets = {c: b for b, c in enumerate(byte_alphabet())}
        self.fast = tiktoken.Encoding("texts", pat_str=WORDS, special_tokens=special, mergeable_ranks={
            bytes(octets[c] for c in token): i for token, i in parts["model"]["vocab"].items() if token not in special})

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        try:
            ids = self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # about a million white-space characters in a row are too many for it
            ids = Tokenizer.from_str(self.spec.decode()).encode(text, add_special_tokens=False).ids
        return np.asarray(ids, "<u4").tobytes()


@lru_cache(maxsize=1)
def _encoder(spec: bytes) -> TextEncoder:
    """One encoder for all tasks of a Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(spec)


def cut_points(tokens: int, size: int) -> list[int]:
    """Where the pieces of a document of ``tokens`` tokens start; only the first may be shorter."""
    return [0, *range(tokens % size or size, tokens, size)]


def token_pieces(df: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token ids of every document with ``end_id`` last, in pieces of at most ``size``.

    Returns ``id_col``, ``piece`` (from 0), ``start`` (ids of the document before it), ``length``
    and ``ids`` (little-endian unsigned 32-bit integers). A NULL text counts as empty, so that its
    only piece is the end id; repeated rows give repeated pieces; an empty table gives none; other
    columns are not read.
    """
    spark = df.sparkSession
    spec = spark.sparkContext.broadcast(read_bytes(spark, tokenizer_path))
    end = np.array([end_id], "<u4").tobytes()
    texts = document_texts(df, id_col, text_col)
    key = texts.schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(spec.value)
        for batch in (part for whole in batches for part in text_slices(whole)):
            rows, pieces, starts, lengths, ids = [], [], [], [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                encoded = encoder.encode(text) + end
                cuts = cut_points(len(encoded) // 4, size)
                rows += [row] * len(cuts)
                pieces += range(len(cuts))
                starts += cuts
                parts = [encoded[4 * a:4 * b] for a, b in pairwise([*cuts, len(encoded)])]
                lengths += [len(p) // 4 for p in parts]
                ids += parts
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                 pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())],
                names=["id", "piece", "start", "length", "ids"])

    out = texts.mapInArrow(run, f"id {key}, piece int, start bigint, length bigint, ids binary")
    return out.withColumnRenamed("id", id_col)


def match_gaps(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Best fit of ``counts[length]`` pieces of each length into sequences of ``size``.

    Returns runs of pieces in order of their place, the longest pieces first: the place of the
    first one, their length, the first sequence, how many of them each sequence takes, and where in
    the sequence they start.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # room left: (first sequence, how many)
    rooms: list[int] = []  # the keys of gaps, ascending
    runs, place, opened = [], 0, 0

    def add(room: int, first: int, n: int) -> None:
        if room and n:
            if room not in gaps:
                gaps[room] = []
                insort(rooms, room)
            gaps[room].append((first, n))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):  # no gap is large enough
                n = -(-left // (size // length))
                add(size, opened, n)
                opened += n
                continue
            room = rooms[at]
            first, n = gaps[room].pop()
            if not gaps[room]:
                del gaps[room], rooms[at]
            each = room // length
            used = min(n, -(-left // each))
            placed = min(left, used * each)
            runs.append((place, length, first, each, size - room))
            full, rest = divmod(placed, each)
            add(room, first + used, n - used)
            add(room - each * length, first, full)
            add(room - rest * length, first + full, 1 if rest else 0)
            place += placed
            left -= placed
    return runs


def best_fit(df: DataFrame, size: int = SEQUENCE_TOKENS, length_col: str = "length") -> DataFrame:
    """``df`` with ``sequence_id`` and ``offset``: rows packed into few sequences of ``size``.

    Rows of a sequence follow each other without gaps from offset 0. Both columns are NULL where
    the length is NULL, below 1 or above ``size``. Rows of equal length, and repeated rows, are
    placed one by one; an empty table gives no rows.
    """
    length = F.col(length_col)
    fits = F.coalesce(length.between(1, size), F.lit(False))
    rows = materialize(df.select(F.struct("*").alias("row"), F.when(fits, length).cast("int").alias("length")), "rows")
    # Numbers of rows keep the many rows of one length from falling into one range.
    ordered = (rows.where("length is not null").withColumn("number", F.monotonically_increasing_id())
               .repartitionByRange(F.desc("length"), "number").sortWithinPartitions(F.desc("length"), "number")
               .select("row", "length", F.monotonically_increasing_id().alias("place")))
    ordered = materialize(ordered, "by-length")
    # The upper bits of a place number the range, the lower ones the row in it.
    ranges = (ordered.groupBy(F.shiftright("place", 33).alias("range"), "length").count()
              .orderBy("range").collect())  # a row for each range and each length
    counts, before = {}, {}
    for r in ranges:
        counts[r["length"]] = counts.get(r["length"], 0) + r["count"]
        before[r["range"] + 1] = before.get(r["range"] + 1, 0) + r["count"]
    starts = np.zeros(max(before, default=0) + 1, np.int64)
    starts[list(before)] = list(before.values())
    plan = df.sparkSession.sparkContext.broadcast(
        (starts.cumsum(), np.array(match_gaps(counts, size), np.int64).reshape(-1, 5)))

    @F.pandas_udf("sequence_id long, offset long")
    def placed(places: pd.Series) -> pd.DataFrame:
        starts, runs = plan.value
        at = places.to_numpy()
        at = starts[at >> 33] + (at & ((1 << 33) - 1))
        first, length, sequence, each, offset = runs[np.searchsorted(runs[:, 0], at, "right") - 1].T
        return pd.DataFrame({"sequence_id": sequence + (at - first) // each,
                             "offset": offset + (at - first) % each * length})

    out = ordered.withColumn("at", placed("place")).select("row.*", "at.sequence_id", "at.offset")
    none = F.lit(None).cast("long")
    return out.unionByName(rows.where("length is null").select(
        "row.*", none.alias("sequence_id"), none.alias("offset")))


def packed_sequences(placed: DataFrame) -> DataFrame:
    """The ids of each sequence, from rows with ``ids``, ``sequence_id`` and ``offset``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return (placed.where("sequence_id is not null").groupBy("sequence_id")
            .agg(F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids")))


def document_packing(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = token_pieces(read_table(spark, root, "documents"), tokenizer)
    return best_fit(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
