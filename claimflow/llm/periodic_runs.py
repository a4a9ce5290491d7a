"""Stretches of a text that repeat themselves at once, such as looped or stuttering passages.

A run is a stretch of consecutive words in which words one period apart are equal and which holds
at least three periods; no neighbouring word extends it. Texts are searched block by block at
doubling scales. A run with a period from B to 2B words contains a whole block of B words that lies
on a multiple of B, and the block occurs again one period later. Where a block occurs again is told
by the sums of squared differences between it and every place of the window behind it: a convolution,
computed exactly by number-theoretic transforms of many blocks at a time. A sum of zero gives the
distance, along which words are then compared to find where the run starts and ends.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.batches import document_texts, text_slices

# Their ratio is a power of two, the size of the smallest blocks.
LEAST_WORDS = 24
LEAST_PERIODS = 3
# A prime p for which p - 1 is a multiple of 2**27, and a generator of its multiplicative group.
PRIME, GENERATOR = 2013265921, 31
# Numbers that one convolution holds at a time.
CELLS = 1 << 20


@lru_cache(maxsize=64)
def _roots(size: int, inverse: bool) -> np.ndarray:
    """The first ``size // 2`` powers of a root of unity of order ``size``."""
    root = pow(GENERATOR, (PRIME - 1) // size * (-1 if inverse else 1), PRIME)
    out = np.ones(1, np.uint64)
    while len(out) < size // 2:
        out = np.concatenate([out, out * np.uint64(pow(root, len(out), PRIME)) % PRIME])
    return out


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, in bit-reversed order; the length is a power of two."""
    n, size = rows.shape
    half = size // 2
    while half:
        low, high = rows.reshape(n, -1, 2, half).transpose(2, 0, 1, 3)
        rows = np.stack([(low + high) % PRIME, (low + PRIME - high) % PRIME * _roots(2 * half, False) % PRIME], 2)
        half //= 2
    return rows.reshape(n, size)


def inverse_transform(rows: np.ndarray) -> np.ndarray:
    """The rows behind ``transform``'s result."""
    n, size = rows.shape
    half = 1
    while half < size:
        low, high = rows.reshape(n, -1, 2, half).transpose(2, 0, 1, 3)
        high = high * _roots(2 * half, True) % PRIME
        rows = np.stack([(low + high) % PRIME, (low + PRIME - high) % PRIME], 2)
        half *= 2
    return rows.reshape(n, size) * np.uint64(pow(size, -1, PRIME)) % PRIME


def mismatches(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Squared differences of each block to each place of its window, summed modulo ``PRIME``.

    Equal stretches give zero. So may others, by chance, if their true sum is a multiple of the
    prime; callers compare the words themselves.
    """
    n, length = blocks.shape
    places = windows.shape[1] - length + 1
    size = 1 << (windows.shape[1] - 1).bit_length()
    backwards = np.zeros((n, size), np.uint64)
    backwards[:, -np.arange(length) % size] = blocks
    window = np.zeros((n, size), np.uint64)
    window[:, :windows.shape[1]] = windows
    product = inverse_transform(transform(backwards) * transform(window) % PRIME)[:, :places]
    squares = np.zeros((n, windows.shape[1] + 1), np.uint64)
    np.cumsum(windows * windows % PRIME, 1, out=squares[:, 1:])
    sums = squares[:, length:] - squares[:, :places] + (blocks * blocks % PRIME).sum(1, keepdims=True)
    return (sums + 2 * (PRIME - product)) % PRIME


def _next_places(words: np.ndarray) -> np.ndarray:
    """How far behind each word it occurs again; the number of words if it does not."""
    order = np.argsort(words, kind="stable")
    same = words[order[1:]] == words[order[:-1]]
    out = np.full(len(words), len(words), np.int64)
    out[order[:-1][same]] = (order[1:] - order[:-1])[same]
    return out


def _stretches(words: np.ndarray, period: int) -> Iterator[tuple[int, int]]:
    """Start and end of each longest stretch that keeps ``period`` and is long enough for a run."""
    same = np.zeros(len(words) - period + 2, np.int8)
    same[1:-1] = words[period:] == words[:-period]
    edges = np.flatnonzero(np.diff(same))
    for start, end in edges.reshape(-1, 2).tolist():
        if end + period - start >= max(LEAST_WORDS, LEAST_PERIODS * period):
            yield start, end + period


def find_runs(words: np.ndarray, bounds: list[int]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text as (start, length, period), in that order.

    ``words`` numbers the words of all texts, one text after another; text i lies between
    ``bounds[i]`` and ``bounds[i + 1]``, and equal words have equal numbers.
    """
    edges = np.array(bounds)
    sizes = np.diff(edges)
    found: list[dict[tuple[int, int], int]] = [{} for _ in sizes]
    text = np.repeat(np.arange(len(sizes)), sizes)
    again = _next_places(words)
    # For each word the end of the longest known run from there on.
    covered = np.zeros(len(words), np.int64)
    values = words.astype(np.uint64)
    block, nearest = LEAST_WORDS // LEAST_PERIODS, 1  # the first scale takes all shorter periods
    while block * LEAST_PERIODS <= sizes.max(initial=0):
        starts = np.arange(0, len(words) - block + 1, block)
        ends = edges[text[starts] + 1]
        # A block that occurs again does so with each of its words. Inside a known run, it only
        # does so at multiples of that run's period.
        far = again[:len(starts) * block].reshape(-1, block).max(1)
        starts = starts[(starts + block <= ends) & (far < 2 * block)
                        & (covered[starts] < np.minimum(starts + 3 * block, ends))]
        width = 3 * block - nearest - 1
        seeds = set()
        step = max(1, CELLS // (4 * block))
        for some in (starts[i:i + step] for i in range(0, len(starts), step)):
            window = some[:, None] + nearest + np.arange(width)
            inside = window < edges[text[some] + 1][:, None]
            window = np.where(inside, values[np.minimum(window, len(values) - 1)], len(words) + 1)
            row, place = np.nonzero(mismatches(values[some[:, None] + np.arange(block)], window.astype(np.uint64)) == 0)
            at, distance = some[row], place + nearest
            new = covered[at] < at + distance + block
            seeds.update(zip(text[at[new]].tolist(), distance[new].tolist(), strict=True))
        for i, period in sorted(seeds):
            for start, end in _stretches(words[bounds[i]:bounds[i + 1]], period):
                if found[i].setdefault((start, end), period) == period:
                    part = covered[bounds[i] + start:bounds[i] + end]
                    np.maximum(part, bounds[i] + end, out=part)
        block, nearest = 2 * block, 2 * block
    return [sorted((start, end - start, period) for (start, end), period in runs.items()) for runs in found]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by one space, with only the first period of each run left."""
    if not runs:
        return b" ".join(words)
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return b" ".join([words[i] for i in np.flatnonzero(keep).tolist()])


def periodic_runs(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The periodic runs of every text, and the text without their repetitions.

    Words are runs of characters other than space and tab to carriage return. Returns ``id_col``,
    ``runs`` (an array of ``start``, ``length`` and ``period`` in words, in that order), ``longest``
    (the run with the most periods; of equals the first, then that with the smallest period; NULL
    without runs) and ``collapsed`` (the words joined by one space; of each run only the first
    period stays, unless another run drops it). A NULL text counts as empty and gives no runs and an
    empty ``collapsed``; repeated rows give repeated results; an empty table gives no rows; other
    columns are not read.
    """
    texts = document_texts(df, id_col, text_col)
    key = texts.schema[0].dataType.simpleString()
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def named(run: tuple[int, int, int]) -> dict[str, int]:
        return dict(zip(("start", "length", "period"), run, strict=True))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole)):
            split = [t.encode().split() for t in batch.column(1).to_pylist()]
            numbers: dict[bytes, int] = defaultdict(count(1).__next__)
            words = np.array([numbers[w] for text in split for w in text], np.int64)
            bounds = np.cumsum([0, *map(len, split)]).tolist()
            runs = find_runs(words, bounds)
            longest = [max(r, key=lambda x: (Fraction(x[1], x[2]), -x[0], -x[2])) if r else None for r in runs]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([[named(x) for x in r] for r in runs], pa.list_(run_type)),
                 pa.array([x and named(x) for x in longest], run_type),
                 pa.array([collapse(w, r).decode() for w, r in zip(split, runs, strict=True)], pa.string())],
                names=["id", "runs", "longest", "collapsed"])

    run = "struct<start: bigint, length: bigint, period: bigint>"
    out = texts.mapInArrow(search, f"id {key}, runs array<{run}>, longest {run}, collapsed string")
    return out.withColumnRenamed("id", id_col)


def run_report(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per text the number of runs, its longest run, and checksums of all runs and of what is left.

    Rows and columns follow ``periodic_runs``. ``exponent_milli`` is a thousand times the number of
    periods of the longest run, rounded down. ``runs_sha256`` covers a line ``start,length,period``
    for each run, ``collapsed_sha256`` the collapsed text.
    """
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return periodic_runs(df, id_col, text_col).select(
        id_col, F.size("runs").cast("long").alias("n_runs"), "longest.*",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
