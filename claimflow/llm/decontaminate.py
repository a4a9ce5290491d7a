"""Benchmark passages in documents, found under edits.

Texts are reduced to lower-case letters and digits. From each letter a short shared random walk
(``edit_walk``) embeds what follows. A hash table holds the walks from all letters of the benchmark items;
each letter of a document looks itself up. A hit names an item and where the item would begin. The edits
that its pieces need there, each for itself, are a lower bound that rules out most false hits; for the
others the edit distance of the item to a window of its own size decides.

One intact stretch of about eight letters anywhere in an item is enough for a hit. The target is to find
at least 99 % of the items that have ``MAX_EDITS`` of their letters edited at random places. Items of up to
``SHORT`` letters are cut into one part more than they may have edits, so that a part is intact in every
copy; none of those is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.batches import document_texts, of_rows, row_texts, small_batches
from claimflow.llm.edit_walk import Walks, mixed
from claimflow.sources.tables import read_table

STEPS = 16
# Letters that a walk from an item must cover to be looked up.
LEAST_WALK = 8
# Edits that an item may have, as a share of its letters and digits.
MAX_EDITS = 0.2
# Characters of benchmark text that one pass over the documents searches for.
PASS_CHARS = 1 << 20
FILTER_BITS = 22
SEPARATOR = 255
# Most letters of the pieces whose edits are summed to a lower bound before an item is compared whole.
PIECE = 64
# Letters of the longest items that are looked up by parts.
SHORT = 64
# Hits that put an item at places less than this apart count once.
NEAR = 8


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """For each UTF-16 unit: 0 if it is no letter or digit, else a class of its lower case."""
    out = np.zeros(1 << 16, np.uint8)
    for code in range(1 << 16):
        char = chr(code)
        if char.isalnum() or 0xD800 <= code < 0xE000:
            out[code] = 1 + ord(char.lower()[0]) * 40503 % 65521 % 253
    return out


class Letters:
    """Texts as one stream of letter classes, with a separator after each."""

    def __init__(self, texts: list[str]):
        joined = "\0".join([*texts, ""]).encode("utf-16-le", "surrogatepass")
        units = np.frombuffer(joined, "<u2")
        sizes = np.array([len(t.encode("utf-16-le", "surrogatepass")) // 2 for t in texts], np.int64)
        classes = _classes()[units]
        classes[np.cumsum(sizes + 1) - 1] = SEPARATOR
        kept = np.flatnonzero(classes)
        self.stream = np.append(classes[kept], np.uint8(SEPARATOR))
        self.ends = np.flatnonzero(self.stream == SEPARATOR)[:-1]
        self.positions = kept

    def text_of(self, at: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.ends, at)

    def begin(self, text: int) -> int:
        return int(self.ends[text - 1]) + 1 if text else 0


def _low(key: np.ndarray) -> np.ndarray:
    return (mixed(key) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


class Table:
    """Places in the items by key."""

    def __init__(self, key: np.ndarray, where: np.ndarray):
        order = np.argsort(key, kind="stable")
        self.key, self.where = key[order], where[order]
        self.seen = np.zeros(1 << FILTER_BITS, bool)
        self.seen[_low(key)] = True

    def hits(self, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each index in ``key`` with each place that has the same key."""
        some = np.flatnonzero(self.seen[_low(key)])
        low = np.searchsorted(self.key, key[some])
        count = np.searchsorted(self.key, key[some], "right") - low
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(some, count), self.where[np.repeat(low, count) + nth]


def _stretch(stream: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` letters (8 at most) from each position, as one number."""
    key = np.zeros(len(at), np.uint64)
    for k in range(length):
        key = key << np.uint64(8) | np.take(stream, at + k, mode="clip")
    return key


class ItemIndex:
    """Hash tables of the walks from all letters of the items, and of the parts of short items."""

    def __init__(self, items: list[tuple[object, str]]):
        self.ids = [i for i, _ in items]
        self.letters = Letters([t for _, t in items])
        stream = self.letters.stream
        sizes = np.diff(np.concatenate([[-1], self.letters.ends])) - 1
        self.begins = self.letters.ends - sizes
        self.slack = (sizes * MAX_EDITS).astype(np.int64)

        self.walks = Walks(STEPS)
        self.walks.moves[:, SEPARATOR] = 0
        start = np.flatnonzero(np.repeat(sizes > SHORT, sizes + 1))
        end = start.copy()
        notes = self.walks.notes(stream, end, 0, STEPS)
        # Walks over few letters fit too many texts, and those that reach the end of their item fit no copy
        # inside a text.
        inside = (end - start >= LEAST_WALK) & (notes[-1] != SEPARATOR)
        self.table = Table(self.walks.keys(stream)[start[inside]], start[inside])

        parts: dict[int, list[int]] = {}
        for i in np.flatnonzero(sizes <= SHORT):
            cuts = self.begins[i] + np.arange(self.slack[i] + 2) * sizes[i] // (self.slack[i] + 1)
            for begin, end in zip(cuts, cuts[1:], strict=False):
                parts.setdefault(int(end - begin), []).append(int(begin))
        self.parts = [(length, Table(_stretch(stream, np.array(at), length), np.array(at)))
                      for length, at in parts.items()]

        self.pieces = -(-sizes // PIECE)
        self.first_piece = np.cumsum(self.pieces) - self.pieces
        item = np.repeat(np.arange(len(sizes)), self.pieces)
        nth = np.arange(len(item)) - self.first_piece[item]
        self.offset = nth * sizes[item] // self.pieces[item]
        self.length = (nth + 1) * sizes[item] // self.pieces[item] - self.offset
        # For each piece, the bits at which a letter (its class modulo 64) stands.
        self.places = np.zeros((len(item), 64), np.uint64)
        for k in range(PIECE):
            long = np.flatnonzero(self.length > k)
            letter = stream[self.begins[item[long]] + self.offset[long] + k] & 63
            self.places[long, letter] |= np.uint64(1 << k)

    def possible(self, stream: np.ndarray, begin: np.ndarray, item: np.ndarray) -> np.ndarray:
        """Which items can be a stretch near ``begin`` of ``stream`` with the edits that they may have.

        Adds up the least edits of one piece after the other until they are too many.
        """
        left, rows = self.slack[item], np.arange(len(item))
        for nth in range(int(self.pieces[item].max(initial=0))):
            more = rows[self.pieces[item[rows]] > nth]
            left[more] -= self._piece_edits(stream, begin[more], self.first_piece[item[more]] + nth,
                                            int(self.slack[item[more]].max(initial=0)) + NEAR)
            rows = more[left[more] >= 0]
        return np.flatnonzero(left >= 0)

    def _piece_edits(self, stream: np.ndarray, begin: np.ndarray, piece: np.ndarray, reach: int) -> np.ndarray:
        """The least edits that make each piece a stretch at most ``reach`` from its place."""
        length = self.length[piece]
        steps = int(length.max(initial=0)) + 2 * reach
        at = np.clip(begin + self.offset[piece] - reach, 0, max(0, len(stream) - steps))
        steps = min(steps, len(stream))
        letters = np.ascontiguousarray(sliding_window_view(stream, steps)[at].T) & 63
        one = np.uint64(1)
        top = one << (length - 1).astype(np.uint64)
        up = np.full(len(piece), 2**64 - 1, np.uint64)
        down = np.zeros(len(piece), np.uint64)
        score = length.astype(np.int8)
        best, places, row = score.copy(), self.places.ravel(), piece * 64
        for letter in letters:
            same = places[row + letter]
            flat = (((same & up) + up) ^ up) | same | down
            rise, fall = down | ~(flat | up), up & flat
            score += (rise & top) != 0
            score -= (fall & top) != 0
            rise, fall = rise << one, fall << one
            same |= down
            up, down = fall | ~(same | rise), rise & same
            np.minimum(best, score, out=best)
        return best

    def hits(self, docs: Letters) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(text, item, begin of the item in ``docs``) wherever an item is possible."""
        hits = [np.zeros((3, 0), np.int64)]
        for first in range(0, len(docs.stream), 1 << 15):
            start = np.arange(first, min(first + (1 << 15), len(docs.stream)))
            found = [self.table.hits(self.walks.keys(docs.stream[first:first + len(start) + STEPS])[:len(start)])]
            found += [table.hits(_stretch(docs.stream, start, length)) for length, table in self.parts]
            at, where = (np.concatenate(x) for x in zip(*found, strict=True))
            item = self.letters.text_of(where)
            begin = start[at] - (where - self.begins[item])
            text = docs.text_of(start[at])
            place = (begin + len(self.letters.stream)) // NEAR
            key = (text * len(self.ids) + item) * (int(place.max(initial=0)) + 1) + place
            single = np.unique(key, return_index=True)[1]
            hits.append(np.stack([text[single], item[single], begin[single]]))
        text, item, begin = np.concatenate(hits, axis=1)
        # Items of like size together, as the longest sets the steps for all.
        order = np.argsort(self.slack[item], kind="stable")
        for part in range(0, len(order), 1 << 13):
            some = order[part:part + (1 << 13)]
            some = some[self.possible(docs.stream, begin[some], item[some])]
            yield text[some], item[some], begin[some]

    def matches(self, texts: list[str]) -> list[tuple[int, int, int, int, int, int]]:
        """(text, item, start, end, edits, letters) of the best window for each text and item."""
        docs, best = Letters(texts), {}
        for hits in self.hits(docs):
            for t, i, at in zip(*(x.tolist() for x in hits), strict=True):
                slack, known = int(self.slack[i]), best.get((t, i))
                if known and (known[0] == 0 or abs(known[1] - at) <= slack):
                    continue
                pattern = self.letters.stream[self.begins[i]:self.letters.ends[i]]
                low = max(docs.begin(t), at - slack - NEAR)
                window = docs.stream[low:min(int(docs.ends[t]), at + len(pattern) + slack + NEAR)]
                edits, end = nearest(pattern.tobytes(), window.tobytes())
                if edits <= slack and (not known or edits < known[0]):
                    back = nearest(pattern[::-1].tobytes(), window[:end][::-1].tobytes())[1]
                    best[t, i] = (edits, low + end - back, low + end - 1, len(pattern))
        units = np.cumsum([0, *(len(x.encode("utf-16-le", "surrogatepass")) // 2 + 1 for x in texts)])
        return [(t, i, int(docs.positions[a] - units[t]), int(docs.positions[b] + 1 - units[t]), edits, n)
                for (t, i), (edits, a, b, n) in best.items()]


def nearest(pattern: bytes, text: bytes) -> tuple[int, int]:
    """The least edit distance of ``pattern`` to any stretch of ``text``, and where that ends.

    Works on a column of the distance table at a time, held as bits of rises and falls.
    """
    n = len(pattern)
    if not n:
        return 0, 0
    full, top = (1 << n) - 1, 1 << (n - 1)
    where: dict[int, int] = {}
    for i, c in enumerate(pattern):
        where[c] = where.get(c, 0) | 1 << i
    up, down, score, best, end = full, 0, n, n, 0
    for at, c in enumerate(text, 1):
        same = where.get(c, 0)
        flat = (((same & up) + up) ^ up) | same | down
        rise, fall = down | (full & ~(flat | up)), up & flat
        score += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1, fall << 1
        up = (fall | ~((same | down) | rise)) & full
        down = rise & (same | down) & full
        if score < best:
            best, end = score, at
    return best, end


def find_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Every document that holds a benchmark item, with the item and the place.

    Returns ``id_col``, ``item_id``, ``start`` and ``end`` (UTF-16 units of the text), ``edits``
    and ``similarity`` of the best window for each pair. Items are taken in passes of
    ``PASS_CHARS``. NULL or empty texts and items hold nothing and match nothing; repeated rows give
    repeated results; other columns are not read.
    """
    spark = small_batches(docs.sparkSession)
    texts = document_texts(docs, id_col, text_col)
    named = document_texts(items, item_id, item_text).where("id is not null")
    kind, item_kind = (df.schema[0].dataType.simpleString() for df in (texts, named))
    fields = f"doc {kind}, item {item_kind}, start bigint, end bigint, edits bigint, similarity double"
    names = [f.split()[0] for f in fields.split(", ")]

    passes, held = [[]], 0
    for row in named.distinct().orderBy("id", "text").toLocalIterator():
        if held > PASS_CHARS:
            passes.append([])
            held = 0
        if any(c.isalnum() for c in row["text"]):
            passes[-1].append((row["id"], row["text"]))
            held += len(row["text"])

    def search(part: list[tuple[object, str]]) -> DataFrame:
        shared = spark.sparkContext.broadcast(part)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(shared.value) if shared.value else None
            for batch in batches:
                found = index.matches(batch.column(1).to_pylist()) if index else []
                if found:
                    rows, item, start, end, edits, n = zip(*found, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(rows)), pa.array([index.ids[i] for i in item]),
                         pa.array(start, pa.int64()), pa.array(end, pa.int64()), pa.array(edits, pa.int64()),
                         pa.array([1 - e / k for e, k in zip(edits, n, strict=True)])], names=names)

        return texts.mapInArrow(run, fields)

    out = search(passes[0])
    for part in passes[1:]:
        out = out.unionByName(search(part))
    return out.withColumnsRenamed({"doc": id_col, "item": item_id})


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pipeline step: the documents that hold no benchmark item.

    Rows are judged by their own text, whether they have an id or share it with others.
    """
    return of_rows(docs, find_passages(row_texts(docs), read_table(spark, root, "benchmark"), "row"), "left_anti")
