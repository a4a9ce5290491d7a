"""Token-id files: frequency-ranked ids in byte-aligned variable-length coding.

An id is replaced by its rank in the corpus (0 for the most frequent), so that most values take
one byte. The values of a document are stored in StreamVByte layout: first all control bytes, each
holding the byte lengths of four values, then the data bytes. Readers look up the lengths of a
control byte in a table and gather whole documents with numpy.

A dataset is a folder with
* ``ranks``: the id behind each rank (Parquet);
* ``files``: blocks, one for each document in ascending order of its id. A block is a header (see
  ``HEADER``), the document's id as text, control bytes, data bytes and a line feed. Files are
  in order of their names, and blocks in order within them.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from string import punctuation
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimflow.llm.batches import document_texts, read_bytes, small_batches
from claimflow.llm.prefix_bpe import REMEMBERED
from claimflow.llm.token_counts import byte_alphabet
from claimflow.operators.materialize import materialize
from claimflow.session import scratch_path
from claimflow.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
# Bytes of the document's id, number of values, number of data bytes.
HEADER = np.dtype([("key", "<u4"), ("values", "<u4"), ("data", "<u4")])
# For each control byte, the byte lengths of its four values, lowest bits first.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3) + 1
# Encoded bytes that one file holds at about.
FILE_BYTES = 32 << 20


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit ``values``."""
    values = values.astype("<u4")
    extra = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    four = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    four[:len(values)] = extra
    control = (four.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    octets = values.view(np.uint8).reshape(-1, 4)
    return control.tobytes(), octets[np.arange(4) <= extra[:, None]].tobytes()


def unpack(control: bytes | memoryview, data: bytes | memoryview, n: int) -> np.ndarray:
    """The ``n`` values behind ``pack``'s bytes."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    octets = np.zeros((n, 4), np.uint8)
    octets[np.arange(4) < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return octets.view("<u4").reshape(-1)


class ChunkEncoder:
    """The library's ids of a text, encoding each distinct chunk between spaces once.

    Valid for tokenizers that drop white space and treat words apart.
    """

    def __init__(self, spec: bytes):
        self.tokenizer = Tokenizer.from_str(spec.decode())
        self.known: dict[str, bytes] = {"": b""}
        self.lowers = '"Lowercase"' in json.dumps(json.loads(spec)["normalizer"])
        model = json.loads(spec)["model"]
        suffix = model.get("end_of_word_suffix") or ""
        self.ends = np.array([bool(suffix) and self.tokenizer.id_to_token(i).endswith(suffix)
                              for i in range(self.tokenizer.get_vocab_size())])
        # tiktoken gives the same ids, faster, if a zero byte stands for the end of a word.
        octets = {c: b for b, c in enumerate(byte_alphabet())}
        self.fast = suffix and tiktoken.Encoding("words", pat_str="[^\0]+\0", special_tokens={}, mergeable_ranks={
            bytes(octets[c] for c in token.removesuffix(suffix)) + b"\0" * token.endswith(suffix): i
            for token, i in model["vocab"].items() if not token.startswith("<|")})

    def _words(self, words: list[str]) -> None:
        """Learn words made of letters alone, which end where a token with the end-of-word mark does."""
        joined = "\0".join([*words, ""])
        if self.fast and joined == joined.lower() and is_normalized("NFC", joined):
            ids = self.fast.encode_to_numpy(joined).astype("<u4")
        else:
            ids = np.array(self.tokenizer.encode(" ".join(words), add_special_tokens=False).ids, "<u4")
        ends = np.flatnonzero(self.ends[ids]) + 1
        if len(ends) != len(words):
            self._chunks(words)
            return
        packed, at = ids.tobytes(), 0
        for word, end in zip(words, (4 * ends).tolist(), strict=True):
            self.known[word] = packed[at:end]
            at = end

    def _chunks(self, chunks: list[str]) -> None:
        encoded = self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False)
        self.known.update((c, np.array(e.ids, "<u4").tobytes()) for c, e in zip(chunks, encoded, strict=True))

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        # The tokenizer lower-cases each character for itself, which differs for a final sigma only.
        if self.lowers and "<|" not in text and "Σ" not in text:
            text = text.lower()
        chunks = text.replace("\n", " ").split(" ")
        known = self.known
        try:
            return b"".join(map(known.__getitem__, chunks))
        except KeyError:
            pass
        if len(known) > REMEMBERED:
            known.clear()
            known[""] = b""
        new = set(chunks).difference(known)
        words = {c for c in new if c.isalpha()}
        # A word and the punctuation after it are encoded apart.
        marked = {c: word for c in new - words if (word := c.rstrip(punctuation)).isalpha()}
        words.update(w for w in marked.values() if w not in known)
        if words:
            self._words(list(words))
        rest = {c for c in new if c not in known and c not in marked}
        rest.update(tail for c, w in marked.items() if (tail := c[len(w):]) not in known)
        if rest:
            self._chunks(list(rest))
        for c, word in marked.items():
            known[c] = known[word] + known[c[len(word):]]
        return b"".join(map(known.__getitem__, chunks))


@lru_cache(maxsize=1)
def _encoder(spec: bytes) -> ChunkEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ChunkEncoder(spec)


def _stored(ids: np.ndarray) -> bytes:
    """Ids between stages: two bytes each where that is enough, then a byte that tells."""
    wide = bool((ids > 0xFFFF).any())
    return (ids if wide else ids.astype("<u2")).tobytes() + bytes([wide])


def _restored(stored: bytes) -> np.ndarray:
    return np.frombuffer(stored[:-1], "<u4" if stored[-1] else "<u2")


def tokenize(df: DataFrame, tokenizer_path: str, end_id: int, id_col: str,
             text_col: str) -> DataFrame:
    """``id`` and ``ids`` (see ``_stored``, with ``end_id`` last) of each document."""
    spark = small_batches(df.sparkSession)
    spec = spark.sparkContext.broadcast(read_bytes(spark, tokenizer_path))
    end = np.array([end_id], "<u4").tobytes()
    texts = document_texts(df, id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(spec.value)
        for batch in batches:
            ids = [_stored(np.frombuffer(encoder.encode(t) + end, "<u4"))
                   for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())],
                                             names=["id", "ids"])

    return texts.mapInArrow(run, f"id {texts.schema[0].dataType.simpleString()}, ids binary")


def id_ranks(tokens: DataFrame) -> DataFrame:
    """``rank`` and ``token`` over all ``ids``: the most frequent first, ties by token.

    There is a row for each id of the vocabulary that occurs, so the table is small.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            ids = [_restored(b) for b in batch.column(0).to_pylist()]
            counts = np.bincount(np.concatenate(ids) if ids else np.zeros(0, int))
            if len(counts) > len(total):
                total, counts = counts, total
            total[:len(counts)] += counts
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])],
                                         names=["token", "n"])

    counts = (tokens.select("ids").mapInArrow(count, "token bigint, n bigint")
              .groupBy("token").agg(F.sum("n").alias("n")))
    return counts.select((F.row_number().over(Window.orderBy(F.desc("n"), "token")) - 1)
                         .alias("rank"), "token")


def write_token_files(df: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenize every document of ``df`` and write the dataset described above at ``path``.

    A NULL text counts as empty and holds the end id alone. Rows whose ids are equal follow each
    other, rows without an id come first. An empty table gives a dataset without blocks. Other
    columns are not read.
    """
    spark = df.sparkSession
    tokens = materialize(tokenize(df, tokenizer_path, end_id, id_col, text_col), "token-ids")
    id_ranks(tokens).coalesce(1).write.parquet(os.path.join(path, "ranks"))
    table = spark.read.parquet(os.path.join(path, "ranks")).collect()
    ranks = np.zeros(max((r["token"] for r in table), default=0) + 1, "<u4")
    for r in table:
        ranks[r["token"]] = r["rank"]
    shared = spark.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = []
            for key, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                values = shared.value[_restored(ids)]
                control, data = pack(values)
                name = b"" if key is None else str(key).encode()
                head = np.array([(len(name), len(values), len(data))], HEADER).tobytes()
                blocks.append(b"".join((head, name, control, data)))
            yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.binary())], names=["block"])

    size = tokens.agg(F.sum(F.length("ids"))).head()[0] or 0
    files = max(1, int(size // FILE_BYTES), spark.sparkContext.defaultParallelism)
    (tokens.repartitionByRange(files, "id").sortWithinPartitions("id", "ids")
     .mapInArrow(encode, "block binary")
     .select(F.col("block").cast("string"))  # the text writer stores these bytes as they are
     .write.option("lineSep", "\n").text(os.path.join(path, "files")))


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Every document of a dataset written by ``write_token_files``.

    Returns ``id`` (text; NULL where it was), ``start`` (ids of all documents before it),
    ``n_tokens``, ``ids_crc32`` (unsigned, of the ids as little-endian unsigned 32-bit integers)
    and, with ``with_ids``, the ``ids`` in that form.
    """
    table = spark.read.parquet(os.path.join(path, "ranks")).orderBy("rank").collect()
    tokens = spark.sparkContext.broadcast(np.array([r["token"] for r in table], "<u4"))
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "part-*")
             .load(os.path.join(path, "files")).select("path", "content"))
    fields = "file string, id string, start bigint, n_tokens bigint, ids_crc32 bigint, ids binary"

    def blocks(content: bytes) -> Iterator[tuple[str | None, int, np.ndarray]]:
        at, start, view = 0, 0, memoryview(content)
        while at < len(view):
            head = np.frombuffer(view, HEADER, 1, at)[0]
            name = at + HEADER.itemsize
            control = name + int(head["key"])
            data = control + -(-int(head["values"]) // 4)
            end = data + int(head["data"])
            values = unpack(view[control:data], view[data:end], int(head["values"]))
            yield str(view[name:control], "utf-8") or None, start, tokens.value[values]
            start += len(values)
            at = end + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows = []
                for key, start, ids in blocks(content):
                    packed = ids.tobytes()
                    rows.append((path, key, start, len(ids), zlib.crc32(packed),
                                 packed if with_ids else None))
                    if len(rows) == 1000:
                        yield _record_batch(rows)
                        rows = []
                if rows:
                    yield _record_batch(rows)

    read = files.mapInArrow(run, fields)
    read = read if with_ids else materialize(read.drop("ids"), "token-blocks")
    # One row for each file: the ids in the files before it.
    before = (read.groupBy("file").agg(F.sum("n_tokens").alias("n"))
              .select("file", (F.sum("n").over(Window.orderBy("file")) - F.col("n")).alias("before")))
    return (read.join(before, "file")
            .withColumn("start", F.col("start") + F.col("before")).drop("file", "before"))


def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
        names=["file", "id", "start", "n_tokens", "ids_crc32", "ids"])


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """All documents written as token-id files under the checkpoint folder and read back."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), path, tokenizer)
    return (read_token_files(spark, path, with_ids=False)
            .withColumn("doc_id", F.col("id").cast("bigint"))
            .select("doc_id", "start", "n_tokens", "ids_crc32"))
