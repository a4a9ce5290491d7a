"""Document fingerprints under which few edits change little.

Windows that start at places the text itself picks (so that an insertion moves them along) are
embedded by shared random walks (``edit_walk``); sampled steps of a walk give the window's key. The
keys of a document are spread over ``SLOTS`` slots, each of which keeps the last byte of its least key.
Equal texts have equal fingerprints. The share of equal slots estimates how much two texts have in
common; bands of slots find candidates and the whole fingerprints verify them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.llm.batches import document_texts, small_batches
from claimflow.llm.edit_walk import Walks, mixed
from claimflow.operators.materialize import materialize
from claimflow.sources.tables import read_table

SLOTS = 128
STEPS = 32
SAMPLED = np.sort(np.random.default_rng(7).choice(STEPS, 20, replace=False))
# One position in SPACING starts a window, by a hash of three characters.
SPACING = 8
BAND_SLOTS = 4
EMPTY = 0


def fingerprints(texts: list[str], walks: Walks) -> np.ndarray:
    """A row of ``SLOTS`` bytes for each text; a slot without a window is ``EMPTY``."""
    codes = np.frombuffer("\0".join([*texts, "\0\0\0"]).encode("utf-32-le", "surrogatepass"), "<u4")
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    ends = np.cumsum(sizes)
    classes = ((codes * np.uint32(2654435761)) >> np.uint32(24)).astype(np.uint8) | np.uint8(1)
    classes[codes == 0] = 0
    three = codes[:-2] * np.uint32(40503) + codes[1:-1] * np.uint32(2246822519) + codes[2:] * np.uint32(3266489917)
    picked = ((three ^ (three >> np.uint32(15))) * np.uint32(2654435761) >> np.uint32(16)) % SPACING == 0
    picked &= (codes[:-2] != 0) & (codes[1:-1] != 0) & (codes[2:] != 0)  # three characters of one text
    picked = picked[:ends[-1]] if len(ends) else picked[:0]
    picked[ends - sizes] = True
    at = np.flatnonzero(picked)
    out = np.full(len(texts) * SLOTS, 2**63, np.uint64)
    document = np.repeat(np.arange(len(texts)), sizes)[at]
    for part in range(0, len(at), 1 << 18):
        here = at[part:part + (1 << 18)].copy()
        key = mixed(walks.key(walks.notes(classes, here, 0, STEPS), 0, SAMPLED)) >> np.uint64(1)
        slot = (key % np.uint64(SLOTS)).astype(np.int64)
        np.minimum.at(out, document[part:part + (1 << 18)] * SLOTS + slot, key)
    last = (out >> np.uint64(20)) % np.uint64(255) + np.uint64(1)
    last[out == 2**63] = EMPTY
    return last.astype(np.uint8).reshape(-1, SLOTS)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How much the texts behind two fingerprints have in common, from 0 to 1.

    The share of equal slots estimates common windows over all windows; doubling it over one more
    than itself relates them to the mean of both texts. Two empty texts are alike.
    """
    used = (a != EMPTY) | (b != EMPTY)
    shared = ((a == b) & used).sum(-1) / np.maximum(used.sum(-1), 1)
    return np.where(used.any(-1), 2 * shared / (1 + shared), 1.0)


FIELDS = ("n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def _compared(ids: list, texts: list[str], following: list[str], walks: Walks) -> list[list]:
    """Columns of ``FIELDS`` after the ids, for texts and the texts that follow them."""
    edited = []
    for text, other in zip(texts, following, strict=True):
        third = len(text) // 3
        edited.append(text[:len(text) - third] + other[:third])
    own, new = fingerprints(texts, walks), fingerprints(edited, walks)
    # Within a run the next row's own fingerprint is at hand; only the last one is not.
    after = np.concatenate([own[1:], fingerprints(following[-1:], walks)])
    if texts[1:] != following[:-1]:
        after = fingerprints(following, walks)
    return [ids, [len(t) for t in texts],
            [hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in edited],
            [x.tobytes().hex() for x in own], [x.tobytes().hex() for x in new],
            likeness(own, new).tolist(), likeness(own, after).tolist()]


def fingerprint_edits(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited form of it, and how alike they are.

    The edited text has its last third replaced by the start of the next document's text, in
    descending order of ``id_col`` (after the last comes the first). Returns ``id_col`` and
    ``FIELDS``. A NULL text counts as empty; rows without an id come last; repeated ids follow each
    other in order of a hash of their texts; an empty table gives no rows; other columns are not read.
    """
    spark = small_batches(df.sparkSession)
    texts = document_texts(df, id_col, text_col)
    key = texts.schema[0].dataType.simpleString()
    fields = f"id {key}, {FIELDS}"
    names = [f.split()[0] for f in fields.split(", ")]

    def table(columns: list[list], schema: pa.Schema) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    def schema_for(id_type: pa.DataType, edges: bool) -> pa.Schema:
        types = [id_type, pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
        more = [("part", pa.int32()), ("head", pa.string()), ("tail", pa.string())] if edges else []
        return pa.schema([*zip(names, types, strict=True), *more])

    def along(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare each row with the next; the last row of a partition is left for later."""
        walks, head, held, schema = Walks(STEPS), None, None, None
        for batch in batches:
            schema = schema or schema_for(batch.schema[0].type, True)
            rows = list(zip(*(c.to_pylist() for c in batch.columns), strict=True))
            if not rows:
                continue
            head = rows[0][1] if head is None else head
            rows = [held, *rows] if held else rows
            held = rows[-1]
            if len(rows) > 1:
                done = _compared([r[0] for r in rows[:-1]], [r[1] for r in rows[:-1]],
                                 [r[1] for r in rows[1:]], walks)
                yield table([*done, *[[None] * (len(rows) - 1)] * 3], schema)
        if held:
            part = TaskContext.get().partitionId()
            yield table([[held[0]], *[[None]] * 6, [part], [head], [held[1]]], schema)

    # By a hash of the text, as the bounds of the ranges pass through the driver.
    order = [F.col("id").desc_nulls_last(), F.xxhash64("text")]
    compared = materialize(
        texts.repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(along, f"{fields}, part int, head string, tail string"), "fingerprints")

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        walks = Walks(STEPS)
        for batch in batches:
            ids, texts, following = (c.to_pylist() for c in batch.columns)
            if ids:
                yield table(_compared(ids, texts, following, walks),
                            schema_for(batch.schema[0].type, False))

    # The last row of each partition goes with the first row of the next one; a row per partition.
    by_part = Window.orderBy("part")
    edges = compared.where("part is not null").select(
        "id", "tail", F.coalesce(F.lead("head").over(by_part), F.first("head").over(
            by_part.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("next"))
    return (compared.where("part is null").select(*names)
            .unionByName(edges.mapInArrow(ends, fields)).withColumnRenamed("id", id_col))


def similar_documents(found: DataFrame, queries: DataFrame, least: float = 0.8,
                      id_col: str = "doc_id") -> DataFrame:
    """Documents of ``found`` whose fingerprint is like that of a document in ``queries``.

    Both hold ``id_col`` and ``fingerprint``. Fingerprints are compared once however many documents
    share them, and only where a band of ``BAND_SLOTS`` slots agrees. Returns ``query_fingerprint``,
    ``fingerprint`` and ``likeness``; join them with the inputs for the documents. Texts without
    windows in a band (empty ones) have no partners there.
    """
    def bands(df: DataFrame, name: str) -> DataFrame:
        width = 2 * BAND_SLOTS
        return (df.select(F.col("fingerprint").alias(name)).distinct()
                .select(name, F.explode(F.sequence(F.lit(0), F.lit(SLOTS // BAND_SLOTS - 1))).alias("band"))
                .withColumn("slots", F.substring(F.col(name), F.col("band") * width + 1, F.lit(width)))
                .where(F.col("slots") != "00" * BAND_SLOTS))

    pairs = (bands(queries, "query_fingerprint").join(bands(found, "fingerprint"), ["band", "slots"])
             .select("query_fingerprint", "fingerprint").distinct())

    @F.pandas_udf("double")
    def alike(a, b):
        import pandas as pd

        def rows(column):
            return np.frombuffer(bytes.fromhex("".join(column)), np.uint8).reshape(-1, SLOTS)

        return pd.Series(likeness(rows(a), rows(b)))

    return (pairs.withColumn("likeness", alike("query_fingerprint", "fingerprint"))
            .where(F.col("likeness") >= least))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return fingerprint_edits(read_table(spark, root, "documents"))
