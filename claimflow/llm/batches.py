"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows of one Arrow batch. Documents of 100 kB and more then stay within a few hundred MB.
BATCH_ROWS = 1000


def small_batches(spark: SparkSession) -> SparkSession:
    """Bound what one Python task holds at a time: long texts make large batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return spark


def document_texts(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id`` and ``text`` of each row; a NULL text becomes the empty text."""
    return df.select(F.col(id_col).alias("id"),
                     F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))


def text_hash(text: Column | str) -> Column:
    """Tells rows with the same id but different texts apart; a NULL text counts as empty."""
    return F.xxhash64(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def row_texts(docs: DataFrame, *others: str) -> DataFrame:
    """``row`` (never NULL: ``doc_id`` and ``text_hash``), ``text`` and the ``others`` of each document.

    The order of ``row`` is that of ``doc_id``, rows without one last.
    """
    row = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", text_hash("text").alias("text_hash"))
    return docs.select(row.alias("row"), "text", *others)


def of_rows(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """``docs`` with (``left_semi``) or without (``left_anti``) those whose ``row`` is in ``rows``."""
    listed = rows.select(F.col("row.doc_id").alias("listed_id"), F.col("row.text_hash").alias("listed_hash")).distinct()
    same = docs["doc_id"].eqNullSafe(listed["listed_id"]) & (text_hash(docs["text"]) == listed["listed_hash"])
    return docs.join(listed, same, how)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """A small file (a tokenizer) from any storage Spark reads."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").head()[0])


# Rows of a narrow table that a broadcast may hold.
BROADCAST_ROWS = 1_000_000


def small_side(table: DataFrame) -> DataFrame:
    """``table`` marked for broadcasting if it has few enough rows, else as it is.

    For written tables of a few narrow columns, whose rows are quick to count.
    """
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


# Bytes of text that the vectorised operators take at a time.
SLICE_BYTES = 4 << 20


def text_slices(batch: pa.RecordBatch, column: int = 1) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of about ``SLICE_BYTES`` of text; a longer text comes alone."""
    ends = np.cumsum(pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(ends):
        taken = int(ends[start - 1]) if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, taken + SLICE_BYTES, "right")))
        yield batch.slice(start, stop - start)
        start = stop
