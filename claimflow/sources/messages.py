"""Partitioned message logs in Spark's Kafka row shape.

A log row is ``topic, partition, offset, timestamp, key, value, headers`` where ``headers`` is
``array<struct<key string, value binary>>``. The same functions serve a batch read of a log
table, a ``readStream`` of its files, or a Kafka source (which yields the same columns).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimflow.sources.tables import read_table, table_path

LOG_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("headers", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("value", T.BinaryType()),
    ]))),
])

LOG_POSITION = ["topic", "partition", "offset"]
ARRIVAL_ORDER = ["timestamp", "partition", "offset"]


def read_messages(spark: SparkSession, root: str, name: str, start: str | None = None,
                  start_time=None) -> DataFrame:
    """Batch read of a message log.

    ``start`` is ``"earliest"`` (default), ``"latest"`` (nothing already stored) or a timestamp
    given as ``start_time``: messages whose arrival time is at or after it are read.
    """
    df = read_table(spark, root, name)
    if start == "latest":
        return df.limit(0)
    if start_time is not None:
        df = df.where(F.col("timestamp") >= F.lit(start_time).cast("timestamp"))
    return df


def stream_messages(spark: SparkSession, root: str, name: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a message log stored as Parquet files."""
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(root, name))


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per log position: rows equal in (topic, partition, offset) are copies."""
    return df.dropDuplicates(LOG_POSITION)


def header_value(headers: Column | str, name: str) -> Column:
    """Text of header ``name`` (UTF-8); with a repeated name the last one wins."""
    h = F.col(headers) if isinstance(headers, str) else headers
    matches = F.filter(h, lambda x: x["key"] == F.lit(name))
    return F.try_element_at(matches, F.lit(-1))["value"].cast("string")


def message_key_text(key: Column | str) -> Column:
    """Key bytes as text."""
    k = F.col(key) if isinstance(key, str) else key
    return k.cast("string")


def to_messages(df: DataFrame, key: Column | None, value_columns: list[str] | None = None,
                headers: list[tuple[str, Column]] | None = None,
                topic: str | None = None) -> DataFrame:
    """Rows as keyed JSON messages.

    ``value`` is a JSON object of ``value_columns`` (all columns by default) with times as
    ISO UTC text; ``key`` is UTF-8 bytes; ``headers`` are (name, text column) pairs.
    """
    cols = value_columns or df.columns
    value = F.to_json(F.struct(*[F.col(c) for c in cols]),
                      {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
                       "ignoreNullFields": "false"})
    hdrs = F.array(*[F.struct(F.lit(n).alias("key"), F.encode(v, "UTF-8").alias("value"))
                     for n, v in (headers or [])])
    out = df.select(
        (F.encode(key, "UTF-8") if key is not None else F.lit(None).cast("binary")).alias("key"),
        value.alias("value"),
        hdrs.alias("headers"),
    )
    if topic is not None:
        out = out.withColumn("topic", F.lit(topic))
    return out


def write_messages(messages: DataFrame, path: str, fmt: str = "parquet",
                   options: dict[str, str] | None = None) -> None:
    """Write messages to a file sink, or to Kafka with ``fmt="kafka"`` and its options."""
    writer = messages.write.options(**(options or {}))
    if fmt == "kafka":
        writer.format("kafka").save()
    else:
        writer.mode("append").format(fmt).save(path)
