"""A message log kept as files: keyed messages in partitions with gapless offsets.

Each call of ``append_messages`` adds a folder ``<path>/version=<n>/partition=<p>``. Equal keys share a
partition, and offsets go on where the partition's newest folder ends, which is all that is read of
earlier messages. ``read_messages`` reads such a log like any other. One writer per log is assumed; a
call that stops midway has published nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.operators.materialize import exists
from claimflow.operators.numbering import number_rows
from claimflow.operators.upsert import next_version, versions
from claimflow.sources.messages import LOG_SCHEMA

PARTITIONS = 8


def next_offsets(spark: SparkSession, path: str, partitions: int = PARTITIONS) -> dict[int, int]:
    """The offset after the last one of each partition that has messages."""
    newest: dict[int, str] = {}
    for version in reversed(versions(spark, path)):
        for partition in set(range(partitions)) - newest.keys():
            folder = f"{path}/version={version}/partition={partition}"
            if exists(spark, folder):
                newest[partition] = folder
        if len(newest) == partitions:
            break
    if not newest:
        return {}
    rows = (spark.read.option("basePath", path).parquet(*newest.values())
            .groupBy("partition").agg(F.max("offset").alias("last")).collect())
    return {r["partition"]: r["last"] + 1 for r in rows}


def append_messages(messages: DataFrame, path: str, topic: str, order: list[str] | None = None,
                    partitions: int = PARTITIONS) -> None:
    """Publish ``messages`` (``key``, ``value`` and maybe ``headers``) to the log at ``path``.

    Within a partition they follow ``order``, or the order of the input. Messages without a key are spread by
    their value. The number of ``partitions`` must stay the same for the life of a log.
    """
    spark, order = messages.sparkSession, order or []
    headers = F.col("headers") if "headers" in messages.columns else F.array()
    rows = messages.select(
        *order, F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        headers.cast(LOG_SCHEMA["headers"].dataType).alias("headers"))
    rows = rows.withColumn("partition", F.pmod(F.xxhash64(F.coalesce("key", "value")), F.lit(partitions)).cast("int"))
    start = F.lit(0)
    for partition, offset in next_offsets(spark, path, partitions).items():
        start = F.when(F.col("partition") == partition, F.lit(offset)).otherwise(start)
    (number_rows(rows, "partition", order)
     .select(F.lit(topic).alias("topic"), "partition", (F.col("_rn") - 1 + start).cast("bigint").alias("offset"),
             F.current_timestamp().alias("timestamp"), "key", "value", "headers")
     .write.partitionBy("partition").parquet(f"{path}/version={next_version(spark, path)}"))
