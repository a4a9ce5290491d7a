"""Cutting long or reused plans by writing them once as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimflow.session import scratch_path


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """``df`` written once as Parquet under the session's checkpoint folder and read back.

    Later plans read the written files instead of re-running ``df``; unlike a cache it
    survives the loss of executors, and unlike an RDD ``checkpoint()`` of an unpersisted plan
    it evaluates ``df`` only once.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _filesystem(spark, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark, path: str) -> bool:
    """True when there is a file or folder at ``path``."""
    fs, p, _ = _filesystem(spark, path)
    return bool(fs.exists(p))


def committed(spark, path: str) -> bool:
    """True when a completed Spark write (its ``_SUCCESS`` marker) is at ``path``."""
    fs, p, jvm = _filesystem(spark, path)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))


def write_once(df: DataFrame, path: str, partition_by: list[str] | None = None) -> bool:
    """Write ``df`` as Parquet at ``path`` unless a completed write is already there.

    Used for per-batch outputs: a replayed batch computes the same rows, so an output that
    committed before is kept as it is. Nothing is ever deleted; a folder left by an attempt
    that stopped before committing is reported instead of being replaced. Returns True when
    this call wrote the output.
    """
    spark = df.sparkSession
    if committed(spark, path):
        return False
    fs, p, _ = _filesystem(spark, path)
    if fs.exists(p):
        raise RuntimeError(f"{path} holds an unfinished earlier write; remove it to replay")
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return True
