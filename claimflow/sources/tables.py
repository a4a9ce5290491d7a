"""Reading the raw tables of the pipeline.

Each raw input is one Parquet dataset named after the table under a root folder. Readers
return lazy DataFrames; callers select the columns they need so that Parquet column pruning
and filter pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from claimflow.session import prepare

# The raw tables the jobs read.
TABLES = (
    "status_messages", "project_messages", "project_docs", "task_docs", "media_docs",
    "video_docs", "claim_files", "transfer_attempts", "retry_messages", "lag_snapshots",
    "worker_logs", "metric_lines",
)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (a ``.parquet`` file or folder)."""
    path = os.path.join(root, f"{name}.parquet")
    if "://" in root or os.path.exists(path):
        return path
    return os.path.join(root, name)


def read_table(spark: SparkSession, root: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Scan a table, optionally projected to ``columns``."""
    prepare(spark)
    df = spark.read.parquet(table_path(root, name))
    if columns:
        missing = [c for c in columns if c not in df.columns]
        if missing:
            raise ValueError(f"table {name} has no columns {missing}")
        df = df.select(*columns)
    return df


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a readable Parquet table exists at ``path``."""
    try:
        schema = spark.read.parquet(path).schema
    except Exception:  # an absent or empty folder cannot be read
        return False
    return len(schema.fields) > 0
