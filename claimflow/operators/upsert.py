"""Keyed upserts and appends on plain Parquet tables.

Rows of an upserted table lie in buckets by the hash of their keys. An upsert reads only the
buckets that its rows fall into, merges with one full outer join, and writes those buckets anew as
``<path>/version=<n>/bucket=<b>``; the newest version of each bucket is the table. Files in use are
never overwritten, so a failed or retried job leaves the table intact, and re-running a batch is
idempotent. Insert and update counts are gathered during the write with an ``Observation`` instead
of a second pass. One writer per table is assumed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from claimflow.operators.collapse import collapse_by_key
from claimflow.operators.materialize import materialize
from claimflow.session import scratch_path

_VERSION = "version="
# Parts of a table that are rewritten apart; large tables take more.
BUCKETS = 16


def _number(folder: str, name: str) -> int | None:
    """The number of a folder called ``<name>=<number>``."""
    found, _, number = folder.partition("=")
    return int(number) if found == name and number.isdigit() else None


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def versions(spark: SparkSession, path: str, name: str = "version") -> list[int]:
    """Numbers of the completely written folders ``<path>/<name>=<number>``, ascending."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        number = _number(st.getPath().getName(), name)
        if st.isDirectory() and number is not None:
            success = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
            if fs.exists(success):
                out.append(number)
    return sorted(out)


def next_version(spark: SparkSession, path: str, name: str = "version") -> int:
    """One past every numbered folder present, committed or not, so a write never lands on
    the remains of an interrupted one."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return 1
    numbers = [_number(st.getPath().getName(), name) for st in fs.listStatus(p)]
    return max((n for n in numbers if n is not None), default=0) + 1


def bucket_of(keys: list[str], buckets: int) -> Column:
    """The bucket of a row; equal keys of different number types share one."""
    return F.pmod(F.xxhash64(*[F.col(k).cast("string") for k in keys]), F.lit(buckets)).cast("int")


def read_current(spark: SparkSession, path: str, buckets: list[int] | None = None) -> DataFrame | None:
    """The rows of an upserted table, or of some of its ``buckets``; None if it has none."""
    newest: dict[int, str] = {}
    for version in versions(spark, path):
        folder = f"{path}/{_VERSION}{version}"
        fs, p = _fs(spark, folder)
        for status in fs.listStatus(p):
            bucket = _number(status.getPath().getName(), "bucket")
            if bucket is not None and (buckets is None or bucket in buckets):
                newest[bucket] = f"{folder}/bucket={bucket}"
    if not newest:
        return None
    return (spark.read.option("basePath", path).option("mergeSchema", "true").parquet(*newest.values())
            .drop("version", "bucket"))


def merge_frames(target: DataFrame | None, source: DataFrame, keys: list[str],
                 preserve: tuple[str, ...] = ("created_at",), ignore_nulls: bool = False,
                 condition: Column | str | None = None,
                 combine: dict[str, str] | None = None) -> DataFrame:
    """Merge ``source`` into ``target`` by ``keys``; adds a ``_merge`` column.

    Matched rows take every source column except the keys and ``preserve`` (NULLs overwrite
    unless ``ignore_nulls``); with ``condition`` (over ``t.<col>`` and ``s.<col>``) a match is
    updated only where it holds. ``combine`` gives columns whose value in an updated row is an
    expression over both rows. Unmatched source rows are inserted; NULL keys never match.
    ``_merge`` is ``insert``, ``update``, ``keep`` (matched, not updated) or ``stored``.
    """
    if target is None:
        return source.withColumn("_merge", F.lit("insert"))
    t = target.withColumn("_t", F.lit(True)).alias("t")
    s = source.withColumn("_s", F.lit(True)).alias("s")
    cond = None
    for k in keys:
        c = F.col(f"t.{k}") == F.col(f"s.{k}")
        cond = c if cond is None else cond & c
    j = t.join(s, cond, "full_outer")
    if isinstance(condition, str):
        condition = F.expr(condition)
    matched = F.col("t._t").isNotNull() & F.col("s._s").isNotNull()
    do_update = matched if condition is None else matched & F.coalesce(condition, F.lit(False))
    columns = list(dict.fromkeys(target.columns + source.columns))
    out = []
    for c in columns:
        in_t, in_s = c in target.columns, c in source.columns
        tc = F.col(f"t.{c}") if in_t else F.lit(None)
        sc = F.col(f"s.{c}") if in_s else F.lit(None)
        if c in keys:
            val = F.when(F.col("t._t").isNotNull(), tc).otherwise(sc)
        elif combine and c in combine:
            val = F.when(do_update, F.expr(combine[c])).otherwise(F.coalesce(tc, sc))
        elif c in preserve:
            val = F.when(F.col("t._t").isNotNull(), tc).otherwise(sc)
        elif not in_s:
            val = tc
        else:
            new = F.coalesce(sc, tc) if ignore_nulls else sc
            val = F.when(do_update, new).when(F.col("t._t").isNotNull(), tc).otherwise(sc)
        out.append(val.alias(c))
    status = (F.when(do_update, "update").when(matched, "keep")
              .when(F.col("t._t").isNotNull(), "stored").otherwise("insert"))
    return j.select(*out, status.alias("_merge"))


def upsert(spark: SparkSession, path: str, source: DataFrame, keys: list[str],
           order: list[str | Column] | None = None, preserve: tuple[str, ...] = ("created_at",),
           ignore_nulls: bool = False, condition: Column | str | None = None,
           collapse: bool = True, buckets: int = BUCKETS,
           combine: dict[str, str] | None = None) -> dict[str, int]:
    """Upsert ``source`` into the table at ``path``; creates it when missing.

    The source is first collapsed to one row per key (last non-NULL value per column in
    ``order``) and merged by the rules of ``merge_frames``; without rows nothing is written. ``buckets`` must be the same for all upserts of a
    table. Returns
    ``{"inserted": n, "updated": m, "version": v}``.
    """
    if collapse and order is not None:
        source = collapse_by_key(source, keys, order)
    source = materialize(source, "upsert-source")
    touched = [r[0] for r in source.select(bucket_of(keys, buckets)).distinct().collect()]
    if not touched:
        return {"inserted": 0, "updated": 0, "version": max(versions(spark, path), default=0)}
    merged = merge_frames(read_current(spark, path, touched), source, keys, preserve, ignore_nulls, condition,
                          combine)
    obs = Observation("upsert")
    merged = merged.observe(obs, F.count_if(F.col("_merge") == "insert").alias("inserted"),
                            F.count_if(F.col("_merge") == "update").alias("updated"))
    nxt = next_version(spark, path)
    (merged.drop("_merge").withColumn("bucket", bucket_of(keys, buckets)).repartition("bucket")
     .write.partitionBy("bucket").parquet(f"{path}/{_VERSION}{nxt}"))
    got = obs.get
    return {"inserted": int(got.get("inserted", 0) or 0),
            "updated": int(got.get("updated", 0) or 0), "version": nxt}


def stamped(rows: DataFrame, as_of) -> DataFrame:
    """``rows`` with ``created_at`` and ``updated_at``, filled with ``as_of`` where they are NULL."""
    now = F.lit(as_of).cast("timestamp")
    return rows.withColumns({c: F.coalesce(F.col(c).cast("timestamp"), now) if c in rows.columns else now
                             for c in ("created_at", "updated_at")})


def upserted(rows: DataFrame, keys: list[str], table: str | None, as_of, **rules) -> DataFrame:
    """The stored table, in the columns of ``rows``, after upserting ``rows`` into it.

    ``rules`` are those of ``upsert``. ``created_at`` and ``updated_at`` are stored as well, ``as_of``
    where rows have none. Without ``table`` a new one is written under the checkpoint folder.
    """
    spark = rows.sparkSession
    table = table or scratch_path(spark, "table")
    upsert(spark, table, stamped(rows, as_of), keys, **rules)
    stored = read_current(spark, table)
    return rows.limit(0) if stored is None else stored.select(rows.columns)


def append_table(spark: SparkSession, df: DataFrame, path: str,
                 partition_by: list[str] | None = None) -> int:
    """Append ``df`` to a Parquet table; new columns extend the schema on read.

    Empty input writes nothing. Returns rows written.
    """
    if df.isEmpty():
        return 0
    obs = Observation("append")
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    """Read an appended table with schema merging across appends."""
    return spark.read.option("mergeSchema", "true").parquet(path)
