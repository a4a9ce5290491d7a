"""Monitoring and operator queries over the message logs, lag snapshots, metrics and logs.

Consumer lag, partition summaries, rewind offsets, scraped metrics, sampling, search, export,
replay and publishing. Each is a distributed aggregation or a per-group top-k: ``row_number``
filters are planned as window group limits (a partial top-k before the shuffle), so a hot
partition or log file never has all of its rows sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimflow.functions.text import iso_utc_text
from claimflow.functions.urls import redact_text
from claimflow.operators.materialize import materialize
from claimflow.operators.message_log import append_messages
from claimflow.session import scratch_path
from claimflow.sources.messages import distinct_messages, read_messages, to_messages
from claimflow.sources.tables import read_table

STATUS_TOPIC = "status-events"

# Reference SQL (DuckDB, tables as views under their names) for the lag and partition jobs;
# the tests compare the jobs with it.
CONSUMER_LAG_SQL = """
WITH latest AS (
    SELECT * FROM lag_snapshots
    QUALIFY row_number() OVER (PARTITION BY topic, consumer_group, "partition"
                               ORDER BY captured_at DESC) = 1
), lagged AS (
    SELECT topic, consumer_group, "partition", captured_at, head_offset, checkpoint_offset,
           CASE WHEN head_offset IS NULL THEN 0
                WHEN checkpoint_offset IS NULL THEN NULL
                ELSE greatest(0, head_offset - checkpoint_offset) END AS lag
    FROM latest
)
SELECT *, CASE WHEN count(*) FILTER (WHERE lag IS NULL) OVER w = 0
               THEN sum(lag) OVER w END AS group_total_lag
FROM lagged
WINDOW w AS (PARTITION BY topic, consumer_group)
"""

LAG_ROLLUP_SQL = """
WITH lagged AS (""" + CONSUMER_LAG_SQL + """)
SELECT CASE grouping(consumer_group, topic, "partition")
            WHEN 0 THEN 'partition' WHEN 1 THEN 'topic' WHEN 3 THEN 'group' ELSE 'all' END
           AS level,
       consumer_group, topic, "partition", sum(lag) AS total_lag,
       count(*) FILTER (WHERE lag IS NULL) AS null_partitions
FROM lagged
GROUP BY ROLLUP (consumer_group, topic, "partition")
"""

PARTITION_SUMMARY_SQL = """
WITH m AS (
    SELECT topic, "partition", "offset", "timestamp" FROM status_messages
    UNION ALL
    SELECT topic, "partition", "offset", "timestamp" FROM project_messages
)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       count(DISTINCT "offset") AS messages, arg_max("timestamp", "offset") AS last_arrival
FROM m
GROUP BY topic, "partition"
"""

LAG_TRENDS_SQL = """
WITH snaps AS (SELECT DISTINCT * FROM lag_snapshots),
per_time AS (
    SELECT topic, consumer_group, captured_at,
           CASE WHEN count(*) FILTER (WHERE head_offset IS NOT NULL
                                      AND checkpoint_offset IS NULL) = 0
                THEN sum(CASE WHEN head_offset IS NULL THEN 0
                              ELSE greatest(0, head_offset - checkpoint_offset) END)
           END AS total_lag
    FROM snaps GROUP BY topic, consumer_group, captured_at
)
SELECT topic, consumer_group,
       CAST(row_number() OVER (PARTITION BY topic, consumer_group ORDER BY captured_at DESC)
            AS INTEGER) AS rank,
       captured_at, total_lag
FROM per_time
QUALIFY rank <= 30
"""

# Restart offsets for the status topic and the ingester group without a rewind time: the head.
OFFSETS_AT_TIME_SQL = """
WITH heads AS (
    SELECT "partition", max("offset") + 1 AS new_offset
    FROM status_messages WHERE topic = 'status-events' GROUP BY "partition"
), ckpt AS (
    SELECT "partition", checkpoint_offset AS old_offset FROM lag_snapshots
    WHERE topic = 'status-events' AND consumer_group = 'ingester'
    QUALIFY row_number() OVER (PARTITION BY "partition" ORDER BY captured_at DESC) = 1
)
SELECT h."partition", c.old_offset, h.new_offset, CAST(NULL AS TIMESTAMP) AS new_offset_time
FROM heads h LEFT JOIN ckpt c USING ("partition")
"""

# The ten highest offsets of each partition.
SAMPLE_PARTITIONS_SQL = """
WITH m AS (
    SELECT * FROM status_messages
    QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
)
SELECT "partition", "offset", "timestamp", decode(key) AS key,
       decode(value) AS value
FROM m
QUALIFY row_number() OVER (PARTITION BY "partition" ORDER BY "offset" DESC) <= 10
"""

# Valid exposition lines as (scraped_at, instance, name, labels, value), shared by the two
# metric queries below.
_METRIC_SAMPLES_SQL = r"""
SELECT scraped_at, instance, name, labels, value FROM (
    SELECT scraped_at, instance,
           regexp_extract(line, '^\s*([A-Za-z_:][A-Za-z0-9_:]*)\{([^}]*)\}\s+(\S+)\s*$', 1)
               AS name,
           regexp_extract(line, '^\s*([A-Za-z_:][A-Za-z0-9_:]*)\{([^}]*)\}\s+(\S+)\s*$', 2)
               AS labels,
           TRY_CAST(regexp_extract(
               line, '^\s*([A-Za-z_:][A-Za-z0-9_:]*)\{([^}]*)\}\s+(\S+)\s*$', 3) AS DOUBLE)
               AS value
    FROM metric_lines
    WHERE regexp_matches(line, '^\s*([A-Za-z_:][A-Za-z0-9_:]*)\{([^}]*)\}\s+(\S+)\s*$')
) WHERE value IS NOT NULL AND NOT isnan(value)
"""

TOPIC_METRICS_SQL = """
WITH latest AS (
    SELECT instance, name, labels, max_by(value, (scraped_at, value)) AS value
    FROM (""" + _METRIC_SAMPLES_SQL + """)
    GROUP BY instance, name, labels
), flow AS (
    SELECT *, regexp_extract(labels, '(^|,)\\s*topic="([^"]*)"', 2) AS topic,
           CASE WHEN regexp_matches(labels, '(^|,)\\s*partition="')
                THEN regexp_extract(labels, '(^|,)\\s*partition="([^"]*)"', 2) END AS part
    FROM latest
    WHERE name IN ('consumer_lag', 'messages_consumed_total', 'messages_produced_total')
      AND regexp_matches(labels, '(^|,)\\s*topic="')
)
SELECT topic,
       sum(value) FILTER (WHERE name = 'consumer_lag') AS lag,
       sum(value) FILTER (WHERE name = 'messages_consumed_total') AS consumed,
       sum(value) FILTER (WHERE name = 'messages_produced_total') AS produced,
       count(DISTINCT part) AS partitions
FROM flow GROUP BY topic
"""

COUNTER_RATES_SQL = """
WITH pts AS (
    SELECT instance, labels, scraped_at, max(value) AS value
    FROM (""" + _METRIC_SAMPLES_SQL + """)
    WHERE name = 'messages_consumed_total'
    GROUP BY instance, labels, scraped_at
), steps AS (
    SELECT *, lag(value) OVER w AS pv, lag(scraped_at) OVER w AS pt
    FROM pts WINDOW w AS (PARTITION BY instance, labels ORDER BY scraped_at)
)
SELECT instance, labels, scraped_at,
       CASE WHEN value < pv THEN value ELSE value - pv END AS delta,
       epoch(scraped_at) - epoch(pt) AS seconds,
       CASE WHEN epoch(scraped_at) - epoch(pt) = 0 THEN NULL
            ELSE (CASE WHEN value < pv THEN value ELSE value - pv END)
                 / (epoch(scraped_at) - epoch(pt)) END AS rate
FROM steps WHERE pt IS NOT NULL
"""

# Replay of partition 0 over March 2024 to the replay topic, bytes unchanged.
REPLAY_RANGE_SQL = """
SELECT 'status-events-replay' AS topic, "offset" AS source_offset, key, value
FROM status_messages
WHERE "partition" = 0
  AND "timestamp" BETWEEN TIMESTAMP '2024-03-01 00:00:00'
                      AND TIMESTAMP '2024-03-31 23:59:59.999999'
QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
"""

# The default log search: the last 500 lines of each file, JSON objects only, no filters.
LOG_SEARCH_SQL = """
WITH lines AS (
    SELECT DISTINCT ON (file, line_no) file, line_no, line FROM worker_logs
), tail AS (
    SELECT * FROM lines
    QUALIFY row_number() OVER (PARTITION BY file ORDER BY line_no DESC) <= 500
)
SELECT file, line_no,
       json_extract_string(line, '$.ts') AS ts,
       json_extract_string(line, '$.level') AS level,
       json_extract_string(line, '$.message') AS message,
       json_extract_string(line, '$.trace_id') AS trace_id
FROM tail
WHERE json_valid(line) AND json_type(line) = 'OBJECT'
"""

# The whole status log as export rows (no time range); the row order is not compared.
MESSAGE_CSV_EXPORT_SQL = """
WITH m AS (
    SELECT * FROM status_messages
    QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
)
SELECT "partition", "offset" AS sequence, "offset",
       strftime("timestamp", '%Y-%m-%dT%H:%M:%S')
       || CASE WHEN microsecond("timestamp") % 1000000 = 0 THEN ''
               ELSE '.' || lpad(CAST(microsecond("timestamp") % 1000000 AS VARCHAR), 6, '0')
          END
       || '+00:00' AS time,
       coalesce(decode(key), '') AS key, decode(value) AS body
FROM m
"""

# ------------------------------------------------------------------------ consumer lag


def latest_snapshots(snapshots: DataFrame, as_of=None) -> DataFrame:
    """Per (topic, consumer_group, partition) the snapshot with the latest ``captured_at``
    at or before ``as_of`` (all snapshots when ``as_of`` is None)."""
    if as_of is not None:
        snapshots = snapshots.where(F.col("captured_at") <= F.lit(as_of).cast("timestamp"))
    keys = ["topic", "consumer_group", "partition"]
    packed = F.struct("captured_at", "head_offset", "checkpoint_offset")
    return (snapshots.groupBy(*keys).agg(F.max_by(packed, "captured_at").alias("_s"))
            .select(*keys, "_s.*"))


def partition_lag() -> F.Column:
    """Lag of one snapshot: empty partition (NULL head) 0, unknown checkpoint NULL, else
    ``max(0, head - checkpoint)``."""
    head, ckpt = F.col("head_offset"), F.col("checkpoint_offset")
    return (F.when(head.isNull(), F.lit(0).cast("bigint"))
            .when(ckpt.isNull(), F.lit(None).cast("bigint"))
            .otherwise(F.greatest(F.lit(0).cast("bigint"), head - ckpt)))


def lag_rows(snapshots: DataFrame, as_of=None) -> DataFrame:
    """Lag per partition at the latest snapshot, with the group total (NULL when any
    partition's lag is unknown) repeated on each row."""
    df = latest_snapshots(snapshots, as_of).withColumn("lag", partition_lag())
    w = Window.partitionBy("topic", "consumer_group")
    total = F.when(F.count_if(F.col("lag").isNull()).over(w) == 0, F.sum("lag").over(w))
    return df.select("topic", "consumer_group", "partition", "captured_at", "head_offset",
                     "checkpoint_offset", "lag", total.cast("bigint").alias("group_total_lag"))


def consumer_lag(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return lag_rows(read_table(spark, root, "lag_snapshots"), as_of)


def lag_rollup_of(lag: DataFrame) -> DataFrame:
    """Totals at partition, topic, consumer group and overall level (a ``ROLLUP``)."""
    g = (lag.rollup("consumer_group", "topic", "partition")
         .agg(F.sum("lag").alias("total_lag"),
              F.count_if(F.col("lag").isNull()).alias("null_partitions"),
              F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, F.lit("partition")).when(F.col("_gid") == 1, F.lit("topic"))
             .when(F.col("_gid") == 3, F.lit("group")).otherwise(F.lit("all")))
    return g.select(level.alias("level"), "consumer_group", "topic", "partition",
                    F.col("total_lag").cast("bigint").alias("total_lag"),
                    F.col("null_partitions").cast("bigint").alias("null_partitions"))


def lag_rollup(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return lag_rollup_of(consumer_lag(spark, root, as_of))


def lag_trends_of(snapshots: DataFrame, n: int = 30) -> DataFrame:
    """Group total lag at each snapshot time; the ``n`` latest per (topic, group)."""
    per_time = (snapshots.withColumn("lag", partition_lag())
                .groupBy("topic", "consumer_group", "captured_at")
                .agg(F.when(F.count_if(F.col("lag").isNull()) == 0, F.sum("lag"))
                     .cast("bigint").alias("total_lag")))
    w = Window.partitionBy("topic", "consumer_group").orderBy(F.col("captured_at").desc())
    return (per_time.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("topic", "consumer_group", F.col("rank").cast("int"), "captured_at",
                    "total_lag"))


def lag_trends(spark: SparkSession, root: str, n: int = 30) -> DataFrame:
    snaps = read_table(spark, root, "lag_snapshots").dropDuplicates(
        ["captured_at", "topic", "consumer_group", "partition"])
    return lag_trends_of(snaps, n)


# ---------------------------------------------------------------------- log partitions


def summarize_partitions(messages: DataFrame) -> DataFrame:
    """First and last offset, distinct message count and last arrival per partition.

    Copies share a log position, so ``min``/``max`` need no dedup and the count is a
    distinct count of offsets; all three aggregate map-side.
    """
    return messages.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count_distinct("offset").alias("messages"),
        F.max_by("timestamp", "offset").alias("last_arrival"))


def partition_summary(spark: SparkSession, root: str) -> DataFrame:
    cols = ["topic", "partition", "offset", "timestamp"]
    status = read_table(spark, root, "status_messages", cols)
    project = read_table(spark, root, "project_messages", cols)
    return summarize_partitions(status.unionByName(project))


def rewind_offsets(messages: DataFrame, checkpoints: DataFrame, t=None) -> DataFrame:
    """Offset to restart each partition from for rewind time ``t``.

    The first offset arriving at or after ``t``, else the last offset; with no ``t`` the head
    (last offset + 1). ``checkpoints`` (partition, old_offset) gives the current position.
    """
    if t is not None:
        ts = F.lit(t).cast("timestamp")
        at_or_after = F.min(F.when(F.col("timestamp") >= ts, F.struct("offset", "timestamp")))
        last = F.max(F.struct("offset", "timestamp"))
        per = messages.groupBy("partition").agg(at_or_after.alias("_a"), last.alias("_l"))
        pick = F.coalesce(F.col("_a"), F.col("_l"))
        per = per.select("partition", pick["offset"].alias("new_offset"),
                         pick["timestamp"].alias("new_offset_time"))
    else:
        per = messages.groupBy("partition").agg((F.max("offset") + 1).alias("new_offset")
                                                ).withColumn("new_offset_time",
                                                             F.lit(None).cast("timestamp"))
    return per.join(checkpoints, "partition", "left").select(
        "partition", "old_offset", "new_offset", "new_offset_time")


def offsets_at_time(spark: SparkSession, root: str, topic: str = STATUS_TOPIC,
                    consumer_group: str = "ingester", t=None) -> DataFrame:
    msgs = read_table(spark, root, "status_messages",
                      ["topic", "partition", "offset", "timestamp"]).where(F.col("topic") == topic)
    snaps = read_table(spark, root, "lag_snapshots").where(
        (F.col("topic") == topic) & (F.col("consumer_group") == consumer_group))
    ckpt = latest_snapshots(snaps).select("partition",
                                          F.col("checkpoint_offset").alias("old_offset"))
    return rewind_offsets(msgs, ckpt, t)


# ------------------------------------------------------------------------ metric lines

_METRIC_LINE = r"^\s*([A-Za-z_:][A-Za-z0-9_:]*)\{([^}]*)\}\s+(\S+)\s*$"


def label(labels: F.Column, name: str) -> F.Column:
    v = F.regexp_extract(labels, rf'(?:^|,)\s*{name}="([^"]*)"', 1)
    return F.when(labels.rlike(rf'(?:^|,)\s*{name}="'), v)


def parse_metric_lines(lines: DataFrame) -> DataFrame:
    """Exposition lines ``name{labels} value`` with a numeric, non-NaN value; comments and
    junk are dropped."""
    line = F.col("line")
    value = F.regexp_extract(line, _METRIC_LINE, 3).try_cast("double")
    return (lines.where(line.rlike(_METRIC_LINE))
            .select("scraped_at", "instance",
                    F.regexp_extract(line, _METRIC_LINE, 1).alias("name"),
                    F.regexp_extract(line, _METRIC_LINE, 2).alias("labels"),
                    value.alias("value"))
            .where(F.col("value").isNotNull() & ~F.isnan("value")))


def latest_series_values(samples: DataFrame) -> DataFrame:
    """Each series' (instance, name, labels) value at its latest scrape; ties take the larger."""
    keys = ["instance", "name", "labels"]
    return (samples.groupBy(*keys).agg(F.max(F.struct("scraped_at", "value")).alias("_v"))
            .select(*keys, "_v.scraped_at", "_v.value"))


def topic_metrics_of(samples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(per-topic lag/consumed/produced/partitions, per (topic, stage) errors)."""
    latest = latest_series_values(samples).withColumn("topic", label(F.col("labels"), "topic"))
    flow = latest.where(F.col("name").isin("consumer_lag", "messages_consumed_total",
                                           "messages_produced_total")
                        & F.col("topic").isNotNull())

    def total(name):
        return F.sum(F.when(F.col("name") == name, F.col("value")))

    main = flow.groupBy("topic").agg(
        total("consumer_lag").alias("lag"), total("messages_consumed_total").alias("consumed"),
        total("messages_produced_total").alias("produced"),
        F.count_distinct(label(F.col("labels"), "partition")).alias("partitions"))
    errors = (latest.where((F.col("name") == "processing_errors_total"))
              .withColumn("stage", label(F.col("labels"), "stage"))
              .groupBy("topic", "stage").agg(F.sum("value").alias("errors")))
    return main, errors


def metric_samples(spark: SparkSession, root: str) -> DataFrame:
    return parse_metric_lines(read_table(spark, root, "metric_lines"))


def topic_metrics(spark: SparkSession, root: str) -> DataFrame:
    main, _ = topic_metrics_of(metric_samples(spark, root))
    return main


def topic_errors(spark: SparkSession, root: str) -> DataFrame:
    """Processing errors per (topic, stage), the second output of the topic metrics."""
    _, errors = topic_metrics_of(metric_samples(spark, root))
    return errors


def counter_rates_of(samples: DataFrame, name: str = "messages_consumed_total") -> DataFrame:
    """Per series, the change of a cumulative counter between consecutive scrapes.

    A decrease is a counter reset (the delta is the new value); the rate is NULL over a
    zero-length interval.
    """
    pts = (samples.where(F.col("name") == name)
           .groupBy("instance", "labels", "scraped_at").agg(F.max("value").alias("value")))
    w = Window.partitionBy("instance", "labels").orderBy("scraped_at")
    prev_v = F.lag("value").over(w)
    prev_t = F.lag("scraped_at").over(w)
    df = pts.select("instance", "labels", "scraped_at", "value", prev_v.alias("_pv"),
                    prev_t.alias("_pt")).where(F.col("_pt").isNotNull())
    delta = F.when(F.col("value") < F.col("_pv"), F.col("value")).otherwise(
        F.col("value") - F.col("_pv"))
    seconds = (F.unix_micros("scraped_at") - F.unix_micros("_pt")) / F.lit(1e6)
    return df.select("instance", "labels", "scraped_at", delta.alias("delta"),
                     seconds.alias("seconds"),
                     F.when(seconds != 0, delta / seconds).alias("rate"))


def counter_rates(spark: SparkSession, root: str) -> DataFrame:
    return counter_rates_of(metric_samples(spark, root))


# ------------------------------------------------------------- sampling and searching


def _message_view(df: DataFrame) -> DataFrame:
    return df.select("partition", "offset", "timestamp", F.col("key").cast("string").alias("key"),
                     F.col("value").cast("string").alias("value"))


def sample_messages(messages: DataFrame, n: int = 10, start=None) -> DataFrame:
    """Per partition the ``n`` latest messages, or the first ``n`` from ``start`` (a
    timestamp, or an offset when an integer)."""
    msgs = messages
    if start is None:
        order = F.col("offset").desc()
    else:
        if isinstance(start, int):
            msgs = msgs.where(F.col("offset") >= start)
        else:
            msgs = msgs.where(F.col("timestamp") >= F.lit(start).cast("timestamp"))
        order = F.col("offset").asc()
    w = Window.partitionBy("topic", "partition").orderBy(order)
    # Copies of a message share its rank, so they are dropped from the few rows that are left.
    ranked = msgs.withColumn("_rank", F.dense_rank().over(w)).where(F.col("_rank") <= n)
    return _message_view(distinct_messages(ranked))


def sample_partitions(spark: SparkSession, root: str, n: int = 10, start=None) -> DataFrame:
    return sample_messages(read_messages(spark, root, "status_messages"), n, start)


def _in_range(df: DataFrame, start, end) -> DataFrame:
    if start is not None:
        df = df.where(F.col("timestamp") >= F.lit(start).cast("timestamp"))
    if end is not None:
        df = df.where(F.col("timestamp") <= F.lit(end).cast("timestamp"))
    return df


def json_path_text(text: F.Column, path: str) -> F.Column:
    """Value at a dotted path as text; an object given as JSON text is read as an object."""
    v = text
    for seg in path.split("."):
        v = F.get_json_object(v, f"$.{seg}")
    return v


def search_messages(messages: DataFrame, query: str, start=None, end=None,
                    k: int = 50) -> DataFrame:
    """The ``k`` newest messages in [start, end] matching ``query``.

    ``path=value`` (a dotted path and ``=``) compares the value at the path exactly;
    anything else is a case-insensitive substring of the message text.
    """
    msgs = _in_range(messages, start, end)
    text = F.col("value").cast("string")
    if "." in query and "=" in query:
        path, want = query.split("=", 1)
        cond = json_path_text(text, path.strip()) == F.lit(want)
    else:
        cond = F.lower(text).contains(query.lower())
    top = distinct_messages(msgs.where(cond)).orderBy(F.col("timestamp").desc(), F.col("partition").desc(),
                                   F.col("offset").desc()).limit(k)
    return _message_view(top)


def message_search(spark: SparkSession, root: str,
                   query: str = "data.assignmentId=990000000H", start=None, end=None,
                   k: int = 50) -> DataFrame:
    return search_messages(read_messages(spark, root, "status_messages"), query, start, end, k)


_LOG_SCHEMA = T.StructType([
    T.StructField("ts", T.StringType()), T.StructField("level", T.StringType()),
    T.StructField("logger", T.StringType()), T.StructField("message", T.StringType()),
    T.StructField("trace_id", T.StringType()), T.StructField("error_type", T.StringType()),
    T.StructField("error", T.StringType()), T.StructField("_corrupt", T.StringType()),
])


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Log lines with their JSON fields; ``is_json`` is false for lines that are not objects."""
    j = F.from_json("line", _LOG_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt"})
    is_obj = (j.isNotNull() & j["_corrupt"].isNull()
              & F.ltrim(F.coalesce(F.col("line"), F.lit(""))).startswith("{"))
    return lines.select("file", "line_no", "line", is_obj.alias("is_json"), j.alias("_j")).select(
        "file", "line_no", "line", "is_json",
        *[F.when(F.col("is_json"), F.col("_j")[c]).alias(c)
          for c in ("ts", "level", "logger", "message", "trace_id", "error_type", "error")])


def parsed_worker_logs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct worker log lines, parsed."""
    lines = read_table(spark, root, "worker_logs").dropDuplicates(["file", "line_no"])
    return parse_log_lines(lines).where(F.col("is_json"))


def search_logs(lines: DataFrame, tail: int = 500, level: str | None = None,
                text: str | None = None, trace_id: str | None = None) -> DataFrame:
    """Each file's last ``tail`` lines first, then JSON lines matching every given filter."""
    w = Window.partitionBy("file").orderBy(F.col("line_no").desc())
    last = (lines.dropDuplicates(["file", "line_no"])
            .withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= tail).drop("_rn"))
    df = parse_log_lines(last).where(F.col("is_json"))
    if level is not None:
        df = df.where(F.col("level") == level)
    if trace_id is not None:
        df = df.where(F.col("trace_id").contains(trace_id))
    if text is not None:
        df = df.where(F.lower(F.col("message")).contains(text.lower()))
    return df.select("file", "line_no", "ts", "level", "message", "trace_id")


def log_search(spark: SparkSession, root: str, tail: int = 500, level: str | None = None,
               text: str | None = None, trace_id: str | None = None) -> DataFrame:
    return search_logs(read_table(spark, root, "worker_logs"), tail, level, text, trace_id)


def redact_logs(lines: DataFrame, max_length: int = 500) -> DataFrame:
    """Every log line with its message (the raw line when not JSON) redacted and capped."""
    df = parse_log_lines(lines.dropDuplicates(["file", "line_no"]))
    raw = F.when(F.col("is_json"), F.col("message")).otherwise(F.col("line"))
    red = redact_text(raw, max_length)
    return df.select("file", "line_no", "ts", "level", "trace_id", red.alias("message"),
                     (~red.eqNullSafe(raw)).alias("changed"))


def log_redaction(spark: SparkSession, root: str, max_length: int = 500) -> DataFrame:
    return redact_logs(read_table(spark, root, "worker_logs"), max_length)


# ------------------------------------------------------------- export, replay, publish


def csv_export_rows(messages: DataFrame, start=None, end=None) -> DataFrame:
    """Six export columns, newest first."""
    msgs = distinct_messages(_in_range(messages, start, end))
    return msgs.select(
        "partition", F.col("offset").alias("sequence"), "offset",
        iso_utc_text("timestamp").alias("time"),
        F.coalesce(F.col("key").cast("string"), F.lit("")).alias("key"),
        F.col("value").cast("string").alias("body"), "timestamp",
    ).orderBy(F.col("timestamp").desc(), F.col("partition").desc(),
              F.col("offset").desc()).drop("timestamp")


def write_csv_export(rows: DataFrame, path: str) -> None:
    """Write export rows as CSV with a header row into folder ``path``."""
    rows.write.option("header", "true").csv(path)


def message_csv_export(spark: SparkSession, root: str, start=None, end=None,
                       out: str | None = None) -> DataFrame:
    """Messages in a time range, also written as CSV files into the folder ``out``."""
    rows = csv_export_rows(read_messages(spark, root, "status_messages"), start, end)
    write_csv_export(rows, out or scratch_path(spark, "message-export"))
    return rows


def replay_messages(messages: DataFrame, partition: int, start, end, destination: str
                    ) -> DataFrame:
    """One partition's messages in [start, end] re-addressed to ``destination`` with key and
    body byte-identical, in offset order."""
    msgs = distinct_messages(_in_range(messages.where(F.col("partition") == partition), start, end))
    return msgs.select(F.lit(destination).alias("topic"), F.col("offset").alias("source_offset"),
                       "key", "value").orderBy("source_offset")


def replay_range(spark: SparkSession, root: str, partition: int = 0,
                 start="2024-03-01 00:00:00", end="2024-03-31 23:59:59.999999",
                 destination: str = "status-events-replay", out: str | None = None) -> DataFrame:
    """The replayed messages, which are also appended to the message log ``out``."""
    rows = replay_messages(read_messages(spark, root, "status_messages"), partition, start, end,
                           destination)
    append_messages(rows, out or scratch_path(spark, destination), destination, ["source_offset"])
    return rows


def publish_status_changes(changes: DataFrame) -> DataFrame:
    """Status-change records as keyed JSON messages with trace id and content-type headers."""
    msgs = to_messages(changes, F.col("assignment_id"), headers=[
        ("trace_id", F.col("trace_id")), ("content-type", F.lit("application/json"))])
    return msgs.select("key", "value", "headers")


def message_publish(spark: SparkSession, root: str, topic: str = "status-changes",
                    out: str | None = None) -> DataFrame:
    """Messages of all status changes, which are also appended to the message log ``out``."""
    from claimflow.plans.status_feed import status_change_feed

    rows = materialize(publish_status_changes(status_change_feed(spark, root)), "status-changes")
    append_messages(rows, out or scratch_path(spark, topic), topic)
    return rows
