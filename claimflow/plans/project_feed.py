"""Project feed: id-only events in either spelling -> fingerprinted, deduplicated events.

Each field is read from its snake_case name, else its camelCase name; a snake value that is
NULL, empty text, numeric zero, ``false`` or an empty list/object falls through to camelCase.
JSON types are told apart with the VARIANT type (``schema_of_variant``), so the number ``0``
falls through while the text ``"0"`` does not.

Downstream stages: the ten-column event log, project patches, dispatch counts by handler and
the anti-join of unseen projects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimflow.functions.text import iso_utc_text, parse_instant, strip
from claimflow.operators.dedup import DAY_SECONDS, ttl_accepted
from claimflow.operators.event_store import Feed, current_events
from claimflow.operators.materialize import materialize
from claimflow.plans.status_feed import parse_object
from claimflow.sources.messages import distinct_messages, read_messages

PROJECT_LOG = "project_messages"

# Reference SQL (DuckDB) of the known project keys with an empty previous set.
KNOWN_PROJECT_KEYS_SQL = """
SELECT DISTINCT CAST(project_id AS VARCHAR) AS project_id
FROM project_docs
WHERE http_status = 200 AND project_id IS NOT NULL
"""

# (output name, snake_case field, camelCase field)
FIELDS = [
    ("event_type", "event_type", "eventType"),
    ("project_id", "project_id", "projectId"),
    ("ingested_at_text", "ingested_at", "ingestedAt"),
    ("media_id", "media_id", "mediaId"),
    ("task_assignment_id", "task_assignment_id", "taskAssignmentId"),
    ("video_collaboration_id", "video_collaboration_id", "videoCollaborationId"),
    ("master_file_name", "master_file_name", "masterFileName"),
]

# Event type -> handler that enriches it; other types are counted and skipped.
HANDLERS = {
    "PROJECT_CREATED": "project",
    "PROJECT_MFN_ADDED": "project",
    "PROJECT_FILE_ADDED": "media",
    "CUSTOM_TASK_ASSIGNED": "task",
    "CUSTOM_TASK_COMPLETED": "task",
    "POLICYHOLDER_INVITED": "project_update",
    "POLICYHOLDER_JOINED": "project_update",
    "PROJECT_AUTO_XA_LINKING_UNSUCCESSFUL": "project_update",
    "VIDEO_COLLABORATION_INVITE_SENT": "video",
    "VIDEO_COLLABORATION_COMPLETED": "video",
}

_RAW = T.StructType(
    [T.StructField(n, T.StringType()) for _, s, c in FIELDS for n in (s, c)]
    + [T.StructField("media_ids", T.ArrayType(T.StringType())),
       T.StructField("mediaIds", T.ArrayType(T.StringType()))])


def _typed(v: Column, name: str):
    """(text, JSON type name) of top-level field ``name`` of variant ``v``; whole numbers are
    written without decimals or exponent."""
    path = f"$.{name}"
    text = F.try_variant_get(v, path, "string")
    jtype = F.schema_of_variant(F.try_variant_get(v, path, "variant"))
    whole = text.try_cast("decimal(38,0)")
    is_whole = jtype.rlike("^(DECIMAL|DOUBLE|FLOAT)") & (whole == text.try_cast("double"))
    return F.when(is_whole, whole.cast("string")).otherwise(text), jtype


def _truthy(text: Column, jtype: Column) -> Column:
    """The JSON value is present and not falsy (NULL, '', 0, false, [] or {})."""
    zero_number = (jtype.rlike("^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)")
                   & (text.try_cast("double") == F.lit(0.0)))
    return (text.isNotNull() & (text != F.lit("")) & ~F.coalesce(zero_number, F.lit(False))
            & ~((jtype == F.lit("BOOLEAN")) & (text == F.lit("false")))
            & ~(text.isin("[]", "{}") & jtype.rlike("^(ARRAY|OBJECT)")))


def _pick(v: Column, j: Column, snake: str, camel: str) -> Column:
    s_text, s_type = _typed(v, snake)
    c_text, _ = _typed(v, camel)
    s_text = F.coalesce(s_text, j[snake])
    c_text = F.coalesce(c_text, j[camel])
    return F.when(_truthy(s_text, F.coalesce(s_type, F.lit("STRING"))), s_text).otherwise(c_text)


def parse_project_messages(messages: DataFrame) -> DataFrame:
    """Decode, validate and fingerprint project messages. One row per distinct log position."""
    return decode_project_messages(distinct_messages(messages))


def decode_project_messages(messages: DataFrame) -> DataFrame:
    """Decode, validate and fingerprint project messages, each row by itself.

    Gives the event fields, ``trace_id`` and
    ``reject_reason`` (``invalid_json``, ``missing_type`` or ``missing_project_id``).
    """
    text = F.col("value").cast("string")
    df = messages.select(
        "*", text.alias("value_text"),
        parse_object(text, _RAW).alias("_j"),
        F.try_parse_json(text).alias("_v"))
    j, v = F.col("_j"), F.col("_v")
    is_obj = j.isNotNull()
    picked = {out: _pick(v, j, s, c) for out, s, c in FIELDS}
    df = df.select(*messages.columns, "value_text", is_obj.alias("_obj"),
                   *[picked[o].alias(o) for o, _, _ in FIELDS],
                   F.when(F.size(j["media_ids"]) > 0, j["media_ids"])
                   .otherwise(F.when(F.size(j["mediaIds"]) > 0, j["mediaIds"])).alias("media_ids"))
    event_type = strip("event_type")
    project_id = strip("project_id")
    ids = ["media_id", "task_assignment_id", "video_collaboration_id"]
    df = df.select(
        *messages.columns, "value_text", "_obj",
        event_type.alias("event_type"), project_id.alias("project_id"),
        "ingested_at_text", *ids, "master_file_name", "media_ids")
    time_text = F.coalesce(F.col("ingested_at_text"), iso_utc_text("timestamp"))
    parts = [F.col("project_id"), F.col("event_type"), time_text]
    for prefix, c in [("media", "media_id"), ("task", "task_assignment_id"),
                      ("video", "video_collaboration_id"), ("file", "master_file_name")]:
        present = F.col(c).isNotNull() & (F.col(c) != F.lit(""))
        parts.append(F.when(present, F.concat(F.lit(prefix + ":"), F.col(c))))
    trace_id = F.sha2(F.concat_ws("|", *parts), 256)
    reason = (F.when(~F.col("_obj"), F.lit("invalid_json"))
              .when(F.coalesce(F.col("event_type"), F.lit("")) == "", F.lit("missing_type"))
              .when(F.coalesce(F.col("project_id"), F.lit("")) == "", F.lit("missing_project_id")))
    ingested = F.coalesce(parse_instant("ingested_at_text"), F.col("timestamp"))
    return df.select(
        *messages.columns, "value_text",
        F.when(F.col("_obj"), trace_id).alias("trace_id"),
        "event_type", "project_id", ingested.alias("ingested_at"), "ingested_at_text",
        *ids, "master_file_name", "media_ids",
        reason.alias("reject_reason"))


def ingest_project(messages: DataFrame, ttl_seconds: int = DAY_SECONDS) -> DataFrame:
    """Accepted project events: valid, fingerprinted, TTL-deduplicated on ``trace_id``."""
    events = materialize(parse_project_messages(messages).where(
        F.col("reject_reason").isNull()).drop("value"), "project-events")
    acc = ttl_accepted(events, "trace_id", "timestamp", ["partition", "offset"], ttl_seconds)
    return events.join(acc.select("trace_id", "timestamp", "partition", "offset"),
                       ["trace_id", "timestamp", "partition", "offset"], "left_semi")


def describe_project_events(accepted: DataFrame) -> DataFrame:
    """Accepted events as they are stored, with their day."""
    return accepted.withColumn("event_date", F.to_date("ingested_at"))


PROJECT_FEED = Feed(PROJECT_LOG, decode_project_messages, describe_project_events)

EVENT_COLUMNS = ["partition", "offset", "trace_id", "event_type", "project_id", "ingested_at",
                 "media_id", "task_assignment_id", "video_collaboration_id", "master_file_name",
                 "media_ids"]


def event_log(accepted: DataFrame, as_of) -> DataFrame:
    """The ten-column audit log of accepted events."""
    return (accepted.where(F.col("trace_id").isNotNull() & F.col("event_type").isNotNull())
            .select("trace_id", "event_type", "project_id", "media_id", "task_assignment_id",
                    "video_collaboration_id", "master_file_name", "ingested_at",
                    F.lit(as_of).cast("timestamp").alias("created_at"),
                    (F.col("event_date") if "event_date" in accepted.columns
                     else F.to_date("ingested_at")).alias("event_date")))


def patches(accepted: DataFrame) -> DataFrame:
    """Sparse project updates from policyholder, linking and file-name events."""
    et = F.col("event_type")
    df = accepted.where(et.isin("POLICYHOLDER_INVITED", "POLICYHOLDER_JOINED",
                                "PROJECT_AUTO_XA_LINKING_UNSUCCESSFUL", "PROJECT_MFN_ADDED"))
    linking = et == "PROJECT_AUTO_XA_LINKING_UNSUCCESSFUL"
    return df.select(
        "trace_id", "project_id",
        F.when(et == "POLICYHOLDER_INVITED", F.col("ingested_at")).alias("invited_at"),
        F.when(et == "POLICYHOLDER_JOINED", F.col("ingested_at")).alias("joined_at"),
        F.when(linking, F.lit(True)).alias("linking_failed"),
        F.when(linking, F.col("ingested_at")).alias("linking_failed_at"),
        F.when(et == "PROJECT_MFN_ADDED", F.col("master_file_name")).alias("mfn"),
        "ingested_at",
    )


def handler_of(event_type: Column) -> Column:
    mapping = F.create_map(*[F.lit(x) for kv in HANDLERS.items() for x in kv])
    return F.coalesce(mapping[event_type], F.lit("skipped"))


# ---------------------------------------------------------------- jobs over a table root


def project_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_messages(spark, root, PROJECT_LOG)


def accepted_project_events(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """The stored events of the project log under ``root``, brought up to date first."""
    return current_events(spark, root, PROJECT_FEED, table)


def project_event_ingest(spark: SparkSession, root: str) -> DataFrame:
    return accepted_project_events(spark, root).select(*EVENT_COLUMNS)


def project_event_log(spark: SparkSession, root: str, as_of="2024-04-01 00:00:00") -> DataFrame:
    return event_log(accepted_project_events(spark, root), as_of)


def project_patches(spark: SparkSession, root: str) -> DataFrame:
    return patches(accepted_project_events(spark, root)).drop("ingested_at")


def event_dispatch_counts(spark: SparkSession, root: str) -> DataFrame:
    ev = accepted_project_events(spark, root)
    return (ev.groupBy(handler_of(F.col("event_type")).alias("handler"))
              .agg(F.count(F.lit(1)).alias("events")))


def unseen_projects(spark: SparkSession, root: str) -> DataFrame:
    """Project ids named by accepted events with no successful project document."""
    from claimflow.sources.tables import read_table

    ev = accepted_project_events(spark, root).select(strip("project_id").alias("project_id"))
    docs = (read_table(spark, root, "project_docs", ["project_id", "http_status"])
            .where(F.col("http_status") == 200)
            .select(F.col("project_id").cast("string").alias("project_id")).distinct())
    counts = ev.groupBy("project_id").agg(F.count(F.lit(1)).alias("events_count"))
    return counts.join(docs, "project_id", "left_anti")


def known_project_keys(spark: SparkSession, root: str,
                       previous: DataFrame | None = None) -> DataFrame:
    """Known project ids: successful documents united with a previous set."""
    from claimflow.sources.tables import read_table

    docs = (read_table(spark, root, "project_docs", ["project_id", "http_status"])
            .where((F.col("http_status") == 200) & F.col("project_id").isNotNull())
            .select(F.col("project_id").cast("string").alias("project_id")))
    if previous is not None:
        docs = docs.unionByName(previous.select(F.col("project_id").cast("string"))
                                .where(F.col("project_id").isNotNull()))
    return docs.distinct()


def read_after_watermark(spark: SparkSession, root: str, watermark="2024-03-20 00:00:00",
                         limit: int = 0, as_of="2024-04-01 00:00:00") -> DataFrame:
    """Event-log rows strictly after a cursor, oldest first, optionally limited."""
    from claimflow.operators.reads import after_watermark

    log = event_log(accepted_project_events(spark, root), as_of)
    out = after_watermark(log, "ingested_at", watermark, ["ingested_at", "trace_id"], limit)
    return out.select("trace_id", "event_type", "project_id", "ingested_at")
