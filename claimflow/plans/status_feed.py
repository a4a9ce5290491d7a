"""Status feed: raw log messages -> accepted events -> event table and derived feeds.

Stages (all lazy DataFrame plans):

* ``parse_status_messages``  decode each log message, validate the envelope, split rejects.
* ``ingest_status``          drop redeliveries with the 24 h TTL rule on ``trace_id``.
* ``flatten_status_events``  the 28-column event table, one ``from_json`` per event.
* ``status_change_records`` / ``assignment_notes``  the flat derived feeds.

Job functions at the bottom take ``(spark, root)`` and read the raw tables under ``root``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimflow.functions.text import clean_text, parse_instant, strip
from claimflow.operators.dedup import DAY_SECONDS, ttl_accepted, ttl_label
from claimflow.operators.event_store import Feed, current_events
from claimflow.operators.materialize import materialize
from claimflow.sources.messages import ARRIVAL_ORDER, distinct_messages, read_messages

STATUS_LOG = "status_messages"

# Reference SQL (DuckDB) of the first occurrence of each trace id per arrival day among valid
# status messages: a JSON object with a non-blank type and trace id.
DEDUP_FIRST_IN_BATCH_SQL = r"""
WITH m AS (
    SELECT * FROM status_messages
    QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
), parsed AS (
    SELECT "partition", "offset", "timestamp", decode(value) AS t FROM m
), valid AS (
    SELECT "partition", "offset", "timestamp",
           regexp_replace(coalesce(json_extract_string(t, '$.traceId'),
                                   json_extract_string(t, '$.trace_id')),
                          '^\s+|\s+$', '', 'g') AS trace_id,
           regexp_replace(json_extract_string(t, '$.type'), '^\s+|\s+$', '', 'g') AS type
    FROM parsed
    WHERE json_valid(t) AND json_type(t) = 'OBJECT'
)
SELECT "partition", "offset", trace_id, CAST("timestamp" AS DATE) AS day
FROM valid
WHERE coalesce(trace_id, '') <> '' AND coalesce(type, '') <> ''
QUALIFY row_number() OVER (PARTITION BY CAST("timestamp" AS DATE), trace_id
                           ORDER BY "timestamp", "partition", "offset") = 1
"""

_ENVELOPE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("utcDateTime", T.StringType()),
    T.StructField("traceId", T.StringType()),
    T.StructField("trace_id", T.StringType()),
    T.StructField("data", T.StringType()),
])

_S = T.StringType()


def _struct(**fields) -> T.StructType:
    return T.StructType([T.StructField(k, v) for k, v in fields.items()])


# Paths of the event payload the event table and the derived feeds read.
DATA_SCHEMA = _struct(
    description=_S, assignmentId=_S, originalAssignmentId=_S, xnAddress=_S, carrierId=_S,
    estimateVersion=_S, note=_S, author=_S, senderReviewerName=_S, senderReviewerEmail=_S,
    carrierReviewerName=_S, carrierReviewerEmail=_S, dateTime=_S,
    attachments=T.ArrayType(_S),
    adm=_struct(coverageLoss=_struct(claimNumber=_S)),
    contact=_struct(type=_S, name=_S, contactMethods=_struct(
        phone=_struct(type=_S, number=_S, extension=_S), email=_struct(address=_S))),
)


def parse_object(text: Column, schema: T.StructType) -> Column:
    """``text`` as one JSON object of ``schema``; NULL if it is anything else.

    Read as an item of an array with a NULL behind it, so that text after the object is noticed.
    """
    items = F.from_json(F.concat(F.lit("["), text, F.lit(",null]")), T.ArrayType(schema),
                        {"allowSingleQuotes": "false"})
    alone = (F.size(items) == 2) & F.get(items, 1).isNull()
    return F.when(text.rlike(r"^\s*\{") & alone, F.get(items, 0))


def parse_status_messages(messages: DataFrame) -> DataFrame:
    """Decode and validate status messages. One row per distinct log position."""
    return decode_status_messages(distinct_messages(messages))


def decode_status_messages(messages: DataFrame) -> DataFrame:
    """Decode and validate status messages, each row by itself.

    Adds ``trace_id``, ``event_type``, ``event_subtype``, ``version``, ``utc_date_time``,
    ``data_json``, ``value_text`` and ``reject_reason`` (NULL for a valid event). The value must
    be a JSON object; type and trace id (``traceId``, else ``trace_id``) are stripped and must
    be non-empty; ``data`` may be an object or JSON text; version defaults to ``'1'``.
    """
    text = F.col("value").cast("string")
    df = messages.select(
        "*", text.alias("value_text"), parse_object(text, _ENVELOPE).alias("_j"))
    j = F.col("_j")
    event_type = strip(j["type"])
    trace_id = strip(F.coalesce(j["traceId"], j["trace_id"]))
    is_obj = j.isNotNull()
    reason = (F.when(~is_obj, F.lit("invalid_json"))
              .when(F.coalesce(event_type, F.lit("")) == "", F.lit("missing_type"))
              .when(F.coalesce(trace_id, F.lit("")) == "", F.lit("missing_trace_id")))
    return df.select(
        *[c for c in messages.columns], "value_text",
        F.when(is_obj, trace_id).alias("trace_id"),
        F.when(is_obj, event_type).alias("event_type"),
        F.when(is_obj, F.substring_index(event_type, ".", -1)).alias("event_subtype"),
        F.when(is_obj, F.coalesce(j["version"], F.lit("1"))).alias("version"),
        F.when(is_obj, j["utcDateTime"]).alias("utc_date_time"),
        F.when(is_obj, j["data"]).alias("data_json"),
        reason.alias("reject_reason"),
    )


def valid_status_events(messages: DataFrame) -> DataFrame:
    """Parsed status messages that pass validation (before deduplication)."""
    return parse_status_messages(messages).where(F.col("reject_reason").isNull())


def ingest_status(messages: DataFrame, ttl_seconds: int = DAY_SECONDS) -> DataFrame:
    """Accepted status events: valid messages that survive the TTL dedup on ``trace_id``."""
    # Parsed once and written, so the dedup passes and the final selection read columns
    # instead of parsing the log again.
    events = materialize(valid_status_events(messages).drop("value"), "status-events")
    acc = ttl_accepted(events, "trace_id", "timestamp", ["partition", "offset"], ttl_seconds)
    return events.join(acc.select("trace_id", "timestamp", "partition", "offset"),
                       ["trace_id", "timestamp", "partition", "offset"], "left_semi")


def label_status_dedup(messages: DataFrame, ttl_seconds: int = DAY_SECONDS) -> DataFrame:
    """Every valid event with ``ttl_accepted`` and ``ttl_accepted_ts`` (see ``ttl_label``)."""
    events = valid_status_events(messages)
    return ttl_label(events, "trace_id", "timestamp", ["partition", "offset"], ttl_seconds)


def with_data(events: DataFrame) -> DataFrame:
    """``data_json`` as a struct column ``d``, which stored events have already."""
    if "d" in events.columns:
        return events
    return events.withColumn("d", F.from_json("data_json", DATA_SCHEMA))


def describe_status_events(accepted: DataFrame) -> DataFrame:
    """Accepted events as they are stored: with their payload, time and day as columns."""
    if "event_date" in accepted.columns:
        return accepted
    return (with_data(accepted).withColumn("ingested_at", parse_instant("utc_date_time"))
            .withColumn("event_date", F.to_date("ingested_at")))


STATUS_FEED = Feed(STATUS_LOG, decode_status_messages, describe_status_events)


def has_assignment(d="d"):
    return F.coalesce(F.col(d)["assignmentId"], F.lit("")) != F.lit("")


def attachments_text(items):
    """Drop NULL and empty items, join by ',', an empty result gives NULL."""
    kept = F.filter(items, lambda x: x.isNotNull() & (x != F.lit("")))
    joined = F.array_join(kept, ",")
    return F.when(F.size(kept) > 0, joined)


EVENT_TABLE_COLUMNS = [
    "trace_id", "type", "status_subtype", "version", "ingested_at", "event_date", "description",
    "assignment_id", "original_assignment_id", "xn_address", "carrier_id", "estimate_version",
    "note", "author", "sender_reviewer_name", "sender_reviewer_email", "carrier_reviewer_name",
    "carrier_reviewer_email", "event_datetime_mdt", "attachments", "claim_number",
    "contact_type", "contact_name", "contact_phone_type", "contact_phone_number",
    "contact_phone_extension", "contact_email_address", "raw_json",
]


def flatten_status_events(accepted: DataFrame) -> DataFrame:
    """The 28-column status event table from accepted events.

    Only events with a non-empty ``assignmentId`` are written; an unparseable ``utcDateTime``
    drops the row (see ``event_table_rejects``). Payload values are kept as text, untrimmed.
    """
    df = describe_status_events(accepted)
    df = df.where(has_assignment() & F.col("ingested_at").isNotNull())
    d = F.col("d")
    cm = d["contact"]["contactMethods"]
    return df.select(
        F.col("trace_id"),
        F.col("event_type").alias("type"),
        F.col("event_subtype").alias("status_subtype"),
        F.col("version"),
        F.col("ingested_at"),
        F.col("event_date"),
        d["description"].alias("description"),
        d["assignmentId"].alias("assignment_id"),
        d["originalAssignmentId"].alias("original_assignment_id"),
        d["xnAddress"].alias("xn_address"),
        d["carrierId"].alias("carrier_id"),
        d["estimateVersion"].alias("estimate_version"),
        d["note"].alias("note"),
        d["author"].alias("author"),
        d["senderReviewerName"].alias("sender_reviewer_name"),
        d["senderReviewerEmail"].alias("sender_reviewer_email"),
        d["carrierReviewerName"].alias("carrier_reviewer_name"),
        d["carrierReviewerEmail"].alias("carrier_reviewer_email"),
        d["dateTime"].alias("event_datetime_mdt"),
        attachments_text(d["attachments"]).alias("attachments"),
        d["adm"]["coverageLoss"]["claimNumber"].alias("claim_number"),
        d["contact"]["type"].alias("contact_type"),
        d["contact"]["name"].alias("contact_name"),
        cm["phone"]["type"].alias("contact_phone_type"),
        cm["phone"]["number"].alias("contact_phone_number"),
        cm["phone"]["extension"].alias("contact_phone_extension"),
        cm["email"]["address"].alias("contact_email_address"),
        F.col("value_text").alias("raw_json"),
    )


def event_table_rejects(accepted: DataFrame) -> DataFrame:
    """Accepted events with an assignment id whose time cannot be read (not written)."""
    df = with_data(accepted)
    return (df.where(has_assignment() & parse_instant("utc_date_time").isNull())
              .select("topic", "partition", "offset", "trace_id", "utc_date_time",
                      F.lit("bad_time").alias("reason")))


def status_change_records(accepted: DataFrame) -> DataFrame:
    """Status-change events (type containing ``.xn.status.``) as flat records."""
    df = with_data(accepted).where(F.col("event_type").contains(".xn.status."))
    d = F.col("d")
    orig = d["originalAssignmentId"]
    return df.select(
        "trace_id",
        d["assignmentId"].alias("assignment_id"),
        orig.alias("original_assignment_id"),
        F.col("event_subtype").alias("status"),
        parse_instant("utc_date_time").alias("event_time"),
        d["carrierId"].alias("carrier_id"),
        d["senderReviewerName"].alias("sender_reviewer_name"),
        d["senderReviewerEmail"].alias("sender_reviewer_email"),
        d["carrierReviewerName"].alias("carrier_reviewer_name"),
        d["carrierReviewerEmail"].alias("carrier_reviewer_email"),
        d["description"].alias("description"),
        ((F.coalesce(orig, F.lit("")) != F.lit(""))
         & ~orig.eqNullSafe(d["assignmentId"])).alias("is_reassignment"),
    )


def assignment_notes(accepted: DataFrame) -> DataFrame:
    """Note-added events as note records."""
    df = with_data(accepted).where(F.col("event_subtype") == "assignmentNoteAdded")
    d = F.col("d")
    return df.select(
        "trace_id",
        d["assignmentId"].alias("assignment_id"),
        d["note"].alias("note"),
        d["author"].alias("author"),
        parse_instant(d["dateTime"]).alias("note_time"),
        d["adm"]["coverageLoss"]["claimNumber"].alias("claim_number"),
    )


def dead_letters(parsed: DataFrame) -> DataFrame:
    """Rejected messages wrapped for a dead-letter table."""
    key_text = F.col("key").cast("string")
    return parsed.where(F.col("reject_reason").isNotNull()).select(
        "topic", "partition", "offset",
        F.col("timestamp").alias("arrival_ts"),
        F.coalesce(key_text, F.concat(F.lit("dlq-"), F.col("offset").cast("string"))).alias("key"),
        F.col("value_text").alias("value"),
        "headers",
        F.col("reject_reason").alias("error"),
    )


# ---------------------------------------------------------------- jobs over a table root


def status_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_messages(spark, root, STATUS_LOG)


def accepted_status_events(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """The stored events of the status log under ``root``, brought up to date first."""
    return current_events(spark, root, STATUS_FEED, table)


def status_event_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Accepted status events, one per surviving message."""
    acc = accepted_status_events(spark, root)
    return acc.select(
        "partition", "offset", F.col("timestamp").alias("arrival_ts"), "trace_id",
        "event_type", "event_subtype", "version", "utc_date_time", "data_json")


def status_event_table(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """The flattened status event table over the whole log, stored by ``event_date``."""
    return flatten_status_events(accepted_status_events(spark, root, table))


def status_change_feed(spark: SparkSession, root: str) -> DataFrame:
    return status_change_records(accepted_status_events(spark, root))


def assignment_note_feed(spark: SparkSession, root: str) -> DataFrame:
    return assignment_notes(accepted_status_events(spark, root))


def dedup_first_in_batch(spark: SparkSession, root: str) -> DataFrame:
    """First occurrence of each trace id within each UTC arrival day."""
    from claimflow.operators.dedup import first_per_key

    ev = (valid_status_events(status_messages(spark, root))
          .select("partition", "offset", "trace_id", "timestamp")
          .withColumn("day", F.to_date("timestamp")))
    first = first_per_key(ev, ["day", "trace_id"], ARRIVAL_ORDER)
    return first.select("partition", "offset", "trace_id", "day")


def ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival day: processed, rejected, duplicates (same day / earlier) and accepted.

    Law: processed = rejected + duplicate_in_batch + duplicate_prior + accepted.
    """
    assignment = F.from_json("data_json", "assignmentId string")["assignmentId"]
    # The log is parsed once, into the few columns that are counted.
    parsed = materialize(parse_status_messages(status_messages(spark, root)).select(
        "partition", "offset", "timestamp", "trace_id", "reject_reason", F.to_date("timestamp").alias("day"),
        (F.coalesce(assignment, F.lit("")) == "").alias("unassigned")), "parsed")
    valid = parsed.where(F.col("reject_reason").isNull())
    labeled = ttl_label(valid, "trace_id", "timestamp", ["partition", "offset"])
    per_valid = labeled.groupBy("day").agg(
        F.count_if(~F.col("ttl_accepted") & (F.to_date("ttl_accepted_ts") == F.col("day")))
        .alias("duplicate_in_batch"),
        F.count_if(~F.col("ttl_accepted") & (F.to_date("ttl_accepted_ts") < F.col("day")))
        .alias("duplicate_prior"),
        F.count_if(F.col("ttl_accepted")).alias("accepted"),
        F.count_if(F.col("ttl_accepted") & F.col("unassigned")).alias("skipped"),
    )
    per_all = parsed.groupBy("day").agg(
        F.count(F.lit(1)).alias("processed"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"))
    out = per_all.join(per_valid, "day", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "day", "processed", "rejected",
        *[F.coalesce(c, zero).alias(c) for c in
          ["duplicate_in_batch", "duplicate_prior", "accepted", "skipped"]])


def seen_key_ledger(spark: SparkSession, root: str, ttl_seconds: int = DAY_SECONDS,
                    ledger: DataFrame | None = None) -> DataFrame:
    """Verdict per parsed message against a seen-key ledger with a TTL.

    A message is ``new`` when no live ledger entry (age below ``ttl``) holds its trace id; the
    ledger then stores its arrival. This is the TTL rule, so the ``new`` set equals the accepted
    set of the ingest. ``ledger`` (``trace_id, seen_at``) seeds the state from an earlier run.
    """
    valid = valid_status_events(status_messages(spark, root)).select(
        "partition", "offset", "trace_id", "timestamp")
    if ledger is None:  # the ledger of the stored events holds the same decisions
        new = accepted_status_events(spark, root).select("partition", "offset", F.lit("new").alias("verdict"))
        return valid.join(new, ["partition", "offset"], "left").select(
            "partition", "offset", "trace_id", F.coalesce("verdict", F.lit("seen")).alias("verdict"))
    seed = ledger.select("trace_id", F.col("seen_at").alias("timestamp"),
                         F.lit(-1).cast("int").alias("partition"),
                         F.lit(-1).cast("bigint").alias("offset"))
    valid = valid.unionByName(seed)
    lab = ttl_label(valid, "trace_id", "timestamp", ["partition", "offset"], ttl_seconds)
    return lab.where(F.col("offset") >= 0).select(
        "partition", "offset", "trace_id",
        F.when(F.col("ttl_accepted"), F.lit("new")).otherwise(F.lit("seen")).alias("verdict"))


def ledger_after(spark: SparkSession, root: str, as_of, ttl_seconds: int = DAY_SECONDS,
                 ledger: DataFrame | None = None) -> DataFrame:
    """The ledger state after a run: the latest accepted arrival per key that is still live
    at ``as_of`` (entries aged ``>= ttl`` are expired and removed)."""
    valid = valid_status_events(status_messages(spark, root)).select(
        "partition", "offset", "trace_id", "timestamp")
    if ledger is not None:
        valid = valid.unionByName(ledger.select(
            "trace_id", F.col("seen_at").alias("timestamp"),
            F.lit(-1).cast("int").alias("partition"), F.lit(-1).cast("bigint").alias("offset")))
    acc = ttl_accepted(valid, "trace_id", "timestamp", ["partition", "offset"], ttl_seconds)
    ttl = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(ttl_seconds))
    live = acc.groupBy("trace_id").agg(F.max("timestamp").alias("seen_at"))
    return live.where(F.lit(as_of).cast("timestamp") < F.col("seen_at") + ttl)


def message_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """Dead-letter rows for rejected messages of both feeds."""
    from claimflow.plans.project_feed import PROJECT_LOG, parse_project_messages

    status = dead_letters(parse_status_messages(status_messages(spark, root)))
    project = dead_letters(parse_project_messages(read_messages(spark, root, PROJECT_LOG)))
    return status.unionByName(project)
