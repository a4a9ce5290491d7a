"""The inventory of stored project media, kept current from the log of transfer results.

A stored row holds the first completed result of its media file and the latest one, each with its
place in the log. Both merge with further results in any order, so it makes no difference whether
the log is read at once, in pieces or again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimflow.functions.text import strip
from claimflow.operators.materialize import materialize
from claimflow.operators.upsert import read_current, upsert
from claimflow.plans.status_feed import dead_letters, parse_object
from claimflow.session import scratch_path
from claimflow.sources.messages import distinct_messages, read_messages

RESULT_LOG, RESULT_TOPIC = "result_messages", "project-results"
STATUSES = ("completed", "failed", "failed_permanent")
# Text that a valid result must have besides its trace id and status.
REQUIRED = ("media_id", "project_id", "download_url", "blob_path")
PLACE = ("timestamp", "partition", "offset")


def parse_transfer_results(messages: DataFrame) -> DataFrame:
    """Transfer results with their fields and ``reject_reason`` (NULL if valid), one per message."""
    text = F.col("value").cast("string")
    whole = parse_object(text, T.StructType([T.StructField("status", T.StringType())]))
    rows = distinct_messages(messages.where(F.col("topic") == RESULT_TOPIC)).select(
        "*", text.alias("value_text"), F.when(whole.isNotNull(), F.try_parse_json(text)).alias("v"))

    def field(name: str, kind: str = "string"):
        return F.try_variant_get("v", f"$.{name}", kind)

    def text_field(name: str):
        is_text = F.schema_of_variant(field(name, "variant")) == "STRING"
        return F.when(is_text, field(name))

    rows = rows.select("*", *[strip(text_field(c)).alias(c) for c in REQUIRED], text_field("trace_id").alias("trace_id"),
                       text_field("status").alias("status"), field("file_name").alias("file_name"),
                       field("file_type").alias("file_type"), field("bytes_uploaded", "bigint").alias("bytes"))
    reason = F.when(F.col("v").isNull(), F.lit("invalid_json"))
    for c in (*REQUIRED, "trace_id"):
        reason = reason.when(F.coalesce(F.col(c), F.lit("")) == "", F.lit(f"missing_{c}"))
    reason = reason.when(~F.coalesce(F.col("status").isin(*STATUSES), F.lit(False)), F.lit("unknown_status"))
    return rows.withColumn("reject_reason", reason).drop("v")


def stored_media(results: DataFrame) -> DataFrame:
    """Per media id the ``first`` and the ``latest`` of its completed ``results``."""
    values = ["project_id", F.coalesce("file_name", F.lit("")).alias("file_name"),
              F.coalesce("file_type", F.lit("")).alias("file_type"), "blob_path",
              F.coalesce("bytes", F.lit(0)).alias("bytes"), "trace_id"]
    done = results.where("reject_reason is null and status = 'completed'")
    return done.groupBy("media_id").agg(F.min(F.struct(*PLACE)).alias("first"),
                                        F.max(F.struct(*PLACE, *values)).alias("latest"))


def update_inventory(messages: DataFrame, table: str) -> None:
    """Bring the inventory under ``table`` up to date with result ``messages``.

    Invalid results go to ``<table>/dead_letters``, once for each place in the log.
    """
    spark = messages.sparkSession
    results = materialize(parse_transfer_results(messages), "results")
    upsert(spark, f"{table}/media", stored_media(results), ["media_id"],
           combine={"first": "least(t.first, s.first)", "latest": "greatest(t.latest, s.latest)"})
    upsert(spark, f"{table}/dead_letters", dead_letters(results), ["topic", "partition", "offset"])


def inventory(spark: SparkSession, table: str) -> DataFrame:
    """The stored media files, one row each."""
    stored = read_current(spark, f"{table}/media")
    if stored is None:
        stored = stored_media(parse_transfer_results(spark.createDataFrame([], "topic string, partition int, offset long, "
                                                                           "timestamp timestamp, value binary")))
    return stored.select("media_id", *[f"latest.{c}" for c in ("project_id", "file_name", "file_type", "blob_path",
                                                               "bytes", "trace_id")],
                         F.col("first.timestamp").alias("created_at"), F.col("latest.timestamp").alias("updated_at"))


def project_attachment_inventory(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """The inventory after reading the result log under ``root``."""
    table = table or scratch_path(spark, "media-inventory")
    update_inventory(read_messages(spark, root, RESULT_LOG), table)
    return inventory(spark, table)
