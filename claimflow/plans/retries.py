"""Delayed retries: releasing due retry messages, refreshing expired links and packaging failed
rows for a later write.

All three are relational: header lookups and ``CASE`` chains for the release, a join to the
media table for fresh links, and running totals over sorted parts to cut failed rows into equal-count
chunks under a byte limit (each chunk is bounded by that limit, so its rows may be gathered).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.functions.text import parse_instant, strip
from claimflow.operators.materialize import materialize
from claimflow.operators.numbering import number_rows
from claimflow.operators.upsert import next_version, versions
from claimflow.plans.defaults import AS_OF
from claimflow.session import scratch_path
from claimflow.sources.messages import distinct_messages, header_value, read_messages

KNOWN_TARGETS = ("enrichment-pending", "downloads-pending", "uploads-pending", "entity-writes")
MAX_RETRIES = 4
LINK_FAILURE_MARKERS = ("403", "forbidden", "expired", "access denied", "unauthorized")
MAX_ENVELOPE_BYTES = 900_000


# --------------------------------------------------------------------- retry release


def release_retries(messages: DataFrame, as_of, targets=KNOWN_TARGETS,
                    max_retries: int = MAX_RETRIES) -> DataFrame:
    """Outcome of every delayed-retry message at ``as_of``: ``due``, ``waiting`` or ``dead``.

    Checks in order: a missing ``scheduled_retry_time``, ``target_topic`` or ``retry_count``
    header, a count that is not an integer, a count above ``max_retries``, a time that is not
    an ISO instant (all dead); a time after ``as_of`` (waiting); an unknown target (dead).
    """
    msgs = distinct_messages(messages)
    h = {n: header_value("headers", n) for n in
         ("trace_id", "retry_count", "scheduled_retry_time", "target_topic")}
    df = msgs.select("topic", "partition", "offset", "key", "value",
                     *[v.alias(f"h_{n}") for n, v in h.items()])
    count_text = strip("h_retry_count")
    count = F.when(count_text.rlike(r"^[+-]?\d+$"), count_text.try_cast("int"))
    at = parse_instant(strip("h_scheduled_retry_time"))
    missing = F.lit(False)
    for n in ("scheduled_retry_time", "target_topic", "retry_count"):
        missing = missing | F.col(f"h_{n}").isNull() | (strip(f"h_{n}") == F.lit(""))
    now = F.lit(as_of).cast("timestamp")
    reason = (F.when(missing, F.lit("missing_header"))
              .when(count.isNull(), F.lit("bad_count"))
              .when(count > max_retries, F.lit("exhausted"))
              .when(at.isNull(), F.lit("bad_time"))
              .when(at > now, F.lit("waiting"))
              .when(~F.col("h_target_topic").isin(*targets), F.lit("unknown_target")))
    df = df.withColumn("_reason", reason)
    outcome = (F.when(F.col("_reason").isNull(), F.lit("due"))
               .when(F.col("_reason") == "waiting", F.lit("waiting"))
               .otherwise(F.lit("dead")))
    return df.select(
        "topic", "partition", "offset", F.col("h_trace_id").alias("trace_id"),
        outcome.alias("outcome"),
        F.when(F.col("_reason") != "waiting", F.col("_reason")).alias("reason"),
        F.col("h_target_topic").alias("target_topic"), count.alias("retry_count"),
        at.alias("scheduled_at"), "key", "value")


def redeliveries(released: DataFrame, already_released: DataFrame | None = None) -> DataFrame:
    """Due messages to publish to their target, key and body unchanged.

    ``already_released`` (topic, partition, offset) holds messages released by earlier runs;
    they are not released again.
    """
    due = released.where(F.col("outcome") == "due")
    if already_released is not None:
        due = due.join(already_released.select("topic", "partition", "offset"),
                       ["topic", "partition", "offset"], "left_anti")
    return due.select(F.col("target_topic").alias("topic"), "key", "value",
                      F.col("topic").alias("source_topic"), F.col("partition").alias("source_partition"),
                      F.col("offset").alias("source_offset"))


def publish_due(released: DataFrame, out: str) -> int:
    """Publish due messages that no earlier call has published; returns how many.

    Each call adds one folder ``<out>/version=<n>`` of messages. What the complete folders hold is
    released, so a call that stops midway has released nothing and the next one does it all.
    """
    spark = released.sparkSession
    done = [f"{out}/version={n}" for n in versions(spark, out)]
    before = spark.read.parquet(*done).select(
        F.col("source_topic").alias("topic"), F.col("source_partition").alias("partition"),
        F.col("source_offset").alias("offset")) if done else None
    due = materialize(redeliveries(released, before), "due-retries")
    published = due.count()
    if published:
        due.write.parquet(f"{out}/version={next_version(spark, out)}")
    return published


def due_retry_release(spark: SparkSession, root: str, as_of=AS_OF, targets=KNOWN_TARGETS,
                      max_retries: int = MAX_RETRIES, published: str | None = None) -> DataFrame:
    """The outcome of every delayed retry; due ones are published under ``published``."""
    out = release_retries(read_messages(spark, root, "retry_messages"), as_of, targets,
                          max_retries)
    publish_due(out, published or scratch_path(spark, "published-retries"))
    return out.select("partition", "offset", "trace_id", "outcome", "reason", "target_topic",
                      "retry_count", "scheduled_at")


# ---------------------------------------------------------------------- link refresh


def link_file_name(url):
    """Last path segment of a link, before any ``?``."""
    return F.substring_index(F.substring_index(url, "?", 1), "/", -1)


def _two_links(links: DataFrame, keys: list[str]) -> DataFrame:
    """The two different links with the smallest media ids for each of ``keys``.

    One of them always differs from a link that failed, so no other is needed to replace it.
    """
    order = Window.partitionBy(*keys).orderBy("_mid", "_link")
    return (links.groupBy(*keys, "_link").agg(F.min("_mid").alias("_mid"))
            .withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= 2).drop("_place"))


def refresh_links(failures: DataFrame, media: DataFrame, tasks: DataFrame) -> DataFrame:
    """Fresh links for retryable failures caused by expired or forbidden links.

    ``failures`` has media_id, route, error_category, error_message, attachment_url and
    assignment_id. A fresh link is a media ``full_download_link`` different from the failed
    URL with the same file name, in the assignment's project when that is known. Failures
    without one are dead-lettered. Each failure meets at most two links, however many media
    share its file name.
    """
    msg = F.lower(F.coalesce(F.col("error_message"), F.lit("")))
    hit = F.lit(False)
    for m in LINK_FAILURE_MARKERS:
        hit = hit | msg.contains(m)
    cand = failures.where(((F.col("route") == "retry") | (F.col("error_category") == "unknown"))
                          & hit)
    project = tasks.select(F.col("assignment_id").alias("_aid"),
                           F.col("project_id").alias("_project"))
    cand = (cand.withColumn("_aid", F.col("assignment_id").try_cast("bigint"))
            .join(project, "_aid", "left")
            .select("media_id", "attachment_url", "_project",
                    link_file_name(F.col("attachment_url")).alias("_name")))
    links = media.where(F.col("full_download_link").isNotNull()).select(
        F.col("project_id").alias("_project"), F.col("media_id").alias("_mid"),
        F.col("full_download_link").alias("_link"),
        link_file_name(F.col("full_download_link")).alias("_name"))
    of_project = materialize(_two_links(links, ["_project", "_name"]), "links")
    matched = (cand.where(F.col("_project").isNotNull()).join(of_project, ["_project", "_name"], "left")
               .unionByName(cand.where(F.col("_project").isNull())
                            .join(_two_links(of_project, ["_name"]), "_name", "left")))
    best = matched.groupBy("media_id").agg(
        F.min(F.when(F.col("_link") != F.col("attachment_url"), F.struct("_mid", "_link"))).alias("_b"))
    new_url = F.col("_b")["_link"]
    return best.select("media_id", F.when(new_url.isNotNull(), F.lit("refreshed"))
                       .otherwise(F.lit("dead_letter")).alias("outcome"),
                       new_url.alias("new_url"))


def expired_link_refresh(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    from claimflow.plans.attachments import (latest_open_failures, route_failures,
                                             transfer_outcomes)
    from claimflow.plans.entities import media_table, tasks_table

    outcomes = transfer_outcomes(spark, root)
    latest = latest_open_failures(outcomes)
    routed = route_failures(latest, as_of).select("media_id", "route", "error_category",
                                                  "error_message")
    where = outcomes.select("media_id", "created_at", "retry_count", "attachment_url",
                            "assignment_id")
    ctx = latest.select("media_id", "created_at", "retry_count").join(
        where, ["media_id", "created_at", "retry_count"]).groupBy("media_id").agg(
        F.first("attachment_url").alias("attachment_url"),
        F.first("assignment_id").alias("assignment_id"))
    return refresh_links(routed.join(ctx, "media_id"), media_table(spark, root),
                         tasks_table(spark, root))


# -------------------------------------------------------------------- failed packages


def package_failed_rows(rows: DataFrame, batch_col: str, order: list[str],
                        max_bytes: int = MAX_ENVELOPE_BYTES) -> DataFrame:
    """Envelopes of failed rows per batch.

    A batch whose JSON rows total more than ``max_bytes`` is cut into chunks of equal row count,
    as many rows as fit if all were as large as the largest, named ``{batch}_chunk_{i}of{n}``; a smaller batch is one
    envelope named after the batch. A single row larger than ``max_bytes`` cannot be sent:
    it gets its own envelope with status ``oversized``. Batches may be of any size.
    """
    payload = F.to_json(F.struct(*[F.col(c) for c in rows.columns if c != batch_col]))
    df = rows.select(F.col(batch_col).alias("batch_id"), *order, payload.alias("row_json"))
    df = materialize(df.withColumn("row_bytes", F.octet_length("row_json")), "failed-rows")
    big = df.where(F.col("row_bytes") > max_bytes)
    ok = df.where(F.col("row_bytes") <= max_bytes)
    totals = ok.groupBy("batch_id").agg(
        F.sum("row_bytes").alias("_total"), F.count("*").alias("_count"),
        F.floor(F.lit(max_bytes) / F.max("row_bytes")).alias("_fit"))
    n = F.when(F.col("_total") > max_bytes, F.ceil(F.col("_count") / F.col("_fit"))
               ).otherwise(F.lit(1))
    ok = number_rows(ok, "batch_id", order).join(totals, "batch_id").withColumn("_n", n.cast("int")).withColumn(
        "_chunk", (F.floor((F.col("_rn") - 1) * F.col("_n") / F.col("_count")) + 1).cast("int"))
    name = F.when(F.col("_n") > 1, F.concat(F.col("batch_id"), F.lit("_chunk_"),
                                            F.col("_chunk").cast("string"), F.lit("of"),
                                            F.col("_n").cast("string"))).otherwise(F.col("batch_id"))
    envelopes = ok.groupBy("batch_id", name.alias("envelope"), "_chunk", "_n").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("row_bytes").alias("bytes"),
        F.sort_array(F.collect_list(F.struct("_rn", "row_json"))).alias("_rows"))
    good = envelopes.select("batch_id", "envelope", F.col("_chunk").alias("chunk"),
                            F.col("_n").alias("chunks"), "rows", "bytes",
                            F.lit("ok").alias("status"),
                            F.transform("_rows", lambda r: r["row_json"]).alias("payload"))
    bad = big.select("batch_id", F.concat(F.col("batch_id"), F.lit("_oversized")).alias("envelope"),
                     F.lit(1).alias("chunk"), F.lit(1).alias("chunks"),
                     F.lit(1).cast("bigint").alias("rows"), F.col("row_bytes").cast("bigint")
                     .alias("bytes"), F.lit("oversized").alias("status"),
                     F.array("row_json").alias("payload"))
    return good.unionByName(bad)


def failed_batch_packages(spark: SparkSession, root: str,
                          max_bytes: int = MAX_ENVELOPE_BYTES) -> DataFrame:
    """Failed transfer attempts packaged into envelopes under ``max_bytes``; a batch is a UTC hour."""
    from claimflow.plans.attachments import transfer_outcomes

    failed = transfer_outcomes(spark, root).where(
        F.col("status").isin("failed", "failed_permanent"))
    failed = failed.withColumn("batch", F.concat(F.lit("failed-"),
                                                 F.date_format("created_at", "yyyy-MM-dd'T'HH")))
    return package_failed_rows(failed, "batch", ["created_at", "media_id", "retry_count"],
                               max_bytes)
