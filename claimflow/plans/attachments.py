"""Attachments: URL audits, transfer tasks, screening, verification, inventory and failures.

Status events carry attachment URLs. Each becomes a transfer task with a stable media id and
a storage path (``fan_out_attachments``); tasks are screened before any download
(``screen_transfers``); download attempts get an outcome (``verify_transfers``); completed
ones are appended to the inventory and permanent failures are upserted on media id; retryable
ones are routed to the delayed-retry stream (``route_failures``).

Every rule is a native column expression over the rows it judges; the only shuffles are the
``distinct`` of audited values and the per-media-id choices of the latest attempt, both of
which aggregate map-side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions import errors as E
from claimflow.functions import urls as U
from claimflow.functions.ids import MEDIA_ID_NAMESPACE, uuid5
from claimflow.functions.text import parse_instant, strip
from claimflow.operators.dedup import first_per_key
from claimflow.operators.materialize import materialize
from claimflow.operators.upsert import upserted
from claimflow.plans.defaults import AS_OF
from claimflow.plans.status_feed import accepted_status_events, has_assignment, with_data
from claimflow.session import scratch_path
from claimflow.sources.tables import read_table

TRANSFER_SUBTYPES = ("documentsReceived", "firstNoticeOfLossReceived", "estimatePackageReceived")
RETRY_DELAYS = (300, 600, 1200, 2400)
TRANSFER_TIMEOUT_SECONDS = 60


# ------------------------------------------------------------------------ URL audits


def status_attachment_items(spark: SparkSession, root: str) -> DataFrame:
    """Every attachment item (exact text) of accepted status events, as often as it occurs."""
    acc = accepted_status_events(spark, root)
    return with_data(acc).select(F.explode("d.attachments").alias("url"))


def status_attachment_urls(spark: SparkSession, root: str) -> DataFrame:
    """Distinct attachment items of accepted status events."""
    return status_attachment_items(spark, root).distinct()


def audit_urls(urls: DataFrame, url_col: str = "url",
               allowed_hosts=U.DEFAULT_ALLOWED_HOSTS) -> DataFrame:
    """Verdict per URL: host, ``allowed`` and the first failed rule as ``reason``."""
    df = U.with_url_audit(urls, url_col, allowed_hosts, reason="reason", host="host")
    return df.select(F.col(url_col).alias("url"), "host", F.col("reason").isNull().alias("allowed"),
                     "reason")


def url_audit(spark: SparkSession, root: str,
              allowed_hosts=U.DEFAULT_ALLOWED_HOSTS) -> DataFrame:
    """Every distinct attachment URL of the status feed with its download-policy verdict."""
    return audit_urls(status_attachment_urls(spark, root), "url", allowed_hosts)


def link_expiry_of(urls: DataFrame, as_of, url_col: str = "url") -> DataFrame:
    df = U.with_link_expiry(urls.select(F.col(url_col).alias("url")), "url", as_of)
    return df.select("url", *U.EXPIRY_COLUMNS)


def link_expiry_audit(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Signed-link expiry of status attachments and media download links at ``as_of``."""
    from claimflow.plans.entities import media_table

    media = media_table(spark, root).select(F.col("full_download_link").alias("url"))
    # The links of both sources are made distinct together, so that each moves once.
    urls = (status_attachment_items(spark, root).unionByName(media)
            .where(F.col("url").isNotNull()).distinct())
    return link_expiry_of(urls, as_of)


def transfer_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Download attempts; exact repeated rows count once."""
    return read_table(spark, root, "transfer_attempts").distinct()


def file_type_audit(spark: SparkSession, root: str) -> DataFrame:
    """Extension and content type of each attempted file against the allowed sets."""
    pairs = read_table(spark, root, "transfer_attempts",
                       ["attachment_url", "content_type"]).distinct()
    reason = U.file_type_reason("attachment_url", "content_type")
    return pairs.select("attachment_url", "content_type",
                        U.file_extension("attachment_url").alias("extension"),
                        reason.isNull().alias("allowed"), reason.alias("reason"))


def url_redaction(spark: SparkSession, root: str) -> DataFrame:
    """Attempted URLs with the values of sensitive query parameters masked."""
    urls = read_table(spark, root, "transfer_attempts", ["attachment_url"]).distinct()
    return urls.select("attachment_url", U.redact_url("attachment_url").alias("redacted_url"))


# --------------------------------------------------------------------- transfer tasks


def attachment_candidates(accepted: DataFrame,
                          allowed_hosts=U.DEFAULT_ALLOWED_HOSTS) -> DataFrame:
    """One row per non-empty attachment item of transfer-bearing events, with the first URL
    policy rule it fails (``_reason``, NULL when it passes).

    ``position`` is the 0-based index among all items of the event. The policy verdict is
    computed per array item before the explode: a filter on it then stays above the
    generator instead of being pushed below the projection that computes it, so the URL rules
    run once per item.
    """
    ev = (with_data(accepted)
          .where(has_assignment() & F.col("event_subtype").isin(*TRANSFER_SUBTYPES)))
    decoded = F.transform(F.col("d")["attachments"], lambda u: F.coalesce(
        U.percent_decode(U.last_segment(strip(u))), U.last_segment(strip(u))))
    reinspection = (F.col("event_subtype") == "estimatePackageReceived") & F.exists(
        decoded, lambda n: F.upper(n).endswith("REINSPECTION_FORM.XML"))
    # Item -> trimmed URL -> host and scheme -> verdict, one array step at a time so that
    # each part is computed once per item.
    trimmed = F.transform(F.col("d")["attachments"],
                          lambda u: F.struct(u.alias("url"), strip(u).alias("u")))
    parts = F.transform(trimmed, lambda x: F.struct(
        x["url"].alias("url"), x["u"].alias("u"), U.url_host(x["u"]).alias("host"),
        U.url_scheme(x["u"]).alias("scheme")))
    audited = F.transform(parts, lambda x: F.struct(
        x["url"].alias("url"),
        U.audit_reason_of(x["u"], x["host"], x["scheme"], allowed_hosts).alias("reason")))
    ev = ev.select(
        "trace_id", F.col("event_subtype").alias("status_subtype"),
        F.col("d")["assignmentId"].alias("assignment_id"),
        F.col("d")["estimateVersion"].alias("estimate_version"),
        F.coalesce(reinspection, F.lit(False)).alias("is_reinspection"),
        parse_instant("utc_date_time").alias("original_timestamp"),
        F.posexplode(audited).alias("position", "_item"))
    return (ev.select("*", F.col("_item")["url"].alias("attachment_url"),
                      F.col("_item")["reason"].alias("_reason")).drop("_item")
            .where(F.col("attachment_url").isNotNull() & (F.col("attachment_url") != F.lit(""))))


def plan_tasks(cands: DataFrame, namespace=MEDIA_ID_NAMESPACE) -> DataFrame:
    """Media id, file type and storage path of each candidate.

    Path: ``{subtype}/{assignment}/{trace}/{assignment}_{infix}{name}`` where the infix is
    ``FNOL_`` for loss notices and ``{version or unknown}_`` for estimate packages; the
    extension is lower case in the path, upper case in ``file_type`` and ``UNKNOWN`` if none.
    """
    url = F.col("attachment_url")
    name = F.coalesce(U.percent_decode(U.last_segment(strip(url))), U.last_segment(strip(url)))
    df = cands.withColumn("_n", name)
    has_dot = F.col("_n").contains(".")
    ext = F.substring_index(F.col("_n"), ".", -1)
    stem = F.expr("substring(_n, 1, length(_n) - length(substring_index(_n, '.', -1)) - 1)")
    file_type = F.when(has_dot, F.upper(ext)).otherwise(F.lit("UNKNOWN"))
    base = F.when(has_dot & (ext != F.lit("")), F.concat(stem, F.lit("."), F.lower(ext))
                  ).when(has_dot, stem
                  ).otherwise(F.when(F.col("_n") != F.lit(""), F.col("_n")).otherwise(F.lit("unknown")))
    sub = F.col("status_subtype")
    infix = (F.when(sub == "firstNoticeOfLossReceived", F.lit("FNOL_"))
             .when(sub == "estimatePackageReceived",
                   F.concat(F.coalesce(F.when(F.col("estimate_version") != F.lit(""),
                                              F.col("estimate_version")), F.lit("unknown")),
                            F.lit("_")))
             .otherwise(F.lit("")))
    path = F.concat_ws("/", sub, F.col("assignment_id"), F.col("trace_id"),
                       F.concat(F.col("assignment_id"), F.lit("_"), infix, base))
    return df.select(
        "trace_id", F.col("position").cast("int").alias("position"),
        uuid5(namespace, F.concat_ws(":", F.col("trace_id"), url)).alias("media_id"),
        "attachment_url", path.alias("blob_path"), "status_subtype",
        file_type.alias("file_type"), "assignment_id", "estimate_version", "is_reinspection",
        F.lit(0).alias("retry_count"), "original_timestamp",
        *(["_reason"] if "_reason" in cands.columns else []))


def fan_out_attachments(accepted: DataFrame, allowed_hosts=U.DEFAULT_ALLOWED_HOSTS,
                        namespace=MEDIA_ID_NAMESPACE) -> tuple[DataFrame, DataFrame]:
    """(tasks, url failures): URLs failing the policy become permanent failures, not tasks."""
    planned = plan_tasks(attachment_candidates(accepted, allowed_hosts), namespace)
    tasks = planned.where(F.col("_reason").isNull()).drop("_reason")
    failures = planned.where(F.col("_reason").isNotNull()).select(
        "trace_id", "position", "media_id", "attachment_url", "status_subtype", "assignment_id",
        F.lit("failed_permanent").alias("status"), F.lit(E.PERMANENT).alias("error_category"),
        F.concat(F.lit("url_policy:"), F.col("_reason")).alias("reason"))
    return tasks, failures


def attachment_fan_out(spark: SparkSession, root: str,
                       allowed_hosts=U.DEFAULT_ALLOWED_HOSTS) -> DataFrame:
    """Transfer tasks for every permitted attachment URL of accepted status events."""
    tasks, _ = fan_out_attachments(accepted_status_events(spark, root), allowed_hosts)
    return tasks


def attachment_url_failures(spark: SparkSession, root: str,
                            allowed_hosts=U.DEFAULT_ALLOWED_HOSTS) -> DataFrame:
    """Attachment items refused by the URL policy, as permanent transfer failures."""
    _, failures = fan_out_attachments(accepted_status_events(spark, root), allowed_hosts)
    return failures


def screened_tasks(tasks: DataFrame, as_of, allowed_hosts=U.DEFAULT_ALLOWED_HOSTS,
                   timeout_seconds: int = TRANSFER_TIMEOUT_SECONDS) -> DataFrame:
    """``tasks`` with their ``verdict`` before download and its ``reason``; the first failing check wins.

    URL policy, an expired S3 signed link and a disallowed extension are permanent; a service
    link expiring within the transfer timeout is transient (it can be refreshed).
    """
    now = F.lit(as_of).cast("timestamp")
    df = U.with_url_audit(tasks, "attachment_url", allowed_hosts, reason="_url", host="_host")
    df = U.with_link_expiry(df, "attachment_url", as_of)
    ext = U.file_extension(strip("attachment_url"))
    expiring = ((F.col("kind") == "service") & F.col("expires_at").isNotNull() & ~F.col("expired")
                & (F.timestamp_add("SECOND", F.lit(timeout_seconds), now) >= F.col("expires_at")))
    reason = (F.when(F.col("_url").isNotNull(), F.lit("url_policy"))
              .when((F.col("kind") == "s3") & F.col("expired"), F.lit("expired_link"))
              .when(ext.isNull() | ~ext.isin(*U.ALLOWED_EXTENSIONS), F.lit("file_type"))
              .when(expiring, F.lit("expiring_link")))
    df = df.withColumn("reason", reason)
    verdict = (F.when(F.col("reason").isNull(), F.lit("ok"))
               .when(F.col("reason") == "expiring_link", F.lit("transient"))
               .otherwise(F.lit("permanent")))
    return df.select(*tasks.columns, verdict.alias("verdict"), "reason")


def screen_transfers(tasks: DataFrame, as_of, allowed_hosts=U.DEFAULT_ALLOWED_HOSTS,
                     timeout_seconds: int = TRANSFER_TIMEOUT_SECONDS) -> DataFrame:
    """Verdict and reason per task (see ``screened_tasks``), without its other columns."""
    return screened_tasks(tasks.select("trace_id", "position", "media_id", "attachment_url"), as_of,
                          allowed_hosts, timeout_seconds).drop("attachment_url")


def transfer_screening(spark: SparkSession, root: str, as_of=AS_OF,
                       allowed_hosts=U.DEFAULT_ALLOWED_HOSTS,
                       timeout_seconds: int = TRANSFER_TIMEOUT_SECONDS) -> DataFrame:
    return screen_transfers(attachment_fan_out(spark, root, allowed_hosts), as_of,
                            allowed_hosts, timeout_seconds)


# ----------------------------------------------------------------- transfer outcomes


def verify_transfers(attempts: DataFrame) -> DataFrame:
    """Outcome of each attempt: ``completed``, ``failed`` (retryable) or ``failed_permanent``.

    A 200 response is checked for zero bytes, a size mismatch and a refused content type
    (all transient). Other responses take the general HTTP category; status 0 is a refusal
    before sending (permanent); no status falls back to the error-text rules.
    """
    s = F.col("http_status")
    got = F.col("bytes_downloaded")
    expected = F.col("content_length")
    ct_bad = (F.col("content_type").isNotNull()
              & U.file_type_reason("attachment_url", "content_type").isNotNull())
    ok_reason = (F.when(got.isNull() | (got == 0), F.lit("zero_bytes"))
                 .when(expected.isNotNull() & (expected != 0) & (expected != got),
                       F.lit("size_mismatch"))
                 .when(ct_bad, F.lit("content_type")))
    fail_cat = (F.when(s >= 100, E.http_general_category(s))
                .when(s == 0, F.lit(E.PERMANENT))
                .otherwise(E.classify_error("error_type", "error_message")))
    category = F.when(s == 200, F.when(ok_reason.isNotNull(), F.lit(E.TRANSIENT))
                      ).otherwise(fail_cat)
    status = (F.when((s == 200) & ok_reason.isNull(), F.lit("completed"))
              .when(category == E.PERMANENT, F.lit("failed_permanent"))
              .otherwise(F.lit("failed")))
    reason = F.when(s == 200, ok_reason).otherwise(F.col("error_type"))
    return attempts.select("*", status.alias("status"), category.alias("error_category"),
                           reason.alias("reason"))


def transfer_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct attempt with its outcome columns."""
    return verify_transfers(transfer_attempts(spark, root))


def transfer_verification(spark: SparkSession, root: str) -> DataFrame:
    return transfer_outcomes(spark, root).select(
        "media_id", "retry_count", "created_at", "trace_id", "status", "error_category", "reason")


def http_failure_classes(spark: SparkSession, root: str) -> DataFrame:
    """Each HTTP status seen in the attempt and lookup tables under both profiles."""
    codes = None
    for t in ("transfer_attempts", "project_docs", "task_docs", "media_docs", "video_docs"):
        c = read_table(spark, root, t, ["http_status"]).where(F.col("http_status").isNotNull())
        codes = c if codes is None else codes.unionByName(c)
    codes = codes.distinct()
    return codes.select(F.col("http_status").cast("int").alias("http_status"),
                        E.http_general_category("http_status").alias("general_category"),
                        E.http_lookup_category("http_status").alias("lookup_category"),
                        E.http_lookup_retryable("http_status").alias("lookup_retryable"))


def error_classification(spark: SparkSession, root: str) -> DataFrame:
    """Category, retryability and error kind of every distinct failure text.

    Inputs are the failed download attempts and the error lines of the worker logs.
    """
    from claimflow.plans.monitoring import parsed_worker_logs

    att = (read_table(spark, root, "transfer_attempts", ["error_type", "error_message"])
           .where(F.col("error_type").isNotNull() | F.col("error_message").isNotNull())
           .select(F.lit("transfer_attempts").alias("source"), "error_type", "error_message"))
    logs = (parsed_worker_logs(spark, root)
            .where(F.col("error_type").isNotNull() | F.col("error").isNotNull())
            .select(F.lit("worker_logs").alias("source"), "error_type",
                    F.col("error").alias("error_message")))
    failures = att.unionByName(logs).distinct()
    category = E.classify_error("error_type", "error_message")
    return failures.select("source", "error_type", "error_message", category.alias("category"),
                           E.is_retryable(category).alias("retryable"),
                           E.error_kind("error_message").alias("error_kind"))


# --------------------------------------------------------------------- result tables


def attachment_inventory_rows(outcomes: DataFrame, as_of) -> DataFrame:
    """Completed transfers as inventory rows dated by the write time ``as_of``."""
    ts = F.lit(as_of).cast("timestamp")
    return outcomes.where(F.col("status") == "completed").select(
        "media_id", "trace_id", "assignment_id", "attachment_url", "blob_path",
        "status_subtype", "file_type", "bytes_downloaded",
        F.col("created_at").alias("completed_at"), ts.alias("created_at"),
        F.to_date(ts).alias("event_date"))


def status_attachment_inventory(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Inventory rows appended for completed status-feed transfers (one per attempt)."""
    return attachment_inventory_rows(transfer_outcomes(spark, root), as_of)


def failed_attachment_rows(outcomes: DataFrame, as_of) -> DataFrame:
    """One row per media id: its latest permanent failure by (created_at, retry_count)."""
    perm = outcomes.where(F.col("status") == "failed_permanent").select(
        "media_id", "created_at", "retry_count", "trace_id", "assignment_id", "attachment_url",
        "blob_path", "file_type", "http_status", "error_message")
    latest = first_per_key(
        perm.withColumn("_neg_ts", -F.unix_micros("created_at"))
            .withColumn("_neg_rc", -F.col("retry_count")),
        ["media_id"], ["_neg_ts", "_neg_rc"])
    msg = F.col("error_message")
    return latest.select(
        "media_id", "trace_id", "assignment_id", "attachment_url", "blob_path", "file_type",
        "http_status",
        F.substring(F.when(msg.isNull() | (msg == F.lit("")), F.lit("Unknown error"))
                    .otherwise(msg), 1, 500).alias("error_message"),
        "retry_count", F.col("created_at").alias("failed_at"),
        F.lit(as_of).cast("timestamp").alias("updated_at"))


def failed_attachment_table(spark: SparkSession, root: str, as_of=AS_OF, table: str | None = None) -> DataFrame:
    """The failed-attachment table after an upsert: latest permanent failure per media id."""
    newer = "struct(s.failed_at, s.retry_count) >= struct(t.failed_at, t.retry_count)"
    return upserted(failed_attachment_rows(transfer_outcomes(spark, root), as_of), ["media_id"], table, as_of,
                    condition=newer)


# -------------------------------------------------------------------------- retries


def latest_open_failures(outcomes: DataFrame) -> DataFrame:
    """Per media id without a completed attempt, its latest failed attempt."""
    done = outcomes.where(F.col("status") == "completed").select("media_id").distinct()
    failed = outcomes.where(F.col("status").isin("failed", "failed_permanent")).join(
        done, "media_id", "left_anti")
    cols = ["trace_id", "status", "error_category", "error_message"]
    return first_per_key(
        failed.select("media_id", "created_at", "retry_count", *cols)
              .withColumn("_neg_ts", -F.unix_micros("created_at"))
              .withColumn("_neg_rc", -F.col("retry_count")),
        ["media_id"], ["_neg_ts", "_neg_rc"]).drop("_neg_ts", "_neg_rc")


def route_failures(failures: DataFrame, as_of, delays=RETRY_DELAYS) -> DataFrame:
    """Route each failure to ``retry`` (count + 1, due after ``delays[count]``) or to
    ``dead_letter`` when permanent or when ``retry_count >= len(delays)``."""
    rc = F.col("retry_count")
    dead = (F.col("status") == "failed_permanent") | (rc >= len(delays)) | rc.isNull()
    delay = F.try_element_at(F.array(*[F.lit(d) for d in delays]), rc + 1)
    due = F.timestamp_add("SECOND", delay, F.lit(as_of).cast("timestamp"))
    return failures.select(
        "media_id", "trace_id",
        F.when(dead, F.lit("dead_letter")).otherwise(F.lit("retry")).alias("route"),
        rc.cast("int").alias("retry_count"),
        F.when(dead, rc).otherwise(rc + 1).cast("int").alias("next_retry_count"),
        F.when(~dead, due).alias("due_at"),
        "error_category",
        F.substring(F.col("error_message"), 1, 500).alias("error_message"))


def failure_routing(spark: SparkSession, root: str, as_of=AS_OF,
                    delays=RETRY_DELAYS) -> DataFrame:
    """Retry or dead-letter route of the latest failure of every unfinished media id."""
    return route_failures(latest_open_failures(transfer_outcomes(spark, root)), as_of, delays)


def retry_outputs(routed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(retry stream rows, dead-letter rows) of routed failures."""
    return (routed.where(F.col("route") == "retry"),
            routed.where(F.col("route") == "dead_letter"))


def result_archive_rows(outcomes: DataFrame) -> DataFrame:
    ts = F.col("created_at")
    return outcomes.select(
        F.col("status").alias("outcome"), F.year(ts).alias("year"), F.month(ts).alias("month"),
        F.dayofmonth(ts).alias("day"), "media_id", "retry_count", "created_at", "reason")


def write_result_archive(outcomes: DataFrame, path: str) -> None:
    """Write outcomes as JSON records under outcome=/year=/month=/day= folders."""
    (result_archive_rows(outcomes).write.mode("append")
     .partitionBy("outcome", "year", "month", "day").json(path))


def result_archive(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Transfer outcomes as archive records (outcome and UTC date of the attempt), written to ``out``."""
    outcomes = materialize(transfer_verification(spark, root), "outcomes")
    write_result_archive(outcomes, out or scratch_path(spark, "result-archive"))
    return result_archive_rows(outcomes)


# ------------------------------------------------------------------- filtered reads

DEFAULT_SPECS = (("http_status", "=", 200), ("bytes_downloaded", "<", 1000))


# Columns of the attempt report the spec filter returns.
FILTER_REPORT_COLUMNS = ("trace_id", "media_id", "http_status", "bytes_downloaded", "retry_count",
                         "created_at")

# Reference SQL (DuckDB) of the spec filter with its default specs: numeric comparisons read
# the column leniently, with NULL and non-numbers counting as 0.
FILTER_BY_SPECS_SQL = """
SELECT trace_id, media_id, http_status, bytes_downloaded, retry_count, created_at
FROM transfer_attempts
WHERE coalesce(try_cast(CAST(http_status AS VARCHAR) AS DOUBLE), 0) = 200
  AND coalesce(try_cast(CAST(bytes_downloaded AS VARCHAR) AS DOUBLE), 0) < 1000
"""

HTTP_FAILURE_CLASSES_SQL = """
WITH codes AS (
    SELECT http_status FROM transfer_attempts UNION SELECT http_status FROM project_docs
    UNION SELECT http_status FROM task_docs UNION SELECT http_status FROM media_docs
    UNION SELECT http_status FROM video_docs
)
SELECT CAST(http_status AS INTEGER) AS http_status,
       CASE WHEN http_status IN (302, 401) THEN 'auth'
            WHEN http_status = 429 THEN 'transient'
            WHEN http_status BETWEEN 400 AND 499 THEN 'permanent'
            WHEN http_status >= 500 THEN 'transient'
            ELSE 'unknown' END AS general_category,
       CASE WHEN http_status = 401 THEN 'auth'
            WHEN http_status = 429 THEN 'transient'
            WHEN http_status BETWEEN 400 AND 499 THEN 'permanent'
            ELSE 'transient' END AS lookup_category,
       http_status = 429 OR http_status NOT BETWEEN 400 AND 499 AS lookup_retryable
FROM codes WHERE http_status IS NOT NULL
"""


def filter_attempts(spark: SparkSession, root: str, specs=DEFAULT_SPECS,
                    columns=FILTER_REPORT_COLUMNS) -> DataFrame:
    """Download attempts matching every (column, operator, value) spec; repeats kept."""
    from claimflow.operators.reads import filter_by_specs

    return filter_by_specs(read_table(spark, root, "transfer_attempts"), list(specs)).select(
        *columns)


def read_attempts(spark: SparkSession, root: str,
                  predicate=None, columns=("created_at", "media_id", "retry_count",
                                           "attachment_url", "http_status"),
                  order_by=("created_at", "media_id", "retry_count"), descending: bool = True,
                  limit: int = 100) -> DataFrame:
    """Filtered, projected, sorted and limited attempts (a limit of 0 means all rows)."""
    from claimflow.operators.reads import read_filtered

    if predicate is None:
        predicate = F.col("status_subtype") == "estimatePackageReceived"
    return read_filtered(read_table(spark, root, "transfer_attempts"), predicate,
                         list(columns), list(order_by), descending, limit)
