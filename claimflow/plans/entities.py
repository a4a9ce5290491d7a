"""Entity tables built from lookup documents and project-feed events.

Lookup responses are stored per key with ``fetched_at`` and ``http_status``. For each key the
latest successful (HTTP 200, non-NULL body) document is kept with a grouped ``max`` over
``(fetched_at, body)``, which aggregates map-side. Bodies are parsed once into VARIANT, so the
many document shapes (bare or wrapped in ``data``, list or single object) are handled with
native expressions, and lenient typing can see each value's JSON type.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.lenient import (
    as_long, as_text, lenient_bool, lenient_int, lenient_long, lenient_text, parse_doc, unwrap)
from claimflow.functions.text import empty_to_null, normalize_iso_text, parse_instant
from claimflow.operators.collapse import collapse_by_key, latest_by_key
from claimflow.operators.conform import conform_to_schema
from claimflow.operators.upsert import upserted
from claimflow.sources.tables import read_table

AS_OF = datetime(2024, 4, 1)
# When a template replaces the stored one.
TEMPLATE_CHANGED = "s.modified_date <> t.modified_date or t.modified_date is null"


def successful(docs: DataFrame) -> DataFrame:
    return docs.where((F.col("http_status") == 200) & F.col("body").isNotNull())


def latest_docs(docs: DataFrame, key: str) -> DataFrame:
    """Latest successful document per ``key``: ``key, fetched_at, body``."""
    return latest_by_key(successful(docs).select(key, "fetched_at", "body"), [key],
                         ["fetched_at", "body"])


def _load(spark: SparkSession, root: str, name: str, key: str) -> DataFrame:
    return read_table(spark, root, name, [key, "fetched_at", "http_status", "body"])


# ---------------------------------------------------------------- projects and contacts

_EMAILS = "array<struct<emailAddress string, primary boolean>>"
_PHONES = "array<struct<phoneNumber string>>"
_MEMBERS = "array<struct<userName string, primaryContact variant>>"


def project_rows(latest: DataFrame) -> DataFrame:
    """Project columns from the latest document per ``project_id`` row key."""
    r = unwrap(parse_doc("body"))
    df = latest.select("project_id", "fetched_at", r.alias("r"))
    r = F.col("r")
    p = "$.project"
    emails = F.try_variant_get(r, f"{p}.customerInformation.emails", _EMAILS)
    phones = F.try_variant_get(r, f"{p}.customerInformation.phones", _PHONES)
    primary = F.get(F.filter(emails, lambda e: F.coalesce(e["primary"], F.lit(False))), 0)
    email = F.coalesce(primary["emailAddress"], F.get(emails, 0)["emailAddress"])
    return df.select(
        F.coalesce(as_long(r, f"{p}.projectId"), F.col("project_id")).alias("project_id"),
        F.col("fetched_at"),
        as_text(r, f"{p}.projectNumber").alias("project_number"),
        as_text(r, f"{p}.mfn").alias("mfn"),
        as_text(r, f"{p}.secondaryNumber").alias("secondary_number"),
        as_text(r, f"{p}.status").alias("status"),
        as_text(r, f"{p}.typeOfLoss").alias("type_of_loss"),
        as_text(r, f"{p}.causeOfLoss").alias("cause_of_loss"),
        as_text(r, f"{p}.lossDescription").alias("loss_description"),
        lenient_int(r, f"{p}.yearBuilt").alias("year_built"),
        lenient_int(r, f"{p}.squareFootage").alias("square_footage"),
        as_text(r, f"{p}.createdDate").alias("created_date"),
        as_text(r, f"{p}.dateOfLoss").alias("date_of_loss"),
        as_text(r, f"{p}.customerInformation.firstName").alias("customer_first_name"),
        as_text(r, f"{p}.customerInformation.lastName").alias("customer_last_name"),
        empty_to_null(email).alias("primary_email"),
        empty_to_null(F.get(phones, 0)["phoneNumber"]).alias("primary_phone"),
        as_text(r, f"{p}.address.street1").alias("street1"),
        as_text(r, f"{p}.address.city").alias("city"),
        as_text(r, f"{p}.address.stateProvince").alias("state_province"),
        as_text(r, f"{p}.address.zipPostcode").alias("zip_postcode"),
        as_text(r, f"{p}.address.country").alias("country"),
        as_text(r, "$.companyName").alias("company_name"),
    )


PROJECT_COLUMNS = [
    "project_id", "project_number", "mfn", "secondary_number", "status", "type_of_loss",
    "cause_of_loss", "loss_description", "year_built", "square_footage", "created_date",
    "date_of_loss", "customer_first_name", "customer_last_name", "primary_email",
    "primary_phone", "street1", "city", "state_province", "zip_postcode", "country",
    "company_name", "policyholder_invited_at", "policyholder_joined_at", "linking_failed",
    "linking_failed_at"]


def build_projects(project_docs: DataFrame, patch_rows: DataFrame) -> DataFrame:
    """The projects table: latest document per project, patched by events.

    Patches are collapsed per project (last non-NULL value per column by event time) and merged
    without blanking stored values; the file-name event overrides ``mfn``.
    """
    docs = latest_by_key(project_rows(latest_docs(project_docs, "project_id")),
                         ["project_id"], ["fetched_at"])
    pt = collapse_by_key(
        patch_rows.select(F.col("project_id").try_cast("long").alias("project_id"),
                          "invited_at", "joined_at", "linking_failed", "linking_failed_at",
                          "mfn", "ingested_at", "trace_id"),
        ["project_id"], ["ingested_at", "trace_id"],
        ["invited_at", "joined_at", "linking_failed", "linking_failed_at", "mfn"],
    ).where(F.col("project_id").isNotNull()).withColumnRenamed("mfn", "patch_mfn")
    j = docs.join(pt, "project_id", "full_outer")
    cols = []
    for c in PROJECT_COLUMNS:
        if c == "mfn":
            cols.append(F.coalesce(F.col("patch_mfn"), F.col("mfn")).alias("mfn"))
        elif c == "policyholder_invited_at":
            cols.append(F.col("invited_at").alias(c))
        elif c == "policyholder_joined_at":
            cols.append(F.col("joined_at").alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


def project_contact_rows(latest: DataFrame) -> DataFrame:
    """Policyholder and claim-rep contacts from the latest project documents."""
    r = unwrap(parse_doc("body"))
    df = latest.select(F.col("project_id").alias("_key"), r.alias("r"))
    r = F.col("r")
    p = "$.project"
    emails = F.try_variant_get(r, f"{p}.customerInformation.emails", _EMAILS)
    phones = F.try_variant_get(r, f"{p}.customerInformation.phones", _PHONES)
    primary = F.get(F.filter(emails, lambda e: F.coalesce(e["primary"], F.lit(False))), 0)
    email = empty_to_null(F.coalesce(primary["emailAddress"], F.get(emails, 0)["emailAddress"]))
    pid = F.coalesce(as_long(r, f"{p}.projectId"), F.col("_key"))
    holder = df.where(email.isNotNull()).select(
        pid.alias("project_id"), email.alias("contact_email"),
        F.lit("POLICYHOLDER").alias("contact_type"),
        as_text(r, f"{p}.customerInformation.firstName").alias("first_name"),
        as_text(r, f"{p}.customerInformation.lastName").alias("last_name"),
        empty_to_null(F.get(phones, 0)["phoneNumber"]).alias("phone"),
        F.lit(True).alias("is_primary"), F.lit(0).alias("_pos"))
    members = F.try_variant_get(r, "$.teamMembers", "array<variant>")
    reps = df.select(pid.alias("project_id"), F.posexplode(members).alias("_pos", "m"))
    m = F.col("m")
    reps = reps.where(F.coalesce(F.try_variant_get(m, "$.userName", "string"), F.lit("")) != "")
    reps = reps.select(
        "project_id", F.try_variant_get(m, "$.userName", "string").alias("contact_email"),
        F.lit("CLAIM_REP").alias("contact_type"),
        F.lit(None).cast("string").alias("first_name"),
        F.lit(None).cast("string").alias("last_name"),
        F.lit(None).cast("string").alias("phone"),
        F.coalesce(lenient_bool(m, "$.primaryContact"), F.lit(False)).alias("is_primary"),
        (F.col("_pos") + 1).alias("_pos"))
    return holder.unionByName(reps).withColumn("source", F.lit("project"))


def task_contact_rows(latest_tasks: DataFrame) -> DataFrame:
    """Link recipients of the latest task documents as non-primary policyholders."""
    r = unwrap(parse_doc("body"))
    df = latest_tasks.select(r.alias("r"))
    r = F.col("r")
    link = "$.externalLinkData"
    email = as_text(r, f"{link}.email")
    return df.where(email.isNotNull()).select(
        as_long(r, "$.projectId").alias("project_id"), email.alias("contact_email"),
        F.lit("POLICYHOLDER").alias("contact_type"),
        as_text(r, f"{link}.firstName").alias("first_name"),
        as_text(r, f"{link}.lastName").alias("last_name"),
        as_text(r, f"{link}.phone").alias("phone"),
        F.lit(False).alias("is_primary"), F.lit(0).alias("_pos"),
        F.lit("task").alias("source"))


CONTACT_COLUMNS = ["project_id", "contact_email", "contact_type", "first_name", "last_name",
                   "phone", "is_primary", "source"]


def build_contacts(project_docs: DataFrame, task_docs: DataFrame) -> DataFrame:
    """Contacts keyed by (project, email, type); a project-document row beats a task row."""
    rows = all_contact_rows(project_docs, task_docs, keep_position=True)
    prio = F.when(F.col("source") == "project", F.lit(0)).otherwise(F.lit(1))
    ranked = rows.select(*CONTACT_COLUMNS, (-prio).alias("_prio"), (-F.col("_pos")).alias("_p"))
    keys = ["project_id", "contact_email", "contact_type"]
    return latest_by_key(ranked, keys, ["_prio", "_p"]).select(*CONTACT_COLUMNS)


def all_contact_rows(project_docs: DataFrame, task_docs: DataFrame,
                     keep_position: bool = False) -> DataFrame:
    rows = project_contact_rows(latest_docs(project_docs, "project_id")).unionByName(
        task_contact_rows(latest_docs(task_docs, "assignment_id")), allowMissingColumns=True)
    return rows if keep_position else rows.select(*CONTACT_COLUMNS)


# ---------------------------------------------------------------- media

_MEDIA_FIELDS = [
    ("task_assignment_id", "taskAssignmentId"), ("media_type", "mediaType"),
    ("media_name", "mediaName"), ("media_description", "mediaDescription"),
    ("media_comment", "mediaComment"), ("latitude", "latitude"), ("longitude", "longitude"),
    ("gps_source", "gpsSource"), ("taken_date", "takenDate"),
    ("full_download_link", "fullDownloadLink"), ("expires_at", "expiresAt"),
]
MEDIA_COLUMNS = ["media_id", "project_id"] + [o for o, _ in _MEDIA_FIELDS]


def media_items(docs: DataFrame) -> DataFrame:
    """Every media item of every successful document, with its position in the body.

    A body is a list, an object with a ``data`` or ``media`` list, or one media object.
    """
    v = parse_doc("body")
    t = F.schema_of_variant(v)
    data = F.try_variant_get(v, "$.data", "variant")
    media = F.try_variant_get(v, "$.media", "variant")
    single = F.try_variant_get(v, "$.mediaID", "variant")
    items = (F.when(t.startswith("ARRAY"), F.try_variant_get(v, "$", "array<variant>"))
             .when(data.isNotNull(), F.try_variant_get(data, "$", "array<variant>"))
             .when(media.isNotNull(), F.try_variant_get(media, "$", "array<variant>"))
             .when(single.isNotNull(), F.array(v)))
    df = successful(docs).select("project_id", "fetched_at",
                                 F.posexplode(items).alias("pos", "item"))
    it = F.col("item")
    return df.select(
        as_long(it, "$.mediaID").alias("media_id"), "project_id", "fetched_at", "pos",
        *[as_text(it, f"$.{src}").alias(out) for out, src in _MEDIA_FIELDS],
    ).where(F.col("media_id").isNotNull())


def build_media(docs: DataFrame) -> DataFrame:
    """One row per media id: the item from the latest document, last in its body."""
    return latest_by_key(media_items(docs), ["media_id"], ["fetched_at", "pos"]).select(
        *MEDIA_COLUMNS)


def media_transfer_tasks_of(media: DataFrame) -> DataFrame:
    """Download tasks for media with a link; ``path_collision`` flags shared blob paths."""
    rows = media.where(F.coalesce(F.col("full_download_link"), F.lit("")) != "")
    name = F.coalesce(F.col("media_name"), F.concat(F.lit("media_"), F.col("media_id")))
    ext = F.regexp_extract(F.col("media_name"), r"\.([^.]*)$", 1)
    tasks = rows.select(
        "media_id", "project_id", F.col("full_download_link").alias("download_url"),
        F.concat_ws("/", F.col("project_id").cast("string"), F.lit("media"), name)
        .alias("blob_path"),
        F.when(F.col("media_name").contains(".") & (ext != ""), F.upper(ext))
        .otherwise(F.lit("UNKNOWN")).alias("file_type"))
    counts = tasks.groupBy("blob_path").agg(F.count(F.lit(1)).alias("_n"))
    return tasks.join(counts, "blob_path").select(
        "media_id", "project_id", "download_url", "blob_path", "file_type",
        (F.col("_n") > 1).alias("path_collision"))


# Declared schema of the typed media table.
MEDIA_TYPED_SCHEMA = {
    "media_id": "bigint", "project_id": "bigint", "media_type": "string",
    "media_name": "string", "latitude": "double", "longitude": "double",
    "taken_at": "timestamp", "expires_at": "timestamp",
}


def media_typed_of(media: DataFrame) -> DataFrame:
    """Media rows conformed to the declared schema: undeclared columns dropped, coordinates
    and times coerced leniently (bad text gives NULL)."""
    return conform_to_schema(media.withColumnRenamed("taken_date", "taken_at"),
                             MEDIA_TYPED_SCHEMA)


def time_normalization_of(media: DataFrame, as_of) -> DataFrame:
    ts = F.lit(as_of).cast("timestamp")
    return media.select(
        "media_id", normalize_iso_text("taken_date").alias("taken_date_text"),
        parse_instant("taken_date").alias("taken_at"),
        ts.alias("created_at"), ts.alias("updated_at"))


def entity_upsert_of(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Daily media batches applied as successive upserts: (final table, per-batch counts).

    Each batch (UTC ``fetched_at`` day) is collapsed per media id. A matched key takes every
    batch column, so a key's final row is its row in the last batch that holds it; it was
    created on the first such day and updated on the last. Counts per batch: keys first seen
    that day are inserted, the others updated.
    """
    items = media_items(docs).withColumn("batch_day", F.to_date("fetched_at"))
    per_batch = collapse_by_key(items, ["batch_day", "media_id"], ["fetched_at", "pos"],
                                ["project_id", "media_name", "full_download_link"])
    final = (latest_by_key(per_batch, ["media_id"], ["batch_day"])
             .withColumnRenamed("batch_day", "updated_at"))
    first = per_batch.groupBy("media_id").agg(F.min("batch_day").alias("created_at"))
    table = final.join(first, "media_id").select(
        "media_id", "project_id", "media_name", "full_download_link", "created_at",
        "updated_at")
    counts = (per_batch.join(first, "media_id")
              .groupBy("batch_day")
              .agg(F.count_if(F.col("batch_day") == F.col("created_at")).alias("inserted"),
                   F.count_if(F.col("batch_day") > F.col("created_at")).alias("updated")))
    return table, counts


# ---------------------------------------------------------------- tasks, templates, links

TASK_COLUMNS = ["assignment_id", "task_id", "task_name", "project_id", "form_id",
                "form_response_id", "status", "date_assigned", "date_completed",
                "pdf_project_media_id", "link_id"]


def task_rows(latest: DataFrame) -> DataFrame:
    r = unwrap(parse_doc("body"))
    df = latest.select("assignment_id", "fetched_at", r.alias("r"))
    r = F.col("r")
    return df.select(
        F.coalesce(as_long(r, "$.assignmentId"), F.col("assignment_id")).alias("assignment_id"),
        "fetched_at",
        as_long(r, "$.taskId").alias("task_id"),
        as_text(r, "$.taskName").alias("task_name"),
        as_long(r, "$.projectId").alias("project_id"),
        as_text(r, "$.formId").alias("form_id"),
        as_text(r, "$.formResponseId").alias("form_response_id"),
        as_text(r, "$.status").alias("status"),
        as_text(r, "$.dateAssigned").alias("date_assigned"),
        as_text(r, "$.dateCompleted").alias("date_completed"),
        as_long(r, "$.pdfProjectMediaId").alias("pdf_project_media_id"),
        as_long(r, "$.externalLinkData.linkId").alias("link_id"),
        "r",
    )


def build_tasks(task_docs: DataFrame) -> DataFrame:
    rows = task_rows(latest_docs(task_docs, "assignment_id")).drop("r")
    return latest_by_key(rows, ["assignment_id"], ["fetched_at"]).select(*TASK_COLUMNS)


def task_lookup_failures(task_docs: DataFrame) -> DataFrame:
    """Task lookups whose latest response failed: failure rows instead of tasks."""
    last = latest_by_key(task_docs.select("assignment_id", "fetched_at", "http_status", "body"),
                         ["assignment_id"], ["fetched_at"])
    return last.where((F.col("http_status") != 200) | F.col("body").isNull()).select(
        "assignment_id", "http_status", "fetched_at")


def build_task_templates(task_docs: DataFrame) -> DataFrame:
    """Task templates under the conditional upsert, one document at a time in order.

    A stored template is replaced when the incoming modified date differs from the stored one
    or the stored one is NULL. Replaying that rule, the stored date after each document is the
    last non-NULL date so far, so the surviving row is the first document of the last run of
    equal non-NULL dates (or the last document when no date is ever set). That is answered with
    grouped aggregates and one join instead of a sequential scan per template.
    """
    r = unwrap(parse_doc("body"))
    docs = successful(task_docs).select("assignment_id", "fetched_at", r.alias("r"))
    r = F.col("r")
    ct = "$.customTask"
    rows = docs.select(
        as_long(r, f"{ct}.taskId").alias("task_id"), "fetched_at", "assignment_id",
        as_long(r, f"{ct}.compId").alias("comp_id"),
        as_text(r, f"{ct}.name").alias("name"),
        F.try_variant_get(r, f"{ct}.enabled", "boolean").alias("enabled"),
        F.try_variant_get(r, f"{ct}.modifiedDate", "string").alias("modified_date"),
    ).where(F.col("task_id").isNotNull())
    order = F.struct("fetched_at", "assignment_id")
    last_mod = rows.groupBy("task_id").agg(
        F.max_by("modified_date", F.when(F.col("modified_date").isNotNull(), order))
        .alias("_last_mod"))
    tagged = rows.join(last_mod, "task_id").withColumn("_o", order)
    bounds = tagged.groupBy("task_id").agg(
        F.max(F.when(F.col("modified_date").isNotNull()
                     & (F.col("modified_date") != F.col("_last_mod")), F.col("_o")))
        .alias("_before"),
        F.max("_o").alias("_last"))
    cand = tagged.join(bounds, "task_id")
    is_run = (F.col("modified_date") == F.col("_last_mod")) & (
        F.col("_before").isNull() | (F.col("_o") > F.col("_before")))
    no_dates = F.col("_last_mod").isNull() & (F.col("_o") == F.col("_last"))
    winners = cand.where(is_run | no_dates)
    out = winners.groupBy("task_id").agg(F.min(F.struct(
        "_o", "comp_id", "name", "enabled", "modified_date", "assignment_id")).alias("w"))
    return out.select("task_id", F.col("w.comp_id").alias("comp_id"), F.col("w.name").alias("name"),
                      F.col("w.enabled").alias("enabled"),
                      F.col("w.modified_date").alias("modified_date"),
                      F.col("w.assignment_id").alias("last_assignment_id"))


def build_external_links(task_docs: DataFrame) -> DataFrame:
    latest = latest_docs(task_docs, "assignment_id")
    r = unwrap(parse_doc("body"))
    df = latest.select("assignment_id", "fetched_at", r.alias("r"))
    r = F.col("r")
    link = "$.externalLinkData"
    rows = df.select(
        as_long(r, f"{link}.linkId").alias("link_id"), "fetched_at",
        F.coalesce(as_long(r, "$.assignmentId"), F.col("assignment_id")).alias("assignment_id"),
        as_long(r, "$.projectId").alias("project_id"),
        as_text(r, f"{link}.url").alias("url"),
        as_text(r, f"{link}.firstName").alias("first_name"),
        as_text(r, f"{link}.lastName").alias("last_name"),
        as_text(r, f"{link}.email").alias("email"),
        as_text(r, f"{link}.phone").alias("phone"),
    ).where(F.col("link_id").isNotNull())
    return latest_by_key(rows, ["link_id"], ["fetched_at", "assignment_id"]).select(
        "link_id", "assignment_id", "project_id", "url", "first_name", "last_name", "email",
        "phone", F.lit(0).alias("accessed_count"))


# ---------------------------------------------------------------- video collaborations

VIDEO_COLUMNS = ["video_collaboration_id", "project_id", "claim_id", "mfn", "claim_number",
                 "policy_number", "email_user_name", "claim_rep_full_name", "number_of_videos",
                 "number_of_photos", "session_count", "total_time_seconds", "total_time"]


def build_video(docs: DataFrame) -> DataFrame:
    """One collaboration per document: the item whose claimId is the project, else the first."""
    v = parse_doc("body")
    t = F.schema_of_variant(v)
    arr = "array<variant>"
    vc = F.try_variant_get(v, "$.videoCollaboration", "variant")
    items = (F.when(t.startswith("ARRAY"), F.try_variant_get(v, "$", arr))
             .when(F.try_variant_get(v, "$.data", "variant").isNotNull(),
                   F.try_variant_get(v, "$.data", arr))
             .when(F.try_variant_get(v, "$.collaborations", "variant").isNotNull(),
                   F.try_variant_get(v, "$.collaborations", arr))
             .when(vc.isNotNull(), F.array(vc)))
    df = successful(docs).select("project_id", "fetched_at", items.alias("items"))
    match = F.get(F.filter("items", lambda x: as_long(x, "$.claimId") == F.col("project_id")), 0)
    df = df.select("project_id", "fetched_at",
                   F.coalesce(match, F.get(F.col("items"), 0)).alias("it")).where("it is not null")
    it = F.col("it")
    first, last = as_text(it, "$.claimRepFirstName"), as_text(it, "$.claimRepLastName")
    full = F.coalesce(as_text(it, "$.claimRepFullName"),
                      F.when(first.isNotNull() | last.isNotNull(),
                             F.concat_ws(" ", first, last)))
    rows = df.select(
        F.coalesce(as_long(it, "$.videoCollaborationId"), as_long(it, "$.id"))
        .alias("video_collaboration_id"),
        "fetched_at", "project_id",
        as_long(it, "$.claimId").alias("claim_id"),
        as_text(it, "$.mfn").alias("mfn"),
        as_text(it, "$.claimNumber").alias("claim_number"),
        as_text(it, "$.policyNumber").alias("policy_number"),
        as_text(it, "$.emailUserName").alias("email_user_name"),
        full.alias("claim_rep_full_name"),
        lenient_int(it, "$.numberOfVideos").alias("number_of_videos"),
        lenient_int(it, "$.numberOfPhotos").alias("number_of_photos"),
        lenient_int(it, "$.sessionCount").alias("session_count"),
        as_text(it, "$.totalTimeSeconds").alias("total_time_seconds"),
        as_text(it, "$.totalTime").alias("total_time"),
    ).where(F.col("video_collaboration_id").isNotNull())
    return latest_by_key(rows, ["video_collaboration_id"], ["fetched_at"]).select(*VIDEO_COLUMNS)


def video_events(video: DataFrame) -> DataFrame:
    return video.select(
        "video_collaboration_id", "project_id", "claim_number", "policy_number",
        "claim_rep_full_name", "email_user_name",
        F.substring_index("email_user_name", "@", 1).alias("ntid"),
        "number_of_videos", "number_of_photos", "session_count", "total_time_seconds")


def lenient_project_fields(project_docs: DataFrame) -> DataFrame:
    latest = latest_docs(project_docs, "project_id")
    r = unwrap(parse_doc("body"))
    df = latest.select("project_id", r.alias("r"))
    r = F.col("r")
    p = "$.project"
    return df.select(
        "project_id",
        lenient_long(r, f"{p}.projectId").alias("doc_project_id"),
        lenient_text(r, f"{p}.status").alias("status"),
        lenient_text(r, f"{p}.typeOfLoss").alias("type_of_loss"),
        lenient_text(r, f"{p}.lossDescription").alias("loss_description"),
        lenient_text(r, "$.companyName").alias("company_name"),
        lenient_int(r, f"{p}.yearBuilt").alias("year_built"),
        lenient_int(r, f"{p}.squareFootage").alias("square_footage"),
        lenient_bool(r, "$.teamMembers[0].primaryContact").alias("first_member_primary"))


# ---------------------------------------------------------------- jobs over a table root


def projects_table(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """The projects table after an upsert of all projects; missing values keep stored ones."""
    from claimflow.plans.project_feed import accepted_project_events, patches

    docs = _load(spark, root, "project_docs", "project_id")
    rows = build_projects(docs, patches(accepted_project_events(spark, root)))
    return upserted(rows, ["project_id"], table, AS_OF, ignore_nulls=True)


def contacts_table(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """The contacts table after an upsert of all contacts."""
    rows = build_contacts(_load(spark, root, "project_docs", "project_id"),
                          _load(spark, root, "task_docs", "assignment_id"))
    return upserted(rows, ["project_id", "contact_email", "contact_type"], table, AS_OF)


def union_entity_batches(spark: SparkSession, root: str) -> DataFrame:
    return all_contact_rows(_load(spark, root, "project_docs", "project_id"),
                            _load(spark, root, "task_docs", "assignment_id"))


def media_table(spark: SparkSession, root: str) -> DataFrame:
    return build_media(_load(spark, root, "media_docs", "project_id"))


def media_transfer_tasks(spark: SparkSession, root: str) -> DataFrame:
    return media_transfer_tasks_of(media_table(spark, root))


def media_typed(spark: SparkSession, root: str) -> DataFrame:
    return media_typed_of(media_table(spark, root))


def time_normalization(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return time_normalization_of(media_table(spark, root), as_of)


def entity_upsert(spark: SparkSession, root: str) -> DataFrame:
    return entity_upsert_of(_load(spark, root, "media_docs", "project_id"))[0]


def entity_upsert_counts(spark: SparkSession, root: str) -> DataFrame:
    return entity_upsert_of(_load(spark, root, "media_docs", "project_id"))[1]


def tasks_table(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """The tasks table after an upsert of all tasks."""
    return upserted(build_tasks(_load(spark, root, "task_docs", "assignment_id")), ["assignment_id"], table, AS_OF)


def task_templates_table(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """The templates table after an upsert; a stored template with the same date is kept."""
    return upserted(build_task_templates(_load(spark, root, "task_docs", "assignment_id")), ["task_id"], table, AS_OF,
                    condition=TEMPLATE_CHANGED)


def external_links_table(spark: SparkSession, root: str) -> DataFrame:
    return build_external_links(_load(spark, root, "task_docs", "assignment_id"))


def video_collab_table(spark: SparkSession, root: str) -> DataFrame:
    return build_video(_load(spark, root, "video_docs", "project_id"))


def video_event_feed(spark: SparkSession, root: str) -> DataFrame:
    return video_events(video_collab_table(spark, root))


def lenient_typing(spark: SparkSession, root: str) -> DataFrame:
    return lenient_project_fields(_load(spark, root, "project_docs", "project_id"))


def media_enrichment_failures(spark: SparkSession, root: str) -> DataFrame:
    """File-added events matched to media of their own project; misses fail permanently."""
    from claimflow.plans.project_feed import accepted_project_events

    ev = accepted_project_events(spark, root).where(F.col("event_type") == "PROJECT_FILE_ADDED")
    media = media_table(spark, root).select(
        F.col("project_id").alias("_pid"), F.col("media_id").alias("_mid"), F.lit(True).alias("_hit"))
    ev = ev.select("trace_id", "project_id", "media_id",
                   F.when(F.col("media_id").rlike(r"^\s*-?\d+\s*$"),
                          F.col("media_id").try_cast("long")).alias("_m"),
                   F.col("project_id").try_cast("long").alias("_p"))
    j = ev.join(media, (F.col("_p") == F.col("_pid")) & (F.col("_m") == F.col("_mid")), "left")
    return j.select("trace_id", "project_id", "media_id",
                    F.when(F.col("_hit"), "matched").otherwise("failed_permanent").alias("outcome"))


def collapse_patches(spark: SparkSession, root: str) -> DataFrame:
    """Project patches collapsed to one row per project (last non-NULL value per column)."""
    from claimflow.plans.project_feed import accepted_project_events, patches

    rows = patches(accepted_project_events(spark, root))
    return collapse_by_key(rows, ["project_id"], ["ingested_at", "trace_id"],
                           ["invited_at", "joined_at", "linking_failed", "linking_failed_at",
                            "mfn"])
