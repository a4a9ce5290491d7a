"""The whole project-feed job: dispatch, document lookups, enrichment and the entity tables.

Accepted project events are dispatched to handlers by type. Each handler names the documents
it needs (project, task, media list or video sessions); those lookups are one distinct set of
(kind, key) pairs, answered by a join with the stored lookup responses (the service's
snapshot) or, live, by ``fetch_documents`` calling a fetcher from parallel tasks. Every event
then gets an outcome, and the documents of successful events become rows of the seven entity
tables, which are upserted on their keys.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimflow.functions.errors import http_lookup_category, http_lookup_retryable
from claimflow.functions.lenient import as_long, as_text, parse_doc, unwrap
from claimflow.operators.collapse import latest_by_key
from claimflow.operators.materialize import materialize
from claimflow.operators.upsert import stamped, upsert
from claimflow.plans.defaults import AS_OF
from claimflow.plans.entities import (
    TEMPLATE_CHANGED, _load, build_contacts, build_external_links, build_media, build_projects, build_task_templates,
    build_tasks, build_video, media_items)
from claimflow.plans.project_feed import accepted_project_events, handler_of, patches
from claimflow.session import scratch_path

# Document kind -> (stored response table, key column).
DOCUMENTS = {
    "project": ("project_docs", "project_id"),
    "task": ("task_docs", "assignment_id"),
    "media": ("media_docs", "project_id"),
    "video": ("video_docs", "project_id"),
}

ENTITY_TABLES = ("projects", "contacts", "media", "tasks", "task_templates", "external_links",
                 "video_collab")
ENTITY_KEYS = {
    "projects": ["project_id"],
    "contacts": ["project_id", "contact_email", "contact_type"],
    "media": ["media_id"],
    "tasks": ["assignment_id"],
    "task_templates": ["task_id"],
    "external_links": ["link_id"],
    "video_collab": ["video_collaboration_id"],
}

# How rows meet stored ones, where that is more than replacing their values.
ENTITY_RULES = {
    "projects": {"ignore_nulls": True},
    "task_templates": {"condition": TEMPLATE_CHANGED},
}
# These events carry all that they change.
NO_LOOKUP = "PROJECT_AUTO_XA_LINKING_UNSUCCESSFUL"

RESPONSE_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("key", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])


def _id(c) -> F.Column:
    """A whole-number id from text; anything else is NULL."""
    text = F.trim(c)
    return F.when(text.rlike(r"^-?\d+$"), text.try_cast("bigint"))


def dispatch(events: DataFrame) -> DataFrame:
    """Accepted events with their ``handler`` and the ids they name as numbers."""
    return events.select(
        "trace_id", "event_type", "project_id", "ingested_at", "media_id",
        "task_assignment_id", "video_collaboration_id", "master_file_name",
        handler_of(F.col("event_type")).alias("handler"),
        _id(F.col("project_id")).alias("project_key"),
        _id(F.col("task_assignment_id")).alias("task_key"),
        _id(F.col("media_id")).alias("media_key"))


def lookup_requests(dispatched: DataFrame) -> DataFrame:
    """(kind, key, events): every document the dispatched events need, once.

    Every handled event but that of a failed link needs its project; task events their task, file events the project's
    media list and video events the project's sessions.
    """
    h = F.col("handler")
    handled = dispatched.where((h != "skipped") & (F.col("event_type") != NO_LOOKUP))
    kinds = F.array_compact(F.array(
        F.struct(F.lit("project").alias("kind"), F.col("project_key").alias("key")),
        F.when(h == "task", F.struct(F.lit("task").alias("kind"), F.col("task_key").alias("key"))),
        F.when(h == "media", F.struct(F.lit("media").alias("kind"),
                                      F.col("project_key").alias("key"))),
        F.when(h == "video", F.struct(F.lit("video").alias("kind"),
                                      F.col("project_key").alias("key")))))
    req = handled.select(F.explode(kinds).alias("r")).select("r.kind", "r.key").where(
        F.col("key").isNotNull())
    return req.groupBy("kind", "key").agg(F.count(F.lit(1)).alias("events"))


def stored_responses(spark: SparkSession, root: str) -> DataFrame:
    """All stored lookup responses as (kind, key, fetched_at, http_status, body)."""
    parts = []
    for kind, (table, key) in DOCUMENTS.items():
        docs = _load(spark, root, table, key)
        parts.append(docs.select(F.lit(kind).alias("kind"), F.col(key).cast("bigint").alias("key"),
                                 "fetched_at", "http_status", "body"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def answer_lookups(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Each request with the latest stored response for its key and an outcome.

    ``outcome`` is ``found`` (HTTP 200 with a body), ``failed`` (another response; with its
    lookup-profile category and retryability) or ``not_fetched`` (no response stored).
    """
    latest = latest_by_key(responses, ["kind", "key"], ["fetched_at", "http_status", "body"])
    j = requests.join(latest, ["kind", "key"], "left")
    found = (F.col("http_status") == 200) & F.col("body").isNotNull()
    return j.select(
        "kind", "key", "events", "fetched_at", "http_status",
        F.when(found, F.lit("found")).when(F.col("http_status").isNotNull(), F.lit("failed"))
        .otherwise(F.lit("not_fetched")).alias("outcome"),
        F.when(~found & F.col("http_status").isNotNull(),
               http_lookup_category(F.col("http_status"))).alias("error_category"),
        F.when(~found & F.col("http_status").isNotNull(),
               http_lookup_retryable(F.col("http_status"))).alias("retryable"),
        "body")


def fetch_documents(requests: DataFrame,
                    fetch: Callable[["object"], "object"],
                    partitions: int | None = None) -> DataFrame:
    """Fetch documents live: ``fetch`` receives a pandas frame of (kind, key) rows and returns
    one of ``RESPONSE_SCHEMA`` rows. Keys are made distinct and spread over ``partitions`` tasks
    so that many fetches run at once; the result should be written once before it is reused,
    because re-running the plan fetches again."""
    keys = requests.select("kind", "key").distinct()
    if partitions:
        keys = keys.repartition(partitions, "kind", "key")

    def run(batches):
        for batch in batches:
            yield fetch(batch)

    return keys.mapInPandas(run, RESPONSE_SCHEMA)


def event_outcomes(dispatched: DataFrame, answered: DataFrame, media_rows: DataFrame) -> DataFrame:
    """Per event: ``outcome`` succeeded / failed / failed_permanent / skipped and a reason.

    A non-numeric id the handler needs is permanent; so is a file event whose media id is not
    in its own project's media list. A lookup that failed with a permanent or auth status is
    permanent; one not stored yet or failed transiently is retried (``failed``). Events that need no
    lookup succeed with any project id.
    """
    def side(kind: str, alias: str) -> DataFrame:
        return answered.where(F.col("kind") == kind).select(
            F.col("key").alias(f"{alias}_key_"), F.col("outcome").alias(f"{alias}_outcome"),
            F.col("error_category").alias(f"{alias}_category"))

    proj, task, media, video = (side("project", "p"), side("task", "t"), side("media", "m"),
                                side("video", "v"))
    items = media_rows.select(F.col("project_id").alias("_mp"), F.col("media_id").alias("_mm"),
                              F.lit(True).alias("_item")).distinct()
    j = (dispatched
         .join(proj, F.col("project_key") == F.col("p_key_"), "left")
         .join(task, (F.col("handler") == "task") & (F.col("task_key") == F.col("t_key_")), "left")
         .join(media, (F.col("handler") == "media") & (F.col("project_key") == F.col("m_key_")),
               "left")
         .join(video, (F.col("handler") == "video") & (F.col("project_key") == F.col("v_key_")),
               "left")
         .join(items, (F.col("handler") == "media") & (F.col("project_key") == F.col("_mp"))
               & (F.col("media_key") == F.col("_mm")), "left"))
    h = F.col("handler")

    def lookup_verdict(prefix: str):
        outcome, category = F.col(f"{prefix}_outcome"), F.col(f"{prefix}_category")
        permanent = category.isin("permanent", "auth")
        return (F.when(outcome == "not_fetched", F.lit("failed"))
                .when((outcome == "failed") & permanent, F.lit("failed_permanent"))
                .when(outcome == "failed", F.lit("failed")))

    needed = {"task": "t", "media": "m", "video": "v"}
    outcome = F.when(h == "skipped", F.lit("skipped")).when(
        F.col("project_key").isNull(), F.lit("failed_permanent"))
    reason = F.when(h == "skipped", F.lit("unhandled_type")).when(
        F.col("project_key").isNull(), F.lit("invalid_project_id"))
    outcome = outcome.when((h == "task") & F.col("task_key").isNull(), F.lit("failed_permanent"))
    reason = reason.when((h == "task") & F.col("task_key").isNull(),
                         F.lit("invalid_assignment_id"))
    outcome = outcome.when(F.col("event_type") == NO_LOOKUP, F.lit("succeeded"))
    reason = reason.when(F.col("event_type") == NO_LOOKUP, F.lit(None))
    outcome = outcome.when(lookup_verdict("p").isNotNull(), lookup_verdict("p"))
    reason = reason.when(lookup_verdict("p").isNotNull(), F.lit("project_lookup"))
    for handler, prefix in needed.items():
        v = lookup_verdict(prefix)
        outcome = outcome.when((h == handler) & v.isNotNull(), v)
        reason = reason.when((h == handler) & v.isNotNull(), F.lit(f"{handler}_lookup"))
    missing_item = (h == "media") & F.col("_item").isNull()
    outcome = outcome.when(missing_item, F.lit("failed_permanent")).otherwise(F.lit("succeeded"))
    reason = reason.when(missing_item, F.lit("media_not_found"))
    return j.select("trace_id", "event_type", "handler", "project_key", "task_key", "media_key",
                    "ingested_at", outcome.alias("outcome"), reason.alias("reason"))


class ProjectJob:
    """The project-feed job over the raw tables under ``root``: events, lookups, outcomes and
    the entity rows of successful events. Attributes are lazy DataFrames."""

    def __init__(self, spark: SparkSession, root: str, events: DataFrame | None = None):
        self.spark = spark
        self.root = root
        self._events = events
        self.docs = {kind: _load(spark, root, table, key)
                     for kind, (table, key) in DOCUMENTS.items()}

    @cached_property
    def events(self) -> DataFrame:
        """Accepted events, written once: every later stage starts from them."""
        events = self._events
        if events is None:
            events = accepted_project_events(self.spark, self.root)
        return materialize(events, "project-events")

    @cached_property
    def dispatched(self) -> DataFrame:
        return dispatch(self.events)

    @cached_property
    def requests(self) -> DataFrame:
        return lookup_requests(self.dispatched)

    def _answers(self, body: Column) -> DataFrame:
        responses = None
        for kind, (_, key) in DOCUMENTS.items():
            part = self.docs[kind].select(F.lit(kind).alias("kind"),
                                          F.col(key).cast("bigint").alias("key"),
                                          "fetched_at", "http_status", body.alias("body"))
            responses = part if responses is None else responses.unionByName(part)
        return answer_lookups(self.requests, responses)

    @cached_property
    def answered(self) -> DataFrame:
        return self._answers(F.col("body"))

    @cached_property
    def media_items(self) -> DataFrame:
        return media_items(self.docs["media"])

    @cached_property
    def outcomes(self) -> DataFrame:
        """Per-event outcomes, written once (one narrow row per event)."""
        # Whether there is a body decides; the documents themselves need not move.
        answered = self._answers(F.when(F.col("body").isNotNull(), F.lit(""))).drop("body")
        return materialize(event_outcomes(self.dispatched, answered, self.media_items), "event-outcomes")

    def of_projects(self, projects: DataFrame) -> ProjectJob:
        """This job for the events of ``projects`` (their ``project_id``) only, with the outcomes it has found."""
        part = ProjectJob(self.spark, self.root, self.events.join(projects, "project_id", "left_semi"))
        part.outcomes = materialize(self.outcomes.join(part.events, "trace_id", "left_semi"), "event-outcomes")
        return part

    def _keys(self, handler: str, column: str) -> DataFrame:
        ok = self.outcomes.where((F.col("outcome") == "succeeded") & (F.col("handler") == handler))
        return ok.select(F.col(column).alias("_k")).distinct()

    def _docs_for(self, kind: str, keys: DataFrame) -> DataFrame:
        key = DOCUMENTS[kind][1]
        return self.docs[kind].join(keys, F.col(key).cast("bigint") == F.col("_k"),
                                    "left_semi")

    def entity_rows(self) -> dict[str, DataFrame]:
        """The seven entity tables from the documents of successful events."""
        ok = self.outcomes.where(F.col("outcome") == "succeeded")
        projects_named = ok.select(F.col("project_key").alias("_k")).distinct()
        project_docs = self._docs_for("project", projects_named)
        task_docs = self._docs_for("task", self._keys("task", "task_key"))
        media_ok = ok.where(F.col("handler") == "media").select(
            F.col("project_key").alias("_mp"), F.col("media_key").alias("_mm")).distinct()
        media = build_media(self._docs_for("media", self._keys("media", "project_key"))).join(
            media_ok, (F.col("project_id") == F.col("_mp")) & (F.col("media_id") == F.col("_mm")),
            "left_semi")
        update_events = self.events.join(
            ok.where(F.col("handler").isin("project", "project_update")).select("trace_id"),
            "trace_id", "left_semi")
        return {
            "projects": build_projects(project_docs, patches(update_events)),
            "contacts": build_contacts(project_docs, task_docs),
            "media": media,
            "tasks": build_tasks(task_docs),
            "task_templates": build_task_templates(task_docs),
            "external_links": build_external_links(task_docs),
            "video_collab": build_video(self._docs_for("video", self._keys("video", "project_key"))),
        }

    def summary(self) -> DataFrame:
        """Per handler: events, outcomes, lookups made and entity rows produced."""
        per = self.outcomes.groupBy("handler").agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("outcome") == "succeeded").alias("succeeded"),
            F.count_if(F.col("outcome") == "failed").alias("failed"),
            F.count_if(F.col("outcome") == "failed_permanent").alias("failed_permanent"))
        kind_of = {"project": "project", "task": "task", "media": "media", "video": "video"}
        looked = self.dispatched.where((F.col("handler") != "skipped") & (F.col("event_type") != NO_LOOKUP)).select(
            "handler", F.lit("project").alias("kind"), F.col("project_key").alias("key"))
        for handler, kind in kind_of.items():
            if handler == "project":
                continue
            col = "task_key" if handler == "task" else "project_key"
            looked = looked.unionByName(self.dispatched.where(F.col("handler") == handler).select(
                "handler", F.lit(kind).alias("kind"), F.col(col).alias("key")))
        lookups = (looked.where(F.col("key").isNotNull()).distinct()
                   .groupBy("handler").agg(F.count(F.lit(1)).alias("lookups")))
        rows = self.entity_rows()
        produced = {
            "project": ["projects", "contacts"], "project_update": ["projects"],
            "task": ["tasks", "task_templates", "external_links"], "media": ["media"],
            "video": ["video_collab"],
        }
        counts = []
        for handler, tables in produced.items():
            for table in tables:
                own = rows[table]
                if table in ("projects", "contacts"):  # more than one handler writes these
                    own = own.join(self._keys(handler, "project_key"), F.col("project_id") == F.col("_k"), "left_semi")
                counts.append(own.select(F.lit(handler).alias("handler"), F.lit(table).alias("table")))
        produced_rows = counts[0]
        for c in counts[1:]:
            produced_rows = produced_rows.unionByName(c)
        wide = produced_rows.groupBy("handler").pivot("table", list(ENTITY_TABLES)).count()
        out = per.join(lookups, "handler", "left").join(wide, "handler", "left")
        zero = F.lit(0).cast("bigint")
        return out.select("handler", "events", "succeeded", "failed", "failed_permanent",
                          F.coalesce("lookups", zero).alias("lookups"),
                          *[F.coalesce(F.col(t), zero).alias(f"{t}_rows")
                            for t in ENTITY_TABLES])

    def write_tables(self, out_dir: str, as_of=AS_OF) -> DataFrame:
        """Upsert the seven entity tables under ``out_dir``, new rows dated ``as_of``; returns
        (table, inserted, updated, version). A table that fails is reported with its error and the others are
        still written."""
        rows = []
        for table, df in self.entity_rows().items():
            try:
                got = upsert(self.spark, f"{out_dir}/{table}", stamped(df, as_of), ENTITY_KEYS[table],
                             **ENTITY_RULES.get(table, {}))
                rows.append((table, got["inserted"], got["updated"], got["version"], None))
            except Exception as exc:  # one table's failure must not stop the others
                rows.append((table, None, None, None, f"{type(exc).__name__}: {exc}"[:500]))
        return self.spark.createDataFrame(
            rows, "table string, inserted bigint, updated bigint, version int, error string")


# ------------------------------------------------------------------------ report media


def task_event_rows(dispatched: DataFrame, task_docs: DataFrame, project_docs: DataFrame,
                    media: DataFrame) -> DataFrame:
    """Task events denormalised with their task (required), project (required) and the task's
    report media (optional): 25 fields, the form response kept as JSON text."""
    from claimflow.plans.entities import latest_docs

    r = unwrap(parse_doc("body"))
    tasks = latest_docs(task_docs, "assignment_id").select(
        F.col("assignment_id").alias("_tk"), r.alias("t"))
    projects = latest_docs(project_docs, "project_id").select(
        F.col("project_id").alias("_pk"), r.alias("p"))
    ev = dispatched.where((F.col("handler") == "task") & F.col("task_key").isNotNull()
                          & F.col("project_key").isNotNull())
    t, p = F.col("t"), F.col("p")
    members = F.try_variant_get(p, "$.teamMembers", "array<variant>")
    member_mfn = F.get(F.filter(F.transform(members, lambda m: as_text(m, "$.mfn")),
                                lambda x: x.isNotNull()), 0)
    report = media.select(F.col("media_id").alias("_rm"), "full_download_link",
                          "media_description")
    j = (ev.join(tasks, F.col("task_key") == F.col("_tk"))
         .join(projects, F.col("project_key") == F.col("_pk"))
         .withColumn("report_id", as_long(t, "$.pdfProjectMediaId"))
         .join(report, F.col("report_id") == F.col("_rm"), "left"))
    pr = "$.project"
    return j.select(
        "trace_id", "event_type", "project_id",
        as_text(p, f"{pr}.projectNumber").alias("claim_number"),
        as_text(p, f"{pr}.status").alias("project_status"),
        as_text(p, f"{pr}.customerInformation.firstName").alias("customer_firstname"),
        as_text(p, f"{pr}.customerInformation.lastName").alias("customer_lastname"),
        as_text(p, f"{pr}.address.street1").alias("loss_address_street"),
        as_text(p, f"{pr}.address.city").alias("loss_address_city"),
        as_text(p, f"{pr}.address.stateProvince").alias("loss_address_state_province"),
        as_text(p, f"{pr}.address.zipPostcode").alias("loss_address_zip_postcode"),
        F.coalesce(as_text(p, f"{pr}.mfn"), as_text(p, f"{pr}.masterFileName"), member_mfn)
        .alias("mfn"),
        F.coalesce(as_long(t, "$.assignmentId"), F.col("task_key")).cast("string")
        .alias("task_assignment_id"),
        as_long(t, "$.taskId").alias("task_id"),
        as_text(t, "$.formId").alias("form_id"),
        as_text(t, "$.taskName").alias("task_name"),
        as_text(t, "$.status").alias("task_status"),
        as_text(t, "$.dateAssigned").alias("date_task_assigned"),
        as_text(t, "$.dateCompleted").alias("date_task_completed"),
        as_text(t, "$.cancelledDate").alias("cancelled_date"),
        F.to_json(F.try_variant_get(t, "$.response", "variant")).alias("form_response"),
        "report_id",
        F.col("full_download_link").alias("report_url"),
        F.col("media_description").alias("report_name"),
        F.col("_rm").cast("string").alias("media_id"))


# ------------------------------------------------------------------------ jobs


def document_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every document the accepted events need, answered from the stored responses."""
    job = ProjectJob(spark, root)
    return job.answered


def handler_summary(spark: SparkSession, root: str) -> DataFrame:
    return ProjectJob(spark, root).summary()


def task_event_feed(spark: SparkSession, root: str) -> DataFrame:
    job = ProjectJob(spark, root)
    return task_event_rows(job.dispatched, job.docs["task"], job.docs["project"],
                           build_media(job.docs["media"]))


def project_entity_tables(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Run the whole job and upsert the seven entity tables under ``out_dir`` (a fresh folder
    under the checkpoint folder when not given); returns the per-table write counts."""
    target = out_dir or scratch_path(spark, "entity-tables")
    return ProjectJob(spark, root).write_tables(target)
