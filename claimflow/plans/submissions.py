"""Repair-form submissions: the wide submissions table, partner payloads and their outcomes.

``form_submission_rows`` makes one row of each tracked form: its task, the link recipient, a column
for each question in ``QUESTIONS`` and every answer as JSON. The pivot is one grouped aggregation
per assignment. ``partner_payload_rows`` turns completed rows into the nested record that the repair
partner receives; ``classify_submissions`` splits the partner's responses into success and error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.lenient import parse_doc, unwrap, as_text
from claimflow.functions.text import parse_instant, strip
from claimflow.operators.collapse import latest_by_key
from claimflow.operators.materialize import materialize
from claimflow.operators.upsert import read_current, upsert
from claimflow.plans.defaults import AS_OF
from claimflow.plans.entities import _load, build_media, latest_docs
from claimflow.plans.forms import (extract_answers, form_attachment_rows, qualifying_rows,
                                   track_status)
from claimflow.session import scratch_path

# Columns filled from answers: name, type, and the form's group and question (in any case).
QUESTIONS = (
    ("inspection_date", "string", "Site Details", "Date of inspection"),
    ("insured_present", "boolean", "Site Details", "Is the insured present for the inspection?"),
    ("respondent_first_name", "string", "Respondent", "First name"),
    ("respondent_last_name", "string", "Respondent", "Last name"),
    ("respondent_role", "string", "Respondent", "Role"),
    ("respondent_phone", "string", "Respondent", "Phone"),
    ("respondent_email", "string", "Respondent", "Email"),
    ("upper_cabinets_damaged", "boolean", "Cabinet Damage", "Are upper cabinets damaged?"),
    ("upper_cabinets_feet", "double", "Cabinet Damage", "Linear feet of upper cabinets"),
    ("lower_cabinets_damaged", "boolean", "Cabinet Damage", "Are lower cabinets damaged?"),
    ("lower_cabinets_feet", "double", "Cabinet Damage", "Linear feet of lower cabinets"),
    ("cabinet_material", "string", "Cabinet Damage", "Cabinet material"),
    ("countertop_damaged", "boolean", "Countertops", "Is the countertop damaged?"),
    ("countertop_feet", "double", "Countertops", "Countertop length"),
    ("parts_available", "string", "Replacement", "Are replacement parts available?"),
    ("damage_description", "string", "Replacement", "Damage description"),
)

# Part of the kitchen that the images of a question show, by question key.
IMAGE_PARTS = {"photos_of_lower_cabinets": "lower_cabinets", "countertop_photos": "countertop"}

TASK_COLUMNS = (
    ("assignment_id", "bigint"), ("task_id", "bigint"), ("task_name", "string"),
    ("project_id", "string"), ("form_id", "string"), ("form_response_id", "string"),
    ("status", "string"), ("event_id", "string"), ("date_assigned", "timestamp"),
    ("date_completed", "timestamp"), ("assignor_email", "string"),
    ("external_link_url", "string"), ("customer_first_name", "string"),
    ("customer_last_name", "string"), ("customer_email", "string"), ("customer_phone", "string"),
)
SUBMISSION_SCHEMA = (
    *TASK_COLUMNS, *((name, kind) for name, kind, _, _ in QUESTIONS), ("raw_data", "string"),
    ("ingested_at", "timestamp"), ("created_at", "timestamp"), ("updated_at", "timestamp"),
)
SUBMISSION_COLUMNS = [c for c, _ in SUBMISSION_SCHEMA]

MIN_DESCRIPTION_WORDS = 10


# ------------------------------------------------------------------------ pivot


def _typed(answer: Column, kind: str) -> Column:
    """An answer as a column of type ``kind``, NULL if it can't be one; yes/no texts are lower case."""
    if kind == "boolean":
        return answer["bool_value"]
    if kind == "double":
        return F.coalesce(answer["number_value"], answer["text_value"].try_cast("double"))
    return F.coalesce(F.when(answer["bool_value"], "yes").when(~answer["bool_value"], "no"),
                      answer["option_value"], answer["text_value"], answer["number_text"])


def pivot_answers(ans: DataFrame, questions=QUESTIONS) -> DataFrame:
    """One row per assignment with a column for each of ``questions``.

    A question asked again in the same form counts as it was answered last, also when left empty.
    """
    asked = F.struct(F.lower(strip("group_name")), F.lower(strip("question_text")))
    answer = F.struct("text_value", "number_value", "number_text", "option_value", "bool_value")
    rows = ans.select("assignment_id", asked.alias("asked"), answer.alias("answer"),
                      F.struct("group_pos", "question_pos").alias("place"))

    def last(group: str, question: str) -> Column:
        wanted = F.struct(F.lit(group.lower()), F.lit(question.lower()))
        return F.max_by("answer", F.when(F.col("asked") == wanted, F.col("place")))

    return (rows.groupBy("assignment_id").agg(*[last(g, q).alias(name) for name, _, g, q in questions])
            .select("assignment_id", *[_typed(F.col(name), kind).alias(name) for name, kind, _, _ in questions]))


def raw_answers_json(ans: DataFrame) -> DataFrame:
    """``assignment_id, raw_data``: every answer as ``{group: [{q, a, id}, ...]}`` JSON.

    Groups of the same (stripped) name are merged in form order; ``a`` is the extracted value
    (boolean for yes/no options, number, text or media id list).
    """
    b = F.col("bool_value")
    t = F.col("answer_type")
    a = (F.when((t == "option") & b.isNotNull(), b.cast("variant"))
         .when(t == "option", F.col("option_value").cast("variant"))
         .when(t == "text", F.col("text_value").cast("variant"))
         .when(t == "number", F.col("number_value").cast("variant"))
         .when(t == "image", F.col("media_ids").cast("variant")))
    item = F.to_json(F.struct(strip("question_text").alias("q"), a.alias("a"),
                              F.col("control_id").alias("id")), {"ignoreNullFields": "false"})
    per_group = (ans.select("assignment_id", F.coalesce(strip("group_name"), F.lit("")).alias("g"),
                            "group_pos", "question_pos", item.alias("item"))
                 .groupBy("assignment_id", "g")
                 .agg(F.min("group_pos").alias("first_pos"),
                      F.sort_array(F.collect_list(F.struct("group_pos", "question_pos",
                                                           "item"))).alias("_items")))
    # The group name as a JSON string literal, then "name":[item, ...] per group.
    name = F.regexp_extract(F.to_json(F.struct(F.col("g").alias("k"))), r'^\{"k":(.*)\}$', 1)
    entry = F.concat(name, F.lit(":["), F.array_join(
        F.transform("_items", lambda x: x["item"]), ","), F.lit("]"))
    per_form = per_group.groupBy("assignment_id").agg(
        F.sort_array(F.collect_list(F.struct("first_pos", entry.alias("e")))).alias("_groups"))
    return per_form.select("assignment_id", F.concat(
        F.lit("{"), F.array_join(F.transform("_groups", lambda x: x["e"]), ","), F.lit("}"))
        .alias("raw_data"))


def task_details(task_docs: DataFrame) -> DataFrame:
    """Per assignment, the fields of its latest task document the submissions table keeps."""
    r = unwrap(parse_doc("body"))
    latest = latest_docs(task_docs, "assignment_id").select("assignment_id", r.alias("r"))
    r = F.col("r")
    link = "$.externalLinkData"
    return latest.select(
        F.col("assignment_id").cast("bigint").alias("assignment_id"),
        F.try_variant_get(r, "$.taskId", "bigint").alias("task_id"),
        as_text(r, "$.taskName").alias("task_name"),
        as_text(r, "$.projectId").alias("doc_project_id"),
        as_text(r, "$.formId").alias("form_id"),
        as_text(r, "$.formResponseId").alias("form_response_id"),
        parse_instant(as_text(r, "$.dateAssigned")).alias("date_assigned"),
        parse_instant(as_text(r, "$.dateCompleted")).alias("date_completed"),
        as_text(r, "$.assignorEmail").alias("assignor_email"),
        as_text(r, f"{link}.url").alias("external_link_url"),
        as_text(r, f"{link}.firstName").alias("customer_first_name"),
        as_text(r, f"{link}.lastName").alias("customer_last_name"),
        as_text(r, f"{link}.email").alias("customer_email"),
        as_text(r, f"{link}.phone").alias("customer_phone"))


def current_forms(tracked: DataFrame) -> DataFrame:
    """One tracked event per assignment: its latest completed event, else its latest other
    valid event. A completed form is never replaced by a later non-completed one."""
    valid = tracked.where(F.col("next_step") != "rejected").withColumn(
        "_done", (F.col("status") == "COMPLETED").cast("int"))
    return latest_by_key(valid.select("assignment_id", "_done", "ingested_at", "trace_id",
                                      "status", "next_step", "project_id"),
                         ["assignment_id"], ["_done", "ingested_at", "trace_id"])


def form_submission_rows(tracked: DataFrame, task_docs: DataFrame, ans: DataFrame,
                         as_of=AS_OF) -> DataFrame:
    """The submission row of each tracked form, with answers only for completed ones.

    The current forms and the completed forms' answers feed several branches, so each is written once.
    """
    forms = materialize(current_forms(tracked), "current-forms")
    done = forms.where(F.col("status") == "COMPLETED").select("assignment_id")
    done_ans = materialize(ans.join(done, "assignment_id", "left_semi"), "completed-answers")
    wide = forms
    for part in (task_details(task_docs), pivot_answers(done_ans), raw_answers_json(done_ans)):
        wide = wide.join(part, "assignment_id", "left")
    stamp = F.lit(as_of)
    given = {"project_id": F.coalesce(F.col("project_id").cast("string"), F.col("doc_project_id")),
             "event_id": F.col("trace_id"),
             "ingested_at": stamp, "created_at": stamp, "updated_at": stamp}
    return wide.select(*[given.get(c, F.col(c)).cast(kind).alias(c) for c, kind in SUBMISSION_SCHEMA])


def write_form_submissions(spark: SparkSession, path: str, rows: DataFrame) -> dict[str, int]:
    """Upsert submission rows on ``assignment_id``; a stored completed form is only replaced by
    another completed one, and ``created_at`` is kept from the first write."""
    keep_done = ~((F.col("t.status") == "COMPLETED") & (F.col("s.status") != "COMPLETED"))
    return upsert(spark, path, rows, ["assignment_id"],
                  condition=keep_done)


def _tracked_forms(spark: SparkSession, root: str) -> DataFrame:
    return track_status(qualifying_rows(spark, root), keep=("ingested_at",))


def submission_rows(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    docs = _load(spark, root, "task_docs", "assignment_id")
    return form_submission_rows(_tracked_forms(spark, root), docs, extract_answers(docs), as_of)


def form_submissions_table(spark: SparkSession, root: str, as_of=AS_OF, table: str | None = None) -> DataFrame:
    """The submissions table after upserting every tracked form of the feed."""
    table = table or scratch_path(spark, "form-submissions")
    rows = submission_rows(spark, root, as_of)
    write_form_submissions(spark, table, rows)
    stored = read_current(spark, table)
    return rows.limit(0) if stored is None else stored.select(rows.columns)


# ------------------------------------------------------------------------ partner payloads


def _digits_phone(c: Column) -> Column:
    """Digits only; an 11-digit number starting with 1 loses the country code."""
    d = F.regexp_replace(F.coalesce(c, F.lit("")), r"[^0-9]", "")
    return F.when((F.length(d) == 11) & d.startswith("1"), F.substring(d, 2, 10)).otherwise(d)


def _pad_words(text: Column, n: int = MIN_DESCRIPTION_WORDS) -> Column:
    """Text with fewer than ``n`` words repeated whole (single-spaced) until it has ``n``."""
    t = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(t, r"\s+"), lambda w: w != "")
    k = F.size(words)
    reps = F.ceil(F.lit(float(n)) / k).cast("int")
    padded = F.array_join(F.flatten(F.array_repeat(words, reps)), " ")
    return F.when((k == 0) | (k >= n), t).otherwise(padded)


def _yes_no(c: Column) -> Column:
    """'yes' / 'no' from stored yes/no text; a missing value gives 'No'."""
    return F.when(c.isNull(), F.lit("No")).when(
        F.lower(F.trim(c)).isin("yes", "true", "1"), F.lit("yes")).otherwise(F.lit("no"))


def _whole(c: str) -> Column:
    """Round half to even, NULL kept."""
    return F.bround(c, 0).cast("bigint")


def _text(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(""))


def _full_name(first: str, last: str) -> Column:
    return F.concat_ws(" ", empty_or_null(F.col(first)), empty_or_null(F.col(last)))


def partner_payload_rows(rows: DataFrame, attachments: DataFrame, projects: DataFrame) -> DataFrame:
    """The nested partner record of each completed submission row, also as JSON text.

    ``attachments`` gives the images; those without a URL or of no known part are not sent.
    ``projects`` gives the insured party. Missing flags become false and missing texts ''.
    """
    parts = F.create_map(*[F.lit(x) for pair in IMAGE_PARTS.items() for x in pair])
    images = (attachments.select("assignment_id", "display_order", "media_id", F.col("media_url").alias("url"),
                                 F.try_element_at(parts, "question_key").alias("part"))
              .where("part is not null and url is not null").groupBy("assignment_id")
              .agg(F.sort_array(F.collect_list(F.struct("part", "display_order", "media_id", "url"))).alias("images")))
    done = (rows.where(F.col("status") == "COMPLETED").join(images, "assignment_id", "left")
            .join(projects, F.col("project_id") == F.col("_pid").cast("string"), "left"))

    def damage(part: str) -> Column:
        return F.struct(F.coalesce(f"{part}_damaged", F.lit(False)).alias("damaged"),
                        _whole(f"{part}_feet").alias("linear_feet")).alias(part)

    payload = F.struct(
        F.struct("assignment_id", "event_id", _text("project_id").alias("project_id"),
                 _text("_project_number").alias("claim_number"), "date_completed").alias("claim"),
        F.struct(_full_name("_first", "_last").alias("name"), _text("_street").alias("street"),
                 _text("_city").alias("city"), _text("_state").alias("state"), _text("_zip").alias("zip_code"),
                 _text("_country").alias("country")).alias("insured"),
        F.struct(_full_name("respondent_first_name", "respondent_last_name").alias("name"),
                 _text("respondent_role").alias("role"), _digits_phone(F.col("respondent_phone")).alias("phone"),
                 _text("respondent_email").alias("email")).alias("respondent"),
        F.struct(_pad_words(F.col("damage_description")).alias("description"), damage("upper_cabinets"),
                 damage("lower_cabinets"), damage("countertop"), _text("cabinet_material").alias("material"),
                 _yes_no(F.col("parts_available")).alias("parts_available")).alias("damage"),
        F.coalesce(F.transform("images", lambda i: F.struct(i["part"].alias("part"), i["url"].alias("url"))),
                   F.array().cast("array<struct<part:string,url:string>>")).alias("images"))
    return done.select("assignment_id", "event_id", payload.alias("payload"),
                       F.to_json(payload, {"ignoreNullFields": "false"}).alias("payload_json"))


def empty_or_null(c: Column) -> Column:
    return F.when(c != "", c)


def insured_parties(project_docs: DataFrame) -> DataFrame:
    """Insured name and address from the latest project document of each project."""
    r = unwrap(parse_doc("body"))
    latest = latest_docs(project_docs, "project_id").select("project_id", r.alias("r"))
    r = F.col("r")
    p = "$.project"
    return latest.select(
        F.col("project_id").alias("_pid"),
        F.try_variant_get(r, f"{p}.customerInformation.firstName", "string").alias("_first"),
        F.try_variant_get(r, f"{p}.customerInformation.lastName", "string").alias("_last"),
        F.try_variant_get(r, f"{p}.address.street1", "string").alias("_street"),
        F.try_variant_get(r, f"{p}.address.city", "string").alias("_city"),
        F.try_variant_get(r, f"{p}.address.stateProvince", "string").alias("_state"),
        F.try_variant_get(r, f"{p}.address.zipPostcode", "string").alias("_zip"),
        F.try_variant_get(r, f"{p}.address.country", "string").alias("_country"),
        F.try_variant_get(r, f"{p}.projectNumber", "string").alias("_project_number"))


def partner_payloads(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """The partner record (nested struct and its JSON text) per completed form."""
    docs = _load(spark, root, "task_docs", "assignment_id")
    ans = extract_answers(docs)
    media = build_media(_load(spark, root, "media_docs", "project_id"))
    return partner_payload_rows(form_submission_rows(_tracked_forms(spark, root), docs, ans, as_of),
                                form_attachment_rows(ans, media),
                                insured_parties(_load(spark, root, "project_docs", "project_id")))


# ------------------------------------------------------------------------ outcomes


def classify_submissions(responses: DataFrame) -> DataFrame:
    """Split partner responses into ``success`` and ``error``.

    ``responses`` has ``http_status`` (int, NULL when no response was read), ``body`` (text)
    and ``disconnected`` (the connection dropped before the body was read). A 2xx response is a
    success; so is an error whose body says the record ``already exists`` (a duplicate
    submission), and a disconnect after a 2xx status. Everything else is an error.
    """
    status = F.col("http_status")
    ok = status.between(200, 299)
    duplicate = F.lower(F.coalesce(F.col("body"), F.lit(""))).contains("already exists")
    stream = (F.when(ok, F.lit("success"))
              .when(duplicate, F.lit("success"))
              .otherwise(F.lit("error")))
    reason = (F.when(ok & F.coalesce(F.col("disconnected"), F.lit(False)),
                     F.lit("disconnected_after_accept"))
              .when(ok, F.lit("accepted"))
              .when(duplicate, F.lit("duplicate"))
              .when(status.isNull(), F.lit("no_response"))
              .otherwise(F.concat(F.lit("http_"), status.cast("string"))))
    return responses.withColumn("stream", stream).withColumn("reason", reason)
