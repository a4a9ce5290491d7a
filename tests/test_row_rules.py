"""Edge values in row rules. The URLs, messages and files are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from claimflow.functions import urls as U
from claimflow.plans.attachments import audit_urls, screen_transfers
from claimflow.plans.claim_files import extract_loss_notices
from claimflow.plans.entities import lenient_project_fields
from claimflow.plans.project_feed import parse_project_messages
from claimflow.plans.retries import package_failed_rows
from claimflow.plans.status_feed import parse_status_messages

NOW = dt.datetime(2024, 3, 10, tzinfo=dt.UTC)
HOST = sorted(U.DEFAULT_ALLOWED_HOSTS)[0]


def test_only_links_that_are_still_valid_are_expiring(spark):
    start = int(NOW.timestamp() * 1000)
    urls = [f"https://{HOST}/a.pdf?systemDate={start - age}&expires=60000" for age in (30_000, 90_000)]
    tasks = spark.createDataFrame([("t", i, str(i), u) for i, u in enumerate(urls)],
                                  "trace_id string, position int, media_id string, attachment_url string")
    found = {r["position"]: r["reason"] for r in screen_transfers(tasks, NOW).collect()}
    assert found == {0: "expiring_link", 1: None}


def test_missing_urls_are_empty(spark):
    found = audit_urls(spark.createDataFrame([(None,), (" ",)], "url string")).collect()
    assert [(r["allowed"], r["reason"]) for r in found] == [(False, "empty")] * 2


def test_unreadable_lifetimes_give_no_times(spark):
    urls = [f"https://h/a?X-Amz-Date=20240301T000000Z&X-Amz-Expires={'9' * 18}",
            f"https://h/a?systemDate={'9' * 18}&expires=1000"]
    df = U.with_link_expiry(spark.createDataFrame([(u,) for u in urls], "url string"), "url", NOW)
    assert [(r["expires_at"], r["expired"], r["parse_error"] is None) for r in df.collect()] == [
        (None, False, False)] * 2


def test_values_must_be_json_objects(spark):
    good = '\n {"type": "a.status.Open", "traceId": "1", "event_type": "X", "project_id": 5} \t'
    values = [good, good.replace('"', "'"), good + "x", "[" + good + "]"]
    df = spark.createDataFrame([("t", 0, i, NOW, None, v.encode(), None) for i, v in enumerate(values)],
                               "topic string, partition int, offset long, timestamp timestamp, key binary, "
                               "value binary, headers array<struct<key string, value binary>>")
    for parse in (parse_status_messages, parse_project_messages):
        found = {r["offset"]: r["reject_reason"] for r in parse(df).collect()}
        assert found == {0: None, 1: "invalid_json", 2: "invalid_json", 3: "invalid_json"}


def test_envelopes_stay_below_the_limit(spark):
    rows = spark.range(40).select(F.lit("b").alias("batch"), "id", F.repeat(F.lit("x"), F.expr(
        "int(if(id < 5, 400, 10))")).alias("text"))
    found = package_failed_rows(rows, "batch", ["id"], 1000).collect()
    assert sum(r["rows"] for r in found) == 40 and max(r["bytes"] for r in found) <= 1000


def test_loss_notice_text_is_kept_as_given(spark):
    text = ('<?xml version="1.0"?>\n<!-- two\nlines -->\n<XACTDOC><XACTNET_INFO transactionId=" 01 "/>'
            "<ADM/><CONTACTS/></XACTDOC>")
    df = spark.createDataFrame([("firstNoticeOfLossReceived/a/t/f.xml", text)], "path string, content string")
    assert [r["transaction_id"] for r in extract_loss_notices(df).collect()] == [" 01 "]


def test_ids_beyond_32_bits_are_read_and_counts_out_of_range_are_null(spark):
    """The documents are made up."""
    bodies = ['{"project": {"projectId": 9007199254740993, "yearBuilt": 3000000005, "squareFootage": -42.9}}',
              '{"project": {"projectId": " 3000000005 ", "yearBuilt": "3000000005", "squareFootage": 1e30}}',
              '{"project": {"projectId": 1e30, "yearBuilt": true, "squareFootage": "42"}}']
    docs = spark.createDataFrame([(i, NOW, 200, b) for i, b in enumerate(bodies)],
                                 "project_id bigint, fetched_at timestamp, http_status int, body string")
    rows = lenient_project_fields(docs).orderBy("project_id").select("doc_project_id", "year_built", "square_footage")
    assert [tuple(r) for r in rows.collect()] == [
        (9007199254740993, None, -42), (3000000005, None, None), (None, 1, 42)]
