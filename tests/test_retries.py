"""Delayed-retry release, failure routing and failed-row envelopes on built rows."""

from __future__ import annotations

import json
import math
from datetime import datetime

from pyspark.sql import functions as F

from claimflow.operators.numbering import number_rows
from claimflow.plans import attachments, retries
from claimflow.sources.messages import LOG_SCHEMA

AS_OF = datetime(2024, 3, 10, 12)


def _retry(offset, **headers):
    hdrs = [(k, bytearray(v.encode())) for k, v in headers.items()]
    return ("retry-delayed", 0, offset, datetime(2024, 3, 10), bytearray(b"k"),
            bytearray(json.dumps({"task": offset}).encode()), hdrs)


def test_release_checks_in_order(spark):
    # made-up retry messages for the test, with missing and malformed headers
    ok = {"target_topic": "downloads-pending", "trace_id": "t"}
    rows = [
        _retry(1, retry_count="1", scheduled_retry_time="2024-03-10T11:00:00Z", **ok),
        _retry(2, retry_count="1", scheduled_retry_time="2024-03-10T13:00:00Z", **ok),
        _retry(3, scheduled_retry_time="2024-03-10T11:00:00Z", **ok),
        _retry(4, retry_count="two", scheduled_retry_time="2024-03-10T11:00:00Z", **ok),
        _retry(5, retry_count="9", scheduled_retry_time="2024-03-10T11:00:00Z", **ok),
        _retry(6, retry_count="1", scheduled_retry_time="yesterday", **ok),
        _retry(7, retry_count="1", scheduled_retry_time="2024-03-10T11:00:00Z",
               target_topic="nowhere", trace_id="t"),
        _retry(7, retry_count="1", scheduled_retry_time="2024-03-10T11:00:00Z",
               target_topic="nowhere", trace_id="t"),
    ]
    df = spark.createDataFrame(rows, LOG_SCHEMA)
    got = {r["offset"]: (r["outcome"], r["reason"])
           for r in retries.release_retries(df, AS_OF).collect()}
    assert got == {1: ("due", None), 2: ("waiting", None), 3: ("dead", "missing_header"),
                   4: ("dead", "bad_count"), 5: ("dead", "exhausted"), 6: ("dead", "bad_time"),
                   7: ("dead", "unknown_target")}
    out = retries.redeliveries(retries.release_retries(df, AS_OF)).collect()
    assert [(r["topic"], r["source_offset"]) for r in out] == [("downloads-pending", 1)]


def test_route_failures_delays_and_dead_letters(spark):
    rows = [("m0", "t", "failed", 0, "transient", "x"), ("m1", "t", "failed", 3, "transient", "x"),
            ("m2", "t", "failed", 4, "transient", "x"),
            ("m3", "t", "failed_permanent", 0, "permanent", "y" * 900)]
    df = spark.createDataFrame(rows, "media_id string, trace_id string, status string, "
                                     "retry_count int, error_category string, "
                                     "error_message string")
    got = {r["media_id"]: r for r in attachments.route_failures(df, AS_OF).collect()}
    assert got["m0"]["route"] == "retry" and got["m0"]["next_retry_count"] == 1
    assert (got["m0"]["due_at"] - AS_OF).total_seconds() == 300
    assert (got["m1"]["due_at"] - AS_OF).total_seconds() == 2400
    assert got["m2"]["route"] == "dead_letter" and got["m3"]["route"] == "dead_letter"


def test_envelopes_split_into_equal_counts(spark):
    rows = [("b1", i, "x" * 100) for i in range(50)] + [("b2", 0, "small"),
                                                       ("b3", 0, "z" * 2000)]
    df = spark.createDataFrame(rows, "batch string, n int, payload string")
    out = retries.package_failed_rows(df, "batch", ["n"], max_bytes=1000).collect()
    b1 = sorted((r for r in out if r["batch_id"] == "b1"), key=lambda r: r["chunk"])
    total = sum(r["bytes"] for r in b1)
    assert len(b1) == math.ceil(total / 1000) == b1[0]["chunks"]
    assert {r["rows"] for r in b1} <= {50 // len(b1), 50 // len(b1) + 1}
    assert b1[0]["envelope"] == f"b1_chunk_1of{len(b1)}"
    ordered = [json.loads(p)["n"] for r in b1 for p in r["payload"]]
    assert ordered == list(range(50))
    others = {r["batch_id"]: (r["envelope"], r["status"]) for r in out if r["batch_id"] != "b1"}
    assert others == {"b2": ("b2", "ok"), "b3": ("b3_oversized", "oversized")}


def test_due_retries_are_published_once(spark, scratch):
    def released(*outcomes):
        rows = [("retry", 0, i, o, "uploads-pending", None, bytearray(b"task")) for i, o in enumerate(outcomes)]
        return spark.createDataFrame(rows, "topic string, partition int, offset long, outcome string, "
                                           "target_topic string, key binary, value binary")

    out = f"{scratch}/published"
    assert retries.publish_due(released("due", "waiting", "dead"), out) == 1
    assert retries.publish_due(released("due", "due", "dead"), out) == 1
    assert retries.publish_due(released("due", "due", "dead"), out) == 0
    sent = spark.read.parquet(out).collect()
    assert sorted((r["source_offset"], r["topic"], bytes(r["value"])) for r in sent) == [
        (0, "uploads-pending", b"task"), (1, "uploads-pending", b"task")]


def test_one_large_batch_is_cut_in_order_across_ranges(spark):
    # most rows in one batch, many equal in their order, some exact copies, some without a batch time
    rows = [("hot", i % 7, f"row {i % 500}") for i in range(4000)] + [("small", 1, "a"), ("small", 0, "b")]
    df = spark.createDataFrame(rows, "batch string, n int, payload string").repartition(5)
    placed = [(r["batch"], r["_rn"], r["n"]) for r in number_rows(df, "batch", ["n"]).collect()]
    hot = sorted((rn, n) for batch, rn, n in placed if batch == "hot")
    assert [rn for rn, _ in hot] == list(range(1, 4001))
    assert [n for _, n in hot] == sorted(n for batch, n, _ in rows if batch == "hot")
    out = [r for r in retries.package_failed_rows(df, "batch", ["n"], max_bytes=2000).collect()
           if r["batch_id"] == "hot"]
    sent = [json.loads(p) for r in sorted(out, key=lambda r: r["chunk"]) for p in r["payload"]]
    assert all(r["bytes"] <= 2000 for r in out)
    assert [p["n"] for p in sent] == [n for _, n in hot]
    assert sorted((p["n"], p["payload"]) for p in sent) == sorted(r[1:] for r in rows if r[0] == "hot")


def test_fresh_link_is_the_first_other_one_of_the_file(spark):
    # made-up media links and failures for the test
    media = [(f"m{i}", project, f"https://files.test/{i // 2}/{name}") for i, (project, name) in enumerate(
        [("p1", "a.jpg"), ("p1", "a.jpg"), ("p1", "a.jpg"), ("p2", "a.jpg"), ("p2", "b.jpg"), ("p2", None)])]
    tasks = [(1, "p1"), (2, "p2")]
    urls = ["https://files.test/0/a.jpg", "https://files.test/1/a.jpg?old", "https://files.test/2/b.jpg", None]
    failures = [(f"f{i}-{a}", "retry", "transient", "403 Forbidden", url, a)
                for i, url in enumerate(urls) for a in ("1", "2", "9", None)]
    got = {r["media_id"]: r["new_url"] for r in retries.refresh_links(
        spark.createDataFrame(failures, "media_id string, route string, error_category string, "
                                        "error_message string, attachment_url string, assignment_id string"),
        spark.createDataFrame(media, "media_id string, project_id string, full_download_link string"),
        spark.createDataFrame(tasks, "assignment_id bigint, project_id string")).collect()}
    project_of = {"1": "p1", "2": "p2"}

    def name(url):
        return url.split("?")[0].rsplit("/", 1)[-1]

    for media_id, _, _, _, url, assignment in failures:
        fresh = [(m, link) for m, project, link in media if link and url and link != url
                 and name(link) == name(url) and project_of.get(assignment, project) == project]
        assert got[media_id] == (min(fresh)[1] if fresh else None), media_id
