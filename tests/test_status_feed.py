"""Status feed: parsing, TTL ingest, the event table and the per-day accounting."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from claimflow.plans import project_feed, status_feed
from claimflow.sources.messages import LOG_SCHEMA

T0 = datetime(2024, 3, 1, 8)


def _log(spark, rows):
    """rows: (offset, hours after T0, value text or dict)."""
    out = []
    for offset, hours, value in rows:
        text = value if isinstance(value, str) else json.dumps(value)
        out.append(("status", 0, offset, T0 + timedelta(hours=hours), None,
                    bytearray(text.encode()), []))
    return spark.createDataFrame(out, LOG_SCHEMA)


def _event(trace, data=None, type_="claims.property.xn.status.Assigned", **extra):
    body = {"type": type_, "version": 2, "utcDateTime": "2024-03-01T08:00:00Z",
            "traceId": trace, "data": data if data is not None else {"assignmentId": "A1"}}
    body.update(extra)
    return body


def test_parse_reasons_and_fallbacks(spark):
    # made-up messages for the test, some deliberately malformed
    log = _log(spark, [
        (1, 0, _event("t1")),
        (2, 0, "{not json"),
        (3, 0, "[1, 2]"),
        (4, 0, _event("  ", )),
        (5, 0, _event("t5", type_="  ")),
        (6, 0, {"type": "x.documentsReceived", "trace_id": " t6 ",
                "data": json.dumps({"assignmentId": "A6"})}),
        (6, 0, {"type": "x.documentsReceived", "trace_id": " t6 ",
                "data": json.dumps({"assignmentId": "A6"})}),
    ])
    got = {r["offset"]: r for r in status_feed.parse_status_messages(log).collect()}
    assert len(got) == 6
    assert got[1]["reject_reason"] is None and got[1]["event_subtype"] == "Assigned"
    assert got[2]["reject_reason"] == "invalid_json"
    assert got[3]["reject_reason"] == "invalid_json"
    assert got[4]["reject_reason"] == "missing_trace_id"
    assert got[5]["reject_reason"] == "missing_type"
    assert got[6]["trace_id"] == "t6" and got[6]["version"] == "1"
    assert json.loads(got[6]["data_json"])["assignmentId"] == "A6"


def test_ingest_drops_redeliveries_within_ttl(spark):
    log = _log(spark, [(1, 0, _event("a")), (2, 5, _event("a")), (3, 30, _event("a")),
                       (4, 1, _event("b"))])
    acc = status_feed.ingest_status(log).select("offset").collect()
    assert sorted(r["offset"] for r in acc) == [1, 3, 4]


def test_event_table_attachments_and_skips(spark):
    data = {"assignmentId": "A9", "attachments": ["https://f.example/a.pdf", None, "",
                                                  "https://f.example/b.xml"]}
    log = _log(spark, [(1, 0, _event("a", data)), (2, 0, _event("b", {"note": "no id"})),
                       (3, 0, _event("c", {"assignmentId": "A3", "attachments": []}))])
    rows = {r["trace_id"]: r for r in status_feed.flatten_status_events(
        status_feed.ingest_status(log)).collect()}
    assert set(rows) == {"a", "c"}
    assert rows["a"]["attachments"] == "https://f.example/a.pdf,https://f.example/b.xml"
    assert rows["c"]["attachments"] is None
    assert len(status_feed.EVENT_TABLE_COLUMNS) == 28


def test_ingest_summary_accounts_for_every_message(spark, odd_root):
    summary = status_feed.ingest_summary(spark, odd_root).collect()
    distinct = status_feed.status_messages(spark, odd_root).dropDuplicates(
        ["topic", "partition", "offset"]).count()
    assert sum(r["processed"] for r in summary) == distinct
    for r in summary:
        assert r["processed"] == (r["rejected"] + r["duplicate_in_batch"]
                                  + r["duplicate_prior"] + r["accepted"])


def test_ingest_matches_brute_force_on_stored_log(spark, odd_root):
    from claimflow.operators.dedup import DAY_SECONDS

    valid = status_feed.valid_status_events(status_feed.status_messages(spark, odd_root))
    rows = valid.select("trace_id", "timestamp", "partition", "offset").collect()
    last, want = {}, set()
    for r in sorted(rows, key=lambda r: (r["timestamp"], r["partition"], r["offset"])):
        prev = last.get(r["trace_id"])
        if prev is None or (r["timestamp"] - prev).total_seconds() >= DAY_SECONDS:
            want.add((r["partition"], r["offset"]))
            last[r["trace_id"]] = r["timestamp"]
    got = {(r["partition"], r["offset"]) for r in status_feed.ingest_status(
        status_feed.status_messages(spark, odd_root)).select("partition", "offset").collect()}
    assert got == want


def test_only_a_single_json_object_is_an_event(spark):
    one = json.dumps(_event("a"))
    # made-up values, most deliberately damaged
    values = [one, f" \n{one}\t", f"{one} x}}", f"{one}{one}", f"{one},{one}", f"{one}]", f"{one}] {{}}", f"[{one}]", one[:-1], "{}", "",
              "null", "1"]
    log = _log(spark, [(i, 0, v) for i, v in enumerate(values)])
    reasons = {r["offset"]: r["reject_reason"] for r in status_feed.parse_status_messages(log).collect()}
    assert [reasons[i] for i in range(len(values))] == [
        None, None, *["invalid_json"] * 7, "missing_type", *["invalid_json"] * 3]
    events = project_feed.parse_project_messages(log).collect()
    assert {r["offset"] for r in events if r["reject_reason"] != "invalid_json"} == {0, 1, 9}


def test_ids_are_written_without_decimals(spark):
    ids = ["1e3", "12.0", "7", "12345678901234567", "2.5", "\"007\"", "\"1e3\""]
    log = _log(spark, [(i, 0, '{"event_type": "T", "project_id": %s, "mediaId": %s}' % (v, v)) for i, v in enumerate(ids)])
    found = {r["offset"]: (r["project_id"], r["media_id"]) for r in project_feed.parse_project_messages(log).collect()}
    wanted = ["1000", "12", "7", "12345678901234567", "2.5", "007", "1e3"]
    assert found == {i: (w, w) for i, w in enumerate(wanted)}
