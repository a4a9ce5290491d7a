"""Event tables filled from logs step by step: positions, deduplication across runs, restarts."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from claimflow.operators import event_store
from claimflow.plans import attachments
from claimflow.plans.project_feed import PROJECT_FEED, ingest_project
from claimflow.plans.status_feed import STATUS_FEED, flatten_status_events, ingest_status
from claimflow.sources.messages import LOG_SCHEMA, read_messages

T0 = datetime(2024, 3, 1, 8)


def log(spark, rows):
    """rows: (partition, offset, hours after T0, trace id, or other text as the whole value)."""
    out = []
    for partition, offset, hours, trace in rows:
        time = T0 + timedelta(hours=hours)
        value = trace if trace.startswith("{") else json.dumps(
            {"type": "x.status.Done", "traceId": trace, "utcDateTime": time.isoformat(), "data": {"assignmentId": "A"}})
        out.append(("status", partition, offset, time, None, bytearray(value.encode()), []))
    return spark.createDataFrame(out, LOG_SCHEMA)


def offsets(df):
    return sorted((r["partition"], r["offset"]) for r in df.collect())


def test_runs_read_new_messages_only_and_remember_keys(spark, scratch):
    rows = [(0, 1, 0, "a"), (1, 1, 1, "b"), (0, 2, 5, "a"), (0, 2, 5, "a"), (0, 3, 6, "{made up}"),
            (0, 4, 23.99, "a"), (1, 2, 24, "a"), (2, 1, 25, "b"), (2, 2, 30, "c"), (0, 5, 47.99, "a"), (0, 6, 48, "a")]
    table = f"{scratch}/events"
    seen = []
    for n in (5, 7, 7, 11):
        messages = log(spark, rows[:n])
        seen.append(event_store.ingest(STATUS_FEED, messages, table))
        stored = event_store.stored_events(spark, STATUS_FEED, table)
        assert offsets(stored) == offsets(ingest_status(messages))
    assert seen == [1, 2, None, 3]
    assert offsets(event_store.stored_rejects(spark, STATUS_FEED, table)) == [(0, 3)]
    # An interrupted run leaves a batch without positions; the next one does not count or reuse it.
    stored.drop("event_date").write.parquet(f"{table}/events/batch=4")
    assert event_store.ingest(STATUS_FEED, log(spark, [*rows, (0, 7, 80, "a")]), table) == 5
    assert stored.count() + 1 == event_store.stored_events(spark, STATUS_FEED, table).count()


def test_another_log_starts_the_table_again(spark, scratch):
    table = f"{scratch}/events"
    event_store.ingest(STATUS_FEED, log(spark, [(0, 1, 0, "a"), (0, 2, 1, "b")]), table)
    event_store.ingest(STATUS_FEED, log(spark, [(0, 1, 3, "a"), (0, 2, 4, "c"), (0, 3, 5, "d")]), table)
    found = event_store.stored_events(spark, STATUS_FEED, table)
    assert sorted(r["trace_id"] for r in found.collect()) == ["a", "c", "d"]
    event_store.ingest(STATUS_FEED, log(spark, [(0, 1, 3, "a")]).limit(0), f"{scratch}/none")
    assert event_store.stored_events(spark, STATUS_FEED, f"{scratch}/none").count() == 0


@pytest.mark.parametrize("feed,batch", [(STATUS_FEED, ingest_status), (PROJECT_FEED, ingest_project)])
def test_a_log_read_in_pieces_gives_the_same_events(spark, odd_root, scratch, feed, batch):
    messages = read_messages(spark, odd_root, feed.log)
    for until in ("2024-03-08 07:00:00", "2024-03-19 00:00:00", "2025-01-01 00:00:00"):
        event_store.ingest(feed, messages.where(F.col("timestamp") < until), f"{scratch}/t")
    assert offsets(event_store.stored_events(spark, feed, f"{scratch}/t")) == offsets(batch(messages))


def test_accepted_messages_are_taken_once_without_sorting_them_by_position(spark):
    messages = log(spark, [(0, 1, 0, "a"), (0, 1, 0, "a"), (0, 2, 1, "b"), (0, 3, 30, "c")])
    arrivals = event_store._arrivals(STATUS_FEED, messages)
    taken = event_store._by_day(messages, arrivals.where("trace_id != 'b'"))
    assert offsets(taken) == [(0, 1), (0, 3)]
    plan = taken._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_acceptance_does_not_join_back_to_the_messages(spark):
    messages = log(spark, [(0, 1, 0, "a"), (0, 2, 17, "a"), (0, 3, 24, "a"), (0, 3, 24, "a"), (1, 1, 1, "b")])
    arrivals = event_store._arrivals(STATUS_FEED, messages)
    ledger = spark.createDataFrame([("b", T0, 1, 0, T0.date())], "trace_id string, timestamp timestamp, "
                                   "partition int, offset bigint, seen_date date")
    assert offsets(event_store.accept_new(arrivals, None)) == [(0, 1), (0, 3), (1, 1)]
    accepted = event_store.accept_new(arrivals, ledger)
    assert sorted((r["topic"], r["offset"], r["copies"]) for r in accepted.collect()) == [("status", 1, 1), ("status", 3, 2)]
    assert "Join" not in accepted._jdf.queryExecution().executedPlan().toString()


def test_stored_events_are_compressed_closely(spark, small_root, scratch):
    messages = read_messages(spark, small_root, STATUS_FEED.log)
    event_store.ingest(STATUS_FEED, messages, f"{scratch}/t")
    files = event_store.stored_events(spark, STATUS_FEED, f"{scratch}/t").inputFiles()
    assert files and all(name.endswith(".zstd.parquet") for name in files)


def test_attachment_and_media_links_move_once_to_become_distinct(spark, scratch):
    # Made-up links; "b" occurs in both tables, "a" in two messages.
    events = [json.dumps({"type": "x.Done", "traceId": f"t{i}", "data": {"attachments": links}})
              for i, links in enumerate((["https://x.example/a", "https://x.example/b"], ["https://x.example/a", None]))]
    log(spark, [(0, i, i, value) for i, value in enumerate(events)]).write.parquet(f"{scratch}/status_messages.parquet")
    body = json.dumps([{"mediaID": i, "fullDownloadLink": f"https://x.example/{name}"} for i, name in enumerate("bc")])
    (spark.createDataFrame([(1, T0, 200, body)], "project_id long, fetched_at timestamp, http_status int, body string")
     .write.parquet(f"{scratch}/media_docs.parquet"))
    links = attachments.link_expiry_audit(spark, scratch)
    assert sorted(r["url"][-1] for r in links.collect()) == ["a", "b", "c"]
    plan = attachments.link_expiry_audit(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(url#") == 1
