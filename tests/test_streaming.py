"""The streaming status job equals the batch tables, also after a stop and a restart."""

from __future__ import annotations

import os
import shutil
from datetime import datetime

from claimflow.plans import attachments, status_feed
from claimflow.sources.messages import ARRIVAL_ORDER, LOG_SCHEMA
from claimflow.sources.tables import read_table
from claimflow.streaming import status_stream as S


def _same(a, b):
    a = a.select(*sorted(a.columns))
    b = b.select(*sorted(b.columns))
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_with_restart_equals_batch(spark, odd_root, scratch):
    log = read_table(spark, odd_root, "status_messages")
    staged = S.stage_in_order(log, f"{scratch}/staged", ARRIVAL_ORDER, 6)
    parts = sorted(p for p in os.listdir(staged) if p.startswith("part-"))
    # The source folder first holds half of the files; the rest arrive after a stop.
    source = f"{scratch}/source"
    os.makedirs(source)
    for p in parts[:3]:
        shutil.copy2(f"{staged}/{p}", f"{source}/{p}")
    out, ckpt = f"{scratch}/tables", f"{scratch}/ckpt"
    S.run_status_stream(spark, source, out, ckpt)
    for p in parts[3:]:
        shutil.copy2(f"{staged}/{p}", f"{source}/{p}")
    S.run_status_stream(spark, source, out, ckpt)
    # A restart with nothing new changes nothing.
    S.run_status_stream(spark, source, out, ckpt)
    assert _same(S.event_table(spark, out), status_feed.status_event_table(spark, odd_root))
    rejects = status_feed.parse_status_messages(
        status_feed.status_messages(spark, odd_root)).where("reject_reason is not null")
    assert S.dead_letter_table(spark, out).count() == rejects.count()


def test_replayed_batch_is_idempotent(spark, small_root, scratch):
    log = read_table(spark, small_root, "status_messages")
    out = f"{scratch}/tables"
    job = S.StatusTables(out)
    job(log, 0)
    first = S.event_table(spark, out).count()
    job(log, 0)
    assert S.event_table(spark, out).count() == first


def test_attempt_stream_equals_batch(spark, small_root, scratch):
    attempts = read_table(spark, small_root, "transfer_attempts")
    S.stage_in_order(attempts, f"{scratch}/src", S.ATTEMPT_ORDER, 3)
    out = f"{scratch}/tables"
    S.run_attempt_stream(spark, f"{scratch}/src", attempts.schema, out, f"{scratch}/ckpt")
    assert _same(S.inventory_table(spark, out),
                 attachments.status_attachment_inventory(spark, small_root))
    assert _same(S.failed_table(spark, out),
                 attachments.failed_attachment_table(spark, small_root))


def test_project_stream_equals_batch_job(spark, odd_root, scratch):
    from claimflow.plans.project_job import ENTITY_TABLES, ProjectJob
    from claimflow.streaming import project_stream as P

    counts = {r["table"]: r["rows"] for r in P.project_enrichment_stream(
        spark, odd_root, batches=3, work_dir=scratch).collect()}
    batch = ProjectJob(spark, odd_root).entity_rows()
    for table in ENTITY_TABLES:
        streamed = P.entity_table(spark, f"{scratch}/tables", table)
        assert counts[table] == batch[table].count()
        if streamed is not None:
            assert _same(streamed.select(*batch[table].columns), batch[table])


def test_small_micro_batches_write_one_file(spark, scratch):
    """The messages are made up."""
    time = datetime(2024, 3, 1, 8)
    rows = [("status", 0, i, time, None, bytearray(
        b'{"type": "x.Done", "traceId": "t%d", "utcDateTime": "2024-03-01T08:00:00Z", "data": {"assignmentId": "A"}}' % i), [])
        for i in range(40)]
    S.stage_in_order(spark.createDataFrame(rows, LOG_SCHEMA), f"{scratch}/source", ARRIVAL_ORDER, 1)
    S.run_status_stream(spark, f"{scratch}/source", f"{scratch}/tables", f"{scratch}/checkpoint")
    events = S.event_table(spark, f"{scratch}/tables")
    assert events.count() == 40
    assert len(events.inputFiles()) == 1
