"""Status timelines against a per-assignment sort in Python; carrier volume totals."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from claimflow.plans import activity, status_feed


def test_timeline_matches_sorted_walk(spark):
    rnd = random.Random(5)
    t0 = datetime(2024, 3, 1)
    rows = []
    for i in range(400):
        # one assignment holds a third of the changes, spread over days
        a = "HOT" if i % 3 == 0 else f"A{rnd.randrange(30)}"
        rows.append((a, f"t{i:04d}", rnd.choice(["Assigned", "Inspected", "Closed"]),
                     t0 + timedelta(minutes=rnd.randrange(10 * 24 * 60))))
    rows.append(("HOT", "tie-b", "Closed", rows[0][3]))
    rows.append(("HOT", "tie-a", "Assigned", rows[0][3]))
    rows.append((None, "no-assignment", "Closed", t0))
    df = spark.createDataFrame(rows, "assignment_id string, trace_id string, status string, "
                                     "event_time timestamp")
    got = {r["trace_id"]: (r["left_at"], r["next_status"])
           for r in activity.status_timeline(df).collect()}
    want = {}
    by = {}
    for r in rows:
        if r[0]:
            by.setdefault(r[0], []).append(r)
    for rs in by.values():
        rs.sort(key=lambda r: (r[3], r[1]))
        for cur, nxt in zip(rs, rs[1:] + [None]):
            want[cur[1]] = (nxt[3], nxt[2]) if nxt else (None, None)
    assert got == want


def test_carrier_volume_sums_to_event_table(spark, odd_root):
    events = status_feed.status_event_table(spark, odd_root)
    vol = activity.carrier_volume(events)
    assert vol.agg(F.sum("events")).collect()[0][0] == events.count()
    shares = vol.groupBy("event_date").agg(F.sum("share_of_day").alias("s")).collect()
    # shares are rounded to four places, so their sum is 1 up to the rounding of each term
    assert all(abs(r["s"] - 1) < 1e-2 for r in shares)
