"""Activity reports over the accepted status feed: per-assignment status timelines and daily
volume per carrier.

Both are built for keys that hold a large share of the rows (one assignment carries about a
tenth of the status feed and one carrier about a third). The timeline orders each assignment's
changes with windows over (assignment, day) slices, so no task sorts a whole hot assignment;
only the link from a day's last change to the next day's first goes through a window over one
row per (assignment, day). The volume report is a grouped aggregation, combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.plans.status_feed import (accepted_status_events, flatten_status_events,
                                         status_change_records)


def status_timeline(changes: DataFrame) -> DataFrame:
    """Each status change with the next change of its assignment (in event-time order, trace
    id breaking ties): ``left_at``, ``next_status`` and ``seconds_in_status`` (NULL for the
    current status). Changes without an assignment or time are left out."""
    rows = (changes.where(F.col("assignment_id").isNotNull() & (F.col("assignment_id") != "")
                          & F.col("event_time").isNotNull())
            .select("assignment_id", "trace_id", "status", "event_time",
                    F.to_date("event_time").alias("_day")))
    order = ["event_time", "trace_id"]
    w = Window.partitionBy("assignment_id", "_day").orderBy(*order)
    within = rows.select("*", F.lead(F.struct(*order, "status")).over(w).alias("_next"))
    days = rows.groupBy("assignment_id", "_day").agg(
        F.min(F.struct(*order, "status")).alias("_first"))
    wd = Window.partitionBy("assignment_id").orderBy("_day")
    links = days.select("assignment_id", "_day",
                        F.lead("_first").over(wd).alias("_next_day_first"))
    j = within.join(links, ["assignment_id", "_day"], "left")
    nxt = F.coalesce(F.col("_next"), F.col("_next_day_first"))
    return j.select(
        "assignment_id", "trace_id", "status", F.col("event_time").alias("entered_at"),
        nxt["event_time"].alias("left_at"), nxt["status"].alias("next_status"),
        ((F.unix_micros(nxt["event_time"]) - F.unix_micros("event_time"))
         / F.lit(1_000_000.0)).alias("seconds_in_status"))


def assignment_status_timeline(spark: SparkSession, root: str) -> DataFrame:
    return status_timeline(status_change_records(accepted_status_events(spark, root)))


def carrier_volume(events: DataFrame) -> DataFrame:
    """Per carrier and UTC event day: events, assignments, attachment items and the carrier's
    share of that day's events."""
    items = F.when(F.col("attachments").isNotNull(), F.size(F.split("attachments", ",")))
    per = events.groupBy("carrier_id", "event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("assignment_id").alias("assignments"),
        F.coalesce(F.sum(items), F.lit(0)).cast("bigint").alias("attachment_items"))
    day = per.groupBy("event_date").agg(F.sum("events").alias("_day_events"))
    return per.join(day, "event_date").select(
        "carrier_id", "event_date", "events", "assignments", "attachment_items",
        F.bround(F.col("events") / F.col("_day_events"), 4).alias("share_of_day"))


def carrier_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    return carrier_volume(flatten_status_events(accepted_status_events(spark, root)))
