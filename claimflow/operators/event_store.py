"""Stored event tables that are filled from a message log bit by bit.

Each run reads only the messages behind the position that the last one reached in every partition
of the log, and adds one batch to the table:

    events/batch=<n>/event_date=<day>   accepted events
    ledger/batch=<n>/seen_date=<day>    key and arrival of each, for the next runs' deduplication
    rejects/batch=<n>                   invalid messages with the reason
    positions/batch=<n>                 where the run ended; written last

A batch counts once its positions are written, so a run that stops earlier leaves no trace in the
table, and a run that is repeated finds nothing new. One writer per table is assumed, and logs must
be read in the order of arrival.

Whole messages are large, so which ones are accepted is decided on their positions, times and keys
alone. The messages themselves then move twice: to the accepted positions and to their days.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.operators.dedup import DAY_SECONDS, ttl_accepted
from claimflow.operators.materialize import materialize
from claimflow.operators.upsert import next_version, versions
from claimflow.session import checkpoint_root
from claimflow.sources.messages import ARRIVAL_ORDER, LOG_POSITION, LOG_SCHEMA, distinct_messages, read_messages

POSITION_SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, first_batch int"


@dataclass(frozen=True)
class Feed:
    """A message log and how its messages become events.

    ``parse`` gives one row for each row of messages, with all their columns, ``trace_id`` and ``reject_reason`` (NULL if valid);
    ``describe`` adds the columns to be stored, among them ``event_date``.
    """

    log: str
    parse: Callable[[DataFrame], DataFrame]
    describe: Callable[[DataFrame], DataFrame]


def _between(after: dict, until: dict) -> Column:
    """Messages behind ``after`` up to ``until``, both offsets by (topic, partition)."""
    parts = [(F.col("topic") == topic) & (F.col("partition") == partition)
             & F.col("offset").between(after.get((topic, partition), -1) + 1, offset)
             for (topic, partition), offset in until.items()]
    return reduce(or_, parts, F.lit(False))


def _ends(messages: DataFrame, known: dict) -> tuple[dict, bool]:
    """The last message of each log partition, and whether the log still holds all ``known`` ones."""
    at_known = reduce(or_, [(F.col("topic") == t) & (F.col("partition") == p) & (F.col("offset") == offset)
                            & (F.col("timestamp") == time) for (t, p), (offset, time) in known.items()], F.lit(False))
    rows = messages.groupBy("topic", "partition").agg(
        F.max(F.struct("offset", "timestamp")).alias("last"), F.bool_or(at_known).alias("continues")).collect()
    return ({(r["topic"], r["partition"]): tuple(r["last"]) for r in rows},
            sum(r["continues"] for r in rows) == len(known))


def accept_new(valid: DataFrame, ledger: DataFrame | None, ttl_seconds: int = DAY_SECONDS) -> DataFrame:
    """The messages of ``valid`` that no copy accepted less than ``ttl_seconds`` earlier precedes.

    ``ledger`` holds the ``trace_id``, arrival and ``seen_date`` of messages accepted before.
    """
    # The other columns go along behind the arrival order, which spares joining them to the outcome.
    about = ["topic", "day", "copies"]
    arrivals = valid.select("trace_id", *ARRIVAL_ORDER, *about)
    candidates = arrivals
    first = arrivals.agg(F.min("timestamp")).head()[0]
    if ledger is not None and first is not None:
        horizon = F.lit(first) - F.make_dt_interval(secs=F.lit(ttl_seconds))
        live = ledger.where((F.col("seen_date") >= F.to_date(horizon)) & (F.col("timestamp") > horizon))
        live = live.select("trace_id", *ARRIVAL_ORDER).join(arrivals, "trace_id", "left_semi")
        candidates = arrivals.unionByName(live, allowMissingColumns=True)
    accepted = ttl_accepted(candidates, "trace_id", "timestamp", ["partition", "offset", *about], ttl_seconds)
    return accepted.where("copies is not null")  # those of the ledger have none


def _arrivals(feed: Feed, messages: DataFrame) -> DataFrame:
    """Position, time, key, reject reason and ``day`` of each message, and how many ``copies`` it has."""
    about = F.struct("timestamp", "trace_id", "reject_reason", F.col("event_date").alias("day"))
    return (feed.describe(feed.parse(messages)).groupBy(*LOG_POSITION)
            .agg(F.min(about).alias("about"), F.count(F.lit(1)).alias("copies"))
            .select(*LOG_POSITION, "about.*", "copies"))


def _by_day(messages: DataFrame, accepted: DataFrame) -> DataFrame:
    """The ``accepted`` ones of ``messages`` once each, with their ``day`` and in its order."""
    place = [*LOG_POSITION, "timestamp"]
    # Hashing the accepted positions spares sorting the messages.
    once, repeated = (messages.join(accepted.where(which).select(*place, "day").hint("shuffle_hash"), place)
                      .select(*messages.columns, "day") for which in ("copies = 1", "copies > 1"))
    # Rebalancing joins small days in one file and splits large ones.
    return once.unionByName(distinct_messages(repeated)).hint("rebalance", "day").sortWithinPartitions("day")


def ingest(feed: Feed, messages: DataFrame, table: str, ttl_seconds: int = DAY_SECONDS) -> int | None:
    """Add the events of new ``messages`` to ``table``; returns the batch number, None if none are new.

    If the log no longer holds the messages at which the last run ended, it is another log: the
    table then starts again with this batch.
    """
    spark = messages.sparkSession
    batches = versions(spark, f"{table}/positions", "batch")
    stored = spark.read.schema(POSITION_SCHEMA).parquet(
        f"{table}/positions/batch={batches[-1]}").collect() if batches else []  # a row for each log partition
    known = {(r["topic"], r["partition"]): (r["offset"], r["timestamp"]) for r in stored}
    ends, continues = _ends(messages, known)
    if not continues:
        known = {}
    if batches and continues and all(known.get(k) == end for k, end in ends.items()):
        return None

    batch = next_version(spark, f"{table}/events", "batch")
    first_batch = stored[0]["first_batch"] if known else batch
    new = messages.where(_between({k: v[0] for k, v in known.items()}, {k: v[0] for k, v in ends.items()}))
    arrivals = materialize(_arrivals(feed, new), "arrivals")
    before = [b for b in batches if b >= first_batch]
    ledger = _read(spark, table, "ledger", before, "trace_id string, timestamp timestamp, partition int, "
                   "offset bigint, seen_date date") if before else None
    accepted = materialize(accept_new(arrivals.where("reject_reason is null"), ledger, ttl_seconds)
                           .drop("trace_id"), "accepted")
    (feed.describe(feed.parse(_by_day(new, accepted))).drop("value", "event_date").withColumnRenamed("day", "event_date")
     .write.partitionBy("event_date").parquet(f"{table}/events/batch={batch}", compression="zstd"))
    written = _read(spark, table, "events", [batch], event_schema(spark, feed))
    (written.select("trace_id", *ARRIVAL_ORDER, F.to_date("timestamp").alias("seen_date"))
     .hint("rebalance", "seen_date").write.partitionBy("seen_date").parquet(f"{table}/ledger/batch={batch}"))
    (distinct_messages(feed.parse(new).where("reject_reason is not null").drop("value"))
     .write.parquet(f"{table}/rejects/batch={batch}"))
    reached = [(*key, *end, first_batch) for key, end in {**known, **ends}.items()]
    spark.createDataFrame(reached, POSITION_SCHEMA).coalesce(1).write.parquet(f"{table}/positions/batch={batch}")
    return batch


def event_schema(spark: SparkSession, feed: Feed):
    """The columns of a feed's stored events; those that older batches lack read as NULL."""
    return feed.describe(feed.parse(spark.createDataFrame([], LOG_SCHEMA)).drop("value")).schema


def _read(spark: SparkSession, table: str, part: str, batches: list[int], schema) -> DataFrame:
    paths = [f"{table}/{part}/batch={b}" for b in batches]
    return spark.read.schema(schema).option("basePath", f"{table}/{part}").parquet(*paths).drop("batch")


def _current_batches(spark: SparkSession, table: str) -> list[int]:
    batches = versions(spark, f"{table}/positions", "batch")
    last = spark.read.schema(POSITION_SCHEMA).parquet(f"{table}/positions/batch={batches[-1]}").head()
    return [b for b in batches if last is None or b >= last["first_batch"]]


def stored_events(spark: SparkSession, feed: Feed, table: str) -> DataFrame:
    """The accepted events of a table that ``ingest`` has filled, partitioned by ``event_date``."""
    return _read(spark, table, "events", _current_batches(spark, table), event_schema(spark, feed))


def stored_rejects(spark: SparkSession, feed: Feed, table: str) -> DataFrame:
    """The invalid messages that ``ingest`` met, with ``reject_reason``."""
    schema = feed.parse(spark.createDataFrame([], LOG_SCHEMA)).drop("value").schema
    return _read(spark, table, "rejects", _current_batches(spark, table), schema)


def session_table(spark: SparkSession, root: str, log: str) -> str:
    """Where the jobs of one session keep the events of a log under ``root`` for each other."""
    name = hashlib.sha256(root.encode()).hexdigest()[:16]
    return os.path.join(checkpoint_root(spark), "event-tables", spark.sparkContext.applicationId, name, log)


def current_events(spark: SparkSession, root: str, feed: Feed, table: str | None = None) -> DataFrame:
    """The stored events of a feed, after adding what is new in its log under ``root``.

    ``table`` names a lasting table; without it, the jobs of a session share one.
    """
    table = table or session_table(spark, root, feed.log)
    ingest(feed, read_messages(spark, root, feed.log), table)
    return stored_events(spark, feed, table)
