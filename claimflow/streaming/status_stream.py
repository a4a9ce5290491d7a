"""The status feed as a Structured Streaming job that keeps its tables current.

Two streams, each with its own checkpoint, survive stops and restarts:

* the status log: every micro-batch is parsed; rejects go to a dead-letter table; valid
  messages are deduplicated with the 24 h TTL rule against a ledger of the keys accepted by
  earlier micro-batches; accepted events are flattened into the event table.
* the download results: every micro-batch is verified; completed attempts are appended to the
  attachment inventory (partitioned by ``event_date``) and permanent failures are upserted into
  the failed-attachment table, keeping the latest failure per media id.

Writes are idempotent per micro-batch: each batch writes its own ``batch_id=<n>`` folders, and
a batch replayed after a crash keeps the folders its earlier attempt committed (the rows are
the same) instead of adding to them; the ledger a batch reads holds only earlier batches. The failed table is a keyed upsert
whose condition keeps the latest failure, so replaying a batch changes nothing.

Micro-batches must follow arrival order, as a broker topic delivers them. ``stage_in_order``
writes a stored log as such a source: files that each hold a contiguous range of the arrival
order and whose modification times follow that order, which the file source reads oldest first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructField, StructType

from claimflow.operators.dedup import DAY_SECONDS, ttl_accepted
from claimflow.operators.materialize import exists, materialize, write_once
from claimflow.operators.upsert import read_current, upsert
from claimflow.plans.attachments import attachment_inventory_rows, verify_transfers
from claimflow.plans.defaults import AS_OF
from claimflow.plans.status_feed import dead_letters, flatten_status_events, parse_status_messages
from claimflow.session import checkpoint_root, scratch_path
from claimflow.sources.messages import ARRIVAL_ORDER, LOG_SCHEMA
from claimflow.sources.tables import read_table

EVENT_OUTPUT_COLUMNS = ["trace_id", "event_type", "assignment_id", "ingested_at", "event_date"]
ATTEMPT_ORDER = ["created_at", "media_id", "retry_count"]


def stage_in_order(df: DataFrame, path: str, order: list[str], files: int) -> str:
    """Write ``df`` under ``path`` as ``files`` Parquet files, each a contiguous range of
    ``order`` (all columns break ties, so exact copies share a file), with modification times
    increasing in that order. Returns ``path``."""
    spark = df.sparkSession
    keys = order + [c for c in df.columns if c not in order]
    df.repartitionByRange(files, *keys).sortWithinPartitions(*keys).write.parquet(path)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = sorted(st.getPath().toString() for st in fs.listStatus(hpath)
                   if st.getPath().getName().startswith("part-"))
    base = fs.getFileStatus(hpath).getModificationTime()
    for i, p in enumerate(parts):
        fs.setTimes(jvm.org.apache.hadoop.fs.Path(p), base + 1000 * (i + 1), -1)
    return path


def adaptive(batch: DataFrame) -> DataFrame:
    """The micro-batch, with adaptive execution for the jobs that process it.

    Streams run in a session of their own without it, where every shuffle of a small batch would take
    the full number of tasks and files.
    """
    batch.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
    return batch


def _batch_path(root: str, table: str, batch_id: int) -> str:
    return f"{root}/{table}/batch_id={batch_id}"


def _read_batches(spark: SparkSession, root: str, table: str, before: int | None = None,
                  schema: StructType | None = None) -> DataFrame | None:
    """The rows of all batches of ``table``, or of those ``before`` one; None if it has none yet.

    With a ``schema`` batches without rows, which leave no file to take it from, can be read too.
    """
    path = f"{root}/{table}"
    if not exists(spark, path):
        return None
    df = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    return df if before is None else df.where(F.col("batch_id") < before)


def accept_against_ledger(valid: DataFrame, out: str, batch_id: int,
                          ttl_seconds: int = DAY_SECONDS) -> DataFrame:
    """The TTL-accepted messages of one micro-batch, given the ledger of earlier batches.

    ``valid`` holds the batch's valid messages with ``trace_id`` and the arrival order. The
    ledger rows of earlier batches that can still cover this batch (accepted within ``ttl``
    before its first arrival, for keys it contains) join the TTL evaluation; the batch's own
    accepted keys are written as ledger batch ``batch_id`` and the accepted messages returned.
    The ledger is partitioned by the day of acceptance, so days that have expired are not read.
    """
    spark = valid.sparkSession
    arrivals = valid.select("trace_id", *ARRIVAL_ORDER)
    ledger = StructType([*arrivals.schema.fields, StructField("batch_id", LongType()),
                         StructField("day", DateType())])
    first = arrivals.agg(F.min("timestamp")).first()[0]
    if first is None:
        accepted_keys = arrivals.limit(0)
    else:
        known = _read_batches(spark, out, "ledger", batch_id, ledger)
        combined = arrivals
        if known is not None:
            horizon = F.timestamp_add("SECOND", F.lit(-ttl_seconds), F.lit(first))
            live = (known.where((F.col("day") >= F.to_date(horizon)) & (F.col("timestamp") >= horizon))
                    .select("trace_id", *ARRIVAL_ORDER)
                    .join(arrivals.select("trace_id").distinct(), "trace_id", "left_semi"))
            combined = arrivals.unionByName(live)
        accepted_keys = ttl_accepted(combined, "trace_id", "timestamp", ["partition", "offset"],
                                     ttl_seconds).join(arrivals, ["trace_id", *ARRIVAL_ORDER],
                                                       "left_semi")
    path = _batch_path(out, "ledger", batch_id)
    write_once(accepted_keys.withColumn("day", F.to_date("timestamp")), path, ["day"])
    return valid.join(spark.read.schema(arrivals.schema).parquet(path),
                      ["trace_id", *ARRIVAL_ORDER], "left_semi")


class StatusTables:
    """Processing of one status-log micro-batch into the tables under ``out``."""

    def __init__(self, out: str, ttl_seconds: int = DAY_SECONDS):
        self.out = out
        self.ttl_seconds = ttl_seconds

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        parsed = materialize(parse_status_messages(adaptive(batch)).drop("value"), "parsed")
        write_once(dead_letters(parsed), _batch_path(self.out, "dead_letters", batch_id))
        valid = parsed.where(F.col("reject_reason").isNull())
        accepted = accept_against_ledger(valid, self.out, batch_id, self.ttl_seconds)
        write_once(flatten_status_events(accepted), _batch_path(self.out, "events", batch_id))


class AttemptTables:
    """Processing of one micro-batch of download results into the inventory and failed
    tables under ``out``."""

    def __init__(self, out: str, as_of=AS_OF):
        self.out = out
        self.as_of = as_of

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        from claimflow.plans.attachments import failed_attachment_rows

        spark = batch.sparkSession
        outcomes = materialize(verify_transfers(adaptive(batch).distinct()), "outcomes")
        write_once(attachment_inventory_rows(outcomes, self.as_of),
                   _batch_path(self.out, "inventory", batch_id), ["event_date"])
        failed = failed_attachment_rows(outcomes, self.as_of)
        newer = (F.struct(F.col("s.failed_at"), F.col("s.retry_count"))
                 >= F.struct(F.col("t.failed_at"), F.col("t.retry_count")))
        upsert(spark, f"{self.out}/failed", failed, ["media_id"], preserve=(), condition=newer)


def start_status_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                        files_per_batch: int = 1, ttl_seconds: int = DAY_SECONDS) -> StreamingQuery:
    """Start to process every status-log file under ``source`` not yet processed."""
    stream = (spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source))
    return (stream.writeStream.foreachBatch(StatusTables(out, ttl_seconds))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def run_status_stream(*args, **options) -> None:
    """``start_status_stream``, and wait for its end."""
    start_status_stream(*args, **options).awaitTermination()


def start_attempt_stream(spark: SparkSession, source: str, schema, out: str, checkpoint: str,
                         files_per_batch: int = 1, as_of=AS_OF) -> StreamingQuery:
    """Start to process every download-result file under ``source`` not yet processed."""
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source))
    return (stream.writeStream.foreachBatch(AttemptTables(out, as_of))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def run_attempt_stream(*args, **options) -> None:
    """``start_attempt_stream``, and wait for its end."""
    start_attempt_stream(*args, **options).awaitTermination()


def event_table(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/events").drop("batch_id")


def inventory_table(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/inventory").drop("batch_id")


def failed_table(spark: SparkSession, out: str) -> DataFrame:
    return read_current(spark, f"{out}/failed")


def dead_letter_table(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/dead_letters").drop("batch_id")


def status_stream_to_tables(spark: SparkSession, root: str, batches: int = 8,
                            work_dir: str | None = None) -> DataFrame:
    """Run both streams over the stored log and download results under ``root`` and return
    the event table they leave behind.

    The stored tables are first staged as ``batches`` arrival-ordered files each, so the
    streams see ``batches`` micro-batches. Everything is written under ``work_dir`` (a fresh
    folder under the checkpoint folder by default).
    """
    base = work_dir or scratch_path(spark, "status-stream")
    checkpoint_root(spark)
    log = read_table(spark, root, "status_messages")
    attempts = read_table(spark, root, "transfer_attempts")
    stage_in_order(log, f"{base}/source/status", ARRIVAL_ORDER, batches)
    stage_in_order(attempts, f"{base}/source/attempts", ATTEMPT_ORDER, batches)
    # The streams fill different tables, so they run side by side.
    streams = [start_status_stream(spark, f"{base}/source/status", f"{base}/tables", f"{base}/checkpoints/status"),
               start_attempt_stream(spark, f"{base}/source/attempts", attempts.schema, f"{base}/tables",
                                    f"{base}/checkpoints/attempts")]
    try:
        for stream in streams:
            stream.awaitTermination()
    finally:
        for stream in streams:
            stream.stop()
    events = event_table(spark, f"{base}/tables")
    return events.select("trace_id", F.col("type").alias("event_type"), "assignment_id",
                         "ingested_at", "event_date")
