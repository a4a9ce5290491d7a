"""The project feed as a Structured Streaming job that keeps the seven entity tables current.

Each micro-batch of the project log is parsed (rejects go to a dead-letter table), deduplicated
with the TTL rule against the ledger of earlier batches, and appended to the accepted-event
log (one ``batch_id=<n>`` folder per batch, kept as committed when a batch is replayed). The entity rows of every
project the batch touches are then rebuilt from *all* accepted events of those projects so far
and upserted into the tables on their keys. Rebuilding per touched key, rather than merging
only the batch's events, makes the final tables independent of where batch boundaries fall,
so they equal the batch job's, and replaying a batch writes the same rows again. Task
templates are shared across projects and are rebuilt from all accepted events so far.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.operators.dedup import DAY_SECONDS
from claimflow.operators.materialize import materialize, write_once
from claimflow.operators.upsert import read_current, stamped, upsert
from claimflow.plans.defaults import AS_OF
from claimflow.plans.project_feed import handler_of, parse_project_messages
from claimflow.plans.project_job import ENTITY_KEYS, ENTITY_TABLES, ProjectJob
from claimflow.plans.status_feed import dead_letters
from claimflow.session import checkpoint_root, scratch_path
from claimflow.sources.messages import ARRIVAL_ORDER, LOG_SCHEMA
from claimflow.sources.tables import read_table
from claimflow.streaming.status_stream import (_batch_path, _read_batches, accept_against_ledger, adaptive,
                                               stage_in_order)


class ProjectTables:
    """Processing of one project-log micro-batch: ledger dedup, event log, entity upserts.

    ``root`` holds the stored lookup responses the enrichment reads.
    """

    def __init__(self, root: str, out: str, ttl_seconds: int = DAY_SECONDS):
        self.root = root
        self.out = out
        self.ttl_seconds = ttl_seconds

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = materialize(parse_project_messages(adaptive(batch)), "parsed")
        write_once(dead_letters(parsed), _batch_path(self.out, "dead_letters", batch_id))
        valid = parsed.where(F.col("reject_reason").isNull())
        accepted = accept_against_ledger(valid, self.out, batch_id, self.ttl_seconds)
        write_once(accepted.drop("value_text", "reject_reason"), _batch_path(self.out, "events", batch_id))
        so_far = _read_batches(spark, self.out, "events").where(F.col("batch_id") <= batch_id)
        touched = spark.read.parquet(_batch_path(self.out, "events", batch_id)).select(
            "project_id").distinct()
        # A task template is shared by tasks of many projects and its row depends on every
        # task document naming it, so it is rebuilt from all accepted task events so far.
        is_task = handler_of(F.col("event_type")) == "task"
        events = (so_far.drop("batch_id").join(touched.withColumn("_touched", F.lit(True)), "project_id", "left")
                  .where(F.col("_touched") | is_task).drop("_touched"))
        job = ProjectJob(spark, self.root, events=events)
        tables = job.of_projects(touched).entity_rows()
        tables["task_templates"] = job.entity_rows()["task_templates"]

        def store(table: str) -> None:
            upsert(spark, f"{self.out}/{table}", stamped(tables[table], AS_OF), ENTITY_KEYS[table], collapse=False)

        # Each upsert is a row of small jobs that leave most of a cluster idle, so the tables are written side by side.
        with ThreadPoolExecutor(len(tables)) as pool:
            for done in [pool.submit(inheritable_thread_target(spark)(store), table) for table in tables]:
                done.result()


def run_project_stream(spark: SparkSession, source: str, root: str, out: str, checkpoint: str,
                       files_per_batch: int = 1, ttl_seconds: int = DAY_SECONDS) -> None:
    """Process every project-log file under ``source`` not yet processed, then stop."""
    stream = (spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source))
    q = (stream.writeStream.foreachBatch(ProjectTables(root, out, ttl_seconds))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def entity_table(spark: SparkSession, out: str, table: str) -> DataFrame | None:
    return read_current(spark, f"{out}/{table}")


def project_enrichment_stream(spark: SparkSession, root: str, batches: int = 4,
                              work_dir: str | None = None) -> DataFrame:
    """Run the project stream over the stored project log under ``root`` in ``batches``
    arrival-ordered micro-batches; returns the final row count of each entity table."""
    base = work_dir or scratch_path(spark, "project-stream")
    checkpoint_root(spark)
    log = read_table(spark, root, "project_messages")
    stage_in_order(log, f"{base}/source", ARRIVAL_ORDER, batches)
    run_project_stream(spark, f"{base}/source", root, f"{base}/tables", f"{base}/checkpoint")
    rows = []
    for table in ENTITY_TABLES:
        df = entity_table(spark, f"{base}/tables", table)
        rows.append((table, 0 if df is None else df.count()))
    return spark.createDataFrame(rows, "table string, rows bigint")
