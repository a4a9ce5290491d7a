"""Jobs whose result SQL can state, compared with their reference SQL run by DuckDB over the
same stored tables."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from claimflow.plans import attachments, claim_files, monitoring, project_feed, status_feed

CASES = [
    (monitoring.consumer_lag, monitoring.CONSUMER_LAG_SQL),
    (monitoring.lag_rollup, monitoring.LAG_ROLLUP_SQL),
    (monitoring.partition_summary, monitoring.PARTITION_SUMMARY_SQL),
    (claim_files.claim_file_scan, claim_files.CLAIM_FILE_SCAN_SQL),
    (project_feed.known_project_keys, project_feed.KNOWN_PROJECT_KEYS_SQL),
    (attachments.filter_attempts, attachments.FILTER_BY_SPECS_SQL),
    (monitoring.lag_trends, monitoring.LAG_TRENDS_SQL),
    (monitoring.offsets_at_time, monitoring.OFFSETS_AT_TIME_SQL),
    (monitoring.sample_partitions, monitoring.SAMPLE_PARTITIONS_SQL),
    (claim_files.rough_draft_extract, claim_files.ROUGH_DRAFT_EXTRACT_SQL),
    (attachments.http_failure_classes, attachments.HTTP_FAILURE_CLASSES_SQL),
    (monitoring.topic_metrics, monitoring.TOPIC_METRICS_SQL),
    (monitoring.counter_rates, monitoring.COUNTER_RATES_SQL),
    (monitoring.replay_range, monitoring.REPLAY_RANGE_SQL),
    (monitoring.log_search, monitoring.LOG_SEARCH_SQL),
    (monitoring.message_csv_export, monitoring.MESSAGE_CSV_EXPORT_SQL),
    (status_feed.dedup_first_in_batch, status_feed.DEDUP_FIRST_IN_BATCH_SQL),
]


def _norm(v):
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        # sums of doubles may differ in the last bits between engines
        return int(v) if v.is_integer() else round(v, 4)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("root_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_reference_sql(spark, data_dir, root_name, job, sql):
    root = os.path.join(data_dir, root_name)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{root}/{f}')")
    df = job(spark, root)
    want = con.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in df.columns)} "
                       f"FROM ({sql})").fetchall()
    assert _rows(df.collect()) == _rows(want)
