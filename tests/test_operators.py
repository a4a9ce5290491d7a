"""Generic operators checked against brute-force Python versions on small built rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from claimflow.operators.collapse import collapse_by_key, latest_by_key
from claimflow.operators.dedup import dedup_first, first_per_key, ttl_accepted, ttl_label
from claimflow.operators.reads import filter_by_specs, high_watermark, read_filtered
from claimflow.operators.upsert import append_table, read_appended, read_current, upsert, upserted

T0 = datetime(2024, 3, 1)


def brute_ttl(rows, ttl_hours=24):
    """Per key, walk arrivals in order; accept one when it is at least ttl after the last
    accepted copy."""
    by_key = {}
    for r in sorted(rows, key=lambda r: (r[1], r[2], r[3])):
        by_key.setdefault(r[0], []).append(r)
    out = set()
    for rs in by_key.values():
        last = None
        for r in rs:
            if last is None or r[1] >= last + timedelta(hours=ttl_hours):
                out.add(r)
                last = r[1]
    return out


def _ttl_frame(spark, rows):
    return spark.createDataFrame(rows, "k string, ts timestamp, partition int, offset long")


def test_ttl_keeps_chain_of_accepted_copies(spark):
    # Arrivals at 0, 20, 30 and 54 h: 20 falls in the first window and does not extend it, 30
    # opens a second one and 54 is exactly 24 h after 30, so 0, 30 and 54 are accepted.
    rows = [("a", T0 + timedelta(hours=h), 0, i) for i, h in enumerate([0, 20, 30, 54])]
    got = {tuple(r) for r in ttl_accepted(_ttl_frame(spark, rows), "k", "ts",
                                          ["partition", "offset"]).collect()}
    assert got == {rows[0], rows[2], rows[3]}


def test_ttl_matches_brute_force_with_hot_key(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(600):
        # one hot key holds a third of the rows; times span five days
        k = "hot" if i % 3 == 0 else f"k{rnd.randrange(40)}"
        rows.append((k, T0 + timedelta(minutes=rnd.randrange(5 * 24 * 60)), rnd.randrange(4), i))
    # exact repeats of arrival time on one key: the order falls back to partition and offset
    rows.append(("k1", rows[1][1], 0, 10_000))
    rows.append(("k1", rows[1][1], 9, 10_001))
    got = {tuple(r) for r in ttl_accepted(_ttl_frame(spark, rows), "k", "ts",
                                          ["partition", "offset"]).collect()}
    assert got == brute_ttl(rows)


def test_ttl_label_covers_every_row_once(spark):
    rnd = random.Random(3)
    rows = [(f"k{rnd.randrange(5)}", T0 + timedelta(hours=rnd.randrange(120)), 0, i)
            for i in range(200)]
    labelled = ttl_label(_ttl_frame(spark, rows), "k", "ts", ["partition", "offset"]).collect()
    assert len(labelled) == len(rows)
    accepted = {(r["k"], r["ts"], r["partition"], r["offset"]) for r in labelled
                if r["ttl_accepted"]}
    assert accepted == brute_ttl(rows)


def test_dedup_first_and_first_per_key_agree(spark):
    rows = [("a", 3, "x"), ("a", 1, "y"), ("b", 2, None), ("b", 2, "z"), (None, 5, "n")]
    df = spark.createDataFrame(rows, "k string, o int, v string")
    a = {tuple(r) for r in dedup_first(df, ["k"], ["o", "v"]).collect()}
    b = {tuple(r) for r in first_per_key(df, ["k"], ["o", "v"]).collect()}
    assert a == b == {("a", 1, "y"), ("b", 2, None), (None, 5, "n")}


def test_collapse_takes_last_non_null_per_column(spark):
    rows = [(1, 1, "a", None), (1, 2, None, 10), (1, 3, "c", None), (2, 1, None, None),
            (None, 1, "n1", 1), (None, 2, None, 2)]
    df = spark.createDataFrame(rows, "k int, o int, s string, n int")
    got = {r["k"]: (r["s"], r["n"]) for r in collapse_by_key(df, ["k"], ["o"]).collect()}
    assert got == {1: ("c", 10), 2: (None, None), None: ("n1", 2)}
    twice = collapse_by_key(collapse_by_key(df, ["k"], ["o"]).withColumn("o", F.lit(0)),
                            ["k"], ["o"])
    assert {r["k"]: (r["s"], r["n"]) for r in twice.collect()} == got


def test_latest_by_key_keeps_whole_row(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 5, None), (2, 3, "b")],
                               "k int, o int, v string")
    got = {r["k"]: (r["o"], r["v"]) for r in latest_by_key(df, ["k"], ["o"]).collect()}
    assert got == {1: (5, None), 2: (3, "b")}


def test_upsert_round_trip_and_idempotence(spark, scratch):
    path = f"{scratch}/media"
    first = spark.createDataFrame([(1, "a", "2024-03-01"), (2, "b", "2024-03-01")],
                                  "id int, name string, created_at string")
    counts = upsert(spark, path, first, ["id"])
    assert counts["inserted"] == 2 and counts["updated"] == 0
    second = spark.createDataFrame([(2, None, "2024-03-05"), (3, "c", "2024-03-05")],
                                   "id int, name string, created_at string")
    counts = upsert(spark, path, second, ["id"])
    assert counts == {"inserted": 1, "updated": 1, "version": 2}
    table = {r["id"]: (r["name"], r["created_at"]) for r in read_current(spark, path).collect()}
    # a matched row takes the source's NULL, but keeps its stored created_at
    assert table == {1: ("a", "2024-03-01"), 2: (None, "2024-03-01"), 3: ("c", "2024-03-05")}
    again = upsert(spark, path, second, ["id"])
    assert again["inserted"] == 0
    assert {r["id"]: (r["name"], r["created_at"])
            for r in read_current(spark, path).collect()} == table


def test_upsert_ignore_nulls_and_condition(spark, scratch):
    path = f"{scratch}/projects"
    upsert(spark, path, spark.createDataFrame([(1, "a", 5)], "id int, s string, m int"), ["id"])
    upsert(spark, path, spark.createDataFrame([(1, None, 7)], "id int, s string, m int"),
           ["id"], ignore_nulls=True)
    assert [tuple(r) for r in read_current(spark, path).collect()] == [(1, "a", 7)]
    cond = F.col("t.m") != F.col("s.m")
    res = upsert(spark, path, spark.createDataFrame([(1, "z", 7)], "id int, s string, m int"),
                 ["id"], condition=cond)
    assert res["updated"] == 0
    assert [tuple(r) for r in read_current(spark, path).collect()] == [(1, "a", 7)]


def test_filter_by_specs_lenient_numbers(spark):
    df = spark.createDataFrame([("a", "5"), ("b", None), ("c", "x"), ("d", "12")],
                               "k string, n string")
    got = sorted(r["k"] for r in filter_by_specs(df, [("n", "<", 6)]).collect())
    # NULL and non-numeric text count as 0
    assert got == ["a", "b", "c"]
    got = sorted(r["k"] for r in filter_by_specs(df, [("n", ">=", 5), ("k", "!=", "d")])
                 .collect())
    assert got == ["a"]
    with pytest.raises(ValueError):
        filter_by_specs(df, [("n", "~", 1)])


def test_read_filtered_limit_zero_means_all(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(10)], "i int, m int")
    assert read_filtered(df, F.col("m") == 0, ["i"], ["i"], True, 0).count() == 4
    got = [r["i"] for r in read_filtered(df, None, ["i"], ["i"], True, 2).collect()]
    assert got == [9, 8]


def test_high_watermark_null_when_empty(spark):
    df = spark.createDataFrame([], "ts timestamp")
    assert high_watermark(df, "ts").collect()[0][0] is None
    df = spark.createDataFrame([(T0,), (T0 + timedelta(hours=1),)], "ts timestamp")
    assert high_watermark(df, "ts").collect()[0][0] == T0 + timedelta(hours=1)


def test_conform_to_schema_lenient(spark):
    from claimflow.operators.conform import conform_to_schema

    df = spark.createDataFrame(
        [("1", " 12 ", "4.5", "yes", "2024-03-01T10:00:00Z", "x"),
         ("2", "12.5", "bad", "No", "2024-03-01T12:00:00+02:00", "y"),
         ("3", "", None, "maybe", "junk", "z")],
        "id string, n string, f string, b string, t string, extra string")
    out = conform_to_schema(df, {"id": "bigint", "n": "int", "f": "double", "b": "boolean",
                                 "t": "timestamp", "missing": "string"}, fill_missing=True)
    assert out.columns == ["id", "n", "f", "b", "t", "missing"]
    rows = out.orderBy("id").collect()
    assert [r["n"] for r in rows] == [12, None, None]
    assert [r["f"] for r in rows] == [4.5, None, None]
    assert [r["b"] for r in rows] == [True, False, None]
    assert rows[0]["t"] == rows[1]["t"] == datetime(2024, 3, 1, 10)
    assert rows[2]["t"] is None and rows[0]["missing"] is None
    kept = conform_to_schema(df, {"id": "bigint", "missing": "string"})
    assert kept.columns == ["id"]


def test_align_to_target_keeps_extras_last(spark):
    from pyspark.sql import types as T

    from claimflow.operators.conform import align_to_target

    df = spark.createDataFrame([("7", "new", "a")], "b string, extra string, a string")
    target = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.LongType()),
                           T.StructField("c", T.DoubleType())])
    out = align_to_target(df, target)
    assert out.columns == ["a", "b", "c", "extra"]
    assert tuple(out.collect()[0]) == ("a", 7, None, "new")


def test_write_once_keeps_committed_and_refuses_partial(spark, scratch):
    import os

    import pytest as _pytest

    from claimflow.operators.materialize import write_once

    df = spark.createDataFrame([(1,), (2,)], "v int")
    path = f"{scratch}/batch_id=0"
    assert write_once(df, path) is True
    assert write_once(spark.createDataFrame([(9,)], "v int"), path) is False
    assert sorted(r["v"] for r in spark.read.parquet(path).collect()) == [1, 2]
    os.makedirs(f"{scratch}/batch_id=1")
    with _pytest.raises(RuntimeError):
        write_once(df, f"{scratch}/batch_id=1")


def test_upsert_skips_unfinished_version_folders(spark, scratch):
    import os

    path = f"{scratch}/t"
    upsert(spark, path, spark.createDataFrame([(1, "a")], "id int, s string"), ["id"])
    os.makedirs(f"{path}/version=2")  # left by an interrupted write: no _SUCCESS marker
    got = upsert(spark, path, spark.createDataFrame([(2, "b")], "id int, s string"), ["id"])
    assert got["version"] == 3
    assert sorted(r["id"] for r in read_current(spark, path).collect()) == [1, 2]


def test_upsert_rewrites_only_the_buckets_of_its_rows(spark, scratch):
    import os

    path = f"{scratch}/t"
    upsert(spark, path, spark.range(200).selectExpr("id", "'a' as s"), ["id"], buckets=8)
    assert len([d for d in os.listdir(f"{path}/version=1") if d.startswith("bucket=")]) == 8
    got = upsert(spark, path, spark.createDataFrame([(5, "b")], "id int, s string"), ["id"], buckets=8)
    assert got == {"inserted": 0, "updated": 1, "version": 2}
    assert len([d for d in os.listdir(f"{path}/version=2") if d.startswith("bucket=")]) == 1
    table = {r["id"]: r["s"] for r in read_current(spark, path).collect()}
    assert table == {i: "b" if i == 5 else "a" for i in range(200)}


def test_stored_rows_keep_their_first_date(spark, scratch):
    rows = spark.createDataFrame([(1, "a"), (2, None)], "id int, s string")
    for day in ("2024-03-01", "2024-03-02"):
        kept = upserted(rows.where(F.lit(day == "2024-03-01") | (F.col("id") == 2)), ["id"], f"{scratch}/t", day)
    assert kept.columns == ["id", "s"] and kept.count() == 2
    dates = {r["id"]: (r["created_at"].day, r["updated_at"].day) for r in read_current(spark, f"{scratch}/t").collect()}
    assert dates == {1: (1, 1), 2: (1, 2)}


def test_appending_nothing_writes_nothing(spark, scratch):
    import os

    rows = spark.createDataFrame([(1, "a")], "id int, day string")
    assert append_table(spark, rows.limit(0), f"{scratch}/t", ["day"]) == 0 and not os.path.exists(f"{scratch}/t")
    assert append_table(spark, rows, f"{scratch}/t", ["day"]) == 1
    assert append_table(spark, rows.withColumn("more", F.lit(2)), f"{scratch}/t", ["day"]) == 1
    assert sorted((r["id"], r["more"] or 0) for r in read_appended(spark, f"{scratch}/t").collect()) == [(1, 0), (1, 2)]
