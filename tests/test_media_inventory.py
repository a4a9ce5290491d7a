"""The media inventory against a walk over the result log, read at once, in pieces and again."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from claimflow.operators.upsert import read_current
from claimflow.plans.media_inventory import inventory, project_attachment_inventory, update_inventory
from claimflow.sources.messages import LOG_SCHEMA

T0 = datetime(2024, 3, 1)
GOOD = {"media_id": "m1", "project_id": "7", "download_url": "https://f.example/a", "blob_path": "p/a", "trace_id": "t",
        "status": "completed", "file_name": "a.jpg", "file_type": "jpg", "bytes_uploaded": 5}


def message(offset, hours, value, topic="project-results", partition=0):
    text = value if isinstance(value, str) else json.dumps(value)
    return (topic, partition, offset, T0 + timedelta(hours=hours), None, bytearray(text.encode()), [])


def table(df):
    return sorted(map(tuple, df.collect()))


def test_pieces_in_any_order_give_the_same_inventory(spark, scratch):
    rng = random.Random(3)
    rows = [message(i, rng.randrange(40), GOOD | {
        "media_id": rng.choice(["m1", " m1 ", "M1", "m2", "m3"]), "bytes_uploaded": i, "blob_path": f" p/{i} ",
        "status": rng.choice(["completed", "completed", "failed", "failed_permanent"])}, partition=i % 3) for i in range(60)]
    wanted = {}
    for r in sorted(rows, key=lambda r: (r[3], r[1], r[2])):
        v = json.loads(r[5].decode())
        if v["status"] == "completed":
            first = wanted.get(v["media_id"].strip(), (None,) * 8)[7] or r[3]
            wanted[v["media_id"].strip()] = (v["media_id"].strip(), "7", "a.jpg", "jpg", v["blob_path"].strip(),
                                             v["bytes_uploaded"], "t", first, r[3])
    wanted = sorted(wanted.values())
    update_inventory(spark.createDataFrame(rows, LOG_SCHEMA), f"{scratch}/whole")
    assert table(inventory(spark, f"{scratch}/whole")) == wanted
    rng.shuffle(rows)
    for part in (rows[:20], rows[20:45], rows[10:30], rows[45:]):
        update_inventory(spark.createDataFrame(part, LOG_SCHEMA), f"{scratch}/parts")
    assert table(inventory(spark, f"{scratch}/parts")) == wanted


def test_invalid_results_are_dead_letters(spark, scratch):
    # made-up results, most deliberately damaged
    damaged = ["{", "[]", json.dumps(GOOD) + "}", GOOD | {"media_id": 5}, GOOD | {"project_id": " \t"}, GOOD | {"trace_id": ""},
               GOOD | {"status": "COMPLETED"}, GOOD | {"status": None}, {k: v for k, v in GOOD.items() if k != "blob_path"}]
    plain = {k: v for k, v in GOOD.items() if k not in ("file_name", "file_type", "bytes_uploaded")} | {"trace_id": " "}
    rows = [message(i, i, v) for i, v in enumerate([*damaged, plain])] + [message(0, 0, GOOD | {"media_id": "x"}, "other")]
    for _ in range(2):
        update_inventory(spark.createDataFrame(rows, LOG_SCHEMA), scratch)
    assert table(inventory(spark, scratch)) == [
        ("m1", "7", "", "", "p/a", 0, " ", T0 + timedelta(hours=9), T0 + timedelta(hours=9))]
    assert sorted(r["offset"] for r in read_current(spark, f"{scratch}/dead_letters").collect()) == list(range(9))
    assert inventory(spark, f"{scratch}/none").count() == 0


def test_stored_results_give_an_inventory(spark, small_root):
    found = project_attachment_inventory(spark, small_root)
    assert found.count() == found.select("media_id").distinct().count() > 0
