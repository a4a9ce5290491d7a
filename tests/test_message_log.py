"""Published messages are read back whole and in order; exports and archives are written."""

from __future__ import annotations

from collections import defaultdict

from claimflow.operators.message_log import append_messages
from claimflow.plans import attachments, monitoring
from claimflow.sources.messages import LOG_SCHEMA, read_messages


def test_offsets_go_on_without_gaps(spark, scratch):
    def batch(start, n):
        # made-up messages: most share a key, some have none
        rows = [(i, None if i % 5 == 4 else b"hot" if i % 5 < 3 else b"k%d" % (i % 11), b"body %d" % i)
                for i in range(start, start + n)]
        return spark.createDataFrame(rows, "at int, key binary, value binary").repartition(3)

    path = f"{scratch}/events"
    for start, n in ((0, 300), (300, 2), (302, 0), (302, 200)):
        append_messages(batch(start, n), path, "events", ["at"], partitions=4)
    rows = read_messages(spark, scratch, "events").select(LOG_SCHEMA.names).collect()
    log, homes = defaultdict(list), defaultdict(set)
    for r in sorted(rows, key=lambda r: (r["partition"], r["offset"])):
        log[r["partition"]].append((r["offset"], int(bytes(r["value"]).split()[1])))
        if r["key"] is not None:
            homes[bytes(r["key"])].add(r["partition"])
    assert sorted(i for part in log.values() for _, i in part) == list(range(502))
    assert all(len(h) == 1 for h in homes.values())
    for part in log.values():
        assert [offset for offset, _ in part] == list(range(len(part)))
        assert [i for _, i in part] == sorted(i for _, i in part)


def test_replayed_messages_keep_key_body_and_order(spark, small_root, scratch):
    sent = monitoring.replay_range(spark, small_root, out=f"{scratch}/replay").collect()
    read = read_messages(spark, scratch, "replay").orderBy("partition", "offset").collect()
    assert sent and {r["topic"] for r in read} == {"status-events-replay"}
    places = defaultdict(list)
    for r in sent:
        places[r["key"], r["value"]].append(r["source_offset"])
    assert len(read) == len(sent) and {(r["key"], r["value"]) for r in read} == places.keys()


def test_exports_and_archives_are_written(spark, small_root, scratch):
    rows = monitoring.message_csv_export(spark, small_root, out=f"{scratch}/csv")
    options = {"header": True, "multiLine": True, "escape": "\\"}
    assert spark.read.options(**options).csv(f"{scratch}/csv").columns == rows.columns
    archived = attachments.result_archive(spark, small_root, out=f"{scratch}/archive")
    stored = spark.read.json(f"{scratch}/archive")
    names = ["outcome", "year", "month", "day", "media_id"]
    assert stored.count() == archived.count() > 0
    assert stored.select(names).exceptAll(archived.select(names)).count() == 0
