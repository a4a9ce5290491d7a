"""Shards of near-equal size by sampled splitters.

Records are ordered by a hash of their text, so that equal texts stay neighbours. Keys drawn with a
chance in proportion to record size give quantile boundaries, and with them ranges of about the same
size. A range that holds too many records (many copies of one text) is subdivided. Exact sums per
range and running sums within it then place every record on one line of bytes, which is cut into
shards. Records so large that they would unbalance a shard are placed first, each into the emptiest
shard; there is a fixed bound on their number.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.operators.materialize import materialize
from claimflow.sources.tables import read_table

SHARDS = 40
# Bytes that a record takes besides its text.
OVERHEAD = 16
RANGES = 1024
DRAWS = 64 * RANGES
RECORDS_PER_RANGE = 100_000
# A record of more than 1/HEAVY of a mean shard is heavy; there are HEAVY * shards at most.
HEAVY = 50


def _range_of(key: Column, boundaries: list[int]) -> Column:
    """How many of the ascending ``boundaries`` are below or at ``key``, by binary search."""
    if not boundaries:
        return F.lit(0)
    values = F.array(*[F.lit(b).cast("bigint") for b in boundaries])
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(boundaries).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        (at + step <= len(boundaries)) & (F.get(values, at + step - 1) <= key),
        at + step).otherwise(at))


def splitters(records: DataFrame, total: int, ranges: int = RANGES) -> list[int]:
    """Boundaries of ``ranges`` quantiles over keys drawn in proportion to ``size``."""
    chance = F.abs(F.xxhash64("key", "id", F.lit("draw")) % 1_000_003) / 1_000_003.0
    drawn = records.where(chance < F.col("size") * F.lit(DRAWS / max(total, 1)))
    at = [i / ranges for i in range(1, ranges)]
    found = drawn.agg(F.percentile_approx("key", at, 100 * ranges)).head()[0]
    return sorted(set(found or []))


def _place_heavy(sizes: list[int], shards: int) -> tuple[list[int], list[int], list[int]]:
    """Shard of each size (largest first, into the emptiest), then bytes and count of each shard."""
    filled, counts, places = [(0, s) for s in range(shards)], [0] * shards, []
    for size in sizes:
        held, shard = heapq.heappop(filled)
        heapq.heappush(filled, (held + size, shard))
        places.append(shard)
        counts[shard] += 1
    return places, [held for _, held in sorted((s, h) for h, s in filled)], counts


def _room(held: list[int], light: int) -> list[int]:
    """End of each shard's share on the line of ``light`` bytes, levelling what shards hold."""
    low, high = 0, max(held) + light
    while low < high:  # the least level at which all light bytes find room
        level = (low + high) // 2
        low, high = (low, level) if sum(max(0, level - h) for h in held) >= light else (level + 1, high)
    ends, at = [], 0
    for h in held:
        at += max(0, low - h)
        ends.append(at)
    return ends


def shard_by_size(df: DataFrame, shards: int = SHARDS, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Assign every row of ``df`` to one of ``shards`` shards of near-equal bytes.

    Returns ``id_col``, ``size`` (UTF-8 bytes and ``OVERHEAD``), ``text_crc32``, ``shard`` and
    ``slot`` (position in the shard, gapless from 0). A NULL text has no bytes. Repeated rows are
    placed one by one; an empty table gives no rows; other columns are not read.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    records = materialize(df.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + OVERHEAD).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key")), "sizes")
    total = records.agg(F.sum("size")).head()[0] or 0

    is_heavy = F.col("size") > max(1, total // (shards * HEAVY))
    # One window over the heavy records, of which there are HEAVY * shards at most.
    heavy = records.where(is_heavy).withColumn("place", F.row_number().over(
        Window.orderBy(F.desc("size"), "key", "id")))
    sizes = [r["size"] for r in heavy.orderBy("place").select("size").collect()]
    places, held, counts = _place_heavy(sizes, shards)
    placed = heavy.withColumn("shard", F.get(F.array(*map(F.lit, places or [0])), F.col("place") - 1))
    placed = placed.withColumn("slot", F.row_number().over(
        Window.partitionBy("shard").orderBy("place")) - 1)

    light = records.where(~is_heavy).withColumn(
        "range", _range_of(F.col("key"), splitters(records.where(~is_heavy), total - sum(sizes))))
    parts = (light.groupBy("range").agg(F.count("*").alias("n"))
             .select("range", F.ceil(F.col("n") / RECORDS_PER_RANGE).alias("parts")))
    light = light.join(F.broadcast(parts), "range").withColumn(
        "part", F.pmod(F.xxhash64("id", "key"), F.col("parts")))
    in_order = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    before = (light.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
              .select("range", "part",
                      F.coalesce(F.sum("bytes").over(in_order), F.lit(0)).alias("bytes_before"),
                      F.coalesce(F.sum("n").over(in_order), F.lit(0)).alias("rows_before")))
    inside = Window.partitionBy("range", "part").orderBy("key", "id", "size").rowsBetween(
        Window.unboundedPreceding, 0)
    ends = _room(held, total - sum(sizes))
    line = (light.withColumns({"bytes_to": F.sum("size").over(inside),
                               "rows_to": F.count("*").over(inside)})
            .join(before, ["range", "part"])
            .withColumn("middle", F.col("bytes_before") + F.col("bytes_to") - F.col("size") / 2)
            .withColumn("row", F.col("rows_before") + F.col("rows_to") - 1)
            .withColumn("shard", F.least(_range_of(F.floor("middle"), ends), F.lit(shards - 1))))
    line = materialize(line.select("id", "size", "text_crc32", "shard", "row"), "line")
    first = line.groupBy("shard").agg(F.min("row").alias("first"))
    started = F.get(F.array(*map(F.lit, counts)), F.col("shard"))
    filled = (line.join(F.broadcast(first), "shard")
              .withColumn("slot", F.col("row") - F.col("first") + started))
    columns = [F.col("id").alias(id_col), "size", "text_crc32", F.col("shard").cast("int"),
               F.col("slot").cast("bigint")]
    return placed.select(*columns).unionByName(filled.select(*columns))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in shards of near-equal bytes."""
    return shard_by_size(read_table(spark, root, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
