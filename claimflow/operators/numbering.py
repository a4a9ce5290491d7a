"""Gapless row numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.operators.materialize import materialize


def number_rows(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``_rn``, their place from 1 within ``group`` by ``order``.

    Rows are sorted into ranges that cut through large groups, numbered within their range, and moved
    on by what earlier ranges hold of the same group, so no group passes through one task. Rows that
    tie, exact copies included, are spread by their place in the written input.
    """
    placed = materialize(rows, "rows-to-number").withColumn("_place", F.monotonically_increasing_id())
    keys = [group, *order, "_place"]
    ranges = materialize(placed.repartitionByRange(*keys).sortWithinPartitions(*keys)
                         .withColumn("_place", F.monotonically_increasing_id())
                         .withColumn("_range", F.shiftright("_place", 33)), "numbered-rows")
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranges.groupBy(group, "_range").agg(F.min("_place").alias("_first"), F.count("*").alias("_held"))
              .withColumn("_before", F.coalesce(F.sum("_held").over(earlier), F.lit(0)))
              .select(F.col(group).alias("_group"), F.col("_range").alias("_of"), "_first", "_before"))
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_of"))
    return (ranges.join(starts, same)
            .withColumn("_rn", F.col("_place") - F.col("_first") + F.col("_before") + 1)
            .select(*rows.columns, "_rn"))
