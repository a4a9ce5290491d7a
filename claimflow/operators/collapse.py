"""Collapse rows to one per key, and pick the latest version of a keyed document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def collapse_by_key(df: DataFrame, keys: list[str], order: list[str | Column],
                    columns: list[str] | None = None) -> DataFrame:
    """One row per key; each column takes its last non-NULL value in ``order``.

    Evaluated as one grouped aggregation with ``max_by(c, order if c is not NULL)``: partial
    aggregation combines map-side, so a hot key is not gathered into one task. NULL keys form
    one group. Collapsing twice equals collapsing once.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    ordering = F.struct(*order_cols)
    cols = columns or [c for c in df.columns if c not in keys]
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), ordering)).alias(c) for c in cols]
    return df.groupBy(*keys).agg(*aggs)


def latest_by_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The whole row with the greatest ``order`` per key (ties broken by the remaining
    columns), via ``max`` over a struct so that it aggregates map-side."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    return (df.groupBy(*keys).agg(F.max(packed).alias("_latest"))
              .select(*keys, *[F.col("_latest")[c].alias(c) for c in order + rest]))
