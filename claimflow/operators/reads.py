"""Incremental and filtered reads of a table.

All of these are declarative ``where`` / ``select`` / ``orderBy`` / ``limit`` plans: Catalyst
pushes the predicates into the Parquet scan, prunes columns, and turns sort + limit into a
``TakeOrderedAndProject`` top-k instead of a full sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPERATORS = {
    "=": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "<": lambda a, b: a < b,
    ">": lambda a, b: a > b,
    "<=": lambda a, b: a <= b,
    ">=": lambda a, b: a >= b,
}


def spec_predicate(column: str, op: str, value) -> Column:
    """One ``(column, operator, value)`` spec as a predicate.

    With a numeric literal the column is read as a number and text that is not a number, like
    NULL, counts as 0. With a text literal the comparison is on text and NULL fails.
    """
    if op not in OPERATORS:
        raise ValueError(f"unknown operator {op!r}")
    if isinstance(value, bool) or not isinstance(value, (int, float)):
        return F.coalesce(OPERATORS[op](F.col(column).cast("string"), F.lit(str(value))),
                          F.lit(False))
    num = F.coalesce(F.col(column).cast("string").try_cast("double"), F.lit(0.0))
    return OPERATORS[op](num, F.lit(float(value)))


def filter_by_specs(df: DataFrame, specs: list[tuple[str, str, object]]) -> DataFrame:
    """AND of the specs."""
    cond = F.lit(True)
    for column, op, value in specs:
        cond = cond & spec_predicate(column, op, value)
    return df.where(cond)


def read_filtered(df: DataFrame, predicate: Column | None = None,
                  columns: list[str] | None = None, order_by: list[str] | None = None,
                  descending: bool = False, limit: int = 0) -> DataFrame:
    """Filter, sort, project and limit; a limit of 0 means all rows."""
    if predicate is not None:
        df = df.where(predicate)
    if order_by:
        df = df.orderBy(*[F.col(c).desc() if descending else F.col(c).asc() for c in order_by])
    if columns:
        df = df.select(*columns)
    if limit and limit > 0:
        df = df.limit(limit)
    return df


def after_watermark(df: DataFrame, ts: str, watermark, order_by: list[str],
                    limit: int = 0) -> DataFrame:
    """Rows strictly after ``watermark`` in ``ts``, oldest first. NULL times never match."""
    out = df.where(F.col(ts) > F.lit(watermark).cast("timestamp"))
    out = out.orderBy(*[F.col(c).asc() for c in order_by])
    return out.limit(limit) if limit and limit > 0 else out


def by_subtypes(df: DataFrame, subtypes: list[str], watermark, as_of,
                require_attachments: bool = False, order_by: list[str] | None = None,
                limit: int = 0, ts: str = "ingested_at", date_col: str = "event_date",
                subtype_col: str = "status_subtype") -> DataFrame:
    """Incremental read by subtype.

    The date bound derived from the timestamp bound (``event_date`` from the watermark's date
    to ``as_of``'s date) lets the reader prune date partitions before the row filter runs.
    """
    if watermark is None:
        raise ValueError("a watermark is required")
    wm = F.lit(watermark).cast("timestamp")
    cond = (F.col(date_col).between(F.to_date(wm), F.to_date(F.lit(as_of).cast("timestamp")))
            & (F.col(ts) > wm) & F.col(subtype_col).isin(list(subtypes)))
    if require_attachments:
        cond = cond & F.col("attachments").isNotNull()
    out = df.where(cond).orderBy(*[F.col(c).asc() for c in (order_by or [ts])])
    return out.limit(limit) if limit and limit > 0 else out


def high_watermark(df: DataFrame, ts: str) -> DataFrame:
    """Maximum of ``ts``; NULL when empty. One row."""
    return df.agg(F.max(ts).alias("high_watermark"))
