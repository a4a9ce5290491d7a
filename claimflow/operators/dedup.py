"""Deduplication of keyed events.

``dedup_first`` keeps the first occurrence of a key in a batch. ``ttl_accepted`` applies the
time-to-live rule of the ingesters: a message is accepted unless an earlier *accepted* message
with the same key arrived less than ``ttl`` before it. Dropped copies do not extend the window,
so arrivals at 0, 20, 30 and 54 h keep 0, 30 and 54.

The TTL rule is a chain per key (each accepted arrival decides where the next may start), so
no single window or aggregation answers it. It is evaluated over time buckets of width ``ttl``
aligned to the epoch, using two facts:

* a key has at most one accepted arrival per bucket (a second one would lie ``ttl`` later);
* only the accepted arrival of the previous bucket can cover an arrival, so a bucket whose key
  had no arrivals in the previous bucket accepts its first arrival outright.

Pass one is a grouped ``min`` per (key, bucket), which partial aggregation combines map-side,
so a key holding a third of all rows costs no more than any other. Only (key, bucket) pairs
that follow a non-empty bucket of the same key need more work; they are resolved bucket after
bucket in a few rounds (the longest run of consecutive non-empty buckets of one key), each a
join of the pending arrivals with one row per active key. Round state is cut from the lineage
by writing it as a table under the session's checkpoint folder. No key's rows are gathered into one
task or one array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.operators.materialize import materialize

DAY_SECONDS = 86_400

# Largest row count of a per-key state table that is broadcast to a join instead of shuffled.
# State rows are a key, a bucket number and one arrival (well under 100 bytes each).
BROADCAST_STATE_ROWS = 1_000_000


def dedup_first(df: DataFrame, keys: list[str], order: list[str | Column]) -> DataFrame:
    """Keep the first row per ``keys`` in ``order``. ``order`` must be a total order."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def first_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The first row per key by ``order``, as a grouped ``min`` over a struct.

    Equivalent to ``dedup_first`` but evaluated with partial aggregation, so a key holding a
    large share of the rows is combined map-side instead of sorted in one task.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    return (df.groupBy(*keys).agg(F.min(packed).alias("_first"))
              .select(*keys, *[F.col("_first")[c].alias(c) for c in order + rest]))


def _checkpointed(df: DataFrame) -> DataFrame:
    return materialize(df, "dedup-state")


def _maybe_broadcast(state: DataFrame, rows: int) -> DataFrame:
    """``state`` marked for broadcast when its counted size is within the bound."""
    return F.broadcast(state) if rows <= BROADCAST_STATE_ROWS else state


def _bucket(ts: str, ttl_seconds: int) -> Column:
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(ttl_seconds * 1_000_000)).cast("bigint")


def ttl_accepted(df: DataFrame, key: str, ts: str, tiebreak: list[str],
                 ttl_seconds: int = DAY_SECONDS) -> DataFrame:
    """The accepted arrivals under the TTL rule (batch form).

    ``df`` holds one row per message with ``key`` (non-NULL), arrival time ``ts`` and the
    ``tiebreak`` columns that complete the arrival order. Returns one row per accepted message:
    ``key, ts, *tiebreak``.
    """
    return _accepted_in_buckets(df, key, ts, tiebreak, ttl_seconds).drop("_bucket")


def _accepted_in_buckets(df: DataFrame, key: str, ts: str, tiebreak: list[str],
                         ttl_seconds: int) -> DataFrame:
    """``ttl_accepted`` with the bucket number ``_bucket`` of each accepted arrival."""
    order = [ts, *tiebreak]
    ttl = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(ttl_seconds))
    base = df.select(key, *order).withColumn("_bucket", _bucket(ts, ttl_seconds))

    # Pass one: earliest arrival per (key, bucket), and whether the key's previous and next buckets
    # are non-empty. The window runs over the (key, bucket) table, which holds at most one row per
    # bucket of a key, so even the hottest key adds only a few rows to one task.
    firsts = base.groupBy(key, "_bucket").agg(F.min(F.struct(*order)).alias("_a"))
    w = Window.partitionBy(key).orderBy("_bucket")
    kb = _checkpointed(firsts.select(
        "*", F.coalesce(F.lag("_bucket").over(w) == F.col("_bucket") - 1, F.lit(False)).alias("_cont"),
        F.coalesce(F.lead("_bucket").over(w) == F.col("_bucket") + 1, F.lit(False)).alias("_more")))
    flat = [F.col("_a")[c].alias(c) for c in order]
    accepted = [kb.where(~F.col("_cont")).select(key, *flat, "_bucket")]
    cont = kb.where(F.col("_cont")).select(key, "_bucket")

    def following(resolved: DataFrame) -> DataFrame:
        """(key, bucket + 1, accepted time or NULL) of resolved buckets."""
        return resolved.select(key, (F.col("_bucket") + 1).alias("_bucket"), F.col("_a")[ts].alias("_prev"))

    # Next buckets to resolve. Few keys have any, so the others are left out before anything is joined.
    frontier = following(kb.where(~F.col("_cont") & F.col("_more")))
    rows = frontier.count()
    if rows:
        cont = _maybe_broadcast(cont, cont.count())
        # Arrivals in continuation buckets, resolved bucket by bucket from each run's start.
        pending = _checkpointed(base.join(cont, [key, "_bucket"], "left_semi"))
        while rows:
            cands = (pending.join(_maybe_broadcast(frontier, rows), [key, "_bucket"])
                     .where(F.col("_prev").isNull() | (F.col(ts) >= F.col("_prev") + ttl)))
            won = cands.groupBy(key, "_bucket").agg(F.min(F.struct(*order)).alias("_a"))
            resolved = _checkpointed(frontier.join(won, [key, "_bucket"], "left")
                                     .select(key, "_bucket", "_a"))
            accepted.append(resolved.where(F.col("_a").isNotNull())
                            .select(key, *flat, "_bucket"))
            frontier = following(resolved).join(cont, [key, "_bucket"], "left_semi")
            rows = frontier.count()
    out = accepted[0]
    for part in accepted[1:]:
        out = out.unionByName(part)
    return out


def ttl_label(df: DataFrame, key: str, ts: str, tiebreak: list[str],
              ttl_seconds: int = DAY_SECONDS) -> DataFrame:
    """Label every row of ``df`` with its TTL verdict.

    Adds ``ttl_accepted`` (boolean) and ``ttl_accepted_ts``: the arrival time of the accepted
    copy whose window covers the row (the row's own time when it is accepted). That copy is the
    accepted one of the row's bucket when it comes no later than the row, else the one of the
    previous bucket; both are found with one equi-join on (key, bucket).
    """
    order = [ts, *tiebreak]
    acc = (_accepted_in_buckets(df, key, ts, tiebreak, ttl_seconds)
           .select(key, "_bucket", F.struct(*order).alias("_acc")))
    same = acc.withColumnRenamed("_acc", "_same")
    before = acc.select(key, (F.col("_bucket") + 1).alias("_bucket"),
                        F.col("_acc").alias("_before"))
    pairs = _checkpointed(same.join(before, [key, "_bucket"], "full_outer"))
    rows = pairs.count()
    own = F.struct(*[F.col(c) for c in order])
    labelled = (df.withColumn("_bucket", _bucket(ts, ttl_seconds))
                .join(_maybe_broadcast(pairs, rows), [key, "_bucket"], "left"))
    cover = F.when(F.col("_same").isNotNull() & (F.col("_same") <= own), F.col("_same")) \
        .otherwise(F.col("_before"))
    return (labelled.withColumn("_cover", cover)
            .withColumn("ttl_accepted", F.coalesce(F.col("_cover") == own, F.lit(False)))
            .withColumn("ttl_accepted_ts", F.col("_cover")[ts])
            .drop("_bucket", "_same", "_before", "_cover"))
