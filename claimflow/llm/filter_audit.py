"""How document filters that run one after another get in each other's way.

A filter removes only what the ones before it have left, so what it removes says little about
what it is worth. This report tells, for every order of the filters, what each step removes, what
it would have removed anyway, and what good text it costs.

Documents that fail the same filters behave alike in every order, so Spark first counts them for
each part of the corpus. The counts of a part then meet all orders at once. A failed filter costs
nothing and a passed one more than the last step; the least sum of cost and position over the
filters is the step that removes a document (a min-plus product of masks and positions).
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.operators.materialize import materialize
from claimflow.sources.tables import read_table

SPACES = r"[\x20\x09-\x0D]+"
LEAST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10
MARKS = "[#$%&*|]"


def removal_steps(failed: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The step, from 0, at which each mask is removed in each order; the number of filters if never.

    ``failed`` has a row for each mask and ``positions`` a row for each order; both have a column
    for each filter.
    """
    filters = failed.shape[1]
    cost = np.where(failed, 0, filters)
    return np.minimum((cost[:, None, :] + positions[None]).min(2), filters)


def order_report(counts: pd.DataFrame, names: list[str], losses: list[str]) -> pd.DataFrame:
    """One row for each order of the filters ``names`` and each step.

    ``counts`` has boolean columns for the filters (failed or not) and the ``losses``, and ``n``.
    """
    orders = np.array(list(permutations(range(len(names)))))
    failed, n = counts[names].to_numpy(bool), counts["n"].to_numpy(np.int64)
    steps = removal_steps(failed, np.argsort(orders, 1))
    which = np.broadcast_to(np.arange(len(orders)), steps.shape)

    def at_steps(weight: np.ndarray) -> np.ndarray:
        out = np.zeros((len(orders), len(names) + 1), np.int64)
        np.add.at(out, (which, steps), weight[:, None])
        return out[:, :-1]

    removed = at_steps(n)
    fails = n @ failed
    alone = n @ (failed & (failed.sum(1, keepdims=True) == 1))
    total = np.zeros(len(names), np.int64)
    np.add.at(total, orders, removed)
    columns = {
        "filter_order": np.repeat(["".join(names[f] for f in o) for o in orders], len(names)),
        "step": np.tile(np.arange(1, len(names) + 1), len(orders)),
        "kept": n.sum() - removed.cumsum(1), "removed": removed, "redundant": fails[orders] - removed,
        "unique_fails": alone[orders],
        **{f"{loss}_lost": at_steps(n * counts[loss].to_numpy(bool)) for loss in losses},
        "shapley": total[orders]}
    return pd.DataFrame({name: values.reshape(-1) for name, values in columns.items()})


def audit_filters(df: DataFrame, part: str, filters: list[str], losses: list[str]) -> DataFrame:
    """What each filter does at each step of each order, for every value of ``part``.

    ``filters`` and ``losses`` name boolean columns of ``df``: whether a row fails the filter, and
    whether it counts among the rows whose loss is to be reported. NULL counts as false, and a
    NULL part as the empty text. Returns ``part``, ``filter_order`` (the names in order), ``step``
    from 1, and counts of rows:

    * ``kept`` after the step and ``removed`` by it;
    * ``redundant``: fail this step's filter but were removed earlier;
    * ``unique_fails``: fail this step's filter only;
    * ``<loss>_lost``: removed here, for each loss;
    * ``shapley``: removed by this step's filter, summed over all orders.

    Counts of zero are included; an empty table gives no rows; repeated rows count each time. The
    number of orders is the factorial of the number of filters, so keep to seven at most.
    """
    flags = [F.coalesce(F.col(c), F.lit(False)).alias(c) for c in (*filters, *losses)]
    counts = (df.select(F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), *flags)
              .groupBy("part", *filters, *losses).agg(F.count("*").alias("n")))
    numbers = ["kept", "removed", "redundant", "unique_fails", *(f"{x}_lost" for x in losses), "shapley"]

    def report(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        out = order_report(rows, filters, losses)
        out.insert(0, "part", key[0])
        return out

    # A part has one row for each combination of flags at most.
    return counts.groupBy("part").applyInPandas(
        report, "part string, filter_order string, step int, " + ", ".join(f"{c} bigint" for c in numbers))


def text_failures(text: Column) -> dict[str, Column]:
    """Whether a text fails each of four plain filters.

    A: too few words. B: too few distinct words. C: too many capitals A to Z. D: holds a mark that
    prose rarely has. Words are runs of characters other than space and tab to carriage return.
    """
    words = F.array_remove(F.split(text, SPACES), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {"A": F.size(words) < LEAST_WORDS,
            "B": 100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT_PERCENT * F.size(words),
            "C": 100 * capitals > MOST_CAPITALS_PERCENT * F.length(text),
            "D": text.rlike(MARKS)}


def later_copies(rows: DataFrame, id_col: str, digest_col: str) -> DataFrame:
    """``rows`` with ``later_copy``: another row with the same digest has a smaller id.

    Rows without an id are no copies and make no others so.
    """
    first = (rows.groupBy(digest_col).agg(F.min(id_col).alias("first_id"), F.max(id_col).alias("last_id"))
             .where("first_id < last_id").drop("last_id"))
    return (rows.join(first, digest_col, "left")
            .withColumn("later_copy", F.coalesce(F.col(id_col) > F.col("first_id"), F.lit(False)))
            .drop("first_id"))


def audit_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    part_col: str = "lang") -> DataFrame:
    """``audit_filters`` for the filters of ``text_failures`` and E: a copy of an earlier document.

    ``labels`` has ``id_col``, ``quality`` and ``toxic``; the losses reported are good documents
    (quality 1) and toxic ones. Where an id has several labels, any 1 counts. A NULL text counts as
    empty; other columns are not read.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = materialize(
        docs.select(F.col(id_col).alias("id"), F.col(part_col).alias("part"), text.alias("text"))
        .select("id", "part", F.unhex(F.sha2("text", 256)).alias("digest"),
                *[test.alias(name) for name, test in text_failures(F.col("text")).items()]), "filters")
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    judged = later_copies(rows, "id", "digest").withColumnRenamed("later_copy", "E").join(marks, "id", "left")
    return audit_filters(judged, "part", ["A", "B", "C", "D", "E"], ["good", "toxic"])


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """The interaction of five filters over all documents, for each language."""
    return audit_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
