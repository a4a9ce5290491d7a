"""Which documents to keep, from their text and from the sites they come from.

A forest judges each document by the shape of its text and by its most telling word. Hosts and the
paths below them have reject rates of their own: counts of labelled documents, shrunk toward the host
and the host's toward the overall rate, the more the fewer labels there are. How strongly to shrink
follows from how much rates differ between groups. The two are combined as independent evidence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.batches import of_rows, small_batches, text_hash
from claimflow.llm.forest import Forest
from claimflow.llm.shingles import shingle_sets
from claimflow.operators.materialize import materialize
from claimflow.sources.tables import read_table

# Labelled documents that the document classifier is fitted on, at most. Site rates use all labels.
TRAINING_ROWS = 20_000
# A word's reject rate is that of this many average documents before any is seen.
WORD_PRIOR = 8
TELLING = 0.5
# Shrinkage when groups do not differ by more than chance.
STRONGEST_PRIOR = 10_000.0
WORD = re.compile(r"\w+")
SHAPE = ["words", "top_share", "distinct_share", "repeat_share", "mark_share", "upper_share",
         "digit_share", "word_length"]


def _shape(text: str, words: list[str]) -> list[float]:
    n, chars = len(words), max(1, len(text))
    counts = Counter(words)
    letters = sum(map(len, words))
    spaces = text.count(" ") + text.count("\n")
    return [float(np.log1p(n)), max(counts.values(), default=0) / max(1, n), len(counts) / max(1, n),
            sum(a == b for a, b in zip(words, words[1:])) / max(1, n),
            max(0, chars - letters - spaces) / chars,
            len(re.findall("[A-Z]", text)) / chars, len(re.findall("[0-9]", text)) / chars,
            letters / max(1, n)]


def _features(texts: DataFrame, telling: dict[str, float]) -> DataFrame:
    """The columns of ``texts`` besides ``text``, with ``SHAPE`` and the most telling word's rate."""
    shared = texts.sparkSession.sparkContext.broadcast(telling)
    kept = [c for c in texts.columns if c != "text"]
    names = [*SHAPE, "telling"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rates = shared.value
        for batch in batches:
            rows = []
            for text in batch.column(len(kept)).to_pylist():
                words = WORD.findall(text.lower())
                rows.append([*_shape(text, words),
                             max((rates[w] for w in rates.keys() & set(words)), default=0.0)])
            columns = np.array(rows, float).reshape(-1, len(names)).T
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, columns)],
                                             names=[*kept, *names])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.select(kept).schema),
                        *(f"{n} double" for n in names)])
    return texts.select(*kept, "text").mapInArrow(run, schema)


def telling_words(labelled: DataFrame) -> dict[str, float]:
    """Words whose documents are mostly rejected, with their shrunk reject rates.

    Near copies count once: documents with the same least shingle are taken as one. ``labelled`` is
    a bounded sample, and so is what is returned.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            least = [int(s[:1].view(np.int64)[0]) if len(s) else 0 for s in shingle_sets(texts)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(least, pa.int64()), batch.column(1),
                 pa.array([sorted(set(WORD.findall(t.lower()))) for t in texts], pa.list_(pa.string()))],
                names=["least", "label", "words"])

    single = (labelled.select("text", "label").mapInArrow(run, "least bigint, label int, words array<string>")
              .dropDuplicates(["least"]))
    single = materialize(single, "labelled-words")
    rate = single.agg(F.avg("label")).head()[0] or 0.0
    shrunk = (F.sum("label") + WORD_PRIOR * rate) / (F.count("*") + WORD_PRIOR)
    rows = (single.select("label", F.explode("words").alias("word")).groupBy("word")
            .agg(shrunk.alias("rate")).where(F.col("rate") > TELLING).collect())
    return {r["word"]: r["rate"] for r in rows}


def _shrunk(groups: DataFrame, prior: Column) -> Column:
    """Reject rate of each group (``n`` labels, ``bad`` of them rejects) shrunk toward ``prior``.

    The weight of the prior is that of a beta distribution with the spread of rates that is left
    after taking off what chance gives to groups of these sizes.
    """
    n, bad, rate, groups_n = groups.agg(F.sum("n"), F.sum("bad"), F.sum(
        F.col("n") * F.pow(F.col("bad") / F.col("n") - prior, 2)), F.count("*")).head()
    if not n:
        return prior
    mean = bad / n
    chance = mean * (1 - mean)
    between = (rate - (groups_n - 1) * chance) / n
    weight = min(STRONGEST_PRIOR, max(1.0, chance / between - 1)) if between > 0 else STRONGEST_PRIOR
    return (F.col("bad") + weight * prior) / (F.col("n") + weight)


def site_rates(labels: DataFrame, rate: float) -> tuple[DataFrame, DataFrame]:
    """``host_rate`` by ``host``, and ``path_rate`` by ``host`` and ``path``."""
    counts = (F.count("*").alias("n"), F.sum("label").alias("bad"))
    hosts = materialize(labels.groupBy("host").agg(*counts), "hosts")
    hosts = materialize(hosts.select("host", _shrunk(hosts, F.lit(rate)).alias("host_rate")), "host-rates")
    paths = materialize(labels.groupBy("host", "path").agg(*counts).join(hosts, "host"), "paths")
    return hosts, paths.select("host", "path", _shrunk(paths, F.col("host_rate")).alias("path_rate"))


def _logit(rate: Column) -> Column:
    bounded = F.least(F.greatest(rate, F.lit(0.001)), F.lit(0.999))
    return F.log(bounded / (1 - bounded))


def classify(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             host_col: str = "source", path_col: str = "lang") -> DataFrame:
    """The chance that each document should be rejected, and whether to keep it.

    ``labels`` has ``id_col``, ``quality`` and ``toxic`` (0 or 1); low quality or toxic text is a
    reject, and rows where both are NULL are no labels. Returns ``id_col``, ``text_hash`` (which tells
    rows of one id apart), ``document_rate`` (from the text),
    ``site_rate``, ``reject_rate`` (both combined) and ``keep``. A NULL text counts as empty, NULL
    hosts and paths as groups named by the empty text; without labels every document is kept;
    repeated rows give repeated results; other columns are not read.
    """
    small_batches(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")
    places = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n)
              for c, n in ((host_col, "host"), (path_col, "path"))]
    rows = docs.select(F.col(id_col).alias("id"), *places, text_hash(text).alias("text_hash"), text)
    marks = (labels.where("quality is not null or toxic is not null").groupBy(F.col(id_col).alias("id"))
             .agg(F.max(F.expr("int(coalesce(quality, 1) = 0 or coalesce(toxic, 0) = 1)")).alias("label")))
    marks = materialize(marks, "labels")

    # The sample is bounded, so it can go to where the texts are.
    sample = marks.orderBy(F.xxhash64("id"), "id").limit(TRAINING_ROWS)
    labelled = materialize(rows.join(F.broadcast(sample), "id"), "training")
    half = F.pmod(F.xxhash64("id", F.lit("half")), F.lit(2))
    telling = telling_words(labelled.where(half == 0))
    forest = Forest(_features(labelled.where(half == 1), telling), [*SHAPE, "telling"])

    judged = materialize(forest.chance(_features(rows, telling), "document_rate")
                         .select("id", "text_hash", "host", "path", "document_rate"), "judged")
    placed = materialize(judged.select("id", "host", "path").join(marks, "id"), "placed")
    rate = placed.agg(F.avg("label")).head()[0]
    if rate is None:
        return judged.select(F.col("id").alias(id_col), "text_hash", "document_rate", F.lit(None).cast("double").alias(
            "site_rate"), F.col("document_rate").alias("reject_rate"), F.lit(True).alias("keep"))
    hosts, paths = site_rates(placed, rate)
    combined = _logit(F.col("document_rate")) + _logit(F.col("site_rate")) - _logit(F.lit(rate))
    return (judged.join(hosts, "host", "left").join(paths, ["host", "path"], "left")
            .withColumn("site_rate", F.coalesce("path_rate", "host_rate", F.lit(rate)))
            .withColumn("reject_rate", 1 / (1 + F.exp(-combined)))
            .select(F.col("id").alias(id_col), "text_hash", "document_rate", "site_rate", "reject_rate",
                    (F.col("reject_rate") < 0.5).alias("keep")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Reject rates of all documents."""
    return classify(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pipeline step: the documents that are not rejected.

    Rows are judged by their own text: one without an id can be rejected, and one that shares its id
    with a rejected text stays.
    """
    row = F.struct("doc_id", "text_hash").alias("row")
    return of_rows(docs, classify(docs, read_table(spark, root, "labels")).where("not keep").select(row), "left_anti")
