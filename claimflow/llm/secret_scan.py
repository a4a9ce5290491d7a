"""Secrets in documents: candidate strings judged by a forest that removes false positives.

Candidates are long runs of key characters, and whatever is assigned to a name of a secret, such as a
short password. A forest judges them by length, by how often letters, digits and cases follow each other, by how likely their characters follow each other in words,
by how much of them dictionary words cover, and by how often candidates next to the same word or
under the same path were secrets among the labelled findings.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.llm.batches import row_texts, text_hash
from claimflow.llm.forest import Forest
from claimflow.operators.materialize import materialize
from claimflow.sources.tables import read_table

# Characters before a candidate in which its neighbouring word is looked for.
CONTEXT = 48
# Bound on the labelled findings that the forest is fitted on.
TRAINING_FINDINGS = 50_000
# Words that make up at least this share of all words are in the dictionary: half a million at most.
WORD_SHARE = 2e-6
# Parts into which the findings of one string are spread.
PARTS = 16
# A neighbour's or path's share of secrets is that of this many average findings before any is seen.
PRIOR = 5
MARK = "[secret removed]"
FEATURES = ["length", "digit_share", "changes", "transition", "coverage", "neighbour_rate", "path_rate"]

# Words that name a secret where one is assigned, and forms that issuers give their keys.
WORDS = r"(?i:token|secret|passw(?:or)?d|api_?key|access_?key|private_?key|credential|auth)s?"
NAMES = WORDS + r"\W{0,4}$"
ISSUED = r"^(AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abpr]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,})$"
ASSIGNED = WORDS + r"[\"']?\s{0,3}(?::=|=>|[=:])\s{0,3}"
# A value in quotes reaches to the closing one, another to the next space or separator.
VALUE = (rf"(?<=[\s=:>\"'])(?<=[=:>][\s\"']{{0,4}})(?:(?<={ASSIGNED}\")[^\"\r\n]+|(?<={ASSIGNED}')[^'\r\n]+"
         rf"|(?<={ASSIGNED})[^\s\"',;=:>][^\s\"',;]*)")
CANDIDATE = rf"{VALUE}|[A-Za-z0-9+/_=\-]{{16,}}"
# Assigned without quotes, a plain word is no secret; calls and placeholders never are.
PLAIN = r"^\p{L}?\p{Ll}*\W?$"
EXPRESSION = r"[(\[{<$]"
# Secrets of so many characters, not all letters, are also removed where they are part of longer strings.
EVERYWHERE = 8


def find_candidates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    path_col: str = "source") -> DataFrame:
    """``id``, ``path``, ``candidate``, ``start`` (from 1), ``times`` and the text ``before``.

    Each occurrence is a row with the text before its own place; ``times`` counts those of its string in
    the document.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = (df.select(F.col(id_col).alias("id"), F.coalesce(F.col(path_col).cast("string"), F.lit("")).alias("path"),
                      text.alias("text"), F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("all"))
            .where(F.size("all") > 0))
    # What stands between the candidates gives their places.
    steps = F.zip_with("all", F.split("text", CANDIDATE, -1), lambda c, gap: F.struct(
        F.length(gap).alias("gap"), F.length(c).alias("length")))
    ends = F.aggregate(F.slice(steps, 1, F.size("all")), F.array(F.lit(0)), lambda done, step: F.array_append(
        done, F.element_at(done, -1) + step["gap"] + step["length"]))
    one = F.zip_with("all", F.slice("ends", 2, F.size("all")), lambda c, end: F.struct(
        c.alias("candidate"), (end - F.length(c) + 1).alias("start")))
    first = F.greatest(F.lit(1), F.col("one.start") - CONTEXT)
    return (rows.withColumn("ends", ends).select("id", "path", "text", "all", F.explode(one).alias("one"))
            .select("id", "path", "one.*", F.size(F.filter("all", lambda c: c == F.col("one.candidate"))).alias("times"),
                    F.substring("text", first, F.col("one.start") - first).alias("before")))


def label_by_rules(findings: DataFrame) -> DataFrame:
    """``findings`` with ``label`` 1 where a name of a secret stands before it or an issuer's form fits.

    For use where no reviewed labels are at hand.
    """
    before, candidate = F.col("before"), F.col("candidate")
    named = before.rlike(NAMES) | before.rlike(ASSIGNED + "[\"']?$")
    value = (before.rlike("[\"']$") | ~candidate.rlike(PLAIN)) & ~candidate.rlike(EXPRESSION)
    return findings.withColumn("label", (named & value | candidate.rlike(ISSUED)).cast("int"))


def _words(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A dictionary (``word``) and the log chance (``chance``) of each pair of letters, from all texts."""
    counts = materialize(texts.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit("([a-z]{3,})"), F.lit(1)))
                                      .alias("word")).groupBy("word").agg(F.count("*").alias("n")), "word-counts")
    all_words = counts.agg(F.sum("n")).head()[0] or 0
    pairs = (counts.select("n", F.explode(_pairs(F.col("word"))).alias("pair")).groupBy("pair")
             .agg(F.sum("n").alias("n")))
    total = F.sum("n").over(Window.partitionBy(F.substring("pair", 1, 1)))
    return (counts.where(F.col("n") >= WORD_SHARE * all_words).select("word"),
            materialize(pairs.select("pair", F.log(F.col("n") / total).alias("chance")), "letter-pairs"))


def _pairs(text: Column) -> Column:
    """Each character of ``text`` with the one after it."""
    return F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(text) - 1)),
                       lambda i: F.substring(text, i, F.lit(2)))


def _string_features(findings: DataFrame, words: DataFrame, pairs: DataFrame) -> DataFrame:
    """``transition`` and ``coverage`` for each distinct candidate."""
    strings = materialize(findings.select("candidate").distinct(), "candidates")
    chance = (strings.select("candidate", F.explode(_pairs(F.lower("candidate"))).alias("pair"))
              .join(F.broadcast(pairs), "pair", "left").groupBy("candidate")
              .agg(F.avg(F.coalesce("chance", F.lit(-8.0))).alias("transition")))
    covered = (strings.select("candidate", F.explode(F.regexp_extract_all(
        F.lower("candidate"), F.lit("([a-z]{3,})"), F.lit(1))).alias("word"))
        .join(F.broadcast(words), "word").groupBy("candidate").agg(F.sum(F.length("word")).alias("covered")))
    return (chance.join(covered, "candidate", "left")
            .withColumn("coverage", F.coalesce("covered", F.lit(0)) / F.length("candidate")).drop("covered"))


def _rates(labelled: DataFrame, column: str, mean: float) -> DataFrame:
    """Share of secrets by ``column``, shrunk toward the ``mean``; no more rows than labelled findings."""
    return labelled.groupBy(column).agg(
        ((F.sum("label") + PRIOR * mean) / (F.count("*") + PRIOR)).alias(f"{column}_rate"))


def scan(df: DataFrame, labelled: DataFrame | None = None, id_col: str = "doc_id",
         text_col: str = "text", path_col: str = "source") -> DataFrame:
    """Every candidate of every document with its chance of being a secret.

    A string is a secret wherever it stands in a document if one of its places there makes it one.

    ``labelled`` holds reviewed findings in the columns of ``find_candidates`` with a ``label`` (1 for a
    secret); by default rules label the findings of ``df``. Returns ``id_col``, ``start``, ``length``,
    ``times``, ``candidate``, ``chance`` and ``is_secret``. NULL and empty texts have no candidates, a
    NULL path counts as the empty one, repeated rows give repeated findings, an empty table gives
    none; other columns are not read.
    """
    found = materialize(find_candidates(df, id_col, text_col, path_col), "findings")
    neighbour = F.lower(F.regexp_extract("before", r"([\p{L}_]+)[^\p{L}]*$", 1))
    found = found.withColumn("neighbour", neighbour)
    labelled = label_by_rules(found) if labelled is None else labelled.withColumn("neighbour", neighbour)
    labelled = materialize(labelled.orderBy(F.xxhash64("id", "candidate"), "start").limit(TRAINING_FINDINGS),
                           "labelled-findings")
    mean = labelled.agg(F.avg("label")).head()[0] or 0.0
    words, pairs = _words(df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    near, under = (materialize(_rates(labelled, c, mean), f"{c}-rates") for c in ("neighbour", "path"))

    def described(rows: DataFrame) -> DataFrame:
        kinds = F.regexp_count("candidate", F.lit(
            "[a-z](?=[A-Z0-9])|[A-Z](?=[a-z0-9])|[0-9](?=[A-Za-z])"))
        length = F.length("candidate")
        parts = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part")
        strings = _string_features(rows, words, pairs).select("*", parts)
        return (rows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(PARTS)).cast("int"))
                .join(strings, ["candidate", "part"]).drop("part")
                .join(F.broadcast(near), "neighbour", "left").join(F.broadcast(under), "path", "left")
                .withColumns({"length": length, "changes": kinds / length,
                              "digit_share": F.regexp_count("candidate", F.lit("[0-9]")) / length,
                              "neighbour_rate": F.coalesce("neighbour_rate", F.lit(mean)),
                              "path_rate": F.coalesce("path_rate", F.lit(mean))}))

    forest = Forest(materialize(described(labelled), "training"), FEATURES)
    judged = forest.chance(described(found), "chance")
    anywhere = F.max("chance").over(Window.partitionBy("id", "candidate"))
    return judged.select(F.col("id").alias(id_col), "start", "length", "times", "candidate", "chance",
                         (anywhere >= 0.5).alias("is_secret"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Candidates in all documents; the strings themselves are left out, their digests stand for them."""
    return scan(read_table(spark, root, "documents")).select(
        "doc_id", "start", "length", "times", F.sha2("candidate", 256).alias("candidate_sha256"),
        "chance", "is_secret")


def _without(text: Column, places: Column) -> Column:
    """``text`` with ``MARK`` in the ``places`` (``start``, ``length``), and where their strings stand else.

    Short strings go elsewhere only as whole words that mix letters with other characters, plain words
    stay there.
    """
    def end(i: Column | int) -> Column:
        return F.coalesce(F.get(places, i)["start"] + F.get(places, i)["length"], F.lit(1))

    pieces = F.transform(places, lambda s, i: F.substring(text, end(i - 1), s["start"] - end(i - 1)))
    rest = F.substring(text, end(F.size(places) - 1), F.length(text))
    cut = F.array_join(F.array_append(pieces, rest), MARK)

    def removed(text: Column, secret: Column) -> Column:
        literal = F.regexp_replace(secret, r"([^\p{L}\p{N}])", r"\\$1")
        word = F.concat(F.lit(r"(?<![\p{L}\p{N}])"), literal, F.lit(r"(?![\p{L}\p{N}])"))
        return (F.when((F.length(secret) >= EVERYWHERE) & secret.rlike(r"\P{L}") | (F.length(secret) >= 16),
                       F.replace(text, secret, F.lit(MARK)))
                .when(secret.rlike(r"\p{L}") & secret.rlike(r"\P{L}"), F.regexp_replace(text, word, F.lit(MARK)))
                .otherwise(text))

    # Longer ones first, in case one is part of another.
    strings = F.array_sort(F.array_distinct(F.transform(places, lambda s: s["candidate"])),
                           lambda a, b: F.length(b) - F.length(a))
    return F.aggregate(strings, cut, removed)


def without_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pipeline step: all documents, with ``MARK`` in place of each secret.

    Rows are cleaned by their own text, whether they have an id or share it with others. ``n_chars``
    follows the text where there is such a column; the others stay as they are.
    """
    found = (scan(row_texts(docs, "source"), id_col="row").where("is_secret")
             .groupBy(F.col("row.doc_id").alias("id"), F.col("row.text_hash").alias("hash"))
             .agg(F.array_sort(F.collect_set(F.struct("start", "length", "candidate"))).alias("places")))
    packed = docs.select(F.struct(*docs.columns).alias("doc"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("id")) & (text_hash("doc.text") == F.col("hash"))
    rows = packed.join(found, same, "left").withColumn(
        "clean", F.when(F.col("places").isNotNull(), _without(F.col("doc.text"), F.col("places"))))
    new = {"text": F.coalesce("clean", "doc.text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.coalesce(F.length("clean"), "doc.n_chars").cast(docs.schema["n_chars"].dataType)
    return rows.select(*(new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))
