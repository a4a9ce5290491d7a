"""Documents whose word-shingle sets have a Jaccard similarity of at least 0.8, without missing any.

Shingles have one order for the whole corpus: rare ones before frequent ones, by hash within each
level. If two sets are similar, the first shingle they share is near the start of both. When it is rare,
the plain prefixes share it, and single shingles of those are indexed. When it is frequent, all shared
ones are; the prefixes are then extended until two shared neighbours must lie next to each other in
both, and pairs of neighbouring frequent shingles are indexed. Passages that many documents repeat
therefore make no candidates among documents that hold enough of their own.

Levels come from occurrence counts over the whole corpus, kept in a fixed number of hashed counters;
a shingle's level tells how far its counter is above what chance gives, and the highest level is called
frequent. That decides only where a shingle stands, so results do not depend on it.

Equal sets count as one. In the list of an index entry every set is first compared with the least one
only, then with a few others that follow it in an order by chance, which differs from list to list; last,
sets of different components in the list are compared with each other. What is already known to be
connected is never paired, so large groups of near copies cost few comparisons a copy: a set with many
links in its group meets one of them early, and one with few has few to compare.

With each entry goes the most that its set can have in common with another one if the entry is the first
they share: for a rare shingle what follows it, for frequent pairs all frequent shingles. Similar sets
pass this bound at their first shared entry. It rules out most pairs of a list while that is joined, and
as one set of each passing pair has more left than half of what both need, sets without that are never
paired with each other.

A pair is compared in full only if the parities of both sets, about one bit for each shingle, allow it:
each shingle that only one set has changes one bit, so more differing bits than that rule it out. A
few hundred of these bits do the same within the join of a list.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.batches import document_texts, of_rows, row_texts, small_batches, small_side
from claimflow.llm.components import components
from claimflow.llm.edit_walk import mixed
from claimflow.llm.shingles import shingle_sets
from claimflow.operators.materialize import materialize
from claimflow.sources.tables import read_table

# Least similarity in percent.
SIMILARITY = 80
COUNTERS = 1 << 22
COUNTER_BLOCKS = 32
# The level of frequent shingles; rarer ones have levels from 0.
FREQUENT = 9
# Bits of the parities that lists carry.
SKETCH_BITS = 512
# How many of those that follow it in a list a set is compared with before all are.
REACH = 8
# Set keys that a task remembers, so that it indexes copies that follow each other once.
RECENT = 100_000


def set_key(shingles: np.ndarray) -> int:
    """One signed 64-bit number for a set of shingles; 0 for the empty set."""
    if not len(shingles):
        return 0
    key = mixed(mixed(shingles * np.uint64(0xD6E8FEB86659FD93)).sum(keepdims=True, dtype=np.uint64)
                + np.uint64(len(shingles)))
    return int(key.view(np.int64)[0]) or 1


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(42)).astype(np.int64)  # COUNTERS = 2 ** 22


def signatures(shingles: np.ndarray, levels: np.ndarray,
               similarity: int = SIMILARITY) -> tuple[np.ndarray, np.ndarray]:
    """Index entries of one set: rare shingles of its prefix and pairs of frequent neighbours.

    With each comes the most that the set shares with one that has no earlier entry in common.
    """
    n = len(shingles)
    order = shingles >> np.uint64(4) | levels[_counter(shingles)].astype(np.uint64) << np.uint64(60)
    order.sort()
    rare = int(np.searchsorted(order, np.uint64(FREQUENT << 60)))
    plain = n - (n * similarity + 99) // 100 + 1
    extended = order[rare:(2 * n * (100 - similarity)) // 100 + 2]
    pairs = mixed(extended[:-1] * np.uint64(0xA24BAED4963EE407) + mixed(extended[1:]))
    single = min(rare, plain)
    left = np.concatenate([n - np.arange(single), np.full(len(pairs), n - rare)])
    return np.concatenate([order[:single], pairs]), left


def parities(shingles: np.ndarray, bits: int = 0) -> bytes:
    """Whether an odd or even number of shingles falls on each of ``bits``, by default about as many."""
    bits = bits or 1 << max(6, len(shingles).bit_length())
    odd = np.bincount((shingles >> np.uint64(10)).astype(np.int64) & (bits - 1), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def least_difference(one: bytes, two: bytes) -> int:
    """A lower bound on the number of shingles that only one of two sets has."""
    a, b = sorted((one, two), key=len)
    x, y, bits = int.from_bytes(a, "little"), int.from_bytes(b, "little"), 8 * len(b)
    while bits > 8 * len(a):  # folding keeps parities
        bits //= 2
        y = (y >> bits) ^ (y & ((1 << bits) - 1))
    return (x ^ y).bit_count()


def _describe(texts: DataFrame) -> DataFrame:
    """``id``, ``n_shingles``, ``key`` and parities of each text; counter blocks in rows with a ``block``."""
    names = ["id", "n_shingles", "key", "parity", "sketch", "block", "counts"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, kind = np.zeros(COUNTERS, np.uint32), None
        types = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.int32(), pa.binary()]
        for batch in batches:
            kind = batch.schema[0].type
            sets = shingle_sets(batch.column(1).to_pylist())
            if sets:
                np.add.at(counts, _counter(np.concatenate(sets)), 1)
            columns = [[len(s) for s in sets], [set_key(s) for s in sets],
                       [parities(s) for s in sets],
                       [np.frombuffer(parities(s, SKETCH_BITS), np.int64) for s in sets], *[[None] * len(sets)] * 2]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], names=names)
        if kind is not None:
            for block, part in enumerate(np.split(counts, COUNTER_BLOCKS)):
                row = [[None], [None], [None], [None], [block], [zlib.compress(part.tobytes(), 1)]]
                yield pa.RecordBatch.from_arrays(
                    [pa.nulls(1, kind), *(pa.array(c, t) for c, t in zip(row, types, strict=True))], names=names)

    kind = texts.schema[0].dataType.simpleString()
    return materialize(texts.mapInArrow(
        run, f"id {kind}, n_shingles bigint, key bigint, parity binary, sketch array<bigint>, "
             "block int, counts binary"), "shingle-sets")


def _levels(described: DataFrame) -> np.ndarray:
    """The level of each counter: how many steps (a deviation and 2) it is above the mean."""
    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                part = np.frombuffer(zlib.decompress(packed), np.uint32)
                sums[block] = sums.get(block, 0) + part.astype(np.int64)
        for block, part in sums.items():
            mean = all_shingles / COUNTERS
            level = np.clip(np.ceil((part - mean) / (mean ** 0.5 + 2)), 0, FREQUENT).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [pa.array([block], pa.int32()), pa.array([level.tobytes()], pa.binary())], names=["block", "level"])

    all_shingles = described.agg(F.sum("n_shingles")).head()[0] or 0
    rows = (described.where("block is not null").select("block", "counts")
            .repartition(COUNTER_BLOCKS, "block").mapInArrow(total, "block int, level binary").collect())
    if not rows:
        return np.zeros(COUNTERS, np.uint8)
    return np.frombuffer(b"".join(r["level"] for r in sorted(rows)), np.uint8)


def _index(texts: DataFrame, levels: np.ndarray) -> DataFrame:
    """``entry``, ``key``, ``n`` and ``left`` (see ``signatures``) for each index entry of each set."""
    shared = texts.sparkSession.sparkContext.broadcast(levels.tobytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level = np.frombuffer(shared.value, np.uint8)
        recent: set[int] = set()
        for batch in batches:
            found, keys = [], []
            if len(recent) > RECENT:
                recent.clear()
            for s in shingle_sets(batch.column(0).to_pylist()):
                key = set_key(s)
                if len(s) and key not in recent:
                    recent.add(key)
                    found.append(signatures(s, level))
                    keys.append((key, len(s)))
            if found:
                sizes = [len(entries) for entries, _ in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([entries for entries, _ in found]).view(np.int64)),
                     pa.array(np.repeat(np.array([k for k, _ in keys], np.int64), sizes)),
                     pa.array(np.repeat(np.array([n for _, n in keys], np.int32), sizes)),
                     pa.array(np.concatenate([left for _, left in found]).astype(np.int32))],
                    names=["entry", "key", "n", "left"])

    return texts.select("text").mapInArrow(run, "entry bigint, key bigint, n int, left int")


def _fits(a: str, b: str) -> str:
    """Whether the sizes of two sets, and what is left of them at an entry, allow the least similarity.

    The columns are ``<a>n``, ``<a>left`` and those of ``b``.
    """
    return (f"100 * least({a}n, {b}n) >= {SIMILARITY} * greatest({a}n, {b}n) and "
            f"{100 + SIMILARITY} * least({a}left, {b}left) >= {SIMILARITY} * ({a}n + {b}n)")


# Of two sets that fit, one has at least half of what both need left.
AMPLE = f"{100 + SIMILARITY} * left >= {2 * SIMILARITY} * n"


def _lists(index: DataFrame) -> DataFrame:
    """``entry``, ``leader`` and ``key`` with their sizes, for entries that several sets have.

    The leader is the entry's least key. Rows stream past in order, so no list is held in memory.
    """
    names = ["entry", "leader", "leader_n", "leader_left", "key", "n", "left"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.zeros((4, 0), np.int64)  # entry, key, n and left of the row before
        lead = np.zeros((3, 0), np.int64)  # key, n and left of its leader
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.concatenate([last, np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])], 1)
            entry, sets = rows[0], rows[1:]
            key = sets[0]
            start = np.concatenate([[True], entry[1:] != entry[:-1]])
            first = np.maximum.accumulate(np.where(start, np.arange(len(entry)), 0))
            leaders = sets[:, first]
            if lead.size and len(entry):  # the first entry goes on from the batch before
                leaders = np.where(first == 0, lead, leaders)
            new = np.flatnonzero(~start & (key != np.concatenate([key[:1], key[:-1]])))
            opens = new[key[new - 1] == leaders[0][new]]  # the second set of a list brings its leader along
            both = np.concatenate([new, opens])
            out = [entry[both], *leaders[:, both], *np.concatenate([sets[:, new], leaders[:, opens]], 1)]
            last, lead = rows[:, -1:], leaders[:, -1:]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in out], names=names)

    return (index.select("entry", "key", *[F.col(c).cast("bigint") for c in ("n", "left")]).repartition("entry")
            .sortWithinPartitions("entry", "key").mapInArrow(run, ", ".join(f"{c} bigint" for c in names)))


def _possible(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) of keys that their sets' parities allow to be similar."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, one, two = (batch.column(i).to_pylist() for i in (2, 3, 4))
            # Of n shingles in both sets together, similar sets share at least this part.
            fit = [least_difference(x, y) * (100 + SIMILARITY) <= (100 - SIMILARITY) * both
                   for both, x, y in zip(n, one, two, strict=True)]
            yield batch.select([0, 1]).filter(pa.array(fit, pa.bool_()))

    one, two = (sets.select(F.col("key").alias(k), F.col("parity").alias(f"{k}_parity"),
                            F.col("n_shingles").alias(f"{k}_n")) for k in "ab")
    return (pairs.join(one, "a").join(two, "b")
            .select("a", "b", F.col("a_n") + F.col("b_n"), "a_parity", "b_parity")
            .mapInArrow(run, "a bigint, b bigint"))


def _links(pairs: DataFrame, sets: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) of keys whose sets are similar, by their exact intersection."""
    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = shingle_sets(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s.tobytes() for s in found], pa.binary())], names=["key", "shingles"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for one, two in zip(batch.column(2), batch.column(3), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (one, two))
                place = np.minimum(np.searchsorted(y, x), len(y) - 1)
                both = int((y[place] == x).sum())
                similar.append(100 * both >= SIMILARITY * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(similar, pa.bool_()))

    pairs = materialize(_possible(pairs, sets), "possible")
    keys = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    chosen = materialize(sets.join(keys, "key").select("id", "key"), "chosen")
    # Of repeated rows with one id, one text is enough.
    full = materialize(texts.join(small_side(chosen), "id").select("key", "text").mapInArrow(
        shingled, "key bigint, shingles binary").dropDuplicates(["key"]), "candidate-sets")
    return (pairs.join(full.select(F.col("key").alias("b"), F.col("shingles").alias("two")), "b")
            .join(full.select(F.col("key").alias("a"), F.col("shingles").alias("one")), "a")
            .select("a", "b", "one", "two").mapInArrow(compared, "a bigint, b bigint"))


def _unsettled(lists: DataFrame, known: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``lists`` (entry, key, n, left) that hold several components, with each set's ``component``
    and ``sketch``."""
    rows = (lists.select("entry", "key", "n", "left")
            .join(small_side(known.select(F.col("node").alias("key"), "component")), "key", "left")
            .withColumn("component", F.coalesce("component", "key")))
    several = (rows.groupBy("entry").agg(F.min("component").alias("least"), F.max("component").alias("most"))
               .where("least != most").select("entry"))
    return materialize(rows.join(several, "entry", "left_semi").join(sets.select("key", "sketch"), "key"), "unsettled")


def _neighbours(lists: DataFrame) -> DataFrame:
    """Pairs (a, b) of keys of different components that fit and follow each other closely in a list.

    Each list has an order of its own. Pairs across the ends of batches are left out; comparing all
    sets later finds what is missing here.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entry, key, n, left, component = (batch.column(i).to_numpy() for i in range(5))
            sketch = batch.column(5).flatten().to_numpy().reshape(len(key), -1)
            pairs = [np.zeros((2, 0), np.int64)]
            for step in range(1, min(REACH, len(key) - 1) + 1):
                one = np.flatnonzero((entry[step:] == entry[:-step]) & (component[step:] != component[:-step]))
                two = one + step
                most = (100 - SIMILARITY) * (n[one] + n[two])
                fit = ((100 * np.minimum(n[one], n[two]) >= SIMILARITY * np.maximum(n[one], n[two]))
                       & ((100 + SIMILARITY) * np.minimum(left[one], left[two]) >= SIMILARITY * (n[one] + n[two]))
                       & ((100 + SIMILARITY) * np.bitwise_count((sketch[one] ^ sketch[two]).view(np.uint64))
                          .sum(1, dtype=np.int64) <= most))
                pairs.append(np.sort([key[one[fit]], key[two[fit]]], 0))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(pairs, 1)], names=["a", "b"])

    place = F.xxhash64("key", "entry")
    return (lists.select("entry", "key", "n", "left", "component", "sketch", place.alias("place"))
            .repartitionByRange("entry", "place").sortWithinPartitions("entry", "place")
            .mapInArrow(run, "a bigint, b bigint").distinct())


def _pairs(sets: DataFrame, others: DataFrame) -> DataFrame:
    """Pairs (a, b) of keys in one list that fit and are of different components."""
    def joined(sets: DataFrame, others: DataFrame) -> DataFrame:
        other = others.select("entry", *(F.col(c).alias(f"other_{c}") for c in ("key", "n", "left", "component", "sketch")))
        differing = "aggregate(zip_with(sketch, other_sketch, (x, y) -> bit_count(x ^ y)), 0, (x, y) -> x + y)"
        return (sets.join(other, "entry").where("component != other_component").where(_fits("", "other_"))
                .where(f"{100 + SIMILARITY} * {differing} <= {100 - SIMILARITY} * (n + other_n)"))

    return (joined(sets, others.where(AMPLE)).unionByName(joined(sets.where(AMPLE), others.where(f"not ({AMPLE})")))
            .select(F.least("key", "other_key").alias("a"), F.greatest("key", "other_key").alias("b")).distinct())


def _joined(known: DataFrame, links: DataFrame) -> DataFrame:
    """The components ``known`` after adding ``links``."""
    return components(links.unionByName(known.select(F.col("component").alias("a"), F.col("node").alias("b"))))


def similar_sets(texts: DataFrame, described: DataFrame) -> DataFrame:
    """``node`` and ``component`` of the set keys that are linked with others."""
    sets = materialize(described.where("id is not null and key != 0").groupBy("key").agg(
        F.min(F.struct("id", "n_shingles", "parity", "sketch")).alias("one")).select("key", "one.*"), "sets")
    lists = materialize(_lists(_index(texts, _levels(described))), "lists")
    tried = materialize(lists.where("key != leader").where(_fits("", "leader_"))
                        .select(F.col("leader").alias("a"), F.col("key").alias("b")).distinct(), "pairs")
    known = materialize(components(_links(tried, sets, texts)), "components")
    unsettled = _unsettled(lists, known, sets)
    near = materialize(_neighbours(unsettled).join(tried, ["a", "b"], "left_anti"), "pairs")
    known = materialize(_joined(known, _links(near, sets, texts)), "components")
    unsettled = _unsettled(unsettled, known, sets)
    # Of two components in a list, at least one is not the least.
    least = unsettled.groupBy("entry").agg(F.min("component").alias("least"))
    outside = materialize(unsettled.join(least, "entry").where("component != least"), "outside")
    tried = tried.unionByName(near)
    pairs = materialize(_pairs(unsettled, outside).join(tried, ["a", "b"], "left_anti"), "pairs")
    return known if pairs.isEmpty() else _joined(known, _links(pairs, sets, texts))


def similar_groups(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of every document: those reachable over links of similar shingle sets.

    Returns ``id_col``, ``n_shingles`` and ``component_id``, the least id in the group. Texts that are
    NULL or without words have no shingles and form groups of their own, as do rows without an id.
    Repeated rows give repeated results; an empty table gives no rows; other columns are not read.
    """
    small_batches(df.sparkSession)
    texts = document_texts(df, id_col, text_col)
    described = _describe(texts)
    groups = similar_sets(texts.where("id is not null"), described).withColumnRenamed("node", "key")
    rows = described.where("block is null").select("id", "n_shingles", "key")
    placed = rows.join(groups, "key", "left").withColumn("group", F.coalesce("component", "key"))
    least = (placed.where("key != 0 and id is not null").groupBy("group")
             .agg(F.min("id").alias("least")))
    return placed.join(least, "group", "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.expr("if(key != 0 and id is not null, least, id)").alias("component_id"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies over all documents."""
    return similar_groups(read_table(spark, root, "documents"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pipeline step: of each group of near copies the document with the least id.

    Rows without an id come after all others. Of rows that repeat an id and its text one stays. Texts
    without words are copies of nothing and all stay.
    """
    groups = materialize(similar_groups(row_texts(docs), "row"), "groups")
    copies = groups.where("row != component_id").select("row")
    repeated = materialize(groups.where("row = component_id and n_shingles > 0").groupBy("row").count()
                           .where("count > 1").select("row"), "repeated-rows")
    return of_rows(docs, copies.unionByName(repeated), "left_anti").unionByName(
        of_rows(docs, repeated, "left_semi").dropDuplicates(["doc_id", "text"]))
