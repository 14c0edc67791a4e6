"""Near-duplicate documents by SetSketch registers, confirmed on whole sets.

A document's set holds its distinct word shingles. Each of the sketch's
registers is the truncated logarithm (base 1.001) of the smallest exponential
hash value in the set, so registers of a union are maxima of registers, and
two sets share a register about as often as their Jaccard similarity says.

Documents with equal sets form one class. Classes that share all registers of
a band meet in a bucket; a likelihood test on all registers and both set sizes
drops the pairs that are surely too different. What is left is confirmed on
the whole sets in two rounds: first each class with its most similar partner,
which joins nearly all groups; then the sets of members that may still link
two groups are brought to their buckets and compared there. No link between
groups is skipped, yet a bucket never gives more links than it has members.
Large buckets are dealt out in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.arrays import distinct_sets, mix, shingles, text_buffer, words
from epiframe.llm.components import connected_components
from epiframe.llm.frames import checkpointed, map_texts, read_table, whole_buckets

REGISTERS = 100
BASE, RATE, HIGHEST = 1.001, 20.0, 65535
MISSED = 1e-4  # chance that a pair at the threshold shares no band, or that its estimate is too low
BLOCK = 1000
_FACTORS = np.random.default_rng(9).integers(1, 1 << 63, REGISTERS, dtype=np.uint64) | np.uint64(1)


def band_rows(similarity: float) -> int:
    """Most registers per band with which a pair at `similarity` is rarely missed."""
    return max(r for r in range(1, 11)
               if r == 1 or (1 - similarity**r) ** (REGISTERS // r) <= MISSED)


def lowest_estimate(similarity: float) -> float:
    """Estimate that a pair at `similarity` rarely stays below."""
    chance = 0.0
    for same in range(REGISTERS + 1):
        chance += comb(REGISTERS, same) * similarity**same * (1 - similarity) ** (REGISTERS - same)
        if chance > MISSED:
            break
    return (same - 0.5) / REGISTERS


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    found = words(*text_buffer(texts))
    return distinct_sets(*shingles(found.hashes, found.offsets, size))


def set_keys(sets: list[np.ndarray]) -> pa.Array:
    """A 16-byte key of each set; NULL for an empty one."""
    return pa.array([None if not len(s) else
                     np.array([mix(s).sum(), mix(s * np.uint64(3)).sum()], ">u8").tobytes() for s in sets],
                    pa.binary())


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """SetSketch registers of each set, one row a set; zeros for an empty one."""
    out = np.zeros((len(sets), REGISTERS), np.uint16)
    full = [i for i, s in enumerate(sets) if len(s)]
    if full:
        joined = np.concatenate([sets[i] for i in full])
        starts = np.concatenate([[0], np.cumsum([len(sets[i]) for i in full])[:-1]])
        least = np.stack([np.minimum.reduceat(joined * f, starts) for f in _FACTORS], axis=1)
        values = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64) / RATE
        out[full] = np.clip(np.floor(1 - np.log(values) / np.log(BASE)), 0, HIGHEST)
    return out


def _may_reach(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray,
               similarity: float) -> np.ndarray:
    """Whether the likelihood of the registers peaks at `similarity` or above."""
    above, below = (left > right).sum(axis=1), (left < right).sum(axis=1)
    share = n_left / (n_left + n_right)

    def chance(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rest = 1 - x * (BASE - 1) / BASE
        return -np.log(rest) / np.log(BASE), (BASE - 1) / BASE / rest / np.log(BASE)

    p_above, s_above = chance(np.maximum(share - (1 - share) * similarity, 1e-9))
    p_below, s_below = chance(np.maximum(1 - share - share * similarity, 1e-9))
    fall_above, fall_below = (1 - share) * s_above, share * s_below
    same = left.shape[1] - above - below
    slope = (same * (fall_above + fall_below) / np.maximum(1 - p_above - p_below, 1e-9)
             - above * fall_above / p_above - below * fall_below / p_below)
    return slope >= 0


def _pairs(table: pa.Table, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows (left, right) of a bucket in different groups that may be alike, and
    how many registers they share; about 50,000 pairs are looked at together."""
    lowest = percent / 100
    bucket, block = table["bucket"].to_numpy(), table["block"].to_numpy()
    mixed, sizes = table["mixed"].to_numpy(), table["n_shingles"].to_numpy().astype(float)
    joined, _ = text_buffer(table["registers"].combine_chunks().cast(pa.large_binary()))
    sketch = joined.view(np.uint16).reshape(-1, REGISTERS)
    group = np.unique(np.array(table["part"].to_pylist(), object), return_inverse=True)[1]
    first = np.searchsorted(bucket, bucket)
    earlier, at = np.arange(len(bucket)) - first, 0
    while at < len(bucket):
        to = max(at + 1, int(np.searchsorted(np.cumsum(earlier[at:]), 50_000)) + at)
        right = np.repeat(np.arange(at, to), earlier[at:to])
        left = np.arange(len(right)) - np.repeat(
            np.cumsum(earlier[at:to]) - earlier[at:to], earlier[at:to]) + first[right]
        fits = ((group[left] != group[right]) & (mixed[right] == (block[left] != block[right]))
                & (np.minimum(sizes[left], sizes[right]) >= lowest * np.maximum(sizes[left], sizes[right])))
        left, right = left[fits], right[fits]
        a, b = sketch[left], sketch[right]
        fits = _may_reach(a, b, sizes[left], sizes[right], lowest_estimate(lowest))
        yield left[fits], right[fits], (a == b)[fits].sum(axis=1)
        at = to


def _by_bucket(members: DataFrame) -> DataFrame:
    return members.repartition("bucket").sortWithinPartitions("bucket", "set_key")


def _closest(members: DataFrame, percent: int) -> DataFrame:
    """Each class with its most similar partner (left, right) by shared registers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_buckets(batches):
            keys = table["set_key"].combine_chunks()
            for left, right, same in _pairs(table, percent):
                order = np.lexsort((left, -same, right))
                order = order[np.diff(right[order], prepend=-1) != 0]
                yield pa.RecordBatch.from_arrays(
                    [keys.take(pa.array(left[order])), keys.take(pa.array(right[order])),
                     pa.array(same[order].astype(np.int32))], names=["left", "right", "same"])

    found = _by_bucket(members).mapInArrow(run, "left binary, right binary, same int")
    return (found.groupBy("right").agg(F.max(F.struct("same", "left")).alias("top"))
            .select(F.col("top.left").alias("left"), "right"))


def _undecided(members: DataFrame, percent: int) -> DataFrame:
    """Members that may be alike to one of another group in their bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_buckets(batches):
            chosen = np.zeros(len(table), bool)
            for left, right, _ in _pairs(table, percent):
                chosen[left] = chosen[right] = True
            yield from table.filter(pa.array(chosen)).to_batches()

    return _by_bucket(members).mapInArrow(run, members.schema)


def _links_within(members: DataFrame, percent: int) -> DataFrame:
    """Links (left, right) that join the groups of a bucket, checked on whole sets.

    Pairs that earlier links have joined already need no check, so a bucket
    gives fewer links than it has members.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_buckets(batches):
            keys, parts = table["set_key"].to_pylist(), table["part"].to_pylist()
            sets: dict[int, frozenset[int]] = {}
            root = {p: p for p in parts}
            links = []

            def top(part: bytes, root: dict = root) -> bytes:
                while root[part] != part:
                    root[part] = part = root[root[part]]
                return part

            for left, right, same in _pairs(table, percent):
                for k in np.argsort(-same, kind="stable"):
                    i, j = int(left[k]), int(right[k])
                    one, other = top(parts[i]), top(parts[j])
                    if one == other:
                        continue
                    for row in (i, j):
                        if row not in sets:
                            sets[row] = frozenset(table["items"][row].values.to_numpy().tolist())
                    common = len(sets[i] & sets[j])
                    if 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                        root[max(one, other)] = min(one, other)
                        links.append((keys[i], keys[j]))
            yield pa.RecordBatch.from_arrays([pa.array([a for a, _ in links], pa.binary()),
                                              pa.array([b for _, b in links], pa.binary())], names=["left", "right"])

    return _by_bucket(members).mapInArrow(run, "left binary, right binary")


def _members(classes: DataFrame, rows: int) -> DataFrame:
    """Classes in buckets of two and more, by block where a bucket is large."""
    bands = F.array(*(F.xxhash64(F.substring("registers", 2 * rows * i + 1, 2 * rows), F.lit(i))
                      for i in range(REGISTERS // rows)))
    placed = classes.select("set_key", F.explode(bands).alias("slot"))
    shared = placed.groupBy("slot").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    placed = (placed.join(shared, "slot")
              .withColumn("block", F.pmod(F.xxhash64("set_key"), blocks).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))))
    return placed.select(
        "set_key", "block", (F.col("block") != F.col("other")).alias("mixed"),
        F.xxhash64("slot", F.least("block", "other"), F.greatest("block", "other")).alias("bucket"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose whole sets are at least `percent` alike."""
    joined = (pairs.join(sets.select(F.col("set_key").alias("left"), F.col("items").alias("a")), "left")
              .join(sets.select(F.col("set_key").alias("right"), F.col("items").alias("b")), "right"))
    common = F.size(F.array_intersect("a", "b"))
    return joined.where(100 * common >= percent * (F.size("a") + F.size("b") - common)).select("left", "right")


def near_duplicate_groups(df: DataFrame, key: str = "doc_id", text: str = "text",
                          size: int = 5, percent: int = 80) -> DataFrame:
    """Group of every row: key, n_shingles, set_key, component_id and kept.

    Two texts are linked when their sets of `size`-word shingles (A-Z
    lower-cased; a shorter text is one shingle) have a Jaccard similarity of
    at least `percent` hundredths. component_id is the smallest key linked to
    the row, directly or through others; kept marks the rows that hold it.
    Texts without words are linked with nothing. Rows with a NULL key join
    groups, but give one its component_id only if it has no other rows.
    """
    rows = band_rows(percent / 100)

    def sketch(texts: pa.Array) -> list[pa.Array]:
        sets = shingle_sets(texts, size)
        sketches = registers(sets)
        return [pa.array([len(s) for s in sets], pa.int64()), set_keys(sets),
                pa.array([r.tobytes() for r in sketches], pa.binary())]

    rows_of = df.select(F.col(key).alias("__key"), F.col(text).alias("__body"))
    sketched = checkpointed(map_texts(rows_of, "__body", ["__key"],
                                      "n_shingles long, set_key binary, registers binary", sketch))
    classes = (sketched.where(F.col("set_key").isNotNull()).groupBy("set_key")
               .agg(F.min("__key").alias("first_key"), F.max("n_shingles").alias("n_shingles"),
                    F.max("registers").alias("registers")))
    members = checkpointed(_members(classes, rows))
    details = classes.join(members.select("set_key").distinct(), "set_key")
    placed = checkpointed(members.join(details.select("set_key", "n_shingles", "registers"), "set_key"))

    def sets_of(named: DataFrame) -> DataFrame:
        """Whole sets of some distinct classes, read from one text of each."""
        needed = named.join(details.select("set_key", "first_key"), "set_key")
        texts = rows_of.join(needed.select("first_key").distinct(),
                             F.col("__key").eqNullSafe(F.col("first_key")), "left_semi")

        def compute(batch: pa.Array) -> list[pa.Array]:
            sets = shingle_sets(batch, size)
            return [set_keys(sets), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))]

        found = map_texts(texts, "__body", [], "set_key binary, items array<long>", compute)
        return found.join(named, "set_key", "left_semi").dropDuplicates(["set_key"])

    alone = placed.withColumn("part", F.col("set_key"))
    best = checkpointed(_closest(alone, percent))
    paired = best.select(F.explode(F.array("left", "right")).alias("set_key")).distinct()
    links = checkpointed(_confirmed(best, sets_of(paired), percent))
    groups = connected_components(links, "left", "right")
    parts = placed.join(groups.withColumnRenamed("node", "set_key"), "set_key", "left")
    parts = parts.withColumn("part", F.coalesce("component", "set_key")).drop("component")
    open_members = checkpointed(_undecided(parts, percent))
    more = checkpointed(_links_within(
        open_members.join(sets_of(open_members.select("set_key").distinct()), "set_key"), percent))
    groups = connected_components(links.unionByName(more), "left", "right")
    named = (classes.select("set_key", "first_key")
             .join(groups.withColumnRenamed("node", "set_key"), "set_key", "left")
             .withColumn("component", F.coalesce("component", "set_key")))
    least = named.groupBy("component").agg(F.min("first_key").alias("component_id"))
    named = named.join(least, "component").select("set_key", "component_id")
    return (sketched.drop("registers").join(named, "set_key", "left")
            .withColumn("component_id", F.when(F.col("set_key").isNull(), F.col("__key"))
                        .otherwise(F.col("component_id")))
            .select(F.col("__key").alias(key), "n_shingles", "set_key", "component_id",
                    F.col("__key").eqNullSafe(F.col("component_id")).alias("kept")))


def without_near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text",
                            size: int = 5, percent: int = 80) -> DataFrame:
    """Rows of `df` less all but the first of each near-duplicate group.

    Of rows equal in key and words one stays. Texts without words all stay,
    but for rows with the same key.
    """

    def compute(texts: pa.Array) -> list[pa.Array]:
        return [set_keys(shingle_sets(texts, size))]

    gone = (near_duplicate_groups(df, key, text, size, percent).where("not kept")
            .select(F.col(key).alias("__gone"), F.col("set_key").alias("__its_set")).distinct())
    named = map_texts(df, text, df.columns, "__set binary", compute)
    same = F.col(key).eqNullSafe(F.col("__gone")) & (F.col("__set") == F.col("__its_set"))
    return named.join(gone, same, "left_anti").dropDuplicates([key, "__set"]).drop("__set")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, 85 hundredths alike."""
    documents = read_table(spark, tables_dir, "documents")
    return near_duplicate_groups(documents, size=3, percent=85).drop("set_key")
