"""Removal of lines that repeat, nearly word for word, an earlier line.

An exact set-similarity join on the lines' distinct words. Lines with equal word
sets are one class before the join. The words of a set are dealt into more parts
than alike sets of its size can have different words, so two alike sets have some
part in common, word for word. Parts of several words are rarely shared by other
sets: a shuffle of the parts' hashes leaves little but sets with an alike partner.
Short sets, which may differ in one word only, are found by leaving out each word
in turn. A 128-bit map of each word set, in which every word flips one bit, drops
the pairs that differ in more bits than alike sets can differ in words.

Candidates are verified on the whole word sets in rounds: first every line with
the closest earlier line, then, for lines without a match so far, with more and
more of the next closest until none is left. So a family of n alike lines costs
about n verifications.
A bit table of bounded size tells the tasks which lines are asked for; a full one
only lets more of them through.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.arrays import Words, mix, slices, text_buffer, words
from epiframe.llm.frames import checkpointed, map_texts, read_table, whole_buckets, written
from epiframe.operators.sizing import MAX_BROADCAST_ROWS, bounded_broadcast

FEWEST_WORDS = 1
PERCENT = 80
BLOCK = 5000
MORE_PARTS = 115  # parts of a set, in hundredths of the words in which alike sets can differ
SLOT_LINES, PART_BYTES = 10_000, 2 << 20
COMPARED = 64  # in groups of up to this many sets, each is compared with all others before it is sent on
TABLE_BITS = 26
FOLDED = 64  # lines of up to this many words have both halves of their bit map laid over each other
FIRST_PAIRS, GROWTH = 5, 20
_NEWLINE = 10


def _line_order(line: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Order by line and hash. Whole numbers of 64 bits sort much faster than two keys."""
    wide = np.uint64(int(line[-1]).bit_length() if len(line) else 0)
    joined = hashes if not wide else line.astype(np.uint64) << np.uint64(64) - wide | hashes >> wide
    order = np.argsort(joined)
    joined, sorted_hashes = joined[order], hashes[order]
    if ((joined[1:] == joined[:-1]) & (sorted_hashes[1:] != sorted_hashes[:-1])).any():  # the cut-off bits matter
        return np.lexsort((hashes, line))
    return order


def line_sets(found: Words, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of each line by hash: hashes, line and length of each, first line of each text.

    Lines are numbered through the batch; a text has one line more than it has
    newlines.
    """
    breaks = np.flatnonzero(found.data == _NEWLINE)
    text_of_word = np.repeat(np.arange(len(offsets) - 1), np.diff(found.offsets))
    ended = np.bincount(np.searchsorted(found.starts, breaks), minlength=len(found.starts) + 1)
    line = np.cumsum(ended[:-1]) + text_of_word
    order = _line_order(line, found.hashes)
    hashes, line = found.hashes[order], line[order]
    fresh = np.ones(len(line), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (line[1:] != line[:-1])
    long = (found.ends - found.starts)[order[fresh]]
    return hashes[fresh], line[fresh], long, np.searchsorted(breaks, offsets) + np.arange(len(offsets))


def _bit_tables(keys: DataFrame, *marks: str) -> list[np.ndarray]:
    """Per boolean column, a table of bits with those of the whole numbers `key` set where it is true.

    It has 32 to 64 bits per row of `keys`, but at most 2^TABLE_BITS, so few rows take little memory.
    """
    wide = min(TABLE_BITS, max(6, (32 * keys.count()).bit_length()))
    at = F.pmod(F.col("key").cast("long"), F.lit(1 << wide))
    bit = F.expr(f"shiftleft(1L, int(pmod(pmod(cast(key AS long), {1 << wide}), 64)))")
    bits = [F.bit_or(F.when(F.col(mark), bit).otherwise(F.lit(0).cast("long"))).alias(mark) for mark in marks]
    rows = keys.groupBy((at / 64).cast("int").alias("word")).agg(*bits).toArrow()
    tables = []
    for mark in marks:
        out = np.zeros(1 << wide - 6, np.int64)
        out[rows["word"].to_numpy()] = rows[mark].to_numpy()
        tables.append(out.view(np.uint64))
    return tables


def _in_table(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys.astype(np.int64) % (64 * len(table))
    return (table[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


def _least_common(one: np.ndarray, other: np.ndarray, percent: int) -> np.ndarray:
    """Fewest common words of two alike sets of these sizes."""
    return -(-percent * (one + other) // (100 + percent))


def _most_apart(one: np.ndarray, other: np.ndarray, percent: int) -> np.ndarray:
    """Most words that are in only one of two alike sets of these sizes."""
    return (one + other) * (100 - percent) // (100 + percent)


def set_parts(hashes: np.ndarray, long: np.ndarray, size: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of parts of word sets, and the set of each: alike sets that differ have one in common.

    `hashes` and `long` hold hash and length of the words of all sets, one set after
    the other. Sizes fall into steps so wide that alike sets are in the same step or
    in neighbouring ones. A set is dealt into parts once for partners up to its own
    step and once for those of the next. Its shortest parts are left out, as few as
    alike sets have in common at least, less one: short words are frequent, so many
    sets share those.
    """
    tops = [0]
    while tops[-1] <= size.max(initial=0):
        tops.append((tops[-1] + 1) * 100 // percent)
    tops = np.array([*tops, (tops[-1] + 1) * 100 // percent])
    step = np.searchsorted(tops, size)
    ends = np.cumsum(size)
    largest, apart = size * 100 // percent, _most_apart(tops, tops, percent)

    def words_of(sets: np.ndarray) -> np.ndarray:
        count = size[sets]
        return np.arange(count.sum()) + np.repeat(ends[sets] - np.cumsum(count), count)

    near = np.flatnonzero((apart[step] == 1) | (apart[step + 1] == 1) & (largest > tops[step]))
    mixed, count = mix(hashes[words_of(near)]), size[near]
    whole = np.add.reduceat(mixed, np.cumsum(count) - count) if len(near) else mixed
    # One word may be too many: the whole set, and the set without each of its words.
    found, owners = [mix(whole), mix(np.repeat(whole, count) - mixed)], [near, np.repeat(near, count)]
    for up in (0, 1):
        top, parts = tops[step + up], apart[step + up]
        sets = np.flatnonzero((parts > 1) & (largest > tops[step + up - 1]))
        top, parts, count, at = top[sets], parts[sets], size[sets], words_of(sets)
        most = _most_apart(count, np.minimum(largest[sets], top), percent)
        parts = parts * MORE_PARTS // 100 + 2
        first = np.cumsum(parts) - parts
        word = mix(hashes[at])
        place = (word >> np.uint64(32)).astype(np.int64) * np.repeat(parts, count) // (1 << 32) + np.repeat(first, count)
        total, length = np.zeros(parts.sum(), np.uint64), np.zeros(parts.sum(), np.int64)
        np.add.at(total, place, word)
        np.add.at(length, place, long[at])
        owner = np.repeat(np.arange(len(sets)), parts)
        rank = (owner << 32) - length
        taken = np.flatnonzero(rank <= np.sort(rank)[first + most][owner])
        level = top[owner[taken]] << 32 | taken - first[owner[taken]]
        found.append(mix(total[taken] + mix(level.astype(np.uint64))))
        owners.append(sets[owner[taken]])
    return np.concatenate(found), np.concatenate(owners)


class LineSets(NamedTuple):
    """Word sets of the lines of some texts: their words' hashes and lengths, one set after the other, and per set the rest.

    `bits` and `more` are the map of a set, `first` has the first line of each text.
    """

    hashes: np.ndarray
    long: np.ndarray
    size: np.ndarray
    key: np.ndarray
    bits: np.ndarray
    more: np.ndarray
    line: np.ndarray
    first: np.ndarray


def _sets(texts: pa.Array, fewest: int) -> LineSets:
    """Sets of the lines with at least `fewest` words."""
    data, offsets = text_buffer(texts)
    hashes, line, long, first = line_sets(words(data, offsets), offsets)
    size = np.bincount(line, minlength=first[-1])
    chosen = size[line] >= fewest
    hashes, line, long = hashes[chosen], line[chosen], long[chosen]
    starts = np.flatnonzero(np.diff(line, prepend=-1))
    number = line[starts]
    size = size[number]
    flips, upper = np.uint64(1) << (hashes & np.uint64(63)), (hashes & np.uint64(64)) > 0
    if len(starts):
        key = mix(np.add.reduceat(mix(hashes), starts))
        bits, more = (np.bitwise_xor.reduceat(np.where(half, flips, 0), starts) for half in (~upper, upper))
    else:
        key = bits = more = np.zeros(0, np.uint64)
    folded = bits ^ more
    small = size <= FOLDED
    bits, more = np.where(small, folded, bits), np.where(small, 0, more).astype(np.uint64)
    return LineSets(hashes, long, size, key, bits, more, number, first)


def _line_table(texts: pa.Array, fewest: int) -> pa.Array:
    """Per text the structs (line, set_key, size, bits, more) of its lines."""
    sets = _sets(texts, fewest)
    owner = np.searchsorted(sets.first, sets.line, "right") - 1
    lines = pa.StructArray.from_arrays(
        [pa.array((sets.line - sets.first[owner]).astype(np.int32)), pa.array(sets.key.view(np.int64)),
         pa.array(sets.size.astype(np.int32)), *(pa.array(c.view(np.int64)) for c in (sets.bits, sets.more))],
        names=["line", "set_key", "size", "bits", "more"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(sets.first))).astype(np.int32)), lines)


def _packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Binary array of the values' bytes, cut at the bounds."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def _with_partner(bucket: np.ndarray, bits: np.ndarray, size: np.ndarray, percent: int) -> np.ndarray:
    """True for sets, sorted by bucket, of which another set of the bucket may be alike; sizes end at 255."""
    found, at, size = np.zeros(len(bucket), bool), np.arange(len(bucket)), size.astype(np.int64)
    for away in range(1, COMPARED):
        at = at[: np.searchsorted(at, len(bucket) - away)]
        at = at[bucket[at] == bucket[at + away]]
        one, two = size[at], size[at + away]
        apart = np.bitwise_count(bits[at] ^ bits[at + away])
        fits = (100 * np.minimum(one, two) >= percent * np.maximum(one, two)) & (apart <= _most_apart(one, two, percent))
        fits |= np.maximum(one, two) == 255
        found[at[fits]] = found[at[fits] + away] = True
    # Sets of a larger group all stay.
    starts = np.flatnonzero(np.diff(bucket, prepend=-1))
    count = np.diff(np.append(starts, len(bucket)))
    return found | np.repeat(count > COMPARED, count)


def _shared_parts(df: DataFrame, text: str, slots: int, fewest: int, percent: int) -> DataFrame:
    """Rows (bucket, n, folded, low): sets that have a part in common with others of the n in the bucket.

    A set is named by its folded map and the lower half of its key.

    Parts travel packed, one row per slot and batch, which costs far less than a row each.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, offsets = text_buffer(batch.column(0))
            for a, b in slices(offsets, PART_BYTES):
                sets = _sets(batch.column(0).slice(a, b - a), fewest)
                once = np.zeros(len(sets.key), bool)
                once[np.unique(sets.key, return_index=True)[1]] = True
                held = np.repeat(once, sets.size)
                parts, owner = set_parts(sets.hashes[held], sets.long[held], sets.size[once], percent)
                slot = ((parts >> np.uint64(32)) % np.uint64(slots)).astype(np.int32)
                order = np.argsort(slot, kind="stable")
                owner = np.flatnonzero(once)[owner[order]]
                held, starts = np.unique(slot[order], return_index=True)
                bounds = np.append(starts, len(order))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(held), _packed(parts[order].astype(np.uint32), bounds),
                     _packed((sets.bits ^ sets.more)[owner], bounds),
                     _packed(sets.key[owner].astype(np.uint32), bounds), _packed(np.minimum(sets.size[owner], 255).astype(np.uint8), bounds)],
                    names=["bucket", "parts", "maps", "keys", "sizes"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_buckets(batches):
            parts, bits, key, size = (
                np.concatenate([text_buffer(c)[0] for c in table[name].chunks]).view(kind) for name, kind in (
                    ("parts", np.uint32), ("maps", np.uint64), ("keys", np.uint32), ("sizes", np.uint8)))
            count = np.concatenate([np.diff(text_buffer(c)[1]) for c in table["sizes"].chunks])
            bucket = np.repeat(table["bucket"].to_numpy().astype(np.int64), count) << 32 | parts
            order = np.argsort(bucket)
            equal = bucket[order[1:]] == bucket[order[:-1]]
            order = order[np.append(equal, False) | np.append(False, equal)]
            order = order[np.lexsort((key[order], bits[order], bucket[order]))]
            bucket, bits, key, size = bucket[order], bits[order], key[order], size[order]
            fresh = np.ones(len(key), bool)
            fresh[1:] = (bucket[1:] != bucket[:-1]) | (bits[1:] != bits[:-1]) | (key[1:] != key[:-1])
            bucket, bits, key, size = bucket[fresh], bits[fresh], key[fresh], size[fresh]
            n = np.diff(np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket)))
            n, kept = np.repeat(n, n), _with_partner(bucket, bits, size, percent)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c[kept]) for c in (bucket, n, bits.view(np.int64), key.astype(np.int64))],
                names=["bucket", "n", "folded", "low"])

    packed = df.select(text).mapInArrow(deal, "bucket int, parts binary, maps binary, keys binary, sizes binary")
    spread = packed.repartition("bucket").sortWithinPartitions("bucket")
    return spread.mapInArrow(meet, "bucket long, n long, folded long, low long")


def _candidates(members: DataFrame, percent: int, most: int) -> DataFrame:
    """Pairs (earlier, later, apart, bucket, cut) of classes that pass all filters.

    Each later line marked open keeps the `most` pairs of a bucket whose bit maps
    differ least; `cut` marks the last of them if there were more.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_buckets(batches):
            bucket, size = table["bucket"].to_numpy(), table["size"].to_numpy().astype(np.int64)
            block, key = table["block"].to_numpy(), table["set_key"].to_numpy()
            bits, more = (table[half].to_numpy().view(np.uint64) for half in ("bits", "more"))
            doc, line = table["doc"].to_numpy(), table["line"].to_numpy()
            is_open, mixed = table["is_open"].to_numpy(), table["mixed"].to_numpy()
            order = np.lexsort((key, line, doc))
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            # Rows are sorted by size, so partners of a fitting length are neighbours.
            number = np.cumsum(np.diff(bucket, prepend=bucket[0]) != 0)
            wide = int(size.max()) + 1
            low = np.searchsorted(number * wide + size, number * wide + -(-percent * size // 100))
            high = np.where(_most_apart(size, size, percent) < 2,  # too small for a partner of the same size
                            np.searchsorted(number * wide + size, number * wide + size), np.arange(len(bucket)))
            partners, at = np.maximum(high - low, 0), 0
            while at < len(bucket):  # about 500,000 pairs at a time
                to = max(at + 1, int(np.searchsorted(np.cumsum(partners[at:]), 500_000)) + at)
                one = np.repeat(np.arange(at, to), partners[at:to])
                two = np.arange(len(one)) - np.repeat(
                    np.cumsum(partners[at:to]) - partners[at:to], partners[at:to]) + low[one]
                needed = _least_common(size[one], size[two], percent)
                flips, others = bits[one] ^ bits[two], more[one] ^ more[two]
                folded = np.minimum(size[one], size[two]) <= FOLDED
                apart = np.where(folded, np.bitwise_count(flips ^ others),
                                 np.bitwise_count(flips) + np.bitwise_count(others)).astype(np.int64)
                fits = (apart <= size[one] + size[two] - 2 * needed) & (key[one] != key[two])
                fits &= mixed[one] == (block[one] != block[two])
                one, two, apart = one[fits], two[fits], apart[fits]
                later = np.where(rank[one] > rank[two], one, two)
                earlier = one + two - later
                asked = np.flatnonzero(is_open[later])
                order = asked[np.lexsort((key[earlier[asked]], apart[asked], later[asked]))]
                starts = np.flatnonzero(np.diff(later[order], prepend=-1))
                nth = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
                cut = np.append(nth[1:], 0) == most
                order, cut = order[nth < most], cut[nth < most]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key[earlier[order]]), pa.array(key[later[order]]), pa.array(apart[order].astype(np.int32)),
                     pa.array(bucket[later[order]]), pa.array(cut)], names=["earlier", "later", "apart", "bucket", "cut"])
                at = to

    spread = members.repartition("bucket").sortWithinPartitions("bucket", "size")
    return spread.mapInArrow(run, "earlier long, later long, apart int, bucket long, cut boolean")


def repeated_lines(df: DataFrame, key: str = "doc_id", text: str = "text",
                   fewest: int = FEWEST_WORDS, percent: int = PERCENT) -> DataFrame:
    """Lines to remove: key, text_hash and the sorted array `removed` of line numbers.

    A line goes if an earlier one has the same set of words (A-Z lower-cased)
    or one with a Jaccard similarity of at least `percent` hundredths. Lines
    are ordered by key, then by place in the text; numbers start at 0. Lines
    without words, or of fewer than `fewest` distinct ones, always stay. Only
    texts with lines to remove have a row; text_hash (xxhash64) tells texts with
    equal keys apart, and identical rows share one. `key` must be a whole number;
    NULL comes first.
    """
    base = df.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("__body"))
    base = base.withColumn("text_hash", F.xxhash64("__body"))
    lines = written(
        map_texts(base, "__body", ["doc", "text_hash"],
                  "lines array<struct<line: int, set_key: long, size: int, bits: long, more: long>>",
                  lambda texts: [_line_table(texts, fewest)])
        .select("doc", "text_hash", F.inline("lines")), "repeated_lines")
    firsts = lines.groupBy("set_key").agg(F.min(F.struct("doc", "text_hash", "line", "size", "bits", "more")).alias("f"))
    classes = written(firsts.select("set_key", "f.*"), "repeated_lines")
    shared = _shared_parts(base, "__body", 64 + lines.count() // SLOT_LINES, fewest, percent)
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    members = written(
        shared.join(classes.select(F.coalesce("doc", F.lit(-(1 << 63))).alias("doc"), "line", "set_key", "size", "bits", "more",
                                   F.col("bits").bitwiseXOR(F.col("more")).alias("folded"),
                                   F.col("set_key").bitwiseAND(F.lit((1 << 32) - 1)).alias("low")), ["folded", "low"])
        .withColumn("block", F.pmod("set_key", blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("doc", "line", "set_key", "size", "bits", "more", "block", (F.col("block") != F.col("other")).alias("mixed"),
                F.when(blocks == 1, F.col("bucket")).otherwise(
                    F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other"))).alias("bucket")),
        "repeated_lines")

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Later classes of the pairs whose whole word sets are alike."""
        named = checkpointed(pairs.select(F.explode(F.array("earlier", "later")).alias("key")).distinct())
        asked, = _bit_tables(named.withColumn("asked", F.lit(True)), "asked")
        holders = checkpointed(classes.join(named, F.col("set_key") == F.col("key"), "left_semi")
                               .select(F.col("doc").alias("d"), F.col("text_hash").alias("h")).distinct())
        texts = base
        if holders.count() <= MAX_BROADCAST_ROWS:  # else reading all texts is cheaper than a join that shuffles them
            texts = base.join(F.broadcast(holders), F.col("doc").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("h")),
                              "left_semi")

        def compute(batch: pa.Array) -> list[pa.Array]:
            data, offsets = text_buffer(batch)
            hashes, line, _, first = line_sets(words(data, offsets), offsets)
            starts = np.flatnonzero(np.diff(line, prepend=-1))
            ends = np.append(starts, len(line))
            keys = mix(np.add.reduceat(mix(hashes), starts) if len(starts) else np.zeros(0, np.uint64)).view(np.int64)
            kept = np.unique(keys, return_index=True)[1]  # copies within the batch once
            kept = np.sort(kept[_in_table(asked, keys[kept])])
            size = (ends[1:] - starts)[kept]
            at = np.arange(size.sum()) + np.repeat(starts[kept] - np.cumsum(size) + size, size)
            sets = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(size)).astype(np.int32)),
                                            pa.array(hashes[at].view(np.int64)))
            held = pa.StructArray.from_arrays([pa.array(keys[kept]), sets], names=["set_key", "items"])
            bounds = np.searchsorted(line[starts[kept]], first)
            return [pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), held)]

        sets = (map_texts(texts, "__body", [], "held array<struct<set_key: long, items: array<long>>>", compute)
                .select(F.inline("held")).dropDuplicates(["set_key"]))
        joined = (pairs.join(sets.select(F.col("set_key").alias("earlier"), F.col("items").alias("a")), "earlier")
                  .join(sets.select(F.col("set_key").alias("later"), F.col("items").alias("b")), "later"))
        common = F.size(F.array_intersect("a", "b"))
        alike = 100 * common >= percent * (F.size("a") + F.size("b") - common)
        return joined.where(alike).select(F.col("later").alias("set_key")).distinct()

    most, gone = FIRST_PAIRS, None
    asked = members.withColumn("is_open", F.lit(True))
    while True:
        met = checkpointed(_candidates(asked, percent, most))
        if gone is None:
            closest = met.groupBy("later").agg(F.min(F.struct("apart", "earlier")).alias("best")).select("best.earlier", "later")
            gone = checkpointed(confirmed(checkpointed(closest)))
        is_gone = F.col("later") == F.col("set_key")
        others = checkpointed(met.select("earlier", "later").distinct().join(gone, is_gone, "left_anti"))
        gone = checkpointed(gone.unionAll(confirmed(others)).distinct())
        still = checkpointed(met.where("cut").join(gone, is_gone, "left_anti").select("bucket", "later").distinct())
        if still.isEmpty():
            break
        most *= GROWTH
        buckets = bounded_broadcast(still.select("bucket").distinct())
        open_here = bounded_broadcast(still.select("bucket", F.col("later").alias("set_key"), F.lit(True).alias("is_open")))
        asked = (members.join(buckets, "bucket", "left_semi").join(open_here, ["bucket", "set_key"], "left")
                 .withColumn("is_open", F.coalesce("is_open", F.lit(False))))
    kept = (classes.select("set_key", "doc", "text_hash", "line").join(gone, "set_key", "left_anti")
            .withColumnsRenamed({"set_key": "k", "doc": "d", "text_hash": "h", "line": "l"}))
    same = ((F.col("set_key") == F.col("k")) & F.col("doc").eqNullSafe(F.col("d"))
            & (F.col("text_hash") == F.col("h")) & (F.col("line") == F.col("l")))
    return (lines.select("doc", "text_hash", "line", "set_key").join(kept, same, "left_anti")
            .groupBy("doc", "text_hash").agg(F.array_sort(F.collect_set("line")).alias("removed"))
            .withColumnRenamed("doc", key))


def without_repeated_lines(df: DataFrame, key: str = "doc_id", text: str = "text", count: str = "n_chars",
                           fewest: int = FEWEST_WORDS, percent: int = PERCENT) -> DataFrame:
    """`df` with repeated lines cut from its texts; see repeated_lines.

    A text of which no word is left leaves with its row, as every exact copy
    of an earlier text does if lines of all lengths count; texts that had no
    words before stay. A column `count`, if any, gets the cut text's length.
    """
    found = repeated_lines(df, key, text, fewest, percent).withColumnsRenamed({key: "__doc", "text_hash": "__hash"})
    joined = df.join(found.withColumnRenamed("removed", "__removed"),
                     F.col(key).cast("long").eqNullSafe(F.col("__doc")) & (F.xxhash64(text) == F.col("__hash")), "left")
    kept = F.array_join(F.filter(F.split(text, "\n", -1), lambda line, i: ~F.array_contains("__removed", i)), "\n")
    cut = joined.withColumn(text, F.when(F.col("__removed").isNull(), F.col(text)).otherwise(kept))
    cut = cut.where(F.col("__removed").isNull() | F.col(text).rlike(r"[^\x20\x09-\x0D]"))
    if count in df.columns:
        cut = cut.withColumn(count, F.when(F.col("__removed").isNull(), F.col(count)).otherwise(F.length(text)))
    return cut.select(df.columns)


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers of the repeated lines of every document that has some."""
    return repeated_lines(read_table(spark, tables_dir, "documents")).select("doc_id", "removed")
