"""Benchmark items found inside documents by containment of word shingles.

An item is found in a document that holds at least a given share of the
item's distinct word shingles. Plain MinHash compares whole sets, so a short
item would vanish in a long document. Here items are partitioned by size, and
for each size class a document is read through overlapping windows twice as
long as the class's largest item. Item and window share each of the minima
with a chance of about a fifth at least, wherever the item's shingles lie, so
one of 64 minima is shared almost surely. Items with too few distinct shingles
for that, short or repetitive ones, are looked up by the shingles themselves;
an item shorter than a shingle is one run of its own length. Documents that may
hold an item are verified by exact containment on their words.

The items are the query set: they are read in blocks of bounded size, and each
block goes to all executors and meets all documents in one scan.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from epiframe.llm.arrays import Words, shingles, text_buffer, words
from epiframe.llm.frames import map_texts, read_table

MINIMA = 64
SMALLEST_CLASS = 16
ITEMS_PER_BLOCK = 20_000
_FACTORS = np.random.default_rng(10).integers(1, 1 << 63, MINIMA, dtype=np.uint64) | np.uint64(1)


def word_shingles(text: str | None, size: int) -> frozenset[tuple[bytes, ...]]:
    """Distinct runs of `size` words, A-Z lower-cased; a shorter text is one run."""
    found = (text or "").encode().lower().split()
    return frozenset(tuple(found[i : i + size]) for i in range(max(1, len(found) - size + 1))) if found else frozenset()


class ItemIndex:
    """One block of items: minima by size class, or the shingles of items with few."""

    def __init__(self, items: list[tuple[object, str]], size: int) -> None:
        self.size = size
        self.items = [(key, word_shingles(text, size)) for key, text in items]
        found = words(*text_buffer(pa.array([text for _, text in items], pa.string())))
        hashes, bounds = shingles(found.hashes, found.offsets, size)
        by_class: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        by_length: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.distinct = np.zeros(len(items), np.int64)
        for i, (low, high) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            if low < high:
                width = SMALLEST_CLASS
                while width < high - low:
                    width *= 2
                own = np.unique(hashes[low:high])
                self.distinct[i] = len(own)
                if 2 * len(own) <= width:
                    length = min(size, int(found.offsets[i + 1] - found.offsets[i]))
                    by_length[length].extend((int(value), i) for value in own)
                    continue
                for k, factor in enumerate(_FACTORS):
                    by_class[width].append((int((own * factor).min()), k, i))
        self.classes = {}
        for width, rows in sorted(by_class.items()):
            rows.sort()
            self.classes[width] = (np.array([r[0] for r in rows], np.uint64),
                                   np.array([r[1] for r in rows]), np.array([r[2] for r in rows]))
        self.runs = {}
        for length, pairs in sorted(by_length.items()):
            pairs.sort()
            self.runs[length] = np.array([p[0] for p in pairs], np.uint64), np.array([p[1] for p in pairs])

    def _held(self, found: Words, share: float) -> Iterator[tuple[int, int]]:
        """Texts with the items of few shingles of which they hold at least `share`."""
        for length, (values, items) in self.runs.items():
            hashes, bounds = shingles(found.hashes, found.offsets, length)
            low = np.searchsorted(values, hashes)
            at = np.flatnonzero(values[np.minimum(low, len(values) - 1)] == hashes)
            owner = np.searchsorted(bounds, at, "right") - 1
            owner, low = np.divmod(np.unique(owner * len(values) + low[at]), len(values))
            times = np.searchsorted(values, values[low], "right") - low
            row = np.arange(times.sum()) + np.repeat(low - (np.cumsum(times) - times), times)
            pairs, shared = np.unique(np.repeat(owner, times) * len(self.items) + items[row], return_counts=True)
            text, item = np.divmod(pairs, len(self.items))
            enough = shared / self.distinct[item] >= share
            yield from zip(text[enough].tolist(), item[enough].tolist(), strict=True)

    def search(self, texts: pa.Array, share: float) -> list[set[int]]:
        """For each text, the numbers of the items of which it may hold `share`."""
        data, offsets = text_buffer(texts)
        found = words(data, offsets)
        out: list[set[int]] = [set() for _ in range(len(texts))]
        for text, item in self._held(found, share):
            out[text].add(item)
        hashes, bounds = shingles(found.hashes, found.offsets, self.size)
        if not len(hashes) or not self.classes:
            return out
        # Blocks of the smallest width, cut anew at each text; wider ones are made of two.
        counts = np.diff(bounds)
        for k, factor in enumerate(_FACTORS):
            blocks = -(-counts // SMALLEST_CLASS)
            owner = np.repeat(np.arange(len(counts)), blocks)
            within = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
            least = np.minimum.reduceat(hashes * factor, bounds[:-1][owner] + within * SMALLEST_CLASS)
            width = SMALLEST_CLASS
            while width <= max(self.classes):
                same = np.concatenate([owner[1:] == owner[:-1], [False]])
                window = np.where(same, np.minimum(least, np.append(least[1:], least[-1])), least)
                if width in self.classes:
                    values, numbers, items = self.classes[width]
                    low = np.searchsorted(values, window)
                    for at in np.flatnonzero(values[np.minimum(low, len(values) - 1)] == window):
                        row = low[at]
                        while row < len(values) and values[row] == window[at]:
                            if numbers[row] == k:
                                out[owner[at]].add(int(items[row]))
                            row += 1
                even = within % 2 == 0
                least, owner, within = window[even], owner[even], within[even] // 2
                width *= 2
        return out

    def matches(self, texts: pa.Array, share: float) -> list[list[dict]]:
        """Verified items of each text with the share of their shingles it holds."""
        out = []
        for i, candidates in enumerate(self.search(texts, share)):
            held: dict[int, frozenset[tuple[bytes, ...]]] = {}
            rows = []
            for number in sorted(candidates):
                key, wanted = self.items[number]
                length = len(next(iter(wanted)))
                if length not in held:
                    held[length] = word_shingles(texts[i].as_py(), length)
                part = len(wanted & held[length]) / len(wanted)
                if part >= share:
                    rows.append({"item": key, "containment": part})
            out.append(rows)
        return out


def _scans(items: DataFrame, item_key: str, item_text: str, size: int, share: float
           ) -> list[Callable[[DataFrame, str, list[str]], DataFrame]]:
    """One function per block of items; it adds their matches as `__found`."""
    wanted = (items.select(F.col(item_key).alias("key"), F.col(item_text).alias("body"))
              .where("body is not null").distinct())
    key_type = wanted.schema["key"].dataType
    blocks = max(1, -(-wanted.count() // ITEMS_PER_BLOCK))
    found = pa.list_(pa.struct([("item", to_arrow_type(key_type)), ("containment", pa.float64())]))

    def scan(block: int) -> Callable[[DataFrame, str, list[str]], DataFrame]:
        rows = wanted.where(F.pmod(F.xxhash64("key", "body"), F.lit(blocks)) == block).collect()
        index = ItemIndex([(r.key, r.body) for r in sorted(rows, key=lambda r: (str(r.key), r.body))], size)
        return lambda df, text, keep: map_texts(
            df, text, keep, f"__found array<struct<item: {key_type.simpleString()}, containment: double>>",
            lambda texts: [pa.array(index.matches(texts, share), found)])

    return [scan(b) for b in range(blocks)]


def find_items(df: DataFrame, items: DataFrame, keep: list[str], text: str = "text",
               item_key: str = "item_id", item_text: str = "text", size: int = 5,
               share: float = 0.8) -> DataFrame:
    """Rows of `df` with their benchmark items: `keep`, item_id and containment.

    One row for each pair of a text and an item of which the text holds at
    least `share` of the distinct `size`-word shingles. An item of fewer words
    is found wherever a text holds them in a row; items and texts without
    words match nothing. Items with equal rows count once.
    """
    scans = _scans(items, item_key, item_text, size, share)
    every = reduce(DataFrame.unionAll, [scan(df, text, keep) for scan in scans])
    others = [c for c in keep if c not in ("item_id", "containment")]
    return (every.where(F.size("__found") > 0).select(*others, F.explode("__found").alias("hit"))
            .select(*others, F.col("hit.item").alias("item_id"), F.col("hit.containment").alias("containment")))


def without_items(df: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id",
                  item_text: str = "text", size: int = 5, share: float = 0.8) -> DataFrame:
    """Rows of `df` in which find_items finds nothing."""
    for scan in _scans(items, item_key, item_text, size, share):
        df = scan(df, text, df.columns).where(F.size("__found") == 0).drop("__found")
    return df


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_items(read_table(spark, tables_dir, "documents"),
                      read_table(spark, tables_dir, "benchmark"), ["doc_id"])
