"""Texts rearranged so that a model learns to fill in their middle.

A text is cut into prefix, middle and suffix at two places drawn from its key,
and written as prefix, suffix, middle (psm) or suffix, prefix, middle (spm) with
a mark before each part; some texts stay plain. Cuts never fall inside a run of
letters A-Z and a-z.

The cuts are found with a wavelet matrix over the classes of a batch's bytes.
The ranks of the classes that begin a unit add up to the number of units before
any byte, so a cut after k units is found by bisection, for all texts of a
batch at once; the ranks of the classes that begin a character give lengths.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from epiframe.llm.arrays import slices, text_buffer
from epiframe.llm.frames import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT = 10
SPM_PERCENT = 20
SEED = 1

# Classes of bytes: the rest of a character, a letter after a letter, a letter
# that begins a run, and any other character.
REST, INNER, LETTER, OTHER = range(4)
UNIT_STARTS = (LETTER, OTHER)
CHARACTER_STARTS = (INNER, LETTER, OTHER)


class WaveletMatrix:
    """Ranks of symbols in a sequence: two bits and a running count a level.

    Each level holds one bit of every symbol, highest bit first, and passes the
    symbols on with those of bit 0 before those of bit 1.
    """

    def __init__(self, symbols: np.ndarray, bits: int = 2):
        self.levels, self.bits = [], bits
        for level in reversed(range(bits)):
            ones = (symbols >> level & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            words = np.zeros(len(symbols) // 64 + 1, np.uint64)
            words.view(np.uint8)[: len(packed)] = packed
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((words, before, len(symbols) - int(before[-1])))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, at: np.ndarray) -> np.ndarray:
        """How often `symbol` occurs before each of the positions `at`."""
        at = np.append(at, 0)  # the last one follows the start of the symbol's range
        for level, (words, before, zeros) in zip(reversed(range(self.bits)), self.levels, strict=True):
            below = words[at >> 6] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
            ones = before[at >> 6] + np.bitwise_count(below)
            at = zeros + ones if symbol >> level & 1 else at - ones
        return at[:-1] - at[-1]

    def count(self, symbols: Sequence[int], first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """How many of the positions first to last - 1 hold one of `symbols`."""
        return sum(self.rank(s, last) - self.rank(s, first) for s in symbols)

    def after(self, symbols: Sequence[int], wanted: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The last position up to `last` with at most `wanted` of `symbols` since `first`."""
        low, high = first.copy(), last.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            fits = self.count(symbols, first, middle) <= wanted
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        return low


def byte_classes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Class of every byte of the joined UTF-8 texts."""
    letter = ((data | 32) >= 97) & ((data | 32) <= 122)
    inner = np.zeros(len(data), bool)
    inner[1:] = letter[1:] & letter[:-1]
    inner[offsets[:-1][offsets[:-1] < len(data)]] = False
    out = np.where(letter, np.where(inner, INNER, LETTER), OTHER)
    out[(data & 0xC0) == 0x80] = REST
    return out.astype(np.uint8)


def _cut(texts: pa.Array, draws: list[np.ndarray], forms: list[str]) -> list[pa.Array]:
    """Units, length of prefix and middle in characters, and the new text."""
    data, offsets = text_buffer(texts)
    first, last = offsets[:-1], offsets[1:]
    classes = WaveletMatrix(byte_classes(data, offsets))
    units = classes.count(UNIT_STARTS, first, last)
    ends = np.sort([draw % (units + 1) for draw in draws], axis=0)
    one, two = (classes.after(UNIT_STARTS, end, first, last) for end in ends)
    lengths = [classes.count(CHARACTER_STARTS, a, b) for a, b in ((first, one), (one, two))]
    marks = [mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE)]
    out = []
    for form, a, b, c, d in zip(forms, first, one, two, last, strict=True):
        if form == "plain":
            out.append(data[a:d].tobytes())
            continue
        prefix, suffix, middle = (mark + data[x:y].tobytes() for mark, x, y in zip(marks, (a, c, b), (b, d, c), strict=True))
        out.append((suffix + prefix if form == "spm" else prefix + suffix) + middle)
    plain = np.array([form == "plain" for form in forms], bool)
    return [pa.array(units), *(pa.array(n, mask=plain) for n in lengths), pa.array(out, pa.binary()).view(pa.string())]


def fill_in_middle(df: DataFrame, key: str = "doc_id", text: str = "text", keep: Sequence[str] = ("doc_id",),
                   seed: int = SEED, plain_percent: int = PLAIN_PERCENT, spm_percent: int = SPM_PERCENT) -> DataFrame:
    """Columns `keep` of every row and n, form, prefix_chars, middle_chars, output.

    `n` counts the text's units: runs of letters A-Z and a-z, and every other
    character by itself. Four numbers drawn from `seed` and the row's key decide
    the two cuts, whether the text stays plain and which order it gets, so equal
    keys with equal texts give equal rows on any layout. Empty texts and those
    that hold a mark stay plain; a NULL text counts as empty, a NULL key as an
    empty one. Lengths are NULL where the text is plain. A kept column named like
    a new one is replaced.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    body = F.coalesce(F.col(text), F.lit(""))
    stays = (body == "") | (draws[2] % 100 >= 100 - plain_percent)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        stays = stays | body.contains(mark)
    form = F.when(stays, "plain").when(draws[3] % 100 < spm_percent, "spm").otherwise("psm")
    new = StructType.fromDDL("n long, form string, prefix_chars long, middle_chars long, output string")
    kept = [c for c in keep if c not in new.fieldNames()]
    schema = StructType([df.schema[c] for c in kept] + new.fields)
    width = len(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, offsets = text_buffer(batch.column(width))
            for a, b in slices(offsets):
                part = batch.slice(a, b - a)
                texts, forms, *drawn = part.columns[width:]
                units, before, inside, output = _cut(texts, [d.to_numpy() for d in drawn], forms.to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns[:width], units, forms, before, inside, output],
                                                 names=schema.fieldNames())

    columns = [F.col(f"`{c}`") for c in kept] + [body.alias("__text"), form.alias("__form"),
                                                 draws[0].alias("__one"), draws[1].alias("__two")]
    return df.select(*columns).mapInArrow(run, schema)


def original_text(output: str = "output", form: str = "form") -> Column:
    """The text that fill_in_middle was given, from its output and form."""
    part = F.split(output, "|".join(re.escape(mark) for mark in (PREFIX, SUFFIX, MIDDLE)), -1)
    return (F.when(F.col(form) == "psm", F.concat(part[1], part[3], part[2]))
            .when(F.col(form) == "spm", F.concat(part[2], part[3], part[1]))
            .otherwise(F.col(output)))


def document_infilling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's form and cuts, with digests of its new and its restored text."""
    made = fill_in_middle(read_table(spark, tables_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(original_text(), 256).alias("restored_sha256"))
