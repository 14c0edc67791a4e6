"""Shards of equal row count, ordered along a Hilbert curve through the metadata.

Each metadata column is cut into ranges that hold about equally many rows. The
ranges of all columns form a grid, and a Hilbert curve visits its cells so that
neighbours on the curve are neighbours in the grid. Rows sorted by their place
on the curve are cut into runs of equal length: every shard, and every file of
one, then covers a narrow range of all columns at once, and a filter on any of
them skips most files by their minimum and maximum.

Equal texts of a cell stay together, and a cell of any size is cut where a
shard ends, so no value can overfill a shard.
"""

from __future__ import annotations

from collections.abc import Sequence
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from epiframe.llm.frames import checkpointed, read_table
from epiframe.operators.ranking import global_row_number

SHARDS = 24
BITS = 4
PREFIX_BYTES = 7


def _let(value: Column, body) -> Column:
    """`body` of a value that it uses more than once, computed once."""
    return F.transform(F.array(value), body)[0]


def hilbert_index(axes: Sequence[Column], bits: int) -> Column:
    """Place on the Hilbert curve of the cell with whole coordinates `axes`.

    Coordinates run from 0 to 2^bits - 1; the places from 0 to
    2^(bits * len(axes)) - 1, which must fit a long. The cell's coordinates are
    turned and mirrored, from the largest square to the smallest, into the
    transposed bits of its place.
    """
    count = len(axes)
    squares = F.array(*(F.struct(F.lit(1 << b).cast("long").alias("side"), F.lit(i).alias("axis"))
                        for b in range(bits - 1, 0, -1) for i in range(count)))

    def turn(cell: Column, square: Column) -> Column:
        side, axis = square["side"], square["axis"]
        own = F.get(cell, axis)
        low = side - 1
        swapped = F.get(cell, F.lit(0)).bitwiseXOR(own).bitwiseAND(low)
        return F.when(own.bitwiseAND(side) != 0, F.transform(
            cell, lambda x, i: F.when(i == 0, x.bitwiseXOR(low)).otherwise(x))).otherwise(F.transform(
                cell, lambda x, i: F.when((i == 0) | (i == axis), x.bitwiseXOR(swapped)).otherwise(x)))

    def gray(cell: Column) -> Column:
        sums = [cell[0]]
        for i in range(1, count):
            sums.append(sums[-1].bitwiseXOR(cell[i]))
        return F.array(*sums)

    def flip(cell: Column) -> Column:
        mask = F.lit(0).cast("long")
        for b in range(1, bits):
            mask = mask.bitwiseXOR(F.when(cell[count - 1].bitwiseAND(F.lit(1 << b)) != 0, F.lit((1 << b) - 1)).otherwise(F.lit(0)))
        return _let(mask, lambda m: F.transform(cell, lambda x: x.bitwiseXOR(m)))

    def interleave(cell: Column) -> Column:
        total = F.lit(0).cast("long")
        for b in range(bits):
            for i in range(count):
                bit = F.shiftright(cell[i], b).bitwiseAND(F.lit(1).cast("long"))
                total = total + F.shiftleft(bit, b * count + count - 1 - i)
        return total

    cell = F.array(*(a.cast("long") for a in axes))
    turned = F.aggregate(squares, cell, turn) if bits > 1 else cell
    return _let(_let(_let(turned, gray), flip), interleave)


def _ordered_number(df: DataFrame, column: str) -> Column:
    """The column as a number of the same order.

    A text gives its first seven bytes after the beginning that all values
    share; texts equal so far count as one value.
    """
    if not isinstance(df.schema[column].dataType, StringType):
        return F.col(column).cast("double")
    ends = df.agg(F.min(column), F.max(column)).first()
    shared = len(commonprefix([(end or "").encode() for end in ends]))
    digits = F.hex(F.substring(F.col(column).cast("binary"), shared + 1, PREFIX_BYTES))
    return F.conv(F.rpad(digits, 2 * PREFIX_BYTES, "0"), 16, 10).cast("double")


def curve_place(df: DataFrame, dimensions: Sequence[str], bits: int = BITS) -> Column:
    """Place of each row on the curve through `dimensions`; NULLs come first in each.

    Reads `df` for the ranges of each dimension, which follow approximate
    quantiles of all its rows.
    """
    numbers = {name: _ordered_number(df, name) for name in dimensions}
    shares = [i / 2**bits for i in range(1, 2**bits)]
    bounds = df.agg(*(F.percentile_approx(number, shares, 1000).alias(f"q{i}")
                      for i, number in enumerate(numbers.values()))).first()
    axes = []
    for number, cuts in zip(numbers.values(), bounds, strict=True):
        axis = F.lit(0)
        for cut in cuts or []:
            axis = axis + F.when(number >= cut, 1).otherwise(0)
        axes.append(axis)
    return hilbert_index(axes, bits)


def sharded(df: DataFrame, dimensions: Sequence[str], order: Sequence[str], shards: int = SHARDS,
            bits: int = BITS) -> DataFrame:
    """`df` with the columns curve long, shard int and slot long.

    Rows are sorted by their place on the curve, then by the columns `order`,
    and cut into `shards` runs whose row counts differ by one at most; `slot`
    counts from 0 in each. Columns of these names are replaced. Repeated rows each
    take a slot of their own. With fewer rows than shards some shards stay empty.
    """
    rest = [c for c in df.columns if c not in ("curve", "shard", "slot")]
    keys = [F.col(f"`{c}`").alias(f"key{i}") for i, c in enumerate(order)]
    rows = df.select(curve_place(df, dimensions, bits).alias("curve"), *keys,
                     F.struct(*(F.col(f"`{c}`") for c in rest)).alias("row"))
    numbered = global_row_number(rows, [F.col("curve"), *(F.col(f"key{i}") for i in range(len(order)))], "place")
    total = numbered.count()
    shard = F.expr(f"place * {shards} div {max(total, 1)}")
    start = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (numbered.select("row.*", "curve", shard.cast("int").alias("shard"), "place")
            .withColumn("slot", F.col("place") - start).drop("place"))


def write_shards(df: DataFrame, folder: str) -> None:
    """The rows of `sharded` as Parquet files, a folder a shard, in the order of their slots."""
    (df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder, compression="zstd"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, ordered by language, source and size.

    The size is that of the text in UTF-8 and eight bytes more.
    """
    body = F.coalesce("text", F.lit(""))
    documents = read_table(spark, tables_dir, "documents").select(
        "doc_id", "lang", "source", (F.octet_length(body) + 8).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"))
    placed = sharded(checkpointed(documents), ["lang", "source", "size"], ["text_crc32", "doc_id"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve")
