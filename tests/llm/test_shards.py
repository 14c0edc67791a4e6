"""The curve's path, equal shards, and files that a filter can skip."""

import zlib
from itertools import product

from pyspark.sql import functions as F

from epiframe.llm.frames import read_table
from epiframe.llm.shards import document_shards, hilbert_index, sharded, write_shards


def test_curve_visits_every_cell_and_only_moves_to_neighbours(spark):
    for count, bits in ((2, 1), (2, 4), (3, 3), (4, 2)):
        names = [f"x{i}" for i in range(count)]
        cells = spark.createDataFrame(list(product(range(2**bits), repeat=count)), names)
        rows = cells.select(*names, hilbert_index([F.col(n) for n in names], bits).alias("at")).orderBy("at").collect()
        assert [r["at"] for r in rows] == list(range(2 ** (bits * count)))
        for one, two in zip(rows, rows[1:]):
            assert sum(abs(one[n] - two[n]) for n in names) == 1


def _check_runs(rows, shards):
    sizes = [0] * shards
    for r in rows:
        sizes[r["shard"]] += 1
    assert max(sizes) - min(sizes) <= 1
    slots = sorted((r["shard"], r["slot"]) for r in rows)
    assert slots == [(s, i) for s in range(shards) for i in range(sizes[s])]


def test_documents(spark, sf001):
    texts = {r.doc_id: r.text for r in read_table(spark, sf001, "documents").collect()}
    rows = document_shards(spark, sf001).collect()
    assert {r.doc_id for r in rows} == set(texts) and len(rows) == len(texts)
    _check_runs(rows, 24)
    for r in rows:
        body = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(body) + 8, zlib.crc32(body), "rows", None)


def test_odd_rows(spark):
    # Made-up rows: a value that nearly all share, repeated rows, NULLs and names that the result uses.
    data = [("a", 1, 7, "x")] * 50 + [(None, None, None, None), ("b", 2, None, "y"), ("a", 3, 1, "")]
    df = spark.createDataFrame(data, "kind string, size int, slot int, row string")
    rows = sharded(df, ["kind", "size"], ["row"], shards=7).collect()
    assert sorted((r["kind"] or "", r["row"] or "") for r in rows) == sorted((d[0] or "", d[3] or "") for d in data)
    _check_runs(rows, 7)
    assert sharded(df.limit(0), ["kind", "size"], ["row"]).count() == 0
    _check_runs(sharded(df.limit(3), ["kind", "size"], ["row"], shards=2).collect(), 2)


def test_filters_on_any_dimension_skip_files(spark, scratch):
    n = 24_000
    df = spark.range(n).select(
        "id", *((F.xxhash64("id", F.lit(i)) % 1000).alias(name) for i, name in enumerate(("one", "two", "three"))))
    write_shards(sharded(df, ["one", "two", "three"], ["id"], shards=64), f"{scratch}/shards")
    back = spark.read.parquet(f"{scratch}/shards")
    assert back.count() == n
    for name in ("one", "two", "three"):
        ranges = back.groupBy("shard").agg(F.min(name).alias("low"), F.max(name).alias("high"))
        assert ranges.where("low <= 500 and high >= 500").count() < 32
