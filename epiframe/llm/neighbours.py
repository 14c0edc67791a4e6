"""Nearest neighbours by inner product with an inverted multi-index.

Vectors are cut in two halves, each half is quantised by its own centroids,
and a vector lies in the cell of its pair of centroids. A query visits cells
in the order of the summed inner products of its halves with the centroids,
taken from a heap, until they hold a given share of all vectors; those are
ranked by their exact inner product. Embeddings without clear clusters need a
large share for a recall of nine tenths; for well clustered ones a small share
does, and makes the search as much cheaper.

The centroids are fitted on a bounded sample; every vector is indexed. Cells
are dealt out over tasks, a large one in blocks. Of equal vectors only the
first few can be in a result, so the others are left out before the search.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from epiframe.llm.frames import checkpointed, read_table, whole_buckets

SAMPLE = 20_000
CENTROIDS = 16
SHARE = 0.6
BLOCK = 4000


def fit_centroids(vectors: np.ndarray, count: int, passes: int = 12, seed: int = 1) -> np.ndarray:
    """Centroids by k-means; fewer than `count` if there are fewer vectors."""
    rng = np.random.default_rng(seed)
    centres = vectors[rng.permutation(len(vectors))[:count]].copy()
    for _ in range(passes):
        nearest = np.argmax(vectors @ centres.T - (centres**2).sum(axis=1) / 2, axis=1)
        for k in np.unique(nearest):
            centres[k] = vectors[nearest == k].mean(axis=0)
    return centres


def visit_order(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, enough: int) -> list[int]:
    """Cells (row * columns + column) by falling first[row] + second[column],
    until they hold `enough` vectors."""
    rows, columns = np.argsort(-first, kind="stable"), np.argsort(-second, kind="stable")
    heap, seen, out, held = [(-(first[rows[0]] + second[columns[0]]), 0, 0)], {(0, 0)}, [], 0
    while heap and held < enough:
        _, i, j = heapq.heappop(heap)
        cell = int(rows[i]) * len(second) + int(columns[j])
        if sizes[cell]:
            out.append(cell)
            held += int(sizes[cell])
        for a, b in ((i + 1, j), (i, j + 1)):
            if a < len(rows) and b < len(columns) and (a, b) not in seen:
                seen.add((a, b))
                heapq.heappush(heap, (-(first[rows[a]] + second[columns[b]]), a, b))
    return out


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def exact_scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products, summed in the same order for every pair."""
    out = np.zeros((len(queries), len(vectors)))
    for a, b in zip(queries.T, vectors.T, strict=True):
        out += np.multiply.outer(a, b)
    return out


def nearest(df: DataFrame, is_query: str, key: str = "vec_id", vector: str = "embedding", count: int = 20,
            share: float = SHARE, centroids: int = CENTROIDS, sample: int = SAMPLE) -> DataFrame:
    """The `count` nearest rows of every query row: query_id, rank, vec_id, score.

    `is_query` is a condition on the rows. Candidates are all rows with another
    key; ties go to the smaller key. NULL keys or vectors, zero vectors, those
    with NULL or non-finite components and those of another length than most
    take no part; repeated rows count once.
    """
    part = F.transform(vector, lambda x: x.cast("double"))
    bad = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = (df.select(F.col(key).cast("long").alias("id"), part.alias("v"), F.expr(is_query).alias("asks"))
            .where(F.col("id").isNotNull() & F.col("v").isNotNull() & ~bad & F.exists("v", lambda x: x != 0)))
    lengths = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if lengths is None:
        return df.sparkSession.createDataFrame([], schema)
    rows = rows.where(F.size("v") == lengths.n).distinct()
    picked = _matrix(rows.orderBy(F.xxhash64("id"), "id").limit(sample).select("v").toArrow()["v"])
    half = max(1, lengths.n // 2)
    centres = [fit_centroids(picked[:, :half], centroids), fit_centroids(picked[:, half:], centroids)]
    width = len(centres[1])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _matrix(batch.column(1))
            near = [np.argmax(part @ c.T - (c**2).sum(axis=1) / 2, axis=1) if len(v) else np.zeros(0, int)
                    for part, c in zip((v[:, :half], v[:, half:]), centres, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array((near[0] * width + near[1]).astype(np.int32))], names=placed_type.names)

    placed_type = StructType([*rows.schema.fields, StructField("cell", IntegerType())])
    placed = checkpointed(rows.mapInArrow(place, placed_type))
    same = Window.partitionBy("v").orderBy("id")
    indexed = placed.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= count + 1)
    indexed = checkpointed(indexed.select("id", "v", "cell"))
    sizes = np.zeros(len(centres[0]) * width, np.int64)
    for row in indexed.groupBy("cell").count().collect():
        sizes[row.cell] = row["count"]
    blocks = np.maximum(1, -(-sizes // BLOCK))
    enough = max(count + 1, int(np.ceil(share * sizes.sum())))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _matrix(batch.column(1))
            cells = [visit_order(centres[0] @ q[:half], centres[1] @ q[half:], sizes, enough) for q in v]
            targets = [[cell * 2**31 + b for cell in own for b in range(blocks[cell])] for own in cells]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(targets, pa.list_(pa.int64()))], names=["id", "v", "to"])

    asked = (placed.where("asks").select("id", "v").mapInArrow(route, "id long, v array<double>, to array<long>")
             .select("id", "v", F.explode("to").alias("bucket"), F.lit(True).alias("asks")))
    block_of = F.array(*(F.lit(int(b)) for b in blocks))[F.col("cell")]
    offered = indexed.select("id", "v", (F.col("cell").cast("long") * 2**31 + F.pmod(F.xxhash64("id"), block_of))
                             .alias("bucket"), F.lit(False).alias("asks"))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_buckets(batches):
            bucket, asks = table["bucket"].to_numpy(), table["asks"].to_numpy()
            ids, v = table["id"].to_numpy(), _matrix(table["v"])
            edges = np.append(np.flatnonzero(np.diff(bucket, prepend=bucket[0] - 1)), len(bucket))
            for low, high in zip(edges[:-1], edges[1:], strict=True):
                split = low + int(np.searchsorted(asks[low:high], True))  # offered rows come first
                for at in range(split, high, 200):
                    to = min(at + 200, high)
                    scores = exact_scores(v[at:to], v[low:split])
                    scores[ids[at:to, None] == ids[None, low:split]] = -np.inf
                    order = np.argsort(-scores, axis=1, kind="stable")[:, :count]  # rows are sorted by id
                    found = np.take_along_axis(scores, order, axis=1).ravel()
                    real = found > -np.inf
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(ids[at:to], order.shape[1])[real]),
                         pa.array(ids[low:split][order.ravel()][real]), pa.array(found[real])],
                        names=["query_id", "vec_id", "score"])

    met = offered.unionByName(asked).repartition("bucket").sortWithinPartitions("bucket", "asks", "id")
    found = met.mapInArrow(rank, "query_id long, vec_id long, score double")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest(read_table(spark, tables_dir, "embeddings"), "vec_id % 20 = 0")
