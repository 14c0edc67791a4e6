"""Vectors projected on their principal components and scaled to variance one.

The covariance is summed on the executors over each distinct vector once. Its
eigenvectors come from spectral divide and conquer: the polar factor of the
covariance less a shift is +1 on the eigenvectors above the shift and -1 on
those below, which gives the projector on either subspace; the covariance is
restricted to each and split again until single components are left. The polar
factor comes from QDWH, Halley's iteration with weights that follow a bound on
the smallest singular value. Only tables of the vectors' length squared reach
the driver, and only the chosen components are sent out again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.frames import checkpointed, read_table

COMPONENTS = 16
STEPS = 64
OFFSET = 1_000_000
LARGEST = 1 << 40
BLOCK = 4096


# Eigenvectors ------------------------------------------------------------------

def polar_factor(a: np.ndarray) -> np.ndarray:
    """Orthogonal polar factor of a symmetric matrix."""
    size = len(a)
    x = a / np.abs(a).sum(axis=0).max()
    low = np.finfo(float).eps / 8  # at most the smallest singular value that counts
    for _ in range(12):
        square = low * low
        d = np.cbrt(4 * (1 - square) / square**2)
        weight = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d))) / 2
        b = (weight - 1) ** 2 / 4
        c = weight + b - 1
        if c > 100:
            q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
            turned = (weight - b / c) / np.sqrt(c) * (q[:size] @ q[size:].T)
        else:
            turned = (weight - b / c) * np.linalg.solve(np.eye(size) + c * x.T @ x, x.T).T
        following = b / c * x + turned
        low = min(1.0, low * (weight + b * square) / (1 + c * square))
        moved = np.linalg.norm(following - x)
        x = following
        if moved < 1e-13 * np.sqrt(size):
            break
    return (x + x.T) / 2


def _split(a: np.ndarray, scale: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of two invariant subspaces, that of the larger eigenvalues first.

    None if all eigenvalues are equal. A shift too close to an eigenvalue gives
    no clean projector; the next one then lies elsewhere.
    """
    size = len(a)
    centre = np.trace(a) / size
    spread = np.linalg.norm(a - centre * np.eye(size)) / np.sqrt(size)
    if spread <= 4 * np.finfo(float).eps * scale:
        return None
    best = None
    for i in range(40):
        shift = centre + spread * ((0.5 + 0.618 * i) % 1 - 0.5)
        u = polar_factor(a - shift * np.eye(size))
        above = int(round((np.trace(u) + size) / 2))
        if not 0 < above < size:
            continue
        projector = (u + np.eye(size)) / 2
        start = np.argsort(-np.diag(projector), kind="stable")[:above]
        basis = np.linalg.qr(projector[:, start])[0]
        basis = np.linalg.qr(projector @ basis)[0]
        rest = np.linalg.qr(basis, mode="complete")[0][:, above:]
        left = np.abs(rest.T @ a @ basis).max()
        if best is None or left < best[0]:
            best = left, basis, rest
        if left <= 8 * np.finfo(float).eps * scale:
            break
    if best is None:
        raise ArithmeticError("no shift splits the spectrum")
    return best[1:]


def leading_eigenvectors(a: np.ndarray, count: int, scale: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The `count` largest eigenvalues, falling, and their unit eigenvectors as columns.

    Subspaces that hold none of them are never split.
    """
    scale = np.linalg.norm(a) if scale is None else scale
    if not count or not len(a):
        return np.zeros(0), np.zeros((len(a), 0))
    parts = _split(a, scale) if len(a) > 1 else None
    if parts is None:
        return np.diag(a)[:count].copy(), np.eye(len(a))[:, :count]
    values, vectors = [], []
    for basis in parts:
        inner = basis.T @ a @ basis
        found, within = leading_eigenvectors((inner + inner.T) / 2, count - sum(map(len, values)), scale)
        values.append(found)
        vectors.append(basis @ within)
    return np.concatenate(values), np.concatenate(vectors, axis=1)


# Sums over the distinct vectors --------------------------------------------------

def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _total(fit: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of `part` over blocks of vectors; its size must not grow with them.

    Each task gives one row, and rows are added up in two steps. Empty for no vectors.
    """

    def adding(own: Callable[[np.ndarray], np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                for at in range(0, batch.num_rows, BLOCK):
                    found = own(_matrix(batch.column(0).slice(at, BLOCK)))
                    total = found if total is None else total + found
            if total is not None:
                yield pa.RecordBatch.from_arrays([pa.array([total])], names=["total"])

        return run

    sums = fit.mapInArrow(adding(part), f"total array<{kind}>")
    for layout in (F.spark_partition_id(), 1):
        sums = sums.repartition(layout).mapInArrow(adding(lambda x: x.sum(axis=0)), sums.schema)
    rows = sums.collect()
    return np.array(rows[0].total if rows else [])


@dataclass(frozen=True)
class Whitening:
    """Components of a fit list: `axes` has one column each, divided by its deviation."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.n * x - self.sums) / self.n


def fit_whitening(fit: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Whitening of the distinct whole-number vectors `x`; None without any.

    Components whose variance is nil up to rounding are left out.
    """
    totals = _total(fit, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    if not len(totals):
        return None
    n, sums = int(totals[-1]), totals[:-1]
    plain = Whitening(n, sums, np.zeros((len(sums), 0)), np.zeros(0), 0.0)

    def products(x: np.ndarray) -> np.ndarray:
        c = plain.centred(x)
        return (c.T @ c).ravel()

    covariance = _total(fit, products, "double").reshape(len(sums), -1) / n
    values, vectors = leading_eigenvectors((covariance + covariance.T) / 2, components)
    real = values > len(sums) * np.finfo(float).eps * np.trace(covariance)
    if not real.any():
        return plain
    axes = vectors[:, real] / np.sqrt(values[real])

    def whitened_products(x: np.ndarray) -> np.ndarray:
        w = plain.centred(x) @ axes
        return (w.T @ w).ravel()

    after = _total(fit, whitened_products, "double").reshape(axes.shape[1], -1) / n
    return Whitening(n, sums, axes, values[real] / np.trace(covariance), float(np.abs(after - np.eye(len(after))).max()))


def whitened(df: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Whitened components of every vector: key, component, n, deviation, whitened,
    explained, identity_error.

    An entry c becomes floor(64 c) + 1,000,000. Each distinct vector counts once for
    the fit (n of them); `deviation` is the sum over dimensions of (n x - sum)^2,
    exact, or NULL where it exceeds a long. `explained` is the component's share of
    all variance; `identity_error` the largest difference of the whitened
    covariance from the identity. Vectors that are NULL, empty, of another length
    than most, or that hold a NULL, a non-finite entry or one of 2^34 and more,
    have no rows; repeated rows have theirs each. Vectors without any variance have
    no components, and so no rows.
    """
    schema = f"key {df.schema[key].dataType.simpleString()}, deviation long, whitened array<double>"
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c.cast("double") * STEPS) >= LARGEST))
    whole = F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS) + OFFSET)
    rows = df.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & ~bad).select(F.col(key).alias("key"), whole.alias("x"))
    lengths = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is not None:
        rows = rows.where(F.size("x") == lengths.length)
    found = fit_whitening(checkpointed(rows.select("x").distinct()), components)
    names = [key, "component", "n", "deviation", "whitened", "explained", "identity_error"]
    if found is None or not found.axes.shape[1]:
        return df.sparkSession.createDataFrame(
            [], f"`{key}` {df.schema[key].dataType.simpleString()}, component int, n long, deviation long, "
                "whitened double, explained double, identity_error double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                x = _matrix(part.column(1))
                apart = found.n * x - found.sums
                too_large = (apart.astype(float) ** 2).sum(axis=1) >= 2.0**63
                w = found.centred(x) @ found.axes
                ends = np.arange(len(w) + 1, dtype=np.int32) * w.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array((apart**2).sum(axis=1), mask=too_large),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(w.ravel()))], names=["key", "deviation", "whitened"])

    shares = F.array(*(F.lit(float(share)) for share in found.explained))
    return (rows.mapInArrow(run, schema).select("key", "deviation", F.posexplode("whitened").alias("at", "value"))
            .select(F.col("key"), (F.col("at") + 1).alias("component"), F.lit(found.n).cast("long").alias("n"), "deviation",
                    F.col("value").alias("whitened"), shares[F.col("at")].alias("explained"),
                    F.lit(found.identity_error).alias("identity_error")).toDF(*names))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 16 whitened components of every embedding."""
    return whitened(read_table(spark, tables_dir, "embeddings"))
