"""Whitening embeddings: uncorrelated components of unit variance.

Entries are first put on a grid of 1/64, which makes sums over any number of
rows exact and independent of how the table is partitioned.  Two passes give
the mean and the centred covariance matrix, whose size depends on the vectors'
dimension alone.  Its leading eigenvectors are found in four steps (tridiagonal
form by Householder reflections, eigenvalues by bisection on Sturm counts,
vectors by inverse iteration, reorthogonalised within clusters of eigenvalues)
and sent to all tasks, which project their rows on them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import read_corpus

COMPONENTS = 32
STEPS_PER_UNIT = 64
#: Keeps every grid value positive for entries above -15625.
SHIFT = 1_000_000
#: Entries from here on count as not finite; below, a million of them add up in 64 bits.
LARGEST = float(1 << 36)
FLUSH_ROWS = 1 << 20


class Fit(NamedTuple):
    """Mean (``whole`` and ``left`` over n) and leading components of the grid values of all vectors."""

    n: int
    whole: np.ndarray
    left: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float

    def whiten(self, grid: np.ndarray) -> np.ndarray:
        """One row of whitened components for each row of grid values."""
        return (grid - self.whole - self.left / self.n) @ (self.vectors / np.sqrt(self.values))


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of a similar tridiagonal matrix, and the unit vectors of the reflections."""
    a, mirrors = matrix.astype(float), []
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        length = np.linalg.norm(v)
        if length:
            v[0] += np.copysign(length, v[0])
            v /= np.linalg.norm(v)
            rest = a[k + 1 :, k + 1 :]
            w = rest @ v
            w = 2 * (w - (v @ w) * v)
            rest -= np.outer(v, w) + np.outer(w, v)
            a[k + 1, k] -= 2 * v[0] * (v @ a[k + 1 :, k])
        mirrors.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def count_below(diagonal: np.ndarray, beside: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Number of eigenvalues below each value of ``at``: sign changes of the Sturm sequence."""
    tiny = np.finfo(float).tiny
    below, q = np.zeros(len(at), np.int64), np.ones(len(at))
    for d, e in zip(diagonal, np.append(0.0, beside)):
        q = d - at - e * e / q
        q = np.where(np.abs(q) < tiny, -tiny, q)
        below += q < 0
    return below


def leading_values(diagonal: np.ndarray, beside: np.ndarray, k: int) -> np.ndarray:
    """The k largest eigenvalues in falling order, each bisected to the last bit."""
    edge = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    low, high = np.full(k, (diagonal - edge).min()), np.full(k, (diagonal + edge).max())
    pad = np.finfo(float).eps * max(abs(low[0]), abs(high[0])) + np.finfo(float).tiny
    low, high = low - pad, high + pad
    rank = len(diagonal) - np.arange(k)
    while True:
        middle = low + (high - low) / 2
        if np.all((middle == low) | (middle == high)):
            return middle
        above = count_below(diagonal, beside, middle) < rank
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def _solve(diagonal: np.ndarray, beside: np.ndarray, at: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve (T - at[c]) x = right[:, c] for every column c, with row exchanges."""
    n, k = right.shape
    least = np.finfo(float).eps * max(np.abs(diagonal).max(), np.abs(beside).max(initial=0), np.finfo(float).tiny)
    out, upper = right.copy(), np.zeros((n, 3, k))
    row = np.stack([diagonal[0] - at, np.full(k, beside[0] if n > 1 else 0.0), np.zeros(k)])
    for i in range(n - 1):
        below = np.stack([np.full(k, beside[i]), diagonal[i + 1] - at, np.full(k, beside[i + 1] if i + 2 < n else 0.0)])
        swap = np.abs(below[0]) > np.abs(row[0])
        upper[i], other = np.where(swap, below, row), np.where(swap, row, below)
        out[i], out[i + 1] = np.where(swap, out[i + 1], out[i]), np.where(swap, out[i], out[i + 1])
        upper[i, 0] = np.where(np.abs(upper[i, 0]) < least, least, upper[i, 0])
        factor = other[0] / upper[i, 0]
        out[i + 1] -= factor * out[i]
        row = np.stack([other[1] - factor * upper[i, 1], other[2] - factor * upper[i, 2], np.zeros(k)])
    row[0] = np.where(np.abs(row[0]) < least, least, row[0])
    upper[n - 1] = row
    for i in range(n - 1, -1, -1):
        for step in (1, 2):
            if i + step < n:
                out[i] -= upper[i, step] * out[i + step]
        out[i] /= upper[i, 0]
    return out


def leading_vectors(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray, turns: int = 4) -> np.ndarray:
    """Unit eigenvectors of the falling ``values``, one in each column.

    Values closer than a thousandth of the matrix's norm form a cluster, whose
    vectors are made orthogonal to each other after every turn.
    """
    norm = np.abs(diagonal).max() + 2 * np.abs(beside).max(initial=0)
    cluster = np.cumsum(np.append(0, -np.diff(values) > 1e-3 * norm))
    # Equal shifts would give equal vectors of one cluster, so they are set apart by rounding errors.
    shifts = values - np.arange(len(values)) * np.finfo(float).eps * norm
    x = np.random.default_rng(0).uniform(0.5, 1, (len(diagonal), len(values)))
    for _ in range(turns):
        x = _solve(diagonal, beside, shifts, x / np.abs(x).max(axis=0))
        x /= np.linalg.norm(x, axis=0)
        for c in range(len(values)):
            mates = x[:, :c][:, cluster[:c] == cluster[c]]
            for _ in range(2):
                x[:, c] -= mates @ (mates.T @ x[:, c])
            x[:, c] /= np.linalg.norm(x[:, c])
    return x


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues of a symmetric matrix in falling order, and their unit vectors."""
    diagonal, beside, mirrors = tridiagonal(matrix)
    values = leading_values(diagonal, beside, k)
    vectors = leading_vectors(diagonal, beside, values)
    for i in range(len(mirrors) - 1, -1, -1):
        vectors[i + 1 :] -= 2 * np.outer(mirrors[i], mirrors[i] @ vectors[i + 1 :])
    return values, vectors


def usable_vectors(rows: DataFrame) -> tuple[DataFrame, int, int]:
    """(vec_id and vector of the rows that can be whitened, their number, their length).

    Left out are vectors that are NULL or empty or hold a NULL, NaN, infinite or
    huge (from 2^36) entry.  Where lengths differ, the most frequent one counts,
    and the longest of equally frequent ones.
    """
    rows = rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    fine = F.forall("vector", lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))
    length = F.size("vector")
    rows = rows.where((length > 0) & fine)
    most = rows.groupBy(length.alias("length")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("length")).first()
    return (rows.where(length == most["length"]), most["n"], most["length"]) if most else (rows, 0, 0)


def grid_values(vectors: pa.Array) -> np.ndarray:
    """Whole numbers for the entries of a batch, one row for each vector."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.floor(flat * STEPS_PER_UNIT).astype(np.int64).reshape(len(vectors), -1) + SHIFT


def _totals(rows: DataFrame, add: Callable[[np.ndarray], np.ndarray], kind: str) -> pa.Table:
    """``cell`` and ``total``: each cell of ``add`` (grid values of a batch) summed over all rows."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, held = 0, 0
        for batch in batches:
            if held > FLUSH_ROWS - len(batch):
                yield cells(total)
                total, held = 0, 0
            total, held = total + add(grid_values(batch.column(0))), held + len(batch)
        if held:
            yield cells(total)

    def cells(total: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"cell": np.arange(total.size, dtype=np.int32), "part": total.ravel()})

    parts = rows.select("vector").mapInArrow(partial, f"cell int, part {kind}")
    whole = F.sum(F.col("part").cast("decimal(38,0)") if kind == "long" else "part")
    return parts.groupBy("cell").agg(whole.alias("total")).toArrow().sort_by("cell")


def fit(rows: DataFrame, n: int, length: int, components: int = COMPONENTS) -> Fit:
    """Mean and leading components of ``rows``, a result of :func:`usable_vectors`.

    The driver holds one matrix of length times length.  Components without
    variance cannot be whitened and are left out.
    """
    sums = _totals(rows, lambda grid: grid.sum(axis=0), "long").column("total").to_pylist()
    whole, left = np.array([divmod(int(s), n) for s in sums], np.int64).T

    def products(grid: np.ndarray) -> np.ndarray:
        near = (grid - whole).astype(float)
        return near.T @ near

    matrix = _totals(rows, products, "double").column("total").to_numpy().reshape(length, length) / n - np.outer(left / n, left / n)
    if not matrix.any():
        return Fit(n, whole, left, np.zeros(0), np.zeros((length, 0)), 0.0)
    values, vectors = leading_components(matrix, min(components, length))
    kept = values > length * np.finfo(float).eps * max(values[0], 0)
    return Fit(n, whole, left, values[kept], vectors[:, kept], float(np.trace(matrix)))


def identity_error(rows: DataFrame, model: Fit) -> float:
    """Largest absolute entry of the whitened rows' covariance minus the identity."""

    def products(grid: np.ndarray) -> np.ndarray:
        white = model.whiten(grid)
        return white.T @ white

    k = len(model.values)
    covariance = _totals(rows, products, "double").column("total").to_numpy().reshape(k, k) / model.n
    return float(np.abs(covariance - np.eye(k)).max())


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each usable vector of ``embeddings`` (vec_id, embedding) and component.

    ``whitened`` is the vector's value on the component, ``explained`` the share
    of all variance along it, ``deviation`` the exact squared distance of n
    times the grid values from their sums (NULL beyond 64 bits) and
    ``identity_error`` tells how far the result is from being white.  Repeated
    rows each count.  An empty table, a single row or equal rows have no
    variance and give no rows.
    """
    spark = embeddings.sparkSession
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows, n, length = usable_vectors(embeddings)
    model = fit(rows, n, length, components) if n else None
    if model is None or not len(model.values):
        return spark.createDataFrame([], schema)
    error, k = identity_error(rows, model), len(model.values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grid = grid_values(batch.column(1))
            away = n * (grid - model.whole) - model.left
            fits = np.square(n * (grid - model.whole).astype(float) - model.left).sum(axis=1) < 2.0**63
            deviation = pa.array((away * away).sum(axis=1), mask=~fits)
            each = pa.array(np.repeat(np.arange(len(batch)), k))
            size = len(each)
            columns = [
                batch.column(0).take(each),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(batch))),
                pa.array(np.full(size, n)),
                deviation.take(each),
                pa.array(model.whiten(grid).ravel()),
                pa.array(np.tile(model.values / model.trace, len(batch))),
                pa.array(np.full(size, error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in schema.split(", ")])

    return rows.mapInArrow(project, schema)


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten every vector of ``embeddings``."""
    return whiten(read_corpus(spark, data_dir, "embeddings"))
