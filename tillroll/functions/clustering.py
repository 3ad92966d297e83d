"""Grouping vectors by their nearest group mean (k-means) over tables of any size.

Good starting groups come from a bounded sample, on which many starts are
cheap.  All rows are then assigned to their nearest mean, and the means moved,
until no mean changes; each turn sends only the means out and partial sums back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.tables import read_table, write_table
from tillroll.workspace import run_dir

#: Rows that starting groups are sought in.
SAMPLE_ROWS = 4096
STARTS = 50


def _squares(rows: np.ndarray, means: np.ndarray) -> np.ndarray:
    """Squared distance of each row from each mean."""
    return np.stack([np.square(rows - mean).sum(axis=1) for mean in means], axis=1)


def _settle(rows: np.ndarray, means: np.ndarray) -> tuple[float, np.ndarray]:
    """Cost and means after moving means until no row changes its group."""
    own = None
    while True:
        away = _squares(rows, means)
        nearest = away.argmin(axis=1)
        if own is not None and np.array_equal(own, nearest):
            return float(away.min(axis=1).sum()), means
        own = nearest
        means = np.array([rows[own == g].mean(axis=0) if (own == g).any() else means[g] for g in range(len(means))])


def starting_means(rows: np.ndarray, k: int, starts: int = STARTS) -> np.ndarray:
    """The best of many groupings of a sample, each begun at k rows drawn far apart from each other."""
    rng, best = np.random.default_rng(0), (np.inf, rows[:k])
    for _ in range(starts):
        means = rows[rng.integers(len(rows))][None]
        while len(means) < k:
            away = _squares(rows, means).min(axis=1)
            means = np.vstack([means, rows[rng.choice(len(rows), p=away / away.sum())]])
        best = min(best, _settle(rows, means), key=lambda found: found[0])
    return best[1]


def nearest_groups(rows: DataFrame, key: str, vector: str, k: int, turns: int = 100) -> tuple[DataFrame, DataFrame]:
    """(key, ``group`` and ``distance`` from its mean of every row; ``group`` and ``mean`` of every group).

    Groups are numbered from 1, largest first, equal ones by their smallest key.
    With fewer than k distinct vectors there is one group for each of them; an
    empty table has none.
    """
    spark = rows.sparkSession
    path = run_dir(spark, "grouped-rows")
    write_table(rows.select(F.col(key).cast("long").alias("key"), F.col(vector).cast("array<double>").alias("vector")), path)
    rows = read_table(spark, path)
    different = rows.select("vector").distinct().orderBy(F.xxhash64("vector"), "vector").limit(SAMPLE_ROWS).toArrow()
    sample = np.array(different.column("vector").to_pylist(), float)
    member_schema, mean_schema = f"{key} long, group int, distance double", "group int, mean array<double>"
    if not len(sample):
        return spark.createDataFrame([], member_schema), spark.createDataFrame([], mean_schema)
    means = starting_means(sample, min(k, len(sample)))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, least = np.zeros((len(means), 1 + means.shape[1])), np.full(len(means), np.iinfo(np.int64).max)
        for batch in batches:
            vectors = batch.column(1).flatten().to_numpy().reshape(len(batch), -1)
            own = _squares(vectors, means).argmin(axis=1)
            np.add.at(total, own, np.column_stack([np.ones(len(own)), vectors]))
            np.minimum.at(least, own, batch.column(0).to_numpy())
        yield pa.RecordBatch.from_pydict(
            {"group": np.arange(len(means), dtype=np.int32), "least": least, "n": total[:, 0], "total": pa.array(total[:, 1:].tolist())}
        )

    for _ in range(turns):
        parts = rows.mapInArrow(sums, "group int, least long, n double, total array<double>")
        cells = parts.select("group", "least", "n", F.posexplode("total")).groupBy("group", "pos")
        found = cells.agg(F.min("least").alias("least"), F.sum("n").alias("n"), F.sum("col").alias("total")).toArrow().to_pandas()
        found = found.sort_values(["group", "pos"])
        size, least = (found[c].to_numpy().reshape(len(means), -1)[:, 0] for c in ("n", "least"))
        moved = found["total"].to_numpy().reshape(len(means), -1) / np.maximum(size, 1)[:, None]
        moved[size == 0] = means[size == 0]
        if np.abs(moved - means).max() < 1e-12:
            break
        means = moved
    order = np.lexsort((least, -size))
    means = means[order[size[order] > 0]]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = _squares(batch.column(1).flatten().to_numpy().reshape(len(batch), -1), means)
            group = pa.array(away.argmin(axis=1).astype(np.int32) + 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), group, pa.array(np.sqrt(away.min(axis=1)))], names=[key, "group", "distance"])

    groups = [(g + 1, mean.tolist()) for g, mean in enumerate(means)]
    return rows.mapInArrow(assign, member_schema), spark.createDataFrame(groups, mean_schema)
