"""Exact clustering around centroids with a vector-approximation file.

Next to each vector lie a cell number of few bits per dimension and the length of
what the cells leave out. For every centroid, lookup tables turn the cells into an
interval that holds the squared distance, less an amount that is the same for all
centroids. A vector belongs to the only centroid whose interval reaches the lowest
upper end. Where several do, and only there, distances are computed from the full
vector. Assignments are therefore exactly those of comparing everything.

All arithmetic is on integers, so reruns agree to the last digit whatever the
partitioning. The driver sees the centroids and their sums, never the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medledger.session import cut_lineage

LARGEST = 1 << 27  # squared distances of 64 such components still fit in 64 bits


class Cells:
    """Cells of equal width around each dimension's mean; the outer ones are open."""

    def __init__(self, mean: np.ndarray, deviation: np.ndarray, bits: int):
        self.count = 1 << bits
        self.width = np.maximum(1.0, (1 + bits) * deviation / self.count)
        self.mean = mean

    def place(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The cells of each row, and an upper bound of its distance from their middles."""
        cells = np.clip(np.floor((x - self.mean) / self.width) + self.count // 2, 0, self.count - 1).astype(np.int64)
        rest = x - self.middles()[np.arange(x.shape[1]), cells]
        return cells.astype(np.uint8), np.sqrt((rest.astype(float) ** 2).sum(1)) * (1 + 1e-9)

    def middles(self) -> np.ndarray:
        """A whole number standing for each cell, by dimension."""
        steps = np.arange(self.count) - self.count // 2 + 0.5
        return np.rint(self.mean[:, None] + steps * self.width[:, None]).astype(np.int64)


class Nearest:
    """Finds the nearest centroid of vectors that come with their cells."""

    def __init__(self, cells: Cells, centroids: np.ndarray):
        self.centroids = centroids
        self.tables = -2 * cells.middles()[:, :, None] * centroids.T[:, None, :]  # dimension, cell, centroid
        self.squares = (centroids ** 2).sum(1)
        self.spread = np.sqrt(((centroids - centroids.mean(0)) ** 2).sum(1))

    def find(self, cells: np.ndarray, rest: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """The number of each row's nearest centroid, the smaller one of equally near ones."""
        middle = np.repeat(self.squares[None, :], len(cells), 0)
        for table, column in zip(self.tables, cells.T):
            middle += table[column]
        reach = 2 * rest[:, None] * self.spread * (1 + 1e-9) + 1
        near = middle - reach <= (middle + reach).min(1, keepdims=True)
        nearest, open_rows = near.argmax(1), np.flatnonzero(near.sum(1) > 1)
        for at in range(0, len(open_rows), 1024):
            some = open_rows[at:at + 1024]
            row, centroid = np.nonzero(near[some])
            distances = np.full((len(some), len(self.centroids)), np.iinfo(np.int64).max)
            distances[row, centroid] = ((vectors[some[row]] - self.centroids[centroid]) ** 2).sum(1)
            nearest[some] = distances.argmin(1)
        return nearest


def _columns(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cells, distance from their middles and full vectors of a stored batch."""
    cells, rest, vectors = (batch.column(n) for n in ("cells", "rest", "x"))
    return cells.flatten().to_numpy().astype(np.uint8).reshape(-1, size), rest.to_numpy(), vectors.flatten().to_numpy().astype(np.int64).reshape(-1, size)


def _store(vectors: DataFrame, size: int, scale: float, bits: int, id_col: str, vector_col: str) -> tuple[DataFrame, Cells]:
    """Usable vectors as whole numbers, with their cells."""
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v")).where(F.size("v") == size)
    fits = F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c * scale) < LARGEST))
    rows = rows.where(fits).select("vec_id", F.transform("v", lambda c: F.floor(c * scale).cast("int")).alias("x"))
    moments = rows.agg(F.array(*[F.avg(F.col("x")[i]) for i in range(size)]), F.array(*[F.stddev_pop(F.col("x")[i]) for i in range(size)])).first()
    cells = Cells(*(np.array([v or 0.0 for v in m]) for m in moments), bits)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, rest = cells.place(batch.column(1).flatten().to_numpy().astype(np.int64).reshape(-1, size))
            yield pa.record_batch([*batch.columns, pa.array(list(found.astype(np.int16)), pa.list_(pa.int16())), pa.array(rest)], ["vec_id", "x", "cells", "rest"])

    return cut_lineage(rows.mapInArrow(place, "vec_id long, x array<int>, cells array<short>, rest double"), "vector-cells"), cells


def _moved(rows: DataFrame, nearest: Nearest) -> np.ndarray:
    """The centroids after one round: the mean of each one's vectors, rounded down; one without vectors stays."""
    k, size = nearest.centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = np.zeros(k, np.int64), np.zeros((k, size), np.int64)
        for batch in batches:
            cells, rest, vectors = _columns(batch, size)
            cluster = nearest.find(cells, rest, vectors)
            n += np.bincount(cluster, minlength=k)
            np.add.at(sums, cluster, vectors)
        used = np.flatnonzero(n)
        yield pa.record_batch([pa.array(used), pa.array(n[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))], ["cluster", "n", "sums"])

    parts = rows.select("cells", "rest", "x").mapInArrow(add, "cluster long, n long, sums array<long>")
    totals = parts.select("cluster", "n", F.posexplode("sums").alias("i", "part")).groupBy("cluster", "i").agg(F.sum("n").alias("n"), F.sum(F.col("part").cast("decimal(38,0)")).alias("total"))
    centroids = nearest.centroids.copy()
    for r in totals.collect():  # one row per centroid and dimension
        centroids[r.cluster, r.i] = int(r.total) // r.n
    return centroids


def cluster(vectors: DataFrame, k: int = 40, rounds: int = 5, size: int = 64, scale: float = 256, bits: int = 6, seed: int = 2,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Assigns every vector to one of `k` centroids that `rounds` rounds of averaging have placed.

    Components become whole numbers, `floor(scale * x)`. The first centroids are
    the `k` vectors whose ids have the smallest SHA-256 digests of `seed:id`. After
    the last round vectors are assigned once more. Equally near centroids: the
    one with the smaller number.

    Returns per vector `vec_id`, `cluster`, `distance` (squared), `cluster_inertia`
    and `inertia` (distances summed over its cluster and over all, null beyond 64
    bits) and `centroid`, the cluster's final components. Vectors that are null, of
    another `size`, with null or non-finite components or with components beyond
    `LARGEST` are left out. With fewer than `k` vectors each starts as a centroid.
    Equal vectors and equal ids are kept apart; vectors without an id come last
    as first centroids.
    """
    spark = vectors.sparkSession
    rows, cells = _store(vectors, size, scale, bits, id_col, vector_col)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = rows.select("x").orderBy(digest.asc_nulls_last(), "x").limit(k).collect()
    empty = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"
    if not first:
        return spark.createDataFrame([], empty)
    nearest = Nearest(cells, np.array([r.x for r in first], np.int64))
    for _ in range(rounds):
        nearest = Nearest(cells, _moved(rows, nearest))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, rest, x = _columns(batch, size)
            number = nearest.find(found, rest, x)
            yield pa.record_batch([batch.column(0), pa.array(number.astype(np.int32)), pa.array(((x - nearest.centroids[number]) ** 2).sum(1))], ["vec_id", "cluster", "distance"])

    assigned = cut_lineage(rows.select("vec_id", "cells", "rest", "x").mapInArrow(assign, "vec_id long, cluster int, distance long"), "vector-clusters")
    sums = {r.cluster: int(r.total) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    inertia = [v if v < 1 << 63 else None for v in (*sums.values(), sum(sums.values()))]
    final = [(c, i, inertia[-1], nearest.centroids[c].tolist()) for c, i in zip(sums, inertia)]
    final = spark.createDataFrame(final, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(final), "cluster").select(*[c.split()[0] for c in empty.split(", ")])  # at most `k` rows
