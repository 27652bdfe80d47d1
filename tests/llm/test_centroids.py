"""Clustering against a plain version that compares every vector with every centroid."""

import hashlib
import random

import duckdb
import pytest

from conftest import data
from medledger.llm import centroids, jobs


def plain(rows, k, rounds, size, scale=256):
    """Vector id to cluster and squared distance, and the final centroids, in Python's unbounded integers."""
    def usable(v):
        return v is not None and len(v) == size and all(x is not None and x == x and abs(x) < float("inf") for x in v)

    points = [(i, [int(scale * x // 1) for x in v]) for i, v in rows if usable(v)]
    middle = [v for _, v in sorted(points, key=lambda p: (hashlib.sha256(f"2:{p[0]}".encode()).hexdigest(), p[1]))[:k]]
    for left in range(rounds, -1, -1):
        found = [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(middle)) for _, v in points]
        for n in range(len(middle)) if left else ():
            mine = [v for (_, v), (_, m) in zip(points, found) if m == n]
            if mine:
                middle[n] = [sum(column) // len(mine) for column in zip(*mine)]
    return [(i, n, d, middle[n]) for (i, _), (d, n) in zip(points, found)]


@pytest.mark.parametrize("bits", [1, 4, 6])
def test_clusters_equal_full_comparison(spark, bits):
    r = random.Random(4)
    rows = [(i, [r.gauss(i % 5, 1.3) for _ in range(7)]) for i in range(400)]
    rows += [(400 + i, rows[0][1]) for i in range(50)] + [(450 + i, [float(i % 2)] * 7) for i in range(50)]  # copies and ties
    odd = [(600, None), (601, []), (602, [1.0] * 6), (603, [None] * 7), (604, [float("nan")] * 7), (605, [float("inf")] * 7), (606, [900.0] * 7)]
    df = spark.createDataFrame([(*x, 1, "clash") for x in rows + odd], "vec_id long, embedding array<float>, cluster int, x string").repartition(5)
    rounded = [tuple(x[:2]) for x in df.collect()]
    got = centroids.cluster(df, k=12, rounds=4, size=7, bits=bits).collect()
    want = plain(rounded, 12, 4, 7)
    assert sorted((x.vec_id, x.cluster, x.distance, x.centroid) for x in got) == sorted(want)
    assert {x.inertia for x in got} == {sum(x[2] for x in want)}
    assert all(x.cluster_inertia == sum(w[2] for w in want if w[1] == x.cluster) for x in got)


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (None, [5.0, 5.0])], "vec_id long, embedding array<double>")
    assert sorted(((x.vec_id, x.cluster, x.distance) for x in centroids.cluster(df, size=2).collect()), key=repr) == [(1, 0, 0), (2, 0, 0), (None, 2, 0)]
    assert centroids.cluster(df.limit(0), size=2).count() == 0


def test_stored_embeddings(spark):
    rows = duckdb.sql(f"select vec_id, embedding from '{data('odd')}/embeddings.parquet'").fetchall()
    want = {(i, n, d, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, n, d, c in plain(rows, 40, 5, 64)}
    assert {(x.vec_id, x.cluster, x.distance, x.centroid_sha256) for x in jobs.clustered_vectors(spark, data("odd")).collect()} == want
