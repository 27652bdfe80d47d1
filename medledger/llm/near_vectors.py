"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated by random signs and fast Hadamard transforms; its bucket is
the axis it then lies closest to. Several rotations make a table, and every
vector also enters the buckets it nearly fell into. Vectors that share a bucket
are compared by matrix products in double precision. A pair that shares several
buckets is counted only in the first of them, so link counts come out right
without listing pairs. Large buckets are cut into blocks, and every two blocks
meet in a task of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medledger.llm.components import components
from medledger.session import cut_lineage


def rotate(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Applies three rounds of random signs and a fast Hadamard transform to each row."""
    for s in signs:
        x = x * s
        half = 1
        while half < x.shape[1]:
            y = x.reshape(len(x), -1, 2, half)
            x = np.stack((y[:, :, 0] + y[:, :, 1], y[:, :, 0] - y[:, :, 1]), 2).reshape(x.shape)
            half *= 2
        x = x / np.sqrt(x.shape[1])
    return x


def buckets(x: np.ndarray, tables: int, hashes: int, probes: int, seed: int) -> np.ndarray:
    """The sorted bucket numbers of each row, `probes` for each table.

    The first is that of the closest axes. Each other one replaces the axis
    that was the narrowest choice by its runner-up.
    """
    width = 1 << max(1, int(x.shape[1] - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    random, out = np.random.default_rng(seed), []
    for table in range(tables):
        best, second, gap = [], [], []
        for _ in range(hashes):
            y = rotate(x, random.choice([-1.0, 1.0], (3, width)))
            size = np.abs(y)
            order = np.argpartition(size, -2, axis=1)[:, -2:]
            top = np.take_along_axis(size, order, 1)
            order = np.where((top[:, :1] > top[:, 1:]), order[:, ::-1], order)  # runner-up, closest
            axis = order * 2 + (np.take_along_axis(y, order, 1) < 0)
            best.append(axis[:, 1])
            second.append(axis[:, 0])
            gap.append(np.abs(top[:, 0] - top[:, 1]))
        narrow = np.argsort(np.array(gap), axis=0)
        for probe in range(probes):
            code = np.full(len(x), table)
            for h in range(hashes):
                other = (narrow[probe - 1] == h) if probe else np.zeros(len(x), bool)
                code = code * 2 * width + np.where(other, second[h], best[h])
            out.append(code)
    return np.sort(np.array(out).T, axis=1)


def _spanning(links: np.ndarray) -> np.ndarray:
    """The smallest row reachable from each row of a symmetric boolean matrix."""
    label = np.arange(len(links))
    while True:
        lower = np.minimum(label, np.where(links, label[None, :], len(links)).min(1, initial=len(links)))
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def _unit(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length, scaled to length 1 in double precision."""
    x = np.stack(vectors.to_numpy()).astype(float)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _compare(rows: pd.DataFrame, left: int, right: int, bucket: int, cosine: float, tables: int) -> pd.DataFrame:
    """Links among the rows of a bucket's blocks `left` and `right`: per vector the new links, and a link to its local group."""
    rows = rows.sort_values("node", ignore_index=True)
    x, codes = _unit(rows["v"]), np.stack(rows["buckets"].to_numpy())
    earlier = np.where(codes < bucket, codes, -1).reshape(len(rows), tables, -1)
    near = x @ x.T >= cosine
    np.fill_diagonal(near, False)
    if left != right:
        near &= rows["block"].to_numpy()[:, None] != rows["block"].to_numpy()[None, :]
    a, b = np.nonzero(near)
    new = np.ones(len(a), bool)
    for at in range(0, len(a), 1 << 14):  # is this the first bucket that both have?
        part = slice(at, at + (1 << 14))
        u, v = earlier[a[part], :, :, None], earlier[b[part], :, None, :]
        new[part] = ~((u == v) & (u >= 0)).any((1, 2, 3))
    links = np.bincount(a[new], rows["copies"].to_numpy()[b[new]], len(rows)).astype(np.int64)
    nodes = rows["node"].to_numpy()
    out = pd.DataFrame({"node": nodes, "other": nodes[_spanning(near)], "links": links})
    return out[(out["links"] > 0) | (out["node"] != out["other"])]


def link(vectors: DataFrame, cosine: float = 0.9, tables: int = 8, hashes: int = 2, probes: int = 3, block_rows: int = 1024, seed: int = 11,
         id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Links vectors whose cosine, in double precision, is at least `cosine`.

    Returns one row per row of `vectors`: `vec_id`, `n_links` (other vectors
    linked directly), `component_id` (the smallest id reachable by links) and
    `kept` (that id is its own). Vectors that are null, empty, zero or have a
    null or non-finite component link with nothing, and so do vectors of
    different length. Equal vectors are linked and compared with others once.
    Rows without an id link with nothing. A pair is missed only if it shares no
    bucket in any table; no pair below `cosine` is linked. `hashes` should grow
    with the logarithm of the number of distinct vectors.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("v"))
    kind = "array<float>" if rows.schema["v"].dataType.simpleString() == "array<float>" else "array<double>"
    element = pa.list_(pa.float32() if kind == "array<float>" else pa.float64())
    rows = rows.withColumn("v", F.col("v").cast(kind))
    finite = F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = F.coalesce(finite & F.exists("v", lambda c: c != 0) & F.col("vec_id").isNotNull(), F.lit(False))
    rows = cut_lineage(rows.withColumn("key", F.when(usable, F.sha2(F.to_json("v").cast("binary"), 256))), "vectors")
    distinct = rows.where("key is not null").groupBy("key").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("v").alias("v"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frame = batch.to_pandas()
            for size, part in frame.groupby(frame["v"].map(len)):
                # vectors of different length never share a bucket
                codes = buckets(_unit(part["v"]), tables, hashes, probes, seed) * 65536 + size
                yield pa.record_batch([pa.array(part["node"]), pa.array(part["copies"]), pa.array(part["v"], element), pa.array(list(codes))], ["node", "copies", "v", "buckets"])

    entries = cut_lineage(distinct.select("node", "copies", "v").mapInArrow(hashed, f"node long, copies long, v {kind}, buckets array<long>"), "vector-buckets")
    placed = entries.select("node", F.explode("buckets").alias("bucket"))
    blocks = placed.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("n_blocks"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    own = F.pmod(F.xxhash64("node"), F.col("n_blocks"))
    met = (placed.join(blocks, "bucket").withColumn("block", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)))
           .select("bucket", "node", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")))

    def compare(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        return _compare(frame, int(key[1]), int(key[2]), int(key[0]), cosine, tables)

    found = cut_lineage(met.join(entries, "node").groupBy("bucket", "i", "j").applyInPandas(compare, "node long, other long, links long"), "vector-links")
    groups = components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    linked = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = distinct.select("key", "node", "copies").join(linked, "node", "left").join(groups, "node", "left")
    component = F.coalesce("component", "node", "vec_id")
    return (rows.join(known, "key", "left")
            .select("vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"), component.alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
