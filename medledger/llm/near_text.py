"""Near-duplicate documents: a Jaccard similarity join on word shingles.

Two sets with a Jaccard similarity of at least t share a token among the first
n - ceil(t n) + 1 tokens of each, whatever order all tokens are put in. So
a join on these prefix tokens finds all candidates, in an order that puts
frequent shingles last. No link is missed. Each set also has a sketch, a few
bits that bound from below in how many tokens two sets differ. It rules out most
candidates that are no links, and a longer sketch, which grows with the set, most of
the rest. The texts of the others are then fetched and compared in full; full sets
are never stored, as they are larger than the texts.

A join on tokens would emit all pairs of a large group of copies. Equal sets
are one node here, and nodes that share a token with many are first compared with few of
them only. Nodes so linked form components, and only pairs between different
components are compared after that, since a link inside one adds nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medledger.llm.components import similar_groups
from medledger.llm.words import mix, slices
from medledger.session import cut_lineage

COMMON_SHINGLES = 200_000
#: Ids of candidates that every executor may hold, some 100 MB; with more of them, the texts are shuffled.
BROADCAST_IDS = 2_000_000
#: Longs of a short sketch. It tells little about sets of some thousand tokens and more, which long sketches do.
SKETCH = 8
#: A long sketch has a long for at most so many tokens.
TOKENS_A_LONG = 32
#: Pairs of texts that are compared at a time.
COMPARED = 256


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields (first text, shingles, start of each text's set) for runs of texts; each set is sorted.

    Words are compared with A-Z in lower case. A text with fewer than `size`
    words has all its words as its one shingle; a text without words has none.
    """
    for at, _, words in slices(texts, fold=True):
        n = words.counts
        count = np.where(n > 0, np.maximum(n - size + 1, 1), 0)
        owner = np.repeat(np.arange(len(n)), count)
        start = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + words.first[:-1][owner]
        tokens = words.scanner()(start, np.minimum(start + size, words.first[1:][owner])).view(np.int64)
        order = np.lexsort((tokens, owner))
        tokens, owner = tokens[order], owner[order]
        new = np.ones(len(tokens), bool)
        new[1:] = (tokens[1:] != tokens[:-1]) | (owner[1:] != owner[:-1])
        yield at, tokens[new], np.searchsorted(owner[new], np.arange(len(n) + 1))


def _node(tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit name for each set, independent of the order of its tokens."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(tokens.view(np.uint64)), dtype=np.uint64)))
    return mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def _sketches(tokens: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A long sketch for each set, the number of its longs, and a short one of `SKETCH` longs.

    Every token flips one bit, so sets differ in at least as many tokens as bits. The
    longs are a power of two: half of them flipped by the other half are the sketch of
    half the length.
    """
    n = np.diff(first)
    longs = np.maximum(SKETCH, 1 << np.ceil(np.log2(np.maximum(n, 1) / TOKENS_A_LONG)).clip(0).astype(np.int64))
    ends = np.cumsum(longs)
    spread = mix(tokens.view(np.uint64) ^ np.uint64(SKETCH))
    place = (spread >> np.uint64(6)).view(np.int64) & np.repeat(longs - 1, n)
    sketches, short = np.zeros(int(longs.sum()), np.uint64), np.zeros(len(n) * SKETCH, np.uint64)
    np.bitwise_xor.at(sketches, np.repeat(ends - longs, n) + place, np.uint64(1) << (spread & np.uint64(63)))
    place = np.arange(len(sketches)) - np.repeat(ends - longs, longs)
    np.bitwise_xor.at(short, np.repeat(np.arange(len(n)) * SKETCH, longs) + place % SKETCH, sketches)
    return sketches.view(np.int64), longs, short.view(np.int64)


def _common(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens that at least three documents of a batch have, with their counts."""
    tokens, counts = np.unique(tokens, return_counts=True)
    return tokens[counts > 2], counts[counts > 2]


def _profiles(docs: DataFrame, size: int) -> DataFrame:
    """(`doc_id`, `node`, `n`, `sketch`, `long_sketch`) of every document; one row per batch also carries the batch's common shingles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            nodes, counts, sketches, all_tokens = [], [], [], []
            for _, tokens, first in shingle_sets(batch.column(1), size):
                nodes.append(_node(tokens, first))
                counts.append(np.diff(first))
                sketches.append(_sketches(tokens, first))
                all_tokens.append(tokens)
            common, seen = _common(np.concatenate(all_tokens))
            long, longs, short = (np.concatenate(x) for x in zip(*sketches))
            empty = [None] * (batch.num_rows - 1)
            yield pa.record_batch([batch.column(0), pa.array(np.concatenate(nodes)), pa.array(np.concatenate(counts)),
                                   pa.FixedSizeListArray.from_arrays(short, SKETCH).cast(pa.list_(pa.int64())),
                                   pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(longs))), pa.int32()), long),
                                   pa.array([common, *empty], pa.list_(pa.int64())), pa.array([seen, *empty], pa.list_(pa.int64()))],
                                  ["doc_id", "node", "n", "sketch", "long_sketch", "common", "seen"])

    return docs.mapInArrow(run, "doc_id long, node long, n long, sketch array<long>, long_sketch array<long>, common array<long>, seen array<long>")


def _most_common(profiles: DataFrame) -> np.ndarray:
    """The most frequent shingles of all documents, rarest first: `COMMON_SHINGLES` at most, so a few MB.

    They only decide the order of tokens, and with it the work, not the result.
    """
    pairs = profiles.where("common is not null").select(F.explode(F.arrays_zip("common", "seen")).alias("x"))
    top = pairs.groupBy(F.col("x.common").alias("token")).agg(F.sum("x.seen").alias("seen")).orderBy(F.desc("seen"), "token").limit(COMMON_SHINGLES)
    return top.select("token").toArrow()["token"].to_numpy()[::-1]


def _prefixes(docs: DataFrame, size: int, percent: int, common: np.ndarray) -> DataFrame:
    """The prefix tokens of every set: (`token`, `node`, `n`, `at`), with their places in the order.

    Equal sets in one batch of rows give them once, so that many copies don't crowd their tokens.
    """
    order = np.argsort(common)
    ranks = docs.sparkSession.sparkContext.broadcast((common[order], order + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, places = ranks.value
        for batch in batches:
            seen = np.zeros(0, np.int64)
            for _, tokens, first in shingle_sets(batch.column(0), size):
                nodes, n = _node(tokens, first), np.diff(first)
                fresh = np.zeros(len(nodes), bool)
                fresh[np.unique(nodes, return_index=True)[1]] = True
                fresh &= ~np.isin(nodes, seen)
                seen = np.concatenate((seen, nodes[fresh]))
                level = np.zeros(len(tokens), np.int64)
                if len(keys):
                    at = np.minimum(np.searchsorted(keys, tokens), len(keys) - 1)
                    level = np.where(keys[at] == tokens, places[at], 0)
                owner = np.repeat(np.arange(len(n)), n)
                tokens = tokens[np.lexsort((mix(tokens.view(np.uint64)), level, owner))]
                at = np.arange(len(tokens)) - first[:-1][owner]
                chosen = (at < (n - -(-percent * n // 100) + 1)[owner]) & fresh[owner]
                yield pa.record_batch([pa.array(tokens[chosen]), pa.array(nodes[owner[chosen]]), pa.array(n[owner[chosen]]), pa.array(at[chosen])], ["token", "node", "n", "at"])

    return docs.select("text").mapInArrow(run, "token long, node long, n long, at long")


def _named_texts(docs: DataFrame, size: int) -> DataFrame:
    """(`node`, `text`) of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, tokens, first in shingle_sets(batch.column(0), size):
                yield pa.record_batch([pa.array(_node(tokens, first)), batch.column(0).slice(at, len(first) - 1)], ["node", "text"])

    return docs.select("text").mapInArrow(run, "node long, text string")


def _similar(pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the pairs (`a`, `b`) whose texts `s` and `t` reach the similarity."""
    def sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        parts = [(tokens, np.diff(first)) for _, tokens, first in shingle_sets(texts, size)]
        tokens, n = (np.concatenate(x) for x in zip(*parts))
        return tokens, np.repeat(np.arange(len(n)), n), n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, COMPARED):
                part = batch.slice(at, COMPARED)
                (tokens, owner, n), (others, other_owner, m) = sets(part.column(2)), sets(part.column(3))
                tokens, owner = np.concatenate((tokens, others)), np.concatenate((owner, other_owner))
                order = np.lexsort((tokens, owner))
                tokens, owner = tokens[order], owner[order]
                both = (tokens[1:] == tokens[:-1]) & (owner[1:] == owner[:-1])
                shared = np.bincount(owner[1:][both], minlength=len(n))
                yield part.select([0, 1]).filter(pa.array(100 * shared >= percent * (n + m - shared)))

    return pairs.select("a", "b", "s", "t").mapInArrow(run, "a long, b long")


def _long_difference(s: Column, t: Column) -> Column:
    """The bits in which two long sketches differ, the longer one halved until it fits."""
    def half(x: Column) -> Column:
        return F.zip_with(F.slice(x, F.lit(1), F.size(x) / 2), F.slice(x, F.size(x) / 2 + 1, F.size(x) / 2), lambda a, b: a.bitwiseXOR(b))

    s, t = F.when(F.size(s) > F.size(t), half(s)).otherwise(s), F.when(F.size(t) > F.size(s), half(t)).otherwise(t)
    return F.aggregate(F.zip_with(s, t, lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda a, b: a + b)


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups documents whose shingle sets have a Jaccard similarity of at least `percent` / 100.

    Returns one row per row of `docs`: `doc_id`, `n_shingles` and
    `component_id`, the smallest id that links lead to, its own included. Texts
    that are null, empty or without words link with nothing. Rows without an
    id take part; their own `component_id` is null if no linked row has an id.
    An empty table gives no rows.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    profiles = cut_lineage(_profiles(docs, size), "shingle-profiles")
    postings = _prefixes(docs, size, percent, _most_common(profiles))

    def fits(n: Column, m: Column) -> Column:
        return F.least(n, m) * 100 >= F.greatest(n, m) * percent

    def reach(n: Column, i: Column, m: Column, j: Column) -> Column:
        # The first common token of similar sets leaves room for all others behind it, in both.
        return (100 + percent) * F.least(n - i, m - j) >= percent * (n + m)

    def spare(n: Column, m: Column, differ: Column) -> Column:
        # Similar sets differ in few tokens, and each of these changes one bit.
        return (100 - percent) * (n + m) - (100 + percent) * differ

    def near(n: Column, s: Column, m: Column, t: Column) -> Column:
        return spare(n, m, reduce(Column.__add__, [F.bit_count(s[i].bitwiseXOR(t[i])) for i in range(SKETCH)]))

    same = Window.partitionBy("token")  # one shuffle finds the tokens that different sets share
    extremes = [f(F.struct("node", "n", "at")).over(same).alias(c) for f, c in ((F.min, "x"), (F.max, "y"))]
    postings = postings.select("*", *extremes, F.count(F.lit(1)).over(same).alias("sets")).where("x.node < y.node")
    x, y = F.col("x"), F.col("y")  # the only two sets of many tokens, which rarely fit
    postings = postings.where((F.col("sets") > 2) | fits(x["n"], y["n"]) & reach(x["n"], x["at"], y["n"], y["at"]))
    sketches = profiles.select("node", "sketch").dropDuplicates(["node"])
    postings = cut_lineage(postings.drop("x", "y").distinct().join(sketches, "node"), "shingle-postings")

    def ends(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()

    def linked(pairs: DataFrame) -> DataFrame:
        pairs = cut_lineage(pairs, "shingle-pairs")
        compared = F.broadcast(ends(pairs)) if 2 * pairs.count() <= BROADCAST_IDS else ends(pairs)  # rather than shuffle all sketches
        sources = cut_lineage(profiles.join(compared, "node", "left_semi").select("node", "doc_id", "n", "long_sketch"), "shingle-sources")
        sketch = sources.select("node", F.struct("n", "long_sketch").alias("x")).dropDuplicates(["node"])
        both = pairs.join(sketch.withColumnsRenamed({"node": "a", "x": "s"}), "a").join(sketch.withColumnsRenamed({"node": "b", "x": "t"}), "b")
        s, t = F.col("s"), F.col("t")
        pairs = cut_lineage(both.where(spare(s["n"], t["n"], _long_difference(s["long_sketch"], t["long_sketch"])) >= 0).select("a", "b"), "shingle-pairs")
        ids = cut_lineage(sources.join(ends(pairs), "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("doc_id")), "shingle-sources")
        named = ids.select("doc_id").where("doc_id is not null")
        named = F.broadcast(named) if ids.count() <= BROADCAST_IDS else named
        # Sets that only rows without an id have can't be fetched by id, and rows may share an id: the text tells.
        found = _named_texts(docs.join(named, "doc_id", "left_semi").unionByName(docs.where("doc_id is null")), size)
        texts = found.join(ids, "node", "left_semi").dropDuplicates(["node"])
        both = pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("s")), "a").join(texts.select(F.col("node").alias("b"), F.col("text").alias("t")), "b")
        return cut_lineage(_similar(both, size, percent), "shingle-links")

    groups = similar_groups(postings, fits, linked, reach, near, stars=(1, 8, 8))
    rows = profiles.select("doc_id", F.col("n").alias("n_shingles"), "node").join(groups, "node", "left")
    rows = rows.withColumn("group", F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")))
    first = rows.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("first_id"))
    return rows.join(first, "group", "left").select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("component_id"))
