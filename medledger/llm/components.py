"""Connected components of a link table, as DataFrame joins.

Alternates the large-star and small-star steps of Kiveris et al. (2014): each
step points the neighbours of a node at the smallest node it knows, which ends
with one star per component after about log(n) rounds. Every step is a grouped
minimum and an equi-join, so a node with very many links is pre-aggregated
before the shuffle and its join partition can be split. Links stay in tables;
only a row count and a checksum per round reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medledger.session import cut_lineage

#: Nodes of a token whose pairs are all listed.
FEW = 8


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Both directions of each link (`a`, `b`), each with the smallest neighbour `m` of `a`, or `a` itself."""
    both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a")


def components(links: DataFrame) -> DataFrame:
    """(`node`, `component`) for every node of `links` (`a`, `b`).

    `component` is the smallest node reachable. Links with a null end are
    ignored; repeated links and links from a node to itself do no harm, but a
    node that only links to itself is not returned. No links give no rows.
    """
    now = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    before = None
    while True:
        state = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        large = _towards_smallest(now).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
        now = cut_lineage(small.select("l.a", "l.b").where("a <> b").distinct(), "components")


def similar_groups(postings: DataFrame, fits: Callable[[Column, Column], Column], linked: Callable[[DataFrame], DataFrame],
                   reach: Callable[[Column, Column, Column, Column], Column] | None = None,
                   near: Callable[[Column, Column, Column, Column], Column] | None = None, stars: tuple[int, ...] = (1, 8)) -> DataFrame:
    """The `components` of all links between nodes that share a token, without comparing all pairs.

    `postings` has `token`, `node`, the node's size `n`, for `reach` the token's
    place `at` in the node, and for `near` a `sketch` of the node; `sets` is at least the
    number of the token's nodes. `fits` says whether
    two sizes allow a link, `near` how near two sizes and sketches are, below 0 if they
    allow none, and `linked` returns those of the pairs (`a`, `b`) that are links. Most tokens
    have `FEW` nodes at most: their pairs are listed once, and the tokens are not read again. In each
    of the first rounds, a few nodes of every other token are its `stars`, others each time, and
    a node is compared only with the nearest star or, in the first round, listed node, or else
    with the one that it shares most tokens with. The last round compares every
    two nodes that are not yet connected and share a token within `reach`, that is, early
    enough in both to be the first that two linked nodes share. A link inside a component
    would not change it, so none that matters is lost.
    """
    groups = None
    same = Window.partitionBy("token")

    def pairs_of(nodes: DataFrame, others: DataFrame, wanted: Column, first: bool) -> DataFrame:
        others = others.select("token", *[F.col(c).alias(f"other_{c}") for c in nodes.columns if c != "token"])
        wanted &= fits(F.col("n"), F.col("other_n"))
        if reach and first:
            wanted &= reach(F.col("n"), F.col("at"), F.col("other_n"), F.col("other_at"))
        score = near(F.col("n"), F.col("sketch"), F.col("other_n"), F.col("other_sketch")) if near else F.lit(0)
        return nodes.join(others, "token").where(wanted & (score >= 0)).groupBy("node", "other_node").agg(F.max(score).alias("near"), F.count(F.lit(1)).alias("shared"))

    few, many = (postings.where(c).drop("sets") for c in (F.col("sets") <= FEW, F.col("sets") > FEW))
    few = few.repartition("token")  # both sides of the join read this one shuffle
    listed = cut_lineage(pairs_of(few, few, F.col("node") < F.col("other_node"), True), "listed-pairs")
    for step, most in enumerate((*stars, None)):
        now = many.withColumn("group", F.col("node")) if groups is None else (
            many.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component"))
        now = now.withColumn("x", F.min("group").over(same)).withColumn("y", F.max("group").over(same)).where("x < y").drop("x", "y")
        other = now
        if most:
            other = now.withColumn("place", F.row_number().over(same.orderBy(F.xxhash64(F.lit(step), "node"), "node"))).where(F.col("place") <= most)
        pairs = pairs_of(now, other, F.col("group") != F.col("other_group") if most else F.col("group") < F.col("other_group"), not most)
        if groups is None:
            pairs = pairs.unionByName(listed).unionByName(listed.select(F.col("other_node").alias("node"), F.col("node").alias("other_node"), "near", "shared"))
        elif not most:
            ends = groups.select("node", F.col("component").alias("x")), groups.select(F.col("node").alias("other_node"), F.col("component").alias("y"))
            apart = listed.join(ends[0], "node", "left").join(ends[1], "other_node", "left").where(F.coalesce("x", "node") != F.coalesce("y", "other_node"))
            pairs = pairs.unionByName(apart.drop("x", "y"))
        if most:
            pairs = pairs.groupBy("node").agg(F.max(F.struct("near", "shared", "other_node")).alias("best")).select("node", "best.other_node")
        new = linked(pairs.select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b")).distinct())
        if groups is None:
            groups = components(new)
        elif not new.isEmpty():
            groups = components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionAll(new))
    return groups
