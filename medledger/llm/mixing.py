"""Mixing sources to target weights with exact word budgets.

Every document gets a random key from a hash of its id. Within a source the
keys are cut into equal ranges, ranges are sorted side by side, and running
word counts per range add up to a distributed prefix sum. A source's budget
then cuts that order at an exact word: whole epochs first, then the documents
before the cut. All steps are built-in DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medledger.llm.words import WORD
from medledger.session import cut_lineage


def _budgets(sources: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Adds `target` to (`source_key`, `source_size`), one row per source.

    Weights repeat over the sources in code point order. A source stops at
    `most` times its size and the others take up the excess by weight, which
    ends with a common level: every target is the smaller of the cap and
    level x weight. With sources in the order in which they fill up, the level
    is the largest of the levels reached if all earlier ones are full.
    """
    w = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(Window.orderBy("source_key")) - 1) % len(weights) + 1)
    sources = sources.withColumn("weight", w).withColumn("cap", F.col("source_size") * F.lit(float(most)))
    order = Window.orderBy(F.col("cap") / F.col("weight"), "source_key")
    earlier, all_rows = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(all_rows) * F.lit(float(share)) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    later = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (sources.withColumn("reached", left / later).withColumn("level", F.max("reached").over(all_rows))
            .select("source_key", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target")))


def mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 1,
        ranges: int = 1024, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How many words the mix takes of each document.

    Sources in code point order, null last, get `weights` in turn and share
    `share` times the words of all documents; none gets more than `most` times
    its own words. Returns one row per document: `doc_id`, `source`, `size`
    (words; null and empty texts have none), `source_size`, `target` (its
    source's budget) and `taken`: `size` for each epoch that takes the document
    whole, and less for the one document where the budget ends. Equal inputs
    and seeds give equal mixes. Rows that share an id are neighbours in the
    random order. `ranges` bounds a sort to 1/ranges of a source. Only the
    table of budgets, one row per source, is sorted in one task.
    """
    source = F.col(source_col).cast("string")
    rows = cut_lineage(docs.select(
        F.col(id_col).alias("doc_id"), source.alias("source"), F.coalesce(F.concat(F.lit("="), source), F.lit("~")).alias("source_key"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col)).alias("key"),
    ).withColumn("range", F.shiftright(F.shiftrightunsigned("key", 44) * ranges, 20)), "mixing")
    parts = rows.groupBy("source_key", "range").agg(F.sum("size").alias("words"))
    budgets = _budgets(parts.groupBy("source_key").agg(F.sum("words").alias("source_size")), weights, share, most)
    earlier = Window.partitionBy("source_key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("source_key", "range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start")).join(budgets, "source_key")
    inside = Window.partitionBy("source_key", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.col("start") + F.sum("size").over(inside) - F.col("size")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    rest = F.round(F.col("target") - epochs * F.col("source_size")).cast("long")
    cut = F.greatest(F.lit(0), F.least(F.col("size"), rest - before))
    return rows.join(starts, ["source_key", "range"]).select("doc_id", "source", "size", "source_size", "target", (epochs * F.col("size") + cut).cast("long").alias("taken"))


def first_words(text: Column, n: Column) -> Column:
    """The first `n` words of a text, joined by single spaces."""
    return F.array_join(F.slice(F.regexp_extract_all(text, F.lit(f"({WORD})"), F.lit(1)), F.lit(1), n.cast("int")), " ")


def draw(docs: DataFrame, mixed: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The mixed corpus: each row of `docs` as often as `mixed` takes it, with the columns of `docs`.

    The document where a source's budget ends is cut at that word in its last
    copy. Documents of which nothing is taken, rows without an id among those
    that have no words, and ids that `mixed` lacks are left out.
    """
    taken = mixed.groupBy(F.col("doc_id").alias("__id")).agg(F.max("taken").alias("__taken"), F.max("size").alias("__size")).where("__taken > 0")
    copies = F.sequence(F.lit(1), F.ceil(F.col("__taken") / F.col("__size")))
    rows = docs.join(taken, docs[id_col].eqNullSafe(F.col("__id"))).withColumn("__copy", F.explode(copies))
    left = F.col("__taken") - (F.col("__copy") - 1) * F.col("__size")
    text = F.when(left < F.col("__size"), first_words(F.col(text_col), left)).otherwise(F.col(text_col))
    return rows.select(*[text.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns])
