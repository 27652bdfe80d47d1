"""Removing repeated lines, near copies included.

Lines are compared in lower case with single spaces. Pairs to compare by edit
distance are found in two ways. If the longer line has at most `SHORT`
characters, it is cut into one piece more than the edits allowed. One piece
then survives in the other line, shifted by no more characters than there are
edits before it, so a join on pieces finds every such pair. Longer lines get a
SimHash of their words: 252 bits, cut into 20 blocks of 12. Two lines are
compared if any two blocks agree. One changed word hardly moves the fingerprint
of a long line, but flips many bits of a short one's. Of every connected group of
lines, the first occurrence stays. All steps are built-in DataFrame operations.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.llm.components import similar_groups
from medledger.llm.rows import ROW, numbered
from medledger.session import cut_lineage

#: Three 21-bit counters in a long.
_LANES, _LANE_BITS = 1 | 1 << 21 | 1 << 42, 21
#: Lines of more words have no fingerprint and are all candidates of each other.
_MOST_WORDS = 1 << 20
_HASHES, _BLOCK_BITS = 4, 12
#: Characters of the longest line that is cut into pieces. The places to look for them grow with the square of the edits.
SHORT = 130


def _occurrences(docs: DataFrame) -> DataFrame:
    """(`doc_id`, `place`, `line`, `node`) of every line that is not blank."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    lines = lines.withColumn("line", F.lower(F.trim(F.regexp_replace("line", r"\s+", " ")))).where("line <> ''")
    return lines.withColumn("node", F.unhex(F.md5("line")))


def _fingerprints(lines: DataFrame) -> DataFrame:
    """The SimHash of each distinct line: `node`, `n` (characters) and the longs `f0` to `f3` of 63 bits.

    A bit is set if most words of the line have it in their hash. A sum over
    masked hashes counts three bits at once. Copies of a line are merged before
    the shuffle, and the words of a line are counted where it then lies.
    """
    texts = lines.groupBy("node").agg(F.max("line").alias("line"))
    words = texts.select("node", F.length("line").alias("n"), F.explode(F.split("line", " ")).alias("word"))
    words = words.select("node", "n", *[F.xxhash64(F.lit(i), "word").alias(f"h{i}") for i in range(_HASHES)])
    counts = words.groupBy("node", "n").agg(F.count(F.lit(1)).alias("words"), *[
        F.try_sum(F.shiftrightunsigned(f"h{i}", shift).bitwiseAND(F.lit(_LANES))).alias(f"h{i}_{shift}") for i in range(_HASHES) for shift in range(_LANE_BITS)])
    # Lifts a counter's top bit exactly if the count exceeds half the words.
    lift = (F.lit((1 << 20) - 1) - F.shiftright("words", 1)) * F.lit(_LANES)

    def bits(i: int) -> Column:
        tops = [F.shiftrightunsigned((F.col(f"h{i}_{shift}") + lift).bitwiseAND(F.lit(_LANES << 20)), shift) for shift in range(_LANE_BITS)]
        return F.when(F.col("words") < _MOST_WORDS, reduce(Column.bitwiseOR, tops)).otherwise(F.lit(0)).alias(f"f{i}")

    return counts.select("node", "n", *[bits(i) for i in range(_HASHES)])


def _block_pairs() -> Column:
    """A token for every two blocks of the fingerprint."""
    blocks = [F.shiftrightunsigned(f"f{i}", at).bitwiseAND(F.lit((1 << _BLOCK_BITS) - 1)) for i in range(_HASHES) for at in range(0, 60, _BLOCK_BITS)]
    return F.array(*[F.lit(i << 2 * _BLOCK_BITS) + F.shiftleft(a, _BLOCK_BITS) + b for i, (a, b) in enumerate(combinations(blocks, 2))])


def _slack(n: Column, m: Column, percent: int) -> Column:
    """The edits allowed between lines of `n` and `m` characters."""
    return F.floor(F.greatest(n, m) * (100 - percent) / 100).cast("int")


def _cuts(spark: SparkSession, percent: int) -> DataFrame:
    """Where a line of `n` characters may hold a piece of a similar line that is as long or longer.

    `cuts` has `start` and `width` of each such part, `at`, the piece's place in
    the longer line, and `own`, whether the line has a piece of its own there.
    With the pieces numbered from 0, the first piece i such that it and those
    before it hold at most i edits is intact, has i edits before it and at most
    slack - i after it. That bounds its shift from both ends.
    """
    m, n, i, edits = F.col("m"), F.col("n"), F.col("i"), F.col("edits")
    pieces = spark.range(1, SHORT + 1, numPartitions=1).select(F.col("id").cast("int").alias("m")).withColumn("edits", _slack(m, m, percent)).where("edits > 0")
    pieces = pieces.withColumn("width", F.floor(m / (edits + 1)).cast("int")).withColumn("i", F.explode(F.sequence(F.lit(0), edits)))
    pieces = pieces.withColumn("n", F.explode(F.sequence(F.greatest(m - edits, F.lit(1)), m)))
    shifts = pieces.groupBy("n", "width", "i").agg(F.min(F.greatest(-i, n - m - edits + i)).alias("low"), F.max(F.least(i, n - m + edits - i)).alias("high"), F.max(n == m).alias("own"))
    parts = shifts.withColumn("shift", F.explode(F.sequence("low", "high"))).withColumn("at", i * F.col("width")).withColumn("start", F.col("at") + F.col("shift"))
    parts = parts.where("start >= 0 and start + width <= n").withColumn("own", F.col("own") & (F.col("shift") == 0))
    return parts.groupBy("n").agg(F.collect_list(F.struct("at", "start", "width", "own")).alias("cuts"))


def _pieces(lines: DataFrame, percent: int) -> DataFrame:
    """(`token`, `node`, `n`, `own`) for every part of a short line that can be a piece of a similar one."""
    texts = lines.where(F.length("line") <= SHORT).groupBy("node").agg(F.max("line").alias("line"))
    texts = cut_lineage(texts.withColumn("n", F.length("line")), "line-short")
    parts = texts.join(F.broadcast(_cuts(lines.sparkSession, percent)), "n")
    tokens = F.transform("cuts", lambda c: F.struct(F.xxhash64(c["at"], F.substr("line", c["start"] + 1, c["width"])).alias("token"), c["own"].alias("own")))
    return parts.select("node", "n", F.explode(tokens).alias("t")).select("t.token", "node", "n", "t.own")


def remove_repeated_lines(docs: DataFrame, percent: int = 90, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keeps one occurrence of every group of equal or similar lines.

    Lines are similar if the edit distance is at most 100 - `percent` percent of
    the longer one. Of a group, the line with the smallest document id, and then
    the first in the document, stays as it is. Blank lines always stay. Returns
    one row per row of `docs`: `doc_id`, `n_lines`, `n_removed` and `text`. A
    null text counts as empty. Rows that share or lack an id count each on its
    own, after all others.

    Equal lines are always found, and so are similar ones of at most `SHORT`
    characters. A pair with a longer line is missed if no two blocks of their
    fingerprints agree: about one pair in eight among lines of up to 200 characters
    with several changed words, and fewer among longer ones.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    docs = numbered(docs, last=True, id_col="id").withColumnRenamed(ROW, "doc_id")
    lines = _occurrences(docs)
    # Lines that can be similar to one of more than SHORT characters.
    long = lines.where(F.length("line") >= SHORT + 1 - _slack(F.lit(SHORT + 1), F.lit(0), percent))
    prints = cut_lineage(_fingerprints(long), "line-fingerprints")
    blocks = prints.select(F.explode(_block_pairs()).alias("token"), "node", "n", F.lit(True).alias("own"))
    postings = blocks.unionByName(_pieces(lines, percent))
    shared = postings.groupBy("token").agg(F.count(F.lit(1)).alias("sets"), F.max("own").alias("own")).where("sets > 1 and own").select("token", "sets")
    postings = cut_lineage(postings.drop("own").join(shared, "token"), "line-tokens")
    texts = cut_lineage(lines.select("node", "line").join(postings.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"]), "line-texts")

    def linked(pairs: DataFrame) -> DataFrame:
        both = pairs.join(texts.select(F.col("node").alias("a"), F.col("line").alias("s")), "a").join(texts.select(F.col("node").alias("b"), F.col("line").alias("t")), "b")
        both = both.withColumn("slack", _slack(F.length("s"), F.length("t"), percent))
        return cut_lineage(both.where("levenshtein(s, t, slack) >= 0").select("a", "b"), "line-links")

    groups = similar_groups(postings, lambda n, m: F.abs(n - m) <= _slack(n, m, percent), linked)
    places = lines.select("doc_id", "place", "node").join(groups, "node", "left").select("doc_id", "place", F.coalesce("component", "node").alias("group"))
    places = cut_lineage(places, "line-places")
    first = places.groupBy("group").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    removed = places.join(first, "group").where(F.struct("doc_id", "place") != F.col("first")).groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    split = F.split("text", "\n")
    rows = docs.join(removed, "doc_id", "left")
    kept = F.when(F.col("places").isNull(), F.col("text")).otherwise(F.array_join(F.filter(split, lambda line, i: ~F.array_contains("places", i)), "\n"))
    return rows.select(F.col("id").alias("doc_id"), F.size(split).cast("long").alias("n_lines"), F.when(F.col("places").isNull(), 0).otherwise(F.size("places")).cast("long").alias("n_removed"), kept.alias("text"))
