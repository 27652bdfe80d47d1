"""Exact distribution of document lengths in tokens.

Documents are encoded where they lie and reduced to a histogram of their
lengths. Running sums from the long end of the histogram then answer, for any
context limit, how many documents exceed it, how many tokens they hold and how
many tokens remain after truncation, without encoding anything again.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medledger.session import cut_lineage

#: How the vocabulary's texts were split before its merges were learned.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BLOCK = 1024


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_lengths(docs: DataFrame, vocabulary: str | None = None, text_col: str = "text") -> DataFrame:
    """`n_tokens` of each text, one row per row of `docs`; null counts as empty.

    `vocabulary` is a file of base64 byte strings with their ranks, read by the
    driver and sent to the executors (under 2 MB).
    """
    with open(vocabulary or default_vocabulary(), "rb") as f:
        lines = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines.value.splitlines())}
        encoding = tiktoken.Encoding("lengths", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        for batch in batches:
            counts = [len(encoding.encode_ordinary(t.as_py() or "")) for t in batch.column(0)]
            yield pa.record_batch([pa.array(counts, pa.int64())], ["n_tokens"])

    return docs.select(F.col(text_col).cast("string")).mapInArrow(encode, "n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per distinct length, with what a context limit of that length would mean.

    From `n_tokens` rows: `context_limit`, `n_docs` (of exactly this length),
    `docs_over` and `tokens_over` (longer documents and their tokens),
    `share_within` (the quantile of this length: documents not longer),
    `total_tokens` (of all documents) and `truncated_tokens` (what remains if
    every document is cut to the limit). Limits between two rows follow from
    the row below, see `at_limits`. No rows give no rows.

    The sums run inside blocks of 1,024 lengths; only one row per block is
    summed in a single task.
    """
    # Stored, since it is read twice and would otherwise be encoded twice.
    counts = cut_lineage(lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n_docs")), "token-lengths")
    counts = counts.withColumn("block", F.floor(F.col("n_tokens") / _BLOCK))
    blocks = counts.groupBy("block").agg(F.sum("n_docs").alias("d"), F.sum(F.col("n_docs") * F.col("n_tokens")).alias("t"))
    above = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = blocks.select("block", *[F.coalesce(F.sum(c).over(above), F.lit(0)).alias(f"{c}_above") for c in "dt"],
                            F.sum("d").over(everything).alias("docs"), F.sum("t").over(everything).alias("total_tokens"))
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    docs_over = F.col("d_above") + F.coalesce(F.sum("n_docs").over(longer), F.lit(0))
    tokens_over = F.col("t_above") + F.coalesce(F.sum(F.col("n_docs") * F.col("n_tokens")).over(longer), F.lit(0))
    return (counts.join(offsets, "block")
            .select(F.col("n_tokens").alias("context_limit"), "n_docs", docs_over.alias("docs_over"), tokens_over.alias("tokens_over"), "docs", "total_tokens")
            .select("context_limit", "n_docs", "docs_over", "tokens_over", (1 - F.col("docs_over") / F.col("docs")).alias("share_within"), "total_tokens",
                    (F.col("total_tokens") - F.col("tokens_over") + F.col("docs_over") * F.col("context_limit")).alias("truncated_tokens")))


def at_limits(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """`docs_over` and `truncated_tokens` for each of `limits`, whether or not a document has that length."""
    rows = histogram.select(F.explode(F.array(*[F.lit(int(x)) for x in limits])).alias("wanted"), "context_limit", "n_docs")
    return rows.groupBy(F.col("wanted").alias("context_limit")).agg(
        F.sum(F.when(F.col("context_limit") > F.col("wanted"), F.col("n_docs")).otherwise(0)).alias("docs_over"),
        F.sum(F.col("n_docs") * F.least("context_limit", "wanted")).alias("truncated_tokens"))


def quantile(histogram: DataFrame, q: float) -> DataFrame:
    """The smallest length that at least a share `q` of the documents do not exceed, as one row."""
    return histogram.where(F.col("share_within") >= q).agg(F.min("context_limit").alias("n_tokens"))
