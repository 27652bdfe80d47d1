"""Prepares a corpus for training: from raw documents to token ids.

Each stage reads what the stage before it kept. `run` writes every stage's rows
as Parquet in the shared work folder, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.llm import exact, jobs, mixing, near_text, pieces, quality
from medledger.llm.rows import ROW, numbered
from medledger.session import cut_lineage


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of `numbered` documents whose number is not in the `doc_id` column of `dropped`."""
    gone = dropped.select(F.col("doc_id").alias("__gone"))
    return docs.join(gone, docs[ROW] == F.col("__gone"), "left_anti").drop(ROW)


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    docs = numbered(docs)
    return without(docs, quality.score(docs, jobs.read(spark, sf_dir, "labels"), id_col=ROW).where("predicted = 0"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops all but one of equal documents; one with an id of its own stays if there is any."""
    docs = numbered(docs)
    return without(docs, exact.deduplicate(docs, exact.DigestIndex(spark), id_col=ROW).where("not kept"))


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops all but the first document of each group of near copies; those without an id of their own come last."""
    docs = numbered(docs, last=True)
    return without(docs, near_text.near_duplicates(docs, id_col=ROW).where("doc_id <> component_id"))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and drops documents until every source has its share of words."""
    docs = numbered(docs)
    return mixing.draw(docs, mixing.mix(docs, id_col=ROW), id_col=ROW).drop(ROW)


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document of the mix, and whether they decode to its text."""
    rows = docs.select("doc_id", "source", F.coalesce("text", F.lit("")).alias("text"))
    encoded = cut_lineage(pieces.encode(rows), "corpus/pieces")  # so that no task runs two Python workers
    return pieces.decode(encoded).select("doc_id", "source", "pieces", (F.col("decoded") == F.col("text")).alias("restored"))


STAGES = [
    ("quality", good_documents),
    ("exact duplicates", distinct_documents),
    ("near duplicates", dissimilar_documents),
    ("mix", mixed_documents),
    ("encode", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the `documents` table of a folder and returns the encoded corpus."""
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), f"corpus/{name.replace(' ', '-')}")
    return docs
