"""Runnable corpus jobs. Each takes `(spark, folder)`, where the folder holds `<table>.parquet` datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.llm import centroids, credentials, exact, fuzzy_lines, mixing, near_text, near_vectors, passages, pieces, quality, token_counts, warc
from medledger.session import new_folder


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages of 35 words or more that also occur elsewhere, as counts and a digest of the kept words."""
    rows = passages.remove_repeats(read(spark, folder, "documents"), window=35)
    return rows.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their five-word shingles."""
    return near_text.near_duplicates(read(spark, folder, "documents"), size=5, percent=75)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all pages as compressed WARC files and lists the records read back from them."""
    archive = new_folder(spark, "warc")
    records = warc.read_archives(warc.write_archives(read(spark, folder, "pages"), archive), archive)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """What every context limit means for the corpus: documents over it and tokens left after truncation."""
    return token_counts.length_histogram(token_counts.token_lengths(read(spark, folder, "documents")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones outside the held-out fifth."""
    return quality.score(read(spark, folder, "documents"), read(spark, folder, "labels"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of half as many words again takes of each document, with sources weighted 3, 1, 2 in turn."""
    return mixing.mix(read(spark, folder, "documents"), weights=(3, 1, 2), share=1.5, most=2.0)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings linked by a cosine of at least 0.9, with the groups that links form."""
    return near_vectors.link(read(spark, folder, "embeddings"), cosine=0.9)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without lines that already stand elsewhere in the same or nearly the same words."""
    return fuzzy_lines.remove_repeated_lines(read(spark, folder, "documents"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece ids, and whether decoding them gives back its text."""
    docs = read(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return pieces.decode(pieces.encode(docs)).select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", (F.col("decoded") == F.col("text")).alias("restored"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of every group of equal texts, A-Z and a-z being the same."""
    rows = exact.deduplicate(read(spark, folder, "documents"), exact.DigestIndex(spark))
    return rows.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings in 40 clusters, with how tight each cluster is and a digest of its centroid."""
    rows = centroids.cluster(read(spark, folder, "embeddings"), k=40, rounds=5)
    digest = F.sha2(F.array_join("centroid", ",").cast("binary"), 256)
    return rows.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets each document holds by known pattern, a digest of their places, and all places where secrets stand."""
    def places(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def known(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    rows = credentials.find(read(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"] != "tagged")
    return rows.select("doc_id", *map(known, credentials.KINDS[:3]), F.sha2(places(base).cast("binary"), 256).alias("base_sha256"), places("spans").alias("spans"))
