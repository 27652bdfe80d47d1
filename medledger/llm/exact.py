"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table with one row per distinct text, bucketed and
sorted by digest. New data is reduced to one row per digest, checked against
the index by a sort-merge anti-join that reads the index in place, and
appended. Only digests are shuffled, never texts.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.session import cut_lineage, new_folder


def text_digest(text: Column) -> Column:
    """SHA-256 of the text after lower-casing A-Z only; null counts as empty."""
    folded = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.unhex(F.sha2(folded, 256))


class DigestIndex:
    """The texts seen so far: (`digest`, `keep_id`), in `buckets` buckets under `path`.

    Opening an existing path continues its index; `buckets` must then be the
    number it was made with. Choose it so that a bucket of the full index is
    about 256 MB. Without a path the index starts empty in the shared work
    folder.
    """

    def __init__(self, spark: SparkSession, path: str | None = None, buckets: int = 64):
        self.spark, self.buckets, self.path = spark, buckets, path or new_folder(spark, "digest-index")
        self.name = f"digest_index_{uuid.uuid4().hex}"
        place = self.path.replace("'", "\\'")
        spark.sql(f"CREATE TABLE {self.name} (digest BINARY, keep_id BIGINT) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{place}'")

    def table(self) -> DataFrame:
        return self.spark.table(self.name).hint("merge")

    def append(self, rows: DataFrame) -> None:
        rows.select("digest", "keep_id").repartition(self.buckets, "digest").write.insertInto(self.name)


def deduplicate(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which rows of `docs` stay, after adding their texts to `index`.

    Returns one row per input row: `doc_id`, `keep_id` (the id that stays for
    this text), `group_size` (rows of `docs` with this text), `kept`, `digest`.
    Of equal texts new to the index, the row with the largest id stays. A text
    that the index already holds keeps the id recorded there, so running a
    batch again gives the same decisions. Null and empty texts are equal. A
    row without an id is kept only if no row with its text has one; rows that
    repeat an id and its text share the decision. An empty table gives no rows.
    """
    rows = cut_lineage(docs.select(F.col(id_col).cast("long").alias("doc_id"), text_digest(F.col(text_col)).alias("digest")), "digests")
    texts = rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    index.append(texts.join(index.table(), "digest", "left_anti"))
    known = texts.select("digest", "group_size").join(index.table(), "digest")
    return rows.join(known, "digest").select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")
