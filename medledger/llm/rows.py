"""Numbers that tell the rows of a table apart where its ids do not."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medledger.session import cut_lineage

ROW = "__row"


def numbered(docs: DataFrame, last: bool = False, id_col: str = "doc_id") -> DataFrame:
    """`docs` with a number in column `ROW` that no two rows share, so that a decision reaches its own row only.

    It is the id where no other row has the same. Rows without an id, or with a
    repeated one, get new numbers below all ids, or above them if `last`.
    """
    own = F.col(id_col).cast("long")
    ids = docs.select(own.alias("__id")).where("__id is not null")
    repeated = cut_lineage(ids.groupBy("__id").agg(F.count(F.lit(1)).alias("__n")).where("__n > 1").select("__id"), "repeated-ids")
    low, high = ids.agg(F.min("__id"), F.max("__id")).first()
    new = F.monotonically_increasing_id() + 1
    new = F.lit(max(high or 0, 0)) + new if last else F.lit(min(low or 0, 0)) - new
    same = own == F.col("__id")
    others = docs.where(F.col(id_col).isNull()).unionByName(docs.join(repeated, same, "left_semi"))
    others = cut_lineage(others.withColumn(ROW, new), "numbered-rows")  # the numbers must not change when read again
    return docs.where(F.col(id_col).isNotNull()).join(repeated, same, "left_anti").withColumn(ROW, own).unionByName(others)
