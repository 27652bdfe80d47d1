"""Jobs between the relational database and the Parquet inventory.

Each takes a JDBC source or target; without one, a folder stands in for the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.operators.changes import MEDICINE_CHANGE_BATCH_SQL
from medledger.plans.change_jobs import apply_batch
from medledger.plans.common import run_version, store
from medledger.sources.jdbc import ParquetSource, ParquetTarget


def write_changes_to_database(spark: SparkSession, folder: str, target=None, now=None, out_root: str | None = None, run_id: str | None = None,
                              batch_folder: str | None = None) -> DataFrame:
    """Applies a medicine change batch and carries its result back into the database.

    The rows that differ and the audit rows are published first, then written to
    `target` in one transaction. A run restarted with its `run_id` takes the
    published rows and writes them only if the database has not got them yet.
    Returns the medicines that differ: `action` and the values after the batch.
    """
    s = store(spark, "database", out_root)
    version = run_version("write_changes_to_database", run_id)
    if s.published(version) is None:
        _, r = apply_batch(spark, folder, now, batch_folder=batch_folder)
        s.write(version, {"medicines": r.changed, "medicine_log": r.log_rows})
    changed = s.read(version, "medicines")
    target = target or ParquetTarget(spark, folder, f"{s.root}/stand-in")
    target.apply(version, {"medicines": changed}, {"medicine_log": s.read(version, "medicine_log")})
    return changed


def balanced_database_read(spark: SparkSession, folder: str, source=None, slices: int = 8) -> DataFrame:
    """Reads all orders in key slices of even size; first and last id and number of orders of every slice."""
    source = source or ParquetSource(folder)
    lasts = source.lasts(spark, "purchase_orders", "order_id", slices)
    orders = source.read(spark, "purchase_orders", slices)
    number = F.size(F.filter(F.array(*map(F.lit, lasts)) if lasts else F.array().cast("array<long>"), lambda last: last < F.col("order_id"))) + 1
    return (orders.groupBy(number.alias("slice"))
            .agg(F.min("order_id").alias("first_id"), F.max("order_id").alias("last_id"), F.count(F.lit(1)).alias("records")))


WRITE_CHANGES_TO_DATABASE_SQL = f"""
SELECT coalesce(a.medicine_id, b.medicine_id) AS medicine_id,
       CASE WHEN b.medicine_id IS NULL THEN 'INSERT' WHEN a.medicine_id IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS action,
       a.m_name, a.price, a.product_id
FROM ({MEDICINE_CHANGE_BATCH_SQL}) a FULL JOIN medicines b ON a.medicine_id = b.medicine_id
WHERE a.medicine_id IS NULL OR b.medicine_id IS NULL
   OR (a.m_name, a.price, a.product_id) IS DISTINCT FROM (b.m_name, b.price, b.product_id)
"""
