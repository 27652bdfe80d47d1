"""Jobs that publish a cleaned inventory and keep what they took out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.operators import cleaning
from medledger.plans.common import ids_given_out, run_version, store
from medledger.schema import TABLES
from medledger.sources import load_tables
from medledger.sources.inventory import publish

_RELATED = ("products", "medicines", "purchase_orders")


def remove_orphans(spark: SparkSession, folder: str, out_root: str | None = None, run_id: str | None = None) -> DataFrame:
    """Removes rows whose parent no longer exists, so that a database that enforces references takes the rest.

    Publishes the remaining tables, and the removed rows whole as
    `removed_<table>`. Returns each removed row with the absent parent behind it.
    """
    s = store(spark, "cleaned", out_root)
    version = run_version("remove_orphans", run_id)
    if s.published(version) is None:
        db = load_tables(spark, folder, ["drug_suppliers", "buyers", *_RELATED])
        traced = cleaning.trace_orphans(db)
        remaining = {t: df.where("missing is null").drop("missing") for t, df in traced.items()}
        removed = {f"removed_{t}": df.where("missing is not null") for t, df in traced.items()}
        publish(s, version, folder, remaining | removed, ids_given_out(spark, folder, {t: db[t] for t in remaining}))
    out = None
    for t in _RELATED:
        part = s.read(version, f"removed_{t}").select(
            F.lit(t).alias("table_name"), F.col(TABLES[t].key).alias("row_id"),
            F.col("missing.table_name").alias("missing_table"), F.col("missing.id").alias("missing_id"))
        out = part if out is None else out.unionByName(part)
    return out


def merge_duplicate_suppliers(spark: SparkSession, folder: str, out_root: str | None = None, run_id: str | None = None) -> DataFrame:
    """Merges suppliers that carry the same name into one and hands their products over to it.

    Publishes the new suppliers and products, and `merged_suppliers`, which says
    what became of each removed id. Returns the suppliers with their number of products.
    """
    s = store(spark, "merged", out_root)
    version = run_version("merge_duplicate_suppliers", run_id)
    if s.published(version) is None:
        db = load_tables(spark, folder, ["drug_suppliers", "products"])
        suppliers, products, replaced = cleaning.merge_suppliers(db)
        publish(s, version, folder, {"drug_suppliers": suppliers, "products": products, "merged_suppliers": replaced}, ids_given_out(spark, folder, db))
    return cleaning.with_product_counts(s.read(version, "drug_suppliers"), s.read(version, "products"))
