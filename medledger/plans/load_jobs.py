"""Jobs that load new products and orders, and the checks on incoming batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.operators import checks, loading, reports
from medledger.operators.changes import high_water
from medledger.plans.common import batch_time, run_version, store
from medledger.sources import load_tables, read_batch
from medledger.sources.inventory import last_ids, publish

BATCH_NAMES = ("product_intake", "order_intake", "medicine_changes", "signups")


def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    """order_intake's distinct seqs with order ids continuing after purchase_orders."""
    orders = load_tables(spark, folder, ["purchase_orders"])["purchase_orders"]
    rows = read_batch(spark, folder, "order_intake").select("seq").distinct()
    return loading.assign_ids(rows, "order_id", high_water(orders, "order_id")).select("seq", "order_id")


def fill_defaults_products(spark: SparkSession, folder: str) -> DataFrame:
    """The product batch with the declared default stock of 0."""
    return loading.fill_defaults_products(read_batch(spark, folder, "product_intake"))


def fill_defaults_orders(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """The order batch dated `now`, the declared default of its omitted date."""
    return loading.fill_defaults_orders(read_batch(spark, folder, "order_intake"), batch_time(now))


def ids_after_load(db: dict[str, DataFrame], outcomes: DataFrame, ids: dict[str, int]) -> dict[str, int]:
    """The last product and order id given out, those of a load's outcomes included."""
    new = {r.source: r.last for r in outcomes.groupBy("source").agg(F.max("new_id").alias("last")).collect()}
    return {t: new.get(source) or ids.get(t) or high_water(db[t], key)
            for t, source, key in (("products", "product_intake", "product_id"), ("purchase_orders", "order_intake", "order_id"))}


def bulk_load(spark: SparkSession, folder: str, now=None, out_root: str | None = None, run_id: str | None = None,
              batch_folder: str | None = None) -> DataFrame:
    """Loads product_intake and order_intake; publishes the grown tables and the outcomes.

    Returns one outcome per distinct batch row, as published. The batches lie in
    `batch_folder`, by default beside the inventory.
    """
    now = batch_time(now)
    db = load_tables(spark, folder, ["products", "purchase_orders", "drug_suppliers", "buyers"])
    batches = {n: read_batch(spark, batch_folder or folder, n) for n in ("product_intake", "order_intake")}
    ids = last_ids(spark, folder)
    tables, outcomes = loading.bulk_load(db, batches, now, last_ids=ids)
    ids = ids_after_load(db, outcomes, ids)
    s = store(spark, "bulk_load", out_root)
    paths = publish(s, run_version("bulk_load", run_id), folder, dict(tables, bulk_load_outcomes=outcomes), ids)
    return spark.read.parquet(paths["bulk_load_outcomes"])


def customer_sales_after_bulk_load(spark: SparkSession, folder: str) -> DataFrame:
    """Customer order counts and spend once the order batch is loaded.

    The report needs neither ids nor dates, so the batch is only validated.
    """
    db = load_tables(spark, folder, ["buyers", "purchase_orders"])
    valid = loading.validate_order_intake(db["buyers"], read_batch(spark, folder, "order_intake")).where("rule is null")
    orders = db["purchase_orders"].select("customer_id", "total_amount").unionAll(valid.select("customer_id", "amount"))
    return reports.customer_sales(dict(db, purchase_orders=orders))


def check_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Missing required values, over-long text and out-of-range money in the four batches."""
    return checks.check_columns({n: read_batch(spark, folder, n) for n in BATCH_NAMES})


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Batch rows whose non-NULL reference names no parent row."""
    db = load_tables(spark, folder, ["drug_suppliers", "buyers", "products"])
    return checks.check_foreign_keys(db, {n: read_batch(spark, folder, n) for n in BATCH_NAMES})


def integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored row that breaks a declared constraint."""
    return checks.integrity_audit(load_tables(spark, folder))



