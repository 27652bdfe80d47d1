"""Report jobs over a snapshot folder of inventory tables.

Each job takes a Spark session and the folder holding `<table>.parquet`
datasets, and returns the report as a lazy DataFrame. Only the demand forecast is
stored first, with its accuracy beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.operators import forecast, reports, sales
from medledger.plans.common import batch_time, run_version, store
from medledger.schema import TABLES
from medledger.sources import load_tables, read_table


def _db(spark: SparkSession, folder: str, *names: str):
    return load_tables(spark, folder, names)


def list_medicines(spark: SparkSession, folder: str) -> DataFrame:
    """All medicines with their four stored columns, as the medicine page lists them."""
    return reports.list_medicines(_db(spark, folder, "medicines"))


def count_records(spark: SparkSession, folder: str, table: str = "medicines") -> DataFrame:
    """The number of rows of one named inventory table; an unknown name is an error."""
    if table not in TABLES:
        raise ValueError(f"unknown table {table!r}; known: {sorted(TABLES)}")
    return reports.count_records({table: read_table(spark, folder, table)}, table)


def dashboard_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The five dashboard counts in one row: medicines, suppliers, products, customers, orders."""
    return reports.dashboard_counts(
        _db(spark, folder, "medicines", "drug_suppliers", "products", "buyers", "purchase_orders"))


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the five business tables as five labelled rows."""
    return reports.table_row_counts(
        _db(spark, folder, "medicines", "drug_suppliers", "products", "buyers", "purchase_orders"))


def supplier_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Products per supplier name, namesakes merged ignoring case and accents."""
    return reports.supplier_summary(_db(spark, folder, "products", "drug_suppliers"))


def premium_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Per supplier name, its products that have a medicine priced above the mean price."""
    return reports.premium_suppliers(_db(spark, folder, "products", "drug_suppliers", "medicines"))


def category_avg_price(spark: SparkSession, folder: str) -> DataFrame:
    """Mean medicine price per product category, rounded half up to six places."""
    return reports.category_avg_price(_db(spark, folder, "products", "medicines"))


def low_stock_products(spark: SparkSession, folder: str, threshold: int = 50) -> DataFrame:
    """Products whose known stock is strictly below `threshold`, for reordering."""
    return reports.low_stock_products(_db(spark, folder, "products"), threshold)


def customer_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Order count and spend for every customer, customers without orders included."""
    return reports.customer_sales(_db(spark, folder, "buyers", "purchase_orders"))


def medicine_stock_value(spark: SparkSession, folder: str) -> DataFrame:
    """Each medicine valued at its product's whole stock."""
    return reports.medicine_stock_value(_db(spark, folder, "medicines", "products"))


def supplier_name_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Supplier names the reports merge: groups of two or more rows equal ignoring case and accents."""
    return reports.supplier_name_groups(_db(spark, folder, "drug_suppliers"))


def category_stock_summary(spark: SparkSession, folder: str, threshold: int = 50) -> DataFrame:
    """Products, stock units and low-stock products per category, for restocking."""
    return reports.category_stock_summary(_db(spark, folder, "products"), threshold)


def orders_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and spend per calendar month of the order date."""
    return reports.orders_by_month(_db(spark, folder, "purchase_orders"))


def buyer_order_history(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and spend per buyer and month, months without orders included."""
    return reports.buyer_order_history(_db(spark, folder, "buyers", "purchase_orders"))


def medicine_sales(spark: SparkSession, folder: str) -> DataFrame:
    """In how many orders each medicine was bought, how many units, and for how much."""
    return sales.medicine_sales(_db(spark, folder, "medicines", "order_lines"))


def stock_depletion(spark: SparkSession, folder: str, as_of=None, days: int = 90) -> DataFrame:
    """How many days each product's stock lasts at the rate its medicines sold recently."""
    return sales.stock_depletion(_db(spark, folder, "products", "medicines", "purchase_orders", "order_lines"), as_of, days)


def supplier_stock_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Stock units and stock value per supplier name, namesakes merged."""
    return sales.supplier_stock_summary(_db(spark, folder, "drug_suppliers", "products", "medicines"))


def sales_at_list_price(spark: SparkSession, folder: str) -> DataFrame:
    """The list price of every order line when it was ordered, and how far the charged amount departs from it."""
    return sales.sales_at_list_price(_db(spark, folder, "order_lines", "purchase_orders", "medicines", "medicine_log"))


def demand_forecast(spark: SparkSession, folder: str, as_of=None, days: int = 30, out_root: str | None = None, run_id: str | None = None) -> DataFrame:
    """Units of each product expected to be ordered in the `days` after `as_of`.

    By default `as_of` leaves the last `days` to compare with. Publishes the
    forecast with `accuracy`: the errors of the latest forecast that can be compared
    with what was ordered, beside those of repeating the period before.
    """
    s = store(spark, "forecasts", out_root)
    version = run_version("demand_forecast", run_id)
    if s.published(version) is None:
        db = _db(spark, folder, "products", "medicines", "purchase_orders", "order_lines")
        latest = db["purchase_orders"].select((F.max(F.unix_micros("order_date")) - F.lit(days * forecast.DAY_MICROS)).alias("t")).first().t
        at = latest if as_of is None else round(batch_time(as_of).timestamp() * 1_000_000)
        comparable = latest if at is None or latest is None else min(at, latest)
        s.write(version, {"demand_forecast": forecast.expected_demand(db, at, days), "accuracy": forecast.accuracy(db, comparable, days)})
    return s.read(version, "demand_forecast")


def order_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that their lines do not add up to, and lines without an order."""
    return sales.order_reconciliation(_db(spark, folder, "purchase_orders", "order_lines"))


def medicines_bought_together(spark: SparkSession, folder: str, min_orders: int = 2) -> DataFrame:
    """Medicines that are ordered together, and how much more often than by chance."""
    return sales.medicines_bought_together(_db(spark, folder, "order_lines"), min_orders)
