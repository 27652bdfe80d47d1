"""Jobs that move whole tables: cascades, snapshots, clustered copies, views, report runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.operators import cascade, changes, reports
from medledger.operators.checks import integrity_audit
from medledger.plans.change_jobs import medicine_change_batch
from medledger.plans.common import ids_given_out, run_version, store
from medledger.schema import TABLES
from medledger.session import cut_lineage, new_folder
from medledger.sources import load_tables
from medledger.sources.inventory import publish, published_folder
from medledger.sources.jdbc import ParquetSource
from medledger.sources.layout import write_clustered

# Ids the cascade jobs delete when the caller names none: a heavily referenced
# parent, an ordinary one named twice, and an id no row has.
DEFAULT_SUPPLIER_IDS = (3, 7, 7, 999_999_999_999)
DEFAULT_PRODUCT_IDS = (5, 11, 11, 999_999_999_999)
DEFAULT_CUSTOMER_IDS = (2, 5, 5, 999_999_999_999)


def _in(ids) -> str:
    return ", ".join(str(i) for i in sorted(set(ids)))


_SUPPLIER_CASCADE = f"""
WITH s AS (SELECT supplier_id FROM drug_suppliers WHERE supplier_id IN ({_in(DEFAULT_SUPPLIER_IDS)})),
p AS (SELECT product_id FROM products WHERE supplier_id IN (SELECT supplier_id FROM s)),
m AS (SELECT medicine_id FROM medicines WHERE product_id IN (SELECT product_id FROM p))
"""

CASCADE_DELETE_SUPPLIERS_SQL = _SUPPLIER_CASCADE + """
SELECT 'drug_suppliers' AS table_name, supplier_id AS row_id FROM s
UNION ALL SELECT 'products', product_id FROM p
UNION ALL SELECT 'medicines', medicine_id FROM m
"""

CASCADE_DELETE_DRY_RUN_SQL = _SUPPLIER_CASCADE + """
SELECT 'drug_suppliers' AS table_name, (SELECT count(*) FROM s) AS removed_rows
UNION ALL SELECT 'products', (SELECT count(*) FROM p)
UNION ALL SELECT 'medicines', (SELECT count(*) FROM m)
"""

# The batch of medicine changes over what the cascade leaves; ids continue after all earlier ones.
_LEFT = """(SELECT * FROM products WHERE supplier_id IS DISTINCT FROM 3 OR 3 NOT IN (SELECT supplier_id FROM drug_suppliers))"""
RETIRE_SUPPLIERS_SQL = (
    changes.MEDICINE_CHANGE_BATCH_SQL
    .replace("coalesce(max(medicine_id), 0) FROM medicines", "coalesce(max(medicine_id), 0) FROM main.medicines")
    .replace("FROM products", f"FROM {_LEFT}")
    .replace("FROM medicines\n", f"""FROM (SELECT * FROM main.medicines WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM main.products)
                                         OR product_id IN (SELECT product_id FROM {_LEFT}))\n"""))

CASCADE_DELETE_PRODUCTS_SQL = f"""
WITH p AS (SELECT product_id FROM products WHERE product_id IN ({_in(DEFAULT_PRODUCT_IDS)}))
SELECT 'products' AS table_name, product_id AS row_id FROM p
UNION ALL SELECT 'medicines', medicine_id FROM medicines WHERE product_id IN (SELECT product_id FROM p)
"""

CASCADE_DELETE_CUSTOMERS_SQL = f"""
WITH c AS (SELECT customer_id FROM buyers WHERE customer_id IN ({_in(DEFAULT_CUSTOMER_IDS)}))
SELECT 'buyers' AS table_name, customer_id AS row_id FROM c
UNION ALL SELECT 'purchase_orders', order_id FROM purchase_orders WHERE customer_id IN (SELECT customer_id FROM c)
"""



def _cascade(spark, folder, table, tables, ids, out_root, run_id) -> DataFrame:
    """Publishes the inventory without the rows a cascade removes; the next job can start from it."""
    s = store(spark, "cascade", out_root)
    version = run_version("cascade", run_id)
    if s.published(version) is None:
        db = load_tables(spark, folder, tables)
        remaining, removed = cascade.cascade_delete(db, table, ids)
        last = ids_given_out(spark, folder, {t: db[t] for t in remaining})
        publish(s, version, folder, dict(remaining, removed_rows=removed), last)
    return s.read(version, "removed_rows")


def cascade_delete_suppliers(spark: SparkSession, folder: str, ids=DEFAULT_SUPPLIER_IDS, out_root=None,
                             run_id: str | None = None) -> DataFrame:
    """Deletes suppliers with their products and those products' medicines; lists what went."""
    return _cascade(spark, folder, "drug_suppliers", ["drug_suppliers", "products", "medicines"], ids, out_root, run_id)


def retire_suppliers(spark: SparkSession, folder: str, ids=(3,), now=None, out_root: str | None = None, run_id: str | None = None,
                     batch_folder: str | None = None) -> DataFrame:
    """Removes suppliers with all that depends on them, then applies the day's medicine changes to what is left.

    The removal and the changes are a version each. No removed id is given out
    again, and changes to a removed medicine or product find nothing. Returns the
    medicines as published; a run restarted with its `run_id` goes on where it stopped.
    """
    s = store(spark, "retired", out_root)
    run = run_version("retire_suppliers", run_id)
    cascade_delete_suppliers(spark, folder, ids, s.root, run)
    return medicine_change_batch(spark, published_folder(s, f"cascade-{run}"), now, s.root, run, batch_folder or folder)


def cascade_delete_products(spark: SparkSession, folder: str, ids=DEFAULT_PRODUCT_IDS, out_root=None,
                             run_id: str | None = None) -> DataFrame:
    """Deletes products with their medicines; lists what went."""
    return _cascade(spark, folder, "products", ["products", "medicines"], ids, out_root, run_id)


def cascade_delete_customers(spark: SparkSession, folder: str, ids=DEFAULT_CUSTOMER_IDS, out_root=None,
                             run_id: str | None = None) -> DataFrame:
    """Deletes customers with their orders; lists what went."""
    return _cascade(spark, folder, "buyers", ["buyers", "purchase_orders"], ids, out_root, run_id)


def cascade_delete_dry_run(spark: SparkSession, folder: str, ids=DEFAULT_SUPPLIER_IDS) -> DataFrame:
    """How many rows deleting the suppliers would remove from each table, changing nothing."""
    db = load_tables(spark, folder, ["drug_suppliers", "products", "medicines"])
    return cascade.cascade_dry_run(db, "drug_suppliers", ids)


def _clustered(spark, folder, table, column, out_root) -> DataFrame:
    path = f"{out_root.rstrip('/')}/{table}" if out_root else new_folder(spark, f"clustered/{table}")
    write_clustered(load_tables(spark, folder, [table])[table], path, column)
    return spark.read.schema(TABLES[table].schema).parquet(path)


def cluster_medicines_by_price(spark: SparkSession, folder: str, out_root=None) -> DataFrame:
    """Medicines rewritten sorted by price in files with disjoint price ranges."""
    return _clustered(spark, folder, "medicines", "price", out_root)


def cluster_products_by_category(spark: SparkSession, folder: str, out_root=None) -> DataFrame:
    """Products rewritten sorted by category in files with disjoint ranges."""
    return _clustered(spark, folder, "products", "category", out_root)


def cluster_suppliers_by_name(spark: SparkSession, folder: str, out_root=None) -> DataFrame:
    """Suppliers rewritten sorted by name in files with disjoint ranges."""
    return _clustered(spark, folder, "drug_suppliers", "s_name", out_root)


def _manifest_counts(spark: SparkSession, s, version: str, names) -> DataFrame:
    return (s.version_manifest(version).where(F.col("table_name").isin(*names))
            .select("table_name", "record_count"))


def write_tables(spark: SparkSession, folder: str, out_root=None) -> DataFrame:
    """Writes the seven tables to one new published version; counts of the read-back copies."""
    db = load_tables(spark, folder)
    s = store(spark, "tables", out_root)
    version = run_version("write_tables")
    s.write(version, db)
    return _manifest_counts(spark, s, version, list(db))


def snapshot_from_database(spark: SparkSession, folder: str, source=None, slices: int = 8,
                           out_root=None, run_id: str | None = None) -> DataFrame:
    """Copies the seven tables from `source` (a JDBC source, or the folder standing in for
    it) in key slices into one published snapshot, with the integrity findings beside it.

    The copy and its findings are published together. A run restarted with its
    `run_id` returns the snapshot it published, whatever the source holds by then.
    """
    s = store(spark, "snapshots", out_root)
    version = run_version("snapshot", run_id)
    if s.published(version) is None:
        source = source or ParquetSource(folder)
        # the copy is audited, not the source, which may change meanwhile
        copy = {t: cut_lineage(source.read(spark, t, slices), "database-copy") for t in TABLES}
        s.write(version, {**copy, "integrity_findings": integrity_audit(copy)})
    return _manifest_counts(spark, s, version, list(TABLES))


def read_medicines_from_database(spark: SparkSession, folder: str, source=None, slices: int = 8) -> DataFrame:
    """The medicines table read in `slices` parallel key slices with declared types."""
    return (source or ParquetSource(folder)).read(spark, "medicines", slices)


def register_views(spark: SparkSession, folder: str) -> DataFrame:
    """Registers the seven tables and six reports as temporary views; rows per name."""
    names = reports.register_views(load_tables(spark, folder))
    parts = [spark.sql(f"SELECT '{n}' AS name, count(*) AS record_count FROM {n}") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_reports(spark: SparkSession, folder: str, out_root=None, run_id: str | None = None) -> DataFrame:
    """Computes the seven reports from one read of the tables and publishes them as one run."""
    db = load_tables(spark, folder, ["drug_suppliers", "products", "medicines", "buyers", "purchase_orders"])
    s = store(spark, "reports", out_root)
    version = run_version("refresh_reports", run_id)
    s.write(version, {name: fn(db) for name, fn in reports.REPORTS.items()})
    return s.version_manifest(version).select(F.col("table_name").alias("report"), "record_count")


def _count_sql(label: str, relation: str, column: str = "name") -> str:
    return f"SELECT '{label}' AS {column}, count(*) AS record_count FROM {relation}"


_STORED = ["drug_suppliers", "products", "medicines", "buyers", "purchase_orders", "medicine_log", "admins"]

# The seven tables written and read back: one count per table.
WRITE_TABLES_SQL = "\nUNION ALL ".join(_count_sql(t, t, "table_name") for t in _STORED)
SNAPSHOT_FROM_DATABASE_SQL = WRITE_TABLES_SQL

READ_MEDICINES_FROM_DATABASE_SQL = "SELECT medicine_id, m_name, price, product_id FROM medicines"
CLUSTER_MEDICINES_BY_PRICE_SQL = READ_MEDICINES_FROM_DATABASE_SQL
CLUSTER_PRODUCTS_BY_CATEGORY_SQL = "SELECT product_id, p_name, category, stock_quantity, supplier_id FROM products"
CLUSTER_SUPPLIERS_BY_NAME_SQL = "SELECT supplier_id, s_name, contact, s_address FROM drug_suppliers"

_REPORT_SQL = {
    "supplier_summary": reports.SUPPLIER_SUMMARY_SQL, "premium_suppliers": reports.PREMIUM_SUPPLIERS_SQL,
    "category_avg_price": reports.CATEGORY_AVG_PRICE_SQL, "low_stock_products": reports.LOW_STOCK_PRODUCTS_SQL,
    "customer_sales": reports.CUSTOMER_SALES_SQL, "medicine_stock_value": reports.MEDICINE_STOCK_VALUE_SQL,
    "table_row_counts": reports.TABLE_ROW_COUNTS_SQL,
}

REGISTER_VIEWS_SQL = "\nUNION ALL ".join(
    [_count_sql(t, t) for t in _STORED]
    + [_count_sql(v, f"({_REPORT_SQL[v]})") for v in reports.VIEWS])

REFRESH_REPORTS_SQL = "\nUNION ALL ".join(_count_sql(r, f"({q})", "report") for r, q in _REPORT_SQL.items())
