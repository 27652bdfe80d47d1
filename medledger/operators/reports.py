"""The inventory reports and row counts.

Every report is a lazy DataFrame over the tables in `db` (table name to
DataFrame). Plans aggregate before they join wherever a parent key is unique,
so the rows that cross a join are per-parent partial results rather than whole
child tables, and a hot parent (one supplier with many products, one buyer with
many orders) is reduced map-side before any shuffle. Joins carry no broadcast
hints: Spark broadcasts a side only when its measured size is under
`spark.sql.autoBroadcastJoinThreshold` and shuffles otherwise.

Each `*_SQL` constant states the same result in DuckDB SQL over tables
registered under their own names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

from medledger.functions import fold, mean_half_up
from medledger.schema import BUSINESS_TABLES, TABLES

Db = dict[str, DataFrame]

# DuckDB stand-in for the case- and accent-insensitive comparison, valid for the
# letters in the project's tables ('ø' and 'ł' have no decomposition to strip).
DUCK_FOLD = "replace(replace(lower(strip_accents({0})), 'ø', 'o'), 'ł', 'l')"
# DuckDB form of the money rule: round half up to cents from the shortest decimal
# form of a double, NULL where that does not fit decimal(10,2).
DUCK_MONEY = "TRY_CAST(CAST({0} AS VARCHAR) AS DECIMAL(10,2))"


def list_medicines(db: Db) -> DataFrame:
    """All medicines with their four stored columns, unfiltered."""
    return db["medicines"].select("medicine_id", "m_name", "price", "product_id")


LIST_MEDICINES_SQL = "SELECT medicine_id, m_name, price, product_id FROM medicines"


def count_records(db: Db, table: str = "medicines") -> DataFrame:
    """One row: the table's name as given and its number of rows (0 if empty)."""
    if table not in TABLES:
        raise ValueError(f"unknown table {table!r}; known: {sorted(TABLES)}")
    return db[table].agg(F.count(F.lit(1)).cast(LongType()).alias("record_count")).select(
        F.lit(table).alias("table_name"), "record_count")


COUNT_RECORDS_SQL = "SELECT 'medicines' AS table_name, count(*) AS record_count FROM medicines"


def table_row_counts(db: Db) -> DataFrame:
    """Five labelled rows, one per business table, as the row-count procedure returns them."""
    parts = [
        db[name].agg(F.count(F.lit(1)).cast(LongType()).alias("record_count"))
        .select(F.lit(label).alias("table_name"), "record_count")
        for name, label, _ in BUSINESS_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_ROW_COUNTS_SQL = """
SELECT 'Medicine' AS table_name, count(*) AS record_count FROM medicines
UNION ALL SELECT 'Supplier', count(*) FROM drug_suppliers
UNION ALL SELECT 'Product', count(*) FROM products
UNION ALL SELECT 'Customer', count(*) FROM buyers
UNION ALL SELECT 'Purchase_Order', count(*) FROM purchase_orders
"""


def dashboard_counts(db: Db) -> DataFrame:
    """The five counts side by side in one row; 0, never NULL, for an empty table."""
    counts = table_row_counts(db)
    return counts.agg(*[
        F.coalesce(F.sum(F.when(F.col("table_name") == label, F.col("record_count"))), F.lit(0))
        .cast(LongType()).alias(column)
        for _, label, column in BUSINESS_TABLES
    ])


DASHBOARD_COUNTS_SQL = """
SELECT (SELECT count(*) FROM medicines) AS medicines,
       (SELECT count(*) FROM drug_suppliers) AS suppliers,
       (SELECT count(*) FROM products) AS products,
       (SELECT count(*) FROM buyers) AS customers,
       (SELECT count(*) FROM purchase_orders) AS orders
"""


def group_by_folded_name(df: DataFrame, name: str, sums: dict[str, str]) -> DataFrame:
    """Merges rows whose `name` is equal ignoring case and accents.

    `df` holds `name` and the numeric columns named as values of `sums`; the
    result has `name` (the group's smallest exact spelling in code-point order,
    NULL for the NULL group) and each key of `sums` summed over the group.
    Rows are first reduced by the exact spelling, a hash aggregate with a
    map-side combine, so the collated grouping only sees distinct spellings.
    """
    exact = df.groupBy(name).agg(*[F.sum(src).alias(src) for src in set(sums.values())])
    return (exact.groupBy(fold(name).alias("_folded"))
            .agg(F.min(name).alias(name), *[F.sum(src).alias(dst) for dst, src in sums.items()])
            .drop("_folded"))


def products_per_supplier_name(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    per_supplier = (products.where(F.col("supplier_id").isNotNull())
                    .groupBy("supplier_id").agg(F.count(F.lit(1)).alias("n")))
    joined = per_supplier.join(suppliers.select("supplier_id", "s_name"), "supplier_id")
    return (group_by_folded_name(joined, "s_name", {"total_products": "n"})
            .withColumn("total_products", F.col("total_products").cast(LongType())))


def supplier_summary(db: Db) -> DataFrame:
    """Products per supplier name, merging namesakes ignoring case and accents.

    Inner join: products with a NULL or unknown supplier and suppliers without
    products drop out.
    """
    return products_per_supplier_name(db["products"], db["drug_suppliers"])


SUPPLIER_SUMMARY_SQL = f"""
SELECT min(s.s_name) AS s_name, count(*) AS total_products
FROM products p JOIN drug_suppliers s ON s.supplier_id = p.supplier_id
GROUP BY {DUCK_FOLD.format('s.s_name')}
"""


def premium_products(medicines: DataFrame) -> DataFrame:
    """Distinct product ids having a medicine priced strictly above the mean of all medicines.

    The mean covers every medicine, also those with no product. The test is the
    exact `price * count > sum`, so no rounding of the mean decides a near-tie.
    Sum and count are uncorrelated scalar subqueries: Spark computes them once,
    in one aggregate, before filtering.
    """
    total = medicines.select(F.sum("price")).scalar()
    n = medicines.select(F.count(F.lit(1))).scalar()
    return (medicines.where(F.col("product_id").isNotNull())
            .where(F.col("price") * n > total)
            .select("product_id").distinct())


def premium_suppliers(db: Db) -> DataFrame:
    """Per supplier name, the number of its products having a medicine above the mean price."""
    qualifying = db["products"].join(premium_products(db["medicines"]), "product_id", "left_semi")
    return products_per_supplier_name(qualifying, db["drug_suppliers"])


PREMIUM_SUPPLIERS_SQL = f"""
WITH st AS (SELECT sum(price) AS total, count(*) AS n FROM medicines),
q AS (SELECT DISTINCT product_id FROM medicines, st WHERE price * n > total)
SELECT min(s.s_name) AS s_name, count(*) AS total_products
FROM products p JOIN drug_suppliers s ON s.supplier_id = p.supplier_id
WHERE p.product_id IN (SELECT product_id FROM q)
GROUP BY {DUCK_FOLD.format('s.s_name')}
"""


def category_avg_price(db: Db) -> DataFrame:
    """Mean medicine price per product category, rounded half up to six places.

    Categories merge ignoring case and accents; NULL is a group of its own.
    Medicines are summed per product before the join, so the join moves one
    row per product, not one per medicine.
    """
    per_product = (db["medicines"].where(F.col("product_id").isNotNull())
                   .groupBy("product_id")
                   .agg(F.sum("price").alias("s"), F.count(F.lit(1)).alias("n")))
    return category_means(per_product, db["products"])


def category_means(per_product: DataFrame, products: DataFrame) -> DataFrame:
    """Mean price per category from each product's sum of prices `s` and number of medicines `n`."""
    joined = per_product.join(products.select("product_id", "category"), "product_id")
    grouped = group_by_folded_name(joined, "category", {"_total": "s", "_n": "n"})
    return grouped.select("category", mean_half_up(F.col("_total"), F.col("_n"), 6).alias("avg_price"))


CATEGORY_AVG_PRICE_SQL = f"""
SELECT min(p.category) AS category,
       CAST(((2 * CAST(sum(m.price) * 100 AS HUGEINT) * 10000 + count(*)) // (2 * count(*)))
            / 1000000.0 AS DECIMAL(14,6)) AS avg_price
FROM medicines m JOIN products p ON p.product_id = m.product_id
GROUP BY {DUCK_FOLD.format('p.category')}
"""


def low_stock_products(db: Db, threshold: int = 50) -> DataFrame:
    """Products with stock strictly below `threshold`; NULL stock is left out."""
    return (db["products"].where(F.col("stock_quantity") < F.lit(threshold))
            .select("p_name", "category", "stock_quantity"))


LOW_STOCK_PRODUCTS_SQL = """
SELECT p_name, category, stock_quantity FROM products WHERE stock_quantity < 50
"""


def customer_sales(db: Db) -> DataFrame:
    """Order count and spend for every customer; namesakes stay separate rows.

    A customer without orders has 0 orders and a NULL spend. Orders are reduced
    per customer before the join, which also takes the weight of a customer
    with a large share of all orders off any single task.
    """
    per_customer = (db["purchase_orders"].where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("s")))
    return (db["buyers"].select("customer_id", "c_name")
            .join(per_customer, "customer_id", "left")
            .select("c_name",
                    F.coalesce(F.col("n"), F.lit(0)).cast(LongType()).alias("total_orders"),
                    F.col("s").cast(DecimalType(20, 2)).alias("total_spent")))


CUSTOMER_SALES_SQL = """
SELECT c.c_name, count(o.order_id) AS total_orders, sum(o.total_amount) AS total_spent
FROM buyers c LEFT JOIN purchase_orders o ON o.customer_id = c.customer_id
GROUP BY c.customer_id, c.c_name
"""


def medicine_stock_value(db: Db) -> DataFrame:
    """Each medicine valued at its product's whole stock: price x stock, exact."""
    return (db["medicines"].select("m_name", "price", "product_id")
            .join(db["products"].select("product_id", "stock_quantity"), "product_id")
            .select("m_name", "price", "stock_quantity",
                    (F.col("price") * F.col("stock_quantity")).cast(DecimalType(21, 2)).alias("total_value")))


MEDICINE_STOCK_VALUE_SQL = """
SELECT m.m_name, m.price, p.stock_quantity, m.price * p.stock_quantity AS total_value
FROM medicines m JOIN products p ON p.product_id = m.product_id
"""


def supplier_name_groups(db: Db) -> DataFrame:
    """Supplier names the reports merge: groups of two or more rows equal ignoring case and accents."""
    exact = db["drug_suppliers"].groupBy("s_name").agg(F.count(F.lit(1)).alias("n"))
    return (exact.groupBy(fold("s_name").alias("_folded"))
            .agg(F.min("s_name").alias("s_name"),
                 F.sum("n").cast(LongType()).alias("suppliers"),
                 F.count(F.lit(1)).cast(LongType()).alias("spellings"))
            .where(F.col("suppliers") >= 2)
            .drop("_folded"))


SUPPLIER_NAME_GROUPS_SQL = f"""
SELECT min(s_name) AS s_name, count(*) AS suppliers, count(DISTINCT s_name) AS spellings
FROM drug_suppliers GROUP BY {DUCK_FOLD.format('s_name')} HAVING count(*) >= 2
"""

def category_stock_summary(db: Db, threshold: int = 50) -> DataFrame:
    """Stock per product category, for restocking: products, units and low-stock products.

    Categories merge ignoring case and accents as in the price report; NULL is
    its own group. total_stock sums the known stock (negative back-orders
    included, NULL stock left out, 0 if none is known); low_stock counts
    products with known stock strictly below `threshold`.
    """
    per_spelling = (db["products"].groupBy("category")
                    .agg(F.count(F.lit(1)).alias("p"),
                         F.coalesce(F.sum("stock_quantity"), F.lit(0)).alias("s"),
                         F.count(F.when(F.col("stock_quantity") < F.lit(threshold), 1)).alias("l")))
    out = group_by_folded_name(per_spelling, "category", {"products": "p", "total_stock": "s", "low_stock": "l"})
    return out.select("category", *[F.col(c).cast(LongType()).alias(c) for c in ("products", "total_stock", "low_stock")])


CATEGORY_STOCK_SUMMARY_SQL = f"""
SELECT min(category) AS category, count(*) AS products, coalesce(sum(stock_quantity), 0) AS total_stock,
       count(*) FILTER (WHERE stock_quantity < 50) AS low_stock
FROM products GROUP BY {DUCK_FOLD.format('category')}
"""


def _utc_date(c: str):
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_timestamp(F.col(c)) / F.lit(86400)).cast("int"))


def orders_by_month(db: Db) -> DataFrame:
    """Orders and spend per calendar month (UTC) of the order date.

    Orders without a date are left out; credit notes (negative amounts) count.
    Backdated orders count in the month they are dated, not the month they
    were entered. month is the first day of the month.
    """
    return (db["purchase_orders"].where(F.col("order_date").isNotNull())
            .groupBy(F.trunc(_utc_date("order_date"), "month").alias("month"))
            .agg(F.count(F.lit(1)).cast(LongType()).alias("orders"),
                 F.sum("total_amount").cast(DecimalType(20, 2)).alias("total_spent")))


ORDERS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', CAST(order_date AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month,
       count(*) AS orders, sum(total_amount) AS total_spent
FROM purchase_orders WHERE order_date IS NOT NULL GROUP BY 1
"""


def buyer_order_history(db: Db) -> DataFrame:
    """Per buyer and calendar month (UTC), the number of orders and their sum.

    Months without orders between a buyer's first and last one count 0 and have
    no sum. Orders without a date are in a row whose month is NULL. Orders are
    summed per buyer and month before any join, so frequent buyers cost no more.
    Each month is followed by the empty ones up to the buyer's next, which are
    written as they are made and never gathered in memory.
    """
    monthly = (db["purchase_orders"].where(F.col("customer_id").isNotNull())
               .groupBy("customer_id", F.trunc(_utc_date("order_date"), "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("total_orders"), F.sum("total_amount").cast(DecimalType(20, 2)).alias("total_spent")))
    later = F.lead("month").over(Window.partitionBy("customer_id").orderBy("month"))  # null comes first
    until = F.when(F.col("month").isNotNull(), F.coalesce(F.add_months(later, -1), "month"))
    months = monthly.withColumn("until", until).join(db["buyers"].select("customer_id", "c_name"), "customer_id")
    months = months.withColumn("each", F.explode_outer(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))))
    own = F.col("each").eqNullSafe(F.col("month"))
    return months.select("customer_id", "c_name", F.col("each").alias("month"), F.when(own, F.col("total_orders")).otherwise(F.lit(0)).alias("total_orders"),
                         F.when(own, F.col("total_spent")).alias("total_spent"))


BUYER_ORDER_HISTORY_SQL = """
WITH m AS (SELECT customer_id, CAST(date_trunc('month', CAST(order_date AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month,
                  count(*) AS n, sum(total_amount) AS spent
           FROM purchase_orders GROUP BY 1, 2),
x AS (SELECT customer_id, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
      FROM m WHERE month IS NOT NULL GROUP BY customer_id
      UNION ALL SELECT customer_id, month FROM m WHERE month IS NULL)
SELECT b.customer_id, b.c_name, x.month, coalesce(m.n, 0) AS total_orders, m.spent AS total_spent
FROM x JOIN buyers b ON b.customer_id = x.customer_id
LEFT JOIN m ON m.customer_id = x.customer_id AND m.month IS NOT DISTINCT FROM x.month
"""


VIEWS = ("low_stock_products", "customer_sales", "medicine_stock_value",
         "supplier_summary", "premium_suppliers", "category_avg_price")


def register_views(db: Db) -> list[str]:
    """Registers the tables of `db` and the six report views as temporary views.

    The views are the report plans themselves, so SQL over them is optimised
    together with the query that uses them. Returns the registered names.
    """
    for name, df in db.items():
        df.createOrReplaceTempView(name)
    for v in VIEWS:
        REPORTS[v](db).createOrReplaceTempView(v)
    return [*db, *VIEWS]


REPORTS = {
    "supplier_summary": supplier_summary,
    "premium_suppliers": premium_suppliers,
    "category_avg_price": category_avg_price,
    "low_stock_products": low_stock_products,
    "customer_sales": customer_sales,
    "medicine_stock_value": medicine_stock_value,
    "table_row_counts": table_row_counts,
}
