"""Bulk loading new products and orders: defaults, generated ids and validation.

Rows arrive in batches that omit columns the tables declare defaults for
(a product's stock, an order's date). Omitted columns take their default; a
NULL given explicitly stays NULL. Accepted rows get ids that continue after
the table's largest id in `seq` order, computed in parallel by
`ordering.positions`. Parents load before children, so an order may name a
customer loaded in the same run, and a product a supplier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from medledger.functions import code_points, to_money
from medledger.operators.changes import high_water, timestamp_literal
from medledger.operators.ordering import ROWS_PER_BUCKET, positions
from medledger.operators.reports import DUCK_MONEY
from medledger.schema import TABLES
from medledger.session import cut_lineage

Db = dict[str, DataFrame]


def fill_defaults(rows: DataFrame, table: str, now=None) -> DataFrame:
    """Adds the table's columns that `rows` omits, each with its declared default.

    Only absent columns are filled; the result keeps `rows`' own columns and
    adds the defaults in declared position. 'now' defaults take `now`, fixed
    once per run.
    """
    spec = TABLES[table]
    out = rows
    for f in spec.schema.fields:
        if f.name in rows.columns or f.name not in spec.defaults:
            continue
        d = spec.defaults[f.name]
        if d == "now":
            if now is None:
                raise ValueError(f"{table}.{f.name} defaults to the current time: pass now")
            value = timestamp_literal(now)
        else:
            value = F.lit(d)
        out = out.withColumn(f.name, value.cast(f.dataType))
    return out


def fill_defaults_products(product_intake: DataFrame) -> DataFrame:
    """Product batch with stock_quantity 0: seq, p_name, category, stock_quantity, supplier_id."""
    return fill_defaults(product_intake, "products").select(
        "seq", "p_name", "category", "stock_quantity", "supplier_id")


def fill_defaults_orders(order_intake: DataFrame, now) -> DataFrame:
    """Order batch dated `now`: seq, order_date, total_amount, customer_id, quantity."""
    return fill_defaults(order_intake, "purchase_orders", now).select(
        "seq", "order_date", "total_amount", "customer_id", "quantity")


def assign_ids(rows: DataFrame, key: str, high_water_mark: int, order: str = "seq",
               rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Adds `key` = high_water_mark + position of the row in ascending `order`.

    Dense, rising with `order`, independent of partitioning; `order` must be
    unique (deduplicate copies first).
    """
    return (positions(rows, order, out="_rank", rows_per_bucket=rows_per_bucket)
            .withColumn(key, (F.lit(high_water_mark) + F.col("_rank")).cast(LongType())).drop("_rank"))


def _known(rows: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    keys = parent.select(F.col(key).alias(column), F.lit(True).alias("_known"))
    return rows.join(keys, column, "left")


def validate_product_intake(products_parent: DataFrame, product_intake: DataFrame) -> DataFrame:
    """Distinct intake rows with `rule`: not_null, length or foreign_key; NULL if valid."""
    r = _known(product_intake.distinct(), "supplier_id", products_parent, "supplier_id")
    rule = (F.when(F.col("p_name").isNull(), F.lit("not_null"))
            .when((code_points("p_name") > 100) | (code_points("category") > 50), F.lit("length"))
            .when(F.col("supplier_id").isNotNull() & F.col("_known").isNull(), F.lit("foreign_key")))
    return r.withColumn("rule", rule).drop("_known")


def validate_order_intake(buyers: DataFrame, order_intake: DataFrame) -> DataFrame:
    """Distinct intake rows with `amount` (money) and `rule`: not_null,
    decimal_range or foreign_key; NULL if valid."""
    r = _known(order_intake.distinct(), "customer_id", buyers, "customer_id")
    r = r.withColumn("amount", to_money("total_amount"))
    rule = (F.when(F.col("total_amount").isNull(), F.lit("not_null"))
            .when(F.col("amount").isNull(), F.lit("decimal_range"))
            .when(F.col("customer_id").isNotNull() & F.col("_known").isNull(), F.lit("foreign_key")))
    return r.withColumn("rule", rule).drop("_known")


def _outcomes(source: str, validated: DataFrame, with_ids: DataFrame, key: str) -> DataFrame:
    ok = with_ids.select(F.lit(source).alias("source"), "seq", F.lit("applied").alias("outcome"),
                         F.lit(None).cast(StringType()).alias("rule"), F.col(key).alias("new_id"))
    bad = validated.where(F.col("rule").isNotNull()).select(
        F.lit(source).alias("source"), "seq", F.lit("rejected").alias("outcome"), "rule",
        F.lit(None).cast(LongType()).alias("new_id"))
    return ok.unionByName(bad)


def load_orders(db: Db, order_intake: DataFrame, now, order_high_water: int | None = None,
                rows_per_bucket: int = ROWS_PER_BUCKET) -> tuple[DataFrame, DataFrame]:
    """(accepted orders in purchase_orders shape, outcomes: source, seq, outcome, rule, new_id)."""
    v = cut_lineage(validate_order_intake(db["buyers"], order_intake), "order-intake")
    hw = high_water(db["purchase_orders"], "order_id") if order_high_water is None else order_high_water
    ok = assign_ids(v.where(F.col("rule").isNull()), "order_id", hw, rows_per_bucket=rows_per_bucket)
    rows = (fill_defaults(ok.drop("total_amount").withColumnRenamed("amount", "total_amount")
                          .drop("order_date"), "purchase_orders", now)
            .select([f.name for f in TABLES["purchase_orders"].schema.fields]))
    return rows, _outcomes("order_intake", v, ok, "order_id")


def load_products(db: Db, product_intake: DataFrame, product_high_water: int | None = None,
                  rows_per_bucket: int = ROWS_PER_BUCKET) -> tuple[DataFrame, DataFrame]:
    """(accepted products with stock 0, outcomes)."""
    v = cut_lineage(validate_product_intake(db["drug_suppliers"], product_intake), "product-intake")
    hw = high_water(db["products"], "product_id") if product_high_water is None else product_high_water
    ok = assign_ids(v.where(F.col("rule").isNull()), "product_id", hw, rows_per_bucket=rows_per_bucket)
    rows = fill_defaults(ok, "products").select(
        "product_id", "p_name", "category", F.col("stock_quantity").cast(IntegerType()), "supplier_id")
    return rows, _outcomes("product_intake", v, ok, "product_id")


def bulk_load(db: Db, batches: Db, now, rows_per_bucket: int = ROWS_PER_BUCKET, last_ids: dict[str, int] | None = None) -> tuple[Db, DataFrame]:
    """Appends product_intake and order_intake to their tables, parents first.

    Returns (new tables: products and purchase_orders, one outcome per distinct
    batch row). Products load before orders; neither batch adds parents of the
    other, so the two validations are independent. Ids continue after
    `last_ids`, by default the largest in each table.
    """
    ids = last_ids or {}
    new_products, out_p = load_products(db, batches["product_intake"], ids.get("products"), rows_per_bucket=rows_per_bucket)
    new_orders, out_o = load_orders(db, batches["order_intake"], now, ids.get("purchase_orders"), rows_per_bucket=rows_per_bucket)
    tables = {
        "products": db["products"].unionByName(new_products),
        "purchase_orders": db["purchase_orders"].unionByName(new_orders),
    }
    return tables, out_p.unionByName(out_o)


ASSIGN_IDS_SQL = """
SELECT seq, (SELECT coalesce(max(order_id), 0) FROM purchase_orders) + row_number() OVER (ORDER BY seq) AS order_id
FROM (SELECT DISTINCT seq FROM order_intake)
"""

FILL_DEFAULTS_PRODUCTS_SQL = """
SELECT seq, p_name, category, CAST(0 AS INTEGER) AS stock_quantity, supplier_id FROM product_intake
"""

_ORDER_RULE = f"""
CASE WHEN total_amount IS NULL THEN 'not_null'
     WHEN {DUCK_MONEY.format('total_amount')} IS NULL THEN 'decimal_range'
     WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM buyers WHERE customer_id IS NOT NULL)
     THEN 'foreign_key' END
"""

BULK_LOAD_SQL = f"""
WITH pr AS (SELECT seq, CASE WHEN p_name IS NULL THEN 'not_null'
                             WHEN length(p_name) > 100 OR length(category) > 50 THEN 'length'
                             WHEN supplier_id IS NOT NULL AND supplier_id NOT IN
                                  (SELECT supplier_id FROM drug_suppliers WHERE supplier_id IS NOT NULL)
                             THEN 'foreign_key' END AS rule
            FROM (SELECT DISTINCT * FROM product_intake)),
orr AS (SELECT seq, {_ORDER_RULE} AS rule FROM (SELECT DISTINCT * FROM order_intake))
SELECT 'product_intake' AS source, seq, CASE WHEN rule IS NULL THEN 'applied' ELSE 'rejected' END AS outcome, rule,
       CASE WHEN rule IS NULL THEN (SELECT coalesce(max(product_id), 0) FROM products)
            + row_number() OVER (PARTITION BY rule IS NULL ORDER BY seq) END AS new_id
FROM pr
UNION ALL
SELECT 'order_intake', seq, CASE WHEN rule IS NULL THEN 'applied' ELSE 'rejected' END, rule,
       CASE WHEN rule IS NULL THEN (SELECT coalesce(max(order_id), 0) FROM purchase_orders)
            + row_number() OVER (PARTITION BY rule IS NULL ORDER BY seq) END
FROM orr
"""

CUSTOMER_SALES_AFTER_BULK_LOAD_SQL = f"""
WITH o AS (SELECT customer_id, {DUCK_MONEY.format('total_amount')} AS total_amount, {_ORDER_RULE} AS rule
           FROM (SELECT DISTINCT * FROM order_intake)),
allo AS (SELECT customer_id, total_amount FROM purchase_orders
         UNION ALL SELECT customer_id, total_amount FROM o WHERE rule IS NULL)
SELECT c.c_name, count(a.customer_id) AS total_orders, sum(a.total_amount) AS total_spent
FROM buyers c LEFT JOIN allo a ON a.customer_id = c.customer_id
GROUP BY c.customer_id, c.c_name
"""


ORDER_INTAKE_OUTCOMES_SQL = f"""
SELECT seq, CASE WHEN rule IS NULL THEN 'applied' ELSE 'rejected' END AS outcome, rule,
       CASE WHEN rule IS NULL THEN (SELECT coalesce(max(order_id), 0) FROM purchase_orders)
            + row_number() OVER (PARTITION BY rule IS NULL ORDER BY seq) END AS order_id
FROM (SELECT seq, {_ORDER_RULE} AS rule FROM (SELECT DISTINCT * FROM order_intake))
"""
