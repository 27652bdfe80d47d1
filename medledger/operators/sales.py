"""Sales and stock reports over products, medicines and order lines.

Every report sums per parent key before it joins, so a medicine on a large
share of all lines, or a supplier with many products, is reduced map-side.
Each `*_SQL` constant states the same result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medledger.operators.changes import timestamp_literal
from medledger.operators.ordering import ROWS_PER_BUCKET, new_maxima, next_values
from medledger.operators.reports import DUCK_FOLD, Db, group_by_folded_name

_DAY_MICROS = 86_400_000_000


def medicine_sales(db: Db) -> DataFrame:
    """Orders, units and sales per medicine.

    One row per medicine in the table or on an order line; lines that name no
    medicine share one row. An order with several lines for a medicine counts
    once. Returns subtract; sums are NULL where nothing is known.
    """
    per_order = db["order_lines"].groupBy("medicine_id", "order_id").agg(F.sum("quantity").alias("q"), F.sum("line_amount").alias("s"))
    sold = per_order.groupBy("medicine_id").agg(F.count("order_id").alias("n"), F.sum("q").alias("q"), F.sum("s").alias("s"))
    return (db["medicines"].select("medicine_id", "m_name").join(sold, "medicine_id", "full")
            .select("medicine_id", "m_name", F.coalesce("n", F.lit(0)).cast("long").alias("total_orders"),
                    F.col("q").cast("long").alias("total_quantity"), F.col("s").cast("decimal(20,2)").alias("total_sales")))


MEDICINE_SALES_SQL = """
SELECT coalesce(m.medicine_id, l.medicine_id) AS medicine_id, m.m_name, count(DISTINCT l.order_id) AS total_orders,
       sum(l.quantity) AS total_quantity, sum(l.line_amount) AS total_sales
FROM medicines m FULL JOIN order_lines l ON l.medicine_id = m.medicine_id
GROUP BY 1, 2
"""


def units_sold(db: Db, start: Column, end: Column) -> DataFrame:
    """Units `q` per product on orders dated after `start` and up to `end`; products without sales are left out."""
    recent = db["purchase_orders"].where((F.col("order_date") > start) & (F.col("order_date") <= end)).select("order_id")
    per_medicine = (db["order_lines"].where("medicine_id is not null").join(recent, "order_id", "left_semi")
                    .groupBy("medicine_id").agg(F.sum("quantity").alias("q")))
    return (db["medicines"].where("product_id is not null").select("medicine_id", "product_id").join(per_medicine, "medicine_id")
            .groupBy("product_id").agg(F.sum("q").alias("q")))


def stock_depletion(db: Db, as_of=None, days: int = 90) -> DataFrame:
    """How many whole days each product's stock lasts at its recent rate of sales.

    Sales are the units of its medicines in orders dated within `days` times 24
    hours up to `as_of`, by default the latest order date. Out of stock is 0
    days; unknown stock and products without net sales have no answer (NULL).
    """
    end = db["purchase_orders"].select(F.max("order_date")).scalar() if as_of is None else timestamp_literal(as_of)
    start = F.timestamp_micros(F.unix_micros(end) - F.lit(days * _DAY_MICROS))
    per_product = units_sold(db, start, end)
    left = (F.when(F.col("stock_quantity") <= 0, F.lit(0))
            .when(F.col("sold_quantity") > 0, F.expr(f"stock_quantity * {int(days)}L div sold_quantity")))
    return (db["products"].select("product_id", "p_name", "stock_quantity").join(per_product, "product_id", "left")
            .withColumn("sold_quantity", F.coalesce("q", F.lit(0)).cast("long")).drop("q")
            .withColumn("days_left", left.cast("long")))


STOCK_DEPLETION_SQL = """
WITH latest AS (SELECT max(order_date) AS as_of FROM purchase_orders),
sold AS (SELECT m.product_id, sum(l.quantity) AS q
         FROM order_lines l JOIN medicines m USING (medicine_id) JOIN purchase_orders o USING (order_id), latest
         WHERE o.order_date > as_of - INTERVAL 2160 HOURS AND o.order_date <= as_of GROUP BY 1)
SELECT p.product_id, p.p_name, p.stock_quantity, coalesce(q, 0) AS sold_quantity,
       CASE WHEN p.stock_quantity <= 0 THEN 0
            WHEN q > 0 THEN CAST(p.stock_quantity AS HUGEINT) * 90 // q END AS days_left
FROM products p LEFT JOIN sold USING (product_id)
"""


def supplier_stock_summary(db: Db) -> DataFrame:
    """Stock units and stock value per supplier name, merging namesakes ignoring case and accents.

    Each product's units count once. Its value is price times whole stock for
    every one of its medicines, as in the stock value report. Unknown stock
    adds nothing, and a sum without any known part is NULL.
    """
    prices = db["medicines"].where("product_id is not null").groupBy("product_id").agg(F.sum("price").alias("prices"))
    return stock_per_supplier_name(prices, db["products"], db["drug_suppliers"])


def stock_per_supplier_name(prices: DataFrame, products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Stock per supplier name from each product's sum of medicine `prices`."""
    per_supplier = (products.where("supplier_id is not null").select("product_id", "supplier_id", "stock_quantity")
                    .join(prices, "product_id", "left").groupBy("supplier_id")
                    .agg(F.sum("stock_quantity").alias("units"),
                         F.sum((F.col("prices") * F.col("stock_quantity")).cast("decimal(31,2)")).alias("value")))
    named = per_supplier.join(suppliers.select("supplier_id", "s_name"), "supplier_id")
    out = group_by_folded_name(named, "s_name", {"stock_units": "units", "stock_value": "value"})
    return out.select("s_name", F.col("stock_units").cast("long").alias("stock_units"), F.col("stock_value").cast("decimal(31,2)").alias("stock_value"))


SUPPLIER_STOCK_SUMMARY_SQL = f"""
WITH v AS (SELECT p.product_id, sum(m.price * p.stock_quantity) AS value
           FROM medicines m JOIN products p ON p.product_id = m.product_id GROUP BY 1)
SELECT min(s.s_name) AS s_name, sum(p.stock_quantity) AS stock_units, sum(v.value) AS stock_value
FROM products p JOIN drug_suppliers s ON s.supplier_id = p.supplier_id LEFT JOIN v ON v.product_id = p.product_id
GROUP BY {DUCK_FOLD.format('s.s_name')}
"""


def sales_at_list_price(db: Db, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """What every order line would have cost at the medicine's list price on the day of the order.

    The log holds a medicine's values before each update, so the first update
    after the order (by log id) tells the price then in force, even if that is
    unknown; without one it is today's price. An update at the very moment of the
    order counts as made. Prices of deleted medicines are known from the log.
    Lines without a medicine, an order or an order date have no list price.
    """
    orders = db["purchase_orders"].select("order_id", F.unix_micros("order_date").alias("at"))
    lines = db["order_lines"].select("line_id", "order_id", "medicine_id", "quantity", "line_amount").join(orders, "order_id", "left").drop("order_id")
    dated = F.col("medicine_id").isNotNull() & F.col("at").isNotNull()
    log = db["medicine_log"].where("medicine_id is not null and action_time is not null").select("medicine_id", "log_id", F.unix_micros("action_time").alias("at"), "price")
    # Times may go back in the log. Only an update later than all before it can be the first after some order.
    updates = new_maxima(log, "medicine_id", "log_id", "at", rows_per_bucket)
    priced = next_values(lines.where(dated), updates, "medicine_id", "at", "price", "then", rows_per_bucket)
    today = db["medicines"].select("medicine_id", F.col("price").alias("today"))
    priced = priced.join(today, "medicine_id", "left").withColumn("list_price", F.when(F.col("then").isNotNull(), F.col("then.price")).otherwise(F.col("today")))
    unknown = lines.where(~dated).withColumn("list_price", F.lit(None).cast("decimal(10,2)"))
    amount = (F.col("list_price") * F.col("quantity")).cast("decimal(21,2)")
    columns = ["line_id", "list_price", "quantity", "line_amount"]
    return priced.select(columns).unionByName(unknown.select(columns)).select(
        "line_id", "list_price", amount.alias("list_amount"), (F.col("line_amount") - amount).cast("decimal(21,2)").alias("deviation"))


SALES_AT_LIST_PRICE_SQL = """
WITH l AS (SELECT line_id, l.medicine_id, l.quantity, line_amount, order_date FROM order_lines l LEFT JOIN purchase_orders o ON o.order_id = l.order_id),
u AS (SELECT l.line_id, arg_min(struct_pack(price := g.price), g.log_id) AS was
      FROM l JOIN medicine_log g ON g.medicine_id = l.medicine_id AND g.action_time > l.order_date GROUP BY 1),
p AS (SELECT l.*, CASE WHEN u.was IS NOT NULL THEN u.was.price WHEN order_date IS NOT NULL THEN m.price END AS list_price
      FROM l LEFT JOIN u ON u.line_id = l.line_id LEFT JOIN medicines m ON m.medicine_id = l.medicine_id)
SELECT line_id, list_price, list_price * quantity AS list_amount, line_amount - list_price * quantity AS deviation FROM p
"""


def order_reconciliation(db: Db) -> DataFrame:
    """Orders whose lines do not add up to the order's amount, and lines whose order does not exist.

    Orders without lines are left out: lines are kept for recent orders only.
    """
    sums = db["order_lines"].groupBy("order_id").agg(F.sum("line_amount").cast("decimal(20,2)").alias("lines_amount"))
    return (sums.join(db["purchase_orders"].select("order_id", "total_amount"), "order_id", "left")
            .withColumn("difference", (F.col("lines_amount") - F.col("total_amount")).cast("decimal(20,2)"))
            .where("difference is null or difference <> 0").select("order_id", "total_amount", "lines_amount", "difference"))


ORDER_RECONCILIATION_SQL = """
WITH l AS (SELECT order_id, sum(line_amount) AS lines_amount FROM order_lines GROUP BY 1)
SELECT l.order_id, total_amount, lines_amount, lines_amount - total_amount AS difference
FROM l LEFT JOIN purchase_orders o ON o.order_id = l.order_id WHERE total_amount IS DISTINCT FROM lines_amount
"""


def medicines_bought_together(db: Db, min_orders: int = 2) -> DataFrame:
    """Pairs of medicines that share at least `min_orders` orders, and how much more often than by chance.

    A lift above 1 means more often than if orders chose medicines independently.
    Medicines in fewer orders cannot form a pair and leave before orders are paired.
    """
    bought = db["order_lines"].where("medicine_id is not null").select("order_id", "medicine_id").distinct()
    n = bought.select(F.count_distinct("order_id")).scalar()
    orders = bought.groupBy("medicine_id").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_orders)
    frequent = bought.join(orders, "medicine_id")
    other = frequent.select("order_id", F.col("medicine_id").alias("other_id"), F.col("orders").alias("other_orders"))
    pairs = (frequent.join(other, "order_id").where("medicine_id < other_id")
             .groupBy("medicine_id", "other_id").agg(F.count(F.lit(1)).alias("orders_together"), F.first("orders").alias("a"), F.first("other_orders").alias("b")))
    lift = F.col("orders_together").cast("double") * n / (F.col("a").cast("double") * F.col("b"))
    return pairs.where(F.col("orders_together") >= min_orders).select("medicine_id", "other_id", "orders_together", lift.alias("lift"))


MEDICINES_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, medicine_id FROM order_lines WHERE medicine_id IS NOT NULL),
c AS (SELECT medicine_id, count(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.medicine_id, y.medicine_id AS other_id, count(*) AS orders_together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.medicine_id < y.medicine_id GROUP BY ALL HAVING count(*) >= 2)
SELECT p.*, CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM b) / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM p JOIN c x ON x.medicine_id = p.medicine_id JOIN c y ON y.medicine_id = p.other_id
"""
