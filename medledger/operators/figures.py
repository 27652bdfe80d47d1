"""Reports kept current from what a batch of medicine changes replaced and added.

Supplier, category and stock reports depend on the medicines only through how
many medicines each product has at each price. Such counts can be taken back, and
the next lower price is still known when a product's dearest medicine goes. So
after a batch the reports come from the updated counts, and the medicines table
is not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medledger.functions import fold
from medledger.operators.changes import after_changes_sql
from medledger.operators.reports import CATEGORY_AVG_PRICE_SQL, DUCK_FOLD, PREMIUM_SUPPLIERS_SQL, category_means, products_per_supplier_name
from medledger.operators.sales import SUPPLIER_STOCK_SUMMARY_SQL, stock_per_supplier_name

Db = dict[str, DataFrame]

# Report: its label, its compared value and its reference SQL.
FIGURES = {
    "premium_suppliers": ("s_name", "total_products", PREMIUM_SUPPLIERS_SQL),
    "category_avg_price": ("category", "avg_price", CATEGORY_AVG_PRICE_SQL),
    "supplier_stock_summary": ("s_name", "stock_value", SUPPLIER_STOCK_SUMMARY_SQL),
}


def price_counts(medicines: DataFrame) -> DataFrame:
    """How many medicines each product has at each price: product_id, price, n."""
    return medicines.groupBy("product_id", "price").agg(F.count(F.lit(1)).alias("n"))


def updated_counts(counts: DataFrame, replaced: DataFrame, changed: DataFrame) -> DataFrame:
    """`counts` after a batch, from the medicines it replaced and the values it gave them."""
    gone = replaced.select("product_id", "price", F.lit(-1).cast("long").alias("n"))
    new = changed.where("action <> 'DELETE'").select("product_id", "price", F.lit(1).cast("long").alias("n"))
    return (counts.select("product_id", "price", "n").unionByName(gone).unionByName(new)
            .groupBy("product_id", "price").agg(F.sum("n").alias("n")).where("n <> 0"))


def figures(counts: DataFrame, db: Db) -> Db:
    """The reports of `FIGURES` from price counts, the products and the suppliers."""
    total, n = counts.select(F.sum(F.col("price") * F.col("n"))).scalar(), counts.select(F.sum("n")).scalar()
    of_products = counts.where("product_id is not null")
    premium = of_products.where(F.col("price") * n > total).select("product_id").distinct()
    per_product = of_products.groupBy("product_id").agg(F.sum(F.col("price") * F.col("n")).cast("decimal(20,2)").alias("s"), F.sum("n").alias("n"))
    return {
        "premium_suppliers": products_per_supplier_name(db["products"].join(premium, "product_id", "left_semi"), db["drug_suppliers"]),
        "category_avg_price": category_means(per_product, db["products"]),
        "supplier_stock_summary": stock_per_supplier_name(per_product.select("product_id", F.col("s").alias("prices")), db["products"], db["drug_suppliers"]),
    }


def changed_figures(before: Db, after: Db) -> DataFrame:
    """The report rows whose value differs: report, label, value_before, value_after.

    Rows belong together if their labels are equal ignoring case and accents. A
    row that is missing on one side has no value there.
    """
    sides = None
    for side, reports in (("before", before), ("after", after)):
        for name, (label, value, _) in FIGURES.items():
            part = reports[name].select(F.lit(name).alias("report"), F.col(label).alias("label"), F.col(value).cast("decimal(38,6)").alias("value"),
                                        F.lit(side).alias("side"))
            sides = part if sides is None else sides.unionByName(part)
    of = lambda side, column: F.max(F.when(F.col("side") == side, F.col(column)))
    return (sides.groupBy("report", fold("label").alias("folded"))
            .agg(F.coalesce(of("after", "label"), of("before", "label")).alias("label"),
                 of("before", "value").alias("value_before"), of("after", "value").alias("value_after"))
            .where(~F.col("value_before").eqNullSafe(F.col("value_after"))).drop("folded"))


# Each report over the medicines before and after the batch, side by side.
REPORT_CHANGES_SQL = "\nUNION ALL ".join(f"""
SELECT '{name}' AS report, coalesce(a.{label}, b.{label}) AS label, CAST(b.{value} AS DECIMAL(38,6)) AS value_before, CAST(a.{value} AS DECIMAL(38,6)) AS value_after
FROM ({sql}) b FULL JOIN ({after_changes_sql(sql)}) a ON {DUCK_FOLD.format('a.' + label)} IS NOT DISTINCT FROM {DUCK_FOLD.format('b.' + label)}
WHERE b.{value} IS DISTINCT FROM a.{value}""" for name, (label, value, sql) in FIGURES.items())
