"""Cleaning stored tables: rows without a parent, and suppliers entered twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medledger.operators.folding import spelling_labels, with_label
from medledger.operators.reports import DUCK_FOLD
from medledger.schema import TABLES

Db = dict[str, DataFrame]


def trace_orphans(db: Db) -> Db:
    """The tables that refer to others, with `missing`: the absent parent that makes a row an orphan, or NULL.

    `missing` is a struct of table_name and id. A row whose parent is an orphan
    shares the parent's fate, as in a cascading delete. Rows without a reference stay.
    """
    traced = {}
    for name, spec in TABLES.items():  # parents come before their children
        if name not in db or not spec.parents:
            continue
        (column, (parent, key)), = spec.parents.items()
        fate = traced[parent]["missing"] if parent in traced else F.lit(None).cast("struct<table_name:string,id:bigint>")
        parents = (traced.get(parent, db[parent]).select(F.col(key).alias("_parent"), fate.alias("_fate")).groupBy("_parent")
                   .agg(F.when(~F.bool_or(F.col("_fate").isNull()), F.min("_fate")).alias("_fate"), F.lit(True).alias("_found")))
        absent = F.struct(F.lit(parent).alias("table_name"), F.col(column).alias("id"))
        missing = F.when(F.col(column).isNotNull(), F.when(F.col("_found"), F.col("_fate")).otherwise(absent))
        traced[name] = db[name].join(parents, F.col(column) == F.col("_parent"), "left").withColumn("missing", missing).drop("_parent", "_fate", "_found")
    return traced


REMOVE_ORPHANS_SQL = """
WITH p AS (SELECT product_id, supplier_id FROM products WHERE supplier_id NOT IN (SELECT supplier_id FROM drug_suppliers))
SELECT 'products' AS table_name, product_id AS row_id, 'drug_suppliers' AS missing_table, supplier_id AS missing_id FROM p
UNION ALL SELECT 'medicines', medicine_id, 'drug_suppliers', p.supplier_id FROM medicines m JOIN p ON p.product_id = m.product_id
UNION ALL SELECT 'medicines', medicine_id, 'products', product_id FROM medicines WHERE product_id NOT IN (SELECT product_id FROM products)
UNION ALL SELECT 'purchase_orders', order_id, 'buyers', customer_id FROM purchase_orders WHERE customer_id NOT IN (SELECT customer_id FROM buyers)
"""


def merge_suppliers(db: Db) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(suppliers, products, replaced ids) after suppliers of one name became one.

    Names are equal ignoring case and accents; empty names stay apart. The
    smallest id stays, with the smallest spelling and the first known contact and
    address in order of ids. Replaced ids come as supplier_id and merged_into.
    """
    suppliers = db["drug_suppliers"]
    named = suppliers.where("s_name <> ''")
    labelled = with_label(suppliers, spelling_labels(named, name="s_name"), name="s_name")
    first = lambda c: F.min_by(c, F.when(F.col(c) != "", F.col("supplier_id"))).alias(c)
    merged = (labelled.where("_label is not null").groupBy("_label")
              .agg(F.min("supplier_id").alias("merged_into"), F.count(F.lit(1)).alias("_n"), first("contact"), first("s_address")).where("_n > 1"))
    members = labelled.join(merged.select("_label", "merged_into"), "_label", "left")
    single = members.where("merged_into is null").select(suppliers.columns)
    after = single.unionByName(merged.select(F.col("merged_into").alias("supplier_id"), F.col("_label").alias("s_name"), "contact", "s_address"))
    replaced = members.where("supplier_id <> merged_into").select("supplier_id", "merged_into")
    products = (db["products"].join(replaced, "supplier_id", "left").withColumn("supplier_id", F.coalesce("merged_into", "supplier_id"))
                .select(db["products"].columns))
    return after, products, replaced


def with_product_counts(suppliers: DataFrame, products: DataFrame) -> DataFrame:
    """Every supplier with `total_products`, the number of its products."""
    counts = products.where("supplier_id is not null").groupBy("supplier_id").agg(F.count(F.lit(1)).alias("total_products"))
    return suppliers.join(counts, "supplier_id", "left").withColumn("total_products", F.coalesce("total_products", F.lit(0)).cast("long"))


MERGE_DUPLICATE_SUPPLIERS_SQL = f"""
WITH g AS (SELECT *, CASE WHEN s_name <> '' THEN {DUCK_FOLD.format('s_name')} ELSE 'id ' || supplier_id END AS g, s_name <> '' AS named FROM drug_suppliers),
n AS (SELECT supplier_id, count(*) AS n FROM products GROUP BY 1)
SELECT min(g.supplier_id) AS supplier_id, min(s_name) AS s_name,
       CASE WHEN count(*) = 1 THEN min(contact) ELSE arg_min(contact, g.supplier_id) FILTER (contact <> '') END AS contact,
       CASE WHEN count(*) = 1 THEN min(s_address) ELSE arg_min(s_address, g.supplier_id) FILTER (s_address <> '') END AS s_address,
       coalesce(sum(n), 0) AS total_products
FROM g LEFT JOIN n ON n.supplier_id = g.supplier_id GROUP BY g, named
"""
