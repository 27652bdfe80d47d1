"""Cascading deletes along the foreign keys, downward only.

supplier -> product -> medicine and customer -> purchase_order. Each level is
a semi-join of the child table with the keys removed one level up, so a row
is removed only when its parent really is removed: a NULL reference, or one
that dangles with an id the caller also named, keeps its row. The audit log
has no foreign key and outlives its medicines.

The id set may be a list or a DataFrame of any size; it is deduplicated and
joined, never collected.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

Db = dict[str, DataFrame]

# Child tables, their reference column and the parent table it names.
CHILDREN: dict[str, list[tuple[str, str]]] = {
    "drug_suppliers": [("products", "supplier_id")],
    "products": [("medicines", "product_id")],
    "buyers": [("purchase_orders", "customer_id")],
}
KEYS = {"drug_suppliers": "supplier_id", "products": "product_id", "medicines": "medicine_id",
        "buyers": "customer_id", "purchase_orders": "order_id"}


def id_frame(spark: SparkSession, ids: Iterable[int] | DataFrame, column: str) -> DataFrame:
    if isinstance(ids, DataFrame):
        return ids.select(F.col(ids.columns[0]).cast(LongType()).alias(column))
    schema = StructType([StructField(column, LongType())])
    return spark.createDataFrame([(int(i),) for i in ids], schema)


def removed_rows(db: Db, table: str, ids: Iterable[int] | DataFrame) -> dict[str, DataFrame]:
    """Table name to the rows a cascading delete of `ids` from `table` removes."""
    key = KEYS[table]
    spark = db[table].sparkSession
    wanted = id_frame(spark, ids, key).distinct()
    out = {table: db[table].join(wanted, key, "left_semi")}
    frontier = [table]
    while frontier:
        parent = frontier.pop()
        for child, ref in CHILDREN.get(parent, []):
            if child not in db:
                continue
            gone = out[parent].select(F.col(KEYS[parent]).alias(ref))
            out[child] = db[child].join(gone, ref, "left_semi")
            frontier.append(child)
    return out


def cascade_delete(db: Db, table: str, ids: Iterable[int] | DataFrame) -> tuple[Db, DataFrame]:
    """(remaining tables, removed rows as table_name and row_id).

    The remaining tables are the changed ones only, each without its removed rows.
    """
    gone = removed_rows(db, table, ids)
    remaining = {t: db[t].join(r.select(KEYS[t]), KEYS[t], "left_anti") for t, r in gone.items()}
    listing = None
    for t, r in gone.items():
        part = r.select(F.lit(t).alias("table_name"), F.col(KEYS[t]).cast(LongType()).alias("row_id"))
        listing = part if listing is None else listing.unionByName(part)
    return remaining, listing


def cascade_dry_run(db: Db, table: str, ids: Iterable[int] | DataFrame) -> DataFrame:
    """How many rows each table would lose: table_name, removed_rows (0 if none)."""
    gone = removed_rows(db, table, ids)
    out = None
    for t, r in gone.items():
        part = r.agg(F.count(F.lit(1)).cast(LongType()).alias("removed_rows")).select(
            F.lit(t).alias("table_name"), "removed_rows")
        out = part if out is None else out.unionByName(part)
    return out
