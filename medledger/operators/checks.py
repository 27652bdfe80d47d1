"""Integrity checks for incoming batches and stored tables.

Parquet enforces no constraint, so each rule of the table specs becomes a job
that returns the offending rows, usable alone or as the gate in front of a
change. Each check is one projection (the rules of a row are evaluated side by
side and exploded into findings) or an anti-join against the parent's keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from medledger.functions import code_points, to_money
from medledger.operators.folding import spelling_labels, with_label
from medledger.operators.reports import DUCK_FOLD, DUCK_MONEY
from medledger.schema import TABLES

Db = dict[str, DataFrame]

FINDING = "struct<column_name:string,rule:string>"


def _finding(column: str, rule: Column) -> Column:
    return F.struct(F.lit(column).alias("column_name"), rule.alias("rule"))


def _explode_findings(df: DataFrame, keep: list[str], findings: list[Column]) -> DataFrame:
    """One row per non-NULL rule among `findings`, with the `keep` columns."""
    arr = F.filter(F.array(*findings), lambda f: f["rule"].isNotNull())
    return (df.select(*keep, F.explode(arr).alias("_f"))
            .select(*keep, F.col("_f.column_name").alias("column_name"), F.col("_f.rule").alias("rule")))


def text_rule(c: str, limit: int | None, required: bool) -> Column:
    rule = F.lit(None).cast(StringType())
    if limit is not None:
        rule = F.when(code_points(c) > limit, F.lit("length")).otherwise(rule)
    if required:
        rule = F.when(F.col(c).isNull(), F.lit("not_null")).otherwise(rule)
    return rule


def money_rule(c: str, required: bool = True) -> Column:
    """'not_null' for NULL, 'decimal_range' for NaN, infinite or beyond +-99,999,999.99."""
    rule = F.when(F.col(c).isNotNull() & to_money(c).isNull(), F.lit("decimal_range"))
    if required:
        rule = F.when(F.col(c).isNull(), F.lit("not_null")).otherwise(rule)
    return rule


def check_columns(batches: Db) -> DataFrame:
    """Missing required values, over-long text and out-of-range money in the incoming batches.

    `batches` holds any of product_intake, order_intake, medicine_changes and
    signups. Copies count once. Columns: source, seq, column_name, rule.
    """
    parts = []
    if "product_intake" in batches:
        b = batches["product_intake"].distinct()
        parts.append(("product_intake", b, [
            _finding("p_name", text_rule("p_name", 100, True)),
            _finding("category", text_rule("category", 50, False))]))
    if "order_intake" in batches:
        b = batches["order_intake"].distinct()
        parts.append(("order_intake", b, [_finding("total_amount", money_rule("total_amount"))]))
    if "medicine_changes" in batches:
        b = (batches["medicine_changes"].select("seq", "op", "m_name", "price").distinct()
             .where(F.col("op").isin("INSERT", "UPDATE")))
        parts.append(("medicine_changes", b, [
            _finding("m_name", text_rule("m_name", 100, True)),
            _finding("price", money_rule("price"))]))
    if "signups" in batches:
        b = batches["signups"].distinct()
        parts.append(("signups", b, [
            _finding("username", text_rule("username", 50, True)),
            _finding("password", text_rule("password", None, True))]))
    if not parts:
        raise ValueError(f"no batch to check among {sorted(batches)}")
    out = None
    for source, df, findings in parts:
        f = _explode_findings(df.withColumn("source", F.lit(source)), ["source", "seq"], findings)
        out = f if out is None else out.unionByName(f)
    return out


def missing_parent(rows: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Rows whose non-NULL `column` names no `parent_key` of `parent`."""
    keys = parent.select(F.col(parent_key).alias(column))
    return rows.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def check_foreign_keys(db: Db, batches: Db) -> DataFrame:
    """Batch rows whose non-NULL reference names no parent row.

    Columns: source, seq, column_name, value (the missing id). NULL references
    are valid. Changes are checked only where op is exactly INSERT or UPDATE.
    """
    specs = [
        ("product_intake", "supplier_id", "drug_suppliers", "supplier_id", None),
        ("order_intake", "customer_id", "buyers", "customer_id", None),
        ("medicine_changes", "product_id", "products", "product_id", F.col("op").isin("INSERT", "UPDATE")),
    ]
    out = None
    for source, column, parent, key, only in specs:
        if source not in batches:
            continue
        rows = batches[source].select("seq", column, *(["op"] if only is not None else [])).distinct()
        if only is not None:
            rows = rows.where(only)
        found = missing_parent(rows, column, db[parent], key).select(
            F.lit(source).alias("source"), "seq", F.lit(column).alias("column_name"),
            F.col(column).cast(LongType()).alias("value"))
        out = found if out is None else out.unionByName(found)
    if out is None:
        raise ValueError(f"no batch with references among {sorted(batches)}")
    return out


def input_bound_findings(changes: DataFrame) -> DataFrame:
    """Medicine changes breaking the form's limits: seq and column_name.

    UPDATE and DELETE need a medicine_id of at least 1; INSERT and UPDATE need
    a price of at least 0 and a product_id of at least 1. NaN and NULL prices
    and NULL product ids break no bound; other ops are not checked.
    """
    c = changes.select("seq", "op", "medicine_id", "price", "product_id").distinct()
    op = F.col("op")
    ud, iu = op.isin("UPDATE", "DELETE"), op.isin("INSERT", "UPDATE")
    return _explode_findings(c, ["seq"], [
        _finding("medicine_id", F.when(ud & (F.col("medicine_id").isNull() | (F.col("medicine_id") < 1)),
                                       F.lit("input_bounds"))),
        _finding("price", F.when(iu & (F.col("price") < 0), F.lit("input_bounds"))),
        _finding("product_id", F.when(iu & (F.col("product_id") < 1), F.lit("input_bounds"))),
    ]).select("seq", "column_name")


def integrity_audit(db: Db, parents: Db | None = None) -> DataFrame:
    """Every stored row that breaks a declared constraint: table_name, row_id, column_name, rule.

    Rules: required values, lengths in code points, repeated first-column keys,
    admin usernames repeated ignoring case and accents, and references to
    missing parents. Repeated rows give repeated findings. References are looked
    up in `parents`, by default in `db` itself.
    """
    parents = db if parents is None else parents
    out = None

    def add(df):
        nonlocal out
        out = df if out is None else out.unionByName(df)

    for name, spec in TABLES.items():
        if name not in db:
            continue
        t = db[name]
        key = spec.key
        rules = []
        for c in spec.columns:
            limit = spec.max_chars.get(c)
            required = c in spec.required
            if limit is None and not required:
                continue
            rules.append(_finding(c, text_rule(c, limit, required)))
        base = t.withColumn("table_name", F.lit(name)).withColumn("row_id", F.col(key).cast(LongType()))
        add(_explode_findings(base, ["table_name", "row_id"], rules))

        repeated = t.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(key)
        add(t.join(repeated, key, "left_semi").select(
            F.lit(name).alias("table_name"), F.col(key).cast(LongType()).alias("row_id"),
            F.lit(key).alias("column_name"), F.lit("unique").alias("rule")))

        for c in spec.folded_unique:
            labels = spelling_labels(t.select(c), name=c)
            labelled = with_label(t, labels, name=c)
            dup = (labelled.where(F.col("_label").isNotNull()).groupBy("_label")
                   .agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_label"))
            add(labelled.join(dup, "_label", "left_semi").select(
                F.lit(name).alias("table_name"), F.col(key).cast(LongType()).alias("row_id"),
                F.lit(c).alias("column_name"), F.lit("unique").alias("rule")))

        for c, (parent, pkey) in spec.parents.items():
            if parent not in parents:
                continue
            add(missing_parent(t, c, parents[parent], pkey).select(
                F.lit(name).alias("table_name"), F.col(key).cast(LongType()).alias("row_id"),
                F.lit(c).alias("column_name"), F.lit("foreign_key").alias("rule")))
    return out


CHECK_COLUMNS_SQL = f"""
WITH pi AS (SELECT DISTINCT * FROM product_intake),
oi AS (SELECT DISTINCT * FROM order_intake),
mc AS (SELECT DISTINCT seq, op, m_name, price FROM medicine_changes WHERE op IN ('INSERT', 'UPDATE')),
su AS (SELECT DISTINCT * FROM signups)
SELECT 'product_intake' AS source, seq, 'p_name' AS column_name,
       CASE WHEN p_name IS NULL THEN 'not_null' ELSE 'length' END AS rule
FROM pi WHERE p_name IS NULL OR length(p_name) > 100
UNION ALL SELECT 'product_intake', seq, 'category', 'length' FROM pi WHERE length(category) > 50
UNION ALL SELECT 'order_intake', seq, 'total_amount',
       CASE WHEN total_amount IS NULL THEN 'not_null' ELSE 'decimal_range' END
FROM oi WHERE total_amount IS NULL OR {DUCK_MONEY.format('total_amount')} IS NULL
UNION ALL SELECT 'medicine_changes', seq, 'm_name', CASE WHEN m_name IS NULL THEN 'not_null' ELSE 'length' END
FROM mc WHERE m_name IS NULL OR length(m_name) > 100
UNION ALL SELECT 'medicine_changes', seq, 'price', CASE WHEN price IS NULL THEN 'not_null' ELSE 'decimal_range' END
FROM mc WHERE price IS NULL OR {DUCK_MONEY.format('price')} IS NULL
UNION ALL SELECT 'signups', seq, 'username', CASE WHEN username IS NULL THEN 'not_null' ELSE 'length' END
FROM su WHERE username IS NULL OR length(username) > 50
UNION ALL SELECT 'signups', seq, 'password', 'not_null' FROM su WHERE password IS NULL
"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT DISTINCT 'product_intake' AS source, seq, 'supplier_id' AS column_name, supplier_id AS value
FROM product_intake
WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM drug_suppliers WHERE supplier_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'order_intake', seq, 'customer_id', customer_id FROM order_intake
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM buyers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'medicine_changes', seq, 'product_id', product_id FROM medicine_changes
WHERE op IN ('INSERT', 'UPDATE') AND product_id IS NOT NULL
  AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
"""

CHECK_INPUT_BOUNDS_SQL = """
WITH c AS (SELECT DISTINCT seq, op, medicine_id, price, product_id FROM medicine_changes)
SELECT seq, 'medicine_id' AS column_name FROM c
WHERE op IN ('UPDATE', 'DELETE') AND (medicine_id IS NULL OR medicine_id < 1)
UNION ALL SELECT seq, 'price' FROM c WHERE op IN ('INSERT', 'UPDATE') AND price < 0 AND NOT isnan(price)
UNION ALL SELECT seq, 'product_id' FROM c WHERE op IN ('INSERT', 'UPDATE') AND product_id < 1
"""


def _integrity_audit_sql() -> str:
    parts = []
    for name, spec in TABLES.items():
        k = spec.key
        for c in spec.columns:
            if c in spec.required:
                parts.append(f"SELECT '{name}', {k}, '{c}', 'not_null' FROM {name} WHERE {c} IS NULL")
            if c in spec.max_chars:
                parts.append(f"SELECT '{name}', {k}, '{c}', 'length' FROM {name} WHERE length({c}) > {spec.max_chars[c]}")
        parts.append(f"SELECT '{name}', {k}, '{k}', 'unique' FROM {name} WHERE {k} IN "
                     f"(SELECT {k} FROM {name} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1)")
        for c in spec.folded_unique:
            f = DUCK_FOLD.format(c)
            parts.append(f"SELECT '{name}', {k}, '{c}', 'unique' FROM {name} WHERE {f} IN "
                         f"(SELECT {f} FROM {name} WHERE {c} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)")
        for c, (parent, pk) in spec.parents.items():
            parts.append(f"SELECT '{name}', {k}, '{c}', 'foreign_key' FROM {name} WHERE {c} IS NOT NULL "
                         f"AND {c} NOT IN (SELECT {pk} FROM {parent} WHERE {pk} IS NOT NULL)")
    body = "\nUNION ALL ".join(parts)
    return f"SELECT * FROM ({body}) AS t(table_name, row_id, column_name, rule)"


# The declared rules of every stored table, one SELECT per rule.
INTEGRITY_AUDIT_SQL = _integrity_audit_sql()
