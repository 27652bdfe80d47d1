"""Declared shape of the inventory tables and of the batches that change them.

Parquet enforces none of these rules, so the checks in
`medledger.operators.checks` read them from here: required columns, text
limits in code points, parent tables, and the defaults of omitted columns.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql.types import StructType


@dataclass(frozen=True)
class TableSpec:
    name: str
    ddl: str                                  # Spark DDL, in declared column order
    key: str | None = None                    # generated primary key (first column)
    required: tuple[str, ...] = ()            # NOT NULL columns
    max_chars: dict[str, int] = field(default_factory=dict)
    parents: dict[str, tuple[str, str]] = field(default_factory=dict)  # column -> (table, key)
    defaults: dict[str, object] = field(default_factory=dict)          # "now" means the batch time
    folded_unique: tuple[str, ...] = ()       # unique ignoring case and accents

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        """Column names in declared order, read from the DDL (no session needed)."""
        return [part.split()[0] for part in re.split(r",\s*(?![^()]*\))", self.ddl)]


TABLES: dict[str, TableSpec] = {
    "drug_suppliers": TableSpec(
        "drug_suppliers",
        "supplier_id BIGINT, s_name STRING, contact STRING, s_address STRING",
        key="supplier_id",
        required=("supplier_id", "s_name"),
        max_chars={"s_name": 100, "contact": 50},
    ),
    "products": TableSpec(
        "products",
        "product_id BIGINT, p_name STRING, category STRING, stock_quantity INT, supplier_id BIGINT",
        key="product_id",
        required=("product_id", "p_name"),
        max_chars={"p_name": 100, "category": 50},
        parents={"supplier_id": ("drug_suppliers", "supplier_id")},
        defaults={"stock_quantity": 0},
    ),
    "medicines": TableSpec(
        "medicines",
        "medicine_id BIGINT, m_name STRING, price DECIMAL(10,2), product_id BIGINT",
        key="medicine_id",
        required=("medicine_id", "m_name", "price"),
        max_chars={"m_name": 100},
        parents={"product_id": ("products", "product_id")},
    ),
    "buyers": TableSpec(
        "buyers",
        "customer_id BIGINT, c_name STRING, contact STRING, c_address STRING",
        key="customer_id",
        required=("customer_id", "c_name"),
        max_chars={"c_name": 100, "contact": 50},
    ),
    "purchase_orders": TableSpec(
        "purchase_orders",
        "order_id BIGINT, order_date TIMESTAMP, total_amount DECIMAL(10,2), customer_id BIGINT, quantity INT",
        key="order_id",
        required=("order_id", "total_amount"),
        parents={"customer_id": ("buyers", "customer_id")},
        defaults={"order_date": "now", "quantity": 0},
    ),
    "medicine_log": TableSpec(
        "medicine_log",
        "log_id BIGINT, action_type STRING, medicine_id BIGINT, m_name STRING, "
        "price DECIMAL(10,2), product_id BIGINT, action_time TIMESTAMP",
        key="log_id",
        required=("log_id",),
        max_chars={"action_type": 10, "m_name": 100},
        defaults={"action_time": "now"},
    ),
    "admins": TableSpec(
        "admins",
        "admin_id BIGINT, username STRING, password STRING",
        key="admin_id",
        required=("admin_id", "username", "password"),
        max_chars={"username": 50, "password": 255},
        folded_unique=("username",),
    ),
}

# Raw input batches. Each is ordered by its first column; rows equal in it are copies.
BATCHES: dict[str, TableSpec] = {
    "medicine_changes": TableSpec(
        "medicine_changes",
        "seq BIGINT, op STRING, medicine_id BIGINT, m_name STRING, price DOUBLE, "
        "product_id BIGINT, submitted_at TIMESTAMP",
    ),
    "login_attempts": TableSpec(
        "login_attempts",
        "attempt_id BIGINT, username STRING, password STRING, attempted_at TIMESTAMP",
    ),
    "signups": TableSpec("signups", "seq BIGINT, username STRING, password STRING"),
    "product_intake": TableSpec(
        "product_intake", "seq BIGINT, p_name STRING, category STRING, supplier_id BIGINT"
    ),
    "order_intake": TableSpec(
        "order_intake", "seq BIGINT, total_amount DOUBLE, customer_id BIGINT, quantity INT"
    ),
}

# What recent orders were for: one row per medicine and order line. The lines
# are a detail of the orders, not one of the seven inventory tables.
ORDER_LINES = TableSpec(
    "order_lines",
    "line_id BIGINT, order_id BIGINT, medicine_id BIGINT, quantity INT, line_amount DECIMAL(10,2)",
    key="line_id",
)

# The five business tables of the dashboard, with the labels of the row-count
# report, in its order.
BUSINESS_TABLES: tuple[tuple[str, str, str], ...] = (
    ("medicines", "Medicine", "medicines"),
    ("drug_suppliers", "Supplier", "suppliers"),
    ("products", "Product", "products"),
    ("buyers", "Customer", "customers"),
    ("purchase_orders", "Purchase_Order", "orders"),
)


def spec(name: str) -> TableSpec:
    if name in TABLES:
        return TABLES[name]
    if name in BATCHES:
        return BATCHES[name]
    if name == ORDER_LINES.name:
        return ORDER_LINES
    raise KeyError(f"unknown table {name!r}; known: {sorted(TABLES) + sorted(BATCHES)}")
