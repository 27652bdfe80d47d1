"""Small hand-made inventories with known results.

The seed inventory is a tiny sample inventory with results worked out by
hand; the edge inventory is made up for these tests to hit namesakes, NULLs,
childless parents and thresholds.
"""

from __future__ import annotations

from decimal import Decimal as D

from medledger.schema import BATCHES, TABLES


def frame(spark, table, rows):
    spec = TABLES.get(table) or BATCHES[table]
    return spark.createDataFrame(rows, spec.schema)


def seed(spark):
    return {
        "drug_suppliers": frame(spark, "drug_suppliers", [(1, "Harbour Labs", None, None), (2, "Nordic Remedies", None, None),
                                                          (3, "Quarry Health", None, None)]),
        "products": frame(spark, "products", [(1, "Cough syrup", "Respiratory", 40, 1), (2, "Eye drops", "Ophthalmic", 220, 2),
                                              (3, "Bandages", "Wound care", 61, 2), (4, "Inhalers", "Respiratory", 12, 2)]),
        "medicines": frame(spark, "medicines", [(1, "Tussolin", D("5.50"), 1), (2, "Claroptin", D("18.25"), 2), (3, "Dermaseal", D("3.75"), 3),
                                                (4, "Ventara", D("42.00"), 4), (5, "Ventara Mini", D("21.00"), 4)]),
        "buyers": frame(spark, "buyers", [(1, "Mira Okafor", None, None), (2, "Tamsin Vale", None, None), (3, "Elm Street Clinic", None, None)]),
        "purchase_orders": frame(spark, "purchase_orders", [(1, None, D("12.50"), 1, 2), (2, None, D("80.00"), 3, 9),
                                                            (3, None, D("7.25"), 1, 1), (4, None, D("33.10"), 3, 4)]),
        "medicine_log": frame(spark, "medicine_log", []),
        "admins": frame(spark, "admins", []),
    }


def edge(spark):
    return {
        "drug_suppliers": frame(spark, "drug_suppliers", [(1, "Acme", None, None), (2, "ACME", None, None),
                                                          (3, "Birch", None, None), (4, "Cedar", None, None)]),
        "products": frame(spark, "products", [(1, "p1", "Pain", 49, 1), (2, "p2", "PAIN", 50, 2),
                                              (3, "p3", None, None, 3), (4, "p4", "Cold", 0, None),
                                              (5, "p5", "Empty", 10, 3)]),
        "medicines": frame(spark, "medicines", [(1, "m1", D("30.00"), 1), (2, "m2", D("40.00"), 1),
                                                (3, "m3", D("10.00"), 2), (4, "m4", D("25.00"), 3),
                                                (5, "m5", D("5.00"), 4), (6, "m6", D("40.00"), None)]),
        "buyers": frame(spark, "buyers", [(1, "Sam", None, None), (2, "Sam", None, None), (3, "Lee", None, None)]),
        "purchase_orders": frame(spark, "purchase_orders", [(1, None, D("10.00"), 1, 1), (2, None, D("5.50"), 1, 2),
                                                            (3, None, D("7.00"), 2, 1), (4, None, D("9.00"), None, 1)]),
        "medicine_log": frame(spark, "medicine_log", []),
        "admins": frame(spark, "admins", []),
    }


# (seq, op, medicine_id, m_name, price, product_id, submitted_at) against the edge inventory
EDGE_CHANGES = [
    (1, "UPDATE", 1, "m1b", 31.00, 1, None),
    (2, "UPDATE", 1, "m1b", 31.00, 1, None),
    (3, "UPDATE", 1, "m1c", 32.00, 99, None),
    (4, "DELETE", 6, None, None, None, None),
    (5, "UPDATE", 6, "m6b", 1.00, 1, None),
    (6, "UPDATE", 7, "early", 1.00, 1, None),
    (7, "INSERT", None, "m7", 1.005, 2, None),
    (8, "UPDATE", 7, "m7", 2.00, 2, None),
    (9, "INSERT", None, "negative", -1.00, 1, None),
    (10, "INSERT", None, "huge", 100000000.00, 1, None),
]


def rows(df, *cols):
    """The rows of `df` as a sorted list of tuples (a multiset comparison)."""
    sel = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in sel.collect()), key=repr)
