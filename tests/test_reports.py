from decimal import Decimal as D

import pytest
from conftest import data
from duck import connect, multiset
from fixtures import edge, frame, rows, seed

from medledger.operators import reports as R
from medledger.plans import report_jobs as J

TABLES = ["medicines", "drug_suppliers", "products", "buyers", "purchase_orders"]
CASES = [
    ("list_medicines", R.LIST_MEDICINES_SQL), ("count_records", R.COUNT_RECORDS_SQL),
    ("table_row_counts", R.TABLE_ROW_COUNTS_SQL), ("dashboard_counts", R.DASHBOARD_COUNTS_SQL),
    ("supplier_summary", R.SUPPLIER_SUMMARY_SQL), ("premium_suppliers", R.PREMIUM_SUPPLIERS_SQL),
    ("category_avg_price", R.CATEGORY_AVG_PRICE_SQL), ("low_stock_products", R.LOW_STOCK_PRODUCTS_SQL),
    ("customer_sales", R.CUSTOMER_SALES_SQL), ("medicine_stock_value", R.MEDICINE_STOCK_VALUE_SQL),
    ("supplier_name_groups", R.SUPPLIER_NAME_GROUPS_SQL),
    ("category_stock_summary", R.CATEGORY_STOCK_SUMMARY_SQL), ("orders_by_month", R.ORDERS_BY_MONTH_SQL),
    ("buyer_order_history", R.BUYER_ORDER_HISTORY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference_sql(spark, folder, name, sql):
    path = data(folder)
    got = multiset(getattr(J, name)(spark, path).collect())
    want = multiset(connect(path, TABLES).execute(sql).fetchall())
    assert got == want


def test_empty_months_are_not_gathered_in_memory(spark):
    plan = J.buyer_order_history(spark, data("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" in plan and not {"Aggregate", "Window", "Sort", "Join"} & set(plan.split("Generate")[0].split())


def test_seed_reports(spark):
    db = seed(spark)
    assert rows(R.table_row_counts(db)) == sorted(
        [("Medicine", 5), ("Supplier", 3), ("Product", 4), ("Customer", 3), ("Purchase_Order", 4)], key=repr)
    assert rows(R.supplier_summary(db)) == [("Harbour Labs", 1), ("Nordic Remedies", 3)]
    assert rows(R.premium_suppliers(db)) == [("Nordic Remedies", 2)]  # the mean price is 18.10
    assert rows(R.category_avg_price(db)) == sorted(
        [("Respiratory", D("22.833333")), ("Ophthalmic", D("18.250000")), ("Wound care", D("3.750000"))], key=repr)
    assert rows(R.low_stock_products(db)) == [("Cough syrup", "Respiratory", 40), ("Inhalers", "Respiratory", 12)]
    assert rows(R.customer_sales(db)) == sorted(
        [("Mira Okafor", 2, D("19.75")), ("Tamsin Vale", 0, None), ("Elm Street Clinic", 2, D("113.10"))], key=repr)
    assert rows(R.medicine_stock_value(db)) == sorted([
        ("Tussolin", D("5.50"), 40, D("220.00")), ("Claroptin", D("18.25"), 220, D("4015.00")),
        ("Dermaseal", D("3.75"), 61, D("228.75")), ("Ventara", D("42.00"), 12, D("504.00")),
        ("Ventara Mini", D("21.00"), 12, D("252.00"))], key=repr)
    assert rows(R.dashboard_counts(db)) == [(5, 3, 4, 3, 4)]


def test_edge_reports(spark):
    db = edge(spark)
    # 'Acme' and 'ACME' merge; the label is the smallest spelling in code-point order
    assert rows(R.supplier_summary(db)) == sorted([("ACME", 2), ("Birch", 2)], key=repr)
    # m4 (25.00) equals the mean only when the product-less m6 is counted, so it does not qualify
    assert rows(R.premium_suppliers(db)) == [("Acme", 1)]
    assert rows(R.category_avg_price(db)) == sorted(
        [("PAIN", D("26.666667")), (None, D("25.000000")), ("Cold", D("5.000000"))], key=repr)
    assert rows(R.low_stock_products(db)) == sorted([("p1", "Pain", 49), ("p4", "Cold", 0), ("p5", "Empty", 10)],
                                                    key=repr)
    assert rows(R.customer_sales(db)) == sorted([("Sam", 2, D("15.50")), ("Sam", 1, D("7.00")), ("Lee", 0, None)],
                                                key=repr)
    assert rows(R.medicine_stock_value(db)) == sorted([
        ("m1", D("30.00"), 49, D("1470.00")), ("m2", D("40.00"), 49, D("1960.00")),
        ("m3", D("10.00"), 50, D("500.00")), ("m4", D("25.00"), None, None),
        ("m5", D("5.00"), 0, D("0.00"))], key=repr)


def test_accent_and_case_fold_but_space_counts(spark):
    db = dict(seed(spark))
    db["drug_suppliers"] = frame(spark, "drug_suppliers", [
        (1, "Acme", None, None), (2, "ACME", None, None), (3, "Acmé", None, None), (4, "Acme ", None, None),
        (5, "Straße", None, None), (6, "STRASSE", None, None), (7, "", None, None)])
    db["products"] = frame(spark, "products", [(i, f"p{i}", None, 1, i) for i in range(1, 8)])
    assert rows(R.supplier_summary(db)) == sorted(
        [("", 1), ("ACME", 3), ("Acme ", 1), ("STRASSE", 2)], key=repr)
    assert rows(R.supplier_name_groups(db)) == sorted([("ACME", 3, 3), ("STRASSE", 2, 2)], key=repr)


def test_premium_threshold_is_exact(spark):
    meds = [(i, f"m{i}", D("10.00"), 1) for i in range(1, 30000)] + [(30000, "cheap", D("9.99"), 2)]
    db = dict(seed(spark), medicines=frame(spark, "medicines", meds))
    # the mean is 9.99996...; every 10.00 medicine is above it
    assert rows(R.premium_suppliers(db)) == [("Harbour Labs", 1)]


def test_mean_rounds_half_up_exactly(spark):
    meds = [(1, "a", D("0.01"), 1), (2, "b", D("0.00"), 1), (3, "c", D("0.00"), 1),
            (4, "d", D("0.01"), 2), (5, "e", D("0.00"), 2), (6, "f", D("0.00"), 2), (7, "g", D("0.00"), 2),
            (8, "h", D("0.00"), 2), (9, "i", D("0.00"), 2), (10, "j", D("0.00"), 2), (11, "k", D("0.00"), 2)]
    db = dict(seed(spark), medicines=frame(spark, "medicines", meds))
    got = dict(rows(R.category_avg_price(db)))
    assert got["Respiratory"] == D("0.003333")     # 0.01 / 3
    assert got["Ophthalmic"] == D("0.001250")  # 0.01 / 8, a half-way value rounded up


def test_empty_tables(spark):
    db = {k: v.limit(0) for k, v in seed(spark).items()}
    assert rows(R.dashboard_counts(db)) == [(0, 0, 0, 0, 0)]
    assert [c for _, c in rows(R.table_row_counts(db))] == [0] * 5
    for name in ["supplier_summary", "premium_suppliers", "category_avg_price", "customer_sales",
                 "medicine_stock_value", "low_stock_products"]:
        assert R.REPORTS[name](db).count() == 0


def test_count_records_unknown_table_is_an_error(spark):
    with pytest.raises(ValueError):
        J.count_records(spark, data("sf0.001"), "no_such_table")
    assert rows(J.count_records(spark, data("sf0.001"), "admins"))[0][0] == "admins"


def test_assign_ids_are_dense_and_independent_of_partitioning(spark):
    from medledger.operators.loading import assign_ids
    from medledger.sources import read_batch
    intake = read_batch(spark, data("odd"), "order_intake").select("seq").distinct()
    a = rows(assign_ids(intake.repartition(1), "order_id", 100, rows_per_bucket=17))
    b = rows(assign_ids(intake.repartition(6, "seq"), "order_id", 100, rows_per_bucket=17))
    assert a == b
    assert sorted(x[1] for x in a) == list(range(101, 101 + len(a)))
    assert [x[1] for x in sorted(a)] == sorted(x[1] for x in a)


def test_category_stock_summary_edge(spark):
    got = rows(R.category_stock_summary(edge(spark)))
    # p1 (49) and p2 (50) merge as PAIN; p3 has a NULL category and NULL stock
    assert got == sorted([("PAIN", 2, 99, 1), (None, 1, 0, 0), ("Cold", 1, 0, 1), ("Empty", 1, 10, 1)], key=repr)
