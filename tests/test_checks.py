import math
from decimal import Decimal as D

import pytest
from conftest import data
from sequential_model import money

from medledger.operators import checks
from medledger.operators.cascade import cascade_delete, cascade_dry_run
from medledger.schema import TABLES
from medledger.sources import load_tables, read_batch

BATCHES = ["product_intake", "order_intake", "medicine_changes", "signups"]


def _bad_money(x):
    return x is not None and money(x) is None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_check_columns_matches_brute_force(spark, folder):
    b = {n: read_batch(spark, data(folder), n) for n in BATCHES}
    want = set()
    for r in {tuple(x) for x in b["product_intake"].collect()}:
        seq, name, cat, _ = r
        if name is None:
            want.add(("product_intake", seq, "p_name", "not_null"))
        elif len(name) > 100:
            want.add(("product_intake", seq, "p_name", "length"))
        if cat is not None and len(cat) > 50:
            want.add(("product_intake", seq, "category", "length"))
    for seq, amount, _, _ in {tuple(x) for x in b["order_intake"].collect()}:
        if amount is None:
            want.add(("order_intake", seq, "total_amount", "not_null"))
        elif _bad_money(amount):
            want.add(("order_intake", seq, "total_amount", "decimal_range"))
    for r in {tuple(x)[:6] for x in b["medicine_changes"].collect()}:
        seq, op, _, name, price, _ = r
        if op not in ("INSERT", "UPDATE"):
            continue
        if name is None:
            want.add(("medicine_changes", seq, "m_name", "not_null"))
        elif len(name) > 100:
            want.add(("medicine_changes", seq, "m_name", "length"))
        if price is None:
            want.add(("medicine_changes", seq, "price", "not_null"))
        elif _bad_money(price):
            want.add(("medicine_changes", seq, "price", "decimal_range"))
    for seq, u, p in {tuple(x) for x in b["signups"].collect()}:
        if u is None:
            want.add(("signups", seq, "username", "not_null"))
        elif len(u) > 50:
            want.add(("signups", seq, "username", "length"))
        if p is None:
            want.add(("signups", seq, "password", "not_null"))
    got = [tuple(r) for r in checks.check_columns(b).collect()]
    assert len(got) == len(set(got)) and set(got) == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_foreign_keys_and_bounds(spark, folder):
    db = load_tables(spark, data(folder), ["drug_suppliers", "buyers", "products"])
    b = {n: read_batch(spark, data(folder), n) for n in BATCHES}
    sup = {r.supplier_id for r in db["drug_suppliers"].collect()}
    cus = {r.customer_id for r in db["buyers"].collect()}
    pro = {r.product_id for r in db["products"].collect()}
    want = {("product_intake", r[0], "supplier_id", r[3]) for r in b["product_intake"].collect()
            if r[3] is not None and r[3] not in sup}
    want |= {("order_intake", r[0], "customer_id", r[2]) for r in b["order_intake"].collect()
             if r[2] is not None and r[2] not in cus}
    want |= {("medicine_changes", r[0], "product_id", r[5]) for r in b["medicine_changes"].collect()
             if r[1] in ("INSERT", "UPDATE") and r[5] is not None and r[5] not in pro}
    got = [tuple(r) for r in checks.check_foreign_keys(db, b).collect()]
    assert len(got) == len(set(got)) and set(got) == want

    bounds = set()
    for seq, op, mid, _, price, pid, _ in {tuple(x) for x in b["medicine_changes"].collect()}:
        if op in ("UPDATE", "DELETE") and (mid is None or mid < 1):
            bounds.add((seq, "medicine_id"))
        if op in ("INSERT", "UPDATE") and price is not None and not math.isnan(price) and price < 0:
            bounds.add((seq, "price"))
        if op in ("INSERT", "UPDATE") and pid is not None and pid < 1:
            bounds.add((seq, "product_id"))
    got = [tuple(r) for r in checks.input_bound_findings(b["medicine_changes"]).collect()]
    assert len(got) == len(set(got)) and set(got) == bounds


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_integrity_audit_matches_brute_force(spark, folder):
    from text_fold import fold
    db = load_tables(spark, data(folder))
    t = {n: [r.asDict() for r in df.collect()] for n, df in db.items()}
    want = []
    for name, spec in TABLES.items():
        keys = [r[spec.key] for r in t[name]]
        for r in t[name]:
            rid = r[spec.key]
            for c in spec.columns:
                v = r[c]
                if c in spec.required and v is None:
                    want.append((name, rid, c, "not_null"))
                elif c in spec.max_chars and v is not None and len(v) > spec.max_chars[c]:
                    want.append((name, rid, c, "length"))
            if rid is not None and keys.count(rid) > 1:
                want.append((name, rid, spec.key, "unique"))
            for c in spec.folded_unique:
                if r[c] is not None and sum(fold(x[c]) == fold(r[c]) for x in t[name] if x[c] is not None) > 1:
                    want.append((name, rid, c, "unique"))
            for c, (parent, pkey) in spec.parents.items():
                if r[c] is not None and r[c] not in {p[pkey] for p in t[parent]}:
                    want.append((name, rid, c, "foreign_key"))
    got = sorted((tuple(r) for r in checks.integrity_audit(db).collect()), key=repr)
    assert got == sorted(want, key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cascade_removes_exactly_the_dependants(spark, folder):
    db = load_tables(spark, data(folder), ["drug_suppliers", "products", "medicines"])
    ids = [3, 3, 5, 10 ** 12]
    remaining, removed = cascade_delete(db, "drug_suppliers", ids)
    sup = {r.supplier_id for r in db["drug_suppliers"].collect() if r.supplier_id in ids}
    prod = {r.product_id for r in db["products"].collect() if r.supplier_id in sup}
    med = {r.medicine_id for r in db["medicines"].collect() if r.product_id in prod}
    got = [tuple(r) for r in removed.collect()]
    assert len(got) == len(set(got))
    assert set(got) == ({("drug_suppliers", i) for i in sup} | {("products", i) for i in prod}
                        | {("medicines", i) for i in med})
    # nothing left refers to a removed parent
    assert remaining["products"].where(remaining["products"].supplier_id.isin(list(sup))).count() == 0
    assert remaining["medicines"].where(remaining["medicines"].product_id.isin(list(prod))).count() == 0
    counts = {r.table_name: r.removed_rows for r in cascade_dry_run(db, "drug_suppliers", ids).collect()}
    assert counts == {"drug_suppliers": len(sup), "products": len(prod), "medicines": len(med)}


def test_unknown_id_removes_no_dangling_rows(spark):
    from fixtures import frame
    db = {"buyers": frame(spark, "buyers", [(1, "a", None, None)]),
          "purchase_orders": frame(spark, "purchase_orders", [(1, None, D(1), 1, 1), (2, None, D(1), 9, 1),
                                                              (3, None, D(1), None, 1)])}
    _, removed = cascade_delete(db, "buyers", [9])
    assert removed.count() == 0
    _, removed = cascade_delete(db, "buyers", [1])
    assert sorted(tuple(r) for r in removed.collect()) == [("buyers", 1), ("purchase_orders", 1)]
