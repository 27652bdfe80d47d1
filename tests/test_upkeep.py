"""Reports, findings and cleaned tables that are carried from version to version."""

from decimal import Decimal as D

import pytest
from fixtures import edge, frame, rows

from medledger.operators import figures, reports, sales
from medledger.operators.checks import integrity_audit
from medledger.plans import audit_jobs, change_jobs, cleaning_jobs, report_jobs
from medledger.sources import load_tables
from medledger.sources.inventory import publish, published_folder
from medledger.sources.versioned import VersionStore

# Made-up batches against the edge inventory: the dearest medicines go, one comes, prices and products change.
BATCHES = [
    [(1, "DELETE", 2, None, None, None, None), (2, "UPDATE", 3, "m3", 90.0, 3, None)],
    [(3, "INSERT", None, "m7", 500.0, 4, None), (4, "UPDATE", 3, "m3", 1.0, None, None), (5, "DELETE", 6, None, None, None, None)],
    [(6, "DELETE", 7, None, None, None, None), (7, "UPDATE", 1, "m1", 30.0, 5, None)],
]


@pytest.fixture()
def inventory(spark, out):
    for name, df in edge(spark).items():
        df.write.parquet(f"{out}/start/{name}.parquet")
    return f"{out}/start"


def test_reports_follow_several_batches_and_a_restart(spark, out, inventory):
    folder, s = inventory, VersionStore(spark, f"{out}/versions")
    for i, batch in enumerate(BATCHES):
        frame(spark, "medicine_changes", batch).write.parquet(f"{out}/batch{i}/medicine_changes.parquet")
        run = lambda: rows(change_jobs.report_changes(spark, folder, "2026-07-01T00:00:00", s.root, str(i), f"{out}/batch{i}"))
        changes = run()
        assert changes and run() == changes
        folder = published_folder(s, f"report_changes-{i}")
        db = load_tables(spark, folder)
        for name, job in (("premium_suppliers", reports.premium_suppliers), ("category_avg_price", reports.category_avg_price),
                          ("supplier_stock_summary", sales.supplier_stock_summary)):
            assert rows(s.read(f"report_changes-{i}", name)) == rows(job(db)), (i, name)
        assert rows(s.read(f"report_changes-{i}", "price_counts")) == rows(figures.price_counts(db["medicines"]))


def test_findings_follow_several_versions(spark, out, inventory):
    s, last, folder = VersionStore(spark, f"{out}/versions"), None, inventory
    steps = [  # made-up damage: a parent goes, keys and names repeat, then some of it is mended
        {"products": [(1, "p1", "Pain", 49, 1), (3, None, None, None, 33), (3, "p3", "x" * 51, None, None)], "admins": [(1, "ann", "x"), (2, "Änn", "x"), (3, "bob", None)]},
        {"drug_suppliers": [(33, "Late", None, None)], "admins": [(2, "Änn", "x"), (3, "bob", "y"), (None, "cy", "z")]},
        {"products": [(i, "p", None, 1, 33) for i in range(1, 6)]},
    ]
    for i, step in enumerate(steps):
        publish(s, f"v{i}", folder, {t: frame(spark, t, r) for t, r in step.items()}, {})
        new = published_folder(s, f"v{i}")
        changes = rows(audit_jobs.audit_changes(spark, new, folder, last, s.root, str(i)))
        before, after = (set(map(tuple, integrity_audit(load_tables(spark, f)).collect())) for f in (folder, new))
        assert set(changes) == {(*f, "new") for f in after - before} | {(*f, "resolved") for f in before - after} and len(changes) == len(set(changes))
        assert set(rows(s.read(f"audit-{i}", "integrity_findings"))) == after
        folder, last = new, str(i)
    assert rows(audit_jobs.audit_changes(spark, folder, folder, last, s.root)) == []


def test_orphans_go_with_what_depends_on_them(spark, out, inventory):
    s = VersionStore(spark, f"{out}/versions")
    publish(s, "damaged", inventory, {
        "drug_suppliers": frame(spark, "drug_suppliers", [(1, "Acme", None, None)]),
        "medicines": frame(spark, "medicines", [(1, "a", D("1.00"), 1), (2, "b", D("1.00"), 2), (3, "c", D("1.00"), 4), (4, "d", D("1.00"), None), (5, "e", D("1.00"), 77)]),
        "purchase_orders": frame(spark, "purchase_orders", [(1, None, D("1.00"), 9, 1), (2, None, D("1.00"), None, 1)])}, {"medicines": 50})
    got = rows(cleaning_jobs.remove_orphans(spark, published_folder(s, "damaged"), s.root, "a"))
    assert got == sorted([("products", 2, "drug_suppliers", 2), ("products", 3, "drug_suppliers", 3), ("products", 5, "drug_suppliers", 3),
                          ("medicines", 2, "drug_suppliers", 2), ("medicines", 5, "products", 77), ("purchase_orders", 1, "buyers", 9)], key=repr)
    clean = published_folder(s, "remove_orphans-a")
    assert integrity_audit(load_tables(spark, clean)).where("rule = 'foreign_key'").count() == 0
    assert s.read("remove_orphans-a", "removed_medicines").where("medicine_id = 5").first().m_name == "e"
    assert rows(cleaning_jobs.remove_orphans(spark, clean, s.root, "b")) == []


def test_merged_suppliers_keep_their_products(spark, out, inventory):
    s = VersionStore(spark, f"{out}/versions")
    publish(s, "start", inventory, {"drug_suppliers": frame(spark, "drug_suppliers", [
        (1, "acme", "", None), (2, "Acmé", "c2", "a2"), (3, "ACME", "c3", ""), (4, "acme ", "", None), (5, "", "x", None), (6, "", "y", None)])}, {})
    start = published_folder(s, "start")
    got = rows(cleaning_jobs.merge_duplicate_suppliers(spark, start, s.root, "a"))
    assert got == [(1, "ACME", "c2", "a2", 4), (4, "acme ", "", None, 0), (5, "", "x", None, 0), (6, "", "y", None, 0)]
    assert rows(s.read("merge_duplicate_suppliers-a", "merged_suppliers")) == [(2, 1), (3, 1)]
    merged = published_folder(s, "merge_duplicate_suppliers-a")
    assert rows(cleaning_jobs.merge_duplicate_suppliers(spark, merged, s.root, "b")) == got
    assert rows(report_jobs.supplier_summary(spark, merged)) == rows(report_jobs.supplier_summary(spark, start))
