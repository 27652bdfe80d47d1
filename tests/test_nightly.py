"""Jobs that start from what an earlier job published."""

from medledger.plans import account_jobs, change_jobs, load_jobs, nightly_jobs, report_jobs
from medledger.schema import BATCHES
from medledger.sources import VersionStore, load_tables
from medledger.sources.inventory import published_folder
from fixtures import edge, rows


def batch(spark, folder, **tables):
    """Writes all batches of a day; those not named are empty."""
    for name in ("product_intake", "order_intake", "medicine_changes", "signups"):
        spark.createDataFrame(tables.get(name, []), BATCHES[name].schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def days(spark, out):
    for name, df in edge(spark).items():
        df.write.parquet(f"{out}/start/{name}.parquet")
    first = batch(spark, f"{out}/day1", product_intake=[(1, "new", "Pain", 1), (2, None, "Pain", 1)], order_intake=[(1, 2.5, 1, 1)],
                  medicine_changes=[(1, "INSERT", None, "short-lived", 1.0, 6, None), (2, "DELETE", 7, None, None, None, None),
                                    (3, "UPDATE", 1, "dearer", 99.0, 6, None)],
                  signups=[(1, "ann", "made-up-1")])
    second = batch(spark, f"{out}/day2", medicine_changes=[(1, "INSERT", None, "next", 2.0, 6, None)], signups=[(1, "ANN", "made-up-2")])
    return f"{out}/start", first, second


def test_next_batch_starts_from_the_published_version(spark, out):
    start, first, second = days(spark, out)
    store = VersionStore(spark, f"{out}/versions")
    load_jobs.bulk_load(spark, start, out_root=store.root, run_id="1", batch_folder=first)
    loaded = published_folder(store, "bulk_load-1")
    change_jobs.medicine_change_batch(spark, loaded, out_root=store.root, run_id="1", batch_folder=first)
    changed = published_folder(store, "medicine_change_batch-1")
    assert [(r.s_name.lower(), r.total_products) for r in report_jobs.premium_suppliers(spark, changed).collect()] == [("acme", 2)]
    medicines = change_jobs.medicine_change_batch(spark, changed, out_root=store.root, batch_folder=second).collect()
    assert {m.medicine_id: m.m_name for m in medicines if m.medicine_id > 6} == {8: "next"}


def test_nightly_runs_follow_each_other(spark, out):
    start, first, second = days(spark, out)
    store = VersionStore(spark, f"{out}/versions")

    def night(folder, name, batches):
        got = nightly_jobs.nightly_update(spark, folder, out_root=store.root, run_id=name, batch_folder=batches).collect()
        return {r.table_name: (r.records_before, r.records_after, r.last_id) for r in got}

    want = {"products": (5, 6, 6), "purchase_orders": (4, 5, 5), "medicines": (6, 6, 7), "medicine_log": (0, 1, 1), "admins": (0, 1, 1)}
    assert night(start, "1", first) == want
    assert night(start, "1", first) == want  # restarted: nothing is applied twice
    after = published_folder(store, "nightly_update-1")
    assert night(after, "2", second) == {"products": (6, 6, 6), "purchase_orders": (5, 5, 5), "medicines": (6, 7, 8), "medicine_log": (1, 1, 1), "admins": (1, 1, 1)}
    last = load_tables(spark, published_folder(store, "nightly_update-2"))
    assert {m.medicine_id for m in last["medicines"].collect()} == {1, 2, 3, 4, 5, 6, 8}
    assert rows(last["buyers"]) == rows(edge(spark)["buyers"])
