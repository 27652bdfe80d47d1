"""What jobs leave behind: for the database, for a restart, and for the next job."""

import datetime as dt
from decimal import Decimal as D

import pytest
from fixtures import edge, frame, rows

from medledger.operators import reverting
from medledger.plans import change_jobs, database_jobs, report_jobs, table_jobs
from medledger.sources import load_tables
from medledger.sources.inventory import published_folder
from medledger.sources.jdbc import ParquetTarget
from medledger.sources.versioned import VersionStore

NOW = "2026-07-01T00:00:00"
CHANGES = [  # against the edge inventory
    (1, "UPDATE", 1, "m1b", 31.0, 1, None), (2, "UPDATE", 1, "m1c", 32.0, 1, None), (3, "UPDATE", 2, "x", 1.0, 1, None), (4, "UPDATE", 2, "m2", 40.0, 1, None),
    (5, "DELETE", 6, None, None, None, None), (6, "INSERT", None, "m7", 1.0, None, None), (7, "INSERT", None, "m8", 1.0, 3, None), (8, "DELETE", 8, None, None, None, None),
]


@pytest.fixture()
def inventory(spark, out):
    for name, df in {**edge(spark), "medicine_changes": frame(spark, "medicine_changes", CHANGES)}.items():
        df.write.parquet(f"{out}/{name}.parquet")
    return out


def test_reverts_give_back_old_values_or_say_why_not(spark):
    old = dt.datetime(2025, 12, 31, 23, 59, 59)
    new = dt.datetime(2026, 1, 1)
    log = [(1, "UPDATE", 1, "older", D("1.00"), 1, old), (2, "UPDATE", 1, "before", D("2.00"), None, new), (3, "UPDATE", 1, "later", D("3.00"), 1, new),
           (4, None, 2, "gone product", D("2.00"), 99, new), (5, "UPDATE", 3, None, D("2.00"), 1, new), (6, "UPDATE", 4, "x" * 101, D("2.00"), 1, new),
           (7, "UPDATE", 9, "deleted", D("2.00"), 1, new), (8, "UPDATE", None, "nobody", D("2.00"), 1, new), (9, "UPDATE", 5, "no time", D("2.00"), 1, None)]
    db = {**edge(spark), "medicine_log": frame(spark, "medicine_log", log)}
    r = reverting.revert_updates(db, "2026-01-01T00:00:00", NOW, 9, rows_per_bucket=1)
    before = {x.medicine_id: tuple(x) for x in db["medicines"].collect()}
    assert {x.medicine_id: tuple(x) for x in r.medicines.collect()} == {**before, 1: (1, "before", D("2.00"), None)}
    assert rows(r.log_rows) == [(10, "UPDATE", *before[1], dt.datetime(2026, 7, 1))]
    assert rows(r.refused, "medicine_id", "rule") == [(2, "foreign_key"), (3, "not_null"), (4, "length")]


def test_a_published_revert_is_returned_by_its_rerun(spark, inventory, out):
    first = change_jobs.revert_medicine_updates(spark, inventory, out_root=f"{out}/v", run_id="a")
    assert rows(first) == rows(load_tables(spark, inventory)["medicines"])
    assert rows(change_jobs.revert_medicine_updates(spark, f"{out}/missing", out_root=f"{out}/v", run_id="a")) == rows(first)


def test_database_ends_as_the_batch_leaves_it(spark, inventory, out):
    changed = database_jobs.write_changes_to_database(spark, inventory, now=NOW, out_root=f"{out}/db", run_id="a")
    assert rows(changed) == [(1, "UPDATE", "m1c", D("32.00"), 1), (6, "DELETE", None, None, None), (7, "INSERT", "m7", D("1.00"), None)]
    target = ParquetTarget(spark, inventory, f"{out}/db/stand-in")
    args = [changed, changed.limit(0)]
    assert not target.apply("write_changes_to_database-a", *[{"medicines": a} for a in args])  # written before
    want = change_jobs.medicine_change_batch(spark, inventory, NOW)
    assert rows(load_tables(spark, target.folder)["medicines"]) == rows(want)
    assert rows(load_tables(spark, target.folder)["medicine_log"]) == rows(change_jobs.medicine_audit_log(spark, inventory, NOW))
    frame(spark, "medicine_changes", []).write.mode("overwrite").parquet(f"{inventory}/medicine_changes.parquet")
    again = database_jobs.write_changes_to_database(spark, inventory, now=NOW, out_root=f"{out}/db", run_id="a")
    assert rows(again) == rows(changed)


@pytest.mark.parametrize("ids,slices", [([*range(1000, 1900), *range(10**6, 10**12, 10**10)], s) for s in (1, 7, 8, 24)] + [([4, 9, 70, 71, 10**15], 8), ([], 8)])
def test_slices_are_even_however_the_ids_are_spread(spark, out, ids, slices):
    frame(spark, "purchase_orders", [(i, None, D("1.00"), 1, 1) for i in ids]).write.parquet(f"{out}/purchase_orders.parquet")
    got = sorted(database_jobs.balanced_database_read(spark, out, slices=slices).collect())
    assert [r.slice for r in got] == list(range(1, min(slices, len(ids)) + 1))
    assert sum(r.records for r in got) == len(ids) and all(r.records <= 2 * len(ids) / len(got) for r in got)
    assert all(a.last_id < b.first_id for a, b in zip(got, got[1:]))


def test_jobs_go_on_from_a_cascade_and_reuse_no_id(spark, inventory, out):
    table_jobs.cascade_delete_products(spark, inventory, [3, 1], f"{out}/v", "a")  # medicines 1, 2 and 4
    left = published_folder(VersionStore(spark, f"{out}/v"), "cascade-a")
    assert {r.m_name for r in report_jobs.medicine_stock_value(spark, left).collect()} == {"m3", "m5"}
    table_jobs.cascade_delete_suppliers(spark, inventory, [1, 2, 3], f"{out}/v", "b")
    left = published_folder(VersionStore(spark, f"{out}/v"), "cascade-b")
    frame(spark, "medicine_changes", [(1, "INSERT", None, "new", 1.0, None, None), (2, "DELETE", 6, None, None, None, None)]).write.parquet(f"{out}/day/medicine_changes.parquet")
    got = change_jobs.medicine_change_batch(spark, left, NOW, batch_folder=f"{out}/day")
    assert rows(got, "medicine_id") == [(5,), (7,)]


def test_retired_suppliers_take_their_medicines_along(spark, inventory, out):
    got = table_jobs.retire_suppliers(spark, inventory, [1, 99], NOW, f"{out}/v", "a")
    assert rows(got, "medicine_id", "m_name") == [(3, "m3"), (4, "m4"), (5, "m5"), (7, "m7")]
    assert rows(table_jobs.retire_suppliers(spark, inventory, [2], NOW, f"{out}/v", "a")) == rows(got)


def test_reruns_return_what_was_published(spark, inventory, out):
    first = rows(change_jobs.insert_medicines(spark, inventory, out_root=f"{out}/v", run_id="a"))
    counts = rows(table_jobs.snapshot_from_database(spark, inventory, out_root=f"{out}/v", run_id="a"))
    frame(spark, "medicine_changes", [(1, "INSERT", None, "second", 1.0, None, None)]).write.mode("overwrite").parquet(f"{inventory}/medicine_changes.parquet")
    frame(spark, "admins", [(1, "late", "0" * 64)]).write.mode("overwrite").parquet(f"{inventory}/admins.parquet")
    assert rows(change_jobs.insert_medicines(spark, inventory, out_root=f"{out}/v", run_id="a")) == first
    assert rows(table_jobs.snapshot_from_database(spark, inventory, out_root=f"{out}/v", run_id="a")) == counts
    assert VersionStore(spark, f"{out}/v").read("snapshot-a", "integrity_findings").count() == 0


def test_review_of_a_batch_knows_ids_that_were_deleted(spark, inventory, out):
    change_jobs.medicine_change_batch(spark, inventory, NOW, f"{out}/v", "a")  # 8 was given out and deleted
    after = published_folder(VersionStore(spark, f"{out}/v"), "medicine_change_batch-a")
    batch = [(1, "INSERT", None, "m9", 1.0, None, None), (2, "UPDATE", 8, "back", 1.0, None, None)]
    frame(spark, "medicine_changes", batch).write.parquet(f"{out}/day/medicine_changes.parquet")
    assert rows(change_jobs.change_batch_summary(spark, after, f"{out}/day")) == [("INSERT", "applied", None, 1), ("UPDATE", "no_match", None, 1)]
    assert rows(change_jobs.change_outcomes(spark, after, NOW, f"{out}/day")) == [(1, "applied", None, 9), (2, "no_match", None, 8)]
