"""Runs over one folder: each new batch takes effect, and a named run only once."""

import pytest

from medledger.operators import ordering
from medledger.plans import account_jobs, change_jobs, table_jobs
from medledger.schema import BATCHES
from medledger.sources import load_tables
from medledger.sources.layout import file_ranges, write_clustered
from conftest import data
from fixtures import edge, rows


def save(spark, folder, name, batch):
    spark.createDataFrame(batch, BATCHES[name].schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


@pytest.fixture()
def inventory(spark, out):
    for name, df in edge(spark).items():
        df.write.parquet(f"{out}/{name}.parquet")
    return out


def test_second_signup_batch_creates_its_accounts(spark, inventory):
    save(spark, inventory, "signups", [(1, "ann", "made-up-1")])
    assert [r.username for r in account_jobs.add_admins(spark, inventory, run_id="day1").collect()] == ["ann"]
    save(spark, inventory, "signups", [(1, "bob", "made-up-2")])
    assert [r.username for r in account_jobs.add_admins(spark, inventory).collect()] == ["bob"]
    assert [r.username for r in account_jobs.add_admins(spark, inventory, run_id="day1").collect()] == ["ann"]


def test_each_cascade_removes_its_own_ids(spark, inventory):
    for supplier in (3, 4):
        ids = spark.createDataFrame([(supplier,)], "supplier_id long")
        gone = table_jobs.cascade_delete_suppliers(spark, inventory, ids)
        assert [r.row_id for r in gone.where("table_name = 'drug_suppliers'").collect()] == [supplier]


def test_plain_passwords_are_never_shuffled(spark):
    for job in (account_jobs.verify_credentials, account_jobs.signup_outcomes, account_jobs.failed_logins_by_username):
        plan = job(spark, data("sf0.001"))._jdf.queryExecution().executedPlan().toString().splitlines()
        scans = [i for i, line in enumerate(plan) if ("FileScan parquet [attempt_id" in line or "FileScan parquet [seq" in line) and "password" in line]
        assert scans
        for i in scans:
            shuffle = max(k for k, line in enumerate(plan[:i]) if "Exchange" in line)
            assert any("sha2(" in line for line in plan[shuffle + 1 : i])


def test_frequent_value_spreads_over_files(spark, out):
    products = load_tables(spark, data("sf0.1"), ["products"])["products"]
    write_clustered(products, f"{out}/p", "category", files=16)
    counts = [r["rows"] for r in file_ranges(spark.read.parquet(f"{out}/p"), "category").collect()]
    assert max(counts) <= 2 * sum(counts) / len(counts)


def test_positions_agree_for_one_and_many_buckets_and_null_keys(spark):
    df = spark.createDataFrame([(None if i % 3 == 0 else i % 3, i) for i in range(60)], "k long, o long")
    one = ordering.positions(df, "o", ["k"], rows_per_bucket=1000)
    many = ordering.positions(df, "o", ["k"], rows_per_bucket=7)
    assert rows(one) == rows(many) and one.count() == 60
