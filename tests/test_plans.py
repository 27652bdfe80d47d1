"""Plan checks: work stays in the JVM and scans read only what they need."""

import contextlib
import io
import re

import pytest
from conftest import data

from medledger.plans import account_jobs, change_jobs, load_jobs, report_jobs

JOBS = [
    report_jobs.supplier_summary, report_jobs.premium_suppliers, report_jobs.category_avg_price,
    report_jobs.low_stock_products, report_jobs.customer_sales, report_jobs.medicine_stock_value,
    report_jobs.supplier_name_groups, report_jobs.dashboard_counts,
    change_jobs.change_outcomes, change_jobs.medicine_audit_log, change_jobs.medicine_price_history,
    account_jobs.verify_credentials, account_jobs.failed_logins_by_username, account_jobs.signup_outcomes,
    load_jobs.check_columns, load_jobs.check_foreign_keys, load_jobs.integrity_audit, load_jobs.assign_ids,
]


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_the_plan(spark, job):
    text = plan(job(spark, data("sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text


def test_low_stock_filter_and_columns_reach_the_scan(spark):
    text = plan(report_jobs.low_stock_products(spark, data("sf0.001")))
    assert "LessThan(stock_quantity,50)" in text
    assert "ReadSchema: struct<p_name:string,category:string,stock_quantity:int>" in text


@pytest.mark.parametrize("job", [account_jobs.verify_credentials, account_jobs.signup_outcomes,
                                 account_jobs.check_unique, account_jobs.failed_logins_by_username])
def test_account_joins_use_binary_keys(spark, job):
    text = plan(job(spark, data("sf0.001")))
    joins = re.findall(r"(?:SortMergeJoin|BroadcastHashJoin|ShuffledHashJoin)[^\n]*", text)
    assert joins and not any("collate(" in j for j in joins)
