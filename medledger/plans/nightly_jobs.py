"""The nightly run: one day's batches become one new version of the inventory, with its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.operators import accounts, changes, loading
from medledger.plans.common import batch_time, run_version, store
from medledger.plans.load_jobs import ids_after_load
from medledger.plans.table_jobs import refresh_reports
from medledger.session import cut_lineage
from medledger.sources import load_tables, read_batch
from medledger.sources.inventory import last_ids, publish, published_folder
from medledger.sources.tables import STATE

CHANGED = ("products", "purchase_orders", "medicines", "medicine_log", "admins")


def nightly_update(spark: SparkSession, folder: str, now=None, out_root: str | None = None, run_id: str | None = None,
                   batch_folder: str | None = None) -> DataFrame:
    """Loads products and orders, applies medicine changes, adds signups, then refreshes all reports.

    Each step sees the tables that the one before left, so a change may name a
    product loaded the same night. All changed tables and the outcome of every
    batch row are published together. `folder` is a snapshot or the folder of an
    earlier published version; the batches lie in `batch_folder`, by default
    beside the inventory. A run restarted with its `run_id` applies nothing twice.

    Returns per changed table its rows before and after, and the last id given out.
    """
    s = store(spark, "nightly", out_root)
    version = run_version("nightly_update", run_id)
    db = load_tables(spark, folder)
    if s.published(version) is None:
        _publish(s, version, folder, db, batch_folder or folder, batch_time(now))
    refresh_reports(spark, published_folder(s, version), f"{s.root}/reports", version)
    before = [db[t].agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("records_before")) for t in CHANGED]
    counts = before[0]
    for c in before[1:]:
        counts = counts.unionByName(c)
    after = s.version_manifest(version).select("table_name", F.col("record_count").alias("records_after"))
    return counts.join(after, "table_name").join(s.read(version, STATE).select("table_name", "last_id"), "table_name")


def _publish(s, version: str, folder: str, db: dict[str, DataFrame], batch_folder: str, now) -> None:
    spark, ids = s.spark, last_ids(s.spark, folder)
    batches = {n: read_batch(spark, batch_folder, n) for n in ("product_intake", "order_intake", "medicine_changes", "signups")}
    loaded, load_outcomes = loading.bulk_load(db, batches, now, last_ids=ids)
    loaded["products"] = cut_lineage(loaded["products"], "loaded-products")  # the changes are checked against it
    r = changes.apply_changes({**db, **loaded}, batches["medicine_changes"], now, ids.get("medicines"), ids.get("medicine_log"))
    last_admin = ids.get("admins") or changes.high_water(db["admins"], "admin_id")
    new_admins, signup_outcomes = accounts.add_admins(db["admins"], batches["signups"], last_admin)
    new_admins = cut_lineage(new_admins, "new-admins")
    publish(s, version, folder, {
        **loaded,
        "medicines": r.medicines,
        "medicine_log": db["medicine_log"].unionByName(r.log_rows),
        "admins": db["admins"].unionByName(new_admins),
        "bulk_load_outcomes": load_outcomes,
        "change_outcomes": r.outcomes,
        "signup_outcomes": signup_outcomes,
    }, {
        **ids_after_load(db, load_outcomes, ids),
        "medicines": r.id_high_water,
        "medicine_log": r.log_high_water,
        "admins": max(last_admin, changes.high_water(new_admins, "admin_id")),
    })
