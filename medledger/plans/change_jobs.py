"""Jobs that apply a medicine change batch, and the reports after it.

`medicine_change_batch` is the writer: it publishes the new medicines table,
the whole audit log and the outcomes together as one version. The other jobs
compute one of its outputs, or a report over its result, without writing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.operators import changes as C
from medledger.operators import checks, figures, reports, reverting
from medledger.plans.common import batch_time, run_version, store
from medledger.schema import TABLES
from medledger.session import cut_lineage
from medledger.sources import load_tables, read_batch
from medledger.sources.inventory import last_ids, publish
from medledger.sources.tables import table_path


def apply_batch(spark: SparkSession, folder: str, now=None, ops=None, batch_folder: str | None = None,
                materialize: bool = True) -> tuple[dict[str, DataFrame], C.ChangeResult]:
    """The inventory of `folder` and what its medicine_changes, or those of `batch_folder`, make of it."""
    db = load_tables(spark, folder, ["medicines", "products", "medicine_log", "drug_suppliers"])
    ch = read_batch(spark, batch_folder or folder, "medicine_changes")
    ids = last_ids(spark, folder)
    if ops is not None:
        ch = ch.where(F.col("op").isin(*ops))
    return db, C.apply_changes(db, ch, batch_time(now), ids.get("medicines"), ids.get("medicine_log"), materialize=materialize)


def _last_ids(r: C.ChangeResult) -> dict[str, int]:
    return {"medicines": r.id_high_water, "medicine_log": r.log_high_water}


def medicine_change_batch(spark: SparkSession, folder: str, now=None, out_root: str | None = None,
                          run_id: str | None = None, batch_folder: str | None = None) -> DataFrame:
    """Applies the folder's medicine_changes and publishes medicines, log and outcomes.

    A rerun after a stop passes the same `run_id`: it either finishes the
    unpublished run anew or finds the published one, and never applies a change twice.
    Returns the new medicines table as published. The changes lie in
    `batch_folder`, by default beside the inventory.
    """
    now = batch_time(now)
    version = run_version("medicine_change_batch", run_id)
    s = store(spark, "inventory", out_root)
    paths = s.published(version)
    if paths is None:
        db, r = apply_batch(spark, folder, now, batch_folder=batch_folder)
        paths = publish(s, version, folder, {
            "medicines": r.medicines,
            "medicine_log": db["medicine_log"].unionByName(r.log_rows),
            "change_outcomes": r.outcomes,
        }, _last_ids(r))
    return spark.read.schema(TABLES["medicines"].schema).parquet(paths["medicines"])


def change_outcomes(spark: SparkSession, folder: str, now=None, batch_folder: str | None = None) -> DataFrame:
    """One outcome per distinct change of the batch: applied, no_match or rejected with its rule."""
    return apply_batch(spark, folder, now, batch_folder=batch_folder, materialize=False)[1].outcomes


def change_batch_summary(spark: SparkSession, folder: str, batch_folder: str | None = None) -> DataFrame:
    """Changes per op, outcome and broken rule, to review a batch before publishing it."""
    db = load_tables(spark, folder, ["medicines", "products"])
    return C.change_batch_summary(db, read_batch(spark, batch_folder or folder, "medicine_changes"), last_ids(spark, folder).get("medicines"))


def medicine_audit_log(spark: SparkSession, folder: str, now=None, batch_folder: str | None = None) -> DataFrame:
    """The audit rows the batch adds: the old values of every applied update."""
    return apply_batch(spark, folder, now, batch_folder=batch_folder, materialize=False)[1].log_rows


def insert_medicines(spark: SparkSession, folder: str, now=None, out_root: str | None = None,
                     run_id: str | None = None) -> DataFrame:
    """Appends the valid INSERT rows under fresh ids; publishes the table, the new rows and the rejects.

    Returns the new rows as published, also if the run was published before and
    the batch has changed since.
    """
    s = store(spark, "inserts", out_root)
    version = run_version("insert_medicines", run_id)
    if s.published(version) is None:
        _, r = apply_batch(spark, folder, now, ops=["INSERT"])
        publish(s, version, folder, {
            "medicines": r.medicines,
            "accepted": r.resolved.where(F.col("outcome") == "applied").select(C.MEDICINE_COLUMNS),
            "rejected": r.resolved.where(F.col("outcome") == "rejected").select("seq", "rule"),
        }, _last_ids(r))
    return s.read(version, "accepted")


def update_medicines(spark: SparkSession, folder: str, now=None, out_root: str | None = None,
                     run_id: str | None = None) -> DataFrame:
    """Applies the UPDATE rows; publishes the table and the log with one row per valid update."""
    now = batch_time(now)
    db, r = apply_batch(spark, folder, now, ops=["UPDATE"])
    s = store(spark, "updates", out_root)
    version = run_version("update_medicines", run_id)
    paths = publish(s, version, folder, {
        "medicines": r.medicines,
        "medicine_log": db["medicine_log"].unionByName(r.log_rows),
    }, _last_ids(r))
    return spark.read.parquet(paths["medicines"])


def revert_medicine_updates(spark: SparkSession, folder: str, since="2026-01-01T00:00:00+00:00", now=None, out_root: str | None = None,
                            run_id: str | None = None) -> DataFrame:
    """Undoes the medicine updates made since a moment, such as a wrong price upload.

    Publishes the new medicines table, the log with one more row per reverted
    medicine, and `refused_reverts`, the medicines whose old values cannot be
    stored any more, with the rule. Returns the medicines as published.
    """
    s = store(spark, "reverts", out_root)
    version = run_version("revert_medicine_updates", run_id)
    paths = s.published(version)
    if paths is None:
        db = load_tables(spark, folder, ["medicines", "products", "medicine_log"])
        last = last_ids(spark, folder).get("medicine_log") or C.high_water(db["medicine_log"], "log_id")
        r = reverting.revert_updates(db, batch_time(since), batch_time(now), last)
        log_rows = cut_lineage(r.log_rows, "revert-log")
        paths = publish(s, version, folder, {"medicines": r.medicines, "medicine_log": db["medicine_log"].unionByName(log_rows), "refused_reverts": r.refused},
                        {"medicine_log": max(last, C.high_water(log_rows, "log_id"))})
    return spark.read.schema(TABLES["medicines"].schema).parquet(paths["medicines"])


def report_changes(spark: SparkSession, folder: str, now=None, out_root: str | None = None, run_id: str | None = None,
                   batch_folder: str | None = None) -> DataFrame:
    """Applies a batch of medicine changes and says which report figures it changed, from what to what.

    Publishes the new inventory together with its reports and the price counts
    behind them. The next batch starts from that folder and updates both; after
    any other job they are computed anew. A rerun with the same `run_id` applies nothing twice.
    """
    s = store(spark, "reported", out_root)
    version = run_version("report_changes", run_id)
    if s.published(version) is None:
        db, r = apply_batch(spark, folder, now, batch_folder=batch_folder)
        if s.exists(table_path(folder, "price_counts")):
            counts, *stored = [spark.read.parquet(table_path(folder, t)) for t in ("price_counts", *figures.FIGURES)]
            before = dict(zip(figures.FIGURES, stored))
        else:
            counts = cut_lineage(figures.price_counts(db["medicines"]), "price-counts")
            before = figures.figures(counts, db)
        counts = cut_lineage(figures.updated_counts(counts, r.replaced, r.changed), "price-counts")
        after = {name: cut_lineage(df, "reports") for name, df in figures.figures(counts, db).items()}
        publish(s, version, folder, {
            "medicines": r.medicines, "medicine_log": db["medicine_log"].unionByName(r.log_rows), "change_outcomes": r.outcomes,
            "price_counts": counts, **after, "report_changes": figures.changed_figures(before, after),
        }, _last_ids(r))
    return s.read(version, "report_changes")


def delete_medicines(spark: SparkSession, folder: str) -> DataFrame:
    """The medicines table without the ids of the batch's valid DELETE rows."""
    db = load_tables(spark, folder, ["medicines"])
    return C.delete_medicines(db, read_batch(spark, folder, "medicine_changes"))


def conform_medicine_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The raw batch in declared order and types, one row per seq, prices as money."""
    return C.conform_changes(read_batch(spark, folder, "medicine_changes"))


def check_input_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Changes breaking the form's limits: ids below 1, negative prices."""
    return checks.input_bound_findings(read_batch(spark, folder, "medicine_changes"))


def medicine_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every recorded version of each medicine, oldest first, the current row last."""
    return C.medicine_price_history(load_tables(spark, folder, ["medicines", "medicine_log"]))


def _after(spark: SparkSession, folder: str, now=None):
    db, r = apply_batch(spark, folder, now)
    return dict(db, medicines=r.medicines,
                buyers=load_tables(spark, folder, ["buyers"])["buyers"],
                purchase_orders=load_tables(spark, folder, ["purchase_orders"])["purchase_orders"])


PREMIUM_SUPPLIERS_AFTER_CHANGES_SQL = C.after_changes_sql(reports.PREMIUM_SUPPLIERS_SQL)
CATEGORY_AVG_PRICE_AFTER_CHANGES_SQL = C.after_changes_sql(reports.CATEGORY_AVG_PRICE_SQL)
MEDICINE_STOCK_VALUE_AFTER_CHANGES_SQL = C.after_changes_sql(reports.MEDICINE_STOCK_VALUE_SQL)
DASHBOARD_AFTER_CHANGES_SQL = C.after_changes_sql(reports.DASHBOARD_COUNTS_SQL)


def premium_suppliers_after_changes(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """The premium suppliers report over the medicines table the batch leaves."""
    return reports.premium_suppliers(_after(spark, folder, now))


def category_avg_price_after_changes(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """The category price means over the medicines table the batch leaves."""
    return reports.category_avg_price(_after(spark, folder, now))


def medicine_stock_value_after_changes(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Medicine stock values over the medicines table the batch leaves."""
    return reports.medicine_stock_value(_after(spark, folder, now))


def dashboard_after_changes(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """The dashboard counts with the medicines count the batch leaves."""
    return reports.dashboard_counts(_after(spark, folder, now))
