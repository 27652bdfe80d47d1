"""Audits that go from version to version of the inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from medledger.operators import auditing
from medledger.operators.checks import integrity_audit
from medledger.plans.common import run_version, store
from medledger.schema import TABLES
from medledger.session import cut_lineage
from medledger.sources import load_tables
from medledger.sources.tables import inventory_state, table_path


def _places(spark: SparkSession, folder: str) -> dict[str, str]:
    """Where each table of a snapshot or published folder lies."""
    state = inventory_state(spark, folder)
    return {t: (t in state and state[t].path) or table_path(folder, t) for t in TABLES}


def audit_changes(spark: SparkSession, folder: str, audited: str, last_run: str | None = None, out_root: str | None = None,
                  run_id: str | None = None) -> DataFrame:
    """Which constraint violations are new in `folder`, and which are gone, since the version in `audited`.

    Reads whole only the tables that were written anew between the two. Publishes
    the answer as `audit_changes` with the full list `integrity_findings`, which
    goes on from that of `last_run`; without one, `audited` is audited first.
    """
    s = store(spark, "audits", out_root)
    version = run_version("audit", run_id)
    if s.published(version) is None:
        old, new = load_tables(spark, audited), load_tables(spark, folder)
        before, after = _places(spark, audited), _places(spark, folder)
        changes = cut_lineage(auditing.audit_changes(old, new, [t for t in TABLES if before[t] != after[t]]), "audit-changes")
        known = s.read(f"audit-{last_run}", "integrity_findings") if last_run else integrity_audit(old)
        s.write(version, {"audit_changes": changes, "integrity_findings": auditing.open_findings(known, changes)})
    return s.read(version, "audit_changes")
