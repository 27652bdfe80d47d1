"""The integrity audit of a new version, over the rows its changes can affect.

A change can break or mend a rule in the changed rows themselves, in rows that
share a key or a unique name with them, and in rows that refer to a parent which
came or went. Only these rows are audited, in both versions. All others have the
same findings as before.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medledger.functions import fold
from medledger.operators.checks import integrity_audit
from medledger.schema import TABLES
from medledger.session import cut_lineage

Db = dict[str, DataFrame]
FINDING_COLUMNS = ["table_name", "row_id", "column_name", "rule"]


def differing_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that the two tables do not hold equally often, with `_n`, how many more the new one has."""
    signed = old.withColumn("_n", F.lit(-1)).unionByName(new.withColumn("_n", F.lit(1)))
    return signed.groupBy(old.columns).agg(F.sum("_n").alias("_n")).where("_n <> 0")


def _affected(old: Db, new: Db, changed: Collection[str]) -> tuple[Db, Db]:
    """Both versions reduced to the rows whose findings may differ."""
    differing, before, after = {}, {}, {}
    for name, spec in TABLES.items():  # parents come before their children
        if name not in new:
            continue
        ids = []
        both = old[name].unionByName(new[name])
        if name in changed:
            differing[name] = cut_lineage(differing_rows(old[name], new[name]), "differing-rows")
            ids.append(differing[name].select(spec.key))
            for c in spec.folded_unique:
                names = differing[name].select(fold(c).alias("_name")).distinct()
                ids.append(both.join(names, fold(c) == F.col("_name"), "left_semi").select(spec.key))
        for c, (parent, key) in spec.parents.items():
            if parent in differing:
                moved = differing[parent].groupBy(F.col(key).alias(c)).agg(F.sum("_n").alias("_n")).where("_n <> 0")
                ids.append(both.join(moved, c, "left_semi").select(spec.key))
        if not ids:
            continue
        wanted = ids[0]
        for more in ids[1:]:
            wanted = wanted.unionByName(more)
        wanted = cut_lineage(wanted.distinct().withColumnRenamed(spec.key, "_id"), "affected-ids")
        for db, out in ((old, before), (new, after)):
            out[name] = cut_lineage(db[name].join(wanted, F.col(spec.key).eqNullSafe(F.col("_id")), "left_semi"), "affected-rows")
    return before, after


def audit_changes(old: Db, new: Db, changed: Collection[str]) -> DataFrame:
    """Findings that only one version has: FINDING_COLUMNS and status, 'new' or 'resolved'.

    `changed` names the tables that differ. Both versions hold all related tables.
    """
    before, after = _affected(old, new, changed)
    if not after:
        empty = integrity_audit({t: df.limit(0) for t, df in new.items()})
        return empty.withColumn("status", F.lit("new"))
    sides = (integrity_audit(before, old).withColumn("_new", F.lit(False))
             .unionByName(integrity_audit(after, new).withColumn("_new", F.lit(True))))
    return (sides.groupBy(FINDING_COLUMNS).agg(F.bool_or("_new").alias("_in_new"), F.bool_and("_new").alias("_only_new"))
            .where("_in_new = _only_new").select(*FINDING_COLUMNS, F.when(F.col("_in_new"), "new").otherwise("resolved").alias("status")))


def open_findings(before: DataFrame, changes: DataFrame) -> DataFrame:
    """The full list of findings after `changes`: those before, less the resolved, plus the new ones."""
    step = F.when(F.col("status") == "new", 1).otherwise(-1)
    signed = before.select(FINDING_COLUMNS).distinct().withColumn("_n", F.lit(1)).unionByName(changes.select(*FINDING_COLUMNS, step.alias("_n")))
    return signed.groupBy(FINDING_COLUMNS).agg(F.sum("_n").alias("_n")).where("_n > 0").drop("_n")
