"""Applying a batch of medicine inserts, updates and deletes.

The medicine form changes one row at a time and each change commits alone.
A batch must give the same result as applying its changes one by one in `seq`
order, but without a loop over rows. The batch is resolved with joins and
aggregates instead:

1. Classify every distinct change by the rules that depend only on the row
   and on the (unchanged) products table: a bad `op`, the form's input
   bounds, and the column constraints.
2. Valid inserts never depend on the table's state, so they get their ids at
   once: the id high-water mark plus their position in `seq` order.
3. An id is present at a moment if it was born before (in the table before the
   batch, or by an earlier applied insert) and not yet deleted. Its first
   delete after birth is found by one aggregate per id; every later change of
   the id is `no_match`. Updates never change presence, so no change needs
   the outcome of another beyond that.
4. The new table overlays each id's last applied update; the audit row of an
   applied update holds the values of the previous applied event of the same
   id, found by a skew-safe lag (`ordering.previous_values`).

Everything is keyed by `medicine_id`. The old values of a hot medicine are found
in buckets of `seq`, and its changes meet the table of medicine lives in a single
join, whose partitions adaptive execution can split.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, TimestampType

from medledger.functions import code_points, to_money
from medledger.operators.ordering import ROWS_PER_BUCKET, Splits, positions, previous_values, splits_for
from medledger.operators.reports import DUCK_MONEY
from medledger.session import cut_lineage

Db = dict[str, DataFrame]

OPS = ("INSERT", "UPDATE", "DELETE")
VALUES = ["m_name", "price", "product_id"]
MEDICINE_COLUMNS = ["medicine_id", "m_name", "price", "product_id"]
LOG_COLUMNS = ["log_id", "action_type", "medicine_id", "m_name", "price", "product_id", "action_time"]
OUTCOME_COLUMNS = ["seq", "outcome", "rule", "medicine_id"]


def timestamp_literal(now) -> Column:
    """A timestamp literal fixed once per run; naive datetimes are taken as UTC.

    None gives a NULL timestamp, for batches that write no timed rows.
    """
    if now is None:
        return F.lit(None).cast(TimestampType())
    if isinstance(now, str):
        return F.lit(now).cast(TimestampType())
    if isinstance(now, dt.datetime) and now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    return F.lit(now).cast(TimestampType())


def high_water(df: DataFrame, key: str) -> int:
    """Largest value of `key`, 0 for an empty table: where generated ids continue."""
    v = df.agg(F.max(key)).first()[0]
    return int(v) if v is not None else 0


def conform_changes(changes: DataFrame) -> DataFrame:
    """The raw batch in declared column order, one row per distinct seq, price as money.

    Copies are exact, so `distinct()` (a hash aggregate, combined map-side)
    keeps one of each. Text is not trimmed or re-cased.
    """
    return (changes.select("seq", "op", "medicine_id", "m_name", "price", "product_id").distinct()
            .withColumn("price", to_money("price")))


def classify(changes: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct changes with `price_raw` (as given), `price` (money), and the
    two rule columns: `pre_rule` (bad op or input bounds, checked before
    presence) and `post_rule` (column constraints, checked after it)."""
    c = (changes.select("seq", "op", "medicine_id", "m_name", F.col("price").alias("price_raw"), "product_id")
         .distinct()
         .withColumn("price", to_money("price_raw")))
    known = products.select("product_id", F.lit(True).alias("_known"))
    c = c.join(known, "product_id", "left")
    op = F.col("op")
    is_iu = op.isin("INSERT", "UPDATE")
    is_ud = op.isin("UPDATE", "DELETE")
    mid, raw, pid = F.col("medicine_id"), F.col("price_raw"), F.col("product_id")
    pre = (F.when(op.isNull() | ~op.isin(*OPS), F.lit("op"))
           .when(is_ud & (mid.isNull() | (mid < 1)), F.lit("input_bounds"))
           .when(is_iu & ((raw < 0) | (pid < 1)), F.lit("input_bounds")))
    post = (F.when(~is_iu, F.lit(None).cast(StringType()))
            .when(F.col("m_name").isNull() | raw.isNull(), F.lit("not_null"))
            .when(code_points("m_name") > 100, F.lit("length"))
            .when(F.col("price").isNull(), F.lit("decimal_range"))
            .when(pid.isNotNull() & F.col("_known").isNull(), F.lit("foreign_key")))
    return c.withColumn("pre_rule", pre).withColumn("post_rule", post).drop("_known")


def judge(
    medicines: DataFrame,
    products: DataFrame,
    changes: DataFrame,
    id_high_water: int | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    splits: Splits | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Every distinct change with its outcome, as if applied one by one in seq order, and the medicines involved.

    Columns of the first: seq, op, outcome ('applied', 'no_match', 'rejected'),
    rule, medicine_id (the assigned id of an applied insert, NULL for other
    inserts, the given id otherwise), m_name, price (money), product_id.

    The second has one row per medicine that the batch names or adds: its values
    before any update, `birth_seq` (NULL if it was there before) and `_death`. It is
    stored, so its size depends on the batch and not on the medicines table.
    """
    hw = high_water(medicines, "medicine_id") if id_high_water is None else id_high_water
    c = cut_lineage(classify(changes, products), "classified-changes")  # read for every kind of change
    valid = F.col("pre_rule").isNull()

    ins = c.where((F.col("op") == "INSERT") & valid)
    applied_ins = positions(ins.where(F.col("post_rule").isNull()), "seq", out="_rank",
                            rows_per_bucket=rows_per_bucket, splits=splits)
    applied_ins = applied_ins.withColumn("medicine_id", F.lit(hw) + F.col("_rank")).drop("_rank")
    rejected_ins = ins.where(F.col("post_rule").isNotNull()).withColumn(
        "medicine_id", F.lit(None).cast(LongType()))
    inserts = (applied_ins.withColumn("outcome", F.lit("applied")).withColumn("rule", F.lit(None).cast(StringType()))
               .unionByName(rejected_ins.withColumn("outcome", F.lit("rejected"))
                            .withColumn("rule", F.col("post_rule"))))

    # Only rows of the batch decide here, so neither products nor values are read for it.
    edits = changes.where(F.col("op").isin("UPDATE", "DELETE") & (F.col("medicine_id") >= 1))
    named = edits.select("medicine_id").distinct()
    births = (medicines.join(named, "medicine_id", "left_semi").select("medicine_id", *VALUES, F.lit(None).cast(LongType()).alias("birth_seq"))
              .unionByName(applied_ins.select("medicine_id", *VALUES, F.col("seq").alias("birth_seq")))
              .withColumn("_born", F.lit(True)))
    born = F.col("birth_seq").isNull() | (F.col("birth_seq") < F.col("seq"))
    deaths = (edits.where(F.col("op") == "DELETE").select("medicine_id", "seq").join(births.drop(*VALUES), "medicine_id").where(born)
              .groupBy("medicine_id").agg(F.min("seq").alias("_death")))
    # One stored row per medicine leaves a single join for the changes, whose
    # partitions adaptive execution can split when one medicine has most of them.
    lives = cut_lineage(births.join(deaths, "medicine_id", "left"), "medicine-lives")
    targets = c.where(F.col("op").isin("UPDATE", "DELETE") & valid).join(lives.drop(*VALUES), "medicine_id", "left")
    present = F.col("_born").isNotNull() & born & (F.col("_death").isNull() | (F.col("seq") <= F.col("_death")))
    targets = (targets
               .withColumn("outcome", F.when(~present, F.lit("no_match"))
                           .when((F.col("op") == "UPDATE") & F.col("post_rule").isNotNull(), F.lit("rejected"))
                           .otherwise(F.lit("applied")))
               .withColumn("rule", F.when(F.col("outcome") == "rejected", F.col("post_rule"))))

    rejected_pre = (c.where(~valid).withColumn("outcome", F.lit("rejected"))
                    .withColumn("rule", F.col("pre_rule"))
                    .withColumn("medicine_id", F.when(F.col("op") == "INSERT", F.lit(None).cast(LongType()))
                                .otherwise(F.col("medicine_id"))))
    cols = ["seq", "op", "outcome", "rule", "medicine_id", "m_name", "price", "product_id"]
    return inserts.select(cols).unionByName(targets.select(cols)).unionByName(rejected_pre.select(cols)), lives


@dataclass
class ChangeResult:
    medicines: DataFrame      # the whole table after the batch
    changed: DataFrame        # medicine_id, action and new values of the rows that differ from before
    replaced: DataFrame       # the same rows as they were before, without the new ones
    log_rows: DataFrame       # audit rows the batch adds
    outcomes: DataFrame       # one row per distinct seq
    resolved: DataFrame       # outcomes with op and the change's values
    first_id: int             # the last medicine id given out before the batch
    first_log_id: int

    @cached_property
    def _applied(self) -> dict[str, int]:
        counts = self.resolved.where(F.col("outcome") == "applied").groupBy("op").count()
        return {r.op: r["count"] for r in counts.collect()}

    @property
    def id_high_water(self) -> int:
        """The last medicine id given out: where the next batch's ids continue."""
        return self.first_id + self._applied.get("INSERT", 0)

    @property
    def log_high_water(self) -> int:
        return self.first_log_id + self._applied.get("UPDATE", 0)


def apply_changes(
    db: Db,
    changes: DataFrame,
    now,
    id_high_water: int | None = None,
    log_high_water: int | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    materialize: bool = True,
) -> ChangeResult:
    """Applies a mixed batch to `db['medicines']`, checking `db['products']`.

    `id_high_water` and `log_high_water` default to the largest ids of the
    medicines and log tables; a caller applying a stream of batches passes the
    marks the previous batch returned, so ids are never reused after a delete.
    With `materialize`, the resolved batch is stored once, as it feeds the
    table, the log and the outcomes. A caller that needs only one of them is
    faster without.
    """
    medicines = db["medicines"].select(MEDICINE_COLUMNS)
    # every scalar the plan needs, from one job of scalar subqueries
    none = F.lit(None).cast(LongType())
    id_top = medicines.select(F.max("medicine_id")).scalar() if id_high_water is None else none
    log_top = db["medicine_log"].select(F.max("log_id")).scalar() if log_high_water is None and "medicine_log" in db else none
    stats = medicines.sparkSession.range(1).select(
        id_top.alias("hw"), log_top.alias("log_hw"), changes.select(F.count("seq")).scalar().alias("n")).first()
    hw = int(stats.hw or 0) if id_high_water is None else id_high_water
    log_hw = int(stats.log_hw or 0) if log_high_water is None else log_high_water
    splits = splits_for(changes, "seq", stats.n, rows_per_bucket)
    resolved, lives = judge(medicines, db["products"], changes, hw, rows_per_bucket, splits)
    if materialize:
        resolved = cut_lineage(resolved)

    applied = resolved.where(F.col("outcome") == "applied")
    # An id's last applied change leaves its final values, or none if it is a delete.
    left = F.max_by(F.when(F.col("op") != "DELETE", F.struct(*VALUES)), "seq")
    ends = applied.groupBy("medicine_id").agg(left.alias("_end"), F.bool_or(F.col("op") == "INSERT").alias("_new"))
    end = [F.col(f"_end.{v}").alias(v) for v in VALUES]
    kept = (medicines.join(ends.where(~F.col("_new")), "medicine_id", "left").where(F.col("_new").isNull() | F.col("_end").isNotNull())
            .select("medicine_id", *[F.when(F.col("_end").isNotNull(), F.col(f"_end.{v}")).otherwise(F.col(v)).alias(v) for v in VALUES]))
    new_table = kept.unionByName(ends.where("_new and _end is not null").select("medicine_id", *end))

    old = lives.where(F.col("birth_seq").isNull()).select("medicine_id", F.struct(*VALUES).alias("_old"))
    action = F.when(F.col("_old").isNull(), "INSERT").when(F.col("_end").isNull(), "DELETE").otherwise("UPDATE")
    differing = ends.join(old, "medicine_id", "left").where(~F.col("_old").eqNullSafe(F.col("_end")))
    changed = differing.select("medicine_id", action.alias("action"), *end)
    replaced = differing.where("_old is not null").select("medicine_id", *[F.col(f"_old.{v}").alias(v) for v in VALUES])

    updates = applied.where(F.col("op") == "UPDATE").select("medicine_id", "seq", *VALUES)
    with_old = previous_values(updates, "medicine_id", "seq", VALUES, base=lives, out="_old",
                               rows_per_bucket=rows_per_bucket, splits=splits)
    ranked = positions(with_old, "seq", out="_rank", rows_per_bucket=rows_per_bucket, splits=splits)
    log_rows = ranked.select(
        (F.lit(log_hw) + F.col("_rank")).alias("log_id"),
        F.lit("UPDATE").alias("action_type"),
        "medicine_id",
        *[F.col(f"_old.{v}").alias(v) for v in VALUES],
        timestamp_literal(now).alias("action_time"))
    return ChangeResult(new_table, changed, replaced, log_rows, resolved.select(OUTCOME_COLUMNS), resolved, hw, log_hw)


def change_batch_summary(db: Db, changes: DataFrame, id_high_water: int | None = None) -> DataFrame:
    """How many changes of a batch would end in each outcome, per op as given and broken rule."""
    return (judge(db["medicines"], db["products"], changes, id_high_water)[0].groupBy("op", "outcome", "rule")
            .agg(F.count(F.lit(1)).alias("changes")))


def only_op(changes: DataFrame, op: str) -> DataFrame:
    """The rows of a batch whose op is exactly `op`."""
    return changes.where(F.col("op") == op)


def insert_medicines(db: Db, changes: DataFrame, now=None, **kw) -> tuple[DataFrame, DataFrame]:
    """(accepted rows under fresh ids, rejected inserts with their rule)."""
    r = apply_changes(db, only_op(changes, "INSERT"), now, **kw)
    done = r.resolved
    return (done.where(F.col("outcome") == "applied").select(MEDICINE_COLUMNS),
            done.where(F.col("outcome") == "rejected").select("seq", "rule"))


def update_medicines(db: Db, changes: DataFrame, now, **kw) -> ChangeResult:
    """Replaces name, price and product by id from the batch's UPDATE rows; no upsert."""
    return apply_changes(db, only_op(changes, "UPDATE"), now, **kw)


def delete_medicines(db: Db, changes: DataFrame) -> DataFrame:
    """The medicines table without the ids of the batch's valid DELETE rows."""
    ids = only_op(changes, "DELETE").where(F.col("medicine_id") >= 1).select("medicine_id")
    return db["medicines"].select(MEDICINE_COLUMNS).join(ids, "medicine_id", "left_anti")


def medicine_price_history(db: Db, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Every recorded version of each medicine: its log rows by log_id, then the current row.

    A log row holds the values before an update, so it is a version of its
    medicine that was replaced at the row's action_time. Rows without a
    medicine_id are numbered as one medicine. Version numbers come
    from `ordering.positions` per medicine, which stays parallel for a
    medicine logged very often.
    """
    log = db["medicine_log"].select(
        "medicine_id", *VALUES, F.col("action_time").alias("replaced_at"), F.col("log_id").alias("_order"))
    # the current row sorts after every log row: one past the largest log_id
    after_log = F.coalesce(db["medicine_log"].select(F.max("log_id")).scalar(), F.lit(0)) + F.lit(1)
    current = db["medicines"].select(
        "medicine_id", *VALUES, F.lit(None).cast(TimestampType()).alias("replaced_at"),
        after_log.cast(LongType()).alias("_order"))
    versions = positions(log.unionByName(current), "_order", keys=["medicine_id"], out="version",
                         rows_per_bucket=rows_per_bucket)
    return versions.select("medicine_id", F.col("version").cast("int"), *VALUES, "replaced_at")


CONFORM_MEDICINE_CHANGES_SQL = f"""
SELECT DISTINCT seq, op, medicine_id, m_name, {DUCK_MONEY.format('price')} AS price, product_id FROM medicine_changes
"""

DELETE_MEDICINES_SQL = """
SELECT medicine_id, m_name, price, product_id FROM medicines
WHERE medicine_id NOT IN (SELECT medicine_id FROM medicine_changes WHERE op = 'DELETE' AND medicine_id >= 1)
"""

MEDICINE_PRICE_HISTORY_SQL = """
WITH v AS (SELECT medicine_id, m_name, price, product_id, action_time AT TIME ZONE 'UTC' AS replaced_at,
                  0 AS k, log_id AS o
           FROM medicine_log
           UNION ALL
           SELECT medicine_id, m_name, price, product_id, NULL, 1, 0 FROM medicines)
SELECT medicine_id, CAST(row_number() OVER (PARTITION BY medicine_id ORDER BY k, o) AS INTEGER) AS version,
       m_name, price, product_id, replaced_at
FROM v
"""


def _change_sql(changes: str) -> str:
    """DuckDB CTEs resolving the change batch `changes` (a relation) against
    medicines and products; ends with relations `outcomes` and `medicines_after`."""
    money = DUCK_MONEY.format("price_raw")
    return f"""
WITH c AS (SELECT DISTINCT seq, op, medicine_id, m_name, price AS price_raw, product_id FROM {changes}),
k AS (SELECT c.*, {money} AS price,
        CASE WHEN op IS NULL OR op NOT IN ('INSERT', 'UPDATE', 'DELETE') THEN 'op'
             WHEN op IN ('UPDATE', 'DELETE') AND (medicine_id IS NULL OR medicine_id < 1) THEN 'input_bounds'
             WHEN op IN ('INSERT', 'UPDATE') AND ((price_raw < 0 AND NOT isnan(price_raw)) OR product_id < 1)
             THEN 'input_bounds' END AS pre_rule,
        CASE WHEN op IN ('INSERT', 'UPDATE') THEN
          CASE WHEN m_name IS NULL OR price_raw IS NULL THEN 'not_null'
               WHEN length(m_name) > 100 THEN 'length'
               WHEN {money} IS NULL THEN 'decimal_range'
               WHEN product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products) THEN 'foreign_key'
          END END AS post_rule
      FROM c),
ins AS (SELECT k.*, (SELECT coalesce(max(medicine_id), 0) FROM medicines)
                    + row_number() OVER (ORDER BY seq) AS new_id
        FROM k WHERE op = 'INSERT' AND pre_rule IS NULL AND post_rule IS NULL),
births AS (SELECT medicine_id, CAST(NULL AS BIGINT) AS birth_seq FROM medicines
           UNION ALL SELECT new_id, seq FROM ins),
t AS (SELECT k.*, b.medicine_id IS NOT NULL AND (b.birth_seq IS NULL OR b.birth_seq < k.seq) AS born
      FROM k LEFT JOIN births b ON b.medicine_id = k.medicine_id
      WHERE k.op IN ('UPDATE', 'DELETE') AND k.pre_rule IS NULL),
d AS (SELECT medicine_id, min(seq) AS death FROM t WHERE op = 'DELETE' AND born GROUP BY medicine_id),
tt AS (SELECT t.*, born AND (d.death IS NULL OR t.seq <= d.death) AS present
       FROM t LEFT JOIN d ON d.medicine_id = t.medicine_id),
outcomes AS (
  SELECT seq, 'rejected' AS outcome, pre_rule AS rule,
         CASE WHEN op = 'INSERT' THEN NULL ELSE medicine_id END AS medicine_id
  FROM k WHERE pre_rule IS NOT NULL
  UNION ALL SELECT seq, 'applied', NULL, new_id FROM ins
  UNION ALL SELECT seq, 'rejected', post_rule, NULL FROM k
            WHERE op = 'INSERT' AND pre_rule IS NULL AND post_rule IS NOT NULL
  UNION ALL SELECT seq,
            CASE WHEN NOT present THEN 'no_match' WHEN op = 'UPDATE' AND post_rule IS NOT NULL THEN 'rejected'
                 ELSE 'applied' END,
            CASE WHEN present AND op = 'UPDATE' THEN post_rule END, medicine_id
  FROM tt),
upd AS (SELECT * FROM tt WHERE op = 'UPDATE' AND present AND post_rule IS NULL),
base AS (SELECT medicine_id, m_name, price, product_id FROM medicines
         UNION ALL SELECT new_id, m_name, price, product_id FROM ins),
last AS (SELECT medicine_id, m_name, price, product_id FROM upd
         QUALIFY row_number() OVER (PARTITION BY medicine_id ORDER BY seq DESC) = 1),
medicines_after AS (
  SELECT b.medicine_id,
         CASE WHEN l.medicine_id IS NULL THEN b.m_name ELSE l.m_name END AS m_name,
         CASE WHEN l.medicine_id IS NULL THEN b.price ELSE l.price END AS price,
         CASE WHEN l.medicine_id IS NULL THEN b.product_id ELSE l.product_id END AS product_id
  FROM base b LEFT JOIN last l ON l.medicine_id = b.medicine_id
  WHERE b.medicine_id NOT IN (SELECT medicine_id FROM tt WHERE op = 'DELETE' AND present))
"""


CHANGE_OUTCOMES_SQL = _change_sql("medicine_changes") + "SELECT * FROM outcomes"
CHANGE_BATCH_SUMMARY_SQL = _change_sql("medicine_changes") + """
SELECT c.op, o.outcome, o.rule, count(*) AS changes FROM outcomes o JOIN c ON c.seq = o.seq GROUP BY ALL
"""
MEDICINE_CHANGE_BATCH_SQL = _change_sql("medicine_changes") + "SELECT * FROM medicines_after"
INSERT_MEDICINES_SQL = (_change_sql("(SELECT * FROM medicine_changes WHERE op = 'INSERT')")
                        + "SELECT new_id AS medicine_id, m_name, price, product_id FROM ins")
UPDATE_MEDICINES_SQL = (_change_sql("(SELECT * FROM medicine_changes WHERE op = 'UPDATE')")
                        + "SELECT * FROM medicines_after")


def after_changes_sql(report_sql: str) -> str:
    """A report's DuckDB SQL, reading the medicines table as the change batch leaves it."""
    head = f"WITH medicines_after_batch AS ({MEDICINE_CHANGE_BATCH_SQL})"
    body = report_sql.replace("FROM medicines", "FROM medicines_after_batch").strip()
    if body.upper().startswith("WITH "):
        return f"{head}, {body[5:]}"
    return f"{head} {body}"
