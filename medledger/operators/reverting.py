"""Undoing medicine updates from the audit trail.

A log row holds a medicine's values before one update. The earliest row since a
moment therefore holds the values it had at that moment.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medledger.functions import code_points
from medledger.operators.changes import LOG_COLUMNS, MEDICINE_COLUMNS, VALUES, timestamp_literal
from medledger.operators.ordering import ROWS_PER_BUCKET, positions
from medledger.session import cut_lineage

Db = dict[str, DataFrame]


@dataclass
class Revert:
    medicines: DataFrame  # the whole table afterwards
    log_rows: DataFrame   # per reverted medicine, its values before the revert
    refused: DataFrame    # medicine_id, the values that cannot be stored again, and the rule they break


def revert_updates(db: Db, since, now, log_high_water: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> Revert:
    """Gives medicines back the values they had before their first update at or after `since`.

    Old values must still satisfy the table's rules; a product deleted since, for
    example, refuses the whole medicine. Log rows without a medicine or a time are
    ignored, deleted medicines do not return, and a medicine counts as reverted
    even if its values are the same. Log ids continue after `log_high_water`.
    """
    medicines = db["medicines"].select(MEDICINE_COLUMNS)
    log = db["medicine_log"].where(F.col("medicine_id").isNotNull() & (F.col("action_time") >= timestamp_literal(since)))
    # A medicine logged very often is reduced before the shuffle.
    first = log.groupBy("medicine_id").agg(F.min_by(F.struct(*VALUES), "log_id").alias("old"))
    found = medicines.join(first, "medicine_id").withColumn("old_product", F.col("old.product_id"))
    known = db["products"].select(F.col("product_id").alias("old_product"), F.lit(True).alias("known"))
    rule = (F.when(F.col("old.m_name").isNull() | F.col("old.price").isNull(), "not_null")
            .when(code_points("old.m_name") > 100, "length")
            .when(F.col("old_product").isNotNull() & F.col("known").isNull(), "foreign_key"))
    found = cut_lineage(found.join(known, "old_product", "left").select(*MEDICINE_COLUMNS, "old", rule.alias("rule")), "reverts")

    done = found.where("rule is null")
    restored = medicines.join(done.select("medicine_id", "old"), "medicine_id", "left").select(
        "medicine_id", *[F.when(F.col("old").isNull(), F.col(v)).otherwise(F.col(f"old.{v}")).alias(v) for v in VALUES])
    ranked = positions(done, "medicine_id", out="rank", rows_per_bucket=rows_per_bucket)
    log_rows = ranked.withColumns({"log_id": F.lit(log_high_water) + F.col("rank"), "action_type": F.lit("UPDATE"), "action_time": timestamp_literal(now)})
    return Revert(restored, log_rows.select(LOG_COLUMNS), found.where("rule is not null").select("medicine_id", "old.*", "rule"))


REVERT_MEDICINE_UPDATES_SQL = """
WITH first AS (SELECT medicine_id, m_name, price, product_id FROM medicine_log
               WHERE medicine_id IS NOT NULL AND action_time >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
               QUALIFY row_number() OVER (PARTITION BY medicine_id ORDER BY log_id) = 1),
valid AS (SELECT * FROM first WHERE length(m_name) <= 100 AND price IS NOT NULL
          AND (product_id IS NULL OR product_id IN (SELECT product_id FROM products)))
SELECT m.medicine_id, CASE WHEN v.medicine_id IS NULL THEN m.m_name ELSE v.m_name END AS m_name,
       CASE WHEN v.medicine_id IS NULL THEN m.price ELSE v.price END AS price,
       CASE WHEN v.medicine_id IS NULL THEN m.product_id ELSE v.product_id END AS product_id
FROM medicines m LEFT JOIN valid v ON v.medicine_id = m.medicine_id
"""
