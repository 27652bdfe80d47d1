"""Expected orders per product, from its sales in recent months.

Single products sell unevenly from month to month, so the mean over several
periods foretells the next one better than the last period alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medledger.operators.sales import units_sold

Db = dict[str, DataFrame]
DAY_MICROS = 86_400_000_000
PERIODS = 8  # how many periods back the mean reaches


def _moment(micros: int | None) -> Column:
    return F.timestamp_micros(F.lit(micros).cast("long"))


def expected_demand(db: Db, as_of: int | None, days: int = 30, periods: int = PERIODS) -> DataFrame:
    """product_id and expected_quantity, the units expected in the `days` after `as_of` (microseconds since 1970).

    The mean covers the time since the first order with lines, at least one period
    and at most `periods`. Later orders have no influence. Products without
    sales, or with more returns than sales, are expected to sell nothing.
    """
    length = days * DAY_MICROS
    start, end = as_of and as_of - periods * length, as_of
    dated = db["purchase_orders"].where((F.col("order_date") > _moment(start)) & (F.col("order_date") <= _moment(end)))
    first = dated.join(db["order_lines"], "order_id", "left_semi").select(F.min(F.unix_micros("order_date"))).scalar()
    covered = F.greatest(F.lit(end).cast("long") - first, F.lit(length)) / F.lit(length)
    expected = F.greatest(F.col("q") / covered, F.lit(0.0))
    return (db["products"].select("product_id").join(units_sold(db, _moment(start), _moment(end)), "product_id", "left")
            .select("product_id", F.coalesce(expected, F.lit(0.0)).alias("expected_quantity")))


def accuracy(db: Db, as_of: int | None, days: int = 30) -> DataFrame:
    """One row: squared errors of the forecast made at `as_of` and of repeating the period before, and both totals."""
    length = days * DAY_MICROS
    before, after = as_of and as_of - length, as_of and as_of + length
    sold = units_sold(db, _moment(as_of), _moment(after)).withColumnRenamed("q", "sold")
    last = units_sold(db, _moment(before), _moment(as_of)).withColumnRenamed("q", "last")
    both = expected_demand(db, as_of, days).join(sold, "product_id", "left").join(last, "product_id", "left").na.fill(0, ["sold", "last"])
    return both.agg(
        F.sum(F.pow(F.col("expected_quantity") - F.col("sold"), 2)).alias("squared_error"),
        F.sum(F.pow(F.col("last") - F.col("sold"), 2)).alias("squared_error_of_repeating"),
        F.sum("expected_quantity").alias("expected_quantity"), F.sum("sold").alias("sold_quantity"))
