"""Order-dependent computations that stay parallel under skew.

Two primitives need rows in order: the dense position of a row in a batch
(for generated ids and version numbers) and the previous row of the same key
(for the audit trail's old values). A window over a whole table, or over one
hot key, would run in a single task. Both primitives instead cut the ordering
column into buckets, work inside each (key, bucket) with a window, and carry
across buckets through a small per-bucket summary:

* positions: count rows per (key, bucket), turn the counts into running
  offsets, and add the row number inside the bucket;
* previous row: take the lag inside the bucket; the first row of a bucket
  takes the last row of the key's nearest earlier bucket.

Buckets hold equal numbers of rows, whatever the distribution of the ordering
column: their split points are approximate quantiles (`percentile_approx`, a
bounded sketch), and Spark ML's `Bucketizer` places each row by binary search.
A batch of at most `rows_per_bucket` rows is one bucket and needs neither.
So a bucket has about `rows_per_bucket` rows and a key at most
`rows / rows_per_bucket` buckets, however hot the key or clustered the values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 1 << 20

_B = "_bucket"

Splits = list[float]


def splits_for(df: DataFrame, order: str, n: int | None = None,
               rows_per_bucket: int = ROWS_PER_BUCKET) -> Splits:
    """Split points cutting the values of `order` in `df` into equal-count buckets.

    `n` is the number of rows if already known. The split list always starts
    at -inf and ends at +inf; two entries mean a single bucket.
    """
    if n is None:
        n = df.agg(F.count(order)).first()[0]
    buckets = max(1, math.ceil((n or 0) / rows_per_bucket))
    if buckets == 1:
        return [-math.inf, math.inf]
    probs = [i / buckets for i in range(1, buckets)]
    accuracy = max(10_000, 20 * buckets)
    qs = df.agg(F.percentile_approx(F.col(order), probs, accuracy)).first()[0] or []
    inner = sorted({float(q) for q in qs if q is not None})
    return [-math.inf, *inner, math.inf]


def with_bucket(df: DataFrame, order: str, splits: Splits) -> DataFrame:
    """Adds `_bucket`, the index of the bucket holding each row's `order` value.

    The index never decreases as `order` grows (the conversion to double for
    the search keeps order), which is all the primitives rely on.
    """
    if len(splits) <= 2:
        return df.withColumn(_B, F.lit(0).cast("long"))
    tmp = "_order_value"
    b = Bucketizer(splits=splits, inputCol=tmp, outputCol=_B, handleInvalid="keep")
    return (b.transform(df.withColumn(tmp, F.col(order).cast("double")))
            .withColumn(_B, F.col(_B).cast("long")).drop(tmp))


def positions(
    df: DataFrame,
    order: str,
    keys: Sequence[str] = (),
    out: str = "position",
    rows_per_bucket: int = ROWS_PER_BUCKET,
    splits: Splits | None = None,
) -> DataFrame:
    """Adds `out`: the 1-based position of each row among rows of equal `keys`,
    in ascending `order`. `order` must be non-NULL and unique within the keys.
    Independent of partitioning and file layout. `splits` from `splits_for`
    over a superset of the rows lets several steps of a job share one
    measurement.
    """
    keys = list(keys)
    splits = splits if splits is not None else splits_for(df, order, rows_per_bucket=rows_per_bucket)
    if len(splits) <= 2:
        return df.withColumn(out, F.row_number().over(Window.partitionBy(*keys).orderBy(order)).cast("long"))
    with_b = with_bucket(df, order, splits)
    counts = with_b.groupBy(*keys, _B).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    names = [f"_key{i}" for i in range(len(keys))]
    offsets = counts.select(*[F.col(k).alias(n) for k, n in zip(keys, names)], F.col(_B).alias("_bucket_of_offset"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    if not keys:
        # one row per bucket, at most len(splits) - 1 rows: a proven small side
        offsets = F.broadcast(offsets)
    on = F.col(_B) == F.col("_bucket_of_offset")
    for k, n in zip(keys, names):  # rows without a key are numbered together
        on = on & F.col(k).eqNullSafe(F.col(n))
    inside = Window.partitionBy(*keys, _B).orderBy(order)
    return (with_b.withColumn("_rn", F.row_number().over(inside))
            .join(offsets, on)
            .withColumn(out, (F.col("_offset") + F.col("_rn")).cast("long"))
            .drop("_rn", "_offset", _B, "_bucket_of_offset", *names))


def previous_values(
    events: DataFrame,
    key: str,
    order: str,
    values: Sequence[str],
    base: DataFrame | None = None,
    out: str = "previous",
    rows_per_bucket: int = ROWS_PER_BUCKET,
    splits: Splits | None = None,
) -> DataFrame:
    """Adds struct column `out`: the `values` of the previous event of the same
    `key` in ascending `order`; for a key's first event, the key's row in `base`
    (one row per key holding `key` and `values`), else NULL.
    """
    values = list(values)
    splits = splits if splits is not None else splits_for(events, order, rows_per_bucket=rows_per_bucket)
    ev = with_bucket(events, order, splits).withColumn("_v", F.struct(*values))
    inside = Window.partitionBy(key, _B).orderBy(order)
    ev = (ev.withColumn("_prev", F.lag("_v").over(inside))
          .withColumn("_last", F.lead(order).over(inside).isNull()))
    if len(splits) <= 2:
        ev = ev.withColumn("_carry", F.col("_prev"))
    else:
        carry = (ev.where("_last").select(key, _B, "_v")
                 .withColumn("_carry", F.lag("_v").over(Window.partitionBy(key).orderBy(_B)))
                 .select(key, _B, "_carry"))
        ev = ev.join(carry, [key, _B], "left")
    prev = [F.col("_prev"), F.col("_carry")]
    if base is not None:
        ev = ev.join(base.select(key, F.struct(*values).alias("_base")), key, "left")
        prev.append(F.col("_base"))
    return (ev.withColumn(out, F.coalesce(*prev))
            .drop(_B, "_v", "_prev", "_last", "_carry", "_base"))


def next_values(
    rows: DataFrame,
    events: DataFrame,
    key: str,
    order: str,
    value: str,
    out: str = "next",
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Adds struct column `out`: the `value` of the first event of the same `key`
    that comes after the row in `order`, not at the same place; NULL if there is none.

    An as-of join that reads every row once, however many events a key has.
    `key` and `order` must be non-NULL, and `order` unique among a key's events.
    """
    splits = splits_for(rows.select(order).unionAll(events.select(order)), order, rows_per_bucket=rows_per_bucket)
    marks = events.select(key, order, F.struct(value).alias("_v"), F.lit(True).alias("_event"))
    both = with_bucket(rows.withColumn("_event", F.lit(False)).unionByName(marks, allowMissingColumns=True), order, splits)
    # from the latest to the earliest, a row before an event at the same place
    later = Window.partitionBy(key, _B).orderBy(F.desc(order), "_event").rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn(out, F.last("_v", ignorenulls=True).over(later)).where(~F.col("_event")).drop("_v", "_event")
    if len(splits) <= 2:
        return found.drop(_B)
    first = both.groupBy(key, _B).agg(F.min_by("_v", F.when(F.col("_event"), F.col(order))).alias("_first"))
    behind = Window.partitionBy(key).orderBy(F.desc(_B)).rowsBetween(Window.unboundedPreceding, -1)
    carry = first.select(key, _B, F.last("_first", ignorenulls=True).over(behind).alias("_carry"))
    return found.join(carry, [key, _B], "left").withColumn(out, F.coalesce(out, "_carry")).drop("_carry", _B)


def new_maxima(df: DataFrame, key: str, order: str, value: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """The rows whose `value` is greater than in all earlier rows (by `order`) of the same `key`."""
    rows = with_bucket(df, order, splits_for(df, order, rows_per_bucket=rows_per_bucket))
    inside = Window.partitionBy(key, _B).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(key).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    tops = rows.groupBy(key, _B).agg(F.max(value).alias("_top")).select(key, _B, F.max("_top").over(before).alias("_carry"))
    top = F.greatest("_inside", "_carry")
    return (rows.withColumn("_inside", F.max(value).over(inside)).join(tops, [key, _B])
            .where(top.isNull() | (F.col(value) > top)).drop("_inside", "_carry", _B))
