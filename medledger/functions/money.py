"""Money handling: every amount is decimal(10,2), never a double inside the library."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(10, 2)
_WIDE = DecimalType(38, 0)


def to_money(c: Column | str) -> Column:
    """Converts a number to decimal(10,2), or NULL where that is impossible.

    A double is rounded half up to cents from its shortest decimal form, so
    1.005 becomes 1.01 and -1.005 becomes -1.01. NaN, infinities and values
    beyond +-99,999,999.99 after rounding become NULL instead of failing the job.
    """
    c = F.col(c) if isinstance(c, str) else c
    return c.try_cast(MONEY)


def _floor_div(a: Column, b: Column) -> Column:
    """floor(a / b) for non-negative whole decimals a and positive b, exactly.

    Decimal division rounds to nearest at a fixed scale, which can push a
    quotient just below an integer up to it; one correction step undoes that.
    """
    q = F.floor(a / b).cast(_WIDE)
    return F.when(q * b > a, q - 1).otherwise(q)


def mean_half_up(total: Column, count: Column, scale: int = 6) -> Column:
    """Exact mean total / count, rounded half up (away from zero) to `scale` places.

    `total` is a sum of decimal(10,2) amounts. Dividing decimals in Spark rounds
    once to an intermediate scale and again to `scale`, which can be one unit
    off in the last place; integer arithmetic on the scaled values is exact.
    Returns decimal(14, scale), NULL when count is 0 or NULL.
    """
    cents = (total * F.lit(100)).cast(_WIDE)
    n = count.cast(_WIDE)
    # round(x) half up = floor((2x + 1) / 2); here x = |cents| * 10^(scale-2) / n
    numerator = F.abs(cents) * F.lit(2 * 10 ** (scale - 2)).cast(_WIDE) + n
    units = _floor_div(numerator, n * 2)
    signed = F.when(cents < 0, -units).otherwise(units)
    value = signed.cast(_WIDE) / F.lit(10 ** scale).cast(_WIDE)
    return F.when(n > 0, value.cast(DecimalType(14, scale)))
