"""Money and percentage helpers.

Money stays decimal end to end so that sums do not depend on partitioning and rounding is
exact half-up (away from zero) as ``round`` does on decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
WIDE = T.DecimalType(38, 2)
COUNT_DEC = T.DecimalType(20, 0)


def money(c: Column) -> Column:
    """Value rounded half-up to cents as ``decimal(18,2)``."""
    return F.round(c, 2).cast(MONEY)


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half-up to 2 places; NULL for a 0 or NULL divisor."""
    return F.round(F.try_divide(numerator, denominator), 2)


def as_count_decimal(c: Column) -> Column:
    """An integer count as an exact decimal, so divisions by it are decimal divisions."""
    return c.cast(COUNT_DEC)


def percent_text(value: Column) -> Column:
    """A number as text with exactly two decimals and a '%' sign, e.g. '50.00%'; NULL stays NULL."""
    return F.concat(F.round(value, 2).cast(T.DecimalType(38, 2)).cast("string"), F.lit("%"))
