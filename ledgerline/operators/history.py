"""Values that hold for a time: histories with validity intervals, and joins as of a moment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(changes: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Adds to each of ``changes`` the time it is valid for: ``valid_from``, ``valid_to``, ``is_current``.

    The changes of a ``key`` follow each other by the columns ``order``, the first of which is
    the time. Each is valid until the next one's time; the last has no end. Two changes at one
    time leave the first an interval of no length.
    """
    following = Window.partitionBy(key).orderBy(*order)
    next_time = F.lead(order[0]).over(following)
    return changes.select("*", F.col(order[0]).alias("valid_from"), next_time.alias("valid_to"),
                          F.lead(F.lit(True)).over(following).isNull().alias("is_current"))


def as_of_join(moments: DataFrame, changes: DataFrame, key: str, moment: str, order: list[str],
               values: list[str], inclusive: bool = True) -> DataFrame:
    """Adds to each of ``moments`` the ``values`` of its ``key``'s last change up to the time ``moment``.

    ``order`` sorts the changes of a key, its first column being their time. A change at the
    moment itself counts unless ``inclusive`` is false. ``values`` are NULL before the first change,
    for keys without changes and for a NULL key or moment. Every row of ``moments`` stays, repeated ones too.

    Both tables are laid end to end and sorted by time within each key, and the last change is
    carried forward: one shuffle and no row per pair of moment and change. Rows of one key are
    sorted by one task, which spills what does not fit in memory.
    """
    def side(df: DataFrame, is_change: bool, time: str) -> DataFrame:
        def only(wanted: bool, column: Column) -> Column:
            return column if is_change == wanted else F.lit(None)

        # At equal times, changes come before moments that include them and after those that do not.
        place = 0 if is_change == inclusive else 1
        return df.select(
            F.col(key).alias("_key"), F.col(time).alias("_time"), F.lit(place).alias("_place"),
            only(True, F.struct(*order)).alias("_order"), only(True, F.struct(*values)).alias("_values"),
            only(False, F.struct(*moments.columns)).alias("_row"))

    both = side(changes.where(F.col(order[0]).isNotNull()), True, order[0]).unionByName(side(moments, False, moment))
    earlier = (Window.partitionBy("_key").orderBy(F.col("_time").asc_nulls_first(), "_place", "_order")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    known = F.last("_values", ignorenulls=True).over(earlier)
    joined = both.withColumn("_known", F.when(F.col("_key").isNotNull(), known)).where(F.col("_row").isNotNull())
    return joined.select("_row.*", *[F.col(f"_known.{value}").alias(value) for value in values])
