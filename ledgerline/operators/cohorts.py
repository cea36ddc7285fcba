"""First-order cohorts and month-by-month retention.

A buyer's cohort is the calendar month of their earliest order; the month index of an
order counts calendar months from the cohort month, starting at 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import month_index, month_start, month_text
from ledgerline.functions.numbers import as_count_decimal, percent_text


def buyer_months(orders: DataFrame, user_col: str = "user_id", ts_col: str = "created_at",
                 extra: list[str] | None = None) -> DataFrame:
    """Distinct (buyer, order month) pairs with the buyer's cohort month and the month index.

    The pairs are deduplicated with a map-side partial aggregate first, so a buyer with a
    huge number of orders shrinks to at most one row per month before the window that
    finds the cohort; that window then only sorts the buyer's few months.
    """
    keys = [user_col] + (extra or [])
    pairs = (
        orders.where(F.col(user_col).isNotNull())
        .select(*keys, month_start(F.col(ts_col)).alias("month"))
        .distinct()
    )
    cohort = F.min("month").over(Window.partitionBy(user_col))
    return pairs.withColumn("cohort", cohort).withColumn("index", month_index(F.col("month"), F.col("cohort")))


def cohort_counts(pairs: DataFrame, periods: int = 4, user_col: str = "user_id",
                  group: list[str] | None = None) -> DataFrame:
    """Distinct buyers per (group..., cohort_date, index) for index 1..periods."""
    keys = (group or []) + ["cohort", "index"]
    return (
        pairs.where(F.col("index") <= periods)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select(*(group or []), month_text(F.col("cohort")).alias("cohort_date"), "index", "cnt")
    )


def cohort_matrix(counts: DataFrame, periods: int = 4, group: list[str] | None = None) -> DataFrame:
    """One row per cohort with buyer counts ``i1..i<periods>``; a month without buyers is 0."""
    cells = [
        F.coalesce(F.sum(F.when(F.col("index") == k, F.col("cnt"))), F.lit(0)).cast("long").alias(f"i{k}")
        for k in range(1, periods + 1)
    ]
    return counts.groupBy(*(group or []), "cohort_date").agg(*cells)


def retention_rates(matrix: DataFrame, periods: int = 4, group: list[str] | None = None,
                    as_text: bool = True) -> DataFrame:
    """Each cell as a percentage of the cohort's month-1 buyers, rounded half-up to 2 places,
    as text like '66.67%' (or decimals with ``as_text=False``). Months after the data ends
    show as 0%, and a buyer counts in a month whether or not they bought the month before."""
    first = as_count_decimal(F.col("i1"))

    def cell(k: int):
        value = F.round(as_count_decimal(F.col(f"i{k}")) * F.lit(100) / first, 2)
        return (percent_text(value) if as_text else value).alias(f"i{k}")

    return matrix.select(*(group or []), "cohort_date", *[cell(k) for k in range(1, periods + 1)])


def assign_cohort(orders: DataFrame) -> DataFrame:
    """Every distinct order with a buyer, labelled with its month, the buyer's cohort month and
    the month index: ``order_id, user_id, order_date, cohort_date, index``.

    The cohort is a per-buyer ``min`` (partial aggregation, then one row per buyer) joined
    back on ``user_id``; adaptive execution splits a skewed buyer's join partition.
    """
    with_user = orders.where(F.col("user_id").isNotNull()).select("order_id", "user_id", "created_at")
    firsts = with_user.groupBy("user_id").agg(month_start(F.min("created_at")).alias("cohort"))
    one_per_order = with_user.dropDuplicates(["order_id"])
    return (
        one_per_order.join(firsts, "user_id")
        .select(
            "order_id", "user_id",
            month_text(F.col("created_at")).alias("order_date"),
            month_text(F.col("cohort")).alias("cohort_date"),
            month_index(month_start(F.col("created_at")), F.col("cohort")).alias("index"),
        )
    )
