"""Approximate versions of the counting and quantile jobs for very large tables.

They trade a small, stated error for one pass with mergeable sketches: HyperLogLog for
distinct counts and a quantile summary for quartiles, both combined map-side so that only
sketches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import month_index, month_start, month_text
from ledgerline.operators.outliers import approx_iqr_bounds
from ledgerline.plans.store_cleaning import raw_store_sales, typed_store_sales
from ledgerline.sources.tables import read_table

# Base-two logarithm of a distinct-count sketch's size. 16 gives a relative standard error of
# 0.4%; sketches are merged, so only they are shuffled.
SKETCH_SIZE = 16


def _distinct(column: str, size: int = SKETCH_SIZE) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, size))


def approx_monthly_buyers(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct buyers and orders per month of order creation, in one pass."""
    orders = read_table(spark, base, "shop_orders")
    return orders.groupBy(month_start(F.col("created_at")).alias("m")).agg(
        F.coalesce(_distinct("user_id"), F.lit(0)).cast("double").alias("est_users"), _distinct("order_id").cast("double").alias("est_orders"),
    ).select(month_text(F.col("m")).alias("month_year"), "est_users", "est_orders")


def approx_quantity_quartiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of ordered quantity (rank error at most n/accuracy) and the fences."""
    return approx_iqr_bounds(typed_store_sales(raw_store_sales(spark, base)), "quantityordered", 1.5, accuracy)


def approx_cohort_user_counts(spark: SparkSession, base: str, periods: int = 4) -> DataFrame:
    """Estimated distinct buyers per (exact cohort month, month index 1..periods).

    The cohort of each buyer is an exact per-buyer minimum. The distinct buyers per cell are
    sketched, so no (buyer, month) pairs are shuffled.
    """
    orders = read_table(spark, base, "shop_orders").where(F.col("user_id").isNotNull()).select("user_id", "created_at")
    firsts = orders.groupBy("user_id").agg(month_start(F.min("created_at")).alias("cohort"))
    index = month_index(month_start(F.col("created_at")), F.col("cohort"))
    indexed = orders.join(firsts, "user_id").withColumn("index", index).where(F.col("index") <= periods)
    return indexed.groupBy("cohort", "index").agg(_distinct("user_id").cast("double").alias("est_cnt")).select(
        month_text(F.col("cohort")).alias("cohort_date"), "index", "est_cnt")


def approx_top_products(spark: SparkSession, base: str, k: int = 20, tracked: int = 100_000) -> DataFrame:
    """The ``k`` products with the most items (copies of an item counted once), in one pass over the items.

    A frequent-items sketch tracks up to ``tracked`` products. With no more products than
    that the counts are exact; otherwise they are off by less than a ten-thousandth of all
    items. Of products with equal counts at the cut, any may be returned.
    """
    items = read_table(spark, base, "shop_order_items").where(F.col("product_id").isNotNull()).select("id", "product_id").distinct()
    top = items.agg(F.call_function("approx_top_k", "product_id", F.lit(k), F.lit(tracked)).alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias("product_id"), F.col("count").cast("double").alias("est_items"))
