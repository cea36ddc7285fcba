"""Answers from small stored summaries, without reading the orders or customers behind them again.

Sketches of distinct buyers are kept per day and merged for any period; two periods can be
intersected for the buyers they share. Quantile sketches of a full scoring run place
customers who bought since.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.rfm import rfm_code
from ledgerline.operators.rfm import rfm_metrics as metrics_of
from ledgerline.plans.store_rfm import AS_OF, known_customers, rfm_metrics, store_lines
from ledgerline.session import table_location
from ledgerline.sources.sinks import replace_table
from ledgerline.sources.tables import read_table

# Base-two logarithm of the hashes a sketch of buyers keeps: a relative standard error of 0.8%.
BUYER_SKETCH_SIZE = 14
# A quantile sketch of this size places values within about 0.2% of the rows.
QUANTILE_SKETCH_SIZE = 2000


def daily_buyer_sketches(spark: SparkSession, base: str) -> DataFrame:
    """Writes one sketch of the distinct buyers of each ``day`` with an order, and returns the table."""
    orders = read_table(spark, base, "shop_orders").where(F.col("user_id").isNotNull())
    daily = orders.groupBy(F.to_date("created_at").alias("day")).agg(F.theta_sketch_agg("user_id", BUYER_SKETCH_SIZE).alias("buyers"))
    return replace_table(daily, table_location(spark, "daily_buyer_sketches", base))


def returning_buyers(daily: DataFrame) -> DataFrame:
    """Estimated buyers per calendar quarter, and how many of them bought in the quarter before, from daily sketches.

    The second estimate is off by a share of the buyers of both quarters together, not of those returning.
    """
    quarters = daily.groupBy(F.trunc("day", "quarter").alias("start")).agg(F.theta_union_agg("buyers", BUYER_SKETCH_SIZE).alias("buyers"))
    before = quarters.select(F.add_months("start", 3).alias("start"), F.col("buyers").alias("earlier"))
    common = F.theta_sketch_estimate(F.theta_intersection("buyers", "earlier"))
    return quarters.join(before, "start", "left").select(
        F.concat_ws("-Q", F.year("start"), F.quarter("start")).alias("quarter"),
        F.theta_sketch_estimate("buyers").cast("double").alias("est_buyers"),
        F.when(F.col("earlier").isNull(), 0).otherwise(common).cast("double").alias("est_returning"))


def approx_quarterly_returning_buyers(spark: SparkSession, base: str) -> DataFrame:
    """Stores the daily buyer sketches and answers :func:`returning_buyers` from them alone."""
    return returning_buyers(daily_buyer_sketches(spark, base))


def store_score_distributions(metrics: DataFrame, path: str) -> DataFrame:
    """Writes what a full run's customers look like, one row: how many they are, and per metric ``r``, ``f``
    and ``m`` a quantile sketch and the number of values that are not NULL."""
    aggregates = [F.count(F.lit(1)).alias("customers")]
    for name in ("r", "f", "m"):
        aggregates += [F.kll_sketch_agg_double(F.col(name).cast("double"), QUANTILE_SKETCH_SIZE).alias(name),
                       F.count(name).alias(f"{name}_values")]
    return replace_table(metrics.agg(*aggregates), path)


def scores_from_distributions(metrics: DataFrame, run: DataFrame, tiles: int = 5) -> DataFrame:
    """Tile scores and code of the customers in ``metrics``, by where their values stand in those of a stored run.

    The greatest values come first, as in the full scoring, and NULL after all others. No rows if
    the run had no customers.
    """
    n = run.select("customers", *[f"{name}_values" for name in ("r", "f", "m")]).first()

    def places(name: str) -> dict[int, float]:
        """Per tile but the last, where its lowest value stands among the run's values in ascending order."""
        if not n[f"{name}_values"]:
            return {}
        ends = {k: 1 - k * n["customers"] / tiles / n[f"{name}_values"] for k in range(1, tiles)}
        return {k: end for k, end in ends.items() if end >= 0}  # the other tiles end among the NULLs

    def score(name: str) -> Column:
        value = F.col(name).cast("double")
        below = [F.when(value < borders[f"{name}_{k}"], 1).otherwise(0) for k in places(name)]
        at_null = min(tiles, 1 + tiles * n[f"{name}_values"] // max(n["customers"], 1))
        return F.when(value.isNull(), at_null).otherwise(sum(below, F.lit(1))).cast("int").alias(f"{name}_score")

    # A few numbers, however many customers there were.
    borders = run.select(F.lit(0), *[F.kll_sketch_get_quantile_double(name, F.lit(place)).alias(f"{name}_{k}")
                                     for name in ("r", "f", "m") for k, place in places(name).items()]).first()
    return rfm_code(metrics.where(F.lit(n["customers"] > 0)).select("customer_id", *[score(name) for name in ("r", "f", "m")]))


def rfm_scores_between_runs(spark: SparkSession, base: str, last_run: str = "2023-04-01", as_of: str = AS_OF) -> DataFrame:
    """Scores of the store customers with a line since ``last_run``, by the distributions stored in that run.

    The full run is of lines before ``last_run``; it is made and stored here. A score may be that
    of a place one in a hundred customers away from the exact one.
    """
    past = known_customers(spark, base, metrics_of(store_lines(spark, base, before=last_run), last_run))
    run = store_score_distributions(past, table_location(spark, "rfm_distributions", base))
    recent = read_table(spark, base, "store_order_lines").where(F.col("order_date") >= F.lit(last_run).cast("date")).select("customer_id")
    return scores_from_distributions(rfm_metrics(spark, base, as_of).join(recent, "customer_id", "left_semi"), run)
