"""Recency, frequency and monetary (RFM) scoring of customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.numbers import MONEY
from ledgerline.operators.ranking import tiles_by_column


def rfm_metrics(
    lines: DataFrame, as_of: str, customer_col: str = "customer_id", order_col: str = "order_id",
    date_col: str = "order_date", amount_col: str = "sales",
) -> DataFrame:
    """Per customer: ``r`` days from the latest order date to ``as_of``, ``f`` distinct orders,
    ``m`` total amount (NULL ignored, NULL when all are NULL).

    ``lines`` must already hold one row per line; the aggregate combines map-side, and the
    distinct count is planned on (customer, order) first, so a customer with a very long
    history is spread over many tasks.
    """
    return lines.groupBy(customer_col).agg(
        F.datediff(F.lit(as_of).cast("date"), F.max(F.to_date(F.col(date_col)))).cast("int").alias("r"),
        F.count_distinct(order_col).alias("f"),
        F.sum(amount_col).cast(MONEY).alias("m"),
    )


def rfm_scores(metrics: DataFrame, customer_col: str = "customer_id", tiles: int = 5,
               high_is_best: bool = False) -> DataFrame:
    """Tile scores ``r_score, f_score, m_score`` over all customers and the code ``rfm_score``.

    Recency is ordered descending (most recent customer in the top tile). By default
    frequency and spend are also ordered descending, as the original scoring does, giving
    the top customers tile 1; ``high_is_best=True`` orders them ascending so 5 is best on
    every dimension. Ties go by customer id ascending, NULL metrics sort last. The metrics
    ``r``, ``f`` and ``m`` stay in the result.
    """
    scored = tiles_by_column(metrics.select(customer_col, "r", "f", "m"), customer_col, {
        "r_score": ("r", False), "f_score": ("f", high_is_best), "m_score": ("m", high_is_best)}, tiles)
    return rfm_code(scored.select(customer_col, "r_score", "f_score", "m_score", "r", "f", "m"))


def rfm_code(scores: DataFrame) -> DataFrame:
    """Adds ``rfm_score``: the recency, frequency and monetary digits joined as text ('511')."""
    code = F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string"))
    return scores.withColumn("rfm_score", code)


def rfm_segments(scores: DataFrame, lookup: DataFrame, customer_col: str = "customer_id", tiles: int = 5) -> DataFrame:
    """Each customer's segment from the code lookup; codes missing from the lookup drop out.

    Only lookup rows whose code is three tile digits can ever match, and the lookup holds
    each code once, so after that filter it has at most ``tiles ** 3`` rows (125) and is
    broadcast. Other columns of ``scores`` stay.
    """
    valid = F.col("scores").rlike(f"^[1-{tiles}]{{3}}$")
    codes = lookup.where(valid).select(F.col("scores").alias("rfm_score"), "segment")
    return scores.join(F.broadcast(codes), "rfm_score")
