"""RFM segmentation of store customers (and of shop users).

Recency is days since the last order up to an ``as_of`` day, frequency the number of
distinct orders and monetary value the total amount. Each is cut into five tiles over all
customers; the three tile digits form a code that a lookup maps to a segment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.numbers import MONEY
from ledgerline.functions.text import WHITE_SPACE, trim_white_space
from ledgerline.operators.dedupe import drop_copies
from ledgerline.operators.rfm import rfm_metrics as metrics_of
from ledgerline.operators.rfm import rfm_scores as scores_of
from ledgerline.operators.rfm import rfm_segments as segments_of
from ledgerline.session import require_checkpoint_dir
from ledgerline.sources.tables import read_table

AS_OF = "2023-07-01"


def store_lines(spark: SparkSession, base: str, before: str | None = None) -> DataFrame:
    """One row per store order line (copies dropped), optionally only lines dated before ``before``."""
    lines = read_table(spark, base, "store_order_lines").select("line_id", "order_id", "customer_id", "order_date", "sales")
    if before:
        lines = lines.where(F.col("order_date") < F.lit(before).cast("date"))
    return drop_copies(lines, "line_id")


def known_customers(spark: SparkSession, base: str, per_customer: DataFrame) -> DataFrame:
    """Rows of ``per_customer`` whose customer is in the customer master.

    A left semi join, applied after the per-customer aggregate so it joins one row per
    customer instead of every line, and never multiplies rows if the master repeated an id.
    """
    customers = read_table(spark, base, "store_customer").select("customer_id")
    return per_customer.join(customers, "customer_id", "left_semi")


def rfm_metrics(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Recency, frequency and monetary value per store customer with at least one line."""
    return known_customers(spark, base, metrics_of(store_lines(spark, base), as_of))


def rfm_scores(spark: SparkSession, base: str, as_of: str = AS_OF, high_is_best: bool = False) -> DataFrame:
    """Quintile scores and code per customer; by default every ordering is descending."""
    scores = scores_of(rfm_metrics(spark, base, as_of), high_is_best=high_is_best)
    return scores.select("customer_id", "r_score", "f_score", "m_score", "rfm_score")


def rfm_scores_high_is_best(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Quintile scores with 5 as best on every dimension."""
    return rfm_scores(spark, base, as_of, high_is_best=True)


def rfm_segments(spark: SparkSession, base: str, as_of: str = AS_OF, high_is_best: bool = False) -> DataFrame:
    """Every customer whose code is in the lookup, with that segment."""
    lookup = read_table(spark, base, "segment_score")
    return segments_of(rfm_scores(spark, base, as_of, high_is_best), lookup).select("customer_id", "rfm_score", "segment")


def customers_in_segment(segments: DataFrame, segment: str = "Champions", key: str = "customer_id") -> DataFrame:
    """Customers of one segment (exact match)."""
    return segments.where(F.col("segment") == segment).select(key, "segment")


def rfm_champions(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Customers whose code maps to Champions, scored as the original job does."""
    return customers_in_segment(rfm_segments(spark, base, as_of))


def rfm_champions_high_is_best(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Champions when frequent, big-spending and recent customers score 5."""
    return customers_in_segment(rfm_segments(spark, base, as_of, high_is_best=True))


def rfm_segment_summary(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Size and mean recency, frequency and spend of each segment."""
    scores = scores_of(rfm_metrics(spark, base, as_of))
    return segments_of(scores, read_table(spark, base, "segment_score")).groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("r").cast("double").alias("avg_r"),
        F.avg("f").cast("double").alias("avg_f"),
        F.avg("m").cast("double").alias("avg_m"),
    )


def metrics_at(lines: DataFrame, days: list[str]) -> DataFrame:
    """Recency, frequency and spend per customer as known at the start of each of ``days``.

    One pass over ``lines``: an order is summed once per day, then orders are summed per
    customer. ``at_0``, ``at_1``, ... hold (r, f, m) of each day, NULL for customers without
    an earlier line.
    """
    starts = [F.lit(day).cast("date") for day in days]
    per_order, per_customer, metrics = [], [], []
    for k, start in enumerate(starts):
        earlier = F.col("order_date") < start
        per_order += [F.max(F.when(earlier, F.col("order_date"))).alias(f"last_{k}"),
                      F.sum(F.when(earlier, F.col("sales"))).alias(f"m_{k}")]
        ordered = F.col(f"last_{k}").isNotNull() & F.col("order_id").isNotNull()
        per_customer += [F.max(f"last_{k}").alias(f"last_{k}"), F.count_if(ordered).alias(f"f_{k}"),
                         F.sum(f"m_{k}").cast(MONEY).alias(f"m_{k}")]
        metrics.append(F.when(F.col(f"last_{k}").isNotNull(), F.struct(
            F.datediff(start, f"last_{k}").alias("r"), F.col(f"f_{k}").alias("f"), F.col(f"m_{k}").alias("m"))).alias(f"at_{k}"))
    orders = lines.groupBy("customer_id", "order_id").agg(*per_order)
    return orders.groupBy("customer_id").agg(*per_customer).select("customer_id", *metrics)


def rfm_segment_migration(spark: SparkSession, base: str, before: str = "2023-01-01",
                          after: str = "2023-07-01") -> DataFrame:
    """Customers whose segment differs between the snapshots at ``before`` and ``after``;
    a customer without a segment at a snapshot counts as NULL there."""
    require_checkpoint_dir(spark)
    lookup = read_table(spark, base, "segment_score")
    lines = store_lines(spark, base, before=max(before, after))
    # Scoring reads the metrics several times; the checkpoint keeps the lines to one pass.
    metrics = known_customers(spark, base, metrics_at(lines, [before, after])).checkpoint()

    def snapshot(column: str, name: str) -> DataFrame:
        scores = scores_of(metrics.where(F.col(column).isNotNull()).select("customer_id", f"{column}.*"))
        return segments_of(scores, lookup).select("customer_id", F.col("segment").alias(name))

    old, new = snapshot("at_0", "segment_before"), snapshot("at_1", "segment_after")
    return (
        old.join(new, "customer_id", "full_outer")
        .where(~F.col("segment_before").eqNullSafe(F.col("segment_after")))
        .select("customer_id", "segment_before", "segment_after")
    )


def shop_rfm_segments(spark: SparkSession, base: str, as_of: str = "2022-09-01") -> DataFrame:
    """RFM segments of shop users from their order items, 5 as best on every dimension."""
    items = drop_copies(
        read_table(spark, base, "shop_order_items").select("id", "order_id", "user_id", "created_at", "sale_price"), "id"
    )
    metrics = metrics_of(items, as_of, customer_col="user_id", date_col="created_at", amount_col="sale_price")
    scores = scores_of(metrics, customer_col="user_id", high_is_best=True)
    segments = segments_of(scores, read_table(spark, base, "segment_score"), customer_col="user_id")
    return segments.select("user_id", "rfm_score", "segment")


def _tile_sql(order: str) -> str:
    return f"CAST(ntile(5) OVER (ORDER BY {order}) AS INTEGER)"


def _metrics_sql(where: str = "", as_of: str = AS_OF) -> str:
    return f"""
l AS (SELECT DISTINCT * FROM store_order_lines WHERE customer_id IN (SELECT customer_id FROM store_customer) {where}),
mt AS (SELECT customer_id, CAST(DATE '{as_of}' - max(order_date) AS INTEGER) AS r,
              count(DISTINCT order_id) AS f, CAST(sum(sales) AS DECIMAL(18,2)) AS m
       FROM l GROUP BY customer_id)"""


def _scores_sql(high: bool, key: str = "customer_id") -> str:
    fm = "ASC" if high else "DESC"
    return f"""
sc AS (SELECT {key},
              {_tile_sql(f"r DESC NULLS LAST, {key} ASC")} AS r_score,
              {_tile_sql(f"f {fm} NULLS LAST, {key} ASC")} AS f_score,
              {_tile_sql(f"m {fm} NULLS LAST, {key} ASC")} AS m_score
       FROM mt),
cd AS (SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_score FROM sc)"""


RFM_METRICS_SQL = f"WITH {_metrics_sql()}\nSELECT * FROM mt"
RFM_SCORES_SQL = f"WITH {_metrics_sql()}, {_scores_sql(False)}\nSELECT * FROM cd"
RFM_SCORES_HIGH_IS_BEST_SQL = f"WITH {_metrics_sql()}, {_scores_sql(True)}\nSELECT * FROM cd"
_SEG = "seg AS (SELECT cd.customer_id, cd.rfm_score, s.segment FROM cd JOIN segment_score s ON cd.rfm_score = s.scores)"
RFM_SEGMENTS_SQL = f"WITH {_metrics_sql()}, {_scores_sql(False)}, {_SEG}\nSELECT * FROM seg"
RFM_CHAMPIONS_SQL = (
    f"WITH {_metrics_sql()}, {_scores_sql(False)}, {_SEG}\n"
    "SELECT customer_id, segment FROM seg WHERE segment = 'Champions'"
)
RFM_CHAMPIONS_HIGH_IS_BEST_SQL = (
    f"WITH {_metrics_sql()}, {_scores_sql(True)}, {_SEG}\n"
    "SELECT customer_id, segment FROM seg WHERE segment = 'Champions'"
)
RFM_SEGMENT_SUMMARY_SQL = (
    f"WITH {_metrics_sql()}, {_scores_sql(False)}, {_SEG}\n"
    "SELECT seg.segment, count(*) AS customers, avg(mt.r)::DOUBLE AS avg_r, avg(mt.f)::DOUBLE AS avg_f,\n"
    "       avg(mt.m)::DOUBLE AS avg_m\n"
    "FROM seg JOIN mt ON seg.customer_id = mt.customer_id GROUP BY seg.segment"
)


def _snapshot_sql(day: str, name: str) -> str:
    window = f"AND order_date < DATE '{day}'"
    body = f"WITH {_metrics_sql(window, day)}, {_scores_sql(False)}, {_SEG}\nSELECT * FROM seg"
    return f"{name} AS ({body})"


RFM_SEGMENT_MIGRATION_SQL = f"""
WITH {_snapshot_sql('2023-01-01', 'a')}, {_snapshot_sql('2023-07-01', 'b')}
SELECT coalesce(a.customer_id, b.customer_id) AS customer_id, a.segment AS segment_before, b.segment AS segment_after
FROM a FULL OUTER JOIN b ON a.customer_id = b.customer_id
WHERE a.segment IS DISTINCT FROM b.segment
"""

SHOP_RFM_SEGMENTS_SQL = """
WITH i AS (SELECT DISTINCT * FROM shop_order_items),
mt AS (SELECT user_id, CAST(DATE '2022-09-01' - max(CAST(created_at AS DATE)) AS INTEGER) AS r,
              count(DISTINCT order_id) AS f, CAST(sum(sale_price) AS DECIMAL(18,2)) AS m
       FROM i GROUP BY user_id),
""" + _scores_sql(True, "user_id").lstrip("\n") + """,
seg AS (SELECT cd.user_id, cd.rfm_score, s.segment FROM cd JOIN segment_score s ON cd.rfm_score = s.scores)
SELECT * FROM seg
"""


def store_customer_lifetime_value(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Per customer of the master: spend to date, RFM segment, and the mean spend of the segment's customers.

    Customers without lines have spent 0.00 and have no segment.
    """
    scores = scores_of(rfm_metrics(spark, base, as_of))
    spent = scores.select("customer_id", "m")
    segments = segments_of(scores, read_table(spark, base, "segment_score")).select("customer_id", "segment", "m")
    expected = segments.groupBy("segment").agg(F.avg("m").cast("double").alias("expected_spend"))
    return (
        read_table(spark, base, "store_customer").select("customer_id")
        .join(spent, "customer_id", "left")
        .join(segments.drop("m"), "customer_id", "left")
        .join(expected, "segment", "left")
        .select("customer_id", "segment", F.coalesce("m", F.lit(0)).cast(MONEY).alias("spend_to_date"), "expected_spend")
    )


STORE_CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH s AS ({RFM_SEGMENTS_SQL}), m AS ({RFM_METRICS_SQL}),
e AS (SELECT s.segment, avg(CAST(m.m AS DOUBLE)) AS expected_spend FROM s JOIN m ON s.customer_id = m.customer_id GROUP BY 1)
SELECT c.customer_id, s.segment, CAST(coalesce(m.m, 0) AS DECIMAL(18,2)) AS spend_to_date, e.expected_spend
FROM store_customer c LEFT JOIN m ON c.customer_id = m.customer_id LEFT JOIN s ON c.customer_id = s.customer_id
LEFT JOIN e ON s.segment = e.segment
"""


def segment_revenue_by_product_line(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """What each RFM segment buys: customers, revenue and share of the segment's revenue per product line.

    Product lines come from the file delivered apart from the order lines, without surrounding
    white space; order lines missing there have none. Lines are added up per customer and
    product line before they meet the segments.
    """
    products = drop_copies(read_table(spark, base, "store_line_products").select("line_id", "productline"), "line_id")
    bought = (store_lines(spark, base).join(products, "line_id", "left")
              .groupBy("customer_id", trim_white_space(F.col("productline")).alias("productline")).agg(F.sum("sales").alias("sales")))
    revenue = bought.join(rfm_segments(spark, base, as_of), "customer_id").groupBy("segment", "productline").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("sales").cast(MONEY).alias("revenue"))
    whole = F.sum("revenue").over(Window.partitionBy("segment")).cast("double")
    return revenue.withColumn("share", F.try_divide(F.col("revenue").cast("double"), whole))


SEGMENT_REVENUE_BY_PRODUCT_LINE_SQL = f"""
WITH s AS ({RFM_SEGMENTS_SQL}),
l AS (SELECT DISTINCT * FROM store_order_lines),
p AS (SELECT DISTINCT line_id, trim(productline, '{WHITE_SPACE}') AS productline FROM store_line_products),
g AS (SELECT s.segment, p.productline, count(DISTINCT l.customer_id) AS customers, CAST(sum(l.sales) AS DECIMAL(18,2)) AS revenue
      FROM l JOIN s ON l.customer_id = s.customer_id LEFT JOIN p ON l.line_id = p.line_id GROUP BY 1, 2)
SELECT *, CAST(revenue AS DOUBLE) / nullif(CAST(sum(revenue) OVER (PARTITION BY segment) AS DOUBLE), 0) AS share FROM g
"""
