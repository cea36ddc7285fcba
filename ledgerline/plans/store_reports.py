"""Sales reports over the store's clean table: revenue cuts and rankings.

Every report takes the clean lines (z-score variant) as input, sums ``sales`` per group,
rounds the sums half-up to cents and ranks the rounded values, NULL revenue last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.numbers import money
from ledgerline.functions.text import WHITE_SPACE, trim_white_space
from ledgerline.operators.dedupe import drop_copies
from ledgerline.operators.ranking import dense_rank_within, ordered
from ledgerline.plans.store_cleaning import clean_store_sales_rows
from ledgerline.plans.store_sql import CLEAN_CTE
from ledgerline.sources.tables import read_table


def revenue_by(clean: DataFrame, dims: list[str]) -> DataFrame:
    """Revenue (sum of ``sales``, NULL ignored, cents) per distinct combination of ``dims``."""
    # Summed as decimals, so equal revenues stay equal however the rows are spread over tasks.
    return clean.groupBy(*dims).agg(money(F.sum(F.col("sales").cast("decimal(28,10)"))).alias("revenue"))


def revenue_by_line_year_dealsize(spark: SparkSession, base: str) -> DataFrame:
    """Store revenue for every (product line, year, deal size) present."""
    return revenue_by(clean_store_sales_rows(spark, base), ["productline", "year_id", "dealsize"])


def revenue_by_country_quarter(spark: SparkSession, base: str) -> DataFrame:
    """Store revenue by country (trimmed, case kept), year and quarter."""
    clean = clean_store_sales_rows(spark, base).withColumn("country", trim_white_space(F.col("country")))
    return revenue_by(clean, ["country", "year_id", "qtr_id"])


def rank_months(clean: DataFrame, top: int | None = None) -> DataFrame:
    """Months of each year ranked by revenue, highest first (``r``); ``top`` keeps ranks <= top."""
    dated = clean.where(F.col("year_id").isNotNull() & F.col("month_id").isNotNull())
    ranked = dense_rank_within(revenue_by(dated, ["year_id", "month_id"]), ["year_id"], "revenue", False, "r")
    ranked = ranked.where(F.col("r") <= top) if top else ranked
    return ranked.orderBy("year_id", "r", "month_id")


def monthly_revenue_rank_per_year(spark: SparkSession, base: str) -> DataFrame:
    """Every month of each year with its revenue rank within the year."""
    return rank_months(clean_store_sales_rows(spark, base))


def best_month_per_year(spark: SparkSession, base: str) -> DataFrame:
    """The best-selling month(s) of each year, ties kept."""
    return rank_months(clean_store_sales_rows(spark, base), top=1)


def rank_lines_in_month(clean: DataFrame, month: int = 11, top: int | None = None) -> DataFrame:
    """Product lines ranked by revenue in calendar month ``month``, all years pooled.

    The ranking sees one row per product line, so a single task does it.
    """
    per_line = revenue_by(clean.where(F.col("month_id") == month), ["productline"])
    ranked = per_line.withColumn("r", F.dense_rank().over(Window.orderBy(ordered("revenue", ascending=False))))
    if top:
        ranked = ranked.where(F.col("r") <= top)
    return ranked.select(F.lit(month).alias("month_id"), "productline", "revenue", "r")


def product_line_rank_november(spark: SparkSession, base: str) -> DataFrame:
    """Product lines ranked by November revenue, all years pooled."""
    return rank_lines_in_month(clean_store_sales_rows(spark, base), 11)


def best_product_line_november(spark: SparkSession, base: str) -> DataFrame:
    """The product line(s) with the highest November revenue, ties kept."""
    return rank_lines_in_month(clean_store_sales_rows(spark, base), 11, top=1)


def top_line_per_year(clean: DataFrame, country: str = "UK") -> DataFrame:
    """For each year, the product line(s) with the highest revenue in ``country`` (exact match)."""
    scoped = clean.where((F.col("country") == country) & F.col("year_id").isNotNull())
    ranked = dense_rank_within(revenue_by(scoped, ["year_id", "productline"]), ["year_id"], "revenue", False, "r")
    return ranked.where(F.col("r") == 1).select("year_id", "productline", F.lit(country).alias("country"), "revenue", "r")


def best_product_line_uk_per_year(spark: SparkSession, base: str) -> DataFrame:
    """For each year, the best product line in the UK, ties kept."""
    return top_line_per_year(clean_store_sales_rows(spark, base), "UK")


_REV = "CAST(round(sum(sales::DECIMAL(28,10)), 2) AS DECIMAL(18,2))"

REVENUE_BY_LINE_YEAR_DEALSIZE_SQL = f"""
WITH {CLEAN_CTE}
SELECT productline, year_id, dealsize, {_REV} AS revenue FROM clean GROUP BY ALL
"""

REVENUE_BY_COUNTRY_QUARTER_SQL = f"""
WITH {CLEAN_CTE}
SELECT trim(country, '{WHITE_SPACE}') AS country, year_id, qtr_id, {_REV} AS revenue FROM clean GROUP BY ALL
"""

MONTHLY_REVENUE_RANK_PER_YEAR_SQL = f"""
WITH {CLEAN_CTE},
g AS (SELECT year_id, month_id, {_REV} AS revenue FROM clean
      WHERE year_id IS NOT NULL AND month_id IS NOT NULL GROUP BY ALL)
SELECT *, CAST(dense_rank() OVER (PARTITION BY year_id ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS r FROM g
"""

BEST_MONTH_PER_YEAR_SQL = f"SELECT * FROM ({MONTHLY_REVENUE_RANK_PER_YEAR_SQL}) WHERE r = 1"

PRODUCT_LINE_RANK_NOVEMBER_SQL = f"""
WITH {CLEAN_CTE},
g AS (SELECT productline, {_REV} AS revenue FROM clean WHERE month_id = 11 GROUP BY ALL)
SELECT 11 AS month_id, productline, revenue,
       CAST(dense_rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS r FROM g
"""

BEST_PRODUCT_LINE_NOVEMBER_SQL = f"SELECT * FROM ({PRODUCT_LINE_RANK_NOVEMBER_SQL}) WHERE r = 1"

BEST_PRODUCT_LINE_UK_PER_YEAR_SQL = f"""
WITH {CLEAN_CTE},
g AS (SELECT year_id, productline, {_REV} AS revenue FROM clean
      WHERE country = 'UK' AND year_id IS NOT NULL GROUP BY ALL),
r AS (SELECT year_id, productline, 'UK' AS country, revenue,
             CAST(dense_rank() OVER (PARTITION BY year_id ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS r FROM g)
SELECT * FROM r WHERE r = 1
"""


def revenue_by_customer_country(spark: SparkSession, base: str) -> DataFrame:
    """Per customer country (as in the customer master) and order year: customers, orders and
    revenue of the typed store order lines (copies of a line once; lines of customers missing
    from the master left out).

    Lines are first summed per (customer, year, order), so the customer join sees one row per
    order and a customer with a very long history is spread over its orders.
    """
    lines = drop_copies(
        read_table(spark, base, "store_order_lines").select("line_id", "order_id", "customer_id", "order_date", "sales"),
        "line_id",
    )
    per_order = lines.groupBy("customer_id", F.year("order_date").alias("year"), "order_id").agg(
        F.sum("sales").alias("_sales")
    )
    customers = read_table(spark, base, "store_customer").select("customer_id", "country")
    return (
        per_order.join(customers, "customer_id")
        .groupBy("country", "year")
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.count_distinct("order_id").alias("orders"),
            money(F.sum("_sales")).alias("revenue"),
        )
        .orderBy("country", "year")
    )


REVENUE_BY_CUSTOMER_COUNTRY_SQL = """
WITH l AS (SELECT DISTINCT * FROM store_order_lines)
SELECT c.country, CAST(year(l.order_date) AS INTEGER) AS year,
       count(DISTINCT l.customer_id) AS customers, count(DISTINCT l.order_id) AS orders,
       CAST(sum(l.sales) AS DECIMAL(18,2)) AS revenue
FROM l JOIN store_customer c ON l.customer_id = c.customer_id
GROUP BY 1, 2
"""


def revenue_all_levels(clean: DataFrame, dims: list[str]) -> DataFrame:
    """Revenue for every combination of ``dims``, with every subtotal and the grand total.

    ``level`` names the columns a row is about, joined by commas ('total' for none), which tells a
    real NULL from a subtotal. Lines are added up once at the finest level; the others add those sums.
    """
    finest = clean.groupBy(*dims).agg(F.sum(F.col("sales").cast("decimal(28,10)")).alias("_sum"))
    level = F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in dims])
    levels = finest.cube(*dims).agg(level.alias("level"), money(F.sum("_sum")).alias("revenue"))
    return levels.select(F.when(F.col("level") == "", "total").otherwise(F.col("level")).alias("level"), *dims, "revenue")


def store_revenue_all_levels(spark: SparkSession, base: str) -> DataFrame:
    """Store revenue by product line, year and deal size at all eight levels."""
    return revenue_all_levels(clean_store_sales_rows(spark, base), ["productline", "year_id", "dealsize"])


def _level_sql(dims: tuple[str, ...]) -> str:
    columns = ", ".join(d if d in dims else f"NULL AS {d}" for d in ("productline", "year_id", "dealsize"))
    having = "" if dims else "HAVING count(*) > 0"
    return f"SELECT '{','.join(dims) or 'total'}' AS level, {columns}, {_REV} AS revenue FROM clean GROUP BY {', '.join(dims) or '()'} {having}"


STORE_REVENUE_ALL_LEVELS_SQL = f"WITH {CLEAN_CTE}\n" + "\nUNION ALL ".join(map(_level_sql, (
    ("productline", "year_id", "dealsize"), ("productline", "year_id"), ("productline", "dealsize"), ("year_id", "dealsize"),
    ("productline",), ("year_id",), ("dealsize",), ())))


def store_deal_size_mix(spark: SparkSession, base: str) -> DataFrame:
    """Per year, the revenue of each deal size and its share of the year's; lines without a year are left out."""
    dated = clean_store_sales_rows(spark, base).where(F.col("year_id").isNotNull())
    mix = revenue_by(dated, ["year_id", "dealsize"])
    year = F.sum("revenue").over(Window.partitionBy("year_id")).cast("double")
    return mix.withColumn("share", F.try_divide(F.col("revenue").cast("double"), year))


STORE_DEAL_SIZE_MIX_SQL = f"""
WITH {CLEAN_CTE},
g AS (SELECT year_id, dealsize, {_REV} AS revenue FROM clean WHERE year_id IS NOT NULL GROUP BY ALL)
SELECT *, CAST(revenue AS DOUBLE) / nullif(CAST(sum(revenue) OVER (PARTITION BY year_id) AS DOUBLE), 0) AS share FROM g
"""
