"""Cohort retention of shop buyers.

A buyer's cohort is the month of their first order; each later order month is numbered
from 1 (the cohort month) in calendar months. Retention is the share of a cohort's
first-month buyers who ordered in month k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import month_index, month_start, month_text
from ledgerline.functions.numbers import MONEY
from ledgerline.operators.cohorts import assign_cohort, buyer_months, cohort_counts, cohort_matrix, retention_rates
from ledgerline.operators.dedupe import drop_copies
from ledgerline.operators.quantiles import percentiles_of_counts
from ledgerline.plans.sqlparts import hundredths_ratio, percent_text
from ledgerline.sources.tables import read_table


def _orders(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "shop_orders").select("order_id", "user_id", "created_at")


def cohort_assignment(spark: SparkSession, base: str) -> DataFrame:
    """Every shop order with a buyer, labelled with its month, the buyer's first-order month
    and the month index since then."""
    return assign_cohort(_orders(spark, base))


def cohort_user_counts(spark: SparkSession, base: str, periods: int = 4) -> DataFrame:
    """Distinct buyers per first-order cohort and month index 1..``periods``."""
    return cohort_counts(buyer_months(_orders(spark, base)), periods)


def cohort_retention(spark: SparkSession, base: str, periods: int = 4) -> DataFrame:
    """Per cohort, the share of month-1 buyers ordering in months 1..``periods`` as '66.67%'
    text, by cohort month."""
    counts = cohort_user_counts(spark, base, periods)
    return retention_rates(cohort_matrix(counts, periods), periods).orderBy("cohort_date")


def cohort_retention_12_months(spark: SparkSession, base: str) -> DataFrame:
    """Cohort retention over twelve month indexes."""
    return cohort_retention(spark, base, periods=12)


def cohort_retention_by_traffic_source(spark: SparkSession, base: str, periods: int = 4) -> DataFrame:
    """Cohort retention per (sign-up channel, cohort month); orders of unknown users drop out.

    Buyer-month pairs are deduplicated before the user join, so the join sees at most one
    row per buyer and month.
    """
    pairs = buyer_months(_orders(spark, base))
    users = read_table(spark, base, "shop_users").select(F.col("id").alias("user_id"), "traffic_source")
    counts = cohort_counts(pairs.join(users, "user_id"), periods, group=["traffic_source"])
    return retention_rates(cohort_matrix(counts, periods, ["traffic_source"]), periods, ["traffic_source"])


_PAIRS_SQL = """
WITH p AS (SELECT DISTINCT user_id, date_trunc('month', created_at) AS m
           FROM shop_orders WHERE user_id IS NOT NULL),
c AS (SELECT user_id, m, min(m) OVER (PARTITION BY user_id) AS cohort FROM p),
x AS (SELECT user_id, m, cohort,
             CAST((year(m) - year(cohort)) * 12 + month(m) - month(cohort) + 1 AS INTEGER) AS idx
      FROM c)
"""

COHORT_ASSIGNMENT_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id, created_at FROM shop_orders WHERE user_id IS NOT NULL),
f AS (SELECT user_id, date_trunc('month', min(created_at)) AS cohort FROM o GROUP BY user_id)
SELECT o.order_id, o.user_id, strftime(o.created_at, '%Y-%m') AS order_date,
       strftime(f.cohort, '%Y-%m') AS cohort_date,
       CAST((year(o.created_at) - year(f.cohort)) * 12 + month(o.created_at) - month(f.cohort) + 1 AS INTEGER)
         AS "index"
FROM o JOIN f ON o.user_id = f.user_id
"""

COHORT_USER_COUNTS_SQL = _PAIRS_SQL + """
SELECT strftime(cohort, '%Y-%m') AS cohort_date, idx AS "index", count(*) AS cnt
FROM x WHERE idx <= 4 GROUP BY 1, 2
"""


def _retention_sql(periods: int, group: str = "", join: str = "") -> str:
    sums = ", ".join(f"sum(CASE WHEN idx = {k} THEN 1 ELSE 0 END) AS i{k}" for k in range(1, periods + 1))
    cells = ", ".join(
        f"{percent_text(hundredths_ratio(f'100 * CAST(i{k} AS HUGEINT)', 'CAST(i1 AS HUGEINT)'))} AS i{k}"
        for k in range(1, periods + 1)
    )
    keys = f"{group}, " if group else ""
    return _PAIRS_SQL + f"""
, g AS (SELECT {keys}strftime(cohort, '%Y-%m') AS cohort_date, {sums}
        FROM x {join} GROUP BY ALL)
SELECT {keys}cohort_date, {cells} FROM g
"""


COHORT_RETENTION_SQL = _retention_sql(4)
COHORT_RETENTION_12_MONTHS_SQL = _retention_sql(12)
COHORT_RETENTION_BY_TRAFFIC_SOURCE_SQL = _retention_sql(
    4, "traffic_source", "JOIN shop_users u ON x.user_id = u.id"
)


def monthly_new_and_returning_buyers(spark: SparkSession, base: str) -> DataFrame:
    """Per order month, buyers ordering in their first-order month (``new_buyers``) and
    buyers whose cohort is earlier (``returning_buyers``)."""
    pairs = buyer_months(_orders(spark, base))
    return pairs.groupBy("month").agg(
        F.count_if(F.col("index") == 1).cast("long").alias("new_buyers"),
        F.count_if(F.col("index") > 1).cast("long").alias("returning_buyers"),
    ).select(F.date_format("month", "yyyy-MM").alias("month_year"), "new_buyers", "returning_buyers")


MONTHLY_NEW_AND_RETURNING_BUYERS_SQL = _PAIRS_SQL + """
SELECT strftime(m, '%Y-%m') AS month_year,
       count(*) FILTER (WHERE idx = 1) AS new_buyers,
       count(*) FILTER (WHERE idx > 1) AS returning_buyers
FROM x GROUP BY 1
"""


def repeat_purchase_interval(spark: SparkSession, base: str) -> DataFrame:
    """Per first-order cohort, its buyers and how many calendar days lie between a buyer's consecutive orders.

    ``intervals`` of ``repeat_buyers`` (two orders or more), with mean, exact quartiles and
    maximum; these are NULL where nobody ordered twice. Orders are first counted per buyer and
    day: k orders on a day make k-1 intervals of 0 days and one since the buyer's day before, so a
    buyer with very many orders is one row per day.
    """
    orders = drop_copies(_orders(spark, base).where(F.col("user_id").isNotNull()), "order_id")
    days = orders.groupBy("user_id", F.to_date("created_at").alias("day")).agg(F.count(F.lit(1)).alias("orders"))
    buyer = Window.partitionBy("user_id")
    days = days.select(
        F.trunc(F.min("day").over(buyer), "month").alias("cohort"), F.sum("orders").over(buyer).alias("of_buyer"), "orders",
        F.date_diff("day", F.lag("day").over(buyer.orderBy("day"))).alias("gap"))
    # Per cohort and gap in days; the gap is NULL on each buyer's first day.
    gaps = days.groupBy("cohort", "gap").agg(
        F.count(F.lit(1)).alias("days"), (F.sum("orders") - F.count(F.lit(1))).alias("same_day"),
        F.count_if(F.col("of_buyer") > 1).alias("repeaters"))
    lengths = (gaps.where("gap is not null").select("cohort", "gap", F.col("days").alias("n"))
               .unionByName(gaps.where("same_day > 0").select("cohort", F.lit(0).alias("gap"), F.col("same_day").alias("n")))
               .groupBy("cohort", "gap").agg(F.sum("n").alias("n")))
    spread = lengths.groupBy("cohort").agg(
        F.sum("n").alias("intervals"), (F.sum(F.col("gap") * F.col("n")) / F.sum("n")).alias("mean_days"), F.max("gap").alias("max_days"))
    quartiles = percentiles_of_counts(lengths, ["cohort"], "gap", "n", {"q1_days": 0.25, "median_days": 0.5, "q3_days": 0.75})
    buyers = gaps.where("gap is null").select("cohort", F.col("days").alias("buyers"), F.col("repeaters").alias("repeat_buyers"))
    return buyers.join(spread, "cohort", "left").join(quartiles, "cohort", "left").select(
        month_text(F.col("cohort")).alias("cohort_date"), "buyers", "repeat_buyers",
        F.coalesce("intervals", F.lit(0)).alias("intervals"), "mean_days", "q1_days", "median_days", "q3_days", "max_days")


REPEAT_PURCHASE_INTERVAL_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id, created_at FROM shop_orders WHERE user_id IS NOT NULL),
x AS (SELECT user_id, strftime(min(created_at) OVER (PARTITION BY user_id), '%Y-%m') AS cohort_date,
             date_diff('day', CAST(lag(created_at) OVER w AS DATE), CAST(created_at AS DATE)) AS days
      FROM o WINDOW w AS (PARTITION BY user_id ORDER BY created_at, order_id))
SELECT cohort_date, count(DISTINCT user_id) AS buyers, count(DISTINCT user_id) FILTER (WHERE days IS NOT NULL) AS repeat_buyers,
       count(days) AS intervals, avg(days) AS mean_days, quantile_cont(CAST(days AS DOUBLE), 0.25) AS q1_days,
       quantile_cont(CAST(days AS DOUBLE), 0.5) AS median_days, quantile_cont(CAST(days AS DOUBLE), 0.75) AS q3_days,
       CAST(max(days) AS INTEGER) AS max_days
FROM x GROUP BY 1
"""


def cohort_revenue_to_date(spark: SparkSession, base: str) -> DataFrame:
    """What each first-order cohort has brought in, month by month, in all and per buyer.

    A row per cohort and calendar month from the cohort's own (``index`` 1) to the last month
    with any order, months without revenue included. An order's revenue is the price of its items.
    """
    orders = drop_copies(_orders(spark, base).where(F.col("user_id").isNotNull()), "order_id")
    items = drop_copies(read_table(spark, base, "shop_order_items").select("id", "order_id", "sale_price"), "id")
    per_order = items.groupBy("order_id").agg(F.sum("sale_price").alias("revenue"))
    months = (orders.join(per_order, "order_id", "left").groupBy("user_id", month_start(F.col("created_at")).alias("month"))
              .agg(F.sum("revenue").alias("revenue"))
              .withColumn("cohort", F.min("month").over(Window.partitionBy("user_id"))))
    # From here on a row per cohort and month.
    sums = months.groupBy("cohort", "month").agg(F.sum("revenue").alias("revenue"), F.count_if(F.col("month") == F.col("cohort")).alias("new"))
    cohort = Window.partitionBy("cohort")
    known = sums.withColumn("buyers", F.max("new").over(cohort))
    last = known.agg(F.max("month")).scalar()
    every = (known.where("month = cohort").select("cohort", "buyers", last.alias("last"))
             .select("cohort", "buyers", F.explode(F.sequence("cohort", "last", F.expr("INTERVAL 1 MONTH"))).alias("month")))
    filled = every.join(sums.drop("new"), ["cohort", "month"], "left").withColumn("revenue", F.coalesce("revenue", F.lit(0)).cast(MONEY))
    to_date = F.sum("revenue").over(cohort.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast(MONEY)
    return filled.withColumn("revenue_to_date", to_date).select(
        month_text(F.col("cohort")).alias("cohort_date"), month_index(F.col("month"), F.col("cohort")).alias("index"), "buyers",
        "revenue", "revenue_to_date", (F.col("revenue_to_date").cast("double") / F.col("buyers")).alias("revenue_per_buyer"))


COHORT_REVENUE_TO_DATE_SQL = f"""
WITH a AS ({COHORT_ASSIGNMENT_SQL}),
i AS (SELECT DISTINCT id, order_id, sale_price FROM shop_order_items),
r AS (SELECT a.cohort_date, a."index", sum(i.sale_price) AS revenue FROM a JOIN i ON a.order_id = i.order_id GROUP BY 1, 2),
b AS (SELECT cohort_date, count(DISTINCT user_id) AS buyers, CAST(cohort_date || '-01' AS DATE) AS c FROM a GROUP BY 1),
m AS (SELECT CAST(max(order_date) || '-01' AS DATE) AS last FROM a),
e AS (SELECT cohort_date, buyers, CAST(unnest(range(1, 2 + date_diff('month', c, last))) AS INTEGER) AS "index" FROM b, m)
SELECT e.cohort_date, e."index", e.buyers, CAST(coalesce(r.revenue, 0) AS DECIMAL(18,2)) AS revenue,
       CAST(sum(coalesce(r.revenue, 0)) OVER w AS DECIMAL(18,2)) AS revenue_to_date,
       CAST(sum(coalesce(r.revenue, 0)) OVER w AS DOUBLE) / e.buyers AS revenue_per_buyer
FROM e LEFT JOIN r ON e.cohort_date = r.cohort_date AND e."index" = r."index"
WINDOW w AS (PARTITION BY e.cohort_date ORDER BY e."index")
"""
