"""Reports over the online shop's orders, items, products and users.

Monthly activity and order value, age extremes, product profit rankings, trailing daily
category revenue and the monthly category KPIs behind the category dashboard.

Money is summed as decimals; months are grouped by their first instant and formatted as
text only after aggregation. Date bounds compare the raw timestamp with literals so that
they reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import calendar
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import day_text, month_start, month_text, wall_clock, year_text
from ledgerline.functions.numbers import MONEY, as_count_decimal, money, percent_text
from ledgerline.operators.dedupe import drop_copies
from ledgerline.operators.ranking import dense_rank_within
from ledgerline.plans.sqlparts import cents_to_money, half_up_div, hundredths_ratio, percent_text as sql_percent
from ledgerline.session import table_location
from ledgerline.sources.sinks import replace_table
from ledgerline.sources.tables import read_table


def add_calendar_months(day: date, months: int) -> date:
    """``day`` moved by whole calendar months, clamped to the last day of a shorter month."""
    total = day.year * 12 + day.month - 1 + months
    year, month = divmod(total, 12)
    last = calendar.monthrange(year, month + 1)[1]
    return date(year, month + 1, min(day.day, last))


# ---------------------------------------------------------------- monthly activity

def monthly_activity(orders: DataFrame, start: str | None = None, end: str | None = None,
                     status: str | None = None) -> DataFrame:
    """Distinct buyers (non-NULL ``user_id``) and distinct orders per month of ``created_at``.

    Optional half-open ``[start, end)`` bounds and a status compared trimmed and without
    regard to case. Copies of an order are harmless to distinct counts.
    """
    rows = orders.select("order_id", "user_id", "created_at", "status")
    if start:
        rows = rows.where(F.col("created_at") >= wall_clock(start))
    if end:
        rows = rows.where(F.col("created_at") < wall_clock(end))
    if status:
        rows = rows.where(F.lower(F.trim("status")) == status.strip().lower())
    return (
        rows.groupBy(month_start(F.col("created_at")).alias("m"))
        .agg(F.count_distinct("user_id").alias("total_user"), F.count_distinct("order_id").alias("total_order"))
        .select(month_text(F.col("m")).alias("month_year"), "total_user", "total_order")
    )


def monthly_buyers_orders(spark: SparkSession, base: str) -> DataFrame:
    """Distinct buyers and orders per calendar month of order creation, all statuses, by month."""
    return monthly_activity(read_table(spark, base, "shop_orders")).orderBy("month_year")


def monthly_buyers_orders_completed(spark: SparkSession, base: str, start: str = "2019-01-01",
                                    end: str = "2022-05-01", status: str = "complete") -> DataFrame:
    """Distinct buyers and completed orders per month in ``[start, end)``, by month."""
    return monthly_activity(read_table(spark, base, "shop_orders"), start, end, status).orderBy("month_year")


MONTHLY_BUYERS_ORDERS_SQL = """
SELECT strftime(created_at, '%Y-%m') AS month_year,
       count(DISTINCT user_id) AS total_user,
       count(DISTINCT order_id) AS total_order
FROM shop_orders
GROUP BY 1
"""

MONTHLY_BUYERS_ORDERS_COMPLETED_SQL = """
SELECT strftime(created_at, '%Y-%m') AS month_year,
       count(DISTINCT user_id) AS total_user,
       count(DISTINCT order_id) AS total_order
FROM shop_orders
WHERE lower(trim(status)) = 'complete'
  AND created_at >= TIMESTAMP '2019-01-01' AND created_at < TIMESTAMP '2022-05-01'
GROUP BY 1
"""


# ---------------------------------------------------------------- order value

def _orders_with_items(spark: SparkSession, base: str, end: str | None, start: str | None) -> DataFrame:
    """Orders created in ``[start, end)`` that have items, one row each, with the total ``price`` and number of
    ``priced`` items. Items move once, by order, for dropping copies, adding up and joining."""
    orders = read_table(spark, base, "shop_orders").select("order_id", "user_id", "created_at", "num_of_item")
    if start:
        orders = orders.where(F.col("created_at") >= wall_clock(start))
    if end:
        orders = orders.where(F.col("created_at") < wall_clock(end))
    items = read_table(spark, base, "shop_order_items").select("order_id", "id", "sale_price").repartition("order_id")
    totals = drop_copies(items, "order_id", "id").groupBy("order_id").agg(
        F.sum("sale_price").alias("price"), F.count("sale_price").alias("priced"))
    return drop_copies(orders, "order_id").join(totals, "order_id")


def monthly_order_value(spark: SparkSession, base: str, end: str = "2022-05-01", start: str | None = None) -> DataFrame:
    """Per month of order creation from ``start`` and before ``end``: distinct buyers and the mean over
    item rows of ``sale_price * num_of_item`` (the order's stated item count), half-up to cents."""
    value = F.sum(F.col("price") * F.col("num_of_item")).cast("decimal(22,2)")
    # Items of orders without a stated count have no value to average.
    valued = F.sum(F.when(F.col("num_of_item").isNotNull(), F.col("priced")))
    return (
        _orders_with_items(spark, base, end, start)
        .groupBy(month_start(F.col("created_at")).alias("m"))
        .agg(
            F.count_distinct("user_id").alias("distinct_users"),
            # Divided once and rounded once; ``avg`` would round on its own before.
            money(F.try_divide(value, as_count_decimal(valued))).alias("average_order_value"),
        )
        .select(month_text(F.col("m")).alias("month_year"), "distinct_users", "average_order_value")
        .orderBy("month_year")
    )


def monthly_order_value_per_order(spark: SparkSession, base: str, end: str = "2022-05-01", start: str | None = None) -> DataFrame:
    """Per month of order creation from ``start`` and before ``end``: distinct buyers and total item price over
    the number of distinct orders, half-up to cents."""
    value = F.try_divide(F.sum("price"), as_count_decimal(F.count(F.lit(1))))
    return (
        _orders_with_items(spark, base, end, start)
        .groupBy(month_start(F.col("created_at")).alias("m"))
        .agg(F.count_distinct("user_id").alias("distinct_users"), money(value).alias("average_order_value"))
        .select(month_text(F.col("m")).alias("month_year"), "distinct_users", "average_order_value")
        .orderBy("month_year")
    )


_ORDER_ITEMS_CTE = """
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE created_at < TIMESTAMP '2022-05-01'),
     i AS (SELECT DISTINCT * FROM shop_order_items),
     j AS (SELECT strftime(o.created_at, '%Y-%m') AS month_year, o.user_id, o.order_id,
                  i.sale_price, o.num_of_item
           FROM i JOIN o ON i.order_id = o.order_id)
"""

MONTHLY_ORDER_VALUE_SQL = _ORDER_ITEMS_CTE + f"""
, g AS (SELECT month_year, count(DISTINCT user_id) AS distinct_users,
               CAST(sum(sale_price * num_of_item) * 100 AS HUGEINT) AS s,
               count(sale_price) AS c
        FROM j GROUP BY 1)
SELECT month_year, distinct_users,
       CASE WHEN c = 0 THEN NULL ELSE {cents_to_money(half_up_div('s', 'c'))} END AS average_order_value
FROM g
"""

MONTHLY_ORDER_VALUE_PER_ORDER_SQL = _ORDER_ITEMS_CTE + f"""
, g AS (SELECT month_year, count(DISTINCT user_id) AS distinct_users,
               CAST(sum(sale_price) * 100 AS HUGEINT) AS s,
               count(DISTINCT order_id) AS c
        FROM j GROUP BY 1)
SELECT month_year, distinct_users,
       CASE WHEN s IS NULL THEN NULL ELSE {cents_to_money(half_up_div('s', 'c'))} END AS average_order_value
FROM g
"""


def monthly_activity_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Distinct buyers and orders per (month of order creation, buyer's country).

    Orders join users on ``user_id = id``; orders without a known user drop out. Adaptive
    execution broadcasts the user side when it is small and splits a skewed buyer otherwise.
    """
    orders = read_table(spark, base, "shop_orders").select("order_id", "user_id", "created_at")
    users = read_table(spark, base, "shop_users").select(F.col("id").alias("user_id"), "country")
    return (
        orders.join(users, "user_id")
        .groupBy(month_start(F.col("created_at")).alias("m"), "country")
        .agg(F.count_distinct("user_id").alias("total_user"), F.count_distinct("order_id").alias("total_order"))
        .select(month_text(F.col("m")).alias("month_year"), "country", "total_user", "total_order")
    )


MONTHLY_ACTIVITY_BY_COUNTRY_SQL = """
SELECT strftime(o.created_at, '%Y-%m') AS month_year, u.country,
       count(DISTINCT o.user_id) AS total_user, count(DISTINCT o.order_id) AS total_order
FROM shop_orders o JOIN shop_users u ON o.user_id = u.id
GROUP BY 1, 2
"""


# ---------------------------------------------------------------- age extremes

def age_extremes(users: DataFrame, genders: tuple[str, ...] = ("F", "M")) -> DataFrame:
    """Every user at the minimum (tag 'youngest') or maximum (tag 'oldest') age of their
    gender; a user at both appears twice. Only the given genders, exactly as stored.

    The bounds are one row per listed gender, so they are broadcast; users are scanned once.
    """
    scoped = users.where(F.col("gender").isin(*genders) & F.col("age").isNotNull())
    bounds = scoped.groupBy("gender").agg(F.min("age").alias("_lo"), F.max("age").alias("_hi"))
    tags = F.array(
        F.when(F.col("age") == F.col("_lo"), F.lit("youngest")), F.when(F.col("age") == F.col("_hi"), F.lit("oldest"))
    )
    return (
        scoped.join(F.broadcast(bounds), "gender")
        .where((F.col("age") == F.col("_lo")) | (F.col("age") == F.col("_hi")))
        .select("id", "first_name", "last_name", "gender", "age", F.explode(tags).alias("tag"))
        .where(F.col("tag").isNotNull())
    )


def age_extreme_users(spark: SparkSession, base: str) -> DataFrame:
    """Shop users at the youngest or oldest age of their gender, tagged."""
    users = read_table(spark, base, "shop_users").select("id", "first_name", "last_name", "gender", "age")
    return age_extremes(users)


def count_extremes(extremes: DataFrame) -> DataFrame:
    """Users per (gender, tag) of :func:`age_extremes`."""
    return extremes.groupBy("gender", "tag").agg(F.count(F.lit(1)).alias("user_count"))


def age_extreme_counts(spark: SparkSession, base: str) -> DataFrame:
    """Number of users at each gender's youngest and oldest age."""
    return count_extremes(age_extreme_users(spark, base))


def age_extreme_counts_2019_2022(spark: SparkSession, base: str, start: str = "2019-01-01",
                                 end: str = "2022-05-01") -> DataFrame:
    """As :func:`age_extreme_counts` among users who signed up in ``[start, end)``."""
    users = (
        read_table(spark, base, "shop_users")
        .where((F.col("created_at") >= wall_clock(start)) & (F.col("created_at") < wall_clock(end)))
        .select("id", "first_name", "last_name", "gender", "age")
    )
    return count_extremes(age_extremes(users))


def _age_extremes_sql(where: str) -> str:
    return f"""
WITH u AS (SELECT * FROM shop_users WHERE gender IN ('F', 'M') AND age IS NOT NULL {where}),
     b AS (SELECT gender, min(age) AS lo, max(age) AS hi FROM u GROUP BY gender),
     t AS (SELECT u.id, u.first_name, u.last_name, u.gender, u.age, 'youngest' AS tag
           FROM u JOIN b ON u.gender = b.gender AND u.age = b.lo
           UNION ALL
           SELECT u.id, u.first_name, u.last_name, u.gender, u.age, 'oldest' AS tag
           FROM u JOIN b ON u.gender = b.gender AND u.age = b.hi)
"""


AGE_EXTREME_USERS_SQL = _age_extremes_sql("") + "SELECT * FROM t"
AGE_EXTREME_COUNTS_SQL = _age_extremes_sql("") + "SELECT gender, tag, count(*) AS user_count FROM t GROUP BY 1, 2"
AGE_EXTREME_COUNTS_2019_2022_SQL = _age_extremes_sql(
    "AND created_at >= TIMESTAMP '2019-01-01' AND created_at < TIMESTAMP '2022-05-01'"
) + "SELECT gender, tag, count(*) AS user_count FROM t GROUP BY 1, 2"


# ---------------------------------------------------------------- product profit

def product_profit_by_month(items: DataFrame, products: DataFrame) -> DataFrame:
    """Sales, cost and profit per (month of the item sale, product).

    Items are summed per (month, product) before the product join, so the join and the
    shuffle see one row per product-month; a best-selling product collapses map-side.
    Cost counts the product's cost once per item row.
    """
    per = (
        items.where(F.col("product_id").isNotNull())
        .groupBy(month_start(F.col("created_at")).alias("m"), "product_id")
        .agg(F.sum("sale_price").alias("_sales"), F.count(F.lit(1)).alias("_n"))
    )
    dims = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"), "cost")
    cost = (F.col("cost") * F.col("_n")).cast(MONEY)
    sales = F.col("_sales").cast(MONEY)
    return per.join(dims, "product_id").select(
        month_text(F.col("m")).alias("month_year"), "product_id", "product_name",
        sales.alias("sales"), cost.alias("cost"), (sales - cost).cast(MONEY).alias("profit"),
    )


def monthly_product_profit(spark: SparkSession, base: str) -> DataFrame:
    """Sales, cost and profit per product per month of the item sale (item copies once)."""
    items = drop_copies(
        read_table(spark, base, "shop_order_items").select("id", "product_id", "created_at", "sale_price"), "id"
    )
    return product_profit_by_month(items, read_table(spark, base, "shop_products"))


def ranked_products(profit: DataFrame, k: int = 5, ascending: bool = True) -> DataFrame:
    """Products in the ``k`` lowest (or highest) dense profit ranks of each month; ties can
    return more than ``k`` products. NULL profit ranks after all others."""
    ranked = dense_rank_within(profit, ["month_year"], "profit", ascending, name="rank_per_month")
    return ranked.where(F.col("rank_per_month") <= k).orderBy("month_year", "rank_per_month", "product_id")


def lowest_profit_products_per_month(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Per month, the products in the five lowest profit ranks."""
    return ranked_products(monthly_product_profit(spark, base), k, ascending=True)


def top_profit_products_per_month(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Per month, the products in the five highest profit ranks."""
    return ranked_products(monthly_product_profit(spark, base), k, ascending=False)


MONTHLY_PRODUCT_PROFIT_SQL = """
WITH i AS (SELECT DISTINCT * FROM shop_order_items)
SELECT strftime(i.created_at, '%Y-%m') AS month_year, i.product_id, p.name AS product_name,
       CAST(sum(i.sale_price) AS DECIMAL(18,2)) AS sales,
       CAST(sum(p.cost) AS DECIMAL(18,2)) AS cost,
       CAST(sum(i.sale_price) - sum(p.cost) AS DECIMAL(18,2)) AS profit
FROM i JOIN shop_products p ON i.product_id = p.id
GROUP BY 1, 2, 3
"""

LOWEST_PROFIT_PRODUCTS_PER_MONTH_SQL = f"""
WITH pp AS ({MONTHLY_PRODUCT_PROFIT_SQL}),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY month_year ORDER BY profit ASC NULLS LAST) AS INTEGER)
             AS rank_per_month FROM pp)
SELECT * FROM r WHERE rank_per_month <= 5
"""

TOP_PROFIT_PRODUCTS_PER_MONTH_SQL = f"""
WITH pp AS ({MONTHLY_PRODUCT_PROFIT_SQL}),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY month_year ORDER BY profit DESC NULLS LAST) AS INTEGER)
             AS rank_per_month FROM pp)
SELECT * FROM r WHERE rank_per_month <= 5
"""


# ---------------------------------------------------------------- trailing daily revenue

def daily_category_revenue(items: DataFrame, products: DataFrame) -> DataFrame:
    """``revenue`` per day ``d`` and product ``category``, NULL without any price; copies of an item count once.

    Items are added up per product first, so a best-selling product meets the products as one row a day.
    """
    per_product = (
        drop_copies(items.select("id", "product_id", "created_at", "sale_price"), "id")
        .where(F.col("product_id").isNotNull())
        .groupBy(F.to_date("created_at").alias("d"), "product_id")
        .agg(F.sum("sale_price").alias("_rev"))
    )
    dims = products.select(F.col("id").alias("product_id"), "category")
    return per_product.join(dims, "product_id").groupBy("d", "category").agg(F.sum("_rev").cast(MONEY).alias("revenue"))


def trailing_daily_category_revenue(spark: SparkSession, base: str, as_of: str = "2022-04-15",
                                    months: int = 3) -> DataFrame:
    """Daily revenue per product category over the ``months`` calendar months up to and
    including ``as_of``: items from midnight of ``as_of`` minus ``months`` months to the
    midnight after ``as_of``. Daily sums, not cumulative; days without items have no row."""
    day = date.fromisoformat(as_of)
    start = datetime.combine(add_calendar_months(day, -months), datetime.min.time())
    end = datetime.combine(day + timedelta(days=1), datetime.min.time())
    items = (
        read_table(spark, base, "shop_order_items")
        .where((F.col("created_at") >= wall_clock(start)) & (F.col("created_at") < wall_clock(end)))
        .select("id", "product_id", "created_at", "sale_price")
    )
    return (
        daily_category_revenue(items, read_table(spark, base, "shop_products"))
        .select(day_text(F.col("d")).alias("dates"), F.col("category").alias("product_categories"), "revenue")
        .orderBy("dates", "product_categories")
    )


TRAILING_DAILY_CATEGORY_REVENUE_SQL = """
WITH i AS (SELECT DISTINCT * FROM shop_order_items
           WHERE created_at >= CAST(DATE '2022-04-15' - INTERVAL 3 MONTH AS TIMESTAMP)
             AND created_at < CAST(DATE '2022-04-16' AS TIMESTAMP))
SELECT strftime(i.created_at, '%Y-%m-%d') AS dates, p.category AS product_categories,
       CAST(sum(i.sale_price) AS DECIMAL(18,2)) AS revenue
FROM i JOIN shop_products p ON i.product_id = p.id
GROUP BY 1, 2
"""


def category_revenue_to_date(spark: SparkSession, base: str, as_of: str = "2022-04-15") -> DataFrame:
    """Revenue per day and product category up to and including the day ``as_of``, and the category's
    total from its first item through that day. Days without items have no row; a total of no prices is NULL."""
    end = datetime.combine(date.fromisoformat(as_of) + timedelta(days=1), datetime.min.time())
    items = read_table(spark, base, "shop_order_items").where(F.col("created_at") < wall_clock(end))
    through = Window.partitionBy("category").orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    daily = daily_category_revenue(items, read_table(spark, base, "shop_products"))
    return daily.withColumn("revenue_to_date", F.sum("revenue").over(through).cast(MONEY)).select(
        day_text(F.col("d")).alias("dates"), F.col("category").alias("product_categories"), "revenue", "revenue_to_date")


CATEGORY_REVENUE_TO_DATE_SQL = """
WITH i AS (SELECT DISTINCT * FROM shop_order_items WHERE created_at < TIMESTAMP '2022-04-16'),
d AS (SELECT CAST(i.created_at AS DATE) AS d, p.category, sum(i.sale_price) AS revenue
      FROM i JOIN shop_products p ON i.product_id = p.id GROUP BY 1, 2)
SELECT strftime(d, '%Y-%m-%d') AS dates, category AS product_categories, CAST(revenue AS DECIMAL(18,2)) AS revenue,
       CAST(sum(revenue) OVER (PARTITION BY category ORDER BY d) AS DECIMAL(18,2)) AS revenue_to_date
FROM d
"""


def daily_category_revenue_alerts(spark: SparkSession, base: str, days: int = 28, threshold: float = 2.0) -> DataFrame:
    """Days on which a category's revenue is more than ``threshold`` standard deviations from its last ``days`` days.

    A category's days run without gaps from its first item to the last day with any item, with
    0.00 where nothing sold, so a day without sales can be an alert. The day itself is not
    part of what it is compared with, and the first ``days`` days are not judged.
    """
    daily = daily_category_revenue(read_table(spark, base, "shop_order_items"), read_table(spark, base, "shop_products"))
    last = daily.agg(F.max("d")).scalar()
    every = daily.groupBy("category").agg(F.min("d").alias("first")).select("category", "first", last.alias("last")).select(
        "category", F.explode(F.sequence("first", "last")).alias("d"))
    same = F.col("a.category").eqNullSafe(F.col("b.category")) & (F.col("a.d") == F.col("b.d"))
    filled = every.alias("a").join(daily.alias("b"), same, "left").select(
        "a.category", "a.d", F.coalesce("b.revenue", F.lit(0)).cast(MONEY).alias("revenue"))
    before = Window.partitionBy("category").orderBy("d").rowsBetween(-days, -1)
    value = F.col("revenue").cast("double")
    judged = filled.select("*", F.count(F.lit(1)).over(before).alias("n"), F.avg(value).over(before).alias("usual_revenue"),
                           F.stddev_samp(value).over(before).alias("sd")).where((F.col("n") == days) & (F.col("sd") > 0))
    return judged.withColumn("z_score", (value - F.col("usual_revenue")) / F.col("sd")).where(F.abs("z_score") > threshold).select(
        day_text(F.col("d")).alias("dates"), F.col("category").alias("product_categories"), "revenue", "usual_revenue", "z_score")


DAILY_CATEGORY_REVENUE_ALERTS_SQL = """
WITH i AS (SELECT DISTINCT * FROM shop_order_items),
j AS (SELECT CAST(i.created_at AS DATE) AS d, p.category, i.sale_price FROM i JOIN shop_products p ON i.product_id = p.id),
e AS (SELECT category, CAST(unnest(generate_series(min(d), (SELECT max(d) FROM j), INTERVAL 1 DAY)) AS DATE) AS d FROM j GROUP BY 1),
f AS (SELECT e.category, e.d, CAST(coalesce(sum(j.sale_price), 0) AS DECIMAL(18,2)) AS revenue
      FROM e LEFT JOIN j ON e.d = j.d AND e.category IS NOT DISTINCT FROM j.category GROUP BY 1, 2),
w AS (SELECT *, count(*) OVER b AS n, avg(CAST(revenue AS DOUBLE)) OVER b AS usual_revenue,
             stddev_samp(CAST(revenue AS DOUBLE)) OVER b AS sd
      FROM f WINDOW b AS (PARTITION BY category ORDER BY d ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT strftime(d, '%Y-%m-%d') AS dates, category AS product_categories, revenue, usual_revenue,
       (CAST(revenue AS DOUBLE) - usual_revenue) / sd AS z_score
FROM w WHERE n = 28 AND sd > 0 AND abs((CAST(revenue AS DOUBLE) - usual_revenue) / sd) > 2
"""


# ---------------------------------------------------------------- category KPIs

def category_kpis(items: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Per (month of order creation, product category): ``tpv`` = sum of price times the
    order's ``num_of_item``, ``tpo`` = distinct orders, ``total_cost`` = sum of cost times
    ``num_of_item``; money half-up to cents. Inputs must hold one row per item and order."""
    dims = products.select(F.col("id").alias("product_id"), "category", "cost")
    facts = orders.select("order_id", "created_at", "num_of_item")
    joined = items.select("order_id", "product_id", "sale_price").join(dims, "product_id").join(facts, "order_id")
    return (
        joined.groupBy(month_start(F.col("created_at")).alias("m"), "category")
        .agg(
            money(F.sum(F.col("sale_price") * F.col("num_of_item"))).alias("tpv"),
            F.count_distinct("order_id").alias("tpo"),
            money(F.sum(F.col("cost") * F.col("num_of_item"))).alias("total_cost"),
        )
        .select(
            month_text(F.col("m")).alias("month"), year_text(F.col("m")).alias("year"),
            F.col("category").alias("product_category"), "tpv", "tpo", "total_cost",
        )
    )


def monthly_category_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Monthly revenue, order count and cost per product category by month of order creation."""
    items = drop_copies(read_table(spark, base, "shop_order_items").select("id", "order_id", "product_id", "sale_price"), "id")
    orders = drop_copies(read_table(spark, base, "shop_orders").select("order_id", "created_at", "num_of_item"), "order_id")
    return category_kpis(items, read_table(spark, base, "shop_products"), orders)


def category_growth(kpis: DataFrame, direction: str = "lead", as_text: bool = True) -> DataFrame:
    """Adds month-over-month growth within each category, profit and profit-to-cost ratio.

    ``direction='lead'`` compares each month with the next month present in the category
    (``100 * (next - this) / this``), ``'lag'`` with the previous one
    (``100 * (this - previous) / previous``). Growth of ``tpv`` is ``revenue_growth`` and of
    ``tpo`` is ``order_growth``, half-up to 2 places, as text with '%' by default; NULL at the
    category's edge or for a 0 divisor. The window shuffles only the small KPI table.
    """
    w = Window.partitionBy("product_category").orderBy("month")
    step = F.lead if direction == "lead" else F.lag
    tpo = as_count_decimal(F.col("tpo"))
    other_tpv, other_tpo = step("tpv").over(w), as_count_decimal(step("tpo").over(w))
    if direction == "lead":
        rev = F.try_divide((other_tpv - F.col("tpv")) * F.lit(100), F.col("tpv"))
        orders = F.try_divide((other_tpo - tpo) * F.lit(100), tpo)
    else:
        rev = F.try_divide((F.col("tpv") - other_tpv) * F.lit(100), other_tpv)
        orders = F.try_divide((tpo - other_tpo) * F.lit(100), other_tpo)
    fmt = percent_text if as_text else (lambda c: F.round(c, 2).cast(MONEY))
    profit = (F.col("tpv") - F.col("total_cost")).cast(MONEY)
    ratio = money(F.try_divide(F.col("tpv") - F.col("total_cost"), F.col("total_cost")))
    return kpis.select(
        "month", "year", "product_category", "tpv", "tpo", "total_cost",
        fmt(rev).alias("revenue_growth"), fmt(orders).alias("order_growth"),
        profit.alias("total_profit"), ratio.alias("profit_to_cost_ratio"),
    )


def category_dashboard_dataset(spark: SparkSession, base: str) -> DataFrame:
    """Monthly category KPIs with forward growth, profit and profit-to-cost ratio, written as
    the dashboard's table (replaced on every run) and returned from that table."""
    dataset = category_growth(monthly_category_kpis(spark, base), "lead")
    return replace_table(dataset, table_location(spark, "category_dashboard_dataset", base))


def category_growth_backward(spark: SparkSession, base: str) -> DataFrame:
    """Monthly category KPIs with growth against the previous month present."""
    return category_growth(monthly_category_kpis(spark, base), "lag")


MONTHLY_CATEGORY_KPIS_SQL = """
WITH i AS (SELECT DISTINCT * FROM shop_order_items),
     o AS (SELECT DISTINCT * FROM shop_orders)
SELECT strftime(o.created_at, '%Y-%m') AS month, strftime(o.created_at, '%Y') AS year,
       p.category AS product_category,
       CAST(sum(i.sale_price * o.num_of_item) AS DECIMAL(18,2)) AS tpv,
       count(DISTINCT o.order_id) AS tpo,
       CAST(sum(p.cost * o.num_of_item) AS DECIMAL(18,2)) AS total_cost
FROM i JOIN shop_products p ON i.product_id = p.id JOIN o ON i.order_id = o.order_id
GROUP BY 1, 2, 3
"""


def _growth_sql(step: str) -> str:
    tpv_c = "CAST(tpv * 100 AS HUGEINT)"
    cost_c = "CAST(total_cost * 100 AS HUGEINT)"
    other_tpv = f"CAST({step}(tpv) OVER w * 100 AS HUGEINT)"
    other_tpo = f"CAST({step}(tpo) OVER w AS HUGEINT)"
    if step == "lead":
        rev = hundredths_ratio(f"100 * ({other_tpv} - {tpv_c})", tpv_c)
        ordr = hundredths_ratio(f"100 * ({other_tpo} - tpo)", "CAST(tpo AS HUGEINT)")
    else:
        rev = hundredths_ratio(f"100 * ({tpv_c} - {other_tpv})", other_tpv)
        ordr = hundredths_ratio(f"100 * (tpo - {other_tpo})", other_tpo)
    return f"""
WITH k AS ({MONTHLY_CATEGORY_KPIS_SQL})
SELECT month, year, product_category, tpv, tpo, total_cost,
       {sql_percent(rev)} AS revenue_growth,
       {sql_percent(ordr)} AS order_growth,
       CAST(tpv - total_cost AS DECIMAL(18,2)) AS total_profit,
       {hundredths_ratio(f"{tpv_c} - {cost_c}", cost_c)} AS profit_to_cost_ratio
FROM k
WINDOW w AS (PARTITION BY product_category ORDER BY month)
"""


CATEGORY_DASHBOARD_DATASET_SQL = _growth_sql("lead")
CATEGORY_GROWTH_BACKWARD_SQL = _growth_sql("lag")


def category_revenue_share(spark: SparkSession, base: str) -> DataFrame:
    """Each product category's share of its month's revenue (``tpv`` of the monthly category
    KPIs), half-up to 2 places as text like '12.34%'; the window only sees the KPI table."""
    kpis = monthly_category_kpis(spark, base)
    month_total = F.sum("tpv").over(Window.partitionBy("month"))
    share = F.try_divide(F.col("tpv") * F.lit(100), month_total)
    return kpis.select("month", "product_category", "tpv", percent_text(share).alias("revenue_share"))


CATEGORY_REVENUE_SHARE_SQL = f"""
WITH k AS ({MONTHLY_CATEGORY_KPIS_SQL})
SELECT month, product_category, tpv,
       {sql_percent(hundredths_ratio("100 * CAST(tpv * 100 AS HUGEINT)", "CAST(sum(tpv) OVER (PARTITION BY month) * 100 AS HUGEINT)"))}
         AS revenue_share
FROM k
"""
