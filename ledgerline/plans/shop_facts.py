"""Wide tables and totals that bring the shop's orders, items, products and users together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import month_start, month_text
from ledgerline.functions.numbers import MONEY
from ledgerline.operators.dedupe import drop_copies
from ledgerline.session import table_location
from ledgerline.sources.sinks import replace_table
from ledgerline.sources.tables import read_table


def shop_sales_fact(spark: SparkSession, base: str) -> DataFrame:
    """Writes one wide row per item sold, with its order, product, buyer and the buyer's first-order month.

    No item is dropped; whatever has no match is NULL. A re-run replaces the table. The fact
    rows are narrow when they meet the orders and users, and dimensions are broadcast by Spark
    where they are small.
    """
    orders = read_table(spark, base, "shop_orders").select("order_id", "user_id", "created_at")
    items = drop_copies(read_table(spark, base, "shop_order_items").select(
        "id", "order_id", "user_id", "product_id", "status", "created_at", "sale_price"), "id")
    months = drop_copies(orders, "order_id").select("order_id", month_text(F.col("created_at")).alias("order_month"))
    cohorts = orders.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(month_text(F.min("created_at")).alias("cohort_date"))
    products = read_table(spark, base, "shop_products").select(F.col("id").alias("product_id"), F.col("category").alias("product_category"), "cost")
    users = read_table(spark, base, "shop_users").select(F.col("id").alias("user_id"), "country", "traffic_source", "gender", "age")
    # A user may have orders without being registered, or be registered without orders.
    buyers = users.join(cohorts, "user_id", "full")
    fact = items.join(products, "product_id", "left").join(months, "order_id", "left").join(buyers, "user_id", "left").select(
        "id", "order_id", "user_id", "product_id", "status", month_text(F.col("created_at")).alias("item_month"), "order_month",
        "product_category", "sale_price", "cost", (F.col("sale_price") - F.col("cost")).cast(MONEY).alias("profit"),
        "country", "traffic_source", "gender", "age", "cohort_date")
    return replace_table(fact, table_location(spark, "shop_sales_fact", base))


SHOP_SALES_FACT_SQL = """
WITH i AS (SELECT DISTINCT * FROM shop_order_items),
o AS (SELECT DISTINCT order_id, user_id, created_at FROM shop_orders),
c AS (SELECT user_id, strftime(min(created_at), '%Y-%m') AS cohort_date FROM o GROUP BY 1)
SELECT i.id, i.order_id, i.user_id, i.product_id, i.status, strftime(i.created_at, '%Y-%m') AS item_month,
       strftime(o.created_at, '%Y-%m') AS order_month, p.category AS product_category, i.sale_price, p.cost,
       CAST(i.sale_price - p.cost AS DECIMAL(18,2)) AS profit, u.country, u.traffic_source, u.gender, u.age, c.cohort_date
FROM i LEFT JOIN o ON i.order_id = o.order_id LEFT JOIN shop_products p ON i.product_id = p.id
LEFT JOIN shop_users u ON i.user_id = u.id LEFT JOIN c ON i.user_id = c.user_id
"""


def shop_user_lifetime_value(spark: SparkSession, base: str) -> DataFrame:
    """Per registered user: revenue to date, orders, months with an order, and orders per such month.

    Users without orders have 0.00, 0 and 0. Revenue is the price of the items of the user's
    orders, added up per order before it meets them.
    """
    orders = drop_copies(read_table(spark, base, "shop_orders").select("order_id", "user_id", "created_at"), "order_id")
    items = drop_copies(read_table(spark, base, "shop_order_items").select("id", "order_id", "sale_price"), "id")
    revenue = items.groupBy("order_id").agg(F.sum("sale_price").alias("revenue"))
    # First per user and month, so that months need no distinct count.
    months = orders.where(F.col("user_id").isNotNull()).join(revenue, "order_id", "left").groupBy(
        "user_id", month_start(F.col("created_at")).alias("month")).agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("orders"))
    totals = months.groupBy("user_id").agg(
        F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders"), F.count(F.lit(1)).alias("active_months"))
    users = read_table(spark, base, "shop_users").select(F.col("id").alias("user_id"))
    return users.join(totals, "user_id", "left").select(
        "user_id", F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue_to_date"), F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("active_months", F.lit(0)).alias("active_months"), (F.col("orders") / F.col("active_months")).alias("orders_per_active_month"))


SHOP_USER_LIFETIME_VALUE_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id, created_at FROM shop_orders),
i AS (SELECT order_id, sum(sale_price) AS revenue FROM (SELECT DISTINCT * FROM shop_order_items) GROUP BY 1)
SELECT u.id AS user_id, CAST(coalesce(sum(i.revenue), 0) AS DECIMAL(18,2)) AS revenue_to_date, count(o.order_id) AS orders,
       count(DISTINCT date_trunc('month', o.created_at)) AS active_months,
       count(o.order_id) / nullif(count(DISTINCT date_trunc('month', o.created_at)), 0) AS orders_per_active_month
FROM shop_users u LEFT JOIN o ON o.user_id = u.id LEFT JOIN i ON i.order_id = o.order_id
GROUP BY 1
"""


def categories_bought_together(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of product categories that orders hold together, in how many orders, and the lift.

    The lift says how much more often than by chance: 1 if the two sell independently. Every
    order is reduced to its different categories before pairs are made, so an order with very
    many items has no more pairs than its categories have.
    """
    items = read_table(spark, base, "shop_order_items").where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    products = read_table(spark, base, "shop_products").where(F.col("category").isNotNull()).select(F.col("id").alias("product_id"), "category")
    held = items.join(products, "product_id").groupBy("order_id").agg(F.sort_array(F.collect_set("category")).alias("held"))
    # A category with itself stands for the orders that have it, and NULL with NULL for all orders.
    pairs = F.flatten(F.transform("held", lambda a, i: F.transform(
        F.slice("held", i + 1, F.size("held")), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    nothing = F.array(F.struct(F.lit(None).cast("string").alias("a"), F.lit(None).cast("string").alias("b")))
    counts = held.select(F.explode(F.concat(nothing, pairs)).alias("pair")).groupBy("pair.a", "pair.b").agg(F.count(F.lit(1)).alias("n"))
    alone = counts.where("a = b").select("a", F.col("n").cast("double").alias("orders"))
    orders = counts.where("a is null").select(F.max("n")).scalar()
    return (
        counts.where("a <> b")
        .join(alone.withColumnRenamed("orders", "with_a"), "a")
        .join(alone.select(F.col("a").alias("b"), F.col("orders").alias("with_b")), "b")
        .select(F.col("a").alias("category_a"), F.col("b").alias("category_b"), F.col("n").alias("orders_together"),
                (F.col("n") * orders / (F.col("with_a") * F.col("with_b"))).alias("lift"))
    )


CATEGORIES_BOUGHT_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT i.order_id, p.category FROM shop_order_items i JOIN shop_products p ON i.product_id = p.id
           WHERE p.category IS NOT NULL),
c AS (SELECT category, count(*) AS n FROM h GROUP BY 1),
t AS (SELECT a.category AS category_a, b.category AS category_b, count(*) AS orders_together
      FROM h a JOIN h b ON a.order_id = b.order_id AND a.category < b.category GROUP BY 1, 2)
SELECT category_a, category_b, orders_together,
       orders_together * (SELECT count(DISTINCT order_id) FROM h) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM t JOIN c a ON a.category = category_a JOIN c b ON b.category = category_b
"""
