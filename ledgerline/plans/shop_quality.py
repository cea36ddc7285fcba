"""Data-quality jobs on the shop's exported tables: dedupe, validation, reconciliation and
merging the order status feed into the orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import month_start, month_text
from ledgerline.functions.numbers import COUNT_DEC, MONEY, as_count_decimal
from ledgerline.functions.text import capitalize_first
from ledgerline.plans.sqlparts import cents_to_money, half_up_div, hundredths_ratio
from ledgerline.operators.dedupe import drop_copies
from ledgerline.session import table_location
from ledgerline.sources.schemas import SHOP_ORDER_ITEMS, SHOP_ORDERS
from ledgerline.sources.buckets import upsert_latest
from ledgerline.sources.sinks import replace_table
from ledgerline.sources.tables import read_table


def dedupe_shop_orders(spark: SparkSession, base: str) -> DataFrame:
    """Writes the orders export with one row per order (re-delivered copies dropped) and
    returns the written table; a re-run replaces it with the same content."""
    orders = drop_copies(read_table(spark, base, "shop_orders"), "order_id")
    return replace_table(orders, table_location(spark, "shop_orders_deduped", base)).select(*SHOP_ORDERS.names)


def dedupe_shop_order_items(spark: SparkSession, base: str) -> DataFrame:
    """Writes the order items export with one row per item id and returns it."""
    items = drop_copies(read_table(spark, base, "shop_order_items"), "id")
    return replace_table(items, table_location(spark, "shop_order_items_deduped", base)).select(*SHOP_ORDER_ITEMS.names)


ITEM_RULES = ("missing_order", "missing_product", "missing_price", "negative_price")


def check_items(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Items (one per id) with ``rules``: the names of the rules each breaks.

    ``missing_order``: no order with its ``order_id``; ``missing_product``: NULL or unknown
    ``product_id``; ``missing_price``: NULL ``sale_price``; ``negative_price``: price below 0
    (zero is allowed). Keys are looked up with left joins on distinct keys, so lookups never
    multiply items.
    """
    order_keys = orders.select("order_id").distinct().withColumn("_order_found", F.lit(True))
    product_keys = products.select(F.col("id").alias("product_id")).distinct().withColumn("_product_found", F.lit(True))
    joined = items.join(order_keys, "order_id", "left").join(product_keys, "product_id", "left")
    checks = {
        "missing_order": F.col("_order_found").isNull(),
        "missing_product": F.col("product_id").isNull() | F.col("_product_found").isNull(),
        "missing_price": F.col("sale_price").isNull(),
        "negative_price": F.col("sale_price") < 0,
    }
    rules = F.filter(F.array(*[F.when(checks[r], F.lit(r)) for r in ITEM_RULES]), lambda x: x.isNotNull())
    return joined.select(*items.columns, rules.alias("rules"))


def validate_shop_order_items(spark: SparkSession, base: str) -> DataFrame:
    """Checks every item against orders and products, writes the items to a table
    partitioned by ``quarantined`` (items breaking at least one rule apart from the valid
    ones) and returns one row per (item id, broken rule)."""
    items = drop_copies(read_table(spark, base, "shop_order_items"), "id")
    checked = check_items(items, read_table(spark, base, "shop_orders"), read_table(spark, base, "shop_products"))
    checked = checked.withColumn("quarantined", F.size("rules") > 0)
    written = replace_table(checked, table_location(spark, "shop_order_items_checked", base), ["quarantined"], spread=False)
    return written.where(F.col("quarantined").cast("boolean")).select("id", F.explode("rules").alias("rule"))


def order_item_count_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Orders whose stated ``num_of_item`` differs from the number of distinct item rows
    received for them (0 when none arrived).

    Both sides end up hash-partitioned on ``order_id`` by their aggregates, so the join
    adds no further shuffle.
    """
    orders = drop_copies(read_table(spark, base, "shop_orders").select("order_id", "num_of_item"), "order_id")
    items = read_table(spark, base, "shop_order_items").select("order_id", "id")
    counts = items.groupBy("order_id").agg(F.count_distinct("id").alias("item_rows"))
    return (
        orders.join(counts, "order_id", "left")
        .select("order_id", "num_of_item", F.coalesce("item_rows", F.lit(0)).cast("long").alias("item_rows"))
        .where(F.col("item_rows") != F.col("num_of_item"))
    )


def latest_changes(updates: DataFrame) -> DataFrame:
    """Per order, the change with the latest ``updated_at``, then ``received_at``, then
    ``update_id``: a ``max`` over a struct, combined map-side, so copies and an order with
    a very long history cost nothing extra and no window sort is needed."""
    version = F.struct("updated_at", "received_at", "update_id", "status")
    return updates.groupBy("order_id").agg(F.max(version).alias("_v")).select(
        "order_id", F.col("_v.status").alias("status"), F.col("_v.updated_at").alias("updated_at"),
        F.col("_v.received_at").alias("received_at"), F.col("_v.update_id").alias("update_id"),
    )


def current_status(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Each order's current status: its latest feed change if any (``from_feed`` true),
    otherwise its own status trimmed and capitalised (``' complete '`` gives 'Complete').
    Changes of unknown orders are ignored."""
    own = drop_copies(orders.select("order_id", "status"), "order_id")
    feed = latest_changes(updates).select(
        "order_id", F.col("status").alias("_feed_status"), "updated_at", "received_at", "update_id"
    )
    from_feed = F.col("updated_at").isNotNull()
    return own.join(feed, "order_id", "left").select(
        "order_id",
        F.when(from_feed, F.col("_feed_status")).otherwise(capitalize_first(F.trim("status"), lower_rest=True)).alias("status"),
        F.col("updated_at").alias("status_at"),
        from_feed.alias("from_feed"),
        "received_at", "update_id",
    )


def order_current_status(spark: SparkSession, base: str) -> DataFrame:
    """Merges the status change feed into the orders and upserts each order's current status
    into the persistent order-status table keyed by ``order_id``; applying the same feed
    again changes nothing. Returns the table's rows of the orders that are in the export now."""
    orders = read_table(spark, base, "shop_orders")
    state = current_status(orders, read_table(spark, base, "shop_order_updates"))
    table = upsert_latest(
        state, table_location(spark, "order_status", base), "order_id",
        ["from_feed", "status_at", "received_at", "update_id"],
    )
    return table.join(orders.select("order_id"), "order_id", "left_semi").select("order_id", "status", "status_at", "from_feed")


DEDUPE_SHOP_ORDERS_SQL = "SELECT DISTINCT * FROM shop_orders"
DEDUPE_SHOP_ORDER_ITEMS_SQL = "SELECT DISTINCT * FROM shop_order_items"

VALIDATE_SHOP_ORDER_ITEMS_SQL = """
WITH i AS (SELECT DISTINCT * FROM shop_order_items)
SELECT id, 'missing_order' AS rule FROM i WHERE order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT id, 'missing_product' FROM i WHERE product_id IS NULL OR product_id NOT IN (SELECT id FROM shop_products WHERE id IS NOT NULL)
UNION ALL
SELECT id, 'missing_price' FROM i WHERE sale_price IS NULL
UNION ALL
SELECT id, 'negative_price' FROM i WHERE sale_price < 0
"""

ORDER_ITEM_COUNT_MISMATCH_SQL = """
WITH o AS (SELECT DISTINCT order_id, num_of_item FROM shop_orders),
c AS (SELECT order_id, count(DISTINCT id) AS n FROM shop_order_items GROUP BY order_id)
SELECT o.order_id, o.num_of_item, CAST(coalesce(c.n, 0) AS BIGINT) AS item_rows
FROM o LEFT JOIN c ON o.order_id = c.order_id
WHERE coalesce(c.n, 0) <> o.num_of_item
"""

ORDER_CURRENT_STATUS_SQL = """
WITH o AS (SELECT DISTINCT order_id, status FROM shop_orders),
u AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, received_at DESC, update_id DESC) AS rn
      FROM (SELECT DISTINCT * FROM shop_order_updates))
SELECT o.order_id,
       CASE WHEN u.order_id IS NOT NULL THEN u.status
            ELSE upper(substring(trim(o.status), 1, 1)) || lower(substring(trim(o.status), 2)) END AS status,
       u.updated_at AS status_at,
       u.order_id IS NOT NULL AS from_feed
FROM o LEFT JOIN (SELECT * FROM u WHERE rn = 1) u ON o.order_id = u.order_id
"""


def return_rate_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Per product category: items sold, items returned (a return time or a 'Returned'
    status) and the return rate in percent, half-up to 2 places.

    Items are counted per product first (map-side combined, so a best-selling product costs
    one row per task) and only those counts are joined to the products.
    """
    items = drop_copies(read_table(spark, base, "shop_order_items").select("id", "product_id", "status", "returned_at"), "id")
    returned = F.col("returned_at").isNotNull() | (F.lower(F.trim("status")) == "returned")
    per_product = items.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_items"), F.count_if(returned).alias("_returned")
    )
    dims = read_table(spark, base, "shop_products").select(F.col("id").alias("product_id"), "category")
    per_category = per_product.join(dims, "product_id").groupBy("category").agg(
        F.sum("_items").cast("long").alias("items"), F.sum("_returned").cast("long").alias("returned_items")
    )
    rate = F.round(F.try_divide(as_count_decimal(F.col("returned_items")) * 100, as_count_decimal(F.col("items"))), 2)
    return per_category.select(
        F.col("category").alias("product_category"), "items", "returned_items", rate.cast(MONEY).alias("return_rate_pct")
    )


RETURN_RATE_BY_CATEGORY_SQL = f"""
WITH i AS (SELECT DISTINCT * FROM shop_order_items WHERE product_id IS NOT NULL),
g AS (SELECT p.category AS product_category, count(*) AS items,
             count(*) FILTER (WHERE i.returned_at IS NOT NULL OR lower(trim(i.status)) = 'returned') AS returned_items
      FROM i JOIN shop_products p ON i.product_id = p.id GROUP BY 1)
SELECT product_category, CAST(items AS BIGINT) AS items, CAST(returned_items AS BIGINT) AS returned_items,
       {hundredths_ratio("100 * CAST(returned_items AS HUGEINT)", "CAST(items AS HUGEINT)")} AS return_rate_pct
FROM g
"""


def order_fulfilment_times(spark: SparkSession, base: str) -> DataFrame:
    """Per month of order creation: orders, shipped orders, delivered orders and the mean
    hours from creation to shipping and to delivery (half-up to 2 places), one row per order."""
    orders = drop_copies(
        read_table(spark, base, "shop_orders").select("order_id", "created_at", "shipped_at", "delivered_at"), "order_id"
    )
    to_ship = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("shipped_at"))
    to_deliver = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("delivered_at"))

    def mean_hours(micros):
        total = F.sum(micros).cast(COUNT_DEC)
        return F.round(F.try_divide(total, (F.count(micros) * F.lit(3600 * 10**6)).cast(COUNT_DEC)), 2).cast(MONEY)

    return (
        orders.groupBy(month_start(F.col("created_at")).alias("m"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count("shipped_at").alias("shipped_orders"),
            F.count("delivered_at").alias("delivered_orders"),
            mean_hours(to_ship).alias("avg_hours_to_ship"),
            mean_hours(to_deliver).alias("avg_hours_to_deliver"),
        )
        .select(month_text(F.col("m")).alias("month_year"), "orders", "shipped_orders", "delivered_orders",
                "avg_hours_to_ship", "avg_hours_to_deliver")
    )


def _mean_hours_sql(end: str) -> str:
    micros = f"date_diff('microsecond', created_at, {end})"
    return (
        f"CASE WHEN count({end}) = 0 THEN NULL ELSE "
        + cents_to_money(half_up_div(f"100 * CAST(sum({micros}) AS HUGEINT)", f"CAST(3600000000 AS HUGEINT) * count({end})"))
        + " END"
    )


ORDER_FULFILMENT_TIMES_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, created_at, shipped_at, delivered_at FROM shop_orders)
SELECT strftime(created_at, '%Y-%m') AS month_year, count(*) AS orders, count(shipped_at) AS shipped_orders,
       count(delivered_at) AS delivered_orders,
       {_mean_hours_sql('shipped_at')} AS avg_hours_to_ship,
       {_mean_hours_sql('delivered_at')} AS avg_hours_to_deliver
FROM o GROUP BY 1
"""
