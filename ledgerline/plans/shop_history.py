"""Orders as they stood at any past moment, from the status change feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import at_midnight, month_text
from ledgerline.functions.numbers import MONEY
from ledgerline.operators.dedupe import drop_copies
from ledgerline.operators.history import as_of_join, validity_intervals
from ledgerline.session import table_location
from ledgerline.sources.buckets import merge_buckets
from ledgerline.sources.tables import read_table

# An order's changes follow each other by these columns.
CHANGE_ORDER = ["updated_at", "received_at", "update_id"]


def status_history(rows: DataFrame) -> DataFrame:
    """Status changes, one per ``update_id``, with the time each was valid for."""
    changes = drop_copies(rows.select("update_id", "order_id", "status", "updated_at", "received_at"), "update_id")
    return validity_intervals(changes, "order_id", CHANGE_ORDER)


def merge_status_changes(changes: DataFrame, path: str, replace: bool = False) -> DataFrame:
    """Adds ``changes`` to the history table at ``path`` and returns it.

    However late a change arrives, it takes its place among those of its order: it ends the
    interval it falls into and begins one up to the next change. Changes already in the table
    alter nothing. Only the hash buckets of the orders concerned are written again.
    """
    return merge_buckets(status_history(changes), path, ["order_id"], status_history, replace=replace)


def order_status_history(spark: SparkSession, base: str) -> DataFrame:
    """Writes the status change feed as a history and returns it: one row per change, valid
    from its own time to that of the order's next change (NULL for the last, ``is_current``).

    The table is written anew; :func:`merge_status_changes` then keeps it up to date.
    """
    table = merge_status_changes(read_table(spark, base, "shop_order_updates"),
                                 table_location(spark, "order_status_history", base), replace=True)
    return table.select("update_id", "order_id", "status", "valid_from", "valid_to", "is_current")


ORDER_STATUS_HISTORY_SQL = """
SELECT update_id, order_id, status, updated_at AS valid_from, lead(updated_at) OVER w AS valid_to,
       row_number() OVER w = count(*) OVER (PARTITION BY order_id) AS is_current
FROM (SELECT DISTINCT * FROM shop_order_updates)
WINDOW w AS (PARTITION BY order_id ORDER BY updated_at, received_at, update_id)
"""


def _items_with_status(spark: SparkSession, base: str, moment: str, columns: list[str]) -> DataFrame:
    """``columns`` of each item sold before midnight of ``moment``, with ``status`` and ``updated_at`` of its
    order's last change before then, NULL without one."""
    at = at_midnight(moment)
    items = read_table(spark, base, "shop_order_items").where(F.col("created_at") < at)
    items = drop_copies(items.select("id", "order_id", *columns), "id").withColumn("as_of", at)
    changes = read_table(spark, base, "shop_order_updates").where(F.col("updated_at") < at)
    return as_of_join(items, changes, "order_id", "as_of", CHANGE_ORDER, ["status", "updated_at"])


def item_status_as_of(spark: SparkSession, base: str, moment: str = "2022-05-01") -> DataFrame:
    """Every item sold before midnight of ``moment``, with its order's status at that moment and since when.

    The status is that of the order's last change before the moment, NULL without one.
    """
    return _items_with_status(spark, base, moment, ["sale_price"]).select(
        "id", "order_id", "sale_price", "status", F.col("updated_at").alias("status_since"))


ITEM_STATUS_AS_OF_SQL = """
WITH i AS (SELECT DISTINCT id, order_id, sale_price FROM shop_order_items WHERE created_at < TIMESTAMP '2022-05-01'),
u AS (SELECT order_id, status, updated_at,
             row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, received_at DESC, update_id DESC) AS rn
      FROM (SELECT DISTINCT * FROM shop_order_updates) WHERE updated_at < TIMESTAMP '2022-05-01')
SELECT i.id, i.order_id, i.sale_price, u.status, u.updated_at AS status_since
FROM i LEFT JOIN u ON i.order_id = u.order_id AND u.rn = 1
"""


def product_status_as_of(spark: SparkSession, base: str, moment: str = "2022-05-01") -> DataFrame:
    """Items and revenue of each product by the status their orders had at midnight of ``moment``.

    Shows what of a product's sales was still on its way, cancelled or sent back at that time.
    Items without a product are one group, as are those whose order had no change yet (status
    NULL). Revenue leaves out missing prices and is NULL if a group has no price at all.
    """
    return _items_with_status(spark, base, moment, ["product_id", "sale_price"]).groupBy("product_id", "status").agg(
        F.count(F.lit(1)).alias("items"), F.sum("sale_price").cast(MONEY).alias("revenue"))


PRODUCT_STATUS_AS_OF_SQL = """
WITH i AS (SELECT DISTINCT id, order_id, product_id, sale_price FROM shop_order_items WHERE created_at < TIMESTAMP '2022-05-01'),
u AS (SELECT order_id, arg_max_null(status, (updated_at, received_at, update_id)) AS status
      FROM shop_order_updates WHERE updated_at < TIMESTAMP '2022-05-01' GROUP BY order_id)
SELECT i.product_id, u.status, count(*) AS items, CAST(sum(i.sale_price) AS DECIMAL(18,2)) AS revenue
FROM i LEFT JOIN u USING (order_id) GROUP BY ALL
"""


def month_end_order_status(spark: SparkSession, base: str, first: str = "2021-07", last: str = "2022-08",
                           feed_start: str = "2021-07-01") -> DataFrame:
    """Items, orders and revenue standing in each order status at the end of each month from ``first`` to ``last``.

    Counts items sold since ``feed_start`` and before the midnight that ends the month. An
    item's status is that of its order's last change before then, NULL without one.
    Items are added up per order and month of sale before they meet the statuses.
    """
    start, end = date.fromisoformat(f"{first}-01"), date.fromisoformat(f"{last}-01")
    bound = F.add_months(F.lit(end), 1).cast("timestamp_ntz")
    items = (read_table(spark, base, "shop_order_items").select("id", "order_id", "created_at", "sale_price")
             .where((F.col("created_at") >= at_midnight(feed_start)) & (F.col("created_at") < bound)))
    sold = drop_copies(items, "id").groupBy("order_id", F.greatest(F.trunc("created_at", "month"), F.lit(start)).alias("sold")).agg(
        F.count(F.lit(1)).alias("items"), F.sum("sale_price").alias("revenue"))
    # A row per month end that an order's items have seen: at most as many as there are months.
    standing = (sold.select("order_id", "items", "revenue", F.explode(F.sequence("sold", F.lit(end), F.expr("INTERVAL 1 MONTH"))).alias("month"))
                .groupBy("order_id", "month").agg(F.sum("items").alias("items"), F.sum("revenue").alias("revenue"))
                .withColumn("moment", F.add_months("month", 1).cast("timestamp_ntz")))
    changes = read_table(spark, base, "shop_order_updates")
    found = as_of_join(standing, changes, "order_id", "moment", CHANGE_ORDER, ["status"], inclusive=False)
    return found.groupBy("month", "status").agg(
        F.sum("items").alias("items"), F.count(F.lit(1)).alias("orders"), F.sum("revenue").cast(MONEY).alias("revenue")
    ).select(month_text(F.col("month")).alias("month"), "status", "items", "orders", "revenue")


MONTH_END_ORDER_STATUS_SQL = """
WITH m AS (SELECT CAST(month AS DATE) AS month, CAST(month + INTERVAL 1 MONTH AS TIMESTAMP) AS moment
           FROM generate_series(TIMESTAMP '2021-07-01', TIMESTAMP '2022-08-01', INTERVAL 1 MONTH) AS s(month)),
i AS (SELECT DISTINCT id, order_id, created_at, sale_price FROM shop_order_items WHERE created_at >= TIMESTAMP '2021-07-01'),
u AS (SELECT DISTINCT * FROM shop_order_updates),
s AS (SELECT m.month, u.order_id, u.status,
             row_number() OVER (PARTITION BY m.month, u.order_id ORDER BY u.updated_at DESC, u.received_at DESC, u.update_id DESC) AS rn
      FROM m JOIN u ON u.updated_at < m.moment)
SELECT strftime(m.month, '%Y-%m') AS month, s.status, count(*) AS items, count(DISTINCT i.order_id) AS orders,
       CAST(sum(i.sale_price) AS DECIMAL(18,2)) AS revenue
FROM m JOIN i ON i.created_at < m.moment LEFT JOIN s ON s.month = m.month AND s.order_id = i.order_id AND s.rn = 1
GROUP BY 1, 2
"""
