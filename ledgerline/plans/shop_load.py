"""The shop's nightly load: orders, items and status changes cleaned in one run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.dedupe import drop_copies
from ledgerline.plans.shop_quality import check_items
from ledgerline.session import table_location
from ledgerline.sources.sinks import replace_table
from ledgerline.sources.tables import read_table


def check_changes(changes: DataFrame, orders: DataFrame) -> DataFrame:
    """Status changes with ``rules``, the names of the rules each breaks: ``missing_order`` if no order has its id."""
    known = orders.select("order_id").distinct().withColumn("_known", F.lit(True))
    rules = F.when(F.col("_known").isNull(), F.array(F.lit("missing_order"))).otherwise(F.array().cast("array<string>"))
    return changes.join(known, "order_id", "left").select(*changes.columns, rules.alias("rules"))


def shop_nightly_load(spark: SparkSession, base: str) -> DataFrame:
    """Loads the three exports and reports, per export, rows read, copies dropped, rows quarantined and rows loaded.

    Each export becomes a table ``<name>_loaded``, partitioned by ``quarantined``: rows that break a
    rule lie apart from the clean ones, with their ``rules``. Orders have no rule. A re-run
    replaces the tables.
    """
    orders, items, changes = (read_table(spark, base, name) for name in ("shop_orders", "shop_order_items", "shop_order_updates"))
    no_rules = F.array().cast("array<string>").alias("rules")
    checked = {
        "shop_orders": (orders, drop_copies(orders, "order_id").select("*", no_rules)),
        "shop_order_items": (items, check_items(drop_copies(items, "id"), orders, read_table(spark, base, "shop_products"))),
        "shop_order_updates": (changes, check_changes(drop_copies(changes, "update_id"), orders)),
    }
    report = []
    for name, (export, rows) in checked.items():
        loaded = replace_table(rows.withColumn("quarantined", F.size("rules") > 0),
                               table_location(spark, f"{name}_loaded", base), ["quarantined"], spread=False)
        read = export.agg(F.count(F.lit(1))).scalar()
        report.append(loaded.agg(F.count(F.lit(1)).alias("kept"), F.count_if(F.col("quarantined").cast("boolean")).alias("quarantined")).select(
            F.lit(name).alias("table_name"), read.alias("rows_read"), (read - F.col("kept")).alias("copies"), "quarantined",
            (F.col("kept") - F.col("quarantined")).alias("loaded")))
    return reduce(DataFrame.unionByName, report)


SHOP_NIGHTLY_LOAD_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders), i AS (SELECT DISTINCT * FROM shop_order_items),
u AS (SELECT DISTINCT * FROM shop_order_updates),
r AS (
  SELECT 'shop_orders' AS table_name, (SELECT count(*) FROM shop_orders) AS rows_read, count(*) AS kept, 0 AS quarantined FROM o
  UNION ALL
  SELECT 'shop_order_items', (SELECT count(*) FROM shop_order_items), count(*),
         count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM o) OR product_id IS NULL
                          OR product_id NOT IN (SELECT id FROM shop_products) OR sale_price IS NULL OR sale_price < 0)
  FROM i
  UNION ALL
  SELECT 'shop_order_updates', (SELECT count(*) FROM shop_order_updates), count(*),
         count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM o)) FROM u)
SELECT table_name, rows_read, rows_read - kept AS copies, CAST(quarantined AS BIGINT) AS quarantined, kept - quarantined AS loaded FROM r
"""
