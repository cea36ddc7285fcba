"""The streaming jobs over a folder of exported tables, each table read as a stream of its own files.

A table is ``<name>.parquet``, one file or a folder of files. A later run goes on with the files
that are new; a file that was read once is not read again, whatever becomes of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.tables import stream_location
from ledgerline.streaming import jobs

FILES_PER_BATCH = 1000


def monthly_buyers_orders_stream(spark: SparkSession, base: str, files: int = FILES_PER_BATCH) -> DataFrame:
    """Distinct buyers and orders per month."""
    return jobs.monthly_buyers_orders_stream(spark, stream_location(base, "shop_orders"), max_files_per_trigger=files)


def cohort_user_counts_stream(spark: SparkSession, base: str, files: int = FILES_PER_BATCH) -> DataFrame:
    """Buyers per cohort who came back one to four months later."""
    return jobs.cohort_user_counts_stream(spark, stream_location(base, "shop_orders"), max_files_per_trigger=files)


def daily_category_revenue_stream(spark: SparkSession, base: str, files: int = FILES_PER_BATCH) -> DataFrame:
    """Revenue and items per day and product category."""
    return jobs.daily_category_revenue_stream(spark, stream_location(base, "shop_order_items"), base, max_files_per_trigger=files)


def dedupe_order_updates_stream(spark: SparkSession, base: str, files: int = FILES_PER_BATCH) -> DataFrame:
    """Each status change once."""
    return jobs.dedupe_order_updates_stream(spark, stream_location(base, "shop_order_updates"), max_files_per_trigger=files)


def order_status_stream(spark: SparkSession, base: str, files: int = FILES_PER_BATCH) -> DataFrame:
    """The latest status of each order in the change feed."""
    return jobs.order_status_stream(spark, stream_location(base, "shop_order_updates"), max_files_per_trigger=files)


def hourly_status_changes_stream(spark: SparkSession, base: str, files: int = FILES_PER_BATCH) -> DataFrame:
    """Status changes per hour and status, without those that arrived too late."""
    return jobs.hourly_status_changes_stream(spark, stream_location(base, "shop_order_updates"), max_files_per_trigger=files)


def monthly_category_kpis_stream(spark: SparkSession, base: str, files: int = FILES_PER_BATCH) -> DataFrame:
    """Monthly category figures from items and orders, both as streams."""
    return jobs.monthly_category_kpis_stream(
        spark, stream_location(base, "shop_order_items"), stream_location(base, "shop_orders"), base, max_files_per_trigger=files)


def clean_store_sales_stream(spark: SparkSession, base: str, files: int = FILES_PER_BATCH) -> DataFrame:
    """Typed and enriched wholesale lines, with those that can't be typed set aside."""
    return jobs.clean_store_sales_stream(spark, stream_location(base, "store_sales_raw"), max_files_per_trigger=files)
