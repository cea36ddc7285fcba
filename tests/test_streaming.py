"""Streaming jobs: final results equal the batch statements, also across a stop and restart
with more files arriving in between, and late or repeated rows are handled."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ledgerline.sources.buckets import read_buckets
from ledgerline.sources.schemas import SCHEMAS
from ledgerline.streaming import exports, jobs
from tests.conftest import assert_same_rows, data_dir, duck_for


def land(spark, folder: str, table: str, parts: int, scratch: str) -> tuple[str, list]:
    """Splits ``table`` of ``folder`` into ``parts`` row ranges; returns an empty landing
    folder and one writer per range that drops that range in as a new file."""
    rows = spark.read.parquet(os.path.join(folder, f"{table}.parquet")).withColumn("_pos", F.monotonically_increasing_id())
    staged = os.path.join(tempfile.mkdtemp(prefix="stage-", dir=scratch), table)
    rows.repartitionByRange(parts, "_pos").withColumn("_part", F.spark_partition_id()).write.partitionBy("_part").parquet(staged)
    landing = tempfile.mkdtemp(prefix="landing-", dir=scratch)

    def writer(k):
        def drop():
            part = spark.read.parquet(staged).where(F.col("_part") == k).select(*SCHEMAS[table].names)
            part.coalesce(1).write.mode("append").parquet(landing)
        return drop

    return landing, [writer(k) for k in range(parts)]


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def duck(folder):
    return duck_for(folder)


def test_monthly_activity_survives_restart(spark, folder, duck, scratch):
    landing, drops = land(spark, folder, "shop_orders", 4, scratch)
    for d in drops[:2]:
        d()
    jobs.monthly_buyers_orders_stream(spark, landing)
    for d in drops[2:]:
        d()
    assert_same_rows(jobs.monthly_buyers_orders_stream(spark, landing), duck, jobs.MONTHLY_BUYERS_ORDERS_STREAM_SQL)
    assert_same_rows(jobs.monthly_buyers_orders_stream(spark, landing), duck, jobs.MONTHLY_BUYERS_ORDERS_STREAM_SQL)


def test_cohorts_follow_late_early_orders(spark, folder, duck, scratch):
    landing, drops = land(spark, folder, "shop_orders", 3, scratch)
    for d in reversed(drops):
        d()
        result = jobs.cohort_user_counts_stream(spark, landing)
    assert_same_rows(result, duck, jobs.COHORT_USER_COUNTS_STREAM_SQL)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_kpis_from_two_streams_in_either_order(spark, scratch, tables):
    folder = data_dir(tables)
    duck = duck_for(folder)
    items, item_drops = land(spark, folder, "shop_order_items", 2, scratch)
    orders, order_drops = land(spark, folder, "shop_orders", 2, scratch)
    item_drops[0]()
    item_drops[1]()
    jobs.monthly_category_kpis_stream(spark, items, orders, folder)
    order_drops[1]()
    jobs.monthly_category_kpis_stream(spark, items, orders, folder)
    order_drops[0]()
    result = jobs.monthly_category_kpis_stream(spark, items, orders, folder)
    assert_same_rows(result, duck, jobs.MONTHLY_CATEGORY_KPIS_STREAM_SQL)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["dedupe_order_updates_stream", "order_status_stream", "hourly_status_changes_stream"])
def test_status_feed_jobs(spark, scratch, name, tables):
    folder = data_dir(tables)
    duck = duck_for(folder)
    landing, drops = land(spark, folder, "shop_order_updates", 3, scratch)
    job = getattr(jobs, name)
    for d in drops:
        d()
        result = job(spark, landing)
    assert_same_rows(result, duck, getattr(jobs, name.upper() + "_SQL"))


def test_daily_revenue_and_clean_sales_streams(spark, folder, duck, scratch):
    items, drops = land(spark, folder, "shop_order_items", 2, scratch)
    for d in drops:
        d()
        daily = jobs.daily_category_revenue_stream(spark, items, folder)
    assert_same_rows(daily, duck, jobs.DAILY_CATEGORY_REVENUE_STREAM_SQL)
    raw, drops = land(spark, folder, "store_sales_raw", 3, scratch)
    for d in drops:
        d()
        clean = jobs.clean_store_sales_stream(spark, raw)
    assert_same_rows(clean, duck, jobs.CLEAN_STORE_SALES_STREAM_SQL)


def test_late_older_change_does_not_replace_newer(spark, scratch):
    # Made-up status changes for the test.
    landing = tempfile.mkdtemp(prefix="landing-", dir=scratch)
    schema = SCHEMAS["shop_order_updates"]
    newer = [(2, 1, "Returned", datetime(2021, 8, 9), datetime(2021, 8, 9), "support", None)]
    older = [(1, 1, "Shipped", datetime(2021, 8, 2), datetime(2021, 8, 20), "carrier", None)]
    # An empty file arrives first, so the first micro-batch has no changes.
    spark.createDataFrame([], schema).coalesce(1).write.mode("append").parquet(landing)
    spark.createDataFrame(newer, schema).coalesce(1).write.mode("append").parquet(landing)
    jobs.order_status_stream(spark, landing)
    spark.createDataFrame(older + newer, schema).write.mode("append").parquet(landing)
    got = [tuple(r) for r in jobs.order_status_stream(spark, landing).collect()]
    assert got == [(1, "Returned", datetime(2021, 8, 9))]


def test_clean_sales_stream_from_text_files(spark, scratch):
    # Made-up raw lines for the test, one of them malformed on purpose.
    landing = tempfile.mkdtemp(prefix="landing-", dir=scratch)
    cols = SCHEMAS["store_sales_raw"].names
    def line(**values):
        return tuple(values.get(c) for c in cols)
    first = [line(ordernumber="1", quantityordered=" 5 ", orderdate="2/24/2004 0:00", contactfullname="doe-jane")]
    second = [line(ordernumber="2", quantityordered="n/a", orderdate="2/24/2004 0:00"),
              line(ordernumber="3", quantityordered="7", orderdate="3/1/2005 13:45", contactfullname="ROE")]
    for rows in (first, second):
        spark.createDataFrame(rows, SCHEMAS["store_sales_raw"]).coalesce(1).write.mode("append").option("header", "true").csv(landing)
        clean = jobs.clean_store_sales_stream(spark, landing, fmt="csv")
    got = sorted((r.ordernumber, r.quantityordered, r.contactlastname, r.qtr_id) for r in clean.collect())
    assert got == [(1, 5, "Doe", 1), (3, 7, "ROE", 1)]


def test_side_tables_of_streams(spark, folder, duck, scratch):
    from ledgerline.streaming.runner import StreamTables
    updates, drops = land(spark, folder, "shop_order_updates", 2, scratch)
    for d in drops:
        d()
        jobs.hourly_status_changes_stream(spark, updates)
    late = read_buckets(spark, StreamTables(spark, "hourly_status_changes", updates).table("late"))
    want = duck.execute(
        "SELECT count(DISTINCT update_id) FROM shop_order_updates WHERE received_at > updated_at + INTERVAL 48 HOURS"
    ).fetchone()[0]
    assert late.agg(F.sum("changes")).first()[0] == want and want > 0
    raw, drops = land(spark, folder, "store_sales_raw", 2, scratch)
    for d in drops:
        d()
        clean = jobs.clean_store_sales_stream(spark, raw)
    quarantine = spark.read.parquet(StreamTables(spark, "clean_store_sales", raw).table("quarantine"))
    total = duck.execute("SELECT count(*) FROM store_sales_raw").fetchone()[0]
    assert clean.count() + quarantine.count() == total and quarantine.where(F.size("failed_columns") == 0).count() == 0


def test_tables_are_streamed_from_their_own_files(spark, folder, duck, scratch):
    base = tempfile.mkdtemp(prefix="exports-", dir=scratch)
    updates = spark.read.parquet(f"{folder}/shop_order_updates.parquet")
    updates.repartition(3).write.parquet(f"{base}/shop_order_updates.parquet")
    for files in (1, 1000):  # the second run finds nothing new
        assert_same_rows(exports.order_status_stream(spark, base, files), duck, jobs.ORDER_STATUS_STREAM_SQL)
