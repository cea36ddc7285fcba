"""The streaming jobs.

State that Spark keeps exactly (deduplication, aggregation, stream-stream join buffers)
lives in the checkpoint. Side effects in ``foreachBatch`` are made idempotent: a table is
either fully replaced from the complete state, merged with a max-by-version rule, or
written per micro-batch into a ``batch_id=<n>`` partition that a replayed batch overwrites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import day_text, hour_start, month_number, month_start, month_text, year_text
from ledgerline.functions.numbers import MONEY, money
from ledgerline.operators.cohorts import buyer_months, cohort_counts
from ledgerline.operators.typing import accepted, quarantined, type_with_failures
from ledgerline.plans.shop_cohorts import COHORT_USER_COUNTS_SQL
from ledgerline.plans.shop_quality import latest_changes
from ledgerline.plans.shop_reports import MONTHLY_BUYERS_ORDERS_SQL, MONTHLY_CATEGORY_KPIS_SQL
from ledgerline.plans.store_cleaning import enrich
from ledgerline.plans.store_sql import ENRICHED_CTE
from ledgerline.sources.schemas import STORE_SALES_RAW_COLUMNS
from ledgerline.sources.buckets import read_buckets, upsert_latest
from ledgerline.sources.sinks import read_if_exists
from ledgerline.sources.tables import read_table, stream_table
from ledgerline.streaming.runner import StreamTables, run_available


def _replace(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def _upsert_by(path: str, keys: list[str]):
    """foreachBatch writer for update-mode aggregates: each micro-batch's changed groups
    replace their previous values (the later batch wins), touching only their buckets."""
    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_latest(batch.withColumn("_batch", F.lit(batch_id).cast("long")), path, keys, ["_batch"])
    return write


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    existing = read_if_exists(spark, path)
    return existing if existing is not None else spark.createDataFrame([], schema)


def _merged_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    merged = read_buckets(spark, path)
    return merged if merged is not None else spark.createDataFrame([], schema)


# ---------------------------------------------------------------- monthly activity

def monthly_buyers_orders_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Distinct buyers and orders per month kept current from the orders export.

    Buyers and orders are deduplicated per month in the state store (late rows update their
    own month; nothing is dropped for lateness) and counted; every micro-batch replaces the
    small result table with the complete counts.
    """
    tables = StreamTables(spark, "monthly_buyers_orders", source)
    orders = stream_table(spark, source, "shop_orders", max_files_per_trigger)
    keys = F.explode(F.array(
        F.struct(F.lit("user").alias("kind"), F.col("user_id").alias("key")),
        F.struct(F.lit("order").alias("kind"), F.col("order_id").alias("key")),
    ))
    seen = (
        orders.select(month_text(F.col("created_at")).alias("month_year"), keys.alias("k"))
        .select("month_year", "k.kind", "k.key")
        .where(F.col("key").isNotNull())
        .dropDuplicates(["month_year", "kind", "key"])
    )
    counts = seen.groupBy("month_year").agg(
        F.count_if(F.col("kind") == "user").cast("long").alias("total_user"),
        F.count_if(F.col("kind") == "order").cast("long").alias("total_order"),
    )
    run_available(counts, tables, "complete", _replace(tables.table("result")))
    return _read_or_empty(spark, tables.table("result"), "month_year string, total_user bigint, total_order bigint")


# ---------------------------------------------------------------- cohorts

MONTHS_PER_BITMAP = 60  # five years fit in one long


def cohort_user_counts_stream(spark: SparkSession, source: str, periods: int = 4,
                              max_files_per_trigger: int = 1) -> DataFrame:
    """Cohort buyer counts for months 1..periods kept current from the orders export.

    A buyer's order months are bits, one bitmap per five years: a streaming ``bit_or``, to
    which repeated orders add nothing and a late early order adds an earlier month, whatever
    was counted before. Each micro-batch upserts the bitmaps it changed; the counts are
    taken from the table of bitmaps.
    """
    tables = StreamTables(spark, "cohort_user_counts", source)
    orders = stream_table(spark, source, "shop_orders", max_files_per_trigger).where(F.col("user_id").isNotNull())
    month = month_number(F.col("created_at"))
    bitmaps = (
        orders.select("user_id", F.floor(month / MONTHS_PER_BITMAP).cast("int").alias("years"),
                      F.call_function("shiftleft", F.lit(1).cast("long"), (month % MONTHS_PER_BITMAP).cast("int")).alias("bit"))
        .groupBy("user_id", "years").agg(F.bit_or("bit").alias("months"))
    )
    run_available(bitmaps, tables, "update", _upsert_by(tables.table("bitmaps"), ["user_id", "years"]))
    known = _merged_or_empty(spark, tables.table("bitmaps"), "user_id bigint, years int, months bigint")
    bits = F.filter(F.sequence(F.lit(0), F.lit(MONTHS_PER_BITMAP - 1)), lambda k: F.getbit("months", k) == 1)
    months = known.select("user_id", "years", F.explode(bits).alias("bit")).select(
        "user_id", (F.col("years") * MONTHS_PER_BITMAP + F.col("bit")).alias("month"))
    first_day = F.make_date(F.floor(F.col("month") / 12).cast("int"), (F.col("month") % 12 + 1).cast("int"), F.lit(1))
    return cohort_counts(buyer_months(months.select("user_id", first_day.alias("created_at"))), periods)


# ---------------------------------------------------------------- daily category revenue

def daily_category_revenue_stream(spark: SparkSession, source: str, products_base: str,
                                  max_files_per_trigger: int = 1) -> DataFrame:
    """Daily revenue and item count per product category kept current from the items export.

    Items are deduplicated by id in the state store and joined to the static product table;
    the daily totals are kept by a streaming aggregate, and each micro-batch upserts only
    the days and categories it changed. Late items update their own day.
    """
    tables = StreamTables(spark, "daily_category_revenue", source)
    items = stream_table(spark, source, "shop_order_items", max_files_per_trigger).dropDuplicates(["id"])
    products = read_table(spark, products_base, "shop_products").select(F.col("id").alias("product_id"), "category")
    daily = (
        items.join(products, "product_id")
        .groupBy(F.to_date("created_at").alias("d"), "category")
        .agg(F.sum("sale_price").alias("_rev"), F.count(F.lit(1)).alias("items"))
        .select(day_text(F.col("d")).alias("dates"), F.col("category").alias("product_category"),
                F.col("_rev").cast(MONEY).alias("revenue"), "items")
    )
    run_available(daily, tables, "update", _upsert_by(tables.table("result"), ["dates", "product_category"]))
    result = _merged_or_empty(
        spark, tables.table("result"), "dates string, product_category string, revenue decimal(18,2), items bigint"
    )
    return result.select("dates", "product_category", "revenue", "items")


# ---------------------------------------------------------------- status feed

def dedupe_order_updates_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Each status change once, appended by the exactly-once file sink; re-deliveries are
    dropped however late they come (the seen ids stay in the state store)."""
    tables = StreamTables(spark, "dedupe_order_updates", source)
    updates = stream_table(spark, source, "shop_order_updates", max_files_per_trigger).dropDuplicates(["update_id"])
    sink = tables.table("changes")
    run_available(updates, tables, "append", sink_path=sink)
    return _read_or_empty(
        spark, sink,
        "update_id bigint, order_id bigint, status string, updated_at timestamp_ntz, received_at timestamp_ntz, "
        "source string, note string",
    )


def order_status_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 1) -> DataFrame:
    """A live table of each order's latest status from the change feed.

    The latest change per order (by updated_at, then received_at, then update_id) is a
    streaming ``max`` over a struct; each micro-batch's changed orders are upserted into the
    status table keeping the greater version, so a late older change never replaces a newer
    one and replaying a batch changes nothing.
    """
    tables = StreamTables(spark, "order_status", source)
    latest = latest_changes(stream_table(spark, source, "shop_order_updates", max_files_per_trigger))
    status_table = tables.table("status")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_latest(batch, status_table, "order_id", ["updated_at", "received_at", "update_id"])

    run_available(latest, tables, "update", upsert)
    table = _merged_or_empty(
        spark, status_table,
        "order_id bigint, status string, updated_at timestamp_ntz, received_at timestamp_ntz, update_id bigint",
    )
    return table.select("order_id", "status", "updated_at")


def hourly_status_changes_stream(spark: SparkSession, source: str, max_lateness_hours: int = 48,
                                 max_files_per_trigger: int = 1) -> DataFrame:
    """Hourly counts of distinct status changes per status, excluding changes received more
    than ``max_lateness_hours`` after they happened; the excluded ones are counted in a side
    table ``late`` per hour and status. Each micro-batch upserts only the hours it changed."""
    tables = StreamTables(spark, "hourly_status_changes", source)
    updates = stream_table(spark, source, "shop_order_updates", max_files_per_trigger).dropDuplicates(["update_id"])
    late = F.col("received_at") > F.col("updated_at") + F.expr(f"INTERVAL {int(max_lateness_hours)} HOURS")
    hourly = (
        updates.withColumn("late", late)
        .groupBy(hour_start(F.col("updated_at")).alias("window_start"), "status", "late")
        .agg(F.count(F.lit(1)).alias("changes"))
    )
    on_time, side = tables.table("result"), tables.table("late")
    keys = ["window_start", "status"]

    def split(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        _upsert_by(on_time, keys)(batch.where(~F.col("late")).drop("late"), batch_id)
        _upsert_by(side, keys)(batch.where(F.col("late")).drop("late"), batch_id)
        batch.unpersist()

    run_available(hourly, tables, "update", split)
    result = _merged_or_empty(spark, on_time, "window_start timestamp_ntz, status string, changes bigint")
    return result.select("window_start", "status", "changes")


# ---------------------------------------------------------------- category KPIs from two streams

def monthly_category_kpis_stream(spark: SparkSession, items_source: str, orders_source: str, products_base: str,
                                 max_files_per_trigger: int = 1) -> DataFrame:
    """Monthly category KPIs while items and orders both arrive as streams, either first.

    Items (deduplicated by id, joined to the static products) and orders (deduplicated by
    order id) meet in a stream-stream inner join whose buffers live in the state store, so
    an item counts once both it and its order have arrived. Each micro-batch writes its
    partial sums and its (month, category, order) keys into ``batch_id=<n>`` partitions; the
    KPIs are the totals over those partitions with orders counted distinct.
    """
    tables = StreamTables(spark, "monthly_category_kpis", f"{items_source}|{orders_source}")
    products = read_table(spark, products_base, "shop_products").select(F.col("id").alias("product_id"), "category", "cost")
    items = (
        stream_table(spark, items_source, "shop_order_items", max_files_per_trigger)
        .dropDuplicates(["id"])
        .select("id", "order_id", "product_id", "sale_price")
        .join(products, "product_id")
    )
    orders = (
        stream_table(spark, orders_source, "shop_orders", max_files_per_trigger)
        .dropDuplicates(["order_id"])
        .select(F.col("order_id").alias("o_order_id"), "created_at", "num_of_item")
    )
    joined = items.join(orders, F.col("order_id") == F.col("o_order_id"))
    parts, keys = tables.table("partial_sums"), tables.table("order_keys")

    def record(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            month_start(F.col("created_at")).alias("m"), "category", "order_id",
            (F.col("sale_price") * F.col("num_of_item")).alias("_tpv"),
            (F.col("cost") * F.col("num_of_item")).alias("_cost"),
        ).persist()
        (rows.groupBy("m", "category").agg(F.sum("_tpv").alias("tpv"), F.sum("_cost").alias("cost"))
         .write.mode("overwrite").parquet(f"{parts}/batch_id={batch_id}"))
        rows.select("m", "category", "order_id").distinct().write.mode("overwrite").parquet(f"{keys}/batch_id={batch_id}")
        rows.unpersist()

    run_available(joined, tables, "append", record)
    sums = read_if_exists(spark, parts)
    if sums is None:
        return spark.createDataFrame(
            [], "month string, year string, product_category string, tpv decimal(18,2), tpo bigint, total_cost decimal(18,2)"
        )
    totals = sums.groupBy("m", "category").agg(money(F.sum("tpv")).alias("tpv"), money(F.sum("cost")).alias("total_cost"))
    orders_per_cell = (
        spark.read.parquet(keys).groupBy("m", "category").agg(F.count_distinct("order_id").alias("tpo"))
        .withColumnRenamed("m", "_m").withColumnRenamed("category", "_category")
    )
    # NULL is a category of its own, so the cells are matched null-safely.
    same_cell = totals["m"].eqNullSafe(orders_per_cell["_m"]) & totals["category"].eqNullSafe(orders_per_cell["_category"])
    return totals.join(orders_per_cell, same_cell).select(
        month_text(F.col("m")).alias("month"), year_text(F.col("m")).alias("year"),
        F.col("category").alias("product_category"), "tpv", "tpo", "total_cost",
    )


# ---------------------------------------------------------------- store sales cleaning

CLEAN_COLUMNS = list(STORE_SALES_RAW_COLUMNS) + ["contactlastname", "contactfirstname", "qtr_id", "month_id", "year_id"]


def clean_store_sales_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 1,
                             fmt: str = "parquet") -> DataFrame:
    """Types, splits and dates raw store lines as they arrive; accepted lines are appended to
    the clean table and failing lines to the quarantine table (with the failing columns).

    Each micro-batch writes its rows into ``batch_id=<n>`` partitions of both tables, which a
    replayed batch overwrites, so a restart neither loses nor repeats lines. The feed may be
    Parquet or delimited text (``fmt='csv'``). The z-score outlier step needs statistics of
    the whole table and is left to the batch job.
    """
    tables = StreamTables(spark, "clean_store_sales", source)
    raw = stream_table(spark, source, "store_sales_raw", max_files_per_trigger, fmt)
    clean, quarantine = tables.table("clean"), tables.table("quarantine")

    def write(batch: DataFrame, batch_id: int) -> None:
        typed = type_with_failures(batch).persist()
        enrich(accepted(typed)).write.mode("overwrite").parquet(f"{clean}/batch_id={batch_id}")
        quarantined(typed).write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
        typed.unpersist()

    run_available(raw, tables, "append", write)
    table = read_if_exists(spark, clean)
    if table is None:
        empty = spark.createDataFrame([], ", ".join(f"{c} string" for c in STORE_SALES_RAW_COLUMNS))
        return enrich(accepted(type_with_failures(empty)))
    return table.select(*CLEAN_COLUMNS)


# ---------------------------------------------------------------- statements of the final results

MONTHLY_BUYERS_ORDERS_STREAM_SQL = MONTHLY_BUYERS_ORDERS_SQL
COHORT_USER_COUNTS_STREAM_SQL = COHORT_USER_COUNTS_SQL
MONTHLY_CATEGORY_KPIS_STREAM_SQL = MONTHLY_CATEGORY_KPIS_SQL
CLEAN_STORE_SALES_STREAM_SQL = f"WITH {ENRICHED_CTE}\nSELECT * FROM enriched"

DAILY_CATEGORY_REVENUE_STREAM_SQL = """
WITH i AS (SELECT DISTINCT * FROM shop_order_items)
SELECT strftime(i.created_at, '%Y-%m-%d') AS dates, p.category AS product_category,
       CAST(sum(i.sale_price) AS DECIMAL(18,2)) AS revenue, count(DISTINCT i.id) AS items
FROM i JOIN shop_products p ON i.product_id = p.id
GROUP BY 1, 2
"""

DEDUPE_ORDER_UPDATES_STREAM_SQL = "SELECT DISTINCT * FROM shop_order_updates"

ORDER_STATUS_STREAM_SQL = """
SELECT order_id, status, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, received_at DESC, update_id DESC) AS rn
  FROM (SELECT DISTINCT * FROM shop_order_updates))
WHERE rn = 1
"""

HOURLY_STATUS_CHANGES_STREAM_SQL = """
SELECT date_trunc('hour', updated_at) AS window_start, status, count(DISTINCT update_id) AS changes
FROM shop_order_updates
WHERE NOT (received_at > updated_at + INTERVAL 48 HOURS)
GROUP BY 1, 2
"""
