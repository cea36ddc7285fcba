"""Exact money, white space of every kind, and tables that stay whole; all rows are made up."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from tests.conftest import write_tables
from pyspark.sql import functions as F

from ledgerline.plans import approximate, shop_quality, shop_reports, store_cleaning, store_reports
from ledgerline.sources.schemas import SCHEMAS, STORE_SALES_RAW_COLUMNS
from ledgerline.sources.sinks import replace_table

DAY = datetime(2021, 3, 1)


def raw_line(**values):
    line = dict.fromkeys(STORE_SALES_RAW_COLUMNS)
    return tuple((line | {"ordernumber": "1", "quantityordered": "5", "orderdate": "2/24/2004 0:00"} | values).values())


def shop_rows(table, rows):
    names = SCHEMAS[table].names
    return [tuple(r.get(n) for n in names) for r in rows]


def test_equal_large_revenues_share_a_rank(spark):
    amounts = [12345678901234.56, 0.1, 0.2, 9876543210987.65, 0.3, 7.77, 1234567890123.45]
    rows = [("a", 11, x) for x in amounts] + [("b", 11, x) for x in reversed(amounts)] + [("c", 11, None)]
    clean = spark.createDataFrame(rows, "productline string, month_id int, sales double").repartition(5)
    ranked = {r["productline"]: (r["revenue"], r["r"]) for r in store_reports.rank_lines_in_month(clean).collect()}
    assert ranked["a"] == ranked["b"] and ranked["a"][1] == 1
    assert ranked["c"] == (None, 2)
    assert {r["productline"] for r in store_reports.rank_lines_in_month(clean, top=1).collect()} == {"a", "b"}


def test_mean_order_value_is_rounded_once(spark, table_dir):
    orders = shop_rows("shop_orders", [{"order_id": 1, "user_id": 1, "created_at": DAY, "status": "Complete", "num_of_item": 1}])
    prices = [Decimal("0.01")] * 10_000 + [Decimal("0.00")] * 10_001
    items = shop_rows("shop_order_items", [
        {"id": k, "order_id": 1, "user_id": 1, "product_id": 1, "inventory_item_id": k, "status": "Complete",
         "created_at": DAY, "sale_price": p} for k, p in enumerate(prices)])
    base = write_tables(spark, table_dir, {"shop_orders": orders, "shop_order_items": items})
    assert shop_reports.monthly_order_value(spark, base).first()["average_order_value"] == Decimal("0.00")
    assert shop_reports.monthly_order_value(spark, base, start="2021-04-01").isEmpty()


def test_any_white_space_around_values_is_ignored(spark, table_dir):
    base = write_tables(spark, table_dir, {"store_sales_raw": [
        raw_line(quantityordered="\t12\n", contactfullname="\tdoe-jane ", country="UK\t"),
        raw_line(orderdate="02/24/2004 0:00")]})
    typed = store_cleaning.type_store_sales(spark, base).collect()
    assert [r["quantityordered"] for r in typed] == [12]
    assert store_cleaning.store_sales_quarantine(spark, base).count() == 1
    names = {(r["contactlastname"], r["contactfirstname"]) for r in store_cleaning.split_contact_names(spark, base).collect()}
    assert ("Doe", "Jane") in names


def test_cleaning_jobs_accept_empty_tables_and_keep_earlier_results(spark, table_dir):
    empty = write_tables(spark, f"{table_dir}/empty", {"store_sales_raw": []})
    bad = write_tables(spark, f"{table_dir}/bad", {"store_sales_raw": [raw_line(quantityordered="n/a")]})
    undated = write_tables(spark, f"{table_dir}/undated", {"store_sales_raw": [raw_line(orderdate=None)]})
    assert store_cleaning.clean_store_sales(spark, empty).isEmpty()
    assert store_cleaning.clean_store_sales_iqr(spark, bad).isEmpty()
    typed = store_cleaning.type_store_sales(spark, undated)
    clean = store_cleaning.clean_store_sales(spark, undated)
    assert dict(clean.dtypes)["year_id"] == "int" and clean.count() == 1
    assert typed.count() == 1  # though the second job has written the same table again


def test_replaced_table_shows_the_latest_run(spark, table_dir):
    first = replace_table(spark.range(3), f"{table_dir}/t")
    assert replace_table(spark.range(5), f"{table_dir}/t").count() == 5 and first.count() == 3


def test_new_export_replaces_an_order_status(spark, table_dir):
    def export(statuses):
        return write_tables(spark, table_dir, {
            "shop_orders": shop_rows("shop_orders", [
                {"order_id": k, "user_id": 1, "created_at": DAY, "status": s, "num_of_item": 1} for k, s in statuses.items()]),
            "shop_order_updates": []})

    def current(base):
        return {r["order_id"]: r["status"] for r in shop_quality.order_current_status(spark, base).collect()}

    assert current(export({1: "Shipped", 2: "Shipped"})) == {1: "Shipped", 2: "Shipped"}
    base = export({1: "Complete"})
    assert current(base) == {1: "Complete"} == current(base)


def test_sketched_buyers_of_a_large_month_are_close(spark, table_dir):
    rows = spark.range(300_000).select([
        {"order_id": F.col("id"), "user_id": F.col("id") % 200_000, "created_at": F.lit(DAY)}.get(
            f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS["shop_orders"]])
    rows.write.parquet(f"{table_dir}/shop_orders.parquet")
    month = approximate.approx_monthly_buyers(spark, table_dir).first()
    assert abs(month["est_users"] / 200_000 - 1) < 0.05 and abs(month["est_orders"] / 300_000 - 1) < 0.05
    cell = approximate.approx_cohort_user_counts(spark, table_dir).collect()
    assert all(abs(c["est_cnt"] / 200_000 - 1) < 0.05 for c in cell)
