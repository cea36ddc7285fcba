"""Merged tables, status histories and joins as of a moment, on small made-up rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.history import as_of_join
from ledgerline.plans import shop_cohorts, shop_facts, shop_history
from ledgerline.sources import buckets
from ledgerline.sources.schemas import SCHEMAS
from tests.conftest import write_tables

START = datetime(2022, 1, 1)


def day(k: float) -> datetime:
    return START + timedelta(days=k)


def rows(table: str, values: list[dict]) -> list[tuple]:
    return [tuple(v.get(name) for name in SCHEMAS[table].names) for v in values]


def changes(spark, values: list[tuple]):
    """Status changes of (update_id, order_id, status, day it happened, day it was received)."""
    return spark.createDataFrame(rows("shop_order_updates", [
        {"update_id": u, "order_id": o, "status": s, "updated_at": day(at), "received_at": day(received), "source": "made-up"}
        for u, o, s, at, received in values]), SCHEMAS["shop_order_updates"])


# ---------------------------------------------------------------- merged tables

def contents(table) -> dict:
    return {r.k: (r.v, r.s) for r in table.collect()}


def test_merge_rewrites_only_touched_buckets(spark, table_dir):
    path = f"{table_dir}/status"
    first = spark.createDataFrame([(k, k % 3, "a") for k in range(200)], "k long, v long, s string")
    buckets.upsert_latest(first, path, "k", ["v"], rows_per_bucket=20)
    before = buckets._current(spark, path)
    change = spark.createDataFrame([(7, 5, "b"), (8, -1, "old")], first.schema)
    table = buckets.upsert_latest(change, path, "k", ["v"], rows_per_bucket=20)
    after = buckets._current(spark, path)
    assert before[1] == after[1] == 16 and 1 <= sum(before[2][b] != part for b, part in after[2].items()) <= 2
    got = contents(table)
    assert len(got) == 200 and got[7] == (5, "b") and got[8] == (2, "a")


def test_buckets_follow_the_size_of_the_table(spark, table_dir):
    path, counts = f"{table_dir}/t", []
    for k in range(5):
        new = spark.range(k * 100, k * 100 + 100).select(F.col("id").alias("k"), F.lit(1).alias("v"), F.lit("x").alias("s"))
        table = buckets.upsert_latest(new, path, "k", ["v"], rows_per_bucket=100)
        counts.append(buckets._current(spark, path)[1])
        assert table.count() == 100 * (k + 1)
    assert counts == [1, 2, 4, 4, 8]


def test_merge_that_stops_before_its_commit_loses_nothing(spark, table_dir, monkeypatch):
    path, schema = f"{table_dir}/t", "k long, v long, s string"
    buckets.upsert_latest(spark.createDataFrame([(1, 1, "a"), (2, 1, "a")], schema), path, "k", ["v"])
    change = spark.createDataFrame([(2, 2, "b"), (3, 1, "b")], schema)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(buckets, "_commit", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            buckets.upsert_latest(change, path, "k", ["v"])
    assert contents(buckets.read_buckets(spark, path)) == {1: (1, "a"), 2: (1, "a")}
    for _ in range(2):  # the change comes again, and then once more
        assert contents(buckets.upsert_latest(change, path, "k", ["v"])) == {1: (1, "a"), 2: (2, "b"), 3: (1, "b")}


def test_nothing_to_merge(spark, table_dir):
    none = spark.createDataFrame([], "k long, v long, s string")
    assert buckets.upsert_latest(none, f"{table_dir}/t", "k", ["v"]).isEmpty()
    assert buckets.read_buckets(spark, f"{table_dir}/t") is None
    buckets.upsert_latest(spark.createDataFrame([(1, 1, "a")], none.schema), f"{table_dir}/t", "k", ["v"])
    assert buckets.upsert_latest(none, f"{table_dir}/t", "k", ["v"]).count() == 1


# ---------------------------------------------------------------- histories

def test_late_change_splits_an_interval(spark, table_dir):
    path = f"{table_dir}/history"
    feed = [(1, 10, "Shipped", 1, 1), (2, 10, "Complete", 9, 9), (3, 11, "Shipped", 2, 2), (1, 10, "Shipped", 1, 1)]
    late = [(4, 10, "Returned", 5, 30), (5, 10, "Shipped", 9, 8)]
    shop_history.merge_status_changes(changes(spark, feed), path)
    for _ in range(2):
        table = shop_history.merge_status_changes(changes(spark, late), path)
    got = {r.update_id: (r.valid_from, r.valid_to, r.is_current) for r in table.collect()}
    assert got == {1: (day(1), day(5), False), 4: (day(5), day(9), False), 5: (day(9), day(9), False), 2: (day(9), None, True),
                   3: (day(2), None, True)}
    whole = shop_history.status_history(changes(spark, feed + late))
    assert sorted(whole.collect()) == sorted(table.select(*whole.columns).collect())


def test_as_of_join_equals_a_search_of_all_changes(spark):
    rng = random.Random(2)
    made = [(u, rng.choice([1, 2, 3, None]), f"s{u}", rng.choice([None, *range(8)]), rng.randrange(3)) for u in range(60)]
    asked = [(m, rng.choice([1, 2, 3, 4, None]), rng.choice([None, *range(-1, 10)])) for m in range(80)]
    asked += asked[:5]
    table = spark.createDataFrame(made, "update_id long, k long, status string, at long, received long")
    moments = spark.createDataFrame(asked, "m long, k long, moment long").repartition(3)
    for inclusive in (True, False):
        want = []
        for m, key, moment in asked:
            known = [(at, received, u, s) for u, k, s, at, received in made
                     if None not in (key, moment, at) and k == key and (at < moment or inclusive and at == moment)]
            want.append((m, key, moment, max(known)[3] if known else None))
        got = as_of_join(moments, table, "k", "moment", ["at", "received", "update_id"], ["status"], inclusive)
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


# ---------------------------------------------------------------- reports

def items_of(values: list[tuple]) -> list[tuple]:
    return rows("shop_order_items", [
        {"id": i, "order_id": o, "user_id": 1, "product_id": p, "inventory_item_id": i, "status": "Complete", "created_at": day(1),
         "sale_price": Decimal("1.00")} for i, o, p in values])


def test_large_order_makes_pairs_of_its_categories_only(spark, table_dir):
    products = rows("shop_products", [{"id": k, "category": c} for k, c in enumerate(["Denim", "Socks", "denim", None])])
    items = [(k, 1, k % 2) for k in range(3000)] + [(3000, 2, 0), (3001, 3, 1), (3002, 4, 2), (3003, 4, 3), (3004, 5, 3), (3005, 6, 99)]
    base = write_tables(spark, table_dir, {"shop_products": products, "shop_order_items": items_of(items)})
    assert [tuple(r) for r in shop_facts.categories_bought_together(spark, base).collect()] == [("Denim", "Socks", 1, 1.0)]


def test_days_between_orders(spark, table_dir):
    orders = [(1, 1, 0), (2, 1, 10), (3, 1, 30), (3, 1, 30), (4, 2, 0.5), (5, 3, 40), (6, 3, 40.1), (7, None, 3)]
    base = write_tables(spark, table_dir, {"shop_orders": rows("shop_orders", [
        {"order_id": o, "user_id": u, "created_at": day(at), "status": "Complete", "num_of_item": 1} for o, u, at in orders])})
    got = {r.cohort_date: tuple(r)[1:] for r in shop_cohorts.repeat_purchase_interval(spark, base).collect()}
    assert got == {"2022-01": (2, 1, 2, 15.0, 12.5, 15.0, 17.5, 20), "2022-02": (1, 1, 1, 0.0, 0.0, 0.0, 0.0, 0)}
