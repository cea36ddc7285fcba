"""Estimates from stored sketches against exact answers, within their stated errors."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import stored_sketches as sketches
from ledgerline.plans.store_rfm import rfm_metrics
from ledgerline.sources.schemas import SCHEMAS
from tests.conftest import data_dir, duck_for, write_tables

RETURNING_SQL = """
WITH q AS (SELECT DISTINCT user_id, date_trunc('quarter', created_at) AS q FROM shop_orders WHERE user_id IS NOT NULL)
SELECT year(a.q) || '-Q' || quarter(a.q), count(*), count(b.user_id)
FROM q a LEFT JOIN q b ON a.user_id = b.user_id AND b.q = a.q - INTERVAL 3 MONTH GROUP BY 1
"""


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_few_buyers_are_counted_exactly(spark, name):
    got = {tuple(r) for r in sketches.approx_quarterly_returning_buyers(spark, data_dir(name)).collect()}
    assert got == set(duck_for(data_dir(name)).execute(RETURNING_SQL).fetchall())


def test_many_buyers_are_estimated_closely(spark, table_dir):
    """Buyers 0 to 199,999 in the first quarter and 150,000 to 299,999 in the second, on several days each."""
    ids = F.col("id")
    days = spark.range(700_000).select(
        F.when(ids < 400_000, ids % 200_000).otherwise(150_000 + ids % 150_000).alias("user_id"),
        F.date_add(F.when(ids < 400_000, F.lit("2022-01-01")).otherwise(F.lit("2022-04-01")).cast("date"), (ids % 7).cast("int")).alias("d"))
    days.select([{"user_id": F.col("user_id"), "created_at": F.col("d").cast("timestamp_ntz")}.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
                 for f in SCHEMAS["shop_orders"]]).write.parquet(f"{table_dir}/shop_orders.parquet")
    first, second = sketches.approx_quarterly_returning_buyers(spark, table_dir).orderBy("quarter").collect()
    assert (first.quarter, second.quarter, first.est_returning) == ("2022-Q1", "2022-Q2", 0)
    assert abs(first.est_buyers / 200_000 - 1) < 0.05 and abs(second.est_buyers / 150_000 - 1) < 0.05
    assert abs(second.est_returning - 50_000) < 0.05 * 300_000


def misplaced(scores: dict, metrics: dict, run: list) -> list:
    """Scores that no place within one in a hundred of the run's customers (and one more) would give."""
    n, wrong = len(run), []
    allowed = 1 + 0.01 * n
    for key, score in scores.items():
        for name in "rfm":
            def order(row):
                return row[name] is not None, row[name] or 0
            greater = sum(order(row) > order(metrics[key]) for row in run)
            as_great = sum(order(row) >= order(metrics[key]) for row in run)
            low, high = max(0, greater - allowed), min(n, as_great + allowed)
            if not min(5, 1 + int(5 * low // n)) <= score[f"{name}_score"] <= min(5, 1 + int(5 * high // n)):
                wrong.append((key, name))
    return wrong


def test_new_customers_are_placed_in_the_last_run(spark, table_dir):
    rng = random.Random(4)
    run = [{"customer_id": k, "r": rng.randrange(900), "f": rng.choice([1, 1, 1, 2, 9]), "m": None if k % 3 == 0 else rng.random() * 99}
           for k in range(4000)]
    new = [{"customer_id": k, "r": rng.randrange(-5, 950), "f": rng.choice([1, 2, 3, 20]), "m": rng.choice([None, -1.0, rng.random() * 120])}
           for k in range(300)]
    schema = "customer_id long, r int, f long, m double"
    stored = sketches.store_score_distributions(spark.createDataFrame(run, schema), f"{table_dir}/run")
    scores = {r.customer_id: r for r in sketches.scores_from_distributions(spark.createDataFrame(new, schema), stored).collect()}
    assert len(scores) == 300 and not misplaced(scores, {row["customer_id"]: row for row in new}, run)
    assert all(r.rfm_score == f"{r.r_score}{r.f_score}{r.m_score}" for r in scores.values())
    nobody = sketches.store_score_distributions(spark.createDataFrame([], schema), f"{table_dir}/none")
    assert sketches.scores_from_distributions(spark.createDataFrame(new, schema), nobody).isEmpty()


def test_scores_between_runs(spark, table_dir):
    base = data_dir("sf0.01")
    scores = sketches.rfm_scores_between_runs(spark, base)
    assert [f.dataType.simpleString() for f in scores.schema] == ["bigint", "int", "int", "int", "string"]
    recent = {r[0] for r in spark.read.parquet(f"{base}/store_order_lines.parquet").where("order_date >= '2023-04-01'").select("customer_id").collect()}
    assert {r.customer_id for r in scores.collect()} == recent & {r.customer_id for r in rfm_metrics(spark, base).collect()}
    empty = write_tables(spark, table_dir, {"store_customer": [], "store_order_lines": []})
    assert sketches.rfm_scores_between_runs(spark, empty).isEmpty()
