"""Approximate jobs against exact answers, and models against brute force or held-out data."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.plans import approximate, modeling, shop_cohorts, shop_reports, store_cleaning
from ledgerline.plans.modeling import kmeans_segments, known_returns, linear_trend_forecast, score_returns
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.01")


def test_approx_monthly_buyers_within_five_percent(spark, base):
    exact = {r.month_year: r for r in shop_reports.monthly_buyers_orders(spark, base).collect()}
    est = approximate.approx_monthly_buyers(spark, base).collect()
    assert {r.month_year for r in est} == set(exact)
    for r in est:
        e = exact[r.month_year]
        assert abs(r.est_users - e.total_user) <= 0.05 * e.total_user
        assert abs(r.est_orders - e.total_order) <= 0.05 * e.total_order


def test_approx_cohort_counts_within_five_percent(spark, base):
    exact = {(r.cohort_date, r["index"]): r.cnt for r in shop_cohorts.cohort_user_counts(spark, base).collect()}
    est = {(r.cohort_date, r["index"]): r.est_cnt for r in approximate.approx_cohort_user_counts(spark, base).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_quartile_ranks(spark, base):
    typed = store_cleaning.typed_store_sales(store_cleaning.raw_store_sales(spark, base))
    values = np.sort(np.array([r[0] for r in typed.where(F.col("quantityordered").isNotNull()).select("quantityordered").collect()]))
    n = len(values)
    row = approximate.approx_quantity_quartiles(spark, base).first()
    for q, p in ((row.q1, 0.25), (row.q3, 0.75)):
        lo, hi = np.searchsorted(values, q, "left") + 1, np.searchsorted(values, q, "right")
        assert lo <= hi and max(lo, (p - 0.01) * n) <= min(hi, (p + 0.01) * n)
    assert row.iqr == row.q3 - row.q1 and row.min_value == row.q1 - 1.5 * row.iqr


def test_approx_top_products(spark, base):
    items = spark.read.parquet(f"{base}/shop_order_items.parquet").dropDuplicates(["id"]).where(F.col("product_id").isNotNull())
    exact = {r.product_id: r["count"] for r in items.groupBy("product_id").count().collect()}
    n = sum(exact.values())
    c20 = sorted(exact.values(), reverse=True)[19]
    got = {r.product_id: r.est_items for r in approximate.approx_top_products(spark, base).collect()}
    assert len(got) == 20
    assert all(p in got for p, c in exact.items() if c > c20 + 0.0001 * n)
    assert all(exact[p] >= c20 - 0.0001 * n and abs(v - exact[p]) <= 0.0001 * n for p, v in got.items())


def test_kmeans_finds_separated_groups(spark):
    # Made-up customer metrics in three well-separated groups.
    rng = random.Random(2)
    centres = [(10, 40, 5000), (300, 3, 200), (700, 1, 50)]
    rows = []
    for g, (r, f, m) in enumerate(centres):
        for i in range(60):
            rows.append((g * 100 + i, int(r + rng.gauss(0, 5)), int(max(1, f + rng.gauss(0, 1))), Decimal(m + int(rng.gauss(0, 20)))))
    metrics = spark.createDataFrame(rows, "customer_id long, r int, f long, m decimal(18,2)")
    got = kmeans_segments(metrics, k=3).collect()
    by_group = {}
    for row in got:
        by_group.setdefault(row.customer_id // 100, set()).add(row.cluster)
    assert all(len(c) == 1 for c in by_group.values()) and len(set().union(*by_group.values())) == 3


def test_trend_forecast_matches_least_squares(spark):
    # Made-up monthly revenue for the test.
    months = ["2021-01", "2021-02", "2021-04", "2021-05", "2021-08"]
    values = [100.0, 130.0, 150.0, 170.0, 260.0]
    kpis = spark.createDataFrame(
        [(m, "Tops", Decimal(str(v))) for m, v in zip(months, values)] + [("2021-03", "Solo", Decimal("7"))],
        "month string, product_category string, tpv decimal(18,2)",
    )
    got = {(r.product_category, r.month): r.forecast_tpv for r in linear_trend_forecast(kpis, 2).collect()}
    x = np.array([2021 * 12 + int(m[5:]) - 1 for m in months], dtype=float)
    slope, intercept = np.polyfit(x, np.array(values), 1)
    assert abs(float(got[("Tops", "2021-09")]) - (intercept + slope * (x[-1] + 1))) < 0.01
    assert abs(float(got[("Tops", "2021-10")]) - (intercept + slope * (x[-1] + 2))) < 0.01
    # Every category is forecast from the end of the data, also one that sold nothing lately.
    assert got[("Solo", "2021-09")] == got[("Solo", "2021-10")] == Decimal("7.00") and len(got) == 4


def test_return_model_ranks_held_out_items(spark):
    # Made-up items where one category is returned far more often than the others.
    rng = random.Random(4)
    rows = []
    start = datetime(2022, 1, 1)
    for i in range(3000):
        cat = rng.choice(["Jeans", "Socks", "Tops"])
        p = 0.7 if cat == "Jeans" else 0.05
        rows.append((i, start + timedelta(hours=i), cat, "Women", "F", "Search",
                     float(rng.randint(10, 90)), 5.0, 50.0, 0.8, 1.0, 30.0, 1.0 if rng.random() < p else 0.0))
    feats = spark.createDataFrame(rows, (
        "id long, created_at timestamp_ntz, category string, department string, gender string, traffic_source string, "
        "sale_price double, cost double, retail_price double, discount double, num_of_item double, age double, returned double"
    )).withColumn("order_id", F.col("id")).withColumn("product_id", F.col("id"))
    feats = feats.withColumn("returned_at", F.when(F.col("returned") == 1, F.expr("created_at + interval 1 hour")))
    cutoff = (start + timedelta(hours=2000)).date().isoformat()
    scored = score_returns(feats.drop("returned"), cutoff).join(feats.select("id", "returned", "category"), "id")
    by_cat = {r.category: r.p for r in scored.groupBy("category").agg(F.avg("return_probability").alias("p")).collect()}
    assert scored.count() > 0 and by_cat["Jeans"] > 0.5 > by_cat["Socks"]


def test_returns_after_the_cutoff_are_not_known(spark):
    # Made-up items: returned before, on and after the cutoff, never, and sold after it.
    rows = [(1, datetime(2022, 1, 1), datetime(2022, 1, 9)), (2, datetime(2022, 1, 1), datetime(2022, 2, 1)),
            (3, datetime(2022, 1, 1), datetime(2022, 3, 1)), (4, datetime(2022, 1, 1), None),
            (5, datetime(2022, 2, 1), datetime(2022, 2, 2))]
    items = spark.createDataFrame(rows, "id long, created_at timestamp_ntz, returned_at timestamp_ntz")
    got = {r.id: r.returned for r in known_returns(items, "2022-02-01").collect()}
    assert got == {1: 1.0, 2: 0.0, 3: 0.0, 4: 0.0}


def test_models_run_on_tables(spark, base):
    assert modeling.rfm_kmeans_segments(spark, base).select("cluster").distinct().count() <= 4
    probs = modeling.item_return_propensity(spark, base).agg(F.min("return_probability"), F.max("return_probability")).first()
    assert 0.0 <= probs[0] <= probs[1] <= 1.0
    assert modeling.monthly_category_revenue_forecast(spark, base).where(F.col("horizon") == 1).count() > 0
