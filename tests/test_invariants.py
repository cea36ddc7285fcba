"""Laws the jobs must keep on the sf0.01 tables, and column helpers against plain-Python
statements of the same rules on generated text."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.functions.parsing import parse_double, parse_int
from ledgerline.functions.text import split_contact_name
from ledgerline.operators.outliers import drop_iqr_outliers, iqr_outliers, replace_zscore_outliers
from ledgerline.plans import shop_cohorts, shop_reports, store_cleaning, store_rfm
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.01")


def test_fences_split_the_typed_rows(spark, base):
    typed = store_cleaning.typed_store_sales(store_cleaning.raw_store_sales(spark, base))
    out, kept = iqr_outliers(typed, "quantityordered"), drop_iqr_outliers(typed, "quantityordered")
    assert out.count() + kept.count() == typed.count() and out.count() > 0
    assert replace_zscore_outliers(typed, "quantityordered").count() == typed.count()


def test_tile_sizes_differ_by_at_most_one(spark, base):
    scores = store_rfm.rfm_scores(spark, base).collect()
    for col in ("r_score", "f_score", "m_score"):
        sizes = Counter(r[col] for r in scores)
        assert set(sizes) == {1, 2, 3, 4, 5} and max(sizes.values()) - min(sizes.values()) <= 1
        assert [sizes[k] for k in range(1, 6)] == sorted(sizes.values(), reverse=True)


def test_first_month_is_always_full(spark, base):
    rows = shop_cohorts.cohort_retention_12_months(spark, base).collect()
    assert rows and all(r.i1 == "100.00%" for r in rows)


def test_buyers_never_exceed_orders(spark, base):
    assert all(r.total_user <= r.total_order for r in shop_reports.monthly_buyers_orders(spark, base).collect())


def test_results_do_not_depend_on_partitioning(spark, base):
    def run():
        return (
            sorted(map(tuple, store_rfm.rfm_scores(spark, base).collect())),
            tuple(store_cleaning.quantity_iqr_bounds(spark, base).first()),
        )
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        first = run()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        second = run()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert first == second


def py_int(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -2**31 <= v < 2**31 else None


def py_split(text):
    t = (text or "").strip(" ")
    last, sep, first = t.partition("-")
    return capital(last), capital(first) if sep else ""


def capital(s):
    return s[:1].upper() + s[1:]


texts = st.lists(st.one_of(st.none(), st.text(alphabet=" -+.0123456789aéZ", max_size=12)), min_size=1, max_size=60)


@settings(max_examples=15, deadline=None)
@given(texts)
def test_int_parsing_matches_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    assert [r[0] for r in df.select(parse_int(F.col("s"))).collect()] == [py_int(v) for v in values]


@settings(max_examples=15, deadline=None)
@given(texts)
def test_double_parsing_accepts_plain_decimals_only(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_double(F.col("s"))).collect()]
    for v, g in zip(values, got):
        t = None if v is None else v.strip(" ")
        ok = t is not None and re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t)
        assert (g is not None) == bool(ok) and (g is None or g == float(t))


@settings(max_examples=15, deadline=None)
@given(texts)
def test_name_split_matches_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    last, first = split_contact_name(F.col("s"))
    assert [tuple(r) for r in df.select(last, first).collect()] == [py_split(v) for v in values]


def test_typed_and_quarantined_lines_add_up(spark, base):
    accepted = store_cleaning.type_store_sales(spark, base)
    quarantine = store_cleaning.store_sales_quarantine(spark, base)
    raw = store_cleaning.raw_store_sales(spark, base)
    assert accepted.count() + quarantine.count() == raw.count() and quarantine.count() > 0
    assert quarantine.where(F.size("failed_columns") == 0).count() == 0


def test_monitoring_table_keeps_every_run(spark, base):
    first = sorted(map(tuple, store_cleaning.store_sales_cast_failures(spark, base).collect()))
    second = sorted(map(tuple, store_cleaning.store_sales_cast_failures(spark, base).collect()))
    assert first == second and len(first) == 7


@pytest.mark.parametrize("zone", ["Asia/Kolkata", "America/New_York"])
def test_results_do_not_depend_on_session_time_zone(spark, base, zone):
    from tests.conftest import assert_same_rows, duck_for
    duck = duck_for(base)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        for job, sql in [
            (shop_reports.monthly_buyers_orders_completed, shop_reports.MONTHLY_BUYERS_ORDERS_COMPLETED_SQL),
            (shop_reports.monthly_order_value, shop_reports.MONTHLY_ORDER_VALUE_SQL),
            (shop_reports.trailing_daily_category_revenue, shop_reports.TRAILING_DAILY_CATEGORY_REVENUE_SQL),
            (shop_cohorts.cohort_assignment, shop_cohorts.COHORT_ASSIGNMENT_SQL),
            (store_rfm.shop_rfm_segments, store_rfm.SHOP_RFM_SEGMENTS_SQL),
        ]:
            assert_same_rows(job(spark, base), duck, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@settings(max_examples=6, deadline=None)
@given(
    st.lists(st.one_of(st.none(), st.integers(-3, 3)), min_size=1, max_size=40),
    st.integers(1, 6), st.integers(1, 5), st.booleans(),
)
def test_tiles_equal_ntile_for_generated_tables(spark, values, tiles, parts, ascending):
    from pyspark.sql import Window
    from ledgerline.operators.ranking import global_tiles
    df = spark.createDataFrame(list(enumerate(values)), "id long, v int").repartition(parts)
    ours = sorted(map(tuple, global_tiles(df, "id", "v", tiles, ascending, "t").select("id", "t").collect()))
    order = F.col("v").asc_nulls_last() if ascending else F.col("v").desc_nulls_last()
    builtin = df.select("id", F.ntile(tiles).over(Window.orderBy(order, F.col("id"))).alias("t"))
    assert ours == sorted(map(tuple, builtin.collect()))


@settings(max_examples=6, deadline=None)
@given(st.lists(st.integers(-20, 20), min_size=1, max_size=50), st.floats(0, 1))
def test_percentiles_equal_numpy_for_generated_values(spark, values, fraction):
    import numpy as np
    from ledgerline.operators.quantiles import exact_percentiles
    df = spark.createDataFrame([(v,) for v in values], "q int").repartition(3)
    got = exact_percentiles(df, "q", [fraction], ["p"]).first()["p"]
    assert abs(got - float(np.percentile(values, fraction * 100))) < 1e-9
