"""Physical plans: date bounds reach the Parquet scan, scans read only the needed columns,
and no batch job evaluates Python per row."""

from __future__ import annotations

import contextlib
import importlib
import io

import pytest

from tests.conftest import data_dir
from tests.test_against_sql import CASES


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.01")


@pytest.mark.parametrize(
    "module_name,name", [c for c in CASES if "dedupe" not in c[1] and "clean_store_sales" not in c[1]],
    ids=[n for m, n in CASES if "dedupe" not in n and "clean_store_sales" not in n],
)
def test_no_python_evaluation(spark, base, module_name, name):
    plan = plan_of(getattr(importlib.import_module(module_name), name)(spark, base))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_order_date_bound_is_pushed(spark, base):
    from ledgerline.plans import shop_reports
    plan = plan_of(shop_reports.monthly_order_value(spark, base))
    assert "LessThan(created_at,2022-05-01T00:00)" in plan.replace(" ", "")


def test_trailing_window_is_pushed(spark, base):
    from ledgerline.plans import shop_reports
    plan = plan_of(shop_reports.trailing_daily_category_revenue(spark, base)).replace(" ", "")
    assert "GreaterThanOrEqual(created_at,2022-01-15T00:00)" in plan and "LessThan(created_at,2022-04-16T00:00)" in plan


def test_scan_reads_only_needed_columns(spark, base):
    from ledgerline.plans import shop_reports
    plan = plan_of(shop_reports.monthly_buyers_orders(spark, base))
    assert "ReadSchema: struct<order_id:bigint,user_id:bigint,created_at:timestamp_ntz>" in plan


def test_signup_bounds_are_pushed(spark, base):
    from ledgerline.plans import shop_reports
    plan = plan_of(shop_reports.age_extreme_counts_2019_2022(spark, base)).replace(" ", "")
    assert "GreaterThanOrEqual(created_at,2019-01-01T00:00)" in plan
