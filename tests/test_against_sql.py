"""Each job against an independently written DuckDB statement of what it returns, on the
sf0.01 tables and on the small table copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import importlib

import pytest

from tests.conftest import assert_same_rows, data_dir, duck_for

JOBS = {
    "ledgerline.plans.shop_reports": [
        "monthly_buyers_orders", "monthly_buyers_orders_completed", "monthly_order_value",
        "monthly_order_value_per_order", "monthly_activity_by_country", "age_extreme_users", "age_extreme_counts",
        "age_extreme_counts_2019_2022", "monthly_product_profit", "lowest_profit_products_per_month",
        "top_profit_products_per_month", "trailing_daily_category_revenue", "monthly_category_kpis",
        "category_dashboard_dataset", "category_growth_backward", "category_revenue_share", "category_revenue_to_date",
        "daily_category_revenue_alerts",
    ],
    "ledgerline.plans.shop_cohorts": [
        "cohort_assignment", "cohort_user_counts", "cohort_retention", "cohort_retention_12_months",
        "cohort_retention_by_traffic_source", "monthly_new_and_returning_buyers", "repeat_purchase_interval",
        "cohort_revenue_to_date",
    ],
    "ledgerline.plans.shop_facts": ["shop_sales_fact", "shop_user_lifetime_value", "categories_bought_together"],
    "ledgerline.plans.shop_load": ["shop_nightly_load"],
    "ledgerline.plans.shop_history": ["order_status_history", "item_status_as_of", "product_status_as_of", "month_end_order_status"],
    "ledgerline.plans.shop_quality": [
        "dedupe_shop_orders", "dedupe_shop_order_items", "validate_shop_order_items", "order_item_count_mismatch",
        "order_current_status", "return_rate_by_category", "order_fulfilment_times",
    ],
    "ledgerline.plans.store_cleaning": [
        "type_store_sales", "store_sales_null_audit", "store_sales_cast_failures", "split_contact_names",
        "split_contact_names_lower", "quantity_iqr_bounds", "quantity_iqr_outliers", "quantity_zscore_outliers",
        "quantity_zscore_outliers_3", "clean_store_sales", "clean_store_sales_iqr", "duplicate_store_sales_lines",
        "iterative_zscore_trimming",
    ],
    "ledgerline.plans.store_reports": [
        "revenue_by_line_year_dealsize", "revenue_by_country_quarter", "monthly_revenue_rank_per_year",
        "best_month_per_year", "product_line_rank_november", "best_product_line_november",
        "best_product_line_uk_per_year", "revenue_by_customer_country", "store_revenue_all_levels", "store_deal_size_mix",
    ],
    "ledgerline.plans.store_rfm": [
        "rfm_metrics", "rfm_scores", "rfm_scores_high_is_best", "rfm_segments", "rfm_champions",
        "rfm_champions_high_is_best", "rfm_segment_summary", "rfm_segment_migration", "shop_rfm_segments",
        "store_customer_lifetime_value", "segment_revenue_by_product_line",
    ],
}

SQL_MODULES = ("ledgerline.plans.store_sql",)

CASES = [(m, n) for m, names in JOBS.items() for n in names]


def statement_for(module, name: str) -> str:
    key = name.upper() + "_SQL"
    if hasattr(module, key):
        return getattr(module, key)
    for other in SQL_MODULES:
        mod = importlib.import_module(other)
        if hasattr(mod, key):
            return getattr(mod, key)
    raise KeyError(key)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def duck(folder):
    return duck_for(folder)


DUCK_TO_SPARK = {
    "VARCHAR": "string", "BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "BOOLEAN": "boolean",
    "TIMESTAMP": "timestamp_ntz", "DATE": "date", "DECIMAL(18,2)": "decimal(18,2)",
}


@pytest.mark.parametrize("module_name,name", CASES, ids=[n for _, n in CASES])
def test_job_matches_statement(spark, folder, duck, module_name, name):
    module = importlib.import_module(module_name)
    df = getattr(module, name)(spark, folder)
    sql = statement_for(module, name)
    assert_same_rows(df, duck, sql)
    described = duck.execute(f"DESCRIBE {sql}").fetchall()
    want = [DUCK_TO_SPARK.get(row[1], row[1]) for row in described]
    assert [f.dataType.simpleString() for f in df.schema.fields] == want
