"""Jobs end to end on small tables built by the tests, with the edge cases spelled out.

All orders, items, users, products and status changes here are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal


from ledgerline.plans import shop_cohorts, shop_quality, shop_reports
from ledgerline.plans.shop_reports import category_growth
from tests.conftest import write_tables

D = Decimal


def order(order_id, user_id, created, num=1, status="Complete"):
    return (order_id, user_id, status, "F", created, None, None, None, num)


def item(item_id, order_id, product_id, created, price, user_id=1, status="Complete"):
    return (item_id, order_id, user_id, product_id, item_id, status, created, None, None, None, price)


def product(pid, cost, category="Tops", name=None):
    return (pid, cost, category, name or f"p{pid}", "b", cost, "Women", "s", 1)


def test_order_value_definitions(spark, table_dir):
    t = datetime(2022, 1, 5)
    base = write_tables(spark, table_dir, {
        "shop_orders": [order(1, 1, t, 2), order(2, 2, t, 1), order(2, 2, t, 1), order(3, 3, datetime(2022, 5, 1))],
        "shop_order_items": [item(1, 1, 9, t, D("10")), item(2, 1, 9, t, D("30")), item(3, 2, 9, t, D("5")),
                             item(3, 2, 9, t, D("5")), item(4, 3, 9, t, D("99")), item(5, 77, 9, t, D("1"))],
    })
    per_item = shop_reports.monthly_order_value(spark, base).collect()
    assert [(r.month_year, r.distinct_users, r.average_order_value) for r in per_item] == [("2022-01", 2, D("28.33"))]
    per_order = shop_reports.monthly_order_value_per_order(spark, base).collect()
    assert per_order[0].average_order_value == D("22.50")


def test_age_extremes(spark, table_dir):
    def user(i, gender, age):
        return (i, f"f{i}", f"l{i}", "e", age, gender, None, "s", "1", None, "C", "Search", datetime(2020, 1, 1))
    base = write_tables(spark, table_dir, {"shop_users": [
        user(1, "F", 12), user(2, "F", 12), user(3, "F", 70), user(4, "M", 40), user(5, "X", 5), user(6, "f", 1),
        user(7, "F", None),
    ]})
    counts = {(r.gender, r.tag): r.user_count for r in shop_reports.age_extreme_counts(spark, base).collect()}
    assert counts == {("F", "youngest"): 2, ("F", "oldest"): 1, ("M", "youngest"): 1, ("M", "oldest"): 1}


def test_profit_rank_ties(spark, table_dir):
    t = datetime(2021, 3, 3)
    profits = [1, 1, 2, 3, 4, 5, 6]
    base = write_tables(spark, table_dir, {
        "shop_products": [product(p + 1, D("0")) for p in range(len(profits))],
        "shop_order_items": [item(i + 1, 1, i + 1, t, D(v)) for i, v in enumerate(profits)],
    })
    low = shop_reports.lowest_profit_products_per_month(spark, base).collect()
    assert sorted(r.rank_per_month for r in low) == [1, 1, 2, 3, 4, 5]
    top = shop_reports.top_profit_products_per_month(spark, base).collect()
    assert sorted(int(r.profit) for r in top) == [2, 3, 4, 5, 6]


def test_trailing_window_edges(spark, table_dir):
    stamps = [datetime(2022, 1, 14, 23, 59), datetime(2022, 1, 15), datetime(2022, 4, 15, 23, 59), datetime(2022, 4, 16)]
    base = write_tables(spark, table_dir, {
        "shop_products": [product(1, D("1"))],
        "shop_order_items": [item(i + 1, 1, 1, ts, D("2")) for i, ts in enumerate(stamps)],
    })
    got = sorted(r.dates for r in shop_reports.trailing_daily_category_revenue(spark, base).collect())
    assert got == ["2022-01-15", "2022-04-15"]


def test_growth_forward_and_backward(spark):
    kpis = spark.createDataFrame(
        [("2022-01", "2022", "Tops", D("100.00"), 4, D("50.00")), ("2022-02", "2022", "Tops", D("150.00"), 5, D("0.00")),
         ("2022-04", "2022", "Tops", D("120.00"), 2, D("60.00"))],
        "month string, year string, product_category string, tpv decimal(18,2), tpo bigint, total_cost decimal(18,2)",
    )
    fwd = category_growth(kpis, "lead").orderBy("month").collect()
    assert [r.revenue_growth for r in fwd] == ["50.00%", "-20.00%", None]
    assert [r.order_growth for r in fwd] == ["25.00%", "-60.00%", None]
    assert [r.profit_to_cost_ratio for r in fwd] == [D("1.00"), None, D("1.00")]
    back = category_growth(kpis, "lag").orderBy("month").collect()
    assert [r.revenue_growth for r in back] == [None, "50.00%", "-20.00%"]


def test_cohort_retention_calendar_months(spark, table_dir):
    days = {1: ["2020-11-30", "2020-12-01", "2020-12-20", "2021-02-10"], 2: ["2020-11-01", "2021-03-01"],
            3: ["2020-11-15", "2020-12-31"], 4: ["2021-01-05"]}
    rows, oid = [], 0
    for user, ds in days.items():
        for d in ds:
            oid += 1
            rows.append(order(oid, user, datetime.fromisoformat(d)))
    rows.append(order(99, None, datetime(2019, 1, 1)))
    base = write_tables(spark, table_dir, {"shop_orders": rows})
    got = {r.cohort_date: tuple(r[1:]) for r in shop_cohorts.cohort_retention(spark, base).collect()}
    assert got == {"2020-11": ("100.00%", "66.67%", "0.00%", "33.33%"), "2021-01": ("100.00%", "0.00%", "0.00%", "0.00%")}
    assigned = {r["order_id"]: r["index"] for r in shop_cohorts.cohort_assignment(spark, base).collect()}
    assert assigned[4] == 4 and 99 not in assigned


def test_current_status_upsert_is_idempotent(spark, table_dir):
    t = datetime(2021, 8, 1)
    base = write_tables(spark, table_dir, {
        "shop_orders": [order(1, 1, t, status=" complete "), order(2, 2, t, status="shipped"), order(2, 2, t, status="shipped")],
        "shop_order_updates": [
            (10, 2, "Shipped", datetime(2021, 8, 2), datetime(2021, 8, 2), "carrier", None),
            (11, 2, "Returned", datetime(2021, 8, 5), datetime(2021, 8, 30), "support", None),
            (12, 2, "Complete", datetime(2021, 8, 5), datetime(2021, 8, 6), "carrier", None),
            (11, 2, "Returned", datetime(2021, 8, 5), datetime(2021, 8, 30), "support", None),
            (13, 9, "Complete", datetime(2021, 8, 5), datetime(2021, 8, 6), "carrier", None),
        ],
    })
    first = sorted(map(tuple, shop_quality.order_current_status(spark, base).collect()))
    again = sorted(map(tuple, shop_quality.order_current_status(spark, base).collect()))
    assert first == again == [(1, "Complete", None, False), (2, "Returned", datetime(2021, 8, 5), True)]


def test_validation_rules(spark, table_dir):
    t = datetime(2021, 8, 1)
    base = write_tables(spark, table_dir, {
        "shop_orders": [order(1, 1, t)],
        "shop_products": [product(5, D("1"))],
        "shop_order_items": [item(1, 1, 5, t, D("0")), item(2, 2, None, t, None), item(3, 1, 6, t, D("-1")),
                             item(3, 1, 6, t, D("-1"))],
    })
    got = sorted(map(tuple, shop_quality.validate_shop_order_items(spark, base).collect()))
    assert got == [(2, "missing_order"), (2, "missing_price"), (2, "missing_product"),
                   (3, "missing_product"), (3, "negative_price")]


def test_store_rfm_drops_unknown_customers_and_copies(spark, table_dir):
    from ledgerline.plans import store_rfm
    base = write_tables(spark, table_dir, {
        "store_customer": [(1, "a", "c", "UK", None, date(2020, 1, 1)), (2, "b", "c", "UK", None, date(2020, 1, 1))],
        "store_order_lines": [(1, 10, 1, date(2023, 6, 1), D("5.00")), (1, 10, 1, date(2023, 6, 1), D("5.00")),
                              (2, 11, 1, date(2023, 6, 21), D("-2.00")), (3, 12, 3, date(2023, 6, 30), D("9.00")),
                              (4, 13, 2, date(2023, 1, 1), None)],
    })
    got = sorted(map(tuple, store_rfm.rfm_metrics(spark, base).collect()))
    assert got == [(1, 10, 2, D("3.00")), (2, 181, 1, None)]


def test_reports_come_sorted(spark):
    from tests.conftest import data_dir
    base = data_dir("sf0.01")
    months = [r.month_year for r in shop_reports.monthly_buyers_orders(spark, base).collect()]
    assert months == sorted(months)
    cohorts = [r.cohort_date for r in shop_cohorts.cohort_retention(spark, base).collect()]
    assert cohorts == sorted(cohorts)
    ranked = [(r.month_year, r.rank_per_month) for r in shop_reports.lowest_profit_products_per_month(spark, base).collect()]
    assert ranked == sorted(ranked)
    days = [r.dates for r in shop_reports.trailing_daily_category_revenue(spark, base).collect()]
    assert days == sorted(days)
