"""Hand-sized cases for the column helpers and operators.

The raw sales lines, contact names and quantities are made up for the tests, including the
deliberately malformed values.
"""

from __future__ import annotations

import random
from datetime import datetime
from decimal import Decimal

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.functions.text import split_contact_name
from ledgerline.operators.outliers import (
    drop_iqr_outliers, iqr_bounds, iqr_outliers, iterative_zscore_rounds, replace_zscore_outliers, zscore_outliers,
)
from ledgerline.operators.quantiles import approx_percentiles, exact_percentiles
from ledgerline.operators.ranking import global_dense_rank, global_tiles
from ledgerline.operators.rfm import rfm_scores
from ledgerline.operators.typing import cast_columns, type_with_failures
from ledgerline.plans.store_cleaning import add_date_parts, build_clean_table, cast_failure_counts, null_blank_audit
from ledgerline.sources.schemas import STORE_SALES_RAW_COLUMNS


def raw_rows(spark, **cols):
    """Raw store lines where only the given columns are filled."""
    n = len(next(iter(cols.values())))
    rows = [tuple(cols.get(c, [None] * n)[i] for c in STORE_SALES_RAW_COLUMNS) for i in range(n)]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in STORE_SALES_RAW_COLUMNS))


def test_int_parsing_and_failures(spark):
    raw = raw_rows(spark, quantityordered=[" 12 ", "", "12.0", None, "n/a", "+7", "99999999999"])
    got = type_with_failures(raw).select("quantityordered", "failed_columns").collect()
    assert [r[0] for r in got] == [12, None, None, None, None, 7, None]
    assert [r[1] for r in got] == [[], [], ["quantityordered"], [], ["quantityordered"], [], ["quantityordered"]]


def test_date_parsing(spark):
    raw = raw_rows(spark, orderdate=["2/24/2004 0:00", " 12/1/2003 13:05 ", "2/30/2004 0:00", "2004-02-24", "2/4/2004 0:5"])
    got = [r[0] for r in type_with_failures(raw).select("orderdate").collect()]
    assert got == [datetime(2004, 2, 24), datetime(2003, 12, 1, 13, 5), None, None, None]


def test_double_parsing(spark):
    raw = raw_rows(spark, priceeach=["3.50", ".5", "7", "1e3", "abc", " 2. "])
    got = type_with_failures(raw).select("priceeach", F.size("failed_columns")).collect()
    assert [r[0] for r in got] == [3.5, 0.5, 7.0, None, None, 2.0]
    assert [r[1] for r in got] == [0, 0, 0, 1, 1, 0]


def test_null_blank_audit_counts_null_and_empty_only(spark):
    raw = raw_rows(spark, ordernumber=["1", "", None, " ", "x"])
    row = null_blank_audit(raw).first()
    assert row["ordernumber_nb"] == 2 and row["sales_nb"] == 5


def test_null_audit_of_empty_table_is_zero(spark):
    raw = raw_rows(spark, ordernumber=["1"]).limit(0)
    assert list(null_blank_audit(raw).first()) == [0] * 6


def test_cast_failure_counts(spark):
    raw = raw_rows(spark, msrp=["1", "", None, " ", "x", "2.0"])
    got = {r["column_name"]: (r["missing"], r["failed"]) for r in cast_failure_counts(raw).collect()}
    assert got["msrp"] == (3, 2)
    assert got["sales"] == (6, 0) and len(got) == 7


def test_contact_names(spark):
    names = ["smith-john", "mcDONALD-ann", "a-b-c", "solo", "-x", "ab-", None, " liövux-birk ", "éclair-zoé"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    last, first = split_contact_name(F.col("n"))
    lower_last, lower_first = split_contact_name(F.col("n"), lower_rest=True)
    got = df.select(last, first, lower_last, lower_first).collect()
    assert [tuple(r[:2]) for r in got] == [
        ("Smith", "John"), ("McDONALD", "Ann"), ("A", "B-c"), ("Solo", ""), ("", "X"), ("Ab", ""), ("", ""),
        ("Liövux", "Birk"), ("Éclair", "Zoé"),
    ]
    assert tuple(got[1][2:]) == ("Mcdonald", "Ann")


def test_date_parts(spark):
    df = spark.createDataFrame([(datetime(2003, 3, 31),), (datetime(2003, 4, 1),), (None,)], "orderdate timestamp_ntz")
    got = add_date_parts(df).select("qtr_id", "month_id", "year_id").collect()
    assert [tuple(r) for r in got] == [(1, 3, 2003), (2, 4, 2003), (None, None, None)]


def _quantities(spark, values):
    return spark.createDataFrame([(v,) for v in values], "q int")


def test_iqr_fences_and_drop(spark):
    df = _quantities(spark, list(range(10, 19)) + [100, None])
    b = iqr_bounds(df, "q").first()
    assert (b.q1, b.q3, b.iqr, b.min_value, b.max_value) == (12.25, 16.75, 4.5, 5.5, 23.5)
    assert [r.q for r in iqr_outliers(df, "q").collect()] == [100]
    kept = drop_iqr_outliers(df, "q")
    assert kept.count() == 10 and kept.where(F.col("q").isNull()).count() == 1


def test_exact_percentiles_match_builtin_on_ties(spark):
    rng = random.Random(3)
    values = [rng.choice([1, 2, 2, 3, 7, 7, 7, 40]) for _ in range(997)] + [None]
    df = _quantities(spark, values).repartition(7)
    ours = exact_percentiles(df, "q", [0.1, 0.25, 0.5, 0.75, 0.9], ["a", "b", "c", "d", "e"]).first()
    want = np.percentile([v for v in values if v is not None], [10, 25, 50, 75, 90])
    assert list(ours) == list(want)


def test_exact_percentiles_of_nothing_are_null(spark):
    df = _quantities(spark, [None, None])
    assert list(exact_percentiles(df, "q", [0.25], ["a"]).first()) == [None]


def test_approx_percentiles_rank_error(spark):
    values = list(range(1, 5001))
    df = _quantities(spark, values)
    q1, q3 = approx_percentiles(df, "q", [0.25, 0.75], ["q1", "q3"]).first()
    assert 0.24 * 5000 <= q1 <= 0.26 * 5000 and 0.74 * 5000 <= q3 <= 0.76 * 5000


def test_zscore_outliers_and_replacement(spark):
    df = _quantities(spark, list(range(10, 19)) + [100, None])
    z2 = zscore_outliers(df, "q", 2.0).collect()
    assert [r.q for r in z2] == [100] and abs(z2[0].z_score - 2.8333) < 1e-3
    assert zscore_outliers(df, "q", 3.0).count() == 0
    replaced = [r.q for r in replace_zscore_outliers(df, "q", 2.0).collect()]
    assert replaced == list(range(10, 19)) + [23, None]


def test_zscore_without_spread(spark):
    assert zscore_outliers(_quantities(spark, [5, 5, 5]), "q").count() == 0
    assert zscore_outliers(_quantities(spark, [5]), "q").count() == 0
    assert replace_zscore_outliers(_quantities(spark, [5]), "q").count() == 1


def test_iterative_trimming_against_brute_force(spark):
    rng = random.Random(11)
    values = [rng.randint(6, 55) for _ in range(3000)] + [rng.randint(80, 400) for _ in range(40)] + [1000, 2000]
    rounds = iterative_zscore_rounds(_quantities(spark, values + [None]).repartition(5), "q", 3.0)
    current = np.array(values, dtype=float)
    expected = []
    while True:
        mean, sd = current.mean(), current.std(ddof=1)
        removed = int((np.abs((current - mean) / sd) > 3).sum())
        expected.append((len(current), mean, sd, removed))
        if removed == 0:
            break
        current = current[np.abs((current - mean) / sd) <= 3]
    assert len(rounds) == len(expected)
    for r, (n, mean, sd, removed) in zip(rounds, expected):
        assert r["rows_in"] == n and r["removed"] == removed
        assert abs(r["mean"] - mean) < 1e-9 and abs(r["stddev"] - sd) < 1e-9


def test_global_tiles_equal_builtin_ntile(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice([1, 2, 2, 3, None, 9])) for i in range(1, 1502)]
    df = spark.createDataFrame(rows, "id long, v int").repartition(6)
    ours = global_tiles(df, "id", "v", 5, ascending=False, name="t").select("id", "t")
    w = Window.orderBy(F.col("v").desc_nulls_last(), F.col("id").asc())
    builtin = df.select("id", F.ntile(5).over(w).alias("t"))
    assert sorted(map(tuple, ours.collect())) == sorted(map(tuple, builtin.collect()))


def test_tiles_with_fewer_rows_than_tiles(spark):
    df = spark.createDataFrame([(1, 10), (2, 20), (3, 30)], "id long, v int")
    got = global_tiles(df, "id", "v", 5, ascending=True, name="t").orderBy("id").select("t").collect()
    assert [r.t for r in got] == [1, 2, 3]


def test_global_dense_rank(spark):
    df = spark.createDataFrame([("a", 5), ("b", 7), ("c", 5), ("d", None), ("e", 1)], "k string, v int")
    got = dict(global_dense_rank(df, "v", ascending=False, name="r").select("k", "r").collect())
    assert got == {"b": 1, "a": 2, "c": 2, "e": 3, "d": 4}


def test_rfm_codes(spark):
    metrics = spark.createDataFrame([(i, i, 8 - i, 100 * (8 - i)) for i in range(1, 8)], "customer_id long, r int, f long, m long")
    as_written = dict(rfm_scores(metrics).select("customer_id", "rfm_score").collect())
    assert [as_written[i] for i in range(1, 8)] == ["511", "411", "322", "222", "233", "144", "155"]
    high = dict(rfm_scores(metrics, high_is_best=True).select("customer_id", "rfm_score").collect())
    assert [high[i] for i in range(1, 8)] == ["555", "444", "333", "222", "222", "111", "111"]


def test_cast_columns_modes(spark):
    import pytest
    raw = raw_rows(spark, quantityordered=["3", "x"])
    assert [r.quantityordered for r in cast_columns(raw, on_error="null").collect()] == [3, None]
    assert cast_columns(raw, on_error="quarantine").where(F.size("failed_columns") > 0).count() == 1
    with pytest.raises(Exception, match="does not parse"):
        cast_columns(raw, on_error="fail").collect()
    assert cast_columns(raw_rows(spark, quantityordered=["3", ""]), on_error="fail").count() == 2


def test_build_clean_table_round_trip(spark, table_dir):
    raw = raw_rows(spark, quantityordered=["3", "4", "5", "x"], orderdate=["1/2/2003 0:00", "5/6/2004 1:00", None, "1/1/2003 0:00"],
                   contactfullname=["doe-jane", "roe-rick", None, "x-y"])
    written = build_clean_table(raw, "zscore", f"{table_dir}/clean")
    assert written.count() == 3
    assert sorted(r.contactlastname for r in written.collect()) == ["", "Doe", "Roe"]
    assert build_clean_table(raw, "iqr").count() == 3


def test_text_feed_reads_like_parquet(spark, table_dir):
    from ledgerline.sources.tables import read_store_sales_text
    raw = raw_rows(spark, ordernumber=["10100", " 7 ", "x"], orderdate=["1/6/2003 0:00", "", "2/2/2003 1:15"],
                   contactfullname=["doe-jane", "a,b", None])
    raw.write.mode("overwrite").option("header", "true").csv(f"{table_dir}/raw_csv")
    from_csv = read_store_sales_text(spark, f"{table_dir}/raw_csv", fmt="csv")
    got = sorted(map(tuple, type_with_failures(from_csv).drop("failed_values").collect()), key=repr)
    assert got == sorted(map(tuple, type_with_failures(raw).drop("failed_values").collect()), key=repr)


def test_catalog_table_sink(spark):
    from ledgerline.sources.sinks import save_as_catalog_table
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    assert sorted(map(tuple, save_as_catalog_table(df, "ledgerline_sink_check").collect())) == [(1, "a"), (2, "b")]
    assert save_as_catalog_table(df.where("k = 1"), "ledgerline_sink_check").count() == 1


def test_command_line_runner(spark, table_dir, capsys):
    from tests.conftest import data_dir
    from ledgerline.__main__ import main
    main(["plans.shop_reports.monthly_buyers_orders", data_dir("sf0.001"), "--show", "2", "--save", f"{table_dir}/out"])
    assert "month_year" in capsys.readouterr().out
    assert spark.read.parquet(f"{table_dir}/out").count() > 0


def python_ntile(position: int, n: int, k: int) -> int:
    """ntile as SQL defines it: the first n mod k tiles hold one row more."""
    q, r = divmod(n, k)
    big = r * (q + 1)
    return (position - 1) // (q + 1) + 1 if position <= big else r + (position - big - 1) // q + 1


def test_tile_ends_for_every_small_size():
    from ledgerline.operators.ranking import tile_ends
    cases = [(p, n, k) for n in range(1, 41) for k in range(1, 8) for p in range(1, n + 1)]
    assert all(1 + sum(end < p for end in tile_ends(n, k)) == python_ntile(p, n, k) for p, n, k in cases)


def test_tiles_of_several_columns_equal_builtin_ntile(spark):
    from ledgerline.operators.ranking import tiles_by_column
    rng = random.Random(6)
    rows = [(i or None, rng.choice([1, 2, 2, None]), rng.choice([None, Decimal("1.50"), Decimal("-3.25")])) for i in range(0, 703)]
    df = spark.createDataFrame(rows, "id long, a int, b decimal(18,2)").repartition(5)
    orders = {"up": ("a", True), "down": ("a", False), "money": ("b", False)}
    for tiles in (1, 5, 40):
        ours = tiles_by_column(df, "id", orders, tiles).select("id", *orders)
        builtin = df.select("id", *[F.ntile(tiles).over(Window.orderBy(
            F.col(c).asc_nulls_last() if up else F.col(c).desc_nulls_last(), F.col("id").asc())).alias(name)
            for name, (c, up) in orders.items()])
        assert sorted(map(str, ours.collect())) == sorted(map(str, builtin.collect()))
    assert tiles_by_column(df.limit(0), "id", orders, 5).isEmpty()


def test_exact_percentiles_of_doubles(spark):
    rng = random.Random(9)
    values = [round(rng.uniform(-50, 50), 3) for _ in range(1201)] + [0.0, 0.0, -7.25]
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(5)
    got = exact_percentiles(df, "x", [0.0, 0.01, 0.5, 0.99, 1.0], ["a", "b", "c", "d", "e"]).first()
    want = np.percentile(values, [0, 1, 50, 99, 100])
    assert all(abs(g - w) < 1e-9 for g, w in zip(got, want))
