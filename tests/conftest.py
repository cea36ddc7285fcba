"""Shared fixtures: a local Spark session, DuckDB over the same tables, and result comparison.

Test tables live in the folder named by the TEST_DATA_DIR environment variable, which holds
the sf0.001, sf0.01 and sf0.1 scale folders and the small ``odd`` folder.
"""

from __future__ import annotations

import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = (
    "shop_users", "shop_products", "shop_orders", "shop_order_items", "shop_order_updates",
    "store_sales_raw", "store_customer", "store_order_lines", "store_line_products",
    "segment_score",
)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("ledgerline-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.ledgerline.output.dir", os.path.join(scratch, "tables"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, 6))
    if isinstance(v, Decimal):
        return (2, v)
    if isinstance(v, bool):
        return (3, int(v))
    if isinstance(v, int):
        return (2, Decimal(v))
    if hasattr(v, "isoformat"):
        return (4, v.isoformat())
    return (5, str(v))


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(df, con, sql, float_tol: float = 1e-6):
    """Same multiset of rows and the same column names as the DuckDB statement."""
    got = sorted(rows_of_spark(df))
    cols = [d[0] for d in con.execute(sql).description]
    want = sorted(rows_of_duck(con, sql))
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            # Only floating-point results may differ slightly; decimals and integers are exact.
            if isinstance(a[1], float) or isinstance(b[1], float):
                assert abs(float(a[1]) - float(b[1])) <= float_tol * max(1.0, abs(float(b[1]))), (g, w)
            else:
                assert a == b, (g, w)


def write_tables(spark, folder: str, tables: dict) -> str:
    """Writes small test tables, given as lists of row tuples, under their declared schemas."""
    from ledgerline.sources.schemas import SCHEMAS

    os.makedirs(folder, exist_ok=True)
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder


@pytest.fixture
def table_dir(scratch):
    return tempfile.mkdtemp(prefix="tables-", dir=scratch)
