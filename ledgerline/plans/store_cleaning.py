"""Cleaning of the wholesale store's raw sales lines.

The lines arrive as text. The cleaning job types seven columns (quarantining lines whose
values do not parse), splits the contact's ``last-first`` name, adds calendar parts and
treats quantity outliers, then saves the clean table. Audits report missing and
unparseable values to monitor the feed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.dates import wall_clock
from ledgerline.functions.text import split_contact_name
from ledgerline.operators.outliers import (
    drop_iqr_outliers, iqr_bounds, iqr_outliers, iterative_zscore_rounds, replace_zscore_outliers, zscore_outliers,
)
from ledgerline.operators.typing import STORE_SALES_TYPES, accepted, type_with_failures
from ledgerline.session import table_location
from ledgerline.sources.schemas import STORE_SALES_RAW_COLUMNS
from ledgerline.sources.sinks import append_table, current_version, replace_table, run_timestamp
from ledgerline.sources.tables import read_table

AUDITED = ("ordernumber", "quantityordered", "priceeach", "orderlinenumber", "sales", "orderdate")


# ---------------------------------------------------------------- typing and audits

def raw_store_sales(spark: SparkSession, base: str) -> DataFrame:
    """The raw lines with their declared all-string schema."""
    return read_table(spark, base, "store_sales_raw")


def typed_store_sales(raw: DataFrame) -> DataFrame:
    """Accepted lines with seven typed columns (lazy, nothing written)."""
    return accepted(type_with_failures(raw))


def type_store_sales(spark: SparkSession, base: str) -> DataFrame:
    """Types the raw lines and writes them, in one pass, to a table partitioned by
    ``quarantined``: accepted rows under ``quarantined=false``, failing rows under
    ``quarantined=true`` with ``failed_columns`` and their raw ``failed_values``.
    Returns the accepted rows read back from that table."""
    typed = type_with_failures(raw_store_sales(spark, base)).withColumn(
        "quarantined", F.size("failed_columns") > 0
    )
    written = replace_table(typed, table_location(spark, "store_sales_typed", base), ["quarantined"], spread=False)
    return written.where(~F.col("quarantined").cast("boolean")).select(*STORE_SALES_RAW_COLUMNS)


def store_sales_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """The quarantined lines written by :func:`type_store_sales`."""
    loc = table_location(spark, "store_sales_typed", base)
    return spark.read.parquet(current_version(spark, loc)).where(F.col("quarantined").cast("boolean")).drop("quarantined")


def null_blank_audit(raw: DataFrame, cols: tuple[str, ...] = AUDITED) -> DataFrame:
    """One row with ``<col>_nb``: values that are NULL or exactly '' (spaces are not blank)."""
    return raw.agg(*[
        F.count_if(F.col(c).isNull() | (F.col(c) == F.lit(""))).cast("long").alias(f"{c}_nb") for c in cols
    ])


def store_sales_null_audit(spark: SparkSession, base: str) -> DataFrame:
    """Missing values in six key columns of the raw lines."""
    return null_blank_audit(raw_store_sales(spark, base))


def cast_failure_counts(raw: DataFrame, types: dict[str, str] = STORE_SALES_TYPES) -> DataFrame:
    """One row per typed column: ``missing`` (NULL or blank once trimmed) and ``failed``
    (non-blank text that does not parse). One aggregate over the table, then unpivoted.

    A typed value is NULL exactly when the text was missing or failed, so missing is the
    NULL count less the failures.
    """
    typed = type_with_failures(raw, types)
    sums = typed.agg(
        *[F.count_if(F.array_contains("failed_columns", c)).cast("long").alias(f"{c}__failed") for c in types],
        *[F.count_if(F.col(c).isNull()).cast("long").alias(f"{c}__null") for c in types],
    )
    stack = ", ".join(f"'{c}', `{c}__null` - `{c}__failed`, `{c}__failed`" for c in types)
    return sums.select(F.expr(f"stack({len(types)}, {stack}) AS (column_name, missing, failed)")).select(
        "column_name", F.col("missing").cast("long").alias("missing"), F.col("failed").cast("long").alias("failed"),
    )


def store_sales_cast_failures(spark: SparkSession, base: str) -> DataFrame:
    """Per typed column, missing and unparseable raw values; appended with the run time and a
    run id to the monitoring table, and returned from it."""
    counts = cast_failure_counts(raw_store_sales(spark, base))
    run_id, run_at = uuid.uuid4().hex, run_timestamp()
    loc = table_location(spark, "store_sales_cast_monitor", base)
    stamped = counts.select(
        "*", F.lit(run_id).alias("run_id"), wall_clock(run_at).alias("run_at"),
        F.lit(run_at.date().isoformat()).alias("run_date"),
    )
    append_table(stamped, loc, ["run_date"])
    this_run = (F.col("run_date") == run_at.date().isoformat()) & (F.col("run_id") == run_id)
    return spark.read.parquet(loc).where(this_run).select("column_name", "missing", "failed")


# ---------------------------------------------------------------- names and dates

def add_contact_names(df: DataFrame, lower_rest: bool = False) -> DataFrame:
    """Adds ``contactlastname`` and ``contactfirstname`` from ``contactfullname``."""
    last, first = split_contact_name(F.col("contactfullname"), lower_rest)
    return df.withColumns({"contactlastname": last, "contactfirstname": first})


def add_date_parts(df: DataFrame, col: str = "orderdate") -> DataFrame:
    """Adds integer ``qtr_id``, ``month_id`` and ``year_id`` of ``col`` (NULL for NULL)."""
    ts = F.col(col)
    return df.withColumns({"qtr_id": F.quarter(ts), "month_id": F.month(ts), "year_id": F.year(ts)})


def contact_names(raw: DataFrame, lower_rest: bool = False) -> DataFrame:
    """One row per distinct stored contact name (NULL once) with its last and first name."""
    return add_contact_names(raw.select("contactfullname").distinct(), lower_rest)


def split_contact_names(spark: SparkSession, base: str) -> DataFrame:
    """Contact names split at the first hyphen, first letters capitalised, rest as stored."""
    return contact_names(raw_store_sales(spark, base))


def split_contact_names_lower(spark: SparkSession, base: str) -> DataFrame:
    """As :func:`split_contact_names`, with the letters after the first in lower case."""
    return contact_names(raw_store_sales(spark, base), lower_rest=True)


# ---------------------------------------------------------------- outliers

def _typed(spark: SparkSession, base: str) -> DataFrame:
    return typed_store_sales(raw_store_sales(spark, base))


def quantity_iqr_bounds(spark: SparkSession, base: str, k: float = 1.5) -> DataFrame:
    """Exact quartiles of ordered quantity and the box-plot fences."""
    return iqr_bounds(_typed(spark, base), "quantityordered", k)


def quantity_iqr_outliers(spark: SparkSession, base: str, k: float = 1.5) -> DataFrame:
    """Typed lines whose quantity lies strictly outside the box-plot fences."""
    return iqr_outliers(_typed(spark, base), "quantityordered", k)


def quantity_zscore_outliers(spark: SparkSession, base: str, threshold: float = 2.0) -> DataFrame:
    """Quantity and z-score of lines whose absolute z-score exceeds ``threshold``."""
    return zscore_outliers(_typed(spark, base), "quantityordered", threshold)


def quantity_zscore_outliers_3(spark: SparkSession, base: str) -> DataFrame:
    """As :func:`quantity_zscore_outliers` with threshold 3."""
    return quantity_zscore_outliers(spark, base, 3.0)


def iterative_zscore_trimming(spark: SparkSession, base: str, threshold: float = 3.0) -> DataFrame:
    """Trims quantity outliers by z-score round after round until a round removes nothing;
    one row per round with its input size, mean, sample deviation and removed count."""
    rounds = iterative_zscore_rounds(_typed(spark, base), "quantityordered", threshold)
    schema = T.StructType([
        T.StructField("round", T.IntegerType()), T.StructField("rows_in", T.LongType()),
        T.StructField("mean", T.DoubleType()), T.StructField("stddev", T.DoubleType()),
        T.StructField("removed", T.LongType()),
    ])
    return spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rounds], schema)


# ---------------------------------------------------------------- clean tables

def enrich(typed: DataFrame) -> DataFrame:
    """Typed lines with contact names and calendar parts."""
    return add_date_parts(add_contact_names(typed))


def clean_sales(typed: DataFrame, method: str = "zscore", threshold: float = 2.0, k: float = 1.5) -> DataFrame:
    """The clean table's rows: names, calendar parts, then one outlier treatment on quantity:
    ``'zscore'`` replaces outliers with the rounded mean, ``'iqr'`` deletes lines outside
    the fences. The two are alternatives and never chained."""
    enriched = enrich(typed)
    if method == "zscore":
        return replace_zscore_outliers(enriched, "quantityordered", threshold)
    if method == "iqr":
        return drop_iqr_outliers(enriched, "quantityordered", k)
    raise ValueError(f"unknown outlier method {method!r}")


def build_clean_table(raw: DataFrame, method: str = "zscore", path: str | None = None) -> DataFrame:
    """Raw lines to the clean table: accepted typed lines, enriched, with one outlier
    treatment; written to ``path`` partitioned by ``year_id`` (so year filters prune files)
    when a path is given, and then read back from it."""
    cleaned = clean_sales(typed_store_sales(raw), method)
    return replace_table(cleaned, path, ["year_id"]) if path else cleaned


def clean_store_sales_rows(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the clean table (z-score variant) computed from the raw lines, nothing written."""
    return clean_sales(_typed(spark, base), "zscore")


def clean_store_sales(spark: SparkSession, base: str) -> DataFrame:
    """The cleaning job: type (writing accepted and quarantined lines), enrich, replace
    z-score outlier quantities once, and save as the clean table partitioned by ``year_id``
    (reports filtering on a year read only that year's files), replaced on re-runs. The raw
    table is never modified."""
    cleaned = clean_sales(type_store_sales(spark, base), "zscore")
    written = replace_table(cleaned, table_location(spark, "store_sales_clean", base), ["year_id"])
    return written.select(*cleaned.columns)


def clean_store_sales_iqr(spark: SparkSession, base: str) -> DataFrame:
    """The alternative cleaning job deleting lines outside the box-plot fences."""
    cleaned = clean_sales(type_store_sales(spark, base), "iqr")
    written = replace_table(cleaned, table_location(spark, "store_sales_clean_iqr", base), ["year_id"])
    return written.select(*cleaned.columns)


# ---------------------------------------------------------------- duplicates

def duplicate_lines(typed: DataFrame) -> DataFrame:
    """(ordernumber, orderlinenumber) pairs found on more than one line, with the number of
    lines and of distinct typed versions among them.

    First the lines per pair are counted (map-side combined, tiny); only lines of pairs seen
    more than once are then compared as whole rows. The repeated pairs are a left semi join
    that adaptive execution broadcasts when they are few, so the full-row aggregate only
    shuffles the repeated lines.
    """
    keys = ["ordernumber", "orderlinenumber"]
    keyed = typed.where(F.col("ordernumber").isNotNull() & F.col("orderlinenumber").isNotNull())
    repeated = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    versions = (
        keyed.join(repeated.select(*keys), keys, "left_semi")
        .groupBy(*typed.columns).agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("distinct_versions"))
    )
    return repeated.join(versions, keys).select(*keys, F.col("copies").cast("long"), "distinct_versions")


def duplicate_store_sales_lines(spark: SparkSession, base: str) -> DataFrame:
    """Store order lines delivered more than once in the raw text."""
    return duplicate_lines(_typed(spark, base))
