"""Readers for the retail tables, batch and streaming, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.schemas import SCHEMAS


def table_path(base: str, name: str) -> str:
    """Parquet location of table ``name`` under the folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch read of ``name`` under ``base`` with its declared schema.

    Filters and projections applied later are pushed into the Parquet scan by Catalyst.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def read_store_sales_text(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Raw wholesale lines with an all-string schema, from Parquet or delimited text (``fmt='csv'``)."""
    reader = spark.read.schema(SCHEMAS["store_sales_raw"]).options(**options)
    if fmt == "csv":
        return reader.option("header", options.get("header", "true")).csv(path)
    return reader.format(fmt).load(path)


def stream_table(spark: SparkSession, location: str, name: str, max_files_per_trigger: int = 1,
                 fmt: str = "parquet") -> DataFrame:
    """Streaming read of table ``name`` from ``location`` in file order, with its declared schema.

    ``location`` is a landing folder (or a glob) into which the export drops files, Parquet
    by default or delimited text with a header line (``fmt='csv'``); each micro-batch takes
    at most ``max_files_per_trigger`` new files, oldest first.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        return reader.option("header", "true").csv(location)
    return reader.format(fmt).load(location)


def stream_location(base: str, name: str) -> str:
    """Stream source for table ``name`` under ``base``: its landing folder or single file."""
    return f"{base.rstrip('/')}/{name}*.parquet"
