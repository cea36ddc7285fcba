"""Table writers on Parquet folders: replace and append. See ``buckets`` for merging by key."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException


VERSIONS = "written_at timestamp_ntz, folder string"


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None, spread: bool = True) -> DataFrame:
    """Write ``df`` as the whole content of the table at ``path`` and read it back.

    Every run writes a folder of its own and is entered in the table's list of versions
    last, so a run that fails leaves the table as it was, and DataFrames read from earlier
    versions stay readable. Old versions can be deleted once nothing reads them.

    Partitioned tables are rebalanced on the partition columns first, so each partition value
    lands in a few well-sized files; ``spread=False`` writes rows from where they are, which
    suits partition columns with two or three values.
    """
    version = f"{path}/run={uuid.uuid4().hex}"
    writer = (df.hint("rebalance", *partition_by) if partition_by and spread else df).write
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(version)
    entry = df.sparkSession.createDataFrame([(run_timestamp(), version)], VERSIONS)
    entry.coalesce(1).write.mode("append").parquet(f"{path}/_versions")
    return df.sparkSession.read.schema(df.schema).parquet(version).select(*df.columns)


def current_version(spark: SparkSession, path: str) -> str:
    """Folder of the latest complete version that :func:`replace_table` wrote at ``path``."""
    return spark.read.schema(VERSIONS).parquet(f"{path}/_versions").orderBy(F.desc("written_at")).first()["folder"]


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append ``df`` to the Parquet table at ``path``."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def save_as_catalog_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Create or replace the session-catalog table ``name`` from ``df`` (as ``CREATE TABLE AS``)
    and return it; the data lands under the catalog's warehouse folder."""
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def run_timestamp() -> datetime:
    """Wall-clock time of a job run, in UTC without zone, for monitoring tables."""
    return datetime.now(timezone.utc).replace(tzinfo=None)
