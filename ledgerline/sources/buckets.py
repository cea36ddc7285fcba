"""Tables that grow by merging changes, kept in hash buckets of their key.

A table is a list of buckets, each a folder of Parquet files. A merge reads the buckets that its
rows fall into, writes them anew in a folder of its own and then adds one row to the table's
``_buckets`` list: which folder holds each bucket from now on. Readers follow the latest list,
so they see the table before or after a merge, never in between, and a merge that stops half-way
changes nothing. A table has one writer at a time. Folders that no list in use names can be
deleted once nothing reads them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.sinks import read_if_exists

BUCKET = "_bucket"
LIST_SCHEMA = "version long, buckets int, parts array<struct<bucket: int, folder: string, rows: long>>"
ROWS_PER_BUCKET = 4_000_000


def _current(spark: SparkSession, path: str) -> tuple[int, int, dict[int, tuple[str, int]]]:
    """Version and number of buckets, and folder and rows of each bucket that has any."""
    lists = read_if_exists(spark, f"{path}/_buckets")
    latest = None if lists is None else lists.orderBy(F.desc("version")).first()
    if latest is None:
        return 0, 1, {}
    return latest["version"], latest["buckets"], {p["bucket"]: (p["folder"], p["rows"]) for p in latest["parts"]}


def _commit(spark: SparkSession, path: str, version: int, buckets: int, parts: dict[int, tuple[str, int]]) -> None:
    """Makes ``parts`` the table: one row in one file, which appears as a whole or not at all."""
    row = (version, buckets, [(bucket, folder, rows) for bucket, (folder, rows) in sorted(parts.items())])
    spark.createDataFrame([row], LIST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/_buckets")


def read_buckets(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path`` as of its latest merge, or None when nothing has been merged yet."""
    _, _, parts = _current(spark, path)
    return spark.read.parquet(*[f"{folder}/{BUCKET}={b}" for b, (folder, _) in parts.items()]) if parts else None


def merge_buckets(
    new_rows: DataFrame, path: str, keys: list[str], merge: Callable[[DataFrame], DataFrame],
    rows_per_bucket: int = ROWS_PER_BUCKET, replace: bool = False,
) -> DataFrame:
    """Merges ``new_rows`` into the table at ``path`` and returns the whole table.

    ``merge`` gets all rows, stored and new, of the keys that ``new_rows`` has (and of others
    in the same buckets), told apart by the boolean column ``_new``, and returns what the table
    is to hold for them. Only buckets that new rows fall into are read and written. Their
    number doubles, and all are written, when the table outgrows ``rows_per_bucket``. With
    ``replace`` the table starts anew from ``new_rows``.
    """
    spark = new_rows.sparkSession
    version, buckets, parts = _current(spark, path)
    if replace:
        buckets, parts = 1, {}
    incoming = new_rows.withColumn("_new", F.lit(True)).persist()
    try:
        total = incoming.count() + sum(rows for _, rows in parts.values())
        before = buckets
        while buckets * rows_per_bucket < total:
            buckets *= 2
        bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
        # At most ``buckets`` small integers reach the driver.
        touched = set(parts) if buckets != before else {
            row[0] for row in incoming.select(bucket.alias(BUCKET)).distinct().collect()}
        rows = incoming
        stored = [f"{parts[b][0]}/{BUCKET}={b}" for b in touched if b in parts]
        if stored:
            known = spark.read.schema(new_rows.schema).parquet(*stored)
            rows = known.withColumn("_new", F.lit(False)).unionByName(rows)
        folder = f"{path}/run={uuid.uuid4().hex}"
        merged = merge(rows).select(*new_rows.columns).withColumn(BUCKET, bucket)
        merged.hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(folder)
        written = read_if_exists(spark, folder)
        counts = [] if written is None else written.groupBy(BUCKET).count().collect()
        parts = {b: part for b, part in parts.items() if b not in touched} | {b: (folder, n) for b, n in counts}
        _commit(spark, path, version + 1, buckets, parts)
    finally:
        incoming.unpersist()
    table = read_buckets(spark, path)
    return spark.createDataFrame([], new_rows.schema) if table is None else table.select(*new_rows.columns)


def upsert_latest(new_rows: DataFrame, path: str, key: str | list[str], version_cols: list[str],
                  rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Merges ``new_rows`` into the table at ``path``, keeping per ``key`` (one column or several)
    the row with the greatest ``version_cols`` (compared left to right). At equal versions a new
    row replaces a stored one, so merging the same rows again changes nothing."""
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in new_rows.columns if c not in keys and c not in version_cols]

    def latest(rows: DataFrame) -> DataFrame:
        newest = rows.groupBy(*keys).agg(F.max(F.struct(*version_cols, "_new", *others)).alias("_v"))
        return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in version_cols + others])

    return merge_buckets(new_rows, path, keys, latest, rows_per_bucket)
