"""Reading documents, and what the operators over them share."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import require_checkpoint_dir


def read_documents(spark: SparkSession, base: str) -> DataFrame:
    """The ``documents`` table under ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/documents.parquet")


def texts_by_id(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the rows that have an id, with '' for a missing text."""
    return docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))


def stored(*parts: DataFrame, partition_by: str | None = None) -> DataFrame:
    """``parts``, tables with the same columns, written to the shared checkpoint folder one after another and
    read back as one table, so that they are computed once."""
    spark = parts[0].sparkSession
    path = f"{require_checkpoint_dir(spark)}/table-{uuid.uuid4().hex}"
    for k, part in enumerate(parts):
        writer = part.write if partition_by is None else part.write.partitionBy(partition_by)
        writer.parquet(path if len(parts) == 1 else f"{path}/{k}")
    folders = [path] if len(parts) == 1 else [f"{path}/{k}" for k in range(len(parts))]
    return spark.read.schema(parts[0].schema).parquet(*folders)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of the vocabulary file ``name`` in ``folder`` (default: the folder in TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Any store that Arrow reaches by URI, and the path in it; a bare path is a local or mounted folder."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(folder)


def map_columns(df: DataFrame, compute: Callable[[dict[str, list]], dict[str, list]], schema: str) -> DataFrame:
    """Runs ``compute`` on the columns of each Arrow batch, given and returned as lists.

    Spark bounds a batch in rows and bytes, so a task holds a slice of its partition at a time.
    """
    arrow_schema = _arrow_schema(df.sparkSession, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = compute({n: c.to_pylist() for n, c in zip(batch.schema.names, batch.columns)})
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[f.name], f.type) for f in arrow_schema], schema=arrow_schema)

    return df.mapInArrow(run, schema)


def _arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(schema))
