"""Session-level settings the jobs read: where tables are written and where lineage is cut."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "spark.ledgerline.output.dir"


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables.

    ``spark.ledgerline.output.dir`` when set, otherwise the session's ``spark.sql.warehouse.dir``
    (shared storage on a cluster).
    """
    root = spark.conf.get(OUTPUT_DIR_KEY, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def source_tag(path: str) -> str:
    """Short stable tag for an input location, so tables built from different inputs never mix."""
    return hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()[:10]


def table_location(spark: SparkSession, name: str, source: str) -> str:
    """Location of the output table ``name`` derived from the input at ``source``."""
    return f"{output_root(spark)}/{name}/src={source_tag(source)}"


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session, for jobs that cut lineage.

    It is read from the session (``SparkContext.setCheckpointDir`` or ``spark.checkpoint.dir``).
    Only when neither is set does the job name its own folder, under the output root, so that
    it is shared storage on a cluster like the tables the jobs write.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = spark.conf.get("spark.checkpoint.dir", None) or f"{output_root(spark)}/_checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir()
