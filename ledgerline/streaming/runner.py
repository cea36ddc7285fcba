"""Starting a streaming job and locating its tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import table_location


class StreamTables:
    """Locations of a streaming job's checkpoint and result tables, derived from its source."""

    def __init__(self, spark: SparkSession, job: str, source: str):
        self.spark = spark
        self.job = job
        self.source = source

    def table(self, name: str) -> str:
        return table_location(self.spark, f"streams/{self.job}/{name}", self.source)

    def checkpoint(self, query: str = "main") -> str:
        return table_location(self.spark, f"streams/{self.job}/_checkpoint_{query}", self.source)


def run_available(
    stream: DataFrame, tables: StreamTables, output_mode: str = "append",
    batch: Callable[[DataFrame, int], None] | None = None, sink_path: str | None = None, query: str = "main",
) -> None:
    """Runs ``stream`` over everything available now and waits until it stops.

    With ``batch`` each micro-batch goes to that function (``foreachBatch``); otherwise rows
    are appended to the Parquet folder ``sink_path`` by the exactly-once file sink.
    """
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", tables.checkpoint(query))
    writer = writer.trigger(availableNow=True)
    if batch is not None:
        handle = writer.foreachBatch(batch).start()
    else:
        handle = writer.format("parquet").option("path", sink_path).start()
    handle.awaitTermination()
    if handle.exception() is not None:
        raise handle.exception()
