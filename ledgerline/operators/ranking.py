"""Ranking within groups and over a whole table, without funnelling rows into one task.

``dense_rank`` within groups is Spark's window function (with ``WindowGroupLimit`` applied
before the shuffle when the rank is filtered against a literal). Whole-table positions and
tiles use a range-partitioned sort: each range partition numbers its rows locally, the
per-partition totals (one row per partition) become offsets, and offset plus local
number is the global position. Tiles need only the position of the last row of each tile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import require_checkpoint_dir


def ordered(col: str, ascending: bool = True) -> Column:
    """Sort key with NULLs last in both directions."""
    return F.col(col).asc_nulls_last() if ascending else F.col(col).desc_nulls_last()


def dense_rank_within(
    df: DataFrame, partition_cols: list[str], order_col: str, ascending: bool = True, name: str = "rank"
) -> DataFrame:
    """Adds the dense rank of ``order_col`` inside each group, NULLs ranked after all values."""
    w = Window.partitionBy(*partition_cols).orderBy(ordered(order_col, ascending))
    return df.withColumn(name, F.dense_rank().over(w))


def with_global_position(
    df: DataFrame, order: list[Column], weight: Column | None = None, name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Adds ``name``: the running total of ``weight`` (1 per row by default) through each row
    in the global order ``order``, which must be a total order for a deterministic result.

    Rows are range-partitioned on ``order``. With unit weights each partition is sorted and
    numbered in place (no further shuffle); with weights the running sum is a window over the
    partition. The locally numbered rows are checkpointed, so the positions are computed
    once even if the result is read several times or a task is retried.
    """
    spark = df.sparkSession
    require_checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if weight is None:
        ranged = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
        part = F.spark_partition_id()
        # The row id counts rows within the partition in sorted order; the partition index
        # sits in its upper bits.
        first_id = part.cast("long") * F.lit(2 ** 33)
        local = ranged.select(
            "*", F.lit(1).cast("long").alias("_w"), part.alias("_part"),
            (F.monotonically_increasing_id() - first_id + 1).alias("_local"),
        )
    else:
        ranged = df.withColumn("_w", weight.cast("long")).repartitionByRange(n_parts, *order)
        ranged = ranged.withColumn("_part", F.spark_partition_id())
        running = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        local = ranged.withColumn("_local", F.sum("_w").over(running))
    local = local.checkpoint(eager=True)
    totals = local.groupBy("_part").agg(F.sum("_w").alias("_t"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"))
    # One row per partition: bounded by the partition count, not by the data.
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_off") + F.col("_local"))
        .drop("_part", "_off", "_local", "_w")
    )


def tile_ends(n: int, tiles: int) -> list[int]:
    """The 1-based position of the last row of each tile among ``n`` rows, as ``ntile`` cuts them: the first
    ``n mod tiles`` tiles hold one row more. With fewer rows than tiles the last tiles are empty."""
    return [tile * (n // tiles) + min(tile, n % tiles) for tile in range(1, tiles + 1)]


def global_tiles(
    df: DataFrame, key: str, order_col: str, tiles: int, ascending: bool, name: str
) -> DataFrame:
    """Adds ``name``, the tile (1..tiles) of each row when all rows are ordered by ``order_col``
    (NULLs last) with ties broken by ``key`` ascending; equal to ``ntile`` over that order."""
    return tiles_by_column(df, key, {name: (order_col, ascending)}, tiles)


def tiles_by_column(df: DataFrame, key: str, orders: dict[str, tuple[str, bool]], tiles: int) -> DataFrame:
    """Adds several tile columns: ``orders`` gives for each its order column and whether that ascends.

    Each is what :func:`global_tiles` adds; ``key`` must be unique and the order columns must
    have a common type. One sort of narrow (column, value, key) rows finds the last row of each
    tile. Those few rows decide every tile, so the table itself is neither sorted nor joined.
    """
    require_checkpoint_dir(df.sparkSession)
    df = df.checkpoint()
    n = df.count()
    values = F.array(*[F.col(column) for column, _ in orders.values()])
    rows = df.select(F.posexplode(values).alias("column", "value"), F.col(key).alias("key"))
    rising = F.col("column").isin([k for k, (_, ascending) in enumerate(orders.values()) if ascending])
    sorted_rows = with_global_position(rows, [
        F.col("column"), F.when(rising, F.col("value")).asc_nulls_last(), F.when(~rising, F.col("value")).desc_nulls_last(),
        F.col("key").asc()])
    ends = [end for end in tile_ends(n, tiles) if 0 < end < n]
    # The columns follow one another in the sorted rows, each with all n rows.
    places = [k * n + end for k in range(len(orders)) for end in ends]
    last = {row["position"]: row for row in sorted_rows.where(F.col("position").isin(places)).collect()} if places else {}

    def tile(k: int, column: str, ascending: bool) -> Column:
        borders = [last[k * n + end] for end in ends]
        return sum([_after(F.col(column), F.col(key), b["value"], b["key"], ascending).cast("int") for b in borders], F.lit(1))

    return df.select("*", *[tile(k, *order).alias(name) for k, (name, order) in enumerate(orders.items())])


def _after(value: Column, key: Column, last_value: object, last_key: object, ascending: bool) -> Column:
    """Whether a row comes after the row (``last_value``, ``last_key``): NULL values last, equal ones by key, NULL keys first."""
    later_key = key.isNotNull() if last_key is None else F.coalesce(key > F.lit(last_key), F.lit(False))
    if last_value is None:
        return value.isNull() & later_key
    later = value > F.lit(last_value) if ascending else value < F.lit(last_value)
    return F.when(value.isNull(), True).otherwise(later | ((value == F.lit(last_value)) & later_key))


def global_dense_rank(df: DataFrame, order_col: str, ascending: bool = True, name: str = "rank") -> DataFrame:
    """Adds the dense rank of ``order_col`` over the whole table, NULLs ranked last.

    Distinct values are positioned with a range-partitioned sort and joined back.
    """
    values = df.select(order_col).distinct()
    ranked = with_global_position(values, [ordered(order_col, ascending)], name=name)
    ranked = ranked.withColumn(name, F.col(name).cast("int"))
    return df.join(ranked, df[order_col].eqNullSafe(ranked[order_col])).drop(ranked[order_col])
