"""Exact and approximate percentiles of a numeric column."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.ranking import with_global_position


def exact_percentiles(df: DataFrame, col: str, fractions: list[float], names: list[str]) -> DataFrame:
    """One row with the continuous percentiles of ``col`` (NULLs ignored): for n sorted values
    the value at position ``1 + p*(n-1)``, linearly interpolated between its neighbours.

    Values are first counted per distinct value (map-side combined, so heavy repeats cost
    nothing); the distinct values are then positioned with a range-partitioned sort and
    only the rows that cover the wanted positions are kept. No task ever holds all values.
    All NULL when there are no values.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_c"))
    pos = with_global_position(counts, [F.col(col).asc()], weight=F.col("_c"), name="_end")
    pos = pos.withColumn("_start", F.col("_end") - F.col("_c") + 1)
    n = pos.agg(F.max("_end")).scalar()
    value = F.col(col).cast("double")
    aggs = []
    for p, label in zip(fractions, names):
        h = F.lit(1.0) + F.lit(float(p)) * (n - 1)
        lo, hi = F.floor(h), F.ceil(h)
        at_lo = F.max(F.when((F.col("_start") <= lo) & (lo <= F.col("_end")), value))
        at_hi = F.max(F.when((F.col("_start") <= hi) & (hi <= F.col("_end")), value))
        aggs.append((at_lo + (h - lo) * (at_hi - at_lo)).alias(label))
    return pos.agg(*aggs)


def percentiles_of_counts(counts: DataFrame, by: list[str], col: str, count: str, fractions: dict[str, float]) -> DataFrame:
    """The continuous percentiles of ``col`` per group ``by``, exact, from how often each value occurs.

    ``counts`` has a row per group and distinct value (not NULL), with its ``count``; ``fractions``
    names the percentiles. For n values, p stands at ``1 + p*(n-1)``, linearly interpolated. A
    group is sorted by its distinct values only, however often they repeat.
    """
    through = Window.partitionBy(*by).orderBy(col)
    placed = counts.withColumn("_end", F.sum(count).over(through)).withColumn("_n", F.sum(count).over(Window.partitionBy(*by)))
    value, first = F.col(col).cast("double"), F.col("_end") - F.col(count) + 1

    def at(place):
        return F.max(F.when((first <= place) & (place <= F.col("_end")), value))

    def percentile(p: float):
        place = F.lit(1.0) + F.lit(float(p)) * (F.col("_n") - 1)
        low, high = at(F.floor(place)), at(F.ceil(place))
        return low + F.max(place - F.floor(place)) * (high - low)

    return placed.groupBy(*by).agg(*[percentile(p).alias(name) for name, p in fractions.items()])


def approx_percentiles(
    df: DataFrame, col: str, fractions: list[float], names: list[str], accuracy: int = 10000
) -> DataFrame:
    """One row of approximate percentiles: actual values of ``col`` whose rank is within
    ``n / accuracy`` of the exact one, from one pass with mergeable sketches."""
    sketch = F.percentile_approx(F.col(col), list(fractions), accuracy)
    row = df.where(F.col(col).isNotNull()).agg(sketch.alias("_q"))
    return row.select(*[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])
