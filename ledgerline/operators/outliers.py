"""Outlier detection and treatment for one numeric column: box-plot fences and z-scores.

Statistics are whole-table aggregates used as scalar subqueries, so Catalyst runs each
aggregate once and broadcasts its single value into the row filter; no join is planned.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.quantiles import approx_percentiles, exact_percentiles


def with_fences(quartiles: DataFrame, k: float = 1.5) -> DataFrame:
    """Adds ``iqr``, ``min_value`` and ``max_value`` to a row holding ``q1`` and ``q3``."""
    iqr = F.col("q3") - F.col("q1")
    return quartiles.select(
        "q1", "q3", iqr.alias("iqr"),
        (F.col("q1") - F.lit(k) * iqr).alias("min_value"),
        (F.col("q3") + F.lit(k) * iqr).alias("max_value"),
    )


def iqr_bounds(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """One row: exact quartiles ``q1``, ``q3``, ``iqr`` and the fences ``q1 - k*iqr``, ``q3 + k*iqr``."""
    return with_fences(exact_percentiles(df, col, [0.25, 0.75], ["q1", "q3"]), k)


def approx_iqr_bounds(df: DataFrame, col: str, k: float = 1.5, accuracy: int = 10000) -> DataFrame:
    """As :func:`iqr_bounds` from approximate quartiles (rank error at most ``n / accuracy``)."""
    return with_fences(approx_percentiles(df, col, [0.25, 0.75], ["q1", "q3"], accuracy), k)


def outside_fences(df: DataFrame, col: str, bounds: DataFrame) -> Column:
    """True when ``col`` is strictly below ``min_value`` or above ``max_value``; NULL for NULL."""
    lo = bounds.select("min_value").scalar()
    hi = bounds.select("max_value").scalar()
    return (F.col(col) < lo) | (F.col(col) > hi)


def iqr_outliers(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """Rows whose ``col`` lies strictly outside the box-plot fences of the whole table."""
    return df.where(outside_fences(df, col, iqr_bounds(df, col, k)))


def drop_iqr_outliers(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """The table without the rows of :func:`iqr_outliers`; rows on a fence or NULL stay."""
    return df.where(~F.coalesce(outside_fences(df, col, iqr_bounds(df, col, k)), F.lit(False)))


def zscore_stats(df: DataFrame, col: str) -> DataFrame:
    """One row: ``mean`` and sample standard deviation ``sd`` of the non-NULL values."""
    return df.agg(F.avg(col).alias("mean"), F.stddev_samp(col).alias("sd"))


def zscore(df: DataFrame, col: str) -> Column:
    """``(col - mean) / sd`` over the whole table; NULL when ``sd`` is 0 or NULL."""
    stats = zscore_stats(df, col)
    mean = stats.select("mean").scalar()
    sd = stats.select("sd").scalar()
    return F.try_divide(F.col(col) - mean, sd)


def zscore_outliers(df: DataFrame, col: str, threshold: float = 2.0) -> DataFrame:
    """``col`` and ``z_score`` of every row whose absolute z-score exceeds ``threshold``."""
    z = zscore(df, col)
    return df.select(F.col(col), z.alias("z_score")).where(F.abs("z_score") > threshold)


def replace_zscore_outliers(df: DataFrame, col: str, threshold: float = 2.0) -> DataFrame:
    """Replaces ``col`` by the whole-table mean wherever its absolute z-score exceeds
    ``threshold``; integer columns get the mean rounded half away from zero. Applied once;
    the row count is unchanged."""
    stats = zscore_stats(df, col)
    mean = stats.select("mean").scalar()
    z = zscore(df, col)
    dtype = df.schema[col].dataType
    fill = F.round(mean, 0).cast(dtype) if dtype.typeName() in ("integer", "long", "short", "byte") else mean.cast(dtype)
    return df.withColumn(col, F.when(F.abs(z) > threshold, fill).otherwise(F.col(col)))


def iterative_zscore_rounds(df: DataFrame, col: str, threshold: float = 3.0) -> list[dict]:
    """Trims values with absolute z-score above ``threshold`` round after round until a round
    removes nothing; returns one dict per round (round, rows_in, mean, stddev, removed).

    The values are reduced to per-value counts once (checkpointed). Removing values outside
    ``mean +- threshold*sd`` always leaves the values between two bounds, so each round is
    one aggregate over the counts: it counts what the previous round removes and, over the
    values kept, n and the shifted sums giving the new mean and sample deviation. Only these
    statistics reach the driver.
    """
    counts = (
        df.where(F.col(col).isNotNull())
        .groupBy(F.col(col).cast("double").alias("v"))
        .agg(F.count(F.lit(1)).alias("c"))
        .checkpoint(eager=True)
    )
    rounds: list[dict] = []
    lo = hi = None
    shift = 0.0
    removed_by_last = None
    for number in count(1):
        v, c = F.col("v"), F.col("c")
        inside = F.lit(True) if lo is None else (v >= lo) & (v <= hi)
        kept = inside
        out = F.lit(False)
        if removed_by_last is not None:
            mean, sd = removed_by_last
            z = F.abs((v - F.lit(mean)) / F.lit(sd))
            out = inside & (z > threshold)
            kept = inside & (z <= threshold)
        d = v - F.lit(shift)
        stats = counts.agg(
            F.sum(F.when(out, c)).alias("removed"),
            F.sum(F.when(kept, c)).alias("n"),
            F.sum(F.when(kept, c * d)).alias("s1"),
            F.sum(F.when(kept, c * d * d)).alias("s2"),
            F.min(F.when(kept, v)).alias("lo"),
            F.max(F.when(kept, v)).alias("hi"),
        ).first()
        if removed_by_last is not None:
            rounds[-1]["removed"] = int(stats["removed"] or 0)
            if rounds[-1]["removed"] == 0:
                break
        n = int(stats["n"] or 0)
        mean = sd = None
        if n:
            mean = shift + stats["s1"] / n
        if n >= 2:
            var = (stats["s2"] - stats["s1"] * stats["s1"] / n) / (n - 1)
            sd = max(var, 0.0) ** 0.5
        rounds.append({"round": number, "rows_in": n, "mean": mean, "stddev": sd, "removed": 0})
        if not sd:
            break
        removed_by_last = (mean, sd)
        lo, hi, shift = stats["lo"], stats["hi"], mean
    return rounds
