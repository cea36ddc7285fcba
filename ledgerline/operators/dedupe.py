"""Dropping re-delivered copies of exported rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def drop_copies(df: DataFrame, *key: str) -> DataFrame:
    """One row per ``key`` for tables whose rows with equal keys are exact copies.

    Planned as a hash aggregate with a map-side partial step, so a key copied very many
    times collapses inside each map task before the shuffle.
    """
    return df.dropDuplicates(list(key))
