"""Typing raw text columns with quarantine of values that do not parse."""

from __future__ import annotations

from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.parsing import PARSERS, is_missing

# Typed columns of the raw wholesale lines and the parser of each.
STORE_SALES_TYPES: dict[str, str] = {
    "ordernumber": "int",
    "quantityordered": "int",
    "priceeach": "double",
    "orderlinenumber": "int",
    "sales": "double",
    "orderdate": "mdy_hm",
    "msrp": "int",
}


def type_with_failures(raw: DataFrame, types: dict[str, str] = STORE_SALES_TYPES) -> DataFrame:
    """Parses the columns in ``types`` and adds ``failed_columns`` (names of the columns whose
    non-empty text did not parse, in column order; empty when all parse) and, on failing rows
    only, ``failed_values``: the raw text of every typed column, for review.

    Missing values (NULL, or empty once trimmed) become NULL and are not failures. Other
    columns pass through unchanged. One row out per row in, all in one projection; the
    failure details are only built for failing rows.
    """
    typed = {c: PARSERS[kind](F.col(c)) for c, kind in types.items()}
    failure = {c: (~is_missing(F.col(c))) & typed[c].isNull() for c in types}
    any_failed = reduce(lambda a, b: a | b, failure.values())
    names = F.concat_ws(",", *[F.when(failure[c], F.lit(c)) for c in types])
    failed_names = F.when(any_failed, F.split(names, ",")).otherwise(F.array().cast("array<string>"))
    raw_text = F.when(any_failed, F.create_map(*chain.from_iterable((F.lit(c), F.col(c)) for c in types)))
    cols = [typed[c].alias(c) if c in typed else F.col(c) for c in raw.columns]
    return raw.select(*cols, failed_names.alias("failed_columns"), raw_text.alias("failed_values"))


def accepted(typed: DataFrame) -> DataFrame:
    """Rows of :func:`type_with_failures` with no failed column, without the failure columns."""
    return typed.where(F.size("failed_columns") == 0).drop("failed_columns", "failed_values")


def quarantined(typed: DataFrame) -> DataFrame:
    """Rows of :func:`type_with_failures` with at least one failed column."""
    return typed.where(F.size("failed_columns") > 0)


def cast_columns(raw: DataFrame, types: dict[str, str] = STORE_SALES_TYPES, on_error: str = "fail") -> DataFrame:
    """Types the columns in ``types`` with the strict parsers.

    ``on_error='fail'`` stops the job at the first non-blank value that does not parse (the
    error names the column and value); ``'null'`` turns such values into NULL; ``'quarantine'``
    keeps them and adds ``failed_columns`` and ``failed_values`` as :func:`type_with_failures`.
    """
    typed = type_with_failures(raw, types)
    if on_error == "quarantine":
        return typed
    if on_error == "null":
        return typed.drop("failed_columns", "failed_values")
    if on_error == "fail":
        message = F.concat(F.lit("value does not parse: "), F.to_json(F.col("failed_values")))
        checked = F.when(F.size("failed_columns") > 0, F.raise_error(message))
        return typed.where(checked.isNull()).drop("failed_columns", "failed_values")
    raise ValueError(f"unknown on_error {on_error!r}")
