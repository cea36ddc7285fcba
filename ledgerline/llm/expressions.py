"""Spark expressions over arrays and pattern matches that work within a row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def given(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once, however often ``then`` uses it."""
    return F.element_at(F.transform(F.array(value), lambda v: then(v)), 1)


def running(values: Column, combine: Callable[[Column, Column], Column], block: int = 128) -> Column:
    """``combine`` (a sum or maximum, say) of the non-negative integers ``values`` up to each one.

    Whole blocks are combined first, which keeps arrays of many thousands quick.
    """
    def fold(part: Column) -> Column:
        return F.aggregate(part, F.lit(0).cast("long"), lambda total, v: combine(total, v.cast("long")))

    def up_to_each(values: Column) -> Column:
        starts = F.sequence(F.lit(0), F.floor(F.size(values) / block).cast("int"))
        blocks = F.transform(starts, lambda k: fold(F.slice(values, k * block + 1, F.lit(block))))
        before = given(blocks, lambda b: F.transform(b, lambda _, k: fold(F.slice(b, F.lit(1), k))))
        return given(before, lambda b: F.transform(values, lambda _, i: combine(
            F.element_at(b, F.floor(i / block).cast("int") + 1), fold(F.slice(values, i - i % block + 1, i % block + 1)))))

    return given(values, up_to_each)


def matches(text: Column, pattern: Column, group: int) -> Column:
    """All matches of ``pattern`` in ``text``: ``start`` and ``end`` in code points, and the ``value`` of ``group``."""
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    # The pieces between matches and the matches take turns; a text has one piece more than matches.
    sizes = F.zip_with(F.split(text, pattern, -1), whole,
                       lambda piece, match: F.length(piece) + F.coalesce(F.length(match), F.lit(0)))
    found = F.zip_with(whole, F.regexp_extract_all(text, pattern, F.lit(group)),
                       lambda match, value: F.struct(F.length(match).alias("size"), value.alias("value")))
    spans = given(running(sizes, lambda a, b: a + b), lambda ends: F.transform(found, lambda m, i: F.struct(
        (F.element_at(ends, i + 1) - m["size"]).alias("start"), F.element_at(ends, i + 1).alias("end"), m["value"].alias("value"))))
    none = F.array().cast("array<struct<start: bigint, end: bigint, value: string>>")
    return F.when(F.regexp_like(text, pattern), spans).otherwise(none)
