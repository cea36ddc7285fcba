"""Calendar helpers: month and day keys and calendar-month distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(ts: Column) -> Column:
    """First day of the month of a timestamp or date, as a date: a compact grouping key
    (formatted as text only after grouping) that never depends on the session time zone."""
    return F.trunc(ts.cast("date"), "month")


def month_text(ts: Column) -> Column:
    """``yyyy-MM`` text of a timestamp or date."""
    return F.date_format(ts, "yyyy-MM")


def year_text(ts: Column) -> Column:
    """``yyyy`` text of a timestamp or date."""
    return F.date_format(ts, "yyyy")


def day_text(ts: Column) -> Column:
    """``yyyy-MM-dd`` text of a timestamp or date."""
    return F.date_format(ts, "yyyy-MM-dd")


def month_number(ts: Column) -> Column:
    """Months since year 0 (year * 12 + month - 1): calendar months subtract exactly."""
    return F.year(ts) * 12 + F.month(ts) - 1


def month_index(order_month: Column, cohort_month: Column) -> Column:
    """Calendar months from the cohort month to the order month, counted from 1."""
    return (month_number(order_month) - month_number(cohort_month) + 1).cast("int")


def at_midnight(day: str) -> Column:
    """Literal timestamp without zone at the start of ``day`` (``yyyy-MM-dd``)."""
    return F.lit(day).cast("date").cast("timestamp_ntz")


def wall_clock(moment) -> Column:
    """Literal timestamp without zone for a date, ``datetime`` or ISO text, independent of the
    session time zone (a plain ``lit`` of a datetime is an instant in the session zone)."""
    text = moment.isoformat(sep=" ") if hasattr(moment, "isoformat") else str(moment)
    return F.lit(text).cast("timestamp_ntz")


def hour_start(ts: Column) -> Column:
    """Start of the hour of a timestamp without zone, computed without any time-zone cast."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
