"""Strict text-to-type parsing for raw feeds.

Each parser returns NULL for a missing value and for a value that does not parse; callers
tell the two apart with :func:`is_missing`. Patterns are checked before casting so the
rules do not depend on how lenient a particular cast is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.text import trim_white_space

# Optional sign and digits only: '12.0', '1e3' and 'n/a' are not integers.
INT_PATTERN = r"^[+-]?[0-9]+$"
# Plain decimal text: digits with an optional fraction, or a fraction alone.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Month/day/year hour:minute, e.g. 2/24/2004 0:00: only minutes have a leading zero.
MDY_HM_PATTERN = r"^([1-9][0-9]?)/([1-9][0-9]?)/([0-9]{4}) (0|[1-9][0-9]?):([0-9]{2})$"


def is_missing(c: Column) -> Column:
    """NULL, or empty once white space around it is removed."""
    return c.isNull() | (trim_white_space(c) == F.lit(""))


def parse_int(c: Column) -> Column:
    """Integer within int range, or NULL."""
    t = trim_white_space(c)
    return F.when(t.rlike(INT_PATTERN), t.try_cast("int"))


def parse_double(c: Column) -> Column:
    """Double from plain decimal text, or NULL."""
    t = trim_white_space(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_mdy_hm(c: Column) -> Column:
    """Timestamp without zone from ``M/d/yyyy H:mm`` text, or NULL (also for impossible dates)."""
    t = trim_white_space(c)

    def part(i: int) -> Column:
        return F.regexp_extract(t, MDY_HM_PATTERN, i).cast("int")

    return F.when(
        t.rlike(MDY_HM_PATTERN),
        F.try_make_timestamp_ntz(part(3), part(1), part(2), part(4), part(5), F.lit(0)),
    )


PARSERS = {"int": parse_int, "double": parse_double, "mdy_hm": parse_mdy_hm}
