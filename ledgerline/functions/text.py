"""Name handling for contact names stored as ``last-first``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Everything that counts as white space around a value: ASCII, then the wider Unicode spaces.
WHITE_SPACE = " \t\n\r\x0b\x0c\x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def trim_white_space(c: Column) -> Column:
    """The value without white space of any kind around it."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def capitalize_first(c: Column, lower_rest: bool = False) -> Column:
    """First character upper-cased; the rest kept as stored, or lower-cased with ``lower_rest``.

    Unlike ``initcap`` this never touches letters after spaces or hyphens.
    """
    rest = F.substring(c, 2, 2147483647)
    if lower_rest:
        rest = F.lower(rest)
    return F.concat(F.upper(F.substring(c, 1, 1)), rest)


def split_at_first(c: Column, sep: str = "-") -> tuple[Column, Column]:
    """Text before and after the first ``sep`` of the trimmed value.

    No separator puts everything in the first part and '' in the second; NULL gives '' and ''.
    """
    t = F.coalesce(trim_white_space(c), F.lit(""))
    pos = F.instr(t, sep)
    before = F.when(pos == 0, t).otherwise(F.substring(t, 1, pos - 1))
    after = F.when(pos == 0, F.lit("")).otherwise(F.substring(t, pos + len(sep), 2147483647))
    return before, after


def split_contact_name(c: Column, lower_rest: bool = False, sep: str = "-") -> tuple[Column, Column]:
    """(last name, first name) from a ``last-first`` full name, each with a capital first letter."""
    last, first = split_at_first(c, sep)
    return capitalize_first(last, lower_rest), capitalize_first(first, lower_rest)
