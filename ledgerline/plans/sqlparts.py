"""Fragments shared by the DuckDB statements that state what the jobs return.

DuckDB divides decimals in floating point, so exact half-up rounding of a quotient is
written with integer arithmetic on positive operands.
"""


def half_up_div(n: str, d: str) -> str:
    """SQL for ``round(n / d)`` half away from zero, for integers ``n`` and ``d > 0``."""
    return f"(sign({n}) * ((2 * abs({n}) + ({d})) // (2 * ({d}))))"


def cents_to_money(cents: str) -> str:
    """SQL turning an integer count of cents into ``DECIMAL(18,2)``."""
    return f"CAST(CAST({cents} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2))"


def hundredths_ratio(n: str, d: str) -> str:
    """SQL for ``round(n / d, 2)`` as ``DECIMAL(18,2)`` for integers ``n`` and ``d`` (NULL when d is 0)."""
    num = f"(100 * ({n}) * sign({d}))"
    den = f"abs(NULLIF({d}, 0))"
    return cents_to_money(half_up_div(num, den))


def percent_text(hundredths_decimal: str) -> str:
    """SQL turning a ``DECIMAL(.,2)`` into text with two decimals and '%'."""
    return f"(CAST({hundredths_decimal} AS VARCHAR) || '%')"
