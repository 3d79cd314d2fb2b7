"""SQL text helpers for the DuckDB statements that test the plans."""

from __future__ import annotations


def half_up_ratio_sql(numerator: str, denominator: str, scale: int) -> str:
    """``numerator / denominator`` rounded half away from zero at ``scale`` decimals.

    Both arguments must be integer-valued SQL expressions; the rounding runs in
    integer arithmetic, so exact halves round the same way as decimal rounding.
    Null when the denominator is 0 or null.
    """
    m = 10 ** scale
    n, d = f"CAST({numerator} AS HUGEINT)", f"CAST(nullif({denominator}, 0) AS HUGEINT)"
    return (f"(sign({n}) * sign({d}) * ((abs({n}) * {2 * m} + abs({d})) // (2 * abs({d}))) "
            f"/ {m}.0)")


def cents_sql(decimal_expr: str) -> str:
    """A decimal money amount as an integer count of cents."""
    return f"CAST(({decimal_expr}) * 100 AS HUGEINT)"
