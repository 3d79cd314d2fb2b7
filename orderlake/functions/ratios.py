"""Exact quotients and percentages, rounded once, half away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quotient(part: Column, whole: Column, scale: int = 2) -> Column:
    """``part / whole`` rounded to ``scale`` decimals, as decimal; null when ``whole`` is 0.

    Both sides, given with up to two decimals, become integers, so the only rounding is the
    last one and an exact half always moves away from zero.
    """
    integer = "decimal(24,0)"
    p = (part.cast("decimal(22,2)") * 100).cast(integer)
    w = (whole.cast("decimal(22,2)") * 100).cast(integer)
    double_whole = (F.abs(w) * 2).cast(integer)
    raised = (F.abs(p) * (2 * 10 ** scale)).cast("decimal(30,0)") + F.abs(w)
    steps = (raised - raised % F.nullif(double_whole, F.lit(0))) / F.nullif(double_whole, F.lit(0))
    sign = F.when((p < 0) != (w < 0), -1).otherwise(1)
    return (steps.cast("decimal(24,0)") * sign / 10 ** scale).cast(f"decimal(38,{scale})")


def percent(part: Column, whole: Column, scale: int = 2) -> Column:
    """``part x 100 / whole`` rounded to ``scale`` decimals, as double; null when ``whole`` is 0."""
    return quotient(part * 100, whole, scale).cast("double")
