"""Aggregate measures and exact decimal rounding as Column expressions.

Report means and rates are rounded half away from zero. Rounding a floating-point mean can
land on the wrong side of a half (23 / 40 is stored as 0.57499...), so ratios of integer
sums and counts are rounded exactly with integer arithmetic, all inside the JVM:
``sign(n) * floor((2 * |n| * 10^s + d) / (2 * d)) / 10^s``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ON_TIME_LIMIT_MIN = 15


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_ratio(numerator: Column | str, denominator: Column | str, scale: int) -> Column:
    """``numerator / denominator`` rounded half away from zero, exactly, for whole numbers.

    NULL when either side is NULL or the denominator is 0.
    """
    n = _col(numerator).cast("long")
    d = _col(denominator).cast("long")
    m = 10**scale
    top = F.abs(n) * (2 * m) + d
    bottom = d * 2
    quotient = (top - F.pmod(top, bottom)) / bottom
    # Adding zero turns a negative zero into zero.
    return F.when(d != 0, F.signum(n) * quotient / F.lit(float(m)) + F.lit(0.0))


def rate_difference(part: Column | str, total: Column | str, other_part: Column | str, other_total: Column | str, scale: int = 4) -> Column:
    """``part / total - other_part / other_total`` for whole numbers, rounded exactly once."""
    a, b, c, d = (_col(x).cast("long") for x in (part, total, other_part, other_total))
    return rounded_ratio(a * d - c * b, b * d, scale)


def rounded_mean(c: Column | str, scale: int) -> Column:
    """Mean of the non-NULL whole-number values of ``c``, rounded half away from zero.

    An aggregate expression: sum and count are partial aggregates, so a hot group is
    combined map-side before any shuffle.
    """
    column = _col(c)
    return rounded_ratio(F.sum(column), F.count(column), scale)


def on_time_count(delay: Column | str, limit: int = ON_TIME_LIMIT_MIN) -> Column:
    """Rows whose delay is at most ``limit`` minutes; a NULL delay is not on time."""
    return F.count_if(_col(delay) <= limit)


def rate(part: Column | str, total: Column | str, scale: int = 4) -> Column:
    """Share of ``part`` in ``total`` rounded to ``scale`` places."""
    return rounded_ratio(part, total, scale)
