"""Predicates and aggregate builders shared by every report.

Each rule is defined once here so that a single report, a season summary and
a per-team breakdown compute the same number in the same way. All builders
return ordinary Spark columns, so a report is one scan with a partial
(map-side) aggregate and never a Python evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag_set(name: str) -> Column:
    """A play flag is set only when it equals 1; NULL, 0 and 2 do not match."""
    return F.col(name) == 1


def text_equals(name: str, value: str | None) -> Column:
    """Exact, case-sensitive, untrimmed text match; NULL never matches."""
    if value is None:
        return F.lit(False)
    return F.col(name) == F.lit(value)


def count_where(predicate: Column) -> Column:
    """Rows for which ``predicate`` is true; 0 on empty input, never NULL."""
    return F.count_if(F.coalesce(predicate, F.lit(False)))


def total(name: str | Column) -> Column:
    """Whole-number sum that skips NULLs; NULL when there is no non-NULL value."""
    c = F.col(name) if isinstance(name, str) else name
    return F.sum(c).cast("bigint")


def total_where(name: str, predicate: Column) -> Column:
    """Sum of ``name`` over rows where ``predicate`` holds."""
    return total(F.when(predicate, F.col(name)))


def _floor_div(num: Column, den: Column) -> Column:
    """Exact floor division of non-negative integers."""
    return ((num - F.pmod(num, den)) / den).cast("bigint")


def rounded_ratio(numerator: Column, denominator: Column, digits: int = 1) -> Column:
    """``numerator / denominator`` rounded to ``digits`` decimals, halves away from zero.

    Both inputs are whole numbers. The rounding is done in integers, so a true
    tie such as 17 / 4 = 4.25 always goes to 4.3 (and -4.25 to -4.3), however
    large the counts. NULL when either input is NULL or the denominator is 0.
    """
    scale = 10**digits
    num = numerator.cast("bigint")
    den = F.when(denominator != 0, denominator.cast("bigint"))
    magnitude = _floor_div(F.abs(num) * (2 * scale) + den, den * 2)
    signed = F.when(num < 0, -magnitude).otherwise(magnitude)
    return (signed / F.lit(float(scale))).cast("double")


def share(part: Column, whole: Column) -> Column:
    """Unrounded fraction ``part / whole``; NULL when ``whole`` is 0."""
    return F.try_divide(part.cast("double"), whole.cast("double"))
