"""Scalar column expressions. All are built-in Spark expressions, so they stay
inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def period_start(year: Column, starts: Sequence[int], width: int = 5) -> Column:
    """First year of the period (five years by default) holding `year`.

    Years before the first start give NULL (dropped by callers); years at or after
    the last start fall into the last period, which is open-ended.
    """
    lo, hi = min(starts), max(starts)
    bucket = F.lit(lo) + F.lit(width) * F.floor((F.least(year, F.lit(hi)) - F.lit(lo)) / F.lit(width))
    return F.when(year.isNotNull() & (year >= F.lit(lo)), bucket.cast("int"))


def attained_agegroup(observation_year: Column, yob: Column, top: int = 18) -> Column:
    """Five-year age group reached in `observation_year`: floor(age/5)+1, capped at `top`.

    Ages below 0 give a group below 1, and NULL birth years give NULL; callers drop both.
    """
    group = (F.floor((observation_year - yob) / F.lit(5)) + F.lit(1)).cast("int")
    return F.when(yob.isNotNull(), F.least(group, F.lit(top)))


def percentage(numerator: Column, denominator: Column, digits: int = 2) -> Column:
    """100 * numerator / denominator, rounded half-even; NULL when the denominator is 0."""
    return F.bround(F.try_divide(F.lit(100.0) * numerator, denominator.cast("double")), digits)


def share_ratio(numerator: Column, denominator: Column, digits: int = 4, empty: float = 0.0) -> Column:
    """numerator / denominator rounded half-even; `empty` when the denominator is 0."""
    return F.coalesce(
        F.bround(F.try_divide(numerator.cast("double"), denominator.cast("double")), digits),
        F.lit(empty),
    )


def count_if(cond: Column) -> Column:
    """Number of rows where `cond` is true; NULL conditions do not count."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def in_set_or_null(col: Column, values: Sequence[int]) -> Column:
    """True when `col` is NULL or one of `values` (SQL IN alone yields NULL for NULL)."""
    return col.isNull() | col.isin(list(values))


def utc_instant(text: str) -> Column:
    """A timestamp literal read as UTC whatever the session time zone (`YYYY-MM-DD HH:MM:SS`)."""
    return F.lit(text.replace(" ", "T") + "Z").cast("timestamp")
