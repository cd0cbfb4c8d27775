"""Exact decimal sums, means and ratios. Amounts are never converted to floating point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from stayledger.schemas import AMOUNT, TOTAL


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(TOTAL)


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return or_zero(F.sum(amount)).cast(TOTAL)


def ratio(
    dividend: Column, divisor: Column, result_type: DecimalType = AMOUNT
) -> Column:
    """Divide and round half away from zero to 2 decimal places. Return null if ``divisor`` is 0."""
    return F.round(F.try_divide(dividend.cast(TOTAL), divisor), 2).cast(result_type)


def mean(amount: Column | str) -> Column:
    """Return the mean to 2 decimal places. Spark's ``avg`` rounds to 6 places first, risking double-rounding errors."""
    return ratio(F.sum(amount), F.count(amount))


def percent(part: Column, whole: Column, result_type: DecimalType = AMOUNT) -> Column:
    """Return ``part`` as a percentage of ``whole`` to 2 decimal places, or null if ``whole`` is 0."""
    return ratio(part * 100, whole, result_type)
