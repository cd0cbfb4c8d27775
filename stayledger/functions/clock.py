"""Date and time expressions. Hotel timestamps are local, timezone-naive and independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayledger.schemas import AMOUNT, DATE, TIMESTAMP_NTZ

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def date_literal(day: date) -> Column:
    """Return a date literal."""
    return F.lit(day.isoformat()).cast(DATE)


def timestamp_literal(timestamp: datetime | date) -> Column:
    """Return a timezone-naive timestamp literal. A date is interpreted as midnight."""
    return F.lit(timestamp.isoformat()).cast(TIMESTAMP_NTZ)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return F.call_function("div", dividend, divisor)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, after truncating both to whole seconds."""
    return _epoch_seconds(end) - _epoch_seconds(start)


def seconds_to_units(seconds: Column, seconds_per_unit: int) -> Column:
    """Convert ``seconds`` to hours or days with integer arithmetic, rounding half away from zero to 2 decimals."""
    rounding_offset = F.when(seconds < 0, -seconds_per_unit // 2).otherwise(
        seconds_per_unit // 2
    )
    hundredths = integer_divide(
        seconds * 100 + rounding_offset, F.lit(seconds_per_unit)
    )
    return (hundredths.cast("decimal(14,0)") * F.lit(Decimal("0.01"))).try_cast(AMOUNT)


def _epoch_seconds(timestamp: Column) -> Column:
    """Return Unix epoch seconds, rounded down. ``unix_timestamp`` alone would round pre-1970 timestamps up."""
    is_before_epoch = timestamp < timestamp_literal(date(1970, 1, 1))
    return F.unix_timestamp(
        F.when(
            is_before_epoch, timestamp - F.expr("INTERVAL 0.999999 SECONDS")
        ).otherwise(timestamp)
    )
