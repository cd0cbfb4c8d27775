"""Row-level business rules for stays: occupancy, duration and expected charges."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayledger.functions.clock import date_literal, seconds_between, timestamp_literal
from stayledger.schemas import DATE, LONG, TOTAL

# Status values for stays that took place and for cancelled or no-show bookings.
CHECKED_IN = "CheckedIn"
CHECKED_OUT = "CheckedOut"
OCCUPYING_STATUSES = (CHECKED_IN, CHECKED_OUT)
CANCELLED_OR_NO_SHOW_STATUSES = ("Cancelled", "NoShow")


def took_place() -> Column:
    """Check whether the guest arrived. Excludes reservations, cancellations and no-shows."""
    return F.col("status").isin(*OCCUPYING_STATUSES)


def is_cancelled_or_no_show() -> Column:
    """Check whether the booking is a cancellation or a no-show."""
    return F.col("status").isin(*CANCELLED_OR_NO_SHOW_STATUSES)


def is_checked_in() -> Column:
    """Check whether the guest is currently checked in, with no checkout time."""
    return (F.col("status") == CHECKED_IN) & F.col("checkout_datetime").isNull()


def has_checkin() -> Column:
    """Check whether the row has a check-in time, actual or planned."""
    return F.col("checkin_datetime").isNotNull()


def checkin_date() -> Column:
    """Return the check-in date."""
    return F.col("checkin_datetime").cast(DATE)


def checkout_date() -> Column:
    """Return the checkout date."""
    return F.col("checkout_datetime").cast(DATE)


def checkin_month() -> Column:
    """Return the first day of the check-in month."""
    return F.trunc(checkin_date(), "month")


def arrives_before(day: date) -> Column:
    """Check whether check-in is before ``day``."""
    return F.col("checkin_datetime") < timestamp_literal(day)


def arrives_on(day: date) -> Column:
    """Check whether check-in falls on ``day``, regardless of status."""
    return ~arrives_before(day) & arrives_before(day + timedelta(days=1))


def in_house_on(day: date) -> Column:
    """Check whether the stay took place and covers ``day``, inclusive of the check-in and checkout dates."""
    checkout = F.col("checkout_datetime")
    not_checked_out = checkout.isNull() | (checkout >= timestamp_literal(day))
    return took_place() & arrives_before(day + timedelta(days=1)) & not_checked_out


def stay_end(as_of: datetime) -> Column:
    """Return the checkout time, or ``as_of`` for an open stay."""
    return F.coalesce("checkout_datetime", timestamp_literal(as_of))


def stay_seconds(as_of: datetime) -> Column:
    """Length of the stay; negative if it ends before it begins, null without check-in."""
    return seconds_between(F.col("checkin_datetime"), stay_end(as_of))


def calendar_nights(as_of: date) -> Column:
    """Count calendar nights from check-in to checkout, or to ``as_of`` for an open stay, with a minimum of one."""
    end_date = F.coalesce(checkout_date(), date_literal(as_of))
    return F.greatest(F.datediff(end_date, checkin_date()), F.lit(1))


def billed_nights(days: Column) -> Column:
    """Round ``days`` up to whole billable nights, with a minimum of one."""
    return F.greatest(F.ceil(days).cast(LONG), F.lit(1))


def expected_total(nights: Column) -> Column:
    """Return room rate times nights, plus extra charges, minus discount, or null if any input is null."""
    return (
        F.col("room_rate") * nights + F.col("extra_charges") - F.col("discount_amount")
    ).cast(TOTAL)
