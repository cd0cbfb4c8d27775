"""Data quality checks that count and list issues without modifying the data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from stayledger.functions.money import or_zero
from stayledger.functions.stay import billed_nights, expected_total
from stayledger.operators.cleaning import is_invalid, with_missing_flags
from stayledger.operators.dedup import get_latest_stays
from stayledger.operators.enrich import with_charges, with_duration
from stayledger.operators.joins import skew_safe_join
from stayledger.schemas import LONG, TEXT, TOTAL, build_schema

# Display names of the six standard checks.
MISSING_GUESTS = "MISSING GUEST IDs"
MISSING_ROOMS = "MISSING ROOM IDs"
NULL_CHECKINS = "NULL CHECKIN DATES"
BAD_SEQUENCE = "BAD DATE SEQUENCE"
NEGATIVE_TOTALS = "NEGATIVE TOTAL AMOUNT"
OPEN_STAYS = "ACTIVE STAYS (NO CHECKOUT)"

BILLING_TOLERANCE = 1

CHECK_RESULT_SCHEMA = build_schema(
    check_name=TEXT, issue_count=LONG, distinct_keys=LONG, passed=BooleanType()
)


def _get_check_conditions() -> dict[str, Column]:
    return {
        MISSING_GUESTS: F.col("missing_guest"),
        MISSING_ROOMS: F.col("missing_room"),
        NULL_CHECKINS: F.col("checkin_datetime").isNull(),
        BAD_SEQUENCE: F.col("checkout_datetime") < F.col("checkin_datetime"),
        NEGATIVE_TOTALS: F.col("total_amount") < 0,
        OPEN_STAYS: F.col("checkout_datetime").isNull(),
    }


def compute_quality_metrics(
    flagged_stays: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Run the six checks in one pass over raw stays flagged by ``with_missing_flags``.

    Returns one row overall, or one per ``by`` group, with ``rows_seen``, ``faulty_rows`` (rows dropped by cleaning)
    and ``checks``, an array of :data:`CHECK_RESULT_SCHEMA`. The open stays check is informational and always passes.
    """
    checks = _get_check_conditions()
    # Wrap ids in a struct so that null counts as a distinct key. Rows with known ids collapse into one group.
    orphan_keys = {
        MISSING_GUESTS: F.when(F.col("missing_guest"), F.struct("guest_id")),
        MISSING_ROOMS: F.when(F.col("missing_room"), F.struct("room_id")),
    }
    partial_counts = flagged_stays.groupBy(
        *by,
        "missing_guest",
        "missing_room",
        F.when(F.col("missing_guest"), F.col("guest_id")).alias("guest_id"),
        F.when(F.col("missing_room"), F.col("room_id")).alias("room_id"),
    ).agg(
        F.count("*").alias("rows_seen"),
        F.count_if(is_invalid()).alias("faulty_rows"),
        F.array(*map(F.count_if, checks.values())).alias("issues"),
    )

    def build_check_result(index: int, name: str) -> Column:
        issue_count = or_zero(F.sum(F.col("issues")[index]))
        distinct_keys = (
            F.count_distinct(orphan_keys[name]) if name in orphan_keys else F.lit(None)
        )
        return F.struct(
            F.lit(name),
            issue_count,
            distinct_keys,
            (issue_count == 0) | F.lit(name == OPEN_STAYS),
        ).cast(CHECK_RESULT_SCHEMA)

    return partial_counts.groupBy(*by).agg(
        or_zero(F.sum("rows_seen")).alias("rows_seen"),
        or_zero(F.sum("faulty_rows")).alias("faulty_rows"),
        F.array(
            *(build_check_result(index, name) for index, name in enumerate(checks))
        ).alias("checks"),
    )


def build_quality_report(
    raw_stays: DataFrame, guests: DataFrame, rooms: DataFrame
) -> DataFrame:
    """Run the six standard checks and return one row per check."""
    return compute_quality_metrics(with_missing_flags(raw_stays, guests, rooms)).select(
        F.inline("checks")
    )


def find_missing_keys(raw_stays: DataFrame, master: DataFrame, key: str) -> DataFrame:
    """Find the values of ``key``, including null, that appear in ``raw_stays`` but have no match in ``master``."""
    orphans = skew_safe_join(
        raw_stays.select(key, "stay_id"),
        master.select(key).distinct(),
        [key],
        "left_anti",
        origin=raw_stays,
    )
    return _count_orphans(orphans, key)


def unknown_ids(quarantined: DataFrame) -> DataFrame:
    """Report missing guest and room ids like :func:`find_missing_keys`, using the quarantined rows' ``reasons``."""
    missing_guests = _count_orphans(
        quarantined.filter(F.col("reasons").contains("missing_guest")), "guest_id"
    )
    return missing_guests.unionByName(
        _count_orphans(
            quarantined.filter(F.col("reasons").contains("missing_room")), "room_id"
        )
    )


def _count_orphans(orphans: DataFrame, key: str) -> DataFrame:
    counts = orphans.groupBy(key).agg(
        F.count("*").alias("stay_rows"), F.count_distinct("stay_id").alias("stays")
    )
    return counts.select(
        F.lit(key).alias("key_name"),
        F.col(key).alias("missing_id"),
        "stay_rows",
        "stays",
    )


def has_billing_mismatch() -> Column:
    """Check whether billed and recomputed totals differ by more than the tolerance. Requires ``stay_duration_days``."""
    recomputed = expected_total(billed_nights(F.col("stay_duration_days")))
    return F.abs(F.col("total_amount") - recomputed) > BILLING_TOLERANCE


def total_discrepancies(stays: DataFrame) -> DataFrame:
    """Return billing mismatches with both totals and their ``difference``. Requires ``stay_duration_days``."""
    difference = (
        (F.col("total_amount") - F.col("calc_total_amount"))
        .cast(TOTAL)
        .alias("difference")
    )
    mismatches = with_charges(stays.filter(has_billing_mismatch()))
    return mismatches.select(
        "stay_id", "billed_nights", "total_amount", "calc_total_amount", difference
    )


def open_stays(raw_stays: DataFrame, as_of: datetime) -> DataFrame:
    """Return stays whose latest record has no checkout, with elapsed hours. Long ones suggest a missed checkout."""
    still_open = with_duration(
        get_latest_stays(raw_stays).filter(F.col("checkout_datetime").isNull()), as_of
    )
    hours = F.col("stay_duration_hours").alias("hours_so_far")
    return still_open.select(
        "stay_id", "guest_id", "room_id", "status", "checkin_datetime", hours
    )
