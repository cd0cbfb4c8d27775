"""Room usage checks: over-occupancy, double bookings, idle time and housekeeping status."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.functions.clock import (
    SECONDS_PER_HOUR,
    seconds_to_units,
    seconds_between,
)
from stayledger.functions.money import or_zero, percent, ratio
from stayledger.functions.stay import checkin_date, is_checked_in, stay_end, took_place
from stayledger.functions.text import normalize_code
from stayledger.operators.dedup import get_latest_rooms, get_latest_stays
from stayledger.operators.enrich import aggregate_by_room
from stayledger.operators.joins import skew_safe_join
from stayledger.operators.ordered import with_preceding_max
from stayledger.schemas import DATE, LONG


def find_over_occupancy(raw_stays: DataFrame, rooms: DataFrame) -> DataFrame:
    """Find stays that took place with more guests than the room's current ``max_occupancy``."""
    capacities = get_latest_rooms(rooms).select("room_id", "max_occupancy")
    excess = F.col("number_of_guests").cast(LONG) - F.col("max_occupancy")
    return (
        skew_safe_join(
            get_latest_stays(raw_stays).filter(took_place()),
            capacities,
            ["room_id"],
            "inner",
            origin=raw_stays,
        )
        .filter(excess > 0)
        .select(
            "stay_id",
            "room_id",
            "number_of_guests",
            "max_occupancy",
            excess.alias("excess_guests"),
        )
    )


def find_double_bookings(raw_stays: DataFrame, as_of: datetime) -> DataFrame:
    """Find stays that start while their room is occupied, each with the overlapping earlier stay that ends last."""
    return _get_stays_with_prior_end(raw_stays, as_of).filter(
        F.col("checkin_datetime") < F.col("taken_until")
    )


def summarize_idle_gaps(
    raw_stays: DataFrame, rooms: DataFrame, as_of: datetime
) -> DataFrame:
    """Summarize idle time between stays and the same-day turnover rate by room type."""
    gap_seconds = seconds_between(F.col("taken_until"), F.col("checkin_datetime"))
    by_room = aggregate_by_room(
        _get_stays_with_prior_end(raw_stays, as_of).filter(
            F.col("checkin_datetime") >= F.col("taken_until")
        ),
        rooms,
        F.count("*").alias("turnovers"),
        F.count_if(F.col("taken_until").cast(DATE) == checkin_date()).alias("same_day"),
        F.sum(gap_seconds).alias("idle"),
        F.max(gap_seconds).alias("longest"),
    )
    return by_room.groupBy("room_type").agg(
        F.sum("turnovers").alias("turnovers"),
        percent(F.sum("same_day"), F.sum("turnovers")).alias("same_day_pct"),
        ratio(F.sum("idle"), F.sum("turnovers") * SECONDS_PER_HOUR).alias(
            "avg_idle_hours"
        ),
        seconds_to_units(F.max("longest"), SECONDS_PER_HOUR).alias(
            "longest_idle_hours"
        ),
    )


def find_status_discrepancies(raw_stays: DataFrame, rooms: DataFrame) -> DataFrame:
    """Find rooms that housekeeping marks as occupied but have no checked-in stay, or vice versa.

    Rooms with a null status are skipped.
    """
    checked_in = (
        get_latest_stays(raw_stays)
        .filter(is_checked_in())
        .groupBy("room_id")
        .agg(F.count("*").alias("stays"))
    )
    has_guests = F.col("stays").isNotNull()
    return (
        get_latest_rooms(rooms)
        .join(checked_in, "room_id", "left")
        .filter((normalize_code("room_status") == "occupied") != has_guests)
        .select(
            "room_id",
            "room_status",
            or_zero("stays").alias("open_stays"),
            F.when(has_guests, "guest_in_unoccupied_room")
            .otherwise("occupied_without_guest")
            .alias("discrepancy"),
        )
    )


def _get_stays_with_prior_end(raw_stays: DataFrame, as_of: datetime) -> DataFrame:
    """Return each stay that took place, with the end time and id of the room's earlier stay that ends last.

    Uses a running maximum of end times to avoid a pairwise self-join.
    """
    intervals = (
        get_latest_stays(raw_stays)
        .filter(
            took_place()
            & F.col("room_id").isNotNull()
            & (F.col("checkin_datetime") < stay_end(as_of))
        )
        .select(
            "stay_id", "room_id", "checkin_datetime", stay_end(as_of).alias("ends_at")
        )
    )
    end_and_id = F.struct(
        F.col("ends_at").alias("taken_until"),
        F.col("stay_id").alias("blocking_stay_id"),
    )
    with_prior_end = with_preceding_max(
        intervals,
        "holder",
        end_and_id,
        "room_id",
        ["checkin_datetime", "stay_id"],
        origin=raw_stays,
    )
    return with_prior_end.select("stay_id", "room_id", "checkin_datetime", "holder.*")
