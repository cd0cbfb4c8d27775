"""Performance reports for rooms and room types."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from stayledger.functions.clock import date_literal
from stayledger.functions.money import mean, or_zero, percent, ratio, total, sum_or_zero
from stayledger.functions.stay import calendar_nights, checkin_date, took_place
from stayledger.operators.calendar import explode_by_month, build_monthly_room_masks
from stayledger.operators.enrich import aggregate_by_room, room_details
from stayledger.operators.ordered import with_rank
from stayledger.runtime.scratch import materialize
from stayledger.schemas import AMOUNT, TOTAL


def room_type_performance(
    stays: DataFrame, rooms: DataFrame | None = None
) -> DataFrame:
    """Compute bookings, rooms used, revenue, mean rate and mean duration per room type, highest revenue first.

    The average daily rate is a simple mean over stays, not weighted by nights.
    """
    by_room = aggregate_by_room(
        stays,
        rooms,
        F.count("*").alias("bookings"),
        F.sum("total_amount").alias("revenue"),
        F.sum("room_rate").alias("rates"),
        F.count("room_rate").alias("rated"),
        F.sum("stay_duration_days").alias("days"),
        F.count("stay_duration_days").alias("timed"),
    )
    return (
        by_room.groupBy("room_type")
        .agg(
            F.sum("bookings").alias("total_bookings"),
            F.count("room_id").alias("rooms_used"),
            total("revenue").alias("total_revenue"),
            ratio(F.sum("rates"), F.sum("rated")).alias("adr_avg_daily_rate"),
            ratio(F.sum("days"), F.sum("timed")).alias("avg_stay_days"),
        )
        .orderBy(F.desc_nulls_last("total_revenue"), "room_type")
    )


def summarize_room_types_brief(
    stays: DataFrame, rooms: DataFrame | None = None
) -> DataFrame:
    """Return the post-load version of :func:`room_type_performance`, with null amounts replaced by 0."""
    return room_type_performance(stays, rooms).select(
        "room_type",
        "total_bookings",
        "rooms_used",
        or_zero("total_revenue").alias("revenue"),
        or_zero("adr_avg_daily_rate").cast(AMOUNT).alias("adr_avg_daily_rate"),
    )


def compute_monthly_occupancy(
    stays: DataFrame, rooms: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute occupied versus available room days per room type and month. Overlapping stays count once."""
    usage = build_monthly_room_masks(stays, start_date, end_date).select(
        "room_id", "month_start", F.bit_count("day_mask").alias("days")
    )
    available = F.sum("available")
    occupied = or_zero(F.sum("days"))
    return _group_by_type_and_month(usage, rooms, start_date, end_date).agg(
        available.alias("available_room_days"),
        occupied.alias("occupied_room_days"),
        percent(occupied, available).alias("occupancy_pct"),
    )


def compute_monthly_yield(
    stays: DataFrame,
    rooms: DataFrame,
    start_date: date,
    end_date: date,
    open_until: date,
) -> DataFrame:
    """Compute revenue per night sold (night-weighted ADR) and per available night (RevPAR) by room type and month.

    Each stay that took place earns its room rate per night. Stays with a null rate are excluded.
    """
    stays_with_rate = stays.filter(took_place() & F.col("room_rate").isNotNull())
    last_night = F.date_add(checkin_date(), calendar_nights(open_until) - 1)
    nights = F.bit_count("day_mask")
    sales = (
        explode_by_month(
            stays_with_rate, checkin_date(), last_night, start_date, end_date
        )
        .groupBy("room_id", "month_start")
        .agg(
            F.sum(nights).alias("nights"),
            F.sum(nights * F.col("room_rate")).alias("revenue"),
        )
    )
    available = F.sum("available")
    sold = or_zero(F.sum("nights"))
    revenue = sum_or_zero("revenue")
    return _group_by_type_and_month(sales, rooms, start_date, end_date).agg(
        available.alias("available_room_nights"),
        sold.alias("room_nights_sold"),
        revenue.alias("room_revenue"),
        ratio(revenue, sold, TOTAL).alias("revenue_per_night_sold"),
        ratio(revenue, available, TOTAL).alias("revenue_per_available_night"),
    )


def rank_rooms_by_revenue(stays: DataFrame, rooms: DataFrame) -> DataFrame:
    """Return metrics and revenue rank within room type for every room in the master, including unbooked rooms."""
    room_metrics = stays.groupBy("room_id").agg(
        F.count("*").alias("bookings"),
        total("total_amount").alias("revenue"),
        mean("room_rate").alias("adr_avg_daily_rate"),
    )
    all_rooms = (
        room_details(rooms)
        .join(room_metrics, "room_id", "left")
        .select(
            "room_id",
            "room_type",
            or_zero("bookings").alias("total_bookings"),
            or_zero("revenue").alias("total_revenue"),
            "adr_avg_daily_rate",
        )
    )
    return with_rank(
        materialize(all_rooms), "revenue_rank", "total_revenue", ["room_type"]
    )


def _group_by_type_and_month(
    usage: DataFrame, rooms: DataFrame, start_date: date, end_date: date
) -> GroupedData:
    """Group usage of rooms in the master by type and month, adding one row of ``available`` room days per group."""
    room_types = room_details(rooms).select("room_id", "room_type")
    inventory = explode_by_month(
        room_types.groupBy("room_type").count(),
        date_literal(start_date),
        date_literal(end_date),
        start_date,
        end_date,
    )
    capacity = inventory.select(
        "room_type",
        "month_start",
        (F.col("count") * F.bit_count("day_mask")).alias("available"),
    )
    combined = usage.join(room_types, "room_id").unionByName(
        capacity, allowMissingColumns=True
    )
    return combined.groupBy("room_type", "month_start")
