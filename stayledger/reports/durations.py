"""Length-of-stay reports. Stays without a positive ``stay_duration_days`` are excluded as data errors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.functions.money import mean, or_zero, percent, sum_or_zero
from stayledger.functions.stay import billed_nights
from stayledger.operators.enrich import aggregate_by_room

LONG_STAY_DAYS = 7


def summarize_durations(stays: DataFrame) -> DataFrame:
    """Compute the mean, min and max duration, total nights, and counts of short, medium and long stays.

    The buckets are up to 1 day, 2 to 7 days and over 7 days. Stays between 1 and 2 days fall into no bucket.
    """
    duration_days = F.col("stay_duration_days")
    return stays.filter(duration_days > 0).agg(
        mean(duration_days).alias("avg_length_of_stay_days"),
        F.min(duration_days).alias("min_stay_duration_days"),
        F.max(duration_days).alias("max_stay_duration_days"),
        F.sum(billed_nights(duration_days)).alias("total_guest_nights"),
        F.count_if(duration_days <= 1).alias("short_stays_1day"),
        F.count_if(duration_days.between(2, LONG_STAY_DAYS)).alias("mid_stays_2_7days"),
        F.count_if(duration_days > LONG_STAY_DAYS).alias("long_stays_over_7days"),
    )


def summarize_durations_brief(stays: DataFrame) -> DataFrame:
    """Return the post-load version of :func:`summarize_durations`, without the bucket counts."""
    return summarize_durations(stays).drop(
        "short_stays_1day", "mid_stays_2_7days", "long_stays_over_7days"
    )


def long_stays(stays: DataFrame, rooms: DataFrame | None = None) -> DataFrame:
    """Compute the percentage, nights and revenue of stays longer than a week, per room type."""
    duration_days = F.col("stay_duration_days")
    is_long = duration_days > LONG_STAY_DAYS
    by_room = aggregate_by_room(
        stays.filter(duration_days > 0),
        rooms,
        F.count("*").alias("stays"),
        F.count_if(is_long).alias("long_stays"),
        F.sum(F.when(is_long, billed_nights(duration_days))).alias("nights"),
        F.sum(F.when(is_long, F.col("total_amount"))).alias("revenue"),
    )
    return by_room.groupBy("room_type").agg(
        F.sum("stays").alias("stays"),
        F.sum("long_stays").alias("long_stays"),
        percent(F.sum("long_stays"), F.sum("stays")).alias("long_stay_pct"),
        or_zero(F.sum("nights")).alias("long_nights"),
        sum_or_zero("revenue").alias("long_revenue"),
    )
