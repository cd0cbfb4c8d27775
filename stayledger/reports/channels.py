"""Booking channel and payment reports. Percentages use windows over aggregated rows, never individual stays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayledger.functions.money import mean, percent, total, sum_or_zero
from stayledger.functions.stay import checkin_month, has_checkin
from stayledger.functions.text import UNKNOWN, normalize_code, null_if_empty
from stayledger.schemas import TOTAL

# Booking sources classified as online by default.
ONLINE_SOURCES = ("Online", "OTA", "Mobile App")


def summarize_booking_sources(stays: DataFrame) -> DataFrame:
    """Return bookings, revenue and share of bookings per booking source, sorted by bookings descending."""
    return (
        stays.groupBy("booking_source")
        .agg(
            F.count("*").alias("total_bookings"),
            total("total_amount").alias("total_revenue"),
        )
        .withColumn("booking_pct", _percent_of_total("total_bookings"))
        .orderBy(F.desc("total_bookings"), F.asc_nulls_last("booking_source"))
    )


def summarize_payment_modes(stays: DataFrame) -> DataFrame:
    """Return transaction count, amount collected and average value per payment mode, sorted by amount descending."""
    return (
        stays.groupBy("payment_mode")
        .agg(
            F.count("*").alias("total_transactions"),
            total("total_amount").alias("total_amount_collected"),
            mean("total_amount").alias("avg_transaction_value"),
        )
        .orderBy(
            F.desc_nulls_last("total_amount_collected"),
            F.asc_nulls_last("payment_mode"),
        )
    )


def compare_online_offline(
    stays: DataFrame, online_sources: Sequence[str] = ONLINE_SOURCES
) -> DataFrame:
    """Compare online and offline bookings per check-in month. Source matching ignores case and padding."""
    source = null_if_empty(normalize_code("booking_source"))
    is_online = source.isin(*(normalize_code(F.lit(name)) for name in online_sources))
    channel = (
        F.when(source.isNull(), UNKNOWN).when(is_online, "Online").otherwise("Offline")
    )
    return (
        stays.filter(has_checkin())
        .groupBy(checkin_month().alias("month_start"), channel.alias("channel"))
        .agg(
            F.count("*").alias("total_bookings"),
            sum_or_zero("total_amount").alias("total_revenue"),
        )
        .withColumn("booking_pct", _percent_of_total("total_bookings", "month_start"))
    )


def compute_payment_trends(stays: DataFrame) -> DataFrame:
    """Return volume, share and month-over-month amount change per payment mode and check-in month."""
    month_window = Window.partitionBy("payment_mode").orderBy("month_start")
    amount = F.col("total_amount_collected")
    is_consecutive_month = F.lag("month_start").over(month_window) == F.add_months(
        "month_start", -1
    )
    return (
        stays.filter(has_checkin())
        .groupBy(checkin_month().alias("month_start"), "payment_mode")
        .agg(
            F.count("*").alias("total_transactions"),
            sum_or_zero("total_amount").alias("total_amount_collected"),
        )
        .withColumn(
            "transaction_pct", _percent_of_total("total_transactions", "month_start")
        )
        .withColumn(
            "amount_change",
            F.when(
                is_consecutive_month, amount - F.lag(amount).over(month_window)
            ).cast(TOTAL),
        )
    )


def _percent_of_total(count_column: str, *partition_columns: str) -> Column:
    return percent(
        F.col(count_column),
        F.sum(count_column).over(Window.partitionBy(*partition_columns)),
    )
