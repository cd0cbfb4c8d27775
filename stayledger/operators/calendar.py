"""Represent the days covered by stays as monthly bitmasks, avoiding one row per stay and day.

Each stay becomes one row per month it overlaps, with one bit per covered day. Bitmasks support partial
aggregation, which keeps multi-year stays and heavily skewed rooms cheap. They are only exploded into days
after aggregation.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.functions.clock import date_literal
from stayledger.functions.stay import checkin_date, checkout_date, took_place
from stayledger.schemas import INT, LONG


def days(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Return one row per ``day`` from ``start_date`` to ``end_date``, inclusive."""
    return spark.range(1, numPartitions=1).select(
        explode_date_range(start_date, end_date).alias("day")
    )


def explode_date_range(start_date: date, end_date: date) -> Column:
    """Return a generator column of the dates from ``start_date`` to ``end_date``, inclusive."""
    if end_date < start_date:
        raise ValueError(
            f"the period ends on {end_date}, before it begins on {start_date}"
        )
    return F.explode(F.sequence(date_literal(start_date), date_literal(end_date)))


def explode_by_month(
    df: DataFrame, start_col: Column, end_col: Column, start_date: date, end_date: date
) -> DataFrame:
    """Explode each row into one row per month it overlaps, adding ``month_start`` and a ``day_mask`` of covered days.

    Each row covers ``start_col`` to ``end_col``, inclusive, clipped to the period from ``start_date`` to ``end_date``.
    A null ``end_col`` is open-ended. Rows with a null ``start_col`` or no overlap with the period are dropped.
    """
    clipped_start = F.col("_begin")
    clipped_end = F.col("_finish")
    month_start = F.col("month_start")
    clipped_df = df.filter(start_col.isNotNull()).withColumns(
        {
            "_begin": F.greatest(start_col, date_literal(start_date)),
            "_finish": F.least(end_col, date_literal(end_date)),
        }
    )
    max_month_offset = (
        (F.year(clipped_end) - F.year(clipped_start)) * 12
        + F.month(clipped_end)
        - F.month(clipped_start)
    )
    low_bit = F.greatest(F.datediff(clipped_start, month_start), F.lit(0))
    high_bit = F.datediff(F.least(clipped_end, F.last_day(month_start)), month_start)
    return (
        clipped_df.filter(clipped_start <= clipped_end)
        .withColumn("_month", F.explode(F.sequence(F.lit(0), max_month_offset)))
        .withColumn(
            "month_start",
            F.add_months(F.trunc(clipped_start, "month"), F.col("_month")),
        )
        .withColumn("day_mask", _bit(high_bit + 1) - _bit(low_bit))
        .drop("_begin", "_finish", "_month")
    )


def explode_day_mask(monthly_df: DataFrame) -> DataFrame:
    """Explode each row into one row per ``day`` set in its ``day_mask``."""
    return (
        monthly_df.withColumn("_bit", F.explode(F.sequence(F.lit(0), F.lit(30))))
        .filter(F.getbit("day_mask", "_bit") == 1)
        .withColumn("day", F.date_add("month_start", F.col("_bit")))
        .drop("_bit")
    )


def build_monthly_room_masks(
    stays: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Build a ``day_mask`` of occupied days for each ``room_id`` and ``month_start``."""
    room_stays = stays.filter(took_place() & F.col("room_id").isNotNull())
    monthly_df = explode_by_month(
        room_stays, checkin_date(), checkout_date(), start_date, end_date
    )
    return monthly_df.groupBy("room_id", "month_start").agg(
        F.bit_or("day_mask").alias("day_mask")
    )


def _bit(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast(LONG), position.cast(INT))
