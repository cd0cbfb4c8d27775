"""Finance reports: nightly earned revenue, subtotals, post-merge restatements and booking pace."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayledger.functions.clock import date_literal, integer_divide
from stayledger.functions.money import or_zero, sum_or_zero
from stayledger.functions.stay import (
    calendar_nights,
    checkin_date,
    checkin_month,
    has_checkin,
    is_cancelled_or_no_show,
    took_place,
)
from stayledger.operators.calendar import explode_day_mask, explode_by_month, days
from stayledger.operators.dedup import get_latest_records
from stayledger.operators.enrich import aggregate_by_room
from stayledger.runtime.scratch import materialize
from stayledger.schemas import DATE, INT, LONG, TOTAL


def compute_nightly_revenue(
    stays: DataFrame, start_date: date, end_date: date, open_until: date
) -> DataFrame:
    """Allocate each stay's total evenly across its nights and sum per night, so revenue is not double-counted.

    Open stays run up to ``open_until``, and zero-night stays are recognized on their check-in date. Remainder
    cents are allocated to the first night.
    """
    nights, cents = F.col("nights"), F.col("cents")
    billed_stays = stays.filter(
        took_place() & F.col("total_amount").isNotNull()
    ).select(
        checkin_date().alias("arrival"),
        calendar_nights(open_until).alias("nights"),
        (F.col("total_amount") * 100).cast(LONG).alias("cents"),
    )
    arrival = F.col("arrival")
    span_totals = (
        explode_by_month(
            billed_stays, arrival, F.date_add(arrival, nights - 1), start_date, end_date
        )
        .groupBy(
            "month_start",
            "day_mask",
            F.when(arrival >= F.col("month_start"), arrival).alias("first_night"),
        )
        .agg(
            F.count("*").alias("stays"),
            F.sum(integer_divide(cents, nights)).alias("nightly_cents"),
            F.sum(cents % nights).alias("odd_cents"),
        )
    )
    earned_cents = F.col("nightly_cents") + or_zero(
        F.when(F.col("day") == F.col("first_night"), F.col("odd_cents"))
    )
    return (
        explode_day_mask(span_totals)
        .unionByName(
            days(stays.sparkSession, start_date, end_date), allowMissingColumns=True
        )
        .groupBy(F.col("day").alias("night_date"))
        .agg(
            or_zero(F.sum("stays")).alias("stay_nights"),
            (or_zero(F.sum(earned_cents)).cast("decimal(20,0)") / 100)
            .cast(TOTAL)
            .alias("earned_revenue"),
        )
    )


def compute_subtotals(stays: DataFrame, rooms: DataFrame | None = None) -> DataFrame:
    """Compute a cube of bookings, distinct rooms and revenue by room type, booking source and payment mode.

    ``total_level`` is the grouping id: it adds 4, 2 and 1 respectively for each rolled-up dimension, which
    distinguishes subtotals from real nulls.

    Each room has one type, so distinct room counts are additive across types. Counting each room only in its first
    row makes them additive across sources and modes too. The cube can therefore run on a small pre-aggregated
    table instead of expanding every stay.
    """
    dimensions = ("booking_source", "payment_mode")
    metrics = [F.count("*").alias("bookings"), F.sum("total_amount").alias("revenue")]

    def dedupe_room_id(*keys: str) -> Column:
        return F.when(
            F.row_number().over(
                Window.partitionBy("room_id", *keys).orderBy(*dimensions)
            )
            == 1,
            F.col("room_id"),
        )

    # Indexed by the two low bits of ``total_level`` (booking source and payment mode).
    room_ids = [
        F.col("room_id"),
        dedupe_room_id("booking_source"),
        dedupe_room_id("payment_mode"),
        dedupe_room_id(),
    ]
    room_cols = [f"rooms_{level}" for level in range(len(room_ids))]
    base_totals = (
        aggregate_by_room(stays, rooms, *metrics, by=dimensions)
        .repartition("room_id")
        .withColumns(dict(zip(room_cols, room_ids)))
        .groupBy("room_type", *dimensions)
        .agg(
            *(F.sum(name).alias(name) for name in ("bookings", "revenue")),
            *(F.count(n).alias(n) for n in room_cols),
        )
    )
    level = F.grouping_id().cast(INT)
    cube = base_totals.cube("room_type", *dimensions).agg(
        F.sum("bookings").alias("total_bookings"),
        F.array(*map(F.sum, room_cols))[level % len(room_cols)].alias("rooms_used"),
        sum_or_zero("revenue").alias("total_revenue"),
        level.alias("total_level"),
    )
    return cube.select("total_level", *cube.columns[:-1])


def compute_restatement(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Compare the count and revenue of stays that took place per check-in month, before and after merging ``batch``."""

    def select_as_struct(stays: DataFrame, alias: str) -> DataFrame:
        month = F.when(took_place() & has_checkin(), checkin_month()).alias(
            "month_start"
        )
        return stays.select("stay_id", F.struct(month, "total_amount").alias(alias))

    def build_metrics(side: int) -> tuple[Column, Column]:
        matches_side = F.col("side") == side
        return F.count_if(matches_side), sum_or_zero(
            F.when(matches_side, F.col("total_amount"))
        )

    (stays_before, revenue_before), (stays_after, revenue_after) = build_metrics(
        0
    ), build_metrics(1)
    return (
        select_as_struct(existing, "old")
        .join(select_as_struct(batch, "new"), "stay_id", "full")
        .select(
            F.posexplode(F.array("old", F.coalesce("new", "old"))).alias("side", "stay")
        )
        .select("side", "stay.*")
        .filter(F.col("month_start").isNotNull())
        .groupBy("month_start")
        .agg(
            stays_before.alias("stays_before"),
            stays_after.alias("stays_after"),
            revenue_before.alias("revenue_before"),
            revenue_after.alias("revenue_after"),
            (revenue_after - revenue_before).cast(TOTAL).alias("revenue_change"),
        )
    )


def compute_booking_pace(raw_stays: DataFrame) -> DataFrame:
    """Compute bookings and revenue on hand per arrival month, as of each month end in the ``last_updated`` range.

    ``raw_stays`` holds every exported version of each stay; undated versions are treated as the oldest. A booking
    is on hand unless it is cancelled or a no-show. Each version adds a delta to its arrival month that is reversed
    when the version is superseded, which avoids building full snapshots.
    """
    date_bounds = raw_stays.agg(F.min("last_updated"), F.max("last_updated")).first()
    start_month, end_month = (
        F.trunc(date_literal(day), "month") if day else F.lit(None).cast(DATE)
        for day in date_bounds
    )
    versions = raw_stays.dropna(subset="stay_id").withColumn(
        "since", F.last_day(F.coalesce("last_updated", start_month))
    )
    sign = 1 - 2 * F.col("withdraws")
    deltas = materialize(
        get_latest_records(
            versions, ["stay_id", "since"], ["last_updated", "record_no"]
        )
        .withColumn(
            "until",
            F.lead("since").over(Window.partitionBy("stay_id").orderBy("since")),
        )
        .filter(has_checkin() & ~is_cancelled_or_no_show().eqNullSafe(True))
        .select(
            "*", F.posexplode(F.array("since", "until")).alias("withdraws", "as_of")
        )
        .groupBy(checkin_month().alias("arrival_month"), "as_of")
        .agg(
            F.sum(sign).alias("bookings"),
            F.sum(sign * F.col("total_amount")).alias("revenue"),
        )
    )
    month_ends = F.transform(
        F.sequence(start_month, end_month, F.expr("INTERVAL 1 MONTH")),
        lambda month: F.last_day(month),
    )
    date_spine = (
        deltas.select("arrival_month")
        .distinct()
        .withColumn("as_of", F.explode(month_ends))
    )
    bookings = or_zero("bookings")
    revenue = or_zero("revenue").cast(TOTAL)
    cumulative_window = Window.partitionBy("arrival_month").orderBy("as_of")
    return date_spine.join(deltas, ["arrival_month", "as_of"], "left").select(
        "arrival_month",
        "as_of",
        F.sum(bookings).over(cumulative_window).alias("bookings_on_hand"),
        F.sum(revenue).over(cumulative_window).cast(TOTAL).alias("revenue_on_hand"),
        bookings.alias("bookings_picked_up"),
        revenue.alias("revenue_picked_up"),
    )
