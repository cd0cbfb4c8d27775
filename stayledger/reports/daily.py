"""Daily occupancy and revenue reports for a single date or a date range.

``rooms`` is the raw room master: every row counts as an available room, including duplicates.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.functions.clock import date_literal
from stayledger.functions.money import or_zero, percent, ratio, sum_or_zero
from stayledger.functions.stay import (
    OCCUPYING_STATUSES,
    arrives_on,
    checkin_date,
    checkout_date,
    in_house_on,
    took_place,
)
from stayledger.operators.calendar import explode_day_mask, explode_by_month, days
from stayledger.operators.enrich import with_last_day
from stayledger.schemas import TOTAL


def _kpi_ratio(dividend: str, divisor: str) -> str:
    """Build a SQL ratio that rounds halves toward positive infinity and returns 0 for a zero or null divisor."""
    quotient = f"try_divide(CAST({dividend} AS DECIMAL(20, 2)), {divisor})"
    return f"CAST(coalesce(floor({quotient} + 0.005, 2), 0) AS DECIMAL(20, 2))"


_KPI_COLUMNS = (
    "total_rooms_available",
    "rooms_occupied",
    f"{_kpi_ratio('100 * rooms_occupied', 'total_rooms_available')} AS occupancy_rate_pct",
    "total_revenue",
    "active_stays",
    "check_ins_today",
    f"{_kpi_ratio('total_revenue', 'rooms_occupied')} AS avg_revenue_per_room",
)


@dataclass(frozen=True)
class DailyKpis:
    """Single-row KPI report for a date. Defined once in SQL so that Python and SQL callers get the same results."""

    name: str
    revenue_of: str
    columns: tuple[str, ...]

    def on(self, stays: DataFrame, rooms: DataFrame, run_date: date) -> DataFrame:
        """Return the KPI row for ``run_date``."""
        statement = self._statement("{stays}", "{rooms}", ":run_date")
        return stays.sparkSession.sql(
            statement,
            args={"run_date": run_date},
            stays=with_last_day(stays),
            rooms=rooms,
        )

    def register(self, stays: DataFrame, rooms: DataFrame) -> None:
        """Make it a table function of the session, as in ``SELECT * FROM daily_kpis(DATE '2026-05-28')``."""
        stay_view = f"{self.name}_stays"
        room_view = f"{self.name}_rooms"
        with_last_day(stays).createOrReplaceTempView(stay_view)
        rooms.createOrReplaceTempView(room_view)
        stays.sparkSession.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {self.definition(stay_view, room_view)}"
        )

    def definition(self, stays: str, rooms: str) -> str:
        """Return the DDL that follows ``CREATE FUNCTION``, given SQL relations for the final table and room master."""
        return f"{self.name}(run_date DATE) RETURNS TABLE RETURN {self._statement(stays, rooms, 'run_date')}"

    def _statement(self, stays: str, rooms: str, run_date: str) -> str:
        day_start = f"CAST({run_date} AS TIMESTAMP_NTZ)"
        return f"""
            SELECT {", ".join(self.columns)}
            FROM (
                SELECT (SELECT count(*) FROM {rooms}) AS total_rooms_available,
                       count(DISTINCT if(in_house, room_id, NULL)) AS rooms_occupied,
                       coalesce(sum(if({self.revenue_of}, total_amount, NULL)), 0) AS total_revenue,
                       count_if(in_house) AS active_stays,
                       count_if(arriving) AS check_ins_today
                FROM (
                    SELECT room_id,
                           total_amount,
                           checkin_datetime >= {day_start} AS arriving,
                           status IN {OCCUPYING_STATUSES}
                               AND (checkout_datetime IS NULL OR checkout_datetime >= {day_start}) AS in_house
                    FROM {stays}
                    WHERE last_day >= {run_date} AND checkin_datetime < {day_start} + INTERVAL 1 DAY
                )
                WHERE arriving OR in_house
            )
        """


IN_HOUSE_KPIS = DailyKpis("daily_kpis", "in_house", _KPI_COLUMNS)
ARRIVAL_KPIS = DailyKpis(
    "daily_kpis_arrivals",
    "arriving",
    tuple(c for c in _KPI_COLUMNS if c != "active_stays"),
)


def with_json_record(kpis: DataFrame) -> DataFrame:
    """Add a ``record`` column with the row serialized as JSON, for callers that need a single value."""
    return kpis.withColumn("record", F.to_json(F.struct(*kpis.columns)))


def compute_kpis_by_day(
    stays: DataFrame, rooms: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute :data:`IN_HOUSE_KPIS` for each date in the inclusive range, in a single pass over the stays."""
    occupies_room = F.col("occupies")
    return (
        explode_day_mask(
            _compute_monthly_totals(
                _exclude_ended_before(stays, start_date), start_date, end_date
            )
        )
        .unionByName(
            days(stays.sparkSession, start_date, end_date), allowMissingColumns=True
        )
        .groupBy("day")
        .agg(
            F.count("room_id").alias("rooms_occupied"),
            sum_or_zero(F.when(occupies_room, F.col("revenue"))).alias("total_revenue"),
            or_zero(F.sum(F.when(occupies_room, F.col("stays")))).alias("active_stays"),
            or_zero(
                F.sum(F.when(F.col("arrival") == F.col("day"), F.col("stays")))
            ).alias("check_ins_today"),
        )
        .withColumn("total_rooms_available", rooms.select(F.count("*")).scalar())
        .selectExpr("day AS run_date", *_KPI_COLUMNS)
    )


def in_house_summary(stays: DataFrame, rooms: DataFrame, run_date: date) -> DataFrame:
    """Summarize occupancy and revenue for stays that are in house on ``run_date``."""
    return _summarize_occupancy(
        _exclude_ended_before(stays, run_date).filter(in_house_on(run_date)), rooms
    )


def arrivals_summary(stays: DataFrame, rooms: DataFrame, run_date: date) -> DataFrame:
    """Summarize occupancy and revenue for stays that check in on ``run_date``, regardless of status."""
    return _summarize_occupancy(
        _exclude_ended_before(stays, run_date).filter(arrives_on(run_date)), rooms
    )


def _compute_monthly_totals(
    stays: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Aggregate stays by month using two grouping sets, each with a ``day_mask``.

    Rows with a ``room_id`` hold the days that room is occupied, for distinct room counts. Rows with a ``span``
    hold the additive metrics (``stays`` and ``revenue``) for all stays that cover the same days.
    """
    has_valid_date_order = checkout_date().isNull() | (
        checkout_date() >= checkin_date()
    )
    flagged_stays = stays.withColumn("occupies", took_place() & has_valid_date_order)
    occupies_room = F.col("occupies")
    # A stay that occupies no room still counts as an arrival, so limit its range to the check-in date.
    stay_end_date = F.when(occupies_room, checkout_date()).otherwise(checkin_date())
    stay_months = explode_by_month(
        flagged_stays, checkin_date(), stay_end_date, start_date, end_date
    ).withColumns(
        {
            "room_id": F.when(occupies_room, F.col("room_id")),
            "span": F.col("day_mask"),
            "arrival": F.when(checkin_date() >= F.col("month_start"), checkin_date()),
        }
    )
    room_keys = ["month_start", "room_id"]
    span_keys = ["month_start", "span", "occupies", "arrival"]
    return stay_months.groupingSets([room_keys, span_keys], "room_id", *span_keys).agg(
        F.bit_or("day_mask").alias("day_mask"),
        F.count("*").alias("stays"),
        F.sum("total_amount").alias("revenue"),
    )


def _exclude_ended_before(stays: DataFrame, cutoff_date: date) -> DataFrame:
    return with_last_day(stays).filter(F.col("last_day") >= date_literal(cutoff_date))


def _summarize_occupancy(stays: DataFrame, rooms: DataFrame) -> DataFrame:
    available = F.col("available")
    occupied = F.col("occupied")
    revenue = F.col("revenue")
    return (
        stays.agg(
            F.count_distinct("room_id").alias("occupied"),
            sum_or_zero("total_amount").alias("revenue"),
        )
        .withColumn("available", rooms.select(F.count("*")).scalar())
        .select(
            available.alias("total_rooms_available"),
            occupied.alias("rooms_occupied_today"),
            percent(occupied, available, TOTAL).alias("occupancy_rate_pct"),
            revenue.alias("total_revenue_generated"),
            ratio(revenue, occupied, TOTAL).alias("avg_revenue_per_occupied_room"),
        )
    )
