"""Occupancy, room, channel and revenue reports computed directly from the full export.

Reports include every stay, as after a bulk reload. Those described as "clean" first drop invalid rows, as the
main load does.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from stayledger.operators import room_use
from stayledger.operators.cleaning import clean
from stayledger.operators.dedup import get_latest_stays
from stayledger.operators.enrich import build_enriched_stays, with_duration
from stayledger.plans.tables import GUEST_STAY
from stayledger.queries.defaults import RUN_DATE, RUN_TIME, YEAR_END, YEAR_START
from stayledger.reports import channels, daily, durations, revenue, rooms
from stayledger.runtime.scratch import create_scratch_folder
from stayledger.sources.exports import Exports

log = logging.getLogger(__name__)


def daily_kpis(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output_folder: str | None = None,
) -> DataFrame:
    """Return the KPI record for ``run_date``, with revenue from in-house stays.

    Also writes it as JSON to a new folder and registers ``daily_kpis(date)`` as a SQL function in this session.
    """
    exports = Exports(spark, data_dir)
    return _export_kpi_record(
        daily.IN_HOUSE_KPIS,
        get_latest_stays(exports.stays),
        exports.rooms,
        run_date,
        output_folder,
    )


def daily_kpis_arrivals(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output_folder: str | None = None,
) -> DataFrame:
    """Return the daily KPI record for clean stays, with revenue from arrivals. Published as in :func:`daily_kpis`."""
    exports = Exports(spark, data_dir)
    return _export_kpi_record(
        daily.ARRIVAL_KPIS,
        _clean_stays(exports),
        exports.rooms,
        run_date,
        output_folder,
    )


def daily_kpis_range(
    spark: SparkSession,
    data_dir: str,
    start_date: date = YEAR_START,
    end_date: date = YEAR_END,
) -> DataFrame:
    """Return the in-house KPI record for each day in the date range."""
    exports = Exports(spark, data_dir)
    return daily.compute_kpis_by_day(
        get_latest_stays(exports.stays), exports.rooms, start_date, end_date
    )


def daily_summary_in_house(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Summarize occupancy and revenue for in-house stays on ``run_date``."""
    exports = Exports(spark, data_dir)
    return daily.in_house_summary(
        get_latest_stays(exports.stays), exports.rooms, run_date
    )


def daily_summary_arrivals(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Summarize rooms and revenue for clean stays arriving on ``run_date``."""
    exports = Exports(spark, data_dir)
    return daily.arrivals_summary(_clean_stays(exports), exports.rooms, run_date)


def room_type_performance(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return bookings, rooms used, revenue, average rate and average stay duration per room type."""
    exports = Exports(spark, data_dir)
    return rooms.room_type_performance(
        with_duration(get_latest_stays(exports.stays), as_of), exports.rooms
    )


def room_type_performance_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bookings, rooms used, revenue and average rate per room type for clean stays."""
    exports = Exports(spark, data_dir)
    return rooms.summarize_room_types_brief(
        with_duration(_clean_stays(exports), RUN_TIME), exports.rooms
    )


def room_type_monthly_occupancy(
    spark: SparkSession,
    data_dir: str,
    start_date: date = YEAR_START,
    end_date: date = YEAR_END,
) -> DataFrame:
    """Return each room type's monthly occupancy relative to its own room inventory."""
    exports = Exports(spark, data_dir)
    return rooms.compute_monthly_occupancy(
        get_latest_stays(exports.stays), exports.rooms, start_date, end_date
    )


def room_type_monthly_yield(
    spark: SparkSession,
    data_dir: str,
    start_date: date = YEAR_START,
    end_date: date = YEAR_END,
    as_of: date = RUN_DATE,
) -> DataFrame:
    """Return each room type's monthly revenue per room night sold and per available room night."""
    exports = Exports(spark, data_dir)
    return rooms.compute_monthly_yield(
        get_latest_stays(exports.stays), exports.rooms, start_date, end_date, as_of
    )


def room_idle_gaps(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Summarize idle time between stays per room type."""
    exports = Exports(spark, data_dir)
    return room_use.summarize_idle_gaps(exports.stays, exports.rooms, as_of)


def room_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each room's bookings, revenue and revenue rank within its room type."""
    exports = Exports(spark, data_dir)
    return rooms.rank_rooms_by_revenue(get_latest_stays(exports.stays), exports.rooms)


def revenue_by_room_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the enriched stays as the temp view ``guest_stay`` and query it for revenue per room type."""
    exports = Exports(spark, data_dir)
    build_enriched_stays(
        exports.stays, exports.guests, exports.rooms, RUN_TIME
    ).createOrReplaceTempView(GUEST_STAY.name)
    return spark.sql(
        f"SELECT room_type, sum(total_amount) AS revenue FROM {GUEST_STAY.name} GROUP BY room_type"
    )


def stay_duration_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return average, minimum, maximum and total stay duration, with counts of short, medium and long stays."""
    return durations.summarize_durations(
        with_duration(get_latest_stays(Exports(spark, data_dir).stays), as_of)
    )


def stay_duration_summary_clean(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return average, minimum, maximum and total duration of clean stays."""
    return durations.summarize_durations_brief(
        with_duration(_clean_stays(Exports(spark, data_dir)), as_of)
    )


def long_stay_analysis(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Summarize the contribution of stays longer than a week, per room type."""
    exports = Exports(spark, data_dir)
    return durations.long_stays(
        with_duration(get_latest_stays(exports.stays), as_of), exports.rooms
    )


def booking_source_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bookings, revenue and share of bookings per booking source."""
    return channels.summarize_booking_sources(
        get_latest_stays(Exports(spark, data_dir).stays)
    )


def online_offline_bookings(
    spark: SparkSession,
    data_dir: str,
    online_sources: Sequence[str] = channels.ONLINE_SOURCES,
) -> DataFrame:
    """Compare online and offline bookings by month."""
    return channels.compare_online_offline(
        get_latest_stays(Exports(spark, data_dir).stays), online_sources
    )


def payment_mode_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction count, total amount and average transaction value per payment mode."""
    return channels.summarize_payment_modes(
        get_latest_stays(Exports(spark, data_dir).stays)
    )


def payment_trends_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment mode's monthly volume, share and month-over-month change."""
    return channels.compute_payment_trends(
        get_latest_stays(Exports(spark, data_dir).stays)
    )


def nightly_earned_revenue(
    spark: SparkSession,
    data_dir: str,
    start_date: date = YEAR_START,
    end_date: date = YEAR_END,
    as_of: date = RUN_DATE,
) -> DataFrame:
    """Return revenue per night, prorating each stay's total across its nights."""
    return revenue.compute_nightly_revenue(
        get_latest_stays(Exports(spark, data_dir).stays), start_date, end_date, as_of
    )


def revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bookings and revenue by room type, booking source and payment mode, with all subtotals."""
    exports = Exports(spark, data_dir)
    return revenue.compute_subtotals(get_latest_stays(exports.stays), exports.rooms)


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the full export's monthly figures before and after merging the nightly exports."""
    exports = Exports(spark, data_dir)
    return revenue.compute_restatement(
        get_latest_stays(exports.stays), get_latest_stays(exports.updates)
    )


def booking_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative bookings and revenue per arrival month as of each month end."""
    return revenue.compute_booking_pace(Exports(spark, data_dir).stays)


def _clean_stays(exports: Exports) -> DataFrame:
    return get_latest_stays(clean(exports.stays, exports.guests, exports.rooms))


def _export_kpi_record(
    kpis: daily.DailyKpis,
    stays: DataFrame,
    room_master: DataFrame,
    run_date: date,
    output_folder: str | None,
) -> DataFrame:
    spark = stays.sparkSession
    output_folder = (
        output_folder or f"{create_scratch_folder(spark, kpis.name)}/{run_date}"
    )
    kpis.register(stays, room_master)
    kpi_record = kpis.on(stays, room_master, run_date)
    kpi_record.write.json(output_folder)
    log.info("wrote the %s record of %s to %s", kpis.name, run_date, output_folder)
    return spark.read.schema(kpi_record.schema).json(output_folder)
