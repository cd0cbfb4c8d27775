"""Build the reports for a run date and write them as Parquet."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.functions.money import sum_or_zero
from stayledger.operators.quality import unknown_ids
from stayledger.operators.stacking import union_with_label
from stayledger.plans.tables import GUEST_STAY, QUARANTINE, STAGING
from stayledger.reports import channels, daily, durations, guests, rooms
from stayledger.runtime.files import Location
from stayledger.runtime.session import run_concurrently
from stayledger.schemas import ROOM, TOTAL
from stayledger.sources.warehouse import Snapshot, Warehouse

log = logging.getLogger(__name__)

# Maps each business report to its control total label and the amount column to sum.
_CONTROL_TOTALS = {
    "daily_summary_in_house": ("daily_summary", "total_revenue_generated"),
    "room_type_performance": ("room_type", "total_revenue"),
    "stay_duration_summary": ("stay_duration", None),
    "high_value_guests": ("top_guests", "total_revenue_per_guest"),
    "booking_source_distribution": ("booking_source", "total_revenue"),
    "payment_mode_analysis": ("payment_mode", "total_amount_collected"),
}


def build_business_reports(snapshot: Snapshot, run_date: date) -> dict[str, DataFrame]:
    """Build the six business reports from a single snapshot of the final table."""
    stays, room_master = read_report_inputs(snapshot)
    return {
        "daily_summary_in_house": daily.in_house_summary(stays, room_master, run_date),
        "room_type_performance": rooms.room_type_performance(stays),
        "stay_duration_summary": durations.summarize_durations(stays),
        "high_value_guests": guests.top_guests(stays),
        "booking_source_distribution": channels.summarize_booking_sources(stays),
        "payment_mode_analysis": channels.summarize_payment_modes(stays),
    }


def build_reload_reports(snapshot: Snapshot, run_date: date) -> dict[str, DataFrame]:
    """Build the bulk reload reports: the in-house KPI record and the six business reports."""
    kpis = daily.IN_HOUSE_KPIS.on(*read_report_inputs(snapshot), run_date)
    return {
        daily.IN_HOUSE_KPIS.name: daily.with_json_record(kpis),
        **build_business_reports(snapshot, run_date),
    }


def build_load_reports(snapshot: Snapshot, run_date: date) -> dict[str, DataFrame]:
    """Build the main load reports: the arrivals KPI record, four brief reports and the ids missing from the masters."""
    stays, room_master = read_report_inputs(snapshot)
    return {
        daily.ARRIVAL_KPIS.name: daily.with_json_record(
            daily.ARRIVAL_KPIS.on(stays, room_master, run_date)
        ),
        "daily_summary_arrivals": daily.arrivals_summary(stays, room_master, run_date),
        "room_type_performance_clean": rooms.summarize_room_types_brief(stays),
        "stay_duration_summary_clean": durations.summarize_durations_brief(stays),
        "high_value_guests_clean": guests.get_top_guests_brief(stays),
        "unknown_ids": unknown_ids(snapshot.read(QUARANTINE)),
    }


def write_reports(
    spark: SparkSession, reports: Mapping[str, DataFrame], run_date: date, folder: str
) -> dict[str, DataFrame]:
    """Write each report as plain Parquet to ``<folder>/<run_date>/<name>`` and return DataFrames that read the output.

    Existing reports with the same date and name are replaced only after all writes succeed. Previous versions are
    kept under a ``_replaced`` prefix, which readers ignore. Other dates are untouched.
    """
    date_folder = f"{folder}/{run_date}"
    run_id = uuid.uuid4().hex[:12]
    temp_paths = {name: f"{date_folder}/_draft-{run_id}-{name}" for name in reports}
    run_concurrently(
        spark,
        *(
            partial(reports[name].write.parquet, temp_path)
            for name, temp_path in temp_paths.items()
        ),
    )
    for name, temp_path in temp_paths.items():
        target_path = Location(spark, f"{date_folder}/{name}")
        if target_path.exists():
            target_path.move_to(
                Location(spark, f"{date_folder}/_replaced-{run_id}-{name}")
            )
        Location(spark, temp_path).move_to(target_path)
    log.info("wrote %s to %s", ", ".join(reports), date_folder)
    return {
        name: spark.read.schema(report.schema).parquet(f"{date_folder}/{name}")
        for name, report in reports.items()
    }


def export_report_pack(warehouse: Warehouse, run_date: date, folder: str) -> DataFrame:
    """Write the six business reports and return row counts and control totals computed from the written files."""
    reports = write_reports(
        warehouse.spark,
        build_business_reports(warehouse.snapshot(), run_date),
        run_date,
        folder,
    )
    control_totals = {
        label: reports[name].agg(
            F.count("*").alias("row_count"),
            (
                sum_or_zero(amount_column) if amount_column else F.lit(None).cast(TOTAL)
            ).alias("control_total"),
        )
        for name, (label, amount_column) in _CONTROL_TOTALS.items()
    }
    return union_with_label("report", control_totals)


def read_report_inputs(snapshot: Snapshot) -> tuple[DataFrame, DataFrame]:
    """Read the final table and the staged room master."""
    return snapshot.read(GUEST_STAY), snapshot.read(STAGING[ROOM])
