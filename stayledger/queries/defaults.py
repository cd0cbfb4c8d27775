"""Default query dates and a temporary warehouse for the tables that queries write."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import SparkSession

from stayledger.runtime.scratch import create_scratch_folder
from stayledger.sources.warehouse import Warehouse

# Snapshot time of the full export, and load time of the subsequent nightly exports.
RUN_TIME = datetime(2026, 5, 28, 12)
RUN_DATE = RUN_TIME.date()
NEXT_RUN_TIME = datetime(2026, 6, 3)

# The fiscal year covered by period reports.
YEAR_START = date(2025, 6, 1)
YEAR_END = date(2026, 5, 31)

# Training cutoffs: models use data before SCORING_START; the forecast uses data through FORECAST_ORIGIN.
SCORING_START = date(2026, 3, 1)
FORECAST_ORIGIN = date(2026, 4, 30)


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    """Create a warehouse on shared storage that exists for the lifetime of the application."""
    return Warehouse(spark, create_scratch_folder(spark, "warehouse"))
