"""End-to-end jobs that load a folder of CSV files into warehouse tables and write reports.

See :func:`~stayledger.plans.staging.read_entity_lines` for the input folder layout. The output folder is
the warehouse root, and reports are written to its ``reports`` subfolder.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date, datetime
from typing import Any

from pyspark.sql import SparkSession

from stayledger.plans import reload
from stayledger.plans.load import (
    DEFAULT_LOAD_OPTIONS,
    LoadOptions,
    LoadSummary,
    run_load,
)
from stayledger.plans.outcomes import line_outcomes
from stayledger.plans.publish import (
    build_load_reports,
    build_reload_reports,
    write_reports,
)
from stayledger.plans.staging import Feed, read_csv_feeds
from stayledger.plans.tables import AUDIT_LOG
from stayledger.reports.daily import ARRIVAL_KPIS
from stayledger.schemas import ENTITIES
from stayledger.sources.csv_lines import STANDARD_DIALECT, ColumnBinding, Dialect
from stayledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RELOAD_STAGES = ("stage", "check", "merge", "audit", "report")


@dataclass(frozen=True)
class CsvLoadSummary(LoadSummary):
    """Load summary extended with the KPI record and reports folder for the run date."""

    kpis: dict[str, Any]
    reports: str


def get_reports_folder(output_folder: str) -> str:
    """Return the path of the reports folder under ``output_folder``."""
    return f"{output_folder}/reports"


def load_from_csv(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    run_time: datetime,
    last_run: datetime | date | None = None,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
    *,
    dialect: Dialect = STANDARD_DIALECT,
    masters: Sequence[Feed] = (),
    list_lines: bool = False,
) -> CsvLoadSummary:
    """Run the main load: read by header name, quarantine invalid stays, upsert, audit and write the brief reports.

    Feeds passed in ``masters`` are used instead of the corresponding CSV files. ``list_lines`` adds the
    ``line_outcomes`` report, which lists the outcome of every stay line.
    """
    warehouse = Warehouse(spark, output_folder)
    run_date = run_time.date()
    csv_entities = [
        entity
        for entity in ENTITIES
        if all(feed.entity is not entity for feed in masters)
    ]
    feeds = read_csv_feeds(
        warehouse.snapshot(), input_folder, ColumnBinding.BY_NAME, csv_entities, dialect
    )
    summary = run_load(warehouse, [*masters, *feeds], run_time, last_run, options)

    snapshot = warehouse.snapshot()
    folder = get_reports_folder(output_folder)
    reports = build_load_reports(snapshot, run_date) | (
        {"line_outcomes": line_outcomes(snapshot)} if list_lines else {}
    )
    kpi_json = (
        write_reports(spark, reports, run_date, folder)[ARRIVAL_KPIS.name]
        .first()
        .record
    )
    log.info("the KPIs of %s are %s", run_date, kpi_json)
    return CsvLoadSummary(
        **asdict(summary), kpis=json.loads(kpi_json), reports=f"{folder}/{run_date}"
    )


def reload_from_csv(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    run_time: datetime,
    stages: Sequence[str] = RELOAD_STAGES,
) -> dict[str, Any]:
    """Run the bulk reload: read by position, keep every stay, merge, backfill the audit log and write all reports.

    ``stages`` selects which of :data:`RELOAD_STAGES` to run; they always run in that order. Returns their results.
    """
    if unknown := set(stages) - set(RELOAD_STAGES):
        raise ValueError(
            f"unknown stages {sorted(unknown)}; choose from {RELOAD_STAGES}"
        )
    warehouse = Warehouse(spark, output_folder)
    run_date = run_time.date()
    results: dict[str, Any] = {}
    if "stage" in stages:
        feeds = read_csv_feeds(
            warehouse.snapshot(), input_folder, ColumnBinding.BY_POSITION
        )
        results["staged_rows"] = reload.replace_staging(warehouse, feeds, run_time)
    if "check" in stages:
        results["checks"] = [
            check.asDict() for check in reload.check_staging(warehouse)
        ]
    if "merge" in stages:
        results["stored_stays"] = reload.merge_staging(warehouse, run_time)
    if "audit" in stages:
        results["audit_inserts"] = reload.backfill_audit(warehouse, run_time).row_count
        results["audit_entries"] = warehouse.snapshot().rows_written(AUDIT_LOG)
    if "report" in stages:
        reports = build_reload_reports(warehouse.snapshot(), run_date)
        results["reports"] = list(
            write_reports(spark, reports, run_date, get_reports_folder(output_folder))
        )
    return results
