"""Ingestion checks that compare delivered data with loaded data.

Loads are permissive and incremental, so they can silently drop lines, cell values and late-arriving rows. These
queries report that data loss.
"""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.operators import profiling
from stayledger.operators.changes import filter_changed_since, find_missed_changes
from stayledger.operators.dedup import get_latest_stays
from stayledger.operators.stacking import union_with_label
from stayledger.plans.staging import (
    build_export_feeds,
    apply_incremental_filter,
    stage_all,
    count_staged_rows,
)
from stayledger.queries.defaults import (
    NEXT_RUN_TIME,
    RUN_DATE,
    RUN_TIME,
    create_temp_warehouse,
)
from stayledger.runtime.parquet import write_with_metrics
from stayledger.runtime.scratch import create_scratch_folder
from stayledger.runtime.session import run_concurrently
from stayledger.schemas import Entity
from stayledger.sources import csv_lines
from stayledger.sources.exports import CSV_LINE_NAMES, Exports

log = logging.getLogger(__name__)


def csv_file_report(
    spark: SparkSession, data_dir: str, quarantine_folder: str | None = None
) -> DataFrame:
    """Report header status and line counts per archived CSV file. Quarantine raw rejected lines in a new folder."""
    archives = _read_csv_archives(Exports(spark, data_dir))
    folder = quarantine_folder or f"{create_scratch_folder(spark, 'quarantine')}/lines"
    rejected = {name: csv_lines.rejected_lines(lines) for name, _, lines in archives}
    quarantined = write_with_metrics(union_with_label("table_name", rejected), folder)
    log.info("set %d rejected lines aside in %s", quarantined.row_count, folder)
    reports = {
        name: csv_lines.build_file_report(
            lines, quarantined.rows.filter(F.col("table_name") == name), entity
        )
        for name, entity, lines in archives
    }
    return union_with_label("table_name", reports)


def csv_bad_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null markers and unparseable values that staging converts to null, per CSV column."""
    archives = _read_csv_archives(Exports(spark, data_dir))
    return union_with_label(
        "table_name",
        {
            name: csv_lines.build_cell_report(lines, entity)
            for name, entity, lines in archives
        },
    )


def staging_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per staging table after a full and an incremental run. Masters are overwritten, stays appended."""
    exports = Exports(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    with warehouse.transaction() as transaction:
        stage_all(transaction, build_export_feeds(exports, exports.stays), RUN_TIME)
    incremental_feeds = apply_incremental_filter(
        build_export_feeds(exports, exports.updates), RUN_DATE
    )
    with warehouse.transaction() as transaction:
        stage_all(transaction, incremental_feeds, NEXT_RUN_TIME, append_stays=True)
    return count_staged_rows(warehouse.snapshot(), NEXT_RUN_TIME)


def incremental_extract(
    spark: SparkSession, data_dir: str, last_run: date | None = RUN_DATE
) -> DataFrame:
    """Return the nightly export rows updated after ``last_run``, or all rows if it is None."""
    extracted = filter_changed_since(Exports(spark, data_dir).updates, last_run)
    log.info("extracted %d rows changed since %s", extracted.count(), last_run)
    return extracted


def incremental_missed_changes(
    spark: SparkSession, data_dir: str, last_run: date = RUN_DATE
) -> DataFrame:
    """Find stays whose latest state an incremental load misses because it arrived late or has no update date."""
    exports = Exports(spark, data_dir)
    return find_missed_changes(
        get_latest_stays(exports.stays), get_latest_stays(exports.updates), last_run
    )


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize row delivery lag per nightly export, for sizing the incremental load's lookback window."""
    return profiling.summarize_delivery_lag(Exports(spark, data_dir).updates)


def _read_csv_archives(exports: Exports) -> list[tuple[str, Entity, DataFrame]]:
    """Return the table name, entity and lines of each CSV archive, with columns mapped by header name."""

    def read_archive(entity: Entity) -> tuple[str, Entity, DataFrame]:
        return (
            CSV_LINE_NAMES[entity],
            entity,
            csv_lines.bind_columns(exports.csv_lines(entity), entity),
        )

    return run_concurrently(
        exports.spark, *(partial(read_archive, entity) for entity in CSV_LINE_NAMES)
    )
