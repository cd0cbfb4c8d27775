"""Ingest source rows into the staging tables."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.functions.clock import timestamp_literal
from stayledger.functions.money import sum_or_zero
from stayledger.operators.changes import is_changed_after
from stayledger.operators.stacking import union_with_label
from stayledger.plans.tables import LAST_FILE_ID_KEYS, REJECTED_LINES, STAGING
from stayledger.runtime.files import Location
from stayledger.runtime.session import run_concurrently
from stayledger.schemas import ENTITIES, GUEST, TIMESTAMP_NTZ, LONG, ROOM, STAY, Entity
from stayledger.sources.csv_files import read_csv_folder
from stayledger.sources.csv_lines import (
    REJECTED_FILE,
    STANDARD_DIALECT,
    ColumnBinding,
    Dialect,
    parse_lines,
)
from stayledger.sources.csv_records import merge_multiline_records
from stayledger.sources.exports import Exports
from stayledger.sources.warehouse import Snapshot, Transaction

log = logging.getLogger(__name__)

_FILE_PATTERNS = {
    GUEST: "[Gg]uest*.csv*",
    ROOM: "[Rr]oom*.csv*",
    STAY: "{[Ss]tay,[Cc]heckin}*.csv*",
}


@dataclass(frozen=True)
class Feed:
    """Source data for one entity. If ``last_run`` is set, only rows changed after it are staged."""

    entity: Entity
    rows: DataFrame
    is_text: bool
    last_run: datetime | date | None = None

    @classmethod
    def from_lines(
        cls, entity: Entity, bound_lines: DataFrame, date_formats: Sequence[str] = ()
    ) -> Feed:
        """Create a feed from CSV lines bound to columns, including lines that will be rejected."""
        return cls(entity, parse_lines(bound_lines, entity, date_formats), is_text=True)

    @classmethod
    def from_records(cls, entity: Entity, records: DataFrame) -> Feed:
        """Create a feed from a typed export."""
        return cls(entity, records, is_text=False)


class StagingResult(NamedTuple):
    """The rows staged from a feed, with staged, read and rejected counts."""

    rows: DataFrame
    row_count: int
    rows_read: int
    lines_in_rejected_files: int = 0
    lines_rejected: int = 0


def read_csv_feeds(
    snapshot: Snapshot,
    input_folder: str,
    binding: ColumnBinding,
    entities: Collection[Entity] = ENTITIES,
    dialect: Dialect = STANDARD_DIALECT,
) -> list[Feed]:
    """Read one feed per entity with :func:`read_entity_lines`, continuing from the last file id in ``snapshot``."""

    def read_feed(entity: Entity) -> Feed:
        lines = read_entity_lines(
            snapshot.spark,
            input_folder,
            entity,
            binding,
            last_file_id(snapshot, entity),
        )
        return Feed.from_lines(
            entity,
            merge_multiline_records(lines) if dialect.multiline else lines,
            dialect.date_formats,
        )

    return run_concurrently(
        snapshot.spark, *(partial(read_feed, entity) for entity in entities)
    )


def read_entity_lines(
    spark: SparkSession,
    input_folder: str,
    entity: Entity,
    binding: ColumnBinding,
    last_id: int = 0,
) -> DataFrame:
    """Read CSV lines, bound to columns, from the ``guests``, ``rooms`` or ``stays`` subfolder of ``input_folder``.

    If the subfolder does not exist, files directly in ``input_folder`` are matched by filename prefix.
    """
    entity_folder = get_csv_folder(input_folder, entity)
    path = (
        entity_folder
        if Location(spark, entity_folder).exists()
        else f"{input_folder}/{_FILE_PATTERNS[entity]}"
    )
    return read_csv_folder(spark, path, entity, binding, last_id)


def get_csv_folder(input_folder: str, entity: Entity) -> str:
    """Return the subfolder of ``input_folder`` expected to contain the CSV files for ``entity``."""
    return f"{input_folder}/{entity.name}s"


def build_export_feeds(exports: Exports, stays: DataFrame) -> list[Feed]:
    """Build feeds from the guest and room masters in ``exports`` and the given stay records."""
    return [
        Feed.from_records(entity, stays if entity is STAY else exports.records(entity))
        for entity in ENTITIES
    ]


def apply_incremental_filter(
    feeds: Sequence[Feed], last_run: datetime | date | None
) -> list[Feed]:
    """Restrict the stay feed to rows changed after ``last_run``, if given. Masters are always loaded in full."""
    return [
        replace(feed, last_run=last_run) if feed.entity is STAY else feed
        for feed in feeds
    ]


def last_file_id(snapshot: Snapshot, entity: Entity) -> int:
    """Return the highest file id staged so far for ``entity``."""
    return snapshot.bookmarks.get(LAST_FILE_ID_KEYS[entity], 0)


def with_file_metadata(
    transaction: Transaction, entity: Entity, records: DataFrame, run_time: datetime
) -> DataFrame:
    """Add the next file id, line numbers (``record_no``) and timestamps to a typed export. A rerun reuses its id."""
    last_id = last_file_id(transaction, entity)
    bookmark_key = f"last_export_file:{entity.name}"
    file_id = last_id + (
        transaction.bookmarks.get(bookmark_key) != [last_id, run_time.isoformat()]
    )
    transaction.bookmarks.update(
        {
            LAST_FILE_ID_KEYS[entity]: file_id,
            bookmark_key: [file_id, run_time.isoformat()],
        }
    )
    position_columns = {
        "file_id": F.lit(file_id).cast(LONG),
        "line_no": F.col("record_no"),
    }
    timestamp_columns = {
        "change_time": F.lit(None).cast(TIMESTAMP_NTZ),
        "load_timestamp": timestamp_literal(run_time),
    }
    return records.withColumns(position_columns | timestamp_columns)


def stage(
    transaction: Transaction, feed: Feed, run_time: datetime, append: bool = False
) -> StagingResult:
    """Stage a feed with a load timestamp. Rejected lines go to a separate table and do not fail the load."""
    table = STAGING[feed.entity]
    rejected_table = REJECTED_LINES[feed.entity]
    if not append:
        transaction.clear(table, rejected_table)
    rows = feed.rows
    is_changed = is_changed_after(feed.last_run)
    if feed.is_text:
        timestamped_lines = rows.withColumn(
            "load_timestamp", timestamp_literal(run_time)
        )
        staged = _stage_lines(transaction, feed.entity, timestamped_lines, is_changed)
    else:
        written = transaction.append(
            table,
            with_file_metadata(transaction, feed.entity, rows, run_time).filter(
                is_changed
            ),
        )
        staged = StagingResult(
            written.rows,
            written.row_count,
            rows.count() if feed.last_run else written.row_count,
        )
    log.info("staged %d rows in %s", staged.row_count, table.name)
    if rejected_count := staged.lines_in_rejected_files + staged.lines_rejected:
        log.warning("set %d lines aside in %s", rejected_count, rejected_table.name)
    return staged


def stage_all(
    transaction: Transaction,
    feeds: Sequence[Feed],
    run_time: datetime,
    append_stays: bool = False,
) -> dict[Entity, StagingResult]:
    """Overwrite the staging tables for ``feeds`` concurrently. An incremental run appends its stays instead."""
    writes = (
        partial(
            stage, transaction, feed, run_time, append_stays and feed.entity is STAY
        )
        for feed in feeds
    )
    return {
        feed.entity: result
        for feed, result in zip(feeds, run_concurrently(transaction.spark, *writes))
    }


def count_staged_rows(snapshot: Snapshot, run_time: datetime) -> DataFrame:
    """Count the total rows and the rows loaded at ``run_time`` in each staging table."""
    is_from_run = F.col("load_timestamp") == timestamp_literal(run_time)
    counts = F.count("*").alias("row_count"), F.count_if(is_from_run).alias(
        "latest_run_rows"
    )
    return union_with_label(
        "table_name",
        {
            table.name.upper(): snapshot.read(table).agg(*counts)
            for table in STAGING.values()
        },
    )


def summarize_staged_files(snapshot: Snapshot) -> DataFrame:
    """Compute control totals for each staged stay file, for reconciliation with the source system."""
    return (
        snapshot.read(STAGING[STAY])
        .groupBy("file_id")
        .agg(
            F.count("*").alias("staged_rows"),
            F.count_distinct("stay_id").alias("stays"),
            sum_or_zero("total_amount").alias("total_amount"),
            F.max("last_updated").alias("latest_update"),
        )
    )


def _stage_lines(
    transaction: Transaction, entity: Entity, lines: DataFrame, predicate: Column
) -> StagingResult:
    """Parse the lines, write the matching and rejected ones to their tables, and collect counts in one Spark job."""
    tables = (STAGING[entity], REJECTED_LINES[entity])
    reason = F.col("reason")
    rows, row_count, metrics = transaction.distribute(
        tables,
        lines.withColumn(
            "destination",
            F.when(reason.isNotNull(), tables[1].name).when(predicate, tables[0].name),
        ),
        rows_read=F.count_if(reason.isNull()),
        lines_in_rejected_files=F.count_if(reason == REJECTED_FILE),
        lines_rejected=F.count_if(reason != REJECTED_FILE),
        last_id=F.greatest(F.max("file_id"), F.lit(last_file_id(transaction, entity))),
    )
    transaction.bookmarks[LAST_FILE_ID_KEYS[entity]] = metrics.pop("last_id")
    return StagingResult(rows, row_count, **metrics)
