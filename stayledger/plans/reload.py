"""The bulk reload: overwrite staging, count data quality issues without dropping rows, and merge everything.

Each stage reads only persisted tables and commits independently, so stages can be run and rerun individually.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from stayledger.operators.changes import build_reconciliation_audit_entries
from stayledger.operators.cleaning import with_missing_flags
from stayledger.operators.enrich import build_final_rows
from stayledger.plans.audit_log import append_entries, backfill_entries
from stayledger.plans.load import run_quality_checks
from stayledger.plans.staging import Feed, stage_all
from stayledger.plans.tables import (
    ALL_TABLES,
    AUDIT_LOG,
    GUEST_STAY,
    STAGING,
    STAY_COUNT_KEY,
)
from stayledger.runtime.parquet import WriteResult
from stayledger.schemas import GUEST, ROOM, STAY
from stayledger.sources.warehouse import Snapshot, Warehouse

log = logging.getLogger(__name__)


def replace_staging(
    warehouse: Warehouse, feeds: Sequence[Feed], run_time: datetime
) -> dict[str, int]:
    """Create missing tables and overwrite the staging tables for ``feeds``. Returns their row counts."""
    with warehouse.transaction() as transaction:
        transaction.create(*ALL_TABLES)
        staged = stage_all(transaction, feeds, run_time)
    return {STAGING[entity].name: result.row_count for entity, result in staged.items()}


def check_staging(warehouse: Warehouse) -> list[Row]:
    """Run and log the six quality checks on the staged stays."""
    return run_quality_checks(
        with_missing_flags(*_read_staging_tables(warehouse.snapshot()))
    ).checks


def merge_staging(warehouse: Warehouse, run_time: datetime) -> int:
    """Upsert all staged stays, including invalid and stale ones, into the final table. Returns its row count.

    The merge is committed only after ``stay_id`` passes a uniqueness check.
    """
    with warehouse.transaction() as transaction:
        stays, guests, rooms = _read_staging_tables(transaction)
        buckets = transaction.buckets_for(GUEST_STAY, stays)
        merged = transaction.upsert(
            GUEST_STAY,
            build_final_rows(stays, guests, rooms, run_time, buckets=buckets),
        )
        row_count, id_count = (
            transaction.read(GUEST_STAY)
            .agg(F.count("*"), F.count_distinct("stay_id"))
            .first()
        )
        if row_count != id_count:
            raise ValueError(
                f"{GUEST_STAY.name} would have {row_count} rows for {id_count} stay ids"
            )
        transaction.bookmarks[STAY_COUNT_KEY] = row_count
    log.info(
        "merged %d stays into %s, which now has %d",
        merged.row_count,
        GUEST_STAY.name,
        row_count,
    )
    return row_count


def backfill_audit(warehouse: Warehouse, run_time: datetime) -> WriteResult:
    """Add an INSERT entry for every stay missing from the audit log. Returns the new entries."""
    with warehouse.transaction() as transaction:
        return backfill_entries(transaction, transaction.read(GUEST_STAY), run_time)


def reconcile_audit(warehouse: Warehouse, run_time: datetime) -> WriteResult:
    """Reconcile the audit log, including merged status and total changes a backfill ignores. Returns the new entries."""
    with warehouse.transaction() as transaction:
        # Use one shuffle both to find each stay's latest entry and to join it to the stored stay.
        audit_log = transaction.buckets_of(GUEST_STAY).deal(transaction.read(AUDIT_LOG))
        entries = build_reconciliation_audit_entries(
            transaction.read(GUEST_STAY), audit_log
        )
        return append_entries(transaction, entries, run_time)


def merge_feeds(
    warehouse: Warehouse, feeds: Sequence[Feed], run_time: datetime
) -> None:
    """Run the stages that modify tables in order: overwrite staging, merge, and backfill the audit log."""
    replace_staging(warehouse, feeds, run_time)
    merge_staging(warehouse, run_time)
    backfill_audit(warehouse, run_time)


def _read_staging_tables(snapshot: Snapshot) -> list[DataFrame]:
    return [snapshot.read(STAGING[entity]) for entity in (STAY, GUEST, ROOM)]
