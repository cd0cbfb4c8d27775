"""Append entries to the audit log table."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.functions.clock import timestamp_literal
from stayledger.operators.changes import (
    INSERT,
    build_upsert_audit_entries,
    build_backfill_audit_entries,
)
from stayledger.plans.tables import AUDIT_LOG, STAY_COUNT_KEY
from stayledger.runtime.parquet import WriteResult
from stayledger.schemas import DATE
from stayledger.sources.warehouse import Table, Transaction

log = logging.getLogger(__name__)


def append_entries(
    transaction: Transaction,
    entries: DataFrame,
    run_time: datetime,
    table: Table = AUDIT_LOG,
) -> WriteResult:
    """Append ``entries`` with an audit id, the run time and the session user. The ``inserts`` metric counts INSERTs.

    Ids are unique and greater than all earlier ids. They are not consecutive, so tasks can assign them independently.
    """
    bookmark_key = f"last_id:{table.name}"
    last_id = transaction.bookmarks.get(bookmark_key, 0)
    audit_columns = {
        "audit_id": F.monotonically_increasing_id() + (last_id + 1),
        "changed_at": timestamp_literal(run_time),
        "changed_by": F.current_user(),
        "export_date": (
            F.col("export_date")
            if "export_date" in entries.columns
            else F.lit(None).cast(DATE)
        ),
    }
    result = transaction.append(
        table,
        entries.withColumns(audit_columns),
        last_id=F.max("audit_id"),
        inserts=F.count_if(F.col("operation_type") == INSERT),
    )
    transaction.bookmarks[bookmark_key] = result.figures["last_id"] or last_id
    total_rows = transaction.rows_written(table)
    log.info(
        "appended %d entries to %s, which now has %d",
        result.row_count,
        table.name,
        total_rows,
    )
    return result


def audit_upsert(
    transaction: Transaction, existing: DataFrame, batch: DataFrame, run_time: datetime
) -> WriteResult:
    """Append audit entries for upserting ``batch`` into the final table, and update the stay count bookmark."""
    result = append_entries(
        transaction, build_upsert_audit_entries(existing, batch), run_time
    )
    transaction.bookmarks[STAY_COUNT_KEY] = (
        transaction.bookmarks.get(STAY_COUNT_KEY, 0) + result.figures["inserts"]
    )
    return result


def backfill_entries(
    transaction: Transaction, stays: DataFrame, run_time: datetime
) -> WriteResult:
    """Append an INSERT entry for each stay missing from the audit log. This is idempotent."""
    return append_entries(
        transaction,
        build_backfill_audit_entries(stays, *transaction.parts(AUDIT_LOG)),
        run_time,
    )
