"""Audit log and stay history queries.

The final table stores only the latest state of each stay. These queries return the change history behind it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayledger.operators import changes
from stayledger.operators.cleaning import clean
from stayledger.operators.dedup import get_latest_stays
from stayledger.operators.stacking import union_with_label
from stayledger.plans import reload
from stayledger.plans.audit_log import append_entries, backfill_entries
from stayledger.plans.staging import Feed, build_export_feeds
from stayledger.plans.tables import AUDIT_ENTRY_SCHEMA
from stayledger.queries.defaults import NEXT_RUN_TIME, RUN_TIME, create_temp_warehouse
from stayledger.schemas import (
    GUEST,
    RECORD_POSITION_SCHEMA,
    ROOM,
    STAY,
    STAY_CHANGE_SCHEMA,
    build_schema,
)
from stayledger.sources.exports import EXPORT_NAMES, Exports
from stayledger.sources.warehouse import Table

RECORD_AUDIT_LOG = Table(
    "stay_record_audit", build_schema(AUDIT_ENTRY_SCHEMA, RECORD_POSITION_SCHEMA)
)

# Expected output of audit_backfill, excluding the generated id and user columns.
BACKFILLED_ENTRIES_SQL = """
    SELECT stay_id, run_time AS changed_at, 'INSERT' AS operation_type,
           NULL::VARCHAR AS old_status, status AS new_status,
           NULL::DECIMAL(10, 2) AS old_total_amount, total_amount AS new_total_amount
    FROM stays ANTI JOIN clean_stays USING (stay_id)
"""


def audit_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the audit entries for merging the nightly exports into the full export."""
    exports = Exports(spark, data_dir)
    entries = changes.build_upsert_audit_entries(
        get_latest_stays(exports.stays), get_latest_stays(exports.updates)
    )
    with create_temp_warehouse(spark).transaction() as transaction:
        return append_entries(transaction, entries, NEXT_RUN_TIME).rows.select(
            *entries.columns
        )


def audit_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries backfilled when the audit log has only clean stays and the final table has all stays."""
    exports = Exports(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    with warehouse.transaction() as transaction:
        backfill_entries(
            transaction,
            get_latest_stays(clean(exports.stays, exports.guests, exports.rooms)),
            RUN_TIME,
        )
    with warehouse.transaction() as transaction:
        return backfill_entries(
            transaction, get_latest_stays(exports.stays), RUN_TIME
        ).rows.select(*AUDIT_ENTRY_SCHEMA.names)


def audit_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the audit entries missing after two bulk reloads, which log inserts but not updates."""
    exports = Exports(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    reload.merge_feeds(warehouse, build_export_feeds(exports, exports.stays), RUN_TIME)
    reload.merge_feeds(
        warehouse, [Feed.from_records(STAY, exports.updates)], NEXT_RUN_TIME
    )
    return reload.reconcile_audit(warehouse, NEXT_RUN_TIME).rows.select(
        "stay_id", *STAY_CHANGE_SCHEMA.names
    )


def audit_every_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the audit entries from applying every clean record in its original write order."""
    exports = Exports(spark, data_dir)
    entries = changes.build_record_audit_entries(
        clean(exports.stays, exports.guests, exports.rooms), origin=exports.stays
    )
    with create_temp_warehouse(spark).transaction() as transaction:
        return append_entries(
            transaction, entries, RUN_TIME, RECORD_AUDIT_LOG
        ).rows.select(*entries.columns)


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and the change in total amount for each stay status transition."""
    return changes.summarize_status_transitions(Exports(spark, data_dir).stays)


def stay_history_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay's status and total as validity periods (SCD Type 2) for point-in-time lookups."""
    return changes.build_validity_periods(Exports(spark, data_dir).stays)


def master_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return guest and room attributes changed by later master records, which loads overwrite without auditing."""
    exports = Exports(spark, data_dir)
    changes_by_table = {
        EXPORT_NAMES[entity]: changes.find_master_changes(
            exports.records(entity), entity
        )
        for entity in (GUEST, ROOM)
    }
    return union_with_label("table_name", changes_by_table)
