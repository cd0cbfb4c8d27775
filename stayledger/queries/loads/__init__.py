"""Dry runs of the load jobs: the full export, then the nightly exports, starting from an empty warehouse.

Each query runs the production jobs against a temporary warehouse and returns what they wrote, so a load can be
previewed before it runs on production tables.
"""

from __future__ import annotations

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.operators.enrich import build_final_rows
from stayledger.plans import reload, replay
from stayledger.plans.catch_up import catch_up
from stayledger.plans.load import (
    DEFAULT_LOAD_OPTIONS,
    UPSERTED,
    LoadOptions,
    get_last_run_time,
    run_load,
)
from stayledger.plans.masters import refresh_stays
from stayledger.plans.publish import export_report_pack
from stayledger.plans.staging import Feed, build_export_feeds, stage
from stayledger.plans.tables import AUDIT_ENTRY_SCHEMA, AUDIT_LOG, GUEST_STAY, LOAD_RUNS
from stayledger.queries.defaults import (
    NEXT_RUN_TIME,
    RUN_DATE,
    RUN_TIME,
    create_temp_warehouse,
)
from stayledger.runtime.scratch import create_scratch_folder
from stayledger.schemas import DATE, ROOM, STAY
from stayledger.sources.exports import Exports
from stayledger.sources.warehouse import Warehouse

_STORED_COLUMNS = (
    *STAY.columns,
    "room_type",
    "stay_duration_hours",
    "etl_load_timestamp",
)

# Expected output of load_restart_after_stop, excluding the generated id and user columns.
BASELINE_AUDIT_SQL = """
    SELECT stay_id, run_time AS changed_at,
           CASE WHEN row_number() OVER by_run = 1 THEN 'INSERT' ELSE 'UPDATE' END AS operation_type,
           lag(status) OVER by_run AS old_status, status AS new_status,
           lag(total_amount) OVER by_run AS old_total_amount, total_amount AS new_total_amount
    FROM (SELECT * FROM clean_stays UNION ALL SELECT * FROM extracted_updates)
    WINDOW by_run AS (PARTITION BY stay_id ORDER BY run_time)
    QUALIFY old_status IS DISTINCT FROM new_status OR old_total_amount IS DISTINCT FROM new_total_amount
"""


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final table after a full load and an incremental load that upserts only the changed stays."""
    return _run_full_then_incremental(spark, data_dir, DEFAULT_LOAD_OPTIONS)


def late_changes_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final table when the incremental load includes late and undated rows, keeping the latest state."""
    return _run_full_then_incremental(spark, data_dir, LoadOptions(take_late_rows=True))


def staged_merge_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final table after two bulk reloads, which merge all staged rows regardless of age or quality."""
    exports = Exports(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    reload.merge_feeds(warehouse, build_export_feeds(exports, exports.stays), RUN_TIME)
    reload.merge_feeds(
        warehouse, [Feed.from_records(STAY, exports.updates)], NEXT_RUN_TIME
    )
    return warehouse.read(GUEST_STAY).select(*_STORED_COLUMNS)


def nightly_loads_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run log from loading each nightly export in order after a full load."""
    exports = Exports(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    run_load(warehouse, build_export_feeds(exports, exports.stays), RUN_TIME)
    catch_up(warehouse, exports.updates, skip_covered=False)
    return (
        warehouse.read(LOAD_RUNS)
        .filter(F.col("last_run").isNotNull())
        .select(
            F.col("run_time").cast(DATE).alias("export_date"),
            "rows_read",
            "rows_extracted",
            "rows_dropped",
            "stays_upserted",
            "audit_inserts",
            "audit_updates",
            "stored_stays",
        )
    )


def load_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test failure recovery: interrupt, restart and rerun an incremental load, then return the audit log.

    The failure is injected between the final table write and the audit log write. The log must still match that
    of two uninterrupted runs. Raises RuntimeError if the interrupted load commits or the rerun adds audit entries.
    """

    def fail_after_upsert(step: str) -> None:
        if step == UPSERTED:
            raise InterruptedError("stopped by the recovery drill")

    exports = Exports(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    nightly_feeds = build_export_feeds(exports, exports.updates)
    run_load(warehouse, build_export_feeds(exports, exports.stays), RUN_TIME)
    version_before = warehouse.latest_version()
    failing_options = LoadOptions(on_step=fail_after_upsert)
    with suppress(InterruptedError):
        run_load(
            warehouse,
            nightly_feeds,
            NEXT_RUN_TIME,
            get_last_run_time(warehouse.snapshot()),
            failing_options,
        )
    if warehouse.latest_version() != version_before:
        raise RuntimeError("the stopped load changed what readers see")

    reopened_warehouse = Warehouse(spark, warehouse.root)
    restart_result = run_load(
        reopened_warehouse,
        nightly_feeds,
        NEXT_RUN_TIME,
        get_last_run_time(reopened_warehouse.snapshot()),
    )
    rerun_result = run_load(
        reopened_warehouse, nightly_feeds, NEXT_RUN_TIME, restart_result.last_run
    )
    if rerun_result.audit_inserts or rerun_result.audit_updates:
        raise RuntimeError("the repeated load wrote audit entries")
    return warehouse.read(AUDIT_LOG).select(*AUDIT_ENTRY_SCHEMA.names)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a full load's quarantined rows as nightly master exports add missing ids, and return each outcome."""
    exports = Exports(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    run_load(warehouse, build_export_feeds(exports, exports.stays), RUN_TIME)
    replay.replay_exports(warehouse, exports.master_updates)
    return replay.get_quarantine_outcomes(warehouse.snapshot()).select(
        F.col("line_no").alias("record_no"),
        "stay_id",
        "released_on",
        "outcome",
        "stored_status",
        "stored_total_amount",
    )


def master_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bulk-reloaded final table with guest and room attributes refreshed from nightly master exports."""
    exports = Exports(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    reload.merge_feeds(warehouse, build_export_feeds(exports, exports.stays), RUN_TIME)
    refresh_stays(warehouse, exports.master_updates, NEXT_RUN_TIME)
    guest_columns = (
        "guest_id",
        "guest_full_name",
        "gender",
        "email",
        "city",
        "country",
    )
    room_columns = ("room_id", "room_type", "bed_type", "floor_number", "amenities")
    stay_columns = ("total_amount", "status", "last_updated", "etl_load_timestamp")
    return warehouse.read(GUEST_STAY).select(
        "stay_id", *guest_columns, *room_columns, *stay_columns
    )


def report_pack_export(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output_folder: str | None = None,
) -> DataFrame:
    """Write the final table, export the six business reports from it, and return their control totals."""
    exports = Exports(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    with warehouse.transaction() as transaction:
        stage(transaction, Feed.from_records(ROOM, exports.rooms), RUN_TIME)
        buckets = transaction.buckets_for(GUEST_STAY, exports.stays)
        stays = build_final_rows(
            exports.stays, exports.guests, exports.rooms, RUN_TIME, buckets=buckets
        )
        transaction.upsert(GUEST_STAY, stays)
    return export_report_pack(
        warehouse, run_date, output_folder or create_scratch_folder(spark, "reports")
    )


def _run_full_then_incremental(
    spark: SparkSession, data_dir: str, options: LoadOptions
) -> DataFrame:
    """Run a full load (no watermark exists yet), then an incremental load, and return the final table."""
    exports = Exports(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    for stays, run_time in (
        (exports.stays, RUN_TIME),
        (exports.updates, NEXT_RUN_TIME),
    ):
        run_load(
            warehouse,
            build_export_feeds(exports, stays),
            run_time,
            get_last_run_time(warehouse.snapshot()),
            options,
        )
    return warehouse.read(GUEST_STAY).select(*_STORED_COLUMNS)
