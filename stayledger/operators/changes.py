"""Change data capture. A stay has changed if its status or total differs, using null-safe comparison."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayledger.functions.clock import date_literal, timestamp_literal
from stayledger.functions.money import sum_or_zero
from stayledger.operators.dedup import (
    get_latest_stays,
    get_latest_daily_records,
    get_latest_records,
)
from stayledger.operators.ordered import with_preceding_max
from stayledger.runtime.buckets import BucketSpec
from stayledger.schemas import AMOUNT, TEXT, Entity, build_schema

# Audit log operation types.
INSERT = "INSERT"
UPDATE = "UPDATE"


def filter_changed_since(df: DataFrame, last_run: date | None) -> DataFrame:
    """Return the rows that satisfy :func:`is_changed_after`."""
    return df.filter(is_changed_after(last_run))


def is_changed_after(last_run: datetime | date | None) -> Column:
    """Match rows updated after the day of ``last_run`` or, if it is a datetime, with a later ``change_time``.

    If ``last_run`` is None, all rows match, including those with a null ``last_updated``.
    """
    if isinstance(last_run, datetime):
        return is_changed_after(last_run.date()) | (
            F.col("change_time") > timestamp_literal(last_run)
        )
    return (
        F.lit(True)
        if last_run is None
        else F.col("last_updated") > date_literal(last_run)
    )


def audit_entries(df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Build audit entries for changed rows. The ``before`` column holds the previous state, or null for a new stay."""
    return df.filter(_has_state_changed()).select(
        *passthrough_columns,
        F.when(F.col("before").isNull(), INSERT)
        .otherwise(UPDATE)
        .alias("operation_type"),
        F.col("before.status").alias("old_status"),
        F.col("status").alias("new_status"),
        F.col("before.total_amount").alias("old_total_amount"),
        F.col("total_amount").alias("new_total_amount"),
    )


def build_upsert_audit_entries(target_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Build the audit entries for upserting ``batch_df`` into ``target_df``. Both must have one row per stay."""
    before_df = target_df.select("stay_id", _audit_state_struct().alias("before"))
    return audit_entries(batch_df.join(before_df, "stay_id", "left"), "stay_id")


def build_backfill_audit_entries(stays: DataFrame, *audit_logs: DataFrame) -> DataFrame:
    """Build an INSERT entry for each stay that appears in none of ``audit_logs``."""
    unaudited_df = stays
    for audit_log in audit_logs:
        unaudited_df = unaudited_df.join(
            audit_log.select("stay_id").distinct(), "stay_id", "left_anti"
        )
    null_state = F.lit(None).cast(build_schema(status=TEXT, total_amount=AMOUNT))
    return audit_entries(unaudited_df.withColumn("before", null_state), "stay_id")


def build_reconciliation_audit_entries(
    stays: DataFrame, audit_log: DataFrame
) -> DataFrame:
    """Build the entries needed to reconcile the audit log with each stay's current status and total."""
    latest_entries = get_latest_records(audit_log, ["stay_id"], ["audit_id"])
    audited_df = latest_entries.withColumnsRenamed(
        {"new_status": "status", "new_total_amount": "total_amount"}
    )
    return build_upsert_audit_entries(audited_df, stays)


def build_record_audit_entries(
    df: DataFrame,
    order: Sequence[str] = ("record_no",),
    origin: DataFrame | None = None,
) -> DataFrame:
    """Build the audit entries for applying the raw records in ``df`` sequentially, sorted by ``order``.

    A duplicate directly follows its original and produces no change, so no deduplication is needed. ``origin`` is
    the table that ``df`` was derived from, if ``df`` is not itself materialized.
    """
    states = df.filter(F.col("stay_id").isNotNull()).select(
        "stay_id", *order, "status", "total_amount"
    )
    sortable_state = F.struct(*order, _audit_state_struct().alias("state"))
    with_previous_df = with_preceding_max(
        states,
        "previous",
        sortable_state,
        "stay_id",
        order,
        df if origin is None else origin,
    )
    return audit_entries(
        with_previous_df.withColumn("before", F.col("previous.state")),
        *order,
        "stay_id",
    )


def get_newer_records(
    target_df: DataFrame, source_df: DataFrame, buckets: BucketSpec | None = None
) -> DataFrame:
    """Return each stay's latest raw record if new or newer than the target row, which is attached as ``replaced``."""
    existing_df = target_df.select(
        "stay_id", F.struct(*target_df.columns).alias("replaced")
    )
    is_newer = F.struct("last_updated", "record_no") > F.struct(
        "replaced.last_updated", "replaced.record_no"
    )
    return (
        get_latest_stays(source_df, buckets)
        .join(existing_df, "stay_id", "left")
        .filter(F.col("replaced").isNull() | is_newer)
    )


def filter_stale_updates(
    staged_df: DataFrame, target_df: DataFrame, buckets: BucketSpec | None = None
) -> DataFrame:
    """Return each stay's latest staged record, unless the target row was updated more recently."""
    version = F.struct("last_updated", "change_time")
    target_versions = target_df.select("stay_id", version.alias("stored_age"))
    is_current = F.col("stored_age").isNull() | (version >= F.col("stored_age"))
    return (
        get_latest_stays(staged_df, buckets)
        .join(target_versions, "stay_id", "left")
        .filter(is_current)
        .drop("stored_age")
    )


def get_applied_updates(target_df: DataFrame, exports_df: DataFrame) -> DataFrame:
    """Return the updates that take effect when raw records from nightly exports are applied in date order.

    Each export contributes its latest record per stay, which is skipped if older than the target state at that point.
    ``before`` holds the previous status and total. Each stay's window partition has at most one row per export.
    """
    columns = ["stay_id", "last_updated", "status", "total_amount"]
    updates_df = get_latest_records(
        exports_df.dropna(subset="stay_id"),
        ["stay_id", "export_date"],
        ["last_updated", "record_no"],
    )
    updates_df = updates_df.select("export_date", *columns)
    initial_df = target_df.select(*columns).join(updates_df, "stay_id", "left_semi")
    window = Window.partitionBy("stay_id").orderBy(F.asc_nulls_first("export_date"))
    return (
        updates_df.unionByName(initial_df, allowMissingColumns=True)
        .withColumn("newest", F.max(_recency_key()).over(window))
        .filter(_recency_key() == F.col("newest"))
        .select(
            "export_date",
            *columns,
            F.lag(_audit_state_struct()).over(window).alias("before"),
        )
        .filter(F.col("export_date").isNotNull())
    )


def summarize_status_transitions(df: DataFrame) -> DataFrame:
    """Aggregate the number of changes, distinct stays and net amount change for each status transition."""
    return (
        build_record_audit_entries(df, order=("last_updated", "record_no"))
        .filter(F.col("operation_type") == UPDATE)
        .groupBy("old_status", "new_status")
        .agg(
            F.count("*").alias("changes"),
            F.count_distinct("stay_id").alias("stays"),
            sum_or_zero(F.col("new_total_amount") - F.col("old_total_amount")).alias(
                "amount_change"
            ),
        )
    )


def build_validity_periods(df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each stay's status and total, from ``valid_from`` to ``valid_to`` (exclusive)."""
    window = Window.partitionBy("stay_id").orderBy("last_updated")
    return (
        get_latest_daily_records(df)
        .withColumn("before", F.lag(_audit_state_struct()).over(window))
        .filter(_has_state_changed())
        .select(
            "stay_id",
            F.col("last_updated").alias("valid_from"),
            F.lead("last_updated").over(window).alias("valid_to"),
            "status",
            "total_amount",
        )
    )


def find_missed_changes(
    target_df: DataFrame, source_df: DataFrame, last_run: date
) -> DataFrame:
    """Find stays left missing or stale because :func:`filter_changed_since` skips late-arriving or undated records.

    Both inputs must have one row per stay.
    """
    before_df = target_df.select(
        "stay_id",
        _recency_key().alias("stored_age"),
        _audit_state_struct().alias("before"),
    )
    skipped_df = source_df.filter(
        F.col("last_updated").isNull()
        | (F.col("last_updated") <= date_literal(last_run))
    )
    never_loaded = F.col("before").isNull()
    return (
        skipped_df.join(before_df, "stay_id", "left")
        .filter(
            never_loaded
            | ((_recency_key() >= F.col("stored_age")) & _has_state_changed())
        )
        .select(
            "stay_id",
            F.when(never_loaded, "never_loaded").otherwise("stale").alias("reason"),
            "last_updated",
            "export_date",
            F.col("before.status").alias("stored_status"),
            F.col("status").alias("delivered_status"),
            F.col("before.total_amount").alias("stored_total_amount"),
            F.col("total_amount").alias("delivered_total_amount"),
        )
    )


def find_master_changes(df: DataFrame, entity: Entity) -> DataFrame:
    """Return one row per column changed between consecutive guest or room records, with old and new values as strings."""
    order = [entity.recency, "record_no"]
    tracked_columns = [
        name for name in entity.columns if name not in (entity.key, entity.recency)
    ]
    keyed_df = df.filter(F.col(entity.key).isNotNull())
    change_structs = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"previous.{name}").cast(TEXT).alias("old_value"),
            F.col(name).cast(TEXT).alias("new_value"),
        )
        for name in tracked_columns
    )
    return (
        with_preceding_max(
            keyed_df, "previous", F.struct(*order, *tracked_columns), entity.key, order
        )
        .filter(F.col("previous").isNotNull())
        .select(
            F.col(entity.key).alias("key_value"),
            "record_no",
            F.inline(F.array(*change_structs)),
        )
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def _audit_state_struct() -> Column:
    return F.struct("status", "total_amount")


def _recency_key() -> Column:
    """Wrap ``last_updated`` in a struct so that null compares as the oldest date."""
    return F.struct("last_updated")


def _has_state_changed() -> Column:
    return ~F.col("before").eqNullSafe(_audit_state_struct())
