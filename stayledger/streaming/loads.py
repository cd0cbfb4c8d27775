"""Streaming jobs for the load steps: staging, data quality checks, upserts and auditing.

Streamed records and the static ``guests`` and ``rooms`` are raw rows of the typed exports, including ``record_no``.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.operators.changes import (
    get_applied_updates,
    audit_entries,
    get_newer_records,
)
from stayledger.operators.cleaning import clean, with_missing_flags
from stayledger.operators.dedup import get_latest_stays, get_latest_records
from stayledger.operators.enrich import (
    with_storage_columns,
    with_duration,
    with_guest,
    with_room,
)
from stayledger.operators.quality import compute_quality_metrics
from stayledger.plans.audit_log import append_entries, audit_upsert
from stayledger.plans.staging import Feed, last_file_id, stage
from stayledger.plans.tables import GUEST_STAY, STAGING
from stayledger.runtime.scratch import materialize
from stayledger.runtime.session import run_concurrently
from stayledger.schemas import AMOUNT, DATE, LONG, ROOM, STAY, TEXT, build_schema
from stayledger.sources.csv_files import number_lines, stream_csv_folder
from stayledger.sources.csv_lines import ColumnBinding
from stayledger.sources.warehouse import Table, Transaction
from stayledger.streaming.runner import StreamJob

Clock = Callable[[], datetime]

AUDITED_STATES = Table(
    "audited_states",
    build_schema(stay_id=LONG, last_updated=DATE, status=TEXT, total_amount=AMOUNT),
    key=("stay_id",),
)
QUALITY_CHECK_COUNTS = Table(
    "quality_counts",
    build_schema(export_date=DATE, check_name=TEXT, rows_seen=LONG, issue_count=LONG),
)


def stage_csv_files(
    spark: SparkSession, input_dir: str, clock: Clock = datetime.now
) -> StreamJob:
    """Append each new stay CSV in ``input_dir`` to staging, mapping columns by header. Files must arrive complete."""

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        lines_df = number_lines(
            batch_df, STAY, ColumnBinding.BY_NAME, last_file_id(transaction, STAY)
        )
        stage(transaction, Feed.from_lines(STAY, lines_df), clock(), append=True)

    return StreamJob(
        "stage_csv_files",
        stream_csv_folder(spark, input_dir),
        process_batch,
        stores_increments=False,
    )


def upsert_stays(
    records: DataFrame, guests: DataFrame, rooms: DataFrame, clock: Clock = datetime.now
) -> StreamJob:
    """Upsert a possibly out-of-order stream of stay records into the final table and audit the changes.

    Only valid records that are newer than the stored versions are enriched and written. The stream can run on top of
    batch-loaded data, in which case streamed records take precedence on equal dates. If no rooms are staged, the first
    micro-batch stages ``rooms``, which the daily KPIs use to count available rooms.
    """

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        now = clock()
        if STAGING[ROOM].name not in transaction.tables:
            stage(transaction, Feed.from_records(ROOM, rooms), now)
        stored_df = transaction.read_for(GUEST_STAY, batch_df)
        buckets = transaction.buckets_for(GUEST_STAY, batch_df)
        stream_record_no = F.when(F.col("file_id").isNull(), F.col("line_no")).alias(
            "record_no"
        )
        versions_df = stored_df.select("stay_id", "last_updated", stream_record_no)
        newer_df = get_newer_records(
            versions_df, clean(batch_df, guests, rooms), buckets
        )
        with_guest_df = with_guest(newer_df, guests, batch_df, buckets)
        enriched_df = with_duration(
            with_room(with_guest_df, rooms, batch_df, buckets), now
        )
        audit_upsert(
            transaction,
            stored_df,
            transaction.upsert(GUEST_STAY, with_storage_columns(enriched_df, now)).rows,
            now,
        )

    return StreamJob("upsert_stays", records, process_batch)


def audit_deliveries(
    updates: DataFrame, initial_records: DataFrame, clock: Clock = datetime.now
) -> StreamJob:
    """Append changes from nightly exports to the audit log. Exports must arrive complete and in date order.

    The first micro-batch initializes the state table from ``initial_records``. Stale updates are ignored.
    """

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        if AUDITED_STATES.name not in transaction.tables:
            transaction.replace(AUDITED_STATES, get_latest_stays(initial_records))
        applied_df = materialize(
            get_applied_updates(
                transaction.read_for(AUDITED_STATES, batch_df), batch_df
            )
        )
        entries_df = audit_entries(applied_df, "export_date", "stay_id")
        run_concurrently(
            transaction.spark,
            lambda: transaction.upsert(
                AUDITED_STATES,
                get_latest_records(applied_df, ["stay_id"], ["export_date"]),
            ),
            lambda: append_entries(transaction, entries_df, clock()),
        )

    states_df = updates.select("export_date", "record_no", *AUDITED_STATES.schema.names)
    return StreamJob("audit_deliveries", states_df, process_batch)


def count_quality_issues(
    updates: DataFrame, guests: DataFrame, rooms: DataFrame
) -> StreamJob:
    """Maintain running totals of the six quality checks per ``export_date`` in :data:`QUALITY_CHECK_COUNTS`."""

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        metrics_df = compute_quality_metrics(
            with_missing_flags(batch_df, guests, rooms), by=["export_date"]
        )
        batch_counts_df = metrics_df.select(
            "export_date", "rows_seen", F.inline("checks")
        ).select(*QUALITY_CHECK_COUNTS.schema.names)
        totals_df = (
            batch_counts_df.unionByName(transaction.read(QUALITY_CHECK_COUNTS))
            .groupBy("export_date", "check_name")
            .agg(
                F.sum("rows_seen").alias("rows_seen"),
                F.sum("issue_count").alias("issue_count"),
            )
        )
        transaction.replace(QUALITY_CHECK_COUNTS, totals_df)

    return StreamJob("count_quality_issues", updates, process_batch)
