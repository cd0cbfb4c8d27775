"""Reprocess quarantined stay rows once their missing guest or room appears in the master data."""

from __future__ import annotations

import logging
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.functions.clock import date_literal
from stayledger.operators.cleaning import (
    filter_valid_rows,
    with_missing_flags,
    get_rejected_rows,
)
from stayledger.operators.dedup import get_latest_stays
from stayledger.operators.enrich import build_final_rows
from stayledger.operators.joins import skew_safe_join
from stayledger.plans.audit_log import audit_upsert
from stayledger.plans.catch_up import EXPORT_TIME, list_export_dates
from stayledger.plans.masters import MasterUpdates, update_masters
from stayledger.plans.tables import (
    GUEST_STAY,
    LAST_MASTER_EXPORT_KEY,
    QUARANTINE,
    QUARANTINE_RELEASES,
    STAGING,
)
from stayledger.runtime.scratch import materialize, scratch_scope, write_scratch
from stayledger.runtime.session import run_concurrently
from stayledger.schemas import FILE_POSITION_SCHEMA, GUEST, ROOM, STAY_VERSION_SCHEMA
from stayledger.sources.warehouse import Snapshot, Transaction, Warehouse

log = logging.getLogger(__name__)


class ReplaySummary(NamedTuple):
    """Counts of rows released and still quarantined after one replay. Duplicate rows are counted once."""

    run_time: datetime
    rows_released: int
    rows_held: int


def replay_exports(warehouse: Warehouse, updates: MasterUpdates) -> list[ReplaySummary]:
    """Apply the master updates and replay the quarantine for each unprocessed ``export_date``."""
    export_dates = reduce(
        DataFrame.union, (rows.select("export_date") for rows in updates.values())
    )
    summaries = []
    for export_date in list_export_dates(
        export_dates, after=warehouse.snapshot().bookmarks.get(LAST_MASTER_EXPORT_KEY)
    ):
        batch = {
            entity: rows.filter(F.col("export_date") == date_literal(export_date))
            for entity, rows in updates.items()
        }
        run_time = datetime.combine(export_date, EXPORT_TIME)
        with scratch_scope(), warehouse.transaction() as transaction:
            update_masters(transaction, batch, run_time)
            summaries.append(replay_quarantine(transaction, run_time))
            transaction.bookmarks[LAST_MASTER_EXPORT_KEY] = export_date.isoformat()
    return summaries


@scratch_scope()
def replay_quarantine(transaction: Transaction, run_time: datetime) -> ReplaySummary:
    """Revalidate quarantined rows against the staged masters and release those that are now valid.

    The latest released row for each stay is upserted and audited, unless the stored stay is newer. Invalid rows
    remain quarantined with their unresolved reasons, so a repeated replay does not change any stay.
    """
    guests = transaction.read(STAGING[GUEST])
    rooms = transaction.read(STAGING[ROOM])
    flagged = with_missing_flags(
        transaction.read(QUARANTINE).drop("reasons"), guests, rooms
    )
    released, quarantined = run_concurrently(
        transaction.spark,
        lambda: write_scratch(filter_valid_rows(flagged).distinct()),
        lambda: transaction.replace(QUARANTINE, get_rejected_rows(flagged).distinct()),
    )
    if released.row_count:
        existing_stays = transaction.read_for(GUEST_STAY, released.rows)
        upserts = materialize(_get_newer_released_rows(released.rows, existing_stays))
        outcomes = released.rows.join(
            upserts.select(*FILE_POSITION_SCHEMA.names, "outcome"),
            FILE_POSITION_SCHEMA.names,
            "left",
        )
        outcomes = outcomes.fillna({"outcome": "superseded"}).withColumn(
            "released_on", date_literal(run_time.date())
        )
        buckets = transaction.buckets_for(GUEST_STAY, upserts)
        run_concurrently(
            transaction.spark,
            lambda: transaction.upsert(
                GUEST_STAY,
                build_final_rows(upserts, guests, rooms, run_time, buckets=buckets),
            ),
            lambda: audit_upsert(transaction, existing_stays, upserts, run_time),
            lambda: transaction.append(QUARANTINE_RELEASES, outcomes),
        )
    log.info(
        "released %d quarantined rows; %d are still held",
        released.row_count,
        quarantined.row_count,
    )
    return ReplaySummary(run_time, released.row_count, quarantined.row_count)


def get_quarantine_outcomes(snapshot: Snapshot) -> DataFrame:
    """Return every quarantined or released row with its outcome and its stay's current status and total."""
    quarantined = (
        snapshot.read(QUARANTINE)
        .select(*FILE_POSITION_SCHEMA.names, "stay_id", F.lit("held").alias("outcome"))
        .distinct()
    )
    outcomes = snapshot.read(QUARANTINE_RELEASES).unionByName(
        quarantined, allowMissingColumns=True
    )
    existing_stays = snapshot.read_for(GUEST_STAY, outcomes).select(
        "stay_id", "status", "total_amount"
    )
    return skew_safe_join(
        outcomes,
        existing_stays.toDF("stay_id", "stored_status", "stored_total_amount"),
        ["stay_id"],
    )


def _get_newer_released_rows(
    released: DataFrame, existing_stays: DataFrame
) -> DataFrame:
    """Return each stay's latest released row with its ``outcome``, if the stored version is missing or older."""
    version = F.struct("last_updated", *STAY_VERSION_SCHEMA.names)
    outcome = F.when(F.col("stored").isNull(), "inserted").when(
        version > F.col("stored"), "replaced"
    )
    joined = get_latest_stays(released).join(
        existing_stays.select("stay_id", version.alias("stored")), "stay_id", "left"
    )
    return joined.withColumn("outcome", outcome).dropna(subset="outcome").drop("stored")
