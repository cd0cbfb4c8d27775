"""Apply incremental exports of the guest and room masters, which contain only new and changed records."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.functions.clock import timestamp_literal
from stayledger.operators.dedup import get_latest_records
from stayledger.operators.enrich import guest_details, room_details
from stayledger.operators.joins import skew_safe_join, bucketed_lookup_join
from stayledger.plans.staging import with_file_metadata
from stayledger.plans.tables import GUEST_STAY, STAGING
from stayledger.runtime.buckets import BucketSpec
from stayledger.runtime.scratch import materialize, scratch_scope
from stayledger.runtime.session import run_concurrently
from stayledger.schemas import GUEST, ROOM, Entity
from stayledger.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)

# Maps each master entity to its exported rows, including ``export_date`` and ``record_no``.
MasterUpdates = Mapping[Entity, DataFrame]

_DETAIL_SELECTORS = {GUEST: guest_details, ROOM: room_details}


def update_masters(
    transaction: Transaction, updates: MasterUpdates, run_time: datetime
) -> MasterUpdates:
    """Upsert the latest exported record for each id into the staged masters. Returns the upserted records."""

    def upsert_master(entity: Entity) -> DataFrame:
        table = STAGING[entity]
        order_by = ["export_date", entity.recency, "record_no"]
        latest = materialize(
            get_latest_records(
                updates[entity].dropna(subset=entity.key), [entity.key], order_by
            )
        )
        unchanged = skew_safe_join(
            transaction.read(table),
            latest.select(entity.key),
            [entity.key],
            "left_anti",
        )
        incoming = with_file_metadata(transaction, entity, latest, run_time)
        transaction.replace(
            table, unchanged.unionByName(incoming.select(*unchanged.columns))
        )
        return latest

    return dict(
        zip(
            updates,
            run_concurrently(
                transaction.spark,
                *(partial(upsert_master, entity) for entity in updates),
            ),
        )
    )


@scratch_scope()
def refresh_stays(
    warehouse: Warehouse, updates: MasterUpdates, run_time: datetime
) -> int:
    """Update the staged masters and refresh stays whose guest or room details changed. Returns the refreshed count.

    Refreshed stays get ``run_time`` as their load timestamp. Their own columns and durations are unchanged, so
    no audit entries are written. Reapplying the same exports does not change any stay.
    """
    with warehouse.transaction() as transaction:
        latest_updates = update_masters(transaction, updates, run_time)
        buckets = transaction.buckets_of(GUEST_STAY)
        changed = (
            _refresh_master_details(part, latest_updates, buckets)
            for part in transaction.current_parts(GUEST_STAY)
        )
        batch = reduce(DataFrame.unionByName, changed).withColumn(
            "etl_load_timestamp", timestamp_literal(run_time)
        )
        upsert_result = transaction.upsert(GUEST_STAY, batch, is_dealt=True)
    log.info("refreshed %d stays", upsert_result.row_count)
    return upsert_result.row_count


def _refresh_master_details(
    existing_stays: DataFrame, latest_updates: MasterUpdates, buckets: BucketSpec
) -> DataFrame:
    """Apply the master details in ``latest_updates`` to ``existing_stays`` and return only the changed stays."""
    stays = existing_stays.withColumn("differs", F.lit(False))
    for entity, rows in latest_updates.items():
        details = _DETAIL_SELECTORS[entity](rows)
        detail_columns = [name for name in details.columns if name != entity.key]
        lookup = details.select(entity.key, F.struct(*detail_columns).alias("offered"))
        merged = F.coalesce("offered", F.struct(*detail_columns))
        has_changed = F.col("differs") | (merged != F.struct(*detail_columns))
        joined = bucketed_lookup_join(
            stays, lookup, entity.key, existing_stays, buckets
        )
        stays = joined.withColumns(
            {"differs": has_changed, **{name: merged[name] for name in detail_columns}}
        ).drop("offered")
    return stays.filter("differs")
