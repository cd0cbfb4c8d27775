"""Data quality checks and cleaning for the full export.

The checks find records that would distort reports or break a load, so they can be fixed in the booking system.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.operators import profiling, quality, room_use
from stayledger.operators.cleaning import (
    clean,
    filter_valid_rows,
    is_invalid,
    quarantine,
    with_missing_flags,
)
from stayledger.operators.dedup import get_latest_stays
from stayledger.operators.enrich import with_duration
from stayledger.operators.stacking import union_with_label
from stayledger.queries.defaults import RUN_TIME, create_temp_warehouse
from stayledger.runtime.scratch import write_scratch
from stayledger.schemas import Entity
from stayledger.sources.exports import EXPORT_NAMES, Exports
from stayledger.sources.warehouse import Table

log = logging.getLogger(__name__)


def dq_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six standard data quality checks on the raw stay rows."""
    exports = Exports(spark, data_dir)
    return quality.build_quality_report(exports.stays, exports.guests, exports.rooms)


def dq_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all guest and room ids referenced by stay rows but missing from the master tables."""
    exports = Exports(spark, data_dir)
    missing_guest_ids = quality.find_missing_keys(
        exports.stays, exports.guests, "guest_id"
    )
    return missing_guest_ids.unionByName(
        quality.find_missing_keys(exports.stays, exports.rooms, "room_id")
    )


def clean_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid stay rows and log the dropped and remaining row counts."""
    exports = Exports(spark, data_dir)
    flagged = with_missing_flags(exports.stays, exports.guests, exports.rooms)
    invalid_count, valid_count = flagged.agg(
        F.count_if(is_invalid()), F.count_if(~is_invalid())
    ).first()
    log.info("dropped %d stay rows; %d remain", invalid_count, valid_count)
    return filter_valid_rows(flagged)


def quarantine_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the invalid stay rows, with rejection reasons so they can be fixed."""
    exports = Exports(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    invalid_stays = quarantine(exports.stays, exports.guests, exports.rooms)
    table = Table("quarantined_stays", invalid_stays.schema)
    with warehouse.transaction() as transaction:
        transaction.replace(table, invalid_stays)
    return warehouse.read(table)


def dq_total_discrepancy(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return clean stays whose billed and recomputed totals differ by more than 1. Warn with the count, if any."""
    exports = Exports(spark, data_dir)
    stays = with_duration(
        get_latest_stays(clean(exports.stays, exports.guests, exports.rooms)), as_of
    )
    discrepancies = write_scratch(quality.total_discrepancies(stays))
    if discrepancies.row_count:
        log.warning(
            "%d totals differ from the recomputed ones", discrepancies.row_count
        )
    return discrepancies.rows


def active_stays(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return stays without a checkout, with the hours elapsed up to ``as_of``."""
    return quality.open_stays(Exports(spark, data_dir).stays, as_of)


def dq_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate keys in each export and their number of distinct versions."""
    return _check_each_export(Exports(spark, data_dir), profiling.repeated_keys)


def dq_text_too_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values that exceed the declared length, per text column of each export."""
    return _check_each_export(Exports(spark, data_dir), profiling.overlong_text)


def dq_over_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stays whose occupant count exceeds the room's capacity."""
    exports = Exports(spark, data_dir)
    return room_use.find_over_occupancy(exports.stays, exports.rooms)


def room_double_bookings(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Find stays that start while their room is still occupied."""
    return room_use.find_double_bookings(Exports(spark, data_dir).stays, as_of)


def room_status_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rooms marked occupied with no checked-in guests, and rooms that have guests but are not marked occupied."""
    exports = Exports(spark, data_dir)
    return room_use.find_status_discrepancies(exports.stays, exports.rooms)


def dq_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of each export: null, blank and whitespace-padded values, and the value range."""
    return _check_each_export(Exports(spark, data_dir), profiling.column_profile)


def dq_code_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find case and whitespace variants of statuses, booking sources and payment modes, with the revenue affected."""
    return profiling.find_code_variants(
        get_latest_stays(Exports(spark, data_dir).stays)
    )


def _check_each_export(
    exports: Exports, check: Callable[[DataFrame, Entity], DataFrame]
) -> DataFrame:
    results = {
        name: check(exports.records(entity), entity)
        for entity, name in EXPORT_NAMES.items()
    }
    return union_with_label("table_name", results)
