"""Deduplicated and enriched records.

Exports contain multiple rows per id. They must be deduplicated before any join or report to avoid
double-counting stays and revenue.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stayledger.operators.dedup import (
    get_latest_guests,
    get_latest_rooms,
    get_latest_stays,
)
from stayledger.operators.enrich import (
    build_enriched_stays,
    with_charges,
    with_duration,
)
from stayledger.queries.defaults import RUN_TIME
from stayledger.sources.exports import Exports


def dedup_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest registration record for each guest."""
    return get_latest_guests(Exports(spark, data_dir).guests)


def dedup_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record with the latest cleaning time for each room."""
    return get_latest_rooms(Exports(spark, data_dir).rooms)


def dedup_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each stay, whether valid or not."""
    return get_latest_stays(Exports(spark, data_dir).stays)


def enrich_stays(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return every stay enriched with guest, room and duration columns, as in the final table."""
    exports = Exports(spark, data_dir)
    return build_enriched_stays(exports.stays, exports.guests, exports.rooms, as_of)


def stay_nights_and_charges(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return each stay's billable nights and recomputed total alongside its billed total."""
    stays_with_charges = with_charges(
        with_duration(dedup_stays(spark, data_dir), as_of)
    )
    return stays_with_charges.select(
        "stay_id",
        "stay_duration_days",
        "billed_nights",
        "calc_total_amount",
        "total_amount",
    )
