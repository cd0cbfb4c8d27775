"""Enrich stays with guest and room attributes, duration and expected charges."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    date_literal,
    seconds_to_units,
    timestamp_literal,
)
from stayledger.functions.stay import (
    billed_nights,
    checkin_date,
    checkout_date,
    expected_total,
    stay_seconds,
)
from stayledger.functions.text import UNKNOWN, full_name, or_unknown
from stayledger.operators.dedup import (
    get_latest_guests,
    get_latest_rooms,
    get_latest_stays,
)
from stayledger.operators.joins import bucketed_lookup_join, prefilter_by_keys
from stayledger.runtime.buckets import BucketSpec
from stayledger.schemas import ENRICHED_STAY_SCHEMA, TIMESTAMP_NTZ, LONG

# Defaults for values missing from the master tables.
_GUEST_DEFAULTS = {"guest_full_name": UNKNOWN}
_ROOM_DEFAULTS = {"room_type": UNKNOWN, "bed_type": UNKNOWN, "amenities": ""}


def guest_details(guests: DataFrame) -> DataFrame:
    """Deduplicate the raw guest master and select the columns used to enrich stays."""
    name = or_unknown(full_name("first_name", "last_name")).alias("guest_full_name")
    return get_latest_guests(guests).select(
        "guest_id", name, "gender", "email", "city", "country"
    )


def room_details(rooms: DataFrame) -> DataFrame:
    """Deduplicate the raw room master and select the columns used to enrich stays."""
    latest_rooms = get_latest_rooms(rooms).select(
        "room_id", "room_type", "bed_type", "floor_number", "amenities"
    )
    return latest_rooms.fillna(_ROOM_DEFAULTS)


def with_guest(
    df: DataFrame,
    guests: DataFrame,
    origin: DataFrame | None = None,
    buckets: BucketSpec | None = None,
) -> DataFrame:
    """Left join guest attributes onto ``df``, keeping rows with no matching guest.

    ``origin`` is the source table of ``df``, if ``df`` is not itself materialized. If ``df`` is partitioned by
    ``buckets``, that partitioning is preserved.
    """
    origin = df if origin is None else origin
    details = guest_details(prefilter_by_keys(guests, origin, ["guest_id"]))
    return bucketed_lookup_join(df, details, "guest_id", origin, buckets).fillna(
        _GUEST_DEFAULTS
    )


def with_room(
    df: DataFrame,
    rooms: DataFrame,
    origin: DataFrame | None = None,
    buckets: BucketSpec | None = None,
) -> DataFrame:
    """Left join room attributes onto ``df``. See :func:`with_guest` for ``origin`` and ``buckets``."""
    origin = df if origin is None else origin
    details = room_details(prefilter_by_keys(rooms, origin, ["room_id"]))
    return bucketed_lookup_join(df, details, "room_id", origin, buckets).fillna(
        _ROOM_DEFAULTS
    )


def with_duration(stays: DataFrame, as_of: datetime) -> DataFrame:
    """Add ``stay_duration_hours`` and ``stay_duration_days``. Open stays are measured up to ``as_of``."""
    seconds = F.col("_seconds")
    durations = {
        "stay_duration_hours": seconds_to_units(seconds, SECONDS_PER_HOUR),
        "stay_duration_days": seconds_to_units(seconds, SECONDS_PER_DAY),
    }
    return (
        stays.withColumn("_seconds", stay_seconds(as_of))
        .withColumns(durations)
        .drop("_seconds")
    )


def with_last_day(stays: DataFrame) -> DataFrame:
    """Add ``last_day`` if it is missing: the last date on which a stay can be an arrival or in house.

    The final table is sorted by this column. Parquet page skipping works on dates but not on TIMESTAMP_NTZ, so
    filtering on it lets reports for recent dates skip historical data.
    """
    if "last_day" in stays.columns:
        return stays
    open_ended = F.when(checkout_date().isNull(), date_literal(date.max))
    return stays.withColumn(
        "last_day", open_ended.otherwise(F.greatest(checkin_date(), checkout_date()))
    )


def with_charges(stays: DataFrame) -> DataFrame:
    """Add ``billed_nights`` and ``calc_total_amount``, the total computed from rate, extras and discount."""
    stays_with_nights = stays.withColumn(
        "billed_nights", billed_nights(F.col("stay_duration_days"))
    )
    return stays_with_nights.withColumn(
        "calc_total_amount", expected_total(F.col("billed_nights"))
    )


def build_enriched_stays(
    raw_stays: DataFrame,
    guests: DataFrame,
    rooms: DataFrame,
    as_of: datetime,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate ``raw_stays``, then add guest attributes, room attributes and duration."""
    return _deduplicate_and_enrich(raw_stays, guests, rooms, as_of, origin).select(
        *ENRICHED_STAY_SCHEMA.names
    )


def build_final_rows(
    raw_stays: DataFrame,
    guests: DataFrame,
    rooms: DataFrame,
    run_time: datetime,
    origin: DataFrame | None = None,
    buckets: BucketSpec | None = None,
) -> DataFrame:
    """Build the final table rows from ``raw_stays`` for a run at ``run_time``.

    If the table's ``buckets`` are given, rows are shuffled only once, into those buckets, before enrichment.
    """
    return with_storage_columns(
        _deduplicate_and_enrich(raw_stays, guests, rooms, run_time, origin, buckets),
        run_time,
    )


def with_storage_columns(enriched: DataFrame, run_time: datetime) -> DataFrame:
    """Add the final table's storage columns: the load timestamp, ``last_day`` and the version columns.

    Records that were never staged get a null ``file_id`` and use ``record_no`` as their line number.
    """
    if "file_id" not in enriched.columns:
        null_columns = {
            "change_time": F.lit(None).cast(TIMESTAMP_NTZ),
            "file_id": F.lit(None).cast(LONG),
        }
        enriched = enriched.withColumns({**null_columns, "line_no": F.col("record_no")})
    return with_last_day(
        enriched.withColumn("etl_load_timestamp", timestamp_literal(run_time))
    )


def aggregate_by_room(
    stays: DataFrame,
    rooms: DataFrame | None,
    *agg_exprs: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate stays by room and any additional ``by`` columns, including ``room_type`` in the result.

    Pass ``rooms=None`` for enriched stays, which already have the room type. Otherwise it is joined after the
    aggregation to avoid shuffling individual stays by room.
    """
    if rooms is None:
        return stays.groupBy("room_id", "room_type", *by).agg(*agg_exprs)
    room_types = room_details(rooms).select("room_id", "room_type")
    totals = stays.groupBy("room_id", *by).agg(*agg_exprs)
    return totals.join(room_types, "room_id", "left").withColumn(
        "room_type", or_unknown("room_type")
    )


def _deduplicate_and_enrich(
    raw_stays: DataFrame,
    guests: DataFrame,
    rooms: DataFrame,
    as_of: datetime,
    origin: DataFrame | None,
    buckets: BucketSpec | None = None,
) -> DataFrame:
    origin = raw_stays if origin is None else origin
    stays = with_guest(get_latest_stays(raw_stays, buckets), guests, origin, buckets)
    return with_duration(with_room(stays, rooms, origin, buckets), as_of)
