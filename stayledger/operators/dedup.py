"""Deduplicate guests, rooms and stays to the latest record per id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayledger.runtime.buckets import BucketSpec
from stayledger.schemas import (
    FILE_POSITION_SCHEMA,
    GUEST,
    RECORD_POSITION_SCHEMA,
    ROOM,
    STAY,
    STAY_VERSION_SCHEMA,
    Entity,
)


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key when sorted by the ``order`` columns descending, nulls last.

    Spark applies the top-1 filter both before and after the shuffle, so each input partition shuffles at most
    one row per key, regardless of skew.
    """
    window = Window.partitionBy(*keys).orderBy(*map(F.desc_nulls_last, order))
    return (
        df.withColumn("_place", F.row_number().over(window))
        .filter("_place = 1")
        .drop("_place")
    )


def deduplicate_entity(df: DataFrame, entity: Entity) -> DataFrame:
    """Return the most recently changed record per non-null id, breaking ties by the last record written."""
    version_schema = (
        RECORD_POSITION_SCHEMA
        if "record_no" in df.columns
        else STAY_VERSION_SCHEMA if entity is STAY else FILE_POSITION_SCHEMA
    )
    return get_latest_records(
        df.filter(F.col(entity.key).isNotNull()),
        [entity.key],
        [entity.recency, *version_schema.names],
    )


def get_latest_guests(df: DataFrame) -> DataFrame:
    """Return the latest registration record for each guest."""
    return deduplicate_entity(df, GUEST)


def get_latest_rooms(df: DataFrame) -> DataFrame:
    """Return the record with the most recent cleaning for each room."""
    return deduplicate_entity(df, ROOM)


def get_latest_stays(df: DataFrame, buckets: BucketSpec | None = None) -> DataFrame:
    """Return each stay's latest record, partitioned by ``buckets`` if given. Late-arriving older records are ignored."""
    return deduplicate_entity(buckets.deal(df) if buckets else df, STAY)


def get_latest_daily_records(df: DataFrame) -> DataFrame:
    """Return the latest record per stay and day, which bounds per-stay window partitions by the number of days."""
    return get_latest_records(
        df.dropna(subset=["stay_id", "last_updated"]),
        ["stay_id", "last_updated"],
        ["record_no"],
    )
