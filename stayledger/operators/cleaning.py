"""Validate raw stay records and report the rejection reasons for invalid ones."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.operators.joins import sparse_lookup_join, prefilter_by_keys
from stayledger.runtime.scratch import materialize
from stayledger.runtime.sizes import fits_broadcast

_MISSING_FLAG_COLUMNS = ("missing_guest", "missing_room")


def with_missing_flags(df: DataFrame, guests: DataFrame, rooms: DataFrame) -> DataFrame:
    """Add ``missing_guest`` and ``missing_room``, true when the foreign key is null or not in its master table.

    A master table too large to broadcast is anti-joined with the distinct keys only. ``df`` is then joined with the
    unmatched keys, which avoids shuffling most rows even if there are too many of those keys to broadcast.
    """
    flagged_df = df
    for flag, key, master_df in zip(
        _MISSING_FLAG_COLUMNS, ("guest_id", "room_id"), (guests, rooms)
    ):
        master_keys = prefilter_by_keys(master_df, df, [key]).select(key)
        if fits_broadcast(master_keys):
            lookup_df = master_keys.distinct()
            is_missing = F.col(flag).isNull()
        else:
            unmatched_keys = (
                df.select(key).distinct().join(master_keys.distinct(), key, "left_anti")
            )
            lookup_df = materialize(unmatched_keys)
            is_missing = F.col(flag).isNotNull() | F.col(key).isNull()
        flagged_df = sparse_lookup_join(
            flagged_df, lookup_df.withColumn(flag, F.lit(True)), [key], df
        ).withColumn(flag, is_missing)
    return flagged_df.select(*df.columns, *_MISSING_FLAG_COLUMNS)


def get_rejection_rules() -> dict[str, Column]:
    """Return the rejection rules for flagged rows, in reporting order. Implausible or null checkouts are allowed."""
    return {
        "null_stay_id": F.col("stay_id").isNull(),
        "missing_guest": F.col("missing_guest"),
        "missing_room": F.col("missing_room"),
        "null_checkin": F.col("checkin_datetime").isNull(),
        "null_total": F.col("total_amount").isNull(),
        "negative_total": F.col("total_amount") < 0,
    }


def is_invalid() -> Column:
    """Return whether a flagged row matches any rejection rule. The result is never null."""
    return reduce(operator.or_, get_rejection_rules().values())


def filter_valid_rows(flagged_df: DataFrame) -> DataFrame:
    """Return the rows that pass validation, without the flag columns."""
    return flagged_df.filter(~is_invalid()).drop(*_MISSING_FLAG_COLUMNS)


def clean(df: DataFrame, guests: DataFrame, rooms: DataFrame) -> DataFrame:
    """Return the valid rows unchanged, including duplicates."""
    return filter_valid_rows(with_missing_flags(df, guests, rooms))


def get_rejected_rows(flagged_df: DataFrame) -> DataFrame:
    """Return the rows that fail validation, listing all matching rules in a comma-separated ``reasons`` column."""
    reasons = F.concat_ws(
        ",",
        *(F.when(condition, name) for name, condition in get_rejection_rules().items()),
    )
    return (
        flagged_df.filter(is_invalid())
        .withColumn("reasons", reasons)
        .drop(*_MISSING_FLAG_COLUMNS)
    )


def quarantine(df: DataFrame, guests: DataFrame, rooms: DataFrame) -> DataFrame:
    """Return the rows that :func:`clean` drops, with their rejection ``reasons``."""
    return get_rejected_rows(with_missing_flags(df, guests, rooms))
