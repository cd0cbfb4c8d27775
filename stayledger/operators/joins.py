"""Join helpers that choose a strategy by input size and handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.operators.sieve import build_bloom_filter
from stayledger.runtime.buckets import BucketSpec
from stayledger.runtime.sizes import estimate_size_bytes, fits_broadcast, fits_hash_join
from stayledger.runtime.skew import find_hot_keys


def skew_safe_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    origin: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table with one row per key, handling hot keys in ``df``.

    If ``lookup`` is within the broadcast threshold, Spark is left to broadcast it. Otherwise a salted shuffle join
    spreads each hot key over many tasks, replicating only the lookup rows for hot keys. The salt is derived from
    the input partition id, so it also splits identical rows and is stable across task retries.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. ``origin`` is the source table of ``df``; hot keys
    are detected there to avoid computing ``df`` twice.
    """
    keys = list(keys)
    if fits_broadcast(lookup):
        return df.join(lookup, keys, how)
    hot_keys = find_hot_keys(df if origin is None else origin, keys)
    strategy = "shuffle_hash" if fits_hash_join(lookup) else "merge"
    if hot_keys is None:
        return df.join(lookup.hint(strategy), keys, how)
    salt = F.when(hot_keys.match(), F.spark_partition_id() % hot_keys.pieces).otherwise(
        0
    )
    salt_values = F.sequence(
        F.lit(0), F.when(hot_keys.match(), hot_keys.pieces - 1).otherwise(0)
    )
    # Align the key types so that both sides hash identically.
    cast_lookup = lookup.withColumns(
        {key: F.col(key).cast(df.schema[key].dataType) for key in keys}
    )
    salted_lookup = cast_lookup.withColumn("_salt", F.explode(salt_values))
    return (
        df.withColumn("_salt", salt)
        .join(salted_lookup.hint(strategy), [*keys, "_salt"], how)
        .drop("_salt")
    )


def sparse_lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], origin: DataFrame
) -> DataFrame:
    """Run a left :func:`skew_safe_join` against a lookup table that matches few rows of ``df``.

    If ``lookup`` is too large to broadcast, ``df`` is read twice and only Bloom filter matches are shuffled.
    """
    if fits_broadcast(lookup) or not (
        bloom_filter := build_bloom_filter(df, lookup, keys)
    ):
        return skew_safe_join(df, lookup, keys, origin=origin)
    joined = skew_safe_join(bloom_filter.caught(df), lookup, keys, origin=origin)
    return joined.unionByName(bloom_filter.passed(df), allowMissingColumns=True)


def bucketed_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    origin: DataFrame,
    buckets: BucketSpec | None,
) -> DataFrame:
    """Left join like :func:`skew_safe_join`, preserving the partitioning of ``df`` by ``buckets``, if given.

    For a large ``lookup``, only the bucket columns and join key are shuffled, and the matches are repartitioned into
    ``buckets``. These keys are read from ``origin``, the source table of ``df``. The bucket columns of ``df`` must
    not be null. Hot keys skip the shuffle, as their few lookup rows are broadcast.
    """
    if buckets is None or fits_broadcast(lookup):
        return skew_safe_join(df, lookup, [key], origin=origin)
    lookup = lookup.withColumn(key, F.col(key).cast(df.schema[key].dataType))
    hot_keys = find_hot_keys(origin.dropna(subset=key), [key])
    ids = origin.select(*buckets.columns, key).dropna()
    non_hot_ids = (
        (ids.filter(~hot_keys.match()) if hot_keys else ids).repartition(key).distinct()
    )
    bucketed_lookup = _prefix_columns(
        buckets.deal(non_hot_ids.join(lookup, key)), "_sent_"
    )
    bucket_conditions = [
        F.col(name) == F.col(f"_sent_{name}") for name in buckets.columns
    ]
    # Use between() because an equality would become a join key, and Spark would shuffle both sides by it.
    key_condition = F.col(key).between(F.col(f"_sent_{key}"), F.col(f"_sent_{key}"))
    joined = df.join(
        bucketed_lookup.hint("merge"), [*bucket_conditions, key_condition], "left"
    )
    lookup_columns = {
        name: F.col(f"_sent_{name}") for name in lookup.columns if name != key
    }
    if hot_keys:
        hot_lookup = F.broadcast(
            _prefix_columns(lookup.filter(hot_keys.match()), "_hot_")
        )
        joined = joined.join(hot_lookup, F.col(key) == F.col(f"_hot_{key}"), "left")
        lookup_columns = {
            name: F.coalesce(value, f"_hot_{name}")
            for name, value in lookup_columns.items()
        }
    return joined.select(
        key,
        *df.drop(key).columns,
        *(value.alias(name) for name, value in lookup_columns.items()),
    )


def prefilter_by_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter ``table`` to the rows that may join with ``batch`` on ``keys``.

    For a small batch and a large table, the batch keys are broadcast to filter the table during the scan, so a
    nightly load shuffles only the relevant rows. If the keys are too large to broadcast, a Bloom filter is used. It
    has false positives, so it is only worthwhile for a batch under half the size of the table. Otherwise the table
    is returned unfiltered.
    """
    if fits_broadcast(table):
        return table
    batch_keys = batch.select(*keys)
    batch_bytes = estimate_size_bytes(batch_keys)
    table_bytes = estimate_size_bytes(table.select(*keys))
    if batch_bytes < table_bytes and fits_broadcast(batch_keys):
        return table.join(
            F.broadcast(batch_keys.distinct()), list(keys), "left_semi"
        ).select(*table.columns)
    if 2 * batch_bytes < table_bytes and (
        bloom_filter := build_bloom_filter(table, batch_keys, keys)
    ):
        return bloom_filter.caught(table)
    return table


def _prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    return df.toDF(*(prefix + name for name in df.columns))
