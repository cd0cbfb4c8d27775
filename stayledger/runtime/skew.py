"""Detect hot keys that cause data skew, such as the front desk's house account."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.runtime.sizes import estimate_size_bytes, get_shuffle_partitions

HOT_KEY_ROWS_SETTING = "spark.stayledger.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000

# Limits on memory use during planning. They affect how evenly work is distributed, never the results.
MAX_HOT_KEYS = 1_024
MAX_SALT_BUCKETS = 32_768

_BYTES_PER_ROW = 16
_SAMPLED_ROWS_PER_HOT_KEY = 50
_SALT_BUCKETS_PER_PARTITION = 4


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the most frequent keys in ``columns``, and the number of salt buckets (``pieces``) for their rows."""

    columns: Sequence[str]
    hashes: Sequence[int]
    pieces: int

    def match(self) -> Column:
        """Return a predicate that is true for rows with a hot key and is never null."""
        return F.xxhash64(*self.columns).isin(*self.hashes)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Return the keys, including null, that would skew a shuffle, or None if there are none.

    A key is hot if its row count exceeds both ``spark.stayledger.hotKeyRows`` and a quarter of an average partition.
    Only the key columns are scanned and only a sample is shuffled. Input too small to contain a hot key is not scanned.
    """
    threshold = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    if estimate_size_bytes(df) < threshold * _BYTES_PER_ROW:
        return None
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    num_salt_buckets = min(
        MAX_SALT_BUCKETS,
        _SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession),
    )
    sample_df = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .select(F.xxhash64(*keys).alias("key_hash"))
    )
    top_counts = dict(
        sample_df.rollup("key_hash")
        .count()
        .orderBy(F.desc("count"), "key_hash")
        .take(1 + MAX_HOT_KEYS)
    )
    sample_threshold = max(
        threshold * fraction, top_counts.pop(None, 0) / num_salt_buckets
    )
    hashes = [
        key_hash
        for key_hash, sample_count in top_counts.items()
        if sample_count > sample_threshold
    ]
    return HotKeys(keys, hashes, num_salt_buckets) if hashes else None
