"""Bloom filter for prefiltering rows without a shuffle when the key set is too large to broadcast."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from stayledger.runtime.sizes import get_broadcast_threshold
from stayledger.schemas import INT, LONG

_WORD_BYTES = 8
_WORD_BITS = 64


class BloomFilter(NamedTuple):
    """A Bloom filter stored as a DataFrame of 64-bit ``words``. Allows false positives but no false negatives."""

    words: DataFrame
    match: Column

    def caught(self, df: DataFrame) -> DataFrame:
        """Return rows whose key may be in the filter. Follow with an exact join to remove false positives."""
        return df.join(F.broadcast(self.words), self.match, "left_semi")

    def passed(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is definitely not in the filter."""
        return df.join(F.broadcast(self.words), self.match, "left_anti")


def build_bloom_filter(
    probe_side: DataFrame, build_side: DataFrame, keys: Sequence[str]
) -> BloomFilter | None:
    """Build a Bloom filter on the ``keys`` of ``build_side`` for ``probe_side``, sized to the broadcast threshold.

    Returns None if broadcasting is disabled, or if a key is not integral, as equal values might then hash differently.
    """
    num_words = get_broadcast_threshold(probe_side.sparkSession) // _WORD_BYTES
    key_types = (
        side.schema[key].dataType for side in (probe_side, build_side) for key in keys
    )
    if num_words < 1 or not all(
        isinstance(key_type, IntegralType) for key_type in key_types
    ):
        return None
    key_hash = F.xxhash64(*(F.col(key).cast(LONG) for key in keys))

    def to_bit_mask(hash_value: Column) -> Column:
        return F.call_function(
            "shiftleft", F.lit(1).cast(LONG), F.pmod(hash_value, _WORD_BITS).cast(INT)
        )

    word_index = F.pmod(F.shiftright(key_hash, 12), num_words)
    mask = to_bit_mask(key_hash).bitwiseOR(to_bit_mask(F.shiftright(key_hash, 6)))
    words = build_side.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    return BloomFilter(
        words,
        (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(mask) == mask),
    )
