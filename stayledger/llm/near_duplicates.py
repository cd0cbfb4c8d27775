"""Near-duplicate document detection with SimHash (Charikar, STOC 2002).

A text's features are its ASCII-lowercased word shingles, including repeats; a text shorter than a shingle is a single
feature. A fingerprint bit is set if it is set in more than half of the features' XXH64 hashes, so a tie gives 0. Null
and blank texts have fingerprint 0 and are matched like any other text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stayledger.llm.batches import (
    offsets,
    ranges,
    to_byte_buffers,
    segment_sums,
    make_text_udf,
)
from stayledger.llm.expressions import sanitize_text
from stayledger.llm.popcount_join import find_spanning_edges
from stayledger.llm.words import split_words
from stayledger.operators.components import connected_components
from stayledger.operators.dedup import get_latest_records
from stayledger.operators.joins import skew_safe_join
from stayledger.runtime.scratch import materialize

_HASH_SEED = 42


@dataclass(frozen=True)
class SimHashConfig:
    """Fingerprints match within Hamming distance ``max_distance``. ``segment_bits`` and ``tile_rows`` only tune the join."""

    shingle_words: int = 4
    max_distance: int = 4
    segment_bits: int = 2
    tile_rows: int = 512


def near_duplicate_groups(
    docs: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Matching depends only on the text, so rows with the same id may be in different groups. A group with only null ids
    has a null ``component_id``. Duplicate rows are preserved, other columns are ignored, and empty input produces
    empty output.
    """
    grouped = materialize(_assign_duplicate_groups(docs, F.col("doc_id"), settings))
    group_stats = grouped.groupBy("group").agg(
        F.min("key").alias("smallest"), F.count("*").alias("members")
    )
    with_stats = skew_safe_join(
        grouped, materialize(group_stats.filter(F.col("members") > 1)), ["group"]
    )
    component_id = F.coalesce("smallest", "key").alias("component_id")
    return with_stats.select(F.col("key").alias("doc_id"), "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return the row with the smallest ``doc_id`` (nulls last) from each near-duplicate group, unchanged.

    Ties on ``doc_id`` are broken by a hash of the row.
    """
    key_exprs = {
        "unnumbered": F.isnull("doc_id"),
        "id": F.coalesce("doc_id", F.lit(0)),
        "text_hash": F.xxhash64("text"),
    }
    key_cols = [expr.alias(name) for name, expr in key_exprs.items()]
    min_keys = (
        _assign_duplicate_groups(docs, F.struct(*key_cols), settings)
        .groupBy("group")
        .agg(F.min("key").alias("key"))
        .select("key.*")
    )
    # Duplicate rows are reduced before the only shuffle of the texts, and the join reuses that partitioning.
    keyed = docs.select(*key_cols, F.struct("*").alias("row"))
    keyed = keyed.withColumn(
        "row_hash", F.xxhash64(F.col("row").dropFields("text").cast("string"))
    )
    return (
        get_latest_records(keyed, list(key_exprs), ["row_hash"])
        .join(min_keys.hint("merge"), list(key_exprs), "left_semi")
        .select("row.*")
    )


def fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    """Compute the SimHash fingerprint of each text as a signed 64-bit integer."""
    words, bounds = split_words(pc.ascii_lower(texts))
    data, starts = to_byte_buffers(pc.binary_join_element_wise(words, "", " "))
    lengths = np.diff(bounds)
    widths = np.minimum(lengths, shingle_words)
    shingle_counts = np.minimum(lengths, lengths - widths + 1)
    first_words = ranges(bounds[:-1], shingle_counts)
    spans = zip(
        starts[first_words].tolist(),
        (starts[first_words + np.repeat(widths, shingle_counts)] - 1).tolist(),
    )
    text_bytes = data.tobytes()
    hashes = np.array(
        [xxh64_intdigest(text_bytes[start:end], _HASH_SEED) for start, end in spans],
        np.uint64,
    )
    simhashes = np.zeros(len(texts), np.uint64)
    shingle_bounds = offsets(shingle_counts)
    # Count two bit positions at a time, one in each half of a 64-bit sum.
    for bit in range(32):
        packed_counts = segment_sums((hashes >> bit) & 0x1_0000_0001, shingle_bounds)
        for position, count in (
            (bit, packed_counts & 0xFFFF_FFFF),
            (bit + 32, packed_counts >> 32),
        ):
            simhashes |= (2 * count > shingle_counts).astype(np.uint64) << position
    return pa.array(simhashes.view(np.int64))


def _assign_duplicate_groups(
    docs: DataFrame, key: Column, settings: SimHashConfig
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``group``, the root fingerprint of its connected component."""
    fingerprint_udf = make_text_udf(
        docs.sparkSession, fingerprints, settings.shingle_words, pa.int64()
    )
    fingerprinted = materialize(
        docs.select(
            key.alias("key"), fingerprint_udf(sanitize_text()).alias("fingerprint")
        )
    )
    edges = find_spanning_edges(
        fingerprinted, settings.max_distance, settings.segment_bits, settings.tile_rows
    )
    roots = connected_components(edges, "left", "right").toDF("fingerprint", "root")
    group = F.coalesce("root", "fingerprint").alias("group")
    return skew_safe_join(fingerprinted, roots, ["fingerprint"]).select(
        "key", "fingerprint", group
    )
