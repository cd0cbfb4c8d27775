"""Test SimHash groups against reference fingerprints and brute-force connected components."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from stayledger.llm import popcount_join, queries
from stayledger.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from stayledger.llm.popcount_join import embed, grid_masks, find_spanning_edges
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def reference_fingerprint(text: str | None) -> int:
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 4])
        for i in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def find_connected_components(nodes: list[int], edges) -> dict[int, frozenset]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return {node: frozenset(component) for node, component in components.items()}


def reference_components(
    fingerprints: list[int], radius: int = 4
) -> dict[int, frozenset]:
    return find_connected_components(
        fingerprints,
        (
            (a, b)
            for a, b in combinations(set(fingerprints), 2)
            if (a ^ b).bit_count() <= radius
        ),
    )


def find_components_with_spark(
    spark, fingerprints: list[int], radius: int, bits: int, tile_rows: int
) -> dict[int, frozenset]:
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": np.array(fingerprints, np.uint64).view(np.int64)})
    )
    edges = find_spanning_edges(fingerprints_df, radius, bits, tile_rows).collect()
    return find_connected_components(
        fingerprints, ((a % (1 << 64), b % (1 << 64)) for a, b in edges)
    )


def reference_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    doc_fingerprints = [(row[0], reference_fingerprint(row[1])) for row in rows]
    components = reference_components(
        [fingerprint for _, fingerprint in doc_fingerprints]
    )
    min_doc_ids = {}
    for doc_id, fingerprint in sorted(
        row for row in doc_fingerprints if row[0] is not None
    ):
        min_doc_ids.setdefault(components[fingerprint], doc_id)
    return [
        (doc_id, fingerprint, min_doc_ids.get(components[fingerprint]))
        for doc_id, fingerprint in doc_fingerprints
    ]


@pytest.mark.parametrize("bits", [2, 8])
def test_embedding_encodes_manhattan_distance_as_hamming_lower_bound(bits):
    pairs = np.random.default_rng(0).integers(0, 1 << 64, (2, 500), np.uint64)
    popcounts = (
        np.unpackbits(pairs.view(np.uint8))
        .reshape(2, 500, -1, bits)
        .sum(axis=3, dtype=int)
    )
    manhattan = np.bitwise_count(np.bitwise_xor(*embed(pairs, bits)))
    assert (manhattan == abs(popcounts[0] - popcounts[1]).sum(axis=1)).all()
    assert (manhattan <= np.bitwise_count(pairs[0] ^ pairs[1])).all()


def test_any_four_axes_are_masked_out_by_at_least_one_grid():
    axis_masks = np.array(
        [sum(3 << 2 * axis for axis in axes) for axes in combinations(range(32), 4)],
        np.uint64,
    )
    assert ((axis_masks[:, None] & grid_masks(4, 2)) == 0).any(axis=1).all()


@pytest.mark.parametrize(
    ("radius", "bits", "tile_rows"), [(4, 2, 16), (3, 8, 512), (0, 2, 512)]
)
def test_spanning_edge_components_match_brute_force(
    spark, as_if_large, configure, radius, bits, tile_rows
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(100)]
    for _ in range(900):
        parent = fingerprints[0] if rng.random() < 0.4 else rng.choice(fingerprints)
        fingerprints.append(
            parent ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        )
    assert find_components_with_spark(
        spark, fingerprints, radius, bits, tile_rows
    ) == reference_components(fingerprints, radius)


def test_dense_cluster_avoids_all_pairs_comparison_without_losing_outliers(
    spark, monkeypatch
):
    cluster = [
        sum(1 << 2 * axis for axis in range(11) if i >> axis & 1)
        for i in range(1 << 11)
    ]
    # The first two are each within Hamming distance 4 of exactly one cluster member; the last matches none.
    outliers = [
        cluster[5] ^ 0xF << 40,
        cluster[900] ^ 0xF << 48,
        cluster[77] ^ 0x1F << 56,
    ]
    row_counts = []
    original_links_within = popcount_join._links_within

    def spy_links_within(tiled_df, *args):
        row_counts.append(tiled_df.count())
        return original_links_within(tiled_df, *args)

    monkeypatch.setattr(popcount_join, "_links_within", spy_links_within)
    components = find_components_with_spark(
        spark, cluster + outliers, radius=4, bits=2, tile_rows=4
    )
    assert set(components.values()) == {
        frozenset(cluster + outliers[:2]),
        frozenset(outliers[2:]),
    }
    assert sum(row_counts) < 1.1 * len(grid_masks(4, 2)) * len(cluster)


def test_groups_and_deduplicates_edge_case_rows(spark):
    long_text = generate_text(5, 3_000)
    rows = [
        *make_edge_case_rows(),
        (None, long_text),
        *((n, f"{long_text} edit{n}") for n in range(10, 40)),
        (3, long_text.upper()),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    expected = reference_duplicate_groups(rows)
    actual = [
        (doc_id, fingerprint % (1 << 64), group_id)
        for doc_id, fingerprint, group_id in near_duplicate_groups(docs).collect()
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning(unnumbered")
        == 2
    )
    components = reference_components([fingerprint for _, fingerprint, _ in expected])
    min_doc_ids = {
        components[fingerprint]: (group_id,) for _, fingerprint, group_id in expected
    }
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id").collect()
    ) == to_sorted_tuples(min_doc_ids.values())


def test_sample_corpus(spark, sample_exports, sample_texts):
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in reference_duplicate_groups(
            list(sample_texts.items())
        )
    ]
    assert to_sorted_tuples(
        queries.simhash_groups(spark, sample_exports).collect()
    ) == to_sorted_tuples(expected)


def test_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
