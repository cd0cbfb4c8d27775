"""Test sequence packing against the tokenizers library and a reference best-fit decreasing implementation."""

from __future__ import annotations

import random
import struct
import zlib
from collections import defaultdict

import pytest

from stayledger.llm import packing, queries
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.llm.test_token_counts import generate_edge_case_texts


def reference_best_fit(lengths: list[int], capacity: int) -> list[int]:
    """Return each item's offset within its bin under best-fit packing."""
    bin_loads, offsets = [], []
    for length in lengths:
        candidate_loads = [load for load in bin_loads if load + length <= capacity]
        if candidate_loads:
            bin_loads.remove(max(candidate_loads))
        offsets.append(max(candidate_loads, default=0))
        bin_loads.append(offsets[-1] + length)
    return offsets


def reference_chunks(
    token_ids: list[int], capacity: int
) -> list[tuple[int, int, int, bytes]]:
    ends = range(len(token_ids) % capacity or capacity, len(token_ids) + 1, capacity)
    bounds = [(max(0, end - capacity), end) for end in ends]
    return [
        (i, start, end - start, struct.pack(f"<{end - start}I", *token_ids[start:end]))
        for i, (start, end) in enumerate(bounds)
    ]


def assert_contiguous(chunks: list, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("capacity", [1, 2, 7, 64, 100])
def test_segment_tree_selects_best_fit_sequence(capacity):
    lengths = random.Random(capacity).choices(range(1, capacity + 1), k=600)
    sequences = packing.OpenSequences(capacity)
    assert [sequences.place(length)[1] for length in lengths] == reference_best_fit(
        lengths, capacity
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_lengths(length):
    with pytest.raises(ValueError):
        packing.OpenSequences(8).place(length)


def test_edge_case_rows_are_split_packed_and_assembled_without_loss(
    spark, tokenizer, library_ids
):
    rows = [*make_edge_case_rows(), *enumerate(generate_edge_case_texts(1_000))]
    chunks_df = packing.tokenize_and_split(
        with_conflicting_columns(documents(spark, rows)),
        tokenizer,
        capacity=32,
        end_id=7,
    )
    packed_df = packing.pack_pieces(chunks_df, capacity=32, shards=3)
    packed_chunks = packed_df.collect()
    expected = [
        (row[0], *chunk)
        for row in rows
        for chunk in reference_chunks([*library_ids(row[1]), 7], 32)
    ]
    assert to_sorted_tuples(chunk[:5] for chunk in packed_chunks) == to_sorted_tuples(
        expected
    )
    assert to_sorted_tuples(
        packed_df.filter("length = 5").collect()
    ) == to_sorted_tuples(chunk for chunk in packed_chunks if chunk.length == 5)
    sequences = packing.assemble_sequences(packed_df).collect()
    assert len(sequences) == assert_contiguous(packed_chunks, 32)
    tokens_by_sequence = {
        sequence.sequence_id: sequence.token_ids for sequence in sequences
    }
    unique_id_chunks = (
        chunk for chunk in packed_chunks if chunk.doc_id in range(1_000)
    )
    assert all(
        tokens_by_sequence[chunk.sequence_id][4 * chunk.offset :].startswith(
            chunk.token_ids
        )
        for chunk in unique_id_chunks
    )


def test_sample_corpus_sequence_count_matches_best_fit_decreasing(
    spark, sample_exports, sample_texts, library_ids
):
    packed_chunks = queries.best_fit_packing(spark, sample_exports).collect()
    expected = [
        (doc_id, *chunk[:3], zlib.crc32(chunk[3]))
        for doc_id, text in sample_texts.items()
        for chunk in reference_chunks([*library_ids(text), 0], 2048)
    ]
    assert to_sorted_tuples(chunk[:5] for chunk in packed_chunks) == to_sorted_tuples(
        expected
    )
    descending_lengths = sorted((chunk.length for chunk in packed_chunks), reverse=True)
    assert assert_contiguous(packed_chunks, 2048) == reference_best_fit(
        descending_lengths, 2048
    ).count(0)


def test_empty_input(spark):
    assert queries.pack_documents(documents(spark, []), keep_ids=True).collect() == []
