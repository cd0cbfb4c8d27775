"""Test token counts against the tokenizers library."""

from __future__ import annotations

import os
import random

import pytest

from stayledger.llm import byte_bpe, queries
from stayledger.llm.token_counts import count_tokens, merged_length
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t\r'.,!<|>aZé9漢\u00a0\u2003\u0085\x1c😀",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
    "<|endof",
    "—",
]


def generate_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(4)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))) for _ in range(count)]


@pytest.mark.parametrize(
    ("symbols", "left"),
    [("", 0), ("a", 1), ("aaa", 2), ("aaaa", 1), ("abc", 2), ("aabc", 2), ("cab", 2)],
)
def test_lowest_rank_merges_first_and_leftmost_on_ties(symbols, left):
    assert (
        merged_length(
            symbols, {("b", "c"): 0, ("a", "a"): 1, ("a", "b"): 2, ("aa", "aa"): 3}
        )
        == left
    )


def test_counts_match_library_on_edge_case_rows_and_token_boundaries(
    spark, tokenizer, library_ids
):
    rows = [*make_edge_case_rows(), *enumerate(generate_edge_case_texts(3_000))]
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, rows)), tokenizer
    )
    expected = [
        (row[0], len((row[1] or "").encode()), len(library_ids(row[1]))) for row in rows
    ]
    assert to_sorted_tuples(
        counts_df.select("doc_id", "n_bytes", "n_tokens").collect()
    ) == to_sorted_tuples(expected)


def test_sample_corpus(spark, sample_exports, sample_texts, library_ids):
    counts = {doc_id: len(library_ids(text)) for doc_id, text in sample_texts.items()}
    result = queries.token_counts(spark, sample_exports).drop("n_bytes").collect()
    assert to_sorted_tuples(result) == to_sorted_tuples(
        (doc_id, count, count > 1024) for doc_id, count in counts.items()
    )


def test_empty_input(spark, tokenizer):
    assert count_tokens(documents(spark, []), tokenizer).collect() == []


def test_rejects_unsupported_tokenizer_type(spark):
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        byte_bpe.ByteBpe.load(
            spark, f"file://{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
        )


def test_cache_respects_size_limit(monkeypatch):
    monkeypatch.setattr(byte_bpe, "_MEMO_ENTRIES", 8)
    cache = byte_bpe.BoundedCache(len)
    assert [cache["a" * size] for size in range(100)] == list(range(100))
    assert len(cache) <= 8 and "" in cache
