"""Test detection of benchmark passages in synthetic documents and check the index against brute-force search."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark import Broadcast, SparkContext

from stayledger.llm import queries
from stayledger.llm.decontamination import drop_contaminated, find_contamination
from stayledger.llm.window_index import (
    HammingIndex,
    MatchConfig,
    WindowIndex,
    WindowFingerprints,
    weighted_similarity,
)
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string"
BENCHMARK_ITEMS = {
    1: generate_text(101, 14),
    2: generate_text(102, 70),
    3: generate_text(103, 300),
    4: "Two words",
    5: "天地玄黄宇宙洪荒",
    6: "?!",
    7: None,
}


def around(passage: str, before: int = 30) -> str:
    return f"{generate_text(7, before)} {passage} {generate_text(8, 30)}"


def brute_force_best_matches(
    words: list[str], items: list[list[str]], first_item_idx: int = 0
) -> list[tuple]:
    matches = []
    for item_idx, item in enumerate(items, first_item_idx):
        size = min(len(item), len(words))
        scores = [
            weighted_similarity(words[start : start + size], item, 5)
            for start in range(len(words) - size + 1)
        ]
        if max(scores) >= 0.8:
            matches.append((item_idx, scores.index(max(scores)), size, max(scores)))
    return matches


@pytest.mark.parametrize("count", [300, 17_000])
def test_window_fingerprints_equal_bitwise_majority_of_hashes(count):
    hashes = np.random.default_rng(0).integers(0, 1 << 64, count, np.uint64)
    for size in (1, 2, 15, count - 3):
        windows = (hashes[start : start + size] for start in range(4))
        expected = [
            sum(1 << bit for bit in range(64) if 2 * (window >> bit & 1).sum() > size)
            for window in windows
        ]
        assert WindowFingerprints(hashes).fingerprints(size, 4).tolist() == expected


@pytest.mark.parametrize("radius", [0, 3, 4, 11])
def test_index_finds_exactly_the_fingerprints_within_hamming_radius(radius):
    rng = np.random.default_rng(radius)
    items = rng.integers(0, 1 << 64, 40, np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, n % 14, replace=False))
        for n in range(4_000)
    ]
    probes = rng.choice(items, 4_000) ^ np.array(flip_masks, np.uint64)
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ items) <= radius)
    assert set(zip(*HammingIndex(items, radius).search(probes))) == set(zip(*expected))


def test_similarity_weights_shingles_by_length_and_frequency():
    assert weighted_similarity(["a", "bb", "ccc"], ["a", "bb", "d"], 2) == 3 / (3 + 3)
    assert weighted_similarity(["a", "a", "a"], ["a", "a", "b"], 2) == 2 / (2 + 2)
    assert weighted_similarity(["a", "a", "b"], ["a", "a", "a", "ccc"], 2) == 2 / (
        2 + 2 + 4
    )


def test_recall_of_edited_quotes_that_meet_similarity_threshold():
    rng, items, quotes = random.Random(0), [], []
    while len(items) < 400:
        words = generate_text(rng.getrandbits(30), rng.randint(14, 120)).split()
        edited_words = list(words)
        for position in rng.sample(range(len(words)), rng.randint(1, 3)):
            edited_words[position] = "changed"
        if weighted_similarity(edited_words, words, 5) >= 0.8:
            items.append(" ".join(words))
            quotes.append(around(" ".join(edited_words)))
    results = WindowIndex(pa.array(items), MatchConfig()).search(pa.array(quotes))
    assert (
        np.mean(
            [
                [match.item for match in matches] == [item_idx]
                for item_idx, matches in enumerate(results)
            ]
        )
        >= 0.9
    )


def test_detects_item_missing_its_first_or_last_word():
    items = [generate_text(seed, 20 + seed % 80).split() for seed in range(200)]
    texts = [
        " ".join(words[1:] if item_idx % 2 else words[:-1])
        for item_idx, words in enumerate(items)
    ]
    results = WindowIndex(pa.array(map(" ".join, items)), MatchConfig()).search(
        pa.array(texts)
    )
    expected = [[(item_idx, 0, len(words) - 1)] for item_idx, words in enumerate(items)]
    assert (
        np.mean(
            [
                [match[:3] for match in matches] == expected_matches
                for matches, expected_matches in zip(results, expected)
            ]
        )
        >= 0.9
    )


@pytest.mark.parametrize(
    ("share", "place"), [(0.9, around), (0.85, around), (0.85, str)]
)
def test_search_matches_brute_force_on_truncated_quotes(share, place):
    items = [generate_text(1_000 + seed, 15 + seed % 45).split() for seed in range(45)]
    texts = []
    expected = []
    for item_idx, item in enumerate(items):
        quote_length = round(share * len(item))
        for quote in (item[:quote_length], item[-quote_length:]):
            texts.append(place(" ".join(quote)))
            expected.append(
                brute_force_best_matches(texts[-1].split(), [item], item_idx)
            )
    results = WindowIndex(pa.array(map(" ".join, items)), MatchConfig()).search(
        pa.array(texts)
    )
    assert (
        any(expected)
        and [
            [(*match[:3], match.similarity) for match in matches] for matches in results
        ]
        == expected
    )


def test_similarity_does_not_penalize_words_absent_from_item():
    item = [f"w{i}" for i in range(10, 50)]
    quotes = [item[:34], [*item[:20], "changed", *item[21:]], item[:32]]
    texts = pa.array([around(" ".join(quote)) for quote in quotes])
    results = WindowIndex(pa.array([" ".join(item)]), MatchConfig()).search(texts)
    assert [[match.similarity for match in matches] for matches in results] == [
        [30 / 36],
        [31 / 36],
        [],
    ]


@pytest.mark.parametrize("radius", [0, 11])
def test_search_matches_brute_force_on_repetitive_texts(radius):
    rng = random.Random(radius)
    items = [rng.choices(["a", "bééé"], k=rng.randint(5, 20)) for _ in range(10)]
    texts = [rng.choices(["a", "bééé"], k=rng.randint(1, 50)) for _ in range(30)]
    results = WindowIndex(pa.array(map(" ".join, items)), MatchConfig(radius)).search(
        pa.array(map(" ".join, texts))
    )
    expected = [brute_force_best_matches(words, items) for words in texts]
    assert (
        any(expected)
        and [
            [(*match[:3], match.similarity) for match in matches] for matches in results
        ]
        == expected
    )


def test_matches_are_independent_of_adjacent_texts_in_batch():
    items, texts = [generate_text(seed, 20 + seed % 60) for seed in range(150)], []
    for seed, item in enumerate(items):
        prefix, last_word = item.rsplit(" ", 1)
        texts += [
            f"{generate_text(-seed - 1_000, seed % 3 * 20)} {prefix}",
            "",
            last_word,
        ]
    index = WindowIndex(pa.array(items), MatchConfig())
    unbatched_results = [index.search(pa.array([text]))[0] for text in texts]
    assert any(unbatched_results) and index.search(pa.array(texts)) == unbatched_results


@pytest.mark.parametrize("block_bytes", [1 << 20, 3_000])
def test_detects_contaminated_rows_and_preserves_clean_rows(spark, block_bytes):
    words = BENCHMARK_ITEMS[2].split()
    contaminated_rows = [
        (1, BENCHMARK_ITEMS[1], 1, 0),
        (2, around(BENCHMARK_ITEMS[1].upper().replace(" ", ",\n“")), 1, 30),
        (3, around(" ".join([*words[:35], "changed", *words[36:]])), 2, 30),
        (4, around(BENCHMARK_ITEMS[3], before=8_100), 3, 8_100),
        (5, "他说天地玄黄，宇宙洪荒。", 5, 2),
        (6, around(f"{BENCHMARK_ITEMS[1]} {BENCHMARK_ITEMS[1]}"), 1, 30),
        (None, around(BENCHMARK_ITEMS[2]), 2, 30),
        (9_050, around(BENCHMARK_ITEMS[2]), 2, 30),
        (9_004, "Two  WORDS ", 4, 0),
    ]
    near_miss_rows = [
        (20, " ".join(words[:35])),
        (21, " ".join(words[35:])),
        (22, around(" ".join(sorted(words)))),
    ]
    clean_rows = [
        *(row for row in make_edge_case_rows() if row[0] != 9_004),
        *near_miss_rows,
        (23, around("two words")),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*(row[:2] for row in contaminated_rows), *clean_rows])
    )
    benchmark = spark.createDataFrame(list(BENCHMARK_ITEMS.items()), BENCHMARK_SCHEMA)
    matches = find_contamination(docs, benchmark, block_bytes=block_bytes).collect()
    assert to_sorted_tuples(match[:3] for match in matches) == to_sorted_tuples(
        (row[0], *row[2:]) for row in contaminated_rows
    )
    assert [match.doc_id for match in matches if match.similarity < 1] == [3]
    clean_df = drop_contaminated(docs, benchmark, block_bytes=block_bytes)
    assert clean_df.columns == docs.columns
    assert to_sorted_tuples(
        clean_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples(row[:2] for row in clean_rows)


@pytest.mark.parametrize(
    ("job", "expected"), [(find_contamination, range(6)), (drop_contaminated, [6])]
)
def test_only_one_bounded_block_is_broadcast_at_a_time(
    spark, monkeypatch, job, expected
):
    original_broadcast = SparkContext.broadcast
    original_destroy = Broadcast.destroy
    live_broadcasts = {}
    live_item_counts = []

    def track_broadcast(context, block):
        broadcast = original_broadcast(context, block)
        live_broadcasts[broadcast] = len(block.item_ids)
        live_item_counts.append(sum(live_broadcasts.values()))
        return broadcast

    def track_destroy(broadcast):
        del live_broadcasts[broadcast]
        original_destroy(broadcast)

    monkeypatch.setattr(SparkContext, "broadcast", track_broadcast)
    monkeypatch.setattr(Broadcast, "destroy", track_destroy)
    rows = [(doc_id, generate_text(doc_id, 14)) for doc_id in range(7)]
    result_df = job(
        documents(spark, rows),
        spark.createDataFrame(rows[:6], BENCHMARK_SCHEMA),
        block_bytes=2_000,
    )
    assert sorted(row.doc_id for row in result_df.collect()) == list(expected)
    assert live_item_counts == [2, 2, 2]


def test_finds_verbatim_matches_in_sample_corpus(spark, sample_exports, sample_texts):
    def normalize_text(text: str) -> str:
        return " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""])

    items = {
        item_id: normalize_text(text)
        for item_id, text in queries.read_table(
            spark, sample_exports, "benchmark"
        ).collect()
    }
    texts = {doc_id: normalize_text(text) for doc_id, text in sample_texts.items()}
    verbatim_pairs = {
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item in items.items()
        if item in text
    }
    matches = queries.benchmark_contamination(spark, sample_exports).collect()
    assert (
        verbatim_pairs
        and {match[:2] for match in matches if match.similarity == 1} == verbatim_pairs
    )


def test_handles_empty_corpus_or_benchmark(spark):
    docs = documents(spark, [(1, BENCHMARK_ITEMS[1])])
    benchmark = spark.createDataFrame([(1, BENCHMARK_ITEMS[1])], BENCHMARK_SCHEMA)
    assert find_contamination(docs.limit(0), benchmark).collect() == []
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 1
