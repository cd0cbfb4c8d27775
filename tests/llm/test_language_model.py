"""Test forward-backward against path enumeration, and the language model against a pure-Python reference."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from stayledger.llm import queries
from stayledger.llm.chains import SequenceBatch
from stayledger.llm.language_model import (
    TrainingConfig,
    fit_language_model,
    score_texts,
)
from tests.llm.corpus import (
    documents,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)

END_TOKEN = ""


def tokenize(text: str | None) -> list[str]:
    return [*split_words(lower_ascii(text)), END_TOKEN]


def reference_base_score(text: str | None, counts: Counter, total_tokens: int) -> tuple:
    tokens = tokenize(text)
    score = sum(
        math.log10((counts[token] + 1) / (total_tokens + len(counts) + 1))
        for token in tokens
    )
    return len(tokens), sum(token in counts for token in tokens), score


def reference_score(text: str | None, counts: Counter, tables) -> float:
    """Score the text with the log-space forward algorithm, one token at a time."""
    words = tokenize(text)[:-1]
    symbols = tables.alphabet.look_up(pa.array(words, pa.string()))[0].tolist()
    log_forward, log_transitions, log_emissions = map(np.log, tables.parameters)
    class_words = [
        (word, symbol)
        for word, symbol in zip(words, symbols)
        if symbol < len(tables.class_sizes)
    ]
    for symbol in symbols:
        log_forward = np.logaddexp.reduce(
            (log_forward + log_emissions[symbol])[:, None] + log_transitions
        )
    within_class_score = sum(
        math.log10((counts[word] + 1) / tables.class_sizes[symbol])
        for word, symbol in class_words
    )
    return (
        np.logaddexp.reduce(log_forward + log_emissions[0]) / math.log(10)
        + within_class_score
    )


@pytest.mark.parametrize("segment_steps", [1, 2, 3, 100])
def test_forward_backward_matches_path_enumeration(monkeypatch, segment_steps):
    for limit_name in ("LONG_STEPS", "SEGMENT_STEPS"):
        monkeypatch.setattr(f"stayledger.llm.chains.{limit_name}", segment_steps)
    rng = np.random.default_rng(0)
    start = rng.random(3)
    transitions = rng.random((3, 3))
    potentials = rng.random((4, 3))
    sequences = [[1, 2], [], [0, 3, 3, 1, 2], [2], [3, 0]]
    log_totals = []
    state_marginals = []
    transition_counts = np.zeros((3, 3))
    for sequence in filter(None, sequences):
        paths = np.array(list(product(range(3), repeat=len(sequence))))
        weights = start[paths[:, 0]] * transitions[paths[:, :-1], paths[:, 1:]].prod(1)
        weights *= potentials[sequence, paths].prod(1)
        log_totals.append(math.log(weights.sum()))
        state_marginals.append(
            np.einsum("p,ptk->tk", weights / weights.sum(), np.eye(3)[paths])
        )
        np.add.at(
            transition_counts,
            (paths[:, :-1], paths[:, 1:]),
            (weights / weights.sum())[:, None],
        )
    batch = SequenceBatch(
        np.array(sum(sequences, [])), np.cumsum([0, *map(len, sequences)])
    )
    posterior = batch.posterior(start, transitions, potentials)
    assert posterior.log_totals == pytest.approx([log_totals[0], 0, *log_totals[1:]])
    assert posterior.states == pytest.approx(np.concatenate(state_marginals))
    assert posterior.starts == pytest.approx(
        sum(marginals[0] for marginals in state_marginals)
    )
    assert posterior.transitions == pytest.approx(transition_counts)


def test_edge_case_scores_match_reference_when_most_counts_are_joined(
    spark, as_if_large
):
    train_rows = [
        *make_edge_case_rows(),
        *((n, generate_text(n, 60, ("ab", "cd", "ef", "G"))) for n in range(60)),
    ]
    eval_rows = [
        *(row[:2] for row in train_rows),
        (100, "unseen " * 500),
        (101, generate_text(101, 90)),
    ]
    config = TrainingConfig(states=3, passes=4, own_symbols=20, listed_words=50)
    model = fit_language_model(
        with_conflicting_columns(documents(spark, train_rows)), config
    )
    assert list(model.log_likelihoods) == sorted(model.log_likelihoods)
    assert len(model.tables.alphabet.words) <= 50
    counts = Counter(token for row in train_rows for token in tokenize(row[1]))
    assert (model.train_tokens, model.distinct_tokens) == (counts.total(), len(counts))
    dedicated_symbol_words = set(
        model.tables.alphabet.words.to_pylist()[: model.tables.alphabet.own]
    ) | {END_TOKEN}
    assert (model.tables.class_sizes - 1).sum() == sum(
        count + 1
        for word, count in counts.items()
        if word not in dedicated_symbol_words
    )

    def sort_and_flatten(rows) -> list[float]:
        return [
            value or 0
            for row in sorted(rows, key=lambda row: (round(row[3], 5), row[0] or 0))
            for value in row
        ]

    actual = score_texts(
        with_conflicting_columns(documents(spark, eval_rows)), model
    ).collect()
    total_tokens = counts.total()
    expected = [
        (
            n,
            *reference_base_score(text, counts, total_tokens),
            reference_score(text, counts, model.tables),
        )
        for n, text in eval_rows
    ]
    assert sort_and_flatten(actual) == pytest.approx(
        sort_and_flatten(expected), rel=1e-9
    )


def test_model_outperforms_unigram_baseline_on_sample_corpus(
    spark, sample_exports, sample_texts
):
    held_out_ids = {
        doc_id for doc_id in sample_texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id in sample_texts.keys() - held_out_ids
        for token in tokenize(sample_texts[doc_id])
    )
    rows = queries.language_model_scores(spark, sample_exports).collect()
    total_tokens = counts.total()
    assert len(rows) == len(sample_texts)
    for row in rows:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out_ids,
            total_tokens,
        )
        expected = reference_base_score(sample_texts[row.doc_id], counts, total_tokens)
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            expected, rel=1e-9
        )
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.9


def test_empty_input(spark):
    model = fit_language_model(documents(spark, []))
    assert score_texts(documents(spark, []), model).collect() == []
    (row,) = score_texts(documents(spark, [(1, "new words")]), model).collect()
    assert row[:4] == (1, 3, 0, 0.0) and -math.inf < row.score < 0
