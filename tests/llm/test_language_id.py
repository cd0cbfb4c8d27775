"""Tests for language identification on held-out documents and synthetic code-switched text."""

from __future__ import annotations

import zlib

import pytest

from stayledger.llm import queries
from stayledger.llm.language_id import (
    TrainingConfig,
    fit_identifier,
    identify_languages,
)
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ren", "tu", "sa"),
    "bb": ("sch", "ung", "ei", "ber", "tu"),
    "cc": ("жи", "во", "ка"),
}


def generate_language_text(lang: str, seed: int, num_words: int) -> str:
    return generate_text(seed, num_words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (seed, generate_language_text(lang, seed, 80), lang)
        for lang in SYLLABLES
        for seed in range(25)
    ]
    rows += [
        (90, None, "dd"),
        (91, "123", "dd"),
        (92, generate_language_text("aa", 92, 50), None),
    ]
    return fit_identifier(with_conflicting_columns(documents(spark, rows)))


def test_trains_only_on_labelled_texts_with_letters(identifier):
    assert identifier.languages == ("aa", "bb", "cc")
    assert (identifier.field.transitions.argmax(axis=1) == range(3)).all()


def test_detects_language_spans_in_code_switched_text(spark, identifier):
    # "tu" occurs in two languages and "42" in none, so both must be classified from context.
    text = f"{generate_language_text('aa', 500, 9)} 42 tu kalo schung {generate_language_text('bb', 501, 30)} tu berei {generate_language_text('cc', 502, 5)}"
    (row,) = identify_languages(documents(spark, [(1, text)]), identifier).collect()
    assert list(map(tuple, row.spans)) == [("aa", 0, 12), ("bb", 12, 33), ("cc", 45, 5)]
    assert row.lang_pred == "bb" and 0.5 < row.score < 0.9


def test_edge_case_rows(spark, identifier):
    rows = make_edge_case_rows()
    predictions = identify_languages(
        with_conflicting_columns(documents(spark, rows)), identifier
    ).collect()
    expected = [(row[0], not any(map(str.isalpha, row[1] or ""))) for row in rows]
    assert to_sorted_tuples(
        (row.doc_id, row.lang_pred == "und") for row in predictions
    ) == to_sorted_tuples(expected)
    assert all(
        (
            (row.score, row.spans) == (0, [])
            if row.lang_pred == "und"
            else 0 < row.score <= 1
        )
        for row in predictions
    )
    assert {row.lang_pred for row in predictions if row.doc_id in (9_040, 9_050)} == {
        "aa"
    }


@pytest.mark.parametrize("text", [None, "12 34", "k"])
def test_input_with_at_most_one_letter(spark, identifier, text):
    (row,) = identify_languages(documents(spark, [(1, text)]), identifier).collect()
    assert row.lang_pred == ("aa" if text == "k" else "und")


def test_held_out_accuracy_on_sample_corpus(spark, sample_exports, sample_documents):
    rows = (
        queries.language_predictions(spark, sample_exports)
        .join(sample_documents, "doc_id")
        .collect()
    )
    assert len(rows) == sample_documents.count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) / len(is_correct) >= 0.98


def test_handles_empty_input_and_rejects_too_many_languages(spark):
    untrained = fit_identifier(documents(spark, []))
    assert identify_languages(documents(spark, []), untrained).collect() == []
    assert (
        identify_languages(documents(spark, [(1, "some words")]), untrained)
        .first()
        .lang_pred
        == "und"
    )
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_identifier(
            documents(spark, [(1, "a", "aa"), (2, "b", "bb")]),
            TrainingConfig(max_languages=1),
        )
