"""Test that models give the same results after a save/load round trip. All texts are synthetic."""

from __future__ import annotations

import numpy as np
import pytest

from stayledger.llm import model_files
from stayledger.llm.html_content import fit_weights
from stayledger.llm.language_id import fit_identifier, identify_languages
from stayledger.llm.language_model import (
    TrainingConfig,
    fit_language_model,
    score_texts,
)
from stayledger.runtime.scratch import scratch_scope
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, to_sorted_tuples, generate_text


def test_extraction_weights_round_trip_and_model_type_mismatch_raises(spark, tmp_path):
    weights = fit_weights(
        spark.createDataFrame(
            [("<nav>Home</nav><article><p>Some words",)], "html string"
        )
    )
    model_files.save_weights(spark, weights, str(tmp_path))
    assert weights.counts and model_files.load_weights(spark, str(tmp_path)) == weights
    with pytest.raises(ValueError, match="ContentWeights, not LanguageIdentifier"):
        model_files.load_identifier(spark, str(tmp_path))


def test_language_identifier_round_trip(spark, tmp_path):
    docs = documents(
        spark,
        [
            (1, generate_text(1, 80), "aa"),
            (2, generate_text(2, 80, ("жи", "во")), "bb"),
            (3, None, None),
        ],
    )
    identifier = fit_identifier(docs)
    model_files.save_identifier(spark, identifier, str(tmp_path))
    actual_df = identify_languages(
        docs, model_files.load_identifier(spark, str(tmp_path))
    )
    assert to_sorted_tuples(actual_df.collect()) == to_sorted_tuples(
        identify_languages(docs, identifier).collect()
    )


def test_saved_language_model_works_after_scratch_cleanup(spark, tmp_path):
    docs = documents(spark, enumerate([*EDGE_CASE_TEXTS, generate_text(1, 400)]))
    with scratch_scope():
        model = fit_language_model(
            docs, TrainingConfig(states=2, passes=1, own_symbols=10, listed_words=20)
        )
        expected = np.array(sorted(score_texts(docs, model).collect()))
        model_files.save_language_model(spark, model, str(tmp_path))
    loaded = model_files.load_language_model(spark, str(tmp_path))
    assert not loaded.unlisted_counts.isEmpty()
    assert np.array(sorted(score_texts(docs, loaded).collect())) == pytest.approx(
        expected, rel=1e-12
    )
