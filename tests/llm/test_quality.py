"""Test quality counts against a pure-Python reference, and check adaptive per-group thresholds."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stayledger.llm import quality, quantiles, queries
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def reference_quality_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * repeated_word_count > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        base_failed,
    )


def insert_symbols(text: str) -> str:
    return text.replace(" ", " | ")


def test_quality_counts_and_filtering_on_edge_case_and_repetitive_rows(
    spark, as_if_large
):
    rng = random.Random(2)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "a\n"], [6, 1, 1], k=size))
        for size in range(150)
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate(
            [*repetitive_texts, *(generate_text(seed, 40) for seed in range(200))]
        ),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    results = quality.assess_quality(docs).collect()
    assert to_sorted_tuples(result[:7] for result in results) == to_sorted_tuples(
        (row[0], *reference_quality_counts(row[1])) for row in rows
    )
    assert not any(result.kept and result.base_failed for result in results)
    filtered_df = quality.drop_rejected(docs)
    assert filtered_df.columns == docs.columns
    assert to_sorted_tuples(filtered_df.select("doc_id").collect()) == to_sorted_tuples(
        result[:1] for result in results if result.kept
    )
    assert sum(result.kept for result in results if result.doc_id in (None, 9_050)) == 4


def test_thresholds_are_per_group_and_small_groups_fall_back_to_language(spark):
    rows = [(n, generate_text(n, 80), "xx", "stories") for n in range(200)]
    rows += [
        (n, insert_symbols(generate_text(n, 80)), "xx", "tables")
        for n in range(200, 260)
    ]
    rows += [
        (n, insert_symbols(generate_text(n, 80)), None, None) for n in range(300, 360)
    ]
    # Add the same synthetic text to groups where it is an outlier and groups where it is typical.
    groups = [
        ("xx", "stories"),
        ("xx", "tiny"),
        ("rare", "tiny"),
        ("xx", "tables"),
        (None, None),
        (None, "tiny"),
    ]
    rows += [
        (n, insert_symbols(generate_text(0, 80)), *group)
        for n, group in enumerate(groups, 1_000)
    ]
    docs = documents(spark, rows)
    rejected = quality.assess_quality(docs).filter("NOT kept").collect()
    assert sorted(result.doc_id for result in rejected) == [1_000, 1_001, 1_002]
    assert all("symbols" in result.failed_signals for result in rejected)
    symbol_thresholds_df = quality.thresholds(docs).filter(
        "lang = 'xx' AND signal = 'symbols'"
    )
    upper_bounds = dict(symbol_thresholds_df.select("source", "high").collect())
    assert upper_bounds["stories"] == upper_bounds["tiny"] < upper_bounds["tables"]


def test_merged_sketch_quantiles_are_within_error_bound(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 2, 3_000), np.zeros(1_000))
    df = spark.createDataFrame(
        [("all", n % 5, float(value)) for n, value in enumerate(values)],
        ["a", "b", "v"],
    )
    merged_df = quantiles.merge(quantiles.sketch(df, ["a", "b"], "v"), ["a"])
    actual = quantiles.quantiles(merged_df, ["a"], low=0.1, middle=0.5, top=1.0).first()
    exact = np.quantile(values, [0.1, 0.5, 1.0], method="inverted_cdf")
    assert actual[1:] == pytest.approx(
        (4_000, *exact), rel=quantiles.RELATIVE_ERROR * 1.01
    )


def test_sample_corpus_filtering_agrees_with_quality_labels(
    spark, sample_exports, sample_texts
):
    results_df = queries.quality_verdicts(spark, sample_exports)
    assert "Python" not in results_df._jdf.queryExecution().executedPlan().toString()
    expected = [
        (doc_id, *reference_quality_counts(text))
        for doc_id, text in sample_texts.items()
    ]
    assert to_sorted_tuples(
        result[:7] for result in results_df.collect()
    ) == to_sorted_tuples(expected)
    labelled_df = results_df.filter("NOT base_failed").join(
        queries.read_table(spark, sample_exports, "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.02


def test_empty_input(spark):
    assert quality.assess_quality(documents(spark, [])).collect() == []
