"""Test each pipeline stage on edge-case rows, and the full pipeline on injected bad documents."""

from __future__ import annotations

import json
import struct

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stayledger.llm.secret_scan import MASK
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_TEXT = generate_text(900, 25)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    spark.createDataFrame(
        [(1, BENCHMARK_TEXT)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_pipeline_applies_every_stage(spark, folder, library_ids):
    clean_texts = {n: generate_text(n, 150) for n in range(60)}
    # Low-quality text, duplicates, a benchmark passage and a credential, all synthetic.
    injected_texts = {
        100: "too short",
        101: generate_text(101, 150).replace(" ", "### "),
        102: clean_texts[5].replace(" ", "\n"),
        103: clean_texts[6],
        104: f"{generate_text(104, 100)} {BENCHMARK_TEXT}",
        105: f"{generate_text(105, 100)} password = madeup123 {generate_text(106, 50)}",
    }
    documents(spark, (clean_texts | injected_texts).items()).write.parquet(
        f"{folder}/documents.parquet"
    )
    chunks = corpus_pipeline.run(spark, folder).collect()
    expected = clean_texts | {
        105: injected_texts[105].replace("password = madeup123", MASK)
    }
    tokens_by_doc = {
        chunk.doc_id: list(struct.unpack(f"<{chunk.length}I", chunk.token_ids))
        for chunk in chunks
    }
    assert tokens_by_doc == {
        doc_id: [*library_ids(text), 0] for doc_id, text in expected.items()
    }


def test_failed_run_resumes_after_last_completed_stage(
    spark, folder, tmp_path, monkeypatch
):
    calls, work_dir = [], tmp_path / "work"

    def filter_docs(spark, docs, sf_dir):
        calls.append("thin")
        return docs.filter("doc_id > 1")

    def fail_once(spark, docs, sf_dir):
        calls.append("fail_once")
        return (
            docs.withColumn("text", F.raise_error("made up failure").cast("string"))
            if len(calls) == 2
            else docs
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("thin", filter_docs), ("fail_once", fail_once)]
    )
    documents(spark, [(n, generate_text(n, 5)) for n in range(5)]).write.parquet(
        f"{folder}/documents.parquet"
    )
    with pytest.raises(Exception, match="made up failure"):
        corpus_pipeline.run(spark, folder, str(work_dir))
    assert sorted(
        row.doc_id
        for row in corpus_pipeline.run(spark, folder, str(work_dir)).collect()
    ) == [2, 3, 4]
    assert calls == ["thin", "fail_once", "fail_once"]
    assert json.loads((work_dir / "thin/finished.json").read_text())["rows"] == 3
    documents(spark, []).write.parquet(f"{folder}/other/documents.parquet")
    with pytest.raises(ValueError, match="rows made from"):
        corpus_pipeline.run(spark, f"{folder}/other", str(work_dir))


def test_empty_input(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []


@pytest.mark.parametrize(
    ("name", "rows_left"),
    [
        ("quality_rules", 6),
        ("near_dedup", 13),
        ("decontamination", 17),
        ("secret_redaction", 17),
        ("packing", 17),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, folder, name, rows_left
):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    result = stage(spark, docs, folder)
    if name == "packing":
        assert result.filter("piece = 0").count() == rows_left
    else:
        assert (result.dtypes, len(result.collect())) == (docs.dtypes, rows_left)
    assert stage(spark, documents(spark, []), folder).collect() == []
