"""Tests for the CLI, chunking within tasks, and result consistency across task retries."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from stayledger.llm.__main__ import main
from stayledger.llm.batches import chunk_indices, make_text_udf
from stayledger.llm.expressions import sanitize_text
from stayledger.llm.near_duplicates import near_duplicate_groups
from stayledger.llm.queries import pack_documents
from tests.llm.corpus import documents, to_sorted_tuples, generate_text


def test_cli_runs_job(spark, sample_exports, sample_documents, tmp_path):
    main(["token_counts", sample_exports, str(tmp_path / "counts")])
    assert (
        spark.read.parquet(str(tmp_path / "counts")).count() == sample_documents.count()
    )


def test_chunks_respect_size_limit_unless_single_value_exceeds_it():
    sizes = np.array([4, 9, 0, 3, 2, 1])
    assert [chunk.tolist() for chunk in chunk_indices(sizes, 5)] == [
        [0],
        [1],
        [2, 3, 4],
        [5],
    ]
    assert [chunk.tolist() for chunk in chunk_indices(sizes, 5, by_size=True)] == [
        [2, 5, 4],
        [3],
        [0],
        [1],
    ]


@pytest.mark.parametrize("by_length", [False, True])
def test_text_udf_preserves_row_order_across_chunks_with_invalid_utf8(spark, by_length):
    # The trailing byte is deliberately invalid UTF-8.
    text = F.concat(
        F.repeat(F.lit("é"), (F.col("id") * 7 % 11 * 50_000).cast("int")),
        F.lit(b"\xff").cast("string"),
    )
    length_udf = make_text_udf(
        spark, lambda _, texts: pc.utf8_length(texts), None, pa.int64(), by_length
    )
    actual = (
        spark.range(20, numPartitions=1)
        .withColumn("text", text)
        .select(length_udf(sanitize_text()))
        .collect()
    )
    assert actual == [(i * 7 % 11 * 50_000 + 1,) for i in range(20)]


@pytest.mark.parametrize(
    "job", [near_duplicate_groups, lambda docs: pack_documents(docs, keep_ids=True)]
)
def test_task_retries_do_not_change_results(spark, job):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")

    docs = documents(
        spark, [(doc_id, generate_text(doc_id % 30, 200)) for doc_id in range(60)]
    )
    assert to_sorted_tuples(
        job(docs.mapInArrow(fail_first_attempt, docs.schema)).collect()
    ) == to_sorted_tuples(job(docs).collect())
