"""Pipeline that converts raw documents into packed training sequences.

Each stage is a function ``(spark, docs, sf_dir)`` applied to the full output of the previous stage. Its result is
checkpointed as Parquet on shared storage before the next stage reads it, so losing an executor never recomputes an
earlier stage. All stages except the last preserve their input columns. ``sf_dir`` contains ``documents.parquet`` and
``benchmark.parquet``. Every stage returns an empty result for empty input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.llm.decontamination import drop_contaminated
from stayledger.llm.near_duplicates import drop_near_duplicates
from stayledger.llm.quality import drop_rejected
from stayledger.llm.queries import pack_documents, read_table
from stayledger.llm.secret_scan import MASK, redact_secrets
from stayledger.llm.steps import run_with_checkpoint
from stayledger.runtime.scratch import create_scratch_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive, or outliers for their language and source."""
    return drop_rejected(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID per SimHash group. Duplicate rows share a group, as do all blank texts."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row whose own text quotes a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def secret_redaction(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars`` for masked texts. Other rows, including null texts, are unchanged."""
    n_chars = F.when(F.col("text").contains(MASK), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redact_secrets(docs).withColumn("n_chars", n_chars)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its ``token_ids`` and sequence position. Treats null text as empty."""
    return pack_documents(docs, keep_ids=True)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("secret_redaction", secret_redaction),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Apply ``STAGES`` to the documents and return the final stage's output.

    With a ``work_dir`` on shared storage, each stage's output and row count are checkpointed under its name, and an
    interrupted run resumes after the last completed stage. Use a new ``work_dir`` when the input changes.
    """
    work_dir = work_dir or create_scratch_folder(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = run_with_checkpoint(
            spark,
            f"{work_dir}/{name}",
            str(sf_dir),
            partial(stage, spark, docs, sf_dir),
        )
    return docs
