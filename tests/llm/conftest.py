"""Shared fixtures for the training-data operator tests."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from stayledger.llm.byte_bpe import ByteBpe
from stayledger.llm.queries import default_tokenizer, read_table


@pytest.fixture(scope="session")
def sample_documents(spark: SparkSession, sample_exports: str) -> DataFrame:
    return read_table(spark, sample_exports, "documents")


@pytest.fixture(scope="session")
def sample_texts(sample_documents: DataFrame) -> dict[int, str]:
    return dict(sample_documents.select("doc_id", "text").collect())


@pytest.fixture(scope="session")
def tokenizer(spark: SparkSession) -> ByteBpe:
    return default_tokenizer(spark)


@pytest.fixture(scope="session")
def library_ids(tokenizer: ByteBpe):
    """Return a function that encodes a whole text into reference token IDs using the ``tokenizers`` library."""
    reference_tokenizer = Tokenizer.from_str(tokenizer.definition)
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
