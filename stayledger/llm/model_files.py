"""Save and load fitted models, so that a model can be trained once and reused by later applications.

A model folder contains arrays in NumPy format, JSON metadata and, for a language model, a Parquet table of rare-word
counts. Nothing is pickled, so loading a model never executes code from its files.
"""

from __future__ import annotations

import io
import json

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from stayledger.llm.html_content import ContentWeights, Kind
from stayledger.llm.language_id import LanguageIdentifier
from stayledger.llm.language_model import Alphabet, LanguageModel, Parameters, Tables
from stayledger.llm.word_crf import WordCrf
from stayledger.runtime.files import Location

_DESCRIPTION = "model.json"
_ARRAYS = "arrays.npz"
_UNLISTED_COUNTS = "unlisted_counts"


def save_weights(spark: SparkSession, weights: ContentWeights, folder: str) -> None:
    """Save main-content extraction weights to a new ``folder``."""
    _write(
        spark,
        folder,
        ContentWeights,
        {"counts": sorted(weights.counts.items()), "tag_cost": weights.tag_cost},
    )


def load_weights(spark: SparkSession, folder: str) -> ContentWeights:
    """Load weights saved by :func:`save_weights`."""
    metadata, _ = _read(spark, folder, ContentWeights)
    return ContentWeights(
        {Kind(*kind): tuple(counts) for kind, counts in metadata["counts"]},
        metadata["tag_cost"],
    )


def save_identifier(
    spark: SparkSession, identifier: LanguageIdentifier, folder: str
) -> None:
    """Save a language identifier to a new ``folder``."""
    _write(
        spark,
        folder,
        LanguageIdentifier,
        {"languages": identifier.languages},
        **vars(identifier.field),
    )


def load_identifier(spark: SparkSession, folder: str) -> LanguageIdentifier:
    """Load a language identifier saved by :func:`save_identifier`."""
    metadata, arrays = _read(spark, folder, LanguageIdentifier)
    return LanguageIdentifier(tuple(metadata["languages"]), WordCrf(**arrays))


def save_language_model(spark: SparkSession, model: LanguageModel, folder: str) -> None:
    """Save a language model to a new ``folder``. Executors write the rare-word counts, which grow with the corpus."""
    vocabulary, class_sizes, parameters, num_end_tokens = model.tables
    metadata = {
        "words": vocabulary.words.to_pylist(),
        "own": vocabulary.own,
        "ends": num_end_tokens,
        "train_tokens": model.train_tokens,
        "distinct_tokens": model.distinct_tokens,
        "log_likelihoods": model.log_likelihoods,
    }
    model.unlisted_counts.write.parquet(f"{folder}/{_UNLISTED_COUNTS}")
    _write(
        spark,
        folder,
        LanguageModel,
        metadata,
        counts=vocabulary.counts,
        class_sizes=class_sizes,
        **parameters._asdict(),
    )


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load a language model saved by :func:`save_language_model`."""
    metadata, arrays = _read(spark, folder, LanguageModel)
    vocabulary = Alphabet(
        pa.array(metadata["words"], pa.string()), arrays["counts"], metadata["own"]
    )
    parameters = Parameters(*(arrays[name] for name in Parameters._fields))
    return LanguageModel(
        Tables(vocabulary, arrays["class_sizes"], parameters, metadata["ends"]),
        spark.read.parquet(f"{folder}/{_UNLISTED_COUNTS}"),
        metadata["train_tokens"],
        metadata["distinct_tokens"],
        tuple(metadata["log_likelihoods"]),
    )


def _write(
    spark: SparkSession, folder: str, kind: type, metadata: dict, **arrays: np.ndarray
) -> None:
    """Write a model's arrays and metadata. The metadata goes last, so a partially saved model cannot be loaded."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    Location(spark, f"{folder}/{_ARRAYS}").write_bytes(buffer.getvalue())
    Location(spark, f"{folder}/{_DESCRIPTION}").publish_text(
        json.dumps({"kind": kind.__name__, **metadata})
    )


def _read(
    spark: SparkSession, folder: str, kind: type
) -> tuple[dict, dict[str, np.ndarray]]:
    metadata = json.loads(Location(spark, f"{folder}/{_DESCRIPTION}").read_text())
    if metadata["kind"] != kind.__name__:
        raise ValueError(
            f"{folder} holds a model of the kind {metadata['kind']}, not {kind.__name__}"
        )
    return metadata, dict(
        np.load(io.BytesIO(Location(spark, f"{folder}/{_ARRAYS}").read_bytes()))
    )
