"""Tokenize text on ASCII whitespace and count words across a corpus."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.llm.batches import (
    MAX_CHUNK_BYTES,
    Batches,
    map_batches,
    offsets,
    chunk_indices,
)

_COUNTS_SCHEMA = pa.schema(
    [("label", pa.int32()), ("word", pa.string()), ("count", pa.int64())]
)
_BINS_PER_DOUBLING = 8


class Words(NamedTuple):
    """Dictionary-encoded words. Text ``i`` is ``ids[bounds[i]:bounds[i + 1]]``, as indices into ``vocabulary``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Tokenize and dictionary-encode ``texts``, so that per-word computations run once per distinct word."""
        words, bounds = split_words(texts)
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words in ``texts``, in order, and each text's offsets into it."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    return tokens.filter(is_word), offsets(is_word)[token_lists.offsets.to_numpy()]


def partial_word_counts(
    texts: DataFrame, normalize: Callable[[pa.Array], pa.Array]
) -> DataFrame:
    """Pre-aggregate rows of ``label`` and ``text`` into rows of ``label``, normalized ``word`` and ``count``.

    The caller must sum the partial counts. Each word produces only a few rows per chunk of text, so frequent words
    do not skew the shuffle.
    """

    def count_words(batches: Batches) -> Batches:
        for batch in batches:
            for label in batch["label"].unique():
                label_texts = batch["text"].filter(pc.equal(batch["label"], label))
                for chunk in chunk_indices(
                    pc.binary_length(label_texts).to_numpy(), 4 * MAX_CHUNK_BYTES
                ):
                    words, counts = (
                        split_words(label_texts.take(chunk).cast(pa.string()))[0]
                        .value_counts()
                        .flatten()
                    )
                    yield pa.record_batch(
                        [pa.repeat(label, len(words)), normalize(words), counts],
                        _COUNTS_SCHEMA,
                    )

    return map_batches(
        texts.select(F.col("label").cast("int"), "text"), count_words, _COUNTS_SCHEMA
    )


def top_k_count_threshold(counts: DataFrame, limit: int) -> int:
    """Return a minimum ``count`` that keeps at most ``limit`` rows, using a log histogram of a few hundred bins."""
    histogram = counts.groupBy(F.floor(F.log2("count") * _BINS_PER_DOUBLING)).agg(
        F.max("count"), F.count("*")
    )
    for _, max_count, num_rows in sorted(histogram.collect(), reverse=True):
        limit -= num_rows
        if limit < 0:
            return max_count + 1
    return 1
