"""A hidden Markov model (HMM) language model, trained with Baum-Welch on the full corpus.

A text is tokenized into ASCII-lowercased words followed by one end token; a null or blank text is just the end token.
Hidden states emit symbols. The end token and each frequent word have a dedicated symbol. Every other word maps to the
symbol of its suffix class and gets a share of the class probability proportional to its training count plus one;
unseen words together count as one extra word per class. This bounds the size of the trained tables, while the full
word counts stay in a distributed table and every word still gets its own probability.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.llm.batches import (
    Batches,
    from_byte_buffers,
    to_list_array,
    map_batches,
    offsets,
    chunk_indices,
    to_byte_buffers,
    segment_sums,
    make_text_udf,
)
from stayledger.llm.chains import SequenceBatch
from stayledger.llm.expressions import sanitize_text
from stayledger.llm.words import Words, top_k_count_threshold, partial_word_counts
from stayledger.operators.joins import skew_safe_join
from stayledger.runtime.scratch import materialize, scratch_scope, write_scratch

log = logging.getLogger(__name__)

_END_SYMBOL = 0
_NUM_WORD_CLASSES = 255
_FIRST_WORD_SYMBOL = 1 + _NUM_WORD_CLASSES
_SYMBOL_DTYPE = np.uint16

_INIT_SYMBOLS = _FIRST_WORD_SYMBOL + 128
_INIT_ITERATIONS = 100
_PSEUDO_COUNT = 0.1
_MAX_CHUNK_SYMBOLS = 1 << 18
_SUMS_SCHEMA = pa.schema(
    [("row", pa.int64()), *((f"sum_{column}", pa.float64()) for column in range(16))]
)
_SCORE_TYPE = pa.struct(
    [
        ("n_tokens", pa.int64()),
        ("n_known", pa.int64()),
        ("log_counts", pa.float64()),
        ("score", pa.float64()),
        ("unlisted", pa.list_(pa.string())),
    ]
)


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and number of training passes over the corpus.

    At most ``own_symbols`` words, each seen at least ``min_own_count`` times, get a dedicated symbol. Counts for at
    most ``listed_words`` words are broadcast and the rest are looked up with a join; this limit never affects scores.
    """

    states: int = 8
    passes: int = 3
    own_symbols: int = 1 << 15
    min_own_count: int = 5
    listed_words: int = 1 << 18
    seed: int = 0


class Parameters(NamedTuple):
    """HMM probabilities: ``start[state]``, ``transitions[from, to]`` and ``emissions[symbol, state]``."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def from_counts(
        cls, start: np.ndarray, transitions: np.ndarray, emissions: np.ndarray
    ) -> Parameters:
        """Estimate probabilities from expected counts with additive smoothing."""
        return cls(
            *map(
                _normalize_counts,
                (start, transitions, emissions),
                (0, 1, 0),
                [_PSEUDO_COUNT] * 3,
            )
        )


class Alphabet(NamedTuple):
    """The most frequent ``words`` and their ``counts``, by descending count. The first ``own`` have dedicated symbols."""

    words: pa.Array
    counts: np.ndarray
    own: int

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol and count of each lowercased word. Out-of-vocabulary words have a count of 0."""
        indices = pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()
        symbols = np.where(
            indices < self.own, _FIRST_WORD_SYMBOL + indices, _class_symbols(words)
        )
        return symbols.astype(_SYMBOL_DTYPE), np.append(self.counts, 0)[indices]


class Tables(NamedTuple):
    """The model tables broadcast to workers. ``class_sizes`` holds the total add-one smoothed count of each class."""

    alphabet: Alphabet
    class_sizes: np.ndarray
    parameters: Parameters
    ends: int


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``log_likelihoods`` holds the log-likelihood of the training symbols before each pass."""

    tables: Tables
    unlisted_counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    log_likelihoods: tuple[float, ...]


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on the ``text`` column of ``docs``, including duplicate rows. Empty input produces a uniform model."""
    if (
        _FIRST_WORD_SYMBOL + config.own_symbols > np.iinfo(_SYMBOL_DTYPE).max
        or config.own_symbols > config.listed_words
    ):
        raise ValueError("own_symbols must be under 65,280 and at most listed_words")
    texts = docs.select(F.lit(0).alias("label"), sanitize_text().alias("text"))
    word_counts = (
        partial_word_counts(texts, pc.ascii_lower)
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    counts, distinct_words, metrics = write_scratch(word_counts, words=F.sum("count"))
    num_docs = docs.count()

    in_vocabulary = F.col("count") >= top_k_count_threshold(counts, config.listed_words)
    top_words = (
        counts.filter(in_vocabulary)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    frequencies = top_words["count"].to_numpy()
    symbol_threshold = max(
        config.min_own_count, top_k_count_threshold(counts, config.own_symbols)
    )
    words = top_words["word"].combine_chunks().cast(pa.string())
    vocabulary = Alphabet(
        words, frequencies, int((frequencies >= symbol_threshold).sum())
    )
    (class_sizes,) = _sum_arrays(
        counts.filter(F.col("count") < symbol_threshold),
        _class_sizes,
        [(_FIRST_WORD_SYMBOL,)],
    )

    with scratch_scope():
        encode_udf = make_text_udf(docs.sparkSession, _encode, vocabulary, pa.binary())
        sequences = materialize(texts.select(encode_udf("text").alias("symbols")))
        parameters, history = _baum_welch(
            sequences, _FIRST_WORD_SYMBOL + vocabulary.own, config
        )
    return LanguageModel(
        Tables(vocabulary, class_sizes + 1, parameters, num_docs),
        counts.filter(~in_vocabulary),
        train_tokens=(metrics["words"] or 0) + num_docs,
        distinct_tokens=distinct_words + min(num_docs, 1),
        log_likelihoods=history,
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each row of ``docs``, returning ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the model's exact log10 probability of the whole text. ``base_score`` is the log10 probability under
    an add-one smoothed unigram baseline, and ``n_known`` counts the tokens seen in training. Every row is scored
    regardless of its id, including duplicates. Other columns are ignored, and empty input produces empty output.
    Only words outside the broadcast vocabulary are shuffled, to look up their counts.
    """
    score_udf = make_text_udf(
        docs.sparkSession, _score_batch, model.tables, _SCORE_TYPE, by_length=True
    )
    with_row_ids = docs.select(
        "doc_id",
        score_udf(sanitize_text()).alias("scored"),
        F.monotonically_increasing_id().alias("row"),
    )
    scored = materialize(with_row_ids).select("row", "doc_id", "scored.*")
    rare_words = skew_safe_join(
        scored.select("row", F.explode("unlisted").alias("word")),
        model.unlisted_counts,
        ["word"],
        "inner",
    )
    rare_totals = rare_words.groupBy("row").agg(
        F.count("*").alias("known"), F.sum(F.log10(F.col("count") + 1)).alias("logs")
    )
    num_rare = F.coalesce("known", F.lit(0))
    rare_log_counts = F.coalesce("logs", F.lit(0.0))
    log_total = math.log10(model.train_tokens + model.distinct_tokens + 1)
    return scored.join(rare_totals, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + num_rare).alias("n_known"),
        (F.col("log_counts") + rare_log_counts - F.col("n_tokens") * log_total).alias(
            "base_score"
        ),
        (F.col("score") + rare_log_counts).alias("score"),
    )


def _baum_welch(
    sequences: DataFrame, num_symbols: int, config: TrainingConfig
) -> tuple[Parameters, tuple[float, ...]]:
    num_states = config.states
    init_size = min(num_symbols, _INIT_SYMBOLS)
    unigrams, bigrams = _sum_arrays(
        sequences,
        partial(_pair_counts, num_symbols, init_size),
        [(num_symbols,), (init_size, init_size)],
    )
    parameters = _init_parameters(unigrams, bigrams, config)
    history = []
    for _ in range(config.passes):
        shapes = [
            (),
            (num_states,),
            (num_states, num_states),
            (num_symbols, num_states),
        ]
        log_likelihood, *expected_counts = _sum_arrays(
            sequences, partial(_expected_counts, parameters), shapes
        )
        parameters = Parameters.from_counts(*expected_counts)
        history.append(float(log_likelihood))
        log.info(
            "pass %d of Baum-Welch began at a log-likelihood of %.1f",
            len(history),
            history[-1],
        )
    return parameters, tuple(history)


def _init_parameters(
    unigrams: np.ndarray, bigrams: np.ndarray, config: TrainingConfig
) -> Parameters:
    """Initialize the HMM by running EM on the bigram counts of frequent symbols.

    With random initialization, Baum-Welch would spend dozens of passes over the corpus on symmetry breaking.
    """
    num_states = config.states
    emissions = _normalize_counts(
        np.random.default_rng(config.seed).uniform(
            0.5, 1.5, (len(bigrams), num_states)
        ),
        axis=0,
    )
    joint = 1 + np.eye(num_states)
    for _ in range(_INIT_ITERATIONS):
        ratio = bigrams / (emissions @ joint @ emissions.T)
        update_factor = ratio @ emissions @ joint.T + ratio.T @ emissions @ joint
        joint = joint * (emissions.T @ ratio @ emissions) + _PSEUDO_COUNT
        emissions = _normalize_counts(
            emissions * update_factor, axis=0, pseudo_count=1e-3
        )
    membership = np.tile(joint.sum(axis=0), (len(unigrams), 1))
    membership[: len(bigrams)] *= emissions
    return Parameters.from_counts(
        joint.sum(axis=0),
        joint,
        unigrams[:, None] * _normalize_counts(membership, axis=1),
    )


def _sum_arrays(
    df: DataFrame,
    count_fn: Callable[[pa.RecordBatch], Iterator[Sequence]],
    shapes: Sequence[tuple[int, ...]],
) -> list[np.ndarray]:
    """Sum the arrays of the given shapes that ``count_fn`` yields, pre-aggregating in each task before the shuffle."""
    bounds = offsets(np.array([math.prod(shape) for shape in shapes]))
    width = len(_SUMS_SCHEMA) - 1
    height = -(-bounds[-1] // width)
    broadcast_fn = df.sparkSession.sparkContext.broadcast(count_fn)

    def sum_partition(batches: Batches) -> Batches:
        sums = np.zeros((height, width))
        for arrays in (
            arrays for batch in batches for arrays in broadcast_fn.value(batch)
        ):
            sums.ravel()[: bounds[-1]] += np.concatenate(
                [np.ravel(array) for array in arrays]
            )
        nonzero_rows = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch([nonzero_rows, *sums[nonzero_rows].T], _SUMS_SCHEMA)

    table = (
        map_batches(df, sum_partition, _SUMS_SCHEMA)
        .groupBy("row")
        .sum(*_SUMS_SCHEMA.names[1:])
        .toArrow()
    )
    broadcast_fn.destroy()
    totals = np.zeros((height, width))
    totals[table["row"].to_numpy()] = np.column_stack(
        [column.to_numpy() for column in table.columns[1:]]
    )
    return [
        totals.ravel()[start:stop].reshape(shape)
        for start, stop, shape in zip(bounds, bounds[1:], shapes)
    ]


def _iter_sequence_chunks(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Decode the stored sequences in chunks, yielding the symbols and per-text offsets of each chunk."""
    itemsize = np.dtype(_SYMBOL_DTYPE).itemsize
    for indices in chunk_indices(
        pc.binary_length(batch["symbols"]).to_numpy(),
        _MAX_CHUNK_SYMBOLS * itemsize,
        by_size=True,
    ):
        data, bounds = to_byte_buffers(batch["symbols"].take(indices).cast(pa.binary()))
        yield data.view(_SYMBOL_DTYPE).astype(np.intp), bounds // itemsize


def _pair_counts(size: int, seeded: int, batch: pa.RecordBatch) -> Iterator[Sequence]:
    for symbols, _ in _iter_sequence_chunks(batch):
        first, second = symbols[:-1], symbols[1:]
        bigram_ids = (first * seeded + second)[
            (first != _END_SYMBOL) & (first < seeded) & (second < seeded)
        ]
        yield np.bincount(symbols, minlength=size), np.bincount(
            bigram_ids, minlength=seeded * seeded
        )


def _expected_counts(
    parameters: Parameters, batch: pa.RecordBatch
) -> Iterator[Sequence]:
    for symbols, bounds in _iter_sequence_chunks(batch):
        posterior = SequenceBatch(symbols, bounds).posterior(*parameters)
        emission_counts = [
            np.bincount(symbols, state_probs, len(parameters.emissions))
            for state_probs in posterior.states.T
        ]
        yield posterior.log_totals.sum(), posterior.starts, posterior.transitions, np.column_stack(
            emission_counts
        )


def _class_sizes(batch: pa.RecordBatch) -> Iterator[Sequence]:
    yield [
        np.bincount(
            _class_symbols(batch["word"].cast(pa.string())),
            batch["count"].to_numpy() + 1,
            _FIRST_WORD_SYMBOL,
        )
    ]


def _class_symbols(words: pa.Array) -> np.ndarray:
    """Map each word to a suffix class by hashing its last two bytes."""
    data, bounds = to_byte_buffers(words)
    last_byte = data[bounds[1:] - 1].astype(np.intp)
    prev_byte = data[np.maximum(bounds[1:] - 2, bounds[:-1])].astype(np.intp)
    return 1 + (31 * prev_byte + last_byte) % _NUM_WORD_CLASSES


def _encode_with_end_symbols(
    words: Words, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.insert(
        symbols[words.ids], words.bounds[1:], _END_SYMBOL
    ), words.bounds + np.arange(len(words.bounds))


def _encode(alphabet: Alphabet, texts: pa.Array) -> pa.Array:
    words = Words.of(pc.ascii_lower(texts))
    return from_byte_buffers(
        pa.binary(),
        *_encode_with_end_symbols(words, alphabet.look_up(words.vocabulary)[0]),
    )


def _score_batch(tables: Tables, texts: pa.Array) -> pa.Array:
    """Score each text, treating words outside the broadcast vocabulary as unseen and returning them for lookup."""
    words = Words.of(pc.ascii_lower(texts))
    symbols, counts = tables.alphabet.look_up(words.vocabulary)
    log_counts = np.log10(counts + 1)
    is_unlisted = (counts == 0)[words.ids]
    class_sizes = tables.class_sizes[np.minimum(symbols, _NUM_WORD_CLASSES)]
    in_class_log_probs = np.where(
        symbols < _FIRST_WORD_SYMBOL, log_counts - np.log10(class_sizes), 0
    )
    sequence_log_probs = SequenceBatch(
        *_encode_with_end_symbols(words, symbols)
    ).log_totals(*tables.parameters) / math.log(10)
    num_words = np.diff(words.bounds)
    unlisted_bounds = offsets(is_unlisted)[words.bounds]
    fields = [
        num_words + 1,
        num_words - np.diff(unlisted_bounds) + min(tables.ends, 1),
        segment_sums(log_counts[words.ids], words.bounds) + math.log10(tables.ends + 1),
        segment_sums(in_class_log_probs[words.ids], words.bounds) + sequence_log_probs,
        to_list_array(words.vocabulary.take(words.ids[is_unlisted]), unlisted_bounds),
    ]
    return pa.StructArray.from_arrays(fields, fields=list(_SCORE_TYPE))


def _normalize_counts(
    counts: np.ndarray, axis: int, pseudo_count: float = 0.0
) -> np.ndarray:
    smoothed = counts + pseudo_count
    return smoothed / smoothed.sum(axis=axis, keepdims=True)
