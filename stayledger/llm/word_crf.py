"""A linear-chain conditional random field (CRF) for word-level language identification.

See Lafferty, McCallum and Pereira, "Conditional Random Fields" (ICML 2001). A word's features are its character
n-grams, prefixes, suffixes and lexicon entry. Feature hashing maps them into a fixed-size table.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from stayledger.llm.batches import offsets, ranges, to_byte_buffers
from stayledger.llm.chains import SequenceBatch, Posterior
from stayledger.llm.words import Words

# A lexicon is an array indexed by word hash, matching Spark's ``xxhash64``. The entry is 0 for unseen words and
# ``1 + language * LEXICON_GRADES + grade`` otherwise; a higher grade means the word is rarer in other languages.
LEXICON_SLOTS = 1 << 20
LEXICON_GRADES = 3
_HASH_SEED = 42

_SLOT_BITS = 17
_GRAM_LENGTHS = (1, 2, 3)
_AFFIX_LENGTHS = (1, 2, 3, 4)
_GRAM, _PREFIX, _SUFFIX, _LEXICON = map(np.uint64, range(1, 5))
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_BATCH_SEQUENCES = 48
_MAX_SPLICES = 3
_LEARNING_RATE = 0.15


class _Features(NamedTuple):
    """Sparse word features: the word at index ``owners[i]`` has the feature whose weights are at ``slots[i]``."""

    owners: np.ndarray
    slots: np.ndarray
    words: int


@dataclass(frozen=True)
class WordCrf:
    """A CRF with feature weights ``weights[language, slot]`` and ``transitions[from, to]`` between adjacent words."""

    lexicon: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def train(
        cls,
        passages: pa.Array,
        labels: np.ndarray,
        num_languages: int,
        lexicon: np.ndarray,
        steps: int,
        seed: int,
    ) -> WordCrf:
        """Maximize the conditional likelihood with AdaGrad on sequences spliced from monolingual ``passages``.

        Splicing creates code-switching examples, which document-level labels do not provide. Lexicon features are
        dropped on alternate steps so that the model learns to label out-of-vocabulary words from characters alone.
        """
        model = cls(
            lexicon,
            np.zeros((num_languages, 1 << _SLOT_BITS), np.float32),
            np.zeros((num_languages, num_languages)),
        )
        words = Words.of(passages)
        rng = np.random.default_rng(seed)
        normalized_words = letters_of(words.vocabulary)
        weight_grad_sq = np.ones_like(model.weights)
        transition_grad_sq = np.ones_like(model.transitions)
        for step in range(steps if len(passages) else 0):
            ids, bounds, targets = _sample_spliced_batch(words, labels, rng)
            features = _extract_features(
                normalized_words.take(ids), lexicon if step % 2 else None
            )
            posterior = model._posterior(
                features, SequenceBatch(np.arange(len(ids)), bounds)
            )

            residuals = np.eye(num_languages)[targets] - posterior.states
            slots, slot_indices = np.unique(features.slots, return_inverse=True)
            gradient = np.stack(
                [
                    np.bincount(slot_indices, residual[features.owners], len(slots))
                    for residual in residuals.T
                ]
            )
            weight_grad_sq[:, slots] += gradient**2
            model.weights[:, slots] += (
                _LEARNING_RATE * gradient / np.sqrt(weight_grad_sq[:, slots])
            )

            gradient = -posterior.transitions
            next_positions = np.setdiff1d(np.arange(len(ids)), bounds)
            np.add.at(
                gradient, (targets[next_positions - 1], targets[next_positions]), 1
            )
            transition_grad_sq += gradient**2
            model.transitions[:] += (
                _LEARNING_RATE * gradient / np.sqrt(transition_grad_sq)
            )
        return model

    def marginals(
        self, normalized_words: pa.Array, sequences: SequenceBatch
    ) -> np.ndarray:
        """Return language probabilities for each word in ``sequences``, whose symbols index ``normalized_words``."""
        return self._posterior(
            _extract_features(normalized_words, self.lexicon), sequences
        ).states

    def _posterior(self, features: _Features, sequences: SequenceBatch) -> Posterior:
        scores = np.column_stack(
            [
                np.bincount(
                    features.owners, weights.take(features.slots), features.words
                )
                for weights in self.weights
            ]
        )
        potentials = np.exp(scores - scores.max(axis=1, keepdims=True))
        return sequences.posterior(
            np.ones(len(self.weights)), np.exp(self.transitions), potentials
        )


def letters_of(words: pa.Array) -> pa.Array:
    """Lowercase each word and remove non-letters. A word without letters becomes empty and has no features."""
    return pc.replace_substring_regex(pc.utf8_lower(words), r"\PL+", "")


def _extract_features(
    normalized_words: pa.Array, lexicon: np.ndarray | None
) -> _Features:
    codepoints = np.frombuffer(
        to_byte_buffers(normalized_words)[0].tobytes().decode().encode("utf-32-le"),
        "<u4",
    ).astype(np.uint64)
    lengths = pc.utf8_length(normalized_words).to_numpy()
    bounds = offsets(lengths)
    char_to_word = np.repeat(np.arange(len(lengths)), lengths)
    features = []
    ngrams = np.zeros(len(codepoints) + 1, np.uint64)
    for length in _AFFIX_LENGTHS:
        ngrams = (ngrams[:-1] + codepoints[length - 1 :]) * _HASH_MULTIPLIER
        eligible_words = np.flatnonzero(lengths >= length)
        features.append((eligible_words, ngrams[bounds[eligible_words]] ^ _PREFIX))
        features.append(
            (eligible_words, ngrams[bounds[eligible_words + 1] - length] ^ _SUFFIX)
        )
        if length in _GRAM_LENGTHS:
            within_word = char_to_word[: len(ngrams)] == char_to_word[length - 1 :]
            features.append(
                (char_to_word[: len(ngrams)][within_word], ngrams[within_word] ^ _GRAM)
            )
    if lexicon is not None:
        word_bytes = normalized_words.cast(pa.binary()).to_numpy(False)
        entries = lexicon[
            np.fromiter(map(xxh64_intdigest, word_bytes, repeat(_HASH_SEED)), np.uint64)
            % LEXICON_SLOTS
        ]
        features.append(
            (np.flatnonzero(lengths), entries[lengths > 0].astype(np.uint64) ^ _LEXICON)
        )
    word_indices, hashes = map(np.concatenate, zip(*features))
    return _Features(
        word_indices,
        ((hashes * _HASH_MULTIPLIER) >> np.uint64(64 - _SLOT_BITS)).view(np.int64),
        len(lengths),
    )


def _sample_spliced_batch(
    words: Words, labels: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Sample sequences that each concatenate a few spans of random passages. Return word IDs, bounds and labels."""
    span_offsets = offsets(rng.integers(1, _MAX_SPLICES + 1, _BATCH_SEQUENCES))
    passage_ids = rng.integers(len(labels), size=span_offsets[-1])
    passage_lengths = np.diff(words.bounds)[passage_ids]
    lengths = rng.integers(1, passage_lengths + 1)
    starts = words.bounds[passage_ids] + rng.integers(passage_lengths - lengths + 1)
    return (
        words.ids[ranges(starts, lengths)],
        offsets(lengths)[span_offsets],
        np.repeat(labels[passage_ids], lengths),
    )
