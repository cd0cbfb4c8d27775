"""A SimHash index for matching benchmark items against sliding windows of the same size in a text.

Each fingerprint is split into four 16-bit blocks. Two fingerprints within Hamming distance ``radius`` have at least
one block within ``radius // 4``, so indexing every such variant of an item's blocks finds all neighbors by exact
lookup. See Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (CVPR 2012).

The radius alone can miss similar windows, because truncating a quote can flip many fingerprint bits. Windows with
enough shingle overlap are therefore also candidates, so the results equal a brute-force comparison of every window
with every item.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from stayledger.llm.batches import from_byte_buffers, offsets, ranges, to_byte_buffers
from stayledger.llm.words import Words

_BLOCKS, _BLOCK_VALUES = 4, 1 << 16
_PROBE_BATCH_SIZE = 1 << 13
_BLOCK_BASES = np.tile(np.arange(_BLOCKS) * _BLOCK_VALUES, _PROBE_BATCH_SIZE)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 22

# Matches non-ASCII separators and characters of scripts written without spaces, where each character counts as a word.
_WORD_BREAKS = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\pL\pM\pN\x00-\x7F]"
_ASCII_BREAKS = np.array(
    [code if code > 0x7F or chr(code).isalnum() else ord(" ") for code in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class MatchConfig:
    """Matching thresholds: windows within ``radius`` bits are candidates, and matches need at least ``min_similarity``.

    Fingerprints are built from unigrams, so they are robust to small edits: changing one word in thirty flips five
    bits on average. Lookups get slower as ``radius // 4`` grows. Matches outside the radius are found by shingles.

    Each distinct window size costs one pass over a text, so an item's size is rounded down to ``size_bits``
    significant bits and a centered window of that size is fingerprinted. Similarity always uses the whole item.
    """

    radius: int = 11
    shingle_words: int = 5
    min_similarity: float = 0.8
    size_bits: int = 3

    def window_size(self, item_size: int) -> int:
        """Return the fingerprint window size for an item. With 3 bits, it covers more than 80% of the item."""
        dropped_bits = max(item_size.bit_length() - self.size_bits, 0)
        return item_size >> dropped_bits << dropped_bits


class Match(NamedTuple):
    """The window of a text that is most similar to an item. Ties go to the earliest window."""

    item: int
    first_word: int
    n_words: int
    distance: int
    similarity: float


def split_normalized_words(texts: pa.Array) -> Words:
    """Tokenize into lowercase alphanumeric words, so that matching ignores case, punctuation and whitespace."""
    data, bounds = to_byte_buffers(
        pc.replace_substring_regex(pc.utf8_lower(texts), _WORD_BREAKS, r" \1 ")
    )
    return Words.of(
        from_byte_buffers(
            pa.string(),
            np.frombuffer(data.tobytes().translate(_ASCII_BREAKS), np.uint8),
            bounds,
        )
    )


def weighted_similarity(
    window: Sequence[str], item: Sequence[str], shingle_words: int
) -> float:
    """Return the fraction of an item's shingles contained in a window, weighting each occurrence by character count.

    Other shingles in the window are ignored, so the words surrounding a quote do not lower its score.
    """

    def get_shingle_weights(words: Sequence[str]) -> Counter:
        weights = Counter()
        for shingle in zip(
            *(words[shift:] for shift in range(min(shingle_words, len(words))))
        ):
            weights[shingle] += sum(map(len, shingle))
        return weights

    item_weights = get_shingle_weights(item)
    return (item_weights & get_shingle_weights(window)).total() / item_weights.total()


class WindowFingerprints:
    """Computes sliding-window SimHash fingerprints over word hashes, in linear time for any window size."""

    def __init__(self, hashes: np.ndarray):
        dtype = np.int16 if len(hashes) < 1 << 14 else np.int32
        # Prefix sums of each bit, computed on several narrow lanes packed into each 64-bit word.
        bit_counts = np.zeros((len(hashes) + 1, 64), dtype)
        bit_counts[1:] = np.unpackbits(
            hashes.view(np.uint8), bitorder="little"
        ).reshape(-1, 64)
        np.cumsum(bit_counts.view(np.int64), axis=0, out=bit_counts.view(np.int64))
        self._leads = 2 * bit_counts - np.arange(len(bit_counts), dtype=dtype)[:, None]

    def fingerprints(self, size: int, count: int) -> np.ndarray:
        """Fingerprint the first ``count`` windows of ``size`` words. A bit is set if over half the words set it."""
        end_sums = self._leads[size : size + count]
        return np.packbits(
            end_sums > self._leads[: len(end_sums)], bitorder="little"
        ).view(np.uint64)

    def between(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the fingerprint of each window ``[starts[i], stops[i])``."""
        return np.packbits(
            self._leads[stops] > self._leads[starts], bitorder="little"
        ).view(np.uint64)


class HammingIndex:
    """Finds all ``fingerprints`` within Hamming distance ``radius`` of a probe, for up to 8,192 probes at a time."""

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _BLOCKS
        )
        blocks = (
            fingerprints.view(np.uint16).reshape(-1, _BLOCKS) + _BLOCK_BASES[:_BLOCKS]
        )
        keys = (blocks[:, :, None] ^ flip_masks).ravel()
        self._owners = (
            np.argsort(keys, kind="stable") // (_BLOCKS * len(flip_masks))
        ).astype(np.int32)
        counts = np.bincount(keys, minlength=_BLOCKS * _BLOCK_VALUES)
        self._starts = offsets(counts).astype(np.int32)
        self._is_key = counts > 0

    def search(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe and fingerprint indices of all pairs within the radius, once per matching block."""
        keys = probes.view(np.uint16).astype(np.intp)
        keys += _BLOCK_BASES[: len(keys)]
        hits = self._is_key.take(keys, mode="wrap").nonzero()[0]
        starts = self._starts[keys[hits]]
        counts = self._starts[keys[hits] + 1] - starts
        probe_ids = np.repeat(hits // _BLOCKS, counts)
        candidate_ids = self._owners[ranges(starts, counts)]
        within_radius = (
            np.bitwise_count(probes[probe_ids] ^ self._fingerprints[candidate_ids])
            <= self._radius
        )
        return probe_ids[within_radius], candidate_ids[within_radius]


class WindowIndex:
    """An index of benchmark items. Only the item texts are sent to workers, which build the lookup tables lazily."""

    def __init__(self, items: pa.Array, config: MatchConfig):
        self._items, self._matching = items, config

    def search(self, texts: pa.Array) -> list[list[Match]]:
        """Return each text's best match for every item it matches, ordered by item."""
        words = split_normalized_words(texts)
        shingle_words = self._matching.shingle_words
        best_matches: list[dict[int, Match]] = [{} for _ in range(len(texts))]
        hashes = _hash_words(words)
        shingles = _shingle_hashes(hashes, shingle_words)
        anchor_pairs = np.fromiter(self._anchored(words, shingles), (np.int64, 2))
        simhash_hits = self._by_fingerprint(words, hashes, anchor_pairs)
        shingle_hits = self._by_shingles(words, hashes, shingles, anchor_pairs)
        for text_id, start, size, item_id, distance in chain(
            simhash_hits, shingle_hits
        ):
            best = best_matches[text_id].get(item_id)
            first_word = start - int(words.bounds[text_id])
            if best and best.similarity == 1 and best.first_word <= first_word:
                continue
            window = _decode_words(words, start, size)
            item_words = _decode_words(
                self._words, self._words.bounds[item_id], self._sizes[item_id]
            )
            similarity = weighted_similarity(window, item_words, shingle_words)
            is_better = not best or (similarity, -first_word) > (
                best.similarity,
                -best.first_word,
            )
            if similarity >= self._matching.min_similarity and is_better:
                best_matches[text_id][item_id] = Match(
                    item_id, first_word, size, distance, similarity
                )
        return [sorted(matches.values()) for matches in best_matches]

    def _by_fingerprint(
        self, words: Words, hashes: np.ndarray, anchor_pairs: np.ndarray
    ) -> Iterator[list[int]]:
        """Yield ``[text_id, start, size, item_id, distance]`` for candidates within the radius, in text order."""
        anchor_keys = anchor_pairs @ [len(self._sizes), 1]
        max_item_size = self._sizes.max(initial=0)
        bounds = np.unique(words.bounds)
        for batch_start in range(0, len(hashes), _PROBE_BATCH_SIZE):
            low, high = bounds.searchsorted(
                [batch_start, batch_start + _PROBE_BATCH_SIZE]
            )
            batch_hashes = hashes[
                batch_start : batch_start + _PROBE_BATCH_SIZE + max_item_size
            ]
            batch_bounds = bounds[low : high + 1] - batch_start
            starts, item_ids, distances = self._near_windows(batch_hashes, batch_bounds)
            starts += batch_start
            text_ids = np.searchsorted(words.bounds, starts, side="right") - 1
            text_starts = words.bounds[text_ids]
            text_ends = words.bounds[text_ids + 1]
            # A window that crosses into the next text would make the result depend on row order.
            within_text = (starts == text_starts) | (
                starts + self._window_sizes[item_ids] <= text_ends
            )
            sizes = np.minimum(self._sizes[item_ids], text_ends - text_starts)
            starts = np.clip(
                starts - self._margins[item_ids], text_starts, text_ends - sizes
            )
            # A text with none of the item's anchors cannot reach the similarity threshold, so skip decoding it.
            pair_keys = text_ids * len(self._sizes) + item_ids
            has_anchor = anchor_keys.searchsorted(
                pair_keys, side="right"
            ) > anchor_keys.searchsorted(pair_keys)
            is_candidate = within_text & (
                has_anchor | (text_ends - text_starts == self._sizes[item_ids])
            )
            yield from np.unique(
                np.column_stack([text_ids, starts, sizes, item_ids, distances])[
                    is_candidate
                ],
                axis=0,
            ).tolist()

    def _near_windows(self, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return three rows (starts, item IDs and distances) for the windows within the radius.

        ``bounds`` delimits the texts. A text shorter than the window size is fingerprinted as a single window.
        """
        windows = WindowFingerprints(hashes)
        lengths = np.diff(bounds)
        results = [np.empty((3, 0), np.int64)]
        for size, item_ids, fingerprints, index in self._by_size:
            probes = windows.fingerprints(size, _PROBE_BATCH_SIZE)
            short_texts = np.flatnonzero(lengths < size)
            if len(short_texts):
                probes = np.resize(probes, min(len(hashes), _PROBE_BATCH_SIZE))
                probes[bounds[short_texts]] = windows.between(
                    bounds[short_texts], bounds[short_texts + 1]
                )
            starts, neighbors = index.search(probes)
            if len(starts):
                results.append(
                    [
                        starts,
                        item_ids[neighbors],
                        np.bitwise_count(probes[starts] ^ fingerprints[neighbors]),
                    ]
                )
        return np.concatenate(results, axis=1)

    def _by_shingles(
        self,
        words: Words,
        hashes: np.ndarray,
        shingles: np.ndarray,
        anchor_pairs: np.ndarray,
    ) -> Iterator[list[int]]:
        """Yield windows with enough weighted shingle overlap at any distance, in the ``_by_fingerprint`` format."""
        width = self._matching.shingle_words
        for text_id, item_id in anchor_pairs.tolist():
            text_start, text_end = words.bounds[text_id : text_id + 2].tolist()
            size, (item_shingles, weights, counts) = (
                min(int(self._sizes[item_id]), text_end - text_start),
                self._weighted[item_id],
            )
            text_shingles = shingles[text_start : text_end - width + 1]
            positions = item_shingles.searchsorted(text_shingles) % len(item_shingles)
            prefix_sums = offsets(
                np.where(
                    item_shingles[positions] == text_shingles, weights[positions], 0
                )
            )
            span = size - width + 1
            # Repeats beyond a shingle's count in the item are included, so this is an upper bound on the similarity.
            overlaps = (prefix_sums[span:] - prefix_sums[:-span]) / (weights @ counts)
            for start in (
                text_start + np.flatnonzero(overlaps >= self._matching.min_similarity)
            ).tolist():
                yield [
                    text_id,
                    start,
                    size,
                    item_id,
                    self._distance(hashes[start : start + size], item_id),
                ]

    def _anchored(
        self, words: Words, shingles: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield sorted ``(text_id, item_id)`` pairs where the text contains one of the item's anchor shingles."""
        anchors, item_ids, prefix_filter = self._anchors
        positions = np.flatnonzero(prefix_filter[shingles >> (64 - _FILTER_BITS)])
        positions = positions[
            anchors.searchsorted(shingles[positions], side="right")
            > anchors.searchsorted(shingles[positions])
        ]
        starts = positions.searchsorted(words.bounds[:-1])
        stops = positions.searchsorted(
            words.bounds[1:] - self._matching.shingle_words + 1
        )
        for text_id in np.flatnonzero(starts < stops).tolist():
            text_anchors = np.unique(
                shingles[positions[starts[text_id] : stops[text_id]]]
            )
            low = anchors.searchsorted(text_anchors)
            high = anchors.searchsorted(text_anchors, side="right")
            for item_id in np.unique(item_ids[ranges(low, high - low)]).tolist():
                yield text_id, item_id

    def _distance(self, window_hashes: np.ndarray, item_id: int) -> int:
        """Return the Hamming distance between the fingerprints of a window's middle words and an item."""
        size = min(int(self._window_sizes[item_id]), len(window_hashes))
        start = min(int(self._margins[item_id]), len(window_hashes) - size)
        return int(
            WindowFingerprints(window_hashes[start:]).fingerprints(size, 1)[0]
            ^ self._fingerprints[item_id]
        ).bit_count()

    @cached_property
    def _words(self) -> Words:
        return split_normalized_words(self._items)

    @cached_property
    def _sizes(self) -> np.ndarray:
        return np.diff(self._words.bounds)

    @cached_property
    def _window_sizes(self) -> np.ndarray:
        return np.array(
            [self._matching.window_size(size) for size in self._sizes.tolist()],
            np.int64,
        )

    @cached_property
    def _margins(self) -> np.ndarray:
        """The word offset of the fingerprinted window within each item."""
        return (self._sizes - self._window_sizes) // 2

    @cached_property
    def _weighted(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Each item's sorted distinct shingle hashes, with their character lengths and occurrence counts."""
        width = self._matching.shingle_words
        shingle_stats = []
        hashes = _shingle_hashes(_hash_words(self._words), width)
        char_offsets = offsets(
            pc.utf8_length(self._words.vocabulary).to_numpy()[self._words.ids]
        )
        for start, count in zip(
            self._words.bounds, np.maximum(self._sizes - width + 1, 0)
        ):
            shingles, positions, counts = np.unique(
                hashes[start : start + count], return_index=True, return_counts=True
            )
            shingle_stats.append(
                (
                    shingles,
                    char_offsets[start + positions + width]
                    - char_offsets[start + positions],
                    counts,
                )
            )
        return shingle_stats

    @cached_property
    def _anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted anchor hashes, their item IDs, and a bitmap filter on their leading bits.

        Anchors are an item's rarest shingles, chosen so that its other shingles alone cannot reach ``min_similarity``.
        """
        anchors = [np.empty(0, np.uint64)]
        item_ids = [np.empty(0, np.int64)]
        all_shingles, doc_freqs = np.unique(
            np.concatenate(anchors + [shingles for shingles, _, _ in self._weighted]),
            return_counts=True,
        )
        for item_id, (shingles, weights, counts) in enumerate(self._weighted):
            frequency_order = np.argsort(
                -doc_freqs[all_shingles.searchsorted(shingles)], kind="stable"
            )
            coverage = np.cumsum((weights * counts)[frequency_order]) / (
                weights @ counts
            )
            anchors.append(
                shingles[frequency_order[coverage >= self._matching.min_similarity]]
            )
            item_ids.append(np.full(len(anchors[-1]), item_id))
        hashes = np.concatenate(anchors)
        prefix_filter = np.zeros(1 << _FILTER_BITS, bool)
        prefix_filter[hashes >> (64 - _FILTER_BITS)] = True
        order = np.argsort(hashes)
        return hashes[order], np.concatenate(item_ids)[order], prefix_filter

    @cached_property
    def _fingerprints(self) -> np.ndarray:
        fingerprints = np.zeros(len(self._sizes), np.uint64)
        for _, item_ids, group_fingerprints, _ in self._by_size:
            fingerprints[item_ids] = group_fingerprints
        return fingerprints

    @cached_property
    def _by_size(self) -> list[tuple[int, np.ndarray, np.ndarray, HammingIndex]]:
        hashes = _hash_words(self._words)
        starts = self._words.bounds[:-1] + self._margins
        groups = []
        for size in np.unique(self._window_sizes[self._sizes > 0]).tolist():
            item_ids = np.flatnonzero(self._window_sizes == size)
            item_fingerprints = [
                WindowFingerprints(hashes[start : start + size]).fingerprints(size, 1)
                for start in starts[item_ids]
            ]
            fingerprints = np.concatenate(item_fingerprints)
            groups.append(
                (
                    size,
                    item_ids,
                    fingerprints,
                    HammingIndex(fingerprints, self._matching.radius),
                )
            )
        return groups


def _hash_words(words: Words) -> np.ndarray:
    word_bytes = words.vocabulary.cast(pa.binary()).to_numpy(False)
    return np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes))[
        words.ids
    ]


def _shingle_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    shingles = hashes
    for shift in range(1, width):
        shingles = shingles[:-1] * _HASH_MULTIPLIER + hashes[shift:]
    return shingles


def _decode_words(words: Words, start: int, size: int) -> list[str]:
    return (
        words.vocabulary.take(words.ids[start : start + size]).to_numpy(False).tolist()
    )
