"""Batched, scaled forward-backward algorithm for linear-chain models.

See Rabiner, "A Tutorial on Hidden Markov Models" (1989). Each step is normalised to avoid underflow on long sequences.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from stayledger.llm.batches import offsets, ranges, segment_sums

# Segmenting a sequence multiplies its compute cost by the number of states, so only long sequences are split.
LONG_STEPS = 8_192
SEGMENT_STEPS = 512


class Posterior(NamedTuple):
    """Per-position state marginals, and expected counts of initial states and transitions."""

    states: np.ndarray
    starts: np.ndarray
    transitions: np.ndarray
    log_totals: np.ndarray


class SequenceBatch:
    """Sequences ``symbols[bounds[i]:bounds[i + 1]]``, packed in time-major order to vectorise each step.

    The weight of a state path is the product of its initial ``start`` weight, its ``transitions`` and
    ``potentials[symbol, state]`` at every position. Probabilities give a hidden Markov model (HMM), and exponentiated
    scores give a conditional random field (CRF).

    Long sequences are split into segments that are processed in parallel. Each segment's boundary messages are first
    computed from transfer matrix products, so the results exactly match those of the unsplit sequence.
    """

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray):
        seq_lengths = np.diff(bounds)
        n_segments = np.where(
            seq_lengths > LONG_STEPS,
            -(-seq_lengths // SEGMENT_STEPS),
            np.minimum(seq_lengths, 1),
        )
        segment_idx = ranges(np.zeros_like(n_segments), n_segments)
        self._symbols = symbols
        self._bounds = bounds
        self._sequels = np.flatnonzero(segment_idx)
        self._cuts = np.append(
            np.repeat(bounds[:-1], n_segments) + SEGMENT_STEPS * segment_idx,
            len(symbols),
        )

        lengths = np.diff(self._cuts)
        self._longest_first = np.argsort(-lengths, kind="stable")
        steps = offsets(len(lengths) - np.cumsum(np.bincount(lengths))[:-1])
        self._steps = list(zip(steps[:-1].tolist(), steps[1:].tolist()))
        self._place = steps[ranges(np.zeros_like(lengths), lengths)] + np.repeat(
            self._longest_first.argsort(), lengths
        )
        self._by_step = np.empty(len(symbols), np.intp)
        self._by_step[self._place] = symbols

    def log_totals(
        self, start: np.ndarray, transitions: np.ndarray, potentials: np.ndarray
    ) -> np.ndarray:
        """Return each sequence's log partition function (natural log of its total path weight), or 0 if it is empty."""
        forward_msgs, _ = self._surroundings(start, transitions, potentials)
        return self._summed_logs(
            self._forward(forward_msgs, transitions, potentials)[1]
        )

    def posterior(
        self, start: np.ndarray, transitions: np.ndarray, potentials: np.ndarray
    ) -> Posterior:
        """Compute state posteriors with forward-backward. ``states`` follows the order of the input symbols."""
        forward_msgs, backward_msgs = self._surroundings(start, transitions, potentials)
        forward, scales = self._forward(forward_msgs, transitions, potentials)
        backward = potentials.take(self._by_step, axis=0)
        backward /= scales
        first_idx = self._place[self._cuts[:-1]]
        last_idx = self._place[self._cuts[1:] - 1]
        boundary_forward = forward[last_idx[self._sequels - 1]]
        backward[last_idx] *= backward_msgs
        forward[last_idx] *= backward_msgs
        pair_weights = np.zeros_like(transitions)
        transitions_t = transitions.T.copy()
        for (prev_begin, _), (begin, end) in zip(
            self._steps[-2::-1], self._steps[:0:-1]
        ):
            prev_rows = slice(prev_begin, prev_begin + end - begin)
            pair_weights += forward[prev_rows].T.dot(backward[begin:end])
            beta = backward[begin:end].dot(transitions_t)
            backward[prev_rows] *= beta
            forward[prev_rows] *= beta
        pair_weights += boundary_forward.T.dot(backward[first_idx[self._sequels]])
        start_counts = forward[np.delete(first_idx, self._sequels)].sum(axis=0)
        marginals = forward.take(self._place, axis=0, out=backward, mode="clip")
        return Posterior(
            marginals,
            start_counts,
            pair_weights * transitions,
            self._summed_logs(scales),
        )

    def _forward(
        self, forward_msgs: np.ndarray, transitions: np.ndarray, potentials: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        forward = potentials.take(self._by_step, axis=0)
        scales = np.empty((len(self._by_step), 1))
        predicted = forward_msgs[self._longest_first]
        ones = np.ones((len(transitions), 1))
        for begin, end in self._steps:
            alpha = forward[begin:end]
            alpha *= predicted[: end - begin]
            alpha /= alpha.dot(ones, out=scales[begin:end])
            predicted = alpha.dot(transitions)
        return forward, scales

    def _surroundings(
        self, start: np.ndarray, transitions: np.ndarray, potentials: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the forward message into each segment's first state and the backward message into its last."""
        forward_msgs = np.tile(start, (len(self._cuts) - 1, 1))
        backward_msgs = np.ones_like(forward_msgs)
        final_alpha = np.empty_like(forward_msgs)
        transfers = self._transfers(
            np.union1d(self._sequels - 1, self._sequels), transitions, potentials
        )
        for segment in self._sequels:
            alpha = forward_msgs[segment - 1] @ transfers[segment - 1]
            final_alpha[segment - 1] = alpha / alpha.sum()
            forward_msgs[segment] = final_alpha[segment - 1] @ transitions
        for segment in self._sequels[::-1]:
            beta = transitions @ transfers[segment] @ backward_msgs[segment]
            backward_msgs[segment - 1] = beta / (final_alpha[segment - 1] @ beta)
        return forward_msgs, backward_msgs

    def _transfers(
        self, segments: np.ndarray, transitions: np.ndarray, potentials: np.ndarray
    ) -> dict:
        """Return each segment's transfer matrix: total path weight by first and last state, up to a scale factor."""
        segments = segments[np.argsort(-np.diff(self._cuts)[segments])]
        n_states = len(transitions)
        starts = self._cuts[segments]
        lengths = np.diff(self._cuts)[segments]
        transfers = potentials[self._symbols[starts], None, :] * np.eye(n_states)
        for step, n_active in enumerate(
            len(lengths) - np.cumsum(np.bincount(lengths))[1:-1], start=1
        ):
            updated = (
                transfers[:n_active]
                .reshape(-1, n_states)
                .dot(transitions)
                .reshape(-1, n_states, n_states)
            )
            updated *= potentials[self._symbols[starts[:n_active] + step], None, :]
            np.divide(
                updated,
                updated.sum(axis=(1, 2), keepdims=True),
                out=transfers[:n_active],
            )
        return dict(zip(segments, transfers))

    def _summed_logs(self, scales: np.ndarray) -> np.ndarray:
        return segment_sums(np.log(scales[self._place, 0]), self._bounds)
