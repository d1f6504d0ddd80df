"""The scaled forward-backward algorithm for hidden Markov models (Rabiner, 1989), vectorised over sequences."""

import math
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np

from quartercast.llm.arrays import (
    TimeMajorLayout,
    counts_to_offsets,
    concat_ranges,
    segment_sums,
)


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM defined by ``start[state]``, ``transitions[from, to]`` and ``emissions[symbol, state]`` probabilities."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "HiddenMarkovModel":
        """Normalise positive counts into a model. Columns are states; rows are start (one), transitions, emissions."""
        (start,), transitions, emissions = np.split(counts, [1, 1 + counts.shape[1]])
        row_sums = transitions.sum(axis=1, keepdims=True)
        return cls(
            start / start.sum(),
            transitions / row_sums,
            emissions / emissions.sum(axis=0),
        )

    def log10_likelihoods(
        self, symbols: np.ndarray, offsets: np.ndarray, longest: int = 32_768
    ) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalised over all state paths.

        Sequences longer than ``longest`` are processed separately in chunks, because a few such outliers would leave
        most time steps with too small a batch to vectorise efficiently.
        """
        lengths = np.diff(offsets)
        short_lengths = np.where(lengths > longest, 0, lengths)
        log_probs = self._forward(
            symbols[concat_ranges(offsets[:-1], short_lengths)],
            counts_to_offsets(short_lengths),
        )
        for i in np.flatnonzero(lengths > longest):
            log_probs[i] = self._forward_in_stretches(
                symbols[offsets[i] : offsets[i + 1]]
            )
        return log_probs

    def _forward(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        layout = TimeMajorLayout(offsets)
        observations = symbols[layout.order]
        scales = np.empty(len(symbols))
        ones = np.ones(len(self.start))
        prior = np.broadcast_to(self.start, (layout.first.stop, len(self.start)))
        for _, curr in chain([(None, layout.first)], layout.steps()):
            joint = prior[: curr.stop - curr.start] * self.emissions.take(
                observations[curr], axis=0
            )
            scales[curr] = scale = joint @ ones
            prior = (joint / scale[:, None]) @ self.transitions
        return segment_sums(np.log10(layout.restore(scales)), offsets, float)

    def _forward_in_stretches(self, symbols: np.ndarray) -> float:
        """Run a chunked forward pass. By linearity, chunk transfer matrices can be built as a batch, then composed."""
        chunk_size = math.isqrt(len(symbols))
        n_states = len(self.start)
        prefix, remainder = np.split(symbols, [chunk_size * chunk_size])
        transfer_matrices = np.tile(np.eye(n_states), (chunk_size, 1, 1))
        log_prob = 0.0
        for step_symbols in prefix.reshape(chunk_size, chunk_size).T:
            joint = (
                transfer_matrices
                * self.emissions.take(step_symbols, axis=0)[:, None, :]
            )
            scales = joint.sum(axis=(1, 2), keepdims=True)
            transfer_matrices = (joint / scales) @ self.transitions
            log_prob = log_prob + np.log10(scales).sum()
        prior = self.start
        for matrix in transfer_matrices:
            unnormalised = prior @ matrix
            prior = unnormalised / unnormalised.sum()
            log_prob = log_prob + np.log10(unnormalised.sum())
        return (
            log_prob
            + replace(self, start=prior)._forward(
                remainder, np.array([0, len(remainder)])
            )[0]
        )

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Run the Baum-Welch E-step and return the expected counts in the layout used by ``from_counts``."""
        layout = TimeMajorLayout(offsets)
        observations = symbols[layout.order].astype(np.intp)
        transitions = self.transitions.astype(np.float32)
        ones = np.ones(len(self.start), np.float32)
        # The forward pass divides each row of ``emission_probs`` by its scaling factor, as the backward pass requires.
        emission_probs = self.emissions.astype(np.float32).take(observations, axis=0)
        state_probs = np.empty_like(emission_probs)
        state_probs[layout.first] = self.start
        for prev, curr in chain([(None, layout.first)], layout.steps()):
            if prev:
                np.matmul(state_probs[prev], transitions, out=state_probs[curr])
            emission_probs[curr] /= ((state_probs[curr] * emission_probs[curr]) @ ones)[
                :, None
            ]
            state_probs[curr] *= emission_probs[curr]

        pair_sums = np.zeros_like(self.transitions)
        for prev, curr in layout.steps(backwards=True):
            pair_sums += state_probs[prev].T @ emission_probs[curr]
            backward = emission_probs[curr] @ transitions.T
            state_probs[prev] *= backward
            emission_probs[prev] *= backward
        emissions = np.column_stack(
            [
                np.bincount(observations, probs, len(self.emissions))
                for probs in state_probs.T
            ]
        )
        return np.vstack(
            [
                state_probs[layout.first].sum(axis=0, dtype=float),
                pair_sums * self.transitions,
                emissions,
            ]
        )
