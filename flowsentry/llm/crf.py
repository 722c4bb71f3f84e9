"""Batched linear-chain conditional random field (CRF).

Tokens are packed in time-major order: all first tokens, then all second tokens, and so on, longest
sequence first. A single NumPy operation then advances every sequence, without padding.
State 0 is the boundary state before the first token and after the last.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from flowsentry.llm.batches import lengths_to_offsets, concat_ranges


class SequenceBatch:
    """Packed layout of consecutive non-empty sequences. ``order`` lists token indices in time-major order.

    Score matrices have one row per state and one column per token, in that order.
    """

    def __init__(self, lengths: np.ndarray):
        longest_first = np.argsort(-lengths, kind="stable")
        n_active = np.cumsum(np.bincount(lengths)[:0:-1])[::-1]
        starts = lengths_to_offsets(lengths)[longest_first]
        self.order = starts[
            concat_ranges(np.zeros_like(n_active), n_active)
        ] + np.repeat(np.arange(len(n_active)), n_active)
        self._offsets = lengths_to_offsets(n_active)
        self._firsts = slice(len(lengths))
        self._lasts = self._offsets[lengths[longest_first] - 1] + np.arange(
            len(lengths)
        )

    def viterbi(self, emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        """Return each token's state on its sequence's best path; ties resolve to the lowest state."""
        scores = self._with_ends(emissions, transitions)
        steps = list(self._steps())
        for prev, curr in steps:
            scores[:, curr] += (scores[:, None, prev] + transitions[:, :, None]).max(
                axis=0
            )
        states = np.empty(len(self.order), np.intp)
        states[self._lasts] = scores[:, self._lasts].argmax(axis=0)
        for prev, curr in reversed(steps):
            states[prev] = (scores[:, prev] + transitions[:, states[curr]]).argmax(
                axis=0
            )
        return states

    def expectations(
        self, emissions: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token state marginals and expected transition counts using forward-backward."""
        scores = self._with_ends(emissions, transitions)
        emission_weights = np.exp(scores - scores.max(axis=0))
        transition_weights = np.exp(transitions)
        forward = emission_weights / emission_weights.sum(axis=0)
        backward = np.ones_like(emission_weights)
        steps = list(self._steps())
        for prev, curr in steps:
            unnormalized = emission_weights[:, curr] * (
                transition_weights.T @ forward[:, prev]
            )
            forward[:, curr] = unnormalized / unnormalized.sum(axis=0)
        transition_counts = np.zeros_like(transition_weights)
        for prev, curr in reversed(steps):
            backward_msg = emission_weights[:, curr] * backward[:, curr]
            backward_msg /= (
                forward[:, prev] * (transition_weights @ backward_msg)
            ).sum(axis=0)
            backward[:, prev] = transition_weights @ backward_msg
            transition_counts += transition_weights * (
                forward[:, prev] @ backward_msg.T
            )
        marginals = forward * backward
        return marginals, transition_counts + self._moves_at_ends(marginals)

    def count_transitions(self, one_hot: np.ndarray) -> np.ndarray:
        """Count the transitions in one-hot encoded state paths."""
        inner_counts = sum(
            one_hot[:, prev] @ one_hot[:, curr].T for prev, curr in self._steps()
        )
        return inner_counts + self._moves_at_ends(one_hot)

    def _steps(self) -> Iterator[tuple[slice, slice]]:
        """Yield aligned (previous, current) token slices for each time step after the first."""
        for (prev_start, _), (start, stop) in pairwise(
            pairwise(self._offsets.tolist())
        ):
            yield slice(prev_start, prev_start + stop - start), slice(start, stop)

    def _with_ends(self, emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        scores = np.array(emissions, order="C")
        scores[:, self._firsts] += transitions[0, :, None]
        scores[:, self._lasts] += transitions[:, 0, None]
        return scores

    def _moves_at_ends(self, marginals: np.ndarray) -> np.ndarray:
        transition_counts = np.zeros((len(marginals), len(marginals)))
        transition_counts[0] += marginals[:, self._firsts].sum(axis=1)
        transition_counts[:, 0] += marginals[:, self._lasts].sum(axis=1)
        return transition_counts
