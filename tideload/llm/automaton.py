"""A smoothed n-gram model as a weighted automaton with failure arcs (Allauzen et al., 2003).

Each state represents a history. Each n-gram seen in training is an arc, weighted by its log10
probability, from its history to its longest suffix that is also a history. If a state has no arc
for a token, its failure arc adds the backoff weight and drops the oldest token from the history.
The root state (the empty history) has an arc for every token.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd

ROOT_STATE = 0
TOKENS_PER_LANE = 128


class Ngrams(NamedTuple):
    """Distinct n-grams of one order: their training counts, their last tokens, and the indices
    of their histories (last token dropped) and suffixes (first dropped) among the (n-1)-grams.
    """

    counts: np.ndarray
    tokens: np.ndarray
    histories: np.ndarray
    suffixes: np.ndarray


@dataclass(frozen=True)
class Smoothing:
    """Additive smoothing for unigrams, and a lower-order Dirichlet prior for longer n-grams:

        P(w | h) = (c(h w) + m(h) P(w | shorter h)) / (c(h) + m(h))

    The prior mass ``m(h)`` is ``novelty * c(h) ** growth``. It grows sublinearly with the count,
    so frequent histories rely less on the prior, and only raw counts are required.
    """

    pseudocount: float = 0.5
    novelty: float = 8.0
    growth: float = 0.8

    def mass(self, history_counts: np.ndarray) -> np.ndarray:
        return self.novelty * np.maximum(history_counts, 1) ** self.growth


class BackoffAutomaton:
    """A backoff automaton built from n-gram counts. Token ids start at 0.

    ``probabilities`` and ``counts`` describe the unigrams, and ``higher_orders`` lists the bigrams,
    trigrams and so on. Arcs for the ``end`` token return to the root state.
    """

    def __init__(
        self,
        probabilities: np.ndarray,
        counts: np.ndarray,
        higher_orders: Sequence[Ngrams],
        end: int,
        smoothing: Smoothing,
    ):
        self.alphabet = len(counts)
        self.memory = len(higher_orders)
        tokens = np.arange(self.alphabet)
        state_offset = ROOT_STATE + 1
        suffix_states = np.full(self.alphabet, ROOT_STATE, np.int32)
        arc_keys = [tokens]
        weights = [np.log10(probabilities)]
        targets = [
            np.where(
                (tokens != end) & bool(higher_orders), state_offset + tokens, ROOT_STATE
            )
        ]
        failures, backoffs = [[ROOT_STATE]], [[0.0]]

        for ngrams in higher_orders:
            prior_mass = smoothing.mass(counts)
            total_mass = counts + prior_mass
            failures.append(suffix_states)
            backoffs.append(np.log10(prior_mass / total_mass))

            prior_counts = prior_mass[ngrams.histories] * probabilities[ngrams.suffixes]
            probabilities = (ngrams.counts + prior_counts) / total_mass[
                ngrams.histories
            ]
            seen = np.flatnonzero(ngrams.counts)
            suffix_states = state_offset + ngrams.suffixes
            arc_keys.append(
                self._name(state_offset + ngrams.histories[seen], ngrams.tokens[seen])
            )
            weights.append(np.log10(probabilities[seen]))
            state_offset = state_offset + len(counts)
            counts = ngrams.counts
            next_states = (
                suffix_states[seen]
                if ngrams is higher_orders[-1]
                else state_offset + seen
            )
            targets.append(
                np.where(ngrams.tokens[seen] == end, ROOT_STATE, next_states)
            )

        self.arcs = pd.Index(np.concatenate(arc_keys))
        self.weights = np.concatenate(weights)
        self.targets = np.concatenate(targets, dtype=np.int32)
        self.failures = np.concatenate(failures)
        self.backoffs = np.concatenate(backoffs)

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Consume tokens in order from the root state and return each token's log10 probability.

        A state depends only on the last ``memory`` tokens, so the stream is split into vectorized
        lanes. Each lane starts that many tokens early to recover its correct initial state.
        """
        n_lanes = -(-len(tokens) // TOKENS_PER_LANE)
        padded = np.pad(tokens, (self.memory, n_lanes * TOKENS_PER_LANE - len(tokens)))
        states = np.full(n_lanes, ROOT_STATE)
        log_probs = np.zeros((self.memory + TOKENS_PER_LANE, n_lanes))
        for position, weights in enumerate(log_probs):
            if position == self.memory:
                states[0] = ROOT_STATE
            self._step(states, padded[position::TOKENS_PER_LANE][:n_lanes], weights)
        return log_probs[self.memory :].T.ravel()[: len(tokens)]

    def _step(
        self, states: np.ndarray, tokens: np.ndarray, weights: np.ndarray
    ) -> None:
        """Advance each lane's state by one token and accumulate the arc weights, both in place."""
        pending = np.arange(len(states))
        while len(pending):
            arcs = self.arcs.get_indexer(self._name(states[pending], tokens[pending]))
            matched = pending[arcs >= 0]
            pending = pending[arcs < 0]
            arcs = arcs[arcs >= 0]
            weights[matched] += self.weights[arcs]
            states[matched] = self.targets[arcs]
            weights[pending] += self.backoffs[states[pending]]
            states[pending] = self.failures[states[pending]]

    def _name(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        return states.astype(np.int64) * self.alphabet + tokens
