"""A weighted backoff automaton over the n-grams of one block of text.

Each history observed in training is a state. It has an outgoing arc for every token observed after
it, and a failure arc to the same history with its oldest token removed:

    P(w | h) = (c(h w) + s(h) * P(w | shorter h)) / (c(h) + s(h))     on an arc
    P(w | h) = s(h) / (c(h) + s(h)) * P(w | shorter h)                through the failure arc

This is interpolation with a Dirichlet prior whose strength s(h) grows as a power of c(h), so a
frequent history still reserves probability mass for unseen tokens. All weights are derived from
n-gram counts alone, and each state's outgoing probabilities sum to 1. The root state (the empty
history) uses add-one smoothing and accepts any token.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from equisift.errors import SettingsError
from equisift.llm.words import extend_fingerprints

# End-of-text token. It also serves as the initial history of the next text.
END = 0

_ROOT = 0
_TOKENS_PER_LANE = 128


@dataclass(frozen=True)
class Smoothing:
    """Smoothing settings: n-grams of up to `order` tokens and `s(h) = scale * c(h) ** exponent`."""

    order: int = 3
    scale: float = 8.0
    exponent: float = 0.75

    def __post_init__(self) -> None:
        if self.order < 1 or not self.scale > 0:
            raise SettingsError("order must be at least 1, and scale positive")


def ngram_fingerprints(
    tokens: np.ndarray, token_fingerprints: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the end positions and fingerprints of all n-grams, for n = 1 to `order`.

    `tokens` holds complete texts, each terminated by END. An n-gram may start with the END that
    precedes its text, but never extends into the previous text.
    """
    unigram_fingerprints = token_fingerprints[tokens]
    fingerprints = unigram_fingerprints
    is_valid = np.ones(len(tokens), bool)
    for n in range(1, order + 1):
        if n > 1:
            fingerprints = extend_fingerprints(
                np.roll(fingerprints, 1), unigram_fingerprints
            )
        if n > 2:
            is_valid = np.roll(is_valid & (tokens != END), 1)
        yield np.flatnonzero(is_valid), fingerprints[is_valid]


class BackoffAutomaton:
    """A backoff automaton restricted to the states and arcs reachable by a token stream.

    `counts[n - 1]` holds the training counts of the stream's distinct n-grams, sorted by
    fingerprint. `root_mass` is the number of training tokens plus the vocabulary size plus one.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        token_fingerprints: np.ndarray,
        counts: Sequence[np.ndarray],
        root_mass: int,
        smoothing: Smoothing,
    ) -> None:
        self._order = smoothing.order
        self._n_tokens = len(token_fingerprints)
        self.token_counts = np.empty(self._n_tokens, np.int64)
        labels, weights, targets = [], [], []
        state_counts = [np.ones(1, np.int64)]
        failure_targets = [np.full(1, _ROOT, np.int32)]

        # State, count and probability of the (n - 1)-gram ending at each position.
        state_at = np.full(len(tokens), _ROOT, np.int32)
        count_at = np.zeros(len(tokens), np.int64)
        probability_at = np.zeros(len(tokens))
        ngrams = ngram_fingerprints(tokens, token_fingerprints, smoothing.order)
        for n, ((ends, fingerprints), count) in enumerate(
            zip(ngrams, counts, strict=True), 1
        ):
            ngram_ids = np.unique(fingerprints, return_inverse=True)[1]
            ngram_pos = np.empty(len(count), np.int64)
            ngram_pos[ngram_ids] = ends
            token, is_seen = tokens[ngram_pos], count > 0
            if n == 1:
                self.token_counts[tokens] = count[ngram_ids]
                probability = (count + 1) / root_mass
            else:
                history_count = np.maximum(count_at[ngram_pos - 1], 1)
                prior_strength = smoothing.scale * history_count**smoothing.exponent
                probability = count + prior_strength * probability_at[ngram_pos]
                probability /= history_count + prior_strength

            # An n-gram that cannot be extended gets no state; its arc targets its suffix's state.
            is_state = is_seen & (n < smoothing.order) & ((token != END) | (n == 1))
            target = state_at[ngram_pos]
            failure_targets.append(target[is_state])
            target[is_state] = sum(map(len, state_counts)) + np.arange(is_state.sum())
            state_counts.append(count[is_state])
            labels.append(self._label(state_at[ngram_pos - 1], token)[is_seen])
            weights.append(np.log10(probability[is_seen]))
            targets.append(target[is_seen])
            state_at[ends], count_at[ends] = target[ngram_ids], count[ngram_ids]
            probability_at[ends] = probability[ngram_ids]

        self._arcs = pd.Index(np.concatenate(labels))
        self._arc_weights = np.concatenate(weights)
        self._arc_targets = np.concatenate(targets)
        history_count = np.concatenate(state_counts)
        prior_strength = smoothing.scale * history_count**smoothing.exponent
        self._failure_weights = np.log10(
            prior_strength / (history_count + prior_strength)
        )
        self._failure_weights[_ROOT] = -np.log10(root_mass)
        self._failure_targets = np.concatenate(failure_targets)

    def log_probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's log10 probability, computed in a single left-to-right pass.

        A state depends only on the last `order - 1` tokens, so the stream is split into vectorized
        lanes that advance in lockstep. Each lane first warms up on that many preceding tokens.
        """
        lane_starts = np.arange(0, len(tokens), _TOKENS_PER_LANE)
        states = np.full(len(lane_starts), _ROOT, np.int32)
        step_log_probs = [
            self._advance(states, tokens.take(lane_starts + step, mode="wrap"))
            for step in range(1 - self._order, _TOKENS_PER_LANE)
        ]
        return np.column_stack(step_log_probs[self._order - 1 :]).ravel()[: len(tokens)]

    def _advance(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance `states` in place, backing off until an arc matches, and return path weights."""
        path_weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = self._arcs.get_indexer(self._label(states[pending], tokens[pending]))
            matched = pending[arcs >= 0]
            unmatched = pending[arcs < 0]
            arcs = arcs[arcs >= 0]
            path_weights[matched] += self._arc_weights[arcs]
            states[matched] = self._arc_targets[arcs]
            path_weights[unmatched] += self._failure_weights[states[unmatched]]
            pending = unmatched[states[unmatched] != _ROOT]
            states[unmatched] = self._failure_targets[states[unmatched]]
        return path_weights

    def _label(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        return states.astype(np.int64) * self._n_tokens + tokens
