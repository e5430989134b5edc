"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A sequence is split into segments: single tokens outside any entity, and entities chosen from a
lattice of candidates. A segmentation's score is the sum of each entity's span-level feature
weights for its label, plus a transition weight for each pair of consecutive segment labels.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Sequence
from typing import NamedTuple

import numpy as np

OUTSIDE = 0

_LEARNING_RATE = 0.5


class CandidateSegments(NamedTuple):
    """Candidate segments ending at one token: their start indices and equal-length feature lists."""

    starts: list[int]
    features: list[Sequence[Hashable]]


class Segment(NamedTuple):
    """An entity from token `start` (inclusive) to `end` (exclusive). Entity labels start at 1."""

    start: int
    end: int
    label: int


class _TrainingExample(NamedTuple):
    """A lattice as arrays sorted by segment end. Each token's first row is its outside segment."""

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray
    gold: np.ndarray
    gold_changes: np.ndarray


class SemiCrf:
    """A semi-CRF trained with AdaGrad on the conditional log-likelihood of the gold entities.

    Examples with a gold entity missing from their lattice cannot be learned from and are skipped.
    """

    def __init__(
        self,
        n_entity_labels: int,
        examples: Iterable[tuple[Sequence[CandidateSegments], Sequence[Segment]]],
        epochs: int = 3,
    ) -> None:
        self._n_labels = n_entity_labels + 1
        self._rows: dict[Hashable, int] = {}
        valid_examples = [
            indexed for example in examples if (indexed := self._index(*example))
        ]

        # Row 0 is reserved for unknown features and stays zero.
        self._weights = np.zeros((len(self._rows) + 1, self._n_labels))
        self._changes = np.zeros((self._n_labels, self._n_labels))
        weight_accumulator = np.ones_like(self._weights)
        transition_accumulator = np.ones_like(self._changes)
        for example in valid_examples * epochs:
            segment_grad, transition_grad = self._gradient(example)
            rows, inverse = np.unique(example.features, return_inverse=True)
            occurrence_grad = np.repeat(
                segment_grad.T, example.features.shape[1], axis=1
            )
            weight_grad = np.column_stack(
                [np.bincount(inverse.ravel(), grad) for grad in occurrence_grad]
            )
            weight_grad[rows == 0] = 0
            weight_accumulator[rows] += weight_grad**2
            transition_accumulator += transition_grad**2
            self._weights[rows] += (
                _LEARNING_RATE * weight_grad / np.sqrt(weight_accumulator[rows])
            )
            self._changes += (
                _LEARNING_RATE * transition_grad / np.sqrt(transition_accumulator)
            )

    def feature_weights(self) -> tuple[list[Hashable], np.ndarray]:
        """Return the known features and their per-label weights, with zero row 0 for unknown ones."""
        return list(self._rows), self._weights

    def least_winning_scores(self, length: int) -> np.ndarray:
        """Return per-label lower bounds on the feature score of a decoded entity of this length.

        Below the bound, labelling the tokens as outside scores higher whatever the adjacent labels.
        """
        transitions = self._changes
        max_incoming_gain = (transitions - transitions[:, [OUTSIDE]]).max(axis=0)
        max_outgoing_gain = (transitions - transitions[OUTSIDE]).max(axis=1, initial=0)
        min_scores = (
            (length - 1) * transitions[OUTSIDE, OUTSIDE]
            - max_incoming_gain
            - max_outgoing_gain
        )
        min_scores[OUTSIDE] = np.inf
        return min_scores

    def best_entities(
        self, lattice: Iterable[CandidateSegments], n_tokens: int
    ) -> list[Segment]:
        """Return the entities of the Viterbi segmentation, decoding boundaries and labels jointly."""
        labels = np.arange(self._n_labels)
        prefix_scores = np.empty((n_tokens + 1, self._n_labels))
        label_backpointers = np.zeros(prefix_scores.shape, np.int8)
        start_backpointers = np.zeros(prefix_scores.shape, np.int64)
        prefix_scores[0], best_scores = self._changes[OUTSIDE], np.zeros(1)
        for end, (starts, features) in enumerate(lattice, 1):
            best_scores = np.full(self._n_labels, -np.inf)
            if starts:
                rows = [
                    [self._rows.get(feature, 0) for feature in span]
                    for span in features
                ]
                candidate_scores = prefix_scores[starts] + self._weights[rows].sum(
                    axis=1
                )
                best_idx = candidate_scores.argmax(axis=0)
                best_scores, start_backpointers[end] = candidate_scores[
                    best_idx, labels
                ], np.take(starts, best_idx)
            best_scores[OUTSIDE], start_backpointers[end, OUTSIDE] = (
                prefix_scores[end - 1, OUTSIDE],
                end - 1,
            )
            next_scores = best_scores[:, None] + self._changes
            prefix_scores[end], label_backpointers[end] = next_scores.max(
                axis=0
            ), next_scores.argmax(axis=0)

        entities = []
        end = n_tokens
        label = int(best_scores.argmax())
        while end:
            start = int(start_backpointers[end, label])
            if label != OUTSIDE:
                entities.append(Segment(start, end, label))
            end = start
            label = int(label_backpointers[start, label])
        return entities[::-1]

    def _index(
        self, lattice: Sequence[CandidateSegments], entities: Sequence[Segment]
    ) -> _TrainingExample | None:
        n_features = max(
            (len(span) for _, spans in lattice for span in spans), default=0
        )
        segments, features = [], []
        for end, (starts, spans) in enumerate(lattice, 1):
            segments += [
                (end - 1, end, False),
                *((start, end, True) for start in starts),
            ]
            features.append([0] * n_features)
            features += [
                [self._rows.setdefault(f, len(self._rows) + 1) for f in s]
                for s in spans
            ]

        entity_tokens = {
            token for start, end, _ in entities for token in range(start, end)
        }
        outside_segments = [
            Segment(t, t + 1, OUTSIDE)
            for t in range(len(lattice))
            if t not in entity_tokens
        ]
        segment_to_row = {segment: row for row, segment in enumerate(segments)}
        if not n_features or any(
            (start, end, True) not in segment_to_row for start, end, _ in entities
        ):
            return None
        gold = np.zeros((len(segments), self._n_labels))
        gold_transitions = np.zeros((self._n_labels, self._n_labels))
        prev_label = OUTSIDE
        for start, end, label in sorted([*entities, *outside_segments]):
            gold[segment_to_row[start, end, label != OUTSIDE], label] = 1
            gold_transitions[prev_label, label] += 1
            prev_label = label
        starts, ends, _ = np.array(segments).T
        return _TrainingExample(
            starts, ends, np.array(features, np.int32), gold, gold_transitions
        )

    def _gradient(self, example: _TrainingExample) -> tuple[np.ndarray, np.ndarray]:
        """Compute gold minus expected counts of labelled segments and transitions by forward-backward."""
        starts = example.starts
        ends = example.ends
        n_tokens = example.ends[-1]
        is_valid_label = (example.features[:, :1] == 0) == (
            np.arange(self._n_labels) == OUTSIDE
        )
        scores = np.where(
            is_valid_label, self._weights[example.features].sum(axis=1), -np.inf
        )
        logsumexp = np.logaddexp.reduce

        alpha_start, alpha_end, beta_end, beta_start = np.full(
            (4, n_tokens + 1, self._n_labels), -np.inf
        )
        alpha_end[0, OUTSIDE], alpha_start[0], beta_end[n_tokens] = (
            0,
            self._changes[OUTSIDE],
            0,
        )
        for end in range(1, n_tokens + 1):
            mask = ends == end
            alpha_end[end] = logsumexp(alpha_start[starts[mask]] + scores[mask])
            alpha_start[end] = logsumexp(alpha_end[end, :, None] + self._changes)
        for start in reversed(range(n_tokens)):
            mask = starts == start
            beta_start[start] = logsumexp(scores[mask] + beta_end[ends[mask]])
            beta_end[start] = logsumexp(self._changes + beta_start[start], axis=1)

        log_partition = logsumexp(alpha_end[n_tokens])
        segment_marginals = np.exp(
            alpha_start[starts] + scores + beta_end[ends] - log_partition
        )
        transition_marginals = np.exp(
            alpha_end[:, :, None]
            + self._changes
            + beta_start[:, None, :]
            - log_partition
        )
        return (
            example.gold - segment_marginals,
            example.gold_changes - transition_marginals.sum(axis=0),
        )
