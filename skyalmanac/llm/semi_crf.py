"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

The model splits a token sequence into labelled segments. A segment's score is the sum of its segment-level feature
weights and the transition weight from the previous label. Label 0 is *outside*: a single token with a zero score.
Other segments have a bounded length, so dynamic programming finds boundaries and labels jointly in linear time.

Features are arrays of row indices into the weight matrix, indexed by (end token, length - 1, feature).
"""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np

Segment = tuple[int, int, int]

FEATURE_BITS = 18
_LOG_ZERO = -1e9
_NEGLIGIBLE = 1e-3
_LEARNING_RATE = 0.3
# Tolerance well above the floating-point error from summing the same weights in a different order.
_ROUNDING = 1e-2


def _logsumexp(values: np.ndarray, axis: int) -> np.ndarray:
    return np.logaddexp.reduce(values, axis=axis)


class SemiCrf:
    """A semi-CRF with ``labels`` classes, including outside. Segments are (start, stop, label) with token offsets."""

    def __init__(self, labels: int):
        self.weights = np.zeros((1 << FEATURE_BITS, labels), np.float32)
        self.transitions = np.zeros((labels, labels))

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the score of every candidate segment, indexed by (end token, length - 1, label)."""
        scores = (
            self.weights.take(np.moveaxis(features, 2, 0), axis=0)
            .sum(axis=0)
            .astype(np.float64)
        )
        scores[:, 0, 0], scores[:, 1:, 0] = 0, _LOG_ZERO
        return scores

    def hurdles(self, max_length: int) -> np.ndarray:
        """Return the pruning thresholds for entity scores, indexed by (length - 1, label).

        An entity below its threshold is never optimal: labelling its tokens as outside scores higher in any context.
        """
        trans = self.transitions
        max_entry_gain = (trans - trans[:, :1]).max(axis=0)
        max_exit_gain = (trans - trans[0]).max(axis=1, initial=0)
        return (
            np.arange(max_length)[:, None] * trans[0, 0]
            - max_entry_gain
            - max_exit_gain
            - _ROUNDING
        )

    def token_scores(
        self, feature_blocks: Iterable[np.ndarray]
    ) -> Iterator[np.ndarray]:
        """Iterate over the candidate segment scores for each end token in the feature blocks."""
        return chain.from_iterable(map(self.scores, feature_blocks))

    def decode(self, feature_blocks: Iterable[np.ndarray]) -> list[Segment]:
        """Return the entities in the best segmentation, given features in consecutive blocks of end tokens."""
        return self.divide(self.token_scores(feature_blocks))

    def divide(
        self, token_scores: Iterable[np.ndarray], followed_by_outside: bool = False
    ) -> list[Segment]:
        """Find entities by Viterbi decoding. The tokens must start a sequence or follow an outside token."""
        entry_scores, backpointers = None, bytearray()
        for segment_scores in token_scores:
            if entry_scores is None:
                entry_scores = np.full(segment_scores.shape, _LOG_ZERO)
                entry_scores[0] = self.transitions[0]
            path_scores = entry_scores + segment_scores
            best = path_scores.max(axis=0)
            next_scores = best[:, None] + self.transitions
            entry_scores[1:] = entry_scores[:-1]
            entry_scores[0] = next_scores.max(axis=0)
            backpointers += np.array(
                [path_scores.argmax(axis=0) + 1, next_scores.argmax(axis=0)], np.uint8
            ).tobytes()
        if not backpointers:
            return []

        lengths, prev_labels = (
            np.frombuffer(backpointers, np.uint8)
            .reshape(-1, 2, len(best))
            .swapaxes(0, 1)
        )
        stop = len(lengths)
        label = int((next_scores[:, 0] if followed_by_outside else best).argmax())
        entities = []
        while stop:
            start = stop - int(lengths[stop - 1, label])
            if label:
                entities.append((start, stop, label))
            stop = start
            label = int(prev_labels[start - 1, label])
        return entities[::-1]

    def marginals(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute segment marginals and expected transition counts with the forward-backward algorithm."""
        n_tokens, max_length, labels = scores.shape
        alpha = np.full((n_tokens + 1, labels), _LOG_ZERO)
        alpha[0, 0] = 0
        entry_scores = np.full((max_length + n_tokens, labels), _LOG_ZERO)
        joint = np.empty_like(scores)
        for end in range(n_tokens):
            entry_scores[max_length + end] = _logsumexp(
                alpha[end, :, None] + self.transitions, 0
            )
            joint[end] = entry_scores[max_length + end : end : -1] + scores[end]
            alpha[end + 1] = _logsumexp(joint[end], 0)

        beta = np.zeros((n_tokens + 1, labels))
        start_scores = np.empty((n_tokens, labels))
        for start in reversed(range(n_tokens)):
            steps = np.arange(min(max_length, n_tokens - start))
            start_scores[start] = _logsumexp(
                scores[start + steps, steps] + beta[start + steps + 1], 0
            )
            beta[start] = _logsumexp(self.transitions + start_scores[start], 1)

        log_z = _logsumexp(alpha[-1], 0)
        transitions = np.exp(
            alpha[:-1, :, None] + self.transitions + start_scores[:, None, :] - log_z
        ).sum(axis=0)
        return np.exp(joint + beta[1:, None, :] - log_z), transitions

    def fit(self, examples: Iterable[tuple[np.ndarray, list[Segment]]]) -> "SemiCrf":
        """Maximise the likelihood of the labelled entities with one AdaGrad update per example."""
        weight_grad_sq = np.full_like(self.weights, 0.1)
        transition_grad_sq = np.ones_like(self.transitions)
        for features, entities in examples:
            score_grad, transition_grad = self.marginals(self.scores(features))
            entities_by_start = {entity[0]: entity for entity in entities}
            start = 0
            prev_label = 0
            while start < len(features):
                _, stop, label = entities_by_start.get(start, (start, start + 1, 0))
                score_grad[stop - 1, stop - start - 1, label] -= 1
                transition_grad[prev_label, label] -= 1
                start, prev_label = stop, label

            is_significant = np.abs(score_grad[:, :, 1:]).max(axis=2) > _NEGLIGIBLE
            rows, inverse = np.unique(features[is_significant], return_inverse=True)
            weight_grad = np.zeros((len(rows), len(self.transitions)))
            np.add.at(
                weight_grad,
                inverse.ravel(),
                np.repeat(score_grad[is_significant], features.shape[2], axis=0),
            )
            weight_grad_sq[rows] += weight_grad**2
            self.weights[rows] -= (
                _LEARNING_RATE * weight_grad / np.sqrt(weight_grad_sq[rows])
            )
            transition_grad_sq += transition_grad**2
            self.transitions -= (
                _LEARNING_RATE * transition_grad / np.sqrt(transition_grad_sq)
            )
        return self
