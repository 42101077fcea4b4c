"""A linear-chain conditional random field with two tags, outside (0) and inside (1) a span."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tastemill.operators.arrays import pickle_module_by_value

FEATURE_BITS = 22
MIN_EPOCHS = 3
MIN_STEPS = 300
LEARNING_RATE = 1.0
# Clip log-odds so that products don't overflow. At this magnitude a probability is already effectively 0 or 1.
MAX_LOG_ODDS = 40


@dataclass(frozen=True)
class SequenceBatch:
    """Concatenated token sequences: one column of hashed ``features`` per token; ``opens`` marks sequence starts."""

    features: np.ndarray
    opens: np.ndarray


@dataclass
class Crf:
    """Scores a tag sequence as ``bias`` plus feature ``weights`` for each inside token, plus its ``transitions``."""

    weights: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    def marginals(self, batch: SequenceBatch) -> np.ndarray:
        """Return each token's marginal probability of being inside a span."""
        _, forward, backward = self._messages(batch)
        return forward * backward / (1 + forward * backward)

    def gradient(
        self, batch: SequenceBatch, tags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients of the negative log-likelihood with respect to token scores and transitions."""
        unary, forward, backward = self._messages(batch)
        non_starts = np.flatnonzero(~batch.opens)
        left = forward[non_starts - 1]
        right = unary[non_starts] * backward[non_starts]
        joint = np.exp(self.transitions).reshape(4, 1) * [
            np.ones(len(non_starts)),
            right,
            left,
            left * right,
        ]
        observed = np.bincount(2 * tags[non_starts - 1] + tags[non_starts], minlength=4)
        transition_grad = (joint / joint.sum(axis=0)).sum(axis=1) - observed
        return forward * backward / (
            1 + forward * backward
        ) - tags, transition_grad.reshape(2, 2)

    def _messages(
        self, batch: SequenceBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's unary potential, forward message and backward message as inside-to-outside odds."""
        scores = self.weights[batch.features].sum(axis=0) + self.bias
        unary = np.exp(np.clip(scores, -MAX_LOG_ODDS, MAX_LOG_ODDS))
        _, enter, leave, stay = np.exp(
            self.transitions - self.transitions[0, 0]
        ).ravel()
        linked = ~batch.opens
        forward = _solve_recurrence(
            unary * stay * linked, unary * np.where(linked, enter, 1), leave * linked
        )
        # The first token starts a sequence, so rolling it to the end marks the last token as a sequence end.
        next_unary = np.roll(unary, -1)[::-1]
        linked = np.roll(linked, -1)[::-1]
        backward = _solve_recurrence(
            next_unary * stay * linked,
            np.where(linked, leave, 1),
            next_unary * enter * linked,
        )
        return unary, forward, backward[::-1]


def fit_crf(batches: Sequence[tuple[SequenceBatch, np.ndarray]], seed: int = 0) -> Crf:
    """Fit a CRF by maximum likelihood with AdaGrad, one batch of sequences per step."""
    n_inside = sum(int(tags.sum()) for _, tags in batches)
    n_tokens = sum(len(tags) for _, tags in batches)
    crf = Crf(
        np.zeros(1 << FEATURE_BITS, np.float32),
        np.log([(n_inside + 1) / (n_tokens - n_inside + 1)]),
        np.zeros((2, 2)),
    )
    parameters = crf.weights, crf.bias, crf.transitions
    accumulators = [np.ones_like(param) for param in parameters]
    rng = np.random.default_rng(seed)
    for _ in range(max(MIN_EPOCHS, MIN_STEPS // max(len(batches), 1))):
        for batch, tags in (batches[i] for i in rng.permutation(len(batches))):
            score_grad, transition_grad = crf.gradient(batch, tags)
            feature_ids, inverse = np.unique(
                batch.features.ravel(), return_inverse=True
            )
            weight_grad = np.bincount(
                inverse, np.tile(score_grad, len(batch.features)), len(feature_ids)
            )
            gradients = (
                (feature_ids, weight_grad),
                (..., score_grad.sum()),
                (..., transition_grad),
            )
            for param, accumulator, (index, grad) in zip(
                parameters, accumulators, gradients
            ):
                accumulator[index] += grad**2
                param[index] -= LEARNING_RATE * grad / np.sqrt(accumulator[index])
    return crf


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Compute ``x[i] = (a[i] * x[i - 1] + b[i]) / (c[i] * x[i - 1] + 1)`` for all ``i``, with initial value 0.

    These maps are closed under composition, so a recursive prefix scan avoids looping over tokens.
    """
    if len(b) < 2:
        return b
    even = slice(0, len(b) - len(b) % 2, 2)
    odd = slice(1, None, 2)
    scale = 1 / (c[odd] * b[even] + 1)
    values = b.astype(float)
    values[odd] = _solve_recurrence(
        (a[odd] * a[even] + b[odd] * c[even]) * scale,
        (a[odd] * b[even] + b[odd]) * scale,
        (c[odd] * a[even] + c[even]) * scale,
    )
    previous = values[1:-1:2]
    values[2::2] = (a[2::2] * previous + b[2::2]) / (c[2::2] * previous + 1)
    return values


pickle_module_by_value(__name__)
