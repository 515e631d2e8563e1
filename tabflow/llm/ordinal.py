"""Cumulative-link regression on hashed text features.

A single weight vector scores each text, and ordered thresholds map the scores to grades:
``P(grade >= k) = sigmoid(score - threshold[k])``. See McCullagh, "Regression models for ordinal data", 1980.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import xxhash

from tabflow.llm.arrays import chain_hashes
from tabflow.llm.documents import tokenize_words

# Word shapes keep punctuation, map ASCII uppercase to "A" and digits to "0", and drop all other letters.
_WORD_SHAPE_TABLE = bytes.maketrans(
    (ascii_uppercase + digits).encode(), b"A" * 26 + b"0" * 10
)
_WORD_SHAPE_IGNORED_BYTES = ascii_lowercase.encode() + bytes(range(128, 256))
_STEM_BYTES = (4, 6)

# Noise threshold, in standard errors, subtracted from each feature's association with the grades.
_STANDARD_ERRORS = 2.0


def hashed_features(text: bytes, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sparse feature indices and values for words, stems, word shapes and consecutive duplicate words.

    Each value is the square root of the feature's count per word, which normalizes for text length.
    """
    words = tokenize_words(text)
    shapes = text.translate(_WORD_SHAPE_TABLE, _WORD_SHAPE_IGNORED_BYTES).split()
    word_hashes = _hash_tokens(words)
    prefixes = np.array(words, "S8").view("<u8")
    stems = (prefixes & np.uint64((1 << 8 * size) - 1) for size in _STEM_BYTES)
    repeated_words = np.zeros(
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1]), np.uint64
    )
    feature_groups = [word_hashes, *stems, _hash_tokens(shapes), repeated_words]
    group_ids = np.repeat(
        np.arange(len(feature_groups), dtype=np.uint64),
        [len(group) for group in feature_groups],
    )
    buckets = (
        chain_hashes(np.concatenate(feature_groups), group_ids) >> (64 - bits)
    ).astype(np.int32)
    indices, counts = np.unique(buckets, return_counts=True)
    return indices, np.sqrt(counts / max(len(words), len(shapes), 1)).astype(np.float32)


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted ordinal regression model. ``grades`` is ascending, with one threshold between adjacent grades."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def score(self, text: bytes) -> float:
        indices, values = hashed_features(text, len(self.weights).bit_length() - 1)
        return float(self.weights[indices] @ values)

    def tail_probability(self, scores: np.ndarray, min_grade: float) -> np.ndarray:
        """Return ``P(grade >= min_grade)`` for each score."""
        edges = np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        return _sigmoid(scores - edges[np.searchsorted(self.grades, min_grade)])

    def expected_grade(self, scores: np.ndarray) -> np.ndarray:
        if not len(self.grades):
            return np.full(len(scores), np.nan)
        return self.grades[0] + _sigmoid(scores[:, None] - self.thresholds) @ np.diff(
            self.grades
        )


def fit_ordinal(
    texts: Iterable[bytes],
    grades: np.ndarray,
    bits: int,
    penalty: float,
    iterations: int,
) -> OrdinalModel:
    """Fit an ordinal model by maximizing the penalized likelihood of the grades.

    The ridge penalty is weaker for features whose mean grade differs from the overall mean, so a few
    predictive words can stand out from thousands of uninformative ones, which get zero weight.
    """
    levels, labels = np.unique(grades, return_inverse=True)
    weights = np.zeros(1 << bits)
    if len(levels) < 2:
        return OrdinalModel(levels, np.empty(0), weights)
    features = [hashed_features(text, bits) for text in texts]
    relevance = _feature_relevance(features, labels, len(weights))
    indices, values = zip(
        *((idx[relevance[idx] > 0], vals[relevance[idx] > 0]) for idx, vals in features)
    )
    rows = np.repeat(np.arange(len(labels)), [len(idx) for idx in indices])
    active_features, columns = np.unique(np.concatenate(indices), return_inverse=True)
    values, scale, n_thresholds = (
        np.concatenate(values),
        relevance[active_features],
        len(levels) - 1,
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        steps = params[:n_thresholds]
        coefs = params[n_thresholds:]
        scores = np.bincount(rows, (coefs * scale)[columns] * values, len(labels))
        loss, score_grad, step_grad = cumulative_link_loss(scores, labels, steps)
        coef_grad = scale * np.bincount(
            columns, score_grad[rows] * values, len(active_features)
        )
        return loss + penalty / 2 * coefs @ coefs, np.concatenate(
            [step_grad, coef_grad + penalty * coefs]
        )

    fitted_params = _minimize_lbfgs(
        objective, np.zeros(n_thresholds + len(active_features)), iterations
    )
    weights[active_features] = fitted_params[n_thresholds:] * scale
    return OrdinalModel(
        levels, _steps_to_thresholds(fitted_params[:n_thresholds]), weights
    )


def _feature_relevance(
    features: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    n_features: int,
) -> np.ndarray:
    """Return how far each feature's weighted mean label is from the overall mean, soft-thresholded for noise."""
    deviation_sums, value_sums, square_sums = np.zeros((3, n_features))
    for (indices, values), deviation in zip(features, labels - labels.mean()):
        deviation_sums[indices] += values * deviation
        value_sums[indices] += values
        square_sums[indices] += values * values
    noise_threshold = _STANDARD_ERRORS * labels.std() * np.sqrt(square_sums)
    return np.maximum(np.abs(deviation_sums) - noise_threshold, 0) / np.where(
        value_sums > 0, value_sums, 1
    )


def cumulative_link_loss(
    scores: np.ndarray, labels: np.ndarray, steps: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood and its gradients with respect to ``scores`` and threshold ``steps``."""
    edges = np.concatenate([[-np.inf], _steps_to_thresholds(steps), [np.inf]])
    lower_margin = scores - edges[labels]
    upper_margin = edges[labels + 1] - scores
    widths = np.diff(edges)[labels]
    losses = (
        np.logaddexp(0, -lower_margin)
        + np.logaddexp(0, -upper_margin)
        - np.log(-np.expm1(-widths))
    )
    lower_term = _sigmoid(-lower_margin)
    upper_term = _sigmoid(-upper_margin)
    width_term = -1 / np.expm1(-widths) - 1
    edge_grad = np.bincount(labels, lower_term + width_term, len(edges))
    edge_grad -= np.bincount(labels + 1, upper_term + width_term, len(edges))
    step_grad = np.cumsum(edge_grad[-2:0:-1])[::-1] * np.concatenate(
        [[1], _sigmoid(steps[1:])]
    )
    return losses.sum(), upper_term - lower_term, step_grad


def _steps_to_thresholds(steps: np.ndarray) -> np.ndarray:
    """Map unconstrained steps to strictly increasing thresholds using softplus increments."""
    return np.cumsum(np.concatenate([steps[:1], np.logaddexp(0, steps[1:]) + 1e-6]))


def _minimize_lbfgs(
    objective: Callable, params: np.ndarray, iterations: int, history_size: int = 8
) -> np.ndarray:
    """Minimize ``objective`` using L-BFGS with a backtracking line search."""
    (loss, gradient), history = objective(params), []
    for _ in range(iterations):
        direction, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ direction / (param_delta @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            param_delta, grad_delta = history[-1]
            direction *= param_delta @ grad_delta / (grad_delta @ grad_delta)
        else:
            direction /= max(np.linalg.norm(gradient), 1)
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            direction += (
                alpha - grad_delta @ direction / (param_delta @ grad_delta)
            ) * param_delta

        new_loss, new_gradient = objective(params + direction)
        while new_loss > loss + 1e-4 * gradient @ direction:
            direction /= 2
            new_loss, new_gradient = objective(params + direction)
        params = params + direction
        if loss - new_loss <= 1e-7 * loss:
            break
        if direction @ (new_gradient - gradient) > 0:
            history = [
                *history[1 - history_size :],
                (direction, new_gradient - gradient),
            ]
        loss, gradient = new_loss, new_gradient
    return params


def _hash_tokens(tokens: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -x))
