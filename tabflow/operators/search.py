"""Hyperparameter search strategies: grid search, random search and Bayesian optimization."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from typing import Protocol

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.functions.columns import hash_uniform

Point = Mapping[str, int]

# The hyperparameters and validation error of each completed trial, in order.
History = Sequence[tuple[Point, float]]

# Maps each scale to (transform, inverse transform, inverse transform for a Column).
_SCALES = {
    "log": (math.log, math.exp, F.exp),
    "linear": (float, float, lambda value: value),
}

_CANDIDATES = 2048
_LENGTH_SCALE = 0.5
_NOISE = 0.01


@dataclass(frozen=True)
class IntRange:
    """Search range for an integer hyperparameter, with inclusive bounds."""

    name: str
    minimum: int
    maximum: int
    scale: str = "log"

    def __post_init__(self):
        if self.scale not in _SCALES:
            raise ValueError(
                f"The scale of {self.name} must be one of {sorted(_SCALES)}."
            )
        if self.minimum > self.maximum or (self.scale == "log" and self.minimum <= 0):
            raise ValueError(f"{self} is not a range that can be searched.")

    @property
    def span(self) -> tuple[float, float]:
        """Start and width of the scaled range."""
        start, end = map(_SCALES[self.scale][0], (self.minimum, self.maximum))
        return start, end - start

    def at(self, fraction: float) -> int:
        """Map a fraction of the scaled range to the nearest integer value."""
        start, width = self.span
        return round(_SCALES[self.scale][1](start + fraction * width))

    def share_of(self, value: int) -> float:
        """Normalize ``value`` to a fraction of the scaled range. Inverse of ``at``."""
        start, width = self.span
        return (_SCALES[self.scale][0](value) - start) / (width or 1.0)


# Default search space for hyperparameter tuning.
NETWORK_SPACE = (
    IntRange("hidden_units_1", 8, 64),
    IntRange("hidden_units_2", 8, 64),
    IntRange("hidden_units_3", 8, 64),
    IntRange("batch_size", 8, 64),
)


def random_proposals(
    jobs_df: DataFrame, space: Sequence[IntRange], count: int, seed: int = 1
) -> DataFrame:
    """Repeat each row of ``jobs_df`` ``count`` times, adding ``proposal_no`` and sampled hyperparameters.

    Each sample depends only on the row, the proposal number, the hyperparameter and the seed.
    """
    proposals_df = jobs_df.withColumn(
        "proposal_no", F.expr(f"explode(sequence(1, {count}))")
    )
    sampled_cols = {}
    for param in space:
        start, width = param.span
        fraction = hash_uniform(F.lit(f"{seed}/{param.name}"), *proposals_df.columns)
        sampled_cols[param.name] = F.round(
            _SCALES[param.scale][2](start + fraction * width)
        ).cast("int")
    return proposals_df.withColumns(sampled_cols)


class Search(Protocol):
    """A search strategy that proposes a total of ``trials`` points, in batches."""

    trials: int

    def propose(self, history: History, count: int) -> list[Point]: ...


@dataclass(frozen=True)
class GridSearch:
    """Propose the given points in order."""

    points: Sequence[Point]

    @classmethod
    def of(cls, **param_grid: Sequence[int]) -> GridSearch:
        """Build the Cartesian product of the values. With no arguments, the grid is one point with no overrides."""
        return cls(
            [dict(zip(param_grid, point)) for point in product(*param_grid.values())]
        )

    @property
    def trials(self) -> int:
        return len(self.points)

    def propose(self, history: History, count: int) -> list[Point]:
        return list(self.points[len(history) : len(history) + count])


@dataclass(frozen=True)
class RandomSearch:
    """Sample each hyperparameter independently (Bergstra and Bengio, 2012)."""

    space: Sequence[IntRange] = NETWORK_SPACE
    trials: int = 4
    seed: int = 1

    def propose(self, history: History, count: int) -> list[Point]:
        return [self._point(self._draws(len(history) + n, 1)[0]) for n in range(count)]

    def _draws(self, trial_no: int, count: int) -> np.ndarray:
        return np.random.default_rng([self.seed, trial_no]).random(
            (count, len(self.space))
        )

    def _point(self, fractions: np.ndarray) -> Point:
        return {
            param.name: param.at(fraction)
            for param, fraction in zip(self.space, fractions)
        }


@dataclass(frozen=True)
class BayesianSearch(RandomSearch):
    """After ``random_trials`` initial trials, pick the point that maximizes expected improvement
    under a Gaussian process fitted to the observed errors (Snoek et al., 2012).

    Parallel trials are diversified with the constant liar strategy: each pending trial is
    assumed to score the mean observed error.
    """

    random_trials: int = 2

    def propose(self, history: History, count: int) -> list[Point]:
        errors = np.array([error for _, error in history])
        is_finite = np.isfinite(errors)
        if len(history) < self.random_trials or not is_finite.any():
            return super().propose(history, count)
        errors[~is_finite] = errors[is_finite].max()
        scores = list((errors - errors.mean()) / (errors.std() or 1.0))
        points = [point for point, _ in history]
        for _ in range(count):
            observed = np.array(
                [
                    [param.share_of(point[param.name]) for param in self.space]
                    for point in points
                ]
            )
            candidates = self._draws(len(points), _CANDIDATES)
            improvements = _expected_improvement(observed, np.array(scores), candidates)
            points.append(self._point(candidates[improvements.argmax()]))
            scores.append(0.0)
        return points[len(history) :]


def _expected_improvement(
    observed: np.ndarray, scores: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    def rbf_kernel(points: np.ndarray) -> np.ndarray:
        squared_distances = ((points[:, None, :] - observed[None, :, :]) ** 2).sum(
            axis=2
        )
        return np.exp(-squared_distances / (2 * _LENGTH_SCALE**2))

    cross_cov = rbf_kernel(candidates)
    weights = np.linalg.solve(
        rbf_kernel(observed) + _NOISE * np.eye(len(observed)), cross_cov.T
    ).T
    posterior_std = np.sqrt(np.maximum(1 - (weights * cross_cov).sum(axis=1), 1e-12))
    z = (scores.min() - weights @ scores) / posterior_std
    cdf = 0.5 * (1 + np.vectorize(math.erf)(z / math.sqrt(2)))
    return posterior_std * (z * cdf + np.exp(-(z**2) / 2) / math.sqrt(2 * math.pi))
