"""Fine-tuning of a trained model with full-batch gradient updates."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.functions.network import (
    Learner,
    Regressor,
    unpack_layers,
    init_learner_state,
)
from tabflow.operators.blocks import EncodedBlocks
from tabflow.operators.evaluation import filter_labelled
from tabflow.operators.scoring import apply_preprocessing
from tabflow.spec import TRAIN, VAL

_GRADIENT, _TRAIN_ERRORS, _VAL_ERRORS = range(3)


@dataclass(frozen=True)
class StepErrors:
    """Train and validation RMSE after ``step`` updates; None for an empty split."""

    step: int
    train_rmse: float | None
    val_rmse: float | None


def fine_tune(
    df: DataFrame,
    model: Regressor,
    label: str,
    steps: int = 10,
    learning_rate: float = 0.001,
) -> tuple[Regressor, list[StepErrors]]:
    """Run ``steps`` Adam updates on raw data with a ``split`` column, reusing the model's transform.

    The gradient is a sum over rows, so the result does not depend on partitioning.
    Each step computes the gradient and the train and validation errors in a single pass.
    """
    df = apply_preprocessing(df, model)
    encoders = dict.fromkeys([TRAIN, VAL], model.encoder)
    blocks = EncodedBlocks(
        filter_labelled(df.filter(F.col("split").isin(*encoders)), label),
        "split",
        encoders,
        label,
    )
    learner = Learner(model.widths, init_learner_state(model.layers))
    history = []
    with blocks.cached():
        for step in range(steps + 1):
            sums = _compute_gradient_and_errors(blocks, model)
            errors = (_rmse(sums.get(key)) for key in (_TRAIN_ERRORS, _VAL_ERRORS))
            history.append(StepErrors(step, *errors))
            if step < steps and _GRADIENT in sums:
                learner.gradient[:] = sums[_GRADIENT] / sums[_TRAIN_ERRORS][1]
                learner.adam(learning_rate)
                model = replace(
                    model, layers=unpack_layers(learner.state, model.widths)
                )
    return model, history


def _compute_gradient_and_errors(
    blocks: EncodedBlocks, model: Regressor
) -> dict[int, np.ndarray]:
    """Return the summed gradient, and each split's sum of squared errors and row count."""

    def compute_partial_sums(
        split: str, split_blocks: Iterator[np.ndarray]
    ) -> Iterator[tuple[int, np.ndarray]]:
        learner = Learner(model.widths, init_learner_state(model.layers))
        for block in split_blocks:
            if split == VAL:
                errors = model.predict_compact(block[:, :-1]) - block[:, -1]
                yield _VAL_ERRORS, np.array([errors @ errors, len(errors)])
                continue
            for row_slice, inputs in model.encoder.dense(block[:, :-1]):
                errors = learner.backpropagate(
                    inputs, block[row_slice, -1:], 1.0
                ).ravel()
                yield _GRADIENT, learner.gradient
                yield _TRAIN_ERRORS, np.array([errors @ errors, len(errors)])

    return blocks.sum(compute_partial_sums, model.parameter_count + 4)


def _rmse(totals: np.ndarray | None) -> float | None:
    return None if totals is None else float(np.sqrt(totals[0] / totals[1]))
