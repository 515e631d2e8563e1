"""Distributed training of feed-forward regressors.

MLlib has no neural regressor, so this uses parallel SGD with model averaging (Zinkevich et al.,
2010; McMahan et al., 2017): each shard trains its own model replica on mini-batches of all its
rows, and the replicas are averaged at every checkpoint. A trial therefore takes
rows / shards / batch size sequential steps per epoch. Training data stays on the executors.
When shards outnumber cores, a task trains several at once; a shard's slot in its task is a "lane".
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.execution import collect_metadata, submit
from tabflow.functions.columns import column, nested_literal
from tabflow.functions.network import (
    OPTIMIZERS,
    InputEncoder,
    Learner,
    Regressor,
    unpack_layers,
    init_layers,
    init_learner_state,
)
from tabflow.operators.blocks import EncodedBlocks
from tabflow.operators.evaluation import summarize_labels, filter_labelled
from tabflow.operators.feed import epoch_order, shard_count, assign_shard
from tabflow.spec import TRAIN, VAL

# Per-task limits, summed over all lanes: block columns, and model state and activation elements.
_ROUND_COLUMNS, _STACK_NUMBERS = 128, 1 << 20

# Chunk size, in rows per lane, for gathering rows in the epoch's shuffled order.
_STRETCH_ROWS = 1 << 10


class NoTrainRowsError(ValueError):
    """Raised when a data version has no labelled training rows."""


@dataclass(frozen=True)
class TrainSettings:
    """Hyperparameters for a network with three ReLU layers, a linear output and squared error loss."""

    hidden_units_1: int = 16
    hidden_units_2: int = 16
    hidden_units_3: int = 16
    batch_size: int = 16
    num_epochs: int = 10
    learning_rate: float = 0.001
    optimizer: str = "adam"
    seed: int = 1

    def __post_init__(self):
        if self.optimizer not in OPTIMIZERS:
            raise ValueError(f"The optimizer must be one of {sorted(OPTIMIZERS)}.")
        if (
            min(
                *self.hidden_units, self.batch_size, self.num_epochs, self.learning_rate
            )
            <= 0
        ):
            raise ValueError(
                f"Sizes, epochs and learning rate must be positive: {self}."
            )

    @property
    def hidden_units(self) -> tuple[int, int, int]:
        return self.hidden_units_1, self.hidden_units_2, self.hidden_units_3


@dataclass(frozen=True)
class ValErrors:
    """Error metrics over the full validation split; None if the split is empty."""

    rmse: float | None = None
    mae: float | None = None

    @property
    def loss(self) -> float:
        """``rmse`` for ranking; missing or non-finite values become infinity and rank last."""
        return (
            self.rmse
            if self.rmse is not None and math.isfinite(self.rmse)
            else math.inf
        )


@dataclass(eq=False)
class Trial:
    """A training run on one data version, with its progress and per-checkpoint validation errors."""

    data_version: str
    trial_id: int
    settings: TrainSettings
    checkpoints: int = 0
    state: np.ndarray | None = None
    curve: list[ValErrors] = field(default_factory=list)
    stopped_early: bool = False

    @property
    def steps(self) -> float:
        """Number of sequential optimizer steps taken, averaged over shards."""
        return 0.0 if self.state is None else float(self.state[-1])


@dataclass(frozen=True)
class LabelStats:
    """Split sizes, label scaling and constant-baseline validation RMSE for a data version."""

    train_rows: int = 0
    val_rows: int = 0
    mean: float = 0.0
    scale: float = 1.0
    constant_rmse: float | None = None


class Trainer:
    """Trains networks on transformed examples.

    Trials trained together share each pass over the data, even if their settings or data versions
    differ. The label is standardized for training, and the inverse scaling is folded into the
    output layer of the final model.

    Args:
        examples: Standardized numeric features, categorical features, label, ``data_version`` and ``split``.
        encoders: The transform that produced the examples, keyed by data version.
        label: The column to predict.
        row_id: Unique ID column used as the shuffle key. Defaults to each row's physical position.
        checkpoints_per_epoch: Number of times per epoch the replicas are averaged and validated.
        seed: Random seed for row ordering.
        shards: Number of model replicas trained in parallel. Defaults to ``shard_count`` of the row count.

    Raises:
        NoTrainRowsError: If a data version has no labelled training rows.
    """

    def __init__(
        self,
        examples: DataFrame,
        encoders: Mapping[str, InputEncoder],
        label: str,
        row_id: str | None = None,
        checkpoints_per_epoch: int = 1,
        seed: int = 1,
        shards: int | None = None,
    ):
        self.checkpoints_per_epoch = checkpoints_per_epoch
        self._spark = examples.sparkSession
        self._encoders = dict(encoders)
        self._seed = seed
        examples = examples.filter(F.col("data_version").isin(*encoders))

        self.facts = dict.fromkeys(encoders, LabelStats())
        for row in collect_metadata(
            summarize_labels(examples, label, ["data_version"]), "versions"
        ):
            label_scaling = row.label_mean or 0.0, row.label_std or 1.0
            stats = LabelStats(
                row.train_rows, row.val_rows, *label_scaling, row.val_constant_rmse
            )
            self.facts[row.data_version] = stats
        if empty_versions := [
            version for version, stats in self.facts.items() if not stats.train_rows
        ]:
            raise NoTrainRowsError(
                f"There are no labelled train rows in {', '.join(empty_versions)}."
            )

        unscaled_encoders = {
            version: encoder.without_scaling() for version, encoder in encoders.items()
        }
        shard_counts = {
            version: shards or shard_count(stats.train_rows)
            for version, stats in self.facts.items()
        }
        self._lanes = self._lane_count(shard_counts)
        train_df = self._dealt(
            filter_labelled(examples, label, TRAIN), row_id, shard_counts
        )
        self._train = EncodedBlocks(
            train_df, "data_version", unscaled_encoders, label, np.float32, "_lane"
        )
        self._val = EncodedBlocks(
            filter_labelled(examples, label, VAL),
            "data_version",
            unscaled_encoders,
            label,
        )

    @contextmanager
    def cached(self) -> Iterator[None]:
        """Cache the examples on the executors for reuse across calls to ``train``."""
        with self._train.cached(), self._val.cached():
            yield

    def is_finished(self, trial: Trial, last_epoch: float = math.inf) -> bool:
        epochs = min(trial.settings.num_epochs, last_epoch)
        return (
            trial.stopped_early
            or trial.checkpoints >= epochs * self.checkpoints_per_epoch
        )

    def train(
        self,
        trials: Sequence[Trial],
        save: Callable[[Sequence[Trial]], None] | None = None,
        should_stop: Callable[[Trial], bool] | None = None,
        last_epoch: float = math.inf,
    ) -> None:
        """Train ``trials`` from their current checkpoint until they finish or reach ``last_epoch``.

        After each checkpoint, trials are validated, stopped early if ``should_stop`` returns True,
        and passed to ``save``. Without early stopping, this overlaps with the next training pass.
        """

        def process_checkpoint(active_trials: Sequence[Trial]) -> None:
            self._validate(active_trials)
            for trial in active_trials:
                if should_stop and not self.is_finished(trial):
                    trial.stopped_early = should_stop(trial)
            if save:
                save(active_trials)

        with ThreadPoolExecutor(max_workers=1) as pool:
            pending = None
            while active_trials := [
                trial for trial in trials if not self.is_finished(trial, last_epoch)
            ]:
                self._advance(active_trials)
                if pending:
                    pending.result()
                if should_stop:
                    process_checkpoint(active_trials)
                else:
                    pending = submit(
                        pool,
                        self._spark,
                        partial(process_checkpoint, list(map(replace, active_trials))),
                    )
            if pending:
                pending.result()

    def regressor(self, trial: Trial) -> Regressor:
        """Return the trial's current model, which takes raw rows and predicts in the label's original units."""
        stats = self.facts[trial.data_version]
        *hidden_layers, (weights, bias) = unpack_layers(
            trial.state, self._widths(trial)
        )
        output_layer = weights * stats.scale, bias * stats.scale + stats.mean
        return Regressor(
            self._encoders[trial.data_version], [*hidden_layers, output_layer]
        )

    def _widths(self, trial: Trial) -> list[int]:
        return [
            self._encoders[trial.data_version].width,
            *trial.settings.hidden_units,
            1,
        ]

    def _initial_state(self, trial: Trial) -> np.ndarray:
        """Initialize the state with zero weights for features that are constant in the training split.
        They get no gradient, so random weights would persist and add noise once the feature varies.
        """
        layers = init_layers(self._widths(trial), trial.settings.seed)
        moments = self._encoders[trial.data_version].moments.values()
        layers[0][0][
            [feature_idx for feature_idx, (_, std) in enumerate(moments) if not std]
        ] = 0
        return init_learner_state(layers)

    def _lane_count(self, shard_counts: Mapping[str, int]) -> int:
        """Return the number of shards per task, capped to keep all cores busy and each round of blocks small."""
        num_columns = 1 + max(
            len(encoder.features) for encoder in self._encoders.values()
        )
        shards_per_core = (
            sum(shard_counts.values()) // self._spark.sparkContext.defaultParallelism
        )
        return max(
            1,
            min(
                shards_per_core,
                _ROUND_COLUMNS // num_columns,
                max(shard_counts.values()),
            ),
        )

    def _dealt(
        self, train_df: DataFrame, row_id: str | None, shard_counts: Mapping[str, int]
    ) -> DataFrame:
        """Repartition so each shard is one ``_lane`` of a per-version partition, in seeded random order."""
        task_counts = {
            version: math.ceil(count / self._lanes)
            for version, count in shard_counts.items()
        }
        partition_offsets = dict(
            zip(task_counts, accumulate(task_counts.values(), initial=0))
        )
        num_shards, num_tasks, partition_offset = (
            nested_literal(per_version, "map<string, int>")[F.col("data_version")]
            for per_version in (shard_counts, task_counts, partition_offsets)
        )
        id_col = F.col("_id")
        shard = assign_shard(id_col, num_shards, self._seed)
        return (
            train_df.withColumn(
                "_id", column(row_id) if row_id else F.monotonically_increasing_id()
            )
            .withColumn("_lane", (shard / num_tasks).cast("int"))
            .repartitionById(
                sum(task_counts.values()), partition_offset + shard % num_tasks
            )
            .sortWithinPartitions(*epoch_order(id_col, 0, self._seed))
        )

    def _advance(self, trials: Sequence[Trial]) -> None:
        """Train each trial up to its next checkpoint.

        Runs one Spark job, or several if the networks are too large to train all of a task's lanes at once.
        """
        for trial in trials:
            if trial.state is None:
                trial.state = self._initial_state(trial)
        trial_specs = [
            (trial.data_version, trial.state, self._descent(trial)) for trial in trials
        ]
        lane_sizes = Counter()
        for trial in trials:
            lane_sizes[trial.data_version] += len(
                trial.state
            ) + trial.settings.batch_size * sum(self._widths(trial))
        num_jobs = math.ceil(
            self._lanes / max(1, _STACK_NUMBERS // max(lane_sizes.values()))
        )

        def compute_weighted_states(
            job_idx: int, version: str, rounds: Iterator[dict[int, np.ndarray]]
        ) -> Iterator[tuple[int, np.ndarray]]:
            states, row_counts = {}, Counter()
            for blocks in rounds:
                lanes = [lane for lane in blocks if lane % num_jobs == job_idx]
                row_counts.update({lane: len(blocks[lane]) for lane in lanes})
                for trial_idx, (trial_version, initial_state, train_fn) in enumerate(
                    trial_specs
                ):
                    if lanes and trial_version == version:
                        prev_states = [
                            states.get((trial_idx, lane), initial_state)
                            for lane in lanes
                        ]
                        for lane, state in zip(
                            lanes,
                            train_fn(prev_states, [blocks[lane] for lane in lanes]),
                        ):
                            states[trial_idx, lane] = state
            for trial_idx, lane in sorted(states):
                yield trial_idx, np.append(states[trial_idx, lane], 1.0) * row_counts[
                    lane
                ]

        sums = [0.0] * len(trials)
        result_size = sum(len(trial.state) + 1 for trial in trials)
        for job_idx in range(num_jobs):
            for i, total in self._train.sum_rounds(
                partial(compute_weighted_states, job_idx), result_size
            ).items():
                sums[i] += total
        for trial, total in zip(trials, sums):
            trial.checkpoints += 1
            trial.state = total[:-1] / total[-1]

    def _descent(
        self, trial: Trial
    ) -> Callable[[list[np.ndarray], list[np.ndarray]], list[np.ndarray]]:
        """Build the executor-side function that trains each shard on its block and returns the new states.

        For small networks, NumPy call overhead outweighs the arithmetic. Shards are therefore stacked
        and updated together while all have full batches, then each processes its remaining rows separately.
        """
        encoder = self._encoders[trial.data_version]
        widths = self._widths(trial)
        mean = self.facts[trial.data_version].mean
        scale = self.facts[trial.data_version].scale
        batch_size = trial.settings.batch_size
        learning_rate = trial.settings.learning_rate
        optimizer_step = OPTIMIZERS[trial.settings.optimizer]
        seed = self._seed
        num_parts = self.checkpoints_per_epoch
        epoch, part_idx = divmod(trial.checkpoints, num_parts)
        chunk_size = batch_size * math.ceil(_STRETCH_ROWS / batch_size)

        def train_on_batches(learner: Learner, batches: np.ndarray) -> None:
            batches[..., -1] = (batches[..., -1] - mean) / scale
            for steps, inputs in encoder.dense(batches[..., :-1]):
                for batch, labels in zip(inputs, batches[steps, ..., -1:]):
                    learner.backpropagate(batch, labels, 1 / labels.shape[-2])
                    optimizer_step(learner, learning_rate)

        def to_batches(rows: np.ndarray) -> np.ndarray:
            return rows.reshape(-1, batch_size, rows.shape[1])

        def train_remainder(state: np.ndarray, rows: np.ndarray) -> np.ndarray:
            learner = Learner(widths, state, np.float32)
            full_batch_rows, partial_batch = np.split(
                rows, [len(rows) - len(rows) % batch_size]
            )
            for batches in filter(
                np.size, [to_batches(full_batch_rows), partial_batch[None]]
            ):
                train_on_batches(learner, batches)
            return learner.state

        def train_shards(
            states: list[np.ndarray], blocks: list[np.ndarray]
        ) -> list[np.ndarray]:
            indices = {
                size: np.random.default_rng([seed, epoch])
                .permutation(size)[part_idx::num_parts]
                .astype(np.int32)
                for size in set(map(len, blocks))
            }
            common_len = (
                min(map(len, indices.values())) // batch_size * batch_size
                if len(blocks) > 1
                else 0
            )
            if common_len:
                stacked_learner = Learner(widths, np.stack(states), np.float32)
                for start in range(0, common_len, chunk_size):
                    chunk = slice(start, min(start + chunk_size, common_len))
                    shard_batches = [
                        to_batches(block.take(indices[len(block)][chunk], axis=0))
                        for block in blocks
                    ]
                    train_on_batches(stacked_learner, np.stack(shard_batches, axis=1))
                states = stacked_learner.state
            return [
                train_remainder(state, rows[indices[len(rows)][common_len:]])
                for state, rows in zip(states, blocks)
            ]

        return train_shards

    def _validate(self, trials: Sequence[Trial]) -> None:
        models = [(trial.data_version, self.regressor(trial)) for trial in trials]

        def compute_error_sums(
            version: str, blocks: Iterator[np.ndarray]
        ) -> Iterator[tuple[int, np.ndarray]]:
            for block in blocks:
                for trial_idx, (trial_version, model) in enumerate(models):
                    if trial_version == version:
                        errors = model.predict_compact(block[:, :-1]) - block[:, -1]
                        yield trial_idx, np.array(
                            [errors @ errors, np.abs(errors).sum(), len(errors)]
                        )

        sums = self._val.sum(compute_error_sums, 3 * len(trials))
        means = {
            trial_idx: (totals[:2] / totals[2]).tolist()
            for trial_idx, totals in sums.items()
        }
        val_errors = {
            trial_idx: ValErrors(math.sqrt(mse), mae)
            for trial_idx, (mse, mae) in means.items()
        }
        for trial_idx, trial in enumerate(trials):
            trial.curve.append(val_errors.get(trial_idx, ValErrors()))
