"""Hyperparameter tuning that runs trials in batches, each trained across the cluster."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from statistics import median

from tabflow.operators.search import GridSearch, Point, RandomSearch, Search
from tabflow.operators.training import Trainer, TrainSettings, Trial


@dataclass(frozen=True)
class TuningConfig:
    """Hyperparameter tuning configuration. Defaults to a single trial with the default settings.

    Attributes:
        settings: Base values for hyperparameters that the search does not set.
        search: Search strategy that proposes each trial's hyperparameters.
        parallel: Number of concurrent trials per data version.
        early_stopping: Whether to stop trials that are worse than the median at each checkpoint.
        min_compared: Minimum number of trials that must reach a checkpoint before any is stopped there.
        shards: Number of model replicas trained in parallel, each on its own shard. Fewer shards mean more
            sequential steps, and one is plain SGD. Defaults to ``feed.shard_count`` of the row count.
        averagings_per_epoch: Number of times per epoch the replicas are averaged, validated and saved.
            Defaults to 1, or 2 with early stopping.
    """

    settings: TrainSettings = field(default_factory=TrainSettings)
    search: Search = field(default_factory=GridSearch.of)
    parallel: int = 2
    early_stopping: bool = False
    min_compared: int = 2
    shards: int | None = None
    averagings_per_epoch: int | None = None

    def __post_init__(self):
        counts = (
            self.parallel,
            self.min_compared,
            self.shards,
            self.averagings_per_epoch,
        )
        if any(count is not None and count < 1 for count in counts):
            raise ValueError(
                "The numbers of trials, shards and averagings must be positive."
            )

    @property
    def checkpoints_per_epoch(self) -> int:
        return self.averagings_per_epoch or (2 if self.early_stopping else 1)


# Random search with four single-epoch trials, run two at a time.
QUICK_TUNING = TuningConfig(
    TrainSettings(num_epochs=1), RandomSearch(), early_stopping=True
)


def tune(
    trainer: Trainer,
    config: TuningConfig,
    saved_trials: Sequence[Trial] = (),
    save: Callable[[Sequence[Trial]], None] | None = None,
    last_epoch: float = math.inf,
) -> list[Trial]:
    """Run the search on each of the trainer's data versions and return all trials.

    Trials in ``saved_trials`` resume from their last checkpoint.
    """
    saved_by_key = {
        (trial.data_version, trial.trial_id): trial for trial in saved_trials
    }
    trials_by_version = {data_version: [] for data_version in trainer.facts}

    def should_stop(trial: Trial) -> bool:
        return should_stop_early(
            trial, trials_by_version[trial.data_version], config.min_compared
        )

    for offset in range(0, config.search.trials, config.parallel):
        num_trials = min(config.parallel, config.search.trials - offset)
        for data_version, trials in trials_by_version.items():
            history = [
                (asdict(trial.settings), trial.curve[-1].loss) for trial in trials
            ]
            for trial_id, hyperparams in enumerate(
                config.search.propose(history, num_trials), offset + 1
            ):
                if trial := saved_by_key.get((data_version, trial_id)):
                    trials.append(_resume_trial(trial, config.settings, hyperparams))
                else:
                    trials.append(
                        Trial(
                            data_version,
                            trial_id,
                            replace(config.settings, **hyperparams),
                        )
                    )
        active_trials = [
            trial for trials in trials_by_version.values() for trial in trials[offset:]
        ]
        trainer.train(
            active_trials,
            save,
            should_stop if config.early_stopping else None,
            last_epoch,
        )
    return [trial for trials in trials_by_version.values() for trial in trials]


def should_stop_early(
    trial: Trial, all_trials: Sequence[Trial], min_compared: int
) -> bool:
    """Return whether the trial's best loss exceeds the median best loss of trials at the same checkpoint."""
    num_checkpoints = len(trial.curve)

    def get_best_loss(other: Trial) -> float:
        return min(errors.loss for errors in other.curve[:num_checkpoints])

    best_losses = [
        get_best_loss(other)
        for other in all_trials
        if len(other.curve) >= num_checkpoints
    ]
    return len(best_losses) >= min_compared and get_best_loss(trial) > median(
        best_losses
    )


def _resume_trial(
    trial: Trial, base_settings: TrainSettings, hyperparams: Point
) -> Trial:
    """Resume a saved trial, keeping its searched hyperparameters. Only ``num_epochs`` may change."""
    settings = replace(
        base_settings, **{name: getattr(trial.settings, name) for name in hyperparams}
    )
    if replace(settings, num_epochs=trial.settings.num_epochs) != trial.settings:
        raise ValueError(
            f"Trial {trial.trial_id} was begun with {trial.settings}, not {settings}."
        )
    return replace(trial, settings=settings)
