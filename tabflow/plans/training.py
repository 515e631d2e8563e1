"""Stage 3: train or tune on the saved examples, and export every trial's model."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabflow.execution import collect_metadata, create_local_table
from tabflow.functions.versions import version_stamp
from tabflow.operators.fine_tuning import StepErrors, fine_tune
from tabflow.operators.training import (
    LabelStats,
    Trainer,
    TrainSettings,
    Trial,
    ValErrors,
)
from tabflow.operators.tuning import TuningConfig, tune
from tabflow.plans.transform import load_preprocessing, load_transform, read_examples
from tabflow.sources.models import SavedModel, load_models, to_bundles
from tabflow.sources.store import RunStore

_TRIAL_COLUMNS = """data_version string, trial_id int, hidden_units_1 int, hidden_units_2 int,
    hidden_units_3 int, batch_size int, val_rows bigint, constant_rmse double, rmse double,
    stopped_early boolean, is_best boolean"""


@dataclass(frozen=True)
class TrainingRun:
    """The trials for a single model version across one or more data versions."""

    store: RunStore
    code_version: str
    model_version: str
    trials: list[Trial]
    facts: dict[str, LabelStats]

    @property
    def best_trials(self) -> dict[str, int]:
        """The id of the trial with the lowest final loss per data version, with ties broken by lowest id."""
        worst_first = sorted(
            self.trials, key=lambda t: (t.curve[-1].loss, t.trial_id), reverse=True
        )
        return {trial.data_version: trial.trial_id for trial in worst_first}

    def best_models(self) -> list[SavedModel]:
        """Load the exported models for ``best_trials`` from the store."""
        best_ids = self.best_trials
        exports = self.store.exports.read(
            code_version=self.code_version,
            data_version=list(best_ids),
            model_version=self.model_version,
        )
        return [
            model
            for model in load_models(exports)
            if model.trial_id == best_ids[model.data_version]
        ]

    def summary(self) -> DataFrame:
        """Return one row per trial with its hyperparameters and final validation error."""
        best_ids = self.best_trials
        rows = (
            vars(trial)
            | asdict(trial.settings)
            | asdict(self.facts[trial.data_version])
            | {
                "rmse": trial.curve[-1].rmse,
                "is_best": trial.trial_id == best_ids[trial.data_version],
            }
            for trial in self.trials
        )
        return create_local_table(self.store.spark, rows, _TRIAL_COLUMNS)

    def curves(self) -> DataFrame:
        """Return the saved validation errors for each trial and checkpoint."""
        run_key = {
            "code_version": self.code_version,
            "model_version": self.model_version,
        }
        return self.store.progress.read(**run_key).drop("state")


def train(
    store: RunStore,
    code_version: str,
    data_versions: Sequence[str],
    tuning: TuningConfig = TuningConfig(),
    model_version: str | None = None,
    last_epoch: float = math.inf,
) -> TrainingRun:
    """Run ``tuning`` on each data version under a new, UTC-timestamped model version.

    Progress is saved at every checkpoint. To resume a run that was interrupted or paused with
    ``last_epoch``, pass its ``model_version``. Each finished trial is exported with the
    preprocessing and transform that produced its examples.

    Raises:
        NoTrainRowsError: If a data version has no labelled train rows. In that case nothing is saved.
    """
    spark = store.spark
    run_key = {
        "code_version": code_version,
        "model_version": model_version or version_stamp(),
    }
    fitted_transform = load_transform(store, code_version, data_versions)
    encoders = {
        data_version: encoder
        for (data_version,), encoder in fitted_transform.encoders().items()
    }
    saved_trials, attempts = _load_saved_trials(
        store, run_key, tuning.checkpoints_per_epoch
    )
    trainer = Trainer(
        read_examples(store, code_version, fitted_transform),
        encoders,
        fitted_transform.spec.label,
        fitted_transform.spec.row_id,
        tuning.checkpoints_per_epoch,
        tuning.settings.seed,
        tuning.shards,
    )

    def save_checkpoint(trials: Sequence[Trial]) -> None:
        rows = (
            run_key | {"attempt": attempts + 1} | _build_progress_row(trainer, trial)
            for trial in trials
        )
        store.progress.append(create_local_table(spark, rows, store.progress.schema))

    with trainer.cached():
        trials = tune(trainer, tuning, saved_trials, save_checkpoint, last_epoch)
    preprocessors = {
        version: load_preprocessing(store, code_version, version)
        for version in encoders
    }
    preprocessing_json = {
        version: fitted.to_json() for version, fitted in preprocessors.items() if fitted
    }

    def to_saved_model(trial: Trial) -> SavedModel:
        regressor = replace(
            trainer.regressor(trial),
            preprocessing=preprocessing_json.get(trial.data_version),
        )
        return SavedModel(
            data_version=trial.data_version,
            trial_id=trial.trial_id,
            regressor=regressor,
            **run_key,
        )

    exports = [to_saved_model(trial) for trial in trials if trainer.is_finished(trial)]
    if exports:
        store.exports.replace(to_bundles(spark, exports))
    return TrainingRun(store, trials=trials, facts=trainer.facts, **run_key)


def last_model_version(
    store: RunStore, code_version: str, data_versions: Sequence[str]
) -> str | None:
    """Return the latest model version with saved training progress for any of ``data_versions``."""
    if not store.progress.exists(code_version):
        return None
    progress = store.progress.read(
        code_version=code_version, data_version=list(data_versions)
    )
    return progress.agg(F.max("model_version")).first()[0]


def fine_tune_model(
    store: RunStore,
    df: DataFrame,
    model: SavedModel,
    label: str,
    steps: int = 10,
    learning_rate: float = 0.001,
) -> tuple[SavedModel, list[StepErrors]]:
    """Fine-tune ``model`` on the raw data in ``df`` and export the result as a new model version."""
    regressor, curve = fine_tune(df, model.regressor, label, steps, learning_rate)
    version = version_stamp(other_than=model.model_version)
    tuned_model = replace(
        model,
        regressor=regressor,
        model_version=version,
        model_id=None,
        deployed_at=None,
    )
    store.exports.replace(to_bundles(store.spark, [tuned_model]))
    return tuned_model, curve


def _build_progress_row(trainer: Trainer, trial: Trial) -> dict:
    return {
        **asdict(trainer.facts[trial.data_version]),
        **asdict(trial.curve[-1]),
        "data_version": trial.data_version,
        "trial_id": trial.trial_id,
        "settings": json.dumps(asdict(trial.settings)),
        "checkpoint": trial.checkpoints,
        "epoch": trial.checkpoints / trainer.checkpoints_per_epoch,
        "stopped_early": trial.stopped_early,
        "state": trial.state,
    }


def _load_saved_trials(
    store: RunStore, run_key: dict[str, str], checkpoints_per_epoch: int
) -> tuple[list[Trial], int]:
    """Return the trials restored from their latest checkpoints and the number of previous attempts."""
    if not store.progress.exists(*run_key.values()):
        return [], 0
    last_checkpoint = F.max("checkpoint").over(
        Window.partitionBy("data_version", "trial_id")
    )
    progress = store.progress.read(**run_key)
    progress = progress.withColumn(
        "state", F.when(F.col("checkpoint") == last_checkpoint, F.col("state"))
    )
    rows = collect_metadata(progress, "training checkpoints")
    if any(row.epoch != row.checkpoint / checkpoints_per_epoch for row in rows):
        raise ValueError(
            "This model version was begun with another number of averagings per epoch."
        )
    rows.sort(key=lambda row: (row.data_version, row.trial_id, row.checkpoint))
    trials = []
    for key, group in groupby(rows, lambda row: (row.data_version, row.trial_id)):
        *_, latest = checkpoints = list(group)
        settings = TrainSettings(**json.loads(latest.settings))
        curve = [ValErrors(row.rmse, row.mae) for row in checkpoints]
        state = np.array(latest.state)
        trials.append(
            Trial(*key, settings, latest.checkpoint, state, curve, latest.stopped_early)
        )
    return trials, max((row.attempt for row in rows), default=0)
