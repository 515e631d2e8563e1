"""Training and hyperparameter tuning of the demand model, and analysis of past tuning logs."""

from __future__ import annotations

from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.execution import create_local_table
from tabflow.functions.versions import version_stamp
from tabflow.operators.evaluation import filter_labelled
from tabflow.operators.feed import (
    ordered_batches,
    shuffled_batches,
    compute_step_budget,
)
from tabflow.operators.ordering import top_n_per_group
from tabflow.operators.scoring import with_prediction
from tabflow.operators.search import (
    NETWORK_SPACE,
    BayesianSearch,
    GridSearch,
    IntRange,
    random_proposals,
)
from tabflow.operators.training import TrainSettings
from tabflow.operators.trial_logs import apply_median_stopping, select_best_trials
from tabflow.operators.tuning import QUICK_TUNING, TuningConfig
from tabflow.plans.training import fine_tune_model, train
from tabflow.plans.transform import transform
from tabflow.queries.rentals import (
    CODE_VERSION,
    DELIVERY_KEY,
    RENTALS,
    examples,
    create_run_store,
    saved_bundles,
    table,
    train_examples,
)
from tabflow.sources.models import load_last_deployed
from tabflow.sources.store import RunStore
from tabflow.spec import TRAIN, VAL

_DEFAULTS = TrainSettings()


def training_step_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the split sizes and number of training steps for each delivery."""
    examples_df = examples(spark, data_dir)
    return compute_step_budget(
        examples_df, _DEFAULTS.batch_size, _DEFAULTS.num_epochs, DELIVERY_KEY
    )


def training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training example to a shuffled mini-batch and slot for every epoch."""
    ids_df = train_examples(spark, data_dir).select("example_id")
    batches_df = shuffled_batches(
        ids_df, "example_id", _DEFAULTS.batch_size, _DEFAULTS.num_epochs
    )
    return batches_df.select("epoch", "example_id", "shard", "batch_no", "slot")


def evaluation_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each validation example to exactly one mini-batch, in arrival order."""
    ids_df = (
        examples(spark, data_dir).filter(F.col("split") == VAL).select("example_id")
    )
    return ordered_batches(ids_df, ["example_id"], _DEFAULTS.batch_size)


def train_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one model on all training rows, export it, and score the validation split with the export."""
    store, data_versions = _create_store_with_examples(spark, data_dir)
    (model,) = train(store, CODE_VERSION, data_versions).best_models()
    scored_df = with_prediction(
        filter_labelled(examples(spark, data_dir), RENTALS.label, VAL), model.regressor
    )
    return scored_df.select(
        "example_id", F.col(RENTALS.label).alias("label"), "prediction"
    )


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-epoch validation metrics for a run that is paused after epoch 4 and then resumed."""
    store, data_versions = _create_store_with_examples(spark, data_dir)
    paused_run = train(store, CODE_VERSION, data_versions, last_epoch=4)
    resumed_run = train(
        store, CODE_VERSION, data_versions, model_version=paused_run.model_version
    )
    epoch_col = F.col("epoch").cast("int")
    return resumed_run.curves().select(
        epoch_col, "attempt", "val_rows", "constant_rmse", "rmse", "mae"
    )


def train_from_saved_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the deployed model on current data for ten full-batch steps and return the RMSE per step."""
    curve = []
    if model := load_last_deployed(saved_bundles(spark, data_dir)):
        _, curve = fine_tune_model(
            create_run_store(spark), examples(spark, data_dir), model, RENTALS.label
        )
    return create_local_table(
        spark, map(asdict, curve), "step int, train_rmse double, val_rmse double"
    )


def tune_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four random search trials over layer widths and batch size, two at a time, with early stopping."""
    return _tune(spark, data_dir, QUICK_TUNING).drop("data_version")


def tune_adaptive_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Bayesian search: four random trials, then four chosen by expected improvement."""
    tuning_config = TuningConfig(
        QUICK_TUNING.settings, BayesianSearch(trials=8, random_trials=4)
    )
    chosen_by = F.when(
        F.col("trial_id") > tuning_config.search.random_trials, "expected_improvement"
    )
    trials_df = _tune(spark, data_dir, tuning_config).drop(
        "data_version", "stopped_early"
    )
    return trials_df.withColumn("chosen_by", chosen_by.otherwise("random"))


def tune_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a grid search over layer width and batch size, and rank the trials by validation RMSE."""
    width_params = ("hidden_units_1", "hidden_units_2", "hidden_units_3")
    grid = GridSearch(
        [
            dict.fromkeys(width_params, width) | {"batch_size": size}
            for width in (8, 23, 64)
            for size in (8, 64)
        ]
    )
    trials_df = _tune(
        spark, data_dir, replace(QUICK_TUNING, search=grid, early_stopping=False)
    )
    trials_df = trials_df.withColumnRenamed("hidden_units_1", "hidden_units")
    sort_cols = ["rmse", "hidden_units", "batch_size"]
    return top_n_per_group(
        trials_df, grid.trials, DELIVERY_KEY, sort_cols, "trial_rank"
    ).select(
        "hidden_units", "batch_size", "val_rows", "constant_rmse", "rmse", "trial_rank"
    )


def propose_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose four random trials to run next for each tuning job."""
    jobs_df = table(spark, data_dir, "trial_reports").select("job_id").distinct()
    return random_proposals(
        jobs_df, [*NETWORK_SPACE, IntRange("num_epochs", 1, 20)], count=4
    )


def early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which logged trials the median stopping rule would have stopped, and at which step."""
    return apply_median_stopping(table(spark, data_dir, "trial_reports"))


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best trial of each logged tuning job, with its hyperparameters."""
    hyperparameter_names = [param.name for param in NETWORK_SPACE]
    return select_best_trials(
        table(spark, data_dir, "trial_reports"), hyperparameter_names
    )


def _create_store_with_examples(
    spark: SparkSession, data_dir: str
) -> tuple[RunStore, list[str]]:
    """Create a run store with all deliveries' training and validation rows as one transformed data version."""
    store = create_run_store(spark)
    data_version = version_stamp()
    examples_df = examples(spark, data_dir).filter(F.col("split").isin(TRAIN, VAL))
    transform(store, examples_df, CODE_VERSION, RENTALS, data_version)
    return store, [data_version]


def _tune(spark: SparkSession, data_dir: str, tuning_config: TuningConfig) -> DataFrame:
    store, data_versions = _create_store_with_examples(spark, data_dir)
    return train(store, CODE_VERSION, data_versions, tuning_config).summary()
