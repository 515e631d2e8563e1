"""Evaluation jobs that compute overall and sliced error metrics for the saved models."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.functions.versions import VERSION_COLUMNS
from tabflow.operators.bootstrap import bootstrap_intervals
from tabflow.operators.evaluation import (
    METRICS,
    Quantile,
    overall_metrics_by_version,
    filter_labelled,
    filter_slicings,
    regression_metrics,
    slice_metrics,
    compute_custom_metrics,
)
from tabflow.operators.promotion import evaluate_on_own_test_split
from tabflow.operators.scoring import (
    predict_per_model,
    with_model_metadata,
    with_prediction,
)
from tabflow.operators.transform import unwrap_lists
from tabflow.queries.rentals import (
    LIST_COLUMNS,
    RENTALS,
    SLICINGS,
    default_regressor,
    examples,
    create_run_store,
    saved_models,
    table,
)
from tabflow.spec import TEST

_LABEL = RENTALS.label


def split_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the deployed model on train, val and test. A gap between splits indicates overfitting."""
    return regression_metrics(
        _score_split(spark, data_dir, split=None), _LABEL, ["split"]
    )


def sliced_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the deployed model on the test split, overall and by season, weather and day type."""
    return slice_metrics(_score_split(spark, data_dir), _LABEL, SLICINGS).select(
        "slice", *METRICS
    )


def crossed_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the deployed model on pairwise categorical feature crosses to find underperforming slices."""
    feature_pairs = list(combinations(RENTALS.categorical, 2))
    return slice_metrics(
        _score_split(spark, data_dir), _LABEL, feature_pairs
    ).selectExpr(
        "slice_parts[0] AS first_slice", "slice_parts[1] AS second_slice", *METRICS
    )


def area_station_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the deployed model per service area and per station."""
    location_slicings = [("area",), ("station_id",)]
    return slice_metrics(
        _score_split(spark, data_dir), _LABEL, location_slicings
    ).select("slice", *METRICS)


def list_feature_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the deployed model on list-valued features, counting a record in the slice for each value.

    The model treats a feature as missing unless its list has exactly one value.
    """
    lists_col = F.struct(*RENTALS.categorical)
    records_df = unwrap_lists(
        table(spark, data_dir, "feature_lists").withColumn("lists", lists_col),
        LIST_COLUMNS,
    )
    scored_df = with_prediction(
        filter_labelled(records_df, _LABEL), default_regressor(spark, data_dir)
    )
    metrics_df = slice_metrics(
        scored_df.select("lists.*", _LABEL, "prediction"), _LABEL, SLICINGS
    )
    return metrics_df.select("slice", *METRICS)


def metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the deployed model by slice, with 95% confidence intervals to separate real issues from noise."""
    intervals_df = bootstrap_intervals(
        _score_split(spark, data_dir), _LABEL, SLICINGS, "example_id"
    )
    return intervals_df.drop("slicing", "slice_parts")


def custom_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute custom metrics for the deployed model by slice: bias, max error, median error and RMSLE."""

    def log_rentals(rentals: Column) -> Column:
        return F.log1p(F.greatest(rentals, F.lit(0.0)))

    def rmsle(label: Column, prediction: Column) -> Column:
        return F.sqrt(F.avg((log_rentals(prediction) - log_rentals(label)) ** 2))

    metrics = {
        "bias": lambda label, prediction: F.avg(prediction - label),
        "max_error": lambda label, prediction: F.max(F.abs(prediction - label)),
        "median_error": Quantile(lambda label, prediction: F.abs(prediction - label)),
        "rmsle": rmsle,
    }
    metrics_df = compute_custom_metrics(
        _score_split(spark, data_dir), _LABEL, SLICINGS, metrics
    )
    return metrics_df.drop("slicing", "slice_parts")


def select_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each model's full evaluation, then load only the overall row and the weather slices."""
    metrics_table = create_run_store(spark).metrics
    metrics_table.replace(_compute_own_test_metrics(spark, data_dir, SLICINGS))
    selected_df = filter_slicings(metrics_table.read(), [(), ("weather",)])
    return selected_df.select("model_id", "slice", "example_count", "rmse", "mae")


def metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's metrics on its own delivery's test split, in version order."""
    history_df = overall_metrics_by_version(
        _compute_own_test_metrics(spark, data_dir, [()])
    )
    return history_df.select("model_id", *VERSION_COLUMNS, "version_no", *METRICS)


def reevaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all saved models by slice on the same test rows so that their metrics are comparable."""
    models = saved_models(spark, data_dir)
    test_df = filter_labelled(examples(spark, data_dir), _LABEL, TEST)
    scored_df = predict_per_model(test_df, [model.regressor for model in models])
    metrics_table = create_run_store(spark).metrics_table("reevaluations")
    metrics_table.replace(
        with_model_metadata(
            slice_metrics(scored_df, _LABEL, SLICINGS, ["model_no"]), models
        )
    )
    return metrics_table.read().select("model_id", "slice", *METRICS)


def _score_split(
    spark: SparkSession, data_dir: str, split: str | None = TEST
) -> DataFrame:
    labelled_df = filter_labelled(examples(spark, data_dir), _LABEL, split)
    return with_prediction(labelled_df, default_regressor(spark, data_dir))


def _compute_own_test_metrics(
    spark: SparkSession, data_dir: str, slicings: list
) -> DataFrame:
    return evaluate_on_own_test_split(
        examples(spark, data_dir), saved_models(spark, data_dir), _LABEL, slicings
    )
