"""Streaming jobs on the rental tables. Each processes the available data and returns its output table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tabflow.execution import new_scratch_path
from tabflow.operators.profile import value_counts
from tabflow.queries.rentals import (
    DELIVERY_FILE_KEY,
    DELIVERY_KEY,
    NUMERIC_COLUMNS,
    RENTALS,
    SLICINGS,
    default_regressor,
    filter_first_delivery,
    saved_bundles,
    read_table_stream,
    train_examples,
)
from tabflow.sources.versioned import VersionedTable
from tabflow.spec import TEST
from tabflow.streaming.monitors import (
    build_drift_monitor,
    build_metrics_monitor,
    build_profile_monitor,
)
from tabflow.streaming.scoring import build_prediction_stream


def stream_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request with the model that was the default at request time."""
    stream_df = read_table_stream(spark, data_dir, "serving_requests")
    load_bundles = partial(saved_bundles, spark, data_dir)
    output_path = new_scratch_path(spark, "stream")
    job = build_prediction_stream(
        stream_df, load_bundles, "requested_at", ["request_id", "datetime"], output_path
    )
    return job.catch_up().drop("batch_id")


def stream_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current drift results per file and categorical feature, against a snapshot of the first delivery."""
    stream_df = read_table_stream(spark, data_dir, "rental_examples")
    output_path = new_scratch_path(spark, "stream")
    baseline_df = _snapshot_baseline(
        filter_first_delivery(train_examples(spark, data_dir)), output_path
    )
    monitor = build_drift_monitor(
        stream_df, baseline_df, RENTALS.categorical, DELIVERY_FILE_KEY, output_path
    )
    return monitor.catch_up().selectExpr(
        *DELIVERY_FILE_KEY,
        "feature",
        "num_rows",
        "num_rows - num_values AS num_missing",
        "num_unseen AS num_unexpected",
        "distance",
        "drifted",
    )


def stream_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current profile of each delivery's numeric columns."""
    stream_df = read_table_stream(spark, data_dir, "rental_examples")
    output_path = new_scratch_path(spark, "stream")
    measures = [
        "num_rows",
        "num_missing",
        "num_finite",
        "num_zeros",
        "mean",
        "std",
        "min",
        "max",
    ]
    return build_profile_monitor(
        stream_df, NUMERIC_COLUMNS, DELIVERY_KEY, output_path, measures
    ).catch_up()


def stream_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily training-serving skew. Late-arriving requests count toward their event date.

    The stored tables are partitioned by week because they hold few rows per day.
    """
    output_path = new_scratch_path(spark, "stream")
    stream_df = (
        read_table_stream(spark, data_dir, "serving_requests")
        .selectExpr("*", "CAST(requested_at AS DATE) AS span_day")
        .selectExpr("*", "trunc(span_day, 'week') AS week")
    )
    baseline_df = _snapshot_baseline(train_examples(spark, data_dir), output_path)
    monitor = build_drift_monitor(
        stream_df, baseline_df, RENTALS.categorical, ["week", "span_day"], output_path
    )
    return monitor.catch_up().selectExpr(
        "span_day", "feature", "num_values", "distance", "drifted AS skewed"
    )


def stream_sliced_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deployed model's current error metrics by slice on each delivery's test split."""
    stream_df = read_table_stream(spark, data_dir, "rental_examples").filter(
        f"split = '{TEST}'"
    )
    regressor = default_regressor(spark, data_dir)
    output_path = new_scratch_path(spark, "stream")
    monitor = build_metrics_monitor(
        stream_df, regressor, RENTALS.label, SLICINGS, DELIVERY_KEY, output_path
    )
    return monitor.catch_up().select(
        *DELIVERY_KEY, "slice", "example_count", "rmse", "mae"
    )


def _snapshot_baseline(df: DataFrame, output_path: str) -> DataFrame:
    """Write the categorical value counts of ``df`` to the baseline table and read them back."""
    counts_df = value_counts(df, RENTALS.categorical)
    baseline_table = VersionedTable(
        df.sparkSession, output_path, "baseline", counts_df.schema
    )
    baseline_table.replace(counts_df)
    return baseline_table.read()
