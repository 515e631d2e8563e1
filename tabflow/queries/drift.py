"""Drift and skew detection jobs for the season, weather and day type features."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.execution import run_concurrently, materialize
from tabflow.operators.drift import (
    category_distance,
    distance_between_spans,
    distance_exceeds,
)
from tabflow.operators.profile import value_counts
from tabflow.plans.baselines import backfill_drift_checks
from tabflow.queries.rentals import (
    DELIVERY_KEY,
    RENTALS,
    examples,
    filter_first_delivery,
    create_run_store,
    serving_requests,
    saved_models,
    train_examples,
)


def drift_from_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each delivery's training data drift from the first, and the value with the largest shift."""
    counts_df = _category_counts(train_examples(spark, data_dir), DELIVERY_KEY)
    metric_cols = [
        "distance",
        "top_value",
        "base_share",
        "new_share",
        distance_exceeds().alias("drifted"),
    ]
    distances_df = category_distance(
        counts_df, filter_first_delivery(counts_df), DELIVERY_KEY
    )
    return distances_df.filter("distance IS NOT NULL").select(
        *DELIVERY_KEY, "feature", *metric_cols
    )


def drift_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily request drift relative to the most recent earlier day with requests."""
    requests_df = serving_requests(spark, data_dir).withColumn(
        "span_day", F.col("requested_at").cast("date")
    )
    distances_df = distance_between_spans(
        _category_counts(requests_df, ["span_day"]), "span_day", "previous_day"
    )
    return distances_df.select(
        "span_day",
        "feature",
        "previous_day",
        "distance",
        distance_exceeds().alias("drifted"),
    )


def baseline_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each delivery's drift from the baseline active at the time, which changes only on deployment."""
    rows = examples(spark, data_dir)
    models = saved_models(spark, data_dir)
    return backfill_drift_checks(create_run_store(spark), rows, models, RENTALS)


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution skew between training data and serving requests."""
    skew_df = _compute_skew(
        train_examples(spark, data_dir), serving_requests(spark, data_dir), []
    )
    return skew_df.filter("distance IS NOT NULL")


def area_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training-serving skew per area, including areas with no training rows."""
    train_df = train_examples(spark, data_dir)
    serving_df = serving_requests(spark, data_dir)
    has_area = F.isnotnull("area")
    return _compute_skew(
        train_df.filter(has_area), serving_df.filter(has_area), ["area"]
    ).drop("top_value")


def _category_counts(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    return materialize(value_counts(rows, RENTALS.categorical, by))


def _compute_skew(
    train_df: DataFrame, serving_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    count_tasks = (
        partial(_category_counts, rows, by) for rows in (serving_df, train_df)
    )
    return category_distance(
        *run_concurrently(train_df.sparkSession, *count_tasks), by=by, on=by
    ).select(
        *by,
        "feature",
        F.col("base_values").alias("train_values"),
        F.col("num_values").alias("serving_values"),
        "distance",
        "top_value",
        distance_exceeds().alias("skewed"),
    )
