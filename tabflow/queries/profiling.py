"""Data profiling queries: completeness, moments, distributions and frequent values."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabflow.execution import materialize_metadata
from tabflow.operators import distributions, summaries
from tabflow.operators.associations import compute_associations
from tabflow.operators.profile import (
    PRESENCE_MEASURES,
    feature_stats,
    value_counts,
    value_totals,
)
from tabflow.operators.quantiles import MEDIAN
from tabflow.queries.rentals import (
    DELIVERY_FILE_KEY,
    DELIVERY_KEY,
    LIST_COLUMNS,
    NUMERIC_COLUMNS,
    RENTALS,
    TEXT_COLUMNS,
    examples,
    filter_first_delivery,
    table,
    train_examples,
)

_DECILES = [Fraction(decile, 10) for decile in range(11)]


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and quartiles for the raw numeric columns."""
    code_columns = ("season", "holiday", "workingday", "weather")
    return summaries.describe(
        table(spark, data_dir, "raw_rentals"), [*code_columns, *NUMERIC_COLUMNS]
    )


def presence_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each column's null and non-null values per delivery and split."""
    stats = feature_stats(
        examples(spark, data_dir), RENTALS.columns, DELIVERY_FILE_KEY, PRESENCE_MEASURES
    )
    return stats.selectExpr("*", "num_missing / num_rows AS missing_share")


def numeric_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute numeric moments, min, max, exact median and NaN/infinity/zero counts per delivery and split."""
    df = examples(spark, data_dir)
    measures = [
        "num_finite",
        "num_nan",
        "num_infinite",
        "num_zeros",
        "mean",
        "std",
        "min",
        "max",
    ]
    stats = summaries.stats_with_quantiles(
        df, NUMERIC_COLUMNS, DELIVERY_FILE_KEY, measures, [MEDIAN]
    )
    return stats.selectExpr(
        "* EXCEPT (max, quantiles)", "quantiles[0] AS median", "max"
    )


def equal_width_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram with ten equal-width buckets for each numeric training column."""
    return distributions.equal_width_histogram(
        train_examples(spark, data_dir), NUMERIC_COLUMNS
    )


def deciles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact decile boundaries per split and numeric column."""
    df = examples(spark, data_dir)
    deciles = distributions.feature_quantiles(df, NUMERIC_COLUMNS, _DECILES, ["split"])
    return deciles.selectExpr(
        "split", "feature", "posexplode(quantiles) AS (decile, boundary)"
    )


def deciles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each delivery's deciles with sketches, for data too large to profile exactly on every run."""
    df = examples(spark, data_dir)
    return (
        distributions.approximate_quantiles(
            df, NUMERIC_COLUMNS, _DECILES[1:-1], DELIVERY_KEY
        )
        .selectExpr("*", "posexplode(quantiles) AS (place, boundary)")
        .selectExpr(
            *DELIVERY_KEY, "feature", "place + 1 AS decile", "num_values", "boundary"
        )
    )


def string_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct count and average length of each string column per split."""
    counts = value_counts(examples(spark, data_dir), ["area", *TEXT_COLUMNS], ["split"])
    return value_totals(counts, ["split"]).drop("num_rows")


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-delivery and cumulative distinct counts of areas, stations and hours."""
    id_columns = ["area", "station_id", "datetime"]
    return distributions.approximate_distinct_counts(
        examples(spark, data_dir), id_columns, "data_version"
    )


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent values of each string column in the training data."""
    return distributions.most_frequent_values(
        train_examples(spark, data_dir), ["area", *TEXT_COLUMNS]
    )


def valency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of array lengths for each feature."""
    return distributions.length_distribution(
        table(spark, data_dir, "feature_lists"), LIST_COLUMNS
    )


def list_value_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics over all elements of each numeric array feature per delivery."""
    df = table(spark, data_dir, "feature_lists")
    measures = ["num_elements", "num_finite", "num_zeros", "mean", "std", "min", "max"]
    return feature_stats(df, [*RENTALS.numeric, RENTALS.label], DELIVERY_KEY, measures)


def feature_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the training columns by non-uniformity, by missing-or-zero rate, and by value range."""
    return summaries.rank_features(train_examples(spark, data_dir), RENTALS.columns)


def compare_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each later delivery's training statistics against the first delivery."""
    overviews = summaries.overview(
        train_examples(spark, data_dir), RENTALS.columns, DELIVERY_KEY
    )
    overviews = materialize_metadata(overviews, "feature statistics")
    baseline = filter_first_delivery(overviews)
    later_overviews = overviews.join(baseline, "data_version", "left_anti")
    return summaries.compare_overviews(later_overviews, baseline, DELIVERY_KEY)


def compare_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare histograms of each delivery's numeric training columns against the first delivery.

    All deliveries share bucket boundaries, exposing drift that the mean and standard deviation miss.
    """
    train_df = train_examples(spark, data_dir)
    buckets = distributions.equal_width_histogram(
        train_df, NUMERIC_COLUMNS, DELIVERY_KEY, common_range=True
    )
    total_count = F.sum("value_count").over(
        Window.partitionBy(*DELIVERY_KEY, "feature")
    )
    shares = materialize_metadata(
        buckets.withColumn("share", F.col("value_count") / total_count), "buckets"
    )
    baseline = filter_first_delivery(shares).selectExpr(
        "feature", "bucket", "share AS base_share"
    )
    return shares.join(baseline, ["feature", "bucket"], "left").select(
        *shares.columns, "base_share"
    )


def profile_any_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile a non-rental table (``lineitem``), choosing statistics from its column types alone."""
    return summaries.overview(table(spark, data_dir, "lineitem")).select(
        "feature",
        "value_type",
        "num_present",
        "num_missing",
        "num_unique",
        "mean",
        "std",
        "min",
        "max",
    )


def feature_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise associations between training columns to detect redundant features and label leakage."""
    return compute_associations(
        train_examples(spark, data_dir), [*RENTALS.features, *RENTALS.not_in_serving]
    )
