"""Streaming monitors for data profiles, drift detection and model error metrics.

Each monitor splits a batch operator into a streaming aggregation and a report derived from the
aggregates. The result therefore matches the batch result regardless of micro-batch boundaries.
Output tables are partitioned by the first column of ``by``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tabflow.functions.network import Regressor
from tabflow.operators.drift import category_distance, distance_exceeds
from tabflow.operators.evaluation import (
    Slicing,
    slice_grouping_columns,
    error_sums,
    filter_labelled,
    slice_metrics_from_sums,
)
from tabflow.operators.profile import MEASURES, feature_stats, value_counts
from tabflow.operators.scoring import with_prediction
from tabflow.spec import DRIFT_THRESHOLD
from tabflow.streaming.sinks import StreamingTable, build_aggregate_upsert_sink


def build_profile_monitor(
    stream_df: DataFrame,
    features: Sequence[str],
    by: Sequence[str],
    folder: str,
    measures: Sequence[str] = MEASURES,
) -> StreamingTable:
    """Build a monitor that maintains ``feature_stats`` over all rows received so far."""
    return build_aggregate_upsert_sink(
        feature_stats(stream_df, features, by, measures), folder, [*by, "feature"]
    )


def build_drift_monitor(
    stream_df: DataFrame,
    baseline_counts_df: DataFrame,
    features: Sequence[str],
    by: Sequence[str],
    folder: str,
    threshold: float = DRIFT_THRESHOLD,
) -> StreamingTable:
    """Build a monitor of the running value counts' ``category_distance`` from the baseline, with a ``drifted`` flag."""

    def detect_drift(counts_df: DataFrame) -> DataFrame:
        return category_distance(counts_df, baseline_counts_df, by).withColumn(
            "drifted", distance_exceeds(threshold)
        )

    aggregates_df = value_counts(stream_df, features, by)
    return build_aggregate_upsert_sink(
        aggregates_df, folder, [*by, "feature", "value"], detect_drift
    )


def build_metrics_monitor(
    stream_df: DataFrame,
    regressor: Regressor | None,
    label: str,
    slicings: Sequence[Slicing],
    by: Sequence[str],
    folder: str,
) -> StreamingTable:
    """Build a monitor that maintains a model's ``slice_metrics`` over all labelled rows received so far."""
    keys = slice_grouping_columns(slicings, by)
    aggregates_df = error_sums(
        with_prediction(filter_labelled(stream_df, label), regressor), label, keys
    )
    return build_aggregate_upsert_sink(
        aggregates_df,
        folder,
        keys,
        lambda df: slice_metrics_from_sums(df, slicings, by),
    )
