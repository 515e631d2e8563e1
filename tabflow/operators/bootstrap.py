"""Confidence intervals for per-slice error metrics, using a Poisson bootstrap (Chamandy et al., 2012).

Instead of sampling rows, each resample gives every row a Poisson-distributed weight. The weights
are derived from a hash of the row ID, so all resamples are aggregated in a single pass and the
intervals are deterministic.
"""

from __future__ import annotations

import math
from bisect import bisect
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.functions.columns import column, quoted
from tabflow.operators.evaluation import (
    ERROR_METRICS,
    SLICE_COLUMNS,
    Mean,
    Metric,
    Slicing,
    slice_grouping_columns,
    filter_labelled,
    compute_custom_metrics,
    explode_slices,
)

# The number of resamples, and the two-sided 95% Student's t critical value for RESAMPLES - 1 degrees of freedom.
RESAMPLES, T_FACTOR = 20, 2.093

# Inverse CDF lookup table that maps a random byte to a Poisson(1) weight.
_POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(8)))
_POISSON_WEIGHTS = [bisect(_POISSON_CDF, (byte + 0.5) / 256) for byte in range(256)]


def bootstrap_intervals(
    scored: DataFrame,
    label: str,
    slicings: Sequence[Slicing],
    row_id: str,
    seed: int = 1,
) -> DataFrame:
    """Return ``rmse`` and ``mae`` per slice, with 95% confidence bounds suffixed ``_low`` and ``_high``."""
    pivot_columns = [
        F.max(F.when(F.col("metric") == metric, F.col(stat))).alias(metric + suffix)
        for metric in ERROR_METRICS
        for stat, suffix in (("value", ""), ("low", "_low"), ("high", "_high"))
    ]
    estimates = estimate_metrics(
        scored, label, slicings, ERROR_METRICS, row_id=column(row_id), seed=seed
    )
    return estimates.groupBy(*SLICE_COLUMNS, "example_count").agg(*pivot_columns)


def estimate_metrics(
    scored: DataFrame,
    label: str,
    slicings: Sequence[Slicing],
    metrics: Mapping[str, Metric],
    by: Sequence[str] = (),
    row_id: Column | None = None,
    seed: int = 1,
) -> DataFrame:
    """Return one row per group, slice and ``metric``, with ``example_count``, ``value``, ``low`` and ``high``.

    The 95% confidence bounds need a ``row_id`` to derive the weights from, and are null without one. A ``Mean``
    is resampled using weighted sums; for any other metric each row is replicated according to its weight.
    """
    df = filter_labelled(scored, label)
    weights = ["1D"]
    if row_id is not None:
        hashes = {
            f"_hash_{n}": F.xxhash64(F.lit(seed), F.lit(n), row_id)
            for n in range(math.ceil(RESAMPLES / 8))
        }
        df = df.withColumns(hashes)
        poisson = f"from_json('{_POISSON_WEIGHTS}', 'array<double>')"
        weights += [
            f"get({poisson}, int(shiftright(_hash_{n // 8}, {n % 8 * 8}) & 255))"
            for n in range(RESAMPLES)
        ]
    resample_sql = f"posexplode(array({', '.join(weights)})) AS (_resample, _weight)"

    mean_metrics = {
        name: metric for name, metric in metrics.items() if isinstance(metric, Mean)
    }
    custom_metrics = {
        name: metric for name, metric in metrics.items() if name not in mean_metrics
    }
    keys, metric_dfs = [*by, "_resample"], []
    if mean_metrics:
        metric_dfs.append(
            _weighted_means(df, resample_sql, label, slicings, mean_metrics, keys)
        )
    if custom_metrics:
        replicated = df.selectExpr("*", resample_sql).selectExpr(
            "*", "explode(array_repeat(0, int(_weight))) AS _copy"
        )
        metric_dfs.append(
            compute_custom_metrics(replicated, label, slicings, custom_metrics, keys)
        )

    def unpivot_metrics(wide_df: DataFrame) -> DataFrame:
        return wide_df.unpivot(
            [*keys, *SLICE_COLUMNS, "example_count"], None, "metric", "_value"
        )

    def from_original_sample(name: str) -> Column:
        return F.min_by(name, "_resample")

    estimate = from_original_sample("_value").cast("double")
    std_error = F.expr(
        "NULL"
        if row_id is None
        else "coalesce(stddev_samp(IF(_resample > 0, _value, NULL)), 0)"
    )
    return (
        reduce(DataFrame.union, map(unpivot_metrics, metric_dfs))
        .groupBy(*by, *SLICE_COLUMNS, "metric")
        .agg(
            from_original_sample("example_count").alias("example_count"),
            estimate.alias("value"),
            (estimate - T_FACTOR * std_error).alias("low"),
            (estimate + T_FACTOR * std_error).alias("high"),
        )
    )


def _weighted_means(
    df: DataFrame,
    resample_sql: str,
    label: str,
    slicings: Sequence[Slicing],
    mean_metrics: Mapping[str, Mean],
    by: Sequence[str],
) -> DataFrame:
    """Compute means per ``_resample`` (0 is the original sample), pre-aggregating before exploding slices."""
    term_args = (column(label).cast("double"), F.col("prediction"))
    weight = F.col("_weight")
    terms = {
        f"_term_{i}": mean.term(*term_args).cast("double")
        for i, mean in enumerate(mean_metrics.values())
    }
    sums = (
        df.withColumns(terms)
        .selectExpr("*", resample_sql)
        .filter(weight > 0)
        .groupBy(*map(quoted, slice_grouping_columns(slicings, by)))
        .agg(
            F.sum(weight).alias("_rows"),
            *(F.sum(weight * F.col(term)).alias(f"{term}_sum") for term in terms),
            *(
                F.sum(F.when(F.isnotnull(term), weight)).alias(f"{term}_rows")
                for term in terms
            ),
        )
    )
    metric_columns = (
        mean.finish(F.sum(f"{term}_sum") / F.sum(f"{term}_rows")).alias(name)
        for term, (name, mean) in zip(terms, mean_metrics.items())
    )
    example_count = F.sum("_rows").cast("long").alias("example_count")
    return (
        explode_slices(sums, slicings)
        .groupBy(*by, *SLICE_COLUMNS)
        .agg(example_count, *metric_columns)
    )
