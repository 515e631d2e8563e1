"""Drift and skew detection: the distance between the categorical distributions of two datasets.

The distance is the L-infinity norm: the largest difference in the share of any one value. All
operators take the output of ``value_counts`` and scan it several times, so it should be stored
or materialized first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.execution import materialize, max_group_rows, materialize_metadata
from tabflow.functions.columns import DECIMALS
from tabflow.operators.joins import null_safe_join, lookup_join
from tabflow.operators.ordering import with_row_number
from tabflow.spec import DRIFT_THRESHOLD


def distance_exceeds(threshold: Column | float = DRIFT_THRESHOLD) -> Column:
    """Return whether ``distance`` is non-null and strictly greater than ``threshold``."""
    return F.coalesce(F.col("distance") > threshold, F.lit(False))


def category_distance(
    new: DataFrame,
    base: DataFrame,
    by: Sequence[str] = (),
    on: Sequence[str] = (),
    known_small: bool = False,
) -> DataFrame:
    """Compare each group of ``new`` with its baseline, feature by feature.

    If the estimated size is small, each group is compared with all its baseline values in one task. Otherwise
    the baseline is pruned to values that can affect the result, and totals use a broadcast or salted join.

    Args:
        new: Value counts grouped by ``by``.
        base: Baseline value counts grouped by ``on``.
        by: The grouping columns of ``new``.
        on: The subset of ``by`` that joins a group to its baseline; empty if all groups share one.
        known_small: Skip the size estimate and assume all groups and their baselines fit in one task.

    Returns:
        One row per group and feature of ``new``: ``num_rows``, ``num_values`` (non-null),
        ``base_values``, ``num_unseen`` (rows whose value is not in the baseline), ``distance``, and
        the ``top_value`` with the largest difference, plus its ``base_share`` and ``new_share``. The
        last four are null unless both sides have values.
    """
    keys = [*by, "feature"]
    base_keys = [*on, "feature"]
    total_cols = ["num_rows", "num_values", "base_values"]
    baseline = base.select(*base_keys, "value", "value_count")
    is_small = known_small or _estimate_pair_count(
        new, baseline, keys, base_keys
    ) <= max_group_rows(new.sparkSession)
    if set(keys) != set(base_keys):
        groups = new.select(*keys).distinct()
        baseline = (
            null_safe_join(baseline, groups, base_keys)
            if is_small
            else _prune_baseline_counts(new, baseline, keys, base_keys)
        )
    combined = new.selectExpr(*keys, "value", "value_count AS new", "0L AS base").union(
        baseline.selectExpr(*keys, "value", "0L AS new", "value_count AS base")
    )
    by_value = (combined.repartition(*keys) if is_small else combined).groupBy(
        *keys, "value"
    )
    counts = by_value.agg(F.expr("sum(new) AS new"), F.expr("sum(base) AS base"))
    if is_small:
        sums = F.sum("new"), _sum_non_null_counts("new"), _sum_non_null_counts("base")
        counts = counts.withColumns(
            {
                name: agg.over(Window.partitionBy(*keys))
                for name, agg in zip(total_cols, sums)
            }
        )
    else:
        new_totals = new.groupBy(*keys).agg(
            F.sum("value_count"), _sum_non_null_counts("value_count")
        )
        base_totals = base.groupBy(*base_keys).agg(_sum_non_null_counts("value_count"))
        totals = (
            null_safe_join(new_totals, base_totals, base_keys, "left")
            .toDF(*keys, *total_cols)
            .fillna(0, "base_values")
        )
        counts = lookup_join(counts, materialize(totals), keys)
    share_diffs = counts.filter("num_rows > 0").selectExpr(
        "*",
        "try_divide(base, base_values) AS base_share",
        "try_divide(new, num_values) AS new_share",
        f"round(abs(new_share - base_share), {DECIMALS}) AS gap",
    )
    max_diff_sql = """min(struct(-gap AS rank, value, gap, base_share, new_share))
                FILTER (WHERE value IS NOT NULL AND gap IS NOT NULL) AS top"""
    num_unseen_sql = "sum(IF(value IS NOT NULL AND base = 0, new, 0)) AS num_unseen"
    return (
        share_diffs.groupBy(*keys, *total_cols)
        .agg(F.expr(max_diff_sql), F.expr(num_unseen_sql))
        .selectExpr(
            *keys,
            *total_cols,
            "num_unseen",
            "top.gap AS distance",
            "top.value AS top_value",
            "top.base_share",
            "top.new_share",
        )
    )


def _sum_non_null_counts(count_col: str) -> Column:
    return F.expr(f"sum(IF(value IS NULL, 0, {count_col}))")


def _estimate_pair_count(
    new: DataFrame, base: DataFrame, keys: Sequence[str], base_keys: Sequence[str]
) -> int:
    """Estimate the row count after joining every group to all of its baseline values."""
    combined = new.select(*base_keys, F.xxhash64(*keys).alias("_group")).union(
        base.selectExpr(*base_keys, "NULL")
    )
    pair_count_sql = "count(_group) + approx_count_distinct(_group, 0.2) * count_if(_group IS NULL) AS pairs"
    return (
        combined.groupBy(*base_keys)
        .agg(F.expr(pair_count_sql))
        .agg(F.sum("pairs"))
        .first()[0]
        or 0
    )


def _prune_baseline_counts(
    new: DataFrame, base: DataFrame, keys: Sequence[str], base_keys: Sequence[str]
) -> DataFrame:
    """Keep, per group, the baseline counts for its own values and for the most frequent value it lacks.

    For a group with n values, that missing value is among the baseline's top n + 1.
    """
    base = base.filter("value IS NOT NULL")
    new_values = new.select(*keys, "value")
    ranked_base = with_row_number(
        base, base_keys, [F.desc("value_count"), "value"], "_rank"
    )
    ranks = with_row_number(new_values, keys, ["value"], "_rank").selectExpr(
        *keys, "explode(array(1, _rank + 1)) AS _rank"
    )
    top_values = null_safe_join(ranks, ranked_base, [*base_keys, "_rank"]).drop("_rank")
    return (
        null_safe_join(new_values, base, [*base_keys, "value"])
        .unionByName(top_values)
        .distinct()
    )


def distance_between_spans(
    counts: DataFrame, span: str, previous_span: str
) -> DataFrame:
    """Compare each ``span`` after the first with its predecessor, returned in the ``previous_span`` column."""
    lagged_span = F.lag(span).over(Window.partitionBy("feature").orderBy(span))
    spans = (
        counts.select(span, "feature").distinct().withColumn(previous_span, lagged_span)
    )
    spans = materialize_metadata(
        spans.filter(F.isnotnull(previous_span)), "spans of features"
    )
    new = counts.join(F.broadcast(spans), [span, "feature"])
    base = counts.withColumnRenamed(span, previous_span)
    return category_distance(new, base, by=[span, previous_span], on=[previous_span])
