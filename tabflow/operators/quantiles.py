"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds an entire group in one task's memory, and sorting would shuffle every
row. This module instead counts values in narrow buckets to find the few that contain the target
indices. Only those buckets are examined further, and only if they hold multiple distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabflow.execution import materialize
from tabflow.functions.columns import finite
from tabflow.operators.joins import lookup_join
from tabflow.operators.ordering import with_running_sum

MEDIAN = Fraction(1, 2)

# Bucket values by rounding to 13 significant bits (Veltkamp splitting), which preserves order.
# Extreme magnitudes share buckets, so a group has at most 2^20 buckets.
_SPLITTER = f"{2**40 + 1}D"
_BUCKET_SQL = f"""CASE WHEN abs(value) < 1e-19 THEN 0D WHEN abs(value) > 1e19 THEN sign(value) * 2e19
    ELSE value * {_SPLITTER} - (value * {_SPLITTER} - value) END"""


def exact_quantiles(
    values_df: DataFrame, by: Sequence[str], probabilities: Sequence[Fraction]
) -> DataFrame:
    """Compute a ``quantiles`` array, one entry per probability, for each group with finite doubles in ``value``.

    The quantile for probability q is linearly interpolated at zero-based index q * (n - 1).
    ``values_df`` may be scanned twice.
    """
    bucket_keys = [*by, "_bucket"]
    bucketed_df = values_df.filter(finite("value").isNotNull()).selectExpr(
        *by, "value", f"{_BUCKET_SQL} AS _bucket"
    )
    group_window = Window.partitionBy(*by)
    contains_target_sql = " OR ".join(
        f"(running > {_lower_index_sql(q)} AND running - size <= {_upper_index_sql(q)})"
        for q in probabilities
    )
    target_buckets_df = materialize(
        bucketed_df.groupBy(*bucket_keys)
        .agg(
            F.expr("count(*) AS size"),
            F.expr("min(value) AS least"),
            F.expr("max(value) AS most"),
        )
        .withColumn("running", F.sum("size").over(group_window.orderBy("_bucket")))
        .withColumn("total", F.sum("size").over(group_window))
        .filter(contains_target_sql)
    )

    ranked_values_df = target_buckets_df.filter("least = most").selectExpr(
        *by, "least AS value", "running", "total"
    )
    multi_value_buckets_df = target_buckets_df.filter("least < most").selectExpr(
        *bucket_keys, "running - size AS before", "total AS n"
    )
    if not multi_value_buckets_df.isEmpty():
        matched_df = lookup_join(
            bucketed_df, multi_value_buckets_df, bucket_keys
        ).filter("n IS NOT NULL")
        counts_df = materialize(
            matched_df.groupBy(*bucket_keys, "before", "n", "value").count()
        )
        running_counts_df = with_running_sum(
            counts_df, F.col("count"), bucket_keys, ["value"]
        )
        ranked_values_df = ranked_values_df.union(
            running_counts_df.selectExpr(*by, "value", "before + running", "n")
        )
    quantiles_expr = F.expr(
        f"array({', '.join(map(_interpolated_quantile_sql, probabilities))}) AS quantiles"
    )
    return ranked_values_df.groupBy(*by).agg(quantiles_expr)


def _lower_index_sql(share: Fraction) -> str:
    """Build SQL for the floor of the quantile index at probability ``share``, using integer arithmetic."""
    return f"({share.numerator} * (total - 1) DIV {share.denominator})"


def _upper_index_sql(share: Fraction) -> str:
    return f"(({share.numerator} * (total - 1) + {share.denominator - 1}) DIV {share.denominator})"


def _interpolated_quantile_sql(share: Fraction) -> str:
    """Build SQL to interpolate a quantile. The value at index i is the smallest whose running count exceeds i."""
    lower, upper = (
        f"min(IF(running > {index_sql(share)}, value, NULL))"
        for index_sql in (_lower_index_sql, _upper_index_sql)
    )
    weight = f"({share.numerator} * (max(total) - 1) % {share.denominator}) / {share.denominator}"
    return f"{lower} + ({upper} - {lower}) * ({weight})"
