"""Summaries for exploratory data analysis: descriptive statistics, comparisons and feature rankings."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabflow.execution import run_concurrently, materialize
from tabflow.functions.columns import DECIMALS, finite_sql, quoted
from tabflow.operators.distributions import feature_quantiles
from tabflow.operators.joins import null_safe_join
from tabflow.operators.profile import (
    PRESENCE_MEASURES,
    STRING,
    feature_stats,
    feature_types,
    unpivot_features,
)

_QUARTILES = (Fraction(1, 4), Fraction(1, 2), Fraction(3, 4))


def stats_with_quantiles(
    df: DataFrame,
    features: Sequence[str],
    by: Sequence[str],
    measures: Sequence[str],
    probabilities: Sequence[Fraction],
) -> DataFrame:
    """Compute ``feature_stats`` plus a ``quantiles`` array, which is null if there are no finite values."""
    stats_df, quantiles_df = run_concurrently(
        df.sparkSession,
        lambda: materialize(feature_stats(df, features, by, measures)),
        lambda: feature_quantiles(df, features, probabilities, by),
    )
    return null_safe_join(stats_df, quantiles_df, [*by, "feature"], "left")


def describe(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of finite values."""
    measures = ["num_finite", "mean", "std", "min", "max"]
    return stats_with_quantiles(df, features, by, measures, _QUARTILES).selectExpr(
        *by,
        "feature",
        "num_finite AS num_values",
        "mean",
        "std * sqrt(try_divide(num_finite, num_finite - 1)) AS std",
        "min",
        "quantiles[0] AS p25",
        "quantiles[1] AS p50",
        "quantiles[2] AS p75",
        "max",
    )


def overview(
    df: DataFrame, features: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Summarize the type and presence of scalar features, with moments for numeric features and
    exact distinct counts for the rest. ``features`` is an allow-list and defaults to all columns.
    """
    value_types = feature_types(df, features, by)
    measures = ["value_type", *PRESENCE_MEASURES, "mean", "std", "min", "max"]
    stats_df = feature_stats(df, list(value_types), by, measures)
    string_features = [
        name for name, value_type in value_types.items() if value_type == STRING
    ]
    if not string_features:
        return stats_df.withColumn("num_unique", F.lit(None).cast("bigint"))
    distinct_count = F.count_if("usable").alias("num_unique")
    distinct_counts_df = (
        _compute_value_frequencies(df, string_features, by)
        .groupBy(*by, "feature")
        .agg(distinct_count)
    )
    return null_safe_join(stats_df, distinct_counts_df, [*by, "feature"], "left")


def compare_overviews(
    new_df: DataFrame, baseline_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compare each group's ``overview`` in ``new_df`` with that of a single baseline dataset.

    When ``by`` is empty, features present only in the baseline are also included.
    """

    def build_stat_exprs(prefix: str) -> list[str]:
        return [
            "feature",
            f"try_divide(num_missing, num_rows) AS {prefix}_missing_share",
            f"mean AS {prefix}_mean",
            f"std AS {prefix}_std",
            f"num_unique AS {prefix}_unique",
        ]

    new_stats_df = new_df.selectExpr(*by, *build_stat_exprs("new"))
    baseline_stats_df = baseline_df.selectExpr(*build_stat_exprs("base"))
    return new_stats_df.join(
        baseline_stats_df, "feature", "left" if by else "full"
    ).selectExpr(
        *by,
        "feature",
        "base_missing_share",
        "new_missing_share",
        "base_mean",
        "new_mean",
        "new_mean - base_mean AS mean_change",
        "base_std",
        "new_std",
        "base_unique",
        "new_unique",
    )


def rank_features(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Rank scalar features on three data quality measures, worst first.

    ``non_uniformity`` is 1 minus the normalized entropy of the values, ``missing_or_zero`` is the
    fraction of rows with a missing, non-finite or zero value, and ``value_range`` is max minus min.
    """
    total_sql = "sum(IF(usable, value_count, 0))"
    entropy_sql = f"ln({total_sql}) - sum(IF(usable, value_count * ln(value_count), 0)) / {total_sql}"
    normalized_entropy_sql = f"({entropy_sql}) / ln(count_if(usable))"
    measures = {
        "non_uniformity": f"CASE count_if(usable) WHEN 0 THEN NULL WHEN 1 THEN 1 ELSE 1 - {normalized_entropy_sql} END",
        "missing_or_zero": "sum(IF(NOT usable OR number = 0, value_count, 0)) / sum(value_count)",
        "value_range": "max(number) - min(number)",
    }
    agg_exprs = [
        F.expr(f"round({sql}, {DECIMALS}) AS {name}") for name, sql in measures.items()
    ]
    quality_df = (
        _compute_value_frequencies(df, features, by)
        .groupBy(*by, "feature")
        .agg(*agg_exprs)
    )
    # Window partitions are small: each has only one row per feature.
    for measure, rank_col in zip(
        measures, ("non_uniformity_rank", "missing_rank", "range_rank")
    ):
        rank = F.rank().over(Window.partitionBy(*by).orderBy(F.desc(measure)))
        quality_df = quality_df.withColumn(
            rank_col, F.when(F.col(measure).isNotNull(), rank)
        )
    return quality_df


def _compute_value_frequencies(
    df: DataFrame, features: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return the ``value_count``, finite ``number`` and ``usable`` flag for each distinct feature value.

    Values are grouped in their native types, with one struct field per type. This is exact and
    much cheaper than casting numbers and timestamps to strings.
    """
    value_types = feature_types(df, features)
    sql_types = {name: df.schema[name].dataType.simpleString() for name in features}
    fields_by_type = {
        sql_type: f"slot_{n}"
        for n, sql_type in enumerate(dict.fromkeys(sql_types.values()))
    }

    def build_struct_sql(name: str) -> str:
        values = {
            sql_type: f"CAST(NULL AS {sql_type})" for sql_type in fields_by_type
        } | {sql_types[name]: quoted(name)}
        return f"struct({', '.join(f'{values[sql_type]} AS {field}' for sql_type, field in fields_by_type.items())})"

    string_fields = sorted(
        {
            fields_by_type[sql_types[name]]
            for name in features
            if value_types[name] == STRING
        }
    )
    numeric_exprs = [
        finite_sql(field)
        for field in fields_by_type.values()
        if field not in string_fields
    ]
    usable_sql = " OR ".join(
        f"{field} IS NOT NULL" for field in ["number", *string_fields]
    )
    return (
        unpivot_features(df, {name: build_struct_sql(name) for name in features}, by)
        .select(*by, "feature", "value.*")
        .groupBy(*by, "feature", *fields_by_type.values())
        .agg(F.count("*").alias("value_count"))
        .selectExpr(
            "*",
            f"coalesce({', '.join([*numeric_exprs, 'CAST(NULL AS DOUBLE)'])}) AS number",
        )
        .selectExpr(*by, "feature", "value_count", "number", f"{usable_sql} AS usable")
    )
