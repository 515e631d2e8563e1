"""Feature value distributions: histograms, quantiles and frequent values."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabflow.execution import (
    collect_metadata,
    run_concurrently,
    materialize,
    materialize_metadata,
)
from tabflow.functions.columns import double_literal, finite_sql, quoted
from tabflow.operators.joins import null_safe_join, with_constants
from tabflow.operators.ordering import top_n_per_group
from tabflow.operators.profile import (
    STRING,
    Profile,
    aggregate_per_feature,
    feature_stats,
    feature_types,
    feature_values,
    is_array_column,
    length_counts,
    unpivot_features,
    value_counts,
    value_totals,
)
from tabflow.operators.quantiles import MEDIAN, exact_quantiles

# 2^14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
_SKETCH_BITS = 14

# A KLL sketch of this size gives quantile ranks a standard error of about 0.015%.
_QUANTILE_SKETCH_SIZE = 8192


def equal_width_histogram(
    df: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    num_buckets: int = 10,
    common_range: bool = False,
    stats: DataFrame | None = None,
) -> DataFrame:
    """Count each scalar feature's finite values in ``num_buckets`` equal-width buckets.

    Empty buckets are returned, the last bucket includes the maximum, and a constant feature has one bucket.
    With ``common_range`` all groups share the same bucket boundaries, so that they are comparable. Pass
    precomputed ``feature_stats`` as ``stats`` to avoid an extra scan.
    """
    stats = feature_stats(df, features, by, ["min", "max"]) if stats is None else stats
    ranges = stats.filter(F.isnotnull("min") & F.col("feature").isin(*features)).select(
        *by, "feature", "min", "max"
    )
    if common_range:
        window = Window.partitionBy("feature")
        ranges = ranges.withColumns(
            {"min": F.min("min").over(window), "max": F.max("max").over(window)}
        )
    ranges = materialize_metadata(ranges, "feature ranges")
    bounds = defaultdict(dict)
    for *group, name, low, high in collect_metadata(ranges, "feature ranges"):
        bounds[tuple(group)] |= {f"_min_{name}": low, f"_max_{name}": high}

    def build_bucket_sql(name: str) -> str:
        value = finite_sql(quoted(name))
        low = quoted(f"_min_{name}")
        high = quoted(f"_max_{name}")
        bucket_index = f"floor(({num_buckets} * ({value} - {low})) / ({high} - {low}))"
        return f"""CASE WHEN {value} IS NULL THEN NULL WHEN {low} = {high} THEN 0
                   ELSE CAST(least({bucket_index}, {num_buckets - 1}) AS INT) END"""

    names = [f"_{bound}_{name}" for name in features for bound in ("min", "max")]
    bucketed = unpivot_features(
        with_constants(df, names, bounds, by),
        {n: build_bucket_sql(n) for n in features},
        by,
    )
    counts = bucketed.groupBy(*by, "feature", F.col("value").alias("bucket")).count()
    all_buckets = ranges.selectExpr(
        "*", f"explode(sequence(0, IF(min = max, 0, {num_buckets - 1}))) AS bucket"
    )
    return null_safe_join(
        all_buckets, counts, [*by, "feature", "bucket"], "left"
    ).selectExpr(
        *by,
        "feature",
        "bucket",
        f"min + bucket * (max - min) / {num_buckets} AS low",
        f"IF(bucket = {num_buckets - 1}, max, min + (bucket + 1) * (max - min) / {num_buckets}) AS high",
        "coalesce(count, 0) AS value_count",
    )


def feature_quantiles(
    df: DataFrame,
    features: Sequence[str],
    probabilities: Sequence[Fraction],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return an array of exact ``quantiles`` for each feature that has finite values."""
    return exact_quantiles(
        feature_values(df, features, by, "DOUBLE"), [*by, "feature"], probabilities
    )


def approximate_quantiles(
    df: DataFrame,
    features: Sequence[str],
    probabilities: Sequence[Fraction],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``num_values`` and an array of approximate ``quantiles`` of each scalar feature's finite values.

    Builds a fixed-size, mergeable KLL sketch per feature in a single pass (Karnin et al., 2016).
    """
    ranks_sql = f"array({', '.join(map(double_literal, probabilities))})"

    def build_aggregates(value: str) -> dict[str, str]:
        sketch = f"kll_sketch_agg_double({value}, {_QUANTILE_SKETCH_SIZE})"
        quantiles = f"IF(count({value}) > 0, kll_sketch_get_quantile_double({sketch}, {ranks_sql}), NULL)"
        return {"num_values": f"count({value})", "quantiles": quantiles}

    return aggregate_per_feature(
        df, {n: build_aggregates(finite_sql(quoted(n))) for n in features}, by
    )


def equal_frequency_histogram(
    df: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    num_buckets: int = 10,
) -> DataFrame:
    """Return buckets from ``low`` to ``high`` that each hold about ``size`` of a feature's finite values."""
    bounds = approximate_quantiles(
        df, features, [Fraction(n, num_buckets) for n in range(num_buckets + 1)], by
    )
    return bounds.selectExpr(
        "*", f"posexplode(slice(quantiles, 1, {num_buckets})) AS (bucket, low)"
    ).selectExpr(
        *by,
        "feature",
        "bucket",
        "low",
        "quantiles[bucket + 1] AS high",
        f"num_values / {num_buckets} AS size",
    )


def approximate_distinct_counts(
    df: DataFrame, features: Sequence[str], span: str
) -> DataFrame:
    """Estimate each feature's distinct count per ``span`` and cumulatively across spans.

    The cumulative count merges the per-span sketches, so the data is scanned once. Values are
    hashed first because the sketch supports few types and ignores empty strings.
    """

    def build_aggregates(value: str) -> dict[str, str]:
        hashed = f"IF({value} IS NULL, NULL, xxhash64({value}))"
        return {
            "num_present": f"count({value})",
            "sketch": f"hll_sketch_agg({hashed}, {_SKETCH_BITS})",
        }

    sketches = aggregate_per_feature(
        df, {n: build_aggregates(quoted(n)) for n in features}, [span]
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("feature").orderBy(span)
    )
    return sketches.select(
        span,
        "feature",
        "num_present",
        F.hll_sketch_estimate("sketch").alias("num_unique"),
        F.hll_sketch_estimate(cumulative_sketch).alias("num_unique_so_far"),
    )


def most_frequent_values(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = (), top_n: int = 20
) -> DataFrame:
    """Return each string feature's ``top_n`` most frequent values and their share of its non-null values."""
    keys = [*by, "feature"]
    counts = materialize(value_counts(df, features, by).filter("value IS NOT NULL"))
    top_values = top_n_per_group(
        counts, top_n, keys, [F.desc("value_count"), "value"], "value_rank"
    )
    return null_safe_join(top_values, value_totals(counts, by), keys).selectExpr(
        *keys,
        "value_rank",
        "value",
        "value_count",
        "value_count / num_present AS share",
    )


def describe_distributions(
    df: DataFrame, profile: Profile, top_n: int = 20
) -> DataFrame:
    """Summarize each feature's distribution for reporting, given ``df`` and its materialized ``profile``.

    Each row has a ``kind``, a zero-based ``position`` and a ``value_count``. Numeric scalar features get the
    exact ``median``, ten ``histogram`` buckets and ten approximate ``decile`` buckets, each bounded by
    ``low`` and ``high``. String features get ``top_value`` rows.
    """
    by, keys = profile.by, [*profile.by, "feature"]
    counts = profile.values.filter("value IS NOT NULL")
    top_values = top_n_per_group(
        counts, top_n, keys, [F.desc("value_count"), "value"], "rank"
    ).selectExpr(
        *keys,
        "'top_value' AS kind",
        "rank - 1 AS position",
        "value",
        "NULL AS low",
        "NULL AS high",
        "value_count",
    )
    numeric = [
        name
        for name, kind in feature_types(df, by=by).items()
        if kind != STRING and not is_array_column(df, name)
    ]
    if not numeric:
        return top_values

    def to_report_rows(kind: str, buckets_df: DataFrame, count_sql: str) -> DataFrame:
        return buckets_df.selectExpr(
            *keys, f"'{kind}'", "bucket", "NULL", "low", "high", f"bigint({count_sql})"
        )

    medians, histograms = run_concurrently(
        df.sparkSession,
        lambda: feature_quantiles(df, numeric, [MEDIAN], by),
        lambda: equal_width_histogram(df, numeric, by, stats=profile.stats),
    )
    medians = medians.selectExpr(
        *keys, "0 AS bucket", "quantiles[0] AS low", "quantiles[0] AS high"
    )
    return (
        top_values.union(
            to_report_rows(
                "median", null_safe_join(medians, profile.stats, keys), "num_finite"
            )
        )
        .union(to_report_rows("histogram", histograms, "value_count"))
        .union(
            to_report_rows(
                "decile", equal_frequency_histogram(df, numeric, by), "round(size)"
            )
        )
    )


def length_distribution(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return each feature's list length counts, along with its minimum, maximum and mean length."""
    keys = [*by, "feature"]
    counts = materialize(length_counts(df, features, by))
    num_present = "sum(IF(list_length IS NULL, 0, record_count))"
    summary = counts.groupBy(*keys).agg(
        F.expr(f"sum(record_count) - {num_present} AS num_missing"),
        F.expr("min(list_length) AS min_len"),
        F.expr("max(list_length) AS max_len"),
        F.expr(
            f"try_divide(sum(list_length * record_count), {num_present}) AS avg_len"
        ),
    )
    return null_safe_join(counts.filter("list_length IS NOT NULL"), summary, keys)
