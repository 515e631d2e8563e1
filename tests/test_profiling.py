from collections import defaultdict
from datetime import date
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest

from tabflow.operators.distributions import (
    approximate_distinct_counts,
    approximate_quantiles,
    equal_width_histogram,
)
from tabflow.operators.profile import feature_stats, profile
from tabflow.operators.summaries import describe, overview
from tabflow.queries import profiling
from tabflow.queries.rentals import NUMERIC_COLUMNS, examples
from tests.support import INF, NAN, assert_same_rows, frame, get_physical_plan


def test_describe_computes_summary_statistics(spark):
    summary = describe(frame(spark, "x int", zip([1, 2, 3, 4, None])), ["x"])
    assert_same_rows(
        summary, [("x", 4, 2.5, (5 / 3) ** 0.5, 1.0, 1.75, 2.5, 3.25, 4.0)]
    )


def test_scalar_and_array_columns_are_profiled_together(spark):
    rows = [(1.0, [1, 2, None], [INF]), (3.0, [], [NAN, 0.0]), (None, None, None)]
    df = frame(spark, "x double, a array<int>, b array<double>", rows)
    measures = [
        "num_rows",
        "num_missing",
        "num_elements",
        "min_len",
        "max_len",
        "num_infinite",
        "mean",
    ]
    expected = [
        ("x", 3, 1, 2, 1, 1, 0, 2.0),
        ("a", 3, 1, 3, 0, 3, 0, 1.5),
        ("b", 3, 1, 3, 1, 2, 1, 0.0),
    ]
    assert_same_rows(feature_stats(df, measures=measures), expected)


def test_supports_arbitrary_column_names_and_scalar_types(spark):
    schema = "`a.b` decimal(4,1), `it's {x}` boolean, value date, feature string"
    rows = [
        (Decimal("1.5"), True, date(2024, 1, 1), "p"),
        (Decimal("2.5"), False, None, "p"),
    ]
    df = frame(spark, schema, rows)
    assert_same_rows(
        overview(df).select("feature", "value_type", "mean", "num_unique"),
        [
            ("a.b", "FLOAT", 2.0, None),
            ("it's {x}", "INT", 0.5, None),
            ("value", "STRING", None, 1),
            ("feature", "STRING", None, 1),
        ],
    )
    expected_counts = [
        ("value", "2024-01-01", 1),
        ("value", None, 1),
        ("feature", "p", 2),
    ]
    assert_same_rows(profile(df).values, expected_counts)
    assert_same_rows(overview(df, ["a.b"]).select("feature"), [("a.b",)])


def test_rejects_nested_columns(spark):
    with pytest.raises(TypeError, match="'tags' of type map"):
        feature_stats(frame(spark, "tags map<string,int>", []))


def test_constant_column_has_zero_std_across_partitions(spark):
    constant_df = spark.range(0, 1000, 1, 7).selectExpr("0.1D AS x")
    assert tuple(feature_stats(constant_df, measures=["mean", "std"]).first()) == (
        "x",
        0.1,
        0.0,
    )


def test_wide_table_stats_use_one_scan_and_match_narrow_table(spark):
    templates = [
        "nullif(id + {0}, 5)",
        "string(id % 3 + {0})",
        "array_repeat(id / 2 + {0}, int(id % 3))",
    ]
    columns = [f"{templates[n % 3].format(n)} AS c{n}" for n in range(150)]
    wide_df = spark.range(10).selectExpr("id % 2 AS g", *columns)
    stats = feature_stats(wide_df, by=["g"])
    assert get_physical_plan(stats).count("Range") == 1
    assert stats.count() == 300
    assert_same_rows(
        stats.filter("column_no <= 7"),
        feature_stats(wide_df, wide_df.columns[1:8], ["g"]),
    )


@pytest.mark.parametrize("rows", [0, 3])
def test_narrow_and_wide_tables_yield_one_row_per_column_even_when_empty(spark, rows):
    expressions = ["id", "string(id)", "array(id)", "array(string(id))"]
    wide_df = spark.range(rows).selectExpr(
        *(f"{expressions[n % 4]} AS c{n}" for n in range(17))
    )
    assert feature_stats(wide_df).count() == 17
    assert_same_rows(
        feature_stats(wide_df).filter("column_no <= 16"),
        feature_stats(wide_df.drop("c16")),
    )


def test_histograms_per_group(spark):
    rows = [("a", x) for x in range(11)] + [("b", 5), ("b", 5), ("c", None)]
    histogram = equal_width_histogram(
        frame(spark, "g string, x int", rows), ["x"], ["g"]
    )
    expected = [("a", "x", n, float(n), n + 1.0, 2 if n == 9 else 1) for n in range(10)]
    assert_same_rows(histogram, [*expected, ("b", "x", 0, 5.0, 5.0, 2)])


def test_approximate_deciles_per_data_version_are_within_rank_error(spark, awkward_dir):
    values = defaultdict(list)
    for row in examples(spark, awkward_dir).collect():
        for name in NUMERIC_COLUMNS:
            if row[name] is not None and np.isfinite(row[name]):
                values[row.data_version, name].append(row[name])
    deciles = profiling.deciles_approx(spark, awkward_dir).collect()
    assert sorted(row[:3] for row in deciles) == sorted(
        (*key, n) for key in values for n in range(1, 10)
    )
    for row in deciles:
        group = np.array(values[row.data_version, row.feature])
        target_rank = row.decile * len(group) / 10
        tolerance = 0.001 * len(group) + 1
        assert row.num_values == len(group)
        assert (
            (group < row.boundary).sum() - tolerance
            <= target_rank
            <= (group <= row.boundary).sum() + tolerance
        )


def test_merged_quantile_sketches_stay_within_rank_error(spark):
    num_rows = 2_000_003
    permuted_df = spark.range(0, num_rows, 1, 16).selectExpr(
        f"id * 7919 % {num_rows} AS rank"
    )
    levels = [Fraction(decile, 10) for decile in range(1, 10)]
    actual = approximate_quantiles(permuted_df, ["rank"], levels).first().quantiles
    assert actual == pytest.approx(
        [float(level * num_rows) for level in levels], abs=0.001 * num_rows
    )


def test_approximate_distinct_counts_per_data_version_are_within_tolerance(
    spark, awkward_dir
):
    rows = examples(spark, awkward_dir).collect()
    estimates = profiling.distinct_counts_approx(spark, awkward_dir).collect()
    assert len(estimates) == 3 * len({row.data_version for row in rows})
    for version, name, num_non_null, num_distinct, cumulative_distinct in estimates:
        non_null = [
            (row.data_version, row[name]) for row in rows if row[name] is not None
        ]
        version_values = [
            value for data_version, value in non_null if data_version == version
        ]
        assert num_non_null == len(version_values)
        assert num_distinct == pytest.approx(len(set(version_values)), abs=2)
        assert cumulative_distinct == pytest.approx(
            len({value for v, value in non_null if v <= version}), abs=2
        )


def test_high_cardinality_distinct_counts_are_within_five_percent(spark):
    df = spark.range(600_000).selectExpr(
        "id DIV 200000 AS span", "string(id - span * 100000) AS key"
    )
    for span, _, _, num_distinct, cumulative_distinct in approximate_distinct_counts(
        df, ["key"], "span"
    ).collect():
        assert (num_distinct, cumulative_distinct) == pytest.approx(
            (200_000, 200_000 + 100_000 * span), rel=0.05
        )
