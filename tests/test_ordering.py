import random
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabflow.operators.joins import lookup_join
from tabflow.operators.ordering import (
    integer_cut_points,
    with_row_position,
    with_running_min,
    with_running_sum,
)
from tabflow.operators.quantiles import exact_quantiles
from tests.support import INF, NAN, assert_same_rows, frame

QUANTILE_LEVELS = [
    Fraction(0),
    Fraction(1, 10),
    Fraction(1, 3),
    Fraction(1, 2),
    Fraction(99, 100),
    Fraction(1),
]
HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


@pytest.fixture(params=["usual", "large"])
def either_plan(request):
    if request.param == "large":
        request.getfixturevalue("large_data_plans")


def test_row_positions_follow_sort_order(spark, either_plan):
    keys = random.Random(1).sample(range(10_000), 500)
    numbered_df = with_row_position(
        frame(spark, "key bigint", zip(keys)), [F.desc("key")], "position"
    )
    assert_same_rows(numbered_df, zip(sorted(keys, reverse=True), range(500)))


def test_running_aggregates_span_range_partitions_and_keep_null_groups(
    spark, either_plan
):
    rng = random.Random(2)
    groups = {
        g: [rng.randrange(999) for _ in range(n)]
        for g, n in (("hot", 300), (None, 40), ("", 1))
    }
    rows = [
        (group, step, x)
        for group, values in groups.items()
        for step, x in enumerate(values)
    ]
    df = frame(spark, "g string, step int, x bigint", rng.sample(rows, len(rows)))

    running_sums = [
        (total, sum(values))
        for values in groups.values()
        for total in accumulate(values)
    ]
    running_mins = [
        (minimum,) for values in groups.values() for minimum in accumulate(values, min)
    ]
    for operator, aggregates in (
        (with_running_sum, running_sums),
        (with_running_min, running_mins),
    ):
        expected = [row + aggregate for row, aggregate in zip(rows, aggregates)]
        assert_same_rows(operator(df, F.col("x"), ["g"], ["step"]), expected)


def test_quantiles_are_exact_for_any_distribution(spark, either_plan):
    rng = random.Random(3)
    groups = {
        "spread": [rng.gauss(0, 100) for _ in range(400)],
        "one bucket": [1e9 + rng.random() for _ in range(400)],
        "hot value": [5.0] * 300 + [rng.uniform(4.999, 5.001) for _ in range(100)],
        "extremes": [
            rng.choice([-1, 1]) * 10.0 ** rng.randrange(-300, 300) for _ in range(101)
        ],
        "single": [-0.0],
        None: [1.0, 1.00001, 1.00002, 4.0],
    }
    rows = [
        (group, value)
        for group, values in groups.items()
        for value in [*values, None, NAN, -INF]
    ]
    actual = dict(
        exact_quantiles(
            frame(spark, "g string, value double", rows), ["g"], QUANTILE_LEVELS
        ).collect()
    )
    for group, values in groups.items():
        assert actual[group] == pytest.approx(
            np.quantile(values, list(map(float, QUANTILE_LEVELS))), rel=1e-12
        )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.floats(-1e30, 1e30), min_size=1, max_size=60))
def test_median_matches_numpy(spark, values):
    df = frame(spark, "g int, value double", [(1, value) for value in values])
    (median,) = exact_quantiles(df, ["g"], [Fraction(1, 2)]).first().quantiles
    assert median == pytest.approx(np.median(values), rel=1e-12, abs=0)


@HYPOTHESIS_SETTINGS
@given(st.sets(st.integers(-(2**63), 2**63 - 1), max_size=40))
def test_cut_points_are_order_statistics(spark, keys):
    sorted_keys = [*sorted(keys), None]
    actual = integer_cut_points(
        frame(spark, "key bigint", zip(keys)), "key", QUANTILE_LEVELS
    )
    assert actual == [sorted_keys[int(level * len(keys))] for level in QUANTILE_LEVELS]


def test_lookup_join_spreads_skewed_keys_across_partitions(spark, large_data_plans):
    df = spark.range(0, 900, 1, 6).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    joined_df = lookup_join(
        df, spark.range(500).selectExpr("id AS key", "-id AS found"), ["key"]
    )
    expected = [
        (key, -key if key is not None and key < 500 else None)
        for (key,) in df.collect()
    ]
    assert_same_rows(joined_df, expected)
    rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert all(
        len({row.task for row in rows if row.key == hot_key}) > 1
        for hot_key in (7, None)
    )
