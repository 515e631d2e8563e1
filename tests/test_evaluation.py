import numpy as np
import pytest
from pyspark.sql import functions as F

from tabflow.operators.bootstrap import bootstrap_intervals
from tabflow.operators.evaluation import (
    summarize_labels,
    filter_labelled,
    slice_metrics,
)
from tabflow.operators.promotion import decide_promotions
from tabflow.operators.scoring import with_prediction
from tabflow.queries import evaluation
from tabflow.queries.rentals import (
    RENTALS,
    default_regressor,
    examples,
    serving_requests,
)
from tests.support import NAN, assert_same_rows, frame


def test_slice_metrics_match_known_values(spark):
    rows = [
        ("x", 10, 12.0),
        ("x", 20, 18.0),
        (None, 30, 33.0),
        (None, 40, 36.0),
        ("z", None, 1.0),
    ]
    metrics_df = slice_metrics(
        frame(spark, "g string, y int, prediction double", rows), "y", [(), ("g",)]
    )
    assert_same_rows(
        metrics_df.select("slice", "example_count", "average_loss", "mae"),
        [("Overall", 4, 8.25, 2.75), ("g:x", 2, 4.0, 2.0), ("g", 2, 12.5, 3.5)],
    )


def test_crossed_slices_with_colliding_names_are_not_merged(spark):
    df = frame(
        spark,
        "a string, b string, prediction double",
        [("1, b:2", "3", 1.0), ("1", "2, b:3", 2.0)],
    )
    assert slice_metrics(df.withColumn("y", F.lit(0)), "y", [("a", "b")]).count() == 2


def test_baseline_rmse_uses_mean_training_label(spark):
    rows = [("train", 1), ("train", 3), ("train", None), ("val", 5), ("val", -2)]
    summary_df = summarize_labels(frame(spark, "split string, y int", rows), "y")
    assert_same_rows(summary_df, [(2, 2, 0, 2.0, 1.0, 12.5**0.5, None)])


def test_interval_widths_are_consistent_with_standard_error(spark, medium_dir):
    test_df = filter_labelled(examples(spark, medium_dir), "count", "test")
    scored_pdf = with_prediction(
        test_df, default_regressor(spark, medium_dir)
    ).toPandas()
    intervals_df = evaluation.metric_intervals(spark, medium_dir)
    metrics_df = evaluation.sliced_metrics(spark, medium_dir).select(
        "slice", "example_count", "rmse", "mae"
    )
    assert_same_rows(intervals_df.select(metrics_df.columns), metrics_df)

    for row in intervals_df.collect():
        assert (
            row.rmse_low <= row.rmse <= row.rmse_high
            and row.mae_low <= row.mae <= row.mae_high
        )
        if row.example_count >= 200:
            column, _, value = row.slice.partition(":")
            slice_pdf = scored_pdf[scored_pdf[column] == value] if value else scored_pdf
            errors = (slice_pdf.prediction - slice_pdf["count"]).to_numpy()
            sqrt_n = np.sqrt(len(slice_pdf))
            assert (
                0.5
                < (row.mae_high - row.mae) / 2.093 / (np.abs(errors).std() / sqrt_n)
                < 2
            )
            assert (
                0.5
                < (row.rmse_high - row.rmse)
                / 2.093
                / ((errors**2).std() / (2 * row.rmse * sqrt_n))
                < 2
            )


def test_intervals_do_not_depend_on_partitioning(spark):
    def compute_intervals(num_partitions):
        df = spark.range(0, 500, 1, num_partitions).selectExpr(
            "id", "id = 0 AS g", "0 AS y"
        )
        return bootstrap_intervals(
            df.withColumn("prediction", F.sin("id")), "y", [("g",)], "id"
        )

    assert_same_rows(compute_intervals(1), compute_intervals(7))


def test_scoring_requires_only_features_and_is_deterministic(spark, awkward_dir):
    features_df = serving_requests(spark, awkward_dir).select(
        "request_id", *RENTALS.features
    )
    regressor = default_regressor(spark, awkward_dir)
    predictions = [
        set(with_prediction(df, regressor).select("request_id", "prediction").collect())
        for df in (features_df, features_df.repartition(7))
    ]
    assert predictions[0] == predictions[1]
    assert len(predictions[0]) == len(dict(predictions[0]))


@pytest.mark.parametrize(
    ("own", "rivals", "flag"),
    [
        (3.0, [], "OK"),
        (3.0, [4.0, NAN], "OK"),
        (3.0, [3.0 - 1e-12], "OK"),
        (3.0, [4.0, 2.0], "KO"),
        (None, [], "KO"),
        (NAN, [NAN], "KO"),
    ],
)
def test_promotes_candidate_only_with_lowest_valid_rmse(spark, own, rivals, flag):
    schema_ddl = """code_version string, candidate_data_version string, candidate_model_version string,
        model_id bigint, trial_id bigint, is_candidate boolean, rmse double"""
    rows = [
        ("v1", "d", "m", model_id, 1, model_id == 0, rmse)
        for model_id, rmse in enumerate([own, *rivals])
    ]
    assert (
        decide_promotions(frame(spark, schema_ddl, rows)).first().deployment_flag
        == flag
    )
