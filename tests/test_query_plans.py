"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest

from tabflow.operators.evaluation import filter_labelled, slice_metrics
from tabflow.operators.scoring import predict_per_model
from tabflow.queries import (
    evaluation,
    features,
    preparation,
    profiling,
    scoring,
    training,
    validation,
)
from tabflow.queries.rentals import RENTALS, SLICINGS, examples, saved_models
from tests.support import get_physical_plan, session_settings


@pytest.fixture
def plan_of(spark, small_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield lambda job: get_physical_plan(job(spark, small_dir))


@pytest.mark.parametrize(
    "job",
    [
        preparation.prepare_serving_sample,
        preparation.split_hashed,
        preparation.unwrap_features_and_label,
        features.vocabulary_lookup,
        features.one_hot_indicators,
        features.assemble_features,
        features.apply_saved_transform,
        features.custom_preprocessing,
        features.serve_user_preprocessing,
        scoring.predict_labelled,
    ],
)
def test_row_wise_jobs_do_not_shuffle(plan_of, job):
    assert not re.search(r"\bExchange", plan_of(job))


def test_sliced_metrics_use_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(evaluation.sliced_metrics)
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == {
        "split",
        "count",
        *RENTALS.features,
    }
    assert "EqualTo(split,test)" in plan
    assert plan.count("EvalPython") == plan.count("ArrowEvalPython") == 1


def test_all_models_share_one_scan(spark, small_dir):
    regressors = [model.regressor for model in saved_models(spark, small_dir)]
    scored_df = predict_per_model(
        filter_labelled(examples(spark, small_dir), "count"), regressors
    )
    plan = get_physical_plan(slice_metrics(scored_df, "count", SLICINGS, ["model_no"]))
    assert plan.count("FileScan") == plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    "job", [preparation.preview_rows, profiling.top_values, validation.infer_schema]
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, job):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(job))


@pytest.mark.parametrize(
    "job", [profiling.presence_stats, validation.check_range, training.early_stopping]
)
def test_job_uses_one_scan_and_one_shuffle(plan_of, job):
    plan = plan_of(job)
    assert plan.count("FileScan") == plan.count("Exchange") == 1


def test_holdout_split_pushes_down_row_id_range_filter(plan_of):
    plan = plan_of(preparation.holdout_error_report)
    assert plan.count("FileScan") == 1 and "GreaterThanOrEqual(row_id," in plan
