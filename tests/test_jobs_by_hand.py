"""Test jobs on small synthetic datasets against hand-computed results."""

import math
from datetime import date, datetime

import pytest
from tabflow.queries import (
    drift,
    evaluation,
    lifecycle,
    preparation,
    profiling,
    training,
    validation,
)
from tabflow.queries.rentals import LIST_COLUMNS
from tests import awkward_tables
from tests.support import INF, NAN, assert_same_rows

OLD, NEW = "240101_000000", "240201_000000"

# Predicts the temperature, or 0 if the temperature is not finite.
TEMPERATURE_MODEL = {
    "model_id": 1,
    "deployed_at": datetime(2024, 1, 1),
    "means": [0.0] * 4,
    "stds": [1.0] * 4,
    **{f"{name}_vocab": [] for name in ("season", "weather", "daytype")},
    "layers": [{"weights": [[1.0], [0.0], [0.0], [0.0]], "bias": [0.0]}],
}


def rows(names, *values, **defaults):
    return [defaults | dict(zip(names.split(), row, strict=True)) for row in values]


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, awkward_tables.write(tmp_path, tables))


def test_run_catalog(run):
    paths = [
        f"v1/run/{NEW}/model_analysis/{OLD}/eval_result/eval_config.json",
        f"v1/run/{OLD}/model_analysis/{NEW}/eval_result/eval_config.json",
        f"v1/run/{OLD}/model_analysis/{NEW}/eval_saved_model/saved_model.pb",
        f"v2/run/{OLD}/model_analysis/{OLD}/eval_saved_model/saved_model.pb",
        f"v1/run/{OLD}_copy/model_analysis/{OLD}/eval_result/eval_config.json",
        f"v1/run/{OLD}/model_analysis/latest/eval_result/eval_config.json",
        f"v1/run/{OLD}/model_analysis/{OLD}/eval_result/eval_config.json.tmp",
    ]
    actual = run(lifecycle.run_catalog, store_objects=rows("object_path", *zip(paths)))
    expected = [
        ("v1", OLD, NEW, True, True, 1),
        ("v1", NEW, OLD, True, False, 2),
        ("v2", OLD, OLD, False, True, 1),
    ]
    assert_same_rows(actual, expected)


def test_latest_exports(run):
    export_dir = f"v1/run/{OLD}/model_training/{NEW}/3/export/exporter"
    files = [
        "100/saved_model.pb",
        "200/saved_model.pb",
        "temp-300/saved_model.pb",
        "400/variables/index",
    ]
    actual = run(
        lifecycle.latest_exports,
        store_objects=rows("object_path", *((f"{export_dir}/{f}",) for f in files)),
    )
    assert_same_rows(
        actual, [("v1", OLD, NEW, "3", 2, "200", f"{export_dir}/200/saved_model.pb")]
    )


def test_best_trial_and_early_stopping(run):
    curves = [
        (1, 1, 32, 5.0),
        (1, 1, 48, 9.0),
        (1, 2, 32, 8.0),
        (1, 2, 48, 6.0),
        (1, 2, 48, 6.0),
    ]
    curves += [
        (1, 3, 32, 9.0),
        (1, 3, 48, 7.0),
        (1, 3, 64, 6.0),
        (1, 3, 80, NAN),
        (2, 1, 48, None),
        (2, 2, 48, INF),
    ]
    reports = rows("job_id trial_id step rmse", *curves)
    assert_same_rows(
        run(training.best_trial, trial_reports=reports).select("job_id", "trial_id"),
        [(1, 2)],
    )
    # As of step 48, the best RMSE per trial is 5, 6 and 7.
    expected = [(1, 1, False, 48, 5.0), (1, 2, False, 48, 6.0), (1, 3, True, 48, 7.0)]
    assert_same_rows(run(training.early_stopping, trial_reports=reports), expected)


def test_feature_health_top_values_and_preview(run):
    values = [
        (7, "b", 0.0),
        (6, "b", 4.0),
        (5, "", 4.0),
        (4, "B", NAN),
        (3, None, 0.0),
        (2, None, None),
    ]
    examples = rows(
        "example_id season temp", *values, data_version=OLD, split="train", humidity=50
    )
    examples += rows("example_id season", (1, "unseen"), data_version=OLD, split="test")

    health = run(profiling.feature_health, rental_examples=examples).filter(
        "non_uniformity IS NOT NULL"
    )
    non_uniformity = 1 - 1.5 * math.log(2) / math.log(3)
    assert_same_rows(
        health.select(
            "feature",
            "non_uniformity",
            "missing_or_zero",
            "value_range",
            "non_uniformity_rank",
        ),
        [
            ("humidity", 1.0, 0.0, 0.0, 1),
            ("season", non_uniformity, 1 / 3, None, 2),
            ("temp", 0.0, 2 / 3, 4.0, 3),
        ],
    )
    expected_top_values = [
        ("season", 1, "b", 2, 0.5),
        ("season", 2, "", 1, 0.25),
        ("season", 3, "B", 1, 0.25),
    ]
    assert_same_rows(run(profiling.top_values), expected_top_values)
    preview = run(preparation.preview_rows).select("split", "row_no", "example_id")
    assert_same_rows(
        preview,
        [("test", 1, 1), *(("train", row_no, row_no + 1) for row_no in range(1, 6))],
    )


def test_jobs_on_array_columns(run):
    defaults = dict.fromkeys(LIST_COLUMNS[:4], ["x"]) | dict.fromkeys(
        LIST_COLUMNS[4:], [1]
    )
    records = [
        (1, OLD, ["x"], [1]),
        (2, NEW, ["x", "y", "y"], [4]),
        (3, NEW, [], [0]),
        (4, NEW, None, [1]),
    ]
    tables = {
        "feature_lists": rows(
            "record_id data_version weather count", *records, **defaults
        ),
        "schema_rules": rows(
            "feature min_len max_len", ("weather", 1, 2), ("count", 1, None)
        ),
        "saved_models": [TEMPERATURE_MODEL],
    }
    unwrapped = run(preparation.unwrap_features_and_label, **tables).select(
        "weather", "label", "bad_lists"
    )
    assert_same_rows(unwrapped, [("x", 1, 0), (None, 4, 1), (None, 0, 1), (None, 1, 1)])
    lengths = run(profiling.valency_stats).filter("feature = 'weather'")
    assert_same_rows(
        lengths, [("weather", length, 1, 1, 0, 3, 4 / 3) for length in (0, 1, 3)]
    )
    assert_same_rows(run(validation.check_valency), [(NEW, "weather", 2, 1, 1, 0, 3)])

    anomalies = {
        "missing_values": 1 / 3,
        "wrong_length": None,
        "unexpected_values": 2 / 3,
        "drift": 2 / 3,
    }
    assert_same_rows(
        run(validation.validate_list_deliveries),
        [(NEW, "weather", *item) for item in anomalies.items()],
    )
    slices = run(evaluation.list_feature_slices).filter("slice LIKE 'weather%'")
    expected = [("weather:x", 2, 1.5), ("weather:y", 1, 3.0), ("weather", 2, 0.5)]
    assert_same_rows(slices.select("slice", "example_count", "mae"), expected)


def test_holdout_error_report(run):
    # Train temp has mean 10 and std 10, and humidity is constant, so the test prediction is 120 + 24 - 29 + 60.
    values = [
        (1, 0.0, 50, 0),
        (3, 20.0, 50, 0),
        (4, NAN, 50, 0),
        (8, 99.0, 0, 0),
        (20, 30.0, 51, 170),
    ]
    raw_rentals = rows("row_id temp humidity count", *values, season=7, workingday=1)
    actual = run(preparation.holdout_error_report, raw_rentals=raw_rentals)
    slices = ["Overall", "season:7", "weather", "daytype:workingday"]
    assert_same_rows(actual, [(name, 1, 170.0, 175.0, 5.0, 5.0) for name in slices])


def test_drift_series_and_area_skew(run):
    logs = [
        (1, "east", "a"),
        (1, "east", "b"),
        (3, "east", "a"),
        (3, "west", "a"),
        (3, None, None),
        (4, "", None),
    ]
    tables = {
        "serving_requests": rows(
            "requested_at area season",
            *((datetime(2024, 1, day), *rest) for day, *rest in logs),
        ),
        "rental_examples": rows(
            "area season split", ("east", "a", "train"), ("west", "a", "val")
        ),
    }
    series = (
        run(drift.drift_series, **tables).filter("feature = 'season'").drop("feature")
    )
    dates = {day: date(2024, 1, day) for day in (1, 3, 4)}
    assert_same_rows(
        series, [(dates[3], dates[1], 0.5, True), (dates[4], dates[3], None, False)]
    )
    skew = run(drift.area_skew).filter("feature = 'season'").drop("feature")
    assert_same_rows(
        skew,
        [
            ("east", 1, 3, 1 / 3, True),
            ("west", 0, 1, None, False),
            ("", 0, 0, None, False),
        ],
    )


def test_domain_check_range_check_and_histogram_comparison(run):
    values = [
        (OLD, "a", 0.0),
        (OLD, "A", 10.0),
        (OLD, "", INF),
        (OLD, None, NAN),
        (NEW, "a", 0.5),
        (NEW, "a", 20.0),
    ]
    tables = {
        "rental_examples": rows("data_version season temp", *values, split="train"),
        "schema_rules": [
            {"feature": "season", "domain_values": ["a"]},
            {"feature": "temp", "domain_min": 0.5, "domain_max": 10.0},
        ],
    }
    out_of_domain = [(OLD, "season", "A", 1, 1 / 3), (OLD, "season", "", 1, 1 / 3)]
    assert_same_rows(run(validation.check_domain, **tables), out_of_domain)
    assert_same_rows(
        run(validation.check_range),
        [(OLD, "temp", 1, 1, 0.0, 10.0), (NEW, "temp", 0, 1, 0.5, 20.0)],
    )
    buckets = run(profiling.compare_histograms).filter(
        f"data_version = '{NEW}' AND share + base_share > 0"
    )
    expected = [(0, 0.0, 0.5, 0.5), (5, 10.0, 0.0, 0.5), (9, 18.0, 0.5, 0.0)]
    assert_same_rows(buckets.select("bucket", "low", "share", "base_share"), expected)


def test_custom_metrics(run):
    examples = rows(
        "temp count", (3.0, 0), (0.0, 1), (NAN, 0), (-4.0, 0), (9.0, None), split="test"
    )
    actual = run(
        evaluation.custom_metrics,
        rental_examples=examples,
        saved_models=[TEMPERATURE_MODEL],
    )
    rmsle = math.sqrt((math.log(4) ** 2 + math.log(2) ** 2) / 4)
    assert_same_rows(
        actual.filter("slice = 'Overall'"), [("Overall", 4, -0.5, 4.0, 2.0, rmsle)]
    )


def test_feature_associations(run):
    values = [
        ("a", "x", "p", 0.0, 6.0),
        ("a", "y", "p", 2.0, 4.0),
        ("", "x", "q", 4.0, 2.0),
        ("", "y", "q", 6.0, INF),
    ]
    examples = rows(
        "season weather daytype temp atemp", *values, split="train", humidity=5
    )
    actual = {
        row[:2]: row[2:]
        for row in run(
            profiling.feature_associations, rental_examples=examples
        ).collect()
    }
    expected = {
        ("season", "weather"): ("cramers_v", 4, 0.0),
        ("season", "daytype"): ("cramers_v", 4, 1.0),
        ("season", "temp"): ("eta", 4, math.sqrt(16 / 20)),
        ("temp", "atemp"): ("pearson", 3, -1.0),
        ("temp", "humidity"): ("pearson", 4, None),
        ("season", "count"): ("eta", 0, None),
    }
    assert len(actual) == 45
    assert_same_rows(
        [(*pair, *actual[pair]) for pair in expected],
        [(*pair, *stat) for pair, stat in expected.items()],
    )
