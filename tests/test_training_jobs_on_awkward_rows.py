"""Check training jobs' row counts and baseline errors against SQL; learned values only need to be finite."""

import math
from functools import partial

import pytest

from tabflow.execution import run_concurrently
from tabflow.queries import (
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    lifecycle,
    lifecycle_sql,
    training,
)
from tests.support import assert_matches_sql

LABELLED_ROWS_SQL = """(SELECT *, (count - avg(count) FILTER (split = 'train') OVER ({})) ** 2 AS loss
    FROM rental_examples WHERE count IS NOT NULL)"""
POOLED = LABELLED_ROWS_SQL.format("")
PER_DELIVERY = LABELLED_ROWS_SQL.format("PARTITION BY data_version")

VAL_BASELINE_SQL = f"""
SELECT count(*) AS val_rows, sqrt(avg(loss)) AS constant_rmse FROM {POOLED} WHERE split = 'val'"""
TEST_BASELINE_SQL = """count(*) FILTER (split = 'train') AS train_rows,
    count(*) FILTER (split = 'test') AS test_rows, sqrt(avg(loss) FILTER (split = 'test')) AS constant_rmse"""

# Maps each job to its deterministic columns and the reference SQL for their distinct rows.
DETERMINISTIC_OUTPUTS = {
    training.train_regressor: (
        "example_id label",
        f"SELECT example_id, count AS label FROM {POOLED} WHERE split = 'val'",
    ),
    training.learning_curve: ("val_rows constant_rmse", VAL_BASELINE_SQL),
    training.tune_regressor: ("val_rows constant_rmse", VAL_BASELINE_SQL),
    training.tune_grid_search: ("val_rows constant_rmse", VAL_BASELINE_SQL),
    training.tune_adaptive_search: ("val_rows constant_rmse", VAL_BASELINE_SQL),
    training.training_batches: (
        "epoch example_id",
        "SELECT unnest(range(1, 11))::INT AS epoch, example_id FROM rental_examples WHERE split = 'train'",
    ),
    evaluation.metric_intervals: (
        "slice example_count rmse mae",
        f"SELECT slice, example_count, rmse, mae FROM ({evaluation_sql.SLICED_METRICS})",
    ),
    features.train_with_user_preprocessing: (
        "example_id temp_z chill_z humidity_z cross_index label",
        features_sql.USER_MODEL_INPUTS,
    ),
    lifecycle.analyze_with_user_metrics: (
        "model_id first_slice second_slice metric example_count value",
        lifecycle_sql.USER_METRIC_VALUES,
    ),
    lifecycle.retrain_each_delivery: (
        "data_version train_rows test_rows constant_rmse",
        f"""SELECT data_version, {TEST_BASELINE_SQL} FROM {PER_DELIVERY}
        GROUP BY data_version HAVING train_rows > 0 AND test_rows > 0""",
    ),
    lifecycle.continuous_training_run: (
        "train_rows test_rows constant_rmse best_previous_rmse",
        f"""SELECT {TEST_BASELINE_SQL},
            (SELECT min(rmse) FROM ({evaluation_sql.REEVALUATE_MODELS}) JOIN saved_models USING (model_id)
             WHERE slice = 'Overall' AND code_version = 'v2') AS best_previous_rmse
        FROM {POOLED}""",
    ),
}


@pytest.fixture(scope="module")
def results(spark, awkward_dir):
    tasks = (partial(job, spark, awkward_dir) for job in DETERMINISTIC_OUTPUTS)
    return dict(zip(DETERMINISTIC_OUTPUTS, run_concurrently(spark, *tasks)))


@pytest.mark.parametrize("job", DETERMINISTIC_OUTPUTS)
def test_deterministic_columns_match_sql_and_floats_are_finite(
    results, awkward_dir, job
):
    columns, sql = DETERMINISTIC_OUTPUTS[job]
    assert_matches_sql(
        results[job].select(columns.split()).distinct(), sql, awkward_dir
    )
    float_values = [
        value
        for row in results[job].collect()
        for value in row
        if isinstance(value, float)
    ]
    assert all(map(math.isfinite, float_values))
