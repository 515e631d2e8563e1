import math
import re
from itertools import combinations

import numpy as np
import pytest

from tabflow.operators.search import (
    NETWORK_SPACE,
    BayesianSearch,
    GridSearch,
    IntRange,
    RandomSearch,
    random_proposals,
)
from tabflow.operators.training import Trainer, TrainSettings
from tabflow.operators.tuning import TuningConfig
from tabflow.plans.training import train
from tabflow.plans.transform import transform
from tabflow.queries import training
from tests.shops import JANUARY, SHOP_FEATURE_SPEC, shops
from tests.support import assert_same_rows

HYPERPARAMETER_NAMES = [param.name for param in NETWORK_SPACE]


def test_proposals_are_independent_and_uniform_on_their_scale(spark):
    search_space = [*NETWORK_SPACE, IntRange("depth", 0, 45, "linear")]
    samples_pdf = random_proposals(spark.range(5000), search_space, count=4).toPandas()
    is_low = {param.name: samples_pdf[param.name] <= 22 for param in search_space}
    assert all(
        samples_pdf[p.name].agg(["min", "max"]).tolist() == [p.minimum, p.maximum]
        for p in search_space
    )
    assert [mask.mean() for mask in is_low.values()] == pytest.approx(
        [0.5] * 5, abs=0.02
    )
    assert [
        (a & b).mean() for a, b in combinations(is_low.values(), 2)
    ] == pytest.approx([0.25] * 10, abs=0.02)


def test_job_proposals_are_independent_of_other_jobs_and_reported_results(
    spark, awkward_dir
):
    proposals_df = training.propose_trials(spark, awkward_dir)
    search_space = [*NETWORK_SPACE, IntRange("num_epochs", 1, 20)]
    assert proposals_df.count() == 7 * 4
    single_job_df = random_proposals(
        spark.range(3, 4).toDF("job_id"), search_space, count=4
    )
    assert_same_rows(proposals_df.where("job_id = 3"), single_job_df)


def test_rejects_invalid_ranges_and_settings():
    for bounds in ((0, 8, "log"), (9, 8, "linear"), (1, 8, "cubic")):
        with pytest.raises(ValueError, match="width"):
            IntRange("width", *bounds)
    with pytest.raises(ValueError, match="positive"):
        TrainSettings(batch_size=0)


def test_bayesian_search_finds_lower_errors_than_random_search():
    def find_min_error(search):
        history = []
        while len(history) < search.trials:
            for params in search.propose(history, 2):
                history.append(
                    (
                        params,
                        sum(math.log(value / 40) ** 2 for value in params.values()),
                    )
                )
        return min(error for _, error in history)

    bayesian_error, random_error = (
        np.mean([find_min_error(search_cls(trials=20, seed=seed)) for seed in range(8)])
        for search_cls in (BayesianSearch, RandomSearch)
    )
    assert bayesian_error < 0.5 * random_error


def test_bayesian_search_handles_failed_trials():
    search = BayesianSearch()
    for errors in ([math.inf, 1.0], [math.inf, math.inf], [1.0, 1.0]):
        first, second = search.propose(list(zip(search.propose([], 2), errors)), 2)
        assert first != second


@pytest.mark.parametrize("min_compared", [2, 3])
def test_trials_run_in_pairs_with_early_stopping(
    spark, store, monkeypatch, min_compared
):
    trial_batches, original_train = [], Trainer.train

    def record_and_train(trainer, trials, *args):
        trial_batches.append([trial.trial_id for trial in trials])
        original_train(trainer, trials, *args)

    monkeypatch.setattr(Trainer, "train", record_and_train)
    transform(store, shops(spark), "v1", SHOP_FEATURE_SPEC)
    search = GridSearch.of(learning_rate=[0.002, 0.004, 1e-7, 0.02])
    tuning = TuningConfig(
        TrainSettings(num_epochs=1),
        search,
        early_stopping=True,
        min_compared=min_compared,
    )
    run = train(store, "v1", [JANUARY], tuning)

    assert trial_batches == [[1, 2], [3, 4]]
    assert [(trial.stopped_early, len(trial.curve)) for trial in run.trials][1:3] == [
        (False, 2),
        (True, 1),
    ]
    assert run.trials[0].stopped_early == (min_compared == 2)
    assert run.best_trials == {JANUARY: 4}
    assert re.fullmatch(r"\d{6}_\d{6}", run.model_version)
    assert all(
        store.exports.exists("v1", JANUARY, run.model_version, trial_id)
        for trial_id in (1, 2, 3, 4)
    )


@pytest.mark.parametrize(
    ("job", "count"), [(training.tune_regressor, 4), (training.tune_adaptive_search, 8)]
)
def test_rental_tuning_jobs_flag_best_trial(spark, medium_dir, job, count):
    trials = sorted(
        job(spark, medium_dir).collect(), key=lambda row: (row.rmse, row.trial_id)
    )
    assert sorted(row.trial_id for row in trials) == list(range(1, count + 1))
    assert all(8 <= row[name] <= 64 for row in trials for name in HYPERPARAMETER_NAMES)
    assert [row.is_best for row in trials] == [True] + [False] * (count - 1)
    assert trials[0].rmse < 0.7 * trials[0].constant_rmse


def test_rental_grid_search_ranks_trials_by_rmse(spark, medium_dir):
    trials = sorted(
        training.tune_grid_search(spark, medium_dir).collect(), key=lambda row: row.rmse
    )
    assert sorted(row[:2] for row in trials) == [
        (width, size) for width in (8, 23, 64) for size in (8, 64)
    ]
    assert [row.trial_rank for row in trials] == [1, 2, 3, 4, 5, 6]
    assert trials[0].rmse < 0.7 * trials[0].constant_rmse
