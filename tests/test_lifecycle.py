import json
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tabflow.cli import main
from tabflow.operators.evaluation import Mean, Quantile
from tabflow.operators.preprocessing import Preprocessing, VocabularyIndex, z_score
from tabflow.operators.promotion import (
    ModelComparisons,
    earlier_models,
    decide_promotions,
)
from tabflow.operators.scoring import with_prediction
from tabflow.operators.training import NoTrainRowsError
from tabflow.plans import deployment, retraining
from tabflow.plans.analysis import analyze, metric_history
from tabflow.plans.baselines import get_active_baseline, backfill_drift_checks
from tabflow.plans.transform import load_preprocessing, transform
from tabflow.plans.workflow import StageContext, Stage, Workflow
from tabflow.queries import lifecycle
from tabflow.queries.rentals import RENTALS, examples, saved_models, table
from tabflow.sources.csv_files import write_splits
from tabflow.sources.store import CALL_SCHEMA, RunStore
from tests.awkward_tables import VERSIONS
from tests.shops import (
    FAST_TUNING,
    FEBRUARY,
    UNDERFIT_TUNING,
    JANUARY,
    MARCH,
    SHOP_FEATURE_SPEC,
    generate_shop_rows,
    shops,
)
from tests.support import assert_same_rows, get_file_mtimes, frame


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def stop(*arguments):
    raise SimulatedCrash


def test_incremental_deploy_is_idempotent_and_matches_full_run(
    spark, store, awkward_dir
):
    calls = table(spark, awkward_dir, "deploy_calls")
    for batch_filter in (
        "hour(called_at) < 4",
        "hour(called_at) BETWEEN 2 AND 8",
        "hour(called_at) > 8",
    ):
        deployment.deploy(store, calls.filter(batch_filter))
    baseline_count = store.baselines.read().count()
    deployment.deploy(store, calls)
    state = deployment.registry_state(store).drop("called_at")
    assert_same_rows(state, lifecycle.deploy_models(spark, awkward_dir))
    assert store.baselines.read().count() == baseline_count


@pytest.mark.parametrize(
    ("name", "write"), [("default_version", "replace"), ("baselines", "append")]
)
def test_retry_completes_interrupted_deployment(
    spark, store, awkward_dir, monkeypatch, name, write
):
    calls = table(spark, awkward_dir, "deploy_calls")
    deployment.deploy(store, calls.filter("hour(called_at) < 1"))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(getattr(store, name), write, stop)
        deployment.deploy(store, calls)
    deployment.deploy(store, calls)
    state = deployment.registry_state(store).drop("called_at")
    assert_same_rows(state, lifecycle.deploy_models(spark, awkward_dir))


def test_late_arriving_call_takes_effect_without_overwriting_registry_entries(
    spark, store
):
    def make_calls(*call_specs):
        rows = [
            (day, datetime(2024, 5, day), "v1", version, "m", day, "OK")
            for day, version in call_specs
        ]
        return frame(spark, CALL_SCHEMA, rows)

    deployment.deploy(store, make_calls((5, MARCH)))
    for _ in range(2):
        deployment.deploy(store, make_calls((1, MARCH), (2, JANUARY)))
    state = deployment.registry_state(store).select(
        "data_version", "call_id", "is_default", "is_baseline"
    )
    assert_same_rows(state, [(MARCH, 5, False, False), (JANUARY, 2, True, True)])


def test_empty_train_split_fails_without_writing_deployment_state(spark, store):
    with pytest.raises(NoTrainRowsError, match=JANUARY):
        Workflow(
            shops(spark).filter("split <> 'train'"), store, "v1", SHOP_FEATURE_SPEC
        ).run(last=StageContext(JANUARY))
    assert not any(
        tbl.exists()
        for tbl in (
            store.exports,
            store.registry,
            store.default_version,
            store.baselines,
        )
    )


def test_promotion_replay_compares_1000_models_with_predecessors(spark, awkward_dir):
    model = replace(saved_models(spark, awkward_dir)[0], data_version=VERSIONS[2])
    models = [replace(model, model_id=i, model_version=f"{i:04}") for i in range(1000)]
    comparisons = ModelComparisons(spark, models, models, earlier_models)
    decisions = decide_promotions(
        comparisons.leaderboard(
            comparisons.metrics(examples(spark, awkward_dir), RENTALS.label)
        )
    )
    expected = [(i, i, "OK") for i in range(1000)]
    assert_same_rows(
        decisions.select("model_id", "rival_count", "deployment_flag"), expected
    )


def test_workflow_applies_custom_preprocessing_and_metrics_end_to_end(spark, store):
    Workflow(
        shops(spark), store, "v1", SHOP_FEATURE_SPEC, UNDERFIT_TUNING, report=False
    ).run(last=StageContext(JANUARY))
    stages = [
        {"gap": "abs(`unit price` - 5)", "region": VocabularyIndex(F.upper("region"))},
        {"gap": z_score("gap"), "staff": z_score("staff")},
    ]
    metrics = {
        "bias": Mean(lambda label, prediction: prediction - label),
        "plain_bias": lambda label, prediction: F.avg(prediction - label),
        "median_label": Quantile(lambda label, prediction: label),
    }
    options = {
        "preprocessing": Preprocessing(stages, ("gap", "staff"), ("region",)),
        "metrics": metrics,
    }
    workflow = Workflow(
        shops(spark),
        store,
        "v1",
        SHOP_FEATURE_SPEC,
        FAST_TUNING,
        report=False,
        intervals=True,
        **options,
    )
    context = workflow.run(last=StageContext(FEBRUARY))

    serving_df = shops(spark).selectExpr(
        "region", "`unit price`", "staff", "sales AS truth"
    )
    scored_df = with_prediction(
        serving_df, deployment.default_model(RunStore(spark, store.root)).regressor
    )
    assert_same_rows(scored_df.drop("prediction"), serving_df)
    assert (
        context.deployment_flag == "OK" and scored_df.corr("truth", "prediction") > 0.98
    )

    south_metrics = store.evaluations.read(is_candidate=True, slice="region:south")
    intervals = {
        row.metric: (row.low, row.value, row.high) for row in south_metrics.collect()
    }
    assert sorted(intervals) == sorted(["rmse", "mae", *metrics])
    assert all(low < value < high for low, value, high in intervals.values())
    assert intervals["bias"] == pytest.approx(intervals["plain_bias"])

    next(
        replace(workflow, metrics=None, intervals=False, slicings=[]).stages(
            Stage.ANALYZE, context
        )
    )
    assert store.evaluations.read().isEmpty()
    assert store.comparisons.read(candidate_data_version=FEBRUARY).count() == 2
    transform(store, shops(spark), "v1", SHOP_FEATURE_SPEC, FEBRUARY)
    assert load_preprocessing(store, "v1", FEBRUARY) is None


def test_decisions_are_registered_once_and_oldest_first(spark, store):
    schema = "code_version string, data_version string, model_version string, deployment_flag string"
    rows = [
        ("v1", MARCH, "m", "KO"),
        ("v1", FEBRUARY, "m", "OK"),
        ("v2", JANUARY, "m", "OK"),
    ]
    for _ in range(2):
        deployment.deploy_decisions(store, frame(spark, schema, rows))
    state = deployment.registry_state(store).select(
        "version_name", "is_default", "is_baseline"
    )
    assert_same_rows(
        state, [(f"v1__{FEBRUARY}__m", True, True), (f"v2__{JANUARY}__m", False, True)]
    )


def test_backfill_writes_complete_baselines_idempotently(spark, store, awkward_dir):
    models = [
        model
        for model in saved_models(spark, awkward_dir)
        if model.code_version == "v2"
    ]
    for _ in range(2):
        backfill_drift_checks(store, examples(spark, awkward_dir), models, RENTALS)
    first_version, deployed_version = VERSIONS[1:3]
    assert_same_rows(
        store.baselines.read().select("data_version"),
        [(first_version,), (deployed_version,)],
    )
    assert get_active_baseline(store, "v2") == deployed_version
    thresholds = store.frozen.schemas.read(feature="weather").select(
        "data_version", "drift_threshold"
    )
    assert_same_rows(thresholds, [(first_version, 0.01), (deployed_version, 0.01)])
    assert store.frozen.statistics.read().count() == 2 * len(RENTALS.columns)


def test_leaderboard_csv_has_header_and_is_overwritten_on_rerun(
    spark, store, awkward_dir
):
    *previous_models, candidate = [
        model
        for model in saved_models(spark, awkward_dir)
        if model.code_version == "v1"
    ]
    for reference_models in (previous_models, previous_models[:1]):
        analyze(
            store, examples(spark, awkward_dir), [candidate], RENTALS, reference_models
        )
        (path,) = get_file_mtimes(store.leaderboards.path)
        header, *entries = path.read_text().splitlines()
        assert "rmse" in header.split(",")
        assert len(entries) == len(reference_models) + 1


def test_only_better_model_updates_default_and_baseline(spark, store):
    def run_workflow(tuning, data_version):
        context = Workflow(
            shops(spark), store, "v1", SHOP_FEATURE_SPEC, tuning, report=False
        ).run(last=StageContext(data_version))
        default_version = deployment.default_model(store).data_version
        return (
            context.deployment_flag,
            default_version,
            get_active_baseline(store, "v1"),
        )

    assert run_workflow(UNDERFIT_TUNING, JANUARY) == ("OK", JANUARY, JANUARY)
    assert run_workflow(FAST_TUNING, FEBRUARY) == ("OK", FEBRUARY, FEBRUARY)
    assert run_workflow(UNDERFIT_TUNING, MARCH) == ("KO", FEBRUARY, FEBRUARY)

    expected_history = list(enumerate([JANUARY, FEBRUARY, MARCH], 1))
    assert_same_rows(
        metric_history(store).select("version_no", "data_version"), expected_history
    )
    latest_filter = {"candidate_data_version": MARCH}
    assert_same_rows(
        store.histories.read(**latest_filter).select("version_no", "data_version"),
        expected_history,
    )
    assert store.leaderboards.read(**latest_filter).count() == 3
    assert store.comparisons.read(**latest_filter).count() == 3 * 4
    baseline_schema = store.frozen.schemas.read(data_version=FEBRUARY, feature="region")
    assert baseline_schema.first().drift_threshold == 0.01


def test_restart_preserves_earlier_stage_outputs_and_registers_model_once(
    spark, store, monkeypatch
):
    workflow = Workflow(
        shops(spark),
        store,
        "v1",
        SHOP_FEATURE_SPEC,
        UNDERFIT_TUNING,
        deployed_rivals_only=True,
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(store.exports, "replace", stop)
        workflow.run(last=StageContext(JANUARY))
    _, context = next(workflow.stages(Stage.TRAIN, StageContext(JANUARY)))
    assert store.progress.read().count() == UNDERFIT_TUNING.settings.num_epochs
    mtimes_before = get_file_mtimes(store.root)

    for start_stage in (Stage.ANALYZE, Stage.ANALYZE, Stage.DEPLOY):
        context = workflow.run(start_stage, context)
    assert mtimes_before.items() <= get_file_mtimes(store.root).items()
    assert_same_rows(
        store.registry.read().select("model_version", "trial_id"),
        [(context.model_version, 1)],
    )

    with pytest.raises(ValueError, match="needs the last model_version, trial_id"):
        workflow.run(Stage.ANALYZE, StageContext(context.data_version))
    with pytest.raises(FileNotFoundError, match="no export"):
        workflow.run(Stage.ANALYZE, replace(context, trial_id=9))


def test_sequential_retraining_with_crashes_matches_batched_retraining(
    spark, tmp_path, monkeypatch
):
    noisy_rows = generate_shop_rows(
        data_version=FEBRUARY, regions=("north", "south"), train_noise=300
    )
    df = shops(
        spark,
        generate_shop_rows()
        + noisy_rows
        + generate_shop_rows(3000, MARCH, ("north", "south", "west", "west")),
    )
    batched_store, sequential_store = (
        RunStore(spark, str(tmp_path / name)) for name in ("together", "in_turn")
    )
    expected = retraining.retrain_deliveries(
        batched_store, df, "v1", SHOP_FEATURE_SPEC, FAST_TUNING
    )

    for step in ("save_anomalies", "deploy"):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(retraining, step, stop)
            retraining.retrain_deliveries(
                sequential_store,
                df,
                "v1",
                SHOP_FEATURE_SPEC,
                FAST_TUNING,
                deliveries_at_once=1,
                report=False,
            )
    actual = retraining.retrain_deliveries(
        sequential_store,
        df,
        "v1",
        SHOP_FEATURE_SPEC,
        FAST_TUNING,
        deliveries_at_once=1,
        report=False,
    )

    assert_same_rows(
        actual.select("data_version", "deployment_flag", "default_version"),
        [(JANUARY, "OK", JANUARY), (FEBRUARY, "KO", JANUARY), (MARCH, "OK", MARCH)],
    )
    run_specific_columns = ["call_id", "called_at", "model_version"]
    assert_same_rows(
        actual.drop(*run_specific_columns),
        expected.drop(*run_specific_columns),
        tolerance=1e-3,
    )
    assert (
        batched_store.reports["distributions"]
        .read()
        .select("data_version", "side")
        .distinct()
        .count()
        == 6
    )
    for store in (batched_store, sequential_store):
        drift_anomalies = store.anomalies.read(code="drift").select(
            "data_version", "baseline_version"
        )
        assert_same_rows(drift_anomalies, [(FEBRUARY, JANUARY), (MARCH, JANUARY)])
        assert_same_rows(
            store.registry.read().select("data_version"), [(JANUARY,), (MARCH,)]
        )
        assert store.progress.read().count() == 3 * FAST_TUNING.settings.num_epochs
        assert get_active_baseline(store, "v1") == MARCH


def test_end_to_end_run_on_rentals(spark, medium_dir):
    (run,) = lifecycle.continuous_training_run(spark, medium_dir).collect()
    assert run.anomaly_count == 0
    assert run.rmse < 0.9 * run.constant_rmse
    assert (
        run.deployed
        == (run.deployment_flag == "OK")
        == (run.rmse <= run.best_previous_rmse)
    )


def test_retraining_on_each_rental_data_version(spark, medium_dir):
    results = sorted(lifecycle.retrain_each_delivery(spark, medium_dir).collect())
    default_version = None
    for row in results:
        should_promote = default_version is None or row.rmse <= row.best_previous_rmse
        default_version = row.data_version if should_promote else default_version
        assert (row.deployment_flag, row.default_version) == (
            "OK" if should_promote else "KO",
            default_version,
        )
    assert (
        sum(row.rmse < 0.8 * row.constant_rmse for row in results) == len(results) == 10
    )


def test_cli_trains_on_csv_splits_and_scores_new_rows(spark, tmp_path, capsys):
    data_dir, store_dir, spec_path = (
        str(tmp_path / name) for name in ("data", "store", "spec.json")
    )
    write_splits(shops(spark).drop("data_version"), data_dir)
    (tmp_path / "spec.json").write_text(SHOP_FEATURE_SPEC.to_json())
    common_args = [
        "--data",
        data_dir,
        "--store",
        store_dir,
        "--spec",
        spec_path,
        "--epochs",
        "1",
    ]

    main(
        [
            "train",
            *common_args,
            "--hidden-units",
            "9",
            "8",
            "7",
            "--batch-size",
            "4",
            "--learning-rate",
            "0.01",
        ]
    )
    versions = json.loads(capsys.readouterr().out.splitlines()[0])
    version_args = [
        f"--{name.replace('_', '-')}={value}" for name, value in versions.items()
    ]
    main(["run", *common_args, *version_args, "--trial-id", "1", "--start-stage", "4"])
    assert (
        json.loads(capsys.readouterr().out.splitlines()[-1])["deployment_flag"] == "OK"
    )

    main(["report", "--store", store_dir, *version_args])
    assert "region:south" in capsys.readouterr().out

    main(
        [
            "predict",
            f"--data={data_dir}/test",
            f"--store={store_dir}",
            f"--output={tmp_path}",
        ]
    )
    scored_df = spark.read.parquet(str(tmp_path / "predictions"))
    assert scored_df.corr("sales", "prediction") > 0.7
    assert deployment.default_model(RunStore(spark, store_dir)).regressor.widths[
        1:
    ] == [9, 8, 7, 1]


def test_cli_report_does_not_truncate_rows_or_domains(spark, tmp_path, capsys):
    regions = [f"a region with the rather long name {i:02}" for i in range(30)]
    shops(spark, generate_shop_rows(regions=regions)).write.parquet(
        str(tmp_path / "data")
    )
    (tmp_path / "spec.json").write_text(SHOP_FEATURE_SPEC.to_json())
    common_args = [f"--store={tmp_path}/store", f"--data-version={JANUARY}"]
    main(
        [
            "validate",
            f"--data={tmp_path}/data",
            f"--spec={tmp_path}/spec.json",
            *common_args,
        ]
    )
    main(["report", *common_args])
    stdout = capsys.readouterr().out
    assert (
        ", ".join(map(repr, regions)) in stdout
        and stdout.count("\thistogram\t") == 2 * 4 * 10
    )

    main(["report", *common_args, f"--output={tmp_path}/report"])
    assert spark.read.parquet(f"{tmp_path}/report/schema").count() == len(
        SHOP_FEATURE_SPEC.columns
    )


def test_cli_prepares_data_checks_files_and_runs_jobs(
    spark, small_dir, tmp_path, capsys
):
    main(["prepare", f"--data={small_dir}/raw_rentals.parquet", f"--output={tmp_path}"])
    rules_arg = f"--rules={small_dir}/schema_rules.parquet"
    main(
        [
            "check-files",
            f"--data={tmp_path}/val",
            rules_arg,
            "--environment=SERVING",
            f"--output={tmp_path}",
        ]
    )
    assert (
        "The schema excludes this feature from SERVING data." in capsys.readouterr().out
    )

    main(
        [
            "job",
            "training_step_budget",
            f"--data={small_dir}",
            f"--output={tmp_path}/budget",
        ]
    )
    assert spark.read.parquet(str(tmp_path / "budget")).count() == 10
