"""Model lifecycle queries: analysis, promotion, deployment and continuous retraining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.execution import run_concurrently, create_local_table, materialize_metadata
from tabflow.functions.versions import VERSION_COLUMNS
from tabflow.operators import promotion
from tabflow.operators.catalog import list_analyzed_runs, get_latest_exports
from tabflow.operators.evaluation import Mean, summarize_labels
from tabflow.plans import deployment
from tabflow.plans.analysis import analyze
from tabflow.plans.retraining import retrain_deliveries
from tabflow.plans.workflow import StageContext, Stage, Workflow
from tabflow.queries.rentals import (
    CODE_VERSION,
    RENTALS,
    examples,
    create_run_store,
    saved_models,
    table,
)
from tabflow.sources.store import COMPARISON_KEYS

_RUN_SUMMARY = """code_version string, anomaly_count bigint, train_rows bigint, val_rows bigint,
    test_rows bigint, best_previous_rmse double, constant_rmse double, rmse double, trial_id int,
    deployment_flag string, deployed boolean"""
_STAGE_REPORT = """stage int, stage_name string, status string, rmse double, deployment_flag string,
    default_model_id bigint"""


def run_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the analyzed models in a run store listing, numbered in version order."""
    return list_analyzed_runs(table(spark, data_dir, "store_objects"))


def latest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trial's latest export (the one deployment uses) from a run store listing."""
    return get_latest_exports(table(spark, data_dir, "store_objects"))


def analyze_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyze the latest model per code version and return its leaderboard and deployment flag."""
    store = create_run_store(spark)
    models = saved_models(spark, data_dir)
    candidates = promotion.latest_models_per_code_version(models)
    decisions = analyze(
        store, examples(spark, data_dir), candidates, RENTALS, others=models
    )
    flags = decisions.select("model_id", "deployment_flag")
    result_columns = [
        "eval_data_version",
        "example_count",
        "rmse",
        "is_candidate",
        "deployment_flag",
    ]
    # An empty code version is read back from CSV as null.
    leaderboards = store.leaderboards.read().fillna("", "code_version")
    return leaderboards.join(flags, "model_id", "left").select(
        "model_id", *VERSION_COLUMNS, *result_columns
    )


def analyze_with_user_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run analysis with custom slices, two custom metrics and confidence intervals; return the stored results."""
    store = create_run_store(spark)
    models = saved_models(spark, data_dir)
    analyze(
        store,
        examples(spark, data_dir),
        promotion.latest_models_per_code_version(models),
        RENTALS,
        others=models,
        slicings=[("season",), ("weather", "daytype")],
        metrics={
            "bias": Mean(lambda label, prediction: prediction - label),
            "shortfall": Mean(
                lambda label, prediction: F.greatest(label - prediction, F.lit(0.0))
            ),
        },
        intervals=True,
    )
    slices = [
        "slice_parts[0] AS first_slice",
        "coalesce(get(slice_parts, 1), '') AS second_slice",
    ]
    return store.evaluations.read().selectExpr(
        "model_id", *slices, "metric", "example_count", "value", "low", "high"
    )


def gate_against_deployed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate each code version's candidate against deployed models only, so rejected models cannot block it."""
    models = saved_models(spark, data_dir)
    candidates = promotion.latest_models_per_code_version(models)
    comparisons = promotion.ModelComparisons(
        spark, candidates, models, promotion.deployed_models
    )
    return _evaluate_promotion(comparisons, examples(spark, data_dir)).select(
        "code_version",
        "model_id",
        "rival_count",
        "rmse",
        "best_rival_rmse",
        "deployment_flag",
    )


def promotion_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate every model against its predecessors, register those that pass, and track the default model."""
    models = saved_models(spark, data_dir)
    comparisons = promotion.ModelComparisons(
        spark, models, models, promotion.earlier_models
    )
    decisions = materialize_metadata(
        _evaluate_promotion(comparisons, examples(spark, data_dir)), "decisions"
    )
    deployment.deploy_decisions(create_run_store(spark), decisions)
    return promotion.with_running_default(
        decisions, default_model_id="model_id", baseline_version="data_version"
    ).selectExpr(
        "model_id",
        "code_version",
        "rmse",
        "best_rival_rmse AS best_previous_rmse",
        "deployment_flag",
        "default_model_id",
        "baseline_version",
    )


def deploy_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the deployment call log and return the resulting registry, default model and baselines."""
    store = create_run_store(spark)
    deployment.deploy(store, table(spark, data_dir, "deploy_calls"))
    return deployment.registry_state(store).drop("called_at")


def continuous_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full workflow on all deliveries, gating the new model against the latest code version's models."""
    store = create_run_store(spark)
    examples_df = examples(spark, data_dir)
    models = saved_models(spark, data_dir)
    code_version = max((model.code_version for model in models), default=CODE_VERSION)
    previous_models = [model for model in models if model.code_version == code_version]
    deployment.import_models(store, previous_models)
    workflow = Workflow(
        examples_df, store, code_version, RENTALS, tie_tolerance=0.0, report=False
    )
    context = workflow.run()

    anomalies = store.anomalies.read(
        code_version=code_version, data_version=context.data_version
    )
    anomaly_count, label_stats, decision, default = run_concurrently(
        spark,
        anomalies.count,
        summarize_labels(examples_df, RENTALS.label).first,
        _read_stored_decision(workflow, context).first,
        lambda: deployment.default_registration(store),
    )
    summary = {
        **label_stats.asDict(),
        **decision.asDict(),
        "code_version": code_version,
        "anomaly_count": anomaly_count,
        "best_previous_rmse": decision.best_rival_rmse,
        "constant_rmse": label_stats.test_constant_rmse,
        "deployed": default is not None
        and default.model_version == context.model_version,
    }
    return create_local_table(spark, [summary], _RUN_SUMMARY)


def resume_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the latest saved model's run after the training stage and return one row per stage."""
    store = create_run_store(spark)
    models = saved_models(spark, data_dir)
    if not models:
        return create_local_table(spark, [], _STAGE_REPORT)
    candidate = max(models, key=lambda m: (m.data_version, m.model_version, m.model_id))
    deployment.import_models(store, models)
    delivery = examples(spark, data_dir).filter(
        F.col("data_version") == candidate.data_version
    )
    workflow = Workflow(delivery, store, candidate.code_version, RENTALS)
    resume_context = StageContext(
        candidate.data_version, candidate.model_version, candidate.trial_id
    )

    model_ids = {model.versions: model.model_id for model in models}
    report = {
        s: {"stage": s.value, "stage_name": s.name.lower(), "status": "skipped"}
        for s in Stage
    }
    for stage, context in workflow.stages(Stage.ANALYZE, resume_context):
        decision, default = run_concurrently(
            spark,
            _read_stored_decision(workflow, context).first,
            lambda: deployment.default_registration(store),
        )
        report[stage] |= {
            "status": "done",
            "rmse": decision.rmse,
            "deployment_flag": context.deployment_flag,
            "default_model_id": (
                model_ids[tuple(default[name] for name in VERSION_COLUMNS)]
                if default
                else None
            ),
        }
    return create_local_table(spark, report.values(), _STAGE_REPORT)


def retrain_each_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model per delivery, promoting it only if no earlier model outperforms it on its test split."""
    examples_df = examples(spark, data_dir)
    results = retrain_deliveries(
        create_run_store(spark), examples_df, CODE_VERSION, RENTALS, report=False
    )
    count_columns = ["train_rows", "test_rows"]
    rmse_columns = ["constant_rmse", "rmse", "best_previous_rmse"]
    return results.select(
        "data_version",
        *count_columns,
        *rmse_columns,
        "deployment_flag",
        "default_version",
    )


def _evaluate_promotion(
    comparisons: promotion.ModelComparisons, df: DataFrame
) -> DataFrame:
    return promotion.decide_promotions(
        comparisons.leaderboard(comparisons.metrics(df, RENTALS.label))
    )


def _read_stored_decision(workflow: Workflow, context: StageContext) -> DataFrame:
    """Derive a run's promotion decision and supporting RMSE values from its saved leaderboard."""
    versions = workflow.code_version, context.data_version, context.model_version
    leaderboard = workflow.store.leaderboards.read(
        **dict(zip(COMPARISON_KEYS, versions))
    )
    return promotion.decide_promotions(leaderboard, workflow.tie_tolerance)
