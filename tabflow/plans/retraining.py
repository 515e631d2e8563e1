"""Continuous training over a series of deliveries, with a model and promotion decision for each.

The result is equivalent to running the pipeline once per delivery, in order. Only the baseline and
the default model depend on earlier decisions, so pending deliveries are profiled, transformed,
trained and scored in batches that share a few scans. The decisions are then applied sequentially.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tabflow.execution import collect_metadata, run_concurrently, create_local_table
from tabflow.operators.evaluation import summarize_labels
from tabflow.operators.promotion import OK, earlier_models, with_running_default
from tabflow.operators.tuning import TuningConfig
from tabflow.plans.analysis import analyze
from tabflow.plans.baselines import ensure_baseline, snapshot_validated_baselines
from tabflow.plans.deployment import deploy, next_deployment_call
from tabflow.plans.training import last_model_version, train
from tabflow.plans.transform import transform
from tabflow.plans.validation import ProfiledDeliveries, save_anomalies, save_profiles
from tabflow.sources.store import RunStore
from tabflow.spec import FeatureSpec


def retrain_deliveries(
    store: RunStore,
    rows: DataFrame,
    code_version: str,
    spec: FeatureSpec,
    tuning: TuningConfig = TuningConfig(),
    deliveries_at_once: int = 16,
    report: bool = True,
) -> DataFrame:
    """Retrain on each delivery that has labelled train and test rows but no recorded outcome.

    Returns all outcomes for the code version, each with the resulting ``default_version``.
    Outcomes are persisted before deployment, so a run interrupted at any point is safe to retry.
    ``report`` is passed through to the validation stage.
    """
    label_stats = summarize_labels(rows, spec.label, ["data_version"]).filter(
        "train_rows > 0 AND test_rows > 0"
    )
    if store.outcomes.exists(code_version):
        existing_outcomes = store.outcomes.read(code_version=code_version)
        deploy(store, existing_outcomes)
        label_stats = label_stats.join(existing_outcomes, "data_version", "left_anti")
    pending = sorted(
        collect_metadata(label_stats, "deliveries"), key=lambda row: row.data_version
    )
    for batch in batched(pending, deliveries_at_once):
        outcomes = _train_and_evaluate(
            store, rows, code_version, spec, tuning, batch, report
        )
        store.outcomes.append(outcomes)
        deploy(store, outcomes)
    outcomes = store.outcomes.read(code_version=code_version)
    return with_running_default(outcomes, default_version="data_version")


def _train_and_evaluate(
    store: RunStore,
    rows: DataFrame,
    code_version: str,
    spec: FeatureSpec,
    tuning: TuningConfig,
    deliveries: Sequence[Row],
    report: bool,
) -> DataFrame:
    """Run every stage except deployment on ``deliveries`` and return their outcomes."""
    versions = [delivery.data_version for delivery in deliveries]
    rows = rows.filter(F.col("data_version").isin(versions))

    def profile_and_ensure_baseline() -> tuple[ProfiledDeliveries, str]:
        profiled = save_profiles(store, rows, code_version, spec, versions, report)
        return profiled, ensure_baseline(store, code_version, versions[0])

    def train_and_collect_decisions() -> dict[str, Row]:
        transform(store, rows, code_version, spec)
        resume_version = last_model_version(store, code_version, versions)
        run = train(store, code_version, versions, tuning, resume_version)
        decisions_df = analyze(
            store, rows, run.best_models(), spec, is_rival=earlier_models, tolerance=0.0
        )
        return {
            row.data_version: row for row in collect_metadata(decisions_df, "decisions")
        }

    (profiled, baseline), decisions = run_concurrently(
        store.spark, profile_and_ensure_baseline, train_and_collect_decisions
    )
    baseline_by_version = {}
    for version in versions:
        baseline_by_version[version] = baseline
        if decisions[version].deployment_flag == OK:
            baseline = version
    versions_to_snapshot = set(baseline_by_version.values()) - {
        baseline_by_version[versions[0]]
    }
    snapshot_validated_baselines(
        store, [(code_version, version) for version in versions_to_snapshot]
    )
    save_anomalies(store, profiled, baseline_by_version, None, report)

    first_call_id, called_at = next_deployment_call(store)
    outcomes = (
        {
            **delivery.asDict(),
            **decisions[delivery.data_version].asDict(),
            "call_id": call_id,
            "called_at": called_at,
            "constant_rmse": delivery.test_constant_rmse,
            "best_previous_rmse": decisions[delivery.data_version].best_rival_rmse,
        }
        for call_id, delivery in enumerate(deliveries, first_call_id)
    )
    return create_local_table(store.spark, outcomes, store.outcomes.schema)
