"""Validation and analysis reports, built as named tables using only the run store."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.execution import run_concurrently, create_local_table
from tabflow.operators.schema import domain_report, feature_report
from tabflow.operators.summaries import compare_overviews
from tabflow.plans.baselines import get_active_baseline
from tabflow.sources.store import COMPARISON_KEYS, RUN_KEYS, RunStore


def validation_report(
    store: RunStore, code_version: str, data_version: str
) -> dict[str, DataFrame]:
    """Report a data version's schema, domains and anomalies, and compare its statistics to the active baseline."""
    baseline = get_active_baseline(store, code_version)
    keyed_tables = _validation_tables(store, code_version, {data_version: baseline})
    tables = {title: table.drop(*RUN_KEYS) for title, table in keyed_tables.items()}
    new_stats = store.profiles.statistics.read(
        code_version=code_version, data_version=data_version
    )
    baseline_stats = store.frozen.statistics.read(
        code_version=code_version, data_version=baseline
    )
    return tables | {
        "distributions": tables["distributions"].orderBy(
            "feature", "kind", "position", "side"
        ),
        "statistics": compare_overviews(new_stats, baseline_stats),
    }


def save_validation_reports(
    store: RunStore,
    code_version: str,
    data_versions: Sequence[str],
    baselines: Mapping[str, str],
) -> None:
    """Overwrite the reports for ``data_versions``. Versions missing from ``baselines`` get empty reports."""
    runs = [(code_version, version) for version in data_versions]
    tables = _validation_tables(store, code_version, baselines)
    run_concurrently(
        store.spark,
        *(
            partial(store.reports[title].replace, df, runs)
            for title, df in tables.items()
        ),
    )


def _validation_tables(
    store: RunStore, code_version: str, baselines: Mapping[str, str]
) -> dict[str, DataFrame]:
    filters = {"code_version": code_version, "data_version": list(baselines)}
    schema = store.profiles.schemas.read(**filters).orderBy("column_no")
    new_dists = store.profiles.distributions.read(**filters)
    pairs = (
        {"data_version": version, "baseline": baseline}
        for version, baseline in baselines.items()
    )
    baseline_dists = (
        store.frozen.distributions.read(
            code_version=code_version, data_version=list(set(baselines.values()))
        )
        .withColumnRenamed("data_version", "baseline")
        .join(
            F.broadcast(
                create_local_table(
                    store.spark, pairs, "data_version string, baseline string"
                )
            ),
            "baseline",
        )
        .drop("baseline")
    )
    return {
        "schema": feature_report(schema, RUN_KEYS),
        "domains": domain_report(schema, RUN_KEYS),
        "anomalies": store.anomalies.read(**filters).select(
            *RUN_KEYS, "feature", "short_description", "description"
        ),
        "distributions": new_dists.selectExpr("'new' AS side", "*").unionByName(
            baseline_dists.selectExpr("'baseline' AS side", "*")
        ),
    }


def analysis_report(
    store: RunStore, code_version: str, data_version: str, model_version: str
) -> dict[str, DataFrame]:
    """Report a candidate's errors by slice, leaderboard and custom metrics, plus all models' error history."""
    filters = dict(zip(COMPARISON_KEYS, (code_version, data_version, model_version)))
    version_cols = ["data_version", "model_version"]
    metric_cols = ["example_count", "rmse"]
    slice_metrics, estimates = (
        table.read(**filters, is_candidate=True)
        for table in (store.comparisons, store.evaluations)
    )
    return {
        "slices": slice_metrics.select("slice", *metric_cols, "mae").orderBy("slice"),
        "history": store.histories.read(**filters)
        .select(*version_cols, *metric_cols, "mae")
        .orderBy(*version_cols),
        "leaderboard": store.leaderboards.read(**filters)
        .select(*version_cols, *metric_cols)
        .orderBy("rmse"),
        "metrics": estimates.select("slice", "metric", "value", "low", "high").orderBy(
            "slice", "metric"
        ),
    }
