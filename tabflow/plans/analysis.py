"""Stage 4: evaluate candidates by slice, compare them with baseline models, and decide on promotion."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.execution import run_concurrently, create_local_table, materialize
from tabflow.functions.columns import column
from tabflow.functions.versions import VERSION_COLUMNS
from tabflow.operators.bootstrap import estimate_metrics
from tabflow.operators.evaluation import (
    ERROR_METRICS,
    Metric,
    Slicing,
    overall_metrics_by_version,
    default_slicings,
)
from tabflow.operators.promotion import (
    TIE_TOLERANCE,
    ModelComparisons,
    BaselineRule,
    any_model,
    decide_promotions,
)
from tabflow.sources.models import SavedModel, load_models, to_bundles
from tabflow.sources.store import COMPARISON_KEYS, RunStore
from tabflow.spec import FeatureSpec


def analyze(
    store: RunStore,
    df: DataFrame,
    candidates: Sequence[SavedModel],
    spec: FeatureSpec,
    others: Sequence[SavedModel] | None = None,
    is_rival: BaselineRule = any_model,
    slicings: Sequence[Slicing] | None = None,
    tolerance: float = TIE_TOLERANCE,
    metrics: Mapping[str, Metric] | None = None,
    intervals: bool = False,
) -> DataFrame:
    """Evaluate ``candidates`` and return a promotion decision for each: versions, trial id, errors and flag.

    Args:
        store: Destination for the candidates' bundles, metrics, comparisons, leaderboards and histories.
        df: Raw data with ``data_version`` and ``split`` columns. It is scanned once for all
            models, and each model applies its own transform.
        candidates: Models being considered for promotion.
        spec: Feature spec that identifies the label column.
        others: Potential baseline models. Defaults to the previously analyzed models in the store.
        is_rival: Rule that selects the baseline models a candidate must match or outperform.
        slicings: Slicings to report in addition to overall metrics. Defaults to one per categorical feature.
        tolerance: Relative tolerance within which errors are considered tied.
        metrics: Custom metrics by name, written to ``store.evaluations`` along with RMSE and MAE.
        intervals: Whether to also write bootstrap intervals there. Promotion depends only on overall RMSE.
    """
    spark = store.spark
    versions = [model.versions for model in candidates]
    if others is None:
        code_versions = sorted({model.code_version for model in candidates})
        others = load_models(store.analyzed_models.read(code_version=code_versions))
    model_comparisons = ModelComparisons(spark, candidates, others, is_rival)
    slicings = (
        default_slicings(spec.categorical)
        if slicings is None
        else list(dict.fromkeys([(), *slicings]))
    )

    def compute_estimates(scored_df: DataFrame, by: list[str]) -> DataFrame:
        id_cols = (
            [spec.row_id]
            if spec.row_id in df.columns
            else [c for c in spec.columns if c in df.columns]
        )
        row_id = F.struct(*map(column, id_cols)) if intervals else None
        return estimate_metrics(
            scored_df,
            spec.label,
            slicings,
            ERROR_METRICS | dict(metrics or {}),
            by,
            row_id,
        )

    def save_evaluations() -> None:
        if metrics or intervals:
            store.evaluations.replace(
                model_comparisons.measure(df, spec.label, compute_estimates), versions
            )
        else:
            store.evaluations.clear(versions)

    run_concurrently(
        spark,
        lambda: store.comparisons.replace(
            model_comparisons.metrics(df, spec.label, slicings), versions
        ),
        lambda: store.analyzed_models.replace(to_bundles(spark, candidates)),
        save_evaluations,
    )

    key_schema = ", ".join(f"{name} string" for name in COMPARISON_KEYS)
    keys_df = F.broadcast(
        create_local_table(
            spark, (dict(zip(COMPARISON_KEYS, key)) for key in versions), key_schema
        )
    )
    partition_filters = {
        name: sorted(set(values))
        for name, values in zip(COMPARISON_KEYS, zip(*versions))
    }
    comparisons = store.comparisons.read(**partition_filters)
    if len(versions) != 1:
        comparisons = comparisons.join(keys_df, list(COMPARISON_KEYS))

    def save_leaderboards() -> DataFrame:
        leaderboard_df = materialize(
            model_comparisons.leaderboard(comparisons).repartition(*COMPARISON_KEYS)
        )
        store.leaderboards.replace(leaderboard_df)
        return leaderboard_df

    def save_metrics_and_histories() -> None:
        store.metrics.replace(comparisons.filter("is_candidate"), versions)
        model_key = F.array(*VERSION_COLUMNS[1:])
        candidate_key = F.array(*COMPARISON_KEYS[1:])
        history = (
            metric_history(store)
            .join(keys_df, "code_version")
            .filter(model_key <= candidate_key)
        )
        store.histories.replace(
            history.withColumn("is_candidate", model_key == candidate_key), versions
        )

    leaderboard, _ = run_concurrently(
        spark, save_leaderboards, save_metrics_and_histories
    )
    return decide_promotions(leaderboard, tolerance)


def metric_history(store: RunStore) -> DataFrame:
    """Return each analyzed model's overall metrics on its own test split, numbered in version order."""
    return overall_metrics_by_version(store.metrics.read())
