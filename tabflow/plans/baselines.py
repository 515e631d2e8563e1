"""Baseline snapshots: the reference schema and statistics that new data is validated against.

A baseline is first copied to the snapshot tables, then activated by appending a single row to the
baseline log. This makes the update of its schema and statistics atomic.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial, reduce
from itertools import accumulate, product

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tabflow.execution import (
    collect_metadata,
    run_concurrently,
    collect_distinct_values,
    create_local_table,
)
from tabflow.functions.columns import nested_literal
from tabflow.operators.drift import category_distance, distance_exceeds
from tabflow.operators.profile import Profile, profile
from tabflow.operators.schema import infer_schema, summarize_profile
from tabflow.sources.models import SavedModel, get_deployment_history
from tabflow.sources.store import RUN_KEYS, RUN_SCHEMA, RunStore
from tabflow.spec import TRAIN, FeatureSpec

BASELINE = ["code_version", "baseline_version"]


def infer_baseline_schema(data_profile: Profile, spec: FeatureSpec) -> DataFrame:
    """Infer a schema with environments and drift and skew thresholds. Thresholds are stored
    in every saved schema, so they still apply when the baseline changes.
    """
    drift, skew = (
        dict.fromkeys(spec.categorical, limit)
        for limit in (spec.drift_threshold, spec.skew_threshold)
    )
    schema = infer_schema(data_profile, spec.not_in_serving, drift, skew)
    return schema.withColumn("inferred_at", F.current_timestamp())


def snapshot_baselines(
    store: RunStore,
    runs: Iterable[tuple[str, str]],
    data_profile: Profile,
    schema: DataFrame,
) -> None:
    """Write the profile of each (code version, data version) in ``runs`` to the snapshot tables.

    The schema is written last, so it serves as the snapshot's completion marker.
    """
    join_keys, runs = list(data_profile.by), set(runs)
    runs_df = F.broadcast(
        create_local_table(
            store.spark, (dict(zip(RUN_KEYS, run)) for run in runs), RUN_SCHEMA
        )
    )
    run_concurrently(
        store.spark,
        lambda: store.frozen.statistics.replace(
            data_profile.stats.join(runs_df, join_keys)
        ),
        lambda: store.frozen.value_counts.replace(
            data_profile.values.join(runs_df, join_keys), runs
        ),
    )
    store.frozen.schemas.replace(schema.join(runs_df, join_keys))


def snapshot_validated_baselines(
    store: RunStore, runs: Sequence[tuple[str, str]]
) -> None:
    """Like ``snapshot_baselines``, but copy profiles already saved by the validation stage."""

    def copy_table(name: str) -> None:
        source = getattr(store.profiles, name)
        target = getattr(store.frozen, name)
        if source.exists():
            target.replace(
                reduce(
                    DataFrame.union,
                    (source.read(**dict(zip(RUN_KEYS, run))) for run in runs),
                ),
                runs,
            )

    if runs:
        run_concurrently(
            store.spark,
            *(
                partial(copy_table, name)
                for name in ("statistics", "value_counts", "distributions")
            ),
        )
        copy_table("schemas")


def read_baseline_snapshots(store: RunStore, **versions) -> tuple[DataFrame, DataFrame]:
    """Read the schema and value count snapshots, keyed by ``BASELINE``."""
    tables = store.frozen.schemas, store.frozen.value_counts
    return tuple(
        t.read(**versions).withColumnRenamed("data_version", "baseline_version")
        for t in tables
    )


def baseline_timeline(store: RunStore, code_version: str) -> list[Row]:
    """Return the code version's snapshotted baselines in activation order. ``called_at`` is the activation time."""
    if not (store.baselines.exists() and store.frozen.schemas.exists(code_version)):
        return []
    snapshots = store.frozen.schemas.read(code_version=code_version)
    entries = store.baselines.read(code_version=code_version).join(
        snapshots, list(RUN_KEYS), "left_semi"
    )
    rows = collect_metadata(entries, "baselines")
    return sorted(
        rows,
        key=lambda row: (
            row.run_no or 0,
            row.called_at or datetime.min,
            row.call_id or 0,
        ),
    )


def get_active_baseline(store: RunStore, code_version: str) -> str | None:
    """Return the active baseline's data version, or None if the code version has no baseline snapshot."""
    timeline = baseline_timeline(store, code_version)
    return timeline[-1].data_version if timeline else None


def baseline_as_of(timeline: Sequence[Row], timestamp: Column) -> Column:
    """Look up the baseline active at ``timestamp`` without a join, using the first if none was active yet."""
    # Use a running maximum, since a late-arriving entry cannot take effect before the one it replaced.
    change_times = [
        ts.isoformat()
        for ts in accumulate(
            (entry.called_at or datetime.min for entry in timeline[1:]), max
        )
    ]
    past_changes = F.filter(
        nested_literal(change_times, "array<string>").cast("array<timestamp_ntz>"),
        lambda ts: ts <= timestamp,
    )
    return F.get(
        nested_literal([entry.data_version for entry in timeline], "array<string>"),
        F.size(past_changes),
    )


def restore_baselines(
    store: RunStore,
    code_version: str,
    data_versions: Sequence[str],
    models: Sequence[SavedModel],
) -> None:
    """Snapshot and log the validated ``data_versions`` that became baselines when ``models`` were deployed."""
    log = _build_baseline_log(
        [code_version],
        data_versions,
        [replace(model, code_version=code_version) for model in models],
    )
    snapshot_validated_baselines(
        store, sorted({(code_version, entry["data_version"]) for entry in log})
    )
    _append_baseline_log(store, log)


def ensure_baseline(store: RunStore, code_version: str, data_version: str) -> str:
    """Return the active baseline. If there is none, snapshot and activate ``data_version`` first."""
    baseline = get_active_baseline(store, code_version)
    if baseline is None:
        baseline = data_version
        snapshot_validated_baselines(store, [(code_version, baseline)])
        entry = {"code_version": code_version, "data_version": baseline}
        store.baselines.append(
            create_local_table(store.spark, [entry], store.baselines.schema)
        )
    return baseline


def backfill_drift_checks(
    store: RunStore, df: DataFrame, models: Sequence[SavedModel], spec: FeatureSpec
) -> DataFrame:
    """Rebuild baselines from the deployment history and check each delivery for drift.

    For each code version, a delivery's baseline is the data version of the most recently deployed
    model trained on an earlier delivery, falling back to the first delivery.
    """
    data_profile = summarize_profile(
        profile(df.filter(F.col("split") == TRAIN), spec.columns, ["data_version"])
    )
    schema = infer_baseline_schema(data_profile, spec)
    data_versions = collect_distinct_values(schema, "data_version")

    category_counts = data_profile.values.filter(
        F.col("feature").isin(*spec.categorical)
    )
    log = _build_baseline_log(
        sorted({model.code_version for model in models}), data_versions, models
    )
    runs = [(entry["code_version"], entry["data_version"]) for entry in log]
    snapshot_baselines(
        store, runs, replace(data_profile, values=category_counts), schema
    )
    _append_baseline_log(store, log)

    version_pairs = create_local_table(
        store.spark,
        _resolve_active_baselines(log, data_versions),
        f"{RUN_SCHEMA}, baseline_version string",
    )
    new_counts = category_counts.join(F.broadcast(version_pairs), "data_version")
    group_keys = [*RUN_KEYS, "baseline_version"]
    baseline_schema, baseline_counts = read_baseline_snapshots(store)
    return (
        category_distance(new_counts, baseline_counts, by=group_keys, on=BASELINE)
        .join(baseline_schema, [*BASELINE, "feature"])
        .withColumn("drifted", distance_exceeds(F.col("drift_threshold")))
        .select(*RUN_KEYS, "feature", "baseline_version", "distance", "drifted")
    )


def _append_baseline_log(store: RunStore, log: Sequence[dict]) -> None:
    entries = create_local_table(store.spark, log, store.baselines.schema)
    store.baselines.append(entries.subtract(store.baselines.read()))


def _build_baseline_log(
    code_versions: Sequence[str],
    data_versions: Sequence[str],
    models: Sequence[SavedModel],
) -> list[dict]:
    """Seed each code version's log with the first data version, then add an entry per deployment."""
    log = [
        dict(zip(RUN_KEYS, (code, first)))
        for code in code_versions
        for first in data_versions[:1]
    ]
    for model in get_deployment_history(models):
        if model.data_version in data_versions:
            call = {
                "version_name": model.name,
                "call_id": model.model_id,
                "called_at": model.deployed_at,
            }
            log.append(model.identity() | call)
    return log


def _resolve_active_baselines(
    log: Sequence[dict], data_versions: Sequence[str]
) -> list[dict]:
    """Resolve each (code version, data version) to the last ``log`` entry with an earlier data version."""
    baselines = {}
    for entry, data_version in product(log, data_versions):
        run = entry["code_version"], data_version
        if run not in baselines or entry["data_version"] < data_version:
            baselines[run] = entry["data_version"]
    return [
        dict(zip(RUN_KEYS, run), baseline_version=baseline)
        for run, baseline in baselines.items()
    ]
