"""Stage 5: register approved models, set the latest as the default and update the baseline.

The registry is append-only and is written first. The default version and baselines are derived
from it, so rerunning the stage after a failure at any point makes all three consistent.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tabflow.execution import (
    collect_metadata,
    run_concurrently,
    create_local_table,
    materialize_metadata,
)
from tabflow.functions.versions import VERSION_COLUMNS, utc_now
from tabflow.operators.promotion import (
    OK,
    REGISTRATION_ORDER,
    latest_registrations_per_code_version,
    new_registrations,
)
from tabflow.plans.baselines import snapshot_validated_baselines
from tabflow.sources.models import SavedModel, load_models, to_bundles
from tabflow.sources.store import CALL_SCHEMA, RUN_KEYS, RunStore

_EXPORT_KEY = [*VERSION_COLUMNS, "trial_id"]


def deploy(store: RunStore, calls: DataFrame) -> None:
    """Apply deployment calls ordered by ``called_at``, then ``call_id``.

    A call registers its versions and trial if its ``deployment_flag`` is exactly OK and the
    version name is new. Any other call is a no-op, so calls are idempotent. A late-arriving call never
    modifies an existing entry, but it still updates the default and baseline if its version name is new.
    """
    # Locally created calls are few, so use a single partition to avoid a shuffle.
    calls = calls.coalesce(1) if calls.isLocal() else calls
    existing_df = store.registry.read()
    latest_entry = (
        _get_latest_registration(existing_df).first()
        if store.registry.exists()
        else None
    )
    run_no = (latest_entry.run_no or 0) + 1 if latest_entry else 1
    store.registry.append(
        new_registrations(calls, existing_df).withColumn("run_no", F.lit(run_no))
    )
    registry = store.registry.read()
    run_concurrently(
        store.spark,
        lambda: store.default_version.replace(_get_latest_registration(registry)),
        lambda: _update_baselines(store, registry),
    )


def _get_latest_registration(registry: DataFrame) -> DataFrame:
    return registry.orderBy(*map(F.desc, REGISTRATION_ORDER)).limit(1)


def _update_baselines(store: RunStore, registry: DataFrame) -> None:
    new_baselines = latest_registrations_per_code_version(registry).join(
        store.baselines.read(), "version_name", "left_anti"
    )
    if store.profiles.schemas.exists():
        new_baselines = materialize_metadata(new_baselines, "new baselines")
        runs = [
            tuple(run)
            for run in new_baselines.select(*RUN_KEYS).collect()
            if store.profiles.schemas.exists(*run)
        ]
        snapshot_validated_baselines(
            store, [run for run in runs if _differs_from_snapshot(store, run)]
        )
    store.baselines.append(new_baselines)


def _differs_from_snapshot(store: RunStore, run: tuple[str, str]) -> bool:
    """Return whether validation saved a profile for ``run`` that has not been snapshotted yet."""
    tables = {"saved": store.profiles.schemas, "frozen": store.frozen.schemas}
    filters = dict(zip(RUN_KEYS, run))
    saved_df, snapshot_df = (
        table.read(**filters).select(F.lit(side), "inferred_at")
        for side, table in tables.items()
    )
    timestamps = dict(collect_metadata(saved_df.union(snapshot_df), "schema features"))
    return "saved" in timestamps and timestamps["saved"] != timestamps.get("frozen")


def registry_state(store: RunStore) -> DataFrame:
    """Return the registry with ``is_default`` and ``is_baseline`` flags derived from the stored pointers."""
    default = store.default_version.read().selectExpr(
        "version_name", "true AS is_default"
    )
    baselines = latest_registrations_per_code_version(store.baselines.read())
    return (
        store.registry.read()
        .drop("run_no")
        .join(default, "version_name", "left")
        .join(
            baselines.selectExpr("version_name", "true AS is_baseline"),
            "version_name",
            "left",
        )
        .fillna(False, ["is_default", "is_baseline"])
    )


def default_registration(store: RunStore) -> Row | None:
    """Return the default model's registry entry, or None before the first deployment."""
    return _get_latest_registration(store.registry.read()).first()


def default_model(store: RunStore) -> SavedModel | None:
    """Load the default model with the id and timestamp of its deployment call."""
    entry = default_registration(store)
    if entry is None:
        return None
    models = load_models(
        store.exports.read(**{name: entry[name] for name in _EXPORT_KEY})
    )
    if not models:
        raise FileNotFoundError(
            f"{store.root} does not hold its default model {entry.version_name}."
        )
    return replace(models[0], model_id=entry.call_id, deployed_at=entry.called_at)


def registered_bundles(store: RunStore) -> DataFrame:
    """Return each registered model's bundle with the id and timestamp of its deployment call."""
    calls = store.registry.read().selectExpr(
        *_EXPORT_KEY, "call_id AS model_id", "called_at AS deployed_at"
    )
    return store.exports.read().drop("model_id", "deployed_at").join(calls, _EXPORT_KEY)


def next_deployment_call(store: RunStore) -> tuple[int, datetime]:
    """Return a call id and timestamp greater than any in the registry, even under clock skew."""
    if not store.registry.exists():
        return 1, utc_now()
    last_id, last_time = (
        store.registry.read().selectExpr("max(call_id)", "max(called_at)").first()
    )
    if last_id is None:
        return 1, utc_now()
    return last_id + 1, max(utc_now(), last_time + timedelta(microseconds=1))


def deploy_decisions(store: RunStore, decisions: DataFrame) -> None:
    """Deploy decisions (versions, trial id and flag) as calls at the current time, oldest model first."""
    rows = collect_metadata(decisions, "decisions")
    if not any(row.deployment_flag == OK for row in rows):
        return
    first_id, called_at = next_deployment_call(store)
    rows.sort(key=lambda row: (row.data_version, row.model_version, row.code_version))
    calls = (
        row.asDict() | {"call_id": call_id, "called_at": called_at}
        for call_id, row in enumerate(rows, first_id)
    )
    deploy(store, create_local_table(store.spark, calls, CALL_SCHEMA))


def import_models(store: RunStore, models: Sequence[SavedModel]) -> None:
    """Import externally trained models as exports and as baseline models for future candidates.
    Previously deployed models are also registered, in deployment order.
    """
    bundles = to_bundles(store.spark, models)
    calls = bundles.filter("deployed_at IS NOT NULL").selectExpr(
        *_EXPORT_KEY,
        "model_id AS call_id",
        "deployed_at AS called_at",
        f"'{OK}' AS deployment_flag",
    )
    run_concurrently(
        store.spark,
        lambda: store.exports.replace(bundles),
        lambda: store.analyzed_models.replace(bundles),
        lambda: deploy(store, calls),
    )
