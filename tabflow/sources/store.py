"""The run store: tables for the artifacts and metadata produced by each stage of a training run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from tabflow.functions.versions import VERSION_COLUMNS
from tabflow.sources.csv_files import CSV_OPTIONS
from tabflow.sources.models import BUNDLE_SCHEMA, MODEL_IDENTITY_SCHEMA
from tabflow.sources.versioned import VersionedTable, code_folder

RUN_KEYS = ("code_version", "data_version")
COMPARISON_KEYS = ("code_version", "candidate_data_version", "candidate_model_version")

RUN_SCHEMA = "code_version string, data_version string"
_CANDIDATE_SCHEMA = "candidate_data_version string, candidate_model_version string"
_METRICS_SCHEMA = """slicing string, slice string, example_count bigint, label_mean double,
    prediction_mean double, average_loss double, rmse double, mae double"""

_STATISTICS_SCHEMA = f"""{RUN_SCHEMA}, feature string, column_no int, value_type string, num_rows bigint,
    num_present bigint, num_missing bigint, num_elements bigint, min_len bigint, max_len bigint,
    num_finite bigint, num_nan bigint, num_infinite bigint, num_zeros bigint,
    mean double, std double, min double, max double, num_unique bigint"""
_VALUE_COUNTS_SCHEMA = f"{RUN_SCHEMA}, feature string, value string, value_count bigint"
_DISTRIBUTION_SCHEMA = """feature string, kind string, position int, value string, low double, high double,
    value_count bigint"""
_FEATURE_CONSTRAINTS_SCHEMA = f"""{RUN_SCHEMA}, feature string, column_no int, value_type string, min_fraction double,
    min_len bigint, max_len bigint, domain_values array<string>, domain_min double,
    domain_max double, drift_threshold double, skew_threshold double, not_in_environment array<string>,
    inferred_at timestamp"""

ANOMALY_SCHEMA = """environment string, feature string, code string, short_description string,
    description string, observed double, row_count bigint"""
CALL_SCHEMA = f"""call_id bigint, called_at timestamp_ntz, {RUN_SCHEMA}, model_version string,
    trial_id bigint, deployment_flag string"""
COMPARED_MODEL_SCHEMA = (
    f"{MODEL_IDENTITY_SCHEMA}, {_CANDIDATE_SCHEMA}, is_candidate boolean"
)

_RUN_ANOMALIES_SCHEMA = f"{RUN_SCHEMA}, baseline_version string, {ANOMALY_SCHEMA}"
_REPORT_SCHEMAS = {
    "schema": "feature_name string, value_type string, presence string, valency string, domain string",
    "domains": "domain string, domain_values string",
    "anomalies": "feature string, short_description string, description string",
    "distributions": f"side string, {_DISTRIBUTION_SCHEMA}",
}
_EVALUATIONS_SCHEMA = f"""{COMPARED_MODEL_SCHEMA}, slicing string, slice string, slice_parts array<string>, metric string,
    example_count bigint, value double, low double, high double"""
_PROGRESS_SCHEMA = f"""{RUN_SCHEMA}, model_version string, trial_id int, attempt int, settings string,
    checkpoint int, epoch double, val_rows bigint, constant_rmse double, rmse double, mae double,
    stopped_early boolean, state array<double>"""
_LEADERBOARDS_SCHEMA = f"{COMPARED_MODEL_SCHEMA}, eval_data_version string, example_count bigint, rmse double"
_REGISTRATIONS_SCHEMA = f"""version_name string, call_id bigint, called_at timestamp_ntz, {RUN_SCHEMA},
    model_version string, trial_id bigint, run_no bigint"""
_OUTCOMES_SCHEMA = f"""{CALL_SCHEMA}, train_rows bigint, test_rows bigint, constant_rmse double,
    rmse double, best_previous_rmse double"""


class ProfileTables:
    """Tables for the statistics, value counts, distributions and schema of each data version."""

    def __init__(self, spark: SparkSession, folder: str):
        self.statistics = VersionedTable(
            spark, folder, "statistics", _STATISTICS_SCHEMA, RUN_KEYS
        )
        self.value_counts = VersionedTable(
            spark, folder, "value_counts", _VALUE_COUNTS_SCHEMA, RUN_KEYS
        )
        self.distributions = VersionedTable(
            spark,
            folder,
            "distributions",
            f"{RUN_SCHEMA}, {_DISTRIBUTION_SCHEMA}",
            RUN_KEYS,
        )
        self.schemas = VersionedTable(
            spark, folder, "schemas", _FEATURE_CONSTRAINTS_SCHEMA, RUN_KEYS
        )


class RunStore:
    """The training run tables under ``root``. Only one application may write to them at a time.

    Attributes:
        profiles: The data profile computed during validation of each data version.
        frozen: Snapshots of the profiles used as current or past baselines.
        anomalies: Anomalies detected in each data version relative to its baseline.
        serving_anomalies: Anomalies detected in each delivery of serving data.
        reports: The validation report tables for each data version, keyed by title.
        progress: Each trial's state and validation error metrics at every checkpoint.
        exports: One model bundle per trial, referenced by the registry.
        analyzed_models: All analyzed candidate models, against which later candidates are compared.
        metrics: Each candidate's sliced metrics on its own test set.
        comparisons: Sliced metrics for a candidate and its comparison models on the candidate's test set.
        evaluations: Like ``comparisons``, with custom metrics and confidence intervals if requested.
        leaderboards: The overall error metrics from ``comparisons``, stored as CSV.
        histories: The overall ``metrics`` up to each candidate, in version order.
        registry: One row per deployed model, with the ``run_no`` of the run that registered it.
        default_version: The most recent registration.
        baselines: A log of the profile snapshots promoted to baseline.
        outcomes: The deployment decision for each delivery fully processed by ``retrain_deliveries``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root = root.rstrip("/")

        def make_table(
            name: str, schema: str, partition_by: Sequence[str] = ()
        ) -> VersionedTable:
            return VersionedTable(spark, root, name, schema, partition_by)

        self.profiles = ProfileTables(spark, f"{root}/profiles")
        self.frozen = ProfileTables(spark, f"{root}/frozen")
        self.anomalies = make_table("anomalies", _RUN_ANOMALIES_SCHEMA, RUN_KEYS)
        self.serving_anomalies = make_table(
            "serving_anomalies", _RUN_ANOMALIES_SCHEMA, RUN_KEYS
        )
        self.reports = {
            title: make_table(f"reports/{title}", f"{RUN_SCHEMA}, {schema}", RUN_KEYS)
            for title, schema in _REPORT_SCHEMAS.items()
        }
        self.progress = make_table(
            "progress", _PROGRESS_SCHEMA, ["code_version", "model_version"]
        )
        self.exports = make_table(
            "exports", BUNDLE_SCHEMA, [*VERSION_COLUMNS, "trial_id"]
        )
        self.analyzed_models = make_table(
            "analyzed_models", BUNDLE_SCHEMA, VERSION_COLUMNS
        )
        self.metrics = self.metrics_table("metrics")
        self.comparisons = make_table(
            "comparisons",
            f"{COMPARED_MODEL_SCHEMA}, {_METRICS_SCHEMA}",
            COMPARISON_KEYS,
        )
        self.evaluations = make_table(
            "evaluations", _EVALUATIONS_SCHEMA, COMPARISON_KEYS
        )
        self.leaderboards = VersionedTable(
            spark,
            root,
            "leaderboards",
            _LEADERBOARDS_SCHEMA,
            COMPARISON_KEYS,
            "csv",
            CSV_OPTIONS,
        )
        self.histories = make_table(
            "histories",
            f"{COMPARED_MODEL_SCHEMA}, version_no int, {_METRICS_SCHEMA}",
            COMPARISON_KEYS,
        )
        self.registry = make_table("registry", _REGISTRATIONS_SCHEMA)
        self.default_version = make_table("default_version", _REGISTRATIONS_SCHEMA)
        self.baselines = make_table("baselines", _REGISTRATIONS_SCHEMA)
        self.outcomes = make_table("outcomes", _OUTCOMES_SCHEMA, ["code_version"])

    def metrics_table(self, name: str) -> VersionedTable:
        """Return a table of sliced metrics with one partition per model."""
        return VersionedTable(
            self.spark,
            self.root,
            name,
            f"{MODEL_IDENTITY_SCHEMA}, {_METRICS_SCHEMA}",
            VERSION_COLUMNS,
        )

    def transform_folder(self, code_version: str) -> str:
        """Return the directory for a code version's fitted transforms and examples, whose schema varies by version."""
        return f"{self.root}/transformed/code_folder={code_folder(code_version)}"
