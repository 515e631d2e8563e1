"""Stage 1: profile each delivery, infer its schema and compare it with the frozen baseline."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.execution import (
    run_concurrently,
    collect_distinct_values,
    create_local_table,
    max_group_rows,
)
from tabflow.functions.columns import column, nested_literal
from tabflow.operators.csv_lines import file_anomalies
from tabflow.operators.distributions import describe_distributions
from tabflow.operators.profile import Profile, profile
from tabflow.operators.schema import override_schema, summarize_profile
from tabflow.operators.validation import Validator
from tabflow.plans.baselines import (
    BASELINE,
    baseline_as_of,
    baseline_timeline,
    ensure_baseline,
    infer_baseline_schema,
    read_baseline_snapshots,
)
from tabflow.plans.deliveries import read_new_deliveries
from tabflow.plans.reports import save_validation_reports
from tabflow.sources.csv_files import Source
from tabflow.sources.store import RUN_KEYS, RunStore
from tabflow.sources.versioned import VersionedTable
from tabflow.spec import ENVIRONMENTS, SERVING, TRAIN, TRAINING, FeatureSpec

# Maps generic anomaly codes to the codes used in upload reports.
_UPLOAD_CODES = {
    "not_in_environment": "unexpected_column",
    "missing_values": "low_presence",
}


class AnomalyError(ValueError):
    """Raised when validation finds anomalies and ``fail_on_anomalies`` is set."""


@dataclass(frozen=True)
class ProfiledDeliveries:
    """Full profiles for a set of deliveries, retained so that validation does not reread the data.

    Attributes:
        given: All requested data versions, including those without training rows.
        versions: The data versions that have training rows, sorted.
        most_categories: The largest total cardinality of the categorical features in any one delivery.
    """

    code_version: str
    given: Sequence[str]
    versions: Sequence[str]
    observed: Profile
    most_categories: int

    @property
    def runs(self) -> list[tuple[str, str]]:
        return [(self.code_version, version) for version in self.given]


def validate(
    store: RunStore,
    source: Source,
    code_version: str,
    spec: FeatureSpec,
    data_version: str | None = None,
    rules: DataFrame | None = None,
    fail_on_anomalies: bool = False,
    report: bool = True,
    environment: str = TRAINING,
    time: str | None = None,
) -> DataFrame:
    """Validate each delivery in ``source`` and return the saved anomalies.

    For TRAINING data, validate the train split, or all rows if there is no ``split`` column. If the code
    version has no baseline yet, the earliest delivery becomes the baseline. ``report`` also saves histograms,
    medians and top values with the statistics, alongside the baseline's; no check depends on them. All
    existing output for these deliveries is overwritten, even if they no longer have training rows.

    SERVING data is only compared with a stored baseline: the current one, or the one active at each row's
    ``time``. It never becomes a baseline. Its anomalies go to a separate table; without a baseline there are none.

    User-defined ``rules`` override the baseline schema field by field.

    Raises:
        AnomalyError: If ``fail_on_anomalies`` is set and anomalies are found. They are saved first.
    """
    if environment not in ENVIRONMENTS:
        raise ValueError(f"The environment must be one of {ENVIRONMENTS}.")
    df = read_new_deliveries(store, source, code_version, spec, data_version)
    data_versions = (
        [data_version] if data_version else collect_distinct_values(df, "data_version")
    )
    if environment == SERVING:
        anomalies_df = _validate_serving_data(
            store, df, code_version, spec, data_versions, rules, time
        )
    else:
        profiled = save_profiles(store, df, code_version, spec, data_versions, report)
        baseline = (
            ensure_baseline(store, code_version, profiled.versions[0])
            if profiled.versions
            else None
        )
        anomalies_df = save_anomalies(
            store, profiled, dict.fromkeys(profiled.versions, baseline), rules, report
        )
    return _raise_on_anomalies(anomalies_df) if fail_on_anomalies else anomalies_df


def save_profiles(
    store: RunStore,
    df: DataFrame,
    code_version: str,
    spec: FeatureSpec,
    data_versions: Sequence[str],
    distributions: bool = True,
) -> ProfiledDeliveries:
    """Save the statistics, schema and optional distributions for each of ``data_versions`` in ``df``.

    Value counts are stored only for categorical features, since later runs need them only for drift and
    skew checks. A key column can have as many distinct values as there are rows.
    """
    spark, tables = store.spark, store.profiles
    train_df = df.filter(F.col("split") == TRAIN) if "split" in df.columns else df
    train_df = train_df.select(
        F.lit(code_version).alias("code_version"),
        "data_version",
        *_data_columns(df, spec),
    )
    observed = summarize_profile(profile(train_df, by=RUN_KEYS))
    cardinalities = Counter()
    for version, feature, num_unique in observed.stats.select(
        "data_version", "feature", "num_unique"
    ).collect():
        cardinalities[version] += (
            (num_unique or 0) if feature in spec.categorical else 0
        )
    max_cardinality = max(cardinalities.values(), default=0)
    profiled = ProfiledDeliveries(
        code_version, data_versions, sorted(cardinalities), observed, max_cardinality
    )
    category_counts_df = observed.values.filter(
        F.col("feature").isin(*spec.categorical)
    )

    def save_distributions() -> None:
        if distributions:
            distributions_df = describe_distributions(train_df, observed).repartition(
                "data_version"
            )
            tables.distributions.replace(distributions_df, profiled.runs)
        else:
            tables.distributions.clear(profiled.runs)

    run_concurrently(
        spark,
        lambda: tables.statistics.replace(observed.stats, profiled.runs),
        lambda: tables.schemas.replace(
            infer_baseline_schema(observed, spec).coalesce(1), profiled.runs
        ),
        lambda: tables.value_counts.replace(category_counts_df, profiled.runs),
        save_distributions,
    )
    return profiled


def save_anomalies(
    store: RunStore,
    profiled: ProfiledDeliveries,
    baselines: Mapping[str, str],
    rules: DataFrame | None = None,
    report: bool = True,
) -> DataFrame:
    """Validate each profile and save its anomalies. ``baselines`` maps data versions to frozen baseline versions."""
    code_version = profiled.code_version
    baseline_versions = sorted(set(baselines.values()))
    baseline_col = F.try_element_at(
        nested_literal(baselines, "map<string, string>"), "data_version"
    )
    profile_dfs = profiled.observed.stats, profiled.observed.values
    # Baseline sizes are only known here if the baselines are among these deliveries.
    max_pairs = 2 * len(baselines) * profiled.most_categories
    known_small = set(baseline_versions) <= set(
        baselines
    ) and max_pairs <= max_group_rows(store.spark)
    stats_df, values_df = (
        df.withColumn("baseline_version", baseline_col) for df in profile_dfs
    )
    observed = Profile(stats_df, values_df, (*RUN_KEYS, "baseline_version"))
    store.anomalies.replace(
        _detect_anomalies(
            store,
            code_version,
            baseline_versions,
            observed,
            TRAINING,
            rules,
            known_small,
        ),
        profiled.runs,
    )
    if report:
        save_validation_reports(store, code_version, profiled.given, baselines)
    else:
        for table in store.reports.values():
            table.clear(profiled.runs)
    return store.anomalies.read(code_version=code_version, data_version=list(baselines))


def _validate_serving_data(
    store: RunStore,
    df: DataFrame,
    code_version: str,
    spec: FeatureSpec,
    data_versions: list[str],
    rules: DataFrame | None,
    time: str | None,
) -> DataFrame:
    table, timeline = store.serving_anomalies, baseline_timeline(store, code_version)
    anomalies_df = create_local_table(store.spark, [], table.schema)
    if timeline:
        timeline = timeline if time else timeline[-1:]
        baseline_col = (
            baseline_as_of(timeline, column(time))
            if time
            else F.lit(timeline[0].data_version)
        )
        keys = (
            F.lit(code_version).alias("code_version"),
            "data_version",
            baseline_col.alias("baseline_version"),
        )
        observed = profile(
            df.select(*keys, *_data_columns(df, spec)),
            by=(*RUN_KEYS, "baseline_version"),
        )
        baseline_versions = sorted({entry.data_version for entry in timeline})
        anomalies_df = _detect_anomalies(
            store,
            code_version,
            baseline_versions,
            observed.materialized(),
            SERVING,
            rules,
        )
    table.replace(anomalies_df, [(code_version, version) for version in data_versions])
    return table.read(code_version=code_version, data_version=data_versions)


def _detect_anomalies(
    store: RunStore,
    code_version: str,
    baseline_versions: list[str],
    observed: Profile,
    environment: str,
    rules: DataFrame | None,
    known_small: bool = False,
) -> DataFrame:
    schema_df, baseline_values_df = read_baseline_snapshots(
        store, code_version=code_version, data_version=baseline_versions
    )
    if rules is not None:
        schema_df = override_schema(schema_df, rules)
    return Validator(schema_df, on=BASELINE).anomalies(
        observed, [environment], baseline_values_df, known_small
    )


def _data_columns(df: DataFrame, spec: FeatureSpec) -> list:
    return [column(name) for name in spec.columns if name in df.columns]


def validate_uploads(
    lines_df: DataFrame,
    schema_df: DataFrame,
    folder: str,
    fail_on_anomalies: bool = False,
) -> DataFrame:
    """Validate the lines of CSV files against ``schema_df`` and save the report to ``folder``.

    Raises:
        AnomalyError: If ``fail_on_anomalies`` is set and anomalies are found. They are saved first.
    """
    anomalies_df = file_anomalies(lines_df, Validator(schema_df)).replace(
        _UPLOAD_CODES, subset="code"
    )
    report = VersionedTable(
        lines_df.sparkSession, folder, "upload_anomalies", anomalies_df.schema
    )
    report.replace(anomalies_df)
    return _raise_on_anomalies(report.read()) if fail_on_anomalies else report.read()


def _raise_on_anomalies(anomalies_df: DataFrame) -> DataFrame:
    if example := anomalies_df.first():
        count = anomalies_df.count()
        raise AnomalyError(
            f"{count} anomalies, such as in {example.feature!r}: {example.description}"
        )
    return anomalies_df
