"""Schema inference and data validation for the deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.execution import (
    run_concurrently,
    collect_distinct_values,
    materialize,
    new_scratch_path,
)
from tabflow.functions.versions import version_stamp
from tabflow.operators import schema
from tabflow.operators.profile import (
    PRESENCE_MEASURES,
    STRUCTURE_MEASURES,
    Profile,
    feature_stats,
    length_counts,
    profile,
    value_counts,
)
from tabflow.operators.validation import Validator
from tabflow.plans.baselines import infer_baseline_schema, restore_baselines
from tabflow.plans.validation import save_profiles, validate
from tabflow.queries.rentals import (
    CODE_VERSION,
    DELIVERY_FILE_KEY,
    DELIVERY_KEY,
    LIST_COLUMNS,
    NUMERIC_COLUMNS,
    RENTALS,
    TEXT_COLUMNS,
    load_rules_validator,
    examples,
    filter_first_delivery,
    create_run_store,
    serving_requests,
    saved_models,
    table,
    train_examples,
)
from tabflow.sources.versioned import VersionedTable
from tabflow.spec import ENVIRONMENTS, SERVING, TRAIN


def validate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all deliveries, using the first as a fixed baseline, and return the anomalies."""
    anomalies_df = validate(
        create_run_store(spark),
        examples(spark, data_dir),
        CODE_VERSION,
        RENTALS,
        report=False,
    )
    return anomalies_df.select("data_version", "feature", "code", "observed")


def validate_list_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivery of list-valued records against the first, including list lengths."""
    records_df = table(spark, data_dir, "feature_lists")
    observed = profile(
        records_df, LIST_COLUMNS, DELIVERY_KEY, STRUCTURE_MEASURES
    ).materialized()
    baseline = Profile(
        *(
            filter_first_delivery(df).drop(*DELIVERY_KEY)
            for df in (observed.stats, observed.values)
        )
    )
    anomalies_df = Validator(infer_baseline_schema(baseline, RENTALS)).anomalies(
        observed, baseline_values=baseline.values
    )
    return anomalies_df.select("data_version", "feature", "code", "observed")


def statistics_store_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored category counts after re-profiling the latest delivery on its training split.

    The second run overwrites only that version's partition and leaves all other files untouched.
    """
    schema_ddl = "data_version string, feature string, value string, value_count bigint, run_no int"
    counts_table = VersionedTable(
        spark, new_scratch_path(spark, "statistics"), "counts", schema_ddl, DELIVERY_KEY
    )

    def count_categories(df: DataFrame, run_no: int) -> DataFrame:
        counts_df = value_counts(df, RENTALS.categorical, DELIVERY_KEY).filter(
            "value IS NOT NULL"
        )
        return counts_df.withColumn("run_no", F.lit(run_no))

    examples_df = examples(spark, data_dir)
    counts_table.replace(count_categories(examples_df, 1))
    latest_version = examples_df.agg(F.max("data_version")).first()[0]
    if latest_version is not None:
        rerun_df = examples_df.filter(
            (F.col("data_version") == latest_version) & (F.col("split") == TRAIN)
        )
        counts_table.replace(count_categories(rerun_df, 2), [(latest_version,)])
    return counts_table.read()


def infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type, presence and domain of every column from each delivery's training split."""
    observed = profile(
        train_examples(spark, data_dir),
        RENTALS.columns,
        DELIVERY_KEY,
        STRUCTURE_MEASURES,
    )
    schema_df = schema.with_environment_flags(
        schema.infer_schema(observed, RENTALS.not_in_serving)
    )
    output_cols = [
        "column_no",
        "value_type",
        "min_fraction",
        "domain_values",
        "in_training",
        "in_serving",
    ]
    return schema_df.select(*DELIVERY_KEY, "feature", *output_cols)


def customize_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Override each delivery's inferred schema field by field with the user-defined rules."""
    observed = profile(
        train_examples(spark, data_dir),
        RENTALS.columns,
        DELIVERY_KEY,
        STRUCTURE_MEASURES,
    )
    rules_df = table(spark, data_dir, "schema_rules")
    schema_df = schema.override_schema(schema.infer_schema(observed), rules_df)
    return schema.with_environment_flags(schema_df).drop(
        "column_no", "skew_threshold", "not_in_environment", "in_training"
    )


def schema_feature_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a readable schema for each delivery of list-valued records, with the declared numeric bounds."""
    observed = profile(
        table(spark, data_dir, "feature_lists"),
        LIST_COLUMNS,
        DELIVERY_KEY,
        STRUCTURE_MEASURES,
    )
    bounds_df = table(spark, data_dir, "schema_rules").select(
        "feature", "domain_min", "domain_max"
    )
    return schema.feature_report(
        schema.override_schema(schema.infer_schema(observed), bounds_df), DELIVERY_KEY
    )


def schema_domain_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value domains inferred from each delivery's training split, as readable lists."""
    counts_df = value_counts(
        train_examples(spark, data_dir), TEXT_COLUMNS, DELIVERY_KEY
    )
    return schema.domain_report(
        schema.infer_domains(counts_df, DELIVERY_KEY), DELIVERY_KEY
    )


def check_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns whose non-null fraction is below the required minimum, per delivered file."""
    stats_df = feature_stats(
        examples(spark, data_dir), RENTALS.columns, DELIVERY_FILE_KEY, PRESENCE_MEASURES
    )
    return load_rules_validator(spark, data_dir).check_presence(
        stats_df, DELIVERY_FILE_KEY
    )


def check_valency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find features whose list lengths are outside the allowed range, per delivery."""
    lengths_df = length_counts(
        table(spark, data_dir, "feature_lists"), LIST_COLUMNS, DELIVERY_KEY
    )
    return load_rules_validator(spark, data_dir).check_valency(lengths_df, DELIVERY_KEY)


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-domain string values and their frequency in each delivery."""
    validator = load_rules_validator(spark, data_dir)
    domain_cols = [
        name
        for name in validator.features_with("domain_values")
        if name in TEXT_COLUMNS
    ]
    counts_df = materialize(
        value_counts(examples(spark, data_dir), domain_cols, DELIVERY_KEY)
    )
    return validator.check_domain(counts_df, DELIVERY_KEY)


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count numeric values outside their declared bounds, including invalid labels, per delivery."""
    validator = load_rules_validator(spark, data_dir)
    return validator.check_range(
        examples(spark, data_dir), NUMERIC_COLUMNS, DELIVERY_KEY
    )


def validate_serving_environment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the serving requests against the first delivery's schema, once per environment.

    The missing label is an anomaly in TRAINING but expected in SERVING.
    """
    baseline_df = filter_first_delivery(train_examples(spark, data_dir))
    schema_df = schema.infer_schema(
        profile(baseline_df, RENTALS.columns, (), STRUCTURE_MEASURES),
        RENTALS.not_in_serving,
    )
    serving_profile = profile(
        serving_requests(spark, data_dir),
        RENTALS.serving_columns,
        (),
        STRUCTURE_MEASURES,
    )
    validator, serving_profile = run_concurrently(
        spark, lambda: Validator(schema_df), serving_profile.materialized
    )
    anomalies_df = validator.anomalies(serving_profile, ENVIRONMENTS).filter(
        "code <> 'unexpected_column'"
    )
    return anomalies_df.select("environment", "feature", "code", "row_count")


def validate_serving_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check serving requests for schema anomalies and skew against the stored baseline active at request time."""
    store = create_run_store(spark)
    train_df = train_examples(spark, data_dir)
    data_versions = collect_distinct_values(train_df, "data_version")
    save_profiles(
        store, train_df, CODE_VERSION, RENTALS, data_versions, distributions=False
    )
    restore_baselines(store, CODE_VERSION, data_versions, saved_models(spark, data_dir))
    requests_df = serving_requests(spark, data_dir)
    anomalies_df = validate(
        store,
        requests_df,
        CODE_VERSION,
        RENTALS,
        version_stamp(),
        environment=SERVING,
        time="requested_at",
    )
    return anomalies_df.select("baseline_version", "feature", "code", "observed")


def run_distribution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the histograms, medians and top values in each validation run's saved report, with the baseline's."""
    store = create_run_store(spark)
    validate(store, examples(spark, data_dir), CODE_VERSION, RENTALS)
    return (
        store.reports["distributions"]
        .read(kind=["histogram", "median", "top_value"])
        .drop("code_version")
    )
