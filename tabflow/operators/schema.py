"""Feature schemas: the constraints on each feature, in addition to its type.

A schema is a table with one row per feature and the columns in ``RULE_FIELDS``. A null field
imposes no constraint, and bounds are inclusive.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tabflow.execution import collect_metadata, materialize, materialize_metadata
from tabflow.functions.categories import single_quoted
from tabflow.operators.joins import null_safe_join
from tabflow.operators.ordering import top_n_per_group
from tabflow.operators.profile import FLOAT, INT, STRING, Profile
from tabflow.spec import ENVIRONMENTS, SERVING

RULE_FIELDS = {
    "value_type": "string",
    "min_fraction": "double",
    "min_len": "bigint",
    "max_len": "bigint",
    "domain_values": "array<string>",
    "domain_min": "double",
    "domain_max": "double",
    "drift_threshold": "double",
    "skew_threshold": "double",
    "not_in_environment": "array<string>",
}

SPARK_TYPES = {INT: LongType(), FLOAT: DoubleType(), STRING: StringType()}

# String features above this cardinality are treated as free text rather than categorical.
MAX_DOMAIN_SIZE = 100


def infer_schema(
    profile: Profile,
    not_in_serving: Sequence[str] = (),
    drift_thresholds: Mapping[str, float] | None = None,
    skew_thresholds: Mapping[str, float] | None = None,
) -> DataFrame:
    """Infer a schema for each profiled dataset, skipping empty datasets.

    A feature is required if it is never missing. Numeric bounds are never inferred, because the next
    dataset would nearly always exceed them. Domains are inferred unless the statistics already include them.
    """
    keys = [*profile.by, "feature"]
    feature_col = F.col("feature")
    null_double = F.lit(None).cast("double")

    def lookup_threshold(thresholds: Mapping[str, float] | None) -> Column:
        return F.coalesce(
            *(
                F.when(feature_col == name, threshold)
                for name, threshold in (thresholds or {}).items()
            ),
            null_double,
        )

    stats_df = profile.stats.filter("num_rows > 0")
    if "domain_values" not in stats_df.columns:
        stats_df = null_safe_join(
            stats_df, infer_domains(profile.values, profile.by), keys, "left"
        )
    return stats_df.withColumns(
        {
            "min_fraction": F.expr("IF(num_missing = 0, 1D, 0D)"),
            "domain_min": null_double,
            "domain_max": null_double,
            "drift_threshold": lookup_threshold(drift_thresholds),
            "skew_threshold": lookup_threshold(skew_thresholds),
            "not_in_environment": F.when(
                feature_col.isin(*not_in_serving), F.array(F.lit(SERVING))
            ),
        }
    ).select(*keys, "column_no", *RULE_FIELDS)


def infer_domains(
    counts_df: DataFrame, by: Sequence[str] = (), max_size: int = MAX_DOMAIN_SIZE
) -> DataFrame:
    """Infer sorted ``domain_values`` from value counts for features with 1 to ``max_size`` distinct values.

    At most ``max_size + 1`` values are collected per feature, which is enough to rule out a domain.
    """
    keys = [*by, "feature"]
    values_df = top_n_per_group(
        counts_df.filter("value IS NOT NULL"), max_size + 1, keys, ["value"], "_number"
    )
    domains_df = values_df.groupBy(*keys).agg(
        F.expr("sort_array(collect_list(value)) AS domain_values")
    )
    return domains_df.filter(f"size(domain_values) <= {max_size}")


def summarize_profile(profile: Profile) -> Profile:
    """Materialize the profile and collect its statistics, adding ``num_unique`` and ``domain_values``.

    A schema can then be inferred from the small statistics table alone.
    """
    values_df = materialize(profile.values)
    keys = [*profile.by, "feature"]
    stats_df = (
        profile.stats.select(*keys, F.struct("*").alias("stats"))
        .unionByName(
            values_df.selectExpr(*keys, "IF(value IS NULL, 0, 1) AS is_value"),
            allowMissingColumns=True,
        )
        .unionByName(infer_domains(values_df, profile.by), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.sum("is_value").alias("num_unique"),
            *(F.max(name).alias(name) for name in ("stats", "domain_values")),
        )
        .select("stats.*", "num_unique", "domain_values")
    )
    return Profile(
        materialize_metadata(stats_df, "feature statistics"), values_df, profile.by
    )


def override_schema(schema_df: DataFrame, overrides_df: DataFrame) -> DataFrame:
    """Apply per-feature overrides to ``schema_df``. A null override leaves the field unchanged."""
    override_fields = [name for name in RULE_FIELDS if name in overrides_df.columns]
    override_structs_df = overrides_df.select(
        "feature", F.struct(*override_fields).alias("_given")
    )
    joined_df = schema_df.join(
        F.broadcast(materialize_metadata(override_structs_df, "schema overrides")),
        "feature",
        "left",
    )
    return (
        joined_df.withColumns(
            {
                name: F.expr(f"coalesce(_given.{name}, {name})")
                for name in override_fields
            }
        )
        .withColumn("domain_values", F.sort_array(F.array_distinct("domain_values")))
        .select(*schema_df.columns)
    )


def with_environment_flags(schema_df: DataFrame) -> DataFrame:
    """Add ``in_training`` and ``in_serving`` flags for whether each environment expects the feature."""
    flags = [
        f"array_contains(not_in_environment, '{environment}') IS NOT TRUE AS in_{environment.lower()}"
        for environment in ENVIRONMENTS
    ]
    return schema_df.selectExpr("*", *flags)


def to_struct_type(schema_df: DataFrame) -> StructType:
    """Build the Spark schema for reading one dataset's scalar features, in ``column_no`` order."""
    rows = sorted(
        collect_metadata(
            schema_df.select("column_no", "feature", "value_type"), "features"
        )
    )
    return StructType(
        [StructField(row.feature, SPARK_TYPES[row.value_type]) for row in rows]
    )


def feature_report(schema_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Format each feature's name, type, presence, valency and domain for display.

    String features without a domain are shown as BYTES. Ranges are formatted like ``[0,3]`` or ``(-inf,5]``.
    """

    def format_bound_sql(bound_col: str, template: str, unbounded_text: str) -> str:
        int_sql = (
            f"format_string('{template.format('%.0f')}', {bound_col} - {bound_col} % 1)"
        )
        float_sql = f"format_string('{template.format('%f')}', {bound_col})"
        return f"IF({bound_col} IS NULL, '{unbounded_text}', IF(value_type = '{INT}', {int_sql}, {float_sql}))"

    features_df = schema_df.withColumn("feature_name", single_quoted(F.col("feature")))
    return features_df.selectExpr(
        *by,
        "feature_name",
        f"IF(value_type = '{STRING}' AND domain_values IS NULL, 'BYTES', value_type) AS value_type",
        """CASE WHEN min_fraction IS NULL THEN ''
                WHEN min_fraction = 1 THEN 'required'
                ELSE 'optional' END AS presence""",
        """CASE WHEN min_len IS NULL AND max_len IS NULL THEN ''
                WHEN min_len = 1 AND max_len = 1 THEN 'single'
                ELSE concat('[', coalesce(min_len, 0), ',', coalesce(max_len || ']', 'inf)'))
           END AS valency""",
        f"""CASE WHEN value_type = '{STRING}' THEN IF(domain_values IS NULL, '-', feature_name)
                 WHEN domain_min IS NULL AND domain_max IS NULL THEN '-'
                 ELSE concat({format_bound_sql("domain_min", "[{}", "(-inf")}, ',',
                             {format_bound_sql("domain_max", "{}]", "inf)")})
            END AS domain""",
    )


def domain_report(schema_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Format each string domain as a comma-separated list of quoted values."""
    formatted_values = F.array_join(F.transform("domain_values", single_quoted), ", ")
    return schema_df.filter("domain_values IS NOT NULL").select(
        *by,
        single_quoted(F.col("feature")).alias("domain"),
        formatted_values.alias("domain_values"),
    )
