"""Schema validation for datasets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.execution import collect_metadata, create_local_table
from tabflow.functions.columns import double_literal, finite_sql, nested_literal, quoted
from tabflow.operators.drift import category_distance
from tabflow.operators.joins import null_safe_join, lookup_join
from tabflow.operators.profile import (
    FLOAT,
    INT,
    STRING,
    Profile,
    aggregate_per_feature,
    value_totals,
)
from tabflow.operators.schema import RULE_FIELDS
from tabflow.spec import SERVING, TRAINING

_EXCLUDED = "array_contains(rule.not_in_environment, environment) IS TRUE"
_WRONG_TYPE = f"""(value_type <> rule.value_type
    AND NOT (value_type = '{INT}' AND rule.value_type = '{FLOAT}')) IS TRUE"""
_LOW_PRESENCE = "try_divide(num_present, num_rows) < rule.min_fraction"
_OUTSIDE_DOMAIN = "NOT array_contains(rule.domain_values, value)"


@dataclass(frozen=True)
class _AnomalyCheck:
    """A check for one anomaly type, expressed as SQL over a feature's statistics and ``rule``."""

    code: str
    condition: str
    short_description: str
    description: str
    observed: str = "NULL"
    row_count: str = "NULL"

    def sql(self) -> str:
        return f"""IF({self.condition}, struct(
            '{self.code}' AS code,
            '{self.short_description}' AS short_description,
            format_string({self.description}) AS description,
            CAST({self.observed} AS DOUBLE) AS observed,
            CAST({self.row_count} AS BIGINT) AS row_count), NULL)"""


_COLUMN_ANOMALIES = (
    _AnomalyCheck(
        "missing_column",
        f"NOT has_column AND rule IS NOT NULL AND NOT ({_EXCLUDED})",
        "Column missing",
        "'%s data must have this feature, but there is no such column.', environment",
        row_count="num_rows",
    ),
    _AnomalyCheck(
        "unexpected_column",
        "has_column AND rule IS NULL",
        "Unknown column",
        "'The schema has no feature of this name.'",
        row_count="num_rows",
    ),
    _AnomalyCheck(
        "not_in_environment",
        f"has_column AND {_EXCLUDED}",
        "Column not allowed here",
        "'The schema excludes this feature from %s data.', environment",
        row_count="num_rows",
    ),
)

_VALUE_ANOMALIES = (
    _AnomalyCheck(
        "wrong_type",
        _WRONG_TYPE,
        "Wrong type",
        "'The values are %s, but the schema declares %s.', value_type, rule.value_type",
        row_count="num_present",
    ),
    _AnomalyCheck(
        "missing_values",
        _LOW_PRESENCE,
        "Too many missing values",
        "'%d of %d rows have a value; the least allowed share is %s.', "
        "num_present, num_rows, rule.min_fraction",
        observed="(num_rows - num_present) / num_rows",
        row_count="num_rows - num_present",
    ),
    _AnomalyCheck(
        "wrong_length",
        "min_len < rule.min_len OR max_len > rule.max_len",
        "Wrong number of values",
        "'Rows hold %d to %d values; the schema allows %d to %s.', "
        "min_len, max_len, coalesce(rule.min_len, 0), coalesce(string(rule.max_len), 'any number')",
    ),
    _AnomalyCheck(
        "unexpected_values",
        f"NOT ({_WRONG_TYPE}) AND rule.value_type = '{STRING}' AND num_unexpected > 0",
        "Unexpected values",
        "'%d of %d values are not among the %d allowed ones.', "
        "num_unexpected, num_values, size(rule.domain_values)",
        observed="num_unexpected / num_values",
        row_count="num_unexpected",
    ),
    _AnomalyCheck(
        "out_of_range",
        f"""NOT ({_WRONG_TYPE}) AND rule.value_type <> '{STRING}'
            AND (min < rule.domain_min OR max > rule.domain_max)""",
        "Values out of range",
        "'The values run from %s to %s; the schema allows %s to %s.', min, max, "
        "coalesce(string(rule.domain_min), '-inf'), coalesce(string(rule.domain_max), 'inf')",
        observed="IF(min < rule.domain_min, min, max)",
    ),
    _AnomalyCheck(
        "drift",
        f"environment = '{TRAINING}' AND distance > rule.drift_threshold",
        "Category shares have drifted",
        """'The share of "%s" differs from the baseline by %s; the threshold is %s.', """
        "top_value, distance, rule.drift_threshold",
        observed="distance",
    ),
    _AnomalyCheck(
        "skew",
        f"environment = '{SERVING}' AND distance > rule.skew_threshold",
        "Category shares differ from training",
        """'The share of "%s" differs from the training data by %s; the threshold is %s.', """
        "top_value, distance, rule.skew_threshold",
        observed="distance",
    ),
)

# Statistics that callers may omit. Checks that depend on a missing one report no anomalies.
_OPTIONAL_STATS_FIELDS = {
    "num_rows": "bigint",
    "min_len": "bigint",
    "max_len": "bigint",
    "num_values": "bigint",
    "num_unexpected": "bigint",
    "min": "double",
    "max": "double",
    "distance": "double",
    "top_value": "string",
}


def _add_missing_columns(df: DataFrame, fields: dict[str, str]) -> DataFrame:
    missing_cols = fields.keys() - set(df.columns)
    return df.selectExpr(
        "*",
        *(f"CAST(NULL AS {fields[name]}) AS {name}" for name in sorted(missing_cols)),
    )


class Validator:
    """Validates multiple datasets against a schema at once.

    All checks except ``check_range`` use statistics rather than raw rows. The schema has one row
    per feature and is size-checked before being broadcast.

    Args:
        schema: DataFrame with a ``feature`` column and any subset of the schema fields.
        on: Join keys that match each dataset to its schema, if ``schema`` contains several.
    """

    def __init__(self, schema: DataFrame, on: Sequence[str] = ()):
        self._on = list(on)
        rule = F.struct(*RULE_FIELDS).alias("rule")
        rules_df = _add_missing_columns(schema, RULE_FIELDS).select(
            *on, "feature", rule
        )
        self.rules = collect_metadata(rules_df, "schema features")
        rows = (row.asDict(True) for row in self.rules)
        self._table = create_local_table(schema.sparkSession, rows, rules_df.schema)

    def features_with(self, field: str) -> list[str]:
        """Return the features that have the given schema field set."""
        return sorted(
            {row.feature for row in self.rules if row.rule[field] is not None}
        )

    def with_rule(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join in the ``rule`` struct, which holds the schema fields for each row's ``feature``."""
        return df.join(F.broadcast(self._table), [*self._on, "feature"], how)

    def check_columns(self, datasets: DataFrame, by: Sequence[str]) -> DataFrame:
        """Find missing and unexpected features using each dataset's ``environment`` and column ``names``."""
        schema_features = nested_literal(
            sorted({row.feature for row in self.rules}), "array<string>"
        )
        columns_df = (
            _add_missing_columns(datasets, _OPTIONAL_STATS_FIELDS)
            .withColumn("_own", F.array_size(F.array_distinct("names")))
            .select(
                "*",
                F.posexplode(F.array_union("names", schema_features)).alias(
                    "_place", "feature"
                ),
            )
            .withColumn("has_column", F.expr("_place < _own"))
        )
        columns_with_rules = self.with_rule(columns_df, "left")
        return _detect_anomalies(columns_with_rules, _COLUMN_ANOMALIES, by)

    def check_types(self, stats: DataFrame) -> DataFrame:
        """Return rows of ``stats`` whose ``value_type`` differs from ``expected_type``. INT is valid for FLOAT."""
        mismatches = self.with_rule(stats).filter(_WRONG_TYPE)
        return mismatches.withColumn("expected_type", F.col("rule.value_type")).drop(
            "rule"
        )

    def check_presence(self, stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Find features whose ``fraction`` of non-missing rows is below the schema's minimum."""
        return (
            self.with_rule(stats)
            .filter(_LOW_PRESENCE)
            .selectExpr(
                *by,
                "feature",
                "num_rows",
                "num_present",
                "num_present / num_rows AS fraction",
                "rule.min_fraction",
            )
        )

    def check_valency(self, lengths: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Find features with lists that are too short or too long, given the output of ``length_counts``."""
        return (
            self.with_rule(lengths.filter("list_length IS NOT NULL"))
            .groupBy(*by, "feature")
            .agg(
                F.expr("sum(record_count) AS num_present"),
                F.expr(
                    "sum(IF(list_length < rule.min_len, record_count, 0)) AS num_short"
                ),
                F.expr(
                    "sum(IF(list_length > rule.max_len, record_count, 0)) AS num_long"
                ),
                F.expr("min(list_length) AS shortest"),
                F.expr("max(list_length) AS longest"),
            )
            .filter("num_short > 0 OR num_long > 0")
        )

    def check_domain(self, counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Return each out-of-domain value and its ``share``, given the output of ``value_counts``."""
        keys = [*by, "feature"]
        out_of_domain = self.with_rule(counts).filter(_OUTSIDE_DOMAIN)
        return lookup_join(out_of_domain, value_totals(counts, by), keys).selectExpr(
            *keys, "value", "value_count", "value_count / num_present AS share"
        )

    def check_range(
        self, df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
    ) -> DataFrame:
        """Count out-of-range values of scalar ``features`` in a single pass over ``df``.

        Infinities are compared like any other number; NaN is never out of range.
        """
        if self._on:
            raise ValueError("Ranges are checked against one schema at a time.")
        bounds = {
            row.feature: (row.rule.domain_min, row.rule.domain_max)
            for row in self.rules
        }

        def build_agg_exprs(name: str) -> dict[str, str]:
            value = f"CAST({quoted(name)} AS DOUBLE)"
            low, high = map(double_literal, bounds.get(name, (None, None)))
            return {
                "num_below": f"count_if({value} < {low})",
                "num_above": f"count_if({value} > {high} AND NOT isnan({value}))",
                "lowest": f"min({finite_sql(value)})",
                "highest": f"max({finite_sql(value)})",
            }

        range_stats = aggregate_per_feature(
            df, {name: build_agg_exprs(name) for name in features}, by
        )
        return range_stats.filter("num_below > 0 OR num_above > 0")

    def check_values(self, stats: DataFrame, by: Sequence[str]) -> DataFrame:
        """Detect value anomalies in features that are expected in their ``environment``."""
        stats_with_rules = self.with_rule(
            _add_missing_columns(stats, _OPTIONAL_STATS_FIELDS)
        )
        return _detect_anomalies(
            stats_with_rules.filter(f"NOT ({_EXCLUDED})"), _VALUE_ANOMALIES, by
        )

    def anomalies(
        self,
        profile: Profile,
        environments: Sequence[str] = (TRAINING,),
        baseline_values: DataFrame | None = None,
        known_small: bool = False,
    ) -> DataFrame:
        """Return all anomalies for a stored or materialized profile; empty if the data is valid.

        The result has one row per dataset, ``environment``, ``feature`` and ``code``, with a
        ``short_description``, a ``description``, the ``observed`` value and the affected
        ``row_count``. If baseline value counts are given, TRAINING data is checked for drift and
        SERVING data for skew. ``known_small`` is passed to ``category_distance``.
        """
        by, keys = profile.by, [*profile.by, "feature"]
        has_domain = F.col("feature").isin(self.features_with("domain_values"))
        unexpected_counts = (
            self.with_rule(
                profile.values.filter(has_domain).filter("value IS NOT NULL")
            )
            .groupBy(*keys)
            .agg(
                F.expr("sum(value_count) AS num_values"),
                F.expr(f"sum(IF({_OUTSIDE_DOMAIN}, value_count, 0)) AS num_unexpected"),
            )
        )
        stats = profile.stats.withColumn(
            "environment", F.explode(F.lit(list(environments)))
        )
        joined_stats = null_safe_join(stats, unexpected_counts, keys, "left")
        if baseline_values is not None:
            monitored_features = self.features_with(
                "drift_threshold"
            ) + self.features_with("skew_threshold")
            is_monitored = F.col("feature").isin(monitored_features)
            current_counts = profile.values.filter(is_monitored)
            baseline_counts = baseline_values.filter(is_monitored)
            drift = category_distance(
                current_counts, baseline_counts, by, self._on, known_small
            )
            joined_stats = null_safe_join(
                joined_stats, drift.select(*keys, "distance", "top_value"), keys, "left"
            )
        datasets = stats.groupBy(*by, "environment", "num_rows").agg(
            F.collect_list("feature").alias("names")
        )
        return self.check_columns(datasets, by).unionByName(
            self.check_values(joined_stats, by)
        )


def _detect_anomalies(
    stats: DataFrame, checks: Sequence[_AnomalyCheck], by: Sequence[str]
) -> DataFrame:
    checks_sql = f"inline(array({', '.join(check.sql() for check in checks)}))"
    return stats.selectExpr(*by, "environment", "feature", checks_sql).filter(
        "code IS NOT NULL"
    )
