"""Per-feature statistics for any table.

Results have one row per group (``by``) and feature. The number of scans is independent of the
number of features. An array column is treated as one feature: it is missing where the array is
null, and its values are the array elements.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tabflow.execution import run_concurrently, materialize
from tabflow.functions.columns import (
    finite_sql,
    nested_literal,
    quoted,
    sql_string_literal,
)

INT, FLOAT, STRING = "INT", "FLOAT", "STRING"

_VALUE_TYPES = (
    ((IntegralType, BooleanType), INT),
    ((FractionalType,), FLOAT),
    ((StringType, DateType, TimestampType, TimestampNTZType), STRING),
)

# Row-level measures. {length} is the number of values in a row, or null if the feature is missing.
_ROW_MEASURES = {
    "num_rows": "count(_row)",
    "num_present": "count({length})",
    "num_missing": "count(_row) - count({length})",
    "num_elements": "coalesce(sum({length}), 0)",
    "min_len": "CAST(min({length}) AS BIGINT)",
    "max_len": "CAST(max({length}) AS BIGINT)",
}
_SCALAR_ROW_MEASURES = {
    "num_elements": "count({length})",
    "min_len": "1L",
    "max_len": "1L",
}

# Numeric measures over all values ({number}) and finite values ({finite}). Constant features are
# special-cased because merging floating-point moments would give them a tiny nonzero standard deviation.
_NUMBER_MEASURES = {
    "num_finite": "count({finite})",
    "num_nan": "count_if(isnan({number}))",
    "num_infinite": "count({number}) - count({finite}) - count_if(isnan({number}))",
    "num_zeros": "count_if({finite} = 0)",
    "mean": "IF(min({finite}) = max({finite}), min({finite}), avg({finite}))",
    "std": "IF(min({finite}) = max({finite}), 0D, stddev_pop({finite}))",
    "min": "min({finite})",
    "max": "max({finite})",
}

# Above this many features, a wide aggregation exceeds Spark's code generation limits.
_MAX_WIDE_AGG_FEATURES = 16

MEASURES = ("column_no", "value_type", *_ROW_MEASURES, *_NUMBER_MEASURES)
PRESENCE_MEASURES = ("num_rows", "num_present", "num_missing")
STRUCTURE_MEASURES = (
    "column_no",
    "value_type",
    *PRESENCE_MEASURES,
    "min_len",
    "max_len",
)


@dataclass(frozen=True)
class Profile:
    """Dataset statistics that let schema inference and validation run without reading the raw data.

    Attributes:
        stats: The result of ``feature_stats``.
        values: The result of ``value_counts`` for the string features, untruncated.
        by: The grouping columns that identify each dataset, if several are profiled at once.
    """

    stats: DataFrame
    values: DataFrame
    by: tuple[str, ...] = ()

    def materialized(self) -> Profile:
        """Materialize both DataFrames so that repeated checks do not recompute them."""
        jobs = [lambda: materialize(self.stats), lambda: materialize(self.values)]
        return Profile(*run_concurrently(self.stats.sparkSession, *jobs), self.by)


def profile(
    df: DataFrame,
    features: Sequence[str] | None = None,
    by: Sequence[str] = (),
    measures: Sequence[str] = MEASURES,
) -> Profile:
    """Profile ``features``, by default all columns other than ``by``."""
    types = feature_types(df, features, by)
    string_features = [
        name for name, value_type in types.items() if value_type == STRING
    ]
    stats_df = feature_stats(df, list(types), by, measures)
    return Profile(stats_df, value_counts(df, string_features, by), tuple(by))


def feature_types(
    df: DataFrame, features: Sequence[str] | None = None, by: Sequence[str] = ()
) -> dict[str, str]:
    """Map each feature to INT, FLOAT or STRING based on the DataFrame schema."""
    if features is None:
        features = [name for name in df.columns if name not in by]
    return {name: _value_type(df.schema[name]) for name in features}


def _value_type(field: StructField) -> str:
    element_type = getattr(field.dataType, "elementType", field.dataType)
    for spark_types, value_type in _VALUE_TYPES:
        if isinstance(element_type, spark_types):
            return value_type
    raise TypeError(
        f"Cannot profile {field.name!r} of type {field.dataType.simpleString()}."
    )


def is_array_column(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, ArrayType)


def aggregate_per_feature(
    df: DataFrame, aggregates: Mapping[str, Mapping[str, str]], by: Sequence[str] = ()
) -> DataFrame:
    """Evaluate ``{feature: {measure: aggregate SQL}}`` in one pass, returning one row per feature.

    Aggregating in wide format and unpivoting the result costs one hash lookup per input row, whereas
    unpivoting first would cost one per row and feature.
    """
    structs = []
    for feature, measures in aggregates.items():
        fields = [f"{sql} AS {quoted(name)}" for name, sql in measures.items()]
        structs.append(
            f"struct({sql_string_literal(feature)} AS feature, {', '.join(fields)})"
        )
    wide_df = df.groupBy(*by).agg(F.expr(f"array({', '.join(structs)}) AS _features"))
    return wide_df.select(*by, F.inline("_features"))


def feature_stats(
    df: DataFrame,
    features: Sequence[str] | None = None,
    by: Sequence[str] = (),
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Compute the given ``measures`` for each feature. Supports streaming DataFrames.

    Only nulls count as missing. ``mean``, ``std`` (population), ``min`` and ``max`` use finite
    values only; all numeric measures are null for string features.
    """
    types = feature_types(df, features, by)
    if len(types) > _MAX_WIDE_AGG_FEATURES:
        return _stacked_stats(df, types, by, measures)
    aggregates = {}
    for feature_index, (name, value_type) in enumerate(types.items()):
        exprs = _measure_expressions(
            feature_index, value_type, is_array_column(df, name)
        )
        aggregates[name] = {measure: exprs[measure] for measure in measures}
    has_numeric_measures = any(measure in _NUMBER_MEASURES for measure in measures)
    numeric_features = [
        name
        for name, value_type in types.items()
        if has_numeric_measures and value_type != STRING
    ]
    return aggregate_per_feature(
        _prepare_measure_inputs(df, list(types), numeric_features, by), aggregates, by
    )


def _measure_expressions(
    feature_index: int, value_type: str, listed: bool
) -> dict[str, str]:
    """Build the SQL for all measures of the feature at ``feature_index`` in ``_prepare_measure_inputs``."""
    templates = _ROW_MEASURES | ({} if listed else _SCALAR_ROW_MEASURES)
    for measure, sql in _NUMBER_MEASURES.items():
        sql_type = "BIGINT" if measure.startswith("num_") else "DOUBLE"
        templates[measure] = (
            f"CAST(NULL AS {sql_type})" if value_type == STRING else sql
        )
    input_cols = {
        placeholder: f"_{placeholder}_{feature_index}"
        for placeholder in ("length", "number", "finite")
    }
    exprs = {
        measure: template.format(**input_cols)
        for measure, template in templates.items()
    }
    return {
        "column_no": str(feature_index + 1),
        "value_type": f"'{value_type}'",
        **exprs,
    }


def _stacked_stats(
    df: DataFrame, types: Mapping[str, str], by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute ``feature_stats`` for any number of features in one scan by unpivoting to a numeric array column."""

    def numeric_array_sql(name: str) -> str:
        value = quoted(name)
        elements = (
            value
            if is_array_column(df, name)
            else f"IF({value} IS NULL, NULL, array({value}))"
        )
        if types[name] == STRING:
            return f"array_repeat(0D, array_size({elements}))"
        return f"CAST({elements} AS ARRAY<DOUBLE>)"

    keys = [*by, "_slot"]
    long_df = df.selectExpr(
        *by,
        f"posexplode(array({', '.join(map(numeric_array_sql, types))})) AS (_slot, _value)",
    )
    inputs_df = _prepare_measure_inputs(long_df, ["_value"], ["_value"], keys)
    if not by and not df.isStreaming:
        # Placeholder rows, ignored by the aggregates, give each feature an output row even for empty input.
        placeholder_df = df.sparkSession.range(len(types), numPartitions=1).selectExpr(
            "int(id) AS _slot"
        )
        inputs_df = inputs_df.unionByName(placeholder_df, allowMissingColumns=True)

    def get_metadata(values: list, sql_type: str) -> Column:
        return F.get(nested_literal(values, f"array<{sql_type}>"), "_slot")

    value_type = get_metadata(list(types.values()), "string")
    is_array = get_metadata([is_array_column(df, n) for n in types], "boolean")
    exprs = {
        measure: F.expr(sql)
        for measure, sql in _measure_expressions(0, FLOAT, listed=True).items()
    }
    exprs |= {
        measure: F.when(value_type != STRING, exprs[measure])
        for measure in _NUMBER_MEASURES
    }
    exprs |= {
        measure: F.when(is_array, exprs[measure]).otherwise(1)
        for measure in ("min_len", "max_len")
    }
    exprs |= {
        "feature": get_metadata(list(types), "string"),
        "column_no": F.col("_slot") + 1,
        "value_type": value_type,
    }
    return (
        inputs_df.groupBy(*keys)
        .agg(*(exprs[name].alias(name) for name in ["feature", *measures]))
        .drop("_slot")
    )


def _prepare_measure_inputs(
    df: DataFrame,
    features: Sequence[str],
    numeric_features: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Build the input columns for the measures. Numeric arrays are zipped and exploded to one row per
    position. Row-level values are kept only on the first exploded row to avoid double counting.
    """
    scalar_exprs = {"_row": "1"}
    array_exprs = {}
    for feature_index, name in enumerate(features):
        value = quoted(name)
        is_array = is_array_column(df, name)
        length = f"array_size({value})" if is_array else f"IF({value} IS NULL, NULL, 1)"
        scalar_exprs[f"_length_{feature_index}"] = length
        if name in numeric_features and is_array:
            array_exprs[f"_number_{feature_index}"] = (
                f"coalesce(CAST({value} AS ARRAY<DOUBLE>), array())"
            )
        elif name in numeric_features:
            scalar_exprs[f"_number_{feature_index}"] = f"CAST({value} AS DOUBLE)"
    inputs_df = df.selectExpr(
        *by, *(f"{sql} AS {name}" for name, sql in (scalar_exprs | array_exprs).items())
    )
    if array_exprs:
        explode_sql = f"posexplode_outer(arrays_zip({', '.join(array_exprs)})) AS (_position, _elements)"
        masked_exprs = [
            f"IF(_position > 0, NULL, {name}) AS {name}" for name in scalar_exprs
        ]
        inputs_df = inputs_df.selectExpr(*by, *scalar_exprs, explode_sql).selectExpr(
            *by, *masked_exprs, "_elements.*"
        )
    numeric_indexes = [features.index(name) for name in numeric_features]
    return inputs_df.selectExpr(
        "*", *(f"{finite_sql(f'_number_{n}')} AS _finite_{n}" for n in numeric_indexes)
    )


def unpivot_features(
    df: DataFrame, value_exprs: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and feature, computing ``value`` from ``{feature: SQL}``."""
    keys = [f"_key_{i}" for i in range(len(by))]
    wide_df = df.selectExpr(
        *(f"{quoted(name)} AS {key}" for name, key in zip(by, keys)),
        *(f"{sql} AS {quoted(name)}" for name, sql in value_exprs.items()),
    )
    long_df = wide_df.unpivot(
        keys, list(map(quoted, value_exprs)), "_feature", "_value"
    )
    return long_df.toDF(*by, "feature", "value")


def feature_values(
    df: DataFrame, features: Sequence[str], by: Sequence[str], sql_type: str
) -> DataFrame:
    """Return a (feature, value) row for every value of ``features``, including nulls, cast to ``sql_type``."""
    if not features:
        null_exprs = [
            "CAST(NULL AS STRING) AS feature",
            f"CAST(NULL AS {sql_type}) AS value",
        ]
        return df.selectExpr(*by, *null_exprs).filter("false")
    if not any(is_array_column(df, name) for name in features):
        return unpivot_features(
            df, {name: f"CAST({quoted(name)} AS {sql_type})" for name in features}, by
        )
    array_exprs = {
        n: quoted(n) if is_array_column(df, n) else f"array({quoted(n)})"
        for n in features
    }
    long_df = unpivot_features(
        df,
        {n: f"CAST({sql} AS ARRAY<{sql_type}>)" for n, sql in array_exprs.items()},
        by,
    )
    return long_df.withColumn("value", F.explode_outer("value"))


def value_counts(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences of each string value. Supports streaming DataFrames.

    Nulls are counted under a null ``value``, so an all-null feature still has a row.
    """
    values_df = feature_values(df, features, by, "STRING")
    return values_df.groupBy(*by, "feature", "value").agg(
        F.count("*").alias("value_count")
    )


def value_totals(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate value counts into ``num_rows``, ``num_present``, ``num_unique`` and ``avg_length``."""
    num_present_sql = "sum(IF(value IS NULL, 0, value_count))"
    return counts_df.groupBy(*by, "feature").agg(
        F.expr("sum(value_count) AS num_rows"),
        F.expr(f"{num_present_sql} AS num_present"),
        F.expr("count(value) AS num_unique"),
        F.expr(
            f"try_divide(sum(length(value) * value_count), {num_present_sql}) AS avg_length"
        ),
    )


def length_counts(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows by feature and array length (``list_length``). Null arrays have a null length."""
    lengths_df = unpivot_features(
        df, {name: f"array_size({quoted(name)})" for name in features}, by
    )
    grouped = lengths_df.groupBy(*by, "feature", F.col("value").alias("list_length"))
    return grouped.agg(F.count("*").alias("record_count"))
