"""The standard feature transform: z-scores for numeric features, vocabularies for categorical ones."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabflow.execution import collect_metadata, run_concurrently, create_local_table
from tabflow.functions.columns import finite_sql, quoted
from tabflow.functions.network import InputEncoder
from tabflow.operators.joins import with_constants
from tabflow.operators.profile import STRING, feature_stats, feature_types
from tabflow.operators.vocabulary import (
    ENTRY_COLUMNS,
    collect_vocabularies,
    fit_vocabulary,
    with_indicators,
)
from tabflow.sources.versioned import VersionedTable
from tabflow.spec import FeatureSpec

# {group: {feature: (mean, std)}}; both are None if the feature has no finite values.
Moments = dict[tuple, dict[str, tuple[float | None, float | None]]]


def fit_moments(
    train_df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> Moments:
    """Compute the mean and population standard deviation of each feature's finite values."""
    if string_features := [
        name
        for name, dtype in feature_types(train_df, features).items()
        if dtype == STRING
    ]:
        raise TypeError(f"The numeric features {string_features} hold text.")
    moments = {}
    if features:
        stats = feature_stats(train_df, features, by, ["mean", "std"])
        for *group, feature, mean, std in collect_metadata(stats, "fitted moments"):
            moments.setdefault(tuple(group), {})[feature] = (mean, std)
    return moments


def standardize(
    df: DataFrame, features: Sequence[str], moments: Moments, by: Sequence[str] = ()
) -> DataFrame:
    """Replace each feature with (x - mean) / std, or x - mean if its fitted std is zero.

    The result is null where x is not finite or no moments were fitted. Does not trigger a shuffle.
    """
    scaling_cols = {
        feature: (f"_mean_{i}", f"_scale_{i}") for i, feature in enumerate(features)
    }
    constants = {group: {} for group in moments}
    for group, group_moments in moments.items():
        for feature in features:
            mean, std = group_moments[feature]
            constants[group].update(zip(scaling_cols[feature], (mean, std or 1.0)))
    scaled_exprs = {
        feature: F.expr(f"({finite_sql(quoted(feature))} - {mean_col}) / {scale_col}")
        for feature, (mean_col, scale_col) in scaling_cols.items()
    }
    temp_cols = [name for pair in scaling_cols.values() for name in pair]
    return (
        with_constants(df, temp_cols, constants, by)
        .withColumns(scaled_exprs)
        .drop(*temp_cols)
    )


def vocabulary_table(
    spark: SparkSession, base_path: str, by: Sequence[str] = ()
) -> VersionedTable:
    """Return the vocabulary table under ``base_path``, keyed by ``by`` and feature name."""
    schema = _build_keyed_schema(by, ENTRY_COLUMNS)
    return VersionedTable(spark, base_path, "vocabularies", schema, [*by, "feature"])


def _settings_table(
    spark: SparkSession, base_path: str, by: Sequence[str]
) -> VersionedTable:
    schema = _build_keyed_schema(
        by, "spec string, raw_schema string, means array<double>, stds array<double>"
    )
    return VersionedTable(spark, base_path, "scaling", schema, by)


def _build_keyed_schema(by: Sequence[str], columns_ddl: str) -> str:
    return "".join(f"{name} string, " for name in by) + columns_ddl


class FittedTransform(Transformer):
    """Scaling statistics and vocabularies fitted on training data, for use on any dataset.

    With ``by``, it holds one transform per group, such as one per data version. As an MLlib
    transformer, it can precede any MLlib estimator in a pipeline.
    """

    def __init__(
        self,
        spec: FeatureSpec,
        raw_schema: StructType,
        moments: Moments,
        vocabulary: DataFrame,
        by: Sequence[str] = (),
    ):
        super().__init__()
        self.spec = spec
        self.raw_schema = raw_schema
        self.moments = moments
        self.vocabulary = vocabulary
        self.by = list(by)

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        spec: FeatureSpec,
        by: Sequence[str] = (),
        groups: Iterable[tuple] = (),
        scale: bool = True,
    ) -> FittedTransform:
        """Fit on ``train_df``. Each group in ``groups`` gets a transform even if it has no rows.

        If ``scale`` is False, numeric features are assumed to be scaled already and are not rescaled.
        """
        moments, vocabulary = run_concurrently(
            train_df.sparkSession,
            lambda: fit_moments(train_df, spec.numeric, by) if scale else {},
            lambda: fit_vocabulary(train_df, spec.categorical, by),
        )
        for group in groups if by else [()]:
            moments.setdefault(
                group,
                dict.fromkeys(spec.numeric, (None, None) if scale else (0.0, 1.0)),
            )
        if spec.row_id not in train_df.columns:
            spec = replace(spec, row_id=None)
        input_cols = {spec.row_id, *spec.columns}
        raw_schema = StructType(
            [field for field in train_df.schema if field.name in input_cols]
        )
        return cls(spec, raw_schema, moments, vocabulary, by)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return standardize(dataset, self.spec.numeric, self.moments, self.by)

    def assemble(self, df: DataFrame, output_col: str = "features") -> DataFrame:
        """Transform raw rows and add a dense feature array: numeric features, then one-hot indicators."""
        if self.by:
            raise ValueError(
                "Inputs are assembled with one transform, not with one per group."
            )
        indicator_cols = {
            name: f"_indicators_{i}" for i, name in enumerate(self.spec.categorical)
        }
        encoded_df = with_indicators(
            self.transform(df), self.vocabulary, indicator_cols, "double"
        )
        numeric_sql = ", ".join(
            f"coalesce({quoted(name)}, 0D)" for name in self.spec.numeric
        )
        vector = F.concat(F.expr(f"array({numeric_sql})"), *indicator_cols.values())
        return encoded_df.withColumn(output_col, vector).drop(*indicator_cols.values())

    def encoders(self) -> dict[tuple, InputEncoder]:
        """Return each group's transform as an ``InputEncoder`` to bundle with a model."""
        vocabularies = collect_vocabularies(self.vocabulary, self.by, len(self.moments))
        return {
            group: InputEncoder(
                {name: group_moments[name] for name in self.spec.numeric},
                {name: vocabularies[group][name] for name in self.spec.categorical},
            )
            for group, group_moments in self.moments.items()
        }

    def save(self, base_path: str) -> None:
        """Save the scaling statistics, vocabularies and raw schema, overwriting matching groups."""
        spark = self.vocabulary.sparkSession
        settings_table = _settings_table(spark, base_path, self.by)
        rows = [
            {
                **dict(zip(self.by, group)),
                "spec": self.spec.to_json(),
                "raw_schema": self.raw_schema.json(),
                "means": [group_moments[name][0] for name in self.spec.numeric],
                "stds": [group_moments[name][1] for name in self.spec.numeric],
            }
            for group, group_moments in self.moments.items()
        ]
        partitions = [
            (*group, name) for group in self.moments for name in self.spec.categorical
        ]
        run_concurrently(
            spark,
            lambda: settings_table.replace(
                create_local_table(spark, rows, settings_table.schema)
            ),
            lambda: vocabulary_table(spark, base_path, self.by).replace(
                self.vocabulary, partitions
            ),
        )

    @classmethod
    def load(
        cls, spark: SparkSession, base_path: str, **groups: list[str]
    ) -> FittedTransform:
        """Load a saved transform. If it is grouped, pass the values to load for each grouping column."""
        by = list(groups)
        rows = collect_metadata(
            _settings_table(spark, base_path, by).read(**groups), "transforms"
        )
        if not rows:
            raise FileNotFoundError(
                f"No transform for {groups or 'all rows'} in {base_path}."
            )
        spec = FeatureSpec.from_json(rows[0].spec)
        raw_schema = StructType.fromJson(json.loads(rows[0].raw_schema))
        moments = {
            tuple(row[name] for name in by): dict(
                zip(spec.numeric, zip(row.means, row.stds))
            )
            for row in rows
        }
        return cls(
            spec,
            raw_schema,
            moments,
            vocabulary_table(spark, base_path, by).read(**groups),
            by,
        )


def unwrap_lists(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Unwrap single-element arrays to scalars. Other values become null and are counted in ``bad_lists``."""
    is_singleton = {name: f"array_size({quoted(name)}) <=> 1" for name in features}
    scalar_exprs = {
        name: F.expr(f"IF({is_singleton[name]}, {quoted(name)}[0], NULL)")
        for name in features
    }
    invalid_count_sql = " + ".join(
        f"IF({condition}, 0, 1)" for condition in is_singleton.values()
    )
    return df.withColumns({**scalar_exprs, "bad_lists": F.expr(invalid_count_sql)})
