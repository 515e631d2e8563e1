"""User-defined preprocessing that combines row-level expressions with training set statistics.

A definition is a list of stages. Each maps output names to a column expression, a SQL string or
an analyzer, and may use the outputs of earlier stages::

    fit_preprocessing(train_df, [
        {"wind": fill_with_mean("windspeed"), "is_cold": F.col("temp") < 5},
        {"wind_z": z_score("wind")},
    ])

Each stage computes all its statistics in one pass and all its vocabularies in another. A fitted
stage holds only vocabularies and expressions with the statistics inlined as literals. It is saved
as SQL, so loading it requires neither the training data nor the code that defined it.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import PySparkException
from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabflow.execution import run_concurrently, create_local_table, materialize
from tabflow.functions.columns import column, finite
from tabflow.operators.vocabulary import (
    ENTRY_COLUMNS,
    collect_vocabularies,
    fit_vocabulary,
    with_indexes,
)
from tabflow.sources.versioned import VersionedTable

_VOCABULARY_SCHEMA = f"stage int, {ENTRY_COLUMNS}"


@dataclass(frozen=True, eq=False)
class Analyzer:
    """An output that depends on scalar ``statistics`` of the training data.

    ``apply`` receives the fitted statistics as literal columns, in order, and returns the output.
    """

    statistics: Sequence[Column]
    apply: Callable[..., Column]


@dataclass(frozen=True, eq=False)
class VocabularyIndex:
    """The index of ``text`` in a vocabulary fitted on the training data; -1 if null or out of vocabulary."""

    text: Column


Stage = Mapping[str, Column | str | Analyzer | VocabularyIndex]


@dataclass(frozen=True, eq=False)
class Preprocessing:
    """A definition for the transform stage, with the outputs or raw columns to use as model features.

    ``numeric`` features are passed to the model unchanged, and ``categorical`` features are one-hot encoded.
    """

    stages: Sequence[Stage]
    numeric: tuple[str, ...]
    categorical: tuple[str, ...] = ()


def _mean(value: Column) -> Column:
    """Compute the mean, avoiding rounding error when all values are equal."""
    return F.when(F.min(value) == F.max(value), F.min(value)).otherwise(F.avg(value))


def z_score(value: Column | str) -> Analyzer:
    """Standardize as (x - mean) / population standard deviation, or x - mean for a constant column."""
    x = finite(value)
    scale = F.when(F.min(x) == F.max(x), 1.0).otherwise(F.stddev_pop(x))
    return Analyzer([_mean(x), scale], lambda mean, std: F.try_divide(x - mean, std))


def unit_range(value: Column | str) -> Analyzer:
    """Min-max scale as (x - min) / (max - min), without clipping; null for a constant column."""
    x = finite(value)
    return Analyzer(
        [F.min(x), F.max(x)], lambda low, high: F.try_divide(x - low, high - low)
    )


def fill_with_mean(value: Column | str) -> Analyzer:
    """Impute null and non-finite values with the mean of the finite training values."""
    x = finite(value)
    return Analyzer([_mean(x)], lambda mean: F.coalesce(x, mean))


@dataclass(frozen=True, eq=False)
class _FittedStage:
    expressions: dict[str, Column | str]
    indexed: list[str]
    vocabulary: DataFrame | None

    def apply(self, df: DataFrame) -> DataFrame:
        df = df.withColumns(
            {name: _as_column(step) for name, step in self.expressions.items()}
        )
        if not self.indexed:
            return df
        return with_indexes(df, self.vocabulary, {name: name for name in self.indexed})


class FittedPreprocessing(Transformer):
    """A transformer that adds a definition's output columns to a DataFrame without refitting.

    The input needs only the columns of ``raw_schema`` that the definition uses.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw_schema: StructType,
        stages: Sequence[_FittedStage],
    ):
        super().__init__()
        self.raw_schema = raw_schema
        self._spark, self._stages = spark, list(stages)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        for stage in self._stages:
            dataset = stage.apply(dataset)
        return dataset

    def save(self, folder: str, **version: str) -> None:
        """Save the stages, raw schema and vocabularies of any size, overwriting the same ``version``."""
        stages_table, vocab_table = preprocessing_tables(
            self._spark, folder, list(version)
        )
        row = version | {"definition": json.dumps(self._definition())}
        vocab_df = self._entries().withColumns(
            {name: F.lit(value) for name, value in version.items()}
        )
        vocab_table.replace(vocab_df, [tuple(version.values())] if version else [])
        stages_table.replace(
            create_local_table(self._spark, [row], stages_table.schema)
        )

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, **version: str
    ) -> FittedPreprocessing:
        """Load a transformer written by ``save``."""
        stages_table, vocab_table = preprocessing_tables(spark, folder, list(version))
        row = stages_table.read(**version).first()
        if row is None:
            raise FileNotFoundError(
                f"No preprocessing for {version or 'all rows'} in {folder}."
            )
        return cls._rebuilt(json.loads(row.definition), vocab_table.read(**version))

    def to_json(self) -> str:
        """Serialize to a JSON string for bundling with a model. The vocabularies must be small enough to inline."""
        vocabs_by_stage = collect_vocabularies(self._entries(), ["stage"])
        vocabularies = [
            vocabs_by_stage[(stage_index,)] for stage_index in range(len(self._stages))
        ]
        return json.dumps(self._definition() | {"vocabularies": vocabularies})

    @classmethod
    def from_json(cls, spark: SparkSession, json_str: str) -> FittedPreprocessing:
        definition = json.loads(json_str)
        entries = (
            {
                "stage": stage_index,
                "feature": feature,
                "value": value,
                "vocab_index": index,
            }
            for stage_index, vocabularies in enumerate(definition["vocabularies"])
            for feature, values in vocabularies.items()
            for index, value in enumerate(values)
        )
        return cls._rebuilt(
            definition, create_local_table(spark, entries, _VOCABULARY_SCHEMA)
        )

    @classmethod
    def _rebuilt(cls, definition: dict, vocab_df: DataFrame) -> FittedPreprocessing:
        stages = [
            _FittedStage(
                **stage, vocabulary=vocab_df.filter(F.col("stage") == stage_index)
            )
            for stage_index, stage in enumerate(definition["stages"])
        ]
        return cls(
            vocab_df.sparkSession, StructType.fromJson(definition["raw_schema"]), stages
        )

    def _definition(self) -> dict:
        empty_df, stages = create_local_table(self._spark, [], self.raw_schema), []
        for stage in self._stages:
            expressions = {
                name: _as_sql(empty_df, name, step)
                for name, step in stage.expressions.items()
            }
            stages.append({"expressions": expressions, "indexed": stage.indexed})
            outputs = expressions | dict.fromkeys(stage.indexed, "0L")
            empty_df = empty_df.withColumns(
                {name: F.expr(sql) for name, sql in outputs.items()}
            )
        return {"raw_schema": self.raw_schema.jsonValue(), "stages": stages}

    def _entries(self) -> DataFrame:
        vocab_dfs = (
            stage.vocabulary.withColumn("stage", F.lit(stage_index))
            for stage_index, stage in enumerate(self._stages)
            if stage.indexed
        )
        empty_df = create_local_table(self._spark, [], _VOCABULARY_SCHEMA)
        return reduce(
            DataFrame.union,
            (vocab_df.select(empty_df.columns) for vocab_df in vocab_dfs),
            empty_df,
        )


def preprocessing_tables(
    spark: SparkSession, folder: str, by: Sequence[str]
) -> list[VersionedTable]:
    """Return the tables under ``folder`` that store fitted definitions and their vocabularies."""
    keys_ddl = "".join(f"{name} string, " for name in by)
    schemas = {
        "preprocessing": "definition string",
        "preprocessing_vocabularies": _VOCABULARY_SCHEMA,
    }
    return [
        VersionedTable(spark, folder, name, keys_ddl + columns_ddl, by)
        for name, columns_ddl in schemas.items()
    ]


def fit_preprocessing(
    train_df: DataFrame, definition: Sequence[Stage]
) -> FittedPreprocessing:
    """Fit the stages of ``definition`` in order, each on the training data transformed by earlier stages."""
    df, fitted_stages = train_df, []
    for stage in definition:
        if fitted_stages:
            df = fitted_stages[-1].apply(df)
        fitted_stages.append(_fit_stage(df, stage))
    return FittedPreprocessing(train_df.sparkSession, train_df.schema, fitted_stages)


def _as_column(step: Column | str) -> Column:
    return F.expr(step) if isinstance(step, str) else step


def _as_sql(df: DataFrame, name: str, step: Column | str) -> str:
    """Convert an expression over ``df`` to Spark SQL and verify that it round-trips."""

    def render_sql(expression: Column) -> str:
        plan = df.select(expression.alias("output"))._jdf.queryExecution().analyzed()
        return plan.expressions().head().child().sql()

    if isinstance(step, str):
        return step
    sql, cause = render_sql(step), None
    try:
        if render_sql(F.expr(sql)) == sql:
            return sql
    except PySparkException as error:
        cause = error
    raise ValueError(
        f"The expression for {name!r} cannot be saved; give it as SQL text."
    ) from cause


def _fit_stage(train_df: DataFrame, stage: Stage) -> _FittedStage:
    analyzers = {
        name: step for name, step in stage.items() if isinstance(step, Analyzer)
    }
    vocab_cols = {
        name: step.text
        for name, step in stage.items()
        if isinstance(step, VocabularyIndex)
    }

    def fit_analyzers() -> dict[str, Column]:
        if not analyzers:
            return {}
        stats_df = train_df.agg(
            *(F.struct(*step.statistics) for step in analyzers.values())
        )
        return {
            name: step.apply(
                *(
                    F.lit(value).cast(subfield.dataType)
                    for value, subfield in zip(values, field.dataType)
                )
            )
            for (name, step), values, field in zip(
                analyzers.items(), stats_df.first(), stats_df.schema
            )
        }

    def fit_stage_vocabularies() -> DataFrame | None:
        if not vocab_cols:
            return None
        values_df = train_df.withColumns(vocab_cols).select(*map(column, vocab_cols))
        return materialize(fit_vocabulary(values_df, list(vocab_cols)))

    fitted_exprs, vocab_df = run_concurrently(
        train_df.sparkSession, fit_analyzers, fit_stage_vocabularies
    )
    return _FittedStage(
        {**stage, **fitted_exprs, **vocab_cols}, list(vocab_cols), vocab_df
    )
