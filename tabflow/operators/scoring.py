"""Scoring with one or more models, in a single pass and without a shuffle.

Only the feature columns are sent to Python workers, as Arrow batches. Each model applies its own
stored preprocessing and transform, so it takes raw rows as input.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.execution import create_local_table, max_broadcast_bytes, check_size_limit
from tabflow.functions.columns import column, nested_literal, quoted
from tabflow.functions.network import InputEncoder, Regressor
from tabflow.operators.preprocessing import FittedPreprocessing
from tabflow.sources.models import (
    MODEL_IDENTITY_SCHEMA,
    SavedModel,
    get_deployment_history,
)


def input_columns(*encoders: InputEncoder) -> dict[str, Column]:
    """Return the encoders' input columns, cast to the expected types."""
    sql_types = {}
    for encoder in encoders:
        sql_types |= dict.fromkeys(encoder.moments, "DOUBLE")
        sql_types |= dict.fromkeys(encoder.vocabularies, "STRING")
    return {
        name: F.expr(f"CAST({quoted(name)} AS {sql_type}) AS {quoted(name)}")
        for name, sql_type in sql_types.items()
    }


def apply_preprocessing(df: DataFrame, regressor: Regressor) -> DataFrame:
    """Apply the user-defined preprocessing exported with the model, if any, to raw rows."""
    if regressor.preprocessing is None:
        return df
    return FittedPreprocessing.from_json(
        df.sparkSession, regressor.preprocessing
    ).transform(df)


def _with_model_features(
    df: DataFrame, regressor: Regressor, model_no: int = 0
) -> tuple[DataFrame, Regressor]:
    """Add a model's preprocessed features under model-specific aliases, leaving existing columns unchanged."""
    check_size_limit(regressor.size, "weights and vocabularies of a model")
    if regressor.preprocessing is None:
        return df, regressor
    aliases = {
        name: f"_feature_{model_no}_{index}"
        for index, name in enumerate(regressor.encoder.features)
    }
    preprocessed_df = apply_preprocessing(
        df.withColumn("_given", F.struct("*")), regressor
    )
    df = preprocessed_df.select(
        "_given.*", *(column(name).alias(alias) for name, alias in aliases.items())
    )
    return df, Regressor(regressor.encoder.renamed(aliases), regressor.layers)


def with_prediction(df: DataFrame, regressor: Regressor | None) -> DataFrame:
    """Add ``prediction`` to a batch or streaming DataFrame. Return no rows if ``regressor`` is None."""
    if regressor is None:
        return df.selectExpr("*", "CAST(NULL AS DOUBLE) AS prediction").filter("false")
    features_df, regressor = _with_model_features(df, regressor)
    inputs = input_columns(regressor.encoder)
    input_names = list(inputs)

    @F.arrow_udf("double")
    def predict(*columns: pa.Array) -> pa.Array:
        return pa.array(
            regressor.predict(pa.RecordBatch.from_arrays(list(columns), input_names))
        )

    return features_df.withColumn("prediction", predict(*inputs.values())).drop(
        *features_df.columns[len(df.columns) :]
    )


def with_error(
    df: DataFrame, regressor: Regressor | None, label: str, transformed: bool = False
) -> DataFrame:
    """Add ``prediction`` and ``error`` (prediction minus label).

    Set ``transformed`` if the examples have already been scaled by the model's transform.
    """
    if transformed and regressor:
        regressor = regressor.for_transformed_rows()
    return with_prediction(df, regressor).withColumn(
        "error", F.col("prediction") - column(label)
    )


def predict_per_model(
    df: DataFrame,
    regressors: Sequence[Regressor],
    selected_models: Column | None = None,
    keep_unscored: bool = False,
) -> DataFrame:
    """Return one row per input row and model, with ``model_no`` (index in ``regressors``) and ``prediction``.

    Args:
        df: The rows to score.
        regressors: The models. If their combined weights exceed the broadcast limit, they are
            split into batches and the input is scanned once per batch.
        selected_models: Array of distinct model numbers to score each row with. Defaults to all.
        keep_unscored: Keep each row with no selected model as a single row with null outputs.
    """
    if not regressors:
        null_exprs = [
            "CAST(NULL AS INT) AS model_no",
            "CAST(NULL AS DOUBLE) AS prediction",
        ]
        return df.selectExpr("*", *null_exprs).filter(F.lit(keep_unscored))
    if selected_models is None:
        selected_models = F.expr(f"sequence(0, {len(regressors) - 1})")
    routed_df = df.withColumn("_chosen", F.coalesce(selected_models, F.array()))
    model_batches = list(
        _batch_models_by_size(regressors, max_broadcast_bytes(df.sparkSession))
    )
    if len(model_batches) == 1:
        return _predict_selected_models(routed_df, model_batches[0], keep_unscored)

    def predict_model_batch(model_batch: dict[int, Regressor]) -> DataFrame:
        batch_models_sql = f"filter(_chosen, number -> number BETWEEN {min(model_batch)} AND {max(model_batch)})"
        batch_df = routed_df.filter(
            f"size({batch_models_sql}) > 0 OR ({0 in model_batch} AND size(_chosen) = 0)"
        )
        return _predict_selected_models(
            batch_df.withColumn("_chosen", F.expr(batch_models_sql)),
            model_batch,
            keep_unscored,
        )

    return reduce(DataFrame.unionByName, map(predict_model_batch, model_batches))


def predict_by_group(
    df: DataFrame,
    regressors: Sequence[Regressor],
    group_col: str,
    routes: Mapping[str, Sequence[int]],
) -> DataFrame:
    """Run ``predict_per_model``, with ``routes`` mapping each ``group_col`` value to its model numbers."""
    selected_models = F.try_element_at(
        nested_literal(routes, "map<string, array<int>>"), column(group_col)
    )
    return predict_per_model(
        df.filter(column(group_col).isin(*routes)), regressors, selected_models
    )


def predict_as_of(
    df: DataFrame, models: Sequence[SavedModel], time_col: str
) -> DataFrame:
    """Add ``model_id`` and ``prediction`` from the model deployed as of each row's ``time_col``.

    Both are null before the first deployment. The deployment history is a literal, so no join is needed.
    """
    deployed_models = get_deployment_history(models)
    deployment_times = nested_literal(
        [m.deployed_at.isoformat() for m in deployed_models], "array<string>"
    )
    deployment_count = F.size(
        F.filter(
            deployment_times.cast("array<timestamp_ntz>"),
            lambda ts: ts <= column(time_col),
        )
    )
    selected_models = F.array_remove(F.array(deployment_count - 1), -1)
    scored_df = predict_per_model(
        df, [m.regressor for m in deployed_models], selected_models, keep_unscored=True
    )
    model_ids = nested_literal([m.model_id for m in deployed_models], "array<bigint>")
    return scored_df.withColumn("model_id", F.get(model_ids, F.col("model_no"))).drop(
        "model_no"
    )


def with_model_metadata(df: DataFrame, models: Sequence[SavedModel]) -> DataFrame:
    """Replace ``model_no`` with the model's ID, versions and trial."""
    rows = (
        {"model_no": model_no, **model.identity()}
        for model_no, model in enumerate(models)
    )
    metadata_df = create_local_table(
        df.sparkSession, rows, f"model_no int, {MODEL_IDENTITY_SCHEMA}"
    )
    return F.broadcast(metadata_df).join(df, "model_no").drop("model_no")


def _batch_models_by_size(
    regressors: Sequence[Regressor], max_bytes: int
) -> Iterator[dict[int, Regressor]]:
    batch, batch_bytes = {}, 0
    for model_no, regressor in enumerate(regressors):
        if batch and batch_bytes + regressor.size > max_bytes:
            yield batch
            batch, batch_bytes = {}, 0
        batch[model_no] = regressor
        batch_bytes += regressor.size
    yield batch


def _predict_selected_models(
    df: DataFrame, regressors: dict[int, Regressor], keep_unscored: bool
) -> DataFrame:
    num_original_cols, regressors = len(df.columns), dict(regressors)
    for model_no, regressor in regressors.items():
        df, regressors[model_no] = _with_model_features(df, regressor, model_no)
    inputs = input_columns(*(regressor.encoder for regressor in regressors.values()))
    input_names = list(inputs)

    @F.arrow_udf("array<double>")
    def predict(selected_models: pa.Array, *columns: pa.Array) -> pa.Array:
        record_batch = pa.RecordBatch.from_arrays(list(columns), input_names)
        model_numbers = selected_models.flatten().to_numpy()
        models_per_row = selected_models.value_lengths().to_numpy()
        row_indices = np.repeat(np.arange(len(models_per_row)), models_per_row)
        predictions = np.empty(len(model_numbers))
        for model_no in np.flatnonzero(np.bincount(model_numbers)):
            positions = np.flatnonzero(model_numbers == model_no)
            model_rows = (
                record_batch
                if len(positions) == len(record_batch)
                else record_batch.take(row_indices[positions])
            )
            predictions[positions] = regressors[model_no].predict(model_rows)
        return pa.ListArray.from_arrays(
            np.append(0, models_per_row.cumsum()), pa.array(predictions)
        )

    explode = F.posexplode_outer if keep_unscored else F.posexplode
    exploded_predictions = explode(predict(F.col("_chosen"), *inputs.values())).alias(
        "_place", "prediction"
    )
    scored_df = df.select("*", exploded_predictions).withColumn(
        "model_no", F.expr("_chosen[_place]")
    )
    return scored_df.drop("_chosen", "_place", *df.columns[num_original_cols:])
