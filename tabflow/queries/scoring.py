"""Batch scoring with the saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.execution import new_scratch_path
from tabflow.functions.versions import version_name
from tabflow.operators.scoring import predict_per_model, with_error, with_model_metadata
from tabflow.plans.scoring import score_to_table
from tabflow.queries.rentals import (
    RENTALS,
    TEXT_COLUMNS,
    default_regressor,
    examples,
    create_run_store,
    serving_requests,
    saved_bundles,
)
from tabflow.sources.models import load_last_deployed, load_models
from tabflow.spec import TEST


def predict_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every serving request with the deployed model and write the predictions to a table."""
    model = load_last_deployed(saved_bundles(spark, data_dir))
    passthrough_cols = ["request_id", "datetime"]
    output_path = new_scratch_path(spark, "scored")
    return score_to_table(
        serving_requests(spark, data_dir), model, passthrough_cols, output_path
    )


def predict_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deployed model's prediction and error for every test row, for error analysis."""
    test_df = examples(spark, data_dir).filter(F.col("split") == TEST)
    scored_df = with_error(test_df, default_regressor(spark, data_dir), RENTALS.label)
    label_col = F.col(RENTALS.label).alias("label")
    return scored_df.select(
        "example_id", "data_version", *TEXT_COLUMNS, label_col, "prediction", "error"
    )


def model_bundle_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and reload every model, then summarize its predictions on the serving requests."""
    exports_table = create_run_store(spark).exports
    exports_table.replace(saved_bundles(spark, data_dir))
    bundles_df = exports_table.read()
    models = load_models(bundles_df)
    scored_df = predict_per_model(
        serving_requests(spark, data_dir), [model.regressor for model in models]
    )
    stats_df = scored_df.groupBy("model_no").agg(
        F.count("*").alias("request_count"),
        F.avg("prediction").alias("prediction_mean"),
        F.min("prediction").alias("prediction_min"),
        F.max("prediction").alias("prediction_max"),
    )
    model_info_df = bundles_df.withColumn("version_name", version_name()).selectExpr(
        "model_id",
        "version_name",
        "size(layers[0].weights) AS input_width",
        """aggregate(layers, 0L, (total, layer) -> total + (size(layer.weights) + 1) * size(layer.bias))
           AS parameter_count""",
    )
    stats_df = with_model_metadata(stats_df, models).select(
        "model_id", *stats_df.columns[1:]
    )
    return model_info_df.join(stats_df, "model_id", "left").fillna(0, "request_count")
