"""Data preparation queries that transform the raw rental export into split datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabflow.execution import new_scratch_path
from tabflow.functions.categories import decode_codes, first_match
from tabflow.functions.columns import finite
from tabflow.operators.evaluation import slice_metrics
from tabflow.operators.ordering import top_n_per_group
from tabflow.operators.splits import split_by_hash, split_by_sequence, split_in_order
from tabflow.operators.transform import fit_moments, standardize, unwrap_lists
from tabflow.queries.rentals import (
    DATA_COLUMNS,
    DELIVERY_FILE_KEY,
    LIST_COLUMNS,
    RENTALS,
    SCHEMAS,
    SLICINGS,
    examples,
    table,
)
from tabflow.sources.csv_files import Source, read_dataset, read_splits, write_splits
from tabflow.spec import TEST, TRAIN

# Category names for the export's season and weather codes.
SEASONS = {1: "spring", 2: "summer", 3: "fall", 4: "winter"}
WEATHER = {1: "clear", 2: "cloudy", 3: "light rain", 4: "heavy rain"}

PREPARED_COLUMNS = f"row_id bigint, {DATA_COLUMNS}"


def with_readable_categories(raw_df: DataFrame) -> DataFrame:
    """Decode season and weather, and derive ``daytype`` from the holiday and working day flags."""
    day_types = {
        "holiday": F.col("holiday") == 1,
        "workingday": F.col("workingday") == 1,
    }
    return raw_df.withColumns(
        {
            "season": decode_codes(F.col("season"), SEASONS),
            "weather": decode_codes(F.col("weather"), WEATHER),
            "daytype": first_match(day_types, "weekend"),
        }
    )


def prepare_export(spark: SparkSession, source: Source, output_dir: str) -> DataFrame:
    """Prepare the export (a table or CSV files with headers) and write three CSV splits to ``output_dir``.

    Rows are split 60/20/20 in export order. Returns the rows read back from CSV, with their ``split``.
    """
    column_types = {
        field.name: field.dataType
        for field in StructType.fromDDL(SCHEMAS["raw_rentals"])
    }
    raw_df = read_dataset(spark, source, column_types)
    prepared_df = with_readable_categories(split_by_sequence(raw_df, "row_id"))
    write_splits(prepared_df.select("row_id", "split", *RENTALS.columns), output_dir)
    written_df = read_splits(spark, output_dir, PREPARED_COLUMNS, multi_line=True)
    return written_df.select("row_id", "split", *RENTALS.columns)


def prepare_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the raw export to train, val and test CSV datasets with decoded categories."""
    raw_df = table(spark, data_dir, "raw_rentals")
    return prepare_export(spark, raw_df, new_scratch_path(spark, "prepared"))


def prepare_serving_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw rows to the serving schema, dropping the count columns that leak the label."""
    prepared_df = with_readable_categories(table(spark, data_dir, "raw_rentals"))
    return prepared_df.select("row_id", *RENTALS.serving_columns)


def split_chronological(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split 60/20/20 by event time, so late-arriving rows cannot leak older data into the test set."""
    keys_df = table(spark, data_dir, "raw_rentals").select("row_id", "datetime")
    return split_in_order(keys_df, ["datetime", "row_id"])


def split_hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split by a hash of ``datetime``, keeping assignments stable across reruns and as data is added."""
    return split_by_hash(
        table(spark, data_dir, "raw_rentals").select("row_id", "datetime"), "datetime"
    )


def unwrap_features_and_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert array columns to scalars and count each record's arrays that do not have exactly one element."""
    scalar_df = unwrap_lists(table(spark, data_dir, "feature_lists"), LIST_COLUMNS)
    label = F.col(RENTALS.label).alias("label")
    return scalar_df.select("record_id", *RENTALS.serving_columns, label, "bad_lists")


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows per delivery and split."""
    preview_df = top_n_per_group(
        examples(spark, data_dir), 5, DELIVERY_FILE_KEY, ["example_id"], "row_no"
    )
    return preview_df.select(
        *DELIVERY_FILE_KEY, "row_no", "example_id", *RENTALS.columns
    )


def holdout_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a heuristic baseline on the last 20% of the export, overall and by slice.

    The baseline is a fixed formula over features standardized with training statistics; models should beat it.
    """
    df = with_readable_categories(
        split_by_sequence(table(spark, data_dir, "raw_rentals"), "row_id")
    )
    scaled_columns = ["temp", "humidity"]
    moments = fit_moments(df.filter(F.col("split") == TRAIN), scaled_columns)
    test_df = standardize(df.filter(F.col("split") == TEST), scaled_columns, moments)
    formula = F.expr(
        "120 + 12 * temp - 29 * humidity + IF(daytype = 'workingday', 60, 0)"
    )
    scored_df = test_df.withColumn("prediction", formula).filter(
        finite("prediction").isNotNull()
    )
    return slice_metrics(scored_df, RENTALS.label, SLICINGS).select(
        "slice", "example_count", "label_mean", "prediction_mean", "rmse", "mae"
    )
