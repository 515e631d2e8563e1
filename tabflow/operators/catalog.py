"""Model discovery from an object store listing, given as a DataFrame with an ``object_path`` column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.execution import materialize
from tabflow.functions.versions import STAMP_PATTERN, VERSION_COLUMNS
from tabflow.operators.ordering import with_row_number

# Completion marker files for an analysis result, an analyzed model and an export.
_RESULT_FILE = "eval_result/eval_config.json"
_MODEL_FILE = "eval_saved_model/saved_model.pb"
_EXPORT_FILE = "saved_model.pb"


def list_analyzed_runs(objects: DataFrame) -> DataFrame:
    """List the analyzed models of each code version, numbered oldest first in ``version_no``."""
    path = F.col("object_path")
    is_result = path.endswith(_RESULT_FILE)
    is_model = path.endswith(_MODEL_FILE)
    suffix_pattern = f"(?:{_RESULT_FILE}|{_MODEL_FILE})"
    runs = (
        _filter_stage_objects(
            objects.filter(is_result | is_model), "model_analysis", suffix_pattern
        )
        .groupBy(*VERSION_COLUMNS)
        .agg(
            F.bool_or(is_result).alias("has_result"),
            F.bool_or(is_model).alias("has_model"),
        )
    )
    return with_row_number(
        materialize(runs), VERSION_COLUMNS[:1], VERSION_COLUMNS[1:], "version_no"
    )


def get_latest_exports(objects: DataFrame) -> DataFrame:
    """Return each trial's latest completed export, ordered by name, and its count of completed exports."""
    completed = objects.filter(F.col("object_path").endswith(_EXPORT_FILE))
    latest_export_sql = "max(struct(parts[8] AS export_name, object_path)) AS newest"
    return (
        _filter_stage_objects(
            completed, "model_training", f"[0-9]+/export/exporter/[0-9]+/{_EXPORT_FILE}"
        )
        .groupBy(*VERSION_COLUMNS, F.expr("parts[5] AS trial"))
        .agg(F.count("*").alias("export_count"), F.expr(latest_export_sql))
        .select(*VERSION_COLUMNS, "trial", "export_count", "newest.*")
    )


def _filter_stage_objects(
    objects: DataFrame, stage: str, suffix_pattern: str
) -> DataFrame:
    """Keep objects at <code>/run/<data version>/<stage>/<model version>/<suffix> and extract their versions."""
    path_pattern = (
        rf"\A[^/]+/run/{STAMP_PATTERN}/{stage}/{STAMP_PATTERN}/{suffix_pattern}\z"
    )
    return (
        objects.filter(F.col("object_path").rlike(path_pattern))
        .selectExpr("object_path", "split(object_path, '/') AS parts")
        .selectExpr(
            "*",
            "parts[0] AS code_version",
            "parts[2] AS data_version",
            "parts[4] AS model_version",
        )
    )
