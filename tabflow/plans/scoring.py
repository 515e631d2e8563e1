"""Batch scoring into a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.functions.columns import column
from tabflow.operators.scoring import with_prediction
from tabflow.sources.models import SavedModel
from tabflow.sources.versioned import VersionedTable


def score_to_table(
    df: DataFrame,
    model: SavedModel | None,
    passthrough_cols: Sequence[str],
    output_dir: str,
) -> DataFrame:
    """Write ``passthrough_cols``, ``model_id`` and ``prediction`` to the ``predictions`` table in ``output_dir``.

    ``df`` is raw data and only needs the model's features. If ``model`` is None, the table is empty.
    """
    regressor, model_id = (model.regressor, model.model_id) if model else (None, None)
    scored_df = with_prediction(df, regressor).select(
        *map(column, passthrough_cols),
        F.lit(model_id).cast("bigint").alias("model_id"),
        "prediction",
    )
    table = VersionedTable(df.sparkSession, output_dir, "predictions", scored_df.schema)
    table.replace(scored_df)
    return table.read()
