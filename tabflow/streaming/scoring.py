"""Streaming inference on prediction requests."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.execution import collect_metadata
from tabflow.operators.scoring import predict_as_of
from tabflow.sources.models import SavedModel, load_models
from tabflow.sources.versioned import VersionedTable
from tabflow.streaming.sinks import StreamingTable


def build_prediction_stream(
    requests_df: DataFrame,
    read_bundles: Callable[[], DataFrame],
    timestamp_col: str,
    passthrough_cols: Sequence[str],
    folder: str,
) -> StreamingTable:
    """Build a stream that scores each request with the model deployed as of its ``timestamp_col``.

    ``read_bundles`` is called for every micro-batch, so deployments take effect without a restart.
    The weights of each deployment are loaded once and then cached.
    Each batch writes one partition with ``passthrough_cols``, ``model_id`` and ``prediction``; a
    replayed batch overwrites its own partition.
    """

    def score_batch(batch_df: DataFrame, models: Sequence, batch_id: int) -> DataFrame:
        batch_id_col = F.lit(batch_id).cast("bigint").alias("batch_id")
        return predict_as_of(batch_df, models, timestamp_col).select(
            *passthrough_cols, "model_id", "prediction", batch_id_col
        )

    model_cache: dict[tuple, SavedModel] = {}

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        bundles_df = read_bundles().filter("deployed_at IS NOT NULL")
        deployments = list(
            map(
                tuple,
                collect_metadata(
                    bundles_df.select("model_id", "deployed_at"), "deployments"
                ),
            )
        )
        if uncached_ids := [
            deployment[0] for deployment in deployments if deployment not in model_cache
        ]:
            models = load_models(
                bundles_df.filter(F.col("model_id").isin(uncached_ids))
            )
            model_cache.update(
                {(model.model_id, model.deployed_at): model for model in models}
            )
        table.replace(
            score_batch(
                batch_df,
                [model_cache[deployment] for deployment in deployments],
                batch_id,
            )
        )

    schema = score_batch(requests_df, [], 0).schema
    table = VersionedTable(
        requests_df.sparkSession, folder, "predictions", schema, ["batch_id"]
    )
    return StreamingTable(requests_df, write_batch, folder, table)
