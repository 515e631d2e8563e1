"""File sources for reading tables with Structured Streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

STATE_PARTITIONS_KEY = "spark.tabflow.statePartitions"

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_DEFAULT_STATE_PARTITIONS = 16


def create_streaming_session(spark: SparkSession) -> SparkSession:
    """Return a session configured for streaming aggregations, without modifying ``spark``.

    A new query permanently fixes its state partition count to the session's shuffle partition count, and
    commits every partition in each micro-batch. Aggregates need far fewer partitions than batch jobs, so
    the count is configured separately through ``STATE_PARTITIONS_KEY``.
    """
    shuffle_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
    state_partitions = int(
        spark.conf.get(
            STATE_PARTITIONS_KEY,
            str(min(shuffle_partitions, _DEFAULT_STATE_PARTITIONS)),
        )
    )
    if state_partitions == shuffle_partitions:
        return spark
    streaming_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - streaming_session.conf.getAll.items():
        streaming_session.conf.set(key, value)
    streaming_session.conf.set(_SHUFFLE_PARTITIONS_KEY, str(state_partitions))
    return streaming_session


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from ``path``, which may be a directory or a single file."""
    # Spark can only stream a single file through a glob, so use one that matches exactly this name.
    parent, separator, name = path.rstrip("/").rpartition("/")
    reader = (
        create_streaming_session(spark)
        .readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
    )
    return reader.parquet(f"{parent}{separator}{{{name}}}")
