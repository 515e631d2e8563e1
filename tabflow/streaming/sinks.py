"""Streaming sinks that update Parquet tables with exactly-once semantics across restarts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabflow.execution import (
    cached,
    run_concurrently,
    collect_distinct_values,
    create_local_table,
)
from tabflow.operators.joins import null_safe_join
from tabflow.sources.files import exists
from tabflow.sources.versioned import VersionedTable

# The staging table holds one batch at a time. A _SUCCESS marker indicates that the batch is fully written.
_STAGING_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


@dataclass(frozen=True)
class StreamingTable:
    """A stream and the output table that it maintains under ``folder``.

    Offsets and state are checkpointed in the same directory, so a recreated stream resumes where it stopped.
    """

    stream: DataFrame
    write_batch: Callable[[DataFrame, int], None]
    folder: str
    table: VersionedTable

    def start(self, **trigger_options) -> StreamingQuery:
        """Start the query in the background, passing ``trigger_options`` to ``DataStreamWriter.trigger``."""
        writer = self.stream.writeStream.outputMode("update").foreachBatch(
            self.write_batch
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/stream_state")
        return (
            writer.trigger(**trigger_options) if trigger_options else writer
        ).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the output table."""
        self.start(availableNow=True).awaitTermination()
        return self.table.read()


def build_aggregate_upsert_sink(
    aggregates_df: DataFrame,
    folder: str,
    keys: Sequence[str],
    build_report: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingTable:
    """Build a sink that upserts streaming aggregates into a ``totals`` table, with an optional ``report`` table.

    Spark's state store counts each row once and emits updated aggregates for the changed ``keys``.
    Both tables are partitioned by the first key, which must not be null. Each batch rewrites only
    the affected partitions, and ``build_report`` receives their complete aggregates. There is no
    watermark, so late data is never dropped and the state keeps one entry per key.

    Merged partitions are staged before they are published. If a run is interrupted while publishing,
    the replayed batch publishes the staged copy instead of merging with a partially written table.
    """
    spark = aggregates_df.sparkSession
    partition_col = keys[0]
    staging_path = f"{folder}/staged"
    totals_table = VersionedTable(
        spark, folder, "totals", aggregates_df.schema, [partition_col]
    )
    outputs = {totals_table: lambda merged_df: merged_df}
    if build_report:
        report_schema = build_report(
            create_local_table(spark, [], aggregates_df.schema)
        ).schema
        outputs[
            VersionedTable(spark, folder, "report", report_schema, [partition_col])
        ] = build_report

    def stage_batch(df: DataFrame, batch_id: int) -> None:
        writer = df.withColumn("staged_batch", F.lit(batch_id)).write.partitionBy(
            "staged_batch"
        )
        writer.options(**_STAGING_WRITE_OPTIONS).mode("overwrite").parquet(staging_path)

    def merge_updates(updates_df: DataFrame) -> DataFrame:
        existing_df = totals_table.read(
            **{partition_col: collect_distinct_values(updates_df, partition_col)}
        )
        return updates_df.unionByName(
            null_safe_join(existing_df, updates_df, keys, "left_anti")
        )

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        if exists(spark, f"{staging_path}/_SUCCESS") and exists(
            spark, f"{staging_path}/staged_batch={batch_id}"
        ):
            # The batch is already staged, but the state store only commits if it is fully consumed.
            updates_df.write.format("noop").mode("append").save()
        elif totals_table.exists():
            with cached(updates_df):
                stage_batch(merge_updates(updates_df), batch_id)
        else:
            stage_batch(updates_df, batch_id)
        merged_df = spark.read.schema(aggregates_df.schema).parquet(staging_path)
        run_concurrently(
            spark,
            *(
                partial(table.replace, transform(merged_df))
                for table, transform in outputs.items()
            ),
        )

    return StreamingTable(aggregates_df, write_batch, folder, list(outputs)[-1])
