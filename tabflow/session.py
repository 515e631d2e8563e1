"""Default SparkSession configuration for the library's jobs. They also run on any other session."""

from __future__ import annotations

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One training run compiles more classes than Spark's default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session_builder() -> SparkSession.Builder:
    """Master, memory and ``spark.checkpoint.dir`` are left to the cluster's configuration."""
    return SparkSession.builder.appName("tabflow").config(map=SPARK_CONF)
