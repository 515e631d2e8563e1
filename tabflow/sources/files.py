"""Utilities for inspecting paths on any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Matches every file name except Spark's output files: part-*, _* and .*
_NON_OUTPUT_FILE_GLOB = "{[^p_.]*,p,p[^a]*,pa,pa[^r]*,par,par[^t]*,part,part[^-]*}"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def has_glob_matches(spark: SparkSession, pattern: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def require_safe_overwrite(spark: SparkSession, folder: str) -> None:
    """Raise if ``folder`` contains anything other than previous Spark output, which is safe to overwrite."""
    if has_glob_matches(spark, f"{folder}/{_NON_OUTPUT_FILE_GLOB}"):
        raise FileExistsError(
            f"{folder} holds files that are not earlier output, and is left as it is."
        )


def any_data_file(spark: SparkSession, folder: str) -> str | None:
    """Return the path of any Spark part file directly under ``folder``, or None if there is none."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return None
    paths = (status.getPath() for status in file_system.listStatus(hadoop_path))
    return next(
        (path.toString() for path in paths if path.getName().startswith("part-")), None
    )
