"""Partitioned tables in which each version can be overwritten independently."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property, partial
from itertools import takewhile

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabflow.execution import run_concurrently, create_local_table
from tabflow.functions.columns import quoted
from tabflow.sources.files import any_data_file, exists, require_safe_overwrite

# Code versions are free text. Those matching this pattern are used as directory names; the rest are hashed.
_SAFE_NAME_PATTERN = "[A-Za-z0-9_.-]{1,64}"
_CODE_FOLDER_SQL = rf"IF(code_version RLIKE r'\A{_SAFE_NAME_PATTERN}\z', code_version, md5(code_version))"

# Characters that Spark percent-encodes in partition directory names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def code_folder(code_version: str) -> str:
    """Return the partition value for a code version: the version itself if path-safe, else its MD5 hash."""
    if re.fullmatch(_SAFE_NAME_PATTERN, code_version):
        return code_version
    return hashlib.md5(code_version.encode(), usedforsecurity=False).hexdigest()


class VersionedTable:
    """A table stored at ``folder/name``, with one partition per version.

    Data is stored as plain partitioned Parquet (or CSV) that any Spark job can read. Reads always
    use the declared schema and return an empty DataFrame until the first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        options: Mapping[str, object] | None = None,
    ):
        self.spark = spark
        self.path = f"{folder.rstrip('/')}/{name}"
        self.partition_by = list(partition_by)
        self._declared = schema
        self._format = file_format
        self._options = dict(options or {})
        self._folders = [
            "code_folder" if key == "code_version" else key for key in partition_by
        ]

    @cached_property
    def schema(self) -> StructType:
        schema = self._declared
        return (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()

    def exists(self, *partition_values) -> bool:
        """Return whether the table, or the partition with the given leading values, exists."""
        return exists(self.spark, self._folder(partition_values))

    def read(self, **filters) -> DataFrame:
        """Read the rows matching ``filters``, which map each column to a value or a list of allowed values.

        Scalar filters on the leading partition columns restrict file listing to that partition directory.
        """
        scalar_filter_cols = {
            name for name, value in filters.items() if not isinstance(value, list)
        }
        partition_prefix = [
            filters.pop(name)
            for name in takewhile(scalar_filter_cols.__contains__, self.partition_by)
        ]
        if not self.exists(*partition_prefix):
            return create_local_table(self.spark, [], self.schema)
        reader = self.spark.read.format(self._format).schema(self.schema)
        df = reader.options(basePath=self.path, **self._options).load(
            self._folder(partition_prefix)
        )
        for name, value in filters.items():
            df = df.filter(F.col(name).isin(value))
        return df.selectExpr(*map(quoted, self.schema.names))

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` without modifying existing data."""
        self._writer(rows).mode("append").save(self.path)

    def replace(self, rows: DataFrame, partitions: Iterable[Sequence] = ()) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

        ``partitions`` lists partitions to overwrite even if ``rows`` has no data for them,
        in which case they are written as empty.
        """
        if not self.partition_by:
            require_safe_overwrite(self.spark, self.path)
        paths = [self._folder(partition) for partition in partitions]
        previous_files = (
            self._data_files(paths) if paths and self.exists() else [None] * len(paths)
        )
        writer = self._writer(rows).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").save(self.path)
        unchanged_paths = [
            path
            for path, old, new in zip(paths, previous_files, self._data_files(paths))
            if old == new
        ]
        run_concurrently(
            self.spark, *(partial(self._store_empty, path) for path in unchanged_paths)
        )

    def clear(self, partitions: Iterable[Sequence]) -> None:
        """Truncate the given ``partitions``, skipping any that do not exist."""
        if self.exists():
            existing_paths = [
                self._folder(partition)
                for partition in partitions
                if self.exists(*partition)
            ]
            run_concurrently(
                self.spark,
                *(partial(self._store_empty, path) for path in existing_paths),
            )

    def _data_files(self, paths: Sequence[str]) -> list[str | None]:
        return run_concurrently(
            self.spark, *(partial(any_data_file, self.spark, path) for path in paths)
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        select_exprs = [
            f"CAST({quoted(field.name)} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            for field in self.schema
        ]
        if "code_folder" in self._folders:
            select_exprs.append(f"{_CODE_FOLDER_SQL} AS code_folder")
        if rows.isLocal():
            # Driver-local DataFrames are small; coalesce to avoid writing one file per core.
            rows = rows.coalesce(1)
        writer = (
            rows.selectExpr(*select_exprs)
            .write.format(self._format)
            .options(**self._options)
        )
        return writer.partitionBy(*self._folders) if self._folders else writer

    def _store_empty(self, path: str) -> None:
        empty_df = create_local_table(self.spark, [], self.schema).drop(*self._folders)
        empty_df.write.format(self._format).options(**self._options).mode(
            "overwrite"
        ).save(path)

    def _folder(self, partition_values: Sequence) -> str:
        parts = [self.path]
        for name, value in zip(self._folders, partition_values):
            value_str = code_folder(value) if name == "code_folder" else str(value)
            parts.append(
                f"{name}={_PARTITION_ESCAPE_PATTERN.sub(lambda match: f'%{ord(match[0]):02X}', value_str)}"
            )
        return "/".join(parts)
