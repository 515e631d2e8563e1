"""Cluster execution utilities: shared storage, size checks and concurrent jobs.

Two session settings control when operators switch to their large-data plans:

``spark.tabflow.maxGroupRows``
    Maximum number of rows per key that a single task may sort or join.
``spark.tabflow.maxBroadcastBytes``
    Maximum number of bytes of a lookup table or model weights to broadcast at once.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from tabflow.functions.columns import column, quoted

MAX_GROUP_ROWS = "spark.tabflow.maxGroupRows"
MAX_BROADCAST_BYTES = "spark.tabflow.maxBroadcastBytes"

# Only metadata (features, versions, models) is collected to the driver, and only up to these limits.
MAX_METADATA_ROWS = 100_000
MAX_METADATA_BYTES = 256 << 20

_BYTES_PER_FIELD = 16
_BYTES_PER_NUMBER = 8


class TooLargeError(ValueError):
    """Raised when data that must fit in a single process exceeds its size limit."""


def max_group_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_GROUP_ROWS, "1000000"))


def max_broadcast_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(64 << 20)))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tabflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[None]:
    """Persist ``df`` for the duration of the block. Partitions lost with an executor are recomputed."""
    df.persist()
    try:
        yield
    finally:
        df.unpersist()


def collect_metadata(
    df: DataFrame, description: str, limit: int = MAX_METADATA_ROWS
) -> list[Row]:
    """Collect all rows of a small metadata table, raising ``TooLargeError`` rather than truncating.

    The first pass fetches rows small enough that ``limit`` of them fit within the byte limit. For larger
    rows it fetches only the size, and a second pass collects them once the total is known to fit.
    """
    row_bytes = estimate_row_bytes(df)
    sized_rows = df.select(
        row_bytes, F.when(row_bytes <= MAX_METADATA_BYTES // limit, F.struct("*"))
    ).take(limit + 1)
    if len(sized_rows) > limit:
        raise TooLargeError(f"Found more than {limit:,} {description}.")
    check_size_limit(sum(row_bytes for row_bytes, _ in sized_rows), description)
    rows = [row for _, row in sized_rows]
    return df.collect() if None in rows else rows


def check_size_limit(size: int, description: str) -> None:
    """Raise ``TooLargeError`` if ``size`` bytes is too large to hold in one process or to broadcast."""
    if size > MAX_METADATA_BYTES:
        raise TooLargeError(
            f"The {description} take {size:,} bytes; at most {MAX_METADATA_BYTES:,} are allowed."
        )


def collect_distinct_values(df: DataFrame, name: str) -> list:
    """Return the sorted distinct values of a version or partition column."""
    rows = collect_metadata(df.select(column(name)).distinct(), f"values of {name}")
    return sorted(row[0] for row in rows)


def create_local_table(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a small, size-checked DataFrame that is safe to broadcast.

    The rows are embedded in the query plan, so reading them does not start a Python worker.
    """
    rows = list(islice(rows, MAX_METADATA_ROWS + 1))
    if len(rows) > MAX_METADATA_ROWS:
        raise TooLargeError(
            f"A local table may have at most {MAX_METADATA_ROWS:,} rows."
        )
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    spark_schema = spark_schema.toNullable()
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(spark_schema))
    check_size_limit(arrow_table.nbytes, "rows of a local table")
    return spark.createDataFrame(arrow_table, spark_schema)


def materialize_metadata(df: DataFrame, description: str) -> DataFrame:
    """Materialize ``df`` as a size-checked local table that is safe to broadcast."""
    rows = collect_metadata(df, description)
    return create_local_table(
        df.sparkSession, (row.asDict(True) for row in rows), df.schema
    )


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's in-memory size in bytes, including strings and nested collections."""
    return F.expr(
        " + ".join(
            _value_bytes_sql(quoted(field.name), field.dataType) for field in df.schema
        )
    )


def _value_bytes_sql(value: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType | BinaryType):
        size_sql = f"octet_length({value})"
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        size_sql = f"array_size({value}) * {_BYTES_PER_NUMBER}L"
    elif isinstance(data_type, ArrayType):
        size_sql = f"aggregate({value}, 0L, (_sum, _part) -> _sum + {_value_bytes_sql('_part', data_type.elementType)})"
    elif isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        size_sql = _value_bytes_sql(f"map_entries({value})", ArrayType(entry_type))
    elif isinstance(data_type, StructType) and data_type.fields:
        size_sql = " + ".join(
            _value_bytes_sql(f"{value}.{quoted(field.name)}", field.dataType)
            for field in data_type
        )
    else:
        return f"{_BYTES_PER_FIELD}L"
    return f"{_BYTES_PER_FIELD}L + coalesce({size_sql}, 0)"


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` to check whether its estimated size is within the broadcast limit."""
    total_bytes = df.agg(F.sum(estimate_row_bytes(df))).first()[0]
    return (total_bytes or 0) <= max_broadcast_bytes(df.sparkSession)


def groups_fit_in_task(df: DataFrame, by: Sequence[str]) -> bool:
    """Count rows per group to check whether every group fits in a single task."""
    counts_df = df.groupBy(*by).agg(F.count("*").alias("_rows"))
    return counts_df.where(f"_rows > {max_group_rows(df.sparkSession)}").isEmpty()


def submit(
    pool: ThreadPoolExecutor, spark: SparkSession, action: Callable[[], Any]
) -> Future:
    """Submit ``action`` to ``pool``, inheriting the caller's job group, tags and scheduler pool."""
    return pool.submit(inheritable_thread_target(spark)(action))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [submit(pool, spark, action) for action in actions]
        return [future.result() for future in futures]
