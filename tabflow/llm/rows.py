"""Helpers for passing Python rows to and from Spark as Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 1024


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def rows_to_arrow_table(rows: Sequence[tuple], schema: pa.Schema) -> pa.Table:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.table(
        [pa.array(values, field.type) for values, field in zip(columns, schema)],
        schema=schema,
    )


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func`` in order, using small batches to limit memory use."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                yield from zip(
                    *batch.slice(start, _ROWS_PER_BATCH).to_pydict().values()
                )

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for output_rows in batched(func(iter_rows(batches)), _ROWS_PER_BATCH):
            yield from rows_to_arrow_table(output_rows, arrow_schema).to_batches()

    return df.mapInArrow(map_partition, schema)
