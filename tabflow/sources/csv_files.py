"""Readers and writers for CSV files with headers: typed datasets, splits, and numbered raw lines.

Files of any size are parsed line by line and in parallel. A field either contains no commas or double
quotes, or is double-quoted with inner quotes doubled. Blank lines are skipped. Any other line that does
not match the header fails the read, so an unclosed quote cannot silently consume subsequent lines.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tabflow.execution import run_concurrently, fits_broadcast
from tabflow.functions.columns import column
from tabflow.functions.csv_fields import (
    INTEGER_TEXT,
    field_value,
    full_match,
    split_fields,
)
from tabflow.sources.files import exists, has_glob_matches, require_safe_overwrite
from tabflow.spec import SPLITS, TRAIN, TRAINING

# Use standard quoting and no trimming so that every non-empty string survives a round trip.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_STRICT_OPTIONS = {"enforceSchema": False, "mode": "FAILFAST"}
# With Unicode noncharacters as delimiter and quote, Spark validates and skips each header without splitting lines.
_RAW_LINE_OPTIONS = (
    CSV_OPTIONS
    | _STRICT_OPTIONS
    | {"multiLine": False, "sep": "\ufffe", "quote": "\uffff"}
)

# Lowercase null markers commonly found in numeric columns of exported data.
NUMERIC_NULL_VALUES = ("n/a", "na", "none", "null")
_FLOAT_PATTERN = (
    r"(?i)[+-]?(?:(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:e[+-]?[0-9]++)?|nan|inf|infinity)"
)

# Spark's minimum file split size under the default configuration.
_MIN_BLOCK_BYTES = 4 << 20


@dataclass(frozen=True)
class CsvDataset:
    """CSV files with headers, or a directory of CSV splits.

    With ``multi_line``, quoted fields may contain line breaks. Each file is then read by a single task and
    unclosed quotes cannot be detected, so only enable it for files from a trusted producer.
    """

    path: str
    multi_line: bool = False


Source = DataFrame | CsvDataset | str


def is_csv(spark: SparkSession, source: Source) -> bool:
    if not isinstance(source, str):
        return isinstance(source, CsvDataset)
    return (
        source.endswith(".csv")
        or bool(_find_split_paths(spark, source))
        or has_glob_matches(spark, f"{source}/*.csv")
    )


def read_dataset(
    spark: SparkSession,
    source: Source,
    column_types: Mapping[str, DataType] | None = None,
    fallback_types: Mapping[str, DataType] | None = None,
) -> DataFrame:
    """Read a Parquet table, CSV files with headers, or a directory of CSV splits. DataFrames pass through.

    CSV columns use ``column_types`` where specified. The rest are inferred as bigint, double or string from
    all values in the train split, or in all files if there is no train split. Columns with no values to
    infer from use ``fallback_types``, defaulting to string.
    """
    if not is_csv(spark, source):
        return spark.read.parquet(source) if isinstance(source, str) else source
    dataset = CsvDataset(source) if isinstance(source, str) else source
    split_paths, column_types = _find_split_paths(spark, dataset.path), dict(
        column_types or {}
    )
    inference_paths = (
        [split_paths[TRAIN]]
        if TRAIN in split_paths
        else list(split_paths.values()) or [dataset.path]
    )
    raw_df = _read_csv_as_strings(spark, inference_paths, dataset.multi_line)
    inferred_types = _infer_column_types(
        raw_df, [name for name in raw_df.columns if name not in column_types]
    )
    column_types = {**(fallback_types or {}), **inferred_types, **column_types}
    schema = StructType(
        [
            StructField(name, column_types.get(name, StringType()))
            for name in raw_df.columns
        ]
    )
    return (read_splits if split_paths else read_csv)(
        spark, dataset.path, schema, dataset.multi_line
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, multi_line: bool = False
) -> DataFrame:
    """Read CSV files with headers, failing on any header, record or value that does not match ``schema``.

    Empty fields are read as null, as are ``NUMERIC_NULL_VALUES`` in non-string columns.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return _read_csv_as_strings(spark, [path], multi_line, schema.names).select(
        *map(_cast_column, schema)
    )


def _read_csv_as_strings(
    spark: SparkSession,
    paths: list[str],
    multi_line: bool,
    columns: list[str] | None = None,
) -> DataFrame:
    """Read all columns as strings. All files must share one header, which must match ``columns`` if given."""
    if multi_line:
        reader = spark.read.options(**CSV_OPTIONS, **_STRICT_OPTIONS)
        return (
            reader.schema(_build_string_schema(columns)) if columns else reader
        ).csv(paths)

    line = F.col("value")
    first_row = (
        spark.read.text(paths)
        .filter(F.trim(line) != "")
        .select(line, split_fields(line))
        .first()
    )
    if (
        first_row is None
        or first_row[1] is None
        or (columns and first_row[1] != columns)
    ):
        raise ValueError(
            f"{', '.join(paths)} must start with a header{f' of {columns}' if columns else ''}."
        )
    header, columns = first_row
    lines_df = (
        spark.read.schema(_build_string_schema([header]))
        .options(**_RAW_LINE_OPTIONS)
        .csv(paths)
    )
    parsed_df = lines_df.select(
        column(header).alias("value"), "_metadata.file_path"
    ).withColumn("fields", split_fields(line))
    parse_error = F.raise_error(
        F.format_string(
            f"Not a record of {len(columns)} fields in %s: %s", "file_path", line
        )
    )
    is_valid = F.array_size("fields") == len(columns)
    records_df = parsed_df.select(
        F.when(is_valid, F.col("fields")).otherwise(parse_error).alias("fields")
    )
    return records_df.select(
        *(
            field_value(F.col("fields")[index]).alias(name)
            for index, name in enumerate(columns)
        )
    )


def _build_string_schema(columns: list[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in columns])


def _infer_column_types(raw_df: DataFrame, columns: list[str]) -> dict[str, DataType]:
    """Infer the narrowest type that fits each column, omitting columns whose values are all missing."""
    if not columns:
        return {}
    value = F.col("col")
    types_by_rank = (LongType(), DoubleType(), StringType())
    type_rank = (
        F.when(full_match(value, INTEGER_TEXT), 0)
        .when(full_match(value, _FLOAT_PATTERN), 1)
        .otherwise(2)
    )
    values_df = raw_df.select(
        F.posexplode_outer(F.array(*map(column, columns)))
    ).filter(~_is_missing(value))
    return {
        columns[pos]: types_by_rank[rank]
        for pos, rank in values_df.groupBy("pos").agg(F.max(type_rank)).collect()
    }


def _is_missing(raw_value: Column) -> Column:
    return raw_value.isNull() | F.lower(raw_value).isin(*NUMERIC_NULL_VALUES)


def _cast_column(field: StructField) -> Column:
    raw_value = column(field.name)
    if isinstance(field.dataType, StringType):
        return raw_value
    cast_error = F.raise_error(
        F.concat(
            F.lit(f"{field.name} must be {field.dataType.simpleString()}, but holds "),
            raw_value,
        )
    )
    return F.coalesce(
        raw_value.try_cast(field.dataType), F.when(~_is_missing(raw_value), cast_error)
    ).alias(field.name)


def write_splits(df: DataFrame, folder: str) -> None:
    """Write the ``train``, ``val`` and ``test`` splits to ``folder`` as CSV, overwriting existing output.

    One filtered write per split avoids a sort and ensures that empty splits still get a header.
    """

    def write_split(split: str) -> None:
        split_df = df.filter(F.col("split") == split).drop("split")
        split_df.write.mode("overwrite").options(**CSV_OPTIONS).csv(f"{folder}/{split}")

    for split in SPLITS:
        require_safe_overwrite(df.sparkSession, f"{folder}/{split}")
    run_concurrently(
        df.sparkSession, *(partial(write_split, split) for split in SPLITS)
    )


def read_splits(
    spark: SparkSession, folder: str, schema: StructType | str, multi_line: bool = False
) -> DataFrame:
    """Read the CSV splits in ``folder`` into one DataFrame with a ``split`` column."""
    split_dfs = [
        read_csv(spark, path, schema, multi_line).withColumn("split", F.lit(split))
        for split, path in _find_split_paths(spark, folder).items()
    ]
    if not split_dfs:
        raise FileNotFoundError(f"{folder} holds none of the CSV datasets {SPLITS}.")
    return reduce(DataFrame.unionByName, split_dfs)


def _find_split_paths(spark: SparkSession, folder: str) -> dict[str, str]:
    """Map each existing split to its path: a directory like ``train`` or a file like ``train.csv``."""
    candidate_paths = (
        (split, f"{folder}/{split}{suffix}")
        for split in SPLITS
        for suffix in (".csv", "")
    )
    return {split: path for split, path in candidate_paths if exists(spark, path)}


def read_lines(
    spark: SparkSession, folder: str, environment: str = TRAINING
) -> DataFrame:
    """Read files as rows of (file_id, line_no, environment, line), where ``file_id`` is the file path.

    Large files are read in multiple blocks. A line number is the line's position in its block plus the
    line count of all preceding blocks. A second scan computes those counts, so lines are neither copied
    nor shuffled unless there are too many blocks to broadcast their offsets.
    """
    block_keys = ["file_id", "block", "block_length", "task"]
    lines_df = spark.read.text(folder).selectExpr(
        "_metadata.file_path AS file_id",
        "_metadata.file_block_start AS block",
        "_metadata.file_block_length AS block_length",
        "spark_partition_id() AS task",
        "monotonically_increasing_id() AS id",
        "value AS line",
    )
    cumulative_line_count = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy("block")
    )
    offsets_df = (
        lines_df.groupBy(*block_keys)
        .agg(F.count("*").alias("lines"), F.max("id").alias("last_id"))
        .select(*block_keys, (cumulative_line_count - F.col("last_id")).alias("shift"))
    )
    files_df = spark.read.format("binaryFile").load(folder)
    if fits_broadcast(
        files_df.selectExpr(
            "path", f"explode(sequence(0, length DIV {_MIN_BLOCK_BYTES}))"
        )
    ):
        offsets_df = F.broadcast(offsets_df)
    line_no = F.expr(
        "id + coalesce(shift, raise_error('The two scans cut the files differently; try again.'))"
    )
    return lines_df.join(offsets_df, block_keys, "left").select(
        "file_id",
        line_no.alias("line_no"),
        F.lit(environment).alias("environment"),
        "line",
    )
