"""Read a stage's input data and resolve column types for CSV sources."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, StringType

from tabflow.operators.schema import to_struct_type
from tabflow.plans.baselines import get_active_baseline
from tabflow.sources.csv_files import Source, is_csv, read_dataset
from tabflow.sources.store import RunStore
from tabflow.sources.versioned import VersionedTable
from tabflow.spec import FeatureSpec

ColumnTypes = Mapping[str, DataType]


def read_deliveries(
    spark: SparkSession,
    source: Source,
    data_version: str | None = None,
    types: ColumnTypes | None = None,
    default_types: ColumnTypes | None = None,
) -> DataFrame:
    """Read ``source`` as a single delivery if ``data_version`` is given; otherwise require that column."""
    df = read_dataset(spark, source, types, default_types)
    if data_version is not None:
        return df.withColumn("data_version", F.lit(data_version))
    if "data_version" not in df.columns:
        raise ValueError("Give a data version: the data has no data_version column.")
    return df


def read_new_deliveries(
    store: RunStore,
    source: Source,
    code_version: str,
    spec: FeatureSpec,
    data_version: str | None = None,
    types: ColumnTypes | None = None,
) -> DataFrame:
    """Read deliveries so that CSV files produce the same validation results as an equivalent table.

    CSV schema inference cannot distinguish numeric strings from numbers, or type an empty column. Both
    are resolved from the active baseline, or from the column roles in ``spec`` if there is no baseline yet.
    """
    if not is_csv(store.spark, source):
        return read_deliveries(store.spark, source, data_version)
    default_types = dict.fromkeys([*spec.numeric, spec.label], DoubleType())
    default_types |= dict.fromkeys(
        ["data_version", spec.key, *spec.categorical], StringType()
    )
    default_types |= _load_saved_types(
        store.frozen.schemas, code_version, get_active_baseline(store, code_version)
    )
    string_types = {
        name: dtype for name, dtype in default_types.items() if dtype == StringType()
    }
    return read_deliveries(
        store.spark,
        source,
        data_version,
        string_types | dict(types or {}),
        default_types,
    )


def read_validated_deliveries(
    store: RunStore,
    source: Source,
    code_version: str,
    spec: FeatureSpec,
    data_version: str | None,
) -> DataFrame:
    """Read deliveries, using the schema saved by the validation stage for CSV files when available."""
    saved_types = (
        _load_saved_types(store.profiles.schemas, code_version, data_version)
        if is_csv(store.spark, source)
        else {}
    )
    return read_new_deliveries(
        store,
        source,
        code_version,
        spec,
        data_version,
        saved_types and {spec.row_id: LongType()} | saved_types,
    )


def _load_saved_types(
    schemas: VersionedTable, code_version: str, data_version: str | None
) -> dict[str, DataType]:
    schema = schemas.read(code_version=code_version, data_version=data_version)
    return {field.name: field.dataType for field in to_struct_type(schema)}
