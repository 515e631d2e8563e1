"""Stage 2: fit a transform on each delivery's train split and save the transformed examples."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tabflow.execution import run_concurrently, collect_distinct_values
from tabflow.operators.preprocessing import (
    FittedPreprocessing,
    Preprocessing,
    fit_preprocessing,
    preprocessing_tables,
)
from tabflow.operators.transform import FittedTransform
from tabflow.plans.deliveries import read_validated_deliveries
from tabflow.sources.csv_files import Source
from tabflow.sources.store import RunStore
from tabflow.sources.versioned import VersionedTable
from tabflow.spec import SPLITS, TRAIN, FeatureSpec


def transform(
    store: RunStore,
    source: Source,
    code_version: str,
    spec: FeatureSpec,
    data_version: str | None = None,
    preprocessing: Preprocessing | None = None,
) -> DataFrame:
    """Transform each delivery in ``source`` and return the saved examples.

    All deliveries are fitted in one pass and written in a second, shuffle-free pass. Only the
    partitions for these deliveries are overwritten.

    Custom ``preprocessing`` replaces the default. It is fitted and saved per delivery, defines the
    feature columns of the examples, and is exported with the model during training.
    """
    df = read_validated_deliveries(store, source, code_version, spec, data_version)
    versions = (
        [data_version] if data_version else collect_distinct_values(df, "data_version")
    )
    folder = store.transform_folder(code_version)
    groups = [(version,) for version in versions]
    if preprocessing and versions:
        df = reduce(
            DataFrame.union,
            (_preprocess_delivery(df, preprocessing, folder, v) for v in versions),
        )
        spec = replace(
            spec, numeric=preprocessing.numeric, categorical=preprocessing.categorical
        )
    else:
        for stale_table in preprocessing_tables(store.spark, folder, ["data_version"]):
            stale_table.clear(groups)
    train_df = df.filter(F.col("split") == TRAIN)
    fitted = FittedTransform.fit(
        train_df, spec, ["data_version"], groups, scale=preprocessing is None
    )

    table = _examples_table(store, code_version, fitted)
    examples_df = fitted.transform(df)
    run_concurrently(
        store.spark,
        lambda: table.replace(
            examples_df, [(version, s) for version in versions for s in SPLITS]
        ),
        lambda: fitted.save(folder),
    )
    return table.read(data_version=versions)


def _preprocess_delivery(
    df: DataFrame, preprocessing: Preprocessing, folder: str, data_version: str
) -> DataFrame:
    delivery_df = df.filter(F.col("data_version") == data_version)
    fitted = fit_preprocessing(
        delivery_df.filter(F.col("split") == TRAIN), preprocessing.stages
    )
    fitted.save(folder, data_version=data_version)
    return fitted.transform(delivery_df)


def load_preprocessing(
    store: RunStore, code_version: str, data_version: str
) -> FittedPreprocessing | None:
    """Load the custom preprocessing for a data version, or return None if it used the default."""
    try:
        return FittedPreprocessing.load(
            store.spark, store.transform_folder(code_version), data_version=data_version
        )
    except FileNotFoundError:
        return None


def load_transform(
    store: RunStore, code_version: str, data_versions: Sequence[str]
) -> FittedTransform:
    """Load the saved transforms for the given data versions."""
    folder = store.transform_folder(code_version)
    return FittedTransform.load(store.spark, folder, data_version=list(data_versions))


def read_examples(
    store: RunStore, code_version: str, fitted: FittedTransform
) -> DataFrame:
    """Read the examples produced by ``fitted``. Filtering on ``split`` prunes partitions."""
    versions = [data_version for (data_version,) in fitted.moments]
    return _examples_table(store, code_version, fitted).read(data_version=versions)


def _examples_table(
    store: RunStore, code_version: str, fitted: FittedTransform
) -> VersionedTable:
    """Return the examples table (ID, keys, features and label), omitting columns unused in training."""
    spec = fitted.spec
    partition_by = ["data_version", "split"]
    types = {field.name: field.dataType for field in fitted.raw_schema}
    types |= dict.fromkeys(spec.numeric, DoubleType()) | dict.fromkeys(
        partition_by, StringType()
    )
    names = dict.fromkeys(
        [spec.row_id, *partition_by, *spec.serving_columns, spec.label]
    )
    schema = StructType(
        [StructField(name, types[name]) for name in names if name is not None]
    )
    folder = store.transform_folder(code_version)
    options = {"compression": "snappy"}
    return VersionedTable(
        store.spark, folder, "examples", schema, partition_by, options=options
    )
