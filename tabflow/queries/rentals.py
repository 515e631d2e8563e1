"""Schemas and readers for the rental tables: hourly docking station demand and training run history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.execution import new_scratch_path
from tabflow.functions.network import Regressor
from tabflow.operators.evaluation import default_slicings
from tabflow.operators.validation import Validator
from tabflow.sources.models import SavedModel, load_last_deployed, load_models
from tabflow.sources.store import CALL_SCHEMA, RunStore
from tabflow.spec import TRAIN, FeatureSpec
from tabflow.streaming.sources import read_parquet_stream

RENTALS = FeatureSpec(
    key="datetime",
    categorical=("season", "weather", "daytype"),
    numeric=("temp", "atemp", "humidity", "windspeed"),
    training_only=("casual", "registered"),
    label="count",
    row_id="example_id",
)

TEXT_COLUMNS = (RENTALS.key, *RENTALS.categorical)
NUMERIC_COLUMNS = (*RENTALS.numeric, *RENTALS.not_in_serving)
LIST_COLUMNS = (*RENTALS.serving_columns, RENTALS.label)
SLICINGS = default_slicings(RENTALS.categorical)

DELIVERY_KEY = ("data_version",)
DELIVERY_FILE_KEY = ("data_version", "split")

# Default code version for jobs that start with an empty store.
CODE_VERSION = "v1"

_MEASUREMENT_COLUMNS = "temp double, atemp double, humidity bigint, windspeed double"
_COUNT_COLUMNS = "casual bigint, registered bigint, count bigint"
_LOCATION_COLUMNS = "area string, station_id bigint"
_SERVING_COLUMNS = f"datetime string, season string, weather string, daytype string, {_MEASUREMENT_COLUMNS}"
DATA_COLUMNS = f"{_SERVING_COLUMNS}, {_COUNT_COLUMNS}"

SCHEMAS = {
    "rental_examples": f"example_id bigint, data_version string, split string, {_LOCATION_COLUMNS}, {DATA_COLUMNS}",
    "raw_rentals": f"""row_id bigint, {_LOCATION_COLUMNS}, datetime string, season bigint, holiday bigint,
        workingday bigint, weather bigint, {_MEASUREMENT_COLUMNS}, {_COUNT_COLUMNS}""",
    "serving_requests": f"request_id bigint, requested_at timestamp_ntz, {_LOCATION_COLUMNS}, {_SERVING_COLUMNS}",
    "csv_lines": "file_id bigint, line_no bigint, environment string, line string",
    "feature_lists": """record_id bigint, data_version string, datetime array<string>,
        season array<string>, weather array<string>, daytype array<string>, temp array<double>,
        atemp array<double>, humidity array<bigint>, windspeed array<double>, count array<bigint>""",
    "trial_reports": """job_id bigint, trial_id bigint, step bigint, rmse double,
        hidden_units_1 bigint, hidden_units_2 bigint, hidden_units_3 bigint, batch_size bigint,
        reported_at timestamp_ntz""",
    "store_objects": "object_path string, size_bytes bigint, written_at timestamp_ntz",
    "deploy_calls": CALL_SCHEMA,
    "saved_models": """model_id bigint, code_version string, data_version string,
        model_version string, trial_id bigint, deployed_at timestamp_ntz, means array<double>,
        stds array<double>, season_vocab array<string>, weather_vocab array<string>,
        daytype_vocab array<string>,
        layers array<struct<weights: array<array<double>>, bias: array<double>>>""",
    "schema_rules": """feature string, value_type string, min_fraction double, min_len bigint,
        max_len bigint, domain_values array<string>, domain_min double, domain_max double,
        drift_threshold double, not_in_environment array<string>""",
}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name``, applying its schema if one is declared in ``SCHEMAS``."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet_stream(spark, f"{data_dir}/{name}.parquet", SCHEMAS[name])


def examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "rental_examples")


def train_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return examples(spark, data_dir).filter(F.col("split") == TRAIN)


def serving_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "serving_requests")


def filter_first_delivery(df: DataFrame) -> DataFrame:
    """Filter to the earliest data version, collecting it first to allow predicate pushdown."""
    return df.filter(F.col("data_version") == df.agg(F.min("data_version")).first()[0])


def load_rules_validator(spark: SparkSession, data_dir: str) -> Validator:
    """Build a validator from the manually defined schema rules."""
    return Validator(table(spark, data_dir, "schema_rules"))


def saved_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the models from previous runs in model bundle format."""
    return table(spark, data_dir, "saved_models").withColumns(
        {
            "numeric_features": F.lit(list(RENTALS.numeric)),
            "categorical_features": F.lit(list(RENTALS.categorical)),
            "vocabularies": F.array(*(f"{name}_vocab" for name in RENTALS.categorical)),
            "preprocessing": F.lit(None).cast("string"),
        }
    )


def saved_models(spark: SparkSession, data_dir: str) -> list[SavedModel]:
    return load_models(saved_bundles(spark, data_dir))


def default_regressor(spark: SparkSession, data_dir: str) -> Regressor | None:
    """Return the most recently deployed model's regressor, or None if no model was deployed."""
    model = load_last_deployed(saved_bundles(spark, data_dir))
    return model.regressor if model else None


def create_run_store(spark: SparkSession) -> RunStore:
    """Create an empty run store in the shared scratch directory."""
    return RunStore(spark, new_scratch_path(spark, "store"))
