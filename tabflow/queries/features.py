"""Feature engineering jobs that convert prepared rows into model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.execution import materialize, new_scratch_path
from tabflow.functions.versions import version_stamp
from tabflow.operators import preprocessing
from tabflow.operators.evaluation import filter_labelled
from tabflow.operators.scoring import apply_preprocessing, with_prediction
from tabflow.operators.transform import FittedTransform, vocabulary_table
from tabflow.operators.vocabulary import fit_vocabulary, with_indexes, with_indicators
from tabflow.plans.training import train
from tabflow.plans.transform import transform
from tabflow.queries.rentals import (
    CODE_VERSION,
    RENTALS,
    examples,
    create_run_store,
    serving_requests,
    train_examples,
)
from tabflow.spec import VAL

_INDEXED_FEATURES = ("area", *RENTALS.categorical)
_ENGINEERED_FEATURES = ("chill_z", "humidity_unit", "wind_z", "cross_index")


def transform_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transform stage: scale each delivery with its own training statistics and save it."""
    return transform(
        create_run_store(spark), examples(spark, data_dir), CODE_VERSION, RENTALS
    )


def fit_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save full vocabularies for the categorical features and the high-cardinality area column."""
    vocab_table = vocabulary_table(spark, new_scratch_path(spark, "transform"))
    vocab_table.replace(
        fit_vocabulary(train_examples(spark, data_dir), _INDEXED_FEATURES),
        zip(_INDEXED_FEATURES),
    )
    return vocab_table.read()


def vocabulary_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the area and categorical features as training vocabulary indexes, with -1 for unseen values."""
    vocab_df = materialize(
        fit_vocabulary(train_examples(spark, data_dir), _INDEXED_FEATURES)
    )
    output_cols = {name: f"{name}_index" for name in _INDEXED_FEATURES}
    indexed_df = with_indexes(examples(spark, data_dir), vocab_df, output_cols)
    return indexed_df.select("example_id", *output_cols.values())


def one_hot_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each request's categorical features using the training vocabularies."""
    vocab_df = fit_vocabulary(train_examples(spark, data_dir), RENTALS.categorical)
    output_cols = {name: f"{name}_hot" for name in RENTALS.categorical}
    encoded_df = with_indicators(
        serving_requests(spark, data_dir), vocab_df, output_cols
    )
    return encoded_df.select("request_id", *output_cols.values())


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dense feature vector and label for each example."""
    fitted = FittedTransform.fit(train_examples(spark, data_dir), RENTALS)
    label = F.col(RENTALS.label).alias("label")
    return fitted.assemble(examples(spark, data_dir)).select(
        "example_id", "split", "features", label
    )


def apply_saved_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload a fitted training transform, then use it to scale the serving requests."""
    folder = new_scratch_path(spark, "transform")
    FittedTransform.fit(train_examples(spark, data_dir), RENTALS).save(folder)
    scaled_df = FittedTransform.load(spark, folder).transform(
        serving_requests(spark, data_dir)
    )
    return scaled_df.select("request_id", *RENTALS.serving_columns)


def custom_preprocessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute four engineered features from row-level expressions and training statistics."""
    return (
        _fit_custom_preprocessing(spark, data_dir)
        .transform(examples(spark, data_dir))
        .select("example_id", *_ENGINEERED_FEATURES)
    )


def serve_user_preprocessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the custom preprocessing, then compute the same features for the serving requests."""
    folder = new_scratch_path(spark, "preprocessing")
    _fit_custom_preprocessing(spark, data_dir).save(folder)
    loaded = preprocessing.FittedPreprocessing.load(spark, folder)
    return loaded.transform(serving_requests(spark, data_dir)).select(
        "request_id", *_ENGINEERED_FEATURES
    )


def train_with_user_preprocessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on four custom features and score raw validation rows with the reloaded model export."""
    z_score_inputs = {
        "temp_z": "temp",
        "chill_z": F.col("atemp") - F.col("temp"),
        "humidity_z": "humidity",
    }
    cross_index = preprocessing.VocabularyIndex(
        F.concat("weather", F.lit("|"), "daytype")
    )
    stages = [
        {name: preprocessing.z_score(value) for name, value in z_score_inputs.items()}
        | {"cross_index": cross_index},
        {name: F.coalesce(name, F.lit(0.0)) for name in z_score_inputs},
    ]
    definition = preprocessing.Preprocessing(
        stages, numeric=tuple(z_score_inputs), categorical=("cross_index",)
    )
    store = create_run_store(spark)
    df = examples(spark, data_dir)
    data_version = version_stamp()
    transform(store, df, CODE_VERSION, RENTALS, data_version, definition)
    (model,) = train(store, CODE_VERSION, [data_version]).best_models()

    scored_df = with_prediction(
        filter_labelled(df, RENTALS.label, VAL), model.regressor
    )
    label = F.col(RENTALS.label).alias("label")
    return apply_preprocessing(scored_df, model.regressor).select(
        "example_id", *z_score_inputs, "cross_index", label, "prediction"
    )


def _fit_custom_preprocessing(
    spark: SparkSession, data_dir: str
) -> preprocessing.FittedPreprocessing:
    stages = [
        {
            "chill_z": preprocessing.z_score(F.col("atemp") - F.col("temp")),
            "humidity_unit": preprocessing.unit_range("humidity"),
            "wind": preprocessing.fill_with_mean("windspeed"),
            "cross_index": preprocessing.VocabularyIndex(
                F.concat("season", F.lit("|"), "weather")
            ),
        },
        {"wind_z": preprocessing.z_score("wind")},
    ]
    return preprocessing.fit_preprocessing(train_examples(spark, data_dir), stages)
