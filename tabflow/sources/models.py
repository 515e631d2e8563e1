"""Model bundle serialization. A bundle is one table row containing a network's weights and transform."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tabflow.execution import collect_metadata, create_local_table
from tabflow.functions.network import InputEncoder, Regressor
from tabflow.functions.versions import NAME_SEPARATOR

MODEL_IDENTITY_SCHEMA = "model_id bigint, code_version string, data_version string, model_version string, trial_id bigint"
BUNDLE_SCHEMA = f"""{MODEL_IDENTITY_SCHEMA}, deployed_at timestamp_ntz,
    numeric_features array<string>, means array<double>, stds array<double>,
    categorical_features array<string>, vocabularies array<array<string>>,
    layers array<struct<weights: array<array<double>>, bias: array<double>>>, preprocessing string"""

# Enough for decades of daily retraining. Filter the bundles first if a store exceeds this limit.
MAX_MODELS = 10_000


@dataclass(frozen=True, eq=False)
class SavedModel:
    """A regressor with its version metadata. Imported models also have an ID and may have been deployed."""

    code_version: str
    data_version: str
    model_version: str
    trial_id: int
    regressor: Regressor
    model_id: int | None = None
    deployed_at: datetime | None = None

    @property
    def versions(self) -> tuple[str, str, str]:
        """The version tuple that identifies the model. It sorts chronologically within a code version."""
        return self.code_version, self.data_version, self.model_version

    @property
    def name(self) -> str:
        return NAME_SEPARATOR.join(self.versions)

    def identity(self) -> dict:
        """Return the values of the ``MODEL_IDENTITY_SCHEMA`` fields, keyed by name."""
        field_names = (
            "model_id",
            "code_version",
            "data_version",
            "model_version",
            "trial_id",
        )
        return {name: getattr(self, name) for name in field_names}


def get_deployment_history(models: Iterable[SavedModel]) -> list[SavedModel]:
    """Return the deployed models in deployment order. Each was the default until the next was deployed."""
    deployed_models = (model for model in models if model.deployed_at)
    return sorted(
        deployed_models, key=lambda model: (model.deployed_at, model.model_id)
    )


def to_bundles(spark: SparkSession, models: Iterable[SavedModel]) -> DataFrame:
    """Serialize ``models`` to a DataFrame with one self-contained row per model."""
    return create_local_table(spark, map(_to_row, models), BUNDLE_SCHEMA)


def load_models(bundles_df: DataFrame) -> list[SavedModel]:
    """Load all models in ``bundles_df``, sorted by version and trial ID."""
    models = map(_from_row, collect_metadata(bundles_df, "models", MAX_MODELS))
    return sorted(models, key=lambda model: (model.versions, model.trial_id))


def load_last_deployed(bundles_df: DataFrame) -> SavedModel | None:
    """Return the most recently deployed model, or None if there is none. The highest ID breaks ties."""
    deployed_df = bundles_df.filter("deployed_at IS NOT NULL")
    row = deployed_df.orderBy(F.desc("deployed_at"), F.desc("model_id")).first()
    return _from_row(row) if row else None


def _to_row(model: SavedModel) -> dict:
    encoder = model.regressor.encoder
    layers = model.regressor.layers
    return {
        **model.identity(),
        "deployed_at": model.deployed_at,
        "numeric_features": list(encoder.moments),
        "means": [mean for mean, _ in encoder.moments.values()],
        "stds": [std for _, std in encoder.moments.values()],
        "categorical_features": list(encoder.vocabularies),
        "vocabularies": list(encoder.vocabularies.values()),
        "layers": [
            {"weights": weights.tolist(), "bias": bias.tolist()}
            for weights, bias in layers
        ],
        "preprocessing": model.regressor.preprocessing,
    }


def _from_row(row: Row) -> SavedModel:
    encoder = InputEncoder(
        dict(zip(row.numeric_features, zip(row.means, row.stds), strict=True)),
        dict(zip(row.categorical_features, row.vocabularies, strict=True)),
    )
    layers = [(np.array(layer.weights), np.array(layer.bias)) for layer in row.layers]
    versions = row.code_version, row.data_version, row.model_version
    regressor = Regressor(encoder, layers, row.preprocessing)
    return SavedModel(*versions, row.trial_id, regressor, row.model_id, row.deployed_at)
