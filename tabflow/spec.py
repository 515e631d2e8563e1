"""Feature specification that defines the role of each column in a dataset."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

TRAIN, VAL, TEST = SPLITS = ("train", "val", "test")
TRAINING, SERVING = ENVIRONMENTS = ("TRAINING", "SERVING")

DRIFT_THRESHOLD = 0.01


@dataclass(frozen=True)
class FeatureSpec:
    """The feature, label and passthrough columns of a dataset.

    Attributes:
        key: A human-readable row identifier. It is passed through and need not be unique.
        categorical: String features, one-hot encoded.
        numeric: Numeric features, standardized.
        label: The numeric target column.
        training_only: Other columns that are unavailable at serving time.
        row_id: An optional unique integer ID column that is stored with the examples.
        drift_threshold: The maximum allowed change in a category's relative frequency.
        skew_threshold: The equivalent threshold between serving data and the baseline.
    """

    key: str
    categorical: tuple[str, ...]
    numeric: tuple[str, ...]
    label: str
    training_only: tuple[str, ...] = ()
    row_id: str | None = None
    drift_threshold: float = DRIFT_THRESHOLD
    skew_threshold: float = DRIFT_THRESHOLD

    @property
    def features(self) -> tuple[str, ...]:
        return (*self.categorical, *self.numeric)

    @property
    def serving_columns(self) -> tuple[str, ...]:
        return (self.key, *self.features)

    @property
    def not_in_serving(self) -> tuple[str, ...]:
        return (*self.training_only, self.label)

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.serving_columns, *self.not_in_serving)

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, json_str: str) -> FeatureSpec:
        fields = json.loads(json_str).items()
        return cls(
            **{name: tuple(v) if isinstance(v, list) else v for name, v in fields}
        )
