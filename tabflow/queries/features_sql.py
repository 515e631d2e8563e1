"""DuckDB reference queries for the feature engineering jobs."""

from tabflow.queries.rentals_sql import CATEGORIES, READINGS, TEXTS, TRAIN, each, texts

_FINITE = "IF(isfinite(@::DOUBLE), @::DOUBLE, NULL)"
_MOMENTS = f"""avg({_FINITE}) AS mean_@,
    IF(min({_FINITE}) = max({_FINITE}), 1, stddev_pop({_FINITE})) AS scale_@"""
_Z_SCORE = f"({_FINITE} - mean_@) / scale_@"
_TRAIN_MOMENTS = f"(SELECT {each(_MOMENTS, READINGS, ', ')} FROM {TRAIN})"
_SCALED = each(f"{_Z_SCORE} AS @", READINGS, ", ")

TRANSFORM_DELIVERIES = f"""
SELECT example_id, data_version, split, {", ".join(TEXTS)}, {_SCALED}, count
FROM rental_examples
LEFT JOIN (SELECT data_version, {each(_MOMENTS, READINGS, ", ")} FROM {TRAIN} GROUP BY data_version)
USING (data_version)"""

APPLY_SAVED_TRANSFORM = f"""
SELECT request_id, {", ".join(TEXTS)}, {_SCALED} FROM serving_requests, {_TRAIN_MOMENTS}"""

_INDEXED_FEATURES = ["area", *CATEGORIES]

FIT_VOCABULARIES = f"""
SELECT feature, value, count(*) AS value_count,
       row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, value) - 1 AS vocab_index
FROM {texts(TRAIN, _INDEXED_FEATURES)} WHERE value IS NOT NULL GROUP BY feature, value"""

_INDEX = "coalesce((SELECT vocab_index FROM vocabulary WHERE feature = '@' AND value = e.@), -1)"

VOCABULARY_LOOKUP = f"""
WITH vocabulary AS ({FIT_VOCABULARIES})
SELECT example_id, {each(f"{_INDEX} AS @_index", _INDEXED_FEATURES, ", ")} FROM rental_examples e"""

_ENTRIES = (
    "coalesce(list(value ORDER BY vocab_index) FILTER (feature = '@'), []) AS @_values"
)
_VOCABULARIES = f"(SELECT {each(_ENTRIES, CATEGORIES, ', ')} FROM ({FIT_VOCABULARIES}))"
_ONE_HOT = "list_transform(@_values, lambda v: IF(v = @, 1, 0))"

ONE_HOT_INDICATORS = f"""
SELECT request_id, {each(f"{_ONE_HOT} AS @_hot", CATEGORIES, ", ")} FROM serving_requests, {_VOCABULARIES}"""

ASSEMBLE_FEATURES = f"""
SELECT example_id, split,
       [{each(f"coalesce({_Z_SCORE}, 0)", READINGS, ", ")}]
       || {each(f"{_ONE_HOT}::DOUBLE[]", CATEGORIES, " || ")} AS features,
       count AS label
FROM rental_examples, {_TRAIN_MOMENTS}, {_VOCABULARIES}"""

_DERIVED = f"""(
    SELECT *, atemp - temp AS chill, season || '|' || weather AS crossed,
           IF(isfinite(windspeed), windspeed, mean_windspeed) AS wind
    FROM {{}}, {_TRAIN_MOMENTS})"""


def _engineered_features_sql(key: str, source: str) -> str:
    return f"""
WITH fitted AS (
    SELECT {each(_MOMENTS, ["chill", "wind"], ", ")}, min(humidity) AS low, max(humidity) AS high
    FROM {_DERIVED.format(TRAIN)}),
vocabulary AS (
    SELECT crossed, row_number() OVER (ORDER BY count(*) DESC, crossed) - 1 AS place
    FROM {_DERIVED.format(TRAIN)} WHERE crossed IS NOT NULL GROUP BY crossed)
SELECT {key}, {each(_Z_SCORE, ["chill"])} AS chill_z,
       (humidity - low) / nullif(high - low, 0) AS humidity_unit,
       {each(_Z_SCORE, ["wind"])} AS wind_z, coalesce(place, -1) AS cross_index
FROM {_DERIVED.format(source)} LEFT JOIN vocabulary USING (crossed), fitted"""


CUSTOM_PREPROCESSING = _engineered_features_sql("example_id", "rental_examples")
SERVE_USER_PREPROCESSING = _engineered_features_sql("request_id", "serving_requests")

_USER_SCALED = ["temp", "chill", "humidity"]

# Model inputs produced by the custom preprocessing for each labelled validation row.
USER_MODEL_INPUTS = f"""
WITH derived AS (SELECT *, atemp - temp AS chill, weather || '|' || daytype AS crossed FROM rental_examples),
fitted AS (SELECT {each(_MOMENTS, _USER_SCALED, ", ")} FROM derived WHERE split = 'train'),
vocabulary AS (
    SELECT crossed, row_number() OVER (ORDER BY count(*) DESC, crossed) - 1 AS place
    FROM derived WHERE split = 'train' AND crossed IS NOT NULL GROUP BY crossed)
SELECT example_id, {each(f"coalesce({_Z_SCORE}, 0) AS @_z", _USER_SCALED, ", ")},
       coalesce(place, -1) AS cross_index, count AS label
FROM derived LEFT JOIN vocabulary USING (crossed), fitted WHERE split = 'val' AND count IS NOT NULL"""
