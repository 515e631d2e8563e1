"""DuckDB reference queries for the final output of the streaming jobs."""

from tabflow.queries.drift_sql import ABOVE_THRESHOLD, REQUESTS_WITH_DAY
from tabflow.queries.rentals_sql import (
    BASELINE,
    CATEGORIES,
    MAE,
    NUMBERS,
    RMSE,
    TEST,
    TRAIN,
    default_scoring_cte,
    distance,
    numbers,
    scoring_cte,
    category_frequencies_sql,
    explode_slices_sql,
    texts,
)

_WITH_LIVE_MODEL = """
SELECT *, (SELECT model_id FROM saved_models WHERE deployed_at <= requested_at
           ORDER BY deployed_at DESC, model_id DESC LIMIT 1) AS model_id
FROM serving_requests"""

STREAM_PREDICT = f"""{scoring_cte(_WITH_LIVE_MODEL)}
SELECT request_id, datetime, model_id, prediction FROM scored"""

_FILE_FILTER = (
    "WHERE data_version = g.data_version AND split = g.split AND feature = g.feature"
)

STREAM_VALIDATE = f"""
WITH new AS {category_frequencies_sql("rental_examples", "data_version, split,")}, base AS {category_frequencies_sql(BASELINE)}
SELECT *, {ABOVE_THRESHOLD} AS drifted FROM (
    SELECT *, {distance(f"new {_FILE_FILTER}", "base WHERE feature = g.feature")} AS distance
    FROM (SELECT data_version, split, feature, count(*) AS num_rows,
                 count(*) - count(value) AS num_missing, count(value) - count(n) AS num_unexpected
          FROM {texts("rental_examples", CATEGORIES)} LEFT JOIN base USING (feature, value)
          GROUP BY data_version, split, feature) g)"""

STREAM_PROFILE = f"""
SELECT data_version, feature, count(*) AS num_rows, count(*) - count(value) AS num_missing,
       count(x) AS num_finite, count(*) FILTER (x = 0) AS num_zeros, avg(x) AS mean,
       stddev_pop(x) AS std, min(x) AS min, max(x) AS max
FROM {numbers("rental_examples", NUMBERS)} GROUP BY data_version, feature"""

STREAM_SERVING_SKEW = f"""
WITH daily AS {category_frequencies_sql(REQUESTS_WITH_DAY, "span_day,")}, trained AS {category_frequencies_sql(TRAIN)}
SELECT *, {ABOVE_THRESHOLD} AS skewed FROM (
    SELECT *, {distance("daily WHERE span_day = g.span_day AND feature = g.feature",
                        "trained WHERE feature = g.feature")} AS distance
    FROM (SELECT span_day, feature, count(value) AS num_values
          FROM {texts(REQUESTS_WITH_DAY, CATEGORIES)} GROUP BY span_day, feature) g)"""

STREAM_SLICED_METRICS = f"""{default_scoring_cte(TEST)}
SELECT data_version, slice, count(*) AS example_count, {RMSE} AS rmse, {MAE} AS mae
FROM {explode_slices_sql("scored")} GROUP BY data_version, slice"""
