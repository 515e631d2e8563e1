"""DuckDB reference queries for the drift jobs."""

from tabflow.queries.rentals_sql import (
    BASELINE,
    CATEGORIES,
    TRAIN,
    distance,
    category_frequencies_sql,
)

REQUESTS_WITH_DAY = "(SELECT *, requested_at::DATE AS span_day FROM serving_requests)"
UNNEST_CATEGORIES = f"unnest({CATEGORIES}) AS feature"
ABOVE_THRESHOLD = "coalesce(distance > 0.01, false)"

DRIFT_FROM_BASELINE = f"""
WITH new AS {category_frequencies_sql(TRAIN, "data_version,")},
base AS (SELECT * FROM {category_frequencies_sql(BASELINE)}
         JOIN (SELECT DISTINCT data_version, feature FROM new) USING (feature))
SELECT data_version, feature, round(abs(new_share - base_share), 9) AS distance, value AS top_value,
       base_share, new_share, distance > 0.01 AS drifted
FROM (SELECT data_version, feature, value, coalesce(base.share, 0) AS base_share,
             coalesce(new.share, 0) AS new_share
      FROM new FULL JOIN base USING (data_version, feature, value))
WHERE feature IN (SELECT feature FROM base)
QUALIFY row_number() OVER (PARTITION BY data_version, feature ORDER BY distance DESC, value) = 1"""

TRAINING_SERVING_SKEW = f"""
SELECT *, distance > 0.01 AS skewed FROM (
    SELECT feature, (sum(t.n) OVER (PARTITION BY feature))::BIGINT AS train_values,
           (sum(s.n) OVER (PARTITION BY feature))::BIGINT AS serving_values,
           round(abs(coalesce(t.share, 0) - coalesce(s.share, 0)), 9) AS distance, value AS top_value
    FROM {category_frequencies_sql(TRAIN)} t FULL JOIN {category_frequencies_sql("serving_requests")} s USING (feature, value))
WHERE train_values > 0 AND serving_values > 0
QUALIFY row_number() OVER (PARTITION BY feature ORDER BY distance DESC, top_value) = 1"""

DRIFT_SERIES = f"""
WITH daily AS {category_frequencies_sql(REQUESTS_WITH_DAY, "span_day,")},
spans AS (SELECT span_day, lag(span_day) OVER (ORDER BY span_day) AS previous_day
          FROM {REQUESTS_WITH_DAY} GROUP BY span_day)
SELECT *, {ABOVE_THRESHOLD} AS drifted FROM (
    SELECT span_day, feature, previous_day,
           {distance("daily WHERE span_day = g.span_day AND feature = g.feature",
                     "daily WHERE span_day = g.previous_day AND feature = g.feature")} AS distance
    FROM (SELECT *, {UNNEST_CATEGORIES} FROM spans WHERE previous_day IS NOT NULL) g)"""

BASELINE_REFRESH = f"""
WITH delivered AS {category_frequencies_sql(TRAIN, "data_version,")},
deliveries AS (SELECT DISTINCT data_version FROM {TRAIN}),
in_force AS (
    SELECT c.code_version, d.data_version, coalesce(
        (SELECT m.data_version FROM saved_models m SEMI JOIN deliveries USING (data_version)
         WHERE m.code_version = c.code_version AND m.data_version < d.data_version
           AND m.deployed_at IS NOT NULL ORDER BY m.deployed_at DESC, m.model_id DESC LIMIT 1),
        (SELECT min(data_version) FROM deliveries)) AS baseline_version
    FROM (SELECT DISTINCT code_version FROM saved_models) c, deliveries d)
SELECT *, {ABOVE_THRESHOLD} AS drifted FROM (
    SELECT code_version, data_version, feature, baseline_version,
           {distance("delivered WHERE data_version = g.data_version AND feature = g.feature",
                     "delivered WHERE data_version = g.baseline_version AND feature = g.feature")}
           AS distance
    FROM (SELECT *, {UNNEST_CATEGORIES} FROM in_force) g)"""

_AREA_FILTER = "WHERE area = g.area AND feature = g.feature"

AREA_SKEW = f"""
WITH trained AS {category_frequencies_sql(TRAIN, "area,")}, served AS {category_frequencies_sql("serving_requests", "area,")}
SELECT *, {ABOVE_THRESHOLD} AS skewed FROM (
    SELECT area, feature,
           (SELECT coalesce(sum(n), 0)::BIGINT FROM trained {_AREA_FILTER}) AS train_values,
           (SELECT coalesce(sum(n), 0)::BIGINT FROM served {_AREA_FILTER}) AS serving_values,
           {distance(f"served {_AREA_FILTER}", f"trained {_AREA_FILTER}")} AS distance
    FROM (SELECT DISTINCT area, {UNNEST_CATEGORIES} FROM serving_requests WHERE area IS NOT NULL) g)"""
