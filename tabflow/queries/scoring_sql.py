"""DuckDB reference queries for the scoring jobs."""

from tabflow.queries.rentals_sql import TEXTS, default_scoring_cte, scoring_cte

PREDICT_REQUESTS = f"""{default_scoring_cte("serving_requests")}
SELECT request_id, datetime, model_id, prediction FROM scored"""

PREDICT_LABELLED = f"""{default_scoring_cte("(SELECT * FROM rental_examples WHERE split = 'test')")}
SELECT example_id, data_version, {", ".join(TEXTS)}, count AS label, prediction,
       prediction - count AS error
FROM scored"""

MODEL_BUNDLE_ROUNDTRIP = f"""{scoring_cte("SELECT r.*, model_id FROM serving_requests r, saved_models")}
SELECT model_id, code_version || '__' || data_version || '__' || model_version AS version_name,
       (4 + len(season_vocab) + len(weather_vocab) + len(daytype_vocab))::INT AS input_width,
       parameter_count, coalesce(requests, 0) AS request_count,
       prediction_mean, prediction_min, prediction_max
FROM saved_models
JOIN (SELECT model_id, sum(len(weights) + 1)::BIGINT AS parameter_count FROM units GROUP BY model_id)
USING (model_id)
LEFT JOIN (SELECT model_id, count(*) AS requests, avg(prediction) AS prediction_mean,
                  min(prediction) AS prediction_min, max(prediction) AS prediction_max
           FROM scored GROUP BY model_id) USING (model_id)"""
