"""DuckDB reference queries for the evaluation jobs."""

from itertools import combinations

from tabflow.queries.rentals_sql import (
    CATEGORIES,
    LIST_COLUMNS,
    MAE,
    METRICS,
    RMSE,
    TEST,
    default_scoring_cte,
    each,
    scoring_cte,
    slice_name,
    explode_slices_sql,
)

_SCORED_TEST = default_scoring_cte(TEST)
_SCORED_OWN_TEST = scoring_cte(
    f"SELECT t.*, model_id FROM {TEST} t JOIN saved_models USING (data_version)"
)

SPLIT_METRICS = f"""{default_scoring_cte("(SELECT * FROM rental_examples WHERE count IS NOT NULL)")}
SELECT split, {METRICS} FROM scored GROUP BY split"""

SLICED_METRICS = f"{_SCORED_TEST} SELECT slice, {METRICS} FROM {explode_slices_sql('scored')} GROUP BY slice"

CROSSED_SLICES = _SCORED_TEST + " UNION ALL ".join(
    f"""SELECT {slice_name(first)} AS first_slice, {slice_name(second)} AS second_slice, {METRICS}
    FROM scored GROUP BY {first}, {second}"""
    for first, second in combinations(CATEGORIES, 2)
)

AREA_STATION_METRICS = _SCORED_TEST + " UNION ALL ".join(
    f"SELECT {slice_name(name)} AS slice, {METRICS} FROM scored GROUP BY {name}"
    for name in ("area", "station_id")
)

_LIST_SLICES = """IF(len(l.@) > 0,
    list_distinct(list_transform(l.@, lambda v: coalesce('@:' || v, '@'))), ['@'])"""
_RECORDS = f"""(
SELECT {each("IF(len(l.@) = 1, l.@[1], NULL) AS @", LIST_COLUMNS, ", ")},
       ['Overall'] || {each(_LIST_SLICES, CATEGORIES, " || ")} AS slices
FROM feature_lists l)"""

LIST_FEATURE_SLICES = f"""{default_scoring_cte(_RECORDS)}
SELECT slice, {METRICS}
FROM (SELECT *, unnest(slices) AS slice FROM scored) WHERE count IS NOT NULL GROUP BY slice"""

CUSTOM_METRICS = f"""{_SCORED_TEST}
SELECT slice, count(*) AS example_count, avg(prediction - count) AS bias,
       max(abs(prediction - count)) AS max_error, median(abs(prediction - count)) AS median_error,
       sqrt(avg((ln(1 + greatest(prediction, 0)) - ln(1 + greatest(count, 0))) ** 2)) AS rmsle
FROM {explode_slices_sql("scored")} GROUP BY slice"""

SELECT_SLICES = f"""{_SCORED_OWN_TEST}
SELECT model_id, slice, count(*) AS example_count, {RMSE} AS rmse, {MAE} AS mae
FROM (SELECT *, unnest(['Overall', {slice_name("weather")}]) AS slice FROM scored)
GROUP BY model_id, slice"""

METRIC_HISTORY = f"""{_SCORED_OWN_TEST}
SELECT model_id, code_version, data_version, model_version,
       (row_number() OVER (PARTITION BY code_version ORDER BY data_version, model_version))::INT
       AS version_no,
       errors.* EXCLUDE (model_id)
FROM saved_models
JOIN (SELECT model_id, {METRICS} FROM scored GROUP BY model_id) errors USING (model_id)"""

REEVALUATE_MODELS = f"""{scoring_cte(f"SELECT t.*, model_id FROM {TEST} t, saved_models")}
SELECT model_id, slice, {METRICS} FROM {explode_slices_sql("scored")} GROUP BY model_id, slice"""
