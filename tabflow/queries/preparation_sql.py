"""DuckDB reference queries for the data preparation jobs."""

from tabflow.queries.rentals_sql import (
    DATA_COLUMNS,
    LIST_COLUMNS,
    MAE,
    RMSE,
    each,
    explode_slices_sql,
)

_SPLIT = """CASE WHEN row_position < 6 * n // 10 THEN 'train'
    WHEN row_position < 8 * n // 10 THEN 'val' ELSE 'test' END"""

_PREPARED = f"""(
SELECT * REPLACE (
    CASE season WHEN 1 THEN 'spring' WHEN 2 THEN 'summer' WHEN 3 THEN 'fall' WHEN 4 THEN 'winter'
        ELSE season::VARCHAR END AS season,
    CASE weather WHEN 1 THEN 'clear' WHEN 2 THEN 'cloudy' WHEN 3 THEN 'light rain'
        WHEN 4 THEN 'heavy rain' ELSE weather::VARCHAR END AS weather),
    CASE WHEN holiday = 1 THEN 'holiday' WHEN workingday = 1 THEN 'workingday'
        ELSE 'weekend' END AS daytype,
    {_SPLIT} AS split
FROM (SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS row_position, count(*) OVER () AS n
      FROM raw_rentals))"""

PREPARE_SPLITS = f"""
SELECT row_id, split, nullif(datetime, '') AS datetime, {", ".join(DATA_COLUMNS[1:])} FROM {_PREPARED}"""

PREPARE_SERVING_SAMPLE = (
    f"SELECT row_id, {', '.join(DATA_COLUMNS[:8])} FROM {_PREPARED}"
)

SPLIT_CHRONOLOGICAL = f"""
SELECT row_id, datetime, row_position, {_SPLIT} AS split
FROM (SELECT *, row_number() OVER (ORDER BY datetime NULLS FIRST, row_id) - 1 AS row_position,
             count(*) OVER () AS n FROM raw_rentals)"""

SPLIT_HASHED = """
SELECT row_id, datetime, (('0x' || md5(coalesce(datetime, ''))[:15])::BIGINT % 10)::INT AS bucket,
       CASE WHEN bucket < 6 THEN 'train' WHEN bucket < 8 THEN 'val' ELSE 'test' END AS split
FROM raw_rentals"""

UNWRAP_FEATURES_AND_LABEL = f"""
SELECT record_id, {each("IF(len(l.@) = 1, l.@[1], NULL) AS @", DATA_COLUMNS[:8], ", ")},
       IF(len(l.count) = 1, l.count[1], NULL) AS label,
       ({each("IF(len(l.@) = 1, 0, 1)", LIST_COLUMNS, " + ")})::INT AS bad_lists
FROM feature_lists l"""

PREVIEW_ROWS = f"""
SELECT data_version, split,
       (row_number() OVER (PARTITION BY data_version, split ORDER BY example_id))::INT AS row_no,
       example_id, {", ".join(DATA_COLUMNS)}
FROM rental_examples QUALIFY row_no <= 5"""

_Z_SCORE = """(@ - (SELECT avg(@) FROM prepared WHERE split = 'train' AND isfinite(@::DOUBLE)))
    / (SELECT IF(min(@) = max(@), 1, stddev_pop(@)) FROM prepared
       WHERE split = 'train' AND isfinite(@::DOUBLE)) AS z_@"""

HOLDOUT_ERROR_REPORT = f"""
WITH prepared AS {_PREPARED},
scored AS (
    SELECT *, 120 + 12 * z_temp - 29 * z_humidity + IF(daytype = 'workingday', 60, 0) AS prediction
    FROM (SELECT *, {each(_Z_SCORE, ["temp", "humidity"], ", ")} FROM prepared WHERE split = 'test'))
SELECT slice, count(*) AS example_count, avg(count) AS label_mean,
       avg(prediction) AS prediction_mean, {RMSE} AS rmse, {MAE} AS mae
FROM {explode_slices_sql("scored")} WHERE count IS NOT NULL AND isfinite(prediction) GROUP BY slice"""
