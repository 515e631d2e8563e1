"""DuckDB reference queries for the jobs that process uploaded CSV files."""

from tabflow.queries.rentals_sql import (
    DATA_COLUMNS,
    LIST_COLUMNS,
    READINGS,
    TEXTS,
    each,
)

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^,"]*'
_IS_INTEGER = "regexp_full_match({}, '[+-]?[0-9]{{1,18}}')"
_IS_NUMBER = r"regexp_full_match({}, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')"

_PARSED_FILES = f"""WITH
parsed AS MATERIALIZED (
    SELECT *, IF(regexp_full_match(line, '({_CSV_FIELD_PATTERN})(,({_CSV_FIELD_PATTERN}))*'),
        list_transform(regexp_extract_all(line || ',', '({_CSV_FIELD_PATTERN}),', 1),
                       lambda f: IF(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)),
        NULL) AS fields
    FROM csv_lines),
headers AS (SELECT * FROM parsed WHERE line_no = 1 AND fields IS NOT NULL),
names AS (
    SELECT file_id, environment, width, feature, min(place)::INT AS column_no
    FROM (SELECT *, len(fields) AS width, unnest(fields) AS feature,
                 generate_subscripts(fields, 1) AS place FROM headers) GROUP BY ALL),
cells AS (
    SELECT n.*, p.line_no, nullif(p.fields[column_no], '') AS value
    FROM names n LEFT JOIN parsed p ON p.file_id = n.file_id AND p.line_no > 1 AND len(p.fields) = width),
typed AS (
    SELECT file_id, environment, feature, column_no, count(line_no) AS records, count(value) AS present,
           count(*) FILTER ({_IS_INTEGER.format("value")}) AS integers,
           count(*) FILTER ({_IS_NUMBER.format("value")}) AS numbers,
           CASE WHEN present = 0 THEN NULL WHEN integers = present THEN 'INT'
                WHEN numbers = present THEN 'FLOAT' ELSE 'STRING' END AS found_type
    FROM cells GROUP BY file_id, environment, feature, column_no)"""

_RULE_APPLIES = "NOT coalesce(list_contains(not_in_environment, environment), false)"
_WRONG_TYPE = "coalesce(found_type <> value_type AND (found_type, value_type) <> ('INT', 'FLOAT'), false)"

CSV_INFER_TYPES = f"""{_PARSED_FILES}
SELECT file_id, column_no, feature AS column_name, found_type AS value_type,
       present AS num_present, records - present AS num_missing
FROM typed"""

_TYPES = ["VARCHAR"] * 4 + [
    "DOUBLE",
    "DOUBLE",
    "BIGINT",
    "DOUBLE",
    "BIGINT",
    "BIGINT",
    "BIGINT",
]
_VALUES = [f"nullif(fields[{position}], '')" for position in range(1, 12)]
_BAD_VALUE = " OR ".join(
    "NOT " + (_IS_INTEGER if sql_type == "BIGINT" else _IS_NUMBER).format(value_expr)
    for value_expr, sql_type in zip(_VALUES[4:], _TYPES[4:])
)
_DECODED = ", ".join(
    f"IF(error IS NULL, {value_expr}, NULL)::{sql_type} AS {col_name}"
    for value_expr, sql_type, col_name in zip(_VALUES, _TYPES, DATA_COLUMNS)
)

CSV_DECODE_TYPED = f"""{_PARSED_FILES}
SELECT file_id, line_no, error, {_DECODED}
FROM (SELECT *, CASE
          WHEN file_id NOT IN (SELECT file_id FROM headers WHERE fields = {DATA_COLUMNS}) THEN 'bad_header'
          WHEN fields IS NULL THEN 'malformed' WHEN len(fields) <> 11 THEN 'field_count'
          WHEN {_BAD_VALUE} THEN 'bad_value' END AS error
      FROM parsed WHERE environment = 'TRAINING' AND line_no > 1)"""

_COLUMN_ANOMALIES = f"""
SELECT file_id, feature, environment, 'missing_column' AS code
FROM headers, schema_rules WHERE {_RULE_APPLIES} AND NOT list_contains(fields, feature)
UNION ALL
SELECT file_id, feature, environment, IF(value_type IS NULL, 'unexpected_column', 'not_in_environment')
FROM names LEFT JOIN schema_rules USING (feature) WHERE value_type IS NULL OR NOT ({_RULE_APPLIES})"""

CHECK_COLUMNS = _PARSED_FILES + _COLUMN_ANOMALIES

CHECK_TYPES = f"""{_PARSED_FILES}
SELECT file_id, feature, value_type AS expected_type, found_type AS observed_type, present AS num_values,
       present - CASE value_type WHEN 'INT' THEN integers WHEN 'FLOAT' THEN numbers ELSE 0 END AS num_bad
FROM typed JOIN schema_rules USING (feature) WHERE {_WRONG_TYPE}"""

# The rows of the anomaly report, without their descriptions.
ANOMALY_CODES = f"""{_PARSED_FILES},
ruled AS (SELECT * FROM typed JOIN schema_rules USING (feature) WHERE {_RULE_APPLIES})
SELECT file_id, feature, replace(code, 'not_in_environment', 'unexpected_column') AS code
FROM ({_COLUMN_ANOMALIES})
UNION SELECT file_id, feature, 'wrong_type' FROM ruled WHERE {_WRONG_TYPE}
UNION SELECT file_id, feature, 'low_presence' FROM ruled
WHERE records > 0 AND present / records < min_fraction
UNION SELECT file_id, feature, IF(value_type = 'STRING', 'unexpected_values', 'out_of_range')
FROM ruled JOIN cells USING (file_id, feature)
WHERE NOT {_WRONG_TYPE} AND value IS NOT NULL
  AND IF(value_type = 'STRING', NOT list_contains(domain_values, value),
         try_cast(value AS DOUBLE) < domain_min OR try_cast(value AS DOUBLE) > domain_max)"""

_NUMBER = "try_cast(value AS DOUBLE)"
_PIVOTED = [
    each("max(value) FILTER (feature = '@') AS @", TEXTS, ", "),
    each("max(z) FILTER (feature = '@') AS @", READINGS, ", "),
    "max(try_cast(value AS BIGINT)) FILTER (feature = 'count') AS count",
]

CSV_TO_EXAMPLES = f"""{_PARSED_FILES},
body AS (
    SELECT file_id, line_no, CASE WHEN place <= 6 * n // 10 THEN 'train'
                                  WHEN place <= 8 * n // 10 THEN 'val' ELSE 'test' END AS split
    FROM (SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS place,
                 count(*) OVER (PARTITION BY file_id) AS n
          FROM csv_lines WHERE environment = 'TRAINING' AND line_no > 1)),
judged AS (
    SELECT *, {_IS_INTEGER.format("value")} AS whole, {_IS_NUMBER.format("value")} AS is_number,
           IF(is_number AND isfinite({_NUMBER}), {_NUMBER}, NULL) AS x
    FROM cells JOIN body USING (file_id, line_no)),
fitted AS (
    SELECT file_id, feature, avg(x) AS mean, IF(min(x) = max(x), 1, stddev_pop(x)) AS scale,
           CASE WHEN bool_and(whole) THEN 'INT' WHEN bool_and(is_number) THEN 'FLOAT' ELSE 'STRING' END AS kind
    FROM judged WHERE split = 'train' AND value IS NOT NULL GROUP BY file_id, feature),
usable AS (
    SELECT file_id FROM headers WHERE list_has_all(fields, {LIST_COLUMNS})
    INTERSECT SELECT file_id FROM fitted WHERE feature = 'count' AND kind = 'INT'
    EXCEPT SELECT file_id FROM fitted WHERE feature IN {tuple(READINGS)} AND kind = 'STRING'),
records AS (
    SELECT file_id, line_no, {", ".join(_PIVOTED)},
           bool_or(kind = 'INT' AND NOT whole OR kind = 'FLOAT' AND NOT is_number) AS misfit
    FROM (SELECT *, round((x - mean) / scale, 9) AS z FROM judged LEFT JOIN fitted USING (file_id, feature))
    GROUP BY file_id, line_no)
SELECT file_id, line_no, split,
       CASE WHEN usable.file_id IS NULL THEN 'bad_schema' WHEN records.line_no IS NULL THEN 'bad_line'
            WHEN misfit THEN 'bad_value' END AS error,
       {each("IF(error IS NULL, records.@, NULL) AS @", LIST_COLUMNS, ", ")}
FROM body LEFT JOIN records USING (file_id, line_no) LEFT JOIN usable USING (file_id)"""
