"""DuckDB reference queries for the schema and validation jobs."""

from tabflow.queries.rentals_sql import (
    BASELINE,
    CATEGORIES,
    DATA_COLUMNS,
    LIST_COLUMNS,
    NUMBERS,
    TEXTS,
    TRAIN,
    distance,
    each,
    numbers,
    category_frequencies_sql,
    texts,
)

_TYPE = f"""CASE WHEN '@' IN {tuple(TEXTS)} THEN 'STRING'
    WHEN '@' IN ('temp', 'atemp', 'windspeed') THEN 'FLOAT' ELSE 'INT' END"""

INFER_SCHEMA = each(
    f"""
SELECT data_version, '@' AS feature, list_position({DATA_COLUMNS}, '@')::INT AS column_no,
       {_TYPE} AS value_type, IF(count(@) = count(*), 1, 0)::DOUBLE AS min_fraction,
       IF({_TYPE} = 'STRING' AND count(DISTINCT @) BETWEEN 1 AND 100,
          list_sort(list_distinct(list(@::VARCHAR))), NULL) AS domain_values,
       true AS in_training, '@' NOT IN ('casual', 'registered', 'count') AS in_serving
FROM {TRAIN} GROUP BY data_version""",
    DATA_COLUMNS,
)

_BASELINE_SCHEMA = (
    f"(SELECT * FROM ({INFER_SCHEMA}) QUALIFY data_version = min(data_version) OVER ())"
)

_DRIFT = f"""SELECT * FROM (
    SELECT data_version, feature, 'drift',
           {distance("new WHERE data_version = g.data_version AND feature = g.feature",
                     "base WHERE feature = g.feature")} AS observed
    FROM (SELECT DISTINCT data_version, feature FROM new) g)
WHERE observed > 0.01"""

VALIDATE_DELIVERIES = f"""
WITH frozen AS (SELECT feature, min_fraction, domain_values FROM {_BASELINE_SCHEMA}),
cells AS ({each(f"SELECT data_version, '@' AS feature, @::VARCHAR AS value FROM {TRAIN}", DATA_COLUMNS)}),
new AS {category_frequencies_sql(TRAIN, "data_version,")}, base AS {category_frequencies_sql(BASELINE)}
SELECT data_version, feature, 'missing_values' AS code, (count(*) - count(value)) / count(*) AS observed
FROM cells JOIN frozen USING (feature) WHERE min_fraction = 1
GROUP BY data_version, feature HAVING observed > 0
UNION ALL
SELECT data_version, feature, 'unexpected_values',
       count(*) FILTER (NOT list_contains(domain_values, value)) / count(*) AS observed
FROM cells JOIN frozen USING (feature) WHERE value IS NOT NULL
GROUP BY data_version, feature HAVING observed > 0
UNION ALL
{_DRIFT}"""

STATISTICS_STORE_RERUN = f"""
SELECT data_version, feature, value, count(*) AS value_count, run_no
FROM (SELECT *, IF(data_version = max(data_version) OVER (), 2, 1) AS run_no
      FROM {texts("rental_examples", CATEGORIES)})
WHERE value IS NOT NULL AND (run_no = 1 OR split = 'train') GROUP BY ALL"""

CUSTOMIZE_SCHEMA = f"""
SELECT data_version, feature, coalesce(r.value_type, i.value_type) AS value_type,
       coalesce(r.min_fraction, i.min_fraction) AS min_fraction,
       coalesce(r.min_len, 1) AS min_len, coalesce(r.max_len, 1) AS max_len,
       list_sort(list_distinct(coalesce(r.domain_values, i.domain_values))) AS domain_values,
       domain_min, domain_max, drift_threshold,
       NOT coalesce(list_contains(not_in_environment, 'SERVING'), false) AS in_serving
FROM ({INFER_SCHEMA}) i LEFT JOIN schema_rules r USING (feature)"""

_LIST_SHAPE = f"""
SELECT data_version, '@' AS feature, {_TYPE} AS kind, count(@) = count(*) AS required,
       min(len(@)) AS shortest, max(len(@)) AS longest,
       coalesce(len(list_distinct(flatten(list(@)))) BETWEEN 1 AND 100, false) AS few
FROM feature_lists GROUP BY data_version"""

_BOUND = "IF(kind = 'INT', trunc({0})::HUGEINT::VARCHAR, printf('%f', {0}))"

SCHEMA_FEATURE_REPORT = f"""
SELECT data_version, '''' || feature || '''' AS feature_name,
       IF(kind = 'STRING' AND NOT few, 'BYTES', kind) AS value_type,
       IF(required, 'required', 'optional') AS presence,
       CASE WHEN shortest IS NULL THEN '' WHEN shortest = 1 AND longest = 1 THEN 'single'
            ELSE '[' || shortest || ',' || longest || ']' END AS valency,
       CASE WHEN kind = 'STRING' THEN IF(few, feature_name, '-')
            WHEN domain_min IS NULL AND domain_max IS NULL THEN '-'
            ELSE coalesce('[' || {_BOUND.format("domain_min")}, '(-inf') || ','
                 || coalesce({_BOUND.format("domain_max")} || ']', 'inf)') END AS domain
FROM ({each(_LIST_SHAPE, LIST_COLUMNS)}) LEFT JOIN schema_rules USING (feature)"""

SCHEMA_DOMAIN_REPORT = rf"""
SELECT data_version, '''' || feature || '''' AS domain,
       array_to_string(
           list_transform(i.domain_values, lambda v: '''' || replace(v, '''', '\''') || ''''), ', '
       ) AS domain_values
FROM ({INFER_SCHEMA}) i WHERE i.domain_values IS NOT NULL"""

_PRESENCE = """SELECT data_version, split, '@' AS feature, count(*) AS num_rows,
    count(@) AS num_present FROM rental_examples GROUP BY data_version, split"""

CHECK_PRESENCE = f"""
SELECT data_version, split, feature, num_rows, num_present, num_present / num_rows AS fraction,
       min_fraction
FROM ({each(_PRESENCE, DATA_COLUMNS)}) JOIN schema_rules USING (feature) WHERE fraction < min_fraction"""

CHECK_VALENCY = f"""
SELECT data_version, feature, count(n) AS num_present, count(*) FILTER (n < min_len) AS num_short,
       count(*) FILTER (n > max_len) AS num_long, min(n) AS shortest, max(n) AS longest
FROM ({each("SELECT data_version, '@' AS feature, len(@)::INT AS n FROM feature_lists", LIST_COLUMNS)})
JOIN schema_rules USING (feature) GROUP BY data_version, feature HAVING num_short + num_long > 0"""

_LENGTHS = """SELECT data_version, '@' AS feature, (count(*) - count(@)) / count(*) AS missing,
    min(len(@)) AS shortest, max(len(@)) AS longest FROM feature_lists GROUP BY data_version"""
_ELEMENTS = "SELECT data_version, '@' AS feature, unnest(@) AS value FROM feature_lists"
_IS_FIRST_DELIVERY = "data_version = (SELECT min(data_version) FROM feature_lists)"

VALIDATE_LIST_DELIVERIES = f"""
WITH shapes AS ({each(_LENGTHS, LIST_COLUMNS)}), frozen AS (SELECT * FROM shapes WHERE {_IS_FIRST_DELIVERY}),
new AS (
    SELECT data_version, feature, value,
           count(*) / sum(count(*)) OVER (PARTITION BY data_version, feature) AS share
    FROM ({each(_ELEMENTS, TEXTS)}) WHERE value IS NOT NULL GROUP BY data_version, feature, value),
base AS (SELECT * FROM new WHERE {_IS_FIRST_DELIVERY})
SELECT s.data_version, feature, 'missing_values' AS code, s.missing AS observed
FROM shapes s JOIN frozen f USING (feature) WHERE f.missing = 0 AND s.missing > 0
UNION ALL
SELECT s.data_version, feature, 'wrong_length', NULL
FROM shapes s JOIN frozen f USING (feature) WHERE s.shortest < f.shortest OR s.longest > f.longest
UNION ALL
SELECT data_version, feature, 'unexpected_values', sum(share) FROM new ANTI JOIN base USING (feature, value)
WHERE feature IN (SELECT feature FROM base GROUP BY feature HAVING count(*) <= 100) GROUP BY ALL
UNION ALL
SELECT * FROM ({_DRIFT}) WHERE feature IN {tuple(CATEGORIES)}"""

CHECK_DOMAIN = f"""
SELECT data_version, feature, value, value_count, share
FROM (SELECT data_version, feature, value, count(*) AS value_count,
             count(*) / sum(count(*)) OVER (PARTITION BY data_version, feature) AS share
      FROM {texts("rental_examples", TEXTS)} WHERE value IS NOT NULL
      GROUP BY data_version, feature, value)
JOIN schema_rules USING (feature) WHERE NOT list_contains(domain_values, value)"""

CHECK_RANGE = f"""
SELECT data_version, feature, count(*) FILTER (value < domain_min) AS num_below,
       count(*) FILTER (value > domain_max AND NOT isnan(value)) AS num_above,
       min(x) AS lowest, max(x) AS highest
FROM {numbers("rental_examples", NUMBERS)} JOIN schema_rules USING (feature)
GROUP BY data_version, feature HAVING num_below + num_above > 0"""

VALIDATE_SERVING_ENVIRONMENT = f"""
WITH frozen AS (SELECT *, unnest(['TRAINING', 'SERVING']) AS environment FROM {_BASELINE_SCHEMA}),
cells AS ({each("SELECT '@' AS feature, @::VARCHAR AS value FROM serving_requests", DATA_COLUMNS[:8])})
SELECT environment, feature, 'missing_column' AS code,
       (SELECT count(*) FROM serving_requests) AS row_count
FROM frozen WHERE NOT in_serving AND environment = 'TRAINING'
UNION ALL
SELECT environment, feature, IF(value IS NULL, 'missing_values', 'unexpected_values'), count(*)
FROM frozen JOIN cells USING (feature)
WHERE IF(value IS NULL, min_fraction = 1, NOT list_contains(domain_values, value)) GROUP BY ALL"""

_REQUESTS_WITH_BASELINE = f"""(SELECT *, coalesce(
    (SELECT data_version FROM saved_models m
     WHERE m.deployed_at <= requested_at AND m.data_version IN (SELECT data_version FROM {TRAIN})
     ORDER BY deployed_at DESC, model_id DESC LIMIT 1),
    (SELECT min(data_version) FROM {TRAIN})) AS baseline_version FROM serving_requests)"""
_SERVING_MISSING_VALUES = f"""SELECT baseline_version, '@' AS feature, 'missing_values' AS code,
    1 - count(@) / count(*) AS observed FROM served
    WHERE baseline_version IN (SELECT data_version FROM {TRAIN} GROUP BY ALL HAVING count(@) = count(*))
    GROUP BY baseline_version HAVING observed > 0"""
_SKEW_DISTANCE_SQL = distance(
    "asked WHERE (baseline_version, feature) = (g.baseline_version, g.feature)",
    "trained WHERE (data_version, feature) = (g.baseline_version, g.feature)",
)

VALIDATE_SERVING_TRAFFIC = f"""
WITH served AS MATERIALIZED {_REQUESTS_WITH_BASELINE},
asked AS {category_frequencies_sql("served", "baseline_version,")},
trained AS {category_frequencies_sql(TRAIN, "data_version,")},
domains AS (
    SELECT data_version AS baseline_version, feature, list(DISTINCT value) AS allowed
    FROM {texts(TRAIN, TEXTS)} WHERE value IS NOT NULL GROUP BY ALL HAVING len(allowed) <= 100)
{each(_SERVING_MISSING_VALUES, DATA_COLUMNS[:8])}
UNION ALL
SELECT baseline_version, feature, 'unexpected_values', avg(IF(list_contains(allowed, value), 0, 1)) AS share
FROM {texts("served", TEXTS)} JOIN domains USING (baseline_version, feature) WHERE value IS NOT NULL
GROUP BY baseline_version, feature HAVING share > 0
UNION ALL
FROM (SELECT baseline_version, feature, 'skew', {_SKEW_DISTANCE_SQL} AS gap
      FROM (SELECT DISTINCT baseline_version, feature FROM asked) g)
WHERE gap > 0.01"""

RUN_DISTRIBUTION_REPORT = f"""
WITH finite AS (SELECT data_version, feature, x FROM {numbers(TRAIN, NUMBERS)} WHERE x IS NOT NULL),
ranges AS (
    SELECT data_version, feature, min(x) AS a, max(x) AS b, median(x) AS middle, count(*) AS n
    FROM finite GROUP BY ALL),
filled AS (
    SELECT data_version, feature, IF(a = b, 0, least(floor((10 * (x - a)) / (b - a)), 9)) AS place, count(*) AS size
    FROM finite JOIN ranges USING (data_version, feature) GROUP BY ALL),
described AS (
    SELECT data_version, feature, 'median' AS kind, 0 AS position, NULL::VARCHAR AS value,
           middle AS low, middle AS high, n AS value_count FROM ranges
    UNION ALL
    SELECT data_version, feature, 'histogram', place::INT, NULL, a + place * (b - a) / 10,
           IF(place = 9, b, a + (place + 1) * (b - a) / 10), coalesce(size, 0)
    FROM (SELECT *, unnest(range(IF(a = b, 1, 10))) AS place FROM ranges)
    LEFT JOIN filled USING (data_version, feature, place)
    UNION ALL
    SELECT data_version, feature, 'top_value',
           row_number() OVER (PARTITION BY data_version, feature ORDER BY count(*) DESC, value)::INT - 1 AS place,
           value, NULL, NULL, count(*)
    FROM {texts(TRAIN, TEXTS)} WHERE value IS NOT NULL GROUP BY data_version, feature, value QUALIFY place < 20)
SELECT data_version, 'new' AS side, * EXCLUDE (data_version) FROM described
UNION ALL
SELECT runs.data_version, 'baseline', d.* EXCLUDE (data_version)
FROM (SELECT DISTINCT data_version FROM {TRAIN}) runs, described d
WHERE d.data_version = (SELECT min(data_version) FROM {TRAIN})"""
