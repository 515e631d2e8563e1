"""DuckDB reference queries for the profiling jobs."""

from itertools import combinations, product

from tabflow.queries.rentals_sql import (
    CATEGORIES,
    DATA_COLUMNS,
    LIST_COLUMNS,
    NUMBERS,
    READINGS,
    TEXTS,
    TRAIN,
    each,
    numbers,
    texts,
)

_RAW_NUMERIC_COLUMNS = ["season", "holiday", "workingday", "weather", *NUMBERS]

DESCRIBE_NUMERIC = f"""
SELECT feature, count(x) AS num_values, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       max(x) AS max
FROM {numbers("raw_rentals", _RAW_NUMERIC_COLUMNS)} GROUP BY feature"""

PRESENCE_STATS = each(
    """
SELECT data_version, split, '@' AS feature, count(*) AS num_rows, count(@) AS num_present,
       num_rows - num_present AS num_missing, num_missing / num_rows AS missing_share
FROM rental_examples GROUP BY data_version, split""",
    DATA_COLUMNS,
)

NUMERIC_STATS = f"""
SELECT data_version, split, feature, count(x) AS num_finite,
       count(*) FILTER (isnan(value)) AS num_nan, count(*) FILTER (isinf(value)) AS num_infinite,
       count(*) FILTER (x = 0) AS num_zeros, avg(x) AS mean, stddev_pop(x) AS std, min(x) AS min,
       median(x) AS median, max(x) AS max
FROM {numbers("rental_examples", NUMBERS)} GROUP BY data_version, split, feature"""

_BUCKETED_VALUES = f"""
WITH finite AS (SELECT data_version, feature, x FROM {numbers(TRAIN, NUMBERS)} WHERE x IS NOT NULL),
ranges AS (SELECT feature, min(x) AS lo, max(x) AS hi FROM finite GROUP BY feature),
placed AS (
    SELECT finite.*, IF(lo = hi, 0, least(floor((10 * (x - lo)) / (hi - lo)), 9))::INT AS bucket
    FROM finite JOIN ranges USING (feature)),
buckets AS (
    SELECT feature, bucket, lo + bucket * (hi - lo) / 10 AS low,
           IF(bucket = 9, hi, lo + (bucket + 1) * (hi - lo) / 10) AS high
    FROM (SELECT *, unnest(range(IF(lo = hi, 1, 10)))::INT AS bucket FROM ranges))"""

EQUAL_WIDTH_HISTOGRAMS = f"""{_BUCKETED_VALUES}
SELECT feature, bucket, low, high, count(x) AS value_count
FROM buckets LEFT JOIN placed USING (feature, bucket) GROUP BY ALL"""

COMPARE_HISTOGRAMS = f"""{_BUCKETED_VALUES},
shares AS (
    SELECT data_version, feature, bucket, low, high, count(x) AS value_count,
           count(x) / sum(count(x)) OVER (PARTITION BY data_version, feature) AS share
    FROM buckets JOIN (SELECT DISTINCT data_version, feature FROM finite) USING (feature)
    LEFT JOIN placed USING (data_version, feature, bucket)
    GROUP BY data_version, feature, bucket, low, high)
SELECT *, (SELECT share FROM shares WHERE feature = s.feature AND bucket = s.bucket
           AND data_version = (SELECT min(data_version) FROM shares)) AS base_share
FROM shares s"""

DECILES_EXACT = f"""
SELECT split, feature, unnest(range(11))::INT AS decile, unnest(boundaries) AS boundary
FROM (SELECT split, feature, quantile_cont(x, {[n / 10 for n in range(11)]}) AS boundaries
      FROM {numbers("rental_examples", NUMBERS)} WHERE x IS NOT NULL GROUP BY split, feature)"""

STRING_STATS = f"""
SELECT split, feature, count(value) AS num_present, count(DISTINCT value) AS num_unique,
       avg(length(value)) AS avg_length
FROM {texts("rental_examples", ["area", *TEXTS])} GROUP BY split, feature"""

TOP_VALUES = f"""
SELECT feature,
       (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, value))::INT AS value_rank,
       value, count(*) AS value_count, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS share
FROM {texts(TRAIN, ["area", *TEXTS])} WHERE value IS NOT NULL
GROUP BY feature, value QUALIFY value_rank <= 20"""

VALENCY_STATS = f"""
WITH lengths AS ({each("SELECT '@' AS feature, len(@)::INT AS n FROM feature_lists", LIST_COLUMNS)})
SELECT * FROM (SELECT feature, n AS list_length, count(*) AS record_count
               FROM lengths WHERE n IS NOT NULL GROUP BY feature, n)
JOIN (SELECT feature, count(*) - count(n) AS num_missing, min(n) AS min_len, max(n) AS max_len,
             avg(n) AS avg_len FROM lengths GROUP BY feature) USING (feature)"""

LIST_VALUE_STATS = each(
    """
SELECT data_version, '@' AS feature, count(one) AS num_elements, count(x) AS num_finite,
       count(*) FILTER (x = 0) AS num_zeros, avg(x) AS mean, stddev_pop(x) AS std,
       min(x) AS min, max(x) AS max
FROM (SELECT DISTINCT data_version FROM feature_lists)
LEFT JOIN (SELECT data_version, 1 AS one, IF(isfinite(element), element, NULL) AS x
           FROM (SELECT data_version, unnest(@)::DOUBLE AS element FROM feature_lists))
USING (data_version) GROUP BY data_version""",
    [*READINGS, "count"],
)

_TRAIN_VALUES = f"""(
SELECT data_version, feature, false AS is_text, value IS NULL AS is_null, (x + 0)::VARCHAR AS text, x
FROM {numbers(TRAIN, NUMBERS)}
UNION ALL SELECT data_version, feature, true, value IS NULL, value, NULL FROM {texts(TRAIN, TEXTS)})"""

_RANK = "IF({0} IS NULL, NULL, rank() OVER (ORDER BY {0} DESC NULLS LAST))::INT"

FEATURE_HEALTH = f"""
WITH entropies AS (
    SELECT feature, IF(count(*) = 1, 1, 1 + sum(p * ln(p)) / ln(count(*))) AS unevenness
    FROM (SELECT feature, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS p
          FROM {_TRAIN_VALUES} WHERE text IS NOT NULL GROUP BY feature, text) GROUP BY feature),
measures AS (
    SELECT feature, round(any_value(unevenness), 9) AS non_uniformity,
           round(count(*) FILTER (text IS NULL OR x = 0) / count(*), 9) AS missing_or_zero,
           round(max(x) - min(x), 9) AS value_range
    FROM {_TRAIN_VALUES} LEFT JOIN entropies USING (feature) GROUP BY feature)
SELECT *, {_RANK.format("non_uniformity")} AS non_uniformity_rank,
       {_RANK.format("missing_or_zero")} AS missing_rank, {_RANK.format("value_range")} AS range_rank
FROM measures"""

COMPARE_STATS = f"""
WITH stats AS (
    SELECT data_version, feature, count(*) FILTER (is_null) / count(*) AS missing, avg(x) AS mean,
           stddev_pop(x) AS std, IF(is_text, count(DISTINCT text), NULL) AS uniques
    FROM {_TRAIN_VALUES} GROUP BY data_version, feature, is_text)
SELECT n.data_version, feature, b.missing AS base_missing_share, n.missing AS new_missing_share,
       b.mean AS base_mean, n.mean AS new_mean, n.mean - b.mean AS mean_change,
       b.std AS base_std, n.std AS new_std, b.uniques AS base_unique, n.uniques AS new_unique
FROM stats n JOIN stats b USING (feature)
WHERE b.data_version = (SELECT min(data_version) FROM stats) AND n.data_version > b.data_version"""

_LINEITEM_INTEGER_COLUMNS = ["l_orderkey", "l_partkey", "l_suppkey", "l_linenumber"]
_LINEITEM_NUMERIC_COLUMNS = [
    *_LINEITEM_INTEGER_COLUMNS,
    "l_quantity",
    "l_extendedprice",
    "l_discount",
    "l_tax",
]
_LINEITEM_STRING_STATS = """SELECT '@', 'STRING', count(@), count(*) - count(@), count(DISTINCT @),
    NULL, NULL, NULL, NULL FROM lineitem"""

PROFILE_ANY_TABLE = f"""
SELECT feature, IF(feature IN {tuple(_LINEITEM_INTEGER_COLUMNS)}, 'INT', 'FLOAT') AS value_type,
       count(value) AS num_present, count(*) - count(value) AS num_missing,
       NULL::BIGINT AS num_unique, avg(x) AS mean, stddev_pop(x) AS std, min(x) AS min, max(x) AS max
FROM {numbers("lineitem", _LINEITEM_NUMERIC_COLUMNS)} GROUP BY feature
UNION ALL {each(_LINEITEM_STRING_STATS, ["l_returnflag", "l_linestatus", "l_shipdate"])}"""


def _association_sql(first: str, second: str, measure: str, strength_sql: str) -> str:
    filters = [
        f"{name} IS NOT NULL" if name in TEXTS else f"isfinite({name}::DOUBLE)"
        for name in (first, second)
    ]
    return f"""(WITH pairs AS (SELECT {first} AS a, {second} AS b FROM {TRAIN} WHERE {" AND ".join(filters)})
    SELECT '{first}' AS first_feature, '{second}' AS second_feature, '{measure}' AS measure, count(*) AS num_rows,
           IF(least(count(DISTINCT a), count(DISTINCT b)) > 1, ({strength_sql}), NULL) AS strength FROM pairs)"""


_ETA = """SELECT sqrt(var_pop(mean) / var_pop(b)) FROM (SELECT b, avg(b) OVER (PARTITION BY a) AS mean FROM pairs)"""
_CRAMERS_V = """SELECT sqrt(sum((coalesce(seen, 0) - r * c / n) ** 2 / (r * c))
        / (least(count(DISTINCT a), count(DISTINCT b)) - 1))
    FROM (SELECT * FROM (SELECT a, count(*) AS r FROM pairs GROUP BY a),
          (SELECT b, count(*) AS c FROM pairs GROUP BY b), (SELECT count(*) AS n FROM pairs))
    LEFT JOIN (SELECT a, b, count(*) AS seen FROM pairs GROUP BY a, b) USING (a, b)"""

FEATURE_ASSOCIATIONS = " UNION ALL ".join(
    [
        *(
            _association_sql(*pair, "cramers_v", _CRAMERS_V)
            for pair in combinations(CATEGORIES, 2)
        ),
        *(
            _association_sql(*pair, "eta", _ETA)
            for pair in product(CATEGORIES, NUMBERS)
        ),
        *(
            _association_sql(*pair, "pearson", "SELECT corr(a, b) FROM pairs")
            for pair in combinations(NUMBERS, 2)
        ),
    ]
)
