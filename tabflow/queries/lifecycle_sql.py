"""DuckDB reference queries for the analysis and deployment jobs."""

from tabflow.queries.rentals_sql import (
    DEFAULT_MODEL,
    RMSE,
    TEST,
    scoring_cte,
    slice_name,
)

_VERSION_PATTERN = "([0-9]{6}_[0-9]{6})"
_ANALYSIS_PATH_PATTERN = (
    f"([^/]+)/run/{_VERSION_PATTERN}/model_analysis/{_VERSION_PATTERN}/"
    r"(eval_result/eval_config\.json|eval_saved_model/saved_model\.pb)"
)
_EXPORT_PATH_PATTERN = (
    f"([^/]+)/run/{_VERSION_PATTERN}/model_training/{_VERSION_PATTERN}/"
    r"([0-9]+)/export/exporter/([0-9]+)/saved_model\.pb"
)
_MATCHING_PATHS = """(SELECT object_path, string_split(object_path, '/') AS parts, parts[1] AS code_version,
    parts[3] AS data_version, parts[5] AS model_version
    FROM store_objects WHERE regexp_full_match(object_path, '{}'))"""

RUN_CATALOG = f"""
SELECT code_version, data_version, model_version, bool_or(parts[6] = 'eval_result') AS has_result,
       bool_or(parts[6] = 'eval_saved_model') AS has_model,
       row_number() OVER (PARTITION BY code_version ORDER BY data_version, model_version) AS version_no
FROM {_MATCHING_PATHS.format(_ANALYSIS_PATH_PATTERN)} GROUP BY code_version, data_version, model_version"""

LATEST_EXPORTS = f"""
SELECT code_version, data_version, model_version, parts[6] AS trial, count(*) AS export_count,
       max(parts[9]) AS export_name, arg_max(object_path, parts[9]) AS object_path
FROM {_MATCHING_PATHS.format(_EXPORT_PATH_PATTERN)} GROUP BY ALL"""

DEPLOY_MODELS = """
SELECT version_name, call_id, code_version, data_version, model_version, trial_id,
       row_number() OVER (ORDER BY called_at DESC, call_id DESC) = 1 AS is_default,
       row_number() OVER (PARTITION BY code_version ORDER BY called_at DESC, call_id DESC) = 1
       AS is_baseline
FROM (SELECT *, code_version || '__' || data_version || '__' || model_version AS version_name
      FROM deploy_calls WHERE deployment_flag = 'OK'
      QUALIFY row_number() OVER (PARTITION BY version_name ORDER BY called_at, call_id) = 1)"""

# Defines the ``contests`` CTE: the RMSE of each candidate and its predecessors on the candidate's test split.
_MODEL_COMPARISONS = f"""{scoring_cte(f'''
    SELECT t.*, model_id FROM {TEST} t JOIN (
        SELECT DISTINCT c.data_version, m.model_id
        FROM saved_models c JOIN saved_models m USING (code_version)
        WHERE m.data_version <= c.data_version) USING (data_version)''')},
contests AS (
    SELECT c.model_id AS turn, c.is_newest, c.data_version AS eval_data_version,
           m.model_id, code_version, m.data_version, m.model_version, m.deployed_at,
           m.model_id = c.model_id AS is_candidate, coalesce(e.n, 0) AS example_count, e.rmse
    FROM (SELECT *, row_number() OVER (
              PARTITION BY code_version ORDER BY data_version DESC, model_version DESC) = 1 AS is_newest
          FROM saved_models) c
    JOIN saved_models m USING (code_version)
    LEFT JOIN (SELECT data_version, model_id, count(*) AS n, {RMSE} AS rmse FROM scored GROUP BY ALL) e
        ON e.data_version = c.data_version AND e.model_id = m.model_id
    WHERE (m.data_version, m.model_version) <= (c.data_version, c.model_version))"""

_DEPLOYMENT_FLAG = "IF(rmse IS NULL OR rmse > {} * (1 + 1e-9), 'KO', 'OK')"

ANALYZE_CANDIDATES = f"""{_MODEL_COMPARISONS}
SELECT model_id, code_version, data_version, model_version, eval_data_version, example_count, rmse,
       is_candidate,
       IF(is_candidate, {_DEPLOYMENT_FLAG.format("min(rmse) OVER (PARTITION BY turn)")}, NULL) AS deployment_flag
FROM contests WHERE is_newest"""

GATE_AGAINST_DEPLOYED = f"""{_MODEL_COMPARISONS}
SELECT *, {_DEPLOYMENT_FLAG.format("best_rival_rmse")} AS deployment_flag FROM (
    SELECT code_version, turn AS model_id, count(*) - 1 AS rival_count,
           min(c.rmse) FILTER (is_candidate) AS rmse,
           min(c.rmse) FILTER (NOT is_candidate) AS best_rival_rmse
    FROM contests c WHERE is_newest AND (is_candidate OR deployed_at IS NOT NULL)
    GROUP BY code_version, turn)"""

_DECISIONS = f"""(
SELECT *, {_DEPLOYMENT_FLAG.format("best_previous_rmse")} AS deployment_flag FROM (
    SELECT *, min(rmse) FILTER (NOT is_candidate) OVER (PARTITION BY turn) AS best_previous_rmse
    FROM contests) WHERE is_candidate)"""

PROMOTION_REPLAY = f"""{_MODEL_COMPARISONS}
SELECT model_id, code_version, rmse, best_previous_rmse, deployment_flag,
       last_value(IF(deployment_flag = 'OK', model_id, NULL) IGNORE NULLS) OVER so_far
       AS default_model_id,
       max(data_version) FILTER (deployment_flag = 'OK') OVER so_far AS baseline_version
FROM {_DECISIONS}
WINDOW so_far AS (PARTITION BY code_version ORDER BY data_version, model_version)"""

RESUME_TRAINING_RUN = f"""{_MODEL_COMPARISONS},
candidate AS (
    SELECT * FROM {_DECISIONS} ORDER BY data_version DESC, model_version DESC, model_id DESC LIMIT 1)
SELECT stage, stage_name, IF(stage < 4, 'skipped', 'done') AS status,
       IF(stage < 4, NULL, c.rmse) AS rmse, IF(stage < 4, NULL, c.deployment_flag) AS deployment_flag,
       CASE WHEN stage < 4 THEN NULL
            WHEN stage = 5 AND c.deployment_flag = 'OK' AND c.deployed_at IS NULL THEN c.model_id
            ELSE (SELECT model_id FROM {DEFAULT_MODEL}) END AS default_model_id
FROM (VALUES (1, 'validate'), (2, 'transform'), (3, 'train'), (4, 'analyze'), (5, 'deploy'))
     stages(stage, stage_name), candidate c"""

_SCORED_LATEST_TEST = scoring_cte(f"""SELECT t.*, model_id FROM {TEST} t JOIN (
    SELECT model_id, max(data_version) OVER (PARTITION BY code_version) AS data_version FROM saved_models)
    USING (data_version)""")

# Expected values for the custom-metric analysis, excluding confidence intervals.
USER_METRIC_VALUES = f"""{_SCORED_LATEST_TEST}
SELECT model_id, first_slice, second_slice, unnest(['rmse', 'mae', 'bias', 'shortfall']) AS metric,
       count(*) AS example_count, unnest([sqrt(avg(e * e)), avg(abs(e)), avg(e), avg(greatest(-e, 0))]) AS value
FROM (SELECT model_id, prediction - count AS e,
             unnest(['Overall', {slice_name("season")}, {slice_name("weather")}]) AS first_slice,
             unnest(['', '', {slice_name("daytype")}]) AS second_slice FROM scored)
GROUP BY model_id, first_slice, second_slice"""
