"""DuckDB reference queries for the training jobs that do not fit a model."""

TRAINING_STEP_BUDGET = """
SELECT data_version, count(*) FILTER (split = 'train') AS train_rows,
       count(*) FILTER (split = 'val') AS val_rows, count(*) FILTER (split = 'test') AS test_rows,
       ceil(train_rows / 16)::BIGINT AS steps_per_epoch, steps_per_epoch * 10 AS total_steps
FROM rental_examples GROUP BY data_version"""

EVALUATION_BATCHES = """
SELECT example_id, place // 16 AS batch_no, (place % 16)::INT AS slot
FROM (SELECT *, row_number() OVER (ORDER BY example_id) - 1 AS place
      FROM rental_examples WHERE split = 'val')"""

EARLY_STOPPING = """
WITH bests AS (
    SELECT *, min(rmse) OVER (PARTITION BY job_id, trial_id ORDER BY step) AS best
    FROM (SELECT DISTINCT job_id, trial_id, step, rmse FROM trial_reports WHERE isfinite(rmse))),
compared AS (
    SELECT *, step > 32 AND best > median(best) OVER (PARTITION BY job_id, step) AS stops FROM bests)
SELECT job_id, trial_id, stops AS stopped_early, step AS final_step, best AS best_rmse
FROM compared
QUALIFY row_number() OVER (
    PARTITION BY job_id, trial_id ORDER BY stops DESC, IF(stops, step, -step)) = 1"""

BEST_TRIAL = """
WITH finals AS (
    SELECT *, NOT coalesce(isfinite(rmse), false) AS failed FROM trial_reports
    QUALIFY row_number() OVER (PARTITION BY job_id, trial_id ORDER BY step DESC) = 1)
SELECT job_id, trial_id, step, rmse, hidden_units_1, hidden_units_2, hidden_units_3, batch_size,
       count(*) OVER job AS trial_count, count(*) FILTER (failed) OVER job AS failed_count
FROM finals WINDOW job AS (PARTITION BY job_id)
QUALIFY NOT failed AND row_number() OVER (PARTITION BY job_id ORDER BY failed, rmse, trial_id) = 1"""
