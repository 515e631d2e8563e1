"""Best-trial selection and early stopping over tuning logs of (job_id, trial_id, step, rmse).

Rows with the same job, trial and step are duplicates of one report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabflow.execution import groups_fit_in_task, materialize
from tabflow.functions.columns import finite
from tabflow.operators.joins import lookup_join
from tabflow.operators.ordering import with_running_min
from tabflow.operators.quantiles import MEDIAN, exact_quantiles

_TRIAL = ["job_id", "trial_id"]
_STEP = ["job_id", "step"]


def select_best_trials(
    reports: DataFrame, hyperparam_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the trial with the lowest final RMSE in each job, along with its ``hyperparam_cols``.

    Ties go to the lowest trial ID. A trial counts as failed if its last report has no finite RMSE.
    Jobs in which every trial failed are omitted.
    """
    latest_exprs = [
        F.max_by(name, "step").alias(name)
        for name in ("step", "rmse", *hyperparam_cols)
    ]
    final_reports = (
        reports.groupBy(*_TRIAL).agg(*latest_exprs).withColumn("rmse", finite("rmse"))
    )
    sort_key = F.when(
        F.col("rmse").isNotNull(),
        F.struct("rmse", "trial_id", "step", *hyperparam_cols),
    )
    job_summaries = final_reports.groupBy("job_id").agg(
        F.min(sort_key).alias("winner"),
        F.count("*").alias("trial_count"),
        F.count_if(F.isnull("rmse")).alias("failed_count"),
    )
    best_trial_cols = [
        f"winner.{name}" for name in ("trial_id", "step", "rmse", *hyperparam_cols)
    ]
    return job_summaries.filter("winner IS NOT NULL").select(
        "job_id", *best_trial_cols, "trial_count", "failed_count"
    )


def apply_median_stopping(reports: DataFrame, warm_up_steps: int = 32) -> DataFrame:
    """Return each trial's final step under the median stopping rule, and its best RMSE up to that step.

    After the warm-up, a trial stops at the first step where its running best RMSE exceeds the
    median running best across the job's trials. Reports without a finite RMSE are ignored.
    """
    valid_reports = reports.select(*_TRIAL, "step", "rmse").filter(
        finite("rmse").isNotNull()
    )
    stop_step = f"IF(step > {warm_up_steps} AND best > median, step, NULL)"
    return (
        _with_best_and_median(valid_reports)
        .groupBy(*_TRIAL)
        .agg(
            F.expr(f"min({stop_step}) IS NOT NULL AS stopped_early"),
            F.expr(f"coalesce(min({stop_step}), max(step)) AS final_step"),
            F.expr(f"coalesce(min_by(best, {stop_step}), min(best)) AS best_rmse"),
        )
    )


def _with_best_and_median(reports: DataFrame) -> DataFrame:
    """Deduplicate reports, then add each trial's running ``best`` RMSE and its ``median`` per job and step.

    If every job fits in a task, a single shuffle by job is enough. Otherwise, a skew-safe plan keeps
    a long trial or a step with many trials from being processed by a single task.
    """
    if groups_fit_in_task(reports, ["job_id"]):
        return (
            reports.repartition("job_id")
            .distinct()
            .withColumn(
                "best", F.min("rmse").over(Window.partitionBy(*_TRIAL).orderBy("step"))
            )
            .withColumn("median", F.median("best").over(Window.partitionBy(*_STEP)))
        )
    running_best = with_running_min(
        materialize(reports.distinct()), F.col("rmse"), _TRIAL, ["step"]
    )
    running_best = materialize(running_best.withColumnRenamed("running", "best"))
    medians = exact_quantiles(
        running_best.withColumnRenamed("best", "value"), _STEP, [MEDIAN]
    )
    return lookup_join(
        running_best,
        materialize(medians.selectExpr(*_STEP, "quantiles[0] AS median")),
        _STEP,
    )
