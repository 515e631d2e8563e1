"""Model promotion decisions and registration of promoted models."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabflow.execution import create_local_table
from tabflow.functions.versions import VERSION_COLUMNS, version_name
from tabflow.operators.evaluation import (
    Slicing,
    filter_labelled,
    filter_slicings,
    slice_metrics,
)
from tabflow.operators.scoring import predict_by_group, with_model_metadata
from tabflow.sources.models import MODEL_IDENTITY_SCHEMA, SavedModel
from tabflow.sources.store import COMPARISON_KEYS
from tabflow.spec import TEST

OK, KO = "OK", "KO"

# Relative tolerance for treating errors as tied, since floating-point sums are order-dependent.
TIE_TOLERANCE = 1e-9

# Sort by run first: a deferred call takes effect in the run that applies it, regardless of call time.
REGISTRATION_ORDER = ("run_no", "called_at", "call_id")

# Predicate on (candidate, other): whether another model with the same code version is a baseline.
BaselineRule = Callable[[SavedModel, SavedModel], bool]


def any_model(candidate: SavedModel, other: SavedModel) -> bool:
    """Use every other model as a baseline, including rejected ones."""
    return True


def earlier_models(candidate: SavedModel, other: SavedModel) -> bool:
    """Use only models that precede the candidate in version order as baselines."""
    return other.versions < candidate.versions


def deployed_models(candidate: SavedModel, other: SavedModel) -> bool:
    """Use only models that have been deployed as baselines."""
    return other.deployed_at is not None


def latest_models_per_code_version(models: Sequence[SavedModel]) -> list[SavedModel]:
    sorted_models = sorted(models, key=lambda model: model.versions)
    return list({model.code_version: model for model in sorted_models}.values())


def evaluate_on_own_test_split(
    df: DataFrame, models: Sequence[SavedModel], label: str, slicings: Sequence[Slicing]
) -> DataFrame:
    """Compute each model's sliced metrics on the raw test split of its own data version."""
    routes = defaultdict(list)
    for model_no, model in enumerate(models):
        routes[model.data_version].append(model_no)
    test_df = filter_labelled(df, label, TEST)
    regressors = [model.regressor for model in models]
    scored_df = predict_by_group(test_df, regressors, "data_version", routes)
    return with_model_metadata(
        slice_metrics(scored_df, label, slicings, ["model_no"]), models
    )


class ModelComparisons:
    """Compare each candidate with its baselines on the test split of the candidate's data version.

    Models with different code versions are never compared. All comparisons share a single pass
    over the data, in which each model scores a row at most once.
    """

    def __init__(
        self,
        spark: SparkSession,
        candidates: Sequence[SavedModel],
        others: Sequence[SavedModel],
        is_rival: BaselineRule = any_model,
    ):
        models_by_version = {model.versions: model for model in [*others, *candidates]}
        self._models = [
            models_by_version[versions] for versions in sorted(models_by_version)
        ]
        self._routes = defaultdict(set)
        comparisons = []
        for candidate in candidates:
            model_numbers = [
                model_no
                for model_no, model in enumerate(self._models)
                if model is candidate
                or (
                    model.code_version == candidate.code_version
                    and is_rival(candidate, model)
                )
            ]
            self._routes[candidate.data_version].update(model_numbers)
            comparisons.append(
                dict(
                    zip(COMPARISON_KEYS, candidate.versions),
                    runs=_consecutive_ranges(model_numbers),
                )
            )

        # Baselines are mostly consecutive in version order, so pass a few ranges and let Spark explode them into pairs.
        identity_rows = (
            {"model_no": model_no, **model.identity()}
            for model_no, model in enumerate(self._models)
        )
        identities_df = create_local_table(
            spark, identity_rows, f"model_no int, {MODEL_IDENTITY_SCHEMA}"
        )
        self._entrants = (
            create_local_table(
                spark,
                comparisons,
                f"{COMPARISON_KEYS[1]} string, {COMPARISON_KEYS[2]} string, runs array<array<int>>",
            )
            .withColumn(
                "model_no",
                F.expr(
                    "explode(flatten(transform(runs, run -> sequence(run[0], run[1]))))"
                ),
            )
            .join(F.broadcast(identities_df), "model_no")
            .select(*identities_df.columns, *COMPARISON_KEYS[1:])
            .withColumn(
                "is_candidate",
                F.array(*VERSION_COLUMNS[1:]) == F.array(*COMPARISON_KEYS[1:]),
            )
        )

    @property
    def entrants(self) -> DataFrame:
        """One row per model in each comparison."""
        return self._entrants.drop("model_no")

    def metrics(
        self, df: DataFrame, label: str, slicings: Sequence[Slicing] = ((),)
    ) -> DataFrame:
        """Compute sliced metrics for each compared model. ``df`` holds raw rows with data version and split."""
        return self.measure(
            df,
            label,
            lambda scored_df, by: slice_metrics(scored_df, label, slicings, by),
        )

    def measure(
        self,
        df: DataFrame,
        label: str,
        summarize: Callable[[DataFrame, list[str]], DataFrame],
    ) -> DataFrame:
        """Aggregate each compared model's scored test rows with ``summarize(scored_df, by)``."""
        routes = {
            version: sorted(model_numbers)
            for version, model_numbers in self._routes.items()
        }
        regressors = [model.regressor for model in self._models]
        scored_df = predict_by_group(
            filter_labelled(df, label, TEST), regressors, "data_version", routes
        )
        metrics_df = summarize(scored_df, ["data_version", "model_no"])
        metrics_df = metrics_df.withColumnRenamed(
            "data_version", "candidate_data_version"
        )
        return self._entrants.join(
            metrics_df, ["candidate_data_version", "model_no"]
        ).drop("model_no")

    def leaderboard(self, metrics_df: DataFrame) -> DataFrame:
        """Return each compared model's overall ``rmse``, which is null if there were no test rows."""
        join_keys = [*COMPARISON_KEYS, "data_version", "model_version"]
        overall_df = filter_slicings(metrics_df, [()]).select(
            *join_keys, "example_count", "rmse"
        )
        leaderboard_df = self.entrants.join(overall_df, join_keys, "left").fillna(
            0, "example_count"
        )
        return leaderboard_df.withColumn(
            "eval_data_version", F.col("candidate_data_version")
        )


def _consecutive_ranges(numbers: Sequence[int]) -> list[list[int]]:
    """Collapse ascending integers into inclusive ``[start, end]`` ranges of consecutive values."""
    ranges = []
    for number in numbers:
        if ranges and ranges[-1][1] == number - 1:
            ranges[-1][1] = number
        else:
            ranges.append([number, number])
    return ranges


def decide_promotions(
    leaderboard_df: DataFrame, tolerance: float = TIE_TOLERANCE
) -> DataFrame:
    """Return one decision per candidate: OK unless a baseline outperforms it or its RMSE is null or NaN."""
    candidate_aggs = {
        name: f"max(IF(is_candidate, {name}, NULL))"
        for name in ("model_id", "trial_id", "rmse")
    }
    outperformed_sql = f"rmse > best_rival_rmse * {1 + tolerance!r}D"
    return (
        leaderboard_df.withColumn("rmse", F.expr("nanvl(rmse, NULL)"))
        .groupBy(
            *(
                F.col(key).alias(name)
                for key, name in zip(COMPARISON_KEYS, VERSION_COLUMNS)
            )
        )
        .agg(
            *(F.expr(f"{sql} AS {name}") for name, sql in candidate_aggs.items()),
            F.expr("count_if(NOT is_candidate) AS rival_count"),
            F.expr("min(IF(is_candidate, NULL, rmse)) AS best_rival_rmse"),
        )
        .withColumn(
            "deployment_flag",
            F.expr(f"IF(rmse IS NULL OR {outperformed_sql}, '{KO}', '{OK}')"),
        )
    )


def with_running_default(decisions_df: DataFrame, **outputs: str) -> DataFrame:
    """For each ``output=column``, forward-fill the value from the latest OK decision per code version."""
    window = Window.partitionBy("code_version").orderBy("data_version", "model_version")
    is_approved = F.col("deployment_flag") == OK
    return decisions_df.withColumns(
        {
            output_col: F.last(
                F.when(is_approved, F.col(source_col)), ignorenulls=True
            ).over(window)
            for output_col, source_col in outputs.items()
        }
    )


def new_registrations(calls_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Return the earliest OK call for each version name not yet in ``registry_df``."""
    first_call = F.min(
        F.struct("called_at", "call_id", *VERSION_COLUMNS, "trial_id")
    ).alias("call")
    approved_df = calls_df.filter(F.col("deployment_flag") == OK)
    first_calls_df = approved_df.groupBy(version_name().alias("version_name")).agg(
        first_call
    )
    return first_calls_df.select("version_name", "call.*").join(
        registry_df, "version_name", "left_anti"
    )


def latest_registrations_per_code_version(registrations_df: DataFrame) -> DataFrame:
    """Return the latest registration for each code version. Null timestamps sort earliest."""
    order_cols = REGISTRATION_ORDER
    other_cols = [
        name
        for name in registrations_df.columns
        if name not in ("code_version", *order_cols)
    ]
    latest_df = registrations_df.groupBy("code_version").agg(
        F.max(F.struct(*order_cols, *other_cols)).alias("entry")
    )
    return latest_df.select("code_version", "entry.*")
