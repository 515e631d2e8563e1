"""Regression metrics, overall and by slice.

The operators accept any DataFrame with a label and a ``prediction`` column, regardless of the model.
A slicing is a tuple of columns: ``()`` for all rows, a single column, or a cross of several. A slice
is named ``Overall`` or ``column:value``, or just the column name when the value is null. A row
with an array in a slice column belongs to one slice per distinct element.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.execution import materialize
from tabflow.functions.columns import finite_sql, quoted, sql_string_literal
from tabflow.operators.joins import null_safe_join
from tabflow.operators.profile import is_array_column
from tabflow.operators.quantiles import MEDIAN, exact_quantiles
from tabflow.spec import SPLITS, TEST, TRAIN, VAL

Slicing = tuple[str, ...]

OVERALL = "Overall"
SLICE_COLUMNS = ("slicing", "slice", "slice_parts")

_SUM_EXPRESSIONS = {
    "rows": "1L",
    "label_sum": "_label",
    "prediction_sum": "prediction",
    "squared_error": "(prediction - _label) * (prediction - _label)",
    "absolute_error": "abs(prediction - _label)",
}
_METRIC_EXPRESSIONS = {
    "example_count": "sum(rows)",
    "label_mean": "sum(label_sum) / sum(rows)",
    "prediction_mean": "sum(prediction_sum) / sum(rows)",
    "average_loss": "sum(squared_error) / sum(rows)",
    "rmse": "sqrt(sum(squared_error) / sum(rows))",
    "mae": "sum(absolute_error) / sum(rows)",
}
METRICS = tuple(_METRIC_EXPRESSIONS)


@dataclass(frozen=True)
class Quantile:
    """A custom metric: the exact quantile of a value computed from label and prediction."""

    value: Callable[[Column, Column], Column]
    share: Fraction = MEDIAN


@dataclass(frozen=True)
class Mean:
    """A custom metric: the mean of ``term(label, prediction)``, post-processed by ``finish``.

    Unlike other aggregates it can be weighted, which makes its confidence intervals cheap to compute.
    """

    term: Callable[[Column, Column], Column]
    finish: Callable[[Column], Column] = lambda mean: mean

    def __call__(self, label: Column, prediction: Column) -> Column:
        return self.finish(F.avg(self.term(label, prediction)))


ERROR_METRICS = {
    "rmse": Mean(
        lambda label, prediction: (prediction - label) * (prediction - label), F.sqrt
    ),
    "mae": Mean(lambda label, prediction: F.abs(prediction - label)),
}

Metric = Callable[[Column, Column], Column] | Quantile


def default_slicings(columns: Sequence[str]) -> list[Slicing]:
    """Return the overall slicing plus one slicing per column."""
    return [(), *((name,) for name in columns)]


def filter_labelled(df: DataFrame, label: str, split: str | None = None) -> DataFrame:
    """Keep rows with a finite, non-null label, optionally restricted to one split."""
    labelled_df = df.filter(
        f"{quoted(label)} IS NOT NULL AND {finite_sql(quoted(label))} IS NOT NULL"
    )
    return labelled_df if split is None else labelled_df.filter(F.col("split") == split)


def explode_slices(df: DataFrame, slicings: Sequence[Slicing]) -> DataFrame:
    """Explode each row into one row per slice it belongs to."""

    def slice_struct_sql(slicing: Slicing, values: Sequence[str]) -> str:
        parts = [
            f"concat_ws(':', {sql_string_literal(n)}, string({value}))"
            for n, value in zip(slicing, values)
        ]
        return f"""struct({sql_string_literal(_slicing_name(slicing))} AS slicing,
                   array({', '.join(parts) or sql_string_literal(OVERALL)}) AS slice_parts)"""

    def slice_array_sql(slicing: Slicing) -> str:
        match [quoted(name) for name in slicing if is_array_column(df, name)]:
            case []:
                return f"array({slice_struct_sql(slicing, list(map(quoted, slicing)))})"
            case [array_col]:
                elements = f"IF(size({array_col}) > 0, array_distinct({array_col}), array(NULL))"
                values = [
                    "_element" if is_array_column(df, name) else quoted(name)
                    for name in slicing
                ]
                return f"transform({elements}, _element -> {slice_struct_sql(slicing, values)})"
        raise ValueError(f"At most one column of the slicing {slicing} may hold lists.")

    sliced_df = df.selectExpr(
        "*", f"inline(concat({', '.join(map(slice_array_sql, slicings))}))"
    )
    return sliced_df.selectExpr("*", "array_join(slice_parts, ', ') AS slice")


def error_sums(scored_df: DataFrame, label: str, by: Sequence[str]) -> DataFrame:
    """Compute the additive partial aggregates for the standard metrics. Supports streaming DataFrames."""
    sum_exprs = [
        F.expr(f"sum({term}) AS {name}") for name, term in _SUM_EXPRESSIONS.items()
    ]
    return _with_label(scored_df, label).groupBy(*map(quoted, by)).agg(*sum_exprs)


def regression_metrics(
    scored_df: DataFrame, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, means, mean squared error (``average_loss``), ``rmse`` and ``mae`` per group."""
    return _metrics_from_sums(error_sums(scored_df, label, by), by)


def slice_metrics(
    scored_df: DataFrame,
    label: str,
    slicings: Sequence[Slicing],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the standard metrics for every non-empty slice.

    Rows are pre-aggregated once by all slice columns; only those partial sums are exploded for
    each slicing.
    """
    return slice_metrics_from_sums(
        error_sums(scored_df, label, slice_grouping_columns(slicings, by)), slicings, by
    )


def slice_grouping_columns(
    slicings: Sequence[Slicing], by: Sequence[str] = ()
) -> list[str]:
    """Return the finest-grained grouping columns, from which every slice can be rolled up."""
    return list(
        dict.fromkeys([*by, *(name for slicing in slicings for name in slicing)])
    )


def slice_metrics_from_sums(
    sums_df: DataFrame, slicings: Sequence[Slicing], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``slice_metrics`` from ``error_sums`` grouped by ``slice_grouping_columns``."""
    return _metrics_from_sums(explode_slices(sums_df, slicings), [*by, *SLICE_COLUMNS])


def filter_slicings(metrics_df: DataFrame, slicings: Sequence[Slicing]) -> DataFrame:
    """Keep the rows for ``slicings``, matching on the ``slicing`` column rather than on slice values."""
    return metrics_df.filter(F.col("slicing").isin(*map(_slicing_name, slicings)))


def overall_metrics_by_version(
    metrics_df: DataFrame, by: Sequence[str] = ("code_version",)
) -> DataFrame:
    """Return each model's overall metrics, numbered from oldest to newest in ``version_no``."""
    version_window = Window.partitionBy(*by).orderBy("data_version", "model_version")
    return filter_slicings(metrics_df, [()]).withColumn(
        "version_no", F.row_number().over(version_window)
    )


def compute_custom_metrics(
    scored_df: DataFrame,
    label: str,
    slicings: Sequence[Slicing],
    metrics: Mapping[str, Metric],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``example_count`` and the given ``metrics`` for every slice.

    A metric is a function from the label and prediction columns to an aggregate. Use ``Quantile``
    for order statistics; it is exact for slices of any size.
    """
    keys = [*by, "slice_parts"]
    metric_args = (F.col("_label"), F.col("prediction"))
    quantiles = {
        name: metric for name, metric in metrics.items() if isinstance(metric, Quantile)
    }
    labelled_df = _with_label(scored_df, label).select(
        *map(quoted, slice_grouping_columns(slicings, by)), *metric_args
    )
    sliced_df = explode_slices(
        materialize(labelled_df) if quantiles else labelled_df, slicings
    )
    agg_exprs = [
        metric(*metric_args).alias(n)
        for n, metric in metrics.items()
        if n not in quantiles
    ]
    result_df = sliced_df.groupBy(*by, *SLICE_COLUMNS).agg(
        F.count("*").alias("example_count"), *agg_exprs
    )
    for name, metric in quantiles.items():
        values_df = sliced_df.select(
            *keys, metric.value(*metric_args).cast("double").alias("value")
        )
        quantile_df = exact_quantiles(values_df, keys, [metric.share])
        quantile_df = quantile_df.select(*keys, F.col("quantiles")[0].alias(name))
        result_df = null_safe_join(result_df, quantile_df, keys, "left")
    return result_df.select(*by, *SLICE_COLUMNS, "example_count", *map(quoted, metrics))


def summarize_labels(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute labelled row counts per split, the train label's mean and standard deviation, and the
    baseline errors of always predicting that mean: ``val_constant_rmse`` and ``test_constant_rmse``.
    """
    label_sql = {
        split: f"IF(split = '{split}', CAST({quoted(label)} AS DOUBLE), NULL)"
        for split in SPLITS
    }
    mean_sql = f"avg({label_sql[TRAIN]})"
    baselines = {
        s: f"sqrt(var_pop({label_sql[s]}) + pow(avg({label_sql[s]}) - {mean_sql}, 2))"
        for s in (VAL, TEST)
    }
    return (
        filter_labelled(df, label)
        .groupBy(*by)
        .agg(
            *(F.expr(f"count({label_sql[split]}) AS {split}_rows") for split in SPLITS),
            F.expr(f"{mean_sql} AS label_mean"),
            F.expr(f"stddev_pop({label_sql[TRAIN]}) AS label_std"),
            *(
                F.expr(f"{sql} AS {split}_constant_rmse")
                for split, sql in baselines.items()
            ),
        )
    )


def _with_label(scored_df: DataFrame, label: str) -> DataFrame:
    return filter_labelled(scored_df, label).withColumn(
        "_label", F.expr(f"CAST({quoted(label)} AS DOUBLE)")
    )


def _metrics_from_sums(sums_df: DataFrame, by: Sequence[str]) -> DataFrame:
    metric_exprs = [
        F.expr(f"{sql} AS {name}") for name, sql in _METRIC_EXPRESSIONS.items()
    ]
    return sums_df.groupBy(*map(quoted, by)).agg(*metric_exprs)


def _slicing_name(slicing: Slicing) -> str:
    return ", ".join(slicing) or OVERALL
