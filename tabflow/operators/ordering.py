"""Row numbers, running aggregates and order statistics that avoid shuffling a large group to one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from fractions import Fraction
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tabflow.execution import run_concurrently, groups_fit_in_task, materialize
from tabflow.functions.columns import quoted
from tabflow.operators.joins import null_safe_join

# monotonically_increasing_id stores the row's index within its partition in this many low bits.
_ROW_INDEX_BITS = 33

# Each pass of integer_cut_points narrows the search interval by a factor of 2 ** _BITS_PER_PASS.
_BITS_PER_PASS = 13


def row_index_in_partition() -> Column:
    """Return each row's zero-based index within its partition, in the current row order."""
    return F.monotonically_increasing_id() % (1 << _ROW_INDEX_BITS)


def with_row_position(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global zero-based row index, sorted by ``order``.

    The rows are range-partitioned, sorted and materialized, which fixes the sampled partition
    bounds. A row's position is then its index within its partition plus the sizes of all preceding
    partitions. Only those sizes, one count per partition, are collected to the driver.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id_sql = f"CAST(shiftright(_id, {_ROW_INDEX_BITS}) AS INT)"
    partition_sizes = dict(
        sorted_df.groupBy(F.expr(partition_id_sql)).count().collect()
    )
    offsets = accumulate(
        (partition_sizes.get(n, 0) for n in range(max(partition_sizes, default=0))),
        initial=0,
    )
    start = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id_sql}]"
    )
    return sorted_df.withColumn(
        output_col, F.expr(f"{start} + _id % {1 << _ROW_INDEX_BITS}")
    ).drop("_id")


def with_running_sum(
    df: DataFrame, value: Column, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add ``running``, the cumulative sum of ``value`` within each group, and the group's ``total``.

    ``df`` is read more than once, so materialize it if it is expensive to compute.
    """
    return _with_running_aggregate(
        df, value, by, order, F.sum, lambda local, preceding: local + preceding
    )


def with_running_min(
    df: DataFrame, value: Column, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add ``running``, the cumulative minimum of ``value`` within each group."""
    return _with_running_aggregate(df, value, by, order, F.min, F.least).drop("total")


def with_row_number(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    output_col: str,
    start: int = 1,
) -> DataFrame:
    """Add a bigint row number within each group, sorted by ``order``. Scales to groups of any size."""
    numbered_df = with_running_sum(df, F.lit(1), by, order)
    return numbered_df.withColumn(output_col, F.col("running") + (start - 1)).drop(
        "running", "total"
    )


def _with_running_aggregate(
    df: DataFrame,
    value: Column,
    by: Sequence[str],
    order: Sequence[Column | str],
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add ``running`` and ``total`` using a plain window if every group fits in one task. Otherwise,
    range-partition the rows and combine each local window with the group's preceding partitions.
    """

    def running_aggregate(*keys: str) -> Column:
        window = Window.partitionBy(*keys).orderBy(*order)
        return aggregate(value).over(window.rowsBetween(Window.unboundedPreceding, 0))

    group_window = Window.partitionBy(*by)
    if groups_fit_in_task(df, by):
        return df.withColumns(
            {
                "running": running_aggregate(*by),
                "total": aggregate(value).over(group_window),
            }
        )

    partitioned_df = df.repartitionByRange(*by, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_aggs_df = (
        partitioned_df.groupBy(*by, "_range")
        .agg(aggregate(value).alias("_part"))
        .withColumn("_earlier", aggregate("_part").over(preceding_window))
        .withColumn("total", aggregate("_part").over(group_window))
    )
    local = F.col("_own")
    preceding = F.col("_earlier")
    return (
        null_safe_join(partitioned_df, partition_aggs_df, [*by, "_range"])
        .withColumn("_own", running_aggregate(*by, "_range"))
        .withColumn("running", F.coalesce(combine(local, preceding), local, preceding))
        .select(*map(quoted, df.columns), "running", "total")
    )


def top_n_per_group(
    df: DataFrame,
    n: int,
    by: Sequence[str],
    order: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``output_col``.

    Spark applies this limit in every task before the shuffle, so a large group shuffles at most
    ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= n)


def integer_cut_points(
    df: DataFrame, key: str, quantiles: Sequence[Fraction]
) -> list[int | None]:
    """For each quantile ``q``, return the integer key at zero-based rank ``floor(q * num_rows)``, or None.

    Input rows are never sorted or shuffled: a small histogram of the key column locates the interval
    containing the rank, and the next pass reads only that interval. Five passes cover any 64-bit key.
    """
    keys_df = df.selectExpr(f"CAST({quoted(key)} AS BIGINT) AS key")
    num_rows, min_key, max_key = keys_df.selectExpr(
        "count(key)", "min(key)", "max(key)"
    ).first()

    def compute_histogram(low: int, high: int) -> list[Row]:
        shift = max(0, (high - low).bit_length() - _BITS_PER_PASS)
        buckets = keys_df.filter(F.col("key").between(low, high)).groupBy(
            F.shiftright("key", shift)
        )
        return sorted(buckets.agg(F.count("*"), F.min("key"), F.max("key")).collect())

    searches = {
        q: (int(q * num_rows), (min_key, max_key))
        for q in quantiles
        if q * num_rows < num_rows
    }
    while intervals := list(
        {(low, high) for _, (low, high) in searches.values() if low < high}
    ):
        histograms = run_concurrently(
            df.sparkSession,
            *(partial(compute_histogram, *bounds) for bounds in intervals),
        )
        for q, (rank, bounds) in searches.items():
            if bounds in intervals:
                searches[q] = _narrow_to_bucket(
                    rank, histograms[intervals.index(bounds)]
                )
    cut_points = {q: low for q, (_, (low, _)) in searches.items()}
    return [cut_points.get(q) for q in quantiles]


def _narrow_to_bucket(
    rank: int, histogram: Sequence[Row]
) -> tuple[int, tuple[int, int]]:
    """Find the bucket containing ``rank`` and return the rank within it and its min and max keys."""
    for _, size, low, high in histogram:
        if rank < size:
            return rank, (low, high)
        rank -= size
    raise RuntimeError("The rows changed between two passes.")
