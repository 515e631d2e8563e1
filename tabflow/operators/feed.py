"""Sharding, shuffling and batching of examples for training and evaluation.

Rows are assigned to shards once, by a hash of their id. Each epoch then sorts every shard by an
epoch-specific hash, so any number of epochs costs one shuffle, and a retried task sees the same order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.functions.columns import column
from tabflow.operators.ordering import row_index_in_partition, with_row_position
from tabflow.spec import SPLITS

_SMALLEST_SHARD, _LARGEST_SHARD = 1 << 11, 1 << 22


def shard_count(num_rows: int) -> int:
    """Return a power of two that scales with ``sqrt(num_rows)``, then linearly at the maximum shard size.

    More shards increase parallelism, while larger shards allow more steps between averaging rounds.
    The count is independent of cluster size, so the same data trains the same model on any cluster.
    """
    return 2 ** round(
        math.log2(
            max(1, math.sqrt(num_rows / _SMALLEST_SHARD), num_rows / _LARGEST_SHARD)
        )
    )


def assign_shard(row_id: Column, num_shards: Column | int, seed: int) -> Column:
    """Hash a row id to a shard. The assignment is stable across epochs."""
    return F.pmod(F.xxhash64(F.lit(seed), row_id), F.lit(num_shards)).cast("int")


def epoch_order(row_id: Column, epoch: int, seed: int) -> list[Column]:
    """Return sort keys for a deterministic pseudorandom order that differs per epoch."""
    return [F.xxhash64(F.lit(f"{seed}/{epoch}"), row_id), row_id]


def shuffled_batches(
    df: DataFrame, row_id: str, batch_size: int, epochs: int, seed: int = 1
) -> DataFrame:
    """Return every row once per ``epoch``, with its ``shard``, ``batch_no`` and ``slot`` in that epoch."""
    num_shards = shard_count(df.count())
    sharded_df = df.withColumn(
        "shard", assign_shard(column(row_id), num_shards, seed)
    ).repartitionById(num_shards, "shard")

    def build_epoch(epoch: int) -> DataFrame:
        sorted_df = sharded_df.sortWithinPartitions(
            *epoch_order(column(row_id), epoch, seed)
        )
        return sorted_df.withColumns(
            {"epoch": F.lit(epoch), "_place": row_index_in_partition()}
        )

    return _assign_batches(
        reduce(DataFrame.union, map(build_epoch, range(1, epochs + 1))), batch_size
    )


def ordered_batches(df: DataFrame, order: Sequence[str], batch_size: int) -> DataFrame:
    """Assign ``batch_no`` and ``slot`` for a single evaluation pass sorted by ``order``."""
    return _assign_batches(with_row_position(df, order, "_place"), batch_size)


def compute_step_budget(
    df: DataFrame, batch_size: int, epochs: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute row counts per split and the number of training steps, per epoch and in total."""
    split_counts = [
        F.expr(f"count_if(split = '{split}') AS {split}_rows") for split in SPLITS
    ]
    steps_sql = f"(train_rows + {batch_size - 1}) DIV {batch_size}"
    return (
        df.groupBy(*by)
        .agg(*split_counts)
        .selectExpr(
            "*",
            f"{steps_sql} AS steps_per_epoch",
            f"({steps_sql}) * {epochs} AS total_steps",
        )
    )


def _assign_batches(indexed_df: DataFrame, batch_size: int) -> DataFrame:
    return indexed_df.selectExpr(
        "* EXCEPT (_place)",
        f"_place DIV {batch_size} AS batch_no",
        f"CAST(_place % {batch_size} AS INT) AS slot",
    )
