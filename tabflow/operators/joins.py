"""Join operators that handle skewed keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tabflow.execution import (
    fits_broadcast,
    create_local_table,
    max_group_rows,
    materialize_metadata,
)
from tabflow.functions.columns import column, double_literal, quoted

# Any key outside the 10,000 most frequent accounts for less than 1 / 10,000 of the rows.
_MAX_SALTED_KEYS = 10_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join on ``keys`` with null-safe equality, so null keys match each other."""
    aliases = {key: f"_right_{i}" for i, key in enumerate(keys)}
    join_condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(aliases), F.expr(join_condition), how
    ).drop(*aliases.values())


def with_constants(
    df: DataFrame,
    names: Sequence[str],
    constants: Mapping[tuple, Mapping[str, float | None]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add per-group fitted constants, collected on the driver, as columns. Missing values are null.

    Uses literals for a single group and a broadcast join otherwise; neither requires a shuffle.
    """
    if len(constants) <= 1:
        group, group_constants = next(iter(constants.items()), ((), {}))
        in_group = reduce(
            and_,
            (column(key).eqNullSafe(value) for key, value in zip(by, group)),
            F.lit(True),
        )
        return df.withColumns(
            {
                n: F.when(in_group, F.expr(double_literal(group_constants.get(n))))
                for n in names
            }
        )
    fields = [df.schema[key] for key in by] + [
        StructField(name, DoubleType()) for name in names
    ]
    rows = ({**dict(zip(by, group)), **values} for group, values in constants.items())
    constants_df = create_local_table(df.sparkSession, rows, StructType(fields))
    return null_safe_join(df, F.broadcast(constants_df), by, "left")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    force_broadcast: bool = False,
) -> DataFrame:
    """Left-join ``df`` to a lookup table with one row per key, whose size may grow with the data.

    Broadcasts the lookup table if it is small enough, and otherwise salts the hot keys.
    Set ``force_broadcast`` if it is a subset of a table that already passed ``fits_broadcast``.
    """
    if force_broadcast or fits_broadcast(lookup_df):
        return null_safe_join(df, F.broadcast(lookup_df), on, "left")
    return _salted_join(df, lookup_df, on)


def _salted_join(df: DataFrame, lookup_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left-join with each hot key salted across as many tasks as it needs, replicating only its lookup row.

    The salt is derived from the input partition id, so that duplicate rows are distributed as well.
    """
    key_hash = F.xxhash64(*map(quoted, on))
    tasks_needed = F.ceil(F.count("*") / max_group_rows(df.sparkSession)).cast("int")
    tasks_per_key_df = df.groupBy(key_hash.alias("_key")).agg(
        tasks_needed.alias("_tasks")
    )
    hot_keys_df = (
        tasks_per_key_df.filter("_tasks > 1")
        .orderBy(F.desc("_tasks"), "_key")
        .limit(_MAX_SALTED_KEYS)
    )
    broadcast_keys_df = F.broadcast(materialize_metadata(hot_keys_df, "hot keys"))

    def add_salt(side_df: DataFrame, salt_sql: str) -> DataFrame:
        joined_df = side_df.withColumn("_key", key_hash).join(
            broadcast_keys_df, "_key", "left"
        )
        return joined_df.withColumn("_salt", F.expr(salt_sql)).drop("_key", "_tasks")

    left = add_salt(df, "spark_partition_id() % coalesce(_tasks, 1)")
    right = add_salt(lookup_df, "explode(sequence(0, coalesce(_tasks, 1) - 1))")
    return null_safe_join(left, right.hint("merge"), [*on, "_salt"], "left").drop(
        "_salt"
    )
