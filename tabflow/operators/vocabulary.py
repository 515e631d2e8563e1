"""Vocabularies that map categorical feature values to integer indexes."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.execution import (
    MAX_METADATA_ROWS,
    TooLargeError,
    collect_metadata,
    fits_broadcast,
    materialize,
)
from tabflow.functions.categories import one_hot_vector
from tabflow.functions.columns import column, nested_literal
from tabflow.operators.joins import lookup_join
from tabflow.operators.ordering import with_row_number
from tabflow.operators.profile import value_counts

OOV_INDEX = -1

ENTRY_COLUMNS = "feature string, value string, value_count bigint, vocab_index bigint"

# Size limit for vocabularies inlined as literals, since they are serialized with every task.
_MAX_LITERAL_CHARACTERS = 1 << 20


def fit_vocabulary(
    train_df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return each feature's distinct non-null values with their ``value_count`` and ``vocab_index``.

    Values are indexed from 0 by descending frequency, with ties broken in code point order.
    There is no limit on vocabulary size.
    """
    counts = value_counts(train_df, features, by).filter("value IS NOT NULL")
    order_by = [F.desc("value_count"), "value"]
    return with_row_number(
        materialize(counts), [*by, "feature"], order_by, "vocab_index", start=0
    )


def with_indexes(
    df: DataFrame, vocabulary: DataFrame, output_cols: Mapping[str, str]
) -> DataFrame:
    """Add a vocabulary index column for each ``{feature: output_col}``. Null and unseen values map to -1.

    ``vocabulary`` is scanned once per feature, so it should be stored or materialized.
    """
    can_broadcast = fits_broadcast(vocabulary)
    input_cols = df.columns
    for feature, output_col in output_cols.items():
        entries = vocabulary.filter(F.col("feature") == feature)
        entries = entries.selectExpr("value AS _value", "vocab_index AS _index")
        keyed_df = df.withColumn("_value", column(feature).cast("string"))
        df = lookup_join(keyed_df, entries, ["_value"], can_broadcast)
        df = df.withColumn(output_col, F.expr(f"coalesce(_index, {OOV_INDEX})")).drop(
            "_value", "_index"
        )
    return df.select(*map(column, dict.fromkeys([*input_cols, *output_cols.values()])))


def collect_vocabularies(
    vocabulary: DataFrame, by: Sequence[str] = (), num_groups: int = 1
) -> dict[tuple, dict[str, list[str]]]:
    """Collect ``{group: {feature: values in index order}}``. Unknown groups and features default to empty.

    Raises:
        TooLargeError: If any group has more entries than the maximum number of model inputs.
    """
    entries = vocabulary.select("vocab_index", "feature", "value", *by)
    rows = collect_metadata(
        entries, "vocabulary entries", MAX_METADATA_ROWS * max(num_groups, 1)
    )
    values = defaultdict(lambda: defaultdict(list))
    for _, feature, value, *group in sorted(rows, key=lambda row: row.vocab_index):
        values[tuple(group)][feature].append(value)
    if any(
        sum(map(len, group_vocab.values())) > MAX_METADATA_ROWS
        for group_vocab in values.values()
    ):
        raise TooLargeError(
            f"A model can have at most {MAX_METADATA_ROWS:,} vocabulary entries."
        )
    return values


def with_indicators(
    df: DataFrame,
    vocabulary: DataFrame,
    output_cols: Mapping[str, str],
    element_type: str = "int",
) -> DataFrame:
    """Add a one-hot vector column for each ``{feature: output_col}``. Null and unseen values are all zeros.

    Small vocabularies are inlined as literals in the query plan; larger ones are joined.
    """
    values = _collect_if_small(vocabulary)
    if values is None:
        vocabulary = materialize(vocabulary)
        sizes = dict(
            collect_metadata(vocabulary.groupBy("feature").count(), "features")
        )
        indexed_df = with_indexes(df, vocabulary, output_cols)
    else:
        sizes = {feature: len(values[feature]) for feature in output_cols}
        indexed_df = df.withColumns(
            {
                output_cols[name]: _lookup_index(name, values[name])
                for name in output_cols
            }
        )
    return indexed_df.withColumns(
        {
            output_col: one_hot_vector(
                column(output_col), sizes.get(feature, 0), element_type
            )
            for feature, output_col in output_cols.items()
        }
    )


def _collect_if_small(vocabulary: DataFrame) -> dict[str, list[str]] | None:
    try:
        values = collect_vocabularies(vocabulary)[()]
    except TooLargeError:
        return None
    total_chars = sum(
        len(value) for feature_values in values.values() for value in feature_values
    )
    return values if total_chars <= _MAX_LITERAL_CHARACTERS else None


def _lookup_index(feature: str, values: list[str]) -> Column:
    return (
        F.array_position(
            nested_literal(values, "array<string>"), column(feature).cast("string")
        )
        - 1
    )
