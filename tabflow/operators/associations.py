"""Pairwise association measures between the columns of a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.execution import run_concurrently, create_local_table, materialize
from tabflow.functions.columns import finite_sql, quoted
from tabflow.operators.joins import lookup_join
from tabflow.operators.profile import STRING, feature_types

_PAIR_COLUMN_TYPES = {
    "pair": "int",
    "first_feature": "string",
    "second_feature": "string",
    "measure": "string",
}


def compute_associations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``measure``, ``num_rows`` and ``strength`` for each pair of scalar ``columns``, paired in input order.

    Numeric pairs use the signed ``pearson`` correlation, string-numeric pairs the correlation ratio ``eta``,
    and string pairs ``cramers_v``. Only rows where both values are valid (finite numbers or non-null strings)
    count, and the strength is null unless both vary over those rows. String columns may have any cardinality.
    """
    is_string = {
        name: kind == STRING for name, kind in feature_types(df, columns).items()
    }
    measures = {"pearson": _pearson, "eta": _correlation_ratio, "cramers_v": _cramers_v}
    pairs = [
        (pair_id, first, second, list(measures)[is_string[first] + is_string[second]])
        for pair_id, (first, second) in enumerate(combinations(is_string, 2))
    ]

    def build_pair_sql(pair_id: int, *names: str) -> str:
        strings_first = sorted(names, key=is_string.get, reverse=True)
        a, b = (
            f"string({quoted(name)})" if is_string[name] else finite_sql(quoted(name))
            for name in strings_first
        )
        return f"struct({pair_id} AS pair, {a} AS a, {b} AS b)"

    def compute_measure(measure: str) -> DataFrame:
        structs = [
            build_pair_sql(*pair)
            for *pair, pair_measure in pairs
            if pair_measure == measure
        ]
        values = df.selectExpr(f"inline(array({', '.join(structs)}))").filter(
            "a IS NOT NULL AND b IS NOT NULL"
        )
        return measures[measure](values).toDF("pair", "num_rows", "strength")

    spark = df.sparkSession
    parts = run_concurrently(
        spark,
        *(
            partial(compute_measure, measure)
            for measure in {pair[-1] for pair in pairs}
        ),
    )
    strengths_df = reduce(
        DataFrame.union,
        parts,
        create_local_table(spark, [], "pair int, num_rows bigint, strength double"),
    )
    pairs_df = create_local_table(
        spark,
        (dict(zip(_PAIR_COLUMN_TYPES, pair)) for pair in pairs),
        ", ".join(map(" ".join, _PAIR_COLUMN_TYPES.items())),
    )
    return (
        pairs_df.join(strengths_df, "pair", "left").fillna(0, "num_rows").drop("pair")
    )


def _pearson(values: DataFrame) -> DataFrame:
    strength = "try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))"
    both_vary = "min(a) < max(a) AND min(b) < max(b)"
    return values.groupBy("pair").agg(
        F.count("*"), F.expr(f"IF({both_vary}, {strength}, NULL)")
    )


def _correlation_ratio(values: DataFrame) -> DataFrame:
    agg_exprs = [
        "count(*) AS n",
        "avg(b) AS mean",
        "var_pop(b) AS variance",
        "min(b) AS low",
        "max(b) AS high",
    ]
    category_stats = materialize(
        values.groupBy("pair", "a").agg(*map(F.expr, agg_exprs))
    )
    grand_means = category_stats.groupBy("pair").agg(
        F.expr("sum(n * mean) / sum(n) AS overall")
    )
    ss_between = "sum(n * (mean - overall) * (mean - overall))"
    strength = f"sqrt(try_divide({ss_between}, {ss_between} + sum(n * variance)))"
    return (
        lookup_join(category_stats, grand_means, ["pair"])
        .groupBy("pair")
        .agg(
            F.sum("n"),
            F.expr(f"IF(count(*) > 1 AND min(low) < max(high), {strength}, NULL)"),
        )
    )


def _cramers_v(values: DataFrame) -> DataFrame:
    """Compute Cramér's V from a sparse contingency table. The expected count of unobserved cells is the total
    minus that of the observed cells, computed in integer arithmetic so that independent columns give zero.
    """
    cell_counts = materialize(
        values.groupBy("pair", "a", "b").agg(F.count("*").alias("seen"))
    )
    totals = cell_counts.groupBy("pair").agg(
        F.expr("sum(seen) AS n"),
        F.expr("least(count(DISTINCT a), count(DISTINCT b)) AS k"),
    )
    joined = lookup_join(cell_counts, totals, ["pair"])
    for side in ("a", "b"):
        marginals = cell_counts.groupBy("pair", side).agg(
            F.sum("seen").cast("decimal(18, 0)").alias(f"{side}_rows")
        )
        joined = lookup_join(joined, marginals, ["pair", side])
    expected = "(double(a_rows * b_rows) / n)"
    unobserved = "double(CAST(n AS DECIMAL(18, 0)) * CAST(n AS DECIMAL(18, 0)) - sum(a_rows * b_rows)) / n"
    chi_squared = f"sum(pow(seen - {expected}, 2) / {expected}) + {unobserved}"
    return (
        joined.groupBy("pair", "n", "k")
        .agg(F.expr(f"sqrt(try_divide(({chi_squared}) / n, k - 1))"))
        .drop("k")
    )
