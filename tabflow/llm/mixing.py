"""Curriculum-based source mixing, with source weights that vary during training.

Training progress is a position from 0 to 1. Each source has a piecewise-linear schedule, given as
weights at evenly spaced knots. The schedule's integral determines the source's token target, and its
CDF gives the fraction of that target due by each position. A source's documents are shuffled with a
seed, and the same order is reused in every epoch. Each document's position is the inverse CDF
evaluated at its token midpoint, expressed as a fraction of the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.execution import materialize
from tabflow.llm.documents import pack_row, unpack_row, word_count

# Each source is split into 2 ** _RANGE_BITS hash ranges so that its cumulative sum runs in parallel.
_RANGE_BITS = 12


def schedule_documents(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 2,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each document is sampled and at which training positions.

    ``schedules`` has one row per ``source`` with finite, non-negative ``weights``. The total token
    budget is ``budget`` times the corpus size. Each source is capped at ``max_epochs`` times its own
    size, and any excess is redistributed to the other sources by weight. ``size`` is an expression for
    a document's token count and defaults to its word count.

    Returns every row with its ``size``, its source's ``source_size`` and ``target``, ``positions`` (one
    per sample), and ``taken`` (size times number of samples). A source's sampled token count is within
    half a document of its target. The result is deterministic for a given input and ``seed``.

    A null source is treated as a regular source. Sources without a schedule and null or empty texts are
    never sampled. Long texts are never truncated. Duplicate rows are counted separately, and rows with
    duplicate or null ids are ordered by a row hash. Other columns pass through unless overwritten by an
    output column of the same name. Empty input produces empty output.
    """
    scheduled = _placed(docs, schedules, budget, max_epochs, size, seed)
    output_columns = {
        name: name for name in ("size", "source_size", "target", "positions")
    }
    return unpack_row(
        scheduled, output_columns | {"taken": F.col("size") * F.size("positions")}
    )


def mix_sources(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 2,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Build the training sequence, with one row per document sample, range-sorted by ``position``.

    Adds ``size``, ``epoch`` (zero-based) and ``position``. Ties are broken by source and id. When written,
    the output files are in training order. See ``schedule_documents`` for arguments and edge cases.
    """
    scheduled = _placed(docs, schedules, budget, max_epochs, size, seed)
    samples = scheduled.select(
        "row", "size", F.posexplode_outer("positions").alias("epoch", "position")
    )
    output_columns = {name: name for name in ("size", "epoch", "position")}
    return unpack_row(samples.filter("epoch IS NOT NULL"), output_columns).orderBy(
        "position", "source", "doc_id"
    )


def _placed(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float,
    max_epochs: int,
    size: Column | None,
    seed: int,
) -> DataFrame:
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "The budget cannot be negative, and at least one epoch must be allowed."
        )
    size = word_count() if size is None else F.greatest(size.cast("long"), F.lit(0))
    row_hash = F.xxhash64(F.col("row").cast("string"))
    keyed_docs = (
        pack_row(docs, _source_key(), size.alias("size"))
        .withColumn(
            "draw",
            F.xxhash64(
                F.lit(seed), F.coalesce(F.col("row.doc_id").cast("long"), row_hash)
            ),
        )
        .withColumns(
            {"range": F.shiftright("draw", 64 - _RANGE_BITS), "content": row_hash}
        )
    )
    range_sizes = materialize(
        keyed_docs.groupBy("source", "range").agg(F.sum("size").alias("size"))
    )
    source_sizes = range_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = _with_token_targets(
        source_sizes.join(_integrate_schedules(schedules), "source", "left"),
        budget,
        max_epochs,
    )
    range_offsets = range_sizes.select(
        "source", "range", _preceding_size(["source"], ["range"]).alias("range_start")
    )
    keyed_docs = keyed_docs.join(
        range_offsets.join(sources, "source"), ["source", "range"], "left"
    )
    midpoint = (
        F.col("range_start")
        + _preceding_size(["source", "range"], ["draw", "content"])
        + F.col("size") / 2
    )

    epochs = F.sequence(F.lit(0), F.lit(max_epochs - 1))
    candidate_offsets = F.transform(
        epochs, lambda epoch: F.col("middle") + epoch * F.col("source_size")
    )
    sampled_offsets = F.filter(
        candidate_offsets,
        lambda offset: (offset < F.col("target")) & (F.col("size") > 0),
    )
    positions = F.transform(
        sampled_offsets, lambda offset: _inverse_schedule_cdf(offset / F.col("target"))
    )
    return keyed_docs.withColumn("middle", midpoint).withColumn("positions", positions)


def _source_key() -> Column:
    """Build a join key that matches nulls. A null-safe join could not share its shuffle with the next window."""
    return F.array(F.col("source").cast("string")).alias("source")


def _preceding_size(partition_by: list[str], order_by: list[str]) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(window) - F.col("size")


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Add ``areas`` (the cumulative integral at each knot, with unit spacing) and the mean ``weight``."""
    source_schedules = schedules.groupBy(_source_key()).agg(
        F.max(F.col("weights").cast("array<double>")).alias("weights"),
        F.count("*").alias("schedules"),
    )
    validated_weights_sql = """CASE
        WHEN schedules > 1 THEN raise_error('A source has more than one schedule.')
        WHEN exists(weights, w -> w IS NULL OR w < 0 OR w >= double('inf'))
            THEN raise_error('Weights must be finite and not negative.')
        WHEN size(weights) = 1 THEN concat(weights, weights)
        WHEN size(weights) > 1 THEN weights
        ELSE array(0D, 0D) END"""
    areas_sql = """aggregate(sequence(1, size(weights) - 1), array(0D),
        (sums, knot) -> array_append(sums, sums[knot - 1] + (weights[knot - 1] + weights[knot]) / 2))"""
    return (
        source_schedules.select(
            "source", F.expr(validated_weights_sql).alias("weights")
        )
        .withColumn("areas", F.expr(areas_sql))
        .withColumn("weight", F.element_at("areas", -1) / (F.size("areas") - 1))
    )


def _with_token_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Add ``target`` by water-filling: raise tokens per unit weight until uncapped sources use the remaining budget."""
    sources = materialize(sources.fillna({"weight": 0.0}))
    weight = F.col("weight")
    token_cap = F.col("source_size").cast("double") * max_epochs
    rate, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * rate >= token_cap
        corpus_size, capped_tokens, uncapped_weight, n_capped = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, token_cap)),
            F.sum(F.when(~is_capped, weight)),
            F.count_if(is_capped),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(weight * rate, token_cap))
        rate = max(
            rate, (budget * corpus_size - (capped_tokens or 0)) / uncapped_weight
        )
        prev_n_capped = n_capped


def _inverse_schedule_cdf(fraction: Column) -> Column:
    """Return the position at which a schedule's cumulative integral reaches ``fraction`` of its total.

    The integral is quadratic between knots. It is solved with the numerically stable form of the
    quadratic formula, which remains exact when adjacent weights are equal.
    """
    weights, areas = F.col("weights"), F.col("areas")
    n_segments = F.size(areas) - 1
    target_area = fraction * F.element_at(areas, -1)
    knot = F.size(F.filter(areas, lambda area: area < target_area)) - 1
    residual = target_area - areas[knot]
    intercept = weights[knot]
    slope = weights[knot + 1] - weights[knot]
    offset = (
        2
        * residual
        / (
            intercept
            + F.sqrt(
                F.greatest(intercept * intercept + 2 * slope * residual, F.lit(0.0))
            )
        )
    )
    return (knot + offset) / n_segments
