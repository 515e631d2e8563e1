"""Exact top-k inner-product search using score-at-a-time traversal of an impact-ordered index.

A posting records a vector's quantised magnitude (its impact) in one dimension. Postings with the same
dimension and impact form a segment, and segments are accumulated into the scores of a query batch in
descending order of absolute impact. A vector's unprocessed residual can change its score by at most
the residual's L2 norm times the query's. Traversal terminates early once this bound leaves only a
few top-k candidates, which are then rescored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tabflow.execution import materialize
from tabflow.llm.arrays import run_starts
from tabflow.operators.ordering import top_n_per_group

_MAX_IMPACT = 63
# Check for early termination after processing all impacts at or above each of these thresholds.
_EARLY_STOP_CHECKPOINTS = (8, 4, 2, 1)
# A query terminates early once at most this many candidates remain per result.
_RESCORED_PER_RESULT = 16
_QUERIES_PER_BATCH = 128


def quantize_embedding(embedding: Column, scale: float = 64.0) -> Column:
    """Quantise each component to ``floor(scale * x)``; return null if any component is null or non-finite."""
    doubles = embedding.cast("array<double>")
    is_finite = F.forall(doubles, lambda x: F.abs(x) < math.inf)
    return F.when(is_finite, F.transform(doubles, lambda x: F.floor(x * scale)))


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    shard_rows: int = 8192,
    query_rows: int = 16384,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``. A query never matches its own id, and ties are
    broken by the smaller id. Each task indexes about ``shard_rows`` candidates and runs about
    ``query_rows`` queries against them, so neither input is broadcast or collected.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the
    greatest vector. Shorter vectors, including empty ones, are zero-padded. If there are fewer than ``k``
    candidates, all are returned; if there are none, the result is empty. Other columns are ignored.
    Vectors large enough that a score could overflow 64 bits raise an error.
    """
    if min(k, shard_rows, query_rows) < 1:
        raise ValueError("k and the sizes of shards must be positive.")
    queries = _prepare_vectors(queries)
    candidates = _prepare_vectors(candidates)
    num_query_parts = max(1, math.ceil(queries.count() / query_rows))
    num_shards = max(1, math.ceil(candidates.count() / shard_rows))

    def group_by_cell(df: DataFrame, cells_sql: str) -> GroupedData:
        replicated = df.selectExpr("*", f"explode({cells_sql}) AS cell")
        # Cells are small but compute-heavy, so give each its own partition that is not coalesced by size.
        return replicated.repartitionById(num_shards * num_query_parts, "cell").groupBy(
            "cell"
        )

    part_sql, shard_sql = (
        f"int(pmod(xxhash64(vec_id), {count}))"
        for count in (num_query_parts, num_shards)
    )
    grouped_queries = group_by_cell(
        queries,
        f"transform(sequence(0, {num_shards - 1}), shard -> {part_sql} * {num_shards} + shard)",
    )
    grouped_candidates = group_by_cell(
        candidates,
        f"transform(sequence(0, {num_query_parts - 1}), part -> part * {num_shards} + {shard_sql})",
    )
    shard_top_k = grouped_queries.cogroup(grouped_candidates).applyInArrow(
        lambda query_table, shard: _search_shard(query_table, shard, k),
        "query_id long, vec_id long, score long",
    )
    ranked = top_n_per_group(
        shard_top_k, k, ["query_id"], [F.desc("score"), "vec_id"], "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


class ImpactIndex:
    """An inverted index of vectors, with posting segments tiered by descending absolute impact."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        step = max(1, -(-int(np.abs(vectors).max(initial=0)) // _MAX_IMPACT))
        impacts = np.abs(vectors) // step
        rounded = np.sign(vectors) * impacts * step
        self.tiers = []
        for upper, lower in pairwise([_MAX_IMPACT + 1, *_EARLY_STOP_CHECKPOINTS]):
            rows, dimensions = np.nonzero((impacts >= lower) & (impacts < upper))
            values = rounded[rows, dimensions]
            order = np.lexsort((dimensions, values, -np.abs(values)))
            rows = rows[order]
            dimensions = dimensions[order]
            values = values[order]
            starts = run_starts(dimensions, values)
            segments = list(
                zip(
                    dimensions[starts].tolist(),
                    values[starts].tolist(),
                    np.split(rows, starts[1:]),
                )
            )
            self.tiers.append(
                (segments, _l2_norms(vectors - rounded * (impacts >= lower)))
            )

    def possible_members(
        self, queries: np.ndarray, k: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each query's index and candidate rows guaranteed to contain its top ``k``, including ties."""
        k = min(k, len(self.vectors))
        dtype = np.int32 if _score_bound(queries, self.vectors) < 2**31 else np.int64
        scores = np.zeros((len(self.vectors), len(queries)), dtype)
        query_indices = np.arange(len(queries))
        for tier, (segments, residual_norms) in enumerate(self.tiers, 1):
            weights = np.ascontiguousarray(queries[query_indices].T, dtype)
            for dimension, value, rows in segments:
                scores[rows] += value * weights[dimension]
            active_columns = []
            for column, (query_index, partial_scores) in enumerate(
                zip(query_indices, np.ascontiguousarray(scores.T))
            ):
                query = queries[query_index]
                # The minimum of any k exact scores is a lower bound on the k-th best. The tolerance covers rounding.
                lower_bound = (
                    self.vectors[np.argpartition(partial_scores, -k)[-k:]] @ query
                ).min()
                error_bounds = residual_norms * (_l2_norms(query) * (1 + 1e-9))
                candidates = np.flatnonzero(
                    partial_scores + error_bounds
                    >= lower_bound - 1e-9 * abs(lower_bound)
                )
                if len(candidates) <= _RESCORED_PER_RESULT * k or tier == len(
                    self.tiers
                ):
                    yield query_index, candidates
                else:
                    active_columns.append(column)
            if not active_columns:
                return
            query_indices = query_indices[active_columns]
            scores = scores.take(active_columns, axis=1)


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    valid_vector = F.when(F.forall("vector", F.isnotnull), F.col("vector"))
    return materialize(
        rows.groupBy("vec_id").agg(F.max(valid_vector).alias("vector")).dropna()
    )


def _search_shard(queries: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(queries) and len(shard):
        query_ids = queries["vec_id"].to_numpy()
        vec_ids = shard["vec_id"].to_numpy()
        query_vectors, vectors = _to_padded_matrices(
            queries["vector"].combine_chunks(), shard["vector"].combine_chunks()
        )
        if _score_bound(query_vectors, vectors) >= 2**63:
            raise OverflowError(
                "Scores might not fit 64 bits; quantise with a smaller scale."
            )
        index = ImpactIndex(vectors)
        for start in range(0, len(query_vectors), _QUERIES_PER_BATCH):
            # Request k + 1 because the results may include the query's own row.
            for query_index, candidates in index.possible_members(
                query_vectors[start : start + _QUERIES_PER_BATCH], k + 1
            ):
                query_id = query_ids[start + query_index]
                candidates = candidates[vec_ids[candidates] != query_id]
                scores = vectors[candidates] @ query_vectors[start + query_index]
                top_k = np.lexsort((vec_ids[candidates], -scores))[:k]
                results.append(
                    np.array(
                        [
                            np.full(len(top_k), query_id),
                            vec_ids[candidates[top_k]],
                            scores[top_k],
                        ]
                    )
                )
    return pa.table(
        list(np.concatenate(results, axis=1)), names=["query_id", "vec_id", "score"]
    )


def _to_padded_matrices(*columns: pa.ListArray) -> Iterator[np.ndarray]:
    lengths_by_column = [column.value_lengths().to_numpy() for column in columns]
    width = max(lengths.max() for lengths in lengths_by_column)
    for column, lengths in zip(columns, lengths_by_column):
        matrix = np.zeros((len(column), width), np.int64)
        matrix[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
        yield matrix


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors.astype(np.float64), axis=-1)


def _score_bound(queries: np.ndarray, vectors: np.ndarray) -> float:
    """Return an upper bound on the magnitude of any component, score or partial score."""
    return (
        _l2_norms(queries).max(initial=1)
        * _l2_norms(vectors).max(initial=1)
        * (1 + 1e-9)
    )
