import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tabflow.llm.top_k import ImpactIndex, quantize_embedding, top_k_search
from tests.llm import brute_force
from tests.llm.samples import (
    sort_rows,
    assign_doc_ids,
    collect_sorted_rows,
    add_passthrough_columns,
)
from tests.support import INF, NAN, frame


def vectors(spark, rows):
    return frame(spark, "vec_id long, vector array<long>", rows)


@settings(deadline=None, max_examples=40)
@given(
    st.integers(0, 2**32), st.sampled_from([1, 3, 40, 5000, 10**8]), st.integers(1, 8)
)
def test_pruning_never_excludes_top_k_results_or_ties(seed, max_abs, k):
    matrix, queries = np.split(
        np.random.default_rng(seed).integers(-max_abs, max_abs + 1, (305, 6)), [300]
    )
    candidates = dict(ImpactIndex(matrix).possible_members(queries, k))
    for query_index, scores in enumerate(queries @ matrix.T):
        assert set(np.flatnonzero(scores >= np.sort(scores)[-k])) <= set(
            candidates[query_index]
        )


def test_early_termination_skips_low_impact_tiers():
    matrix = np.random.default_rng(1).integers(-3, 4, (2000, 16))
    matrix[:5] += 40
    index = ImpactIndex(matrix)
    index.tiers[1:] = [(None, None)] * len(index.tiers[1:])
    [(_, candidates)] = index.possible_members(np.full((1, 16), 7), 5)
    assert candidates.tolist() == [0, 1, 2, 3, 4]


@pytest.mark.parametrize("sizes", [{}, {"shard_rows": 40, "query_rows": 6}])
def test_results_with_many_ties_match_brute_force(spark, sizes):
    matrix = np.random.default_rng(1).integers(-2, 3, (120, 4)).tolist()
    rows = assign_doc_ids(
        [*matrix, *[[2, 2, 2, 2]] * 60, [0, 0, 0, 0], [], [9], [1, 0, 0, 0, 5]],
        start=-20,
    )
    queries = rows[::20] + rows[-4:-1]
    result_df = top_k_search(vectors(spark, queries), vectors(spark, rows), 7, **sizes)
    assert collect_sorted_rows(result_df) == sort_rows(
        set(brute_force.top_k(queries, rows, 7))
    )


def test_handles_invalid_and_duplicate_rows_extra_columns_and_empty_input(spark):
    rows = [
        (1, [1, 1]),
        (1, [1, 1]),
        (2, [1, 0]),
        (2, [3, 0]),
        (3, None),
        (4, [1, None]),
        (None, [9, 9]),
    ]
    vectors_df = add_passthrough_columns(vectors(spark, rows), "score", "rank", "query")
    empty_df = vectors(spark, [])
    assert collect_sorted_rows(top_k_search(vectors_df, vectors_df)) == [
        (1, 1, 2, 3),
        (2, 1, 1, 3),
    ]
    assert (
        top_k_search(vectors_df, empty_df).collect()
        == top_k_search(empty_df, vectors_df).collect()
        == []
    )


def test_quantization_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    embeddings = [[0.5, -0.01, 0.0], [], None, [1.0, NAN], [-INF], [None, 1.0]]
    embeddings_df = frame(spark, "embedding array<float>", zip(embeddings))
    quantized = [
        row[0]
        for row in embeddings_df.select(
            quantize_embedding(F.col("embedding"))
        ).collect()
    ]
    assert quantized == [[32, -1, 0], [], None, None, None, None]


def test_raises_if_scores_could_overflow(spark):
    vectors_df = vectors(spark, assign_doc_ids([[2**40], [2**40]]))
    with pytest.raises(PythonException, match="might not fit"):
        top_k_search(vectors_df, vectors_df).collect()
