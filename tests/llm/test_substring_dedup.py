import numpy as np
import pytest

from tabflow.llm.substring_dedup import count_min_estimates, remove_repeated_windows
from tests.llm import brute_force, samples
from tests.llm.samples import (
    documents,
    sort_rows,
    assign_doc_ids,
    collect_sorted_rows,
    generate_text,
)
from tests.support import get_physical_plan


def assert_matches_brute_force(spark, docs, window=20, **options):
    result_df = remove_repeated_windows(
        documents(spark, docs), window, keep_layout=False, **options
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        brute_force.deduplicate_word_windows(docs, window)
    )


def test_count_min_sketch_never_underestimates_and_has_few_false_positives():
    hashes = np.random.default_rng(1).integers(0, 2**32, 100_000, np.uint32)
    hashes = np.concatenate([hashes, hashes[:1000], np.repeat(hashes[:1], 1000)])
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    estimates = count_min_estimates(
        hashes, np.ones(len(hashes), np.uint8), 4, 4 * len(hashes)
    )
    assert (estimates >= counts[inverse]).all()
    assert (estimates[counts[inverse] == 1] > 1).mean() < 0.004


@pytest.mark.parametrize(
    ("window", "options"),
    [
        (5, {}),
        (1, {"block_bytes": 100}),
        (4, {"block_bytes": 100}),
        (6, {"block_bytes": 300, "depth": 1, "cells_per_window": 0.01}),
    ],
)
def test_result_is_independent_of_block_and_sketch_size(spark, window, options):
    docs = assign_doc_ids(
        samples.generate_overlapping_texts(window, 40) + samples.EDGE_CASE_TEXTS * 2,
        start=-5,
    )
    assert_matches_brute_force(spark, docs[::-1], window, **options)


def test_handles_long_and_periodic_texts_and_null_id(spark):
    text = generate_text(1, 200_000)
    assert_matches_brute_force(
        spark,
        [
            (None, text[:900]),
            (1, text),
            (2, f"{generate_text(2, 50)} {text[-900:]}"),
            (3, "la " * 100_000),
        ],
    )


def test_preserves_whitespace_in_remaining_text(spark):
    docs = [(1, "a  b\tc\n"), (2, "\n start\n\na b c end\r\n"), (3, "a b c")]
    deduplicated_df = remove_repeated_windows(documents(spark, docs), 3)
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        docs[0],
        (2, "\n start\n\nend\r\n"),
        (3, ""),
    ]


def test_duplicate_rows_count_once_and_id_ties_break_deterministically(spark):
    docs_df = documents(
        spark, [(1, "a b c"), (1, "a b c"), *((2, f"x y z {n}") for n in range(6))]
    )
    rows = collect_sorted_rows(remove_repeated_windows(docs_df, 3))
    assert sorted(row[3] for row in rows) == [0, 0, 0, 3, 3, 3, 3, 3]
    assert (
        collect_sorted_rows(
            remove_repeated_windows(docs_df.repartition(3), 3, block_bytes=20)
        )
        == rows
    )


def test_ignores_extra_columns_and_shuffles_texts_once(spark):
    docs_df = samples.add_passthrough_columns(
        documents(spark, [(1, "a a a"), (2, "b")]), "n_words"
    )
    result_df = remove_repeated_windows(docs_df, 2, block_bytes=4)
    assert sorted(row.n_removed for row in result_df.collect()) == [0, 2]
    assert (
        get_physical_plan(result_df)
        .split("== Initial Plan ==")[0]
        .count("LocalTableScan")
        == 1
    )
    assert_matches_brute_force(spark, [])
    assert_matches_brute_force(spark, [(1, None)])
