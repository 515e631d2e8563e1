import os
from collections import defaultdict
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabflow.llm.repeats import find_maximal_repeats, remove_repeats
from tabflow.llm.suffix_array import sort_by_doubling, sort_suffixes
from tests.llm import brute_force, samples
from tests.llm.samples import (
    documents,
    sort_rows,
    assign_doc_ids,
    collect_sorted_rows,
    generate_text,
)


def assert_matches_brute_force(spark, docs, min_length=200, **options):
    result_df = remove_repeats(documents(spark, docs), min_length, **options).drop(
        "text"
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        brute_force.remove_repeated_bytes(docs, min_length)
    )


def collect_repeat_groups(repeats):
    groups = defaultdict(list)
    for row in repeats.occurrences().collect():
        groups[row.length, row.n_occurrences, row.bucket, row.first_rank].append(
            (row.doc_id, row.start)
        )
    assert all(
        len(occurrences) == count for (_, count, *_), occurrences in groups.items()
    )
    return sorted(
        (length, sorted(occurrences)) for (length, *_), occurrences in groups.items()
    )


@settings(deadline=None)
@given(
    st.lists(
        st.text("ab\0", min_size=1, max_size=25).map(str.encode), min_size=1, max_size=4
    ),
    st.integers(1, 3),
)
def test_both_sort_algorithms_return_suffix_order_and_lcp_array(texts, stride):
    suffixes = [
        (text_index, start)
        for text_index, text in enumerate(texts)
        for start in range(0, len(text), stride)
    ]
    strings = [texts[text_index][start:] for text_index, start in suffixes]
    for sort_fn in (sort_suffixes, sort_by_doubling):
        order, lcp = sort_fn(texts, suffixes)
        assert [strings[index] for index in order] == sorted(strings)
        assert lcp == [
            len(os.path.commonprefix(pair)) for pair in pairwise(sorted(strings))
        ]


@pytest.mark.parametrize(
    ("width", "bucket_size", "block_bytes"),
    [(2, 20, 10_000), (5, 512, 60), (5, 1, 200), (8, 4, 200), (13, 2, 60)],
)
def test_finds_all_maximal_repeats_and_their_occurrences(
    spark, width, bucket_size, block_bytes
):
    texts = samples.generate_overlapping_texts(
        width, 24, ("a", "b", "ab", "é", "abba"), longest=22
    )
    docs = assign_doc_ids([*texts, *samples.EDGE_CASE_TEXTS, "", "a" * 30, "ab" * 20])
    repeats = find_maximal_repeats(
        documents(spark, docs), width, bucket_size, block_bytes
    )
    assert collect_repeat_groups(repeats) == sorted(
        brute_force.maximal_repeats(docs, width)
    )
    assert_matches_brute_force(
        spark, docs, width, bucket_size=bucket_size, block_bytes=block_bytes
    )


def test_repeat_nested_in_duplicate_documents_forms_separate_group(spark):
    passage = generate_text(1, 200)
    duplicate_text = f"{generate_text(2, 100)}<{passage}>{generate_text(3, 100)}"
    docs_df = documents(
        spark,
        [
            (1, duplicate_text),
            (2, duplicate_text),
            (3, f"({passage})"),
            (4, generate_text(4, 300)),
        ],
    )
    start = duplicate_text.index(passage)
    assert collect_repeat_groups(find_maximal_repeats(docs_df)) == [
        (len(passage), [(1, start), (2, start), (3, 1)]),
        (len(duplicate_text), [(1, 0), (2, 0)]),
    ]


def test_duplicate_suffixes_are_aggregated_before_bucket_scan(spark):
    repeats = find_maximal_repeats(
        documents(spark, assign_doc_ids([generate_text(1, 100)] * 500)),
        block_bytes=30_000,
    )
    assert repeats.scanned.count() == 1
    assert repeats.groups().first().n_occurrences == 500


def test_suffixes_with_a_frequent_prefix_are_split_across_buckets(spark):
    texts = [
        f"{generate_text(seed, 5)} {generate_text(0, 60)} {generate_text(seed + 1000, 50)}"
        for seed in range(1, 400)
    ]
    docs = assign_doc_ids(texts * 2)
    repeats = find_maximal_repeats(documents(spark, docs), bucket_size=200)
    assert (
        max(row["count"] for row in repeats.scanned.groupBy("bucket").count().collect())
        <= 200
    )
    assert_matches_brute_force(spark, docs, bucket_size=200)


def test_min_length_is_exact_and_matches_never_cross_documents(spark, large_data_plans):
    text = generate_text(1, 400)
    parts = [
        text[:199],
        text[300:500],
        text[600:750],
        text[750:900],
        f"é{text[1000:1200]}é",
        f"ǩ{text[1000:1200]}è",
    ]
    assert_matches_brute_force(spark, assign_doc_ids([text, *parts]))


def test_handles_long_and_periodic_texts(spark):
    text = generate_text(1, 60_000)
    assert_matches_brute_force(
        spark,
        assign_doc_ids(
            [text, f"{text[5:]}!", "x" * 150_000, "la " * 40_000, "la " * 70]
        ),
    )


def test_handles_null_ids_duplicates_extra_columns_and_empty_input(spark):
    docs = [
        (1, "abcdef"),
        (1, "abcdef"),
        (2, "uvwx"),
        (2, "uvwy"),
        (None, "klmn"),
        (None, "zklm"),
        (3, None),
    ]
    assert_matches_brute_force(spark, docs, 3)
    rows = remove_repeats(
        samples.add_passthrough_columns(documents(spark, docs), "kept"), 3
    ).collect()
    samples.assert_passthrough_columns_preserved(rows)
    assert b"x" in [row.kept for row in rows]
    assert_matches_brute_force(spark, [])
