import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tabflow.llm.decontamination import drop_contaminated, find_contamination
from tabflow.llm.wu_manber import WuManber
from tests.llm import brute_force, samples
from tests.llm.samples import (
    documents,
    sort_rows,
    assign_doc_ids,
    collect_sorted_rows,
    generate_text,
)
from tests.support import frame

RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "spans", "item_ids", "contaminated")


def benchmark(spark, items):
    return frame(spark, "item_id long, text string", items)


def assert_matches_brute_force(spark, docs, items, window=10, **options):
    result_df = find_contamination(
        documents(spark, docs), benchmark(spark, items), window, **options
    )
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == sort_rows(
        brute_force.contamination(docs, items, window)
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 3), min_size=7, max_size=14),
    st.integers(1, 7),
    st.integers(0, 700),
)
def test_wu_manber_finds_every_occurrence(words, length, size):
    text = np.random.default_rng(size).integers(0, 4, size).tolist()
    starts = range(len(words) - length + 1)
    matcher = WuManber(np.array(words, np.uint32), np.array(starts), length)
    expected = [
        (pos, n)
        for pos in range(size)
        for n in starts
        if text[pos : pos + length] == words[n : n + length]
    ]
    assert sorted(zip(*matcher.find(np.array(text, np.uint32)))) == expected


def test_shift_table_skips_most_of_uncontaminated_text():
    words, text = np.split(
        np.random.default_rng(1).integers(1, 5000, 101_000, np.uint32), [1000]
    )
    assert len(WuManber(words, np.arange(991), 10).possible_ends(text)) < len(text) / 50


def test_matching_ignores_case_and_punctuation(spark):
    item = "What is the capital of France, and which river runs through it?"
    docs = [
        (1, "Quiz: WHAT is_the capital of france -- and which\nriver runs where"),
        (2, item[:45]),
    ]
    result_df = find_contamination(
        documents(spark, docs), benchmark(spark, [(10, item), (9, "quiz")])
    )
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == [
        (1, 12, 11, [(0, 11)], ["10", "9"], True),
        (2, 9, 0, [], [], False),
    ]
    assert (
        collect_sorted_rows(
            drop_contaminated(documents(spark, docs), benchmark(spark, [(10, item)]))
        )
        == docs[1:]
    )


def test_edge_cases_match_brute_force_with_and_without_benchmark_sharding(spark):
    docs = assign_doc_ids(
        samples.generate_overlapping_texts(1, 30) + samples.EDGE_CASE_TEXTS
    )
    docs += [
        (None, "one two"),
        (3, "one"),
        docs[4],
        (50, "left side"),
        (51, "right side"),
    ]
    items = assign_doc_ids(
        samples.generate_overlapping_texts(2, 12, longest=8) + samples.EDGE_CASE_TEXTS
    )
    items += [(None, "two"), (1, "four"), items[2], (60, "side right")]
    assert_matches_brute_force(spark, docs, items, 4)
    assert_matches_brute_force(spark, docs, items, 4, table_bytes=2000)


def test_long_texts_are_not_truncated(spark):
    item = generate_text(1, 30)
    assert_matches_brute_force(
        spark,
        [(1, f"{generate_text(2, 600_000)} {item}"), (2, "la " * 50_000)],
        [(1, item), (2, "la " * 5000)],
    )


def test_passthrough_columns_and_empty_input(spark):
    docs_df = samples.add_passthrough_columns(
        documents(spark, [(1, "a b")]), "n_hit", "item_id"
    )
    rows = find_contamination(
        docs_df, samples.add_passthrough_columns(benchmark(spark, [(1, "b")]), "doc_id")
    ).collect()
    samples.assert_passthrough_columns_preserved(rows)
    assert (rows[0].n_hit, rows[0].item_id) == (1, "my item_id")
    assert_matches_brute_force(spark, [], [(1, "a")])
    assert_matches_brute_force(spark, [(1, "a")], [])
