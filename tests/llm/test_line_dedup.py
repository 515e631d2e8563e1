import random

from tabflow.llm.line_dedup import drop_common_lines
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_passthrough_columns_preserved,
    documents,
    sort_rows,
    assign_doc_ids,
    collect_sorted_rows,
    add_passthrough_columns,
)

COPYRIGHT_NOTICE = "All rights reserved; ask before you copy this"


def assert_matches_brute_force(spark, docs, min_length=40, min_documents=5):
    result_df = drop_common_lines(documents(spark, docs), min_length, min_documents)
    assert collect_sorted_rows(result_df) == sort_rows(
        brute_force.line_dedup(docs, min_length, min_documents)
    )


def make_mixed_line_docs():
    rng = random.Random(1)
    lines = [
        "abc",
        " ABC\r",
        "\x0cabc\x0b",
        "ab",
        "Ébc",
        "ébc",
        "ÉBC",
        "😀😀",
        "😀😀😀",
        "\u00a0abc",
        "",
        "xyz",
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(1, 4))) for _ in range(25)]
    return assign_doc_ids(texts + EDGE_CASE_TEXTS)


def test_max_doc_id_keeps_all_its_copies_of_common_line(spark):
    docs = [
        (n, f"own {n}\n  {COPYRIGHT_NOTICE.upper()}\r\nshort") for n in range(4)
    ] + [(9, f"{COPYRIGHT_NOTICE}\n{COPYRIGHT_NOTICE}")]
    expected = [(n, f"own {n}\nshort", 3, 1) for n in range(4)] + [
        (9, f"{COPYRIGHT_NOTICE}\n{COPYRIGHT_NOTICE}", 2, 0)
    ]
    assert collect_sorted_rows(drop_common_lines(documents(spark, docs))) == expected
    assert (
        drop_common_lines(documents(spark, docs[1:])).filter("n_dropped > 0").isEmpty()
    )


def test_edge_case_lines_match_brute_force(spark):
    assert_matches_brute_force(spark, make_mixed_line_docs(), 3, 3)


def test_hot_keys_are_salted_when_broadcast_is_disabled(spark, large_data_plans):
    assert_matches_brute_force(spark, make_mixed_line_docs(), 3, 3)


def test_handles_null_ids_duplicate_ids_duplicate_rows_and_long_text(spark):
    docs = [
        (None, COPYRIGHT_NOTICE),
        (None, f"x\n{COPYRIGHT_NOTICE}"),
        (1, COPYRIGHT_NOTICE),
        (1, COPYRIGHT_NOTICE),
        (1, f"other\n{COPYRIGHT_NOTICE}"),
    ]
    long_text = "\n".join(
        COPYRIGHT_NOTICE if n % 2 else f"line {n}" for n in range(60_000)
    )
    assert_matches_brute_force(
        spark,
        [*docs, (2, long_text), (3, COPYRIGHT_NOTICE), (4, "é" * 500_000)],
        min_documents=4,
    )


def test_passthrough_columns_and_empty_input(spark):
    docs_df = add_passthrough_columns(
        documents(spark, assign_doc_ids([COPYRIGHT_NOTICE] * 5)), "n_dropped"
    )
    rows = drop_common_lines(docs_df).collect()
    assert_passthrough_columns_preserved(rows)
    assert sum(row.n_dropped for row in rows) == 4
    assert_matches_brute_force(spark, [])
