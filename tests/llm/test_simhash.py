import random

import pytest

from tabflow.llm.components import EDGE_SCHEMA, connected_components
from tabflow.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm import brute_force, samples
from tests.llm.samples import (
    documents,
    sort_rows,
    assign_doc_ids,
    collect_sorted_rows,
    generate_text,
)
from tests.support import frame


def generate_near_duplicate_clusters():
    """Generate clusters of progressively truncated texts, so that some are only linked transitively."""
    texts = []
    for seed in range(3):
        words = generate_text(seed, 300).split()
        texts += [" ".join(words[offset:]) for offset in range(0, 36, 3)]
    return assign_doc_ids(
        [*texts, texts[0].upper(), *samples.EDGE_CASE_TEXTS, "ONE", "a b", "b a"],
        start=-3,
    )


def assert_matches_brute_force(spark, docs, **options):
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in docs}
    roots = brute_force.find_connected_components(
        fingerprints, brute_force.find_near_duplicate_pairs(fingerprints, 3)
    )
    rows = find_near_duplicate_groups(documents(spark, docs), **options).collect()
    assert sorted((row[0], row[1] % 2**64, row[2]) for row in rows) == [
        (doc_id, fingerprints[doc_id], roots[doc_id]) for doc_id, _ in docs
    ]
    return roots


def test_groups_match_brute_force_and_dedup_keeps_one_document_per_group(spark):
    docs = [
        *generate_near_duplicate_clusters(),
        (100, f"{'la ' * 70_000}{'do re ' * 40_000}"),
    ]
    roots = assert_matches_brute_force(spark, docs)
    assert 3 < len(set(roots.values())) < len(docs) - 20
    deduplicated_df = drop_near_duplicates(documents(spark, docs))
    assert collect_sorted_rows(deduplicated_df) == sort_rows(
        doc for doc in docs if roots[doc[0]] == doc[0]
    )


def test_groups_match_brute_force_without_broadcast_joins(spark, large_data_plans):
    assert_matches_brute_force(spark, generate_near_duplicate_clusters())


@pytest.mark.parametrize(
    ("max_distance", "bucket_size"), [(3, 2048), (3, 25), (1, 4), (0, 4)]
)
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, max_distance, bucket_size
):
    rng = random.Random(1)
    varying_bits = [0, 1, 2, 7, 20, 21, 33, 34, 40, 41, 47, 50, 55, 58, 61, 62]
    fingerprints = {
        -1 ^ sum(1 << bit for bit in rng.sample(varying_bits, rng.randrange(9)))
        for _ in range(150)
    }
    fingerprints_df = frame(spark, "fingerprint long", zip(fingerprints))
    edges = link_similar_fingerprints(
        fingerprints_df, max_distance, bucket_size
    ).collect()
    pairs = brute_force.find_near_duplicate_pairs(
        {value: value for value in fingerprints}, max_distance
    )
    assert brute_force.find_connected_components(
        fingerprints, edges
    ) == brute_force.find_connected_components(fingerprints, pairs)


def test_finds_components_spanning_many_partitions(spark, large_data_plans):
    chain = random.Random(1).sample(range(-50, 50), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(190, 199)),
        (300, 301),
        (301, 300),
    ]
    roots = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(frame(spark, EDGE_SCHEMA, edges)).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_handles_null_ids_duplicates_and_extra_columns(spark):
    first, second, third, fourth = (generate_text(seed, 40) for seed in range(4))
    docs = [
        (None, first),
        (7, first),
        (1, second),
        (1, second),
        (1, second.upper()),
        (1, third),
        (None, fourth),
    ]
    docs_df = samples.add_passthrough_columns(
        documents(spark, docs), "fingerprint", "component_id"
    )
    groups = collect_sorted_rows(
        find_near_duplicate_groups(docs_df), "doc_id", "component_id"
    )
    assert groups == sort_rows([(None, 7), (7, 7), *[(1, 1)] * 4, (None, None)])
    deduplicated_rows = drop_near_duplicates(docs_df).collect()
    samples.assert_passthrough_columns_preserved(deduplicated_rows)
    assert sort_rows(
        (row.doc_id, row.text.lower()) for row in deduplicated_rows
    ) == sort_rows([docs[n] for n in (1, 2, 5, 6)])


def test_handles_empty_input(spark):
    assert_matches_brute_force(spark, [])
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
