import numpy as np
import pytest

from tabflow.llm import parcels
from tabflow.llm.blocks import BLOCK_BYTES
from tabflow.llm.repeats import remove_repeats
from tabflow.llm.substring_dedup import remove_repeated_windows
from tests.llm import brute_force, samples
from tests.llm.samples import documents, sort_rows, assign_doc_ids, collect_sorted_rows

DOCS = assign_doc_ids(
    samples.generate_overlapping_texts(7, 40) + samples.EDGE_CASE_TEXTS
)


@pytest.fixture
def relays(monkeypatch):
    monkeypatch.setattr(parcels, "_DIRECT_SHARDS", 1)


@pytest.mark.parametrize("corpus_bytes", [1e9, 1e11, 1e12, 1e14])
def test_shuffle_batches_stay_large_at_every_corpus_size(corpus_bytes):
    router = parcels.ShuffleRouter.of(int(corpus_bytes / BLOCK_BYTES))
    hashes = np.sort(
        np.random.default_rng(1).integers(0, 2**64, BLOCK_BYTES // 6, np.uint64)
    )
    destinations, _, entry_counts, _ = zip(
        *router.parcels(router.blocks - 1, hashes, [hashes])
    )
    assert sum(entry_counts) == len(hashes) and np.mean(entry_counts) > 20
    assert list(destinations) == sorted(set(destinations)) and max(destinations) < 2**31


def test_window_dedup_with_relayed_shuffle_matches_brute_force(spark, relays):
    result_df = remove_repeated_windows(
        documents(spark, DOCS), 4, keep_layout=False, block_bytes=50
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        brute_force.deduplicate_word_windows(DOCS, 4)
    )


def test_relayed_shuffle_preserves_block_order_tiebreak_for_duplicate_ids(
    spark, relays
):
    docs_df = documents(spark, [(1, text) for _, text in DOCS])
    assert collect_sorted_rows(
        remove_repeated_windows(docs_df, 3, block_bytes=50)
    ) == collect_sorted_rows(remove_repeated_windows(docs_df, 3))


def test_repeat_removal_with_relayed_shuffle_matches_single_block(spark, relays):
    docs_df = documents(spark, DOCS)
    assert collect_sorted_rows(
        remove_repeats(docs_df, 12, block_bytes=50)
    ) == collect_sorted_rows(remove_repeats(docs_df, 12))
