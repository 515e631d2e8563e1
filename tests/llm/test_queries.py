"""Tests for the built-in jobs on the sample tables."""

import hashlib
from collections import Counter

import pytest

from tabflow.llm import corpus, queries, queries_sql
from tests.llm import brute_force
from tests.llm.samples import sort_rows, collect_sorted_rows
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def docs(spark, small_dir):
    return collect_sorted_rows(
        corpus.table(spark, small_dir, "documents"), "doc_id", "text"
    )


@pytest.mark.parametrize(
    "name", ["line_dedup", "benchmark_overlap", "substring_dedup", "nearest_vectors"]
)
def test_job_matches_reference_sql(spark, medium_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, medium_dir),
        getattr(queries_sql, name.upper()),
        medium_dir,
    )


def test_maximal_repeat_dedup_matches_brute_force(spark, small_dir, docs):
    expected = [
        (
            doc_id,
            size,
            num_removed,
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, num_removed, spans, retained_bytes in brute_force.remove_repeated_bytes(
            docs, 200
        )
    ]
    assert collect_sorted_rows(
        queries.maximal_repeat_dedup(spark, small_dir)
    ) == sort_rows(expected)


def test_simhash_groups_match_brute_force(spark, small_dir, docs):
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in docs}
    roots = brute_force.find_connected_components(
        fingerprints, brute_force.find_near_duplicate_pairs(fingerprints, 3)
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", roots[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert collect_sorted_rows(queries.simhash_groups(spark, small_dir)) == sort_rows(
        expected
    )


def test_curriculum_mix_approximates_each_source_target(spark, medium_dir):
    rows = queries.curriculum_mix(spark, medium_dir).collect()
    word_counts = Counter()
    for row in corpus.table(spark, medium_dir, "documents").collect():
        word_counts[row.source] += len(brute_force.split_words(row.text))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted(word_counts))
    }
    for source, target in brute_force.compute_capped_targets(
        word_counts, weights, 1.5, 2
    ).items():
        source_rows = [row for row in rows if row.source == source]
        assert all(
            row.target == pytest.approx(target) and row.taken <= 2 * row.size
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_quality_grades_match_labels(spark, medium_dir):
    graded_df = queries.quality_grades(spark, medium_dir)
    rows = graded_df.join(
        corpus.table(spark, medium_dir, "labels"), "doc_id", "left"
    ).collect()
    assert len(rows) == corpus.table(spark, medium_dir, "documents").count()
    matches = [
        row.keep == (row.quality > row.toxic) for row in rows if row.quality is not None
    ]
    assert sum(matches) > 0.98 * len(matches)


@pytest.mark.parametrize("job", [queries.line_dedup, queries.url_verdicts])
def test_native_jobs_avoid_python_udfs_and_cartesian_products(
    spark, small_dir, job, monkeypatch
):
    plans, dataframe_class = [], type(spark.range(0))
    original_checkpoint = dataframe_class.checkpoint

    def record_plan_and_checkpoint(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_class, "checkpoint", record_plan_and_checkpoint)
    assert job(spark, small_dir).checkpoint().count() > 0
    assert not any(
        keyword in plan
        for plan in plans
        for keyword in ("Python", "Arrow", "Pandas", "Cartesian")
    )
