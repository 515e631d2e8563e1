from collections import Counter

import pytest

import corpus_pipeline
from tabflow.llm import corpus
from tests.llm import brute_force, samples
from tests.llm.samples import sort_rows, collect_sorted_rows
from tests.support import frame


def run_pipeline_stages(spark, docs_df, data_dir, output_dir):
    """Run each stage and return the input DataFrame followed by every stage's output."""
    results = [docs_df]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, results[-1], data_dir).write.parquet(f"{output_dir}/{name}")
        results.append(spark.read.parquet(f"{output_dir}/{name}"))
    assert all(df.dtypes == docs_df.dtypes for df in results[:-1])
    return results


@pytest.fixture(scope="module")
def results(spark, medium_dir, tmp_path_factory):
    docs_df = corpus.table(spark, medium_dir, "documents")
    return run_pipeline_stages(
        spark, docs_df, medium_dir, tmp_path_factory.mktemp("stages")
    )


def test_each_stage_correctly_transforms_previous_output(spark, medium_dir, results):
    raw, filtered, line_deduped, deduped, decontaminated, mixed = (
        collect_sorted_rows(df, "doc_id", "text") for df in results
    )
    assert set(filtered) < set(raw) and len(filtered) > 0.7 * len(raw)

    assert (
        line_deduped
        == sort_rows(row[:2] for row in brute_force.line_dedup(filtered, 40, 5))
        != filtered
    )
    assert results[2].filter("n_chars != length(text)").isEmpty()

    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in line_deduped}
    roots = brute_force.find_connected_components(
        fingerprints, brute_force.find_near_duplicate_pairs(fingerprints, 3)
    )
    assert (
        deduped
        == [doc for doc in line_deduped if roots[doc[0]] == doc[0]]
        != line_deduped
    )

    items = collect_sorted_rows(corpus.table(spark, medium_dir, "benchmark"))
    contamination_rows = brute_force.contamination(deduped, items, 10)
    assert (
        decontaminated
        == [doc for doc, row in zip(deduped, contamination_rows) if not row[-1]]
        != deduped
    )

    assert set(mixed) <= set(decontaminated) and max(Counter(mixed).values()) == 2
    word_counts = [
        sum(len(brute_force.split_words(text)) for _, text in docs)
        for docs in (decontaminated, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.03)


def test_run_returns_final_stage_output(spark, medium_dir, results):
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, medium_dir)
    ) == collect_sorted_rows(results[-1])


def test_edge_case_rows_passthrough_columns_and_empty_input(
    spark, medium_dir, results, tmp_path
):
    valid_rows = [
        tuple(row)
        for row in results[4].filter("n_chars > 500").orderBy("doc_id").take(3)
    ]
    rows = [
        (-1 - n, text, None, None, None)
        for n, text in enumerate(samples.EDGE_CASE_TEXTS)
    ]
    rows += [
        valid_rows[0],
        valid_rows[0],
        (None, *valid_rows[1][1:]),
        (valid_rows[2][0], valid_rows[2][1] * 500, *valid_rows[2][2:]),
    ]
    docs_df = samples.add_passthrough_columns(
        frame(spark, results[0].schema.toDDL(), rows), "position", "score"
    )
    *_, decontaminated_df, mixed_df = run_pipeline_stages(
        spark, docs_df, medium_dir, tmp_path / "odd"
    )
    id_counts = Counter(row.doc_id for row in decontaminated_df.collect())
    assert (
        id_counts[valid_rows[0][0]]
        == id_counts[None]
        == id_counts[valid_rows[2][0]]
        == 1
    )
    samples.assert_passthrough_columns_preserved(mixed_df.collect())
    assert run_pipeline_stages(spark, docs_df.limit(0), medium_dir, tmp_path / "empty")[
        -1
    ].isEmpty()
