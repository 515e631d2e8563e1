from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException

from tabflow.llm.corpus import assign_source_schedules
from tabflow.llm.mixing import mix_sources, schedule_documents
from tests.llm import brute_force, samples
from tests.llm.samples import collect_sorted_rows
from tests.support import frame, get_physical_plan


def corpus(spark, rows):
    return frame(spark, "doc_id long, source string, text string", rows)


def schedules(spark, weights):
    return frame(spark, "source string, weights array<double>", weights.items())


def make_equal_length_corpus(spark, **counts):
    sources = [source for source, count in counts.items() for _ in range(count)]
    return corpus(
        spark, [(doc_id, source, "word " * 10) for doc_id, source in enumerate(sources)]
    )


def test_redistributes_excess_budget_from_capped_sources(spark):
    docs_df = make_equal_length_corpus(spark, a=10, b=40, c=400, d=150, unscheduled=20)
    weights = {
        "a": [5.0],
        "b": [0.0, 4.0],
        "c": [1.0, 0.0, 3.0],
        "d": [0.25],
        "absent": [9.0],
    }
    rows = schedule_documents(docs_df, schedules(spark, weights), budget=1.5).collect()
    targets = {"a": 200, "b": 800, "c": 6640, "d": 1660, "unscheduled": 0}
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    for source, target in targets.items():
        word_counts = [row.taken for row in rows if row.source == source]
        assert (
            abs(sum(word_counts) - target) <= 5
            and max(word_counts) <= 20
            and max(word_counts) - min(word_counts) <= 10
        )


def test_positions_follow_inverse_cdf_of_schedule(spark):
    weights = {
        "rising": [0.0, 2.0],
        "falling": [2.0, 0.0],
        "late": [0.0, 0.0, 4.0],
        "flat": [1.0],
    }
    cdfs = {
        "rising": lambda t: t * t,
        "falling": lambda t: 1 - (1 - t) ** 2,
        "late": lambda t: max(2 * t - 1, 0) ** 2,
        "flat": lambda t: t,
    }
    mixed_df = mix_sources(
        make_equal_length_corpus(spark, **dict.fromkeys(weights, 100)),
        schedules(spark, weights),
        1.5,
    )
    rows = mixed_df.collect()
    assert "rangepartitioning(position" in get_physical_plan(mixed_df)
    assert [row.position for row in rows] == sorted(row.position for row in rows)
    for source, cdf in cdfs.items():
        source_rows = [row for row in rows if row.source == source]
        assert [cdf(row.position) for row in source_rows] == pytest.approx(
            [(n + 0.5) / 150 for n in range(150)]
        )
        assert [row.epoch for row in source_rows] == [0] * 100 + [1] * 50
        assert len({row.doc_id for row in source_rows[:100]}) == 100


def test_mix_depends_on_seed_but_not_partitioning(spark):
    docs_df = make_equal_length_corpus(spark, a=50, b=50)
    schedules_df = schedules(spark, {"a": [1.0], "b": [3.0]})
    baseline = mix_sources(docs_df, schedules_df).collect()
    assert mix_sources(docs_df.repartition(7), schedules_df).collect() == baseline
    assert mix_sources(docs_df, schedules_df, seed=1).collect() != baseline


def test_edge_case_rows_and_passthrough_columns(spark):
    rows = [
        (n, [None, "é", "Z"][n % 3], text)
        for n, text in enumerate(samples.EDGE_CASE_TEXTS)
    ]
    rows += [
        (None, "Z", "a b"),
        (None, "Z", "c"),
        (1, "é", "x y z"),
        (1, "é", "x y z"),
        (20, "empty", ""),
    ]
    rows += [(21, None, "la " * 300_000)]
    docs_df = samples.add_passthrough_columns(corpus(spark, rows), "size", "target")
    scheduled_rows = schedule_documents(
        docs_df, assign_source_schedules(docs_df), 1.5
    ).collect()
    samples.assert_passthrough_columns_preserved(scheduled_rows)
    assert Counter(
        (row.doc_id, row.source, row.text) for row in scheduled_rows
    ) == Counter(rows)

    sizes = Counter()
    for row in scheduled_rows:
        assert row.size == len(brute_force.split_words(row.text)) and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
        sizes[row.source] += row.size
    targets = brute_force.compute_capped_targets(
        sizes, {"Z": 5, "empty": 2, "é": 1, None: 5}, 1.5, 2
    )
    assert {row.source: row.source_size for row in scheduled_rows} == dict(sizes)
    assert {row.source: row.target for row in scheduled_rows} == pytest.approx(targets)


def test_empty_input_and_budget_exceeding_epoch_caps(spark):
    empty_df = corpus(spark, [])
    docs_df = make_equal_length_corpus(spark, a=3, b=2)
    assert mix_sources(empty_df, assign_source_schedules(empty_df)).collect() == []
    assert (
        collect_sorted_rows(
            schedule_documents(docs_df, assign_source_schedules(docs_df), budget=9),
            "taken",
        )
        == [(20,)] * 5
    )


def test_rejects_negative_weight(spark):
    with pytest.raises(SparkRuntimeException, match="not negative"):
        schedule_documents(
            make_equal_length_corpus(spark, a=1), schedules(spark, {"a": [1.0, -1.0]})
        )
