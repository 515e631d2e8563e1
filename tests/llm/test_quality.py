import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabflow.llm import corpus, quality
from tabflow.llm.ordinal import cumulative_link_loss
from tabflow.llm.quality import drop_low_quality, fit_quality_model, grade_documents
from tests.llm import samples
from tests.llm.samples import documents, assign_doc_ids, generate_text
from tests.support import NAN, frame

# Marker words appended to otherwise neutral synthetic text to distinguish the four grades.
GRADE_MARKERS = {1: "dire dire dire", 2: "dire", 3: "superb", 5: "superb superb superb"}


def make_ratings_df(spark, rows):
    return frame(spark, "doc_id long, grade double", rows)


def generate_graded_texts(doc_ids):
    grades = {
        doc_id: random.Random(doc_id).choice(list(GRADE_MARKERS)) for doc_id in doc_ids
    }
    return [
        (n, f"{generate_text(n, 40, 300)} {GRADE_MARKERS[grade]}")
        for n, grade in grades.items()
    ], grades


@pytest.fixture(scope="module")
def model(spark):
    docs, grades = generate_graded_texts(range(400))
    return fit_quality_model(
        documents(spark, docs), make_ratings_df(spark, grades.items())
    )


def test_gradients_match_finite_differences():
    params = np.random.default_rng(1).normal(size=11)
    levels = np.array([0, 1, 2, 3, 3, 2, 1, 0])

    def loss(x):
        return cumulative_link_loss(x[:8], levels, x[8:])

    numerical_grad = [
        (loss(params + step)[0] - loss(params - step)[0]) / 2e-6
        for step in 1e-6 * np.eye(11)
    ]
    assert np.concatenate(loss(params)[1:]) == pytest.approx(numerical_grad, abs=1e-6)


def test_ordinal_model_predicts_held_out_grades(spark, model):
    assert (
        model.grades.tolist() == list(GRADE_MARKERS)
        and (np.diff(model.thresholds) > 0).all()
    )
    docs, grades = generate_graded_texts(range(1000, 1200))
    rows = grade_documents(documents(spark, docs), model, min_grade=3).collect()
    assert (
        np.mean([abs(row.expected_grade - grades[row.doc_id]) for row in rows]) < 0.05
    )
    assert all(row.keep == (grades[row.doc_id] >= 3) for row in rows)
    high_quality_rows = drop_low_quality(
        documents(spark, docs), model, min_grade=4
    ).collect()
    assert sorted(map(tuple, high_quality_rows)) == [
        doc for doc in docs if grades[doc[0]] == 5
    ]


def test_rejects_low_quality_and_toxic_held_out_documents_and_keeps_clean_ones(
    spark, medium_dir
):
    docs_df, labels_df = (
        corpus.table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    labels_df = labels_df.selectExpr("doc_id", "quality + 1 - toxic AS grade")
    is_held_out = F.col("doc_id") % 3 == 0
    fitted_model = fit_quality_model(docs_df, labels_df.filter(~is_held_out))
    graded_df = grade_documents(
        docs_df.join(labels_df.filter(is_held_out), "doc_id"),
        fitted_model,
        corpus.CLEAN_GRADE,
    )
    keep_rates = dict(
        graded_df.groupBy(F.col("grade") == corpus.CLEAN_GRADE)
        .agg(F.expr("avg(int(keep))"))
        .collect()
    )
    assert keep_rates[True] >= 0.98 and keep_rates[False] <= 0.2


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(quality, "fit_ordinal", lambda texts, *_: list(texts))
    docs, grades = generate_graded_texts(range(100))
    docs_df = documents(spark, docs)
    ratings_df = make_ratings_df(spark, grades.items())
    sample = fit_quality_model(docs_df, ratings_df, max_examples=30)
    assert (
        len(sample) == 30
        and fit_quality_model(docs_df.repartition(5), ratings_df, max_examples=30)
        == sample
    )
    assert (
        1500
        < sum(map(len, fit_quality_model(docs_df, ratings_df, max_sample_bytes=2000)))
        <= 2000
    )


def test_training_sample_excludes_invalid_and_duplicate_rows(spark, monkeypatch):
    monkeypatch.setattr(
        quality, "fit_ordinal", lambda texts, grades, *_: sorted(zip(texts, grades))
    )
    docs_df = documents(
        spark, [(1, "a"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    ratings_df = make_ratings_df(
        spark, [(1, 2), (1, 0), (2, 1), (3, None), (4, NAN), (None, 1), (9, 1)]
    )
    inputs = samples.add_passthrough_columns(
        docs_df, "grade", "size"
    ), samples.add_passthrough_columns(ratings_df, "text")
    assert fit_quality_model(*inputs) == [(b"", 1), (b"a", 0)]


def test_handles_edge_case_and_long_texts_extra_columns_and_empty_input(spark, model):
    filler = "la le " * 200_000
    docs = [
        *assign_doc_ids(samples.EDGE_CASE_TEXTS),
        (None, filler),
        (None, filler),
        (20, filler + "superb " * 9000),
    ]
    rows = grade_documents(
        samples.add_passthrough_columns(documents(spark, docs), "score"), model, 3
    ).collect()
    samples.assert_passthrough_columns_preserved(rows)
    scores = {row.doc_id: row.score for row in rows}
    assert (
        len(rows) == len(docs)
        and scores[0] == scores[1] == 0
        and scores[20] > scores[None] + 1
    )
    assert all(
        1 <= row.expected_grade <= 5 and 0 <= row.tail_probability <= 1 for row in rows
    )
    assert grade_documents(documents(spark, []), model, 3).collect() == []


@pytest.mark.parametrize(
    ("rated", "expected"),
    [([], (None, True)), ([(1, 0)], (0, False)), ([(1, 2)], (2, True))],
)
def test_prediction_is_constant_with_fewer_than_two_grades(spark, rated, expected):
    docs_df = documents(spark, [(1, "a")])
    [row] = grade_documents(
        docs_df, fit_quality_model(docs_df, make_ratings_df(spark, rated)), 2
    ).collect()
    assert (row.expected_grade, row.keep) == expected
