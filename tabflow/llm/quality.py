"""Document quality scoring with an ordinal regression model trained on labeled documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.execution import TooLargeError, create_local_table, max_broadcast_bytes
from tabflow.functions.columns import finite
from tabflow.llm.documents import (
    DOC_KEY_COLUMNS,
    broadcast_with_code,
    doc_key_columns,
    pack_row,
    unpack_row,
    iter_utf8_texts,
    text_or_empty,
)
from tabflow.llm.ordinal import OrdinalModel, fit_ordinal

_GRADED = ("score", "expected_grade", "tail_probability")


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 10_000,
    max_sample_bytes: int = 16 << 20,
    feature_bits: int = 20,
    penalty: float = 1e-4,
    iterations: int = 100,
    seed: int = 0,
) -> OrdinalModel:
    """Fit a model on a seeded sample of the documents that have a ``grade`` in ``ratings`` (higher is better).

    Only the sample is collected to the driver. It contains at most ``max_examples`` untruncated texts
    totaling at most ``max_sample_bytes``. The model has ``2 ** feature_bits`` weights regardless of corpus size.

    Ratings without an id, a finite grade or a matching document are ignored. If an id has several ratings,
    the lowest is used. Duplicate documents count once. With no training examples, the model keeps every document.
    """
    grades = ratings.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.min(finite("grade")).alias("grade")
    )
    texts = docs.select(*doc_key_columns(), text_or_empty().alias("text"))
    labeled = texts.select(*DOC_KEY_COLUMNS, F.octet_length("text").alias("size")).join(
        grades.dropna(), "doc_id"
    )
    candidates = (
        labeled.distinct()
        .orderBy(F.xxhash64(F.lit(seed), "doc_key"), "doc_id")
        .take(max_examples)
    )

    sampled_rows = []
    remaining_bytes = max_sample_bytes
    for row in candidates:
        if row.size <= remaining_bytes:
            sampled_rows.append(row.asDict())
            remaining_bytes -= row.size
    sample_labels = create_local_table(
        docs.sparkSession, sampled_rows, "doc_id long, doc_key long, grade double"
    )
    sample = (
        texts.join(F.broadcast(sample_labels), list(DOC_KEY_COLUMNS))
        .distinct()
        .toArrow()
        .sort_by("doc_key")
    )
    return fit_ordinal(
        iter_utf8_texts(sample["text"]),
        sample["grade"].to_numpy(),
        feature_bits,
        penalty,
        iterations,
    )


def grade_documents(
    docs: DataFrame, model: OrdinalModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Add ``score``, ``expected_grade``, ``tail_probability`` and ``keep`` to each document.

    ``tail_probability`` is ``P(grade >= min_grade)``, and ``keep`` is true when it is at least
    ``min_probability``. Runs in a single pass with no shuffle.

    Null and empty texts have no features and score zero. Long texts are never truncated. Scores depend only
    on the text, not the id. A model trained on no examples gives a null ``expected_grade``. Other columns
    pass through unless overwritten by an output column of the same name. Empty input produces empty output.
    """
    output_columns = {name: name for name in _GRADED} | {
        "keep": F.col("tail_probability") >= min_probability
    }
    return unpack_row(_score_documents(docs, model, min_grade), output_columns)


def drop_low_quality(
    docs: DataFrame, model: OrdinalModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that ``grade_documents`` flags as ``keep``, with the input columns unchanged."""
    return unpack_row(
        _score_documents(docs, model, min_grade).where(
            F.col("tail_probability") >= min_probability
        )
    )


def _score_documents(
    docs: DataFrame, model: OrdinalModel, min_grade: float
) -> DataFrame:
    spark = docs.sparkSession
    if model.weights.nbytes > max_broadcast_bytes(spark):
        raise TooLargeError(
            "The model is too large to broadcast; fit it with fewer feature bits."
        )
    model_bc = broadcast_with_code(spark, model)

    @F.arrow_udf(", ".join(f"{name} double" for name in _GRADED))
    def score_batch(texts: pa.Array) -> pa.Array:
        scores = np.fromiter(
            map(model_bc.value.score, iter_utf8_texts(texts)), np.float64
        )
        columns = (
            scores,
            model_bc.value.expected_grade(scores),
            model_bc.value.tail_probability(scores, min_grade),
        )
        return pa.StructArray.from_arrays(
            [pa.array(values, from_pandas=True) for values in columns], _GRADED
        )

    # Mark the UDF as nondeterministic to prevent filter pushdown, which would score every text twice.
    return pack_row(
        docs, score_batch.asNondeterministic()(text_or_empty()).alias("graded")
    ).select("row", "graded.*")
