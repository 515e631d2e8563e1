"""Five-stage pipeline that turns raw documents into a training sequence.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir``
is the corpus table directory, from which stages read the labelled documents and the benchmark. Every stage
except the last preserves its input columns. See each stage's underlying operator for how it handles nulls,
empty and very long texts, duplicate rows, extra columns and empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.execution import new_scratch_path
from tabflow.llm import corpus
from tabflow.llm.decontamination import drop_contaminated
from tabflow.llm.line_dedup import drop_common_lines
from tabflow.llm.mixing import mix_sources
from tabflow.llm.quality import drop_low_quality
from tabflow.llm.simhash import drop_near_duplicates


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified as likely to be well written and non-toxic."""
    return drop_low_quality(
        docs, corpus.train_quality_model(spark, sf_dir), corpus.CLEAN_GRADE
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and recompute ``n_chars``. No documents are dropped."""
    return drop_common_lines(docs, counts=False).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near duplicates."""
    return drop_near_duplicates(docs, shingle=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text from a benchmark item."""
    return drop_contaminated(docs, corpus.table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence, with ``size``, ``epoch`` and ``position``, in training order."""
    return mix_sources(
        docs, corpus.assign_source_schedules(docs), corpus.MIX_BUDGET, corpus.MIX_EPOCHS
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to shared storage and reading it back."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = corpus.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
