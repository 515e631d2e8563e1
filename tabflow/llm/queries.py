"""Predefined jobs that each apply one operator to a full corpus table and return a per-row report.

Cleaned texts are reported as SHA-256 digests to keep the reports small and easy to compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.execution import materialize
from tabflow.llm import corpus
from tabflow.llm.chat_format import format_conversations, summarize_formatted
from tabflow.llm.corpus import table
from tabflow.llm.decontamination import find_contamination
from tabflow.llm.documents import text_or_empty, word_count
from tabflow.llm.line_dedup import drop_common_lines
from tabflow.llm.mixing import schedule_documents
from tabflow.llm.quality import grade_documents
from tabflow.llm.repeats import remove_repeats
from tabflow.llm.simhash import find_near_duplicate_groups
from tabflow.llm.substring_dedup import remove_repeated_windows
from tabflow.llm.top_k import quantize_embedding, top_k_search
from tabflow.llm.url_filter import classify_urls

# Vectors whose id is a multiple of this value are used as queries.
QUERY_STRIDE = 20


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the curriculum samples from each document, ordered by first training position."""
    docs = table(spark, data_dir, "documents")
    doc_sizes = materialize(docs.select("doc_id", "source", word_count().alias("size")))
    schedules = corpus.assign_source_schedules(doc_sizes)
    scheduled = schedule_documents(
        doc_sizes, schedules, corpus.MIX_BUDGET, corpus.MIX_EPOCHS, F.col("size")
    )
    first = F.array_min("positions").alias("first_position")
    last = F.array_max("positions").alias("last_position")
    report = scheduled.select(
        "doc_id", "size", "source_size", "target", "taken", "source", first, last
    )
    return report.orderBy(F.asc_nulls_last("first_position"), "doc_id")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines that appear in five or more documents and report the result per document."""
    cleaned = drop_common_lines(
        table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document are covered by benchmark 10-grams, and which items match."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(docs, table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's expected grade and whether it is likely to be both well written and non-toxic."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return grade_documents(
        docs, corpus.train_quality_model(spark, data_dir), corpus.CLEAN_GRADE
    ).drop("text")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word windows that occur earlier in the corpus and report the result per document."""
    cleaned = remove_repeated_windows(
        table(spark, data_dir, "documents"), keep_layout=False
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by URL rules, falling back to a model learned from those rules."""
    classified = classify_urls(
        table(spark, data_dir, "pages").select("page_id", "url"), corpus.URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "score", "allow_probability"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbors of every 20th embedding, excluding self-matches."""
    vectors = table(spark, data_dir, "embeddings").select(
        "vec_id", quantize_embedding(F.col("embedding")).alias("vector")
    )
    return top_k_search(vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), vectors)


def maximal_repeat_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 200-byte substring that occurs at least twice in the corpus and report the result per document."""
    cleaned = remove_repeats(
        table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_spans = F.size("spans").cast("long").alias("n_spans")
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def chat_digests(records: DataFrame) -> DataFrame:
    """Format chat records with ``conv_id`` and ``turn`` columns and summarize the resulting training input."""
    return summarize_formatted(format_conversations(records), order_by="turn")
