"""Remove boilerplate by deduplicating long lines shared by many documents. Uses DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.execution import materialize
from tabflow.llm.documents import (
    DOC_KEY_COLUMNS,
    WHITESPACE,
    ascii_lower,
    digest,
    doc_key_columns,
    unpack_row,
    join_doc_results,
)
from tabflow.operators.joins import lookup_join


def drop_common_lines(
    docs: DataFrame, min_length: int = 40, min_documents: int = 5, counts: bool = True
) -> DataFrame:
    """Drop lines found in at least ``min_documents`` documents, except in the one with the largest ``doc_id``.

    Lines are split on line feeds and compared after trimming ASCII whitespace and lower-casing A-Z.
    Lines shorter than ``min_length`` after trimming are always kept. Every row is returned, with the
    remaining lines in their original order in ``text``. ``counts`` adds ``n_lines`` and ``n_dropped``.

    Only 128-bit line hashes and positions are shuffled, and counts use map-side partial aggregation.

    A null or empty text counts as one empty line and is left unchanged. Texts are never truncated. Rows
    that share an id count as one document, and null is treated as the smallest id. Other columns pass
    through unless a count column of the same name replaces them. Empty input returns no rows.
    """
    lines = materialize(_hash_lines(docs, min_length))
    common_lines = (
        lines.select("line_hash", "doc_id")
        .distinct()
        .groupBy("line_hash")
        .agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
        .filter(F.col("documents") >= min_documents)
    )
    dropped_positions = (
        lookup_join(lines, materialize(common_lines), ["line_hash"])
        .filter("documents IS NOT NULL AND NOT doc_id <=> keeper")
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.collect_set("position").alias("dropped"))
    )
    joined = join_doc_results(docs, dropped_positions).withColumn(
        "lines", _split_lines(F.col("row.text"))
    )
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    deduplicated_text = F.array_join(
        F.transform(retained_positions, lambda position: F.col("lines")[position]), "\n"
    )
    results = {
        "text": F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(
            deduplicated_text
        )
    }
    if counts:
        results["n_lines"] = F.size("lines").cast("long")
        results["n_dropped"] = F.coalesce(F.array_size("dropped"), F.lit(0)).cast(
            "long"
        )
    return unpack_row(joined, results)


def _split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    return (
        docs.select(*doc_key_columns(), "text")
        .select(
            *DOC_KEY_COLUMNS,
            F.posexplode(_split_lines(F.col("text"))).alias("position", "line"),
        )
        .withColumn("line", F.btrim("line", F.lit(WHITESPACE)))
        .filter(F.length("line") >= min_length)
        .select(
            *DOC_KEY_COLUMNS,
            "position",
            digest(ascii_lower(F.col("line"))).alias("line_hash"),
        )
    )
