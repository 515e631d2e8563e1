"""Find and remove maximal repeats in a corpus using an enhanced suffix array.

A maximal repeat is a byte string that occurs at least twice and cannot be extended by one byte in
either direction without losing an occurrence. The suffix array is partitioned so that suffixes with a
long common prefix share a bucket, and contains only suffixes that can start such a repeat (see
``suffix_selection``). Identical suffixes are deduplicated before they are shuffled to their bucket, and
the distinct continuations of a high-frequency substring are split into separate buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.execution import materialize
from tabflow.llm.arrays import merged_spans
from tabflow.llm.blocks import BLOCK_BYTES
from tabflow.llm.documents import DOC_KEY_COLUMNS, unpack_row, join_doc_results
from tabflow.llm.rows import map_rows
from tabflow.llm.spans import (
    EMPTY_SPANS_SQL,
    SPANS_TYPE,
    covered_length,
    merge_spans,
    remove_spans,
)
from tabflow.llm.suffix_array import maximal_intervals, sort_suffixes
from tabflow.llm.suffix_selection import select_suffixes
from tabflow.operators.joins import lookup_join

_SCAN_SCHEMA = f"""excerpt_id binary, bucket long, ranks array<int>, covered {SPANS_TYPE},
    groups array<struct<length: int, first_rank: int, last_rank: int, n_occurrences: long>>"""


@dataclass(frozen=True)
class MaximalRepeats:
    """Repeat groups represented as suffix array intervals.

    Nested repeats share suffixes, so ``groups`` and ``suffixes`` encode all occurrences in space
    linear in the corpus size. ``occurrences`` expands them to one row per occurrence.
    """

    excerpts: DataFrame
    scanned: DataFrame

    def groups(self) -> DataFrame:
        """Return one row per repeat: ``bucket``, ``length``, ``first_rank``, ``last_rank``, ``n_occurrences``."""
        return self.scanned.select("bucket", F.inline("groups"))

    def suffixes(self) -> DataFrame:
        """Return the suffix array as ``bucket``, ``rank``, ``doc_id`` and ``start``. Duplicates share a rank."""
        suffix = F.inline(F.arrays_zip("ranks", "offsets"))
        return (
            self._placed("ranks")
            .select("bucket", "doc_id", "start", suffix)
            .selectExpr("bucket", "ranks AS rank", "doc_id", "start + offsets AS start")
        )

    def occurrences(self, groups: DataFrame | None = None) -> DataFrame:
        """Return ``doc_id`` and ``start`` for each occurrence of the given ``groups()`` rows (default: all)."""
        groups = self.groups() if groups is None else groups
        ranks = groups.withColumn(
            "rank", F.explode(F.sequence("first_rank", "last_rank"))
        )
        return ranks.join(self.suffixes(), ["bucket", "rank"]).drop("rank")

    def coverage(self) -> DataFrame:
        """Return the merged byte ``spans`` covered by repeats, for each document that contains one."""
        absolute_spans = F.expr(
            "transform(covered, c -> struct(start + c.start AS start, start + c.end AS end))"
        )
        doc_spans = (
            self._placed("covered")
            .groupBy(*DOC_KEY_COLUMNS)
            .agg(F.collect_list(absolute_spans).alias("spans"))
        )
        return doc_spans.withColumn("spans", merge_spans(F.flatten("spans")))

    def _placed(self, result_column: str) -> DataFrame:
        locations = self.excerpts.select(
            "excerpt_id", "bucket", "offsets", F.inline("places")
        )
        return lookup_join(
            locations, self.scanned.select("excerpt_id", result_column), ["excerpt_id"]
        )


def find_maximal_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    bucket_size: int = 512,
    block_bytes: int = BLOCK_BYTES,
) -> MaximalRepeats:
    """Find all maximal repeats of at least ``min_bytes`` UTF-8 bytes.

    Occurrences may overlap or lie in the same document, but never cross document boundaries.
    Substrings with more than ``bucket_size`` occurrences are treated as high-frequency, which affects
    performance but not the result. See ``remove_repeats`` for edge cases.
    """
    if min_bytes < 2:
        raise ValueError("A repeat must be at least two bytes long.")
    excerpts = materialize(select_suffixes(docs, min_bytes, bucket_size, block_bytes))
    keys = ["bucket", "excerpt_id"]
    value_columns = ["before", "excerpt", "offsets", "reach"]
    excerpt_counts = excerpts.groupBy(*keys).agg(
        F.sum(F.size("places")).alias("copies")
    )
    # A union followed by a per-bucket aggregation shuffles the excerpts once; a join would shuffle them twice.
    buckets = (
        excerpts.filter("excerpt IS NOT NULL")
        .select(*keys, *value_columns)
        .unionByName(excerpt_counts, allowMissingColumns=True)
        .repartition("bucket")
        .groupBy(*keys)
        .agg(
            *(
                F.first(name, ignorenulls=True).alias(name)
                for name in [*value_columns, "copies"]
            )
        )
        .sortWithinPartitions(*keys)
    )
    scanned = map_rows(
        buckets, partial(_scan_buckets, min_bytes=min_bytes), _SCAN_SCHEMA
    )
    return MaximalRepeats(excerpts, materialize(scanned))


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    bucket_size: int = 512,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove all occurrences, including the first, of every repeat of at least ``min_bytes`` bytes.

    Adds ``n_bytes``, ``n_removed``, ``spans`` (the removed half-open byte ranges) and ``kept`` (the remaining
    bytes). ``kept`` is binary because a repeat may start or end inside a multi-byte character.

    Null texts are treated as empty. Long texts are never truncated. Rows with the same id and text count as
    one document, not as repeats of each other; otherwise null and duplicate ids have no effect. Other columns
    pass through unless overwritten by an output column of the same name. Empty input produces empty output.
    """
    docs_with_spans = join_doc_results(
        docs, find_maximal_repeats(docs, min_bytes, bucket_size, block_bytes).coverage()
    )
    text = F.coalesce(F.col("row.text").cast("binary"), F.lit(b""))
    spans = F.coalesce("spans", F.expr(EMPTY_SPANS_SQL))
    output_columns = {
        "n_bytes": F.length(text).cast("long"),
        "n_removed": covered_length(spans),
        "spans": spans,
        "kept": remove_spans(text, spans),
    }
    return unpack_row(docs_with_spans, output_columns)


def _scan_buckets(excerpts: Iterator[tuple], min_bytes: int) -> Iterator[tuple]:
    for _, bucket in groupby(excerpts, itemgetter(0)):
        yield from _scan_bucket(list(bucket), min_bytes)


def _scan_bucket(excerpts: list[tuple], min_bytes: int) -> Iterator[tuple]:
    """Sort one bucket's suffixes and return each excerpt's ranks, covered spans and repeat groups.

    Each group is assigned to the excerpt that contains its first-ranked suffix.
    """
    buckets, excerpt_ids, left_contexts, texts, offsets, end_bounds, counts = zip(
        *excerpts
    )
    suffixes = [
        (text_idx, offset)
        for text_idx, text_offsets in enumerate(offsets)
        for offset in text_offsets
    ]
    order, lcp = sort_suffixes(texts, suffixes)
    suffix_array = [suffixes[index] for index in order]
    lengths = [len(texts[text_idx]) - offset for text_idx, offset in suffix_array]
    prev_bytes = [
        texts[text_idx][offset - 1] if offset else left_contexts[text_idx]
        for text_idx, offset in suffix_array
    ]
    suffix_counts = [counts[text_idx] for text_idx, _ in suffix_array]
    cumulative_counts = list(accumulate(suffix_counts, initial=0))

    ranks, covered_spans, groups = ([[] for _ in texts] for _ in range(3))
    for (text_idx, _), rank in zip(
        suffixes, sorted(range(len(order)), key=order.__getitem__)
    ):
        ranks[text_idx].append(rank)
    # Inner intervals are emitted first, so the first repeat that contains a suffix is its longest.
    pending_ranks, next_rank = [], 0
    for length, first, last in maximal_intervals(
        lcp, lengths, prev_bytes, suffix_counts
    ):
        text_idx, offset = suffix_array[first]
        if (
            length < min_bytes
            or not end_bounds[text_idx][0] <= offset + length <= end_bounds[text_idx][1]
        ):
            continue
        groups[text_idx].append(
            (
                length,
                first,
                last,
                cumulative_counts[last + 1] - cumulative_counts[first],
            )
        )
        pending_ranks += range(next_rank, last + 1)
        next_rank = last + 1
        while pending_ranks and pending_ranks[-1] >= first:
            text_idx, offset = suffix_array[pending_ranks.pop()]
            covered_spans[text_idx].append((offset, offset + length))
    return zip(excerpt_ids, buckets, ranks, map(merged_spans, covered_spans), groups)
