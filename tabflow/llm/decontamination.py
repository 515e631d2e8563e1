"""Detect benchmark contamination in training documents by n-gram overlap."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.execution import (
    collect_distinct_values,
    materialize,
    max_broadcast_bytes,
    check_size_limit,
)
from tabflow.llm.arrays import (
    merged_spans,
    lengths_to_offsets,
    segment_indices,
    concat_ranges,
    run_starts,
    window_starts,
)
from tabflow.llm.documents import (
    DOC_KEY_COLUMNS,
    broadcast_with_code,
    doc_key_columns,
    pack_row,
    tokenize_words,
    unpack_row,
    iter_utf8_texts,
    text_or_empty,
    join_doc_results,
)
from tabflow.llm.spans import (
    SPANS_ARROW_TYPE,
    EMPTY_SPANS_SQL,
    SPANS_TYPE,
    covered_length,
    merge_spans,
)
from tabflow.llm.wu_manber import WuManber
from tabflow.operators.ordering import with_running_sum

_MATCH_SCHEMA = f"n_words long, spans {SPANS_TYPE}, item_ids array<string>"
_MATCH_ARROW_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", SPANS_ARROW_TYPE),
        ("item_ids", pa.list_(pa.string())),
    ]
)

# Approximate upper bound on search table bytes per benchmark word, excluding the word's text.
_TABLE_BYTES_PER_WORD = 48
_WORDS_PER_BATCH = 1 << 19


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    table_bytes: int | None = None,
) -> DataFrame:
    """Flag every word in a run of ``window`` consecutive words that also occurs in a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``; items shorter than ``window`` must match in full. Words are
    runs of digits, letters and non-ASCII characters, with A-Z lower-cased. Adds ``n_words``, the matched
    ``spans`` (half-open word offsets), ``n_hit``, the sorted ``item_ids`` as strings, and ``contaminated``.

    The search tables are broadcast, so documents are scanned once without a shuffle. If the tables exceed
    ``table_bytes`` (default: the session's broadcast limit), the benchmark is split into partitions that
    exceed the limit by at most one item, and the corpus is scanned once per partition.

    Null and empty texts have no words and match nothing. Texts are never truncated. Matching depends only
    on a row's text, not its id. Items that share an id are listed once; items with a null id flag words
    but are not listed. Other columns pass through unless an output column of the same name replaces
    them. An empty benchmark flags no documents, and empty input returns no rows.
    """
    results = {
        "n_words": "n_words",
        "n_hit": covered_length(F.col("spans")),
        "spans": "spans",
        "item_ids": "item_ids",
        "contaminated": F.size("spans") > 0,
    }
    return unpack_row(_match_benchmark(docs, benchmark, window, table_bytes), results)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    table_bytes: int | None = None,
) -> DataFrame:
    """Return the rows that ``find_contamination`` does not flag, with their columns unchanged."""
    return unpack_row(
        _match_benchmark(docs, benchmark, window, table_bytes).filter(
            F.size("spans") == 0
        )
    )


class BenchmarkIndex:
    """An index of the distinct word windows in benchmark items, with one Wu-Manber matcher per length.

    Separate matchers keep short items from reducing the shift distance for full-length windows.
    """

    def __init__(
        self, item_ids: Sequence[str | None], texts: Sequence[bytes], window: int
    ):
        self.item_ids, self.numbers = item_ids, {}
        items = [
            [
                self.numbers.setdefault(w, len(self.numbers) + 1)
                for w in tokenize_words(t)
            ]
            for t in texts
        ]
        words = np.fromiter(chain.from_iterable(items), np.uint32)
        offsets = lengths_to_offsets(map(len, items))
        self.searches = []
        for length in sorted({min(len(item), window) for item in items} - {0}):
            item_starts = offsets[:-1][np.diff(offsets) == length]
            starts = window_starts(offsets, window) if length == window else item_starts
            starts = starts[
                np.lexsort([words[starts + offset] for offset in range(length)])
            ]
            group_starts = run_starts(
                *(words[starts + offset] for offset in range(length))
            )
            bounds = np.append(group_starts, len(starts))
            item_indices = segment_indices(offsets, starts)
            matcher = WuManber(words, starts[group_starts], length)
            self.searches.append(
                (matcher, bounds.astype(np.int32), item_indices.astype(np.int32))
            )

    def hits(self, texts: Iterator[bytes]) -> Iterator[tuple]:
        """Yield the word count, matched spans and matched item ids for each text."""
        batch, batch_words = [], 0
        for text in texts:
            batch.append(
                np.fromiter(
                    map(self.numbers.get, tokenize_words(text), repeat(0)), np.uint32
                )
            )
            batch_words += len(batch[-1])
            if batch_words >= _WORDS_PER_BATCH:
                yield from self._search(batch)
                batch, batch_words = [], 0
        if batch:
            yield from self._search(batch)

    def _search(self, documents: list[np.ndarray]) -> Iterator[tuple]:
        words = np.concatenate(documents)
        offsets = lengths_to_offsets(map(len, documents))
        spans = [[] for _ in documents]
        items = [set() for _ in documents]
        for matcher, bounds, item_indices in self.searches:
            starts, patterns = matcher.find(words)
            document = segment_indices(offsets, starts)
            valid_matches = np.flatnonzero(
                starts + matcher.length <= offsets[document + 1]
            )
            valid_matches = valid_matches[np.argsort(starts[valid_matches])]
            for doc_matches in np.split(
                valid_matches, run_starts(document[valid_matches])
            )[1:]:
                doc_index, pattern_ids = document[doc_matches[0]], np.unique(
                    patterns[doc_matches]
                )
                spans[doc_index] += [
                    (s, s + matcher.length)
                    for s in (starts[doc_matches] - offsets[doc_index]).tolist()
                ]
                items[doc_index].update(
                    item_indices[
                        concat_ranges(
                            bounds[pattern_ids],
                            bounds[pattern_ids + 1] - bounds[pattern_ids],
                        )
                    ].tolist()
                )
        for document, doc_spans, doc_items in zip(documents, spans, items):
            item_ids = {self.item_ids[item] for item in doc_items} - {None}
            yield len(document), merged_spans(doc_spans), sorted(item_ids)


def _match_benchmark(
    docs: DataFrame, benchmark: DataFrame, window: int, table_bytes: int | None
) -> DataFrame:
    if window < 1:
        raise ValueError("A window needs at least one word.")
    spark = docs.sparkSession
    items, partition_ids = _partition_benchmark(
        benchmark, table_bytes or max_broadcast_bytes(spark)
    )

    def broadcast_index(partition_id: int) -> Broadcast:
        partition_items = items.filter(F.col("part") == partition_id).toArrow()
        texts = list(iter_utf8_texts(partition_items["text"]))
        return broadcast_with_code(
            spark, BenchmarkIndex(partition_items["item_id"].to_pylist(), texts, window)
        )

    def materialize_matches(partition_id: int) -> DataFrame:
        index = broadcast_index(partition_id)
        matches = docs.select(
            *doc_key_columns(), _find_matches(text_or_empty(), index)
        ).select(*DOC_KEY_COLUMNS, "hits.*")
        matches = materialize(matches.filter(F.size("spans") > 0).distinct())
        index.unpersist()
        return matches

    if len(partition_ids) == 1:
        return pack_row(
            docs, _find_matches(text_or_empty(), broadcast_index(0))
        ).select("row", "hits.*")
    other_matches = (
        reduce(DataFrame.union, map(materialize_matches, partition_ids[1:]))
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            *(
                F.flatten(F.collect_list(name)).alias(name)
                for name in ("spans", "item_ids")
            )
        )
    )
    matches = join_doc_results(docs, other_matches).select(
        "*", _find_matches(F.col("row.text").cast("string"), broadcast_index(0))
    )
    return matches.select(
        "row",
        "hits.n_words",
        merge_spans(
            F.concat("hits.spans", F.coalesce("spans", F.expr(EMPTY_SPANS_SQL)))
        ).alias("spans"),
        F.sort_array(
            F.array_union("hits.item_ids", F.coalesce("item_ids", F.array()))
        ).alias("item_ids"),
    )


def _partition_benchmark(
    benchmark: DataFrame, table_bytes: int
) -> tuple[DataFrame, list[int]]:
    """Return the distinct items with their partition id in ``part``, and the list of zero-based partition ids."""
    n_words = F.regexp_count("text", F.lit(r"[0-9A-Za-z\P{ASCII}]+")).cast("long")
    size = (n_words + 1) * _TABLE_BYTES_PER_WORD + F.octet_length("text")
    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty().alias("text")
    ).distinct()
    total_bytes, max_item_bytes = items.agg(F.sum(size), F.max(size)).first()
    if (total_bytes or 0) <= table_bytes:
        return items.withColumn("part", F.lit(0)), [0]
    check_size_limit(max_item_bytes, "search tables of one benchmark item")
    running_sizes = with_running_sum(
        materialize(items.withColumn("size", size)),
        F.col("size"),
        [],
        ["item_id", "text"],
    )
    items = materialize(
        running_sizes.selectExpr(
            "item_id", "text", f"(running - size) DIV {table_bytes} AS part"
        )
    )
    return items, collect_distinct_values(items, "part")


def _find_matches(text: Column, index: Broadcast) -> Column:
    @F.arrow_udf(_MATCH_SCHEMA)
    def search(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(index.value.hits(iter_utf8_texts(texts))), _MATCH_ARROW_TYPE
        )

    # Mark the UDF nondeterministic to prevent filter pushdown, which would search every text twice.
    return search.asNondeterministic()(text).alias("hits")
