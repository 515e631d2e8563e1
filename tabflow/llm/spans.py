"""Column expressions for arrays of half-open spans."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start: int, end: int>>"
EMPTY_SPANS_SQL = f"CAST(array() AS {SPANS_TYPE})"
SPANS_ARROW_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def covered_length(spans: Column) -> Column:
    """Return the total length of disjoint spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda total, span: total + span.end - span.start
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them sorted by start."""

    def make_state(merged: Column, current: Column) -> Column:
        return F.struct(merged.alias("closed"), current.alias("run"))

    def add_span(acc: Column, span: Column) -> Column:
        merged, current = acc.closed, acc.run
        extended = current.withField("end", F.greatest(current.end, span.end))
        return F.when(
            span.start <= current.end, make_state(merged, extended)
        ).otherwise(make_state(F.array_append(merged, current), span))

    def finish(acc: Column) -> Column:
        return F.array_compact(F.array_append(acc.closed, acc.run))

    empty_spans = F.expr(EMPTY_SPANS_SQL)
    return F.aggregate(
        F.sort_array(spans),
        make_state(empty_spans, F.get(empty_spans, 0)),
        add_span,
        finish,
    )


def remove_spans(data: Column, spans: Column) -> Column:
    """Remove the given byte spans from ``data``. Spans must be sorted and disjoint."""

    def get_gap_before(value: Column, index: Column) -> Column:
        start = F.coalesce(F.get(spans, index - 1).end, F.lit(0))
        end = F.coalesce(F.get(spans, index).start, F.length(value))
        return F.substring(value, start + 1, end - start)

    def concat_gaps(value: Column) -> Column:
        # Only strings can be concatenated in linear time, so round-trip the slices through hex.
        gaps = F.transform(
            F.sequence(F.lit(0), F.size(spans)),
            lambda index: F.hex(get_gap_before(value, index)),
        )
        return F.unhex(F.array_join(gaps, ""))

    # Each read of a binary column copies it, so bind it to a lambda variable once for all gaps.
    return F.when(
        F.size(spans) > 0, F.transform(F.array(data), concat_gaps)[0]
    ).otherwise(data)
