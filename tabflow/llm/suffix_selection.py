"""Selection of candidate suffixes that can start a long maximal repeat.

A window is the ``width`` bytes starting at a position. A maximal repeat of at least that length starts
with a left-diverse window (one preceded by at least two different bytes), so no other suffixes need
sorting. It contains only repeated windows, so a suffix can be truncated before its first unique window.

To avoid counting every window, each is assigned an anchor: its minimizer, the half-length substring
with the smallest hash. Consecutive windows with the same anchor form a segment. Equal windows have equal
anchors, which prunes most of the text: a segment with a unique anchor has only unique windows, and if
all segments of an anchor are identical, including the preceding byte, they lie inside a longer repeat.
Only windows in the remaining segments are counted individually. Hash collisions produce false
positives, which the sort later rejects.

Suffixes are bucketed by anchor for sorting. For frequent anchors, the work is split on the suffix's
prefix up to and including its first infrequent window. Repeats that contain the whole prefix are found
in a bucket for that window, which has few occurrences. Shorter repeats need only the prefixes, which are
mostly identical no matter how many documents contain the passage.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import DataFrame

from tabflow.llm.arrays import (
    chain_hashes,
    first_of_digest,
    lengths_to_offsets,
    segment_indices,
    concat_ranges,
    run_starts,
)
from tabflow.llm.blocks import Block, BlockedCorpus
from tabflow.llm.rolling_hashes import RollingHashes
from tabflow.llm.suffix_array import LEFT_DIVERSE

# Corpus-wide state of a key: occurs once, repeats in the same context, or repeats in different contexts.
_UNIQUE, _ALIKE, _MIXED = 0, 1, 2
# A key's status is one of the states above, plus this value if the key is frequent.
_FREQUENCY_THRESHOLD = 4
# Sentinel for multiple distinct contexts, or for a document start, which never matches another context.
_NO_CONTEXT = 0

_EXCERPT_SCHEMA = """excerpt_id binary, bucket long, before int, excerpt binary, offsets array<int>,
    reach array<int>, places array<struct<doc_id: long, doc_key: long, start: int>>"""


class _Excerpt(NamedTuple):
    excerpt_id: bytes
    bucket: int
    before: int
    excerpt: bytes | None
    offsets: list[int]
    reach: list[int]
    places: list[tuple]


def select_suffixes(
    docs: DataFrame, width: int, bucket_size: int, block_bytes: int
) -> DataFrame:
    """Return candidate suffixes as ``offsets`` into excerpts, with one row per block and distinct excerpt.

    An excerpt covers the repeats that end within the inclusive range ``reach``; all their occurrences
    are in its ``bucket``. ``before`` is the preceding byte, and ``places`` lists the excerpt's occurrences
    in the block. Only the first block containing an excerpt emits its bytes; the other blocks emit null.
    Anchors and windows with more than ``bucket_size`` occurrences are considered frequent.
    """

    def classify_keys(*key_stats: np.ndarray) -> np.ndarray:
        _, contexts, counts, inverse = _aggregate_by_key(*key_stats)
        states = np.select(
            [counts == 1, contexts == _NO_CONTEXT], [_UNIQUE, _MIXED], _ALIKE
        )
        return (states + _FREQUENCY_THRESHOLD * (counts > bucket_size))[inverse]

    def get_excerpt_digests(block: Block) -> tuple[np.ndarray, ...]:
        ids = b"".join(excerpt.excerpt_id for excerpt in _build_excerpts(block, width))
        high, low = np.frombuffer(ids, ">u8").astype(np.uint64).reshape(-1, 2).T
        return high, high, low

    def build_rows(block: Block) -> list[_Excerpt]:
        flagged_excerpts = zip(
            _build_excerpts(block, width), block.answers[2], strict=True
        )
        rows = (
            excerpt if is_first else excerpt._replace(excerpt=None)
            for excerpt, is_first in flagged_excerpts
        )
        # Sort by text position so overlapping excerpts are adjacent and compress well.
        return sorted(rows, key=lambda excerpt: excerpt.places[0][1:])

    return (
        BlockedCorpus.of(docs, block_bytes)
        .poll(
            lambda block: _AnchoredSegments(block, width).anchors(),
            classify_keys,
            (np.uint32, np.uint64, np.uint16),
        )
        .poll(
            lambda block: _AnchoredSegments(block, width).windows(),
            classify_keys,
            (np.uint32, np.uint8, np.uint16),
        )
        .poll(get_excerpt_digests, first_of_digest, (np.uint64, np.uint64))
        .map(build_rows, _EXCERPT_SCHEMA)
    )


class _AnchoredSegments:
    """A block's windows, grouped into segments with start offsets ``firsts`` and anchor hashes ``keys``."""

    def __init__(self, block: Block, width: int):
        self.block, self.width = block, width
        self.text = b"".join(block.texts)
        self.offsets = lengths_to_offsets(map(len, block.texts))
        self.hashes = RollingHashes(self.text, width)
        # Exclusive upper bound on window start positions in each document.
        self.limits = np.maximum(self.offsets[1:] - width + 1, self.offsets[:-1])

        change_points, keys = self.hashes.minimizers((width + 1) // 2)
        boundaries = np.sort(np.concatenate([change_points, self.offsets, self.limits]))
        starts = boundaries[:-1][np.diff(boundaries) > 0]
        sizes = np.diff(boundaries[run_starts(boundaries)])
        in_bounds = starts < self.limits[segment_indices(self.offsets, starts)]
        self.firsts = starts[in_bounds]
        self.sizes = sizes[in_bounds]
        self.keys = keys[segment_indices(change_points, self.firsts)]

    def anchors(self) -> tuple[np.ndarray, ...]:
        """Count the block's anchors, using the whole segment and its preceding byte as context."""
        starts = np.maximum(self.firsts - 1, 0)
        ends = self.firsts + self.sizes + self.width - 1
        segments = (self.text[start:end] for start, end in zip(starts.data, ends.data))
        contexts = np.fromiter(
            map(xxhash.xxh3_64_intdigest, segments), np.uint64, len(starts)
        )
        return self._question(self.keys, self.firsts, contexts)

    def windows(self) -> tuple[np.ndarray, ...]:
        """Count the block's windows not pruned by the anchor pass, using the preceding byte as context."""
        starts = self._open_windows()
        return self._question(
            self.hashes.at(starts),
            starts,
            np.frombuffer(self.text, np.uint8)[starts - 1] + 1,
        )

    def suffixes(self) -> np.ndarray:
        """Return selected suffixes and their prefixes as array rows: bucket, start, end, min and max repeat end."""
        windows = self._open_windows()
        hashes = self.hashes.at(windows)
        anchor_status = self._answers(0, self.keys)
        window_status = self._answers(1, hashes)
        starts = windows[window_status % _FREQUENCY_THRESHOLD == _MIXED]
        limits = self.limits[self.limits > self.offsets[:-1]]

        def find_next_window_below(status: int) -> np.ndarray:
            positions = np.concatenate(
                [
                    self.firsts[anchor_status < status],
                    windows[window_status < status],
                    limits,
                ]
            )
            positions.sort()
            return positions[np.searchsorted(positions, starts)]

        next_unique = find_next_window_below(_ALIKE)
        next_infrequent = find_next_window_below(_FREQUENCY_THRESHOLD)
        segment_ids = segment_indices(self.firsts, starts)
        ends = next_unique + self.width - 1
        prefix_ends = next_infrequent + self.width
        anchors = self.keys[segment_ids]
        is_split = (anchor_status[segment_ids] >= _FREQUENCY_THRESHOLD) & (
            next_infrequent < next_unique
        )
        buckets = anchors.copy()
        buckets[is_split] = chain_hashes(
            anchors[is_split], self.hashes.at(next_infrequent[is_split])
        )
        full_suffixes = np.array(
            [
                buckets.view(np.int64),
                starts,
                ends,
                np.where(is_split, prefix_ends, 0),
                ends,
            ]
        )
        prefixes = np.array(
            [
                anchors.view(np.int64),
                starts,
                prefix_ends,
                np.zeros_like(starts),
                prefix_ends - 1,
            ]
        )
        return np.concatenate(
            [full_suffixes, prefixes[:, is_split & (next_infrequent > starts)]], axis=1
        )

    def _open_windows(self) -> np.ndarray:
        is_mixed = self._answers(0, self.keys) % _FREQUENCY_THRESHOLD == _MIXED
        return concat_ranges(self.firsts[is_mixed], self.sizes[is_mixed])

    def _question(
        self, keys: np.ndarray, starts: np.ndarray, contexts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        contexts[self.offsets[segment_indices(self.offsets, starts)] == starts] = (
            _NO_CONTEXT
        )
        keys, contexts, counts, _ = _aggregate_by_key(keys, contexts)
        return keys, keys, contexts, np.minimum(counts, np.iinfo(np.uint16).max)

    def _answers(self, poll_index: int, keys: np.ndarray) -> np.ndarray:
        return self.block.answers[poll_index][np.unique(keys, return_inverse=True)[1]]


def _aggregate_by_key(
    keys: np.ndarray, contexts: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return the distinct keys, each key's shared context and count, and the inverse indices."""
    distinct_keys, inverse = np.unique(keys, return_inverse=True)
    shared_contexts = np.empty(len(distinct_keys), contexts.dtype)
    shared_contexts[inverse] = contexts
    shared_contexts[inverse[contexts != shared_contexts[inverse]]] = _NO_CONTEXT
    return distinct_keys, shared_contexts, np.bincount(inverse, counts), inverse


def _build_excerpts(block: Block, width: int) -> list[_Excerpt]:
    """Group suffixes that differ only in start offset into excerpts, sorted by excerpt id."""
    segments = _AnchoredSegments(block, width)
    suffixes = segments.suffixes()
    text = segments.text
    buckets, starts, ends, min_ends, max_ends = suffixes[:, np.lexsort(suffixes[1::-1])]
    first_indices = run_starts(buckets, ends, min_ends, max_ends)
    excerpt_starts = starts[first_indices]
    doc_indices = segment_indices(segments.offsets, starts[first_indices])
    suffix_offsets = (
        starts - np.repeat(excerpt_starts, np.diff(first_indices, append=len(starts)))
    ).tolist()
    end_ranges = (
        np.maximum(min_ends[first_indices] - excerpt_starts, 0),
        max_ends[first_indices] - excerpt_starts,
    )
    doc_offsets = excerpt_starts - segments.offsets[doc_indices]
    metadata = np.array(
        [
            buckets[first_indices],
            excerpt_starts,
            ends[first_indices],
            doc_indices,
            doc_offsets,
            *end_ranges,
        ]
    )

    excerpts = {}
    for suffix_range, record in zip(
        pairwise([*first_indices.tolist(), None]), metadata.T.tolist()
    ):
        bucket, start, end, doc_index, doc_offset, *end_range = record
        prev_byte = text[start - 1] if doc_offset else LEFT_DIVERSE
        excerpt = text[start:end]
        key = xxhash.xxh3_128_digest(excerpt, seed=(bucket + prev_byte) % 2**64)
        if key not in excerpts:
            excerpts[key] = _Excerpt(
                key,
                bucket,
                prev_byte,
                excerpt,
                suffix_offsets[slice(*suffix_range)],
                end_range,
                [],
            )
        excerpts[key].places.append(
            (block.ids[doc_index], block.keys[doc_index], doc_offset)
        )
    return sorted(excerpts.values())
