"""Deduplication of repeated word windows, with a count-min sketch prefilter.

1. Each block of documents builds a sketch of its window counts. The sketch width must scale with the
   number of windows in the corpus, so it is sharded by hash and shuffled in sparse form: a four-byte
   key that selects a cell in every row, plus the count to add.
2. Each shard merges the sketches of all blocks and estimates their window counts. Count-min never
   underestimates, so a window with an estimate below two is unique and is filtered out.
3. The remaining candidates are grouped by 128-bit digest to find the first occurrence of each.

The merged sketch grows with the corpus and is never collected or broadcast, so the false positive
rate stays at about 0.25% regardless of corpus size.
"""

from __future__ import annotations

import re
from functools import partial
from itertools import chain

import numpy as np
import xxhash
from pyspark.sql import DataFrame

from tabflow.llm.arrays import (
    GOLDEN_GAMMA,
    chain_hashes,
    first_of_digest,
    lengths_to_offsets,
    complement_slices,
    segment_indices,
    run_starts,
    sliding_reduce,
    window_starts,
)
from tabflow.llm.blocks import BLOCK_BYTES, Block, BlockedCorpus
from tabflow.llm.spans import SPANS_TYPE

_RESULT_SCHEMA = f"doc_id long, text string, n_words long, n_removed long, spans {SPANS_TYPE}, rows long"
_WORD_WITH_WHITESPACE = re.compile(rb"\S+\s*")


def remove_repeated_windows(
    docs: DataFrame,
    window: int = 20,
    keep_layout: bool = True,
    depth: int = 4,
    cells_per_window: float = 4.0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also starts at an earlier position in the corpus.

    Text is split on ASCII whitespace. Occurrences are ordered by ``doc_id``, then by position in the
    original text. For each row, returns ``doc_id``, the remaining ``text``, ``n_words``,
    ``n_removed`` and the removed ``spans`` as half-open word ranges. With ``keep_layout``, remaining
    words keep their trailing whitespace; otherwise they are joined by single spaces.

    ``depth`` and ``cells_per_window`` size the sketch; they affect performance but not the result.

    Null text is treated as empty, and no words are removed from texts shorter than a window. Texts are
    never truncated. Null ids sort last, and different texts with the same id are ordered by hash. Rows
    with the same id and text count as one document and each receives its result. Other columns are
    ignored. Empty input produces empty output.
    """
    if window < 1 or depth < 1 or cells_per_window <= 0:
        raise ValueError("The window and both sizes of the sketch must be positive.")

    def is_duplicate_candidate(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        width = max(1, int(len(keys) * cells_per_window))
        return count_min_estimates(keys, counts, depth, width) >= 2

    corpus = (
        BlockedCorpus.of(docs, block_bytes)
        .poll(
            lambda block: _Windows(block, window).sketch(),
            is_duplicate_candidate,
            (np.uint32, np.uint8),
        )
        .poll(
            lambda block: _Windows(block, window).claims(),
            first_of_digest,
            (np.uint64, np.uint64, np.int64),
        )
    )
    return corpus.per_input_row(
        corpus.map(
            partial(_deduplicate_block, window=window, keep_layout=keep_layout),
            _RESULT_SCHEMA,
        )
    )


def count_min_estimates(
    keys: np.ndarray, counts: np.ndarray, depth: int, width: int
) -> np.ndarray:
    """Merge sparse entries into a ``depth`` by ``width`` count-min sketch and return each entry's estimate."""
    keys = keys.astype(np.uint64)
    counts = counts.astype(np.uint32)
    estimates = np.full(len(keys), np.iinfo(np.uint32).max, np.uint32)
    for _ in range(depth):
        keys = chain_hashes(keys, GOLDEN_GAMMA)
        cells = ((keys >> 32) * width >> 32).view(np.int64)
        counters = np.zeros(width, np.uint32)
        np.add.at(counters, cells, counts)
        np.minimum(estimates, counters[cells], out=estimates)
    return estimates


class _Windows:
    """A block's word windows in corpus order, stored as start offsets and high/low digest halves."""

    def __init__(self, block: Block, window: int):
        self.block = block
        self.words = [text.split() for text in block.texts]
        self.offsets = lengths_to_offsets(map(len, self.words))
        self.starts = window_starts(self.offsets, window)
        digests = b"".join(
            b"".join(map(xxhash.xxh3_128_digest, words)) for words in self.words
        )
        halves = np.frombuffer(digests, np.uint64).reshape(-1, 2).T
        self.high, self.low = (
            sliding_reduce(half, window, chain_hashes)[self.starts] for half in halves
        )

    def sketch(self) -> tuple[np.ndarray, ...]:
        """Build the block's sparse sketch. Counts are capped at two, which is enough to detect duplicates."""
        hashes, counts = np.unique(self.high, return_counts=True)
        return hashes, hashes.astype(np.uint32), np.minimum(counts, 2)

    def claims(self) -> tuple[np.ndarray, ...]:
        """Return each candidate duplicate's digest with the block's first document that contains it."""
        _, first_indices = self._suspects()
        sort_ids = self.block.sort_ids[
            segment_indices(self.offsets, self.starts[first_indices])
        ]
        return (
            self.high[first_indices],
            self.high[first_indices],
            self.low[first_indices],
            sort_ids,
        )

    def later_starts(self) -> np.ndarray:
        """Return the start offsets of duplicate windows, excluding first occurrences."""
        is_duplicate, first_indices = self._suspects()
        is_duplicate[first_indices[self.block.answers[1] > 0]] = False
        return self.starts[is_duplicate]

    def _suspects(self) -> tuple[np.ndarray, np.ndarray]:
        is_candidate = (
            self.block.answers[0][np.unique(self.high, return_inverse=True)[1]] > 0
        )
        candidates = np.flatnonzero(is_candidate)
        candidates = candidates[
            np.lexsort((self.low[candidates], self.high[candidates]))
        ]
        return (
            is_candidate,
            candidates[run_starts(self.high[candidates], self.low[candidates])],
        )


def _deduplicate_block(block: Block, window: int, keep_layout: bool) -> list[tuple]:
    windows = _Windows(block, window)
    duplicate_starts = windows.later_starts()
    starts_by_doc = np.split(
        duplicate_starts, np.searchsorted(duplicate_starts, windows.offsets[1:-1])
    )
    rows = []
    for doc_index, (text, words, starts) in enumerate(
        zip(block.texts, windows.words, starts_by_doc)
    ):
        spans = (
            _covered_spans(starts - windows.offsets[doc_index], window)
            if len(starts)
            else []
        )
        if not keep_layout:
            text = b" ".join(
                chain.from_iterable(words[part] for part in complement_slices(spans))
            )
        elif spans:
            tokens, indent = (
                _WORD_WITH_WHITESPACE.findall(text),
                text[: -len(text.lstrip())],
            )
            text = indent + b"".join(
                chain.from_iterable(tokens[part] for part in complement_slices(spans))
            )
        num_removed = sum(end - start for start, end in spans)
        rows.append(
            (
                block.ids[doc_index],
                text,
                len(words),
                num_removed,
                spans,
                block.rows[doc_index],
            )
        )
    return rows


def _covered_spans(starts: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent windows into word spans. ``starts`` must be sorted ascending."""
    gaps = np.flatnonzero(np.diff(starts) > window)
    return list(
        zip(starts[[0, *gaps + 1]].tolist(), (starts[[*gaps, -1]] + window).tolist())
    )
