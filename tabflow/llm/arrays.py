"""NumPy helpers for sliding windows and spans over concatenated texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np

# Odd multiplier (2**64 divided by the golden ratio) that mixes low bits into high bits.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
# A second odd multiplier, from the SplitMix64 generator.
_SPLITMIX = np.uint64(0xBF58476D1CE4E5B9)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the start offset of each concatenated segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(np.fromiter(lengths, np.int64))])


def segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def window_starts(offsets: np.ndarray, window_size: int) -> np.ndarray:
    """Return the start position of every window that fits within a single segment."""
    return concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - window_size + 1, 0)
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def first_of_digest(
    high: np.ndarray, low: np.ndarray, *ranks: np.ndarray
) -> np.ndarray:
    """Return a mask selecting the minimum-rank entry per 128-bit digest, breaking ties by input order."""
    order = np.lexsort((*ranks, low, high))
    first = np.zeros(len(order), bool)
    first[order[run_starts(high[order], low[order])]] = True
    return first


def sliding_reduce(
    values: np.ndarray, window_size: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window by repeatedly doubling the span. The last two spans combined may overlap."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values


def chain_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two 64-bit values into an order-dependent 64-bit hash."""
    mixed = first * GOLDEN_GAMMA + second
    mixed ^= mixed >> 32
    mixed *= _SPLITMIX
    mixed ^= mixed >> 29
    return mixed


def merged_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if not merged or start > merged[-1][1]:
            merged.append((start, end))
        elif end > merged[-1][1]:
            merged[-1] = (merged[-1][0], end)
    return merged


def complement_slices(spans: list[tuple[int, int]]) -> list[slice]:
    """Return the slices before, between and after sorted, disjoint spans."""
    bounds = [0, *(bound for span in spans for bound in span), None]
    return [slice(start, end) for start, end in zip(bounds[::2], bounds[1::2])]
