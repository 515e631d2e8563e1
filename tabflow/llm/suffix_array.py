"""Per-bucket enhanced suffix array construction and longest common prefix (LCP) interval traversal.

See Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays", 2004.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from tabflow.llm.arrays import lengths_to_offsets

# Sentinel for the preceding byte: the suffix starts a document, or a group's preceding bytes differ.
LEFT_DIVERSE = -1

# Suffixes are copied and compared directly as long as the copies stay within both limits.
_MAX_COPIED_BYTES = 32 << 20
_MAX_TEXT_COPIES = 1024


def sort_suffixes(
    texts: Sequence[bytes], suffixes: Sequence[tuple[int, int]]
) -> tuple[list[int], list[int]]:
    """Return the lexicographic order of ``(text index, offset)`` suffixes and their LCP array.

    LCP entry ``i`` compares ranks ``i`` and ``i + 1``. Periodic text has so many long, similar suffixes
    that direct comparison would take quadratic time, so it falls back to prefix doubling.
    """
    suffix_bytes = sum(
        len(texts[text_index]) - offset for text_index, offset in suffixes
    )
    text_bytes = sum(map(len, texts))
    if suffix_bytes > max(
        text_bytes, min(_MAX_COPIED_BYTES, _MAX_TEXT_COPIES * text_bytes)
    ):
        return sort_by_doubling(texts, suffixes)
    strings = [texts[text_index][offset:] for text_index, offset in suffixes]
    order = sorted(range(len(strings)), key=strings.__getitem__)
    return order, [
        _common_prefix_length(strings[left], strings[right])
        for left, right in pairwise(order)
    ]


def sort_by_doubling(
    texts: Sequence[bytes], suffixes: Sequence[tuple[int, int]]
) -> tuple[list[int], list[int]]:
    """Like ``sort_suffixes``, but use prefix doubling over all positions, with a unique terminator per text."""
    symbols = np.frombuffer(b"\0".join([*texts, b""]), np.uint8).astype(np.int32) + len(
        texts
    )
    offsets = lengths_to_offsets(len(text) + 1 for text in texts)
    symbols[offsets[1:] - 1] = np.arange(len(texts))
    ranks = np.unique(symbols, return_inverse=True)[1]
    prefix_length = 1
    while ranks.max() < len(ranks) - 1:
        rank_pairs = ranks * len(ranks)
        rank_pairs[:-prefix_length] += ranks[prefix_length:]
        ranks = np.unique(rank_pairs, return_inverse=True)[1]
        prefix_length = 2 * prefix_length

    text_indices, starts = np.array(suffixes).T
    selected_ranks = ranks[offsets[text_indices] + starts]
    order = np.argsort(selected_ranks)
    return (
        order.tolist(),
        np.minimum.reduceat(_kasai_lcp(symbols, ranks), selected_ranks[order])[
            :-1
        ].tolist(),
    )


def maximal_intervals(
    lcp: Sequence[int],
    lengths: Sequence[int],
    prev_bytes: Sequence[int],
    counts: Sequence[int],
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(length, first rank, last rank)`` for every maximal repeat, innermost intervals first.

    An LCP interval is right-maximal. It is a maximal repeat if it is also left-diverse according to
    ``prev_bytes``. A suffix whose entry in ``counts`` is greater than one forms its own interval.
    """
    stack = [[0, 0, LEFT_DIVERSE]]
    for rank, next_lcp in enumerate([*lcp, 0]):
        first_rank, left_context = rank, prev_bytes[rank]
        if counts[rank] > 1 and lengths[rank] > stack[-1][0]:
            stack.append([lengths[rank], rank, left_context])
        while stack[-1][0] > next_lcp:
            depth, first_rank, interval_context = stack.pop()
            left_context = (
                left_context if left_context == interval_context else LEFT_DIVERSE
            )
            if left_context == LEFT_DIVERSE:
                yield depth, first_rank, rank
        if stack[-1][0] < next_lcp:
            stack.append([next_lcp, first_rank, left_context])
        elif stack[-1][2] != left_context:
            stack[-1][2] = LEFT_DIVERSE


def _common_prefix_length(smaller: bytes, larger: bytes) -> int:
    if larger.startswith(smaller):
        return len(smaller)
    length = min(len(smaller), len(larger))
    diff_bits = int.from_bytes(smaller[:length]) ^ int.from_bytes(larger[:length])
    return length - (diff_bits.bit_length() + 7) // 8


def _kasai_lcp(symbols: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Compute the LCP length between each rank and the next in linear time (Kasai's algorithm)."""
    result = np.zeros(len(ranks), np.int32)
    text = symbols.data
    suffix_array = np.argsort(ranks).data
    lcp = result.data
    length, last_rank = 0, len(ranks) - 1
    for position, rank in enumerate(ranks.data):
        if rank == last_rank:
            length = 0
            continue
        next_position = suffix_array[rank + 1]
        while text[position + length] == text[next_position + length]:
            length += 1
        lcp[rank] = length
        length -= length > 0
    return result
