"""Wu-Manber multi-pattern search for equal-length patterns of word IDs.

See Wu and Manber, "A fast algorithm for multi-pattern searching", 1994.
"""

from __future__ import annotations

import numpy as np

from tabflow.llm.arrays import GOLDEN_GAMMA, concat_ranges

_MAX_BLOCK = 3
_MAX_SHIFT = 255
# The text is split into lanes of this many words. All lane cursors advance in one vectorized operation.
_LANE = 256


class WuManber:
    """Matcher for the patterns ``words[start:start + length]``, one for each offset in ``starts``."""

    def __init__(self, words: np.ndarray, starts: np.ndarray, length: int):
        self.words = words
        self.starts = starts.astype(np.int32)
        self.length = length
        self.block = min(_MAX_BLOCK, (length + 1) // 2)
        self.table_bits = min(
            32, (4 * min(len(words), len(starts) * length)).bit_length() + 1
        )

        # A block's shift is its minimum distance to the end of any pattern that contains it.
        max_shift = min(length - self.block + 1, _MAX_SHIFT)
        self.shifts = np.full(1 << self.table_bits, max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            self.shifts[self._block_hashes(words, starts + length - shift)] = shift

        keys = self._bucket_keys(words, starts + length)
        self.by_key = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.by_key]

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match, including overlapping matches."""
        ends = self.possible_ends(text)
        keys = self._bucket_keys(text, ends)
        bucket_starts = np.searchsorted(self.keys, keys)
        sizes = np.searchsorted(self.keys, keys, side="right") - bucket_starts
        starts = np.repeat(ends - self.length, sizes)
        pattern_ids = self.by_key[concat_ranges(bucket_starts, sizes)]
        for offset in range(self.length):
            is_match = (
                text[starts + offset] == self.words[self.starts[pattern_ids] + offset]
            )
            starts = starts[is_match]
            pattern_ids = pattern_ids[is_match]
        return starts, pattern_ids

    def possible_ends(self, text: np.ndarray) -> np.ndarray:
        """Return the end offsets of candidate matches: the scanned positions whose shift is zero."""
        cursors = np.arange(self.length, len(text) + 1, _LANE)
        limits = np.minimum(cursors + _LANE, len(text) + 1)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._block_hashes(text, cursors)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidates)

    def _block_hashes(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(ends), np.uint64)
        for offset in range(self.block, 0, -1):
            hashes = (hashes + words[ends - offset]) * GOLDEN_GAMMA
        return hashes >> (64 - self.table_bits)

    def _bucket_keys(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Combine the suffix hash, which selects a bucket, with the prefix hash, which filters within it."""
        return self._block_hashes(words, ends) << 32 | self._block_hashes(
            words, ends - self.length + self.block
        )
