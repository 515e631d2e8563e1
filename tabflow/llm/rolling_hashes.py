"""Karp-Rabin rolling hashes of substrings. Fast, but not collision-resistant against adversarial input."""

from __future__ import annotations

import numpy as np

from tabflow.llm.arrays import GOLDEN_GAMMA, chain_hashes, run_starts, sliding_reduce

# Number of positions processed per chunk, chosen so that all arrays fit in the CPU cache.
_STEP = 1 << 14
_POSITION_MASK = np.uint64(2**32 - 1)


class RollingHashes:
    """Rolling hashes over the ``width``-byte sliding windows of a text."""

    def __init__(self, text: bytes, width: int):
        self._data = np.frombuffer(text, np.uint8)
        self._width = width
        self._powers, self._inverses = (
            np.cumprod(
                np.full(_STEP + width, pow(int(GOLDEN_GAMMA), sign, 2**64), np.uint64)
            )
            for sign in (1, -1)
        )

    def at(self, starts: np.ndarray) -> np.ndarray:
        """Return the hashes of the windows at ``starts``, which must be in ascending order."""
        hashes = [np.empty(0, np.uint64)]
        for chunk_starts in np.split(starts, run_starts(starts // _STEP))[1:]:
            sums = self._prefix_sums(chunk_starts[0])
            offsets = chunk_starts - chunk_starts[0]
            hashes.append(
                chain_hashes(
                    (sums[offsets + self._width] - sums[offsets])
                    * self._inverses[offsets],
                    GOLDEN_GAMMA,
                )
            )
        return np.concatenate(hashes)

    def minimizers(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the window offsets at which the minimizer changes, and the hashes of those minimizers.

        A window's minimizer is its ``length``-byte substring with the smallest hash, taking the leftmost on ties.
        """
        positions = np.arange(_STEP + self._width, dtype=np.uint64)
        prev_position = -1
        change_offsets = [np.empty(0, np.int64)]
        minimizer_hashes = [np.empty(0, np.uint64)]
        for start in range(0, len(self._data) - self._width + 1, _STEP):
            sums = self._prefix_sums(start)
            hashes = (sums[length:] - sums[:-length]) * self._inverses[
                : len(sums) - length
            ]
            packed_keys = hashes & ~_POSITION_MASK | positions[: len(hashes)]
            window_minima = sliding_reduce(
                packed_keys, self._width - length + 1, np.minimum
            )
            run_offsets = run_starts(window_minima)
            minimizer_offsets = (window_minima[run_offsets] & _POSITION_MASK).view(
                np.int64
            )
            is_new = start + minimizer_offsets != prev_position
            prev_position = start + minimizer_offsets[-1]
            change_offsets.append(start + run_offsets[is_new])
            minimizer_hashes.append(hashes[minimizer_offsets[is_new]])
        return np.concatenate(change_offsets), chain_hashes(
            np.concatenate(minimizer_hashes), GOLDEN_GAMMA
        )

    def _prefix_sums(self, start: int) -> np.ndarray:
        chunk = self._data[start : start + _STEP + self._width - 1]
        return np.cumulative_sum(
            chunk * self._powers[: len(chunk)], include_initial=True
        )
