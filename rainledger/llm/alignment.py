"""Banded alignment of two sequences of hashes."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_INITIAL_BAND_WIDTH = 120
_BLOCK_CELLS = 1 << 22


def edit_distance(left: np.ndarray, right: np.ndarray, max_distance: int) -> int | None:
    """Return the Levenshtein distance, or None if it exceeds ``max_distance``.

    The band starts narrow and widens only while the distance exceeds it, so the cost is
    proportional to the sequence length times the true distance.
    """
    longer, shorter = (left, right) if len(left) >= len(right) else (right, left)
    for _ in range(2):
        mismatches = np.flatnonzero(longer[: len(shorter)] != shorter)
        prefix_len = mismatches[0] if len(mismatches) else len(shorter)
        longer = longer[prefix_len:][::-1]
        shorter = shorter[prefix_len:][::-1]
    lower_bound = max(
        len(longer) - len(shorter), len(longer) - int(np.isin(longer, shorter).sum())
    )
    while lower_bound <= max_distance:
        band = min(max(2 * lower_bound, _INITIAL_BAND_WIDTH), max_distance)
        if (distance := _banded_edit_distance(longer, shorter, band)) <= band:
            return distance
        lower_bound = band + 1
    return None


def _banded_edit_distance(longer: np.ndarray, shorter: np.ndarray, band: int) -> int:
    """Return the edit distance if it is at most ``band``, otherwise some value above ``band``.

    Each column of the band is stored as bit vectors of vertical deltas, which shift down one row
    per column (Hyyrö, 2003). The distance is tracked along the diagonal that ends in the
    bottom-right cell of the dynamic programming matrix.
    """
    distance = length_diff = len(longer) - len(shorter)
    margin = (band - length_diff) // 2
    width = length_diff + 2 * margin + 1
    band_mask = (1 << width) - 1
    diagonal_bit = 1 << (margin + length_diff)
    vertical_pos = band_mask >> margin << margin
    vertical_neg = 0
    windows = sliding_window_view(np.pad(longer, (margin, width)), width)
    valid_mask = sliding_window_view(
        np.pad(np.ones(len(longer), bool), (margin, width)), width
    )
    block_size = max(_BLOCK_CELLS // width, 1)
    for start in range(0, len(shorter), block_size):
        block = slice(start, min(start + block_size, len(shorter)))
        matches = (windows[block] == shorter[block, None]) & valid_mask[block]
        for column in np.packbits(matches, axis=1, bitorder="little"):
            match_bits = int.from_bytes(column.tobytes(), "little")
            diagonal_zero = (
                (((match_bits & vertical_pos) + vertical_pos) ^ vertical_pos)
                | match_bits
                | vertical_neg
            ) & band_mask
            if not diagonal_zero & diagonal_bit:
                distance += 1
                if distance > band:
                    return distance
            horizontal_pos = vertical_neg | (band_mask ^ (diagonal_zero | vertical_pos))
            vertical_pos = (diagonal_zero & vertical_pos) | (
                band_mask ^ ((diagonal_zero >> 1) | horizontal_pos)
            )
            vertical_neg = (diagonal_zero >> 1) & horizontal_pos
    return distance
