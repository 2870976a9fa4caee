"""Locality-preserving Hilbert curve indexing: consecutive indices map to adjacent grid cells."""

from __future__ import annotations

import numpy as np


def hilbert_index(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates, with ``bits`` bits per axis and at most 63 in total.

    Vectorized implementation of Skilling, "Programming the Hilbert curve", 2004.
    """
    axes = coordinates.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_bit_set)
            axes[0] ^= swap_mask ^ low_mask * is_bit_set
            axis ^= swap_mask

    # The interleaved bits are the Gray code of the index.
    index = np.zeros(len(coordinates), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index
