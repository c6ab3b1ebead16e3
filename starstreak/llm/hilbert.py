"""The Hilbert curve in any number of dimensions (Skilling 2004, AIP Conf. Proc. 707, 381)."""

import numpy as np

MAX_INDEX_BITS = 63


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each grid cell. Cells with consecutive indices share a face.

    Args:
        cells: Zero-based coordinates, with one row per dimension and one column per cell.
        bits: The number of bits per coordinate. The grid has `2**bits` cells per dimension.
    """
    axes = cells.astype(np.int64)
    # From the highest bit down, rotate and reflect the lower bits into their subcube's frame.
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_bit_set = axis >> bit & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask

    # Interleave the bits of all axes and decode the resulting Gray code to get the index.
    index = np.zeros(axes.shape[1], np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (index ^ axis >> bit) & 1
    return index
