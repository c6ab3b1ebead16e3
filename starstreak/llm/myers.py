"""Bit-parallel approximate string matching (Myers 1999).

One column of the edit-distance matrix is stored as two bit vectors, `vp` and `vn`, which mark the
positive and negative vertical deltas. Each text character updates them in a few word operations.
"""

import numpy as np

WORD_BITS = 64


def _advance_column(matches, vp, vn):
    """Advance a column by one character. Accepts Python integers or arrays of machine words.

    Returns the new vertical deltas (`vp`, `vn`) and the horizontal deltas (`hp`, `hn`).
    """
    diagonal_zero = (((matches & vp) + vp) ^ vp) | matches | vn
    hp = vn | ~(diagonal_zero | vp)
    hn = vp & diagonal_zero
    return hn << 1 | ~(diagonal_zero | hp << 1), hp << 1 & diagonal_zero, hp, hn


def build_match_masks(pattern: str) -> dict[str, int]:
    """Map each character of a pattern to a bitmask of its positions."""
    masks = dict.fromkeys(pattern, 0)
    for position, character in enumerate(pattern):
        masks[character] |= 1 << position
    return masks


def min_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum Levenshtein distance between `pattern` and any substring of `text`."""
    masks = build_match_masks(pattern)
    full_mask = (1 << len(pattern)) - 1
    last_row_mask = (full_mask + 1) >> 1
    vp, vn = full_mask, 0
    min_distance = distance = len(pattern)
    for character in text:
        vp, vn, hp, hn = _advance_column(masks.get(character, 0), vp, vn)
        vp, vn = vp & full_mask, vn & full_mask
        distance += bool(hp & last_row_mask) - bool(hn & last_row_mask)
        min_distance = min(min_distance, distance)
    return min_distance


def min_edit_distances(
    masks: np.ndarray,
    lengths: np.ndarray,
    pattern_indices: np.ndarray,
    text: np.ndarray,
    starts: np.ndarray,
    window_size: int,
) -> np.ndarray:
    """Compute `min_edit_distance` for a batch of patterns of at most 64 symbols each.

    Args:
        masks: Position bitmasks, with one row per pattern and one column per symbol.
        lengths: The length of each pattern.
        pattern_indices: The index of the pattern used by each search.
        text: The symbols to search. Out-of-range positions are clipped to the first or last symbol.
        starts: The start offset of each search.
        window_size: The number of symbols that each search reads.
    """
    row_offsets = pattern_indices * masks.shape[1]
    flat_masks = masks.ravel()
    distances = lengths[pattern_indices].astype(np.uint64)
    last_row = distances - 1
    min_distances = distances.copy()
    vp = ~np.zeros_like(distances)
    vn = np.zeros_like(distances)
    for step in range(window_size):
        matches = flat_masks[row_offsets + text.take(starts + step, mode="clip")]
        vp, vn, hp, hn = _advance_column(matches, vp, vn)
        distances += (hp >> last_row & 1) - (hn >> last_row & 1)
        np.minimum(min_distances, distances, out=min_distances)
    return min_distances.astype(np.int64)
