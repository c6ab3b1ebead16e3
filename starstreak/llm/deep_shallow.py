"""Deep-shallow suffix sorting (Manzini and Ferragina 2004), vectorized across buckets.

Multikey quicksort orders the suffixes by their first few bytes. Groups that are still tied have
long common prefixes and are sorted with blind tries, which need only one full comparison per
suffix. As in the paper, a group too large for a trie stays in the quicksort until it splits.
Each step processes all groups at once, so the loops iterate over depths rather than suffixes.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starstreak.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from starstreak.llm.texts import Texts

_CHUNK_BYTES = 8
_LEADING_ZEROS = np.array([8 - byte.bit_length() for byte in range(256)])


@dataclass(frozen=True)
class SuffixArray:
    """Suffixes sorted within each bucket.

    Attributes:
        positions: The start offset of each suffix.
        tied: Whether each suffix equals the previous one, up to the comparison limit.
    """

    positions: np.ndarray
    tied: np.ndarray


def _partition(
    chunks: np.ndarray,
    positions: np.ndarray,
    groups: np.ndarray,
    limit: int,
    pivot_offsets: np.ndarray,
) -> np.ndarray:
    """Run one multikey quicksort step on every group, given as rows of start, size and depth.

    Each group is partitioned in place by its next eight bytes: less than, equal to and greater than
    the pivot. Returns the three partitions, with the depth of the middle one advanced by eight.
    """
    starts, sizes, depths = groups
    indices = concat_ranges(starts, sizes)
    group_ids = parent_indices(sizes)
    suffixes = positions[indices]
    excess_bits = (8 * np.maximum(depths + _CHUNK_BYTES - limit, 0)).astype(np.uint64)
    keys = chunks[suffixes + depths[group_ids]] >> excess_bits[group_ids]
    pivots = keys[lengths_to_offsets(sizes)[:-1] + pivot_offsets][group_ids]
    parts, part_starts = [], starts
    for mask, depth_step in (
        (keys < pivots, 0),
        (keys == pivots, _CHUNK_BYTES),
        (keys > pivots, 0),
    ):
        part_sizes = np.bincount(group_ids[mask], minlength=len(sizes))
        positions[concat_ranges(part_starts, part_sizes)] = suffixes[mask]
        parts.append([part_starts, part_sizes, depths + depth_step])
        part_starts = part_starts + part_sizes
    return np.concatenate(parts, axis=1)


class _BlindTries:
    """One binary trie per group, whose internal nodes store only the bit at which they branch.

    Suffix `i` is stored as leaf `~i`, and inserting it creates internal node `i`. A duplicate
    suffix shares the leaf of its first occurrence.
    """

    def __init__(
        self, data: np.ndarray, suffixes: np.ndarray, sizes: np.ndarray, n_bytes: int
    ):
        self._data, self._suffixes = data, suffixes
        self._strings = sliding_window_view(data, n_bytes)
        self._group = parent_indices(sizes)
        n = len(suffixes)
        self._branch_bit = np.zeros(n, np.int64)
        # Cells 2i and 2i + 1 hold the children of node i; the roots are stored at the end.
        self._cells = np.zeros(2 * n + len(sizes), np.int64)
        self._n_left = np.zeros(n, np.int64)
        self._n_below = np.zeros(n, np.int64)
        self._twin = np.arange(n)
        group_starts = lengths_to_offsets(sizes)[:-1]
        self._cells[2 * n :] = ~group_starts
        for offset in range(1, sizes.max()):
            self._insert(group_starts[sizes > offset] + offset)

    def _bits(self, suffix_ids: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return (
            self._data[self._suffixes[suffix_ids] + (bits >> 3)] >> (7 - (bits & 7))
        ) & 1

    def _descend(
        self, suffix_ids: np.ndarray, stop_bit: np.ndarray | None = None, visit=None
    ):
        """Follow each suffix's bits to a leaf, or the first node branching at or after `stop_bit`.

        `visit` is called at every step with the active indices, their nodes and the sides taken.
        Returns the cells reached.
        """
        cells = 2 * len(self._suffixes) + self._group[suffix_ids]
        active = np.arange(len(suffix_ids))
        while len(active):
            nodes = self._cells[cells[active]]
            can_descend = nodes >= 0
            if stop_bit is not None:
                can_descend &= self._branch_bit[nodes] < stop_bit[active]
            active = active[can_descend]
            nodes = nodes[can_descend]
            sides = self._bits(suffix_ids[active], self._branch_bit[nodes])
            cells[active] = 2 * nodes + sides
            if visit:
                visit(active, nodes, sides)
        return cells

    def _count_leaf(
        self, _active: np.ndarray, nodes: np.ndarray, sides: np.ndarray
    ) -> None:
        self._n_below[nodes] += 1
        self._n_left[nodes] += 1 - sides

    def _insert(self, suffix_ids: np.ndarray) -> None:
        """Insert a batch of suffixes, at most one per trie."""
        nearest = ~self._cells[self._descend(suffix_ids)]
        xor_bytes = (
            self._strings[self._suffixes[suffix_ids]]
            ^ self._strings[self._suffixes[nearest]]
        )
        mismatch_byte = (xor_bytes != 0).argmax(axis=1)
        difference = xor_bytes[np.arange(len(suffix_ids)), mismatch_byte]
        is_new = difference != 0
        self._twin[suffix_ids[~is_new]] = nearest[~is_new]

        suffix_ids = suffix_ids[is_new]
        bit = 8 * mismatch_byte[is_new] + _LEADING_ZEROS[difference[is_new]]
        cells = self._descend(suffix_ids, bit, self._count_leaf)
        sibling = self._cells[cells]
        side = self._bits(suffix_ids, bit)
        n_sibling_leaves = np.where(sibling >= 0, self._n_below[sibling], 1)
        self._branch_bit[suffix_ids] = bit
        self._n_below[suffix_ids] = n_sibling_leaves + 1
        self._n_left[suffix_ids] = np.where(side, n_sibling_leaves, 1)
        self._cells[2 * suffix_ids + side] = ~suffix_ids
        self._cells[2 * suffix_ids + 1 - side] = sibling
        self._cells[cells] = suffix_ids

    def ranks(self) -> np.ndarray:
        """Return each suffix's dense rank in its trie: the number of leaves to its left."""
        leaves = np.flatnonzero(self._twin == np.arange(len(self._twin)))
        ranks = np.zeros(len(self._twin), np.int64)

        def accumulate_ranks(
            active: np.ndarray, nodes: np.ndarray, sides: np.ndarray
        ) -> None:
            ranks[leaves[active]] += sides * self._n_left[nodes]

        self._descend(leaves, visit=accumulate_ranks)
        return ranks[self._twin]


def sort_suffixes(
    texts: Texts,
    positions: np.ndarray,
    bucket_sizes: np.ndarray,
    limit: int,
    shallow_depth: int = 16,
    max_trie_size: int = 64,
) -> SuffixArray:
    """Sort each bucket of suffixes by their first `limit` bytes.

    Args:
        texts: The text buffer. At least `limit` bytes must follow every position.
        positions: The start offsets of the suffixes, grouped by bucket.
        bucket_sizes: The number of suffixes in each bucket.
        limit: Suffixes that share a prefix of this many bytes are treated as equal.
        shallow_depth: The depth in bytes at which tied suffixes switch from quicksort to tries.
        max_trie_size: The maximum number of suffixes per blind trie.
    """
    positions, tied = positions.copy(), np.zeros(len(positions), bool)
    chunks = texts.chunks(">")
    rng = np.random.default_rng(0)
    groups = np.stack(
        [
            lengths_to_offsets(bucket_sizes)[:-1],
            bucket_sizes,
            np.zeros_like(bucket_sizes),
        ]
    )
    trie_groups = [groups[:, :0]]
    while (groups := groups[:, groups[1] > 1]).size:
        groups = _partition(chunks, positions, groups, limit, rng.integers(groups[1]))
        starts, sizes, depths = groups = groups[:, groups[1] > 1]
        at_limit = depths >= limit
        tied[concat_ranges(starts[at_limit] + 1, sizes[at_limit] - 1)] = True
        use_trie = ~at_limit & (depths >= shallow_depth) & (sizes <= max_trie_size)
        trie_groups.append(groups[:, use_trie])
        groups = groups[:, ~(at_limit | use_trie)]

    starts, sizes, _ = np.concatenate(trie_groups, axis=1)
    if len(sizes):
        indices = concat_ranges(starts, sizes)
        suffixes = positions[indices]
        tries = _BlindTries(
            texts.data, suffixes + shallow_depth, sizes, limit - shallow_depth
        )
        sort_keys = np.repeat(starts, sizes) + tries.ranks()
        order = np.argsort(sort_keys, kind="stable")
        indices.sort(kind="stable")
        positions[indices] = suffixes[order]
        tied[indices[1:]] = np.diff(sort_keys[order]) == 0
    return SuffixArray(positions, tied)
