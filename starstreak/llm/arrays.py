"""NumPy helpers for processing and hashing ragged arrays of short, concatenated sequences."""

import numpy as np
import pyarrow as pa
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def compute_digests(buffers) -> dict[str, np.ndarray]:
    """Compute a 128-bit digest of each buffer, split into the columns `key_a` and `key_b`."""
    digest_halves = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, buffers)), np.int64
    )
    return {"key_a": digest_halves[0::2], "key_b": digest_halves[1::2]}


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent sequence."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, start + 1, ...` with the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def segment_sums(values: np.ndarray, offsets: np.ndarray, dtype=None) -> np.ndarray:
    """Sum each segment along the last axis. Empty segments sum to zero."""
    is_nonempty = np.diff(offsets) > 0
    sums = np.zeros((*values.shape[:-1], len(is_nonempty)), dtype or values.dtype)
    sums[..., is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], axis=-1, dtype=sums.dtype
    )
    return sums


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them sorted."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_stops = np.maximum.accumulate(stops[order])
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > max_stops[:-1]
    return starts[is_boundary[:-1]], max_stops[is_boundary[1:]]


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array with one list per sequence."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a list array's flattened values and list lengths, treating null lists as empty."""
    lengths = column.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return column.flatten().to_numpy(zero_copy_only=False), lengths


def pairwise_intersection_sizes(
    left: pa.ListArray, right: pa.ListArray, chunk_cells: int = 2**22
) -> np.ndarray:
    """Return the intersection size for every pair of sets from `left` and `right`.

    The counts are a product of incidence matrices, built in chunks of about `chunk_cells` cells.
    """
    (left_items, left_sizes), (right_items, right_sizes) = flatten_list_array(
        left
    ), flatten_list_array(right)
    unique_items, codes = np.unique(
        np.concatenate([left_items, right_items]), return_inverse=True
    )
    seen = np.zeros((2, len(unique_items)), bool)
    seen[0, codes[: len(left_items)]] = seen[1, codes[len(left_items) :]] = True
    is_shared = seen.all(axis=0)
    element_mask = is_shared[codes]
    rows = parent_indices(np.concatenate([left_sizes, right_sizes]))[element_mask]
    columns = (np.cumsum(is_shared) - 1)[codes[element_mask]]

    n_sets = len(left) + len(right)
    n_shared = int(is_shared.sum())
    counts = np.zeros((len(left), len(right)), np.int64)
    chunk_width = max(1, chunk_cells // max(n_sets, 1))
    for chunk_start in range(0, n_shared, chunk_width):
        in_chunk = (columns >= chunk_start) & (columns < chunk_start + chunk_width)
        incidence = np.zeros(
            (n_sets, min(chunk_width, n_shared - chunk_start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - chunk_start] = 1
        counts += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return counts
