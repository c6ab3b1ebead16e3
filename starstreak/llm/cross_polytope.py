"""Multiprobe cross-polytope locality-sensitive hashing (LSH) of unit vectors (Andoni et al. 2015).

Each vector is randomly rotated and hashed to the nearest signed axis. The rotation is approximated
by three rounds of random sign flips and a fast Hadamard transform. Each table concatenates several
such hashes, and a vector probes its own bucket plus the closest alternatives.
"""

import math
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np

from starstreak.llm.arrays import GOLDEN_RATIO_64, mix

_NUM_TRANSFORMS = 3
_MIN_AXES = 64
_NUM_ALTERNATE_AXES = 3
_BUCKETS_PER_VECTOR = 128
_TRIAL_PAIRS = 2000
_MIN_TRIAL_HITS = 30


def _padded_dimension(dimension: int) -> int:
    return max(_MIN_AXES, 1 << (dimension - 1).bit_length())


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Multiply by the orthonormal Hadamard matrix. The number of rows must be a power of two."""
    size = len(columns)
    source = columns / math.sqrt(size)
    target = np.empty_like(columns)
    for level in range(size.bit_length() - 1):
        halves = source.reshape(2**level, 2, -1)
        results = target.reshape(2**level, 2, -1)
        np.add(halves[:, 0], halves[:, 1], out=results[:, 0])
        np.subtract(halves[:, 0], halves[:, 1], out=results[:, 1])
        source, target = target, source
    return source


def _find_nearest_axes(
    vectors: np.ndarray, n_vertices: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nearest of `n_vertices` signed axes to each rotated vector, with probe costs."""
    rotated = np.zeros((_padded_dimension(vectors.shape[1]), len(vectors)), np.float32)
    rotated[: vectors.shape[1]] = vectors.T
    for signs in rng.choice(np.float32([-1, 1]), (_NUM_TRANSFORMS, len(rotated), 1)):
        rotated = hadamard_transform(rotated * signs)

    projections = rotated[: n_vertices // 2].T.copy()
    rows = np.arange(len(vectors))
    scores = np.hstack([projections, -projections])
    vertices = []
    top_scores = []
    for _ in range(min(1 + _NUM_ALTERNATE_AXES, n_vertices)):
        vertices.append(scores.argmax(axis=1))
        top_scores.append(scores[rows, vertices[-1]])
        scores[rows, vertices[-1]] = -np.inf
    return (
        np.array(vertices, np.uint64).T,
        np.transpose(top_scores[0] - top_scores) ** 2,
    )


@dataclass(frozen=True)
class CrossPolytopeIndex:
    """LSH index parameters. Rotations are derived from the seed, so workers need no other state.

    Attributes:
        bucket_bits: Each table has `2**bucket_bits` buckets and concatenates as many hashes as
            that requires. The last hash may use only a subset of the axes.
        n_tables: Number of hash tables.
        n_probes: Number of buckets probed per vector in each table, including its own.
        seed: Random seed for the rotations.
    """

    bucket_bits: int
    n_tables: int
    n_probes: int = 6
    seed: int = 0

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Hash unit vectors to buckets by (vector, table, probe). Probe 0 is the primary bucket."""
        return np.stack(
            [self.probes(vectors, table) for table in range(self.n_tables)], axis=1
        )

    def probes(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Return the `buckets` for a single table."""
        rng = np.random.default_rng([self.seed, table, vectors.shape[1]])
        keys = np.full((len(vectors), 1), rng.integers(2**63), np.uint64)
        costs = np.zeros((len(vectors), 1), np.float32)
        hash_bits = _padded_dimension(vectors.shape[1]).bit_length()
        for bits_left in range(self.bucket_bits, 0, -hash_bits):
            axes, penalties = _find_nearest_axes(
                vectors, 2 ** min(bits_left, hash_bits), rng
            )
            keys = (keys[:, :, None] + axes[:, None] * GOLDEN_RATIO_64).reshape(
                len(vectors), -1
            )
            costs = (costs[:, :, None] + penalties[:, None]).reshape(len(vectors), -1)
            best = np.argsort(costs, axis=1, kind="stable")[:, : self.n_probes]
            keys = mix(np.take_along_axis(keys, best, 1))
            costs = np.take_along_axis(costs, best, 1)
        return keys.view(np.int64)


def _count_trial_hits(index: CrossPolytopeIndex, dimension: int, cosine: float) -> int:
    """Count random pairs at this cosine similarity where the first probes the second's bucket."""
    planes = np.random.default_rng(0).normal(size=(_TRIAL_PAIRS, max(dimension, 2), 2))
    first, orthogonal = np.linalg.qr(planes).Q.transpose(2, 0, 1)
    second = cosine * first + math.sqrt(1 - cosine**2) * orthogonal
    return int(
        (index.buckets(first) == index.buckets(second)[:, :, :1]).any(axis=2).sum()
    )


@lru_cache(maxsize=1024)
def least_hit_rate(table: CrossPolytopeIndex, dimension: int, cosine: float) -> float:
    """Conservatively estimate a single-table index's collision probability at this cosine.

    With many hashes per table, collisions can be too rare to measure. In that case one hash is
    required to collide without multiprobe, and its rate is estimated separately from the rest.
    """
    hash_bits = _padded_dimension(dimension).bit_length()
    hits = _count_trial_hits(table, dimension, cosine)
    if hits >= _MIN_TRIAL_HITS or table.bucket_bits <= hash_bits:
        return hits / _TRIAL_PAIRS
    single_hash = replace(table, bucket_bits=hash_bits, n_probes=1)
    other_hashes = replace(table, bucket_bits=table.bucket_bits - hash_bits)
    return least_hit_rate(single_hash, dimension, cosine) * least_hit_rate(
        other_hashes, dimension, cosine
    )


def plan_index(
    n_vectors: int, dimension: int, cosine: float, recall: float
) -> CrossPolytopeIndex:
    """Size an index to reach the target recall at this cosine similarity, for any dataset size.

    The bucket count scales with the number of vectors, keeping random collisions per vector rare.
    The number of tables is derived from one table's hit rate, measured on random pairs.
    """
    index = CrossPolytopeIndex(
        (_BUCKETS_PER_VECTOR * max(n_vectors, 1)).bit_length(), n_tables=1
    )
    miss_rate = 1 - (_count_trial_hits(index, dimension, cosine) + 1) / (
        _TRIAL_PAIRS + 2
    )
    return replace(index, n_tables=math.ceil(math.log(1 - recall, miss_rate)))
