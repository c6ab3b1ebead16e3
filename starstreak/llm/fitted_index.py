"""Cross-polytope LSH tables fitted to embeddings that share a dominant direction.

Text embeddings mostly lie in a cone, where unrelated vectors collide in every table. The *axis* of
the cone carries no similarity information, so it is projected out, and vectors far from it, the
*rim*, are hashed by their residuals. Close to the axis the residual is too small: that of a near
duplicate may point in any direction. These vectors, the *core*, are indexed unchanged in separate
tables, which are probed by every vector that could match them.

The core radius and the rim's bucket and table counts are estimated from a sample. Without a
dominant direction the cheapest plan puts every vector in the core, which is a plain LSH index.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from starstreak.llm.cross_polytope import CrossPolytopeIndex, least_hit_rate, plan_index

# Candidate core radii, as multiples of the threshold angle.
_CORE_RADII = (0.8, 0.9, 1.0, 1.5)
# One bucket entry costs about as much as shuffling this many numbers.
_NUMBERS_PER_ENTRY = 8
_COSINE_STEP = 0.1
_MAX_TABLES = 2**14


def _across(unit_vectors: np.ndarray, axis: np.ndarray) -> np.ndarray:
    """Project out the axis and return the normalized residuals."""
    residuals = unit_vectors - np.outer(unit_vectors @ axis, axis)
    return residuals / np.linalg.norm(residuals, axis=1, keepdims=True)


@dataclass(frozen=True)
class BucketEntries:
    """Pairs of vector `row` and `bucket`. `at_home` is true if indexed there, false for a probe."""

    row: np.ndarray
    bucket: np.ndarray
    at_home: np.ndarray


def _entries(
    index: CrossPolytopeIndex,
    vectors: np.ndarray,
    rows: np.ndarray,
    is_indexed: np.ndarray,
) -> Iterator[BucketEntries]:
    """Yield entries one table at a time, so memory doesn't grow with the number of tables."""
    for table in range(index.n_tables):
        buckets = index.probes(vectors, table)
        is_home_bucket = np.zeros(buckets.shape, bool)
        is_home_bucket[:, 0] = is_indexed[rows]
        yield BucketEntries(
            np.repeat(rows, buckets.shape[1]), buckets.ravel(), is_home_bucket.ravel()
        )


@dataclass(frozen=True)
class FittedIndex:
    """LSH tables for the core and the rim. A vector's *height* is its absolute cosine to the axis.

    Attributes:
        core: The tables for core vectors and for vectors whose dimension differs from the axis.
        rim: The tables for rim vectors, if any.
        axis: The dominant direction, as a unit vector.
        core_height: The minimum height of a core vector.
        reach_height: The minimum height at which a vector can match a core vector.
    """

    core: CrossPolytopeIndex
    rim: CrossPolytopeIndex | None = None
    axis: np.ndarray | None = None
    core_height: float = 0.0
    reach_height: float = 0.0

    def entries(self, unit_vectors: np.ndarray) -> Iterator[BucketEntries]:
        """Yield the buckets that unit vectors of the same dimension are indexed in or probe."""
        has_rim = self.rim is not None and unit_vectors.shape[1] == len(self.axis)
        heights = (
            np.abs(unit_vectors @ self.axis) if has_rim else np.ones(len(unit_vectors))
        )
        in_core = heights >= self.core_height
        if len(rows := np.flatnonzero(heights >= self.reach_height)):
            yield from _entries(self.core, unit_vectors[rows], rows, in_core)
        if len(rows := np.flatnonzero(~in_core)):
            yield from _entries(
                self.rim, _across(unit_vectors[rows], self.axis), rows, ~in_core
            )


@dataclass(frozen=True)
class _IndexPlanner:
    """Estimates the cost of an index over all `n_vectors` from a sample of unit vectors."""

    sample: np.ndarray
    n_vectors: int
    threshold: float
    recall: float

    def costs(
        self,
        index: CrossPolytopeIndex,
        rows: np.ndarray,
        vectors: np.ndarray,
        is_indexed: np.ndarray,
    ) -> tuple[float, float]:
        """Estimate the per-vector costs of bucket entries and of false-positive collisions.

        `rows` masks the sample rows that probe the tables, and `vectors` holds their hash inputs.
        `is_indexed` masks the sample rows that are stored in the tables.
        """
        if not rows.any():
            return 0.0, 0.0
        buckets = index.probes(vectors, table=0)
        collides = (buckets[:, :, None] == buckets[is_indexed[rows], 0]).any(axis=1)
        dissimilar = self.sample[rows] @ self.sample[is_indexed].T < self.threshold
        # Collisions may be too rare to show in the sample, so use the uniform rate as a floor.
        false_positives = max(
            (collides & dissimilar).sum(),
            collides.size * index.n_probes / 2**index.bucket_bits,
        )
        collisions = (
            index.n_tables * false_positives / len(self.sample) ** 2 * self.n_vectors
        )
        entries = index.n_tables * index.n_probes * rows.mean()
        # A vector is shuffled at most once per entry, and each copy lists all of its destinations.
        n_copies = min(collisions, entries)
        return (
            entries,
            collisions
            + n_copies * (self.sample.shape[1] + n_copies) / _NUMBERS_PER_ENTRY,
        )

    def rim_tables(
        self, bucket_bits: int, heights: np.ndarray
    ) -> CrossPolytopeIndex | None:
        """Return a rim index that meets the recall target, or None if it needs too many tables.

        Assumes that each vector's match is exactly at the threshold and has the same height.
        """
        cosines = np.clip((self.threshold - heights**2) / (1 - heights**2), -1, 1)
        steps = cosines / _COSINE_STEP
        grid = (
            np.arange(math.floor(steps.min()), math.ceil(steps.max()) + 1)
            * _COSINE_STEP
        )
        index = CrossPolytopeIndex(bucket_bits, n_tables=1, seed=1)
        hit_rates = [
            least_hit_rate(index, self.sample.shape[1], cosine)
            for cosine in grid.tolist()
        ]
        miss_rates = 1 - np.exp(
            np.interp(cosines, grid, np.log(np.maximum(hit_rates, 1e-12)))
        )
        n_tables = bisect_left(
            range(_MAX_TABLES), self.recall, key=lambda n: 1 - np.mean(miss_rates**n)
        )
        return replace(index, n_tables=n_tables) if n_tables < _MAX_TABLES else None

    def choices(
        self, core: CrossPolytopeIndex, axis: np.ndarray
    ) -> Iterator[tuple[float, FittedIndex]]:
        """Yield `(cost, index)` for each candidate that has a rim and meets the recall target."""
        angle = math.acos(self.threshold)
        heights = np.abs(self.sample @ axis)
        for radius in _CORE_RADII:
            core_height = math.cos(radius * angle)
            reach_height = math.cos((radius + 1) * angle)
            probes_core = heights >= reach_height
            in_rim = heights < core_height
            if not in_rim.any():
                return
            core_cost = sum(
                self.costs(core, probes_core, self.sample[probes_core], ~in_rim)
            )
            residuals = _across(self.sample[in_rim], axis)
            for bucket_bits in range(core.bucket_bits, core.bucket_bits // 2, -1):
                if rim := self.rim_tables(bucket_bits, heights[in_rim]):
                    cost = core_cost + sum(self.costs(rim, in_rim, residuals, in_rim))
                    yield cost, FittedIndex(core, rim, axis, core_height, reach_height)


def fit_index(
    sample: np.ndarray, n_vectors: int, threshold: float, recall: float
) -> FittedIndex:
    """Return the cheapest index that meets the recall target for pairs at the threshold.

    Args:
        sample: A non-empty random sample of unit vectors of the same dimension, one per row.
        n_vectors: The number of vectors that will be indexed.
        threshold: The minimum cosine similarity for a match.
        recall: The target recall. Holds for each pair with a core vector, and on average over
            the rim.
    """
    core = plan_index(n_vectors, sample.shape[1], threshold, recall)
    planner = _IndexPlanner(sample, n_vectors, threshold, recall)
    all_rows = np.ones(len(sample), bool)
    entry_cost, collision_cost = planner.costs(core, all_rows, sample, all_rows)
    candidates = [(entry_cost + collision_cost, FittedIndex(core))]
    if collision_cost > entry_cost:
        axis = np.linalg.svd(sample, full_matrices=False).Vh[0]
        candidates.extend(planner.choices(core, axis))
    return min(candidates, key=lambda candidate: candidate[0])[1]
