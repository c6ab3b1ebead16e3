"""Verify locality-sensitive hashing (LSH) candidates without materializing candidate pairs.

The smallest id in a bucket is its *leader*, and all buckets with the same leader form a
*neighbourhood*. Any two rows that share a bucket share a neighbourhood, but a row that collides
with the same rows in thirty buckets is shuffled only once. Each neighbourhood is split into blocks
of bounded load, and a task compares one pair of blocks, a *tile*, as a matrix.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from starstreak.functions.sql import named_struct
from starstreak.llm.documents import with_join_hint
from starstreak.llm.tasks import (
    Columns,
    key_offsets,
    map_partitions,
    slice_batches,
    align_batches_to_groups,
)
from starstreak.operators.batches import BatchIterator

_TILE_KEY = ["leader", "low", "high"]


def with_bucket_leaders(entries: DataFrame) -> DataFrame:
    """Add each bucket's `leader` to its entries, dropping single-entry buckets.

    Args:
        entries: Rows with `id`, `bucket` and `at_home`. An entry with `at_home` false is a probe:
            it is never the leader, and buckets that contain only probes are dropped.
    """
    buckets = entries.groupBy("bucket").agg(
        F.min(when(col("at_home"), col("id"))).alias("leader"), count("*").alias("n")
    )
    shared_buckets = buckets.filter("n > 1 AND leader IS NOT NULL").select(
        "bucket", "leader"
    )
    return entries.join(with_join_hint(shared_buckets), "bucket")


def build_neighbourhoods(entries: DataFrame) -> DataFrame:
    """Return the distinct (`leader`, `id`) pairs from `with_bucket_leaders`."""
    return with_bucket_leaders(entries).select("leader", "id").distinct()


def assign_tiles_within_blocks(members: DataFrame) -> DataFrame:
    """Hash each member to up to two blocks, each of which is compared only with itself.

    This is exhaustive for a single-block neighbourhood. For a larger one it is a linear-cost first
    pass that connects nearly all members of a near-duplicate group.

    Args:
        members: Rows with `leader`, `id` and the neighbourhood's `n_blocks`.
    """
    block_exprs = ", ".join(
        f"pmod(xxhash64(leader, id, {salt}), n_blocks)" for salt in (0, 1)
    )
    tile_expr = named_struct(low="block", high="block", block="block")
    tiles_expr = f"transform(array_distinct(array({block_exprs})), block -> {tile_expr}) AS tiles"
    return members.selectExpr("leader", "id", tiles_expr)


def assign_tiles_across_groups(members: DataFrame, block_size: int) -> DataFrame:
    """Assign members to tiles so that each cross-group pair is compared exactly once.

    Members of the same `group` need no comparison. In a multi-block neighbourhood, the group with
    the highest load gets dedicated blocks that aren't compared with each other. The cost of a huge
    near-duplicate group with a few non-members is therefore linear in its size.

    Args:
        members: Rows with `leader`, `id`, `group` and `load`, the block capacity the member uses.
        block_size: The capacity of a block.
    """
    group_loads = members.groupBy("leader", "group").agg(F.sum("load").alias("load"))
    layouts = (
        group_loads.groupBy("leader")
        .agg(
            count("*").alias("n_groups"),
            F.sum("load").alias("total"),
            F.max(struct("load", "group")).alias("heaviest"),
        )
        .filter("n_groups > 1")
        .selectExpr(
            "leader",
            f"IF(total > {block_size}, heaviest.group, NULL) AS settled_group",
            f"ceil((total - heaviest.load) / {block_size}) AS n_open",
            f"IF(total > {block_size}, ceil(heaviest.load / {block_size}), 0) AS n_settled",
        )
    )
    block_expr = """IF(group <=> settled_group, n_open + pmod(xxhash64(leader, id), n_settled),
                                           pmod(xxhash64(leader, id), n_open)) AS block"""
    other_blocks = "sequence(0L, IF(block < n_open, n_open + n_settled, n_open) - 1)"
    tile_expr = named_struct(
        low="least(block, other)", high="greatest(block, other)", block="block"
    )
    assigned = members.join(with_join_hint(layouts), "leader").selectExpr(
        "*", block_expr
    )
    return assigned.selectExpr(
        "leader", "id", f"transform({other_blocks}, other -> {tile_expr}) AS tiles"
    )


@dataclass(frozen=True)
class Tile:
    """The members of two blocks, or of one block that is compared with itself.

    Attributes:
        rows: The members and their payloads, sorted by ascending `id`.
        left: The indices in `rows` of the first block.
        right: The indices of the second block. The same object as `left` for a single-block tile.
    """

    rows: pa.RecordBatch
    left: np.ndarray
    right: np.ndarray


def _iter_tiles(batch: pa.RecordBatch) -> Iterator[Tile]:
    low, high, block = (batch[name].to_numpy() for name in ("low", "high", "block"))
    for start, stop in pairwise(key_offsets(batch, _TILE_KEY).tolist()):
        left = right = np.flatnonzero(block[start:stop] == low[start])
        if low[start] != high[start]:
            right = np.flatnonzero(block[start:stop] == high[start])
        if len(left) and len(right):
            yield Tile(batch.slice(start, stop - start), left, right)


def compare_tiles(
    assignments: DataFrame,
    payloads: DataFrame,
    preprocess: Callable[[pa.RecordBatch], pa.RecordBatch],
    compare: Callable[[Tile], dict[str, np.ndarray]],
    schema: str,
) -> DataFrame:
    """Repartition members by tile and apply `compare` to each tile.

    Args:
        assignments: The result of `assign_tiles_within_blocks` or `assign_tiles_across_groups`.
        payloads: Rows with `id`, the large `payload` column and any others the comparison needs.
        preprocess: Applied first to batches of complete tiles, for work that is faster in bulk.
        compare: Returns the columns of `schema` for one tile.
        schema: The output schema.
    """

    def compare_partition(batches: BatchIterator) -> Iterator[Columns]:
        for batch in align_batches_to_groups(
            slice_batches(batches, "payload"), _TILE_KEY
        ):
            if results := [compare(tile) for tile in _iter_tiles(preprocess(batch))]:
                yield {
                    key: np.concatenate([result[key] for result in results])
                    for key in results[0]
                }

    rows = (
        assignments.join(payloads, "id").selectExpr("*", "inline(tiles)").drop("tiles")
    )
    partitioned = rows.repartition(*_TILE_KEY).sortWithinPartitions(*_TILE_KEY, "id")
    return map_partitions(partitioned, compare_partition, schema)
