"""Near-duplicate vector detection: cross-polytope LSH, verified by exact cosine similarity."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, count, size, struct, when

from starstreak.llm.arrays import (
    compute_digests,
    flatten_list_array,
    to_list_array,
    lengths_to_offsets,
    pairwise_intersection_sizes,
    segment_sums,
)
from starstreak.llm.components import connected_components, label_components
from starstreak.llm.documents import KEY_COLUMNS, KEY_FIELDS, with_join_hint
from starstreak.llm.fitted_index import FittedIndex, fit_index
from starstreak.llm.neighbourhoods import (
    Tile,
    compare_tiles,
    with_bucket_leaders,
    assign_tiles_across_groups,
)
from starstreak.llm.tasks import Columns, map_partitions, map_slices, slice_batches
from starstreak.operators.batches import BatchIterator
from starstreak.scratch import checkpoint_to_parquet, pins_result

# Vector elements per slice, sized to stay in the CPU cache during a Hadamard transform.
_HASH_SLICE_SIZE = 2**16
_ROUNDING_TOLERANCE = 1e-9


def _rescale_vectors(column: pa.ListArray) -> np.ndarray:
    """Stack same-dimension vectors as rows, scaled by powers of two so squaring can't overflow."""
    vectors = flatten_list_array(column)[0].astype(np.float64).reshape(len(column), -1)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _normalize_vectors(column: pa.ListArray) -> np.ndarray:
    scaled = _rescale_vectors(column)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _split_by_dimension(batches: BatchIterator) -> BatchIterator:
    """Split batches into slices whose vectors all have the same dimension."""
    for batch in slice_batches(batches, "payload", _HASH_SLICE_SIZE):
        dims = batch["payload"].value_lengths().to_numpy()
        for dim in np.unique(dims):
            yield batch.filter(dims == dim)


def _hash_valid_vectors(batch: pa.RecordBatch) -> Columns:
    """Filter to finite, nonzero vectors and compute a digest for each."""
    values, lengths = flatten_list_array(batch["payload"])
    offsets = lengths_to_offsets(lengths)
    is_valid = segment_sums(values != 0, offsets) & ~segment_sums(
        ~np.isfinite(values), offsets
    )
    vectors = (
        values[offsets[row] : offsets[row + 1]] for row in np.flatnonzero(is_valid)
    )
    batch = batch.filter(is_valid)
    return compute_digests(vectors) | {"id": batch["id"], "payload": batch["payload"]}


def _fit_index_on_sample(
    vectors: DataFrame, threshold: float, recall: float, sample_size: int
) -> FittedIndex:
    """Fit an index on vectors of the most common dimension, sampled by digest."""
    dim_counts = vectors.groupBy(size("payload").alias("length")).count()
    n_vectors, most_common = dim_counts.agg(
        F.sum("count"), F.max(struct("count", "length"))
    ).first()
    if most_common is None:
        return fit_index(np.ones((1, 1)), 0, threshold, recall)
    n_eligible, dim = most_common
    sample_filter = (
        f"size(payload) = {dim} AND pmod(key_a, {n_eligible}) < {2 * sample_size + 50}"
    )
    sample = (
        vectors.filter(sample_filter)
        .orderBy("key_b")
        .limit(sample_size)
        .select("payload")
        .toArrow()
    )
    return fit_index(
        _normalize_vectors(sample["payload"].combine_chunks()),
        n_vectors,
        threshold,
        recall,
    )


def _entries(vectors: DataFrame, index: FittedIndex) -> DataFrame:
    """Return one row for each bucket that a vector is indexed in or probes."""

    def hash_partition(batches: BatchIterator) -> Iterator[Columns]:
        for batch in _split_by_dimension(batches):
            ids = batch["id"].to_numpy()
            for entries in index.entries(_normalize_vectors(batch["payload"])):
                yield {
                    "id": ids[entries.row],
                    "bucket": entries.bucket,
                    "at_home": entries.at_home,
                }

    schema = "id bigint, bucket bigint, at_home boolean"
    return map_partitions(vectors.select("id", "payload"), hash_partition, schema)


def _find_cliques(
    members: DataFrame, vectors: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    """Find cliques of mutually linked `id`s, labelled by `group`, without pairwise comparison.

    Vectors within half the threshold angle of one leader are within the full angle of each other.
    This shortcut only pays off in neighbourhoods larger than one block.
    """
    oversized = members.groupBy("leader").count().filter(col("count") > block_size)
    centres = oversized.join(
        vectors.selectExpr("id AS leader", "payload AS centre"), "leader"
    )
    min_cosine = math.sqrt((1 + threshold) / 2) + _ROUNDING_TOLERANCE

    def filter_near_centre(batches: BatchIterator) -> Iterator[Columns]:
        for batch in _split_by_dimension(batches):
            member = _rescale_vectors(batch["payload"])
            centre = _rescale_vectors(batch["centre"])
            norm_products = np.linalg.norm(member, axis=1) * np.linalg.norm(
                centre, axis=1
            )
            yield batch.filter(np.vecdot(member, centre) / norm_products >= min_cosine)

    pairs = members.join(vectors.select("id", "payload"), "id").join(
        with_join_hint(centres), "leader"
    )
    clique_members = map_partitions(
        pairs, filter_near_centre, "id bigint, leader bigint"
    )
    return clique_members.groupBy("id").agg(F.min("leader").alias("group"))


def _add_home_flags(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Add `at_home`, which flags members that are indexed in their tile's neighbourhood.

    `leaders` lists all neighbourhoods of a member, and `homes` those that it is indexed in. Both
    are filtered to the neighbourhoods that precede the current one.
    """
    leader = batch["leader"].to_numpy()
    homes, counts = flatten_list_array(batch["homes"])
    is_indexed = segment_sums(
        homes == np.repeat(leader, counts), lengths_to_offsets(counts)
    )
    for name in ("leaders", "homes"):
        leaders, counts = flatten_list_array(batch[name])
        is_earlier = leaders < np.repeat(leader, counts)
        offsets = lengths_to_offsets(
            segment_sums(is_earlier, lengths_to_offsets(counts), np.int64)
        )
        batch = batch.drop_columns(name).append_column(
            name, to_list_array(offsets, leaders[is_earlier])
        )
    return batch.append_column("at_home", pa.array(is_indexed))


def _get_comparison_sides(
    tile: Tile, is_indexed: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the left and right row indices to compare, skipping pairs of probe-only vectors."""
    indexed = tile.left[is_indexed[tile.left]]
    probe_only = tile.left[~is_indexed[tile.left]]
    if tile.left is tile.right:
        sides = [(indexed, indexed), (indexed, probe_only)]
    else:
        sides = [
            (indexed, tile.right),
            (probe_only, tile.right[is_indexed[tile.right]]),
        ]
    return [(left, right) for left, right in sides if len(left) and len(right)]


def _link_tile_members(tile: Tile, threshold: float) -> dict[str, np.ndarray]:
    """Count each member's links within a tile, and find the minimum id in its local component.

    A pair is counted only in the first neighbourhood where it is a candidate. Pairs within a clique
    are skipped.
    """
    ids, group, copies = (
        tile.rows[name].to_numpy() for name in ("id", "group", "copies")
    )
    leaders = tile.rows["leaders"]
    homes = tile.rows["homes"]
    vectors = _rescale_vectors(tile.rows["payload"])
    norms = np.linalg.norm(vectors, axis=1)
    n_links = np.zeros(len(ids), np.int64)
    edges = [np.zeros((2, 0), np.int64)]
    for left, right in _get_comparison_sides(
        tile, tile.rows["at_home"].to_numpy(zero_copy_only=False)
    ):
        cosines = vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        linked = (cosines >= threshold) & (group[left, None] != group[right])
        if not linked.any():
            continue
        if left is right:
            linked = np.triu(linked)
        linked &= (
            pairwise_intersection_sizes(homes.take(left), leaders.take(right)) == 0
        )
        linked &= (
            pairwise_intersection_sizes(leaders.take(left), homes.take(right)) == 0
        )
        n_links[left] += linked @ copies[right]
        n_links[right] += copies[left] @ linked
        left_indices, right_indices = np.nonzero(linked)
        edges.append(np.stack([left[left_indices], right[right_indices]]))
    labels = label_components(ids, *np.concatenate(edges, axis=1))
    return {
        "id": ids[n_links > 0],
        "other": labels[n_links > 0],
        "n_links": n_links[n_links > 0],
    }


def _find_similarity_edges(
    vectors: DataFrame, index: FittedIndex, threshold: float, block_size: int
) -> DataFrame:
    """Return (`id`, `other`) edges between distinct vectors, with partial `n_links` counts."""
    entries = with_bucket_leaders(checkpoint_to_parquet(_entries(vectors, index)))
    members = checkpoint_to_parquet(
        entries.groupBy("leader", "id").agg(F.max("at_home").alias("at_home"))
    )
    cliques = checkpoint_to_parquet(
        _find_cliques(members, vectors, threshold, block_size)
    )

    # Probe-only members outside cliques share one group, since they needn't be compared pairwise.
    grouped_members = members.join(cliques, "id", "left").selectExpr(
        "leader",
        "id",
        "struct(coalesce(group, IF(at_home, id, NULL))) AS group",
        "1 AS load",
    )
    memberships = members.groupBy("id").agg(
        collect_list("leader").alias("leaders"),
        collect_list(when(col("at_home"), col("leader"))).alias("homes"),
    )
    payloads = (
        vectors.drop(*KEY_COLUMNS).join(memberships, "id").join(cliques, "id", "left")
    )
    cross_group_edges = compare_tiles(
        assign_tiles_across_groups(grouped_members, block_size),
        payloads.withColumn("group", coalesce("group", "id")),
        _add_home_flags,
        lambda tile: _link_tile_members(tile, threshold),
        "id bigint, other bigint, n_links bigint",
    )
    weighted = cliques.join(vectors.select("id", "copies"), "id")
    totals = weighted.groupBy("group").agg(F.sum("copies").alias("total"))
    clique_edges = weighted.join(with_join_hint(totals), "group").selectExpr(
        "id", "group", "total - copies"
    )
    return cross_group_edges.union(clique_edges)


@pins_result
def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    block_size: int = 512,
    sample_size: int = 1024,
) -> DataFrame:
    """Cluster vectors linked, directly or transitively, by cosine similarity >= `threshold`.

    Every vector is indexed, every link is verified in double precision, and no bucket is capped.
    The vectors needn't be centred: see `fitted_index` for how a dominant direction is handled.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links,
    and vectors of different dimensions are never linked. Rows that share a `vec_id` are
    deduplicated to their maximum embedding; a row with a null `vec_id` has no links and a null
    `component_id`. Other columns are ignored, and empty input produces empty output.

    Args:
        embeddings: A DataFrame with `vec_id` and `embedding` columns.
        threshold: The minimum cosine similarity for a link, in (0, 1].
        recall: The probability of finding a pair exactly at the threshold. Higher for closer pairs.
        block_size: The number of vectors per tile block. Does not affect the result.
        sample_size: The maximum number of vectors used to fit the index parameters.

    Returns:
        One row per input row, with `vec_id`, `n_links` (the number of other vectors linked
        directly), `component_id` (the smallest reachable id), and `kept` (whether the vector is
        retained as the representative of its component).
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must lie in (0, 1] and the recall in (0, 1)")
    if sample_size < 1:
        raise ValueError("the sample must hold at least one vector")
    rows = embeddings.selectExpr("bigint(vec_id) AS id", "embedding AS payload")
    unique_by_id = (
        rows.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(F.max("payload").alias("payload"))
    )
    schema = f"id bigint, {KEY_FIELDS}, payload {rows.schema['payload'].dataType.simpleString()}"
    valid = checkpoint_to_parquet(
        map_slices(unique_by_id, _hash_valid_vectors, schema, "payload")
    )
    distinct = checkpoint_to_parquet(
        valid.groupBy(*KEY_COLUMNS, "payload").agg(
            F.min("id").alias("id"), count("*").alias("copies")
        )
    )
    index = _fit_index_on_sample(distinct, threshold, recall, sample_size)
    edges = checkpoint_to_parquet(
        _find_similarity_edges(distinct, index, threshold, block_size)
    )
    results_by_key = (
        distinct.join(
            edges.groupBy("id").agg(F.sum("n_links").alias("n_links")), "id", "left"
        )
        .join(connected_components(edges), "id", "left")
        .selectExpr(
            *KEY_COLUMNS,
            "coalesce(n_links, 0) + copies - 1 AS n",
            "coalesce(component_id, id) AS least",
        )
    )
    results_by_id = valid.select("id", *KEY_COLUMNS).join(
        with_join_hint(results_by_key), KEY_COLUMNS
    )
    return rows.join(results_by_id, "id", "left").selectExpr(
        "id AS vec_id",
        "coalesce(n, 0) AS n_links",
        "coalesce(least, id) AS component_id",
        "coalesce(least = id, true) AS kept",
    )
