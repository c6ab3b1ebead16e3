"""Connected components: in memory for small graphs, and distributed on Spark for any size."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from starstreak.llm.documents import with_join_hint
from starstreak.scratch import checkpoint_to_parquet


def label_components(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each id with the smallest id in its connected component.

    `ids` must be sorted ascending, and edges are pairs of indices into it. Linking each id to its
    label preserves connectivity with one edge per id, regardless of the number of input edges.
    """
    root = np.arange(len(ids))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    return ids[root]


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return with_join_hint(edges.groupBy("id").agg(F.min("parent").alias("least")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its parent to that parent's minimum parent, if it has one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("id", "parent")
    return edges.join(grandparents, "parent", "left").selectExpr(
        "id", "coalesce(least, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    with_min_parent = edges.join(_get_min_parents(edges), "id")
    return with_min_parent.selectExpr(
        "IF(parent = least, id, parent) AS id", "least AS parent"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf with exactly one parent."""
    by_node = edges.selectExpr(
        "stack(2, id, 1, parent, 0) AS (node, is_child)"
    ).groupBy("node")
    degrees = by_node.agg(
        F.max("is_child").alias("is_child"), count("*").alias("n_edges")
    )
    return degrees.filter("is_child = 1 AND n_edges > 1").count() == 0


def connected_components(pairs: DataFrame) -> DataFrame:
    """Find connected components by alternating large-star and small-star (Kiveris et al. 2014).

    Each iteration runs two aggregations and two joins, never collects an adjacency list, and is
    checkpointed. The number of iterations is logarithmic in the component size.

    Args:
        pairs: Undirected edges `id`, `other`. Duplicates are allowed; null endpoints are ignored.

    Returns:
        `id` and `component_id`, the smallest id in its component. That smallest id gets no row.
    """
    edges = pairs.selectExpr("greatest(id, other) AS id", "least(id, other) AS parent")
    edges = checkpoint_to_parquet(edges.filter("id > parent").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint_to_parquet(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "component_id")
