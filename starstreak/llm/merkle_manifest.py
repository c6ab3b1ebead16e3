"""Merkle manifests: a root digest for a corpus and an inclusion proof for each document.

Documents are the leaves. Each group of documents, by default a language, has its own tree, and the
roots of these trees (subroots) are the leaves of the top-level tree. Trees are split into blocks of
a few levels. Tasks hash whole blocks, and the block roots form the next tier, so no task has to
load an entire group. Proofs are then propagated top-down to every block.

An audit rehashes the current documents and recomputes the root from each leaf, resuming from the
hash midstates of its ancestors. The result equals the recorded root only if the leaf is unchanged.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    octet_length,
    sha2,
    sort_array,
    struct,
)

from starstreak.filesystem import escape_glob
from starstreak.llm.documents import with_join_hint
from starstreak.llm.midstates import Path, Subtree, fold, proof_to_path, proof_of
from starstreak.llm.ordering import number_in_groups, number_rows
from starstreak.llm.tasks import Columns, map_partitions
from starstreak.operators.batches import BatchIterator
from starstreak.operators.records import map_records
from starstreak.scratch import checkpoint_to_parquet, pins_result

_BLOCK_KEY = ["tree", "block"]
_ENTRY_KEY = ["id", "copy"]
_PROOF_TYPE_TEMPLATE = "array<struct<slot: int, siblings: array<{}>>>"
_DIGEST_BYTES = 64


@dataclass(frozen=True)
class ManifestSettings:
    """Settings for leaf hashing and tree structure.

    Attributes:
        fields: The columns hashed into each leaf, in order.
        group: The grouping column. Each distinct value gets its own tree and subroot.
        arity: The maximum number of children per node.
        block_levels: The number of tree levels per block. Affects work distribution, not digests.
    """

    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    group: str = "lang"
    arity: int = 2
    block_levels: int = 10

    def __post_init__(self):
        object.__setattr__(self, "fields", tuple(self.fields))
        if self.arity < 2 or self.block_levels < 1 or self.block_nodes > 2**16:
            raise ValueError(
                "a parent needs two children or more, and a block 2 to 65,536 nodes"
            )

    @property
    def block_nodes(self) -> int:
        """The number of nodes in the bottom level of a full block."""
        return self.arity**self.block_levels

    def subtree(self, digests: list[bytes], n_nodes: int) -> Subtree:
        """Build one block's subtree for a tier of `n_nodes`. The top tier may need fewer levels."""
        n_levels = sum(
            self.arity**level < n_nodes for level in range(self.block_levels)
        )
        return Subtree(digests, self.arity, n_levels)


@dataclass(frozen=True)
class Manifest:
    """The Merkle manifest of a corpus. Unless saved, it is valid only within its scratch scope.

    Attributes:
        blocks: One row per block of leaves: their `entries` and `digests`, the `proof` of the block
            root, and the block's `subroot` and `root`.
        settings: The settings used to build the manifest.
    """

    blocks: DataFrame
    settings: ManifestSettings

    def root(self) -> str | None:
        """Return the root digest to publish, or None for an empty corpus."""
        block = self.blocks.select("root").first()
        return block and block["root"]

    def save(self, folder: str) -> None:
        """Write the manifest to a new folder. Settings are written last, as a completion marker."""
        self.blocks.write.parquet(f"{folder}/blocks")
        settings_table = pa.table({"value": [json.dumps(asdict(self.settings))]})
        self.blocks.sparkSession.createDataFrame(settings_table).write.text(
            f"{folder}/settings"
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Manifest":
        """Load a manifest written by `save`."""
        (settings_json,) = spark.read.text(escape_glob(f"{folder}/settings")).first()
        blocks = spark.read.parquet(escape_glob(f"{folder}/blocks"))
        return cls(blocks, ManifestSettings(**json.loads(settings_json)))


def leaf_digest(fields: tuple[str, ...]) -> Column:
    """Return the SHA-256 of `fields`, each encoded as `<byte length>:<text>`, or `-` if null."""
    values = (col(name).cast("string") for name in fields)
    length_prefixed = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return sha2(concat(*(coalesce(value, lit("-")) for value in length_prefixed)), 256)


def _build_leaves(documents: DataFrame, settings: ManifestSettings) -> DataFrame:
    """Return each row's `group`, `id`, `digest` and `copy`, its index among rows with that id."""
    leaves = checkpoint_to_parquet(
        documents.select(
            struct(col(settings.group).alias("name")).alias("group"),
            expr("struct(bigint(doc_id) AS doc_id) AS id"),
            leaf_digest(settings.fields).cast("binary").alias("digest"),
            monotonically_increasing_id().alias("row_id"),
        )
    )
    duplicate_ids = checkpoint_to_parquet(
        leaves.groupBy("id").count().filter("count > 1").select("id")
    )
    default_leaves = leaves.selectExpr("group", "id", "digest", "0L AS copy")
    if duplicate_ids.isEmpty():
        return default_leaves
    duplicate_ids = with_join_hint(duplicate_ids)
    duplicates, _ = number_in_groups(
        leaves.join(duplicate_ids, "id"), "id", ["digest", "row_id"]
    )
    duplicates = duplicates.selectExpr("group", "id", "digest", "position AS copy")
    return default_leaves.join(duplicate_ids, "id", "left_anti").unionByName(duplicates)


def _hash_blocks(nodes: DataFrame, settings: ManifestSettings) -> DataFrame:
    """Group nodes into blocks, each with its `digests`, any `entries`, and its root as `top`."""

    def compute_block_root(digests: list[bytes], n_nodes: int) -> dict:
        return {"top": settings.subtree(digests, n_nodes).digest}

    array_columns = {"digest": "digests"} | (
        {"entry": "entries"} if "entry" in nodes.columns else {}
    )
    block = expr(f"position div {settings.block_nodes} AS block")
    members = sort_array(collect_list(struct("position", *array_columns))).alias(
        "members"
    )
    blocks = nodes.groupBy("tree", block, "n_nodes").agg(members)
    blocks = blocks.selectExpr(
        *_BLOCK_KEY,
        "n_nodes",
        *(f"members.{x} AS {array_columns[x]}" for x in array_columns),
    )
    input_columns = ["digests", "n_nodes"]
    row_bytes = f"{_DIGEST_BYTES} * size(digests)"
    return checkpoint_to_parquet(
        map_records(
            blocks,
            compute_block_root,
            "top binary",
            input_columns,
            blocks.columns,
            row_bytes,
        )
    )


def _build_tree_tiers(
    nodes: DataFrame, max_nodes: int, settings: ManifestSettings
) -> list[DataFrame]:
    """Build tiers of blocks bottom-up until each tree is reduced to a single block.

    Args:
        nodes: Each leaf's `tree`, its `position` among that tree's `n_nodes`, and its `digest`.
        max_nodes: The maximum `n_nodes`. Roots of smaller trees pass through upper tiers unchanged.
        settings: The tree structure settings.
    """
    tier = _hash_blocks(nodes, settings)
    block_size = settings.block_nodes
    if max_nodes <= block_size:
        return [tier]
    n_blocks = f"(n_nodes + {block_size - 1}) div {block_size} AS n_nodes"
    block_roots = tier.selectExpr(
        "tree", "block AS position", n_blocks, "top AS digest"
    )
    return [
        tier,
        *_build_tree_tiers(block_roots, math.ceil(max_nodes / block_size), settings),
    ]


def _iter_block_paths(
    batches: BatchIterator, settings: ManifestSettings
) -> Iterator[tuple[dict, list[Path]]]:
    """Yield each block with the paths from its nodes to the root. Blocks must have a `proof`."""
    for batch in batches:
        for row in range(len(batch)):
            (block,) = batch.slice(row, 1).to_pylist()
            subtree = settings.subtree(block["digests"], block["n_nodes"])
            path_to_root = proof_to_path(
                subtree.digest, (step.values() for step in block["proof"])
            )
            yield block, [
                subtree.path(node) + path_to_root
                for node in range(len(block["digests"]))
            ]


def _descend(
    tiers: list[DataFrame], proofs: DataFrame, settings: ManifestSettings
) -> DataFrame:
    """Propagate proofs from the top tier's blocks down to the bottom tier's input nodes."""

    def propagate_proofs(batches: BatchIterator) -> Iterator[Columns]:
        for block, paths in _iter_block_paths(batches, settings):
            offset = block["block"] * settings.block_nodes
            yield {
                "tree": [block["tree"]] * len(paths),
                "block": range(offset, offset + len(paths)),
                "proof": list(map(proof_of, paths)),
            }

    schema = f"tree bigint, block bigint, proof {_PROOF_TYPE_TEMPLATE.format('binary')}"
    for tier in reversed(tiers):
        proofs = map_partitions(
            tier.join(proofs.hint("merge"), _BLOCK_KEY), propagate_proofs, schema
        )
    return proofs


@pins_result
def _build_blocks_with_proofs(
    documents: DataFrame, settings: ManifestSettings
) -> DataFrame:
    leaves, groups = number_in_groups(
        _build_leaves(documents, settings), "group", _ENTRY_KEY
    )
    leaves = leaves.selectExpr(
        "group_start AS tree",
        "position",
        "group_size AS n_nodes",
        "digest",
        "(id, copy) AS entry",
    )
    (max_group_size,) = groups.selectExpr("coalesce(max(group_size), 0)").first()
    group_tiers = _build_tree_tiers(leaves, max_group_size, settings)

    subroots = number_rows(group_tiers[-1].select("tree", "top"), ["tree"])
    n_nodes = f"{subroots.n_rows}L AS n_nodes"
    nodes = subroots.rows.selectExpr("0L AS tree", "position", n_nodes, "top AS digest")
    root_tiers = _build_tree_tiers(nodes, subroots.n_rows, settings)
    (root,) = root_tiers[-1].selectExpr("string(max(top))").first()

    root_proof = root_tiers[-1].selectExpr(
        *_BLOCK_KEY,
        f"CAST(array() AS {_PROOF_TYPE_TEMPLATE.format('binary')}) AS proof",
    )
    proofs = _descend(root_tiers, root_proof, settings).selectExpr(
        "block AS position", "proof"
    )
    subroot_proofs = subroots.rows.join(proofs, "position").selectExpr(
        "tree", "0L AS block", "proof"
    )
    proofs = _descend(group_tiers[1:], subroot_proofs, settings)
    subroot_digests = with_join_hint(
        subroots.rows.selectExpr("tree", "string(top) AS subroot")
    )
    blocks = group_tiers[0].join(
        proofs.join(subroot_digests, "tree").hint("merge"), _BLOCK_KEY
    )
    return blocks.drop("top").withColumn("root", lit(root).cast("string"))


def build_manifest(
    documents: DataFrame, settings: ManifestSettings = ManifestSettings()
) -> Manifest:
    """Build a manifest of every row in a corpus. Texts are hashed in full and never shuffled.

    Leaves are sorted by `doc_id` within each group, and subroots by group value, both nulls first.
    Rows with the same id are ordered by leaf digest, and each duplicate row gets its own leaf. Null
    and empty texts hash differently. A group's only leaf is its subroot, and a single subroot is
    the root. Other columns are ignored, and empty input produces a manifest without a root.
    """
    return Manifest(_build_blocks_with_proofs(documents, settings), settings)


def _compute_leaf_roots(blocks: DataFrame, settings: ManifestSettings) -> DataFrame:
    """Return one row per leaf, recomputing the root from its current digest in the `found` map."""

    def recompute_roots(batches: BatchIterator) -> Iterator[Columns]:
        for block, paths in _iter_block_paths(batches, settings):
            current_digests = map(dict(block["found"] or ()).get, range(len(paths)))
            yield {
                "doc_id": [entry["id"]["doc_id"] for entry in block["entries"]],
                "leaf": block["digests"],
                **{name: [block[name]] * len(paths) for name in ("subroot", "root")},
                "proof": list(map(proof_of, paths)),
                "folded_root": [
                    digest and fold(path, digest)
                    for path, digest in zip(paths, current_digests)
                ],
            }

    schema = f"""doc_id bigint, leaf string, subroot string, root string,
                 proof {_PROOF_TYPE_TEMPLATE.format("string")}, folded_root string"""
    return map_partitions(blocks, recompute_roots, schema)


def build_inclusion_proofs(manifest: Manifest) -> DataFrame:
    """Return the `doc_id`, `leaf`, `subroot`, `root` and `proof` of each row in the manifest.

    A proof runs from the leaf through its subroot to the root. Each step has the `siblings` from
    left to right, and the `slot` at which to insert the running digest among them.
    """
    blocks = manifest.blocks.selectExpr("*", "CAST(NULL AS map<int, binary>) AS found")
    return _compute_leaf_roots(blocks, manifest.settings).drop("folded_root")


def audit_corpus(manifest: Manifest, documents: DataFrame) -> DataFrame:
    """Verify the current corpus against its manifest.

    Rows are matched on `doc_id` (null-safe), and rows with the same id are paired in leaf digest
    order. Each root is recomputed from the recorded siblings, so a modified document doesn't cause
    its neighbours to fail verification. Other columns are ignored.

    Returns:
        The rows of `build_inclusion_proofs`, each with the `folded_root` computed from the current
        document, whether it is `verified`, and the `finding`: `intact`, `altered` or `missing`. A
        document that is not in the manifest is `unlisted`, and all its digests are null.
    """
    entries = manifest.blocks.selectExpr(
        *_BLOCK_KEY, "posexplode(entries) AS (node, entry)"
    )
    current_leaves = _build_leaves(documents, manifest.settings).drop("group")
    joined = checkpoint_to_parquet(
        entries.select(*_BLOCK_KEY, "node", "entry.*").join(
            current_leaves, _ENTRY_KEY, "full"
        )
    )
    digest_map = map_from_entries(collect_list(struct("node", "digest"))).alias("found")
    by_block = (
        joined.filter("node IS NOT NULL AND digest IS NOT NULL")
        .groupBy(*_BLOCK_KEY)
        .agg(digest_map)
    )
    blocks = manifest.blocks.join(by_block.hint("merge"), _BLOCK_KEY, "left")
    unlisted = joined.filter("node IS NULL").select("id.doc_id")
    rows = _compute_leaf_roots(blocks, manifest.settings).unionByName(
        unlisted, allowMissingColumns=True
    )
    return rows.selectExpr(
        "*",
        "coalesce(folded_root = root, false) AS verified",
        """CASE WHEN leaf IS NULL THEN 'unlisted'
                WHEN folded_root IS NULL THEN 'missing'
                WHEN folded_root = root THEN 'intact'
                ELSE 'altered' END AS finding""",
    )
