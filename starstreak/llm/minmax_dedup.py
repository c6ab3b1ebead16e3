"""Near-duplicate document detection with min-max hashing (Ji et al. 2013).

Each random permutation of a document's shingles yields two signature values, its minimum and its
maximum. Each matches between two documents with a probability equal to their Jaccard similarity,
so half as many permutations are needed as for MinHash. Because the two are sampled without
replacement, the estimate also has slightly lower variance. Documents that match on a whole LSH band
are candidates, and every near-duplicate pair is verified against the full shingle sets.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    least,
    lit,
    struct,
    xxhash64,
)

from starstreak.llm.arrays import (
    GOLDEN_RATIO_64,
    compute_digests,
    to_list_array,
    mix,
    lengths_to_offsets,
    pairwise_intersection_sizes,
    parent_indices,
    concat_ranges,
    segment_sums,
)
from starstreak.llm.components import connected_components, label_components
from starstreak.llm.documents import (
    KEY_COLUMNS,
    KEY_FIELDS,
    select_id_and_text,
    with_join_hint,
)
from starstreak.llm.neighbourhoods import (
    Tile,
    compare_tiles,
    build_neighbourhoods,
    assign_tiles_across_groups,
    assign_tiles_within_blocks,
)
from starstreak.llm.tasks import Columns, map_slices
from starstreak.llm.texts import Texts
from starstreak.scratch import checkpoint_to_parquet, pins_result

# Small enough that a slice's hashes stay in the CPU cache across all permutations.
_SIGNATURE_SLICE_SIZE = 2**19
# A document with more shingles than this counts as multiple documents towards the block size.
_SHINGLES_PER_PLACE = 2000
# Up to this many blocks, all-pairs comparison is cheaper than prefiltering by shingle counts.
_SMALL_BLOCK_COUNT = 16


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Settings for near-duplicate matching and LSH candidate generation.

    Attributes:
        threshold: The minimum Jaccard similarity of a near-duplicate pair.
        shingle_words: The number of words per shingle.
        band_permutations: The number of permutations per band. Each contributes two values.
        miss_rate: The probability that a pair exactly at the threshold shares no band.
        block_size: The number of documents per block of a tile. Does not affect the result.
        seed: The random seed for the permutations.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_permutations: int = 3
    miss_rate: float = 1e-6
    block_size: int = 256
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    @property
    def n_bands(self) -> int:
        """The number of bands needed to keep the false negative rate below `miss_rate`."""
        band_miss_rate = 1 - self.threshold ** (2 * self.band_permutations)
        return (
            math.ceil(math.log(self.miss_rate, band_miss_rate)) if band_miss_rate else 1
        )

    def reached_by(self, intersection_size, union_size):
        """Check the Jaccard threshold using exact arithmetic. Accepts arrays or columns."""
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        return (
            threshold.denominator * intersection_size
            >= threshold.numerator * union_size
        )


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array and its offsets."""
    words = Texts.of(texts).lower().words()
    # Zero-pad each text so that one with too few words still produces a single shingle.
    padded_offsets = lengths_to_offsets(words.counts + shingle_words)
    padded_hashes = np.zeros(padded_offsets[-1] + shingle_words, np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for step in range(shingle_words):
        rolling_hashes = (
            rolling_hashes * GOLDEN_RATIO_64
            + padded_hashes[step : step + len(rolling_hashes)]
        )

    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    hashes = mix(rolling_hashes[concat_ranges(padded_offsets[:-1], counts)])
    offsets = lengths_to_offsets(counts)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    distinct = np.ones(len(hashes) + 1, bool)
    distinct[1:-1] = hashes[1:] != hashes[:-1]
    distinct[offsets] = True
    return hashes[distinct[:-1]], lengths_to_offsets(
        segment_sums(distinct[:-1], offsets, np.int64)
    )


def compute_minmax_signatures(
    hashes: np.ndarray, starts: np.ndarray, n_permutations: int, seed: int = 0
) -> np.ndarray:
    """Compute signatures of non-empty sets, indexed by (permutation, min or max, set)."""
    scales, shifts = np.random.default_rng(seed).integers(
        0, 2**32, (2, n_permutations), np.uint32
    )
    elements = hashes.astype(np.uint32)
    permuted = np.empty_like(elements)
    signatures = np.empty((n_permutations, 2, len(starts)), np.uint32)
    for signature, scale, shift in zip(signatures, scales | 1, shifts, strict=True):
        np.multiply(elements, scale, out=permuted)
        permuted += shift
        np.minimum.reduceat(permuted, starts, out=signature[0])
        np.maximum.reduceat(permuted, starts, out=signature[1])
    return signatures


def _compute_lsh_buckets(
    batch: pa.RecordBatch, settings: NearDuplicateSettings
) -> Columns:
    """Compute each document's shingle count, shingle set digest and LSH bucket per band."""
    hashes, offsets = compute_shingle_sets(batch["text"], settings.shingle_words)
    has_shingles = np.diff(offsets) > 0
    n_bands = settings.n_bands
    per_band = settings.band_permutations
    signatures = compute_minmax_signatures(
        hashes, offsets[:-1][has_shingles], n_bands * per_band, settings.seed
    )
    buckets = np.arange(n_bands, dtype=np.uint64)[:, None] * GOLDEN_RATIO_64
    for values in signatures.reshape(
        n_bands, 2 * per_band, has_shingles.sum()
    ).swapaxes(0, 1):
        buckets = mix(buckets + values)
    return compute_digests(np.split(hashes, offsets[1:-1])) | {
        "id": batch["doc_id"],
        "n_shingles": np.diff(offsets),
        "buckets": to_list_array(
            lengths_to_offsets(has_shingles * n_bands), buckets.T.ravel().view(np.int64)
        ),
    }


def _verify_candidates(
    tile_assignments: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Compare full shingle sets within each tile and return a spanning forest of the matches."""

    def add_shingle_sets(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, offsets = compute_shingle_sets(batch["payload"], settings.shingle_words)
        return batch.append_column("shingles", to_list_array(offsets, hashes))

    def find_edges(tile: Tile) -> dict[str, np.ndarray]:
        ids = tile.rows["id"].to_numpy()
        shingle_sets = tile.rows["shingles"]
        sizes = np.diff(shingle_sets.offsets.to_numpy())
        intersection_sizes = pairwise_intersection_sizes(
            shingle_sets.take(tile.left), shingle_sets.take(tile.right)
        )
        union_sizes = sizes[tile.left, None] + sizes[tile.right] - intersection_sizes
        left, right = np.nonzero(settings.reached_by(intersection_sizes, union_sizes))
        component_ids = label_components(ids, tile.left[left], tile.right[right])
        return {
            "id": ids[component_ids < ids],
            "other": component_ids[component_ids < ids],
        }

    return compare_tiles(
        tile_assignments, texts, add_shingle_sets, find_edges, "id bigint, other bigint"
    )


def find_unlinkable_ids(texts: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Return the `id`s that share too few shingles with the other `texts` to match any of them.

    Documents that combine a common passage with unique text fall into the same buckets without being
    near duplicates. Counting shingles prunes them in linear time, while comparing tiles is quadratic.
    """

    def explode_shingles(batch: pa.RecordBatch) -> Columns:
        hashes, offsets = compute_shingle_sets(batch["payload"], settings.shingle_words)
        sizes = np.diff(offsets)
        metadata = batch.drop_columns("payload").append_column("size", pa.array(sizes))
        return metadata.take(parent_indices(sizes)).append_column(
            "shingle", pa.array(hashes.view(np.int64))
        )

    text_key = ["id", "text_hash", "size"]
    schema = ", ".join(f"{name} bigint" for name in [*text_key, "shingle"])
    hashed = texts.withColumn("text_hash", xxhash64("payload"))
    by_shingle = map_slices(hashed, explode_shingles, schema, "payload").groupBy(
        "shingle"
    )
    shingle_stats = by_shingle.agg(
        count("*").alias("n"), *(F.min(name).alias(name) for name in text_key)
    )
    unique_counts = shingle_stats.filter("n = 1").groupBy(*text_key).count()
    unlinkable = unique_counts.filter(
        ~settings.reached_by(col("size") - col("count"), col("size"))
    )
    candidates = hashed.join(unlinkable, ["id", "text_hash"], "left_anti")
    return unlinkable.select("id").subtract(candidates.select("id"))


def _find_duplicate_components(
    documents: DataFrame, signatures: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Cluster identical shingle sets by digest, then their representatives by verified matches."""
    set_stats = signatures.groupBy(*KEY_COLUMNS).agg(
        F.min("id").alias("other"), count("*").alias("n")
    )
    annotated = signatures.join(
        with_join_hint(set_stats.filter("n > 1")), KEY_COLUMNS, "left"
    )
    duplicates = annotated.filter("other < id")
    representatives = annotated.filter("coalesce(other, id) = id")
    bucket_entries = representatives.selectExpr(
        "id", "explode(buckets) AS bucket", "true AS at_home"
    )
    load = least(
        ceil(F.max("n_shingles") / _SHINGLES_PER_PLACE), lit(settings.block_size)
    )
    loads = signatures.groupBy("id").agg(load.alias("load"))
    members = checkpoint_to_parquet(
        build_neighbourhoods(bucket_entries).join(loads, "id")
    )
    texts = documents.selectExpr("doc_id AS id", "text AS payload")
    texts = texts.join(
        with_join_hint(members.select("id").distinct()), "id", "left_semi"
    )
    texts = checkpoint_to_parquet(texts.distinct())

    n_blocks = ceil(F.sum("load") / settings.block_size).alias("n_blocks")
    block_counts = with_join_hint(members.groupBy("leader").agg(n_blocks))
    edges = _verify_candidates(
        assign_tiles_within_blocks(members.join(block_counts, "leader")),
        texts,
        settings,
    )
    components = connected_components(edges.union(duplicates.select("id", "other")))

    multi_block_members = members.join(
        block_counts.filter("n_blocks > 1"), "leader"
    ).join(components, "id", "left")
    multi_block_members = checkpoint_to_parquet(
        multi_block_members.withColumn("group", coalesce("component_id", "id"))
    )
    max_blocks = multi_block_members.agg(F.max("n_blocks")).first()[0]
    if max_blocks is None:
        return components
    if max_blocks > _SMALL_BLOCK_COUNT:
        texts_to_prefilter = texts.join(
            multi_block_members.filter(col("n_blocks") > _SMALL_BLOCK_COUNT),
            "id",
            "left_semi",
        )
        unlinkable_ids = find_unlinkable_ids(
            texts_to_prefilter, settings
        ).withColumnRenamed("id", "loner")
        prune_condition = expr(f"id = loner AND n_blocks > {_SMALL_BLOCK_COUNT}")
        multi_block_members = checkpoint_to_parquet(
            multi_block_members.join(unlinkable_ids, prune_condition, "left_anti")
        )
    edges = _verify_candidates(
        assign_tiles_across_groups(multi_block_members, settings.block_size),
        texts,
        settings,
    )
    return connected_components(edges.union(components))


@pins_result
def near_duplicates(
    documents: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Cluster documents into connected components by the similarity of their word shingle sets.

    Text is split on ASCII whitespace, and ASCII letters are lowercased. A text shorter than a
    shingle produces a single shingle. Shingles are compared by 64-bit hashes. Bucket sizes are not
    capped: members of a large bucket left unconnected by the first pass are compared with the rest
    of that bucket.

    Null or blank texts have no shingles and never match. Rows with a null `doc_id` never match
    either, and have a null component. Rows with the same `doc_id` are treated as one document with
    the matches of all its texts. Long texts are not truncated. Other columns are ignored, and empty
    input produces empty output.

    Returns:
        One row per input row: `doc_id`, `n_shingles`, the component's lowest id as `component_id`,
        and whether the document is `kept` as the component's representative.
    """
    documents = select_id_and_text(documents)
    schema = f"id bigint, n_shingles bigint, {KEY_FIELDS}, buckets array<bigint>"
    signatures = map_slices(
        documents,
        partial(_compute_lsh_buckets, settings=settings),
        schema,
        size=_SIGNATURE_SLICE_SIZE,
    )
    signatures = checkpoint_to_parquet(signatures)
    components = _find_duplicate_components(
        documents, signatures.filter("n_shingles > 0 AND id IS NOT NULL"), settings
    )
    return signatures.join(components, "id", "left").selectExpr(
        "id AS doc_id",
        "n_shingles",
        "coalesce(component_id, id) AS component_id",
        "component_id IS NULL AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Keep the document with the lowest id in each `near_duplicates` component, with all columns.

    If several rows share a retained id, only the one whose text sorts first is kept. Rows with a
    null id are all kept.
    """
    results = near_duplicates(documents, settings).filter("doc_id IS NOT NULL")
    counts = results.groupBy(col("doc_id").alias("id"), "kept").count()
    duplicates = checkpoint_to_parquet(counts.filter("NOT kept OR count > 1"))
    rows = documents.select(col("doc_id").alias("id"), struct("*").alias("document"))
    deduplicated = rows.join(with_join_hint(duplicates.select("id")), "id", "left_anti")
    repeated_ids = duplicates.filter("kept").select("id")
    if not repeated_ids.isEmpty():
        first_by_text = expr(
            "min_by(document, coalesce(document.text, '')) AS document"
        )
        deduplicated = deduplicated.union(
            rows.join(with_join_hint(repeated_ids), "id")
            .groupBy("id")
            .agg(first_by_text)
        )
    return deduplicated.select("document.*")
