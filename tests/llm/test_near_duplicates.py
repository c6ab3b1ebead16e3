"""Tests for min-max hashing and connected components against an all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pytest

from starstreak.llm import queries
from starstreak.llm.arrays import mix
from starstreak.llm.components import connected_components, label_components
from starstreak.llm.minmax_dedup import (
    NearDuplicateSettings,
    drop_near_duplicates,
    compute_minmax_signatures,
    near_duplicates,
    find_unlinkable_ids,
)
from starstreak.llm.neighbourhoods import (
    build_neighbourhoods,
    assign_tiles_across_groups,
)
from starstreak.session import session_settings
from tests.llm.conftest import NO_BROADCASTS
from tests.llm.samples import (
    sort_rows,
    make_documents,
    replace_random_words,
    find_connected_components,
    edge_case_rows,
    random_text,
    read_table_rows,
)


def shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def reference_near_duplicates(rows, threshold_percent: int) -> list[tuple]:
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    valid_sets = [
        (doc_id, ngrams)
        for doc_id, ngrams in shingle_sets
        if ngrams and doc_id is not None
    ]
    component_ids = find_connected_components(
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(valid_sets, 2)
        if (100 + threshold_percent) * len(left & right)
        >= threshold_percent * (len(left) + len(right))
    )
    return [
        (
            key,
            len(ngrams),
            component_ids.get(key, key),
            component_ids.get(key, key) == key,
        )
        for key, ngrams in shingle_sets
    ]


def make_corpus_with_duplicates() -> list:
    rng = random.Random(3)
    original = random_text(rng, 150)
    chain = [random_text(rng, 150)]
    for _ in range(12):
        chain.append(replace_random_words(rng, chain[-1], 2))
    words = [f"w{i}" for i in range(104)]
    texts = [" ".join(words[:size]) for size in (104, 89, 76)]
    texts += [
        "Two Words",
        "two\t\nwords",
        "two words more",
        "É",
        "é",
        *[original] * 20,
        *chain,
    ]
    texts += [replace_random_words(rng, original, rng.randint(1, 4)) for _ in range(90)]
    rng.shuffle(texts)
    return [*enumerate(texts), (3, chain[0]), (None, original), *edge_case_rows()]


def test_components_match_all_pairs_reference_regardless_of_block_size(
    spark, as_if_huge
):
    rows = make_corpus_with_duplicates()
    settings = NearDuplicateSettings(
        threshold=0.85, block_size=3 if as_if_huge else 256
    )
    actual = near_duplicates(make_documents(spark, rows), settings)
    assert sort_rows(actual) == sort_rows(reference_near_duplicates(rows, 85))


def test_query_matches_all_pairs_reference(spark, sample_folder):
    rows = read_table_rows(sample_folder, "documents", "doc_id", "text")
    actual = queries.near_duplicate_documents(spark, sample_folder)
    assert sort_rows(actual) == sort_rows(reference_near_duplicates(rows, 85))


def test_documents_with_too_many_unique_shingles_are_unlinkable(spark):
    shared_words = [f"w{i}" for i in range(89)]

    def make_text(prefix: str, n_unique: int) -> str:
        return " ".join(shared_words + [f"{prefix}{i}" for i in range(n_unique)])

    rows = [(1, make_text("a", 0)), (2, make_text("b", 15)), (3, make_text("c", 16))]
    rows += [(4, make_text("d", 99)), (4, make_text("e", 1))]
    texts = spark.createDataFrame(rows, "id long, payload string")
    assert sort_rows(
        find_unlinkable_ids(texts, NearDuplicateSettings(threshold=0.85))
    ) == [(3,)]


def test_deduplication_keeps_one_full_row_per_group(spark):
    rng = random.Random(4)
    text = random_text(rng, 100)
    other_text = random_text(rng, 100)
    expected = [(1, text), (4, other_text), (5, None), (6, ""), (7, ""), (None, text)]
    documents = make_documents(
        spark,
        [*expected, (1, text), (2, text), (3, replace_random_words(rng, text, 1))],
    )
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert sort_rows(deduplicated_df) == sort_rows(make_documents(spark, expected))


def test_empty_corpus_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []


def test_minmax_estimates_are_unbiased_with_lower_variance_than_minhash():
    estimates = []
    for trial in range(3000):
        elements = mix(np.arange(6, dtype=np.uint64) + 6 * trial + 1)
        flattened_sets = np.concatenate([elements[:4], elements[1:]])
        signatures = compute_minmax_signatures(
            flattened_sets, np.array([0, 4]), n_permutations=16, seed=trial
        )
        estimates.append((signatures[..., 0] == signatures[..., 1]).mean())
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.005)
    assert np.var(estimates) < 0.9 * 0.5 * 0.5 / 32


def test_connected_components_on_long_chain_and_large_star_graphs(spark):
    chain = random.Random(5).sample(range(-100, 100), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 1500)),
        (700, 700),
    ]
    actual = connected_components(
        spark.createDataFrame([*edges, (1, None)], "id long, other long")
    )
    assert sort_rows(actual) == sort_rows(
        pair for pair in find_connected_components(edges).items() if pair[0] != pair[1]
    )


def test_label_components_matches_reference():
    left, right = np.random.default_rng(0).integers(200, size=(2, 150))
    component_ids = find_connected_components(zip(left, right))
    expected = [component_ids.get(node, node) for node in range(200)]
    assert label_components(np.arange(200), left, right).tolist() == expected


def test_tiling_skips_comparisons_within_large_group(spark):
    columns = "0L AS leader", "id", "least(id, 3) AS group", "1 AS load"
    members = spark.range(3000).selectExpr(*columns)
    tiles = assign_tiles_across_groups(members, block_size=100).selectExpr(
        "inline(tiles)"
    )
    sizes = [row["count"] for row in tiles.groupBy("low", "high").count().collect()]
    assert len(sizes) == 31 and max(sizes) < 150


def test_skew_join_splits_hot_bucket_when_broadcast_is_disabled(spark):
    entries = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, -1, id DIV 3) AS bucket", "true AS at_home"
    )
    skew_join_conf = NO_BROADCASTS | {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, skew_join_conf):
        members = build_neighbourhoods(entries)
        assert len(members.collect()) == 60_000
    assert "skew=true" in members._jdf.queryExecution().executedPlan().toString()
