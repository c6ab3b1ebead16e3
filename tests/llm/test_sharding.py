"""Test Hilbert curve invariants and compare sharding with a pure-Python reference sort."""

import math
import random
import zlib
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, timedelta
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnan, lit

from starstreak.llm import queries
from starstreak.llm.hilbert import hilbert_index
from starstreak.llm.ordering import number_in_groups
from starstreak.llm.sharding import (
    ShardSettings,
    assign_shards,
    read_shards,
    find_overlapping_shards,
    write_shards,
)
from starstreak.session import session_settings
from tests.llm.samples import (
    COLLIDING_COLUMN_NAMES,
    sort_rows,
    edge_case_rows,
    random_text,
    read_table_rows,
)
from tests.support.builders import table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, x double, day date"
NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def make_corpus(spark, rows: list[dict]):
    extra_columns = [
        lit("x").alias(name)
        for name in (*COLLIDING_COLUMN_NAMES, "shard", "size", "axis_0")
    ]
    return table(spark, SCHEMA, rows).repartition(3).select("*", *extra_columns)


def sample_rows(n_rows: int) -> list[dict]:
    rng = random.Random(24)
    return [
        {
            "doc_id": doc_id,
            "text": random_text(rng, rng.randrange(30)),
            "lang": rng.choice(["de", "en", "Fr", "é", "ｚ", "😀", "", None]),
            "source": f"site{rng.randrange(40):02}",
            "n_chars": 2**62 + int(rng.lognormvariate(5, 2)),
            "x": rng.choice([None, math.inf, -1.5, rng.random()]),
            "day": date(2026, 1, 1) + timedelta(rng.randrange(99)),
        }
        for doc_id in range(n_rows)
    ]


def reference_shards(rows: list[dict], settings: ShardSettings) -> list[tuple]:
    """Return the expected id, size, checksum, curve index, shard and slot for each row."""

    def get_sort_keys(name: str) -> list[list]:
        return [[] if row.get(name) is None else [row[name]] for row in rows]

    def quantize_by_rank(values: list[list]) -> list[int]:
        sorted_values = sorted(values)
        doubled_midranks = (
            bool(x) * (bisect_left(sorted_values, x) + bisect_right(sorted_values, x))
            for x in values
        )
        return [rank * 2**settings.bits // (2 * len(rows)) for rank in doubled_midranks]

    axes = list(map(get_sort_keys, settings.dimensions))
    indices = hilbert_index(
        np.array(list(map(quantize_by_rank, axes))), settings.bits
    ).tolist()
    texts = [(row.get("text") or "").encode() for row in rows]
    sizes = [len(text) + 1 for text in texts]
    sorted_rows = sorted(
        zip(indices, *axes, map(zlib.crc32, texts), sizes, get_sort_keys("doc_id"))
    )
    assignments = []
    shard_row_counts = Counter()
    end_offsets = accumulate(row[-2] for row in sorted_rows)
    for position, ((index, *_, checksum, size, doc_id), end) in enumerate(
        zip(sorted_rows, end_offsets)
    ):
        shard = position * settings.n_shards // len(rows)
        if settings.balance == "bytes":
            shard = (2 * end - size) * settings.n_shards // (2 * sum(sizes))
        assignments.append(
            (*(doc_id or [None]), size, checksum, index, shard, shard_row_counts[shard])
        )
        shard_row_counts[shard] += 1
    return sort_rows(assignments)


@pytest.mark.parametrize(("n_axes", "bits"), [(1, 5), (2, 1), (2, 5), (3, 4), (5, 2)])
def test_hilbert_curve_visits_all_cells_in_unit_steps_with_contiguous_subcubes(
    n_axes, bits
):
    cells = np.indices([2**bits] * n_axes).reshape(n_axes, -1)
    indices = hilbert_index(cells, bits)
    assert (np.sort(indices) == np.arange(len(indices))).all()
    ordered_cells = cells[:, np.argsort(indices)]
    assert (np.abs(np.diff(ordered_cells)).sum(axis=0) == 1).all()
    for level in range(bits):
        subcubes = (ordered_cells >> level).reshape(n_axes, -1, 2 ** (level * n_axes))
        assert (subcubes == subcubes[..., :1]).all()


@pytest.mark.parametrize(
    "settings",
    [
        ShardSettings(n_shards=7),
        ShardSettings(9, ("x", "day"), bits=3, balance="bytes"),
    ],
    ids=["rows", "bytes"],
)
def test_shards_match_reference_with_many_duplicate_rows(spark, settings):
    rows = sample_rows(400) + [
        {"doc_id": doc_id, "text": text} for doc_id, text in edge_case_rows()
    ]
    rows += rows[:1] * 200
    with session_settings(spark, NO_PARTITION_COALESCING):
        sharded_df = assign_shards(make_corpus(spark, rows), settings)
    assert sort_rows(sharded_df.select("document.*")) == sort_rows(
        make_corpus(spark, rows)
    )
    assignments_df = sharded_df.select("document.doc_id", *sharded_df.columns[1:])
    assert sort_rows(assignments_df) == reference_shards(rows, settings)


def test_byte_balancing_keeps_shard_sizes_within_one_document_of_mean(spark):
    sharded_df = assign_shards(
        make_corpus(spark, sample_rows(500)), ShardSettings(balance="bytes")
    )
    shard_stats = np.array(
        sharded_df.groupBy("shard").agg(F.sum("size"), F.max("size")).collect()
    )
    assert sorted(shard_stats[:, 0]) == list(range(16))
    assert (
        np.abs(shard_stats[:, 1] - shard_stats[:, 1].mean()).max()
        <= shard_stats[:, 2].max()
    )


def test_filter_on_any_dimension_prunes_shards_without_losing_rows(spark, tmp_path):
    documents_df = make_corpus(spark, sample_rows(3000))
    folder = str(tmp_path / "shards [1]")
    write_shards(documents_df, folder, ShardSettings(n_shards=64))
    assert sort_rows(read_shards(spark, folder)) == sort_rows(documents_df)
    bounds = {
        "lang": ("en", "en"),
        "source": ("site31", "site34"),
        "n_chars": (0, 2**62 + 15),
    }
    for name, (low, high) in bounds.items():
        assert len(find_overlapping_shards(spark, folder, {name: (low, high)})) <= 26
        documents_df = documents_df.filter(col(name).between(low, high))
    assert len(find_overlapping_shards(spark, folder, bounds)) <= 4
    assert (
        sort_rows(read_shards(spark, folder, bounds)) == sort_rows(documents_df) != []
    )


def test_handles_small_and_empty_inputs(spark, tmp_path):
    sharded_df = assign_shards(
        make_corpus(spark, [{"x": math.nan}, {}]), ShardSettings(dimensions=("x",))
    )
    assert sort_rows(
        sharded_df.select(isnan("document.x"), "size", "shard", "slot")
    ) == [
        (False, 1, 0, 0),
        (True, 1, 8, 0),
    ]
    empty_df = make_corpus(spark, [])
    write_shards(empty_df, str(tmp_path))
    reloaded_df = read_shards(spark, str(tmp_path))
    assert (reloaded_df.columns, reloaded_df.collect()) == (empty_df.columns, [])


def test_skewed_group_is_numbered_across_multiple_tasks(spark):
    rows = spark.range(900).selectExpr("id", "IF(id % 3 = 0, id % 7, -1) AS key")
    with session_settings(spark, NO_PARTITION_COALESCING):
        numbered_df, groups_df = number_in_groups(rows, "key", ["id"])
    hot_key_df = numbered_df.filter("key = -1").orderBy("id")
    assert [row.position for row in hot_key_df.collect()] == list(range(600))
    assert len(numbered_df.inputFiles()) > 6
    assert sort_rows(groups_df.filter("key < 1")) == [(-1, 0, 600), (0, 600, 43)]


def test_document_shards_query_matches_reference(spark, sample_folder):
    input_columns = "doc_id", "text", "lang", "source", "n_chars"
    rows = [
        dict(zip(input_columns, row))
        for row in read_table_rows(sample_folder, "documents", *input_columns)
    ]
    sharded_df = queries.document_shards(spark, sample_folder)
    output_columns = "doc_id", "size", "text_crc32", "curve_index", "shard", "slot"
    assert sort_rows(sharded_df.select(*output_columns)) == reference_shards(
        rows, ShardSettings()
    )
    assert np.ptp([n for _, n in sharded_df.groupBy("shard").count().collect()]) <= 1
