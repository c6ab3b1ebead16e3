"""Tests for large-data and skew code paths, forced on small inputs, and for physical plans."""

import itertools
import random
import statistics

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from starstreak.operators.lookup import BROADCAST_LIMIT_SETTING, broadcast_if_small
from starstreak.operators.quantiles import (
    GROUP_LIMIT_SETTING,
    prepare_median_groups,
    compute_global_median,
    select_order_statistics,
)
from starstreak.operators.sequences import pair_consecutive_rows
from starstreak.plans.archive_run import extract_files
from starstreak.plans.recovery import resume_run, retry_with_aliases
from starstreak.plans.reduction import Reduction
from starstreak.queries import extraction, logbook, spectra
from starstreak.session import session_settings
from starstreak.sources.in_place import attach_content
from starstreak.sources.tables import Tables
from tests.support import builders as build
from tests.support.brute_force import group_by
from tests.support.compare import assert_same_rows, collect_dicts, collect_tuples
from tests.support.observatory import hadoop_only_uri

NO_BROADCASTS = {BROADCAST_LIMIT_SETTING: 0, "spark.sql.autoBroadcastJoinThreshold": -1}


def get_plan_operators(rows) -> list[str]:
    """Return the physical plan's operators, from the root to the leaves."""
    return rows._jdf.queryExecution().executedPlan().toString().splitlines()


@pytest.fixture(scope="module")
def value_groups():
    rng = random.Random(3)
    return {
        "hot": [rng.lognormvariate(0, 8) for _ in range(3000)],
        "crowded": [1 + rng.randrange(200) * 2**-52 for _ in range(601)]
        + [-1e308, 1e308],
        "tied": [2.0] * 500 + [7.0] * 500,
        "unbounded": [float("-inf"), float("inf"), *map(float, range(40))],
        None: [5.0, None, 6.0],
        "empty": [None],
    }


@pytest.mark.parametrize("limit", [10, 100_000])
def test_medians_are_exact_for_groups_of_any_size(spark, value_groups, limit):
    records = [
        {"key": key, "value": value}
        for key, values in value_groups.items()
        for value in values
    ]
    df = build.table(spark, "key string, value double", records)
    expected = [{"key": "empty", "n": 1, "middle": None, "spread": None}]
    for key, values in value_groups.items():
        if numbers := [value for value in values if value is not None]:
            median = statistics.median(numbers)
            mad = statistics.median(abs(number - median) for number in numbers)
            expected.append(
                {"key": key, "n": len(values), "middle": median, "spread": mad}
            )
    with session_settings(spark, {GROUP_LIMIT_SETTING: limit}):
        groups = prepare_median_groups(df, ["key"])
        assert groups.fit_in_a_task == (limit > 3000)
        centred = groups.with_median("centre", "value")
        actual = centred.agg(
            {"spread": "abs(value - centre)"}, n="count(*)", middle="min(centre)"
        )
        assert_same_rows(actual, expected, tolerance=0)
        assert compute_global_median(
            df.filter("key = 'hot'"), "value"
        ) == statistics.median(value_groups["hot"])


def test_weighted_order_statistics(spark):
    df = spark.range(1, 101).selectExpr("'all' AS key", "id")
    repeated = [value for value in range(1, 101) for _ in range(value)]
    with session_settings(spark, {GROUP_LIMIT_SETTING: 5}):
        stats_df = select_order_statistics(
            df, ["key"], "id", "array(1, 1000, n)", weight="id"
        )
        assert collect_tuples(stats_df, "slot", "value") == [
            (0, 1),
            (1, repeated[999]),
            (2, 100),
        ]


def test_pairs_consecutive_rows_across_partitions_of_skewed_key(spark):
    keys = ["hot"] * 300 + ["a", "b", "b", "z", "z", "z"]
    rows = [
        {"key": key, "time": None if index % 7 == 0 else index % 5, "turn": index}
        for index, key in enumerate(keys)
    ]
    sorted_rows = sorted(
        rows, key=lambda row: (row["time"] is not None, row["time"], row["turn"])
    )
    expected = [
        (key, current_row["turn"], next_row["turn"])
        for key, group_rows in group_by(sorted_rows, lambda row: row["key"]).items()
        for current_row, next_row in itertools.pairwise(group_rows)
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        pairs_df = pair_consecutive_rows(
            build.table(spark, "key string, time int, turn int", rows),
            ["key"],
            ["time", "turn"],
        )
        assert collect_tuples(
            pairs_df.selectExpr("key", "this.turn AS this", "next.turn AS next")
        ) == sorted(expected)


@pytest.mark.parametrize(
    ("limit", "join"), [(100_000, "BroadcastHashJoin"), (50_000, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(spark, limit, join):
    lookup_df = spark.range(1000).selectExpr("id", "repeat('x', 50) AS text")
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
        assert any(
            join in node
            for node in get_plan_operators(
                spark.range(10**9).join(broadcast_if_small(lookup_df), "id")
            )
        )


@pytest.mark.parametrize("query", [extraction.aperture_extract, spectra.line_fit])
def test_results_match_with_broadcast_disabled(spark, sample_folder, query):
    expected = collect_dicts(query(spark, sample_folder))
    with session_settings(spark, NO_BROADCASTS):
        shuffled_df = query(spark, sample_folder)
        assert not any("Broadcast" in node for node in get_plan_operators(shuffled_df))
        assert_same_rows(shuffled_df, expected)


def test_images_are_decoded_once_and_never_shuffled(spark, sample_folder):
    tables = Tables(spark, sample_folder)
    reduction = Reduction.from_tables(tables)
    plan = get_plan_operators(reduction.extract(reduction.plan(tables.files)))
    (scan_index,) = [
        i for i, node in enumerate(plan) if "FileScan" in node and "content" in node
    ]
    assert sum("MapInArrow" in node for node in plan) == 1
    assert not any("Exchange" in node for node in plan[:scan_index])


def get_shuffle_write_bytes(spark) -> int:
    """Return the total shuffle bytes the session has written so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(True).head().totalShuffleWrite()


def test_images_are_not_shuffled_with_broadcast_disabled(
    spark, odd_folder, tmp_path, monkeypatch
):
    images = pq.read_table(f"{odd_folder}/images.parquet")
    write_options = {"max_rows_per_file": 12, "row_group_size": 5}
    pq.write_to_dataset(images, tmp_path / "a b%" / "images.parquet", **write_options)
    files_df = Tables(spark, f"{hadoop_only_uri(spark, tmp_path)}/a b%").files
    reduction = Reduction.from_tables(Tables(spark, odd_folder))

    def extract_resume_and_retry(folder: str) -> list[dict]:
        output = extract_files(
            files_df.filter("tag < '3'"), reduction, str(tmp_path / folder)
        )
        resume_run(files_df, reduction, output)
        retry_with_aliases(files_df, reduction, output)
        return collect_dicts(output.exposures().orderBy("path"))

    def extract_and_capture_plan(*args):
        plans.append(get_plan_operators(exposures_df := original_extract(*args)))
        return exposures_df

    expected = extract_resume_and_retry("small")
    plans = []
    original_extract = Reduction.extract
    monkeypatch.setattr(Reduction, "extract", extract_and_capture_plan)
    with session_settings(spark, NO_BROADCASTS):
        assert extract_resume_and_retry("large") == expected
        assert not any(
            "content" in node for node in get_plan_operators(reduction.plan(files_df))
        )
    assert len(plans) == 3
    for plan in plans:
        content_indices = [i for i, node in enumerate(plan) if "content" in node]
        (decode_index,) = [i for i, node in enumerate(plan) if "MapInArrow" in node]
        scan_to_decode_nodes = plan[decode_index : max(content_indices)]
        assert decode_index < min(content_indices)
        assert not any(
            "Exchange" in node or "Sort" in node for node in scan_to_decode_nodes
        )


def test_attach_content_joins_across_splits_without_shuffling_content(spark, tmp_path):
    contents = [random.Random(key).randbytes(40_000) for key in range(200)]
    content_table = pa.table({"key": range(200), "content": contents})
    pq.write_to_dataset(content_table, tmp_path, max_rows_per_file=70, row_group_size=7)
    content_df = spark.read.parquet(hadoop_only_uri(spark, tmp_path))
    df = spark.range(300).selectExpr("id", "id * id % 200 AS key")
    with session_settings(
        spark, NO_BROADCASTS | {"spark.sql.files.maxPartitionBytes": 2**19}
    ):
        bytes_before = get_shuffle_write_bytes(spark)
        joined_df = attach_content(df, content_df, "key")
        assert collect_tuples(joined_df) == [
            (i, contents[i * i % 200]) for i in range(300)
        ]
        assert joined_df.select(spark_partition_id()).distinct().count() > 10
        assert 0 < get_shuffle_write_bytes(spark) - bytes_before < len(contents[0]) * 2
        with pytest.raises(PySparkException, match="no longer there: 200"):
            attach_content(
                df.selectExpr("id", "200L AS key"), content_df, "key"
            ).collect()


def test_triage_prunes_image_content_and_unused_columns(spark, sample_folder):
    scans = " ".join(
        node
        for node in get_plan_operators(logbook.exposure_triage(spark, sample_folder))
        if "FileScan" in node
    )
    assert not any(column in scans for column in ("content", "remarks", "humidity"))


def test_best_spectra_applies_window_group_limit_before_shuffle(spark, sample_folder):
    assert any(
        "WindowGroupLimit" in node and "Partial" in node
        for node in get_plan_operators(spectra.best_spectra(spark, sample_folder))
    )
