"""Tests for pigeonhole matching and Myers' algorithm against dynamic-programming edit distance."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starstreak.llm import decontamination, queries
from starstreak.llm.decontamination import (
    MatchSettings,
    SegmentIndex,
    drop_contaminated,
    find_contamination,
    normalize,
)
from starstreak.llm.myers import min_edit_distance
from tests.llm.samples import (
    sort_rows,
    make_documents,
    edge_case_rows,
    random_text,
    read_table_rows,
)


def reference_edit_distance(pattern: str, text: str) -> int:
    text_chars = np.array(list(text), str)
    columns = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in pattern:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (text_chars != char))
        )
        row = np.minimum.accumulate(row - columns) + columns
    return int(row.min())


def add_typos(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with up to `n_edits` random insertions, deletions or substitutions."""
    for _ in range(n_edits):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", "a", "字"]) + text[pos + rng.randrange(2) :]
    return text


def make_benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@settings(deadline=None)
@given(st.text("abé", max_size=90), st.text("abé", max_size=120))
def test_myers_matches_reference_edit_distance(pattern, text):
    assert min_edit_distance(pattern, text) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize("error_rate", [0, 0.01, 0.1, 0.25, 0.5])
def test_candidate_filters_have_no_false_negatives(error_rate, monkeypatch):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 500)
    rng = random.Random(6)
    items = [random_text(rng, n_words) for n_words in (1, 3, 10, 25, 40)] + ["ab" * 40]
    texts = [
        add_typos(rng, item, n_edits).join(
            random_text(rng, rng.randrange(3)) for _ in range(2)
        )
        for item in items
        for n_edits in range(
            0, int(2 * error_rate * len(item)) + 2, 1 + len(item) // 40
        )
    ]
    expected = {
        (text_index, item_index): distance
        for text_index, text in enumerate(texts)
        for item_index, item in enumerate(items)
        if (distance := reference_edit_distance(item, text)) <= error_rate * len(item)
    }
    assert SegmentIndex(items, error_rate).search(texts) == expected


def test_detects_contamination_within_max_edit_distance(spark, as_if_huge):
    rng = random.Random(7)
    block_chars = 150 if as_if_huge else 2**20
    first, second, null_id_item = (random_text(rng, 30)[:99] + "." for _ in range(3))
    items = [
        (1, first),
        (1, first),
        (2, second),
        (None, null_id_item),
        (3, None),
        (4, " "),
    ]
    contaminated = {
        (0, f"{random_text(rng, 30_000)} {first.upper().replace(' ', '\n ')}"): (
            [1],
            0,
        ),
        (1, f"{first[:45]}{'#' * 10}{first[55:]} {second[1:]}"): ([1, 2], 1),
        (2, null_id_item): ([], 0),
        (None, second): ([2], 0),
    }
    clean_rows = [
        (3, f"{first[:45]}{'#' * 11}{first[56:]}"),
        (4, first[:50]),
        (5, first[50:]),
    ]
    clean_rows += edge_case_rows()
    documents = make_documents(spark, [*contaminated, *clean_rows], partitions=1)
    args = (
        documents,
        make_benchmark(spark, items),
        MatchSettings(block_chars=block_chars),
    )
    assert sort_rows(find_contamination(*args)) == sort_rows(
        [(row[0], True, *match) for row, match in contaminated.items()]
        + [(row[0], False, [], None) for row in clean_rows]
    )
    assert sort_rows(drop_contaminated(*args)) == sort_rows(
        make_documents(spark, clean_rows)
    )


@pytest.mark.parametrize("broadcast_bytes", [1, 2**20])
def test_short_items_use_same_error_rate(spark, broadcast_bytes):
    items = [
        (1, "Name the red planet"),
        (2, "字"),
        (3, "字"),
        (4, "Name the blue planet"),
    ]
    texts = [
        "So NAME the\nred planet.",
        "Name the rad planet",
        "字 name the blue planet 字",
        None,
    ]
    documents = make_documents(spark, [*enumerate(texts)])
    benchmark = make_benchmark(spark, items)
    match_settings = MatchSettings(block_chars=10, broadcast_bytes=broadcast_bytes)
    assert sort_rows(find_contamination(documents, benchmark, match_settings)) == [
        (0, True, [1], 0),
        (1, True, [1], 1),
        (2, True, [2, 3, 4], 0),
        (3, False, [], None),
    ]
    assert [
        row.doc_id for row in drop_contaminated(documents, benchmark).collect()
    ] == [3]


def test_multi_block_search_scans_once_and_matches_reference(spark):
    rng = random.Random(8)
    n_reads = spark.sparkContext.accumulator(0)
    items = [random_text(rng, n_words) for n_words in (2, 3, 5, 8, 12, 20)]
    edited_items = (
        add_typos(rng, item, n_edits) for item in items for n_edits in range(0, 16, 3)
    )
    texts = [
        f"{random_text(rng, 6)} {edited_item} {random_text(rng, 6)}"
        for edited_item in edited_items
    ]
    expected = []
    for doc_id, text in enumerate(map(normalize, texts)):
        distances = {
            item_id: reference_edit_distance(item, text)
            for item_id, item in enumerate(items)
        }
        matched_ids = [
            item_id
            for item_id, edits in distances.items()
            if 10 * edits <= len(items[item_id])
        ]
        expected.append(
            (
                doc_id,
                bool(matched_ids),
                matched_ids,
                min(map(distances.get, matched_ids), default=None),
            )
        )

    def count_reads(batches):
        for batch in batches:
            n_reads.add(len(batch))
            yield batch

    documents = make_documents(spark, [*enumerate(texts)]).select("doc_id", "text")
    instrumented_df = documents.mapInArrow(count_reads, documents.schema)
    benchmark = make_benchmark(spark, [*enumerate(items)])
    actual = find_contamination(
        instrumented_df, benchmark, MatchSettings(block_chars=1)
    )
    assert n_reads.value == len(texts)
    assert sort_rows(actual) == sort_rows(expected)


def test_empty_tables(spark):
    items = make_benchmark(spark, [(1, "an item that is long enough")])
    assert find_contamination(make_documents(spark, []), items).collect() == []
    assert (
        drop_contaminated(make_documents(spark, [(1, "text")]), items.limit(0)).count()
        == 1
    )


def test_query_finds_exact_benchmark_matches(spark, sample_folder):
    items = [
        normalize(text)
        for (text,) in read_table_rows(sample_folder, "benchmark", "text")
    ]
    rows = read_table_rows(sample_folder, "documents", "doc_id", "text")
    expected = [
        (doc_id,)
        for doc_id, text in rows
        if any(map(normalize(text).__contains__, items))
    ]
    actual = queries.benchmark_quotations(spark, sample_folder)
    assert expected and sort_rows(
        actual.filter("distance = 0").select("doc_id")
    ) == sort_rows(expected)
