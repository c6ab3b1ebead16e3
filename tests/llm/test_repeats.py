"""Test suffix-array and relative Lempel-Ziv deduplication against brute-force window counts."""

import hashlib
import random
from collections import Counter
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starstreak.llm import queries, substring_dedup
from starstreak.llm.deep_shallow import sort_suffixes
from starstreak.llm.documents import select_key_and_text
from starstreak.llm.relative_lz import ReferenceBlock
from starstreak.llm.substring_dedup import remove_repeated_words
from starstreak.llm.suffix_dedup import remove_repeated_bytes
from starstreak.llm.symbols import ByteSymbols, WordSymbols, find_anchors
from starstreak.llm.texts import Texts
from tests.llm.samples import (
    sort_rows,
    make_documents,
    replace_random_words,
    edge_case_rows,
    random_text,
    read_table_rows,
)


def reference_remove_repeats(sequences: list, length: int) -> list[tuple]:
    """Return each sequence's length, removed symbol count, removed spans and remaining symbols."""

    def iter_windows(sequence):
        return (
            sequence[start : start + length]
            for start in range(len(sequence) - length + 1)
        )

    window_counts = Counter(
        window for sequence in sequences for window in iter_windows(sequence)
    )
    results = []
    for sequence in sequences:
        keep_mask = np.ones(len(sequence), bool)
        for start, window in enumerate(iter_windows(sequence)):
            if window_counts[window] > 1:
                keep_mask[start : start + length] = False
        runs = (
            list(run)
            for is_kept, run in groupby(range(len(keep_mask)), keep_mask.item)
            if not is_kept
        )
        spans = [(run[0], run[-1] + 1) for run in runs]
        results.append(
            (
                len(sequence),
                int(sum(~keep_mask)),
                spans,
                list(compress(sequence, keep_mask)),
            )
        )
    return results


def without_repeated_bytes(rows, length: int) -> list[tuple]:
    results = reference_remove_repeats(
        [(text or "").encode() for _, text in rows], length
    )
    return [
        (row[0], *result[:3], bytes(result[3])) for row, result in zip(rows, results)
    ]


def without_repeated_words(rows, length: int) -> list[tuple]:
    results = reference_remove_repeats(
        [tuple((text or "").encode().split()) for _, text in rows], length
    )
    return [
        (row[0], *result[:3], b" ".join(result[3]).decode())
        for row, result in zip(rows, results)
    ]


def collect_cleaned_rows(cleaned_df) -> list[tuple]:
    return [
        (*row[:3], [tuple(span) for span in row.spans], row.kept)
        for row in cleaned_df.collect()
    ]


def make_repetitive_corpus() -> list:
    rng = random.Random(1)
    original = random_text(rng, 400)
    passage = random_text(rng, 45)
    texts = [
        original,
        original,
        "ab " * 300,
        "a b c\n" * 12 + "a",
        passage.replace(" ", " \n"),
    ]
    texts += [replace_random_words(rng, original, n_edits) for n_edits in (1, 3, 9, 40)]
    texts += [
        f"{random_text(rng, n)} {passage} {random_text(rng, 40 - n)}" for n in range(40)
    ]
    return [*enumerate(texts), *edge_case_rows()]


OPERATORS = [
    (remove_repeated_bytes, without_repeated_bytes, 200),
    (remove_repeated_words, without_repeated_words, 35),
]


@pytest.mark.parametrize(("operator", "expected", "length"), OPERATORS)
def test_removes_all_repeats_regardless_of_skew_splitting(
    spark, operator, expected, length, as_if_huge
):
    rows = make_repetitive_corpus()
    cleaned_df = operator(make_documents(spark, rows), length, 2 if as_if_huge else 512)
    assert sort_rows(collect_cleaned_rows(cleaned_df)) == sort_rows(
        expected(rows, length)
    )


@pytest.mark.parametrize(("operator", "expected", "length"), OPERATORS)
def test_short_windows_over_two_letter_alphabet_match_reference(
    spark, operator, expected, length
):
    rng = random.Random(2)
    rows = [
        (doc_id, random_text(rng, rng.randrange(40), ["a", "b"]))
        for doc_id in range(60)
    ]
    length = length // 20 + 9
    assert sort_rows(
        collect_cleaned_rows(operator(make_documents(spark, rows), length))
    ) == sort_rows(expected(rows, length))


@pytest.mark.parametrize(("operator", "expected", "length"), OPERATORS)
def test_preserves_unique_text_between_repeats_in_same_document(
    spark, operator, expected, length
):
    rng, rows = random.Random(3), []
    alphabet = [chr(code) for code in range(33, 127)]

    def make_unique_text(n_symbols: int) -> str:
        if operator is remove_repeated_words:
            return f"{random_text(rng, n_symbols)} "
        return "".join(rng.choices(alphabet, k=n_symbols))

    length = min(length, 35)
    for doc_id in range(2000):
        repeated_text = make_unique_text(length + rng.randrange(6))
        rows.append((doc_id, repeated_text + make_unique_text(length) + repeated_text))
    assert sort_rows(
        collect_cleaned_rows(operator(make_documents(spark, rows), length))
    ) == sort_rows(expected(rows, length))


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_words])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_documents(spark, [])).collect() == []


def test_queries_report_digests_of_deduplicated_text(spark, data_root):
    folder = str(data_root / "sf0.001")
    rows = read_table_rows(folder, "documents", "doc_id", "text")
    assert sort_rows(queries.repeated_byte_strings(spark, folder)) == sort_rows(
        (doc_id, size, n_removed, len(spans), hashlib.sha256(cleaned_bytes).hexdigest())
        for doc_id, size, n_removed, spans, cleaned_bytes in without_repeated_bytes(
            rows, 200
        )
    )
    assert sort_rows(queries.repeated_word_runs(spark, folder)) == sort_rows(
        (doc_id, size, n_removed, hashlib.sha256(cleaned_text.encode()).hexdigest())
        for doc_id, size, n_removed, _, cleaned_text in without_repeated_words(rows, 35)
    )


@given(st.lists(st.text("ab ", max_size=60), min_size=1), st.integers(1, 12), st.data())
def test_each_window_has_one_content_defined_anchor(texts, length, data):
    anchor_length = data.draw(st.integers(1, length))
    for symbols in (ByteSymbols(pa.array(texts)), WordSymbols(pa.array(texts))):
        anchors = find_anchors(symbols, length, anchor_length)
        assert (
            anchors.n_windows.sum() == np.maximum(symbols.counts - length + 1, 0).sum()
        )
        anchor_by_window = {}
        for run in range(len(anchors.row)):
            for start in anchors.first[run] + np.arange(anchors.n_windows[run]):
                window = symbols.texts.raw[
                    slice(*symbols.byte_spans(start, start + length))
                ]
                anchor = anchors.position[run] - start, anchors.bucket[run]
                assert anchor_by_window.setdefault(window, anchor) == anchor


@settings(deadline=None)
@given(
    st.lists(st.sampled_from(["a" * 11, "a", "b", "é"]), max_size=60).map("".join),
    st.integers(1, 50),
    st.sampled_from([2, 5, 1000]),
)
def test_deep_shallow_sort_matches_builtin_sort(text, limit, max_trie):
    texts = Texts.of(pa.array([text]))
    n = max(texts.lengths[0] - limit + 1, 0)
    bucket_sizes = np.array([n // 3, n - n // 3])
    suffixes = sort_suffixes(texts, np.arange(n), bucket_sizes, limit, 8, max_trie)
    substrings = [texts.raw[start : start + limit] for start in range(n)]
    expected = sorted(substrings[: n // 3]) + sorted(substrings[n // 3 :])
    assert sorted(suffixes.positions) == list(range(n))
    assert [substrings[start] for start in suffixes.positions] == expected
    expected_ties = [
        i not in (0, n // 3) and expected[i] == expected[i - 1] for i in range(n)
    ]
    assert suffixes.tied.tolist() == expected_ties


LETTER_TEXTS = st.lists(st.text("abc", min_size=1, max_size=30), min_size=1, max_size=4)


@settings(deadline=None)
@given(LETTER_TEXTS, LETTER_TEXTS, st.integers(1, 8))
def test_factorization_is_greedy_and_finds_repeats_across_factor_boundaries(
    reference_texts, target_texts, width
):
    texts = reference_texts + target_texts
    symbols = np.frombuffer("".join(texts).encode(), np.uint8).astype(int)
    lengths = np.array([len(text) for text in texts])
    block = ReferenceBlock(
        symbols, lengths, np.arange(len(texts)) < len(reference_texts)
    )
    corpus = "".join(f"{text}{separator}" for separator, text in enumerate(texts))
    reference = corpus[: block.starts[len(reference_texts)]]

    factors, decoded = block.factorize(), ""
    for start, length, source in zip(factors.start, factors.length, factors.source):
        assert corpus[start : start + length + 1] not in reference
        decoded += reference[source : source + length] or corpus[start]
    assert decoded == "".join(target_texts)

    windows = [corpus[i : i + width] for i in range(len(corpus))]
    copy_starts = [
        i for i in range(len(reference), len(corpus)) if windows[i] in reference
    ]
    repeat_starts = np.flatnonzero(block.repeated_windows(width))
    source_starts = repeat_starts[repeat_starts < len(reference)]
    assert repeat_starts[len(source_starts) :].tolist() == copy_starts
    assert {windows[i] for i in source_starts} == {windows[i] for i in copy_starts}


def test_duplicate_documents_stay_intact_and_skewed_blocks_are_split(spark):
    original = random_text(random.Random(4), 1000)
    segments_df = select_key_and_text(
        make_documents(spark, list(enumerate([original] * 201)))
    )
    segments_df = segments_df.selectExpr("*", "0 AS start")
    spans = substring_dedup._extract_spans(
        segments_df, 35, 17, part_words=10_000
    ).collect()
    assert {row.text.decode() for row in spans} == {original}
    assert sum(not row.in_reference for row in spans) == 200
    assert sorted(row.part for row in spans if row.in_reference) == list(range(32))
    assert max(Counter(row.part for row in spans).values()) < 30


def test_repeats_missing_from_reference_block_are_found_in_next_pass(spark):
    rng = random.Random(5)
    shared_text = random_text(rng, 30)
    texts = [
        f"{random_text(rng, 4)} {shared_text} {random_text(rng, 4)}" for _ in range(60)
    ]
    rows = list(enumerate(texts + texts[:30]))
    cleaned_df = remove_repeated_words(make_documents(spark, rows), part_words=1)
    assert sort_rows(collect_cleaned_rows(cleaned_df)) == sort_rows(
        without_repeated_words(rows, 35)
    )


def test_periodic_text_emits_residual_segments_once_not_per_period(spark):
    rng = random.Random(7)
    rows = [(doc_id, f"{random_text(rng, 10 + doc_id)} " * 100) for doc_id in range(40)]
    documents_df = make_documents(spark, rows)
    segments_df = select_key_and_text(documents_df).selectExpr("*", "0 AS start")
    residual_df = substring_dedup._parsed(segments_df, 35, 17, 2**20).filter(
        "text IS NOT NULL"
    )
    assert 0 < residual_df.count() <= 3 * len(rows)
    assert sort_rows(
        collect_cleaned_rows(remove_repeated_words(documents_df))
    ) == sort_rows(without_repeated_words(rows, 35))


@pytest.mark.parametrize("length", [1, 35])
def test_rows_with_same_id_and_text_count_as_repeats(spark, length):
    rng = random.Random(6)
    duplicate_text, frequent_text, unique_text = (
        random_text(rng, 80) for _ in range(3)
    )
    rows = [(1, duplicate_text)] * 2 + [(None, frequent_text)] * 50 + [(1, unique_text)]
    cleaned_df = remove_repeated_words(make_documents(spark, rows), length)
    assert sort_rows(collect_cleaned_rows(cleaned_df)) == sort_rows(
        without_repeated_words(rows, length)
    )


def test_periodic_text_counts_as_single_run_when_splitting_blocks(spark):
    rows = [(doc_id, "to be " * (400 + doc_id)) for doc_id in range(20)]
    documents_df = make_documents(spark, rows)
    segments_df = select_key_and_text(documents_df).selectExpr("*", "0 AS start")
    assert {
        row.part
        for row in substring_dedup._extract_spans(segments_df, 35, 17, 2**16).collect()
    } == {0}
    assert substring_dedup._parsed(segments_df, 35, 17, 2**16).count() <= 2 * len(rows)
    assert sort_rows(
        collect_cleaned_rows(remove_repeated_words(documents_df))
    ) == sort_rows(without_repeated_words(rows, 35))
