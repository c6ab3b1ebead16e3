"""Tests for count transducers and collocation mining against brute-force phrase counts."""

import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import coalesce, lit, pmod

from starstreak.llm import collocations, queries, transducers
from starstreak.llm.collocations import (
    CollocationSettings,
    mine_collocations,
    min_score_split_sql,
)
from starstreak.llm.transducers import CountTransducer, Ngrams
from tests.llm.samples import (
    sort_rows,
    make_documents,
    edge_case_rows,
    random_text,
    make_vocabulary,
)
from tests.support.compare import assert_same_rows, run_sql

PATHS = st.lists(
    st.lists(st.sampled_from([b"", b"a", b"ab", b"\xff"]), min_size=1, max_size=4)
)
LANGUAGES = ["xx", "", None, "und"]


def transducer_of(paths: list, with_prefixes: bool = True) -> CountTransducer:
    ngrams = Ngrams.of(
        pa.array(paths, pa.list_(pa.binary())), np.ones(len(paths), np.int64)
    )
    return CountTransducer.from_sorted(ngrams.sorted(), with_prefixes)


def ngram_counts_to_dict(ngrams: Ngrams) -> dict[tuple, int]:
    return dict(
        zip(
            map(tuple, ngrams.spelled().to_pylist()),
            ngrams.counts.tolist(),
            strict=True,
        )
    )


def count_prefixes(paths: list) -> Counter:
    return Counter(tuple(path[:n]) for path in paths for n in range(1, len(path) + 1))


def reference_collocations(
    texts: list[tuple], settings: CollocationSettings
) -> list[tuple]:
    """Compute collocations for (language, text) rows directly from the definition."""
    counts_by_lang, rows = {}, []
    for lang, text in texts:
        freq = counts_by_lang.setdefault("und" if lang is None else lang, Counter())
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = re.findall(rb"[^\x20\x09]+", segment)
            freq[()] += len(words)
            freq.update(
                count_prefixes(
                    [words[i : i + settings.max_words] for i in range(len(words))]
                )
            )
    for lang, freq in counts_by_lang.items():
        candidates = {
            p: count
            for p, count in freq.items()
            if len(p) > 1 and count >= settings.min_count
        }
        nested = {
            subphrase
            for phrase, count in candidates.items()
            for subphrase in count_prefixes([phrase[i:] for i in range(len(phrase))])
            if subphrase != phrase
            and 100 * count >= settings.nested_percent * freq[subphrase]
        }
        scored = []
        for p in candidates.keys() - nested:
            splits = (
                (1000 * freq[p] * freq[()] // (freq[p[:k]] * freq[p[k:]]), k)
                for k in range(1, len(p))
            )
            score, k = min(splits)
            scored.append(
                (
                    b" ".join(p).decode(),
                    freq[p],
                    freq[()],
                    score,
                    k,
                    freq[p[:k]],
                    freq[p[k:]],
                )
            )
        scored.sort(key=lambda row: (-row[3], -row[1], row[0].encode()))
        rows += [
            (lang, rank, *row)
            for rank, row in enumerate(scored[: settings.top], start=1)
        ]
    return sort_rows(rows)


def make_multilingual_documents(spark, rows):
    language = lit(LANGUAGES)[pmod(coalesce("doc_id", lit(0)), lit(4)).cast("int")]
    texts = [(LANGUAGES[(doc_id or 0) % 4], text) for doc_id, text in rows]
    return make_documents(spark, rows).withColumn("lang", language), texts


@hypothesis_settings(deadline=None)
@given(PATHS)
def test_transducer_counts_all_prefixes_after_serialization_round_trip(paths):
    transducer = CountTransducer.from_bytes(transducer_of(paths).to_bytes())
    assert ngram_counts_to_dict(transducer.phrases()) == count_prefixes(paths)
    assert ngram_counts_to_dict(transducer.ngrams()) == Counter(map(tuple, paths))
    assert ngram_counts_to_dict(transducer_of(paths, False).phrases()) == Counter(
        map(tuple, paths)
    )


@hypothesis_settings(deadline=None)
@given(st.lists(PATHS, min_size=1, max_size=3), st.integers(0, 4))
def test_union_sums_counts_and_keeps_frequent_phrases(parts, min_count):
    merged = ngram_counts_to_dict(
        CountTransducer.union(list(map(transducer_of, parts)), min_count).phrases()
    )
    paths = sorted(sum(parts, []))
    expected = count_prefixes(paths)
    boundary_prefixes = count_prefixes(paths[:1] + paths[-1:])
    assert merged.items() <= expected.items()
    assert (
        merged.keys()
        >= {p for p, n in expected.items() if n >= min_count} | boundary_prefixes.keys()
    )
    assert sum(n < min_count for n in merged.values()) <= 8


@hypothesis_settings(deadline=None)
@given(PATHS, PATHS, st.integers(0, 3), st.integers(0, 4))
def test_compose_looks_up_phrase_counts_after_deleting_positions(
    phrases, paths, start, stop
):
    automaton = transducer_of(phrases, False)
    counts = count_prefixes(paths)
    deleted_positions = range(start, stop)
    remainders = (
        tuple(
            word
            for position, word in enumerate(phrase)
            if position not in deleted_positions
        )
        for phrase in ngram_counts_to_dict(automaton.phrases())
    )
    assert automaton.compose(transducer_of(paths), deleted_positions).tolist() == [
        counts[p] for p in remainders
    ]


def test_minimization_merges_only_equivalent_states(monkeypatch):
    paths = [[first, b"x", b"y"] for first in (b"a", b"b", b"c")] + [[b"d", b"x", b"z"]]
    assert len(transducer_of(paths).weights) == 6
    monkeypatch.setattr(transducers, "mix", np.zeros_like)
    assert ngram_counts_to_dict(transducer_of(paths).phrases()) == count_prefixes(paths)


def test_mining_matches_reference_regardless_of_partitioning(spark, as_if_huge):
    rng = random.Random(21)
    nested_percent = 60 if as_if_huge else 100
    words = [
        *make_vocabulary(12),
        "É",
        "The",
        "THE",
        "the",
        "the",
        "a,",
        "b?!",
        "\tc\r\n",
        "x\x00",
    ]
    texts = [
        f"{random_text(rng, rng.randrange(60), words)} Once upon a time"
        for _ in range(150)
    ]
    rows = [
        *enumerate([*texts, "la " * 3000, "only\xa0one word " * 9]),
        *edge_case_rows(),
    ]
    settings = CollocationSettings(min_count=3, nested_percent=nested_percent, top=150)
    if as_if_huge:
        settings = replace(settings, range_bytes=2**15, block_phrases=200, fan_out=3)
    documents, texts = make_multilingual_documents(spark, rows)
    expected = reference_collocations(texts, settings)
    assert {row[0] for row in expected} == {"xx", "", "und"}
    assert sort_rows(mine_collocations(documents, settings)) == expected


def test_skewed_bigram_prefix_is_spread_across_range_partitions(spark):
    rng = random.Random(22)
    rows = [
        (n, " ".join(f"of the {random_text(rng, 2)}" for _ in range(100)))
        for n in range(300)
    ]
    texts = make_documents(spark, rows).selectExpr("binary('xx') AS lang", "text")
    ranges, n_ranges = collocations._plan_range_partitions(
        texts, CollocationSettings(range_bytes=2**14)
    )
    assert ranges.count() == n_ranges > 25
    assert (
        sum(row.start[1:3] == [b"of", b"the"] for row in ranges.collect())
        > n_ranges / 8
    )


def test_scores_are_exact_beyond_64_bits_and_ties_resolve_to_first_split(spark):
    count, n_words = 10**15 + 3, 9 * 10**15 + 7
    prefix_counts = [count, count + 2, count + 1]
    suffix_counts = [count, n_words, n_words]
    arrays = (f"array{tuple(values)}" for values in (prefix_counts, suffix_counts))
    (split,) = (
        spark.range(1)
        .selectExpr(min_score_split_sql(str(count), str(n_words), *arrays))
        .first()
    )
    assert tuple(split) == (999, 2, count + 2, n_words)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ., ")], [(1, "too rare")]])
def test_corpus_without_frequent_phrases_returns_no_rows(spark, rows):
    assert mine_collocations(make_documents(spark, rows)).collect() == []


def test_query_matches_reference_sql(spark, sample_folder):
    expected = run_sql(sample_folder, queries.TOP_COLLOCATIONS_SQL)
    assert expected
    assert_same_rows(queries.top_collocations(spark, sample_folder), expected)
