"""Test the sharded Kneser-Ney model against a reference, and the quality filter on known junk."""

import math
import random
import string
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import expr, spark_partition_id, udf

from starstreak.llm import packets, queries
from starstreak.llm.kneser_ney import ModelLayout, train_trigram_model
from starstreak.llm.perplexity import compute_perplexities, compute_text_costs
from starstreak.llm.quality import (
    QualitySettings,
    classify_quality,
    drop_low_quality,
    with_thresholds,
    with_verdicts,
)
from starstreak.llm.tables import read_table
from starstreak.llm.tasks import map_partitions
from starstreak.llm.vocabulary import Codebook
from tests.llm.samples import (
    sort_rows,
    make_documents,
    edge_case_rows,
    random_text,
    make_vocabulary,
)
from tests.support.brute_force import group_by

# Zipf distribution: each word's frequency is roughly proportional to 1 / rank.
WORDS = [
    word
    for rank, word in enumerate(make_vocabulary(1500), 1)
    for _ in range(1500 // rank)
]
START, END = "start", "end"


def shape(word: bytes) -> tuple:
    char_classes = string.ascii_uppercase, string.digits, string.punctuation
    return tuple(
        chr(byte) in chars
        for byte in (word[0], word[-2:][0], word[-1])
        for chars in char_classes
    )


class ReferenceKneserNey:
    """Dictionary-based interpolated modified Kneser-Ney model over unencoded words."""

    def __init__(self, texts: list[str]):
        self.words = Counter(word for text in texts for word in text.encode().split())
        self.seen_once = Counter(
            shape(word) for word, count in self.words.items() if count == 1
        )
        self.counts = {
            3: Counter(ngram for text in texts for ngram in self.trigrams(text))
        }
        for order in (2, 1):
            self.counts[order] = Counter(ngram[1:] for ngram in self.counts[order + 1])
        self.discounts = {}
        self.totals = Counter()
        self.reserved = defaultdict(float)
        for order, counts in self.counts.items():
            n = Counter(counts.values())
            y = n[1] / (n[1] + 2 * n[2])
            can_estimate = all(n[k] for k in (1, 2, 3, 4))
            estimates = (
                [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
                if can_estimate
                else [0]
            )
            self.discounts[order] = [
                0,
                *(estimates if min(estimates) > 0 else (0.5, 1, 1.5)),
            ]
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                self.reserved[ngram[:-1]] += self.discounts[order][min(count, 3)]

    def trigrams(self, text: str) -> list[tuple]:
        tokens = [START, START, *text.encode().split(), END]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def base(self, token) -> float:
        uniform_prob = 1 / (len(self.words) + 2)
        if token in self.words or token == END:
            return uniform_prob
        return (
            uniform_prob
            * (self.seen_once[shape(token)] + 1)
            / (self.seen_once.total() + 4**3)
        )

    def probability(self, ngram: tuple) -> float:
        lower_order_prob = (
            self.probability(ngram[1:]) if ngram[1:] else self.base(ngram[0])
        )
        count = self.counts[len(ngram)][ngram]
        if not (total := self.totals[ngram[:-1]]):
            return lower_order_prob
        discount = self.discounts[len(ngram)][min(count, 3)]
        return (count - discount + self.reserved[ngram[:-1]] * lower_order_prob) / total

    def perplexity(self, text: str) -> float:
        return math.exp(
            -np.log([self.probability(ngram) for ngram in self.trigrams(text)]).mean()
        )


def make_doc_ids(spark, limit: int):
    return spark.range(limit).selectExpr("id AS doc_id")


def test_perplexities_match_reference_regardless_of_layout(spark, as_if_huge):
    layout = (
        ModelLayout(2**13, 2**13, 2, 50, fan_out=4) if as_if_huge else ModelLayout()
    )
    rng = random.Random(10)
    trusted_texts = [
        random_text(rng, rng.randint(1, 200), WORDS) for _ in range(120)
    ] + ["to be " * 3000]
    training_df = make_documents(spark, [*enumerate([*trusted_texts, None, " "])])
    model = train_trigram_model(training_df, layout)
    reference = ReferenceKneserNey(trusted_texts)
    context = reference.trigrams(trusted_texts[0])[3][:2]
    next_tokens = [END, *reference.words, *map(bytes, product(b"zZ0#", repeat=3))]
    assert sum(
        reference.probability((*context, token)) for token in next_tokens
    ) == pytest.approx(1)

    rows = [
        *enumerate(
            [*trusted_texts[-9:], *(random_text(rng, 80, WORDS) for _ in range(30))]
        ),
        *edge_case_rows(),
    ]
    scored_rows = compute_perplexities(make_documents(spark, rows), model).collect()
    assert sort_rows(row.document[:2] for row in scored_rows) == sort_rows(rows)
    for (doc_id, text, *_), n_tokens, perplexity, repetition in scored_rows:
        if words := (text or "").encode().split():
            assert n_tokens == (len(words) + 1) * rows.count((doc_id, text))
            assert perplexity == pytest.approx(reference.perplexity(text), rel=1e-4)
            assert repetition == sum(map(bytes.__eq__, words, words[1:])) / (
                len(words) + 1
            )
        else:
            assert (n_tokens, perplexity, repetition) == (0, None, None)


def test_large_vocabulary_distinguishes_seen_from_unseen_words(spark):
    words = make_vocabulary(80_040)
    seen_twice = words[:70_000]
    seen_once = words[70_000:80_000]
    unseen = words[80_000:]
    trusted_texts = [
        " ".join(seen_twice),
        " ".join(reversed(seen_twice)),
        " ".join(seen_once),
    ]
    model = train_trigram_model(make_documents(spark, [*enumerate(trusted_texts)]))
    seen = [*seen_twice[::1000], *seen_once[::250]]
    eval_df = make_documents(spark, [*enumerate([*seen, *unseen])])
    scores = dict(
        compute_perplexities(eval_df, model)
        .select("document.text", "perplexity")
        .collect()
    )
    assert {scores[word] for word in seen}.isdisjoint(scores[word] for word in unseen)
    reference = ReferenceKneserNey(trusted_texts)
    assert scores == pytest.approx(
        {word: reference.perplexity(word) for word in scores}, rel=1e-4
    )


def test_extra_passes_do_not_increase_text_reads(spark):
    rng = random.Random(12)
    read_count = spark.sparkContext.accumulator(0)
    documents_df = make_documents(
        spark, [(doc_id, random_text(rng, 80, WORDS)) for doc_id in range(20)]
    )
    model = train_trigram_model(documents_df)

    @udf("string")
    def count_reads(text):
        read_count.add(1)
        return text

    def score(passes: int) -> tuple[int, list]:
        read_count.value, layout = 0, ModelLayout(shard_bytes=2**8, passes=passes)
        instrumented_df = documents_df.withColumn("text", count_reads("text"))
        costs_df = compute_text_costs(instrumented_df, replace(model, layout=layout))
        return read_count.value, sort_rows(
            costs_df.groupBy("id").sum("cost", "n_tokens", "n_repeats")
        )

    assert score(passes=3) == score(passes=1)


def test_tokens_with_same_leading_bits_get_distinct_codes():
    random_tokens = np.random.default_rng(13).integers(
        2**64, size=50_000, dtype=np.uint64
    )
    codebook = Codebook(
        np.concatenate([random_tokens, random_tokens ^ 1, np.uint64([5, 2**64 - 1])])
    )
    assert codebook.codes(codebook.tokens).tolist() == list(range(len(codebook.tokens)))
    unknown_tokens = np.concatenate([random_tokens ^ 2, ~random_tokens, np.uint64([4])])
    assert set(codebook.codes(unknown_tokens)) == {-1}


def test_thresholds_shrink_language_quantiles_towards_pooled_quantile(spark):
    scales = {"a": 1.0, None: 1000.0}
    rows = [(lang, scales[lang] * n) for lang in scales for n in range(1, 101)]
    reference_df = spark.createDataFrame(rows, "lang string, perplexity double")
    languages_df = spark.createDataFrame([("a",), (None,), ("new",)], "lang string")
    settings = QualitySettings(quantile=0.9, tolerance=2, pooled_weight=100)
    expected = {
        "a": 2 * math.sqrt(90 * 8e4),
        None: 2 * math.sqrt(9e4 * 8e4),
        "new": 2 * 8e4,
    }
    thresholds = dict(with_thresholds(languages_df, reference_df, settings).collect())
    assert thresholds == pytest.approx(expected, rel=0.006)


def test_drops_junk_and_blank_texts_and_preserves_clean_rows(spark):
    rng = random.Random(11)
    clean_rows = [(doc_id, random_text(rng, 150, WORDS)) for doc_id in range(400)]
    clean_rows += [clean_rows[0], clean_rows[-1], (None, random_text(rng, 150, WORDS))]
    clean_rows += [(400, random_text(rng, 40_000, WORDS))]
    # Synthetic text, deliberately corrupted for this test.
    junk_texts = [
        clean_rows[1][1].upper(),
        clean_rows[2][1].replace(" ", "## "),
        f"{WORDS[0]} " * 99,
    ]
    junk_texts += ["", " ", None]
    documents_df = make_documents(
        spark, [*clean_rows, *enumerate(junk_texts, 500), (None, junk_texts[0])]
    )
    filtered_df = drop_low_quality(documents_df, make_doc_ids(spark, 300))
    assert sort_rows(filtered_df) == sort_rows(make_documents(spark, clean_rows))


def test_without_trusted_text_only_blank_texts_are_rejected(spark):
    verdicts_df = classify_quality(
        make_documents(spark, [(1, "a b"), (2, None)]), make_doc_ids(spark, 0)
    )
    result_df = verdicts_df.select("doc_id", "threshold", "keep")
    assert sort_rows(result_df) == [(1, None, True), (2, None, False)]


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_quality(make_documents(spark, []), make_doc_ids(spark, 5)).collect()
        == []
    )


def test_perplexity_threshold_is_inclusive(spark):
    rows = [(9, 5.0, 5.0, 0.5), (9, 5.001, 5.0, 0.0), (9, 1.0, 5.0, 0.51)]
    schema = "n_tokens int, perplexity double, threshold double, repetition double"
    verdicts_df = with_verdicts(spark.createDataFrame(rows, schema), QualitySettings())
    assert [row.keep for row in verdicts_df.collect()] == [True, False, False]


def test_quality_query_matches_reference_and_rejects_junk_with_few_false_positives(
    spark, sample_folder
):
    documents_df, labels_df = (
        read_table(spark, sample_folder, name) for name in ("documents", "labels")
    )
    texts_df = documents_df.selectExpr(
        "doc_id", "text", "pmod(xxhash64(text), 2) AS fold"
    )
    verdicts_df = queries.document_quality(spark, sample_folder).join(
        labels_df, "doc_id", "left"
    )
    keep_rates = dict(
        verdicts_df.groupBy("quality").agg(expr("avg(int(keep))")).collect()
    )
    assert keep_rates[0] < 0.15 and keep_rates[1] > 0.97 and keep_rates[None] > 0.8

    rows = verdicts_df.join(texts_df, "doc_id").filter("n_tokens > 0").collect()
    trusted_rows = [row for row in rows if row.quality == 1]
    models = [
        ReferenceKneserNey([row.text for row in trusted_rows if row.fold != fold])
        for fold in (0, 1)
    ]
    log_perplexities = {
        row.doc_id: math.log(models[row.fold].perplexity(row.text)) for row in rows
    }

    def compute_quantile(subset: list) -> float:
        return np.quantile(
            [log_perplexities[row.doc_id] for row in subset],
            0.98,
            method="inverted_cdf",
        )

    for lang, lang_rows in group_by(rows, lambda row: row.lang).items():
        trusted_lang_rows = [row for row in lang_rows if row.quality == 1]
        log_cutoff = np.average(
            [
                compute_quantile(trusted_lang_rows or trusted_rows),
                compute_quantile(trusted_rows),
            ],
            weights=[len(trusted_lang_rows), 50],
        )
        for row in lang_rows:
            assert math.log(row.perplexity) == pytest.approx(
                log_perplexities[row.doc_id], abs=1e-4
            )
            assert math.log(row.threshold / 2) == pytest.approx(log_cutoff, abs=0.0051)
            assert row.keep == (
                row.perplexity <= row.threshold and row.repetition <= 0.5
            )
    unlabelled_rows = [row for row in rows if row.quality is None and row.keep]
    medians = [
        np.median([row.perplexity for row in subset])
        for subset in (trusted_rows, unlabelled_rows)
    ]
    assert medians[0] == pytest.approx(medians[1], rel=0.15)


def test_records_are_routed_to_shards_losslessly_with_bounded_fan_out(spark):
    router = packets.Post(
        30, spark.sparkContext.broadcast(Codebook(np.array([7]))), fan_out=4
    )
    edge_values = np.array([-(2**63), 2**63 - 1, 7, -1, 0] * 12)
    records = (
        edge_values,
        edge_values.view(np.uint64),
        np.arange(60) % 30,
        np.float32(edge_values / 3),
    )

    def send(_):
        yield router.send(5, records[2], records)

    def receive(batches):
        ids, tokens, shards, thirds = packets.concat_records(router.by_kind(batches)[5])
        yield {"id": ids, "token": tokens, "shard": shards, "third": thirds}

    sent_df = map_partitions(
        spark.range(2, numPartitions=2), send, packets.PACKET_FIELDS
    )
    schema = "id bigint, token bigint, shard bigint, third float"
    received_df = map_partitions(router.deliver(sent_df), receive, schema)
    assert sent_df.count() <= 2 * 4
    expected = zip(
        *(
            column.tolist()
            for column in (edge_values, edge_values, *records[2:], records[2])
        )
    )
    assert sort_rows(received_df.select("*", spark_partition_id())) == sort_rows(
        2 * list(expected)
    )


def test_merge_sums_by_key_in_bounded_memory(monkeypatch):
    monkeypatch.setattr(packets, "_COMPACT_AT", 1)
    keys, counts = packets.merge([(np.array([7, -1, 7]), np.array([1, 2**40, 3]))] * 5)
    assert (keys.tolist(), counts.tolist()) == ([-1, 7], [5 * 2**40, 20])
