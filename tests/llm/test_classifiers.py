"""Tests for toxicity and language classifiers: held-out accuracy and threshold calibration."""

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from starstreak.llm import queries, subword_softmax, text_cnn
from starstreak.llm.language_id import (
    LanguageModel,
    identify_languages,
    find_rejection_threshold,
    train_language_model,
)
from starstreak.llm.sampling import labelled_sample
from starstreak.llm.subword_softmax import SubwordClassifier, SubwordSettings
from starstreak.llm.text_cnn import (
    ConvolutionalClassifier,
    NetworkSettings,
    hash_words_to_buckets,
)
from starstreak.llm.toxicity import (
    calibrate_thresholds,
    flag_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.samples import (
    sort_rows,
    make_documents,
    edge_case_rows,
    random_text,
    read_table_rows,
    make_vocabulary,
)

# Synthetic placeholders for toxic words.
TOXIC_WORDS = ["Zorkface", "wuzzwit!", "quuxhead"]
LANGUAGES = [
    make_vocabulary(500, letters) for letters in ("aeiklmn", "aeorstu", "абвгде")
]


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def test_detects_toxic_words_at_any_position_in_unseen_texts(spark):
    rng = random.Random(12)

    def make_text(n_toxic: int, n_words: int = 40) -> str:
        return " ".join(
            [
                random_text(rng, n_words),
                *rng.sample(TOXIC_WORDS, n_toxic),
                random_text(rng, 3),
            ]
        )

    train_rows = [(doc_id, make_text(doc_id % 2)) for doc_id in range(400)]
    labels = [(doc_id, doc_id % 2) for doc_id in range(400)]
    labels += [(1, 0), (2, None), (None, 1), (777, 1), (9000, 0)]
    documents = make_documents(spark, train_rows + edge_case_rows())
    model = train_toxicity_model(documents, make_labels(spark, labels))
    test_rows = [(doc_id, make_text(doc_id % 2)) for doc_id in range(60)] + [
        (61, make_text(1, 20_000))
    ]
    scores = score_toxicity(
        make_documents(spark, test_rows + edge_case_rows()), model
    ).collect()
    assert sort_rows(row[:1] for row in scores) == sort_rows(
        row[:1] for row in test_rows + edge_case_rows()
    )
    assert all(0 <= row.score <= 1 for row in scores)
    assert {row.doc_id for row in scores if row.score >= 0.5} == set(range(1, 62, 2))


def test_wide_filters_learn_word_order():
    rng = random.Random(13)
    labels = np.arange(1200) % 2
    phrases = ["fool you", "you fool"]
    texts = [
        f"{random_text(rng, 2, LANGUAGES[0][:9])} {phrases[label]} too"
        for label in labels
    ]
    examples = hash_words_to_buckets(pa.array(texts), NetworkSettings.n_buckets)
    model = ConvolutionalClassifier().fit(examples[:1000], labels[:1000])
    assert [round(model.score(example)) for example in examples[1000:]] == labels[
        1000:
    ].tolist()


def test_training_step_matches_numerical_gradient(monkeypatch):
    monkeypatch.setattr(text_cnn, "_BLOCK_WORDS", 3)
    settings = NetworkSettings(n_buckets=32, dimension=3, n_filters=2)
    (example,) = hash_words_to_buckets(
        pa.array(["one two three four five six seven"]), 32
    )
    updated_model = ConvolutionalClassifier(settings)
    updated_model.step(example, label=1, rate=1)
    for name in ("embeddings", "offsets", "weights", "filters"):
        delta = getattr(updated_model, name) - getattr(
            ConvolutionalClassifier(settings), name
        )
        losses = []
        for epsilon in (-1e-4, 1e-4):
            perturbed_model = ConvolutionalClassifier(settings)
            getattr(perturbed_model, name)[:] += epsilon * delta / np.linalg.norm(delta)
            losses.append(-np.log(perturbed_model.score(example)))
        assert (losses[0] - losses[1]) / 2e-4 == pytest.approx(
            np.linalg.norm(delta), rel=0.02
        )


def test_calibration_selects_best_threshold_per_language(spark):
    rows = [("low", 0.1, 0), ("low", 0.2005, 1), (None, 0.8005, 0), (None, 0.9, 1)]
    rows += [("clean", 0.7, 0)]
    rows += [
        ("tied", 0.3, 0),
        ("tied", 0.6, 0),
        ("tied", 0.6, 1),
        ("unlabelled", 0.5, None),
    ]
    table = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    table = spark.createDataFrame(
        table, "doc_id long, lang string, score double, toxic int"
    )
    scores = table.drop("toxic")
    flags = (
        flag_toxic(scores, calibrate_thresholds(scores, table))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.threshold for row in flags] == [0.2, 0.2, 0.801, 0.801, *[0.5] * 5]
    assert [row.doc_id for row in flags if row.toxic] == [1, 3, 4, 6, 7, 8]


def test_models_trained_on_empty_tables_return_default_predictions(spark):
    empty_df = make_documents(spark, [])
    single_row_df = make_documents(spark, [(1, "text")])
    toxicity_model = train_toxicity_model(empty_df, make_labels(spark, []))
    assert score_toxicity(single_row_df, toxicity_model).first().score == pytest.approx(
        1 / 3
    )
    assert score_toxicity(empty_df, toxicity_model).collect() == []
    language_model = train_language_model(empty_df)
    assert sort_rows(identify_languages(single_row_df, language_model)) == [
        (1, "und", 0.0, False)
    ]
    assert identify_languages(empty_df, language_model).collect() == []


def test_identifies_known_languages_and_rejects_unknown_languages(spark):
    rng = random.Random(14)
    rows = [
        (doc_id, random_text(rng, 30, LANGUAGES[doc_id % 3])) for doc_id in range(360)
    ]
    lang_label = expr("if(doc_id < 300, 'l' || doc_id % 3, NULL)")
    model = train_language_model(
        make_documents(spark, rows + edge_case_rows()).withColumn("lang", lang_label)
    )
    mixed_text = f"{random_text(rng, 500, LANGUAGES[0])} {random_text(rng, 30_000, LANGUAGES[1])}"
    test_rows = [*rows[300:], (361, mixed_text)]
    unknown_rows = [(400, "12 + 3 = ² …"), (401, "字典 文字"), *edge_case_rows()]
    predictions = identify_languages(
        make_documents(spark, test_rows + unknown_rows), model
    ).collect()
    assert len(predictions) == len(test_rows + unknown_rows)
    by_id = {row.doc_id: row for row in predictions}
    assert all(
        by_id[doc_id].lang_pred == f"l{doc_id % 3}" and by_id[doc_id].accepted
        for doc_id, _ in test_rows
    )
    assert all(
        by_id[doc_id][1:] == ("und", 0, False) for doc_id in (400, 9000, 9001, 9002)
    )
    assert by_id[401].lang_pred in model.languages and not by_id[401].accepted


@pytest.mark.parametrize("n_classes", [2, 20])
def test_logits_match_projected_mean_subword_embedding(monkeypatch, n_classes):
    monkeypatch.setattr(subword_softmax, "_BLOCK_BYTES", 7)
    model = SubwordClassifier(n_classes, SubwordSettings(bucket_bits=8, lengths=(3,)))
    model.embeddings[:-1] = np.random.default_rng(0).normal(
        size=model.embeddings[:-1].shape
    )
    texts = pa.array(["Far away, 12 stars", "x", "far  AWAY\nstars!"])
    subwords = model.subwords(texts)
    assert (
        list(map(len, subwords)) == [12, 1, 12] and (subwords[0] == subwords[2]).all()
    )
    means = np.array([model.embeddings[rows].mean(axis=0) for rows in subwords])
    assert model.logits(texts) == pytest.approx(means @ model.output.T, abs=1e-5)


def test_subword_hashes_match_python_reference():
    texts = ["Far away, 12 stars!", "x", "Ünïcode  字\tword"]
    settings = SubwordSettings()
    for text, actual in zip(
        texts, SubwordClassifier(2).subwords(pa.array(texts)), strict=True
    ):
        words = [
            b" %s " % word
            for word in re.findall(rb"[a-z\x80-\xff]+", text.encode().lower())
        ]
        suffixes = [word[start:] for word in words for start in range(len(word))]
        ngrams = [
            suffix[:n]
            for suffix in suffixes
            for n in settings.lengths
            if n <= len(suffix)
        ]
        hashes = (
            int.from_bytes(ngram, "little") * 0x9E3779B97F4A7C15 % 2**64
            for ngram in ngrams
        )
        assert sorted(actual) == sorted(
            value >> 64 - settings.bucket_bits for value in hashes
        )


def test_tied_scores_resolve_to_first_language(spark):
    untrained_model = LanguageModel(["aa", "bb"], SubwordClassifier(2), min_score=0.5)
    predictions = identify_languages(
        make_documents(spark, [(1, "text")]), untrained_model
    )
    assert sort_rows(predictions) == [(1, "aa", 0.5, True)]


def test_cnn_matches_naive_convolution_and_max_pooling(monkeypatch):
    monkeypatch.setattr(text_cnn, "_BLOCK_WORDS", 4)
    settings = NetworkSettings(n_buckets=50, dimension=3, n_filters=2)
    model = ConvolutionalClassifier(settings)
    texts = pa.array([random_text(random.Random(1), 11), "a", ""])
    model.embeddings *= 50
    model.offsets += np.linspace(-0.5, 0.5, 6, dtype=np.float32)
    for buckets, score in zip(
        hash_words_to_buckets(texts, 50), model.scores(texts), strict=True
    ):
        word_vectors, logit = [
            sum(model.embeddings[rows]) for rows in buckets.T
        ], model.bias
        for filter_index, width in enumerate([1, 1, 2, 2, 3, 3]):
            kernel, max_activation = (
                model.filters[filter_index].reshape(-1, 3)[:width],
                0,
            )
            for start in range(len(word_vectors)):
                response = sum(
                    tap @ vector for tap, vector in zip(kernel, word_vectors[start:])
                )
                max_activation = max(
                    max_activation, response + model.offsets[filter_index]
                )
            logit += model.weights[filter_index] * max_activation
        assert score == pytest.approx(1 / (1 + np.exp(-logit)), abs=1e-6)


def test_rejection_threshold_meets_target_precision():
    scores = np.array([0.4, 0.6, 0.7, 0.8, 0.9])
    correct = np.array([1, 0, 1, 1, 1], bool)
    assert find_rejection_threshold(scores, correct, precision=0.7) == 0.5
    assert find_rejection_threshold(scores, correct, precision=0.9) == 0.7
    assert find_rejection_threshold(scores, ~correct, precision=0.9) == np.inf


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    rows = [(doc_id, f"{doc_id:010}") for doc_id in range(2000)]
    labels = spark.range(2000).selectExpr("id AS doc_id", "id < 5 AS label")
    sample = labelled_sample(
        make_documents(spark, rows, 1), labels, max_rows=40, max_bytes=10**6
    )
    assert sorted(sample["label"].to_pylist()) == [False] * 20 + [True] * 5
    assert sample == labelled_sample(
        make_documents(spark, rows * 2, 5), labels, 1000, max_bytes=400
    )


def test_toxicity_query_meets_f1_target_on_held_out_labels(spark, data_root):
    folder = str(data_root / "sf0.1")
    labels = dict(read_table_rows(folder, "labels", "doc_id", "toxic"))
    rows = queries.toxic_documents(spark, folder).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    test_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    pairs = [(labels[row.doc_id], row.predicted) for row in test_rows]
    f1 = 2 * pairs.count((1, 1)) / np.sum(pairs)
    assert f1 > 0.85


def test_language_query_meets_accuracy_target_on_held_out_documents(
    spark, sample_folder
):
    languages = dict(read_table_rows(sample_folder, "documents", "doc_id", "lang"))
    rows = queries.document_languages(spark, sample_folder).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )
