"""Tests for the corpus pipeline, using input that exercises every filtering stage."""

import hashlib
import random

from pyspark.sql.functions import expr, length, lit

import corpus_pipeline
from starstreak.llm.byte_bpe import decode_documents, load_tokenizer
from tests.llm.samples import (
    sort_rows,
    make_documents,
    replace_random_words,
    edge_case_rows,
    random_text,
)
from tests.llm.test_quality import WORDS


def write_tables(spark, folder, rows, items) -> str:
    columns = {
        "lang": expr("if(doc_id % 7 = 0, NULL, 'xx')"),
        "n_chars": length("text"),
    }
    documents = make_documents(spark, rows).withColumns(columns)
    documents.write.parquet(f"{folder}/documents.parquet")
    labels = documents.filter("doc_id < 200").selectExpr("doc_id", "1 AS quality")
    labels.write.parquet(f"{folder}/labels.parquet")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    benchmark.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(15)
    texts = [random_text(rng, 150, WORDS) for _ in range(300)]
    footer = random_text(rng, 8, WORDS)
    item = random_text(rng, 30, WORDS)
    clean_rows = [
        *enumerate(texts),
        (None, random_text(rng, 150, WORDS)),
        (300, random_text(rng, 30_000, WORDS)),
    ]
    rows = [
        (doc_id, f"{text}\n{footer}" if doc_id in range(50, 90) else text)
        for doc_id, text in clean_rows
    ]
    # Inject synthetic low-quality, duplicate and contaminated documents.
    low_quality = [texts[0].upper(), "", None]
    duplicates = [texts[1], replace_random_words(rng, texts[2], 1)]
    rows += [
        rows[3],
        *enumerate(
            [*low_quality, *duplicates, f"{random_text(rng, 99, WORDS)} {item}"], 400
        ),
    ]
    clean_rows[50] = rows[50]

    tokens = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, rows, [(1, item)])
    )
    expected = [(doc_id, text.encode()) for doc_id, text in clean_rows]
    assert sort_rows(decode_documents(tokens, load_tokenizer())) == sort_rows(expected)
    digests = ((doc_id, hashlib.sha256(raw).hexdigest()) for doc_id, raw in expected)
    assert sort_rows(tokens.select("doc_id", "decoded_sha256")) == sort_rows(digests)


def test_line_dedup_preserves_columns_and_updates_n_chars(spark):
    rows = [(doc_id, "Shared line\n" + "x" * doc_id) for doc_id in range(1, 12)]
    documents = make_documents(spark, [*rows, (20, "Shared line\n"), *edge_case_rows()])
    deduplicated_df = corpus_pipeline.dedup_lines(
        spark, documents.withColumn("n_chars", lit(-1)), ""
    )
    assert deduplicated_df.columns == [*documents.columns, "n_chars"]
    unchanged = [(*row, -1) for row in (rows[0], *edge_case_rows())]
    shortened = [(doc_id, "x" * doc_id, doc_id) for doc_id in range(2, 12)]
    assert sort_rows(deduplicated_df.select("doc_id", "text", "n_chars")) == sort_rows(
        unchanged + shortened
    )


def test_empty_tables_return_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).collect()
        == []
    )
