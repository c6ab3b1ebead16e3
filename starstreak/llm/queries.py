"""Predefined queries that run each operator with production settings on a full corpus table.

Each takes a Spark session and the folder containing the tables. Most return digests of texts and
token ids; call the operators directly to get the full values.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, lit, pmod, xxhash64

from starstreak.llm.byte_bpe import encode_and_decode, load_tokenizer
from starstreak.llm.collocations import mine_collocations
from starstreak.llm.decontamination import find_contamination
from starstreak.llm.embedding_dedup import near_duplicate_vectors
from starstreak.llm.language_id import identify_languages, train_language_model
from starstreak.llm.line_dedup import remove_boilerplate
from starstreak.llm.minmax_dedup import NearDuplicateSettings, near_duplicates
from starstreak.llm.quality import classify_quality
from starstreak.llm.sharding import ShardSettings, assign_shards
from starstreak.llm.substring_dedup import remove_repeated_words
from starstreak.llm.suffix_dedup import remove_repeated_bytes
from starstreak.llm.tables import read_table, read_trusted_ids
from starstreak.llm.toxicity import (
    calibrate_thresholds,
    flag_toxic,
    score_toxicity,
    train_toxicity_model,
)
from starstreak.scratch import checkpoint_to_parquet, pins_result

# DuckDB SQL equivalent of `top_collocations`.
TOP_COLLOCATIONS_SQL = (files(__package__) / "sql" / "top_collocations.sql").read_text(
    "utf-8"
)


def _fold_index(n_folds: int) -> Column:
    """Assign each document a fold using CRC32, so other tools can reproduce the split."""
    return crc32(col("doc_id").cast("string")) % n_folds


@pins_result
def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity and classify it at 0.5 and at a per-language threshold.

    The labels of 20% of the documents are `held_out` for evaluation only. Of the remaining labels,
    20% are used to calibrate the thresholds and the rest to train the model.
    """
    documents = read_table(spark, folder, "documents")
    is_held_out = _fold_index(5).eqNullSafe(0)
    labels = read_table(spark, folder, "labels").filter(~is_held_out)
    is_calibration = pmod(xxhash64("doc_id"), lit(5)) == 0
    model = train_toxicity_model(documents, labels.filter(~is_calibration))
    scores = checkpoint_to_parquet(score_toxicity(documents, model))
    return flag_toxic(
        scores, calibrate_thresholds(scores, labels.filter(is_calibration))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
        col("threshold").alias("language_threshold"),
        col("toxic").alias("flagged"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a 0.85 similarity threshold."""
    settings = NearDuplicateSettings(threshold=0.85)
    return near_duplicates(read_table(spark, folder, "documents"), settings)


def benchmark_quotations(spark: SparkSession, folder: str) -> DataFrame:
    """Find benchmark items quoted in each document, allowing one edit per ten characters."""
    documents = read_table(spark, folder, "documents")
    return find_contamination(documents, read_table(spark, folder, "benchmark"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's link count and near-duplicate group at a cosine similarity of 0.9."""
    return near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), threshold=0.9
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, with 25% of the documents `held_out` from training."""
    documents = read_table(spark, folder, "documents")
    is_held_out = _fold_index(4).eqNullSafe(2)
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "accepted"
    )


def repeated_word_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 35-word sequences duplicated in the corpus and summarize each cleaned document."""
    cleaned = remove_repeated_words(
        read_table(spark, folder, "documents"), min_words=35
    )
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept, 256) AS kept_sha256"
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokens = encode_and_decode(read_table(spark, folder, "documents"), load_tokenizer())
    return tokens.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(ids, ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def repeated_byte_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 200-byte substrings duplicated in the corpus and summarize each cleaned document."""
    cleaned = remove_repeated_bytes(
        read_table(spark, folder, "documents"), min_bytes=200
    )
    return cleaned.selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's perplexity and `keep` flag under a model of the trusted documents."""
    return classify_quality(
        read_table(spark, folder, "documents"), read_trusted_ids(spark, folder)
    )


def texts_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines whose template occurs in ten or more distinct texts."""
    return remove_boilerplate(read_table(spark, folder, "documents")).selectExpr(
        "document.doc_id",
        "bigint(size(dropped_lines)) AS n_dropped",
        "dropped_lines",
        "text",
    )


def top_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each language's top 2,000 phrases of two to five words that occur at least 100 times.

    `a` is the phrase count, `l` and `r` are the counts of the left and right parts at its
    lowest-scoring split, and `n` is the total word count.
    """
    return mine_collocations(read_table(spark, folder, "documents")).selectExpr(
        "lang",
        "bigint(rank) AS rank",
        "phrase",
        "count AS a",
        "first_count AS l",
        "rest_count AS r",
        "n_words AS n",
        "score",
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 16 shards of equal row count, by language, source and length.

    `law` is the balancing criterion. `grown_shard` is null because adding a shard would move every
    shard boundary.
    """
    settings = ShardSettings(n_shards=16, balance="rows")
    assignments = assign_shards(
        read_table(spark, folder, "documents"), settings, ["doc_id"]
    )
    return assignments.selectExpr(
        "document.doc_id",
        "size",
        "text_crc32",
        f"'{settings.balance}' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )
