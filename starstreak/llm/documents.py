"""Helpers for joining narrow per-document results back to the source documents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from starstreak.operators.lookup import broadcast_if_small

KEY_COLUMNS = ["key_a", "key_b"]
KEY_FIELDS = "key_a bigint, key_b bigint"

_BROADCAST_THRESHOLD_BYTES = 16 * 2**20


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select and cast `doc_id` and `text`, the two columns that every operator needs."""
    return documents.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")


def with_document_key(documents: DataFrame) -> DataFrame:
    """Wrap each row in a `document` struct and add a non-null join key.

    The key is derived from `doc_id` and `text`, so results join to the right text even when ids
    are null or duplicated. The struct keeps input columns from colliding with intermediate ones.
    """
    return documents.select(
        expr("coalesce(bigint(doc_id), 0L)").alias("key_a"),
        expr("xxhash64(doc_id IS NULL, text)").alias("key_b"),
        struct("*").alias("document"),
    )


def select_key_and_text(documents: DataFrame) -> DataFrame:
    """Select the join key and text of each document."""
    return with_document_key(documents).selectExpr(
        *KEY_COLUMNS, "string(document.text) AS text"
    )


def with_join_hint(rows: DataFrame) -> DataFrame:
    """Hint a broadcast join if the measured size is small, otherwise a sort-merge join.

    Use this for results that grow with the corpus, and for joins that may have hot keys. Spark
    can't split a skewed join whose other side comes directly from an aggregation on the same key,
    but it can once that side has been materialized here.
    """
    return broadcast_if_small(rows, _BROADCAST_THRESHOLD_BYTES)
