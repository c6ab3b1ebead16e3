"""Readers for corpus tables, each stored as a Parquet file or directory under one base path."""

from pyspark.sql import DataFrame, SparkSession

from starstreak.filesystem import escape_glob


def read_table(spark: SparkSession, base_path: str, table_name: str) -> DataFrame:
    """Read a corpus table with all its columns.

    Args:
        spark: The Spark session.
        base_path: The corpus directory, in any location that Spark can read.
        table_name: `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality,
            toxic), `benchmark` (item_id, text) or `embeddings` (vec_id, embedding).
    """
    return spark.read.parquet(escape_glob(f"{base_path}/{table_name}.parquet"))


def read_trusted_ids(spark: SparkSession, base_path: str) -> DataFrame:
    """Read the `doc_id` values of documents labelled as high quality."""
    return read_table(spark, base_path, "labels").filter("quality = 1").select("doc_id")
