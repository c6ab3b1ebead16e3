"""Clean and tokenize raw documents for language model training in five stages.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

Each stage takes the Spark session, the previous stage's output and the input table directory. All
but the last preserve the input columns, regardless of their names. Every stage processes texts
without truncation and returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from starstreak.llm.byte_bpe import encode_and_decode, load_tokenizer
from starstreak.llm.decontamination import drop_contaminated
from starstreak.llm.line_dedup import TemplateSettings, remove_boilerplate
from starstreak.llm.minmax_dedup import NearDuplicateSettings, drop_near_duplicates
from starstreak.llm.quality import drop_low_quality
from starstreak.llm.tables import read_table, read_trusted_ids
from starstreak.scratch import pins_result, scratch_scope
from starstreak.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are repetitive or have a much lower likelihood than the trusted set.

    Null and blank texts are dropped; documents exactly at the threshold are kept. Rows that share
    an id, including duplicates, are kept or dropped together. A null language has its own threshold.
    """
    return drop_low_quality(docs, read_trusted_ids(spark, sf_dir))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and drop documents that contain only boilerplate.

    Each such line is kept in the first document that contains it, so one copy of a text with many
    near-duplicates is retained. `n_chars` is recomputed for modified texts. Null and blank texts
    pass through. Duplicate rows count once and are cleaned identically; a null id is treated as 0.
    """
    cleaned_df = remove_boilerplate(docs, TemplateSettings(keep_first=True))
    is_unchanged = size("dropped_lines") == 0
    document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(is_unchanged, col("document.n_chars")).otherwise(length)
        document = document.withField("n_chars", n_chars)
    filtered_df = cleaned_df.filter(is_unchanged | col("text").rlike(r"\S"))
    return filtered_df.select(document.alias("document")).select("document.*")


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose five-word shingle similarity is at least 0.8.

    Each cluster keeps the document with the lowest id, and only one copy of a duplicate row. Rows
    with a null id or a null or blank text are not clustered.
    """
    return drop_near_duplicates(docs, NearDuplicateSettings(threshold=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, allowing up to one edit per ten characters.

    Each row is evaluated independently, regardless of its id. Null and blank texts are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token `ids` and the SHA-256 digest of the decoded text.

    Emits one row per input row, even for null or duplicate ids. Null and empty texts have no tokens.
    """
    return encode_and_decode(docs, load_tokenizer()).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "ids",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("minhash_near_dedup", dedup_documents),
    ("benchmark_decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet.

    Intermediate tables go to the shared scratch directory; each is deleted once the next is written.
    """

    @pins_result
    def run_stages(n_stages: int) -> DataFrame:
        docs = (
            run_stages(n_stages - 1)
            if n_stages > 1
            else read_table(spark, sf_dir, "documents")
        )
        _, stage = STAGES[n_stages - 1]
        return stage(spark, docs, sf_dir)

    return run_stages(len(STAGES))


def main() -> None:
    """Run the pipeline on the tables given on the command line and write the token ids."""
    parser = argparse.ArgumentParser(description="Clean and tokenize a text corpus.")
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    with build_session() as spark, scratch_scope():
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
