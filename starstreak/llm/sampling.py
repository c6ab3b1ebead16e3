"""Size-limited stratified sampling of labelled texts, for fitting a small model in one process."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, pmod, row_number, xxhash64

from starstreak.llm.documents import KEY_COLUMNS, with_document_key, select_key_and_text
from starstreak.scratch import checkpoint_to_parquet, scratch_scope

_OVERSAMPLING_FACTOR = 2


@scratch_scope()
def labelled_sample(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Draw a stratified sample of whole texts, with equal row and byte quotas for every label.

    Sampling is hash-based, so the sample and its order don't depend on the input partitioning.
    Null labels, empty texts and texts larger than the per-label byte quota are excluded.

    Args:
        documents: Rows with `doc_id` and `text`.
        labels: Rows with `doc_id` and `label`.
        max_rows: The maximum number of texts in the sample.
        max_bytes: The maximum total size of the sampled texts, in bytes.

    Returns:
        A table with `text` and `label` columns, with rows in random order.
    """
    sizes = with_document_key(documents).selectExpr(
        *KEY_COLUMNS, "document.doc_id", "octet_length(document.text) AS n"
    )
    labelled = sizes.filter("n > 0").join(
        labels.filter("label IS NOT NULL").distinct(), "doc_id"
    )
    labelled = checkpoint_to_parquet(
        labelled.select(*KEY_COLUMNS, "n", "label").distinct()
    )
    label_counts = checkpoint_to_parquet(labelled.groupBy("label").count())
    n_labels = max(label_counts.count(), 1)
    if n_labels > max_rows:
        raise ValueError(
            f"{n_labels} labels can't be learned from a sample of {max_rows} rows"
        )
    row_quota = max_rows // n_labels
    byte_quota = max_bytes // n_labels

    uniform_hash = pmod(xxhash64(*KEY_COLUMNS), lit(2**52)) / 2**52
    label_window = Window.partitionBy("label").orderBy("draw", *KEY_COLUMNS)
    sampled_keys = (
        labelled.withColumn("draw", uniform_hash)
        .join(broadcast(label_counts), "label")
        .filter(
            f"draw * count < {_OVERSAMPLING_FACTOR * row_quota + 20} AND n <= {byte_quota}"
        )
        .withColumns(
            {
                "rank": row_number().over(label_window),
                "total": F.sum("n").over(label_window),
            }
        )
        .filter(f"rank <= {row_quota} AND total <= {byte_quota}")
    )
    texts = (
        select_key_and_text(documents)
        .join(broadcast(sampled_keys), KEY_COLUMNS)
        .select("text", "label", "draw")
    )
    return (
        texts.distinct()
        .toArrow()
        .sort_by([("draw", "ascending"), ("label", "ascending")])
    )
