"""Document toxicity scoring with per-language decision thresholds."""

from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    floor,
    min_by,
    struct,
    try_divide,
)

from starstreak.llm.documents import with_join_hint
from starstreak.llm.sampling import labelled_sample
from starstreak.llm.tasks import map_slices, slice_batches
from starstreak.llm.text_cnn import (
    ConvolutionalClassifier,
    NetworkSettings,
    hash_words_to_buckets,
)

DEFAULT_THRESHOLD = 0.5

_THRESHOLD_STEPS = 1000


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Return one label per document: 1 if any of its rows is labelled toxic, otherwise 0."""
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    return valid_labels.groupBy("doc_id").agg(expr("max(int(boolean(toxic))) AS label"))


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: NetworkSettings = NetworkSettings(),
    max_rows: int = 6000,
    max_bytes: int = 24 * 2**20,
) -> ConvolutionalClassifier:
    """Fit the classifier on a bounded sample of the labelled documents.

    Null labels, labels with no matching document and empty texts are ignored. If there are no
    labels, the model scores every text as 1/3.

    Args:
        documents: DataFrame with `doc_id` and `text` columns.
        labels: DataFrame with `doc_id` and `toxic` (0 or 1). Conflicting labels resolve to toxic.
        settings: Network architecture and training hyperparameters.
        max_rows: Maximum number of training documents. Each class is capped at half this limit.
        max_bytes: Maximum total bytes of training text. Each class is capped at half this limit.
    """
    sample = labelled_sample(
        documents, _deduplicate_labels(labels), max_rows, max_bytes
    )
    batches = slice_batches(sample.to_batches(), "text")
    examples = chain(
        *(hash_words_to_buckets(batch["text"], settings.n_buckets) for batch in batches)
    )
    return ConvolutionalClassifier(settings).fit(
        list(examples), np.array(sample["label"], int)
    )


def score_toxicity(documents: DataFrame, model: ConvolutionalClassifier) -> DataFrame:
    """Score each document using its full text as the only input. Null text is treated as empty.

    Returns:
        One row per input row, including null or duplicate IDs, with `doc_id`, `lang` and `score`
        (0 to 1). Other columns are ignored, and empty input produces empty output.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch):
        scores = broadcast_model.value.scores(batch["text"])
        return {"doc_id": batch["doc_id"], "lang": batch["lang"], "score": scores}

    texts = documents.selectExpr(
        "doc_id", "string(lang) AS lang", "string(text) AS text"
    )
    return map_slices(texts, score_batch, "doc_id bigint, lang string, score double")


def calibrate_thresholds(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Select the threshold that maximizes F1 over all labelled documents in each language.

    Thresholds are evaluated in steps of 0.001 on a histogram of the scores. Ties are broken by
    proximity to 0.5, then by the lower threshold. Rows with a null language form their own group.

    Args:
        scores: The output of `score_toxicity`.
        labels: Held-out labels that were not used for training.

    Returns:
        `lang` and `threshold` for each language that has labels of both classes.
    """
    histogram = (
        scores.join(_deduplicate_labels(labels), "doc_id")
        .groupBy("lang", floor(col("score") * _THRESHOLD_STEPS).alias("step"))
        .agg(F.sum("label").alias("toxic"), count("*").alias("n"))
    )
    grid = histogram.select("lang").distinct()
    grid = grid.selectExpr(
        "lang", f"explode(sequence(1L, {_THRESHOLD_STEPS})) AS step", "0L", "0L"
    )
    lang_window = Window.partitionBy("lang")
    cumulative_window = lang_window.orderBy(desc("step"))
    n_toxic = F.sum("toxic").over(lang_window)
    true_positives = F.sum("toxic").over(cumulative_window)
    predicted_positives = F.sum("n").over(cumulative_window)
    f1 = try_divide(2 * true_positives, predicted_positives + n_toxic)
    distance = F.abs(col("step") - DEFAULT_THRESHOLD * _THRESHOLD_STEPS)
    sort_key = struct(-col("f1"), distance, "step")
    return (
        histogram.union(grid)
        .withColumns(
            {
                "f1": f1,
                "mixed": (n_toxic > 0) & (n_toxic < F.sum("n").over(lang_window)),
            }
        )
        .filter("mixed AND step > 0")
        .groupBy("lang")
        .agg((min_by("step", sort_key) / _THRESHOLD_STEPS).alias("threshold"))
    )


def flag_toxic(scores: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add the per-language `threshold` (default 0.5) and a `toxic` flag to each document."""
    lang_thresholds = with_join_hint(
        thresholds.selectExpr("struct(lang) AS language", "threshold")
    )
    return (
        scores.selectExpr("doc_id", "lang", "score", "struct(lang) AS language")
        .join(lang_thresholds, "language", "left")
        .fillna({"threshold": DEFAULT_THRESHOLD})
        .selectExpr(
            "doc_id", "lang", "score", "threshold", "score >= threshold AS toxic"
        )
    )
