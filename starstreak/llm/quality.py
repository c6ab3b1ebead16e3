"""Filter low-quality documents by their perplexity under a model trained on trusted text.

As in CCNet (Wenzek et al. 2020), the threshold is based on a per-language quantile. Here it is
computed over the trusted documents, so the drop rate is near zero for a clean corpus and rises with
the amount of noise. A model underestimates the perplexity of its own training data, so documents
are split into folds, and each fold is scored by a model trained on the other folds' trusted text.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    exp,
    expr,
    lit,
    log,
    pmod,
    struct,
    xxhash64,
)

from starstreak.llm.documents import with_join_hint
from starstreak.llm.kneser_ney import ModelLayout, train_trigram_model
from starstreak.llm.perplexity import SCORING_ID, compute_text_costs, with_perplexities
from starstreak.scratch import checkpoint_to_parquet, pins_result

_BINS_PER_NAT = 200


@dataclass(frozen=True)
class QualitySettings:
    """Settings for the perplexity-based quality filter.

    Attributes:
        quantile: The quantile of trusted perplexities used to derive each language's threshold.
        tolerance: The multiplier applied to that quantile to get the threshold.
        folds: The number of folds, at least two. More folds give each model more training data.
            Folds are assigned by text hash, so exact duplicates share a fold.
        pooled_weight: The weight, in documents, of the all-language quantile when it is averaged
            with a language's own. This stabilizes languages with few or no trusted texts.
        max_repetition: The maximum fraction of words that repeat the previous word. A trigram
            model can't distinguish a long run of a common word from ordinary text.
        layout: How model training and scoring are partitioned.
    """

    quantile: float = 0.98
    tolerance: float = 2.0
    folds: int = 2
    pooled_weight: int = 50
    max_repetition: float = 0.5
    layout: ModelLayout = ModelLayout()

    def __post_init__(self):
        if self.folds < 2:
            raise ValueError(
                "a text can only be held out if there are two folds or more"
            )


def _compute_log_quantiles(histogram: DataFrame, quantile: float) -> DataFrame:
    """Compute the document count `n` and the log-perplexity quantile for each `language`."""
    window = Window.partitionBy("language")
    cumulative = histogram.withColumns(
        {
            "n": F.sum("count").over(window),
            "below": F.sum("count").over(window.orderBy("step")),
        }
    )
    upper_bins = cumulative.filter(col("below") >= quantile * col("n")).groupBy(
        "language", "n"
    )
    return upper_bins.agg((F.min("step") / _BINS_PER_NAT).alias("log_quantile"))


def with_thresholds(
    scores: DataFrame, reference: DataFrame, settings: QualitySettings
) -> DataFrame:
    """Add a per-language `threshold` column, which is null if there is no reference data at all.

    Quantiles are estimated from a histogram of all reference rows, with bins 0.5% wide.

    Args:
        scores: Rows with a `lang` column. Null is treated as a separate language.
        reference: The `lang` and `perplexity` of the documents used to derive the thresholds.
        settings: The quantile, smoothing and tolerance settings.
    """
    bin_index = ceil(log("perplexity") * _BINS_PER_NAT).alias("step")
    language_key = struct("lang").alias("language")
    histogram = checkpoint_to_parquet(
        reference.filter("perplexity > 0").groupBy(language_key, bin_index).count()
    )
    pooled_bins = histogram.groupBy(lit("all").alias("language"), "step")
    pooled = _compute_log_quantiles(
        pooled_bins.agg(F.sum("count").alias("count")), settings.quantile
    ).first()
    prior = lit(pooled and pooled["log_quantile"]).cast("double")
    language_weight = col("n") / (col("n") + settings.pooled_weight)
    smoothed = prior + coalesce(
        language_weight * (col("log_quantile") - prior), lit(0.0)
    )
    quantiles = with_join_hint(_compute_log_quantiles(histogram, settings.quantile))
    joined = scores.select("*", language_key).join(quantiles, "language", "left")
    return joined.select(
        *scores.columns, (settings.tolerance * exp(smoothed)).alias("threshold")
    )


def with_verdicts(scores: DataFrame, settings: QualitySettings) -> DataFrame:
    """Add a `keep` flag based on each row's `perplexity`, `threshold` and `repetition`."""
    passes_perplexity = "n_tokens > 0 AND coalesce(perplexity <= threshold, true)"
    passes_repetition = col("repetition") <= settings.max_repetition
    return scores.withColumn("keep", expr(passes_perplexity) & passes_repetition)


@pins_result
def _score_and_classify(
    documents: DataFrame, trusted_ids: DataFrame, settings: QualitySettings
) -> DataFrame:
    """Compute the output of `classify_quality`, plus each row's scoring `id`."""
    rows = documents.selectExpr("doc_id", "string(lang) AS lang", "text", SCORING_ID)
    trusted_ids = with_join_hint(trusted_ids.select("doc_id"))

    @pins_result
    def score_fold(fold: int) -> DataFrame:
        in_fold = pmod(xxhash64("text"), lit(settings.folds)) == fold
        train_rows = rows.filter(~in_fold).join(trusted_ids, "doc_id", "left_semi")
        return compute_text_costs(
            rows.filter(in_fold), train_trigram_model(train_rows, settings.layout)
        )

    costs = reduce(DataFrame.union, map(score_fold, range(settings.folds)))
    scores = with_perplexities(rows, costs)
    scores = checkpoint_to_parquet(
        scores.select("document.*", *scores.columns[1:]).drop("text")
    )
    reference = scores.join(trusted_ids, "doc_id", "left_semi")
    return with_verdicts(with_thresholds(scores, reference, settings), settings)


def classify_quality(
    documents: DataFrame,
    trusted_ids: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> DataFrame:
    """Classify each text, without truncation, using an out-of-fold trigram model of trusted texts.

    The threshold is inclusive. Null or blank texts have no perplexity and are rejected. Without
    trusted text there is no threshold, and only blank and repetitive texts are rejected. Rows that
    share a `doc_id` are classified as one document, and rows without one by their own text.
    Other columns are ignored, and empty input produces empty output.

    Args:
        documents: Rows with `doc_id`, `text` and `lang`.
        trusted_ids: The `doc_id` of documents known to be good. Null and unknown ids are ignored.
        settings: The quality filter settings.

    Returns:
        One row per input row with `doc_id`, `lang`, `n_tokens`, `perplexity`, `repetition`, the
        language's `threshold` and the `keep` flag.
    """
    return _score_and_classify(documents, trusted_ids, settings).drop("id")


def drop_low_quality(
    documents: DataFrame,
    trusted_ids: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> DataFrame:
    """Drop the documents that `classify_quality` rejects, preserving all input columns."""
    rejected_ids = (
        _score_and_classify(documents, trusted_ids, settings)
        .filter("NOT keep")
        .select("id")
    )
    rows = documents.select(expr(SCORING_ID), struct("*").alias("document"))
    return rows.join(with_join_hint(rejected_ids), "id", "left_anti").select(
        "document.*"
    )
