"""Language identification for documents, with rejection of low-confidence predictions."""

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starstreak.llm.documents import select_id_and_text
from starstreak.llm.sampling import labelled_sample
from starstreak.llm.subword_softmax import SubwordClassifier, SubwordSettings
from starstreak.llm.tasks import Columns, map_slices, slice_batches
from starstreak.llm.texts import to_python_strings

UNDETERMINED = "und"

_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class LanguageModel:
    """A trained language identification model.

    Attributes:
        languages: The supported languages, sorted.
        classifier: Predicts the probability of each language.
        min_score: The minimum probability for a prediction to be accepted.
    """

    languages: list[str]
    classifier: SubwordClassifier
    min_score: float


def find_rejection_threshold(
    scores: np.ndarray, is_correct: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold, at least 0.5, at which held-out predictions reach `precision`.

    Returns 0.5 if there are no predictions, and infinity if no threshold reaches the target.
    """
    for threshold in np.unique(np.maximum([*scores, 0.5], 0.5)):
        accepted = scores >= threshold
        if is_correct[accepted].sum() >= precision * accepted.sum():
            return float(threshold)
    return np.inf


def train_language_model(
    documents: DataFrame,
    settings: SubwordSettings = SubwordSettings(),
    precision: float = 0.95,
    max_rows: int = 8000,
    max_bytes: int = 12 * 2**20,
) -> LanguageModel:
    """Train a language identification model on a bounded sample of labelled documents.

    Every fifth text of each language is held out to calibrate the probabilities and the rejection
    threshold. Rows with a null `lang` or `doc_id`, or without text, are ignored.

    Args:
        documents: Rows with `doc_id`, `text` and `lang`.
        settings: The classifier's hyperparameters.
        precision: The target precision of accepted predictions.
        max_rows: The maximum number of documents to sample, split equally across languages.
        max_bytes: The maximum bytes of text to sample, split equally across languages.
    """
    doc_labels = documents.selectExpr("doc_id", "string(lang) AS label")
    sample = labelled_sample(documents, doc_labels, max_rows, max_bytes)
    languages, labels = np.unique(
        np.array(sample["label"].to_pylist(), str), return_inverse=True
    )
    classifier = SubwordClassifier(max(len(languages), 1), settings)
    held_out = np.zeros(len(labels), bool)
    for label in range(len(languages)):
        held_out[
            np.flatnonzero(labels == label)[
                _CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE
            ]
        ] = 1

    def iter_text_batches(mask: np.ndarray):
        return (
            batch["text"]
            for batch in slice_batches(sample.filter(mask).to_batches(), "text")
        )

    examples = chain.from_iterable(
        map(classifier.subwords, iter_text_batches(~held_out))
    )
    classifier.fit(list(examples), labels[~held_out])
    empty_logits = np.zeros((0, len(classifier.output)))
    logits = np.concatenate(
        [empty_logits, *map(classifier.logits, iter_text_batches(held_out))]
    )
    probabilities = classifier.calibrate(logits, labels[held_out])
    is_correct = probabilities.argmax(axis=1) == labels[held_out]
    min_score = find_rejection_threshold(
        probabilities.max(axis=1), is_correct, precision
    )
    return LanguageModel(languages.tolist(), classifier, min_score)


def _predict_languages(batch: pa.RecordBatch, model: LanguageModel) -> Columns:
    probabilities = model.classifier.probabilities(batch["text"])
    has_letter = np.array(
        [any(map(str.isalpha, text)) for text in to_python_strings(batch["text"])]
    )
    is_classifiable = has_letter & bool(model.languages)
    language_codes = np.array([*model.languages, UNDETERMINED], object)
    scores = np.where(is_classifiable, probabilities.max(axis=1), 0.0)
    return {
        "doc_id": batch["doc_id"],
        "lang_pred": language_codes[
            np.where(is_classifiable, probabilities.argmax(axis=1), -1)
        ],
        "score": scores,
        "accepted": scores >= model.min_score,
    }


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each document using only its full text.

    Texts that are null or contain no letters are labelled `und` with a score of 0, as are all texts
    if the model has no languages. Ties go to the first language in sort order. Other columns are
    ignored, and empty input produces empty output.

    Returns:
        One row per input row, including null and duplicate ids: `doc_id`, the most likely
        `lang_pred`, its calibrated probability as `score`, and whether it is `accepted`.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    schema = "doc_id bigint, lang_pred string, score double, accepted boolean"
    return map_slices(
        select_id_and_text(documents),
        lambda batch: _predict_languages(batch, broadcast_model.value),
        schema,
    )
