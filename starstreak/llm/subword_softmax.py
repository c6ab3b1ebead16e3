"""A linear softmax over averaged hashed subword embeddings, in NumPy (Joulin et al. 2017)."""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starstreak.llm.arrays import GOLDEN_RATIO_64, segment_sums
from starstreak.llm.texts import Texts

_NOT_LETTERS = string.digits + string.punctuation
_LETTERS_ONLY = bytes.maketrans(
    (string.ascii_uppercase + _NOT_LETTERS + string.whitespace).encode(),
    (string.ascii_lowercase + " " * len(_NOT_LETTERS + string.whitespace)).encode(),
)
_BLOCK_BYTES = 2**17
# Embedding updates are scaled as if every text had this many distinct subwords.
_STEP_SUBWORDS = 64
_TEMPERATURES = np.geomspace(0.5, 8, 25)


@dataclass(frozen=True)
class SubwordSettings:
    """Model and training hyperparameters.

    Attributes:
        bucket_bits: The embedding table has `2 ** bucket_bits` hash buckets.
        dimension: The embedding dimension.
        lengths: The subword lengths in bytes, at most 8. A word boundary counts as one byte.
        epochs: The minimum number of passes over the training examples.
        min_steps: The minimum number of gradient steps. Small datasets get extra epochs to reach it.
        learning_rate: The initial learning rate, which decays linearly to zero.
        seed: The random seed for weight initialization and example shuffling.
    """

    bucket_bits: int = 17
    dimension: int = 16
    lengths: tuple[int, ...] = (2, 3, 5)
    epochs: int = 5
    min_steps: int = 20_000
    learning_rate: float = 1.0
    seed: int = 0


def _normalize_texts(column: pa.Array) -> Texts:
    """Lowercase each text, replace digits and punctuation with spaces, and prepend a space."""
    texts = Texts.of(column)
    return Texts(b" " + texts.raw.translate(_LETTERS_ONLY), texts.offsets)


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)


class SubwordClassifier:
    """A multiclass text classifier over hashed subword features.

    Attributes:
        embeddings: One row per bucket, plus a final zero padding row for positions with no subword.
        output: The output layer weights, one row per class.
        temperature: The divisor applied to the logits to calibrate the probabilities.
    """

    def __init__(self, n_classes: int, settings: SubwordSettings = SubwordSettings()):
        self.settings = settings
        self._none = 2**settings.bucket_bits
        rng = np.random.default_rng(settings.seed)
        self.embeddings = np.zeros((self._none + 1, settings.dimension), np.float32)
        self.output = 0.5 * rng.standard_normal(
            (n_classes, settings.dimension), np.float32
        )
        self.temperature = 1.0

    def _buckets(self, texts: Texts, start: int, stop: int) -> np.ndarray:
        """Return the hash bucket for each subword length and each byte offset in `[start, stop)`.

        A valid subword contains at least one letter and has spaces only as its first or last byte.
        """
        chunks = texts.chunks()[start:stop].copy()
        is_letter = texts.data[start : stop + 8] != ord(" ")
        buckets = np.empty((len(self.settings.lengths), stop - start), np.int64)
        for row, length in zip(buckets, self.settings.lengths, strict=True):
            is_valid = is_letter[: len(row)] | (
                is_letter[1 : 1 + len(row)] & (length > 1)
            )
            for offset in range(1, length - 1):
                is_valid &= is_letter[offset : offset + len(row)]
            hashes = (chunks & np.uint64(256**length - 1)) * GOLDEN_RATIO_64
            row[:] = np.where(
                is_valid, hashes >> (64 - self.settings.bucket_bits), self._none
            )
        return buckets

    def subwords(self, column: pa.Array) -> list[np.ndarray]:
        """Return the hash buckets of all subwords in each text."""
        texts = _normalize_texts(column)
        buckets_per_text = np.split(
            self._buckets(texts, 0, texts.offsets[-1]), texts.offsets[1:], axis=1
        )
        return [
            buckets[buckets != self._none].astype(np.int32)
            for buckets in buckets_per_text[:-1]
        ]

    def logits(self, column: pa.Array) -> np.ndarray:
        """Return one row of logits per full text, or zeros for a text with no subwords."""
        # Mean pooling commutes with the output layer, so pool over the narrower of the two tables.
        project_first = len(self.output) < self.settings.dimension
        table = (
            self.output @ self.embeddings.T
            if project_first
            else self.embeddings.T.copy()
        )
        texts = _normalize_texts(column)
        totals = np.zeros((len(table), len(texts)))
        counts = np.zeros(len(texts))
        for start in range(0, texts.offsets[-1], _BLOCK_BYTES):
            stop = min(start + _BLOCK_BYTES, texts.offsets[-1])
            offsets = np.clip(texts.offsets, start, stop) - start
            for buckets in self._buckets(texts, start, stop):
                totals += segment_sums(table.take(buckets, axis=1), offsets)
                counts += segment_sums(buckets != self._none, offsets, np.int32)
        means = (totals / np.maximum(counts, 1)).T
        return means if project_first else means @ self.output.T

    def probabilities(self, column: pa.Array) -> np.ndarray:
        """Return one row of calibrated class probabilities per full text."""
        return _softmax(self.logits(column) / self.temperature)

    def fit(
        self, examples: list[np.ndarray], labels: np.ndarray
    ) -> "SubwordClassifier":
        """Train with stochastic gradient descent, using all `subwords` of one text per step."""
        non_empty = np.flatnonzero([len(example) for example in examples])
        if not len(non_empty):
            return self
        settings = self.settings
        rng = np.random.default_rng(self.settings.seed)
        epochs = max(settings.epochs, math.ceil(settings.min_steps / len(non_empty)))
        order = np.concatenate([rng.permutation(non_empty) for _ in range(epochs)])
        learning_rates = np.linspace(
            settings.learning_rate, 0, len(order), dtype=np.float32
        )
        bucket_counts = map(np.unique_counts, examples)
        bags = [
            (buckets, np.float32(counts / max(counts.sum(), 1)))
            for buckets, counts in bucket_counts
        ]
        for index, learning_rate in zip(order, learning_rates, strict=True):
            buckets, weights = bags[index]
            embedded = self.embeddings.take(buckets, axis=0)
            hidden = weights @ embedded
            error = learning_rate * _softmax(self.output @ hidden)
            error[labels[index]] -= learning_rate
            embedded -= np.outer(
                weights / (_STEP_SUBWORDS * weights @ weights), error @ self.output
            )
            self.embeddings[buckets] = embedded
            self.output -= np.outer(error, hidden)
        return self

    def calibrate(self, logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Select the temperature that minimizes log loss on held-out texts (Guo et al. 2017).

        Platt's target smoothing prevents overconfidence when the sample is classified perfectly.
        Returns the calibrated probabilities for the held-out texts.
        """
        n_texts, n_classes = logits.shape
        targets = (n_texts * np.eye(n_classes)[labels] + 1) / (n_texts + n_classes)

        def log_loss(temperature: float) -> float:
            return -(targets * np.log(_softmax(logits / temperature) + 1e-300)).sum()

        self.temperature = min([1.0, *_TEMPERATURES], key=log_loss)
        return _softmax(logits / self.temperature)
