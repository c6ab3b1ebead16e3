"""A convolutional text classifier in NumPy (Kim 2014), using hashed word embeddings.

A word's embedding is the sum of several embedding table rows: two for the whole word and one per
stem (a fixed-length prefix). This mitigates hash collisions and lets inflected forms share weights.
Convolutions of several widths are applied to the embeddings, followed by global max pooling and a
logistic output unit.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starstreak.llm.arrays import mix
from starstreak.llm.texts import LOW_BYTE_MASKS, Texts

_STEM_BYTES = (4, 5, 6, 7)
_BLOCK_WORDS = 4096
_PSEUDO_COUNT = 0.3
_PLAIN_WORDS = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)


@dataclass(frozen=True)
class NetworkSettings:
    """Network architecture and training hyperparameters.

    Attributes:
        n_buckets: The number of hash buckets (rows) in the embedding table.
        dimension: The embedding dimension.
        widths: The filter widths, in words.
        n_filters: The number of filters of each width.
        epochs: The minimum number of training epochs.
        min_steps: The minimum number of gradient steps. Small datasets run extra epochs to meet it.
        learning_rate: The initial learning rate, which decays linearly to zero.
        seed: The random seed for weight initialization and example shuffling.
    """

    n_buckets: int = 2**18
    dimension: int = 12
    widths: tuple[int, ...] = (1, 2, 3)
    n_filters: int = 8
    epochs: int = 3
    min_steps: int = 4000
    learning_rate: float = 0.03
    seed: int = 0


def hash_words_to_buckets(column: pa.Array, n_buckets: int) -> list[np.ndarray]:
    """Return a matrix of embedding table indices for each text, with one column per word."""
    texts = Texts.of(column)
    words = Texts(texts.raw.translate(_PLAIN_WORDS), texts.offsets).words()
    word_hashes = words.hashes()
    lengths = words.stops - words.starts
    prefixes = words.texts.chunks()[words.starts]
    stem_hashes = (
        mix((prefixes & LOW_BYTE_MASKS[np.minimum(lengths, n)]) + (n << 56))
        for n in _STEM_BYTES
    )
    buckets = (
        np.stack([word_hashes, word_hashes >> 32, *stem_hashes]).astype(np.uint32)
        % n_buckets
    )
    return np.split(buckets.view(np.int32), words.offsets[1:], axis=1)[:-1]


def _sigmoid(logit: float) -> float:
    return 0.5 + 0.5 * math.tanh(logit / 2)


class ConvolutionalClassifier:
    """A binary text classifier. An untrained model scores every text at about 0.5."""

    def __init__(self, settings: NetworkSettings = NetworkSettings()):
        self.settings = settings
        rng = np.random.default_rng(settings.seed)
        widths = np.repeat(settings.widths, settings.n_filters)
        self._span = max(settings.widths)
        # All filters are padded to the maximum width. The mask keeps the padding weights at zero.
        self._mask = np.arange(self._span).repeat(settings.dimension) < widths[:, None]
        shape = settings.n_buckets, settings.dimension
        self.embeddings = 0.02 * rng.standard_normal(shape, np.float32)
        self.filters = (
            0.2 * rng.standard_normal(self._mask.shape, np.float32) * self._mask
        )
        self.offsets = np.zeros(len(widths), np.float32)
        self.weights = 0.1 * rng.standard_normal(len(widths), np.float32)
        self.bias = 0.0

    def _windows(self, buckets: np.ndarray, start: int) -> np.ndarray:
        """Return the concatenated embeddings of each sliding window in the block at `start`."""
        n_positions = min(_BLOCK_WORDS, buckets.shape[1] - start)
        block_buckets = buckets[:, start : start + n_positions + self._span - 1]
        embedded = np.zeros(
            (n_positions + self._span - 1, self.settings.dimension), np.float32
        )
        self.embeddings.take(block_buckets, axis=0).sum(
            axis=0, out=embedded[: block_buckets.shape[1]]
        )
        return np.concatenate(
            [embedded[i : i + n_positions] for i in range(self._span)], axis=1
        )

    def _pool(self, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's maximum ReLU activation over the whole text, and its position."""
        pooled = np.zeros_like(self.offsets)
        positions = np.zeros(len(self.offsets), np.int64)
        for start in range(0, buckets.shape[1], _BLOCK_WORDS):
            feature_maps = self.filters @ self._windows(buckets, start).T
            max_indices = feature_maps.argmax(axis=1)
            max_values = (
                feature_maps[np.arange(len(max_indices)), max_indices] + self.offsets
            )
            positions = np.where(max_values > pooled, start + max_indices, positions)
            pooled = np.maximum(pooled, max_values)
        return pooled, positions

    def score(self, buckets: np.ndarray) -> float:
        """Return the probability of class 1 for one text encoded by `hash_words_to_buckets`."""
        return _sigmoid(float(self._pool(buckets)[0] @ self.weights) + self.bias)

    def scores(self, column: pa.Array) -> list[float]:
        """Return the probability of class 1 for each text."""
        return [
            self.score(buckets)
            for buckets in hash_words_to_buckets(column, self.settings.n_buckets)
        ]

    def step(self, buckets: np.ndarray, label: float, rate: float) -> None:
        """Run one gradient descent step on the log loss of a single example."""
        pooled, positions = self._pool(buckets)
        error = rate * (_sigmoid(float(pooled @ self.weights) + self.bias) - label)
        active = np.flatnonzero(pooled)
        pooled_grad = np.float32(error) * self.weights[active]

        word_indices = positions[active, None] + np.arange(self._span)
        in_bounds = (word_indices < buckets.shape[1])[:, :, None]
        rows = buckets.take(word_indices, axis=1, mode="clip")
        inputs = self.embeddings[rows].sum(axis=0) * in_bounds
        input_grad = (pooled_grad[:, None] * self.filters[active]).reshape(
            inputs.shape
        ) * in_bounds
        np.subtract.at(self.embeddings, rows, input_grad[None])
        mask = self._mask[active]
        self.filters[active] -= pooled_grad[:, None] * inputs.reshape(mask.shape) * mask
        self.offsets[active] -= pooled_grad
        self.weights -= np.float32(error) * pooled
        self.bias -= error

    def _seed_embeddings(
        self, examples: Sequence[np.ndarray], labels: np.ndarray
    ) -> None:
        """Initialize the first embedding dimension from each bucket's class log-count ratio.

        Max pooling only backpropagates to the words it selects, so with random initialization the
        few informative words in a long text are learned slowly (cf. Wang and Manning 2012). Class 1
        counts are discounted by one, since a word seen in only one text does not generalize.
        """
        counts = np.zeros((2, self.settings.n_buckets), np.float32)
        for buckets, label in zip(examples, labels, strict=True):
            counts[label, buckets.ravel()] += 1
        expected = counts[0] * (counts[1].sum() + 1) / (counts[0].sum() + 1)
        ratio = (np.maximum(counts[1] - 1, 0) + _PSEUDO_COUNT) / (
            expected + _PSEUDO_COUNT
        )
        self.embeddings[:, 0] = np.log(np.maximum(ratio, 1)) / len(examples[0])

    def fit(
        self, examples: Sequence[np.ndarray], labels: np.ndarray
    ) -> "ConvolutionalClassifier":
        """Train all weights with SGD on `hash_words_to_buckets` output and 0/1 labels.

        If fewer than two classes are present, the model always predicts the smoothed class 1 prior.
        """
        self.bias = math.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1))
        if len(set(labels)) < 2:
            self.weights[:] = 0
            return self
        self._seed_embeddings(examples, labels)
        rng = np.random.default_rng(self.settings.seed)
        epochs = max(
            self.settings.epochs, math.ceil(self.settings.min_steps / len(labels))
        )
        order = np.concatenate([rng.permutation(len(labels)) for _ in range(epochs)])
        for index, rate in zip(
            order, np.linspace(self.settings.learning_rate, 0, len(order))
        ):
            self.step(examples[index], labels[index], rate)
        return self
