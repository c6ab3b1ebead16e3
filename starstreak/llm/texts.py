"""Batches of texts stored in a contiguous UTF-8 buffer, with word tokenization and hashing."""

import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starstreak.llm.arrays import (
    GOLDEN_RATIO_64,
    mix,
    lengths_to_offsets,
    concat_ranges,
)

SPACE = ord(" ")

_PADDING = b" " * 8
LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)
_TO_LOWER = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)


def to_python_strings(column: pa.Array) -> list[str]:
    """Decode a column to Python strings. Nulls become empty and invalid UTF-8 becomes U+FFFD."""
    raw = column.cast(pa.large_binary()).to_pylist()
    return [text.decode(errors="replace") if text else "" for text in raw]


def build_byte_string_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from concatenated bytes and the length of each value."""
    buffers = [None, pa.py_buffer(lengths_to_offsets(lengths)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)


@dataclass(frozen=True)
class Texts:
    """Concatenated texts, each followed by a space. Null text is treated as empty.

    Attributes:
        raw: The byte buffer, padded with eight spaces so that 8-byte reads stay in bounds.
        offsets: The start offset of each text, followed by the start offset of the padding.
    """

    raw: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a batch from an Arrow string or binary column."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        raw = b" ".join([*column.to_pylist(), _PADDING])
        return cls(raw, lengths_to_offsets(pc.binary_length(column).to_numpy() + 1))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def data(self) -> np.ndarray:
        """A uint8 view of the byte buffer."""
        return np.frombuffer(self.raw, np.uint8)

    @property
    def lengths(self) -> np.ndarray:
        """The number of bytes in each text."""
        return np.diff(self.offsets) - 1

    def chunks(self, byte_order: str = "<") -> np.ndarray:
        """Return a strided view with one uint64 starting at each byte offset, in `byte_order`."""
        return np.ndarray(len(self.raw) - 7, f"{byte_order}u8", self.raw, strides=(1,))

    def lower(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return Texts(self.raw.translate(_TO_LOWER), self.offsets)

    def single_spaced(self) -> "Texts":
        """Return a copy with each text trimmed and its whitespace collapsed to single spaces."""
        spans = pairwise(self.offsets.tolist())
        normalized = [b" ".join(self.raw[start:stop].split()) for start, stop in spans]
        return Texts(
            b" ".join([*normalized, _PADDING]),
            lengths_to_offsets([len(text) + 1 for text in normalized]),
        )

    def words(self) -> "Words":
        """Tokenize the texts on ASCII whitespace (space and codes 9 to 13)."""
        data = self.data
        boundaries = np.flatnonzero(
            np.diff((data != SPACE) & (data - np.uint8(9) > 4), prepend=False)
        )
        starts, stops = boundaries[0::2], boundaries[1::2]
        return Words(self, starts, stops, np.searchsorted(starts, self.offsets))

    def span_hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte span. Hashes are deterministic across processes."""
        chunks, lengths = self.chunks(), stops - starts
        hashes = chunks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes += lengths.astype(np.uint64) * GOLDEN_RATIO_64
        long_spans = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_spans] - 1) // 8
        tail_offsets = concat_ranges(1, n_tail_chunks) * 8
        tail_chunks = chunks[
            np.repeat(starts[long_spans], n_tail_chunks) + tail_offsets
        ]
        tail_chunks &= LOW_BYTE_MASKS[
            np.minimum(np.repeat(lengths[long_spans], n_tail_chunks) - tail_offsets, 8)
        ]
        tail_chunks = mix(
            tail_chunks + tail_offsets.astype(np.uint64) * GOLDEN_RATIO_64
        )
        hashes[long_spans] += np.add.reduceat(
            tail_chunks, lengths_to_offsets(n_tail_chunks)[:-1]
        )
        return mix(hashes)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts.

    Attributes:
        texts: The source texts.
        starts: The start byte offset of each word.
        stops: The end byte offset of each word (exclusive).
        offsets: The index of each text's first word, followed by the total word count.
    """

    texts: Texts
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.texts.span_hashes(self.starts, self.stops)
