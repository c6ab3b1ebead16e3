"""Byte-level and word-level symbol sequences, and content-defined anchor selection.

An anchor is the short n-gram with the smallest hash in a window (a minimizer: Schleimer, Wilkerson
and Aiken 2003; Roberts et al. 2004). Identical windows select the same anchor at the same offset
regardless of where they occur, and adjacent windows usually share an anchor.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starstreak.llm.arrays import GOLDEN_RATIO_64, run_offsets
from starstreak.llm.texts import Texts

_BLOCK_WINDOWS = 2**15
_POSITION_MASK = np.uint64(2**24 - 1)


class ByteSymbols:
    """A batch of texts with one symbol per byte. Positions are relative to the whole batch.

    Attributes:
        firsts: The position of each text's first symbol.
        counts: The number of symbols in each text.
    """

    separator = b""

    def __init__(self, column: pa.Array):
        self.texts = Texts.of(column)
        self.firsts, self.counts = self.texts.offsets[:-1], self.texts.lengths

    def byte_spans(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert non-empty symbol ranges to byte ranges in `texts`."""
        return starts, stops

    def anchor_order(self, start: int, stop: int, anchor_length: int) -> np.ndarray:
        """Hash up to eight leading bytes of each candidate anchor starting in [start, stop)."""
        unused_bits = 8 * max(0, 8 - anchor_length)
        return self.texts.chunks()[start:stop] * (GOLDEN_RATIO_64 << unused_bits)


class WordSymbols:
    """Like `ByteSymbols`, but with one symbol per word and whitespace normalized."""

    separator = b" "

    def __init__(self, column: pa.Array):
        self.texts = Texts.of(column).single_spaced()
        self._words = self.texts.words()
        self._hashes = self._words.hashes()
        self.firsts, self.counts = self._words.offsets[:-1], self._words.counts

    def byte_spans(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert non-empty symbol ranges to byte ranges in `texts`."""
        return self._words.starts[starts], self._words.stops[stops - 1]

    def anchor_order(self, start: int, stop: int, anchor_length: int) -> np.ndarray:
        """Hash the first and last word of each candidate anchor starting in [start, stop)."""
        last = anchor_length - 1
        return (
            self._hashes[start:stop] * GOLDEN_RATIO_64
            + self._hashes[start + last : stop + last]
        )


Symbols = ByteSymbols | WordSymbols


@dataclass(frozen=True)
class Anchors:
    """Runs of consecutive windows that share an anchor. Each window is in exactly one run.

    Attributes:
        row: The row index of the text containing the run.
        first: The position of the run's first window.
        n_windows: The number of windows in the run.
        position: The position of the anchor.
        bucket: A hash of the whole anchor.
    """

    row: np.ndarray
    first: np.ndarray
    n_windows: np.ndarray
    position: np.ndarray
    bucket: np.ndarray


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the sliding minimum over `width` hashes, with its position packed in the low bits."""
    minima = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return minima


def _iter_anchor_blocks(
    symbols: Symbols, length: int, anchor_length: int
) -> Iterator[tuple]:
    width = length - anchor_length + 1
    window_stops = symbols.firsts + symbols.counts - length + 1
    for start in range(0, window_stops[-1], _BLOCK_WINDOWS):
        stop = min(start + _BLOCK_WINDOWS, window_stops[-1])
        minima = _leftmost_minima(
            symbols.anchor_order(start, stop + width - 1, anchor_length), width
        )
        runs = run_offsets(minima)
        position = start + (minima[runs[:-1]] & _POSITION_MASK).astype(np.int64)
        row = np.searchsorted(symbols.firsts, position, side="right") - 1
        first = np.maximum(start + runs[:-1], symbols.firsts[row])
        n_windows = np.minimum(start + runs[1:], window_stops[row]) - first
        is_valid = n_windows > 0
        position = position[is_valid]
        bucket = symbols.texts.span_hashes(
            *symbols.byte_spans(position, position + anchor_length)
        )
        yield row[is_valid], first[is_valid], n_windows[
            is_valid
        ], position, bucket.view(np.int64)


def find_anchors(symbols: Symbols, length: int, anchor_length: int) -> Anchors:
    """Group all windows of `length` symbols by anchor. Windows never cross text boundaries."""
    blocks = [
        np.zeros((5, 0), np.int64),
        *_iter_anchor_blocks(symbols, length, anchor_length),
    ]
    return Anchors(*np.concatenate(blocks, axis=1))
