"""Relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel 2010) of texts against a reference.

Each text is greedily factorized into the longest substrings that occur in the reference. Parsing
is vectorized across all texts.
"""

from dataclasses import dataclass

import numpy as np

from starstreak.llm.arrays import merge_spans, lengths_to_offsets, concat_ranges


@dataclass(frozen=True)
class Factors:
    """Lempel-Ziv factors in text order. A symbol missing from the reference has a factor of length 0.

    Attributes:
        start: The position of the factor in the block.
        length: The match length in symbols.
        source: The position of the match in the reference.
    """

    start: np.ndarray
    length: np.ndarray
    source: np.ndarray


class ReferenceBlock:
    """A block of integer-encoded texts: the reference texts and the texts to parse against them.

    At least one text must be flagged `in_reference`. Prefix doubling builds the suffix array of the
    reference and finds the insertion point of every other suffix. Each text ends with a unique
    sentinel, so matches never cross text boundaries.

    Attributes:
        starts: The position of each text's first symbol.
        stops: The position of each text's sentinel.
    """

    def __init__(
        self, symbols: np.ndarray, lengths: np.ndarray, in_reference: np.ndarray
    ):
        self._parsed = ~in_reference
        self.starts = lengths_to_offsets(lengths + 1)[:-1]
        self.stops = self.starts + lengths
        size = len(symbols) + len(lengths)
        rank = np.empty(size, np.int64)
        rank[self.stops] = np.arange(len(lengths))
        rank[concat_ranges(self.starts, lengths)] = symbols + len(lengths)

        # Two suffixes have the same rank in `_ranks[k]` if their first 2 ** k symbols match.
        self._ranks = []
        order = np.argsort(rank)
        while (np.diff(rank[order]) == 0).any():
            rank_pairs = (rank << 32 | np.roll(rank, -(2 ** len(self._ranks))))[order]
            self._ranks.append(rank.astype(np.int32))
            pair_order = np.argsort(rank_pairs, kind="stable")
            order = order[pair_order]
            rank = np.empty(size, np.int64)
            rank[order] = lengths_to_offsets(np.diff(rank_pairs[pair_order]) != 0)

        is_reference_suffix = np.repeat(in_reference, lengths + 1)[order]
        self._suffixes = order[is_reference_suffix]
        self._places = np.empty(size, np.int64)
        self._places[order] = np.cumsum(is_reference_suffix)

    def longest_matches(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and source of the longest reference match at each non-reference position."""
        insertion_points = self._places[positions]
        sources = self._suffixes.take(
            np.stack([insertion_points - 1, insertion_points]), mode="clip"
        )
        lengths = np.zeros_like(sources)
        for level, rank in reversed(list(enumerate(self._ranks))):
            lengths += (rank[positions + lengths] == rank[sources + lengths]) * 2**level
        return lengths.max(axis=0), np.where(lengths[0] >= lengths[1], *sources)

    def factorize(self) -> Factors:
        """Parse the non-reference texts from left to right, greedily taking the longest match."""
        factor_batches = [np.zeros((3, 0), np.int64)]
        positions = self.starts[self._parsed]
        stops = self.stops[self._parsed]
        while (active := positions < stops).any():
            positions = positions[active]
            stops = stops[active]
            lengths, sources = self.longest_matches(positions)
            factor_batches.append(np.stack([positions, lengths, sources]))
            positions = positions + np.maximum(lengths, 1)
        factors = np.concatenate(factor_batches, axis=1)
        return Factors(*factors[:, np.argsort(factors[0])])

    def repeated_windows(self, width: int) -> np.ndarray:
        """Return a mask of the positions whose `width`-symbol window is a match or a match's source.

        Windows inside a factor always match. A greedy parse can also split a matching window, but
        only once, because the next factor then extends at least to the end of the window. Windows
        that cross a factor boundary are therefore looked up if they fit within the two adjacent
        factors. If a window occurs twice in the reference, only one occurrence is guaranteed to be
        marked as a source.
        """
        factors = self.factorize()
        starts = factors.start
        stops = factors.start + factors.length
        repeated = np.zeros(len(self._places), bool)
        is_long = factors.length >= width
        for positions in (starts, factors.source):
            repeated[
                concat_ranges(positions[is_long], factors.length[is_long] - width + 1)
            ] = True

        boundary = starts[1:]
        range_starts = np.maximum(starts[:-1], boundary - width + 1)
        range_stops = np.minimum(boundary, stops[1:] - width + 1)
        is_candidate = (stops[:-1] == boundary) & (range_starts < range_stops)
        range_starts, range_stops = merge_spans(
            range_starts[is_candidate], range_stops[is_candidate]
        )
        candidates = concat_ranges(range_starts, range_stops - range_starts)
        lengths, sources = self.longest_matches(candidates)
        repeated[candidates[lengths >= width]] = repeated[sources[lengths >= width]] = (
            True
        )
        return repeated
