"""Count transducers: acyclic automata that map a sequence of words to its count.

Construction from sorted n-grams follows Daciuk et al. 2000: each n-gram adds only the arcs after
its common prefix with the previous n-gram, and equivalent states are merged.
Each step processes a whole trie level at once so that it can be vectorized with NumPy.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starstreak.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    mix,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    segment_sums,
)
from starstreak.llm.planes import pack_columns, unpack_columns
from starstreak.llm.texts import build_byte_string_array

# Padding label for positions past the end of an n-gram. It sorts before every symbol.
NO_LABEL = -1

_LABEL_BITS = 32


def dictionary_encode_sorted(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted distinct byte strings and each element's index into them."""
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.arange(len(order))
    return encoded.dictionary.take(order), ranks[encoded.indices.to_numpy()]


@dataclass(frozen=True)
class Ngrams:
    """Dictionary-encoded symbol sequences and their counts.

    Attributes:
        symbols: The byte strings that labels index into, in ascending order.
        labels: One column per n-gram and one row per position, padded with `NO_LABEL`.
        counts: The count of each n-gram.
    """

    symbols: pa.Array
    labels: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, sequences: pa.ListArray, counts: np.ndarray) -> "Ngrams":
        """Build n-grams from lists of byte strings."""
        symbols, symbol_ids = dictionary_encode_sorted(sequences.flatten())
        lengths = sequences.value_lengths().to_numpy()
        labels = np.full((lengths.max(initial=0), len(sequences)), NO_LABEL, np.int32)
        labels[concat_ranges(0, lengths), parent_indices(lengths)] = symbol_ids
        return cls(symbols, labels, counts)

    def __len__(self) -> int:
        return len(self.counts)

    def __getitem__(self, index: slice | np.ndarray) -> "Ngrams":
        return Ngrams(self.symbols, self.labels[:, index], self.counts[index])

    @property
    def lengths(self) -> np.ndarray:
        """The number of symbols in each n-gram."""
        return (self.labels != NO_LABEL).sum(axis=0)

    def spelled(self) -> pa.ListArray:
        """Decode the n-grams to lists of byte strings; the inverse of `of`."""
        labels = self.labels.T
        return to_list_array(
            lengths_to_offsets(self.lengths),
            self.symbols.take(labels[labels != NO_LABEL]),
        )

    def sorted(self) -> "Ngrams":
        """Return the n-grams in lexicographic order."""
        keys = np.zeros(len(self), np.int64)
        bits = len(self.symbols).bit_length()
        for labels in self.labels:
            if int(keys.max(initial=0)).bit_length() + bits > 63:
                keys = np.unique_inverse(keys).inverse_indices
            keys = keys << bits | labels + 1
        order = np.argsort(keys)
        return Ngrams(self.symbols, self.labels.take(order, axis=1), self.counts[order])

    def split(self, starts: Sequence[list[bytes]]) -> list["Ngrams"]:
        """Range-partition sorted n-grams, using `starts` as the ascending lower bounds."""

        def decode_ngram(index: int) -> list[bytes]:
            labels = self.labels[:, index].tolist()
            return [
                self.symbols[label].as_py() for label in labels if label != NO_LABEL
            ]

        boundaries = [
            bisect_left(range(len(self)), start, key=decode_ngram) for start in starts
        ]
        return [self[low:high] for low, high in pairwise([*boundaries, len(self)])]


class _TrieLevel(NamedTuple):
    """Sorted prefixes of one length, each with its parent index, last label and weight."""

    parents: np.ndarray
    labels: np.ndarray
    weights: np.ndarray


def _find_equivalent_states(
    weights: np.ndarray, n_arcs: np.ndarray, arcs: np.ndarray
) -> np.ndarray:
    """Map each state to the first with the same weight and arcs, checking for hash collisions."""
    arc_offsets = lengths_to_offsets(n_arcs)
    state_ids = np.arange(len(weights))
    hashes = segment_sums(
        mix(arcs.view(np.uint64) + GOLDEN_RATIO_64), arc_offsets
    ) + weights.view(np.uint64)
    unique_hashes, hash_groups = np.unique_inverse(hashes)
    canonical = np.full(len(unique_hashes), len(state_ids))
    np.minimum.at(canonical, hash_groups, state_ids)
    canonical = canonical[hash_groups]
    canonical = np.where(
        (weights == weights[canonical]) & (n_arcs == n_arcs[canonical]),
        canonical,
        state_ids,
    )
    collisions = parent_indices(n_arcs)[
        arcs != arcs[concat_ranges(arc_offsets[canonical], n_arcs)]
    ]
    canonical[collisions] = collisions
    return canonical


@dataclass(frozen=True)
class CountTransducer:
    """A deterministic acyclic automaton with a weight on each state. The start state is 0.

    Attributes:
        symbols: The byte strings that labels index into, in ascending order.
        weights: For each state, the count of the phrases that lead to it.
        n_arcs: The number of outgoing arcs of each state.
        labels: The label of each arc, grouped by source state and ascending within a state.
        targets: The target state of each arc. States are numbered in order of first appearance.
    """

    symbols: pa.Array
    weights: np.ndarray
    n_arcs: np.ndarray
    labels: np.ndarray
    targets: np.ndarray

    @classmethod
    def _register(
        cls, symbols: pa.Array, levels: list[_TrieLevel]
    ) -> "CountTransducer":
        """Build a transducer from a trie bottom-up, merging equivalent states at each depth."""
        empty = np.zeros(0, np.int64)
        zero = np.zeros(1, np.int64)
        child_level = _TrieLevel(empty, empty, empty)
        child_states = empty
        layers = []
        for level in reversed([_TrieLevel(zero, zero, zero), *levels]):
            n_arcs = np.bincount(child_level.parents, minlength=len(level.weights))
            canonical = _find_equivalent_states(
                level.weights, n_arcs, child_states << _LABEL_BITS | child_level.labels
            )
            is_new = canonical == np.arange(len(canonical))
            arc_mask = is_new[child_level.parents]
            layer = (
                level.weights[is_new],
                n_arcs[is_new],
                child_level.labels[arc_mask],
                child_states[arc_mask],
            )
            layers.append(layer)
            child_level = level
            child_states = (np.cumsum(is_new) - 1)[canonical]

        weights, n_arcs, labels, targets = zip(*reversed(layers), strict=True)
        targets = list(
            map(np.add, targets, np.cumsum([len(layer) for layer in weights]))
        )
        weights, n_arcs, labels, targets = map(
            np.concatenate, (weights, n_arcs, labels, targets)
        )
        is_used = np.zeros(len(symbols), bool)
        is_used[labels] = True
        return cls(
            symbols.filter(is_used),
            weights,
            n_arcs,
            (np.cumsum(is_used) - 1)[labels],
            targets,
        )

    @classmethod
    def from_sorted(
        cls, ngrams: Ngrams, with_prefixes: bool = True
    ) -> "CountTransducer":
        """Build a transducer from sorted n-grams, summing the counts of duplicates.

        If `with_prefixes` is true, an n-gram also counts towards each of its prefixes, as in text.
        """
        prefix_changed = np.arange(len(ngrams)) == 0
        prefix_ids = np.zeros(len(ngrams), np.int64)
        lengths = None if with_prefixes else ngrams.lengths
        levels = []
        for length, labels in enumerate(ngrams.labels, start=1):
            prefix_changed[1:] |= labels[1:] != labels[:-1]
            adds_arc = prefix_changed & (labels != NO_LABEL)
            group_starts = np.flatnonzero(adds_arc)
            counts = ngrams.counts * (
                labels != NO_LABEL if with_prefixes else lengths == length
            )
            weights = np.diff(
                lengths_to_offsets(counts)[np.append(group_starts, len(ngrams))]
            )
            levels.append(
                _TrieLevel(prefix_ids[group_starts], labels[group_starts], weights)
            )
            prefix_ids = np.cumsum(adds_arc) - 1
        return cls._register(ngrams.symbols, levels)

    @classmethod
    def union(
        cls, parts: Sequence["CountTransducer"], min_count: int = 0
    ) -> "CountTransducer":
        """Merge transducers by traversing them together level by level and summing their counts.

        Phrases with a total below `min_count` are pruned without visiting their continuations.
        The first and last phrase of each length are always retained: if the parts cover a range
        of sorted n-grams, only these can have further occurrences outside it.
        """
        symbols, symbol_ids = dictionary_encode_sorted(
            pa.concat_arrays([part.symbols for part in parts])
        )
        symbol_offsets = lengths_to_offsets([len(part.symbols) for part in parts])
        states = lengths_to_offsets([len(part.weights) for part in parts])[:-1]
        combined = cls(
            symbols,
            np.concatenate([part.weights for part in parts]),
            np.concatenate([part.n_arcs for part in parts]),
            np.concatenate(
                [
                    symbol_ids[part.labels + offset]
                    for part, offset in zip(parts, symbol_offsets)
                ]
            ),
            np.concatenate(
                [part.targets + offset for part, offset in zip(parts, states.tolist())]
            ),
        )
        prefix_ids, levels = np.zeros_like(states), []
        while len(states):
            sources, arcs = combined._leaving(states)
            arc_keys = prefix_ids[sources] << _LABEL_BITS | combined.labels[arcs]
            arc_keys, group_ids = np.unique(arc_keys, return_inverse=True)
            weights = np.zeros(len(arc_keys), np.int64)
            np.add.at(weights, group_ids, combined.weights[combined.targets[arcs]])
            keep_mask = weights >= min_count
            keep_mask[:1] = keep_mask[-1:] = True
            levels.append(
                _TrieLevel(
                    *np.divmod(arc_keys[keep_mask], 2**_LABEL_BITS), weights[keep_mask]
                )
            )
            states = combined.targets[arcs[keep_mask[group_ids]]]
            prefix_ids = (np.cumsum(keep_mask) - 1)[group_ids[keep_mask[group_ids]]]
        return cls._register(symbols, levels)

    def compose(self, counts: "CountTransducer", skip_positions: range) -> np.ndarray:
        """Look up each phrase in `counts` by composition, omitting the labels at `skip_positions`.

        Each composed state pairs a state of this automaton with one of `counts`, which does not
        advance at skipped positions. Returns the weight reached in `counts` for each of `phrases`:
        the count of the phrase without those positions, or 0 if it is not found.
        """
        label_map = (
            pc.index_in(self.symbols, counts.symbols)
            .fill_null(len(counts.symbols))
            .to_numpy()
        )
        arc_keys = np.append(
            parent_indices(counts.n_arcs) << _LABEL_BITS | counts.labels, 2**63 - 1
        )
        sink_state = len(counts.weights)
        targets = np.append(counts.targets, sink_state)
        weights = np.append(counts.weights, 0)
        lookup_states = np.zeros(1, np.int64)
        phrase_counts = [weights[:0]]
        for position, (parents, arcs) in enumerate(self._walk()):
            lookup_states = lookup_states[parents]
            if position not in skip_positions:
                lookup_keys = (
                    lookup_states << _LABEL_BITS | label_map[self.labels[arcs]]
                )
                indices = np.searchsorted(arc_keys, lookup_keys)
                lookup_states = np.where(
                    arc_keys[indices] == lookup_keys, targets[indices], sink_state
                )
            phrase_counts.append(
                weights[lookup_states[self.weights[self.targets[arcs]] > 0]]
            )
        return np.concatenate(phrase_counts)

    @cached_property
    def _first_arcs(self) -> np.ndarray:
        return lengths_to_offsets(self.n_arcs)

    def _leaving(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the outgoing arcs as (source indices into `states`, arc indices)."""
        return parent_indices(self.n_arcs[states]), concat_ranges(
            self._first_arcs[states], self.n_arcs[states]
        )

    def _walk(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Traverse breadth-first, yielding the parent indices and last arcs of each level."""
        parents, arcs = self._leaving(np.zeros(1, np.int64))
        while len(arcs):
            yield parents, arcs
            parents, arcs = self._leaving(self.targets[arcs])

    def _unfold(self, weights: np.ndarray) -> Ngrams:
        """Enumerate the phrases that end in a state whose entry in `weights` is positive."""
        paths = np.zeros((0, 1), np.int32)
        phrase_labels = np.zeros((0, 0), np.int32)
        counts = weights[:0]
        for parents, arcs in self._walk():
            paths = np.vstack([paths[:, parents], self.labels[arcs]], dtype=np.int32)
            path_weights = weights[self.targets[arcs]]
            phrase_labels = np.pad(
                phrase_labels, [(0, 1), (0, 0)], constant_values=NO_LABEL
            )
            phrase_labels = np.hstack([phrase_labels, paths[:, path_weights > 0]])
            counts = np.append(counts, path_weights[path_weights > 0])
        return Ngrams(self.symbols, phrase_labels, counts)

    def phrases(self) -> Ngrams:
        """Return all phrases with a positive count, sorted by length, then lexicographically."""
        return self._unfold(self.weights)

    def ngrams(self) -> Ngrams:
        """Recover the input n-grams; the inverse of `from_sorted` with `with_prefixes=True`."""
        return self._unfold(
            self.weights - segment_sums(self.weights[self.targets], self._first_arcs)
        )

    def to_bytes(self) -> bytes:
        """Serialize to compressed bytes. The target of the first arc to each state is implicit."""
        is_first = np.diff(np.maximum.accumulate(self.targets), prepend=0) > 0
        lengths = pc.binary_length(self.symbols).to_numpy()
        symbol_bytes = np.frombuffer(
            self.symbols.buffers()[2] or b"", np.uint8, lengths.sum()
        )
        targets = np.where(is_first, 0, self.targets)
        return pack_columns(
            [symbol_bytes, lengths, self.weights, self.n_arcs, self.labels, targets]
        )

    @classmethod
    def from_bytes(cls, packed: bytes) -> "CountTransducer":
        """Deserialize a transducer written by `to_bytes`."""
        symbol_bytes, lengths, weights, n_arcs, labels, targets = unpack_columns(packed)
        targets = np.where(targets == 0, np.cumsum(targets == 0), targets)
        symbols = build_byte_string_array(symbol_bytes.astype(np.uint8), lengths)
        return cls(symbols, weights, *map(np.int32, (n_arcs, labels, targets)))
