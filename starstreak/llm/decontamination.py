"""Benchmark decontamination: find documents with an exact or approximate match of an item.

A match may differ from its item by up to `k` edits. If the item is split into `k + 1` segments, at
least one must match exactly, so one Aho-Corasick automaton over all segments finds every candidate.
By the same pigeonhole argument, some group of `g` adjacent segments has fewer than `g` edits
(Navarro and Baeza-Yates 1999). Each hit is therefore verified first against its group, which fits
in a machine word, and only then against the full item. Both checks use Myers' algorithm and have no
false negatives.
"""

import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import chain, islice, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, sort_array

from starstreak.llm.arrays import (
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from starstreak.llm.documents import (
    KEY_COLUMNS,
    KEY_FIELDS,
    with_document_key,
    select_key_and_text,
    with_join_hint,
)
from starstreak.llm.myers import WORD_BITS, min_edit_distance, min_edit_distances
from starstreak.llm.tasks import Columns, rebatch_by_size, map_partitions, slice_batches
from starstreak.llm.texts import to_python_strings
from starstreak.operators.batches import BatchIterator
from starstreak.scratch import checkpoint_to_parquet
from starstreak.sources.parquet import empty_dataframe

_MATCH_FIELDS = f"{KEY_FIELDS}, item_id bigint, distance int"
_HITS_AT_ONCE = 2**13
_HELD_BYTES = 2**24
# The group filter compares code points modulo this value, which can only add false positives.
_SYMBOLS = 128


@dataclass(frozen=True)
class MatchSettings:
    """Settings for approximate matching of benchmark items.

    Attributes:
        error_rate: Edits allowed per character of an item. The total per item is rounded down.
        block_chars: Characters of benchmark text that a task indexes at a time. A task buffers a
            batch of documents while iterating over all blocks. Does not affect the result.
        broadcast_bytes: Size threshold for the compressed blocks in one broadcast. Documents are
            scanned only once unless the benchmark exceeds it.
    """

    error_rate: float = 0.1
    block_chars: int = 2**20
    broadcast_bytes: int = 128 * 2**20

    def __post_init__(self):
        if not 0 <= self.error_rate <= 0.5:
            raise ValueError("the error rate must lie between 0 and 0.5")


def normalize(text: str) -> str:
    """Lowercase and trim the text, collapsing whitespace to single spaces."""
    return " ".join(text.lower().split())


def _encode_symbols(text: str) -> np.ndarray:
    return (np.frombuffer(text.encode("utf-32-le"), np.uint32) % _SYMBOLS).astype(
        np.uint8
    )


class SegmentIndex:
    """A search index over the segments of normalized, non-empty benchmark items."""

    def __init__(self, items: list[str], error_rate: float):
        self._items = items
        self._lengths = np.array([len(item) for item in items])
        self._budgets = np.floor(self._lengths * error_rate + 1e-9).astype(np.int64)
        groups, postings = [], defaultdict(list)
        for idx, (item, max_edits) in enumerate(
            zip(items, self._budgets.tolist(), strict=True)
        ):
            bounds = [
                len(item) * segment // (max_edits + 1)
                for segment in range(max_edits + 2)
            ]
            group_size = max(1, WORD_BITS // math.ceil(len(item) / (max_edits + 1)))
            for segment_ids in np.array_split(
                range(max_edits + 1), math.ceil((max_edits + 1) / group_size)
            ):
                group_bounds = bounds[segment_ids[0] : segment_ids[-1] + 2]
                for start, stop in pairwise(group_bounds):
                    postings[item[start:stop]].append(
                        (idx, stop, len(groups), stop - group_bounds[0])
                    )
                groups.append(
                    (
                        item[group_bounds[0] : group_bounds[-1]][:WORD_BITS],
                        len(segment_ids) - 1,
                    )
                )

        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for idx, segment in enumerate(postings):
            self._automaton.add_word(segment, idx)
        self._automaton.make_automaton()
        # One posting per segment occurrence: item, end offset in item, group, end offset in group.
        self._uses = np.array(list(chain.from_iterable(postings.values())))
        self._first_use = lengths_to_offsets(
            [len(entries) for entries in postings.values()]
        )

        self._group_lengths = np.array([len(group) for group, _ in groups])
        self._group_budgets = np.array([max_edits for _, max_edits in groups])
        self._masks = np.zeros((len(groups), _SYMBOLS), np.uint64)
        for masks, (group, _) in zip(self._masks, groups, strict=True):
            np.bitwise_or.at(
                masks,
                _encode_symbols(group),
                1 << np.arange(len(group), dtype=np.uint64),
            )

    def _hits(self, text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of end offsets and posting indices, one per posting of each segment hit."""
        hits = chain.from_iterable(self._automaton.iter(text))
        while len(batch := np.fromiter(islice(hits, 2 * _HITS_AT_ONCE), np.int64)):
            ends = batch[0::2] + 1
            posting_starts = self._first_use[batch[1::2]]
            n_postings = self._first_use[batch[1::2] + 1] - posting_starts
            bounds = run_offsets(lengths_to_offsets(n_postings)[:-1] // _HITS_AT_ONCE)
            for chunk in map(slice, bounds, bounds[1:]):
                yield np.repeat(ends[chunk], n_postings[chunk]), concat_ranges(
                    posting_starts[chunk], n_postings[chunk]
                )

    def _promising_hits(self, text: str) -> Iterator[np.ndarray]:
        """Yield hits that pass the group filter, as rows of item, end in text and end in item."""
        symbols = _encode_symbols(text)
        for ends, posting_ids in self._hits(text):
            item, end_in_item, group, end_in_group = self._uses[posting_ids].T
            lengths = self._group_lengths
            max_edits = self._group_budgets[group]
            starts = ends - end_in_group - max_edits
            window_size = (lengths[group] + 2 * max_edits).max()
            is_candidate = (
                min_edit_distances(
                    self._masks, lengths, group, symbols, starts, window_size
                )
                <= max_edits
            )
            yield np.stack([item, ends, end_in_item])[:, is_candidate]

    def search(self, texts: list[str]) -> dict[tuple[int, int], int]:
        """Return the minimum edit distance per (normalized text, item) pair within the budget."""
        joined = "\n".join(texts)
        offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        distances = {}
        for item, ends, end_in_item in self._promising_hits(joined):
            row = np.searchsorted(offsets, ends) - 1
            aligned_starts = ends - end_in_item
            max_edits = self._budgets[item]
            starts = np.maximum(aligned_starts - max_edits, offsets[row])
            stops = np.minimum(
                aligned_starts + self._lengths[item] + max_edits, offsets[row + 1] - 1
            )
            order = np.lexsort((item, row))
            for low, high in pairwise(run_offsets(row[order], item[order])):
                pair_hits = order[low:high]
                pair = int(row[pair_hits[0]]), int(item[pair_hits[0]])
                for start, stop in zip(
                    *merge_spans(starts[pair_hits], stops[pair_hits]), strict=True
                ):
                    best_distance = distances.get(pair, self._budgets[pair[1]] + 1)
                    if not best_distance:
                        break
                    distance = min_edit_distance(
                        self._items[pair[1]], joined[start:stop]
                    )
                    if distance < best_distance:
                        distances[pair] = distance
        return distances


def _chunk_by_size(
    items: Iterable, size_fn: Callable[..., int], size: int
) -> Iterator[list]:
    """Group items into chunks whose total size exceeds `size` by at most one item."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_fn(item)
        if chunk_size >= size:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def _match_blocks(
    texts: DataFrame, blocks: list[bytes], error_rate: float
) -> DataFrame:
    """Scan and normalize the texts once, matching them against compressed benchmark blocks."""
    blocks_bc = texts.sparkSession.sparkContext.broadcast(blocks)

    def match_partition(batches: BatchIterator) -> Iterator[Columns]:
        @lru_cache(maxsize=1)
        def build_index(block: bytes) -> tuple[tuple, SegmentIndex]:
            ids, items = zip(*pickle.loads(zstandard.decompress(block)), strict=True)
            return ids, SegmentIndex(list(items), error_rate)

        for batch in rebatch_by_size(batches, "text", _HELD_BYTES):
            chunks = list(slice_batches([batch], "text"))
            normalized = [
                list(map(normalize, to_python_strings(chunk["text"])))
                for chunk in chunks
            ]
            for ids, index in map(build_index, blocks_bc.value):
                for chunk, distances in zip(
                    chunks, map(index.search, normalized), strict=True
                ):
                    rows = pa.array([row for row, _ in distances], pa.int64())
                    yield {key: chunk[key].take(rows) for key in KEY_COLUMNS} | {
                        "item_id": [ids[item] for _, item in distances],
                        "distance": list(distances.values()),
                    }

    matches = checkpoint_to_parquet(
        map_partitions(texts, match_partition, _MATCH_FIELDS)
    )
    blocks_bc.destroy()
    return matches


def _find_matches(
    documents: DataFrame, benchmark: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Return one row per matching (document, item) pair, without shuffling document text."""
    raw_items = benchmark.selectExpr("bigint(item_id)", "string(text)").filter(
        "text IS NOT NULL"
    )
    items = (
        (item_id, normalize(text))
        for item_id, text in raw_items.distinct().toLocalIterator()
    )
    non_empty = (item for item in items if item[1])
    blocks = _chunk_by_size(non_empty, lambda item: len(item[1]), settings.block_chars)
    compressed = (zstandard.compress(pickle.dumps(block)) for block in blocks)
    partial_matches = [
        _match_blocks(select_key_and_text(documents), chunk, settings.error_rate)
        for chunk in _chunk_by_size(compressed, len, settings.broadcast_bytes)
    ]
    return reduce(
        DataFrame.union,
        partial_matches,
        empty_dataframe(documents.sparkSession, _MATCH_FIELDS),
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Find the benchmark items that each document contains, exactly or approximately.

    Documents and items are lowercased, whitespace-normalized and compared without truncation.
    There is no minimum item length, so exclude items that occur by chance, such as "yes". Null
    texts and null or blank items never match. Items are deduplicated; one with a null `item_id`
    flags matching documents but is omitted from `item_ids`. Other columns are ignored. Empty input
    produces empty output.

    Args:
        documents: Rows with `doc_id` and `text`.
        benchmark: Rows with `item_id` and `text`.
        settings: Approximate matching settings.

    Returns:
        One row per input row, including null or duplicate ids: `doc_id`, the `contaminated` flag,
        the sorted `item_ids`, and the minimum edit `distance` (null for a clean document).
    """
    item_ids = sort_array(collect_set("item_id")).alias("item_ids")
    matches = _find_matches(documents, benchmark, settings)
    matches_by_doc = matches.groupBy(*KEY_COLUMNS).agg(
        item_ids, F.min("distance").alias("distance")
    )
    doc_keys = with_document_key(documents).select(*KEY_COLUMNS, "document.doc_id")
    return doc_keys.join(matches_by_doc, KEY_COLUMNS, "left").selectExpr(
        "doc_id",
        "distance IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "distance",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Drop the documents that `find_contamination` would flag, preserving all columns."""
    contaminated_keys = with_join_hint(
        _find_matches(documents, benchmark, settings).select(*KEY_COLUMNS)
    )
    return (
        with_document_key(documents)
        .join(contaminated_keys, KEY_COLUMNS, "left_anti")
        .select("document.*")
    )
