"""Find all repeated windows in a corpus without shuffling every window.

The windows that share an anchor form a *passage*. Identical windows have identical anchors, so
passages are partitioned into blocks by anchor, and each block is searched independently. Three
optimizations reduce the number and size of the blocks without missing any repeats:

1. Passages whose anchor is unique in the corpus are never extracted.
2. Passages are deduplicated and counted before the shuffle, so only one copy is searched.
3. Skewed buckets, where too many distinct passages share an anchor, are searched recursively with
   longer anchors. At the last level the anchor is the whole window, so no skew can remain.

The caller supplies the block search algorithm: see `suffix_dedup`.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, struct

from starstreak.llm.arrays import (
    compute_digests,
    flatten_list_array,
    to_list_array,
    merge_spans,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from starstreak.llm.documents import (
    KEY_COLUMNS,
    KEY_FIELDS,
    with_document_key,
    select_key_and_text,
    with_join_hint,
)
from starstreak.llm.symbols import Symbols, find_anchors
from starstreak.llm.tasks import (
    Columns,
    map_partitions,
    map_slices,
    slice_batches,
    align_batches_to_groups,
)
from starstreak.operators.batches import BatchIterator
from starstreak.scratch import checkpoint_to_parquet, pins_result


@dataclass(frozen=True)
class PassageBlock:
    """A group of distinct passages that can be searched for repeated windows independently.

    Attributes:
        text: The text of each passage.
        n_windows: The number of windows in each passage.
        anchor: The index of each passage's anchor within the block.
        lead: The offset of the anchor within its passage, in symbols.
    """

    text: pa.Array
    n_windows: np.ndarray
    anchor: np.ndarray
    lead: np.ndarray


@dataclass(frozen=True)
class RepeatSearch:
    """Configuration for a repeated-window search.

    Attributes:
        symbols: The tokenization to use: bytes or words.
        length: The number of symbols in a window.
        search_block: Takes a block and `length`, and returns a mask over all windows, in passage
            order, marking those that occur more than once in the block.
        max_bucket: The maximum number of distinct passages per anchor to search together. Affects
            only how the work is partitioned, never the result.
    """

    symbols: type[Symbols]
    length: int
    search_block: Callable[[PassageBlock, int], np.ndarray]
    max_bucket: int

    def __post_init__(self):
        if self.length < 1:
            raise ValueError("a window must hold at least one symbol")

    @property
    def anchor_lengths(self) -> list[int]:
        """The anchor length at each recursion level."""
        return sorted(
            {max(1, self.length // 4), self.length - self.length // 8, self.length}
        )


def _take_keys(batch: pa.RecordBatch, rows: np.ndarray) -> dict[str, np.ndarray]:
    return {key: batch[key].to_numpy()[rows] for key in KEY_COLUMNS}


def _find_unique_anchors(
    texts: DataFrame, search: RepeatSearch, anchor_length: int
) -> DataFrame:
    """Return, for each text, the positions of the anchors that occur only once in the corpus."""

    def extract_anchors(batch: pa.RecordBatch) -> Columns:
        symbols = search.symbols(batch["text"])
        anchors = find_anchors(symbols, search.length, anchor_length)
        position = anchors.position - symbols.firsts[anchors.row]
        return _take_keys(batch, anchors.row) | {
            "position": position,
            "bucket": anchors.bucket,
        }

    anchors = map_slices(
        texts, extract_anchors, f"{KEY_FIELDS}, position int, bucket bigint"
    )
    location_aggs = [F.min(name).alias(name) for name in (*KEY_COLUMNS, "position")]
    unique_anchors = (
        anchors.groupBy("bucket")
        .agg(count("*").alias("n"), *location_aggs)
        .filter("n = 1")
    )
    return (
        unique_anchors.repartition(*KEY_COLUMNS)
        .groupBy(*KEY_COLUMNS)
        .agg(collect_list("position").alias("lone"))
    )


def _extract_shared_passages(
    texts: DataFrame, search: RepeatSearch, anchor_length: int
) -> DataFrame:
    """Extract the passages with non-unique anchors, keyed by digest.

    Adjacent identical passages, as in periodic text, are run-length encoded into a single row.
    """

    def extract_passages(batch: pa.RecordBatch) -> Columns:
        symbols = search.symbols(batch["text"])
        anchors = find_anchors(symbols, search.length, anchor_length)
        unique_positions, n_unique = flatten_list_array(batch["lone"])
        unique_positions = unique_positions + np.repeat(symbols.firsts, n_unique)
        shared = np.flatnonzero(
            ~np.isin(anchors.position, unique_positions, kind="table")
        )
        starts = anchors.first[shared]
        spans = symbols.byte_spans(
            starts, starts + anchors.n_windows[shared] + search.length - 1
        )
        raw = symbols.texts.raw
        passage_texts = (
            raw[start:stop] for start, stop in np.transpose(spans).tolist()
        )
        # The cumulative count of skipped windows is constant only across contiguous passages.
        n_skipped = starts - lengths_to_offsets(anchors.n_windows[shared])[:-1]
        group_keys = zip(anchors.row[shared].tolist(), n_skipped.tolist(), strict=True)
        passages, run_lengths = [], []
        for (_, passage), run in groupby(zip(group_keys, passage_texts, strict=True)):
            passages.append(passage)
            run_lengths.append(sum(1 for _ in run))
        run_starts = shared[lengths_to_offsets(run_lengths)[:-1]]
        source_keys = _take_keys(batch, anchors.row[run_starts])
        return compute_digests(passages) | {
            "source_a": source_keys["key_a"],
            "source_b": source_keys["key_b"],
            "start": anchors.first[run_starts]
            - symbols.firsts[anchors.row[run_starts]],
            "in_a_row": run_lengths,
            "bucket": anchors.bucket[run_starts],
            "lead": anchors.position[run_starts] - anchors.first[run_starts],
            "n_windows": anchors.n_windows[run_starts],
            "text": passages,
        }

    annotated_texts = texts.join(
        _find_unique_anchors(texts, search, anchor_length), KEY_COLUMNS, "left"
    )
    schema = f"""{KEY_FIELDS}, source_a bigint, source_b bigint, start int, in_a_row int,
        bucket bigint, lead int, n_windows int, text binary"""
    return map_slices(annotated_texts, extract_passages, schema)


def _search_blocks(passages: DataFrame, search: RepeatSearch) -> DataFrame:
    """Find the runs of windows shared between distinct passages."""

    def search_partition(batches: BatchIterator) -> Iterator[Columns]:
        for batch in align_batches_to_groups(
            slice_batches(batches, "text"), ["bucket"]
        ):
            bucket_sizes = np.diff(run_offsets(batch["bucket"].to_numpy()))
            batch = batch.filter(np.repeat(bucket_sizes > 1, bucket_sizes))
            if not len(batch):
                continue
            n_windows = batch["n_windows"].to_numpy()
            lead = batch["lead"].to_numpy()
            block = PassageBlock(
                batch["text"],
                n_windows,
                parent_indices(bucket_sizes[bucket_sizes > 1]),
                lead,
            )
            repeated = search.search_block(block, search.length)
            rows = parent_indices(n_windows)
            offsets = run_offsets(rows, repeated)
            is_repeat = repeated[offsets[:-1]]
            run_starts = offsets[:-1][is_repeat]
            run_columns = {
                "first": concat_ranges(0, n_windows)[run_starts],
                "count": np.diff(offsets)[is_repeat],
            }
            yield _take_keys(batch, rows[run_starts]) | run_columns

    partitioned = (
        passages.drop("copies").repartition("bucket").sortWithinPartitions("bucket")
    )
    return map_partitions(
        partitioned, search_partition, f"{KEY_FIELDS}, first int, count int"
    )


@pins_result
def _find_repeated_windows(
    texts: DataFrame, search: RepeatSearch, level: int = 0
) -> DataFrame:
    """Return possibly overlapping runs of repeated windows as text key, `first` and `count`."""
    anchor_length = search.anchor_lengths[level]
    occurrences = checkpoint_to_parquet(
        _extract_shared_passages(texts, search, anchor_length)
    )
    passages = checkpoint_to_parquet(
        occurrences.groupBy(*KEY_COLUMNS, "bucket", "lead", "n_windows", "text").agg(
            F.sum("in_a_row").alias("copies")
        )
    )
    repeats = passages.filter("copies > 1").selectExpr(
        *KEY_COLUMNS, "0 AS first", "n_windows AS count"
    )
    if anchor_length < search.length:
        bucket_sizes = passages.groupBy("bucket").count()
        skewed_buckets = checkpoint_to_parquet(
            bucket_sizes.filter(col("count") > search.max_bucket).select("bucket")
        )
        if not skewed_buckets.isEmpty():
            skewed_buckets = with_join_hint(skewed_buckets)
            skewed_passages = passages.join(
                skewed_buckets, "bucket", "left_semi"
            ).select(*KEY_COLUMNS, "text")
            repeats = repeats.union(
                _find_repeated_windows(skewed_passages, search, level + 1)
            )
            passages = passages.join(skewed_buckets, "bucket", "left_anti")
    repeats = repeats.union(_search_blocks(passages, search))
    return occurrences.join(repeats, KEY_COLUMNS).selectExpr(
        "source_a AS key_a",
        "source_b AS key_b",
        "start + first AS first",
        "count + (in_a_row - 1) * n_windows AS count",
    )


def _remove_spans(batch: pa.RecordBatch, symbols: Symbols, length: int) -> Columns:
    """Merge each text's repeated windows into spans and remove those spans from the text."""
    (run_starts, n_runs), (run_lengths, _) = flatten_list_array(
        batch["first"]
    ), flatten_list_array(batch["count"])
    # Pad each text by one position so that spans from adjacent texts are not merged.
    text_offsets = lengths_to_offsets(symbols.counts + 1)
    run_starts = run_starts + np.repeat(text_offsets[:-1], n_runs)
    starts, stops = merge_spans(run_starts, run_starts + run_lengths + length - 1)
    span_offsets = np.searchsorted(starts, text_offsets)
    shift = np.repeat(text_offsets[:-1], np.diff(span_offsets))
    starts, stops = starts - shift, stops - shift

    gap_rows = parent_indices(np.diff(span_offsets) + 1)
    gap_starts = np.insert(stops, span_offsets[:-1], 0) + symbols.firsts[gap_rows]
    gap_stops = (
        np.insert(starts, span_offsets[1:], symbols.counts) + symbols.firsts[gap_rows]
    )
    non_empty = gap_stops > gap_starts
    gaps = np.transpose(
        symbols.byte_spans(gap_starts[non_empty], gap_stops[non_empty])
    ).tolist()
    fragments = [symbols.texts.raw[start:stop] for start, stop in gaps]
    fragment_offsets = np.searchsorted(
        gap_rows[non_empty], np.arange(len(batch) + 1)
    ).tolist()
    return {
        "doc_id": batch["doc_id"],
        "n_symbols": symbols.counts,
        "n_removed": segment_sums(stops - starts, span_offsets),
        "spans": to_list_array(
            span_offsets, pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
        ),
        "kept": [
            symbols.separator.join(fragments[low:high])
            for low, high in pairwise(fragment_offsets)
        ],
    }


def remove_windows(
    documents: DataFrame, windows: DataFrame, symbols: type[Symbols], length: int
) -> DataFrame:
    """Remove the given runs of `length`-symbol windows from the documents.

    Each row of `windows` holds a text key, the position of the `first` window and a window `count`.

    Returns:
        One row per input row: `doc_id`, `n_symbols`, `n_removed`, the maximal removed `spans` as
        half-open symbol ranges, and the remaining bytes in `kept`.
    """
    windows = windows.repartition(*KEY_COLUMNS)
    runs = windows.groupBy(*KEY_COLUMNS).agg(
        collect_list(struct("first", "count")).alias("runs")
    )
    docs_with_runs = with_document_key(documents).join(runs, KEY_COLUMNS, "left")
    docs_with_runs = docs_with_runs.selectExpr(
        "document.doc_id", "string(document.text) AS text", "runs.first", "runs.count"
    )
    schema = """doc_id bigint, n_symbols bigint, n_removed bigint,
        spans array<struct<start: bigint, stop: bigint>>, kept binary"""
    return map_slices(
        docs_with_runs,
        lambda rows: _remove_spans(rows, symbols(rows["text"]), length),
        schema,
    )


def remove_repeats(documents: DataFrame, search: RepeatSearch) -> DataFrame:
    """Apply `remove_windows` to every window that occurs more than once in the corpus."""
    windows = _find_repeated_windows(select_key_and_text(documents), search)
    return remove_windows(documents, windows, search.symbols, search.length)
