"""Word-level substring deduplication using relative Lempel-Ziv parsing.

Identical windows have identical anchors (see `symbols`). One occurrence of each non-unique anchor
is added to the *reference*, and one text's contribution to the reference is a *block*. Each
document is split into maximal *spans* whose anchors map to the same block, and each span is
factorized against that block, since no other block could yield a long factor. An exact duplicate
of a document is therefore a single factor. Long factors and their sources determine which words
are removed. To handle skew, the spans of a frequent anchor are salted across several *parts*, and
that anchor's reference is replicated to each part.

Windows missing from the reference may still match each other, so they are parsed again as a
separate corpus with the whole window as the anchor. Each pass resolves the windows in its
reference, and a third pass is needed only after a hash collision.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, count, expr, lit, sort_array, struct

from starstreak.llm.arrays import (
    flatten_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from starstreak.llm.documents import KEY_COLUMNS, KEY_FIELDS, select_key_and_text
from starstreak.llm.relative_lz import ReferenceBlock
from starstreak.llm.repeats import remove_windows
from starstreak.llm.symbols import WordSymbols, find_anchors
from starstreak.llm.tasks import (
    Columns,
    map_partitions,
    map_slices,
    slice_batches,
    align_batches_to_groups,
)
from starstreak.llm.texts import Texts
from starstreak.operators.batches import BatchIterator
from starstreak.scratch import checkpoint_to_parquet, pins_result

# A document fragment is identified by the document key and the offset of its first word.
_POSITION_KEY = [*KEY_COLUMNS, "start"]
_POSITION_FIELDS = f"{KEY_FIELDS}, start int"
_POSITION_HASH_SQL = f"xxhash64({', '.join(_POSITION_KEY)})"
_RUN_COLUMNS = ["first", "n_windows", "block", "n_parts", "earliest"]


def _places(
    batch: pa.RecordBatch, rows: np.ndarray, word_offset: np.ndarray | int = 0
) -> dict:
    """Return the position keys of the given rows, with `start` advanced by `word_offset`."""
    keys = {name: batch[name].to_numpy()[rows] for name in _POSITION_KEY}
    return keys | {"start": keys["start"] + word_offset}


def _extract_excerpts(
    texts: Texts, rows: np.ndarray, first_word: np.ndarray, n_words: np.ndarray
) -> list[bytes]:
    """Extract `n_words` words from each of the given rows, starting at index `first_word`."""
    words = texts.words()
    first_word = first_word + words.offsets[rows]
    spans = np.transpose(
        [words.starts[first_word], words.stops[first_word + n_words - 1]]
    )
    return [texts.raw[start:stop] for start, stop in spans.tolist()]


@pins_result
def _find_shared_anchors(
    pieces: DataFrame, width: int, anchor_length: int, part_words: int
) -> DataFrame:
    """Return each fragment's `runs` of windows with a non-unique anchor, with `block` and `n_parts`.

    `n_parts` is rounded up to a power of two so that adjacent anchors usually share the same value.
    Each fragment counts towards it once, no matter how often it contains the anchor.
    """

    def extract_anchors(batch: pa.RecordBatch) -> Columns:
        symbols = WordSymbols(batch["text"])
        anchors = find_anchors(symbols, width, anchor_length)
        order = np.lexsort((anchors.bucket, anchors.row))
        is_earliest = np.zeros(len(order), bool)
        is_earliest[
            order[run_offsets(anchors.row[order], anchors.bucket[order])[:-1]]
        ] = True
        return _places(batch, anchors.row) | {
            "first": anchors.first - symbols.firsts[anchors.row],
            "n_windows": anchors.n_windows,
            "anchor": anchors.bucket,
            "earliest": is_earliest,
            "n_words": np.where(is_earliest, symbols.counts[anchors.row], 0),
        }

    schema = f"""{_POSITION_FIELDS}, first int, n_windows int, anchor bigint, earliest boolean,
        n_words int"""
    anchors = checkpoint_to_parquet(map_slices(pieces, extract_anchors, schema))
    load_expr = f"(sum(n_words) - max(n_words)) / greatest(max(n_words), {part_words})"
    blocks = anchors.groupBy("anchor").agg(
        count("*").alias("n"),
        expr(f"min({_POSITION_HASH_SQL})").alias("block"),
        expr(f"int(pow(2, ceil(log2(greatest({load_expr}, 1)))))").alias("n_parts"),
    )
    # Spark only splits skewed anchors in this join if the other side is materialized first.
    shared_anchors = anchors.join(
        checkpoint_to_parquet(blocks.filter("n > 1").drop("n")).hint("merge"), "anchor"
    )
    runs = collect_set(struct(*_RUN_COLUMNS))
    return shared_anchors.groupBy(*_POSITION_KEY).agg(sort_array(runs).alias("runs"))


def _extract_spans(
    pieces: DataFrame, width: int, anchor_length: int, part_words: int
) -> DataFrame:
    """Extract the maximal spans that have a single `block` and `in_reference` value.

    Reference spans are replicated to every `part` of their anchors; other spans are hashed to one.
    Spans from duplicate rows are deduplicated. A duplicated reference span is also emitted as a
    non-reference span, so that it is parsed against the reference.
    """

    def split_into_spans(batch: pa.RecordBatch) -> Columns:
        starts, n_windows, block, n_parts, is_earliest = (
            flatten_list_array(batch[name])[0] for name in _RUN_COLUMNS
        )
        rows = parent_indices(batch["first"].value_lengths().to_numpy())
        in_reference = is_earliest & (block == batch["own_block"].to_numpy()[rows])
        # The cumulative count of skipped windows is constant only across contiguous runs.
        span_offsets = run_offsets(
            rows,
            starts - lengths_to_offsets(n_windows)[:-1],
            block,
            n_parts,
            in_reference,
        )
        first_runs = span_offsets[:-1]
        n_words = segment_sums(n_windows, span_offsets) + width - 1
        texts = Texts.of(batch["text"]).single_spaced()
        return _places(batch, rows[first_runs], starts[first_runs]) | {
            "block": block[first_runs],
            "in_reference": in_reference[first_runs],
            "n_parts": n_parts[first_runs],
            "text": _extract_excerpts(
                texts, rows[first_runs], starts[first_runs], n_words
            ),
        }

    shared_anchors = _find_shared_anchors(
        pieces, width, anchor_length, part_words
    ).hint("merge")
    fragments_with_runs = pieces.join(shared_anchors, _POSITION_KEY).selectExpr(
        *_POSITION_KEY,
        "text",
        f"{_POSITION_HASH_SQL} AS own_block",
        *(f"runs.{name}" for name in _RUN_COLUMNS),
    )
    schema = f"{_POSITION_FIELDS}, block bigint, in_reference boolean, n_parts int, text binary"
    spans = map_slices(fragments_with_runs, split_into_spans, schema)
    in_reference_expr = "explode(IF(in_reference AND count > 1, array(true, false), array(in_reference)))"
    distinct_spans = spans.groupBy(spans.columns).count()
    parts_expr = f"IF(in_reference, sequence(0L, n_parts - 1), array(pmod({_POSITION_HASH_SQL}, n_parts)))"
    return distinct_spans.withColumn(
        "in_reference", expr(in_reference_expr)
    ).selectExpr(
        *_POSITION_KEY,
        "block",
        "in_reference",
        "text",
        f"explode({parts_expr}) AS part",
    )


def _factorize_spans(batch: pa.RecordBatch, width: int) -> Iterator[Columns]:
    """Factorize the spans in a batch of complete parts, and yield runs of `count` windows.

    Repeated runs have null `text`. Runs missing from the reference keep their text for the next
    pass. Periodic text produces the same unmatched run once per period; these duplicates are marked
    as repeats, and only one is carried forward. Adjacent repeated runs within a span are merged.
    """
    words = pc.split_pattern(batch["text"], " ")
    n_words = words.value_lengths().to_numpy()
    in_reference = batch["in_reference"].to_numpy(zero_copy_only=False)
    symbols = words.flatten().dictionary_encode().indices.to_numpy()
    block = ReferenceBlock(symbols, n_words, in_reference)

    n_windows = n_words - width + 1
    repeated = block.repeated_windows(width)[concat_ranges(block.starts, n_windows)]
    offsets = run_offsets(rows := parent_indices(n_windows), repeated)
    rows = rows[offsets[:-1]]
    starts = concat_ranges(0, n_windows)[offsets[:-1]]
    run_lengths = np.diff(offsets)
    is_repeat = repeated[offsets[:-1]]

    unmatched = np.flatnonzero(~is_repeat & ~in_reference[rows])
    excerpts = _extract_excerpts(
        Texts.of(batch["text"]),
        rows[unmatched],
        starts[unmatched],
        run_lengths[unmatched] + width - 1,
    )
    unmatched_texts = pa.array(excerpts, pa.large_binary()).dictionary_encode()
    codes = unmatched_texts.indices.to_numpy()
    _, first_indices, frequencies = np.unique(
        codes, return_index=True, return_counts=True
    )
    is_repeat[unmatched] = frequencies[codes] > 1
    merged_offsets = run_offsets(rows, is_repeat)
    is_merged_repeat = is_repeat[merged_offsets[:-1]]
    unresolved = unmatched[first_indices]
    for runs, counts, texts in (
        (
            merged_offsets[:-1][is_merged_repeat],
            segment_sums(run_lengths, merged_offsets)[is_merged_repeat],
            pa.nulls(is_merged_repeat.sum()),
        ),
        (unresolved, run_lengths[unresolved], unmatched_texts.dictionary),
    ):
        yield _places(batch, rows[runs], starts[runs]) | {
            "count": counts,
            "text": texts,
        }


@pins_result
def _parsed(
    pieces: DataFrame, width: int, anchor_length: int, part_words: int
) -> DataFrame:
    """Run one pass: select a reference from the fragments and factorize the rest against it."""

    def parse_partition(batches: BatchIterator) -> Iterator[Columns]:
        for batch in align_batches_to_groups(
            slice_batches(batches, "text"), ["block", "part"]
        ):
            yield from _factorize_spans(batch, width)

    spans = _extract_spans(pieces, width, anchor_length, part_words)
    partitioned = spans.repartition("block", "part").sortWithinPartitions(
        "block", "part"
    )
    return map_partitions(
        partitioned, parse_partition, f"{_POSITION_FIELDS}, count int, text binary"
    )


@pins_result
def _find_repeated_windows(
    documents: DataFrame, width: int, part_words: int
) -> DataFrame:
    """Return possibly overlapping runs of repeated windows as text key, `first` and `count`."""
    pieces = select_key_and_text(documents).withColumn("start", lit(0))
    passes = [_parsed(pieces, width, max(1, width // 2), part_words)]
    while not (pieces := passes[-1].filter("text IS NOT NULL").drop("count")).isEmpty():
        passes.append(_parsed(pieces, width, width, part_words))
    repeats = reduce(DataFrame.union, passes).filter("text IS NULL")
    return repeats.selectExpr(*KEY_COLUMNS, "start AS first", "count").distinct()


def remove_repeated_words(
    documents: DataFrame, min_words: int = 35, part_words: int = 2**16
) -> DataFrame:
    """Remove every sequence of `min_words` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalization. Sequences never cross
    document boundaries, but may repeat within a document and may overlap. All occurrences are
    removed. Repeats are detected in the original input, not in the text left after removal.

    Null texts are treated as empty. Every row is a separate document, even if its `doc_id` is null
    or duplicated, so duplicate rows count as repeats of each other. Each text is searched whole and
    must fit in the memory of one task. Other columns are ignored. Empty input produces empty output.

    Args:
        documents: Rows with `doc_id` and `text`.
        min_words: The minimum length of a repeat to remove, in words.
        part_words: The approximate maximum number of words per part when splitting the texts that
            share an anchor. Affects only how the work is partitioned, never the result.

    Returns:
        One row per input row: `doc_id`, `n_words`, `n_removed`, the maximal removed `spans` as
        half-open word ranges, and the remaining words in `kept`, joined by single spaces.
    """
    if min_words < 1 or part_words < 1:
        raise ValueError("a repeat and a part must each hold at least one word")
    windows = _find_repeated_windows(documents, min_words, part_words)
    return remove_windows(documents, windows, WordSymbols, min_words).selectExpr(
        "doc_id", "n_symbols AS n_words", "n_removed", "spans", "string(kept) AS kept"
    )
