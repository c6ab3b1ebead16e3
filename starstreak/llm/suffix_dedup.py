"""Exact substring deduplication with a suffix array (Lee et al. 2022).

The full suffix array is never materialized. `repeats` partitions potentially matching suffixes into
blocks, and each block is sorted with deep-shallow sorting so that duplicates are adjacent.
"""

import numpy as np
from pyspark.sql import DataFrame

from starstreak.llm.arrays import concat_ranges, run_offsets
from starstreak.llm.deep_shallow import sort_suffixes
from starstreak.llm.repeats import PassageBlock, RepeatSearch, remove_repeats
from starstreak.llm.symbols import ByteSymbols
from starstreak.llm.texts import Texts


def _find_tied_suffixes(block: PassageBlock, length: int) -> np.ndarray:
    """Return a mask of suffixes whose first `length` bytes match a suffix array neighbour."""
    texts = Texts.of(block.text)
    positions = concat_ranges(texts.offsets[:-1], block.n_windows)
    # Suffixes can only match if they have the same anchor at the same byte offset.
    buckets = concat_ranges(block.anchor * length - block.lead, block.n_windows)
    order = np.argsort(buckets, kind="stable")
    suffixes = sort_suffixes(
        texts, positions[order], np.diff(run_offsets(buckets[order])), length
    )
    is_duplicate = np.zeros(len(texts.raw), bool)
    is_duplicate[suffixes.positions[suffixes.tied | np.roll(suffixes.tied, -1)]] = True
    return is_duplicate[positions]


def remove_repeated_bytes(
    documents: DataFrame, min_bytes: int = 200, max_bucket: int = 512
) -> DataFrame:
    """Remove all substrings of at least `min_bytes` bytes that occur more than once in the corpus.

    Texts are compared as UTF-8 bytes. Substrings never span documents, but may repeat within a
    document and may overlap. Every occurrence is removed. Duplicates are detected in the original
    input only, so any created by the removal are retained.

    Null text is treated as empty. Each row is a separate document, even if its `doc_id` is null or
    duplicated, so duplicate rows match each other. Long texts are not split and must fit in a
    single task's memory. Other columns are ignored, and empty input produces empty output.

    Args:
        documents: DataFrame with `doc_id` and `text` columns.
        min_bytes: Minimum length of a duplicate substring to remove.
        max_bucket: See `RepeatSearch`; does not affect the result.

    Returns:
        One row per input row with `doc_id`, `n_bytes`, `n_removed`, `spans` (maximal removed byte
        ranges, half-open) and `kept` (the remaining bytes, which may contain partial characters).
    """
    search = RepeatSearch(ByteSymbols, min_bytes, _find_tied_suffixes, max_bucket)
    return remove_repeats(documents, search).withColumnRenamed("n_symbols", "n_bytes")
