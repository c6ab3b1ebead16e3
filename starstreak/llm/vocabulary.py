"""Tokenize words into 64-bit tokens for an n-gram model, and dictionary-encode the common ones.

A token combines a word's hash and its shape, so tokenization needs no vocabulary. The shape matters
only for out-of-vocabulary words: one in uppercase or full of punctuation has a different
probability from a typical unseen word.
"""

import string
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from starstreak.llm.tasks import Columns, map_slices
from starstreak.llm.texts import Texts, Words

START, END = MARKS = np.arange(2, dtype=np.uint64)
N_SHAPES = 4**3

_COUNT_SLICE_SIZE = 2**22
_SLOT_BITS = 19

_BYTE_CLASSES = np.zeros(256, np.uint8)
_BYTE_CLASSES[list(string.ascii_uppercase.encode())] = 1
_BYTE_CLASSES[list(string.digits.encode())] = 2
_BYTE_CLASSES[list(string.punctuation.encode())] = 3


def _compute_word_shapes(words: Words) -> np.ndarray:
    """Pack the character classes of each word's first byte and last two bytes into one integer."""
    data = words.texts.data
    first = words.starts
    last = words.stops - 1
    classes = [
        _BYTE_CLASSES.take(data.take(offsets))
        for offsets in (first, np.maximum(first, last - 1), last)
    ]
    return 16 * classes[0] + 4 * classes[1] + classes[2]


def tokenize(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token of every word in a text column, and the number of words in each text."""
    words = Texts.of(column).words()
    return words.hashes() * N_SHAPES + _compute_word_shapes(words), words.counts


def get_token_shapes(tokens: np.ndarray) -> np.ndarray:
    """Extract the word shape from each token."""
    return (tokens % N_SHAPES).view(np.int64)


def _hash_slots(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> 64 - _SLOT_BITS).view(np.int64)


class Codebook:
    """Short codes for the start and end markers and common tokens, used to reduce packet size.

    This is not the model's vocabulary. A token without a code is serialized in full, so counts and
    probabilities do not depend on the codebook's contents.
    """

    def __init__(self, common_tokens: np.ndarray):
        self.tokens = np.concatenate([MARKS, common_tokens.view(np.uint64)])

    @cached_property
    def _table(self) -> tuple[np.ndarray, np.ndarray, pd.Index, np.ndarray]:
        """Hash table of first code per slot, collision flag per code, overflow tokens and codes.

        Tokens are already hashes, so their leading bits serve as slot indices.
        """
        slots = _hash_slots(self.tokens)
        codes = np.arange(len(self.tokens), dtype=np.int32)
        slot_codes = np.full(2**_SLOT_BITS, codes[-1])
        np.minimum.at(slot_codes, slots, codes)
        overflow_codes = np.flatnonzero(slot_codes[slots] != codes)
        has_collision = np.zeros(len(codes), bool)
        has_collision[slot_codes[slots[overflow_codes]]] = True
        return (
            slot_codes,
            has_collision,
            pd.Index(self.tokens[overflow_codes]),
            np.append(overflow_codes, -1),
        )

    def codes(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's index in the codebook, or -1 if it is not found."""
        slot_codes, has_collision, overflow_index, overflow_codes = self._table
        codes = slot_codes.take(_hash_slots(tokens)).astype(np.int64)
        misses = np.flatnonzero(self.tokens.take(codes) != tokens)
        overflow_candidates = misses.compress(has_collision.take(codes.take(misses)))
        codes[misses] = -1
        codes[overflow_candidates] = overflow_codes[
            overflow_index.get_indexer(tokens[overflow_candidates])
        ]
        return codes


def _count_repeated_tokens(batch: pa.RecordBatch) -> Columns:
    tokens, counts = np.unique(tokenize(batch["text"])[0], return_counts=True)
    return {"token": tokens[counts > 1], "n": counts[counts > 1]}


def learn_codebook(sample_df: DataFrame, size: int) -> Codebook:
    """Build a codebook from the most frequent words in the `text` column of a bounded sample."""
    partial_counts_df = map_slices(
        sample_df,
        _count_repeated_tokens,
        "token bigint, n bigint",
        size=_COUNT_SLICE_SIZE,
    )
    ranked_df = (
        partial_counts_df.groupBy("token")
        .agg(F.sum("n").alias("n"))
        .orderBy(desc("n"), "token")
    )
    return Codebook(ranked_df.limit(size).select("token").toArrow()["token"].to_numpy())
