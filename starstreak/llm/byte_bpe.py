"""Byte-level byte-pair encoding (BPE) and decoding, using an embedded DuckDB in each partition.

Texts are pre-tokenized into words with a regex. Uncached words are expanded into rows of tokens and
positions, which a recursive query joins to the merges table until no mergeable pair remains.
Decoding joins ids to the vocabulary and aggregates the bytes in order. No shuffle is required.
"""

import base64
import math
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from importlib.resources import files
from itertools import chain, pairwise
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from starstreak.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from starstreak.llm.documents import select_id_and_text
from starstreak.llm.tasks import Columns, map_partitions, slice_batches
from starstreak.llm.texts import to_python_strings
from starstreak.operators.batches import BatchIterator

# Contractions, then runs of letters, digits or symbols with their leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# Letters and numbers added after Unicode 16, as hexadecimal code points. They are treated as
# symbols when splitting, so token ids are stable across versions of the `regex` package.
_LATER_LETTERS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F"""
_LATER_LETTER = re.compile(
    "[{}]".format(
        re.sub(r"\s*(\w+)", lambda match: chr(int(match[1], 16)), _LATER_LETTERS)
    )
)

_LONG_WORD_BYTES = 256
_REMEMBERED_BYTES = 4 * 2**20
_ENCODING_SLICE = 2 * 2**20
_DECODING_SLICE = 2**18
_DUCKDB_SETTINGS = {"threads": 1, "temp_directory": ""}


def _load_sql(name: str) -> str:
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


@dataclass(frozen=True)
class Tokenizer:
    """A trained BPE vocabulary and its pre-tokenization pattern.

    Attributes:
        ranks: Maps each token to its id, which is also its rank. Must cover all 256 single bytes.
        merges: All pairs of tokens that form another token: `token`, `next_token` and `merged`.
        pattern: The pre-tokenization regex. Each match is encoded independently.
    """

    ranks: dict[bytes, int]
    merges: pa.Table
    pattern: str

    @cached_property
    def merges_ascend(self) -> bool:
        """Whether merges never create a lower-ranked pair. This holds for trained vocabularies."""
        for token in self.ranks:
            parts, last_rank = [bytes([byte]) for byte in token], -math.inf
            while ranks := [
                self.ranks.get(left + right, math.inf)
                for left, right in pairwise(parts)
            ]:
                if min(ranks) < last_rank:
                    return False
                idx = ranks.index(last_rank := min(ranks))
                parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
        return True


def load_tokenizer(path: str | None = None, pattern: str = SPLIT_PATTERN) -> Tokenizer:
    """Load a file with one base64-encoded token and its rank per line. Workers don't need the file.

    Args:
        path: A local file. Defaults to `byte_bpe_50k.tiktoken` in the `TOKENIZER_DIR` directory.
        pattern: The pre-tokenization regex, without capturing groups.
    """
    ranks_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
    )
    lines = (line.split() for line in ranks_path.read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{ranks_path} lacks a token for some bytes")
    merges = [
        (ranks[token[:split]], ranks[token[split:]], rank)
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    columns = np.array(merges, np.int32).reshape(-1, 3).T
    return Tokenizer(
        ranks, pa.table(list(columns), ["token", "next_token", "merged"]), pattern
    )


class Codec:
    """Encodes and decodes batches using a single in-memory DuckDB database."""

    def __init__(self, tokenizer: Tokenizer, database: duckdb.DuckDBPyConnection):
        self._tokenizer = tokenizer
        self._ranks = tokenizer.ranks
        self._database = database
        self._pattern = regex.compile(tokenizer.pattern)
        self._byte_tokens = np.array(
            [self._ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._reach = max(map(len, self._ranks))
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0
        hex_tokens = [token.hex() for token in self._ranks]
        vocabulary = pa.table(
            {"token": np.int32([*self._ranks.values()]), "hex_bytes": hex_tokens}
        )
        database.from_arrow(tokenizer.merges).create("merges")
        database.from_arrow(vocabulary).create("vocabulary")

    def split(self, text: str) -> list[str]:
        """Pre-tokenize the text, using the Unicode 16 definitions of letters and numbers."""
        if text.isascii() or not _LATER_LETTER.search(text):
            return self._pattern.findall(text, concurrent=False)
        matches = self._pattern.finditer(
            _LATER_LETTER.sub("\N{REPLACEMENT CHARACTER}", text)
        )
        return [text[match.start() : match.end()] for match in matches]

    def _contract(
        self, words: list[bytes], statement: str, **parameters: int
    ) -> list[bytes]:
        """Apply BPE merges to non-empty words and return each word's ids as packed int32 bytes."""
        if not words:
            return []
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        tokens = self._byte_tokens[np.frombuffer(b"".join(words), np.uint8)]
        next_tokens = np.roll(tokens, -1)
        next_tokens[lengths_to_offsets(lengths)[1:] - 1] = -1
        columns = [
            np.int32(parent_indices(lengths)),
            np.int32(concat_ranges(0, lengths)),
            tokens,
            next_tokens,
        ]
        names = ["word", "position", "token", "next_token"]
        self._database.register("word_bytes", pa.table(columns, names))
        result = self._database.execute(_load_sql(statement), parameters).fetchnumpy()
        ids = result["token"].tobytes()
        offsets = (4 * run_offsets(result["word"])).tolist()
        return [ids[start:stop] for start, stop in pairwise(offsets)]

    def _learn(self, words: set[str]) -> None:
        """Encode and cache any uncached words. Words already in the vocabulary need no merging.

        For long words, distant pairs are merged in the same iteration, but only when the rank
        order guarantees the same result.
        """
        if self._known_bytes > _REMEMBERED_BYTES:
            self._known = {
                word: self._known[word] for word in words if word in self._known
            }
            self._known_bytes = 0
        short_words, long_words = {}, {}
        for word in words.difference(self._known):
            raw = word.encode()
            self._known_bytes += len(raw)
            if raw in self._ranks:
                self._known[word] = np.int32(self._ranks[raw]).tobytes()
            elif len(raw) > _LONG_WORD_BYTES and self._tokenizer.merges_ascend:
                long_words[word] = raw
            else:
                short_words[word] = raw
        self._known.update(
            zip(short_words, self._contract([*short_words.values()], "contract_pairs"))
        )
        long_word_ids = self._contract(
            [*long_words.values()], "contract_distant_pairs", reach=self._reach
        )
        self._known.update(zip(long_words, long_word_ids))

    def encode(self, column: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        split_texts = list(map(self.split, to_python_strings(column)))
        self._learn(set(chain.from_iterable(split_texts)))
        encoded = [
            b"".join(map(self._known.__getitem__, words)) for words in split_texts
        ]
        ids = np.frombuffer(b"".join(encoded), np.int32)
        return to_list_array(
            lengths_to_offsets([len(packed) // 4 for packed in encoded]), ids
        )

    def decode(self, column: pa.ListArray) -> list[bytes | None]:
        """Decode each list of token ids to bytes, or None if it contains a null or unknown id."""
        batches = slice_batches(
            [pa.record_batch({"ids": column})], "ids", _DECODING_SLICE
        )
        return [text for batch in batches for text in self._join_bytes(batch["ids"])]

    def _join_bytes(self, column: pa.ListArray) -> list[bytes | None]:
        lengths = column.value_lengths().fill_null(0).to_numpy()
        arrays = [
            np.int32(parent_indices(lengths)),
            np.int32(concat_ranges(0, lengths)),
            column.flatten(),
        ]
        names = ["document", "position", "token"]
        self._database.register("document_tokens", pa.table(arrays, names))
        decoded = [None if length else b"" for length in lengths]
        for row, raw, n_matched in self._database.execute(
            _load_sql("join_token_bytes")
        ).fetchall():
            if n_matched == lengths[row]:
                decoded[row] = raw
        return decoded


def _map_with_codec(
    rows: DataFrame,
    tokenizer: Tokenizer,
    func: Callable[[Codec, pa.Array], Columns],
    schema: str,
) -> DataFrame:
    """Apply `func` to slices of the column after `doc_id`, using one codec per partition."""
    tokenizer_bc = rows.sparkSession.sparkContext.broadcast(tokenizer)
    input_col = rows.columns[1]

    def process_partition(batches: BatchIterator) -> Iterator[Columns]:
        with duckdb.connect(config=_DUCKDB_SETTINGS) as database:
            codec = Codec(tokenizer_bc.value, database)
            for batch in slice_batches(batches, input_col, _ENCODING_SLICE):
                yield {"doc_id": batch["doc_id"], **func(codec, batch[input_col])}

    return map_partitions(rows, process_partition, f"doc_id bigint, {schema}")


def encode_documents(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode each document's text as token ids, without truncation or special tokens.

    Null text is treated as empty, and invalid UTF-8 as U+FFFD. Texts can be any length, but each
    word must fit in memory, and a word of tens of kilobytes takes seconds to encode. Other
    columns are ignored. Empty input produces empty output.

    Returns:
        One row per input row, including null or duplicate ids: `doc_id` and the token `ids`.
    """

    def encode(codec: Codec, texts: pa.Array) -> Columns:
        return {"ids": codec.encode(texts)}

    return _map_with_codec(
        select_id_and_text(documents), tokenizer, encode, "ids array<int>"
    )


def decode_documents(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode rows of `doc_id` and token `ids` to bytes.

    Returns:
        One row per input row: `doc_id` and the `decoded` bytes, which are empty for a null list
        and null for a list containing a null or unknown id.
    """

    def decode(codec: Codec, ids: pa.ListArray) -> Columns:
        return {"decoded": codec.decode(ids)}

    return _map_with_codec(
        encoded.select("doc_id", "ids"), tokenizer, decode, "decoded binary"
    )


def encode_and_decode(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode and decode documents in a single pass, returning `doc_id`, `ids` and `decoded`."""

    def round_trip(codec: Codec, texts: pa.Array) -> Columns:
        ids = codec.encode(texts)
        return {"ids": ids, "decoded": codec.decode(ids)}

    schema = "ids array<int>, decoded binary"
    return _map_with_codec(select_id_and_text(documents), tokenizer, round_trip, schema)
