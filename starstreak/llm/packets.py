"""Shuffle large numbers of small numeric records as compressed packets.

One row per n-gram costs Spark about thirty bytes and a hash-table probe. Instead, a task sends one
row per receiver, with each column encoded by type and compressed. Packets follow the hops planned
by `routing`, so they stay large regardless of the shard count. A record's destination depends only
on the record, so a retried task can safely split its packets differently.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from starstreak.llm.arrays import run_offsets, segment_sums
from starstreak.llm.planes import pack_columns, unpack_columns
from starstreak.llm.routing import FAN_OUT, plan_hops
from starstreak.llm.tasks import Columns, rebatch_by_size, map_partitions
from starstreak.llm.vocabulary import Codebook
from starstreak.operators.batches import BatchIterator

# Equal-length columns of tokens (unsigned integers), 32-bit floats or signed integers. Signed
# integers in the first column are delta-encoded, which suits sorted keys and runs of the same id.
Records = Sequence[np.ndarray]

# `kind` identifies the record type for the receiver.
PACKET_FIELDS = "task int, kind int, packet binary"

_TOKENS, _FLOATS, _STEPS, _INTEGERS = range(4)
_COMPACT_AT = 2**21
_RELAYED_BYTES = 2**23


def concat_records(parts: Sequence[Records]) -> Records:
    """Concatenate the records of all parts in order."""
    return [np.concatenate(column) for column in zip(*parts, strict=True)]


def sum_by(keys: np.ndarray, kept: Records, values: Records) -> Records:
    """Sum `values` per key, in key order, taking `kept` from an arbitrary record of each group."""
    order = np.argsort(keys)
    offsets = run_offsets(keys[order])
    first_rows = order[offsets[:-1]]
    return *(column[first_rows] for column in kept), *(
        segment_sums(column[order], offsets) for column in values
    )


def sum_by_key(parts: Sequence[Records]) -> Records:
    """Group by the first column and sum the others, returning records in key order."""
    keys, *values = concat_records(parts)
    return sum_by(keys, [keys], values)


def merge(
    parts: Iterable[Records],
    combine: Callable[[Sequence[Records]], Records] = sum_by_key,
) -> Records | None:
    """Apply `combine` incrementally in O(distinct keys) memory. Return None if `parts` is empty."""
    buffer, n_buffered, n_distinct = [], 0, 0
    for part in parts:
        buffer.append(part)
        n_buffered += len(part[0])
        if n_buffered > 2 * n_distinct + _COMPACT_AT:
            buffer = [combine(buffer)]
            n_buffered = n_distinct = len(buffer[0][0])
    return combine(buffer) if buffer else None


def _encode_column(
    values: np.ndarray, is_first: bool, codebook: Codebook
) -> list[np.ndarray]:
    """Encode a column as an encoding tag, small integer codes and any literal values they need."""
    if values.dtype == np.uint64:
        codes = codebook.codes(values)
        return [np.uint8([_TOKENS]), codes + 1, values.compress(codes < 0)]
    if values.dtype == np.float32:
        indices, dictionary = pd.factorize(values.view(np.uint32))
        return [np.uint8([_FLOATS]), indices, dictionary]
    signed = np.diff(values, prepend=0) if is_first else values.astype(np.int64)
    return [
        np.uint8([_STEPS if is_first else _INTEGERS]),
        signed << 1 ^ signed >> 63,
        signed[:0],
    ]


def _decode_column(
    encoding: int, codes: np.ndarray, literals: np.ndarray, codebook: Codebook
) -> np.ndarray:
    if encoding == _TOKENS:
        tokens = codebook.tokens.take(codes - 1)
        tokens[np.flatnonzero(codes == 0)] = literals.view(np.uint64)
        return tokens
    if encoding == _FLOATS:
        return literals.astype(np.uint32).view(np.float32)[codes]
    signed = (codes.view(np.uint64) >> 1).view(np.int64) ^ -(codes & 1)
    return np.cumsum(signed) if encoding == _STEPS else signed


@dataclass(frozen=True)
class Post:
    """Shuffles records to numbered shards, with one partition per shard.

    Attributes:
        n_shards: The number of shards.
        codebook: The broadcast `Codebook` used to encode token columns.
        fan_out: The maximum number of receivers per task.
        n_passes: The number of passes to split the shards across, which reduces peak disk usage.
        turn: The current pass. Records for shards in other passes must be resent in those passes.
    """

    n_shards: int
    codebook: Broadcast
    fan_out: int = FAN_OUT
    n_passes: int = 1
    turn: int = 0

    def in_passes(self, n_passes: int) -> list["Post"]:
        """Return one `Post` per pass. Together they cover every shard exactly once."""
        return [
            replace(self, n_passes=n_passes, turn=index) for index in range(n_passes)
        ]

    def serves(self, shards: np.ndarray | int) -> np.ndarray | bool:
        """Return whether each shard belongs to the current pass."""
        # In NumPy, division by a constant is several times faster than modulo.
        return shards - shards // self.n_passes * self.n_passes == self.turn

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map 64-bit hashes uniformly to shard ids."""
        return ((hashes.view(np.uint64) >> 32) * self.n_shards >> 32).view(np.int64)

    def pack(self, records: Records) -> bytes:
        """Serialize records into one compressed packet."""
        codebook = self.codebook.value
        encoded = (
            _encode_column(column, not index, codebook)
            for index, column in enumerate(records)
        )
        return pack_columns(chain.from_iterable(encoded))

    def open(self, packet: bytes) -> Records:
        """Deserialize a packet produced by `pack`."""
        parts = unpack_columns(packet)
        encoded = zip(np.concatenate(parts[::3]), parts[1::3], parts[2::3], strict=True)
        return [_decode_column(*column, self.codebook.value) for column in encoded]

    def unpack(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int, Records]]:
        """Yield the kind and deserialized records of each packet."""
        for batch in batches:
            for kind, packet in zip(
                batch["kind"].to_pylist(), batch["packet"], strict=True
            ):
                yield kind, self.open(packet.as_py())

    def by_kind(self, batches: Iterable[pa.RecordBatch]) -> dict[int, list[Records]]:
        """Deserialize all packets and group their records by kind."""
        records_by_kind = defaultdict(list)
        for kind, records in self.unpack(batches):
            records_by_kind[kind].append(records)
        return records_by_kind

    def send(
        self, kind: int, shards: np.ndarray, records: Records, hop: int = 0
    ) -> Columns:
        """Build the packets that route each record to its shard, preserving record order."""
        hop_plan = plan_hops(self.n_shards, self.fan_out)[hop]
        pass_rows = np.flatnonzero(self.serves(shards.astype(np.int32)))
        blocks = (shards[pass_rows] // hop_plan.width).astype(
            np.min_scalar_type(self.n_shards)
        )
        block_order = np.argsort(blocks, kind="stable")
        order = pass_rows[block_order]
        offsets = run_offsets(blocks[block_order])
        payload = records if hop_plan.width == 1 else [*records, shards]
        packet_rows = (order[start:stop] for start, stop in pairwise(offsets))
        return {
            "task": hop_plan.tasks(shards[order[offsets[:-1]]]),
            "kind": np.full(len(offsets) - 1, kind),
            "packet": [
                self.pack([column[rows] for column in payload]) for rows in packet_rows
            ],
        }

    def _relay(self, batches: BatchIterator, hop: int) -> Iterator[Columns]:
        for batch in rebatch_by_size(batches, "packet", _RELAYED_BYTES):
            for kind, parts in self.by_kind([batch]).items():
                *records, shards = concat_records(parts)
                yield self.send(kind, shards, records, hop)

    def deliver(self, packets: DataFrame, whole: DataFrame | None = None) -> DataFrame:
        """Shuffle `packets` to their shards. Single-shard packets in `whole` skip the relay hops."""
        for hop in range(1, len(plan_hops(self.n_shards, self.fan_out))):
            partitioned = packets.repartitionById(self.n_shards, "task")
            packets = map_partitions(
                partitioned, partial(self._relay, hop=hop), PACKET_FIELDS
            )
        all_packets = packets if whole is None else packets.unionByName(whole)
        return all_packets.repartitionById(self.n_shards, "task")
