"""Helpers for running NumPy code on size-bounded Arrow batches in Spark tasks."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from starstreak.llm.arrays import lengths_to_offsets, run_offsets
from starstreak.operators.batches import (
    BatchIterator,
    to_struct_type,
    read_ahead_on_stall,
)
from starstreak.shipping import ship_package

Columns = Mapping[str, Sequence | np.ndarray | pa.Array]

SLICE_SIZE = 2**20


def _as_arrow(values, arrow_type: pa.DataType) -> pa.Array:
    if isinstance(values, pa.Array):
        return values.cast(arrow_type)
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.array(values, arrow_type, from_pandas=True)


def map_partitions(
    rows: DataFrame, func: Callable[[BatchIterator], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches and convert its output columns to `schema`.

    Columns are matched by name. Unsigned hashes are reinterpreted as `bigint` without changing
    their bits, and NaN becomes null.
    """
    ship_package(rows.sparkSession)
    spark_schema = to_struct_type(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: BatchIterator) -> BatchIterator:
        for columns in func(batches):
            arrays = [
                _as_arrow(columns[field.name], field.type) for field in arrow_schema
            ]
            if len(arrays[0]):
                yield pa.record_batch(arrays, schema=arrow_schema)

    return rows.mapInArrow(
        lambda batches: read_ahead_on_stall(batches, process_batches), spark_schema
    )


def map_slices(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    size_column: str = "text",
    size: int = SLICE_SIZE,
) -> DataFrame:
    """Apply `func` to each slice of rows produced by `slice_batches`."""
    return map_partitions(
        rows,
        lambda batches: map(func, slice_batches(batches, size_column, size)),
        schema,
    )


def _row_sizes(column: pa.Array) -> np.ndarray:
    length_func = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    return length_func(column).fill_null(0).to_numpy() + 1


def slice_batches(
    batches: Iterable[pa.RecordBatch], size_column: str, size: int = SLICE_SIZE
) -> BatchIterator:
    """Split batches into slices of about `size` bytes or list elements of `size_column`.

    A slice can exceed `size` by at most one row.
    """
    for batch in batches:
        boundaries = run_offsets(
            lengths_to_offsets(_row_sizes(batch[size_column]))[:-1] // size
        )
        for start, stop in pairwise(boundaries):
            yield batch.slice(start, stop - start)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], size_column: str, size: int
) -> BatchIterator:
    """Like `slice_batches`, but coalesce small batches so only the last can be under `size`."""
    buffer, buffered_size = [], 0
    for batch in slice_batches(batches, size_column, max(size // 8, 1)):
        buffer.append(batch)
        buffered_size += int(_row_sizes(batch[size_column]).sum())
        if buffered_size >= size:
            combined = pa.concat_batches(buffer)
            buffer = []
            buffered_size = 0
            yield combined
    if buffer:
        yield pa.concat_batches(buffer)


def key_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the offsets of runs of rows with equal keys. Keys must be numeric and non-null."""
    return run_offsets(*(batch[key].to_numpy() for key in keys))


def align_batches_to_groups(
    batches: BatchIterator, keys: Sequence[str]
) -> BatchIterator:
    """Rebatch input sorted by `keys` so that no group is split across batches."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_group_start = key_offsets(batch, keys)[-2]
        if last_group_start:
            yield batch.slice(0, last_group_start)
        pending = [batch.slice(last_group_start)]
    yield from pending
