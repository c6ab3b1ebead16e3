"""Helpers for running NumPy code over the Arrow batches of a DataFrame."""

import itertools
import threading
from collections import deque
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starstreak.shipping import ship_package

BatchIterator = Iterator[pa.RecordBatch]

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_BATCH_BYTES = 4 * 2**20
_SLICE_BYTES = 8 * 2**20
_STALL_SECONDS = 10.0
_MAX_WAITING_BATCHES = 4


def to_struct_type(schema: str | StructType) -> StructType:
    """Return the schema as a StructType, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def to_numpy_vector(column: pa.Array) -> np.ndarray:
    """Convert a column of doubles to a NumPy vector, with nulls as NaN."""
    return column.to_numpy(zero_copy_only=False)


def to_numpy_matrix(column: pa.ListArray) -> np.ndarray:
    """Convert an array<double> column to the rows of a NaN-padded matrix, with nulls as NaN."""
    lengths = column.value_lengths().fill_null(0).to_numpy()
    padded = np.full((len(column), lengths.max(initial=0)), np.nan)
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = to_numpy_vector(
        column.flatten()
    )
    return padded


def _build_list_array(
    lengths: Sequence[int], items: pa.Array, absent: pa.Array | None = None
) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, items, mask=absent)


def _to_arrow(values: Sequence, arrow_type: pa.DataType) -> pa.Array:
    """Convert an output column to Arrow, with NaN as null. NumPy arrays are copied in bulk."""
    is_list = pa.types.is_list(arrow_type)
    arrays = [value for value in values if value is not None] if is_list else []
    if not arrays or not all(isinstance(value, np.ndarray) for value in arrays):
        return pa.array(values, arrow_type, from_pandas=True)
    flat = np.concatenate([array.ravel() for array in arrays])
    if arrays[0].ndim == 1:
        items = pa.array(flat, arrow_type.value_type, from_pandas=True)
    else:
        n_rows, row_lengths = np.array([array.shape for array in arrays]).T
        elements = pa.array(flat, arrow_type.value_type.value_type, from_pandas=True)
        items = _build_list_array(np.repeat(row_lengths, n_rows), elements)
    lengths = [0 if value is None else len(value) for value in values]
    return _build_list_array(
        lengths, items, absent=pa.array([value is None for value in values])
    )


def _limit_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size limit, unless the session already configures one.

    A worker holds several batches at once, and a slice keeps its whole parent batch in memory.
    Spark reads the setting only at query execution, so it must remain set.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(_BATCH_BYTES))


def _slices(batch: pa.RecordBatch) -> BatchIterator:
    """Split a batch by size, isolating large rows so that others aren't padded to their length."""
    sizes = batch["_row_bytes"].to_numpy()
    is_large = sizes > _SLICE_BYTES // 8
    crosses_boundary = np.diff(np.cumsum(sizes) // _SLICE_BYTES, prepend=-1) > 0
    starts = np.flatnonzero(crosses_boundary | is_large | np.roll(is_large, 1))
    for start, length in zip(starts, np.diff(starts, append=len(batch)), strict=True):
        yield batch.slice(start, length)


def read_ahead_on_stall(
    batches: BatchIterator,
    process: Callable[[BatchIterator], BatchIterator],
    patience: float = _STALL_SECONDS,
    max_waiting: int = _MAX_WAITING_BATCHES,
) -> BatchIterator:
    """Yield the results of `process`, prefetching input when output blocks for `patience` seconds.

    A worker's input and output share one TCP connection. If the kernel drops a segment while both
    directions are full, the connection stalls until the worker reads again, so without prefetching
    the task would deadlock. At most `max_waiting` batches are buffered, even with a slow receiver.
    """
    buffer = deque()

    def iter_inputs() -> BatchIterator:
        while (
            batch := buffer.popleft() if buffer else next(batches, None)
        ) is not None:
            yield batch

    def prefetch_until(sent: threading.Event) -> None:
        while len(buffer) < max_waiting and not sent.wait(patience):
            buffer.extend(itertools.islice(batches, 1))

    with ThreadPoolExecutor(1) as pool:
        for result in process(iter_inputs()):
            sent = threading.Event()
            future = pool.submit(prefetch_until, sent)
            try:
                yield result
            finally:
                sent.set()
            future.result()


def map_batches(
    rows: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Mapping[str, Sequence]],
    schema: str | StructType,
    inputs: Sequence[str],
    keep: Sequence[str],
    row_bytes: str = "0",
) -> DataFrame:
    """Apply `batch_fn` to each batch, returning the `keep` and computed columns for every row.

    Args:
        rows: The input DataFrame, batch or streaming.
        batch_fn: Takes a batch and returns one value per row for each field of `schema`.
        schema: The fields that `batch_fn` returns.
        inputs: The columns that `batch_fn` reads.
        keep: Passthrough columns, which are never converted to Python objects.
        row_bytes: SQL expression for a row's size in memory. Batches are split into slices of a
            few megabytes to avoid decoding many large images at once.
    """
    ship_package(rows.sparkSession)
    _limit_batch_size(rows.sparkSession)
    result_schema = to_struct_type(schema)
    arrow_schema = to_arrow_schema(result_schema)

    def process(batches: BatchIterator) -> BatchIterator:
        for batch_slice in itertools.chain.from_iterable(map(_slices, batches)):
            results = batch_fn(batch_slice)
            columns = [batch_slice[name] for name in keep]
            columns += [
                _to_arrow(results[field.name], field.type) for field in arrow_schema
            ]
            yield pa.RecordBatch.from_arrays(columns, [*keep, *arrow_schema.names])

    required_cols = [f"`{name}`" for name in dict.fromkeys([*keep, *inputs])]
    projected = rows.selectExpr(
        *required_cols, f"coalesce(bigint({row_bytes}), 0) AS _row_bytes"
    )
    passthrough_fields = [rows.schema[name] for name in keep]
    return projected.mapInArrow(
        lambda batches: read_ahead_on_stall(batches, process),
        StructType(passthrough_fields + result_schema.fields),
    )


def sum_batches(
    rows: DataFrame,
    statistic_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum a small, fixed-shape array statistic over all batches in one pass.

    Each task computes a partial sum and Spark merges these element-wise, so only one array is
    collected to the driver.
    """
    ship_package(rows.sparkSession)

    def sum_partition(batches: BatchIterator) -> BatchIterator:
        total = sum((statistic_fn(batch) for batch in batches), np.zeros(shape)).ravel()
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": total[nonzero_indices]}
        )

    partial_sums = rows.mapInArrow(sum_partition, "cell bigint, value double")
    merged = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape)
    total.flat[merged["cell"].to_numpy()] = merged["value"].to_numpy()
    return total
