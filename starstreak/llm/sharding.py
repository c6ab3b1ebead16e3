"""Shard a corpus along a Hilbert curve to enable data skipping on read.

A lexicographic sort only helps filters on the leading column. Here each clustering column is an
axis of a grid, and documents are sorted by the Hilbert index of their cell. A contiguous range of
the curve covers a compact region, so each shard spans a narrow range on every axis at once.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    crc32,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
)
from pyspark.sql.types import StringType

from starstreak.filesystem import escape_glob
from starstreak.llm.hilbert import MAX_INDEX_BITS, hilbert_index
from starstreak.llm.ordering import NumberedRows, number_rows
from starstreak.operators.batches import map_batches
from starstreak.scratch import checkpoint_to_parquet, pins_result, scratch_scope

BALANCE_MODES = ("rows", "bytes")

_SHARDS, _BOUNDS = "shards", "bounds"


@dataclass(frozen=True)
class ShardSettings:
    """Settings for clustering documents and splitting them into shards.

    Attributes:
        n_shards: The number of shards.
        dimensions: The numeric, string, date or timestamp columns that readers will filter on.
        bits: Each dimension is quantised into `2 ** bits` bins.
        balance: With `rows`, shard row counts differ by at most one. With `bytes`, each shard's
            size differs from the mean by at most the size of the largest document.
    """

    n_shards: int = 16
    dimensions: tuple[str, ...] = ("lang", "source", "n_chars")
    bits: int = 10
    balance: str = "rows"

    def __post_init__(self):
        if self.n_shards < 1 or self.balance not in BALANCE_MODES:
            raise ValueError(
                f"give at least one shard, and balance one of {', '.join(BALANCE_MODES)}"
            )
        if not (
            1 <= self.bits <= 16
            and 1 <= self.bits * len(self.dimensions) <= MAX_INDEX_BITS
        ):
            raise ValueError(
                f"give 1 to 16 bits a dimension, and 1 to {MAX_INDEX_BITS} in all"
            )

    @property
    def axes(self) -> list[str]:
        """The internal column aliases for the dimensions."""
        return [f"axis_{index}" for index in range(len(self.dimensions))]


def _quote_identifier(name: str) -> str:
    return "`{}`".format(name.replace("`", "``"))


def _to_sortable_column(documents: DataFrame, name: str) -> Column:
    """Return a dimension column as a type that sorts identically in Spark and NumPy."""
    is_string = isinstance(documents.schema[name].dataType, StringType)
    return (
        col(_quote_identifier(name)).cast("binary")
        if is_string
        else col(_quote_identifier(name))
    )


def _compute_quantile_bins(
    points: DataFrame, settings: ShardSettings
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the lower bounds and IDs of the non-empty quantile bins for each axis.

    Values are binned by their exact mid-rank percentile. Bins are therefore roughly equal in size
    even for skewed columns, and there are at most `2 ** bits` per axis to collect.
    """
    axes = settings.axes
    masked_axes = [when(col("axis") == axis, col(axis)).alias(axis) for axis in axes]
    value_counts = (
        points.withColumn("axis", explode(lit(axes)))
        .groupBy("axis", *masked_axes)
        .count()
    )
    ranked = number_rows(value_counts, ["axis", *axes], "count")
    n_rows = max(ranked.weight // len(axes), 1)
    bin_expr = f"(2 * (weight_before % {n_rows}) + count) * {2**settings.bits}BD div {2 * n_rows}"
    bins = ranked.rows.groupBy("axis", expr(bin_expr).alias("cell"))
    bins = (
        bins.agg(*(F.min(axis).alias(axis) for axis in axes)).toArrow().sort_by("cell")
    )
    bins_per_axis = (bins.select([axis, "cell"]).drop_null() for axis in axes)
    return [
        (axis_bins[0].to_numpy(), axis_bins[1].to_numpy())
        for axis_bins in bins_per_axis
    ]


def _quantise(
    values: pa.Array, lower_bounds: np.ndarray, bin_ids: np.ndarray
) -> np.ndarray:
    quantised = np.zeros(len(values), np.int64)
    insertion_points = np.searchsorted(
        lower_bounds, values.drop_null().to_numpy(zero_copy_only=False), "right"
    )
    quantised[values.is_valid().to_numpy(zero_copy_only=False)] = bin_ids[
        insertion_points - 1
    ]
    return quantised


def _with_curve_index(points: DataFrame, settings: ShardSettings) -> DataFrame:
    with scratch_scope():
        bins_by_axis = dict(
            zip(settings.axes, _compute_quantile_bins(points, settings), strict=True)
        )

    def compute_curve_index(batch: pa.RecordBatch) -> dict:
        cells = np.stack(
            [_quantise(batch[axis], *bins) for axis, bins in bins_by_axis.items()]
        )
        return {"curve_index": hilbert_index(cells, settings.bits)}

    return map_batches(
        points, compute_curve_index, "curve_index bigint", settings.axes, points.columns
    )


def _assign_shards_by_position(
    ranked: NumberedRows, settings: ShardSettings
) -> DataFrame:
    """Add each row's `shard`, and the position of that shard's `first` row."""
    n_shards = settings.n_shards
    if settings.balance == "rows":
        shard_expr = (
            f"int(position * {n_shards}BD div {max(ranked.n_rows, 1)}) AS shard"
        )
        shard_start_expr = (
            f"(shard * {ranked.n_rows}BD + {n_shards - 1}) div {n_shards} AS first"
        )
        return ranked.rows.selectExpr("*", shard_expr).selectExpr("*", shard_start_expr)
    shard_expr = f"int((2 * weight_before + size) * {n_shards}BD div {2 * max(ranked.weight, 1)})"
    sharded = checkpoint_to_parquet(
        ranked.rows.selectExpr("*", f"{shard_expr} AS shard")
    )
    shard_starts = sharded.groupBy("shard").agg(F.min("position").alias("first"))
    return sharded.join(broadcast(shard_starts), "shard")


@pins_result
def assign_shards(
    documents: DataFrame,
    settings: ShardSettings = ShardSettings(),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Assign each document a shard and a slot (its row index within the shard).

    Null dimension values sort first on their axis. Within a cell, documents are sorted by
    dimensions, text checksum and ID, so duplicates are adjacent and compress well. A skewed cell is
    split like any other range of the curve, and duplicate rows each get their own slot. Texts are
    never split, and null texts are treated as empty. If there are fewer rows than shards, some
    shards are empty. Empty input produces empty output.

    Args:
        documents: Rows with `doc_id`, `text` and the dimension columns.
        settings: The clustering and sharding settings.
        columns: The columns to keep; defaults to all. Omit `text` to avoid shuffling it.

    Returns:
        One row per input row: the selected `columns` nested in a `document` struct, so any column
        names are allowed; `size`, the text length in UTF-8 bytes plus one; `text_crc32`;
        `curve_index`; `shard`; and `slot`, numbered consecutively from 0.
    """
    text_bytes = expr("coalesce(binary(string(text)), X'')")
    axes = zip(settings.dimensions, settings.axes, strict=True)
    points = documents.select(
        struct(*map(_quote_identifier, columns or documents.columns)).alias("document"),
        *(_to_sortable_column(documents, name).alias(axis) for name, axis in axes),
        crc32(text_bytes).alias("text_crc32"),
        (octet_length(text_bytes).cast("bigint") + 1).alias("size"),
        "doc_id",
        monotonically_increasing_id().alias("row_id"),
    )
    sort_keys = [
        "curve_index",
        *settings.axes,
        "text_crc32",
        "size",
        "doc_id",
        "row_id",
    ]
    ranked = number_rows(
        _with_curve_index(checkpoint_to_parquet(points), settings), sort_keys, "size"
    )
    return _assign_shards_by_position(ranked, settings).selectExpr(
        "document",
        "size",
        "text_crc32",
        "curve_index",
        "shard",
        "position - first AS slot",
    )


@scratch_scope()
def write_shards(
    documents: DataFrame, folder: str, settings: ShardSettings = ShardSettings()
) -> None:
    """Write documents to a new folder as one Parquet file per shard, sorted by slot.

    The `bounds` table is written last, so it doubles as a completion marker. It holds each shard's
    `n_rows`, `size`, and the minimum (`least`) and maximum (`greatest`) of each dimension.
    """
    sharded = assign_shards(documents, settings)
    # Write an empty file first to preserve the schema even if there are no documents.
    sharded.drop("shard").limit(0).write.parquet(f"{folder}/{_SHARDS}/shard=-1")
    partitioned = sharded.repartitionById(
        settings.n_shards, "shard"
    ).sortWithinPartitions("shard", "slot")
    partitioned.write.partitionBy("shard").parquet(f"{folder}/{_SHARDS}", "append")

    def aggregate_dimensions(agg_func) -> Column:
        values = (
            agg_func(col("document")[name]).alias(name) for name in settings.dimensions
        )
        return struct(*values)

    bounds = sharded.groupBy("shard").agg(
        count("*").alias("n_rows"),
        F.sum("size").alias("size"),
        aggregate_dimensions(F.min).alias("least"),
        aggregate_dimensions(F.max).alias("greatest"),
    )
    bounds.write.parquet(f"{folder}/{_BOUNDS}")


def find_overlapping_shards(
    spark: SparkSession, folder: str, ranges: Mapping[str, tuple]
) -> list[int]:
    """Return the IDs of the shards whose min/max bounds overlap `ranges` (see `read_shards`)."""
    bounds = spark.read.parquet(escape_glob(f"{folder}/{_BOUNDS}"))
    for name, (low, high) in ranges.items():
        bounds = bounds.filter(
            (col("greatest")[name] >= low) & (col("least")[name] <= high)
        )
    return sorted(shard for (shard,) in bounds.select("shard").collect())


def read_shards(
    spark: SparkSession, folder: str, ranges: Mapping[str, tuple] | None = None
) -> DataFrame:
    """Read sharded documents with their original columns.

    Args:
        spark: The Spark session.
        folder: The output folder of `write_shards`.
        ranges: Inclusive `(low, high)` filters for any of the dimensions. Nulls never match. Only
            the shards whose bounds overlap these ranges are scanned.
    """
    df = spark.read.parquet(escape_glob(f"{folder}/{_SHARDS}"))
    df = df.filter(
        col("shard").isin(find_overlapping_shards(spark, folder, ranges or {}))
    )
    for name, (low, high) in (ranges or {}).items():
        df = df.filter(col("document")[name].between(low, high))
    return df.select("document.*")
