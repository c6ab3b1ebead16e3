"""Assign global row numbers without moving all rows to a single partition."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, monotonically_increasing_id

from starstreak.functions.sql import aliased_columns
from starstreak.llm.arrays import lengths_to_offsets
from starstreak.llm.documents import with_join_hint
from starstreak.scratch import checkpoint_to_parquet

# `monotonically_increasing_id` stores the partition id above this many low bits.
_ROW_BITS = 33


@dataclass(frozen=True)
class NumberedRows:
    """Globally numbered rows and their totals.

    Attributes:
        rows: Each row with its zero-based `position` and `weight_before`, the cumulative weight
            of the preceding rows.
        n_rows: The total row count.
        weight: The total weight of all rows.
    """

    rows: DataFrame
    n_rows: int
    weight: int


def number_rows(
    rows: DataFrame, order_by: list[str], weight_expr: str = "1L"
) -> NumberedRows:
    """Range-partition, sort and checkpoint rows, then number them using per-partition offsets.

    Only per-partition totals are collected and broadcast. Later sort columns spread a hot key in a
    leading column across tasks, so `order_by` should end with a unique tiebreaker.

    Args:
        rows: The input, which is evaluated twice because Spark samples it to choose range bounds.
        order_by: The columns to sort by, nulls first.
        weight_expr: A SQL expression for each row's integer weight.
    """
    sorted_rows = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    checkpointed = checkpoint_to_parquet(
        sorted_rows.withColumn("_row", monotonically_increasing_id())
    )
    checkpointed = checkpointed.selectExpr(
        "*", f"shiftright(_row, {_ROW_BITS}) AS _range"
    )
    totals = checkpointed.groupBy("_range").agg(
        *aliased_columns(n_rows="count(*)", weight=f"sum({weight_expr})")
    )
    totals = totals.toArrow().sort_by("_range")
    row_offsets, weight_offsets = (
        lengths_to_offsets(totals[name].to_numpy()) for name in ("n_rows", "weight")
    )
    offsets = pa.table(
        {
            "_range": totals["_range"],
            "_rows": row_offsets[:-1],
            "_weight": weight_offsets[:-1],
        }
    )
    running_sum = f"sum({weight_expr}) OVER (PARTITION BY _range ORDER BY _row)"
    numbered = checkpointed.join(
        broadcast(rows.sparkSession.createDataFrame(offsets)), "_range"
    ).select(
        *rows.columns,
        *aliased_columns(
            position=f"_rows + _row % {2**_ROW_BITS}",
            weight_before=f"_weight + {running_sum} - {weight_expr}",
        ),
    )
    return NumberedRows(numbered, int(row_offsets[-1]), int(weight_offsets[-1]))


def number_in_groups(
    rows: DataFrame, group_col: str, order_by: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Number rows within groups of any size. `group_col` must not contain nulls.

    Returns:
        The rows with their zero-based `position` in the group and the group statistics, and one
        row per group with those statistics: `group_size` and `group_start`, its global row offset.
    """
    numbered = number_rows(rows, [group_col, *order_by]).rows.drop("weight_before")
    aggregates = aliased_columns(group_start="min(position)", group_size="count(*)")
    group_stats = checkpoint_to_parquet(numbered.groupBy(group_col).agg(*aggregates))
    joined = numbered.join(with_join_hint(group_stats), group_col)
    return joined.withColumn("position", expr("position - group_start")), group_stats
