"""Skew-tolerant pairing of consecutive rows within each group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starstreak.scratch import checkpoint_df


def pair_consecutive_rows(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each adjacent pair of rows as the keys plus `this` and `next` structs of the other columns.

    `order_by` must be unique within a group; nulls sort first. A window over whole groups would
    sort a skewed group in a single task. Instead, rows are range-partitioned and paired within
    each partition. The first and last rows of each partition supply the pairs that span partition
    boundaries.
    """
    keys_sql = ", ".join(keys)
    value_columns = [name for name in rows.columns if name not in (*keys, *order_by)]
    partitioned = checkpoint_df(
        rows.repartitionByRange(*keys, *order_by).selectExpr(
            *keys,
            f"struct({', '.join([*order_by, *value_columns])}) AS this",
            "spark_partition_id() AS piece",
        )
    )
    within_partition_pairs = partitioned.selectExpr(
        *keys,
        "this",
        f"lead(this) OVER (PARTITION BY piece, {keys_sql} ORDER BY this) AS next",
    )
    by_partition = partitioned.selectExpr(
        "piece", f"struct({keys_sql}, this) AS row"
    ).groupBy("piece")
    group_window = f"OVER (PARTITION BY {keys_sql} ORDER BY piece, this)"
    cross_partition_pairs = (
        by_partition.agg(expr("array(min(row), max(row)) AS ends"))
        .selectExpr("piece", "inline(ends)")
        .selectExpr(
            *keys,
            "this",
            f"IF(lead(piece) {group_window} != piece, lead(this) {group_window}, NULL) AS next",
        )
    )
    return within_partition_pairs.unionByName(cross_partition_pairs).filter(
        "next IS NOT NULL"
    )
