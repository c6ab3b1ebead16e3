"""Broadcast lookup tables where possible to avoid shuffling the large side of a join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from starstreak.scratch import checkpoint_df

BROADCAST_LIMIT_SETTING = "spark.starstreak.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 256 * 2**20

# Spark estimates sizes from compressed files; rows in memory may be this many times larger.
_SIZE_EXPANSION_FACTOR = 128


def _estimate_size_bytes(rows: DataFrame) -> int:
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _field_bytes_expr(field: StructField) -> str:
    if isinstance(field.dataType, StringType | BinaryType):
        return f"16L + coalesce(octet_length(`{field.name}`), 0)"
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        return f"16L + 4L * coalesce(octet_length(string(`{field.name}`)), 0)"
    return "8L"


def _measure_size_bytes(rows: DataFrame) -> int:
    row_bytes_expr = " + ".join(_field_bytes_expr(field) for field in rows.schema)
    return rows.selectExpr(f"coalesce(sum({row_bytes_expr}), 0)").first()[0]


def plan_broadcast(
    rows: DataFrame, default_limit: int = _DEFAULT_BROADCAST_LIMIT
) -> tuple[DataFrame, bool]:
    """Return the hinted DataFrame for `broadcast_if_small` and whether it will be broadcast."""
    limit = int(rows.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(default_limit)))
    if _estimate_size_bytes(rows) * _SIZE_EXPANSION_FACTOR <= limit:
        return broadcast(rows), True
    checkpointed = checkpoint_df(rows)
    if _measure_size_bytes(checkpointed) <= limit:
        return broadcast(checkpointed), True
    return checkpointed.hint("merge"), False


def broadcast_if_small(
    rows: DataFrame, default_limit: int = _DEFAULT_BROADCAST_LIMIT
) -> DataFrame:
    """Mark the lookup side of a join for broadcast if it is within the size limit.

    Tables with a very small size estimate are marked immediately. Others are checkpointed and
    measured, which costs far less than shuffling images or samples. Above
    `spark.starstreak.broadcastLimitBytes` (`default_limit` if unset), the join falls back to a
    sort-merge join, which can spill to disk and lets adaptive query execution handle skewed keys.
    """
    return plan_broadcast(rows, default_limit)[0]
