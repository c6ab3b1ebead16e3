"""Exact, skew-tolerant medians and order statistics.

Spark's `median` collects a group's values in one task, and a single night, star or disperser can
account for much of a table. This module checks group sizes first. Groups too large for one task
use histogram-based selection, which repeatedly narrows the value range containing the target
rank until few enough values remain to sort.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, percentile, row_number, when

from starstreak.functions.sql import aliased_columns
from starstreak.operators.lookup import broadcast_if_small
from starstreak.scratch import checkpoint_df, checkpoint_to_parquet

GROUP_LIMIT_SETTING = "spark.starstreak.groupLimitRows"
_DEFAULT_GROUP_LIMIT = 100_000
_HISTOGRAM_BINS = 4096
_MEDIAN_RANKS_EXPR = "array((n + 1) DIV 2, n DIV 2 + 1)"


def _get_group_limit(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(GROUP_LIMIT_SETTING, str(_DEFAULT_GROUP_LIMIT))
    )


def _group_key_expr(keys: Sequence[str]) -> str:
    """Build SQL that wraps the keys in a struct, for use as a null-safe join key."""
    return f"struct({', '.join(keys) or '0'})"


def _narrow_ranges(values: DataFrame, ranges: DataFrame, limit: int) -> DataFrame:
    """Narrow each range to the histogram bin that contains its target rank.

    A range of at most `limit` rows gets one bin per value, so it resolves to a single value. In
    larger ranges, the minimum and maximum get their own bins so that every pass makes progress.
    """
    fraction_expr = "nanvl(try_divide(value / 2 - low / 2, high / 2 - low / 2), 0D)"
    bin_expr = f"""CASE WHEN n_rows <= {limit} THEN value
                    WHEN value = low THEN -1D
                    WHEN value = high THEN {_HISTOGRAM_BINS + 1}D
                    ELSE rint({_HISTOGRAM_BINS} * coalesce({fraction_expr}, 0D)) END"""
    search_ranges = ranges.select("grouping", "n_rows", "low", "high").distinct()
    histogram = (
        values.join(broadcast_if_small(search_ranges), "grouping")
        .filter("value >= low AND value <= high")
        .groupBy("grouping", *aliased_columns(range_start="low", cell=bin_expr))
        .agg(
            *aliased_columns(
                weight="sum(weight)",
                n_rows="count(*)",
                low="min(value)",
                high="max(value)",
            )
        )
    )
    weight_below_expr = "sum(weight) OVER (PARTITION BY grouping, range_start ORDER BY cell) - weight AS below"
    target_ranks = ranges.selectExpr(
        "grouping", "low AS range_start", "n", "slot", "rank"
    )
    return (
        histogram.selectExpr("*", weight_below_expr)
        .join(broadcast_if_small(target_ranks), ["grouping", "range_start"])
        .filter("rank > below AND rank <= below + weight")
        .selectExpr(
            "grouping", "n", "slot", "rank - below AS rank", "n_rows", "low", "high"
        )
    )


def select_order_statistics(
    rows: DataFrame,
    keys: Sequence[str],
    value_expr: str,
    ranks_expr: str,
    weight: str = "1L",
) -> DataFrame:
    """Compute exact order statistics over the non-null values of each group.

    Args:
        rows: The input DataFrame. It is scanned several times, so checkpointing is recommended.
        keys: The grouping columns.
        value_expr: SQL expression for the numeric value to rank.
        ranks_expr: SQL expression for an array of ranks from 1 to `n`, the group's total weight.
        weight: SQL expression for the number of values each row represents.

    Returns:
        One row per group and rank: the keys, `n`, `slot` (the index in `ranks_expr`) and `value`.
    """
    limit = _get_group_limit(rows)
    values = rows.selectExpr(
        f"{_group_key_expr(keys)} AS grouping",
        f"double({value_expr}) AS value",
        f"bigint({weight}) AS weight",
    ).filter("value IS NOT NULL")
    group_stats = values.groupBy("grouping").agg(
        *aliased_columns(
            n="sum(weight)", n_rows="count(*)", low="min(value)", high="max(value)"
        )
    )
    ranges = checkpoint_to_parquet(
        group_stats.selectExpr("*", f"posexplode({ranks_expr}) AS (slot, rank)")
    )
    while not ranges.filter(f"n_rows > {limit} AND low < high").isEmpty():
        ranges = checkpoint_to_parquet(_narrow_ranges(values, ranges, limit))
    selected = _narrow_ranges(values, ranges, limit)
    return selected.selectExpr(
        *(f"grouping.{key}" for key in keys), "n", "slot", "low AS value"
    )


@dataclass(frozen=True)
class MedianGroups:
    """Grouped rows that support skew-tolerant medians. Create with `prepare_median_groups`."""

    rows: DataFrame
    keys: Sequence[str]
    fit_in_a_task: bool

    def agg(self, medians: dict[str, str], **aggregates: str) -> DataFrame:
        """Return one row per group with the keys, the named SQL `aggregates`, then the `medians`.

        Medians ignore nulls and average the two middle values when the count is even.
        """
        if self.fit_in_a_task:
            return self._agg_by_sorting(medians, aggregates)
        result = self.rows.groupBy(*self.keys).agg(
            *aliased_columns(**aggregates, n_rows="count(*)")
        )
        for name, value_expr in medians.items():
            middle_values = select_order_statistics(
                self.rows, self.keys, value_expr, _MEDIAN_RANKS_EXPR
            )
            group_medians = middle_values.groupBy(*self.keys).agg(
                avg("value").alias(name)
            )
            result = self._attach(result, group_medians)
        return result.select(*self.keys, *aggregates, *medians)

    def with_median(self, name: str, value_expr: str) -> "MedianGroups":
        """Return a copy with the group median of `value_expr` added to every row."""
        if self.fit_in_a_task:
            median = percentile(expr(value_expr), 0.5).over(
                Window.partitionBy(*self.keys)
            )
            return replace(self, rows=self.rows.withColumn(name, median))
        return replace(
            self,
            rows=self._attach(self.rows, checkpoint_df(self.agg({name: value_expr}))),
        )

    def _agg_by_sorting(
        self, medians: dict[str, str], aggregates: dict[str, str]
    ) -> DataFrame:
        def middle_value_or_null(value: Column) -> Column:
            rank_window = Window.partitionBy(*self.keys).orderBy(value.asc_nulls_last())
            full_window = rank_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            rank_offset = (
                row_number().over(rank_window)
                - (count(value).over(full_window) + 1) / 2
            )
            return when(F.abs(rank_offset) < 1, value)

        middle_columns = {
            name: middle_value_or_null(expr(value_expr))
            for name, value_expr in medians.items()
        }
        groups = self.rows.withColumns(middle_columns).groupBy(*self.keys)
        return groups.agg(
            *aliased_columns(**aggregates), *(avg(name).alias(name) for name in medians)
        )

    def _attach(self, rows: DataFrame, group_stats: DataFrame) -> DataFrame:
        join_key_expr = f"{_group_key_expr(self.keys)} AS grouping"
        keyed_stats = group_stats.selectExpr(join_key_expr, "*").drop(*self.keys)
        return (
            rows.selectExpr(join_key_expr, "*")
            .join(keyed_stats, "grouping", "left")
            .drop("grouping")
        )


def prepare_median_groups(rows: DataFrame, keys: Sequence[str]) -> MedianGroups:
    """Checkpoint `rows` and check for oversized groups. Pass only the required columns."""
    checkpointed = checkpoint_to_parquet(rows)
    oversized_groups = (
        checkpointed.groupBy(*keys).count().filter(f"count > {_get_group_limit(rows)}")
    )
    return MedianGroups(checkpointed, keys, fit_in_a_task=oversized_groups.isEmpty())


def compute_global_median(rows: DataFrame, value_expr: str) -> float | None:
    """Compute the exact median of `value_expr` over all rows. Scans the input several times."""
    if rows.count() <= _get_group_limit(rows):
        return rows.selectExpr(f"median({value_expr})").first()[0]
    return (
        select_order_statistics(rows, [], value_expr, _MEDIAN_RANKS_EXPR)
        .selectExpr("avg(value)")
        .first()[0]
    )
