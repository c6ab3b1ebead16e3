"""Idempotent Parquet writers."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull
from pyspark.sql.types import StructType

from starstreak.filesystem import exists
from starstreak.scratch import checkpoint_df, scratch_scope
from starstreak.sources.parquet import empty_dataframe, read_parquet

_WRITERS_PER_PARTITION = 4
_CATALOG_UTILS_CLASS = "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils"


def save_table(
    rows: DataFrame, folder: str, name: str, partition_by: Sequence[str] = (), **options
) -> DataFrame:
    """Overwrite the Parquet table `name` under `folder` and read it back."""
    table_path = f"{folder}/{name}"
    writer = rows.write.partitionBy(*partition_by).option(
        "partitionOverwriteMode", "static"
    )
    writer.options(**options).parquet(table_path, "overwrite")
    return read_parquet(rows.sparkSession, table_path, rows.schema)


@dataclass(frozen=True)
class PartitionedTable:
    """A plain Parquet table partitioned by night or by a hash bucket of its keys.

    Updates rewrite only the affected partitions. Spark stages the new files and commits them once
    all tasks have succeeded, so task retries and aborted jobs leave no partial output visible to
    readers. Concurrent writers must write to disjoint partitions.

    Attributes:
        spark: The Spark session.
        location: The table's root directory.
        schema: The table schema, as a DDL string.
        keys: The non-null key columns that `upsert` matches on. They must determine the night.
        buckets: If set, the number of hash buckets to partition by instead of `night`.
    """

    spark: SparkSession
    location: str
    schema: str
    keys: Sequence[str]
    buckets: int | None = None

    def exists(self) -> bool:
        """Return whether the table directory exists."""
        return exists(self.spark, self.location)

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table does not exist."""
        return self._stored().select(*self._columns)

    def read_beside(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions that `rows` map to."""
        values = [
            row[0] for row in rows.selectExpr(self._folder_value).distinct().collect()
        ]
        predicate = col(self._folder_column).isin(
            [value for value in values if value is not None]
        )
        if None in values:
            predicate |= isnull(self._folder_column)
        return self._stored().filter(predicate).select(*self._columns)

    def without_stored(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose keys are not in the table. Stored keys are never broadcast."""
        if not self.exists():
            return rows
        return rows.join(
            self.read_beside(rows).hint("merge"), list(self.keys), "left_anti"
        )

    def replace_all(self, rows: DataFrame) -> None:
        """Overwrite the whole table. The table is empty while `rows` is being computed."""
        self._write(rows, "static")

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions that `rows` map to (dynamic partition overwrite)."""
        self._write(rows, "dynamic")

    def empty_nights(self, nights: Iterable[str | None]) -> None:
        """Truncate the given night partitions, which `replace_partitions` cannot do."""
        catalog_utils = getattr(self.spark._jvm, _CATALOG_UTILS_CLASS)
        empty_df = empty_dataframe(self.spark, self.schema).drop("night")
        for night in nights:
            path = f"{self.location}/{catalog_utils.getPartitionPathString('night', night)}"
            if exists(self.spark, path):
                empty_df.write.parquet(path, "overwrite")

    @scratch_scope()
    def upsert(self, updates: DataFrame) -> None:
        """Insert rows, replacing all existing rows with the same keys. This is idempotent."""
        if self.exists():
            updates = checkpoint_df(updates.select(*self._columns))
            unchanged = self.read_beside(updates).join(
                updates, list(self.keys), "left_anti"
            )
            updates = unchanged.unionByName(updates)
        self.replace_partitions(updates)

    @cached_property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    @property
    def _folder_column(self) -> str:
        return "bucket" if self.buckets else "night"

    @property
    def _folder_value(self) -> str:
        if self.buckets:
            return f"pmod(xxhash64({', '.join(self.keys)}), {self.buckets})"
        return "night"

    def _stored(self) -> DataFrame:
        schema = f"{self.schema}, bucket bigint" if self.buckets else self.schema
        if not self.exists():
            return empty_dataframe(self.spark, schema)
        return read_parquet(self.spark, self.location, schema)

    def _write(self, rows: DataFrame, overwrite_mode: str) -> None:
        partition_col = self._folder_column
        salted = rows.selectExpr(
            *(name for name in self._columns if name != partition_col),
            f"{self._folder_value} AS {partition_col}",
            f"pmod(hash({self.keys[0]}), {_WRITERS_PER_PARTITION}) AS salt",
        )
        # Salting spreads a skewed night over a few tasks; rebalancing coalesces or splits by size.
        writer = (
            salted.hint("rebalance", partition_col, "salt")
            .drop("salt")
            .write.partitionBy(partition_col)
        )
        writer.option("partitionOverwriteMode", overwrite_mode).parquet(
            self.location, "overwrite"
        )
