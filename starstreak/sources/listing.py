"""Distributed file listing that runs on the executors and returns a DataFrame."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from starstreak.filesystem import (
    resolve_arrow_path,
    list_subdirectories,
    list_child_names,
    uses_direct_io,
)
from starstreak.operators.batches import BatchIterator
from starstreak.scratch import checkpoint_to_parquet
from starstreak.session import session_settings
from starstreak.shipping import ship_package
from starstreak.sources.parquet import empty_dataframe

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# `length` is null for directories.
_ENTRY = pa.schema(
    {"path": pa.string(), "modified_ms": pa.int64(), "length": pa.int64()}
)
_ENTRIES_AT_ONCE = 10_000
_PLACES_AT_ONCE = 256


def binary_files(spark: SparkSession, locations: Sequence[str]) -> DataFrame:
    """Scan paths as `binaryFile`, recursing into directories for visible, non-empty files."""
    # By default, Spark launches one listing task per location.
    n_tasks = spark.conf.get(_LISTING_TASKS, str(spark.sparkContext.defaultParallelism))
    # Globbing is off because Hadoop can't match a pattern against a name with a colon.
    reader = spark.read.option("__globPaths__", False).option(
        "recursiveFileLookup", True
    )
    with session_settings(spark, {_LISTING_TASKS: n_tasks}):
        return reader.load(list(locations), "binaryFile", _BINARY_FILE_SCHEMA)


def _is_visible(name: str) -> bool:
    return not name.startswith((".", "_")) and not name.endswith("._COPYING_")


def _entries(root: str, folder: str) -> Iterator[dict]:
    filesystem, path = resolve_arrow_path(f"{root}/{folder}")
    for entry in filesystem.get_file_info(
        FileSelector(path.rstrip("/"), allow_not_found=True)
    ):
        with suppress(UnicodeDecodeError):
            if _is_visible(entry.base_name) and entry.type in (
                FileType.File,
                FileType.Directory,
            ):
                yield {
                    "path": f"{folder}/{entry.base_name}".removeprefix("/"),
                    "modified_ms": (entry.mtime_ns or 0) // 10**6,
                    "length": entry.size if entry.is_file else None,
                }


def _list_in_tasks(
    spark: SparkSession,
    root: str,
    folders: Sequence[str],
    enter: Callable[[str], object] | None,
) -> Iterator[DataFrame]:
    """Yield one listing per directory level, collecting only subdirectory paths to the driver."""

    def list_directories(batches: BatchIterator) -> BatchIterator:
        for folder in (
            name for batch in batches for name in batch["folder"].to_pylist()
        ):
            for entries in batched(_entries(root, folder), _ENTRIES_AT_ONCE):
                yield pa.RecordBatch.from_pylist(entries, _ENTRY)

    ship_package(spark)
    while folders:
        folders_df = spark.createDataFrame(pa.table({"folder": folders}))
        listing = checkpoint_to_parquet(
            folders_df.mapInArrow(list_directories, from_arrow_schema(_ENTRY))
        )
        yield listing
        subdirs = (
            listing.where("length IS NULL").select("path").collect() if enter else []
        )
        folders = [path for (path,) in subdirs if enter(path)]


def _list_through_hadoop(
    spark: SparkSession, root: str, places: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield one listing per batch of paths. Spark collects a batch's file names on the driver."""
    for path_batch in batched(places, _PLACES_AT_ONCE):
        listing = binary_files(
            spark, [f"{root}/{path}" for path in path_batch]
        ).selectExpr(
            f"substring(path, {len(root) + 2}) AS path",
            "unix_millis(modificationTime) AS modified_ms",
            "length",
        )
        # Spark partitions by file size, which creates far too many tasks for a metadata-only scan.
        yield checkpoint_to_parquet(
            listing.coalesce(spark.sparkContext.defaultParallelism)
        )


def _build_listing(spark: SparkSession, parts: Iterator[DataFrame]) -> DataFrame:
    entries = reduce(
        DataFrame.union, parts, empty_dataframe(spark, from_arrow_schema(_ENTRY))
    )
    return entries.where("length > 0").selectExpr(
        "path",
        "timestampadd(MILLISECOND, modified_ms, TIMESTAMP_NTZ '1970-01-01') AS modified_at",
        "length",
    )


def list_files(
    spark: SparkSession,
    root: str,
    folders: Sequence[str],
    enter: Callable[[str], object] | None = None,
) -> DataFrame:
    """List the `path`, `modified_at` and `length` of the visible, non-empty files in `folders`.

    The listing is materialized, so all downstream queries see the same snapshot. Hadoop can't limit
    recursion depth, so on storage without direct I/O the listing also includes deeper files.

    Args:
        spark: The Spark session.
        root: A fully qualified location with no trailing slash. All paths are relative to it.
        folders: The directories to list. Use an empty string for the root itself.
        enter: A predicate on a subdirectory's path that decides whether to recurse into it.
    """
    if uses_direct_io(spark, root):
        return _build_listing(spark, _list_in_tasks(spark, root, folders, enter))
    if "" in folders:
        excluded = {
            name
            for name in list_subdirectories(spark, f"{root}/")
            if not (enter and enter(name))
        }
        folders = [
            name for name in list_child_names(spark, f"{root}/") if name not in excluded
        ]
    return describe_files(spark, root, list(filter(_is_visible, folders)))


def describe_files(spark: SparkSession, root: str, paths: Sequence[str]) -> DataFrame:
    """Return the same metadata as `list_files` for known paths, without accessing other files."""
    return _build_listing(spark, _list_through_hadoop(spark, root, paths))
