"""An append-only log of file arrivals in a growing archive, used as a streaming source.

Streaming directly from the archive would list every image on every trigger and track all their
names. Instead, the log has one small Parquet file per delivery. Because it is append-only, a
stream only needs to store its offset into the log.
"""

import json
import time
from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starstreak.filesystem import (
    escape_glob,
    exists,
    resolve_hadoop_path,
    read_bytes,
    write_bytes,
)
from starstreak.scratch import scratch_scope
from starstreak.sources.archive import (
    resolve_existing_folder,
    list_nights,
    night_times,
    filter_nightly_files,
    with_location,
)
from starstreak.sources.listing import describe_files
from starstreak.sources.parquet import read_parquet

_SCHEMA = (
    "path string, modified_at timestamp_ntz, length bigint, night string, tag string"
)
_FILES_PER_PART = 1000

# File systems that reliably update a directory's modification time when a file is added.
_SCHEMES_WITH_FOLDER_TIMES = ("file", "hdfs", "webhdfs")


class ArrivalLog:
    """A log that records each `<night>/<name>.fits` in an archive once, in delivery order.

    Producers can register files with `announce`, which avoids listing the archive. Otherwise,
    `scan` discovers them. Files must arrive by atomic rename, and the log supports only one
    writer at a time.

    Args:
        spark: The Spark session.
        folder: The directory that stores the log.
        root: The archive's root directory.
        clock_margin: Tolerance in seconds for the archive's timestamp granularity and clock lag.
            A directory modified within this margin is listed again by the next scan.
    """

    def __init__(
        self, spark: SparkSession, folder: str, root: str, clock_margin: float = 300
    ):
        self.spark = spark
        self._root = resolve_existing_folder(spark, root)
        self._margin = clock_margin
        self._entries = f"{folder}/entries"
        self._scanned = f"{folder}/scanned_nights.json"

    def entries(self) -> DataFrame:
        """Return all logged files in the same format as `list_archive`."""
        return with_location(
            read_parquet(self.spark, self._made_folder(), _SCHEMA), self._root
        )

    def stream(self, files_per_batch: int = 100_000) -> DataFrame:
        """Return the log entries as a stream that resumes after the last processed delivery."""
        reader = self.spark.readStream.schema(_SCHEMA)
        reader = reader.option(
            "maxFilesPerTrigger", max(files_per_batch // _FILES_PER_PART, 1)
        )
        return with_location(
            reader.parquet(escape_glob(self._made_folder())), self._root
        )

    @scratch_scope()
    def announce(self, paths: Sequence[str]) -> None:
        """Log files or whole nights, given as paths relative to the root. This is idempotent."""
        files = filter_nightly_files(
            describe_files(self.spark, self._root, paths)
        ).distinct()
        self._append(files, {path.partition("/")[0] for path in paths})

    @scratch_scope()
    def scan(self) -> list[str]:
        """Log new files from nights modified since the last scan, and return those nights.

        Object stores have no directory modification times, so there the executors list every
        night. Scan state is saved last, so a scan that fails earlier is simply repeated.
        """
        cutoff_ms = 1000 * (time.time() - self._margin)
        mtimes = night_times(self.spark, self._root)
        previous_mtimes = self._scanned_times()
        changed_nights = [
            night for night in mtimes if previous_mtimes.get(night) != mtimes[night]
        ]
        if changed_nights:
            self._append(
                list_nights(self.spark, self._root, changed_nights), set(changed_nights)
            )
            stable_mtimes = {
                night: mtime for night, mtime in mtimes.items() if 0 < mtime < cutoff_ms
            }
            write_bytes(self.spark, self._scanned, json.dumps(stable_mtimes).encode())
        return changed_nights

    def _scanned_times(self) -> dict[str, int]:
        has_reliable_mtimes = self._root.partition(":")[0] in _SCHEMES_WITH_FOLDER_TIMES
        if has_reliable_mtimes and exists(self.spark, self._scanned):
            with suppress(json.JSONDecodeError):
                return json.loads(read_bytes(self.spark, self._scanned))
        return {}

    def _append(self, files: DataFrame, nights: set[str]) -> None:
        if exists(self.spark, self._entries):
            logged_df = self.entries().filter(col("night").isin(sorted(nights)))
            files = files.join(logged_df, "path", "left_anti")
            if files.isEmpty():
                return
        sorted_df = (
            files.drop("location").hint("rebalance").sortWithinPartitions("path")
        )
        sorted_df.write.option("maxRecordsPerFile", _FILES_PER_PART).parquet(
            self._entries, "append"
        )

    def _made_folder(self) -> str:
        filesystem, path = resolve_hadoop_path(self.spark, self._entries)
        filesystem.mkdirs(path)
        return self._entries
