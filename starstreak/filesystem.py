"""Shared storage access through Hadoop, or through Arrow where direct I/O is enabled for tasks.

Hadoop supports every file system configured in the session, but Python tasks can only use it
through Spark's readers and writers, which operate on whole files. Arrow lets a task list a
directory or read a few image rows directly, but does not use the session's configuration.
"""

import functools
import re

import pyarrow.fs
from pyspark.sql import SparkSession

DIRECT_SCHEMES_SETTING = "spark.starstreak.directSchemes"

_URI = re.compile(
    r"(?P<scheme>[^:/]+):(?://(?P<authority>[^/]*))?(?P<path>.*)", re.DOTALL
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Fully qualify a relative path, absolute path or URI to match Spark's file listings."""
    filesystem, path = resolve_hadoop_path(spark, location)
    return filesystem.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Check whether a file or directory exists."""
    filesystem, path = resolve_hadoop_path(spark, location)
    return filesystem.exists(path)


def _children(spark: SparkSession, folder: str) -> list:
    filesystem, path = resolve_hadoop_path(spark, folder)
    return list(filesystem.listStatus(path)) if filesystem.exists(path) else []


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a small directory, or an empty list if it doesn't exist."""
    return sorted(child.getPath().getName() for child in _children(spark, folder))


def list_subdirectories(spark: SparkSession, folder: str) -> dict[str, int]:
    """Map each immediate subdirectory's name to its modification time in milliseconds."""
    subdirs = (child for child in _children(spark, folder) if child.isDirectory())
    return dict(
        sorted(
            (subdir.getPath().getName(), subdir.getModificationTime())
            for subdir in subdirs
        )
    )


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read a small file into memory."""
    filesystem, path = resolve_hadoop_path(spark, location)
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, location: str, data: bytes) -> None:
    """Write a small file, creating parent directories as needed."""
    filesystem, path = resolve_hadoop_path(spark, location)
    stream = filesystem.create(path)
    try:
        stream.write(bytearray(data))
    finally:
        stream.close()


def move_file(spark: SparkSession, source: str, target: str) -> None:
    """Move a small file within a file system, overwriting the target if it exists."""
    (filesystem, src), (_, dst) = resolve_hadoop_path(
        spark, source
    ), resolve_hadoop_path(spark, target)
    filesystem.mkdirs(dst.getParent())
    # Most file systems can't rename onto an existing file, so fall back to copy and delete.
    if filesystem.exists(dst) or not filesystem.rename(src, dst):
        file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
        file_util.copy(
            filesystem, src, filesystem, dst, True, spark._jsc.hadoopConfiguration()
        )


def escape_glob(location: str) -> str:
    """Escape glob metacharacters, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(location))


def uses_direct_io(spark: SparkSession, location: str) -> bool:
    """Check whether tasks access a fully qualified location directly through Arrow.

    Its scheme must be in `DIRECT_SCHEMES_SETTING`, which defaults to local and mounted paths only.
    """
    schemes = spark.conf.get(DIRECT_SCHEMES_SETTING, "file").split(",")
    return location.partition(":")[0] in map(str.strip, schemes)


@functools.cache
def _get_arrow_filesystem(
    scheme: str, authority: str
) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )


def resolve_arrow_path(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow file system and path for a location qualified by `qualify_path`."""
    uri_match = _URI.fullmatch(location)
    filesystem, root = _get_arrow_filesystem(
        uri_match["scheme"], uri_match["authority"] or ""
    )
    return filesystem, root.rstrip("/") + uri_match["path"]


class ByteRangeReader:
    """A file wrapper that supports `bytes`-style slicing and reads only the requested ranges."""

    def __init__(self, file: pyarrow.NativeFile):
        self._file = file
        self._size = file.size()

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, byte_range: slice) -> bytes:
        start, stop, _ = byte_range.indices(self._size)
        return self._file.read_at(stop - start, start) if start < stop else b""
