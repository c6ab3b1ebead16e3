"""Utilities to write one file per row and move those files on any file system."""

import hashlib
import uuid
import zlib
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame

from starstreak.filesystem import (
    resolve_arrow_path,
    list_child_names,
    uses_direct_io,
    move_file,
)
from starstreak.operators.batches import map_batches
from starstreak.operators.records import map_records
from starstreak.scratch import checkpoint_df, staging_folder

# Yields (file name, content) for each row, or None if the row has no output file.
FileRenderer = Callable[[pa.RecordBatch], Iterable[tuple[str, bytes] | None]]

_FIELDS = {
    "output_file": "string",
    "length": "bigint",
    "crc32": "bigint",
    "content": "binary",
}
_MAX_CONCURRENT_MOVES = 32


def _move_in_task(source: str, target: str) -> None:
    (filesystem, source), (_, target) = resolve_arrow_path(source), resolve_arrow_path(
        target
    )
    filesystem.create_dir(target.rpartition("/")[0])
    filesystem.move(source, target)


def _write_atomically(content: bytes, staging_dir: str, target_path: str) -> None:
    """Write to a unique temporary path and rename, so readers never see a partial file."""
    temp_path = f"{staging_dir}/{uuid.uuid4().hex}"
    filesystem, path = resolve_arrow_path(temp_path)
    with filesystem.open_output_stream(path) as stream:
        stream.write(content)
    _move_in_task(temp_path, target_path)


def _for_each_file_name(files: DataFrame, action: Callable[[str], None]) -> None:
    """Stream file names to the driver and run `action` in threads, like a Hadoop job commit."""
    names = (name for (name,) in files.select("output_file").dropna().toLocalIterator())
    with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
        for batch in batched(names, 64 * _MAX_CONCURRENT_MOVES):
            list(pool.map(action, batch))


def _write_through_hadoop(files: DataFrame, staging_dir: str, folder: str) -> None:
    """Stage the files with Spark's text writer, then move them to their final paths.

    Spark has no binary file writer, but its text writer copies each value byte for byte and appends
    a line separator. Each file is therefore written as a single-line partition, with its last byte
    as the separator.
    """
    spark = files.sparkSession
    lines = files.filter("output_file IS NOT NULL").selectExpr(
        "md5(output_file) AS name",
        "string(substring(content, 1, int(length) - 1)) AS value",
        "substring(content, -1) AS last_byte",
    )
    for (last_byte,) in lines.select("last_byte").distinct().collect():
        writer = (
            lines.filter(lines.last_byte == last_byte)
            .drop("last_byte")
            .write.mode("append")
        )
        writer = writer.partitionBy("name").option("encoding", "ISO-8859-1")
        writer.text(
            staging_dir, compression="none", lineSep=last_byte.decode("latin-1")
        )

    def rename_part_file(name: str) -> None:
        partition = f"{staging_dir}/name={hashlib.md5(name.encode()).hexdigest()}"
        (part,) = (
            part
            for part in list_child_names(spark, partition)
            if part.startswith("part-")
        )
        move_file(spark, f"{partition}/{part}", f"{folder}/{name}")

    _for_each_file_name(files, rename_part_file)


def write_files(
    rows: DataFrame,
    render: FileRenderer,
    folder: str,
    inputs: Sequence[str],
    keep: Sequence[str],
) -> DataFrame:
    """Write one file per row under `folder`. Task retries are idempotent.

    Args:
        rows: The input DataFrame.
        render: Renders the files using only the `inputs` columns. Files must not be empty.
        folder: The fully qualified output directory.
        inputs: The columns that `render` reads.
        keep: The columns to pass through.

    Returns:
        A checkpointed DataFrame with the `keep` columns plus `output_file`, `length` and `crc32`.
    """
    direct_io = uses_direct_io(rows.sparkSession, folder)
    with staging_folder(rows.sparkSession, folder) as staging_dir:

        def write(name: str, content: bytes) -> tuple:
            if direct_io:
                _write_atomically(content, staging_dir, f"{folder}/{name}")
            return (
                name,
                len(content),
                zlib.crc32(content),
                None if direct_io else content,
            )

        def write_batch(batch: pa.RecordBatch) -> dict:
            results = [
                write(*file) if file else [None] * len(_FIELDS)
                for file in render(batch)
            ]
            return dict(zip(_FIELDS, zip(*results, strict=True), strict=True))

        schema = ", ".join(f"{name} {data_type}" for name, data_type in _FIELDS.items())
        files = checkpoint_df(map_batches(rows, write_batch, schema, inputs, keep))
        if not direct_io:
            _write_through_hadoop(files, staging_dir, folder)
    return files.drop("content")


def move_files(files: DataFrame, source: str, target: str) -> None:
    """Move each `output_file` between fully qualified directories, overwriting existing files."""
    spark = files.sparkSession

    def move_if_exists(name: str) -> None:
        filesystem, path = resolve_arrow_path(f"{source}/{name}")
        if filesystem.get_file_info(path).is_file:
            _move_in_task(f"{source}/{name}", f"{target}/{name}")

    if uses_direct_io(spark, target):
        names = files.select("output_file").dropna()
        repartitioned = names.repartition(
            spark.sparkContext.defaultParallelism, "output_file"
        )
        moved = map_records(
            repartitioned, move_if_exists, "done boolean", ["output_file"], keep=[]
        )
        moved.write.format("noop").mode("overwrite").save()
    else:
        _for_each_file_name(
            files, lambda name: move_file(spark, f"{source}/{name}", f"{target}/{name}")
        )
