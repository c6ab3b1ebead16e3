"""List the image files in an archive and apply functions to their contents.

An archive is a directory of FITS files or a packed table of (path, length, content). Both produce
a *files* DataFrame with `path` (relative to the root), `night`, `tag` and `length`. Packed files
have either their `content` or a `stored_at` reference. Files in a directory have only a
`location` and are opened lazily by the task that needs them, after all joins and filters, so
filtered-out files are never read. Tasks with direct storage access fetch only the byte ranges
they use. Otherwise, Spark's own reader loads whole files.
"""

import math
import re
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit
from pyspark.sql.types import StructType

from starstreak.filesystem import (
    ByteRangeReader,
    resolve_arrow_path,
    list_subdirectories,
    exists,
    uses_direct_io,
    qualify_path,
)
from starstreak.functions.paths import is_hidden, night_from_path, tag_from_path
from starstreak.operators.records import (
    EXPECTED_ERRORS,
    Routine,
    with_error_handling,
    map_records,
)
from starstreak.scratch import checkpoint_df
from starstreak.sources.in_place import attach_content
from starstreak.sources.listing import binary_files, list_files
from starstreak.sources.packed import fetch_content

LAYOUTS = ("nightly", "glob")

_WHOLE_READ_BYTES = 2**20
_MIN_TASK_BYTES = 4 * 2**20
_MAX_TASK_BYTES = 1024 * 2**20


def _filter_visible_files(archive: DataFrame) -> DataFrame:
    return archive.filter(f"length > 0 AND NOT {is_hidden('path')}").selectExpr(
        "*", f"{night_from_path('path')} AS night", f"{tag_from_path('path')} AS tag"
    )


def is_nightly_file(path: str, length: str) -> str:
    """Return a SQL predicate matching visible, non-empty `<night>/<name>.fits` files."""
    return rf"({length} > 0 AND {path} RLIKE r'^[^/._][^/]*/[^/._][^/]*\.fits\z')"


def filter_nightly_files(archive: DataFrame) -> DataFrame:
    """Filter a packed table or directory listing to files that follow the nightly layout."""
    return _filter_visible_files(archive.filter(is_nightly_file("path", "length")))


def _normalize_selectors(selectors: str | Sequence[str]) -> list[str]:
    selector_list = [selectors] if isinstance(selectors, str) else selectors
    return [selector.strip("/") for selector in selector_list]


def _globs_to_regex(globs: Iterable[str]) -> str:
    """Build a regular expression that matches any of the glob patterns."""
    alternatives = ("[^/]*".join(map(re.escape, glob.split("*"))) for glob in globs)
    return f"(?:{'|'.join(alternatives)})"


def filter_by_selectors(
    archive: DataFrame, selectors: str | Sequence[str]
) -> DataFrame:
    """Return files whose path or immediate parent directory matches a selector.

    Selectors are relative to the archive root, and `*` matches any characters except '/'. Hidden
    and empty files are excluded. A file that matches several selectors appears once.
    """
    is_match = col("path").rlike(
        rf"^{_globs_to_regex(_normalize_selectors(selectors))}(?:/[^/]+)?\z"
    )
    return _filter_visible_files(archive.filter(is_match))


def resolve_existing_folder(spark: SparkSession, root: str) -> str:
    """Return the fully qualified path of an existing directory, without a trailing slash."""
    if not exists(spark, root):
        raise FileNotFoundError(f"no folder at {root}")
    return qualify_path(spark, root).rstrip("/")


def with_location(files: DataFrame, root: str) -> DataFrame:
    """Add a `location` column by prefixing each relative `path` with the qualified root."""
    return files.withColumn("location", concat(lit(f"{root}/"), "path"))


def _validate_layout(layout: str, selectors: str | Sequence[str] = ()) -> None:
    """Refuse an unknown layout, and selectors that the layout would ignore."""
    if layout not in LAYOUTS:
        raise ValueError(
            f"unknown layout {layout!r}; choose one of {', '.join(LAYOUTS)}"
        )
    if bool(selectors) != (layout == "glob"):
        raise ValueError(
            "the glob layout needs selectors, and the nightly layout takes none"
        )


def list_archive(
    spark: SparkSession,
    root: str,
    layout: str = "nightly",
    selectors: str | Sequence[str] = (),
) -> DataFrame:
    """List an archive's image files on the executors, without opening them.

    Args:
        spark: The Spark session.
        root: The archive root, as a relative path, an absolute path or a URI.
        layout: `nightly` selects every `<night>/<name>.fits`. `glob` selects files matching
            `selectors` and lists only the directories that could contain a match.
        selectors: Files, directories or glob patterns, as in `filter_by_selectors`.
    """
    _validate_layout(layout, selectors)
    if layout == "nightly":
        return list_nights(spark, root)
    root = resolve_existing_folder(spark, root)
    prefix_groups = (
        accumulate(selector.split("/"), "{}/{}".format)
        for selector in _normalize_selectors(selectors)
    )
    prefix_pattern = re.compile(
        _globs_to_regex(prefix for group in prefix_groups for prefix in group)
    )
    listing = list_files(spark, root, [""], prefix_pattern.fullmatch)
    return filter_by_selectors(with_location(listing, root), selectors)


def night_times(spark: SparkSession, root: str) -> dict[str, int]:
    """Map each visible top-level directory to its modification time from `list_subdirectories`."""
    folders = list_subdirectories(spark, f"{resolve_existing_folder(spark, root)}/")
    return {
        name: mtime
        for name, mtime in folders.items()
        if not name.startswith((".", "_"))
    }


def find_nights(spark: SparkSession, root: str) -> list[str]:
    """Return the names of the visible directories directly under an archive root."""
    return list(night_times(spark, root))


def list_nights(
    spark: SparkSession, root: str, nights: Iterable[str] | None = None
) -> DataFrame:
    """List the image files in a nightly archive, scanning only `nights` if given."""
    root, available_nights = resolve_existing_folder(spark, root), find_nights(
        spark, root
    )
    selected_nights = (
        available_nights
        if nights is None
        else sorted(set(nights).intersection(available_nights))
    )
    return filter_nightly_files(
        with_location(list_files(spark, root, selected_nights), root)
    )


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list all visible, non-empty files in a directory, without opening them."""
    folder = resolve_existing_folder(spark, folder)
    return _filter_visible_files(
        with_location(list_files(spark, folder, [""], lambda _: True), folder)
    )


def _read_whole_files(files: DataFrame) -> DataFrame:
    """Replace `location` with `content`. Like any scan, this needs the paths on the driver."""
    locations = files.select("location").distinct().toArrow()["location"].to_pylist()
    content_df = binary_files(files.sparkSession, locations).withColumnRenamed(
        "path", "location"
    )
    return attach_content(files, content_df, "location")


def _distribute_files(files: DataFrame, predicate: str) -> DataFrame:
    """Repartition files for direct reads, or attach `content` to those matching `predicate`.

    The partition count is based on file sizes, which Spark can't infer from the locations. The
    listing is checkpointed first to avoid recomputing upstream joins.
    """
    spark = files.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    if files.isStreaming:
        return files.repartition(parallelism, "location")
    files, is_packed = checkpoint_df(files), "stored_at" in files.columns
    should_read = expr(predicate).eqNullSafe(True)
    scheme_sql = "''" if is_packed else "substring_index(location, ':', 1)"
    totals = files.filter(should_read).selectExpr(
        "coalesce(sum(length), 0)", f"collect_set({scheme_sql})"
    )
    total_bytes, schemes = totals.first()
    if not is_packed and all(uses_direct_io(spark, scheme) for scheme in schemes):
        task_bytes = min(
            max(total_bytes / parallelism, _MIN_TASK_BYTES), _MAX_TASK_BYTES
        )
        return files.repartition(
            max(math.ceil(total_bytes / task_bytes), 1), "location"
        )

    skipped_df = files.filter(~should_read).drop("stored_at", "location")
    skipped_df = skipped_df.withColumn("content", lit(None).cast("binary"))
    read_content = fetch_content if is_packed else _read_whole_files
    return (
        read_content(files.filter(should_read)).unionByName(skipped_df)
        if schemes
        else skipped_df
    )


def map_files(
    files: DataFrame,
    func: Routine,
    schema: str | StructType,
    input_cols: Sequence[str] = (),
    keep: Sequence[str] = ("path",),
    only: str = "true",
) -> DataFrame:
    """Return one row per file with its `keep` columns and the result of `func`.

    `func` receives the content, as `bytes` or a `ByteRangeReader`, followed by the values of
    `input_cols`. Files that don't match the SQL predicate `only` aren't opened and get nulls.
    """
    if "content" not in files.columns:
        files = _distribute_files(files, only)
    source_col = "content" if "content" in files.columns else "location"

    def process_file(file, *values):
        if file is None:
            return None
        if source_col == "content":
            return func(file, *values)
        filesystem, path = resolve_arrow_path(file)
        with filesystem.open_input_file(path) as handle:
            is_small = handle.size() <= _WHOLE_READ_BYTES
            return func(handle.read() if is_small else ByteRangeReader(handle), *values)

    input_df = files.selectExpr("*", f"IF({only}, {source_col}, NULL) AS _file")
    size_sql = "octet_length(_file)" if source_col == "content" else "length"
    return map_records(
        input_df, process_file, schema, ["_file", *input_cols], keep, row_bytes=size_sql
    )


def guarded_map_files(
    files: DataFrame,
    func: Routine,
    schema: str | StructType,
    input_cols: Sequence[str] = (),
    errors: Mapping[type[Exception], str] = EXPECTED_ERRORS,
) -> DataFrame:
    """Like `try_map_records`, but call `func` with each file's full content and `input_cols`."""
    safe_func, result_schema = with_error_handling(func, schema, errors)
    return map_files(
        files,
        lambda content, *values: safe_func(content[:], *values),
        result_schema,
        input_cols,
    )


def with_content(files: DataFrame) -> DataFrame:
    """Load each file's bytes into a `content` column, unless it is already present."""
    if "content" in files.columns:
        return files
    keep_cols = [
        name for name in files.columns if name not in ("location", "stored_at")
    ]
    return map_files(
        files, lambda content: {"content": content[:]}, "content binary", keep=keep_cols
    )


def with_digest(files: DataFrame) -> DataFrame:
    """Replace each file's content with its size, `n_bytes`, and a hex `sha256` digest."""
    digest_exprs = [
        "bigint(octet_length(content)) AS n_bytes",
        "sha2(content, 256) AS sha256",
    ]
    return (
        with_content(files).selectExpr("*", *digest_exprs).drop("content", "stored_at")
    )
