"""Late materialization of image content from a packed Parquet archive.

Each row has a `stored_at` address: its file path and row index. A shuffle join can therefore drop
the content and shuffle only the address. After any number of such joins, the rows are repartitioned
to match the table's input splits, and the content is reattached in the tasks that read it.
"""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame

from starstreak.operators.lookup import plan_broadcast
from starstreak.sources.in_place import attach_content


def with_addresses(images: DataFrame) -> DataFrame:
    """Add `stored_at` to a scan of Parquet files with a `content` column."""
    return images.selectExpr(
        "*",
        "struct(_metadata.file_path AS file, _metadata.row_index AS row) AS stored_at",
    )


def join_to_files(
    files: DataFrame, lookup: DataFrame, on: str | Column, how: str
) -> DataFrame:
    """Join a lookup table of any size to files without shuffling their content.

    The lookup table is broadcast if it passes the size check. Otherwise packed files drop `content`
    and keep its address. Only content that can't be rescanned, such as a stream's, is shuffled.
    """
    planned_lookup, is_broadcast = plan_broadcast(lookup)
    if not is_broadcast and "stored_at" in files.columns and not files.isStreaming:
        files = files.drop("content")
    return files.join(planned_lookup, on, how)


def fetch_content(files: DataFrame) -> DataFrame:
    """Replace `stored_at` with `content`, reading only the referenced Parquet files."""
    paths = [
        unquote(uri) for (uri,) in files.select("stored_at.file").distinct().collect()
    ]
    reader = files.sparkSession.read.schema("content binary").option(
        "__globPaths__", False
    )
    return attach_content(files, with_addresses(reader.parquet(*paths)), "stored_at")
