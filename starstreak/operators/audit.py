"""Consistency checks between the archive, its FITS headers and the logbook."""

from functools import reduce

from pyspark.sql import DataFrame

from starstreak.functions.cells import normalize_name
from starstreak.functions.paths import tag_from_path
from starstreak.functions.sql import aliased_columns
from starstreak.operators.lookup import broadcast_if_small
from starstreak.operators.triage import filter_complete, filter_unflagged
from starstreak.scratch import checkpoint_df
from starstreak.sources.archive import (
    is_nightly_file,
    filter_nightly_files,
    with_digest,
)
from starstreak.sources.fits_images import read_valid_frames, make_settings_reader


def audit_archive(
    archive: DataFrame, entries: DataFrame, saved_samples: DataFrame
) -> DataFrame:
    """Reconcile the archive with the logbook, returning one row per `finding` and `name`.

    - `ignored_file`: a path that doesn't follow the nightly layout, so it is never processed.
    - `unlogged_file`: a listed path without a logbook entry.
    - `shared_tag`: a file name used on `n` nights, all of which join to the same entry.
    - `conflicting_entry`: a tag whose `n` logbook lines conflict.
    - `entry_without_data`: a usable entry, of `n` lines, with neither an image nor a spectrum.
    """
    nightly_files = filter_nightly_files(archive.select("path", "length"))
    saved_tags = saved_samples.selectExpr(f"{tag_from_path('path')} AS tag")
    tags_with_data = nightly_files.select("tag").union(saved_tags).distinct()
    findings = {
        "ignored_file": (
            archive.filter(f"NOT {is_nightly_file('path', 'length')}"),
            "path",
            "1L",
        ),
        "unlogged_file": (
            nightly_files.join(entries, "tag", "left_anti"),
            "path",
            "1L",
        ),
        "shared_tag": (
            nightly_files.groupBy("tag").count().filter("count > 1"),
            "tag",
            "count",
        ),
        "conflicting_entry": (entries.filter("conflict"), "tag", "n_lines"),
        "entry_without_data": (
            filter_complete(filter_unflagged(entries)).join(
                tags_with_data, "tag", "left_anti"
            ),
            "tag",
            "n_lines",
        ),
    }
    finding_dfs = [
        df.selectExpr(
            f"'{finding}' AS finding", f"{name_col} AS name", f"{count_expr} AS n"
        )
        for finding, (df, name_col, count_expr) in findings.items()
    ]
    return reduce(DataFrame.unionByName, finding_dfs)


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return files with duplicate content, with the path of the earliest copy as `keeper`.

    Files are compared by size and SHA-256 digest, so their content is read once and never
    shuffled. Counting uses partial aggregation, so it scales to any number of copies.
    """
    digests = checkpoint_df(
        with_digest(files).select("path", "modified_at", "length", "sha256")
    )
    groups = digests.groupBy("sha256", "length").agg(
        *aliased_columns(
            keeper="min(struct(modified_at, path)).path", n_copies="count(*)"
        )
    )
    duplicates = digests.join(
        broadcast_if_small(groups.filter("n_copies > 1")), ["sha256", "length"]
    )
    return duplicates.selectExpr(
        "path", "keeper", "path = keeper AS is_keeper", "n_copies", "length"
    )


def find_header_mismatches(
    files: DataFrame, entries: DataFrame, airmass_tolerance: float = 0.125
) -> DataFrame:
    """Return files whose header and logbook entry differ on target, disperser or airmass.

    A comparison is null if either value is missing. Name comparisons are case-insensitive.
    """
    reader = make_settings_reader("object_name", "disperser", "airmass")
    headers = read_valid_frames(files, reader, keep=["path", "tag"]).alias("header")
    comparisons = headers.join(entries.alias("entry"), "tag").selectExpr(
        "path",
        f"{normalize_name('object_name')} != {normalize_name('target')} AS target_differs",
        f"{normalize_name('header.disperser')} != {normalize_name('entry.disperser')} AS disperser_differs",
        f"abs(header.airmass - entry.airmass) > {airmass_tolerance}D AS airmass_differs",
    )
    return comparisons.filter("target_differs OR disperser_differs OR airmass_differs")
