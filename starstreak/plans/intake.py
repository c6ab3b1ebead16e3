"""Ingestion jobs that return the loaded data and quarantine invalid records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starstreak.operators.history import classify_labels
from starstreak.scratch import checkpoint_df
from starstreak.sinks.parquet import save_table
from starstreak.sources.archive import list_folder, with_content
from starstreak.sources.corrections import parse_correction_lines
from starstreak.sources.fits_images import validate_files
from starstreak.sources.fits_tables import (
    explode_calibration_points,
    decode_calibration_files,
    unsound_files,
)
from starstreak.sources.logbook import (
    conflicting_lines,
    logbook_entries,
    read_logbook_csv,
)

_ROW_GROUP_BYTES = 32 * 2**20


def load_logbook(
    spark: SparkSession,
    csv_path: str,
    output_folder: str,
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load typed entries from a logbook CSV, saving tag conflicts to `conflicting_lines`."""
    lines = read_logbook_csv(spark, csv_path, columns)
    entries = checkpoint_df(logbook_entries(lines))
    save_table(conflicting_lines(lines, entries), output_folder, "conflicting_lines")
    return entries


def load_corrections(sheets: DataFrame, output_folder: str) -> DataFrame:
    """Parse correction sheets, saving rejected lines and their raw text to `rejected_lines`."""
    lines = parse_correction_lines(sheets)
    rejected = lines.filter("verdict != 'accepted'")
    quarantined = rejected.select("revision_id", "sheet_line", "verdict", "raw_text")
    save_table(quarantined, output_folder, "rejected_lines")
    return lines.drop("received_at", "raw_text")


def pack_archive(spark: SparkSession, root: str, tables_folder: str) -> DataFrame:
    """Copy the non-hidden files in an archive folder into the `images` table.

    Parquet readers decode thousands of rows from a row group per batch, which can exceed executor
    memory for large images. Row groups are therefore sized by uncompressed file size.
    """
    files = list_folder(spark, root)
    avg_file_bytes = files.selectExpr("coalesce(avg(length), 1)").first()[0]
    options = {
        "parquet.block.row.count.limit": max(int(_ROW_GROUP_BYTES / avg_file_bytes), 1)
    }
    packed = with_content(files).select("path", "modified_at", "length", "content")
    return save_table(packed, tables_folder, "images.parquet", **options)


def check_images(files: DataFrame, output_folder: str) -> DataFrame:
    """Validate each image file, saving invalid paths and failure reasons to `quarantine`."""
    validation_results = checkpoint_df(validate_files(files))
    invalid = validation_results.filter("verdict != 'valid'").select(
        "path", "verdict", "message"
    )
    save_table(invalid.hint("rebalance"), output_folder, "quarantine")
    return validation_results.drop("message")


def load_calibration_files(files: DataFrame, output_folder: str) -> DataFrame:
    """Load points from valid calibration files, listing invalid files in `unsound_files`."""
    decoded = checkpoint_df(decode_calibration_files(files))
    save_table(unsound_files(decoded), output_folder, "unsound_files")
    return explode_calibration_points(decoded)


def load_calibration_folder(
    spark: SparkSession, folder: str, output_folder: str
) -> DataFrame:
    """Run `load_calibration_files` on the files in a shared folder."""
    return load_calibration_files(list_folder(spark, folder), output_folder)


def load_run_labels(labels: DataFrame, output_folder: str) -> DataFrame:
    """Classify labels from previous runs and save them to `file_lists`, partitioned by status."""
    reports = classify_labels(labels)
    saved = save_table(
        reports.hint("rebalance", "status"), output_folder, "file_lists", ["status"]
    )
    return saved.select(*reports.columns)
