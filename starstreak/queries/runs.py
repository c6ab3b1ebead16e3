"""Queries that run the pipeline on the packed archive and report the results."""

from pyspark.sql import DataFrame, SparkSession

from starstreak.operators import reports
from starstreak.operators.stars import locate_stars, build_work_list
from starstreak.plans.archive_run import extract_files
from starstreak.plans.recovery import reprocess_corrected, retry_with_aliases
from starstreak.plans.reduction import Reduction
from starstreak.plans.release import Release
from starstreak.plans.science import (
    compare_dispersers,
    measure_atmosphere,
    measure_lines,
)
from starstreak.scratch import new_scratch_path, checkpoint_df
from starstreak.sinks.parquet import save_table
from starstreak.sources.tables import Tables


def _outcomes(spark: SparkSession, folder: str) -> DataFrame:
    tables = Tables(spark, folder)
    located = locate_stars(
        build_work_list(tables.files, tables.entries, tables.targets)
    )
    return located.select("path", "night", "status", "label", "message")


def exposure_outcomes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Classify each file as skipped, failed or successful, and save the result to `outcomes`."""
    outcomes = _outcomes(spark, folder).hint("rebalance")
    return save_table(
        outcomes, output or new_scratch_path(spark, "outcomes"), "outcomes"
    )


def status_label(spark: SparkSession, folder: str) -> DataFrame:
    """Return the run log label for each attempted file: its path and any error suffix."""
    return _outcomes(spark, folder).filter("label IS NOT NULL").select("path", "label")


def run_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row with the found, attempted and successful file counts and their two ratios."""
    report = reports.build_run_report(_outcomes(spark, folder))
    return report.select("found", "attempted", "ok", "attempted_ratio", "ok_ratio")


def error_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row with the number of failed files for each error type."""
    report = reports.build_run_report(_outcomes(spark, folder))
    return report.select("index_errors", "value_errors", "remote_errors")


def nightly_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count found, successful and failed files per night and in total, without extracting."""
    return reports.build_nightly_report(
        checkpoint_df(_outcomes(spark, folder).select("night", "status"))
    )


def extract_packed_archive(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run a full extraction of the packed archive and return the saved spectra."""
    tables = Tables(spark, folder)
    run = extract_files(
        tables.files,
        Reduction.from_tables(tables),
        output or new_scratch_path(spark, "run"),
    )
    return run.spectra()


def extraction_diagnostics(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return diagnostics per successful exposure, to debug poor spectra without the images."""
    tables = Tables(spark, folder)
    reduction = Reduction.from_tables(tables, diagnostics=True)
    return extract_files(
        tables.files, reduction, output or new_scratch_path(spark, "run")
    ).diagnostics()


def reprocess_corrected_nights(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Extract the archive, apply logbook corrections, and return each file's old and new status."""
    tables = Tables(spark, folder)
    reduction = Reduction.from_tables(tables)
    run = extract_files(
        tables.files, reduction, output or new_scratch_path(spark, "run")
    )
    old_statuses = checkpoint_df(
        run.outcomes().selectExpr("path", "status AS old_status")
    )
    rerun_nights = reprocess_corrected(
        tables.files, reduction, tables.logbook_revisions, run
    )
    comparison = (
        run.exposures()
        .join(old_statuses, "path")
        .join(rerun_nights.selectExpr("night", "true AS rerun"), "night", "left")
    )
    return comparison.selectExpr(
        "path",
        "night",
        "rerun IS NOT NULL AS rerun",
        "old_status",
        "status",
        "n_samples",
        "flux_sum",
    )


def release_changes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Extract the archive before and after logbook corrections, and diff the two releases."""
    tables = Tables(spark, folder)
    output = output or new_scratch_path(spark, "run")
    reduction = Reduction.from_tables(tables)
    extract_files(tables.files, reduction, output)
    baseline = Release.open(spark, output)
    extract_files(tables.files, reduction.corrected(tables.logbook_revisions), output)
    return Release.open(spark, output).changes_since(baseline)


def retry_remote_errors(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Extract the archive, retry unresolved targets by alias, and return the retry outcomes."""
    tables = Tables(spark, folder)
    reduction = Reduction.from_tables(tables)
    run = extract_files(
        tables.files, reduction, output or new_scratch_path(spark, "run")
    )
    retried = retry_with_aliases(tables.files, reduction, run)
    return retried.select("path", "target", "status", "n_samples", "flux_sum")


def archive_to_transmission(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compute each night's atmospheric transmission curve from the raw images."""
    tables = Tables(spark, folder)
    output = output or new_scratch_path(spark, "run")
    return measure_atmosphere(
        tables.files, Reduction.from_tables(tables), tables.calibration, output
    )


def archive_to_disperser_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rank dispersers by throughput in each wavelength band, starting from the raw images."""
    tables = Tables(spark, folder)
    output = output or new_scratch_path(spark, "run")
    return compare_dispersers(
        tables.files, Reduction.from_tables(tables), tables.calibration, output
    )


def archive_to_line_fits(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Extract spectra from the raw images and fit each known line's strength, centre and width."""
    tables = Tables(spark, folder)
    output = output or new_scratch_path(spark, "run")
    return measure_lines(
        tables.files, Reduction.from_tables(tables), tables.spectral_lines, output
    )
