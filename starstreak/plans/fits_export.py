"""Extract an archive directly to one FITS spectrum file per image."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starstreak.operators.reports import with_sample_totals
from starstreak.plans.archive_run import print_report
from starstreak.plans.reduction import Reduction
from starstreak.scratch import scratch_scope
from starstreak.sinks.fits_folder import export_spectra
from starstreak.sources.archive import list_archive
from starstreak.sources.fits_tables import read_spectrum_files
from starstreak.sources.tables import Tables


@scratch_scope()
def extract_to_fits(
    tables: Tables,
    root: str,
    logbook_csv: str,
    output_folder: str,
    layout: str = "nightly",
    selectors: str | Sequence[str] = (),
    allow_stale: bool = False,
    **options,
) -> DataFrame:
    """Write one FITS table for every valid image in an archive, and print the run report.

    The logbook is checked first, so skipped files are never opened. The labels of failed files
    are written as text to `_failures`. See `export_spectra` for `allow_stale` and `run_archive`
    for the other arguments.

    Returns:
        The export manifest: the outcome and `output_file` of every selected file, plus its
        `diagnostics` if requested.
    """
    files = list_archive(tables.spark, root, layout, selectors)
    reduction = Reduction.from_csv(logbook_csv, tables, **options)
    outcome_columns = ["path", "night", "status", "label", "message", "diagnostics"]
    exposures = reduction.extract(reduction.plan(files))
    manifest = export_spectra(exposures, output_folder, outcome_columns, allow_stale)
    failures = manifest.filter("output_file IS NULL AND label IS NOT NULL").select(
        "label"
    )
    failures.hint("rebalance").write.mode("overwrite").text(
        f"{output_folder}/_failures"
    )
    print_report(manifest)
    return manifest


def verify_export(manifest: DataFrame, output_folder: str) -> DataFrame:
    """Return the attempted files with `n_samples` and `flux_sum` computed from their exported spectra."""
    exported_spectra = with_sample_totals(
        read_spectrum_files(manifest.sparkSession, output_folder)
    )
    totals = exported_spectra.select("output_file", "n_samples", "flux_sum")
    manifest_with_totals = manifest.filter("label IS NOT NULL").join(
        totals, "output_file", "left"
    )
    return manifest_with_totals.select(
        "path", "label", "output_file", "n_samples", "flux_sum"
    )
