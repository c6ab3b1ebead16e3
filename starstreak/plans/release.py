"""Publish an archive's outcomes, spectra and FITS files atomically as a single release."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starstreak.plans.archive_run import print_report
from starstreak.plans.reduction import Reduction
from starstreak.releases import VersionedOutput
from starstreak.scratch import scratch_scope
from starstreak.sinks.fits_folder import export_spectra
from starstreak.sinks.run_output import FITS_FOLDER, RunOutput
from starstreak.sources.archive import list_archive
from starstreak.sources.fits_tables import read_spectrum_files
from starstreak.sources.tables import Tables


class Release(RunOutput):
    """A versioned snapshot of an output. All reads return data from the same run."""

    @classmethod
    def open(
        cls, spark: SparkSession, output_folder: str, name: str | None = None
    ) -> "Release":
        """Open the named committed release, or the current release if `name` is omitted."""
        releases = VersionedOutput(spark, output_folder)
        names = [
            candidate for candidate in releases.history() if name in (None, candidate)
        ]
        if not names:
            raise FileNotFoundError(
                f"{output_folder} has no finished release {name or 'yet'}"
            )
        return cls(spark, releases.location(names[-1]))

    def save(self, exposures: DataFrame) -> None:
        """Write a draft's table, then export a FITS file for each successful exposure in it."""
        table = self.table
        table.replace_all(exposures)
        export_spectra(
            table.read().filter("status = 'ok'"), f"{self.folder}/{FITS_FOLDER}"
        )

    def spectrum_files(self, where: str = "true") -> DataFrame:
        """Read this release's FITS files with `read_spectrum_files`."""
        return read_spectrum_files(self.spark, f"{self.folder}/{FITS_FOLDER}", where)

    def inventory(self) -> DataFrame:
        """Return each file's status, sample totals and exported FITS row count (`fits_rows`)."""
        row_counts = self.spectrum_files().selectExpr(
            "path", "bigint(size(samples)) AS fits_rows"
        )
        exposures = self.exposures().select("path", "status", "n_samples", "flux_sum")
        return exposures.join(row_counts, "path", "left")

    def changes_since(self, baseline: "Release") -> DataFrame:
        """Return the files whose outcome or spectrum (including target) differs from `baseline`.

        `change` is `added`, `removed`, `outcome` if the status differs, or otherwise `spectrum`.
        """
        old, new = (
            release.exposures().selectExpr(
                "path",
                f"status AS {prefix}_status",
                f"flux_sum AS {prefix}_flux_sum",
                f"IF(n_samples > 0, sha2(to_json((target, samples)), 256), '') AS {prefix}_digest",
            )
            for prefix, release in (("old", baseline), ("new", self))
        )
        change_expr = """CASE WHEN old_status IS NULL THEN 'added'
                         WHEN new_status IS NULL THEN 'removed'
                         WHEN old_status != new_status THEN 'outcome'
                         WHEN old_digest != new_digest THEN 'spectrum' END AS change"""
        comparison = old.join(new, "path", "full").selectExpr(
            "path",
            change_expr,
            "old_status",
            "new_status",
            "old_flux_sum",
            "new_flux_sum",
        )
        return comparison.filter("change IS NOT NULL")


@scratch_scope()
def publish_release(
    tables: Tables,
    root: str,
    logbook_csv: str,
    output_folder: str,
    layout: str = "nightly",
    selectors: str | Sequence[str] = (),
    corrected: bool = False,
    **options,
) -> Release:
    """Extract an archive into a new release, mark it as current, and print the run report.

    Readers see the previous release until the commit, even if this run fails. No cleanup is needed
    before the next run. If `corrected` is set, the sheets in `logbook_revisions` are applied to the
    logbook. See `run_archive` for the other arguments.
    """
    spark = tables.spark
    files = list_archive(spark, root, layout, selectors)
    reduction = Reduction.from_csv(logbook_csv, tables, **options)
    if corrected:
        reduction = reduction.corrected(tables.logbook_revisions)
    with VersionedOutput(spark, output_folder).draft() as draft_folder:
        release = Release(spark, draft_folder)
        release.save(reduction.extract(reduction.plan(files)))
    print_report(release.outcomes())
    return release
