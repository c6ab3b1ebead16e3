"""Persisted output of an archive extraction run."""

from pyspark.sql import DataFrame, SparkSession

from starstreak.filesystem import exists
from starstreak.operators.extraction import DIAGNOSTICS_TYPE, explode_spectra
from starstreak.operators.reports import build_run_report, with_sample_totals
from starstreak.releases import VersionedOutput
from starstreak.sinks.parquet import PartitionedTable

FITS_FOLDER = "fits"

_SCHEMA = f"""
    path string, night string, status string, label string, message string, run int,
    logged_target string, xpos int, ypos int,
    target string, disperser string, observed_at timestamp_ntz, airmass double, cx double,
    samples array<struct<d: int, lambda_nm: double, flux: double, flux_err: double>>,
    diagnostics {DIAGNOSTICS_TYPE}"""


class RunOutput:
    """The `exposures` table in an output directory: one row per listed file, partitioned by night.

    A file's outcome, spectrum and optional diagnostics share one row, so they are written and
    replaced together and a spectrum never exists without its outcome. A file counts as processed
    if and only if its row exists. The `run` column identifies the run that wrote it.

    A full-archive run writes a new version of the directory to `releases`. All other jobs modify
    the current version, which is the output directory itself until the first release.

    Streaming jobs write each micro-batch to its own directory under `deliveries`, to avoid
    rewriting a night partition for every few files. If a file appears in both tables, such as
    after a retry, the row in `exposures` takes precedence.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.releases = VersionedOutput(spark, folder)

    def current(self) -> "RunOutput":
        """Return the current release, unaffected by later commits, or `self` if there is none."""
        release_dir = self.releases.current()
        return RunOutput(self.spark, release_dir) if release_dir else self

    @property
    def table(self) -> PartitionedTable:
        """The current version's `exposures` table, for incremental updates."""
        current = self.current()
        if exists(self.spark, f"{current.folder}/{FITS_FOLDER}"):
            raise PermissionError(
                f"{current.folder} was published with FITS files, which a change would leave"
                " behind; publish a new release instead"
            )
        return current._part("exposures")

    def replace_all(self, rows: DataFrame) -> None:
        """Atomically replace the whole output by committing `rows` as a new release."""
        with self.releases.draft() as release_dir:
            RunOutput(self.spark, release_dir).table.replace_all(rows)

    def add_delivery(self, batch_id: int, rows: DataFrame) -> None:
        """Write one streaming micro-batch. Replaying the same batch is idempotent."""
        self.current()._part(f"deliveries/delivery={batch_id}").replace_partitions(rows)

    def compact(self) -> None:
        """Merge `deliveries` into `exposures`. Readers see the same rows if it is interrupted."""
        table = self.table
        deliveries = self.current()._part("deliveries")
        if deliveries.exists():
            table.upsert(table.without_stored(deliveries.read()))
            deliveries.replace_all(table.read().limit(0))

    def _part(self, name: str) -> PartitionedTable:
        return PartitionedTable(self.spark, f"{self.folder}/{name}", _SCHEMA, ["path"])

    def _rows(self) -> DataFrame:
        current = self.current()
        exposures = current._part("exposures").read()
        deliveries = current._part("deliveries")
        if not deliveries.exists():
            return exposures
        return exposures.unionByName(
            deliveries.read().join(exposures, "path", "left_anti")
        )

    def exposures(self) -> DataFrame:
        """Return one row per file, with its sample totals."""
        return with_sample_totals(self._rows())

    def outcomes(self) -> DataFrame:
        """Return each file's status, label and error message."""
        return self._rows().select("path", "night", "status", "label", "message")

    def spectra(self) -> DataFrame:
        """Return all spectra, one row per sample."""
        return explode_spectra(self._rows())

    def as_saved_spectra(self) -> DataFrame:
        """Return the spectra with the `observed_at` column required by saved-spectra analyses."""
        return explode_spectra(self._rows(), "observed_at")

    def diagnostics(self) -> DataFrame:
        """Return diagnostics for successfully extracted images whose run recorded them."""
        with_diagnostics = self._rows().filter("diagnostics IS NOT NULL")
        return with_diagnostics.select("path", "night", "cx", "diagnostics.*")

    def report(self) -> DataFrame:
        """Return a single row with the counts of found, attempted, successful and failed files."""
        return build_run_report(self.outcomes())

    def next_run(self) -> int:
        """Return the next unused run number."""
        if not (self.table.exists() or self.current()._part("deliveries").exists()):
            return 1
        return self._rows().selectExpr("coalesce(max(run), 1) + 1").first()[0]
