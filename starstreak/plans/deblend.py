"""Run the model fit over an archive to remove second-order contamination and blur from spectra."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starstreak.models.deblending import DEBLENDED_SCHEMA, deblend_exposures
from starstreak.models.streak_fit import FitSettings
from starstreak.plans.archive_run import print_report
from starstreak.plans.reduction import Reduction
from starstreak.releases import VersionedOutput
from starstreak.scratch import scratch_scope
from starstreak.sinks.parquet import PartitionedTable
from starstreak.sources.archive import list_archive
from starstreak.sources.tables import Tables


class DeblendedOutput:
    """The output of the latest completed fit, stored under `deblended` in the output folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = f"{folder}/deblended"
        self._releases = VersionedOutput(spark, self._folder)

    def _table(self, version_path: str) -> PartitionedTable:
        return PartitionedTable(
            self._spark, f"{version_path}/exposures", DEBLENDED_SCHEMA, ["path"]
        )

    def replace_all(self, rows: DataFrame) -> None:
        """Atomically overwrite the output with the rows from `deblend_exposures`."""
        with self._releases.draft() as version_path:
            self._table(version_path).replace_all(rows)

    def exposures(self) -> DataFrame:
        """Return the outcome of every selected file, with its fit if it has one."""
        return self._table(self._releases.current() or self._folder).read()

    def spectra(self) -> DataFrame:
        """Return the fitted spectra, one row per sample."""
        return self.exposures().selectExpr("path", "inline(samples)")


@scratch_scope()
def deblend_archive(
    tables: Tables,
    root: str,
    logbook_csv: str,
    output_folder: str,
    layout: str = "nightly",
    selectors: str | Sequence[str] = (),
    fitting: FitSettings = FitSettings(),
    **options,
) -> DeblendedOutput:
    """Fit every valid image in an archive, save the spectra and outcomes, and print the run report.

    `fitting` configures the objective function. See `run_archive` for the other arguments.
    """
    files = list_archive(tables.spark, root, layout, selectors)
    reduction = Reduction.from_csv(logbook_csv, tables, **options)
    work_list = reduction.plan(files)
    output = DeblendedOutput(tables.spark, output_folder)
    output.replace_all(
        deblend_exposures(work_list, reduction.dispersers, reduction.settings, fitting)
    )
    print_report(output.exposures())
    return output
