"""Spectra as a flat Parquet dataset with one row per sample, partitioned by night."""

from pyspark.sql import DataFrame, SparkSession

from starstreak import schemas
from starstreak.functions.numbers import finite_or_null
from starstreak.functions.sql import aliased_columns
from starstreak.sinks.parquet import PartitionedTable
from starstreak.sinks.run_output import RunOutput


class SpectrumDataset:
    """The `saved_spectra` table, stored at the path that analyses read through `Tables`."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = PartitionedTable(
            spark,
            f"{folder}/saved_spectra.parquet",
            schemas.SAVED_SPECTRA,
            ["path", "d"],
        )

    def replace_nights(self, samples: DataFrame) -> None:
        """Drop exact duplicates from `samples` and overwrite their night partitions."""
        self._table.replace_partitions(samples.distinct())

    def publish(self, run: RunOutput) -> None:
        """Overwrite each night in a run with that run's spectra, truncating nights with none."""
        self.replace_nights(run.as_saved_spectra())
        nights = (
            run.exposures()
            .groupBy("night")
            .agg(*aliased_columns(n_samples="sum(n_samples)"))
        )
        self._table.empty_nights(
            row["night"] for row in nights.filter("n_samples = 0").collect()
        )

    def read(self) -> DataFrame:
        """Read all samples, restoring empty `night` values that Spark stores as null."""
        return self._table.read().fillna({"night": ""})

    def inventory(self) -> DataFrame:
        """Return per-night counts of spectra, samples and finite fluxes, and the total flux."""
        aggregations = aliased_columns(
            n_spectra="count(DISTINCT path)",
            n_samples="count(*)",
            n_flux=f"count({finite_or_null('flux')})",
            flux_sum=f"sum({finite_or_null('flux')})",
        )
        return self.read().groupBy("night").agg(*aggregations)
