"""The observatory's tables, each stored as a Parquet file or directory under a common root."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starstreak import schemas
from starstreak.sources.archive import filter_nightly_files
from starstreak.sources.logbook import logbook_entries
from starstreak.sources.packed import with_addresses
from starstreak.sources.parquet import read_parquet


def _table(name: str, schema: str) -> cached_property:
    def read(tables: "Tables") -> DataFrame:
        return read_parquet(tables.spark, f"{tables.folder}/{name}.parquet", schema)

    return cached_property(read)


class Tables:
    """Loads each table lazily, so only the tables that a job reads need to exist."""

    images = _table("images", schemas.IMAGES)
    logbook = _table("logbook", schemas.LOGBOOK_LINES)
    logbook_revisions = _table("logbook_revisions", schemas.LOGBOOK_REVISIONS)
    saved_spectra = _table("saved_spectra", schemas.SAVED_SPECTRA)
    run_labels = _table("run_labels", schemas.RUN_LABELS)
    targets = _table("targets", schemas.TARGETS)
    calibration = _table("calibration", schemas.CALIBRATION)
    calibration_files = _table("calibration_files", schemas.CALIBRATION_FILES)
    dispersers = _table("dispersers", schemas.DISPERSERS)
    spectral_lines = _table("spectral_lines", schemas.SPECTRAL_LINES)
    wide_images = _table("wide_images", schemas.IMAGES)
    wide_logbook = _table("wide_logbook", schemas.LOGBOOK_LINES)

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @cached_property
    def files(self) -> DataFrame:
        """The packed images whose paths match the nightly directory layout."""
        return filter_nightly_files(with_addresses(self.images))

    @cached_property
    def manifest(self) -> DataFrame:
        """The metadata of `files`, without the binary content."""
        return self.files.drop("content", "stored_at")

    @cached_property
    def entries(self) -> DataFrame:
        """The logbook, deduplicated to one typed entry per tag."""
        return logbook_entries(self.logbook)
