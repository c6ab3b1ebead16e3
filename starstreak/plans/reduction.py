"""Reference data and settings needed to reduce an archive's images to spectra."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starstreak.operators.extraction import extract_exposures
from starstreak.operators.logbook import apply_corrections, with_revision_tracking
from starstreak.operators.lookup import broadcast_if_small
from starstreak.operators.stars import build_work_list
from starstreak.operators.triage import RejectRule
from starstreak.scratch import checkpoint_df
from starstreak.settings import DEFAULT_SETTINGS, ExtractionSettings
from starstreak.sources.corrections import parse_correction_lines
from starstreak.sources.logbook import logbook_entries, read_logbook_csv
from starstreak.sources.tables import Tables


@dataclass(frozen=True)
class Reduction:
    """The logbook entries, catalogue, dispersers and options that a run applies to its files."""

    entries: DataFrame
    targets: DataFrame
    dispersers: DataFrame
    settings: ExtractionSettings = DEFAULT_SETTINGS
    reject: RejectRule = "skip"
    diagnostics: bool = False

    @classmethod
    def from_tables(cls, tables: Tables, **options) -> "Reduction":
        """Load the logbook and other reference data from the observatory's Parquet tables."""
        return cls(tables.entries, tables.targets, tables.dispersers, **options)

    @classmethod
    def from_csv(
        cls,
        logbook_csv: str,
        tables: Tables,
        columns: Mapping[str, str] | None = None,
        **options,
    ) -> "Reduction":
        """Load the logbook from CSV, using `columns` to map headers to standard column names."""
        entries = logbook_entries(read_logbook_csv(tables.spark, logbook_csv, columns))
        return cls(entries, tables.targets, tables.dispersers, **options)

    def corrected(self, sheets: DataFrame) -> "Reduction":
        """Return a copy with correction sheets merged into the entries by `apply_corrections`."""
        entries = apply_corrections(
            with_revision_tracking(self.entries), parse_correction_lines(sheets)
        )
        return replace(self, entries=checkpoint_df(entries))

    def narrowed_to(self, files: DataFrame) -> "Reduction":
        """Return a copy with entries prefiltered to `files`, to avoid sorting the whole logbook.

        Entries are filtered by tag hash during the scan. `plan` then joins on the exact tag.
        """
        tag_hashes = broadcast_if_small(files.selectExpr("hash(tag) AS wanted"))
        entries = self.entries.join(tag_hashes, expr("hash(tag) = wanted"), "left_semi")
        return replace(self, entries=entries)

    def plan(self, files: DataFrame) -> DataFrame:
        """Build the work list for `files` without opening them."""
        return build_work_list(files, self.entries, self.targets, self.reject)

    def extract(self, work: DataFrame, run: int = 1) -> DataFrame:
        """Extract a work list, returning each file's outcome and spectrum as a `RunOutput` row."""
        exposures = extract_exposures(
            work, self.dispersers, self.settings, self.diagnostics
        )
        return exposures.selectExpr("*", f"{run} AS run")
