"""Stores for corrections, calibrations and run logs that accept out-of-order or repeated input."""

from pyspark.sql import DataFrame, SparkSession

from starstreak.operators.calibration import newest_curves, reference_curves
from starstreak.operators.history import (
    EXPOSURE_KEY,
    get_latest_outcomes,
    build_exposure_reports,
)
from starstreak.operators.logbook import (
    REVISION_TYPE,
    apply_corrections,
    with_revision_tracking,
    with_change_type,
)
from starstreak.scratch import checkpoint_df, scratch_scope
from starstreak.sinks.parquet import PartitionedTable
from starstreak.sources.corrections import parse_correction_lines
from starstreak.sources.logbook import CONFLICT_COLUMNS

_DECISION_FIELDS = "target string, xpos int, ypos int, skip boolean"


class LogbookStore:
    """Manages the `logbook` table, which holds each tag's triage fields and source revision."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 4):
        schema = f"""tag string, {_DECISION_FIELDS},
                     original struct<{_DECISION_FIELDS}>, revision {REVISION_TYPE}"""
        self._table = PartitionedTable(
            spark, f"{folder}/logbook", schema, ["tag"], buckets
        )

    def install(self, entries: DataFrame) -> None:
        """Seed the store with the original logbook entries if it is empty."""
        if self._table.read().isEmpty():
            self._table.replace_all(with_revision_tracking(entries))

    @scratch_scope()
    def correct(self, sheets: DataFrame) -> None:
        """Upsert accepted correction lines. Older revisions never overwrite newer ones."""
        lines = checkpoint_df(
            parse_correction_lines(sheets)
            .filter("verdict = 'accepted'")
            .drop("raw_text")
        )
        self._table.replace_partitions(
            apply_corrections(self._table.read_beside(lines), lines)
        )

    def read(self) -> DataFrame:
        """Return the current entries with their `change` type and source revision ID."""
        return with_change_type(self._table.read()).select(
            "tag", *CONFLICT_COLUMNS, "change", "revision_id"
        )


class CalibrationStore:
    """Manages the `calibration` table, which holds each star's reference curve and source file."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 4):
        schema = "target string, lambda_nm double, ref_flux double, source string"
        self._table = PartitionedTable(
            spark, f"{folder}/calibration", schema, ["target"], buckets
        )

    def install(self, points: DataFrame) -> None:
        """Seed the store with calibration points if it is empty."""
        if self._table.read().isEmpty():
            curves = reference_curves(points)
            self._table.replace_all(curves.selectExpr("*", "string(NULL) AS source"))

    def refresh(self, incoming_points: DataFrame) -> None:
        """Replace each incoming star's entire curve with the points from its latest file."""
        self._table.upsert(newest_curves(incoming_points))

    def read(self) -> DataFrame:
        """Return the current points, numbered from 0 in wavelength order within each curve."""
        points = self._table.read().filter("lambda_nm IS NOT NULL")
        point_no_expr = (
            "row_number() OVER (PARTITION BY target ORDER BY lambda_nm) - 1 AS point_no"
        )
        return points.selectExpr(
            "target", point_no_expr, "lambda_nm", "ref_flux", "source"
        )


class OutcomeStore:
    """Manages each exposure's current outcome (`outcomes`) and its history (`reports`).

    Outcomes are recomputed from the history rather than accumulated, so merging is idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        base_ddl = "night string, tag string, status string, run_id bigint, logged_at timestamp_ntz"
        summary_ddl = "first_status string, n_runs bigint, ever_ok boolean"
        self._reports = PartitionedTable(
            spark, f"{folder}/reports", f"{base_ddl}, label string", ["run_id", "label"]
        )
        self._outcomes = PartitionedTable(
            spark, f"{folder}/outcomes", f"{base_ddl}, {summary_ddl}", EXPOSURE_KEY
        )

    @scratch_scope()
    def merge(self, labels: DataFrame) -> None:
        """Upsert run labels by night and tag, rewriting only the affected night partitions."""
        reports = checkpoint_df(build_exposure_reports(labels))
        if self._reports.exists():
            reports = checkpoint_df(
                build_exposure_reports(
                    self._reports.read_beside(reports).unionByName(reports)
                )
            )
        self._reports.replace_partitions(reports)
        self._outcomes.replace_partitions(get_latest_outcomes(reports))

    def read(self) -> DataFrame:
        """Return the current outcome of each exposure."""
        return self._outcomes.read()
