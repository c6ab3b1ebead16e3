"""Queries over the logs of previous runs."""

from pyspark.sql import DataFrame, SparkSession

from starstreak.operators import history
from starstreak.plans.intake import load_run_labels
from starstreak.plans.stores import OutcomeStore
from starstreak.scratch import new_scratch_path
from starstreak.sources.tables import Tables


def classify_outcome(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Parse each label into a path and status, and save lists of successful and failed files."""
    return load_run_labels(
        Tables(spark, folder).run_labels, output or new_scratch_path(spark, "labels")
    )


def path_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the join keys (local path, night, file name) that match copies of a reported file."""
    paths = (
        history.classify_labels(Tables(spark, folder).run_labels)
        .select("path")
        .distinct()
    )
    return history.with_path_keys(paths)


def run_error_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count successful files and errors by type for each previous run."""
    return history.count_by_run(
        history.classify_labels(Tables(spark, folder).run_labels)
    )


def latest_outcomes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge run labels into the store at `output` and return each exposure's latest outcome."""
    store = OutcomeStore(spark, output or new_scratch_path(spark, "history"))
    store.merge(Tables(spark, folder).run_labels)
    return store.read()


def outcome_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count status transitions across reruns to distinguish transient from persistent errors."""
    return history.count_status_transitions(
        history.build_exposure_reports(Tables(spark, folder).run_labels)
    )


def output_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing, incomplete, stale or orphaned spectra by reconciling against run reports."""
    tables = Tables(spark, folder)
    outcomes = history.get_latest_outcomes(
        history.build_exposure_reports(tables.run_labels)
    )
    return history.reconcile_output(outcomes, tables.saved_spectra)
