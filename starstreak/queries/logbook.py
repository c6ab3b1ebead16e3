"""Queries over the logbook, its corrections and the matching archive files."""

from pyspark.sql import DataFrame, SparkSession

from starstreak.models.skip_flag import train_skip_model
from starstreak.operators import audit, logbook, triage
from starstreak.operators.catalogue import build_main_name_index, resolve_targets
from starstreak.plans.intake import load_corrections
from starstreak.plans.stores import LogbookStore
from starstreak.scratch import new_scratch_path
from starstreak.sources.logbook import CONFLICT_COLUMNS
from starstreak.sources.tables import Tables


def logbook_join(spark: SparkSession, folder: str) -> DataFrame:
    """Left join each listed file to its full logbook entry, leaving nulls for unmatched files."""
    tables = Tables(spark, folder)
    joined = triage.join_logbook(tables.manifest, tables.entries)
    return joined.select("path", "night", *tables.entries.columns)


def _select_decision_columns(spark: SparkSession, folder: str) -> DataFrame:
    return logbook_join(spark, folder).select("path", *CONFLICT_COLUMNS)


def pointing_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Return each listed file's target and x/y position, all null if any of them is missing."""
    return triage.with_pointing(_select_decision_columns(spark, folder)).select(
        "path", "pointing.*"
    )


def complete_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return listed files whose entry has a target and position, regardless of the skip flag."""
    return triage.filter_complete(_select_decision_columns(spark, folder))


def quality_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return listed files that no observer has flagged."""
    return triage.filter_unflagged(_select_decision_columns(spark, folder))


def exposure_triage(
    spark: SparkSession, folder: str, reject: triage.RejectRule = "skip"
) -> DataFrame:
    """Determine whether to process each listed file, without opening it."""
    tables = Tables(spark, folder)
    triaged = triage.triage_files(tables.manifest, tables.entries, reject)
    return triaged.select(
        "path", "night", "tag", "status", "target", "xpos", "ypos", "line_no"
    )


def target_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each usable exposure's manually entered target name against the catalogue."""
    tables = Tables(spark, folder)
    attempted = triage.select_attempted_files(tables.manifest, tables.entries)
    return resolve_targets(attempted, build_main_name_index(tables.targets)).selectExpr(
        "path",
        "logged_target",
        "target IS NOT NULL AS found",
        "target",
        "ra_deg",
        "dec_deg",
    )


def logbook_revision_scan(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return all lines of the uploaded correction sheets and quarantine malformed ones."""
    sheets = Tables(spark, folder).logbook_revisions
    return load_corrections(sheets, output or new_scratch_path(spark, "corrections"))


def logbook_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert corrections into the stored logbook, keeping the latest for each file name."""
    tables = Tables(spark, folder)
    store = LogbookStore(spark, output or new_scratch_path(spark, "logbook"))
    store.install(tables.entries)
    store.correct(tables.logbook_revisions)
    return store.read()


def archive_logbook_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report discrepancies between the archive and logbook so no observation is silently lost."""
    tables = Tables(spark, folder)
    return audit.audit_archive(tables.images, tables.entries, tables.saved_spectra)


def header_logbook_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find exposures whose header and logbook entry differ in target, disperser or airmass."""
    tables = Tables(spark, folder)
    return audit.find_header_mismatches(tables.files, tables.entries)


def observing_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the weather and count rejected observations for each evening."""
    return logbook.summarize_observing_conditions(Tables(spark, folder).entries)


def skip_flag_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train the skip model, save it with its metrics, and return each entry's skip probability."""
    training_result = train_skip_model(Tables(spark, folder).entries)
    training_result.save(output or new_scratch_path(spark, "skip-model"))
    return training_result.scores
