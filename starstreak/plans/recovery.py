"""Incremental updates to a saved run that avoid reprocessing the whole archive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starstreak.operators.catalogue import build_alias_index, resolve_targets
from starstreak.operators.logbook import with_change_type
from starstreak.plans.reduction import Reduction
from starstreak.scratch import (
    checkpoint_df,
    checkpoint_to_parquet,
    pins_result,
    scratch_scope,
)
from starstreak.sinks.run_output import RunOutput
from starstreak.sources.packed import join_to_files


def _batch_nights(files: DataFrame, max_files: int) -> list[list[str]]:
    """Group nights, in sorted order, into batches of about `max_files` files each."""
    batches, batch_size = [], max_files
    for night, count in sorted(files.groupBy("night").count().collect()):
        if batch_size + count > max_files:
            batches.append([])
            batch_size = 0
        batches[-1].append(night)
        batch_size += count
    return batches


@scratch_scope()
def resume_run(
    files: DataFrame,
    reduction: Reduction,
    output: RunOutput,
    files_per_commit: int = 500_000,
) -> None:
    """Extract the files missing from the output and upsert the results.

    Results are committed in batches of nights, so a long run, including an initial load, can be
    interrupted and resumed. Skipped and failed files count as processed. Uncommitted results from
    an interrupted run never appear in a table and are recomputed.
    """
    processed_paths = checkpoint_to_parquet(output.outcomes().select("path"))
    files = join_to_files(files, processed_paths, "path", "left_anti")
    run = output.next_run()
    work = reduction.plan(files)
    for nights in _batch_nights(files, files_per_commit):
        output.table.upsert(
            reduction.extract(work.filter(col("night").isin(nights)), run)
        )


@pins_result
def reprocess_corrected(
    files: DataFrame, reduction: Reduction, sheets: DataFrame, output: RunOutput
) -> DataFrame:
    """Merge correction sheets into the logbook and reprocess the affected nights.

    A night is affected if a correction inserts or updates the entry for any of its files. Rows
    for all of that night's input files are replaced, so a file that is no longer usable has its
    spectrum removed. Returns the affected nights.
    """
    corrected = reduction.corrected(sheets)
    changed = with_change_type(corrected.entries).filter(
        "change IN ('inserted', 'updated')"
    )
    nights = checkpoint_df(
        files.join(changed, "tag", "left_semi").select("night").distinct()
    )
    affected_files = join_to_files(files, nights, "night", "left_semi")
    output.table.upsert(
        corrected.extract(corrected.plan(affected_files), output.next_run())
    )
    return nights


@scratch_scope()
def retry_with_aliases(
    files: DataFrame, reduction: Reduction, output: RunOutput
) -> DataFrame:
    """Retry files with unresolved targets, this time matching against catalogue aliases.

    Pointings are read from the output to preserve previously applied logbook corrections.
    Only the retried files' rows are replaced. Returns their new rows.
    """
    run = output.next_run()
    unresolved = output.exposures().filter("status = 'remote_error'")
    pointings = unresolved.selectExpr(
        "path", "'attempted' AS status", "logged_target AS target", "xpos", "ypos"
    )
    files_to_retry = join_to_files(files, pointings, "path", "inner")
    work = resolve_targets(files_to_retry, build_alias_index(reduction.targets))
    output.table.upsert(reduction.extract(work, run))
    return output.exposures().filter(f"run = {run}")
