"""Per-night archive extraction, which limits the work lost on a restart."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starstreak.operators.reports import build_nightly_report
from starstreak.plans.reduction import Reduction
from starstreak.scratch import checkpoint_to_parquet, scratch_scope
from starstreak.sinks.parquet import save_table
from starstreak.sinks.run_output import RunOutput
from starstreak.sources.archive import list_nights


def find_unfinished_nights(files: DataFrame, output: RunOutput) -> list[str]:
    """Return the nights with files missing from the output, regardless of which job wrote it."""
    missing = (
        files.join(output.outcomes(), "path", "left_anti").select("night").distinct()
    )
    return sorted(row["night"] for row in missing.collect())


@scratch_scope()
def run_nights(
    root: str,
    nights: Sequence[str],
    reduction: Reduction,
    output_folder: str,
    at_once: int = 8,
) -> RunOutput:
    """Extract each night in a separate job that overwrites only that night's partition.

    The logbook is joined once for all nights. The work list is checkpointed sorted by night so
    each job reads only its own rows. Up to `at_once` nights run concurrently to keep the cluster
    busy while straggler tasks finish.
    """
    spark = reduction.entries.sparkSession
    output = RunOutput(spark, output_folder)
    if not nights:
        return output
    run = output.next_run()
    planned = reduction.plan(list_nights(spark, root, nights))
    work = checkpoint_to_parquet(
        planned.hint("rebalance", "night").sortWithinPartitions("night")
    )

    @inheritable_thread_target(spark)
    @scratch_scope()
    def run_night(night: str) -> None:
        output.table.replace_partitions(
            reduction.extract(work.filter(col("night") == night), run)
        )

    with ThreadPoolExecutor(at_once) as pool:
        list(pool.map(run_night, dict.fromkeys(nights)))
    return output


def run_unfinished_nights(
    root: str, reduction: Reduction, output_folder: str, at_once: int = 8
) -> RunOutput:
    """Extract every night folder under `root` that has unprocessed files."""
    spark = reduction.entries.sparkSession
    files = list_nights(spark, root)
    pending_nights = find_unfinished_nights(files, RunOutput(spark, output_folder))
    return run_nights(root, pending_nights, reduction, output_folder, at_once)


def write_night_counts(output: RunOutput) -> DataFrame:
    """Save per-night file and sample counts, plus a grand total, to `night_counts`."""
    report = build_nightly_report(output.exposures(), n_samples="n_samples")
    return save_table(report, output.folder, "night_counts")
