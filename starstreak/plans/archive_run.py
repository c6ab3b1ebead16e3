"""Main batch job: extract spectra from an image archive and record one outcome per file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starstreak.operators.reports import build_run_report
from starstreak.plans.reduction import Reduction
from starstreak.scratch import scratch_scope
from starstreak.sinks.run_output import RunOutput
from starstreak.sources.archive import list_archive
from starstreak.sources.tables import Tables

_REPORT_TEMPLATE = """\
files found    {found}
attempted      {attempted}
ok             {ok}
index errors   {index_errors}
value errors   {value_errors}
remote errors  {remote_errors}"""


def print_report(outcomes: DataFrame) -> None:
    """Print a run's counts of found, attempted and extracted files, and its errors by type."""
    print(_REPORT_TEMPLATE.format(**build_run_report(outcomes).first().asDict()))


@scratch_scope()
def extract_files(
    files: DataFrame, reduction: Reduction, output_folder: str
) -> RunOutput:
    """Extract files and write their spectra and outcomes, overwriting all previous output.

    Readers see the previous output until this run completes. If the run fails, it stays in place.
    """
    output = RunOutput(files.sparkSession, output_folder)
    output.replace_all(reduction.extract(reduction.plan(files)))
    return output


def run_archive(
    tables: Tables,
    root: str,
    logbook_csv: str,
    output_folder: str,
    layout: str = "nightly",
    selectors: str | Sequence[str] = (),
    **options,
) -> RunOutput:
    """Extract a folder of FITS files in one submission, save the result and print the run report.

    Files without a usable logbook entry are skipped without being read. An invalid file is
    recorded as a failed outcome and does not fail the job.

    Args:
        tables: Provides the star catalogue and the dispersers.
        root: The archive's root folder.
        logbook_csv: Path to the observers' logbook.
        output_folder: Destination folder for the `RunOutput`.
        layout: `nightly` for all `<night>/<name>.fits` files, or `glob` for those matching
            `selectors`. Any other value is rejected before processing starts.
        selectors: A file, folder or pattern relative to the root, or a list of these.
        options: `columns`, `settings`, `reject` and `diagnostics`, passed to `Reduction.from_csv`.
    """
    files = list_archive(tables.spark, root, layout, selectors)
    output = extract_files(
        files, Reduction.from_csv(logbook_csv, tables, **options), output_folder
    )
    print_report(output.outcomes())
    return output
