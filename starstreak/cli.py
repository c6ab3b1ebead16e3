"""Turn archives of slitless telescope images into spectra, reports and atmospheric science."""

import argparse
import inspect
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starstreak import schemas
from starstreak.models.streak_fit import FitSettings
from starstreak.plans import intake, recovery, science
from starstreak.plans.archive_run import print_report, run_archive
from starstreak.plans.deblend import deblend_archive
from starstreak.plans.fits_export import extract_to_fits
from starstreak.plans.nightly import (
    write_night_counts,
    run_unfinished_nights,
    run_nights,
)
from starstreak.plans.reduction import Reduction
from starstreak.plans.release import Release, publish_release
from starstreak.queries.registry import all_queries
from starstreak.releases import VersionedOutput
from starstreak.scratch import scratch_scope
from starstreak.session import build_session
from starstreak.settings import ExtractionSettings, HeaderKeywords
from starstreak.sinks.fits_folder import find_orphaned_files
from starstreak.sinks.parquet import save_table
from starstreak.sinks.run_output import RunOutput
from starstreak.sinks.spectrum_dataset import SpectrumDataset
from starstreak.sources.archive import LAYOUTS, list_archive
from starstreak.sources.arrivals import ArrivalLog
from starstreak.sources.fits_tables import read_spectrum_samples
from starstreak.sources.tables import Tables
from starstreak.streaming.error_windows import HourlyErrors
from starstreak.streaming.ingest import run_arrival_stream, start_ingest
from starstreak.streaming.live_table import read_parquet_stream
from starstreak.streaming.nightly_report import NightlyReport
from starstreak.streaming.transmission import LiveTransmission
from starstreak.streaming.work_queue import WorkQueue

# Extraction geometry options. Each maps to a field of `ExtractionSettings`.
_GEOMETRY_PARAMS = {
    "box_radius": (int, "pixels that the star's box reaches each way"),
    "sky_inner": (int, "rows from the star to the near edge of each sky band"),
    "sky_outer": (int, "rows from the star to the far edge of each sky band"),
    "trace_half_width": (int, "rows each way in which the streak is followed"),
    "aperture_half_width": (int, "rows each way that are summed along the trace"),
    "d_min": (int, "columns from the star to the first sample"),
    "d_max": (int, "columns from the star to the last sample"),
    "pixel_mm": (float, "the camera's pixel size, in place of the dispersers' own"),
}


def _get_reduction_options(args: Namespace) -> dict:
    geometry = {
        name: getattr(args, name) for name in _GEOMETRY_PARAMS if hasattr(args, name)
    }
    return {
        "columns": dict(args.column),
        "reject": args.reject,
        "settings": ExtractionSettings(
            **geometry, keywords=HeaderKeywords(**dict(args.keyword))
        ),
        "diagnostics": args.diagnostics,
    }


def _get_run_kwargs(args: Namespace) -> dict:
    return {
        "root": args.archive,
        "logbook_csv": args.logbook,
        "output_folder": args.output,
        "layout": args.layout,
        "selectors": args.select,
        **_get_reduction_options(args),
    }


def _build_reduction(tables: Tables, args: Namespace) -> Reduction:
    return Reduction.from_csv(args.logbook, tables, **_get_reduction_options(args))


def _list_input_files(tables: Tables, args: Namespace) -> DataFrame:
    return list_archive(tables.spark, args.archive, args.layout, args.select)


def _watch_archive(
    tables: Tables, args: Namespace, start_query: Callable[[DataFrame], StreamingQuery]
) -> None:
    """Stream from the `--arrivals` log if given; otherwise scan the archive into a per-command log."""
    log_dir = args.arrivals or f"{args.output}/arrivals/{args.job.__name__}"
    arrival_log = ArrivalLog(tables.spark, log_dir, args.archive)
    run_arrival_stream(arrival_log, start_query, args.interval, scan=not args.arrivals)


def list_files(tables: Tables, args: Namespace) -> None:
    """List an archive's image files in the `manifest` table without opening them."""
    save_table(_list_input_files(tables, args), args.output, "manifest")


def pack_archive(tables: Tables, args: Namespace) -> None:
    """Copy an archive's files into the `images` table for the built-in queries."""
    intake.pack_archive(tables.spark, args.archive, args.output)


def publish(tables: Tables, args: Namespace) -> None:
    """Publish a run's spectra to the `saved_spectra` table, overwriting matching nights."""
    SpectrumDataset(tables.spark, args.output).publish(
        RunOutput(tables.spark, args.run)
    )


def load_logbook(tables: Tables, args: Namespace) -> None:
    """Parse a logbook CSV into the typed `entries` table and quarantine conflicting lines."""
    entries_df = intake.load_logbook(
        tables.spark, args.logbook, args.output, dict(args.column)
    )
    save_table(entries_df, args.output, "entries")


def load_calibration(tables: Tables, args: Namespace) -> None:
    """Load a batch of reference spectra into the `points` table and list invalid files."""
    points_df = intake.load_calibration_folder(tables.spark, args.inbox, args.output)
    save_table(points_df, args.output, "points")


def load_spectra(tables: Tables, args: Namespace) -> None:
    """Load exported FITS spectra into the `samples` table, opening only files matching the filter."""
    save_table(
        read_spectrum_samples(tables.spark, args.run, args.where),
        args.output,
        "samples",
    )


def extract(tables: Tables, args: Namespace) -> None:
    """Extract a whole archive or the selected files, overwriting any existing output."""
    run_archive(tables, **_get_run_kwargs(args))


def extract_nights(tables: Tables, args: Namespace) -> None:
    """Extract the given nights (default: all unfinished) and write counts to `night_counts`."""
    if args.night:
        output = run_nights(
            args.archive, args.night, _build_reduction(tables, args), args.output
        )
    else:
        output = run_unfinished_nights(
            args.archive, _build_reduction(tables, args), args.output
        )
    write_night_counts(output)
    print_report(output.outcomes())


def extract_fits(tables: Tables, args: Namespace) -> None:
    """Extract each usable image to a separate FITS file and list the files that failed."""
    manifest_df = extract_to_fits(
        tables, allow_stale=args.allow_stale, **_get_run_kwargs(args)
    )
    if args.allow_stale:
        print(f"stale files    {find_orphaned_files(manifest_df, args.output).count()}")


def deblend(tables: Tables, args: Namespace) -> None:
    """Fit a model to each streak to remove second-order contamination and blur from its spectrum."""
    deblend_archive(
        tables, fitting=FitSettings(args.smoothing), **_get_run_kwargs(args)
    )


def release(tables: Tables, args: Namespace) -> None:
    """Publish an archive's outcomes, spectra and FITS files as a single new release."""
    publish_release(tables, corrected=args.corrected, **_get_run_kwargs(args))


def releases(tables: Tables, args: Namespace) -> None:
    """List an output's releases (current last), optionally rolling back to an earlier one first."""
    versioned_output = VersionedOutput(tables.spark, args.output)
    if args.restore:
        versioned_output.restore(args.restore)
    print(*versioned_output.history(), sep="\n")


def compare_releases(tables: Tables, args: Namespace) -> None:
    """Compare the current release with an earlier one and list the changed files in `changes`."""
    baseline, current = (
        Release.open(tables.spark, args.run, name) for name in (args.since, None)
    )
    save_table(current.changes_since(baseline), args.output, "changes").show()


def resume(tables: Tables, args: Namespace) -> None:
    """Resume an interrupted run, extracting only files not yet recorded in the output."""
    output = RunOutput(tables.spark, args.output)
    recovery.resume_run(
        _list_input_files(tables, args), _build_reduction(tables, args), output
    )
    print_report(output.outcomes())


def retry(tables: Tables, args: Namespace) -> None:
    """Retry files whose target lookup failed, also matching catalogue aliases."""
    output = RunOutput(tables.spark, args.output)
    recovery.retry_with_aliases(
        _list_input_files(tables, args), _build_reduction(tables, args), output
    )
    print_report(output.outcomes())


def reprocess(tables: Tables, args: Namespace) -> None:
    """Apply `logbook_revisions`, reprocess affected nights and list them in `reprocessed_nights`."""
    files_df = _list_input_files(tables, args)
    output = RunOutput(tables.spark, args.output)
    revisions_df = tables.logbook_revisions
    nights_df = recovery.reprocess_corrected(
        files_df, _build_reduction(tables, args), revisions_df, output
    )
    save_table(nights_df, args.output, "reprocessed_nights")
    print_report(output.outcomes())


def measure_atmosphere(tables: Tables, args: Namespace) -> None:
    """Extract an archive and save each night's transmission curve in `transmission`."""
    files_df = _list_input_files(tables, args)
    reduction = _build_reduction(tables, args)
    science.measure_atmosphere(
        files_df, reduction, tables.calibration, args.output
    ).show()


def compare_dispersers(tables: Tables, args: Namespace) -> None:
    """Extract an archive and rank the dispersers by throughput in `disperser_report`."""
    files_df = _list_input_files(tables, args)
    reduction = _build_reduction(tables, args)
    science.compare_dispersers(
        files_df, reduction, tables.calibration, args.output
    ).show()


def announce(tables: Tables, args: Namespace) -> None:
    """Append the given files to an arrival log (default: all new files in modified nights)."""
    arrival_log = ArrivalLog(tables.spark, args.output, args.archive)
    if args.file:
        arrival_log.announce(args.file)
    else:
        arrival_log.scan()


def ingest(tables: Tables, args: Namespace) -> None:
    """Incrementally extract the files added to an archive since the last run."""
    reduction = _build_reduction(tables, args)
    output = RunOutput(tables.spark, args.output)
    _watch_archive(
        tables, args, lambda df: start_ingest(df, reduction, output, args.interval)
    )
    print_report(output.outcomes())


def watch_nights(tables: Tables, args: Namespace) -> None:
    """Update per-night counts of successful and failed files as images arrive."""
    reduction = _build_reduction(tables, args)
    report = NightlyReport(tables.spark, args.output)

    def start_query(arrivals_df: DataFrame) -> StreamingQuery:
        return report.start(
            reduction.plan(arrivals_df), reduction.settings, args.interval
        )

    _watch_archive(tables, args, start_query)


def watch_queue(tables: Tables, args: Namespace) -> None:
    """Update a work queue as images arrive in the archive and logbook lines arrive in the inbox."""
    logbook_df = read_parquet_stream(tables.spark, args.inbox, schemas.LOGBOOK_LINES)
    queue = WorkQueue(tables.spark, args.output)
    _watch_archive(
        tables, args, lambda df: queue.start(df, logbook_df, args.reject, args.interval)
    )


def watch_errors(tables: Tables, args: Namespace) -> None:
    """Compute hourly counts of run labels arriving in the inbox and flag catalogue outages."""
    labels_df = read_parquet_stream(tables.spark, args.inbox, schemas.RUN_LABELS)
    for stream in HourlyErrors(tables.spark, args.output).start(
        labels_df, args.interval
    ):
        stream.awaitTermination()


def watch_transmission(tables: Tables, args: Namespace) -> None:
    """Update each night's transmission curve as samples arrive in the inbox."""
    curves = LiveTransmission(tables.spark, args.output)
    samples_df = read_parquet_stream(tables.spark, args.inbox, schemas.SAVED_SPECTRA)
    curves.start(
        samples_df, tables.calibration, tables.dispersers, args.interval
    ).awaitTermination()


def query(tables: Tables, args: Namespace) -> None:
    """Run a built-in query on the tables and save the result under the query's name."""
    query_fn = all_queries()[args.name]
    options = (
        {"output": args.output}
        if "output" in inspect.signature(query_fn).parameters
        else {}
    )
    save_table(
        query_fn(tables.spark, tables.folder, **options), args.output, args.name
    ).show()


def _keyword(text: str) -> tuple[str, str]:
    setting, _, keyword = text.partition("=")
    if setting not in asdict(HeaderKeywords()) or not keyword:
        raise argparse.ArgumentTypeError(
            f"{text} isn't SETTING=KEYWORD for a known setting"
        )
    return setting, keyword


_GEOMETRY_OPTIONS = {
    f"--{name.replace('_', '-')}": {
        "type": arg_type,
        "default": argparse.SUPPRESS,
        "help": help_text,
    }
    for name, (arg_type, help_text) in _GEOMETRY_PARAMS.items()
}
_OPTIONS = {
    **_GEOMETRY_OPTIONS,
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "--output": {"required": True, "help": "folder for all results, on shared storage"},
    "--archive": {"required": True, "help": "folder of the FITS images"},
    "--logbook": {
        "required": True,
        "help": "the observers' CSV file, or a folder of them",
    },
    "--tables": {
        "required": True,
        "help": "folder of targets.parquet, dispersers.parquet and so on",
    },
    "--run": {"required": True, "help": "output folder of an extraction"},
    "--inbox": {"required": True, "help": "folder that files are delivered to"},
    "--layout": {
        "choices": LAYOUTS,
        "default": "nightly",
        "help": "how the files are found",
    },
    "--select": {
        "nargs": "+",
        "default": [],
        "help": "files, folders or patterns, for the glob layout",
    },
    "--night": {"nargs": "+", "help": "names of night folders"},
    "--column": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("HEADING", "NAME"),
        "help": "read a logbook heading as one of the usual columns",
    },
    "--reject": {
        "default": "skip",
        "help": "SQL condition on a logbook entry that flags its file",
    },
    "--keyword": {
        "type": _keyword,
        "nargs": "+",
        "action": "extend",
        "default": [],
        "metavar": "SETTING=KEYWORD",
        "help": f"the camera's header keyword for: {', '.join(asdict(HeaderKeywords()))}",
    },
    "--diagnostics": {
        "action": "store_true",
        "help": "also save what was measured on each image",
    },
    "--allow-stale": {
        "action": "store_true",
        "help": "go on if spectra of an earlier export won't be replaced; they stay, unlisted",
    },
    "--where": {
        "default": "true",
        "help": "SQL condition on night, target, disperser or airmass",
    },
    "--smoothing": {
        "type": float,
        "default": FitSettings.smoothing,
        "help": "weight of the spectrum's curvature; more gives less noise and less resolution",
    },
    "--corrected": {
        "action": "store_true",
        "help": "apply the table logbook_revisions first",
    },
    "--restore": {
        "metavar": "RELEASE",
        "help": "make this release the current one again",
    },
    "--since": {"required": True, "metavar": "RELEASE", "help": "the earlier release"},
    "--file": {
        "nargs": "+",
        "help": "delivered files or nights, relative to the archive",
    },
    "--arrivals": {
        "help": "the log that `announce` adds to; the archive is then never listed"
    },
    "--interval": {
        "help": "keep running, and look for news this often, such as '1 minute'"
    },
    "--log-level": {"default": "ERROR", "help": "Spark's log level"},
}

_FILE_OPTIONS = ("--archive", "--layout", "--select")
_REDUCTION_OPTIONS = (
    "--logbook",
    "--tables",
    "--column",
    "--reject",
    "--keyword",
    *_GEOMETRY_OPTIONS,
)
_ARRIVAL_OPTIONS = ("--archive", "--arrivals", "--interval")
_RUN_OPTIONS = (*_FILE_OPTIONS, *_REDUCTION_OPTIONS, "--diagnostics")
_COMMANDS: dict[Callable[[Tables, Namespace], None], Sequence[str]] = {
    extract: _RUN_OPTIONS,
    extract_nights: ("--archive", *_REDUCTION_OPTIONS, "--diagnostics", "--night"),
    extract_fits: (*_RUN_OPTIONS, "--allow-stale"),
    deblend: (*_FILE_OPTIONS, *_REDUCTION_OPTIONS, "--smoothing"),
    release: (*_RUN_OPTIONS, "--corrected"),
    releases: ("--restore",),
    compare_releases: ("--run", "--since"),
    resume: _RUN_OPTIONS,
    retry: _RUN_OPTIONS,
    reprocess: _RUN_OPTIONS,
    measure_atmosphere: _RUN_OPTIONS,
    compare_dispersers: _RUN_OPTIONS,
    announce: ("--archive", "--file"),
    ingest: (*_ARRIVAL_OPTIONS, *_REDUCTION_OPTIONS, "--diagnostics"),
    watch_nights: (*_ARRIVAL_OPTIONS, *_REDUCTION_OPTIONS),
    watch_queue: (*_ARRIVAL_OPTIONS, "--inbox", "--reject"),
    watch_errors: ("--inbox", "--interval"),
    watch_transmission: ("--inbox", "--tables", "--interval"),
    list_files: _FILE_OPTIONS,
    pack_archive: ("--archive",),
    publish: ("--run",),
    load_logbook: ("--logbook", "--column"),
    load_calibration: ("--inbox",),
    load_spectra: ("--run", "--where"),
    query: ("name", "--tables"),
}


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse command-line arguments, exiting on invalid input before Spark starts."""
    parser = argparse.ArgumentParser(prog="starstreak", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job, tables=None, diagnostics=False)
        for option in (*options, "--output", "--log-level"):
            subparser.add_argument(option, **_OPTIONS[option])
    return parser.parse_args(argv)


@scratch_scope()
def run_command(spark: SparkSession, args: Namespace) -> None:
    """Run a parsed command in the given Spark session."""
    args.job(Tables(spark, args.tables), args)


def main(argv: Sequence[str] | None = None) -> None:
    """Start a Spark session, run one command and stop the session."""
    args = parse_arguments(argv)
    spark = build_session()
    spark.sparkContext.setLogLevel(args.log_level)
    try:
        run_command(spark, args)
    finally:
        spark.stop()
