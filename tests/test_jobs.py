"""End-to-end tests of the CLI jobs against a small synthetic observatory."""

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import expr

from starstreak import schemas
from starstreak.cli import parse_arguments, run_command
from starstreak.operators.extraction import explode_spectra
from starstreak.plans.recovery import resume_run
from starstreak.queries.spectra import spectrum_summary
from starstreak.sinks.fits_folder import StaleSpectraError
from starstreak.sources.archive import list_archive
from starstreak.sources.fits_tables import read_spectrum_files, read_spectrum_samples
from starstreak.sources.tables import Tables
from starstreak.streaming.nightly_report import NightlyReport
from tests.support import builders as build
from tests.support.brute_force import WIDE_CAMERA, Exposure
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.observatory import (
    EARLY,
    FILES,
    LATE,
    LOGBOOK,
    RUN_NUMBERS,
    STATUSES,
    WIDE_CAMERA_OPTIONS,
    delete_last_commit,
    expected_spectra,
)


def test_extract_prints_counts_and_rerun_overwrites_output(site, capsys):
    site.deliver(FILES)
    site.run("extract")
    site.assert_saved(STATUSES)
    printed_counts = [
        int(line.split()[-1]) for line in capsys.readouterr().out.splitlines()
    ]
    assert printed_counts == [9, 7, 5, 0, 1, 1]
    site.run(
        "extract",
        "--layout",
        "glob",
        "--select",
        "*/a.fits",
        "--reject",
        "target = 'Deneb'",
    )
    site.assert_saved({"007/a.fits": "ok", "n 2/a.fits": "ok"})


def test_empty_archive_reports_zero_counts(site):
    site.run("extract")
    assert collect_tuples(site.output.report()) == [(0, 0, 0, 0, 0, 0, None, None)]


def test_unknown_layout_fails_before_writing_output(site):
    with pytest.raises(SystemExit):
        site.run("extract", "--layout", "weekly")
    assert not site.out.exists()


def test_skipped_files_are_never_opened(site, spark):
    site.deliver(FILES)
    reduction = site.reduction()
    invalid_location = "IF(tag IN ('flagged.fits', 'unlogged.fits'), 'file:/nowhere', location) AS location"
    files = list_archive(spark, site.archive).selectExpr(
        "path", "night", "tag", "length", invalid_location
    )
    assert (
        dict(collect_tuples(reduction.extract(reduction.plan(files)), "path", "status"))
        == STATUSES
    )


def test_extract_nights_skips_completed_nights_unless_requested(site):
    site.deliver(FILES)
    site.run("extract-nights", "--night", "007")
    first_night_files = site.stored_files()
    site.assert_saved(
        {path: status for path, status in STATUSES.items() if path.startswith("007")}
    )
    site.run("extract-nights")
    all_files = site.stored_files()
    assert first_night_files < all_files
    site.run("extract-nights")
    assert site.stored_files() == all_files
    site.run("extract-nights", "--night", "007")
    assert site.stored_files() & all_files == all_files - first_night_files
    site.assert_saved(STATUSES)


def test_restart_restores_nights_overwritten_by_another_run(site, spark):
    site.deliver(FILES)
    site.run("extract-nights")
    site.run("extract", "--layout", "glob", "--select", "007/a.fits")
    site.run("extract-nights")
    site.assert_saved(STATUSES)
    counts = spark.read.parquet(str(site.out / "night_counts"))
    assert collect_tuples(counts, "night", "found") == [
        (None, 9),
        ("007", 4),
        ("n 2", 4),
        ("n3", 1),
    ]


def test_diagnostics_leave_spectra_unchanged_and_are_cleared_on_rerun(site):
    site.deliver(FILES)
    site.run("extract", "--diagnostics")
    site.assert_saved(STATUSES)
    assert collect_tuples(site.output.diagnostics(), "n_samples") == [
        (0,),
        *[(56,)] * 4,
    ]
    site.run("extract")
    assert site.output.diagnostics().isEmpty()


def test_resume_processes_only_pending_files_and_ignores_uncommitted_output(site):
    site.deliver(EARLY)
    site.run("extract")
    stored_file = next(iter(site.stored_files("007")))
    uncommitted_paths = [
        ".spark-staging-dead/night=007/part.parquet",
        "_temporary/0/task_1_0_m_0/night=007/part.parquet",
    ]
    build.write_files(
        stored_file.parents[1],
        dict.fromkeys(uncommitted_paths, stored_file.read_bytes()),
    )
    site.deliver(LATE)
    site.run("resume")
    stored_files = site.stored_files()
    site.run("resume")
    assert site.stored_files() == stored_files
    site.assert_saved(STATUSES)
    assert dict(collect_tuples(site.output.exposures(), "path", "run")) == RUN_NUMBERS


def test_failed_run_preserves_committed_batches(site, spark):
    site.deliver(FILES)
    files = list_archive(spark, site.archive)
    invalid_location = expr("IF(night = 'n3', 'file:/nowhere', location)")
    with pytest.raises(PythonException, match="nowhere"):
        resume_run(
            files.withColumn("location", invalid_location),
            site.reduction(),
            site.output,
            5,
        )
    # The first night's four files were committed as one batch; the second batch of five failed.
    site.assert_saved(
        {path: STATUSES[path] for path in FILES if path.startswith("007")}
    )
    resume_run(files, site.reduction(), site.output)
    site.assert_saved(STATUSES)


def test_retry_resolves_aliases_and_is_idempotent(site):
    site.deliver(FILES)
    site.run("extract")
    unaffected_files = site.stored_files("n3")
    for _ in range(2):
        site.run("retry")
        site.assert_saved(STATUSES | {"007/alias.fits": "ok"})
    assert site.stored_files("n3") == unaffected_files


def test_reprocess_removes_last_spectrum_of_corrected_night(site):
    site.deliver(FILES)
    site.run("extract")
    unaffected_files = site.stored_files("007")
    csv_text = (
        "tag,target,x,y,flag\n"
        "only.fits,Vega,9,10,yes\n"
        "unlogged.fits,Vega,9,10,\n"
        "b.fits,Vega,9,10,false"
    )
    revision = {"revision_id": 1, "received_at": build.NOON, "csv_text": csv_text}
    site.add_table("logbook_revisions", schemas.LOGBOOK_REVISIONS, [revision])
    site.run("reprocess")
    site.assert_saved(STATUSES | {"n3/only.fits": "flagged", "n 2/unlogged.fits": "ok"})
    assert site.stored_files("007") == unaffected_files


def test_retry_uses_corrected_pointing(site):
    site.deliver(["n3/only.fits"])
    site.run("extract")
    csv_text = "tag,target,x,y\nonly.fits,Alpha Lyr,500,10"
    revision = {"revision_id": 1, "received_at": build.NOON, "csv_text": csv_text}
    site.add_table("logbook_revisions", schemas.LOGBOOK_REVISIONS, [revision])
    site.run("reprocess")
    site.run("retry")
    site.assert_saved({"n3/only.fits": "index_error"})


def test_fits_export_is_idempotent(site, spark):
    site.deliver(FILES)
    for _ in range(2):
        site.run("extract-fits")
    written_paths = {
        str(path.relative_to(site.out))
        for path in site.out.glob("*/*")
        if not path.parent.name.startswith("_")
    }
    assert written_paths == {
        path.replace(".fits", "_spectrum.fits")
        for path in FILES
        if STATUSES[path] == "ok"
    }
    assert_same_rows(
        read_spectrum_samples(spark, str(site.out)), expected_spectra(STATUSES)
    )
    failures = sorted(
        line
        for part in site.out.glob("_failures/part*")
        for line in part.read_text().splitlines()
    )
    assert failures == [
        "007/alias.fits_RemoteServiceError_BAD",
        "007/cut.fits_ValueError_BAD",
    ]


def test_fits_rerun_rejects_stale_spectra_or_ignores_them_when_allowed(site, spark):
    site.deliver(FILES)
    site.run("extract-fits")
    original_mtimes = {path: path.stat().st_mtime_ns for path in site.out.rglob("*")}
    (site.home / "logbook.csv").write_text(
        LOGBOOK.replace("b.fits,Vega,9", "b.fits,Vega,500")
    )
    night_subset_args = ["--layout", "glob", "--select", "007", "n 2"]
    with pytest.raises(StaleSpectraError, match="2 spectra"):
        site.run("extract-fits", *night_subset_args)
    assert {
        path: path.stat().st_mtime_ns for path in site.out.rglob("*")
    } == original_mtimes

    (site.out / "007" / "notes.fits").write_text("someone else's file")
    site.run("extract-fits", *night_subset_args, "--allow-stale")
    expected_statuses = STATUSES | {"007/b.fits": "index_error", "n3/only.fits": "gone"}
    assert_same_rows(
        read_spectrum_samples(spark, str(site.out)), expected_spectra(expected_statuses)
    )
    assert (site.out / "007" / "notes.fits").read_text() == "someone else's file"


def test_camera_is_configurable_via_cli_options(site, spark):
    rng = np.random.default_rng(0)
    cards = {
        "EXPOSURE": 4.0,
        "EGAIN": 2.0,
        "SECZ": 1.5,
        "GRATING": "G1",
        "DISPERSR": "other",
    }
    scene = build.make_scene(star=(14, 19), sigma=3, size=(848, 52))
    paths = ["run1/n/a.fits", "run2/n/a.fits", "trials/n/a.fits"]
    files = {path: build.exposure(rng.poisson(scene), **cards) for path in paths}
    build.write_files(site.home / "archive", files)
    site.run("extract-fits", *WIDE_CAMERA_OPTIONS)
    pointing = "attempted", "vega", "Vega", 9, 10
    reference_exposures = [
        Exposure(path, "n", files[path], *pointing, WIDE_CAMERA) for path in paths
    ]
    assert_same_rows(
        explode_spectra(read_spectrum_files(spark, str(site.out))),
        [
            row
            for exposure in reference_exposures[:2]
            for row in exposure.spectrum([build.GRATING])
        ],
    )


def test_publish_clears_nights_with_no_remaining_spectra(site, spark):
    site.deliver(FILES)
    publish_args = parse_arguments(
        ["publish", "--run", str(site.out), "--output", str(site.home)]
    )
    site.run("extract")
    run_command(spark, publish_args)
    site.run(
        "extract",
        "--layout",
        "glob",
        "--select",
        "n*",
        "--reject",
        "skip OR tag = 'a.fits'",
    )
    run_command(spark, publish_args)
    published = Tables(spark, str(site.home)).saved_spectra
    assert collect_tuples(published.groupBy("night").count()) == [
        ("007", 112),
        ("n3", 56),
    ]


def test_science_jobs_recover_simulated_extinction(site, spark):
    site.deliver(["007/a.fits", "007/b.fits"])
    calibration_rows = [
        {"target": "Vega", "lambda_nm": nm, "ref_flux": 200.0} for nm in (300.0, 1200.0)
    ]
    site.add_table("calibration", schemas.CALIBRATION, calibration_rows)
    site.run("measure-atmosphere")
    site.run("compare-dispersers")
    curves = spark.read.parquet(str(site.out / "transmission")).selectExpr(
        "round(transmission, 2)"
    )
    ranking = spark.read.parquet(str(site.out / "disperser_report")).selectExpr(
        "round(of_nominal, 2)"
    )
    assert (collect_tuples(curves.distinct()), collect_tuples(ranking.distinct())) == (
        [(0.5,)],
        [(0.8,)],
    )


def test_streaming_ingest_matches_batch_after_restarts_and_replay(site):
    file_snapshots = []
    for batch in (EARLY, LATE, []):
        site.deliver(batch)
        site.run("ingest")
        file_snapshots.append(set(site.out.rglob("*.parquet")))
    assert dict(collect_tuples(site.output.exposures(), "path", "run")) == RUN_NUMBERS
    assert file_snapshots[0] < file_snapshots[1] == file_snapshots[2]
    delete_last_commit(site.out / "checkpoints" / "ingest")
    site.run("ingest")
    site.assert_saved(STATUSES)
    site.run("retry")
    site.assert_saved(STATUSES | {"007/alias.fits": "ok"})
    site.run("extract", "--layout", "glob", "--select", "n3")
    site.assert_saved({"n3/only.fits": "ok"})
    site.run("ingest")
    site.assert_saved(STATUSES)


def test_streaming_report_counts_each_file_exactly_once(site, spark):
    for batch in (EARLY, LATE):
        site.deliver(batch)
        site.run("watch-nights")
    delete_last_commit(site.out / "checkpoints" / NightlyReport.name)
    site.run("watch-nights")
    assert collect_tuples(
        NightlyReport(spark, str(site.out)).read().drop("last_arrival")
    ) == [
        ("007", 4, 0, 2, 0, 1, 1),
        ("n 2", 4, 2, 2, 0, 0, 0),
        ("n3", 1, 0, 1, 0, 0, 0),
    ]


def test_packed_archive_and_published_spectra_are_queryable(site, spark):
    site.deliver(FILES)
    site.run("extract")
    tables_dir = str(site.home)
    for command in (
        ["pack-archive", "--archive", site.archive],
        ["publish", "--run", str(site.out)],
    ):
        run_command(spark, parse_arguments([*command, "--output", tables_dir]))
    assert (
        dict(collect_tuples(Tables(spark, tables_dir).files, "path", "content"))
        == FILES
    )
    assert collect_tuples(
        spectrum_summary(spark, tables_dir), "night", "observed_at", "n_samples"
    ) == [
        ("007", None, 56),
        ("007", None, 56),
        ("n 2", None, 56),
        ("n3", build.NOON, 56),
    ]


def test_table_commands_write_expected_row_counts(site, spark, odd_folder):
    site.deliver(FILES)
    commands = [
        ["list-files", "--archive", site.archive],
        [
            "load-logbook",
            "--logbook",
            str(site.home / "logbook.csv"),
            "--column",
            "file",
            "tag",
        ],
        ["load-calibration", "--inbox", site.archive],
        ["query", "fits_validation", "--tables", odd_folder],
    ]
    for command in commands:
        run_command(spark, parse_arguments([*command, "--output", str(site.out)]))
    assert {
        path.name: spark.read.parquet(str(path)).count() for path in site.out.iterdir()
    } == {
        "manifest": 9,
        "entries": 7,
        "conflicting_lines": 0,
        "points": 0,
        "unsound_files": 9,
        "fits_validation": 31,
        "quarantine": 4,
    }
