"""Tests for streams restarted between batches of late, duplicate and out-of-order rows."""

import math
import uuid
from datetime import datetime, timedelta

import pytest

from starstreak import schemas
from starstreak.cli import parse_arguments, run_command
from starstreak.streaming.error_windows import HourlyErrors
from starstreak.streaming.transmission import LiveTransmission
from starstreak.streaming.work_queue import WorkQueue
from tests.support import builders as build
from tests.support.compare import collect_tuples


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes rows to the inbox and runs a command on all available input."""

    def write_and_process(
        command: str, schema: str, rows: list[dict], *options: str
    ) -> None:
        build.write_table(
            tmp_path / "inbox" / f"{uuid.uuid4().hex}.parquet", schema, rows
        )
        path_args = ["--inbox", str(tmp_path / "inbox"), "--output", str(tmp_path)]
        run_command(spark, parse_arguments([command, *path_args, *options]))

    return write_and_process


def test_queue_waits_for_logbook_match_and_uses_lowest_line_number(
    spark, tmp_path, deliver
):
    def ingest_and_read_queue(paths, lines):
        archive = build.write_files(tmp_path / "archive", dict.fromkeys(paths, b"x"))
        deliver("watch-queue", schemas.LOGBOOK_LINES, lines, "--archive", archive)
        return collect_tuples(
            WorkQueue(spark, str(tmp_path)).read(), "path", "status", "line_no"
        )

    first_batch = [
        build.logbook_line("a.fits", line_no=50),
        build.logbook_line("later.fits", line_no=51),
    ]
    assert ingest_and_read_queue(["m/a.fits", "n/a.fits", "n/b.fits"], first_batch) == [
        ("m/a.fits", "attempted", 50),
        ("n/a.fits", "attempted", 50),
        ("n/b.fits", "waiting", None),
    ]
    second_batch = [
        build.logbook_line("a.fits", line_no=3, skip="y"),
        build.logbook_line("b.fits ", line_no=60, xpos="?"),
    ]
    assert ingest_and_read_queue(["n/later.fits"], second_batch) == [
        ("m/a.fits", "flagged", 3),
        ("n/a.fits", "flagged", 3),
        ("n/b.fits", "incomplete", 60),
        ("n/later.fits", "attempted", 51),
    ]


def test_hourly_windows_include_late_labels_and_drop_duplicates(
    spark, tmp_path, deliver
):
    window_start = datetime(2025, 10, 5, 2)

    def make_label(text, minutes):
        return {
            "run_id": 1,
            "label": text,
            "logged_at": (
                None if minutes is None else window_start + timedelta(minutes=minutes)
            ),
        }

    failures = [make_label(f"n/{i}.fits_RemoteServiceError_BAD", 59) for i in range(3)]
    deliver(
        "watch-errors",
        schemas.RUN_LABELS,
        [*failures[:2], make_label("n/a.fits", 0), make_label("n/z.fits", 60_000)],
    )
    deliver(
        "watch-errors",
        schemas.RUN_LABELS,
        [
            *failures,
            make_label("", 1),
            make_label(None, 1),
            make_label("n/b.fits", None),
        ],
    )
    assert collect_tuples(HourlyErrors(spark, str(tmp_path)).read()) == [
        (window_start, 4, 1, 0, 0, 3, True),
        (window_start + timedelta(hours=1000), 1, 1, 0, 0, 0, False),
    ]
    assert spark.read.parquet(str(tmp_path / "unusable_labels")).count() == 3


def test_transmission_fit_requires_two_airmasses_and_deduplicates_samples(
    spark, tmp_path, deliver
):
    calibration_rows = [
        {"target": "Vega", "lambda_nm": nm, "ref_flux": 10.0} for nm in (300.0, 1200.0)
    ]
    build.write_table(
        tmp_path / "calibration.parquet", schemas.CALIBRATION, calibration_rows
    )
    build.write_table(
        tmp_path / "dispersers.parquet", schemas.DISPERSERS, [build.GRATING]
    )
    low_airmass = build.spectrum("n/a.fits", [500.0], [4.0], airmass=1.0)
    high_airmass = build.spectrum(
        "n/b.fits", [510.0, 515.0], [2.0, math.nan], airmass=2.0
    )
    curves = LiveTransmission(spark, str(tmp_path))
    deliver(
        "watch-transmission",
        schemas.SAVED_SPECTRA,
        low_airmass + low_airmass,
        "--tables",
        str(tmp_path),
    )
    assert collect_tuples(curves.read()) == [("n", 500, 1, 1.0, 1.0, None, None)]
    deliver(
        "watch-transmission",
        schemas.SAVED_SPECTRA,
        low_airmass + high_airmass,
        "--tables",
        str(tmp_path),
    )
    assert collect_tuples(curves.read()) == [
        ("n", 500, 2, 1.0, 2.0, pytest.approx(math.log(2)), pytest.approx(0.5))
    ]
    late_samples = build.spectrum("n/a.fits", [500.0, 505.0], [4.0, 4.0], airmass=1.0)
    deliver(
        "watch-transmission",
        schemas.SAVED_SPECTRA,
        late_samples,
        "--tables",
        str(tmp_path),
    )
    assert collect_tuples(curves.read(), "n") == [(3,)]
    checkpoint_dir = str(tmp_path / "checkpoints" / LiveTransmission.name)
    state_df = (
        spark.read.format("statestore").option("operatorId", 1).load(checkpoint_dir)
    )
    assert collect_tuples(state_df.select("key.path")) == [("n/a.fits",), ("n/b.fits",)]
