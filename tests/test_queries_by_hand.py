"""Query tests for ties, nulls and thresholds, using synthetic rows and hand-computed results."""

import math
from datetime import timedelta

import pytest

from starstreak import schemas
from starstreak.queries import archive, history, logbook, spectra
from tests.support import builders as build
from tests.support.builders import NOON, spectrum
from tests.support.compare import assert_same_rows

BAND = {"lambda_nm": 700.0, "half_width_nm": 10.0, "side_width_nm": 20.0}
DEFAULT_TABLES = {
    "calibration": [
        {"target": "Vega", "lambda_nm": nm, "ref_flux": 1.0} for nm in (300, 1200)
    ],
    "dispersers": [build.GRATING],
    "spectral_lines": [BAND | {"line": name} for name in ("H2O", "O2_A")],
}


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that asserts a query over the given tables yields exactly the expected rows."""

    def assert_query_result(query, expected: list[tuple], **tables: list[dict]) -> None:
        for name, rows in (DEFAULT_TABLES | tables).items():
            schema = (
                schemas.LOGBOOK_LINES
                if name == "logbook"
                else getattr(schemas, name.upper())
            )
            build.write_table(tmp_path / f"{name}.parquet", schema, rows)
        actual = query(spark, str(tmp_path))
        assert_same_rows(
            actual, [dict(zip(actual.columns, row, strict=True)) for row in expected]
        )

    return assert_query_result


def minutes_after_noon(minutes: float):
    return NOON + timedelta(minutes=minutes)


def make_absorption_spectrum(path: str, depths: tuple, **metadata) -> list[dict]:
    """Build a flat spectrum with the given absorption depths at 690, 700 and 710 nm."""
    return spectrum(
        path, range(670, 731, 10), [1, 1, *(1 - d for d in depths), 1, 1], **metadata
    )


def make_label_row(label: str | None, run_id: int = 1, minutes: int | None = 0) -> dict:
    logged_at = None if minutes is None else minutes_after_noon(minutes)
    return {"label": label, "run_id": run_id, "logged_at": logged_at}


def test_wavelength_calibration_rounds_half_up_and_requires_valid_geometry(expect):
    grating = {
        "disperser": "G1",
        "lines_per_mm": 1000.0,
        "distance_mm": 4.0,
        "pixel_mm": 1.0,
    }
    cases = [
        (3, "G1", 9.0, 600),
        (7, "G1", 9.5, 15000 / 17),
        (7, "G1", -0.5, 15000 / 17),
    ]
    cases += [(3, "G1", math.nan, None), (3, "g1", 9.0, None), (3, "flat", 9.0, None)]
    samples = [
        spectrum(
            f"n/{n}", [math.inf if n else 1], [1], d=d, disperser=disperser, cx=cx
        )[0]
        for n, (d, disperser, cx, _) in enumerate(cases)
    ]
    expect(
        spectra.wavelength_calibrate,
        [
            (f"n/{n}", *case[:2], None if n else 1.0, case[3])
            for n, case in enumerate(cases)
        ],
        saved_spectra=samples * 2,
        dispersers=[grating, grating | {"disperser": "flat", "distance_mm": 0.0}],
    )


def test_best_spectra_breaks_ties_by_path_and_excludes_incomplete_spectra(expect):
    fluxes = {
        "n/a": [5, 5],
        "n/B": [4, 6],
        "n/b": [5, 5],
        "n/z": [6, 7],
        "n/holed": [99, math.nan],
    }
    samples = [
        row for path, flux in fluxes.items() for row in spectrum(path, [1, 2], flux)
    ]
    samples += spectrum("n/exact", [1], [99], flux_err=0) + spectrum(
        "n/x", [1], [99], target=None
    )
    ranked_rows = [(1, "n/z", "n", 6.5), (2, "n/B", "n", 5.0), (3, "n/a", "n", 5.0)]
    expected = [("Vega", "G1", *ranked_row, 4) for ranked_row in ranked_rows]
    expect(spectra.best_spectra, expected, saved_spectra=samples * 2)


def test_audit_can_report_multiple_findings_per_name(expect):
    files = dict.fromkeys(
        ["m/a.fits", "n/a.fits", "n/A.fits", "root.fits", "n/.b.fits"], b"x"
    )
    lines = [
        build.logbook_line(f"{name}.fits")
        for name in ("a", "old", "lost", "lost", "void")
    ]
    lines += [build.logbook_line("lost.fits", xpos="1")]
    lines += [
        build.logbook_line("flagged.fits", skip="y"),
        build.logbook_line("incomplete.fits", ypos=""),
    ]
    expect(
        logbook.archive_logbook_audit,
        [
            *(
                ("ignored_file", path, 1)
                for path in ("root.fits", "n/.b.fits", "n/void.fits")
            ),
            ("unlogged_file", "n/A.fits", 1),
            ("shared_tag", "a.fits", 2),
            ("conflicting_entry", "lost.fits", 3),
            ("entry_without_data", "lost.fits", 3),
            ("entry_without_data", "void.fits", 1),
        ],
        images=build.image_rows(files | {"n/void.fits": b""}),
        logbook=[line | {"line_no": line_no} for line_no, line in enumerate(lines)],
        saved_spectra=spectrum("k/old.fits", [1], [None]),
    )


def test_duplicate_frames_keeps_earliest_copy_and_breaks_ties_by_path(expect):
    files = {"n/a.fits": b"xy", "n/B.fits": b"xy", "m/a.fits": b"yx", "n/c.txt": b"yx"}
    late_duplicate = build.image_rows({"a/late.fits": b"xy"})[0] | {
        "modified_at": minutes_after_noon(1)
    }
    expect(
        archive.duplicate_frames,
        [
            (path, "n/B.fits", path == "n/B.fits", 3, 2)
            for path in ("a/late.fits", *[*files][:2])
        ],
        images=[late_duplicate, *build.image_rows(files)],
    )


def test_reconciliation_treats_55_samples_as_partial_and_56_as_complete(expect):
    sample_counts = {
        "whole": 56,
        "short": 55,
        "stale": 56,
        "unreported": 1,
        "cured": 56,
    }
    samples = [
        row
        for tag, n in sample_counts.items()
        for row in spectrum(f"n/{tag}", [1] * n, [None] * n)
    ]
    labels = [
        make_label_row(f"/data/n/{tag}") for tag in ("whole", "short", "stale", "lost")
    ]
    labels += [
        make_label_row("n/stale_IndexError_BAD", 2, 1),
        make_label_row("n/failed_ValueError_BAD"),
    ]
    labels += [
        make_label_row("n/cured_ValueError_BAD", 2, None),
        make_label_row("n/cured"),
    ]
    expect(
        history.output_reconciliation,
        [
            ("n", "lost", "lost", "ok", 0),
            ("n", "short", "partial", "ok", 55),
            ("n", "stale", "stale", "index_error", 56),
            ("n", "unreported", "unreported", None, 1),
        ],
        saved_spectra=samples * 2,
        run_labels=labels,
    )


def test_transitions_order_by_time_nulls_first_then_run_id(expect):
    error_suffix = "_RemoteServiceError_BAD"
    labels = [
        make_label_row(f"n/a{error_suffix}", 9, None),
        make_label_row(f"n/a{error_suffix}", 1),
        make_label_row(f"n/a{error_suffix}", 2),
    ]
    labels += [
        make_label_row("n/a", 3),
        make_label_row("n/b"),
        make_label_row("n/b_ValueError_BAD"),
        make_label_row("m/a"),
        make_label_row("a"),
    ]
    expect(
        history.outcome_transitions,
        [
            ("remote_error", "remote_error", 2, 1, 2 / 3),
            ("remote_error", "ok", 1, 1, 1 / 3),
            ("ok", "value_error", 1, 1, 1.0),
        ],
        run_labels=labels * 2,
    )


def test_run_error_counts_deduplicates_labels_and_classifies_by_suffix(expect):
    labels = [
        make_label_row("run_Value_BAD/a"),
        make_label_row("n/b_IndexError_BAD", 1, 5),
        make_label_row("", 1, 9),
    ]
    labels += [
        make_label_row("n/c_RemoteServiceError_BAD", 2, None),
        make_label_row(None, 3),
    ]
    expected = [
        (1, 2, 1, 1, 0, 0, 0.5, NOON, minutes_after_noon(5)),
        (2, 1, 0, 0, 0, 1, 0.0, None, None),
    ]
    expect(history.run_error_counts, expected, run_labels=labels * 2)
