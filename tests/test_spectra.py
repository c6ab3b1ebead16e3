"""Tests for operators on saved spectra, using synthetic samples."""

import math
from datetime import timedelta

import numpy as np
import pytest

from starstreak import schemas
from starstreak.operators.dispersers import compute_pair_flux_ratios
from starstreak.operators.lines import fit_lines
from starstreak.operators.spectra import resample_spectra, summarize_spectra
from starstreak.plans.stores import CalibrationStore
from starstreak.sinks.spectrum_dataset import SpectrumDataset
from tests.support import builders as build
from tests.support.compare import collect_tuples

LINE = {
    "line": "band",
    "lambda_nm": 500.0,
    "half_width_nm": 10.0,
    "side_width_nm": 10.0,
    "origin": "telluric",
}


def test_summary_handles_duplicate_and_invalid_samples(spark):
    rows = build.spectrum(
        "n/a.fits",
        [math.inf, 420.0, 410.0, None],
        [3.0, math.nan, -1.0, 5.0],
        airmass=math.nan,
    )
    rows[3] |= {"flux_err": 0.0, "target": None, "airmass": 1.5}
    assert collect_tuples(
        summarize_spectra(build.make_saved_spectra(spark, rows, rows))
    ) == [("n/a.fits", "n", "Vega", "G1", build.NOON, 1.5, 4, 1, 1, 410.0, 420.0, 1.0)]


def test_resampling_interpolates_gaps_and_never_extrapolates(spark):
    spectra_df = build.make_saved_spectra(
        spark,
        build.spectrum(
            "n/gappy",
            [430.0, 395.0, 395.0, 410.0, None],
            [8.0, -1.0, 3.0, math.nan, 9.0],
        ),
        build.spectrum("n/on_node", [1000.0], [7.0]),
        build.spectrum("n/off_grid", [401.0, 409.0], [1.0, 1.0]),
        build.spectrum("n/void", [None], [None]),
    )
    assert collect_tuples(resample_spectra(spectra_df)) == [
        *[
            ("n/gappy", nm, pytest.approx(1 + (nm - 395) / 5))
            for nm in (400, 410, 420, 430)
        ],
        ("n/on_node", 1000, 7.0),
    ]
    wide_range_df = build.make_saved_spectra(
        spark, build.spectrum("n/vast", [-1e300, 1e300], [2.0, 2.0])
    )
    assert collect_tuples(resample_spectra(wide_range_df), "flux") == [(2.0,)] * 61


def test_fit_lines_computes_moments_or_null_when_undefined(spark):
    wavelengths = [480.0, 490.0, 500.0, 510.0, 520.0]
    line_profiles = {
        "absorbed": [8.0, 6.0, 4.0, 6.0, 8.0],
        "emitted": [8.0, 8.0, 16.0, 8.0, 8.0],
        "flat": [8.0] * 5,
        "sinking": [8.0, 1.0, 1.0, 1.0, -8.0],
        "one_sided": [8.0, 6.0, 4.0, 6.0, None],
        "thin_core": [8.0, 6.0, None, 6.0, 8.0],
    }
    spectra_df = build.make_saved_spectra(
        spark,
        *(
            build.spectrum(f"n/{name}", wavelengths, fluxes)
            for name, fluxes in line_profiles.items()
        ),
    )
    fitted_df = fit_lines(
        spectra_df, build.table(spark, schemas.SPECTRAL_LINES, [LINE])
    )
    assert collect_tuples(fitted_df, "path", "eq_width_nm", "centre_nm", "fwhm_nm") == [
        ("n/absorbed", 10.0, 500.0, pytest.approx(2.3548 * math.sqrt(50))),
        ("n/emitted", -10.0, 500.0, None),
        ("n/flat", 0.0, None, None),
        ("n/sinking", None, None, None),
    ]


def make_transmission_samples(spark, **samples_by_night):
    rows = [
        {
            "night": night,
            "bin_nm": 500,
            "airmass": float(airmass),
            "log_t": float(log_t),
        }
        for night, samples in samples_by_night.items()
        for airmass, log_t in samples
    ]
    return build.table(
        spark, "night string, bin_nm int, airmass double, log_t double", rows
    )


def test_pairs_only_consecutive_spectra_close_in_time_and_airmass(spark):
    observations = [
        ("A", 0, 1.0, 1.0),
        ("B", 120, 1.25, 2.0),
        ("A", 121, 1.0, 0.5),
        ("C", 242, 1.0, 9.0),
        ("A", 243, 1.3, 1.0),
    ]
    spectra = [
        build.spectrum(
            f"n/{minute}",
            [500.0],
            [flux],
            disperser=disperser,
            airmass=airmass,
            observed_at=build.NOON + timedelta(minutes=minute),
        )
        for disperser, minute, airmass, flux in observations
    ]
    assert collect_tuples(
        compute_pair_flux_ratios(build.make_saved_spectra(spark, *spectra))
    ) == [("A", "B", 500, 2, 3.0)]


def test_rerun_overwrites_only_its_night_partition(spark, tmp_path):
    spectra_by_night = {
        night: build.spectrum(f"{night}/a", [1.0, 2.0], [3.0, None], night=night)
        for night in ("007", "a=b/%", "")
    }
    dataset = SpectrumDataset(spark, str(tmp_path / "out [1]"))
    dataset.replace_nights(
        build.make_saved_spectra(
            spark, *spectra_by_night.values(), spectra_by_night[""]
        )
    )
    dataset.replace_nights(
        build.make_saved_spectra(spark, build.spectrum("007/b", [1.0], [math.nan]))
    )
    assert collect_tuples(dataset.inventory()) == [
        ("", 1, 2, 1, 3.0),
        ("007", 1, 1, 0, None),
        ("a=b/%", 1, 2, 1, 3.0),
    ]
    assert collect_tuples(dataset.read().filter("isnan(flux)"), "path") == [("007/b",)]


def test_latest_file_version_replaces_entire_calibration_curve(spark, tmp_path):
    schema = f"{schemas.CALIBRATION}, path string, version int"

    def make_calibration_df(*rows):
        columns = ("target", "lambda_nm", "ref_flux", "path", "version")
        return build.table(
            spark, schema, [dict(zip(columns, row, strict=False)) for row in rows]
        )

    store = CalibrationStore(spark, str(tmp_path))
    store.install(
        make_calibration_df(
            ("kept", 1.0, 1.0), ("replaced", 1.0, 1.0), ("emptied", 1.0, 1.0)
        )
    )
    updates_df = make_calibration_df(
        ("replaced", 2.0, 2.0, "v2", 2),
        ("replaced", 4.0, 4.0, "v10", 10),
        ("replaced", 3.0, 3.0, "v10", 10),
        ("emptied", 5.0, None, "e", 1),
        ("added", 6.0, 6.0, "a", 1),
    )
    for _ in range(2):
        store.refresh(updates_df)
        assert collect_tuples(store.read()) == [
            ("added", 0, 6.0, 6.0, "a"),
            ("kept", 0, 1.0, 1.0, None),
            ("replaced", 0, 3.0, 3.0, "v10"),
            ("replaced", 1, 4.0, 4.0, "v10"),
        ]
