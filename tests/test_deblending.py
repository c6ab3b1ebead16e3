"""Test the banded model fit against dense linear algebra and synthetic frames with a known spectrum."""

import numpy as np
import pytest

from starstreak.models.banded import BandedMatrix, solve_conjugate_gradient
from starstreak.models.streak_fit import (
    FitSettings,
    SecondOrderOperator,
    Streak,
    fit_streak,
)
from starstreak.plans.deblend import DeblendedOutput
from tests.support import builders as build
from tests.support.brute_force import WIDE_CAMERA, Exposure, group_by
from tests.support.compare import collect_dicts, collect_tuples
from tests.support.dense_fit import assert_best_fit, second_order_matrix
from tests.support.observatory import WIDE_CAMERA_OPTIONS, hadoop_only_uri

D = np.arange(200, 800)
STAR_X = 14
STAR_Y = 19
EXPTIME = 4.0
GAIN = 2.0
RATIO = 0.3
LINE = 130
FLUX = 3000 * (1.2 + np.sin(D / 70)) + 1200 * np.exp(-(((D - D[LINE]) / 1.5) ** 2) / 2)
CENTRE = STAR_Y + 0.004 * D
SIGMA = 1.6 + ((D - 450) / 400) ** 2


def gaussian(offset, sigma):
    return np.exp(-((offset / sigma) ** 2) / 2) / (np.sqrt(2 * np.pi) * sigma)


def wide_scene() -> np.ndarray:
    """Render a star and its first- and second-order spectra with a Gaussian PSF on a sky gradient."""
    wavelengths = 1e6 * np.sin(np.arctan(D * 0.024 / 55)) / 300
    counts = EXPTIME * (FLUX + second_order_matrix(wavelengths, RATIO) @ FLUX)
    y, x = np.arange(52)[:, None], np.arange(848)
    streak = (
        gaussian(y - CENTRE, SIGMA)
        * counts
        @ gaussian(x[:, None] - STAR_X - D, SIGMA).T
    )
    return (
        80
        + 0.02 * x
        + 0.1 * y
        + 3e6 * gaussian(y - STAR_Y, 2) * gaussian(x - STAR_X, 2)
        + streak
    )


def short_streak(adu: np.ndarray) -> Streak:
    second_order = SecondOrderOperator(
        np.arange(len(adu)) / 2 - 5, np.full(len(adu), 0.2)
    )
    return Streak(adu, gain=1.0, typical_error=40.0, second_order=second_order)


@pytest.mark.parametrize(("n", "width"), [(1, 3), (7, 1), (40, 5), (41, 5), (9, 12)])
def test_banded_operations_match_dense_operations(n, width):
    rng = np.random.default_rng(n)
    factor = np.tril(np.triu(rng.normal(size=(n, n))), width - 1)
    dense = factor.T @ factor + np.eye(n)
    rhs = rng.normal(size=(n, 3)) * [1, 0, 1e6]
    bands = [np.append(np.diag(dense, k), np.zeros(min(k, n))) for k in range(width)]
    banded = BandedMatrix(np.array(bands))
    perturbed = dense + 0.1
    np.testing.assert_allclose(banded @ rhs, dense @ rhs)
    np.testing.assert_allclose(banded.solve(rhs), np.linalg.solve(dense, rhs))
    solution = solve_conjugate_gradient(
        perturbed.__matmul__, banded.solve, rhs, tolerance=1e-12
    )
    np.testing.assert_allclose(solution, np.linalg.solve(perturbed, rhs))


def test_uncertainties_match_scatter_of_repeated_exposures():
    rng = np.random.default_rng(1)
    x = np.arange(40)
    y = np.arange(-7, 8)
    scene = 50 + (gaussian(x[:, None] - x, 1.2) @ np.full(40, 1500))[
        :, None
    ] * gaussian(y - 0.4, 1.2)
    fits = [
        fit_streak(short_streak(1.0 * rng.poisson(scene)), (0, 0), 2) for _ in range(60)
    ]
    assert all(fit.settled for fit in fits)
    scatter = np.std([fit.light for fit in fits], axis=0, ddof=1)
    assert np.mean(scatter / fits[0].light_err) == pytest.approx(1, abs=0.06)
    single_step_fit = fit_streak(
        short_streak(scene), (2, -2), 3, FitSettings(max_steps=1)
    )
    assert not single_step_fit.settled


@pytest.mark.parametrize("n_samples", [1, 2, 30])
@pytest.mark.parametrize("level", [np.nan, 0, 50])
def test_fit_is_finite_without_signal_or_valid_pixels(n_samples, level):
    fit = fit_streak(short_streak(np.full((n_samples, 15), float(level))), (0, 0), 1)
    assert np.isfinite(
        [fit.light, fit.light_err, fit.second_order, fit.centre, fit.sigma]
    ).all()


def test_deblend_job_recovers_narrow_line_and_removes_second_order(site, spark):
    pixels = 1.0 * np.random.default_rng(2).poisson(wide_scene() * GAIN) / GAIN
    # Inject synthetic defects: cosmic rays, dead pixels and saturated pixels.
    pixels[[5, 21, 30], [300, 500, 640]] += 5000
    pixels[:, 420], pixels[20:23, 760] = np.nan, 1e6
    cards = {
        "EXPOSURE": EXPTIME,
        "EGAIN": GAIN,
        "GRATING": "G1",
        "ORDER2": RATIO,
        "SATURATE": 1e6,
    }
    extreme_pixels = pixels * np.where(np.arange(848) > 100, 1e290, 1)
    files = {
        "run1/good/a.fits": build.exposure(pixels, **cards),
        "run1/short/a.fits": build.exposure(pixels[:, : STAR_X + 202], **cards),
        "run1/wild/a.fits": build.exposure(extreme_pixels[:, :260], **cards),
        "run2/no gain/a.fits": build.exposure(pixels, **cards | {"EGAIN": None}),
        "run2/no grating/a.fits": build.exposure(
            pixels, **cards | {"GRATING": "unknown"}
        ),
        "run2/n/cut.fits": build.exposure(pixels, **cards)[:5000],
        "run2/n/flagged.fits": b"never opened",
    }
    site.archive = hadoop_only_uri(
        spark, build.write_files(site.home / "archive", files)
    )
    site.run("deblend", *WIDE_CAMERA_OPTIONS)

    output = DeblendedOutput(spark, str(site.out))
    expected_statuses = dict(
        zip(files, ["ok"] * 5 + ["value_error", "flagged"], strict=True)
    )
    assert (
        dict(collect_tuples(output.exposures(), "path", "status")) == expected_statuses
    )
    spectra = group_by(
        collect_dicts(output.spectra().dropna().orderBy("d")), lambda row: row["path"]
    )
    assert [len(spectra.get(path, [])) for path in files] == [600, 2, 46, 0, 0, 0, 0]

    path = "run1/good/a.fits"
    assert dict(collect_tuples(output.exposures(), "path", "settled"))[path]
    reference = Exposure(
        path, "good", files[path], "attempted", "vega", "Vega", 9, 10, WIDE_CAMERA
    )
    assert_best_fit(spectra[path], reference, [build.GRATING])
    fit = {
        name: np.array([row[name] for row in spectra[path]])
        for name in spectra[path][0]
    }
    np.testing.assert_allclose(
        [fit["centre"], fit["sigma"]], [CENTRE, SIGMA], atol=0.01
    )
    aperture_flux = np.array([row["flux"] for row in reference.samples], float)
    pulls, aperture_pulls = (
        (flux - FLUX) / fit["flux_err"] for flux in (fit["flux"], aperture_flux)
    )
    assert 0.85 < pulls.std() < 1.25
    for index in (LINE, fit["second_order"].argmax()):
        assert abs(pulls[index]) < 3 and abs(aperture_pulls[index]) > 10
