"""Tests for model fitting and training on synthetic data with known ground truth."""

import numpy as np
import pytest

from starstreak import schemas
from starstreak.models.gaussian_lines import fit_gaussians
from starstreak.models.linear_solver import ConvergenceError, solve
from starstreak.models.self_calibration import self_calibrate
from starstreak.models.shapes import (
    SHAPE_GRID,
    find_anomalies,
    fit_pca_basis,
    compute_spectrum_shapes,
)
from starstreak.models.skip_flag import train_skip_model
from starstreak.models.spectral_class import train_spectral_classifier
from tests.support import builders as build
from tests.support.compare import collect_tuples

GRID = np.array(SHAPE_GRID, dtype=float)


def gaussian(wavelengths, centre, sigma):
    return np.exp(-0.5 * ((wavelengths - centre) / sigma) ** 2)


def test_gaussian_fit_recovers_true_parameters(spark):
    line = {
        "line": "band",
        "lambda_nm": 700.0,
        "half_width_nm": 50.0,
        "side_width_nm": 20.0,
        "origin": "telluric",
    }
    rows = build.spectrum("n/a", GRID, 9 * (1 - 0.4 * gaussian(GRID, 703, 8)))
    fits = fit_gaussians(
        build.make_saved_spectra(spark, rows),
        build.table(spark, schemas.SPECTRAL_LINES, [line]),
    )
    assert collect_tuples(fits, "amplitude", "centre_nm", "sigma_nm") == [
        pytest.approx((0.4, 703, 8), abs=1e-3)
    ]


def simulate_atmospheres(
    n_spectra: int, **overrides
) -> tuple[list[list[dict]], list[dict]]:
    """Return noisy blazed-grating spectra (one spike each) and their true atmospheric parameters."""
    rng = np.random.default_rng(n_spectra)
    nm = np.linspace(380, 1050, 56)
    response = 0.55 * np.sinc(0.7 * (620 / nm - 1)) ** 2 * (1 - 0.3 * (nm / 1050) ** 2)
    spectra, true_params = [], []
    for index in range(n_spectra):
        airmass = rng.uniform(1, 2.2)
        ranges = dict(
            water_mm=(2, 9), ozone_du=(180, 280), aerosol=(0, 0.15), cloud=(0, 0.2)
        )
        params = {
            name: rng.uniform(*bounds) for name, bounds in ranges.items()
        } | overrides
        depth = (
            0.0973 * (nm / 550) ** -4.09 * 780 / 1013.25
            + params["aerosol"] * (nm / 550) ** -1.3
        )
        depth += params["ozone_du"] * 1.37e-4 * gaussian(nm, 595, 58)
        water_depth = (
            0.15 * (params["water_mm"] * airmass) ** 0.6 * gaussian(nm, 942, 20)
        )
        flux = (
            1000 * response * np.exp(-params["cloud"] - airmass * depth - water_depth)
        )
        flux *= np.exp(-0.3 * gaussian(nm, 764.5, 15)) * rng.normal(1, 0.02, 56)
        flux[rng.integers(56)] *= 5
        spectra.append(build.spectrum(f"n/{index:04}.fits", nm, flux, airmass=airmass))
        true_params.append(params)
    return spectra, true_params


def test_self_calibration_matches_dense_solution_for_many_nights(spark):
    rng = np.random.default_rng(4)
    n_nights = 1100
    n_spectra = 4400
    star = np.where(rng.random(n_spectra) < 0.4, 0, rng.integers(30, size=n_spectra))
    disperser = rng.integers(3, size=n_spectra)
    night = np.arange(n_spectra) % n_nights
    airmass = rng.uniform(1, 2, n_spectra)
    log_level = rng.normal(star, 0.3)
    design = np.hstack(
        [
            np.eye(3)[disperser],
            -airmass[:, None] * np.eye(n_nights)[night],
            np.eye(30)[star],
        ]
    )
    ridge = np.diag(np.repeat([0.1, 0], [3 + n_nights, 30]))
    expected = np.linalg.solve(design.T @ design + ridge, design.T @ log_level)
    expected[3 : 3 + n_nights] *= -1

    def make_observation(n: int) -> list[dict]:
        metadata = {
            "target": f"{star[n]:02}",
            "disperser": str(disperser[n]),
            "airmass": airmass[n],
        }
        return build.spectrum(
            f"{night[n]:04}/{n}", [600.0], [np.exp(log_level[n])], **metadata
        )

    solution = self_calibrate(
        build.make_saved_spectra(spark, *map(make_observation, range(n_spectra)))
    )
    factors = [
        factor for *_, factor in collect_tuples(solution, "kind", "name", "factor")
    ]
    np.testing.assert_allclose(np.log(factors), expected, atol=1e-8)


def test_solver_raises_convergence_error_for_inconsistent_system():
    with pytest.raises(ConvergenceError):
        solve(lambda vectors: np.diag([1.0, 0.0]) @ vectors, np.ones(2), np.ones(2))


def train_on_flat_spectra(spark, stars: list[tuple[str, str]]):
    """Train on one flat spectrum for each pair of spectral class and disperser."""
    spectra = [
        build.spectrum(
            f"n/{index}", GRID, GRID * 0 + 1, target=str(index), disperser=disperser
        )
        for index, (_, disperser) in enumerate(stars)
    ]
    labels = [
        {"target": str(n), "spectral_class": label}
        for n, (label, _) in enumerate(stars)
    ]
    shapes = compute_spectrum_shapes(build.make_saved_spectra(spark, *spectra))
    return train_spectral_classifier(
        shapes, build.table(spark, schemas.TARGETS, labels), folds=2
    )


def test_two_labelled_stars_are_assigned_to_different_folds(spark):
    predictions = train_on_flat_spectra(
        spark, [("blue", "G1"), ("red", "G1")]
    ).predictions
    swapped_labels = [("blue", "red"), ("red", "blue")]
    assert (
        collect_tuples(predictions, "known_class", "predicted_class") == swapped_labels
    )


def test_each_disperser_is_encoded_as_a_separate_feature(spark):
    stars = [(f"class {index}", f"G{index}") for index in range(20)] * 2
    assert collect_tuples(train_on_flat_spectra(spark, stars).accuracy()) == [(40, 1.0)]


def test_scaled_copies_are_not_distinct_shapes(spark):
    def make_shapes(*slopes):
        spectra = [
            build.spectrum(f"n/{n}", GRID, 2**n * (1000 + slope * GRID))
            for n, slope in enumerate(slopes)
        ]
        return compute_spectrum_shapes(build.make_saved_spectra(spark, *spectra))

    assert fit_pca_basis(make_shapes(1, 1, 2, 2, 3)) is None
    assert (
        collect_tuples(
            find_anomalies(make_shapes(1, 2, 3, 4)), "score", "worst_nm", "anomalous"
        )
        == [(0.0, None, False)] * 4
    )


def test_spectral_class_predictions_are_out_of_fold_by_star(spark):
    rng = np.random.default_rng(0)
    classes = {f"{colour} {n}": colour for colour in ("blue", "red") for n in range(12)}
    classes["unique"] = "nebula"
    templates = {
        "blue": (GRID / 600) ** -2,
        "red": (GRID / 600) ** 2,
        "nebula": 1 + 5 * gaussian(GRID, 650, 20),
    }
    spectra = [
        build.spectrum(
            f"n/{star} {replicate}",
            GRID,
            templates[colour] * rng.normal(1, 0.02, 41),
            target=star,
        )
        for star, colour in (classes | {"uncatalogued": "nebula"}).items()
        for replicate in range(3)
    ]
    stars = [
        {"target": star, "spectral_class": colour} for star, colour in classes.items()
    ]
    shapes = compute_spectrum_shapes(build.make_saved_spectra(spark, *spectra))
    predictions = train_spectral_classifier(
        shapes, build.table(spark, schemas.TARGETS, stars)
    ).predictions
    predicted = dict(collect_tuples(predictions, "target", "predicted_class"))
    assert predicted.pop("uncatalogued") == "nebula"
    assert {star for star in classes if predicted[star] != classes[star]} == {"unique"}

    untrained = train_spectral_classifier(
        shapes, build.table(spark, schemas.TARGETS, [])
    ).predictions
    assert collect_tuples(untrained.select("predicted_class").distinct()) == [(None,)]


def test_skip_model_scores_entries_without_label_leakage(spark):
    rng = np.random.default_rng(0)
    seeing_values = rng.uniform(0.5, 2.5, 150)
    lines = [
        build.logbook_line(
            str(n), seeing=f"{seeing:.2f}", skip=str(seeing + rng.normal(0, 0.3) > 2)
        )
        for n, seeing in enumerate(seeing_values)
    ]
    lines += [
        build.logbook_line("calm", seeing="0.6", wind="1e300"),
        build.logbook_line("rough", seeing="2.5"),
        build.logbook_line("blank"),
    ]

    def compute_scores(skip_flag):
        entries = build.entries(
            spark, [*lines, build.logbook_line("own", seeing="1", skip=skip_flag)]
        )
        return dict(collect_tuples(train_skip_model(entries).scores, "tag", "p_skip"))

    flagged_scores = compute_scores("yes")
    unflagged_scores = compute_scores("no")
    assert flagged_scores["own"] == unflagged_scores["own"]
    assert (
        flagged_scores["calm"] < flagged_scores["blank"] < 0.5 < flagged_scores["rough"]
    )


def test_skip_probability_defaults_to_half_without_labels(spark):
    assert collect_tuples(
        train_skip_model(build.entries(spark, [build.logbook_line("a")])).scores
    ) == [("a", None, 0.5)]
