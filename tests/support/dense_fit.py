"""Reference implementation of the streak model fit, using dense matrices and finite differences."""

import numpy as np

from tests.support.brute_force import Exposure, centered_range, round_half_up


def second_order_matrix(wavelengths: np.ndarray, ratio: float) -> np.ndarray:
    """Build the matrix that maps per-sample first-order flux to second-order flux."""
    indices = np.arange(len(wavelengths))
    nm_to_index = np.polynomial.Chebyshev.fit(wavelengths, indices, 12)
    jacobian = (
        nm_to_index.deriv()(wavelengths / 2) / nm_to_index.deriv()(wavelengths) / 2
    )
    basis = np.eye(len(indices))
    weights = [
        np.interp(nm_to_index(wavelengths / 2), indices, vector, 0, 0)
        for vector in basis
    ]
    return ratio * jacobian[:, None] * np.column_stack(weights)


def best_fit(
    exposure: Exposure, dispersers: list[dict], initial_fit: dict, n_steps: int
) -> dict:
    """Refine the `flux`, `centre` and `sigma` of a fit with undamped Gauss-Newton steps."""
    samples = exposure.spectrum(dispersers)
    star_row = round_half_up(exposure.centroid["cy"])
    exptime, gain = map(exposure.frame.setting, exposure.camera.keywords[:2])
    x = np.array([row["x"] for row in samples])
    y = np.array(centered_range(star_row, exposure.camera.sky[1]))
    adu = np.array(
        [exposure.frame.pixels.get((column, row), np.nan) for column in x for row in y]
    )
    valid_mask = adu < (exposure.frame.setting("SATURATE") or np.inf)
    adu, noise = adu[valid_mask], np.sqrt(np.maximum(adu[valid_mask], 1) / gain)
    wavelengths = np.array([row["lambda_nm"] for row in samples])
    second_order = second_order_matrix(wavelengths, exposure.hdus[0].own("ORDER2") or 0)
    response = exptime * (np.eye(len(x)) + second_order)
    n = len(x)
    median_error = np.median(
        [row["flux_err"] for row in samples if row["flux_err"] is not None]
    )
    curvature = np.diff(np.eye(n, n + 8), 2, axis=0) / median_error
    poly_basis = np.vander(np.linspace(0, 1, n), 3, increasing=True)
    sky_basis = np.column_stack(
        [poly_basis[:, :2].repeat(len(y), axis=0), np.tile(y - star_row, n)]
    )

    def gaussian_profiles(shape: np.ndarray) -> list[np.ndarray]:
        centre = poly_basis[:, :2] @ shape[:2]
        sigma = poly_basis @ shape[2:]
        offsets = x[:, None] - x, y[:, None] - centre
        return [
            np.exp(-((offset / sigma) ** 2) / 2) / np.sqrt(2 * np.pi) / sigma
            for offset in offsets
        ]

    def render(flux: np.ndarray, shape: np.ndarray) -> np.ndarray:
        psf_x, psf_y = gaussian_profiles(shape)
        return (psf_x * (response @ flux) @ psf_y.T).ravel()[valid_mask]

    flux, sky_basis = initial_fit["flux"], sky_basis[valid_mask]
    centre_coeffs, sigma_coeffs = (
        np.linalg.lstsq(poly_basis, initial_fit[name])[0]
        for name in ("centre", "sigma")
    )
    shape = np.append(centre_coeffs[:2], sigma_coeffs)
    sky = np.linalg.lstsq(
        sky_basis / noise[:, None], (adu - render(flux, shape)) / noise
    )[0]
    for _ in range(n_steps):
        psf_x, psf_y = gaussian_profiles(shape)
        flux_jac = (psf_x[:, None] * psf_y).reshape(-1, n)[valid_mask] @ response
        shape_jac = [
            (render(flux, shape + 1e-6 * vector) - render(flux, shape)) * 1e6
            for vector in np.eye(5)
        ]
        residuals = (adu - render(flux, shape) - sky_basis @ sky) / noise
        robust_weights = np.sqrt(3 / np.maximum(np.abs(residuals), 3))
        jacobian = (
            np.column_stack([flux_jac, sky_basis, *shape_jac])
            * (robust_weights / noise)[:, None]
        )
        information = jacobian.T @ jacobian
        inverse = np.linalg.inv(information + 0.01 * curvature.T @ curvature)
        step = inverse @ (
            jacobian.T @ (robust_weights * residuals)
            - 0.01 * curvature.T @ curvature[:, :n] @ flux
        )
        flux, sky, shape = flux + step[:n], sky + step[n:-5], shape + step[-5:]
    return {
        "flux": flux,
        "flux_err": np.sqrt(np.diag(inverse @ information @ inverse)[:n]),
        "second_order": second_order @ flux,
        "centre": poly_basis[:, :2] @ shape[:2],
        "sigma": poly_basis @ shape[2:],
        "typical_error": median_error,
    }


def assert_best_fit(
    rows: list[dict], exposure: Exposure, dispersers: list[dict]
) -> None:
    """Assert that a fit has converged: further dense-matrix steps stay within tolerance."""
    fit = {name: np.array([row[name] for row in rows]) for name in rows[0]}
    refined = best_fit(exposure, dispersers, fit, n_steps=3)
    for name in ("flux", "second_order"):
        assert (
            np.quantile(np.abs(fit[name] - refined[name]), 0.98)
            < 0.05 * refined["typical_error"]
        )
    for name in ("centre", "sigma"):
        np.testing.assert_allclose(fit[name], refined[name], atol=0.005)
    assert np.quantile(np.abs(fit["flux_err"] / refined["flux_err"] - 1), 0.98) < 0.01
