"""Least-squares fitting of a point spread function (PSF) plus sky, vectorised over exposures.

Pixel arrays are indexed by [exposure, group, pixel]. Each group, such as an image column, has its
own flux and sky level, which are solved in closed form. The few nonlinear profile parameters are
shared by an exposure's groups and are refined by Gauss-Newton steps (variable projection;
Golub & Pereyra 1973).
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Takes parameters [exposure, parameter]. Returns the PSF (each pixel's fraction of its group's
# flux) and its derivatives as [parameter, exposure, group, pixel].
Profile = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]

_N_ITERATIONS = 6
_PROFILE_ERROR = 0.03
_OUTLIER_THRESHOLD_SIGMAS = 4.0


@dataclass(frozen=True)
class ProfileFit:
    """Per-exposure `parameters` and `reduced_chi2`; per-group `light`, `light_err` and `sky`."""

    parameters: np.ndarray
    light: np.ndarray
    light_err: np.ndarray
    sky: np.ndarray
    reduced_chi2: np.ndarray


def _inner_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.einsum("...p,...p->...", a, b)[..., None]


class _GroupRegression:
    """Weighted linear regression of each group's pixel values on the PSF."""

    def __init__(self, psf: np.ndarray, weights: np.ndarray):
        self._shares = psf
        self._mean_weights = weights / np.maximum(
            weights.sum(axis=-1, keepdims=True), 1e-300
        )
        self._mean_share = _inner_product(self._mean_weights, psf)
        centred_psf = psf - self._mean_share
        self.information = _inner_product(weights * centred_psf, centred_psf)
        self._slope_weights = (
            weights * centred_psf / np.maximum(self.information, 1e-30)
        )

    def fit(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the slope, intercept and residuals."""
        slope = _inner_product(self._slope_weights, values)
        intercept = (
            _inner_product(self._mean_weights, values) - slope * self._mean_share
        )
        return slope, intercept, values - slope * self._shares - intercept


def _gauss_newton_step(
    derivatives: np.ndarray,
    weights: np.ndarray,
    residuals: np.ndarray,
    prior_residuals: np.ndarray,
    prior_sigmas: np.ndarray,
) -> np.ndarray:
    n_exposures = len(weights)
    jacobian = derivatives.reshape(len(prior_sigmas), n_exposures, -1).swapaxes(0, 1)
    weighted = jacobian * weights.reshape(n_exposures, 1, -1)
    rhs = (
        weighted @ residuals.reshape(n_exposures, -1, 1)
        + (prior_residuals / prior_sigmas**2)[..., None]
    )
    step = np.linalg.solve(weighted @ jacobian.mT + np.diag(prior_sigmas**-2.0), rhs)
    return np.clip(step[..., 0], -prior_sigmas, prior_sigmas)


def fit_profile(
    adu: np.ndarray,
    gain: np.ndarray,
    profile: Profile,
    initial_params: np.ndarray,
    prior_sigmas: np.ndarray,
) -> ProfileFit:
    """Fit a profile to pixels with Poisson noise, ignoring NaNs and downweighting outliers.

    Each parameter has a Gaussian prior of width `prior_sigmas` around `initial_params` and is
    clipped to two sigmas, so the fit cannot diverge on a faint, empty or crowded image.
    """
    valid_pixels = ~np.isnan(adu)
    adu = np.nan_to_num(adu)
    gain = gain[:, None, None]
    weights = valid_pixels * gain / np.maximum(adu, 1)
    params = initial_params.copy()
    for iteration in range(_N_ITERATIONS + 1):
        psf, derivatives = profile(params)
        regression = _GroupRegression(psf, weights)
        flux, sky, residuals = regression.fit(adu)
        if iteration == _N_ITERATIONS:
            break
        *_, projected_derivatives = regression.fit(derivatives * flux)
        params += _gauss_newton_step(
            projected_derivatives,
            weights,
            residuals,
            initial_params - params,
            prior_sigmas,
        )
        params = params.clip(
            initial_params - 2 * prior_sigmas, initial_params + 2 * prior_sigmas
        )
        variance = np.maximum(adu - residuals, 1) / gain
        threshold_sq = _OUTLIER_THRESHOLD_SIGMAS**2 * (
            variance + (_PROFILE_ERROR * flux * psf) ** 2
        )
        robust_weights = (
            1
            if iteration < 2
            else threshold_sq / np.maximum(residuals**2, threshold_sq)
        )
        weights = valid_pixels * robust_weights / variance

    valid_groups = _inner_product(psf, valid_pixels.astype(float)) > 0.2
    valid_groups &= valid_pixels.sum(axis=-1, keepdims=True) > 2
    dof = (
        valid_pixels.sum(axis=(1, 2))
        - 2 * valid_groups.sum(axis=(1, 2))
        - len(prior_sigmas)
    )
    reduced_chi2 = (weights * residuals**2).sum(axis=(1, 2)) / np.where(
        dof > 0, dof, np.nan
    )
    flux_err = np.maximum(regression.information, 1e-30) ** -0.5
    per_group = (
        np.where(valid_groups, values, np.nan)[..., 0]
        for values in (flux, flux_err, sky)
    )
    return ProfileFit(params, *per_group, reduced_chi2)
