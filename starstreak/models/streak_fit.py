"""Forward-model fit of a single streak to its pixels (after Neveu et al. 2024, A&A 684, A21).

Each spectrum sample is modelled as a circular Gaussian PSF on a planar sky background. The PSF
centre is linear along the streak and its width is quadratic. Its flux is the sample's first-order
flux plus the second-order flux from half that wavelength. The PSFs overlap, so the fit also
deconvolves along the streak, with a small curvature penalty to limit noise amplification.

Each PSF spans only a few columns, so the normal equations for the spectrum are banded. The second
order weakly couples distant samples, which is handled by conjugate gradients with the banded system
as preconditioner. The eight parameters shared by all samples are eliminated by a Schur complement.
"""

import math
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starstreak.models.banded import BandedMatrix, solve_conjugate_gradient

# Slices of the shared parameter vector for the sky plane, the centre line and the PSF width.
_SKY = slice(0, 3)
_CENTRE = slice(3, 5)
_SIGMA = slice(5, 8)

_SECOND_DIFFERENCE = (1, -2, 1)
_PROFILE_RADIUS_SIGMAS = 5
_MIN_SIGMA = 0.3
_MAX_STEP_HALVINGS = 12
_ERROR_BATCH_SIZE = 128


@dataclass(frozen=True)
class FitSettings:
    """Cost function and convergence settings for the streak fit.

    Attributes:
        smoothing: Penalty for a second difference in flux equal to a typical aperture error. It
            smooths a very bright, unresolved line by more than that line's Poisson noise.
        outlier_deviations: Huber threshold in standard deviations; the loss is linear beyond it.
        tolerance: The fit has converged when a step reduces the cost by less than this.
        max_steps: Iteration limit, after which the current fit is returned even if unconverged.
    """

    smoothing: float = 0.01
    outlier_deviations: float = 3.0
    tolerance: float = 1e-3
    max_steps: int = 60

    def __post_init__(self):
        if not (self.smoothing > 0 and self.outlier_deviations > 0):
            raise ValueError("smoothing and outlier_deviations must be positive")


class SecondOrderOperator:
    """Linear operator that maps first-order flux to the second-order flux in each sample.

    Args:
        source_positions: For each sample, the fractional index of half its wavelength; ascending.
        order_ratios: For each sample, the fraction of the flux at that index that it receives.
    """

    def __init__(self, source_positions: np.ndarray, order_ratios: np.ndarray):
        last_index = len(source_positions) - 1
        self._rows = np.flatnonzero(
            (source_positions >= 0)
            & (source_positions <= last_index)
            & (order_ratios != 0)
        )
        lower_index, fraction = np.divmod(source_positions[self._rows], 1)
        self._sources = np.minimum([lower_index, lower_index + 1], last_index).astype(
            int
        )
        self._weights = (order_ratios[self._rows] * np.stack([1 - fraction, fraction]))[
            ..., None
        ]

    def of(self, light: np.ndarray) -> np.ndarray:
        """Return the second-order flux for each column of first-order flux."""
        result = np.zeros_like(light)
        result[self._rows] = (self._weights * light[self._sources]).sum(axis=0)
        return result

    def traced_back(self, values: np.ndarray) -> np.ndarray:
        """Apply the transpose of `of`, accumulating weighted values into their source samples."""
        result = np.zeros_like(values)
        for sources, weights in zip(self._sources, self._weights, strict=True):
            unique_sources, group_starts = np.unique(sources, return_index=True)
            result[unique_sources] += np.add.reduceat(
                weights * values[self._rows], group_starts
            )
        return result


@dataclass(frozen=True)
class Streak:
    """Input data for the fit. Flux is in ADU, integrated over the exposure.

    Attributes:
        adu: One row per sample, with an odd number of pixels across the streak; NaN if unusable.
        gain: Electrons per ADU.
        typical_error: Typical flux error of a sample in a simple aperture sum.
        second_order: Operator that models the second-order contamination.
    """

    adu: np.ndarray
    gain: float
    typical_error: float
    second_order: SecondOrderOperator


@dataclass(frozen=True)
class StreakFit:
    """Fit results per sample: first-order flux and error, second-order flux, PSF centre and sigma.

    Centres are relative to the middle pixel. `cost_per_pixel` is about 1 for a good fit.
    """

    light: np.ndarray
    light_err: np.ndarray
    second_order: np.ndarray
    centre: np.ndarray
    sigma: np.ndarray
    cost_per_pixel: float
    settled: bool


def _build_curvature_bands(n_samples: int) -> np.ndarray:
    """Build the bands of the quadratic form that sums a spectrum's squared second differences."""
    bands = np.zeros((3, n_samples + 2))
    n_differences = max(n_samples - 2, 0)
    for (i, coef_i), (j, coef_j) in combinations_with_replacement(
        enumerate(_SECOND_DIFFERENCE), 2
    ):
        bands[j - i, i : i + n_differences] += coef_i * coef_j
    return bands[:, :n_samples]


class _FitProblem:
    """Fixed inputs to the optimisation: pixel values, weights and the curvature penalty."""

    def __init__(self, streak: Streak, settings: FitSettings):
        n_samples, n_rows = streak.adu.shape
        self.second_order = streak.second_order
        self.limit = settings.outlier_deviations
        self.adu = np.nan_to_num(streak.adu)
        self.weights = ~np.isnan(streak.adu) * streak.gain / np.maximum(self.adu, 1)
        self.stiffness = settings.smoothing / np.square(streak.typical_error)
        self.curvature_bands = self.stiffness * _build_curvature_bands(n_samples)
        self.curvature = BandedMatrix(self.curvature_bands)
        self.rows = np.arange(n_rows) - n_rows // 2
        self.powers = np.vander(np.linspace(-1, 1, n_samples), 3, increasing=True)
        self.sky_terms = np.stack(
            np.broadcast_arrays(1.0, self.powers[:, 1:2], self.rows), axis=-1
        )

    def allows(self, shared: np.ndarray) -> bool:
        """Return whether every PSF meets the minimum width and fits within the cutout."""
        sigma = self.powers @ shared[_SIGMA]
        return sigma.min() >= _MIN_SIGMA and sigma.max() <= max(len(self.rows) / 4, 1)


class _StreakModel:
    """The forward model and its cost, evaluated for a given spectrum and shared parameters."""

    def __init__(self, problem: _FitProblem, light: np.ndarray, shared: np.ndarray):
        self.problem = problem
        self.light = light
        self.shared = shared
        self.centre = problem.powers[:, :2] @ shared[_CENTRE]
        self.sigma = problem.powers @ shared[_SIGMA]
        self.second_order = problem.second_order.of(light[:, None])[:, 0]
        self._reach = math.ceil(_PROFILE_RADIUS_SIGMAS * self.sigma.max())

        # The PSF is separable into Gaussians across and along the streak. Both are indexed by
        # pixel column and, on the last axis, by the samples within the PSF radius of that column.
        self._v = (problem.rows - self.centre[:, None]) / self.sigma[:, None]
        self._bell = np.exp(-(self._v**2) / 2) / (2 * np.pi * self.sigma[:, None] ** 2)
        self._u = np.arange(-self._reach, self._reach + 1) * self._near(1 / self.sigma)
        self._across, self._along = self._near(self._bell), np.exp(-(self._u**2) / 2)

        weighted_flux = self._along * self._near(light + self.second_order)
        image = (self._across @ weighted_flux[..., None])[
            ..., 0
        ] + problem.sky_terms @ shared[_SKY]
        self.residuals = problem.adu - image
        deviations = np.abs(self.residuals) * np.sqrt(problem.weights)
        self.trust = problem.limit / np.maximum(deviations, problem.limit)
        self.pixel_cost = (deviations**2 * self.trust * (2 - self.trust)).sum()
        self.cost = (
            self.pixel_cost + problem.stiffness * np.square(np.diff(light, 2)).sum()
        )

    def _near(self, values: np.ndarray) -> np.ndarray:
        """Return a zero-padded sliding window of the samples within each column's PSF radius."""
        padded = np.zeros((len(values) + 2 * self._reach, *values.shape[1:]))
        padded[self._reach : -self._reach] = values
        return sliding_window_view(padded, 2 * self._reach + 1, axis=0)

    def shared_slopes(self) -> np.ndarray:
        """Return the Jacobian of the model image with respect to the shared parameters."""
        flux_per_sigma = (self.light + self.second_order) / self.sigma
        terms = (
            self._along[..., None]
            * self._near(flux_per_sigma[:, None] * self.problem.powers).mT
        )
        centre_jacobian = self._near(self._bell * self._v) @ terms[..., :2]
        sigma_jacobian = self._near(self._bell * (self._v**2 - 2)) @ terms
        sigma_jacobian += self._across @ (terms * self._u[..., None] ** 2)
        return np.concatenate(
            [self.problem.sky_terms, centre_jacobian, sigma_jacobian], axis=-1
        )

    def under_spots(self, images: np.ndarray) -> np.ndarray:
        """Return the PSF-weighted sum of each image for every sample."""
        by_column = self._along[..., None] * (self._across.mT @ images)
        totals = np.zeros((len(images) + 2 * self._reach, images.shape[-1]))
        for offset in range(2 * self._reach + 1):
            totals[offset : offset + len(images)] += by_column[:, offset]
        return totals[self._reach : -self._reach]

    def overlap_bands(self, weights: np.ndarray) -> np.ndarray:
        """Return the bands of the weighted Gram matrix of the sample PSFs."""
        weighted_psfs = (
            self._across * self._along[:, None] * np.sqrt(weights)[..., None]
        )
        by_column = weighted_psfs.mT @ weighted_psfs
        width = 2 * self._reach + 1
        bands = np.zeros((len(weights) + 2 * self._reach, width))
        for offset in range(width):
            bands[offset : offset + len(weights), : width - offset] += by_column[
                :, offset, offset:
            ]
        return bands[self._reach : -self._reach].T


class _NormalEquations:
    """Weighted normal equations for one Gauss-Newton step from the given model."""

    def __init__(self, model: _StreakModel, weights: np.ndarray):
        self._problem = problem = model.problem
        bands = model.overlap_bands(weights)
        self._overlaps = BandedMatrix(bands)
        bands[:3] += problem.curvature_bands
        # A small damping term keeps the system nonsingular when almost no pixels are usable.
        self._damping = 1e-10 * problem.stiffness
        bands[0] += self._damping
        self._first_order_only = BandedMatrix(bands)

        images = np.concatenate(
            [model.shared_slopes(), model.residuals[..., None]], axis=-1
        )
        weighted = images * weights[..., None]
        rhs = model.under_spots(weighted)
        rhs += problem.second_order.traced_back(rhs)
        rhs[:, -1:] -= problem.curvature @ model.light[:, None]
        solutions = self._solve(rhs, tolerance=1e-6)
        schur = np.tensordot(weighted, images, [(0, 1), (0, 1)]) - rhs.T @ solutions
        scale = 1 / np.sqrt(np.maximum(np.diag(schur)[:-1], 1e-30))
        scales = np.outer(scale, scale)
        self._shared_covariance = (
            np.linalg.pinv(schur[:-1, :-1] * scales, 1e-10) * scales
        )
        self._responses = solutions[:, :-1]
        self.shared_step = self._shared_covariance @ schur[:-1, -1]
        self.light_step = solutions[:, -1] - self._responses @ self.shared_step

    def _multiply(self, light: np.ndarray) -> np.ndarray:
        second_order = self._problem.second_order
        gram_product = self._overlaps @ (light + second_order.of(light))
        penalties = self._problem.curvature @ light + self._damping * light
        return gram_product + second_order.traced_back(gram_product) + penalties

    def _solve(self, rhs: np.ndarray, tolerance: float) -> np.ndarray:
        return solve_conjugate_gradient(
            self._multiply, self._first_order_only.solve, rhs, tolerance
        )

    def light_errors(self) -> np.ndarray:
        """Return the standard error of each sample's flux due to Poisson noise.

        The covariance is `inv(H) (H - P) inv(H)`, where `H` is the normal matrix and `P` is its
        penalty term. The diagonal is computed in batches of columns.
        """
        n_samples, variances = len(self.light_step), []
        for start in range(0, n_samples, _ERROR_BATCH_SIZE):
            basis = np.eye(n_samples, min(_ERROR_BATCH_SIZE, n_samples - start), -start)
            shared_term = self._responses @ (
                self._shared_covariance @ (self._responses.T @ basis)
            )
            inverse = self._solve(basis, tolerance=1e-3) + shared_term
            variances.append(
                np.vecdot(inverse, basis - self._problem.curvature @ inverse, axis=0)
            )
        return np.sqrt(np.maximum(np.concatenate(variances), 0))


def _backtracking_line_search(
    model: _StreakModel, equations: _NormalEquations
) -> _StreakModel | None:
    """Halve the step until it gives a valid model of no higher cost; return None on failure."""
    for step_size in 0.5 ** np.arange(_MAX_STEP_HALVINGS):
        shared = model.shared + step_size * equations.shared_step
        if model.problem.allows(shared):
            trial = _StreakModel(
                model.problem, model.light + step_size * equations.light_step, shared
            )
            if trial.cost <= model.cost:
                return trial
    return None


def fit_streak(
    streak: Streak,
    end_centres: tuple[float, float],
    initial_sigma: float,
    settings: FitSettings = FitSettings(),
) -> StreakFit:
    """Fit the streak model by Gauss-Newton iteration, downweighting outlier pixels.

    Args:
        streak: The data to fit.
        end_centres: Initial estimates of the centres of the first and last samples.
        initial_sigma: Initial estimate of the PSF width.
        settings: Cost function and convergence settings.
    """
    problem, (first, last) = _FitProblem(streak, settings), end_centres
    shared = np.array(
        [0, 0, 0, (first + last) / 2, (last - first) / 2, initial_sigma, 0, 0]
    )
    # At zero flux the PSF shape has no effect, so the first step fits only the spectrum and sky.
    initial = _NormalEquations(
        _StreakModel(problem, np.zeros(len(streak.adu)), shared), problem.weights
    )
    model = _StreakModel(problem, initial.light_step, shared + initial.shared_step)
    cost_reduction = math.inf
    for steps_left in reversed(range(settings.max_steps + 1)):
        equations = _NormalEquations(model, problem.weights * model.trust)
        if cost_reduction < settings.tolerance or not steps_left:
            break
        next_model = _backtracking_line_search(model, equations) or model
        model, cost_reduction = next_model, model.cost - next_model.cost
    return StreakFit(
        model.light,
        equations.light_errors(),
        model.second_order,
        model.centre,
        model.sigma,
        cost_per_pixel=model.pixel_cost / max(np.count_nonzero(problem.weights), 1),
        settled=cost_reduction < settings.tolerance
        and problem.allows(model.shared + equations.shared_step),
    )
