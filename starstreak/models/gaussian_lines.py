"""Gaussian profile fitting for telluric absorption bands.

A line core has few samples, so its residual sum of squares often has several local minima. A coarse
grid search finds initial guesses, and damped Gauss-Newton steps refine each one. The amplitude is
solved in closed form, and the fits are vectorised over the batch. Internally, wavelengths are
offsets from the line in units of its half width.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starstreak.operators.batches import map_batches, to_numpy_matrix
from starstreak.operators.lines import fit_lines

# Bounds on (centre, sigma).
_LOWER_BOUNDS = np.array([-1.0, 1 / 8])
_UPPER_BOUNDS = np.array([1.0, 1.0])

_CENTRE_GRID = np.linspace(_LOWER_BOUNDS[0], _UPPER_BOUNDS[0], 41)
_SIGMA_GRIDS = np.geomspace(_LOWER_BOUNDS[1], _UPPER_BOUNDS[1], 9).reshape(3, 3)
_MAX_ITERATIONS = 60
_FINITE_DIFFERENCE_STEP = 1e-6


def _compute_residuals(
    offsets: np.ndarray, depths: np.ndarray, params: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the residuals and best-fit amplitude for (centre, sigma), with samples on axis 0."""
    gaussian = np.exp(-0.5 * ((offsets - params[..., 0]) / params[..., 1]) ** 2)
    squared_norm = np.maximum((gaussian * gaussian).sum(axis=0), np.finfo(float).tiny)
    amplitude = np.clip((gaussian * depths).sum(axis=0), 0, squared_norm) / squared_norm
    return depths - amplitude * gaussian, amplitude


def _grid_search(
    offsets: np.ndarray, depths: np.ndarray, sigmas: np.ndarray
) -> np.ndarray:
    grid = np.stack(np.meshgrid(_CENTRE_GRID, sigmas), axis=-1).reshape(-1, 2)
    residuals, _ = _compute_residuals(offsets[..., None], depths[..., None], grid)
    return grid[(residuals**2).sum(axis=0).argmin(axis=1)]


def _damped_step(
    offsets: np.ndarray,
    depths: np.ndarray,
    params: np.ndarray,
    residuals: np.ndarray,
    damping: np.ndarray,
) -> np.ndarray:
    """Return the next trial parameters, holding any parameter at an active bound fixed."""
    perturbed = params[:, None] + _FINITE_DIFFERENCE_STEP * np.eye(2)
    perturbed_residuals, _ = _compute_residuals(
        offsets[..., None], depths[..., None], perturbed
    )
    jacobian = (perturbed_residuals - residuals[..., None]) / _FINITE_DIFFERENCE_STEP
    neg_gradient = -np.einsum("sfp,sf->fp", jacobian, residuals)
    is_free = ~(
        (params <= _LOWER_BOUNDS) & (neg_gradient < 0)
        | (params >= _UPPER_BOUNDS) & (neg_gradient > 0)
    )
    hessian = np.einsum("sfp,sfq->fpq", jacobian * is_free, jacobian * is_free)
    scaled_damping = damping * np.trace(hessian, axis1=1, axis2=2) + 1e-30
    hessian += scaled_damping[:, None, None] * np.eye(2)
    step = np.linalg.solve(hessian, (neg_gradient * is_free)[..., None])
    return np.clip(params + step[..., 0], _LOWER_BOUNDS, _UPPER_BOUNDS)


def _refine_fit(
    offsets: np.ndarray, depths: np.ndarray, params: np.ndarray
) -> np.ndarray:
    residuals, _ = _compute_residuals(offsets, depths, params)
    damping = np.full(len(params), 1e-3)
    active = np.arange(len(params))
    for _ in range(_MAX_ITERATIONS):
        samples = offsets[:, active], depths[:, active]
        trial = _damped_step(
            *samples, params[active], residuals[:, active], damping[active]
        )
        trial_residuals, _ = _compute_residuals(*samples, trial)
        improved = (trial_residuals**2).sum(axis=0) < (residuals[:, active] ** 2).sum(
            axis=0
        )
        converged = np.abs(trial - params[active]).max(axis=1) < 1e-5
        params[active[improved]] = trial[improved]
        residuals[:, active[improved]] = trial_residuals[:, improved]
        damping[active] = np.maximum(
            damping[active] * np.where(improved, 0.2, 8), 1e-10
        )
        active = active[~converged]
        if not len(active):
            break
    return params


def _fit_batch(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    # Pad short cores with large offsets, where both the model and the depth are zero.
    offsets = np.ascontiguousarray(
        np.nan_to_num(to_numpy_matrix(batch["offsets"]), nan=1e3).T
    )
    depths = np.ascontiguousarray(np.nan_to_num(to_numpy_matrix(batch["depths"])).T)
    initial_guesses = [_grid_search(offsets, depths, sigmas) for sigmas in _SIGMA_GRIDS]
    candidates = np.stack(
        [_refine_fit(offsets, depths, guess) for guess in initial_guesses]
    )
    residuals, amplitudes = _compute_residuals(
        offsets[:, None], depths[:, None], candidates
    )
    rss = (residuals**2).sum(axis=0)
    best = rss.argmin(axis=0), np.arange(len(batch))
    centre, sigma = candidates[best].T
    return {
        "amplitude": amplitudes[best],
        "centre": centre,
        "sigma": sigma,
        "rss": rss[best],
    }


def fit_gaussians(spectra: DataFrame, lines: DataFrame) -> DataFrame:
    """Fit `amplitude * exp(-(wavelength - centre)^2 / (2 sigma^2))` to each telluric absorption.

    The fit minimises `rss`, the residual sum of squares of the core's depths. The amplitude is
    bounded to [0, 1], the centre to the core, and sigma to between 1/8 and 1 half width.
    """
    cores = fit_lines(spectra, lines.filter("origin = 'telluric'")).filter(
        "eq_width_nm > 0"
    )
    passthrough_cols = ["path", "line", "n_core", "line_nm", "half_width_nm"]
    scaled = cores.selectExpr(
        *passthrough_cols,
        "transform(core, item -> (item.lambda_nm - line_nm) / half_width_nm) AS offsets",
        "core.depth AS depths",
    )
    schema = "amplitude double, centre double, sigma double, rss double"
    row_bytes_expr = f"n_core * {8 * len(_CENTRE_GRID) * _SIGMA_GRIDS.size}"
    fitted = map_batches(
        scaled,
        _fit_batch,
        schema,
        ["offsets", "depths"],
        passthrough_cols,
        row_bytes_expr,
    )
    return fitted.selectExpr(
        "path",
        "line",
        "n_core AS n",
        "amplitude",
        "line_nm + centre * half_width_nm AS centre_nm",
        "sigma * half_width_nm AS sigma_nm",
        "rss",
    )
