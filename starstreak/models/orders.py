"""Linear-time removal of second-order contamination from an extracted spectrum.

Each column contains its own first-order flux plus second-order flux from half its wavelength. The
latter is interpolated between the two columns bracketing the half wavelength, so the system is
sparse and triangular. Forward substitution from the blue end gives each first-order flux as a
weighted sum of a few measured columns.
"""

from collections import defaultdict

import numpy as np

Weights = dict[int, float]


def _compute_second_order_weights(
    wavelengths: np.ndarray, bin_widths: np.ndarray, ratio: float
) -> list[Weights]:
    """Compute each column's second-order flux per unit of first-order flux in other columns.

    The second order disperses a wavelength interval over twice as many pixels.
    """
    mixing_weights = [defaultdict(float) for _ in wavelengths]
    rows = np.flatnonzero(wavelengths / 2 >= max(wavelengths[0], 0))
    positions = np.interp(
        wavelengths[rows] / 2, wavelengths, np.arange(len(wavelengths))
    )
    for sources, interp_weights in (
        (np.floor(positions), 1 - positions % 1),
        (np.ceil(positions), positions % 1),
    ):
        sources = sources.astype(int)
        weights = ratio * interp_weights * bin_widths[rows] / (2 * bin_widths[sources])
        for row, source, weight in zip(
            rows, sources.tolist(), weights.tolist(), strict=True
        ):
            mixing_weights[row][source] += weight
    return mixing_weights


def _compute_unmixing_weights(mixing_weights: list[Weights]) -> list[Weights]:
    """Compute the weights that map measured fluxes to each column's first-order flux."""
    unmixing_weights: list[Weights] = []
    for column, source_weights in enumerate(mixing_weights):
        diagonal = 1 + source_weights.get(column, 0)
        weights = defaultdict(float, {column: 1 / diagonal})
        for source in source_weights.keys() - {column}:
            for measured_column, weight in unmixing_weights[source].items():
                weights[measured_column] -= source_weights[source] * weight / diagonal
        unmixing_weights.append(weights)
    return unmixing_weights


def separate_orders(
    light: np.ndarray, error: np.ndarray, wavelengths: np.ndarray, ratio: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spectrum's first-order fluxes and errors, propagating the blue columns' errors.

    `ratio` is the relative strength of the second order, and `wavelengths` must be ascending.
    Columns with a NaN flux or wavelength are unchanged, as are all if `ratio` is not positive.
    """
    valid_idx = np.flatnonzero(~np.isnan(light + wavelengths))
    flux, flux_err = light.copy(), error.copy()
    if ratio > 0 and len(valid_idx) > 1:
        mixing_weights = _compute_second_order_weights(
            wavelengths[valid_idx], np.gradient(wavelengths)[valid_idx], ratio
        )
        unmixing_weights = _compute_unmixing_weights(mixing_weights)
        terms = [
            (row, *term)
            for row, weights in enumerate(unmixing_weights)
            for term in weights.items()
        ]
        rows, columns, weights = map(np.array, zip(*terms, strict=True))
        flux[valid_idx] = np.bincount(rows, weights * light[valid_idx[columns]])
        flux_err[valid_idx] = np.sqrt(
            np.bincount(rows, (weights * error[valid_idx[columns]]) ** 2)
        )
    return flux, flux_err
