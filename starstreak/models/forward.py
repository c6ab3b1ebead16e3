"""Spectral extraction by forward modelling of the image (after Neveu et al. 2024, A&A 684, A21).

The model comprises the star's direct image, a tilted streak whose point spread function (PSF)
varies along its length, a sky level per column, and the second diffraction order, which
contaminates the red end with blue light. Unlike an aperture sum, it recovers flux outside the
aperture and in undefined or saturated pixels, and it is robust to cosmic rays.

The unknowns are the first-order fluxes. Each contributes to its own column and, in the second
order, to the columns at twice its wavelength. Both orders share a column's profile, so the
least-squares fit splits into two exact steps: fit each column's total flux and error, then solve
for the first-order fluxes. The second-order ratio comes from the header; if it is missing, an
order-blocking filter is assumed. Spectra are not deconvolved, as that would only add noise.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starstreak.functions.numbers import FWHM_PER_SIGMA, nearest_pixel
from starstreak.functions.optics import grating_wavelength
from starstreak.models.image_fit import ProfileFit, fit_profile
from starstreak.models.orders import separate_orders
from starstreak.operators.batches import map_batches, to_numpy_matrix, to_numpy_vector
from starstreak.operators.extraction import fit_traces
from starstreak.operators.gratings import with_geometry
from starstreak.operators.patches import build_patch_reader, star_window_expr
from starstreak.operators.stars import locate_valid_stars
from starstreak.settings import DEFAULT_SETTINGS, ExtractionSettings
from starstreak.sources.fits_images import make_settings_reader

# Prior standard deviations of the star's x, y and log sigma.
_STAR_PRIOR_SIGMAS = np.array([1.0, 1.0, 0.5])
# Prior standard deviations of the trace offset and slope, and of the log-sigma quadratic's terms.
_STREAK_PRIOR_SIGMAS = np.array([1.0, 1.0, 0.35, 0.2, 0.2])

_WORKING_BYTES_PER_PIXEL = 400

_FIT_SCHEMA = """
    star_x double, star_y double, star_flux double, reduced_chi2 double,
    flux array<double>, flux_err array<double>, second_order_flux array<double>,
    sky array<double>, fwhm_px array<double>"""


def _fit_star(
    box: np.ndarray, gain: np.ndarray, centre: np.ndarray, radius: int
) -> ProfileFit:
    """Fit a circular Gaussian to the star, with its position relative to the box centre."""
    x, y = np.indices((2 * radius + 1,) * 2).reshape(2, 1, 1, -1) - radius

    def evaluate_profile(params):
        centre_x, centre_y, log_sigma = params.T[..., None, None]
        sigma = np.exp(log_sigma)
        u = (x - centre_x) / sigma
        v = (y - centre_y) / sigma
        psf = np.exp(-(u * u + v * v) / 2) / (2 * np.pi * sigma**2)
        return psf, psf * np.stack([u / sigma, v / sigma, u * u + v * v - 2])

    initial_params = np.column_stack([centre, np.zeros(len(box))])
    return fit_profile(
        box[:, None], gain, evaluate_profile, initial_params, _STAR_PRIOR_SIGMAS
    )


def _streak_sigma(params: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.exp(
        params[:, 2:] @ np.stack([np.ones_like(positions), positions, positions**2])
    )


def _fit_streak(
    band: np.ndarray,
    gain: np.ndarray,
    initial_params: np.ndarray,
    positions: np.ndarray,
) -> ProfileFit:
    """Fit a Gaussian across each column; `positions` runs from -1 to 1 along the streak."""
    y = np.arange(band.shape[2]) - band.shape[2] // 2
    t = positions[:, None]

    def evaluate_profile(params):
        offset, slope = params.T[:2, :, None, None]
        sigma = _streak_sigma(params, positions)[..., None]
        u = (y - offset - slope * t) / sigma
        psf = np.exp(-u * u / 2) / (np.sqrt(2 * np.pi) * sigma)
        d_offset = psf * u / sigma
        d_log_sigma = psf * (u * u - 1)
        return psf, np.stack(
            [d_offset, d_offset * t, d_log_sigma, d_log_sigma * t, d_log_sigma * t**2]
        )

    return fit_profile(
        band, gain, evaluate_profile, initial_params, _STREAK_PRIOR_SIGMAS
    )


def _compute_star_wings(
    star_fit: ProfileFit, settings: ExtractionSettings
) -> np.ndarray:
    """Compute the flux that each fitted star's PSF wings add to the pixels of its streak."""
    centre_x, centre_y, log_sigma = star_fit.parameters.T[..., None, None]
    x = np.arange(settings.d_min, settings.d_max + 1)[:, None]
    y = np.arange(-settings.sky_outer, settings.sky_outer + 1)
    variance = np.exp(2 * log_sigma)
    gaussian = np.exp(-((x - centre_x) ** 2 + (y - centre_y) ** 2) / (2 * variance))
    return np.nan_to_num(star_fit.light[..., None]) * gaussian / (2 * np.pi * variance)


def _init_streak_params(
    batch: pa.RecordBatch,
    centre_row: np.ndarray,
    star_fit: ProfileFit,
    settings: ExtractionSettings,
) -> np.ndarray:
    """Initialise the streak parameters from the fitted trace and the star's PSF width."""
    half_length = (settings.d_max - settings.d_min) / 2
    slope = to_numpy_vector(batch["slope"])
    params = np.zeros((len(batch), len(_STREAK_PRIOR_SIGMAS)))
    params[:, 0] = (
        to_numpy_vector(batch["intercept"])
        + slope * (settings.d_min + half_length)
        - centre_row
    )
    params[:, 1] = slope * half_length
    params[:, 2] = star_fit.parameters[:, 2]
    return params


def _fit_images(batch: pa.RecordBatch, settings: ExtractionSettings) -> dict:
    """Fit each image's star and streak. If the gain is missing, assume 1 and return NaN errors."""
    gain, exptime, saturate = (
        to_numpy_vector(batch[name]) for name in ("gain", "exptime", "saturate")
    )
    box = to_numpy_matrix(batch["box"])
    band = to_numpy_matrix(batch["band"])
    for pixels in (box, band):
        pixels[pixels >= saturate[:, None]] = np.nan
    assumed_gain = np.where(gain > 0, gain, 1.0)

    centroid = np.column_stack(
        [to_numpy_vector(batch["cx"]), to_numpy_vector(batch["cy"])]
    )
    origin = np.floor(centroid + 0.5)
    star_fit = _fit_star(box, assumed_gain, centroid - origin, settings.box_radius)

    streak_pixels = band.reshape(
        len(batch), settings.n_samples, -1
    ) - _compute_star_wings(star_fit, settings)
    positions = np.linspace(-1, 1, settings.n_samples)
    initial_params = _init_streak_params(batch, origin[:, 1], star_fit, settings)
    streak_fit = _fit_streak(streak_pixels, assumed_gain, initial_params, positions)

    inverse_exptime = 1 / np.where(exptime > 0, exptime, np.nan)[:, None]
    total_flux = streak_fit.light * inverse_exptime
    total_flux_err = (
        streak_fit.light_err * inverse_exptime * np.where(gain > 0, 1, np.nan)[:, None]
    )
    spectra = (
        total_flux,
        total_flux_err,
        to_numpy_matrix(batch["lambda_nm"]),
        to_numpy_vector(batch["order_ratio"]),
    )
    flux, flux_err = np.stack(list(map(separate_orders, *spectra)), axis=1)
    star_x, star_y = (origin + star_fit.parameters[:, :2]).T
    return {
        "star_x": star_x,
        "star_y": star_y,
        "star_flux": (star_fit.light * inverse_exptime)[:, 0],
        "reduced_chi2": streak_fit.reduced_chi2,
        "flux": flux,
        "flux_err": flux_err,
        "second_order_flux": total_flux - flux,
        "sky": streak_fit.sky,
        "fwhm_px": FWHM_PER_SIGMA * _streak_sigma(streak_fit.parameters, positions),
    }


def _fit_exposures(
    exposures: DataFrame, dispersers: DataFrame, settings: ExtractionSettings
) -> DataFrame:
    radius = settings.box_radius
    header_cols = ["gain", "exptime", "saturate", "order_ratio"]
    readers = [
        build_patch_reader(
            2 * radius, 2 * radius + settings.d_max, 2 * radius + settings.sky_outer
        ),
        make_settings_reader(*header_cols, "disperser", keywords=settings.keywords),
    ]
    traces = fit_traces(locate_valid_stars(exposures, settings, readers), settings)
    distances_expr = f"sequence({settings.d_min}, {settings.d_max})"
    cutouts = with_geometry(traces, dispersers, settings.pixel_mm).selectExpr(
        "*",
        f"width - 1 - {nearest_pixel('cx')} AS last_d",
        f"transform({distances_expr}, d -> {grating_wavelength('d', 'cx')}) AS lambda_nm",
        f"{star_window_expr(-radius, radius, radius)} AS box",
        f"{star_window_expr(settings.d_min, settings.d_max, settings.sky_outer)} AS band",
    )
    return map_batches(
        cutouts,
        lambda batch: _fit_images(batch, settings),
        _FIT_SCHEMA,
        inputs=["box", "band", "cx", "cy", "intercept", "slope", *header_cols],
        keep=["path", "night", "target", "disperser", "last_d", "lambda_nm"],
        row_bytes=f"{_WORKING_BYTES_PER_PIXEL} * size(band)",
    )


def extract_by_model(
    exposures: DataFrame,
    dispersers: DataFrame,
    settings: ExtractionSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return one row per streak column of each valid file, with first-order `flux` in ADU/s.

    `second_order_flux` is the column's remaining flux, and `fwhm_px` is the fitted PSF width. The
    last four columns are per exposure: the star's position and flux, and the streak's fit quality.
    """
    samples_expr = (
        "arrays_zip(lambda_nm, flux, flux_err, second_order_flux, sky, fwhm_px)"
    )
    fitted = _fit_exposures(exposures, dispersers, settings)
    samples = fitted.selectExpr("*", f"posexplode({samples_expr}) AS (place, fit)")
    return samples.filter(f"{settings.d_min} + place <= last_d").selectExpr(
        "path",
        f"{settings.d_min} + place AS d",
        "night",
        "target",
        "disperser",
        "fit.*",
        "star_x",
        "star_y",
        "star_flux",
        "reduced_chi2",
    )
