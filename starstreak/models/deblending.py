"""Remove second-order diffraction and blur along the streak from spectra.

The standard extraction finds each file's star, trace, wavelengths and noise. The pixels around the
streak are then passed to `streak_fit` one exposure at a time, in the same stage with no shuffle.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from starstreak.functions.arrays import array_median
from starstreak.functions.numbers import nearest_pixel
from starstreak.functions.optics import grating_wavelength
from starstreak.functions.sql import named_struct, with_struct_fields
from starstreak.models.streak_fit import (
    FitSettings,
    SecondOrderOperator,
    Streak,
    StreakFit,
    fit_streak,
)
from starstreak.operators.extraction import (
    aperture_samples_expr,
    fit_traces,
    build_streak_readers,
)
from starstreak.operators.gratings import with_geometry
from starstreak.operators.patches import star_window_expr
from starstreak.operators.records import map_records
from starstreak.operators.stars import locate_stars
from starstreak.settings import DEFAULT_SETTINGS, ExtractionSettings
from starstreak.sources.fits_images import FrameReader

_FIT_COLUMNS = ("flux", "flux_err", "second_order", "centre", "sigma")
_METADATA_COLUMNS = (
    "path",
    "night",
    "status",
    "label",
    "message",
    "target",
    "disperser",
    "airmass",
)

DEBLENDED_SCHEMA = f"""
    path string, night string, status string, label string, message string, target string,
    disperser string, airmass double, settled boolean, cost_per_pixel double,
    samples array<struct<d: int, lambda_nm: double, {": double, ".join(_FIT_COLUMNS)}: double>>"""


def build_second_order_operator(
    sines: np.ndarray, distance_px: float, ratio: float
) -> SecondOrderOperator:
    """Build the operator that models a grating's order overlap across consecutive pixel columns.

    Args:
        sines: The sine of each column's diffraction angle, which is proportional to its wavelength.
        distance_px: The distance from the grating to the detector, in pixels.
        ratio: The ratio of second-order to first-order flux.
    """
    angles, half_wavelength_angles = np.arcsin(np.clip([sines, sines / 2], -1, 1))
    source_positions = distance_px * (
        np.tan(half_wavelength_angles) - np.tan(angles[0])
    )
    return SecondOrderOperator(
        source_positions,
        ratio * (np.cos(angles) / np.cos(half_wavelength_angles)) ** 3 / 2,
    )


def _try_fit_streak(streak: Streak, *args) -> StreakFit | None:
    """Call `fit_streak`, returning None on a numerical error or a non-finite result."""
    try:
        fit = fit_streak(streak, *args)
    except (ValueError, ArithmeticError):
        return None
    return (
        fit if np.isfinite([fit.light, fit.light_err, fit.second_order]).all() else None
    )


@np.errstate(all="ignore")
def _deblend_exposure(
    exposure: dict | None, settings: ExtractionSettings, fitting: FitSettings
) -> dict:
    if exposure is None:
        return {}
    n_samples = len(exposure["sines"])
    half_width = settings.sky_outer
    exptime = exposure["exptime"]
    adu = np.array(exposure["pixels"], float).reshape(-1, 2 * half_width + 1)[
        :n_samples
    ]
    adu[adu >= np.array(exposure["saturate"], float)] = np.nan
    second_order_op = build_second_order_operator(
        np.array(exposure["sines"]), exposure["distance_px"], exposure["ratio"]
    )
    streak = Streak(
        adu, exposure["gain"], exposure["typical_error"] * exptime, second_order_op
    )
    endpoints = np.clip(exposure["ends"], -half_width, half_width)
    sigma = max(settings.aperture_half_width, 3) / 3

    fit = _try_fit_streak(streak, endpoints, sigma, fitting) or StreakFit(
        light=np.nan_to_num(np.array(exposure["sums"], float) * exptime),
        light_err=np.full(n_samples, streak.typical_error),
        second_order=np.zeros(n_samples),
        centre=np.linspace(*endpoints, n_samples),
        sigma=np.full(n_samples, sigma),
        cost_per_pixel=np.nan,
        settled=False,
    )
    return {
        "flux": fit.light / exptime,
        "flux_err": fit.light_err / exptime,
        "second_order": fit.second_order / exptime,
        "centre": fit.centre + exposure["star_y"],
        "sigma": fit.sigma,
        "settled": bool(fit.settled),
        "cost_per_pixel": fit.cost_per_pixel,
    }


def _fit_inputs_expr(settings: ExtractionSettings) -> str:
    """Return SQL for the `_deblend_exposure` input struct; null if the exposure can't be fitted."""
    star_y = nearest_pixel("cy")
    endpoints = "array(array_min(sums.d), array_max(sums.d))"
    inputs = named_struct(
        pixels=star_window_expr(settings.d_min, settings.d_max, settings.sky_outer),
        sines="transform(lambda_nm, nm -> nm * lines_per_mm / 1e6)",
        distance_px="distance_mm / pixel_mm",
        ends=f"transform({endpoints}, d -> nanvl(intercept + slope * d - {star_y}, 0D))",
        sums="sums.flux",
        star_y=star_y,
        **{
            name: name
            for name in ("ratio", "exptime", "gain", "saturate", "typical_error")
        },
    )
    return f"IF(typical_error > 0 AND get(lambda_nm, 0) IS NOT NULL, {inputs}, NULL)"


def deblend_exposures(
    work_df: DataFrame,
    dispersers: DataFrame,
    settings: ExtractionSettings = DEFAULT_SETTINGS,
    fitting: FitSettings = FitSettings(),
) -> DataFrame:
    """Return one `DEBLENDED_SCHEMA` row per file in `work_df`, with its status and fitted spectrum.

    A valid file is fitted if it has wavelengths and its aperture sums have a positive median error.
    The fit uses the non-missing, unsaturated pixels up to the outer edge of the sky bands. The
    second-order ratio comes from the primary header and defaults to zero. Each sample has its
    first-order `flux` and the overlapping `second_order` flux, in ADU per second, and the `centre`
    row and `sigma` of its point spread function, in pixels.

    A failed fit never fails the job or produces null samples. An unconverged fit is returned with
    `settled` false; a numerical failure falls back to the aperture sums, with no `cost_per_pixel`.
    """
    keyword = settings.keywords.order_ratio
    ratio_reader = FrameReader(
        "ratio double", lambda frame: {"ratio": frame.primary.number(keyword, 0.0)}
    )
    stars_df = locate_stars(
        work_df, settings, [*build_streak_readers(settings, "saturate"), ratio_reader]
    )
    aperture_sums_df = with_struct_fields(
        fit_traces(stars_df, settings),
        named_struct(sums=aperture_samples_expr(settings)),
    )
    measurements_expr = named_struct(
        typical_error=array_median("sums.flux_err"),
        lambda_nm=f"transform(sums.d, d -> {grating_wavelength('d', 'cx')})",
        d="sums.d",
    )
    prepared_df = with_struct_fields(
        with_geometry(aperture_sums_df, dispersers, settings.pixel_mm),
        measurements_expr,
    )
    array_fields = ", ".join(f"{name} array<double>" for name in _FIT_COLUMNS)
    fitted_df = map_records(
        prepared_df.selectExpr("*", f"{_fit_inputs_expr(settings)} AS exposure"),
        partial(_deblend_exposure, settings=settings, fitting=fitting),
        f"{array_fields}, settled boolean, cost_per_pixel double",
        inputs=["exposure"],
        keep=[*_METADATA_COLUMNS, "d", "lambda_nm"],
        row_bytes="32 * array_size(exposure.pixels)",
    )
    samples_expr = f"arrays_zip(d, lambda_nm, {', '.join(_FIT_COLUMNS)}) AS samples"
    return fitted_df.selectExpr(
        *_METADATA_COLUMNS, "settled", "cost_per_pixel", samples_expr
    )
