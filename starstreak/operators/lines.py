"""Measure known spectral lines in saved spectra and derive instrument and atmospheric metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starstreak.functions.arrays import array_sum
from starstreak.functions.numbers import FWHM_PER_SIGMA, clamp
from starstreak.functions.paths import tag_from_path
from starstreak.functions.sql import let, named_struct, with_struct_fields
from starstreak.functions.times import truncate_to_hour
from starstreak.operators.lookup import broadcast_if_small
from starstreak.operators.quantiles import prepare_median_groups
from starstreak.operators.spectra import MEASURED_POINTS_EXPR, aggregate_spectra

LINE_FIT_COLUMNS = ("path", "line", "n_core", "eq_width_nm", "centre_nm", "fwhm_nm")

# Spectra and lines are joined on wide wavelength bands; the last band is open-ended.
_BAND_NM = 400
_LAST_BAND = 25


def _band_index_expr(wavelength: str) -> str:
    return clamp(f"floor({wavelength} / {_BAND_NM})", 0, _LAST_BAND)


def _core_samples_expr() -> str:
    """Return SQL for a line's core samples as (lambda_nm, width, depth), or null if unmeasurable.

    `near` indexes the points in the line's window. Depth is relative to a linear least-squares
    continuum fitted to the side bands, and is null where that continuum isn't positive.
    """
    cross_products_expr = array_sum(
        "sides", "(item.lambda_nm - mean_nm) * (item.flux - mean_flux)"
    )
    sum_squares_expr = array_sum(
        "sides", "(item.lambda_nm - mean_nm) * (item.lambda_nm - mean_nm)"
    )
    sample_expr = let(
        continuum="mean_flux + slope * (wavelengths[at] - mean_nm)",
        result=named_struct(
            lambda_nm="wavelengths[at]",
            width="(wavelengths[at + 1] - wavelengths[at - 1]) / 2",
            depth="IF(continuum > 0, 1 - fluxes[at] / continuum, NULL)",
        ),
    )
    core_expr = let(
        sides=f"""transform(array_except(near, inner),
                            at -> {named_struct(lambda_nm="wavelengths[at]", flux="fluxes[at]")})""",
        mean_nm=f"{array_sum('sides.lambda_nm')} / size(sides)",
        mean_flux=f"{array_sum('sides.flux')} / size(sides)",
        slope=f"try_divide({cross_products_expr}, {sum_squares_expr})",
        result=f"transform(inner, at -> {sample_expr})",
    )
    distance_expr = "abs(wavelengths[at] - line_nm)"
    is_measurable = (
        "size(inner) >= 3 AND near[0] < inner[0] AND array_max(near) > array_max(inner)"
    )
    return let(
        near=f"""filter(sequence(0, size(wavelengths) - 1),
                        at -> {distance_expr} <= half_width_nm + side_width_nm)""",
        inner=f"filter(near, at -> {distance_expr} <= half_width_nm)",
        result=f"IF({is_measurable}, {core_expr}, NULL)",
    )


def _moments_expr() -> str:
    weight_expr = "item.depth * item.width"
    squares_expr = (
        f"{weight_expr} * (item.lambda_nm - centre) * (item.lambda_nm - centre)"
    )
    return let(
        area=array_sum("core", weight_expr),
        centre=f"try_divide({array_sum('core', f'{weight_expr} * item.lambda_nm')}, area)",
        variance=f"try_divide({array_sum('core', squares_expr)}, area)",
        result=named_struct(
            n_core="size(core)",
            eq_width_nm="area",
            centre_nm="centre",
            fwhm_nm=f"IF(variance > 0, {FWHM_PER_SIGMA}D * sqrt(variance), NULL)",
        ),
    )


def fit_lines(saved_samples: DataFrame, lines: DataFrame) -> DataFrame:
    """Measure each line in every spectrum with at least three core samples and both side bands.

    Equivalent width, centre and FWHM are derived from the moments of the depth below the
    continuum. Each row also has the exposure metadata, the line's columns (its wavelength as
    `line_nm`) and the `core` samples. A spectrum is joined only to lines in the bands it spans.
    """
    points_expr = let(
        points=MEASURED_POINTS_EXPR,
        result=named_struct(wavelengths="points.lambda_nm", fluxes="points.flux"),
    )
    spectra = with_struct_fields(aggregate_spectra(saved_samples), points_expr).filter(
        "size(wavelengths) > 0"
    )
    bands_expr = f"sequence({_band_index_expr('array_min(wavelengths)')}, {_band_index_expr('array_max(wavelengths)')})"
    lines_with_band = lines.selectExpr("*", f"{_band_index_expr('lambda_nm')} AS band")
    line_lookup = lines_with_band.withColumnRenamed("lambda_nm", "line_nm")
    candidates = spectra.selectExpr("*", f"explode({bands_expr}) AS band").join(
        broadcast_if_small(line_lookup), "band"
    )
    cores = with_struct_fields(
        candidates, named_struct(core=_core_samples_expr())
    ).filter("core IS NOT NULL")
    return with_struct_fields(
        cores.drop("band", "samples", "wavelengths", "fluxes"), _moments_expr()
    )


def _fit_one_line(saved_samples: DataFrame, lines: DataFrame, line: str) -> DataFrame:
    return fit_lines(saved_samples, lines.filter(col("line") == line))


def measure_wavelength_drift(
    saved_samples: DataFrame, lines: DataFrame, line: str = "O2_A"
) -> DataFrame:
    """Measure the redward offset of a telluric absorption band, per night and disperser.

    The band's true wavelength is constant, so `offset_nm`, the median offset, is a wavelength
    calibration error. `scatter_nm` is the offsets' median absolute deviation.
    """
    line_fits = _fit_one_line(saved_samples, lines, line).filter(
        "eq_width_nm > 0 AND disperser IS NOT NULL"
    )
    offsets = line_fits.selectExpr("night", "disperser", "centre_nm - line_nm AS shift")
    groups = prepare_median_groups(offsets, ["night", "disperser"]).with_median(
        "typical", "shift"
    )
    return groups.agg(
        {"scatter_nm": "abs(shift - typical)"}, n="count(*)", offset_nm="min(typical)"
    )


def compute_resolving_power(line_fits: DataFrame) -> DataFrame:
    """Compute each disperser's median resolving power and FWHM, per line and over `all_lines`."""
    valid_fits = line_fits.filter(
        "fwhm_nm IS NOT NULL AND disperser IS NOT NULL"
    ).selectExpr(
        "disperser",
        "stack(2, false, line, true, NULL) AS (all_lines, line)",
        "centre_nm",
        "fwhm_nm",
    )
    median_exprs = {
        "resolving_power": "centre_nm / fwhm_nm",
        "median_fwhm_nm": "fwhm_nm",
    }
    return prepare_median_groups(valid_fits, ["disperser", "all_lines", "line"]).agg(
        median_exprs, n="count(*)"
    )


def compute_water_vapour_series(
    saved_samples: DataFrame, lines: DataFrame, entries: DataFrame, line: str = "H2O"
) -> DataFrame:
    """Compute the water band's median zenith equivalent width and mean logged humidity per hour.

    `change_nm` is the difference from the night's previous hour with an exposure.
    """
    line_fits = _fit_one_line(saved_samples, lines, line).filter(
        "eq_width_nm IS NOT NULL"
    )
    exposures = line_fits.filter("observed_at IS NOT NULL AND airmass > 0").selectExpr(
        "night",
        f"{truncate_to_hour('observed_at')} AS hour_start",
        "eq_width_nm / airmass AS zenith_width",
        f"{tag_from_path('path')} AS tag",
    )
    with_humidity = exposures.join(
        entries.select("tag", "humidity"), "tag", "left"
    ).drop("tag")
    hourly_stats = prepare_median_groups(with_humidity, ["night", "hour_start"]).agg(
        {"zenith_width_nm": "zenith_width"}, n="count(*)", mean_humidity="avg(humidity)"
    )
    previous_width_expr = (
        "lag(zenith_width_nm) OVER (PARTITION BY night ORDER BY hour_start)"
    )
    return hourly_stats.selectExpr(
        "night",
        "hour_start",
        "n",
        "zenith_width_nm",
        "mean_humidity",
        f"zenith_width_nm - {previous_width_expr} AS change_nm",
    )
