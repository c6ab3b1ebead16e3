"""Optimal extraction, weighting pixels by profile and noise (Horne 1986, PASP 98, 609)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starstreak.functions.arrays import array_median
from starstreak.functions.sql import let, named_struct
from starstreak.operators.extraction import (
    aperture_pixels_expr,
    aperture_row_expr,
    streak_sigma_expr,
)
from starstreak.settings import DEFAULT_SETTINGS, ExtractionSettings

_MIN_SIGMA = 0.5
_FALLBACK_SIGMA = 1.0


def _explode_aperture_columns(
    traces: DataFrame, settings: ExtractionSettings, smoothing_radius: int
) -> DataFrame:
    """Return one row per streak column with its sky level, profile width and aperture pixels.

    `start` is the offset from the trace to the aperture's first row.
    """
    window_start_expr = f"greatest(place - {smoothing_radius}, 0)"
    window_expr = f"slice(sigmas, {window_start_expr} + 1, place + {smoothing_radius} + 1 - {window_start_expr})"
    first_row_expr = f"{aperture_row_expr('column.d')} - {settings.aperture_half_width}"
    column_expr = named_struct(
        d="column.d",
        sky="column.sky",
        sigma=f"greatest(coalesce({array_median(window_expr)}, {_FALLBACK_SIGMA}D), {_MIN_SIGMA}D)",
        start=f"{first_row_expr} - intercept - slope * column.d",
        adu=aperture_pixels_expr("column", settings),
    )
    columns_expr = let(
        sigmas=f"transform(streak, column -> {streak_sigma_expr('column', settings)})",
        result=f"transform(streak, (column, place) -> {column_expr})",
    )
    return traces.selectExpr("path", "exptime", "gain", f"inline({columns_expr})")


def extract_optimally(
    traces: DataFrame,
    settings: ExtractionSettings = DEFAULT_SETTINGS,
    smoothing_radius: int = 5,
    iterations: int = 5,
) -> DataFrame:
    """Compute the profile-weighted flux and error for each streak column whose noise is known.

    The profile is a Gaussian centred on the trace. Its width is the median over columns with
    signal within `smoothing_radius` pixels, because a single faint column gives a noisy estimate.
    It is normalised to 1 over the whole aperture, which compensates for undefined pixels. Starting
    from the unweighted sum, each iteration reweights pixels using the variance implied by the
    previous estimate.
    """
    row_indices = range(2 * settings.aperture_half_width + 1)

    def per_row_exprs(template: str) -> list[str]:
        return [template.format(row=row) for row in row_indices]

    def sum_expr(template: str) -> str:
        return f"({' + '.join(per_row_exprs(template))})"

    apertures = _explode_aperture_columns(
        traces.filter("exptime > 0 AND gain > 0"), settings, smoothing_radius
    )
    estimates = (
        apertures.filter("sky IS NOT NULL AND array_max(adu) IS NOT NULL")
        .filter(sum_expr("coalesce(adu[{row}], 0D)") + " >= 0")
        .selectExpr(
            "*",
            *per_row_exprs("coalesce(adu[{row}] - sky, 0D) AS net_{row}"),
            *per_row_exprs(
                "exp(-(start + {row}) * (start + {row}) / sigma / sigma / 2) AS bell_{row}"
            ),
        )
        .selectExpr(
            "*",
            sum_expr("bell_{row}") + " AS whole",
            sum_expr("net_{row}") + " AS counts",
        )
        .selectExpr(
            "*",
            *per_row_exprs("nvl2(adu[{row}], bell_{row} / whole, 0D) AS share_{row}"),
        )
    )
    weight_expr = "share_{row} * gain / greatest(1D, sky + counts * share_{row})"
    inverse_variance_expr = sum_expr(weight_expr + " * share_{row}")
    column_updates = {
        "counts": expr(
            f"{sum_expr(weight_expr + ' * net_{row}')} / {inverse_variance_expr}"
        ),
        "information": expr(inverse_variance_expr),
    }
    for _ in range(iterations):
        estimates = estimates.withColumns(column_updates)
    return estimates.selectExpr(
        "path",
        "d",
        "counts / exptime AS flux",
        "1 / sqrt(information) / exptime AS flux_err",
    )
