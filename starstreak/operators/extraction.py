"""Extract a spectrum from a star centroid: sky level, trace fit, aperture sum and wavelength.

Each exposure remains a single row, and each step is an array expression over its patch. The
whole extraction therefore runs in the stage that reads the files, with no shuffle and no skew.
The steps follow Horne 1986, PASP 98, 609.
"""

from pyspark.sql import DataFrame

from starstreak.functions.arrays import (
    array_median,
    array_sum,
    dot_product,
    inclusive_range,
)
from starstreak.functions.numbers import nearest_pixel
from starstreak.functions.optics import grating_wavelength
from starstreak.functions.sql import let, named_struct, with_struct_fields
from starstreak.operators.gratings import with_geometry
from starstreak.operators.patches import (
    WHOLE_FRAME,
    patch_column_expr,
    build_patch_reader,
    column_pixels_expr,
    row_indices_expr,
)
from starstreak.operators.scouting import build_streak_patch_reader
from starstreak.operators.stars import locate_valid_stars, locate_stars
from starstreak.settings import DEFAULT_SETTINGS, ExtractionSettings
from starstreak.sources.fits_images import FrameReader, make_settings_reader

SPECTRUM_COLUMNS = (
    "path",
    "d",
    "night",
    "target",
    "disperser",
    "airmass",
    "cx",
    "lambda_nm",
    "flux",
    "flux_err",
)

DIAGNOSTICS_TYPE = """struct<
    cy: double, miss: double, intercept: double, slope: double, n_columns: int, trace_rms: double,
    n_samples: bigint, n_no_flux: bigint, n_cut: bigint, n_saturated: bigint, mean_sky: double>"""

_STAR_ROW_EXPR = f"{nearest_pixel('cy')} - y0"


def build_streak_readers(
    settings: ExtractionSettings, *extra_settings: str
) -> list[FrameReader]:
    """Build readers for the pixels and header values extraction needs, plus `extra_settings`."""
    names = "exptime", "gain", "airmass", "disperser", *extra_settings
    return [
        build_streak_patch_reader(settings),
        make_settings_reader(*names, keywords=settings.keywords),
    ]


def _offsets_within(half_width: int) -> range:
    return range(-half_width, half_width + 1)


def measure_sky_levels(
    work_list: DataFrame, settings: ExtractionSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate each valid frame's per-column sky as the median of two bands flanking the star."""
    sky_reader = build_patch_reader(
        WHOLE_FRAME, WHOLE_FRAME, settings.box_radius + settings.sky_outer
    )
    level_expr = let(
        band=f"filter({column_pixels_expr('pixels', 'sky_rows')}, adu -> adu IS NOT NULL)",
        result=named_struct(x="x", sky=array_median("band"), n_pixels="size(band)"),
    )
    levels_expr = let(
        sky_rows=row_indices_expr(_STAR_ROW_EXPR, settings.sky_offsets),
        result=f"transform(patch, (pixels, x) -> {level_expr})",
    )
    return locate_valid_stars(work_list, settings, [sky_reader]).selectExpr(
        "path", f"inline({levels_expr})"
    )


def _streak_columns_expr(settings: ExtractionSettings) -> str:
    band_offsets = _offsets_within(settings.trace_half_width)
    moment_expr = " + ".join(
        f"{offset}D * light[{index}]" for index, offset in enumerate(band_offsets)
    )
    column_expr = let(
        pixels=patch_column_expr("star_x + d"),
        sky=array_median(column_pixels_expr("pixels", "sky_rows")),
        light=column_pixels_expr("pixels", "band_rows", "greatest({} - sky, 0D)"),
        result=named_struct(
            d="d",
            x="star_x + d",
            sky="sky",
            light="light",
            centre=f"star_y + try_divide({moment_expr}, {array_sum('light')})",
        ),
    )
    distances_expr = inclusive_range(
        settings.d_min, f"least({settings.d_max}, width - 1 - star_x)"
    )
    return let(
        star_x=nearest_pixel("cx"),
        star_y=f"double({nearest_pixel('cy')})",
        sky_rows=row_indices_expr(_STAR_ROW_EXPR, settings.sky_offsets),
        band_rows=row_indices_expr(_STAR_ROW_EXPR, band_offsets),
        result=f"transform({distances_expr}, d -> {column_expr})",
    )


def _trace_line_expr() -> str:
    return let(
        lit="filter(streak, column -> column.centre IS NOT NULL)",
        mean_d=f"try_divide({array_sum('lit.d')}, size(lit))",
        mean_centre=f"try_divide({array_sum('lit.centre')}, size(lit))",
        levers="transform(lit.d, d -> d - mean_d)",
        rises="transform(lit.centre, centre -> centre - mean_centre)",
        tilt=f"try_divide({dot_product('levers', 'rises')}, {array_sum('levers', 'item * item')})",
        result=named_struct(
            intercept="coalesce(mean_centre - tilt * mean_d, cy)",
            slope="coalesce(tilt, 0D)",
            n_columns="size(lit)",
        ),
    )


def fit_traces(
    stars: DataFrame, settings: ExtractionSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit the spectral trace of each star located with `build_streak_readers`.

    Adds `streak`, an array with one element per image column: its `d`, `x`, `sky`, the
    sky-subtracted signal in each row of the trace band (`light`), and the signal's centroid
    (`centre`, null if there is no signal). Also adds the least-squares fit
    `centre = intercept + slope * d` over the `n_columns` columns with signal. With fewer than two
    such columns, the fit falls back to a horizontal line through the star.
    """
    streak_expr = f"IF(cx IS NULL, NULL, {_streak_columns_expr(settings)})"
    return with_struct_fields(
        with_struct_fields(stars, named_struct(streak=streak_expr)), _trace_line_expr()
    )


def locate_and_trace_stars(
    work_list: DataFrame, settings: ExtractionSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Locate the star in each valid file of a work list and apply `fit_traces`."""
    return fit_traces(
        locate_valid_stars(work_list, settings, build_streak_readers(settings)),
        settings,
    )


def streak_sigma_expr(column: str, settings: ExtractionSettings) -> str:
    """Return SQL for a streak column's signal-weighted standard deviation in y; null if no signal."""
    first_row_expr = f"{nearest_pixel('cy')} - {settings.trace_half_width}"
    squares_expr = (
        f"transform({column}.light, (w, row) -> w * (row - peak) * (row - peak))"
    )
    return let(
        peak=f"{column}.centre - ({first_row_expr})",
        result=f"sqrt(try_divide({array_sum(squares_expr)}, {array_sum(f'{column}.light')}))",
    )


def aperture_row_expr(d: str) -> str:
    """Return SQL for the frame row at the centre of the aperture, `d` pixels from the star."""
    return nearest_pixel(f"intercept + slope * ({d})")


def aperture_pixels_expr(column: str, settings: ExtractionSettings) -> str:
    """Return SQL for the ADU in each row of a streak column's aperture; null for missing pixels."""
    offsets = ", ".join(map(str, _offsets_within(settings.aperture_half_width)))
    return let(
        pixels=patch_column_expr(f"{column}.x"),
        middle=f"{aperture_row_expr(f'{column}.d')} - y0",
        result=f"transform(array({offsets}), offset -> get(pixels, middle + offset))",
    )


def aperture_samples_expr(settings: ExtractionSettings, **fields: str) -> str:
    """Return SQL for an array of each streak column's `d`, extra `fields`, flux and Poisson error."""
    sample_expr = let(
        aperture=f"filter({aperture_pixels_expr('column', settings)}, adu -> adu IS NOT NULL)",
        counts=array_sum("aperture"),
        flux="""IF(size(aperture) > 0 AND exptime > 0,
                   (counts - size(aperture) * column.sky) / exptime, NULL)""",
        result=named_struct(
            d="column.d",
            **fields,
            flux="flux",
            flux_err="""IF(flux IS NOT NULL AND counts >= 0 AND gain > 0,
                           sqrt(counts / gain) / exptime, NULL)""",
        ),
    )
    return f"transform(streak, column -> {sample_expr})"


def sum_apertures(
    traces: DataFrame, settings: ExtractionSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per streak column with its sky-subtracted aperture flux, in ADU per second."""
    samples_expr = aperture_samples_expr(
        settings, x="column.x", n_pixels="size(aperture)"
    )
    return traces.selectExpr("path", f"inline({samples_expr})")


def _diagnostics_expr(settings: ExtractionSettings) -> str:
    """Return SQL for a valid exposure's `DIAGNOSTICS_TYPE` struct, given its aperture `sums`."""

    def count_if_expr(condition: str) -> str:
        return f"bigint(size(filter(sums, item -> {condition})))"

    rss_expr = array_sum(
        "streak", "coalesce(pow(item.centre - intercept - slope * item.d, 2), 0D)"
    )
    sky_levels_expr = "filter(streak.sky, sky -> sky IS NOT NULL)"
    return named_struct(
        cy="cy",
        miss="hypot(cx - xpos, cy - ypos)",
        intercept="intercept",
        slope="slope",
        n_columns="n_columns",
        trace_rms=f"IF(n_columns < 3, NULL, sqrt({rss_expr} / n_columns))",
        n_samples="bigint(size(sums))",
        n_no_flux=count_if_expr("item.flux IS NULL"),
        n_cut=count_if_expr(f"item.n_pixels <= {2 * settings.aperture_half_width}"),
        n_saturated=f"IF(saturate IS NULL, NULL, {count_if_expr('item.peak >= saturate')})",
        mean_sky=f"try_divide({array_sum(sky_levels_expr)}, size({sky_levels_expr}))",
    )


def extract_exposures(
    work_list: DataFrame,
    dispersers: DataFrame,
    settings: ExtractionSettings = DEFAULT_SETTINGS,
    diagnostics: bool = False,
) -> DataFrame:
    """Return one row per work list file with its pointing, outcome and, if `ok`, its spectrum.

    `samples` holds (d, lambda_nm, flux, flux_err) in ascending order of d. Wavelengths are null
    if the disperser's geometry is unknown.

    If enabled, `diagnostics` holds quality metrics for each valid file: the star's row and its
    distance from the logged position (`miss`); the trace fit and its RMS residual; the counts of
    samples with null flux, a truncated aperture or a saturated pixel; and the mean sky level.
    """
    stars = locate_stars(
        work_list, settings, build_streak_readers(settings, "date_obs", "saturate")
    )
    timestamped_stars = stars.selectExpr(
        "*", "try_cast(date_obs AS TIMESTAMP_NTZ) AS observed_at"
    )
    outcome_columns = [
        "path",
        "night",
        "status",
        "label",
        "message",
        "logged_target",
        "xpos",
        "ypos",
    ]
    metadata_columns = [
        *outcome_columns,
        "target",
        "disperser",
        "observed_at",
        "airmass",
        "cx",
    ]
    diagnostic_fields = (
        {"n_pixels": "size(aperture)", "peak": "array_max(aperture)"}
        if diagnostics
        else {}
    )
    diagnostics_expr = (
        f"IF(cx IS NULL, NULL, {_diagnostics_expr(settings)})"
        if diagnostics
        else "NULL"
    )
    aperture_sums = (
        fit_traces(timestamped_stars, settings)
        .selectExpr(
            "*", f"{aperture_samples_expr(settings, **diagnostic_fields)} AS sums"
        )
        .selectExpr(
            *metadata_columns,
            "sums",
            f"CAST({diagnostics_expr} AS {DIAGNOSTICS_TYPE}) AS diagnostics",
        )
    )
    sample_expr = named_struct(
        d="item.d",
        lambda_nm=grating_wavelength("item.d", "cx"),
        flux="item.flux",
        flux_err="item.flux_err",
    )
    return with_geometry(aperture_sums, dispersers, settings.pixel_mm).selectExpr(
        *metadata_columns,
        f"transform(sums, item -> {sample_expr}) AS samples",
        "diagnostics",
    )


def explode_spectra(exposures: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode the spectra of extracted exposures into one row per sample."""
    return exposures.selectExpr("*", "inline(samples)").select(
        *SPECTRUM_COLUMNS, *extra_columns
    )
