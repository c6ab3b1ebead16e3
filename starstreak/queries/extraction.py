"""Queries that expose each extraction step as a separate table."""

import math

from pyspark.sql import DataFrame, SparkSession

from starstreak.models.forward import extract_by_model
from starstreak.operators import reports
from starstreak.operators.dispersers import measure_focus
from starstreak.operators.extraction import (
    measure_sky_levels,
    sum_apertures,
    locate_and_trace_stars,
)
from starstreak.operators.optimal import extract_optimally
from starstreak.operators.patches import extract_cutouts
from starstreak.operators.stars import (
    locate_valid_stars,
    build_work_list,
    refine_centroids,
)
from starstreak.operators.triage import select_attempted_files
from starstreak.sources.archive import guarded_map_files
from starstreak.sources.fits_decoding import get_first_image, read_hdus
from starstreak.sources.tables import Tables


def _load_work_list(tables: Tables) -> DataFrame:
    return build_work_list(tables.files, tables.entries, tables.targets)


def _adu_at_position(content: bytes, xpos: int, ypos: int) -> dict:
    frame = get_first_image(read_hdus(content))
    width, height = frame.axes
    if not (0 <= xpos < width and 0 <= ypos < height):
        raise IndexError(f"({xpos}, {ypos}) is outside the {width} x {height} frame")
    adu = frame.pixels(slice(ypos, ypos + 1), slice(xpos, xpos + 1)).item()
    return {"adu": None if math.isnan(adu) else adu}


def guarded_map(spark: SparkSession, folder: str) -> DataFrame:
    """Read the pixel at each logged position, as an example of a custom per-image function."""
    tables = Tables(spark, folder)
    attempted = select_attempted_files(tables.files, tables.entries)
    return guarded_map_files(
        attempted, _adu_at_position, "adu double", ["xpos", "ypos"]
    )


def target_cutouts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract a small cutout around each logged position to inspect stars without full frames."""
    tables = Tables(spark, folder)
    return extract_cutouts(select_attempted_files(tables.files, tables.entries))


def target_centroid(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the flux-weighted centroid of each star's direct image."""
    stars = locate_valid_stars(_load_work_list(Tables(spark, folder)))
    return stars.select("path", "cx", "cy", "background", "weight", "n_pixels")


def centroid_refine(spark: SparkSession, folder: str) -> DataFrame:
    """Refine each centroid by iteratively recentring its search box on the star."""
    return refine_centroids(_load_work_list(Tables(spark, folder)))


def pointing_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the offsets between logged and detected star positions for each night."""
    return reports.measure_pointing_offsets(_load_work_list(Tables(spark, folder)))


def target_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize exposure outcomes and usable observing time for each logged target."""
    return reports.summarize_target_yield(_load_work_list(Tables(spark, folder)))


def sky_background(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the sky level in every pixel column of each valid frame."""
    return measure_sky_levels(_load_work_list(Tables(spark, folder)))


def trace_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the intercept and slope of each spectral trace."""
    traces = locate_and_trace_stars(_load_work_list(Tables(spark, folder)))
    return traces.select("path", "intercept", "slope", "n_columns")


def aperture_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Sum each trace over its aperture to get a sky-subtracted spectrum with uncertainties."""
    return sum_apertures(locate_and_trace_stars(_load_work_list(Tables(spark, folder))))


def optimal_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Extract spectra with pixels weighted by profile and noise, which helps with faint stars."""
    return extract_optimally(
        locate_and_trace_stars(_load_work_list(Tables(spark, folder)))
    )


def forward_model_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Extract spectra by fitting a model of star, PSF, sky and overlapping diffraction orders."""
    tables = Tables(spark, folder)
    return extract_by_model(_load_work_list(tables), tables.dispersers)


def disperser_focus(spark: SparkSession, folder: str) -> DataFrame:
    """Measure trace width by disperser and wavelength."""
    tables = Tables(spark, folder)
    return measure_focus(
        locate_and_trace_stars(_load_work_list(tables)), tables.dispersers
    )
