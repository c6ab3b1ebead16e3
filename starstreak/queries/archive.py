"""Queries over the archive's files, headers and pixel data."""

from pyspark.sql import DataFrame, SparkSession

from starstreak.operators import audit, defects, frames
from starstreak.operators.catalogue import crossmatch
from starstreak.operators.stars import build_work_list
from starstreak.operators.triage import attach_payloads
from starstreak.plans.intake import check_images
from starstreak.scratch import new_scratch_path
from starstreak.sinks.parquet import save_table
from starstreak.sources import fits_images
from starstreak.sources.archive import with_digest
from starstreak.sources.tables import Tables


def binary_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read each listed file in full and return its size and SHA-256 digest."""
    return with_digest(
        Tables(spark, folder).files.select("path", "night", "tag", "content")
    )


def packed_payload_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pointing, size and digest of each usable packed image.

    To scale to very large logbooks, only file locations are joined. Payloads are then read in
    place, as described in the `packed` module.
    """
    tables = Tables(spark, folder)
    return with_digest(attach_payloads(tables.files.drop("content"), tables.entries))


def fits_validation(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Check that each listed file is valid FITS with an image, and quarantine invalid files."""
    return check_images(
        Tables(spark, folder).files, output or new_scratch_path(spark, "validation")
    )


def fits_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Return all header keyword cards so the archive can be searched by any keyword."""
    return fits_images.read_cards(Tables(spark, folder).files)


def fits_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size and observing settings of each HDU."""
    return fits_images.read_headers(Tables(spark, folder).files, with_cards=False)


def fits_pixels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the counts, range and sums for each decoded pixel row of each image."""
    return fits_images.read_pixel_rows(Tables(spark, folder).files, with_adu=False)


def duplicate_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate images that would be double-counted in downstream analysis."""
    return audit.find_duplicate_files(Tables(spark, folder).files)


def target_crossmatch(spark: SparkSession, folder: str) -> DataFrame:
    """Match each frame to a star by the telescope's sky position, ignoring the logged name."""
    tables = Tables(spark, folder)
    positions = fits_images.read_frames(
        tables.files, fits_images.make_settings_reader("ra_deg", "dec_deg")
    )
    return crossmatch(positions, tables.targets)


def frame_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the level, noise, saturation and dead pixels of each frame."""
    return frames.measure_frame_quality(Tables(spark, folder).files)


def clipped_sky_level(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each frame's sky level and noise after sigma-clipping stars, streaks and spikes."""
    return frames.measure_sigma_clipped_sky(Tables(spark, folder).files)


def approx_pixel_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate pixel quantiles per night to monitor sky brightness and saturation."""
    return frames.compute_pixel_quantiles(Tables(spark, folder).files)


def hot_pixel_map(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Find detector pixels that are too bright in most exposures and save them to `hot_pixels`."""
    hot_pixels = defects.hot_pixels(Tables(spark, folder).files)
    return save_table(
        hot_pixels, output or new_scratch_path(spark, "detector"), "hot_pixels"
    )


def cosmic_ray_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Find transient bright pixels in each frame and the spectrum samples they contaminate."""
    tables = Tables(spark, folder)
    return defects.find_cosmic_rays(
        build_work_list(tables.files, tables.entries, tables.targets)
    )
