"""Read standard-star reference spectra and previously exported spectra from FITS binary tables."""

import zlib
from urllib.parse import unquote

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from starstreak.filesystem import escape_glob, exists
from starstreak.releases import VersionedOutput
from starstreak.sources.archive import (
    resolve_existing_folder,
    list_folder,
    map_files,
    with_location,
)
from starstreak.sources.fits_decoding import FitsError, get_first_table, read_hdus

# Header keywords for an exported spectrum's metadata, by column. Strings are percent-encoded.
TEXT_KEYWORDS = {
    "path": "IMAGE",
    "night": "NIGHT",
    "target": "TARGET",
    "disperser": "DISPERSR",
}
NUMBER_KEYWORDS = {"airmass": "AIRMASS", "cx": "STARX"}

# Subdirectories for export releases. Each release has a manifest table listing its files, and
# stages those files until they are moved to their final locations.
EXPORTS = "_export"
MANIFEST = "manifest"
PENDING = "pending"


def _decode_reference(content: bytes) -> dict:
    try:
        hdus = read_hdus(content)
        target = hdus[0].header.text("TARGET")
        version = hdus[0].header.int32("VERSION")
        if target is None or version is None:
            raise FitsError("no_identity", "the primary header lacks TARGET or VERSION")
        table = get_first_table(hdus)
        wavelengths, unit = table.table_column("WAVELENGTH")
        fluxes, _ = table.table_column("FLUX")
    except FitsError as error:
        return {"fault": str(error)}
    if (unit or "").strip().lower() == "angstrom":
        wavelengths /= 10
    return {
        "target": target,
        "version": version,
        "lambda_nm": wavelengths,
        "ref_flux": fluxes,
    }


def decode_calibration_files(files: DataFrame) -> DataFrame:
    """Decode each calibration file into its target, version and spectrum arrays, or a `fault`."""
    schema = """fault string, target string, version int,
                lambda_nm array<double>, ref_flux array<double>"""
    return map_files(files, _decode_reference, schema)


def explode_calibration_points(decoded_df: DataFrame) -> DataFrame:
    """Explode valid calibration files into one row per point, with wavelengths in nanometres."""
    points = decoded_df.selectExpr(
        "path",
        "target",
        "version",
        "posexplode(arrays_zip(lambda_nm, ref_flux)) AS (row_no, point)",
    )
    return points.select("path", "row_no", "target", "version", "point.*")


def unsound_files(decoded_df: DataFrame) -> DataFrame:
    """Return the path and error message of each invalid calibration file."""
    return decoded_df.filter("fault IS NOT NULL").select("path", "fault")


def _decode_spectrum(content: bytes, name: str, crc32: int | None) -> dict:
    if crc32 not in (None, zlib.crc32(content[:])):
        raise OSError(
            f"{name} has been changed, perhaps by an export that began after this read"
        )
    table = get_first_table(read_hdus(content))
    text_fields = {
        name: table.long_text(keyword) for name, keyword in TEXT_KEYWORDS.items()
    }
    return {
        **{
            name: unquote(text)
            for name, text in text_fields.items()
            if text is not None
        },
        **{
            name: table.header.number(keyword)
            for name, keyword in NUMBER_KEYWORDS.items()
        },
        "d": table.table_column("d")[0].astype(np.int32),
        **{
            name: table.table_column(name)[0]
            for name in ("lambda_nm", "flux", "flux_err")
        },
    }


def _list_exported_files(
    spark: SparkSession, folder: str, where: str | Column
) -> DataFrame:
    """List the files to read, with relative `path`, `length`, `location` and nullable `crc32`."""
    folder = resolve_existing_folder(spark, folder)
    release = VersionedOutput(spark, f"{folder}/{EXPORTS}").current()
    if release is None:
        listing = list_folder(spark, folder).filter("endswith(tag, '.fits')")
        return listing.selectExpr("*", "bigint(NULL) AS crc32")
    manifest = spark.read.parquet(escape_glob(f"{release}/{MANIFEST}")).filter(where)
    files = manifest.selectExpr("output_file AS path", "length", "crc32").dropna()
    files = with_location(files, folder)
    if not exists(spark, f"{release}/{PENDING}"):
        return files
    pending_df = list_folder(spark, f"{release}/{PENDING}").selectExpr(
        "path", "location AS pending"
    )
    joined_df = files.join(pending_df, "path", "left")
    return joined_df.withColumn("location", coalesce("pending", "location"))


def read_spectrum_files(
    spark: SparkSession, folder: str, where: str | Column = "true"
) -> DataFrame:
    """Return one row per exported spectrum with `output_file`, exposure metadata and `samples`.

    If the export has a manifest, the directory isn't listed and only files matching `where` are
    opened. A checksum mismatch fails the job, so data from two exports is never mixed. Without a
    manifest, every FITS file in the directory has to be opened.

    Args:
        spark: The Spark session.
        folder: The export directory.
        where: A predicate on the source image's `path`, `night`, `target`, `disperser`, `airmass`
            and `cx`.
    """
    schema = """
        path string, night string, target string, disperser string, airmass double, cx double,
        d array<int>, lambda_nm array<double>, flux array<double>, flux_err array<double>"""
    files = _list_exported_files(spark, folder, where).withColumnRenamed(
        "path", "output_file"
    )
    decoded_df = map_files(
        files, _decode_spectrum, schema, ["output_file", "crc32"], ["output_file"]
    )
    return decoded_df.filter(where).selectExpr(
        "output_file",
        *TEXT_KEYWORDS,
        *NUMBER_KEYWORDS,
        "arrays_zip(d, lambda_nm, flux, flux_err) AS samples",
    )


def read_spectrum_samples(
    spark: SparkSession, folder: str, where: str | Column = "true"
) -> DataFrame:
    """Explode the spectra from `read_spectrum_files` into one row per sample."""
    samples = read_spectrum_files(spark, folder, where).selectExpr(
        "*", "inline(samples)"
    )
    return samples.select(
        "path", "d", "target", "disperser", "airmass", "lambda_nm", "flux", "flux_err"
    )
