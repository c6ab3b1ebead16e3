"""Queries that store, catalogue, calibrate and classify the saved spectra."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from starstreak.models import shapes
from starstreak.models.gaussian_lines import fit_gaussians
from starstreak.models.spectral_class import train_spectral_classifier
from starstreak.operators import sketches, spectra
from starstreak.operators.gratings import recalibrate_wavelengths
from starstreak.operators.lines import LINE_FIT_COLUMNS, fit_lines
from starstreak.scratch import new_scratch_path
from starstreak.sinks.fits_folder import export_spectra
from starstreak.sinks.spectrum_dataset import SpectrumDataset
from starstreak.sources.fits_tables import read_spectrum_samples
from starstreak.sources.tables import Tables


def spectrum_sink(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the spectra partitioned by night and return per-night totals.

    The largest partition is written a second time to simulate a rerun.
    """
    samples = Tables(spark, folder).saved_spectra
    dataset = SpectrumDataset(spark, output or new_scratch_path(spark, "spectra"))
    dataset.replace_nights(samples)
    top_night = (
        dataset.read().groupBy("night").count().orderBy(desc("count"), "night").first()
    )
    if top_night:
        dataset.replace_nights(samples.filter(col("night") == top_night["night"]))
    return dataset.inventory()


def _export(spark: SparkSession, folder: str, output: str) -> DataFrame:
    exposures = spectra.aggregate_spectra(
        Tables(spark, folder).saved_spectra, ["flux", "flux_err"]
    )
    return export_spectra(exposures, output, allow_stale=True)


def spectrum_scan(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the spectra as one FITS table per exposure and read them back as samples."""
    output = output or new_scratch_path(spark, "fits")
    _export(spark, folder, output)
    return read_spectrum_samples(spark, output)


def target_spectrum_scan(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export all spectra and read back those of the most observed target, pruning other files.

    Ties are broken by target name in ascending order.
    """
    output = output or new_scratch_path(spark, "fits")
    target_counts = _export(spark, folder, output).groupBy("target").count().dropna()
    top_row = target_counts.orderBy(desc("count"), "target").first()
    return read_spectrum_samples(
        spark, output, col("target") == (top_row and top_row["target"])
    )


def spectrum_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per spectrum with its exposure metadata, wavelength range and SNR."""
    return spectra.summarize_spectra(Tables(spark, folder).saved_spectra)


def best_spectra(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three highest-quality spectra for each target and disperser."""
    return spectra.select_best_spectra(spectrum_summary(spark, folder))


def wavelength_calibrate(spark: SparkSession, folder: str) -> DataFrame:
    """Recalibrate each sample's wavelength using the current disperser geometry."""
    tables = Tables(spark, folder)
    samples = spectra.deduplicate_samples(
        tables.saved_spectra, "disperser", "cx", "lambda_nm"
    )
    return recalibrate_wavelengths(samples, tables.dispersers)


def spectrum_resample(spark: SparkSession, folder: str) -> DataFrame:
    """Resample all spectra onto a common wavelength grid so they can be compared and combined."""
    return spectra.resample_spectra(Tables(spark, folder).saved_spectra)


def line_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the strength, centre and width of each known line in every spectrum."""
    tables = Tables(spark, folder)
    return fit_lines(tables.saved_spectra, tables.spectral_lines).select(
        *LINE_FIT_COLUMNS
    )


def gaussian_line_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a Gaussian to each atmospheric band in every spectrum (more stable than moments)."""
    tables = Tables(spark, folder)
    return fit_gaussians(tables.saved_spectra, tables.spectral_lines)


def approx_snr_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate signal-to-noise quantiles by disperser and wavelength."""
    return sketches.compute_snr_quantiles(Tables(spark, folder).saved_spectra)


def approx_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct exposures and targets in each wavelength band, per night and overall."""
    return sketches.estimate_wavelength_coverage(Tables(spark, folder).saved_spectra)


def spectral_class_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train a classifier on spectrum shapes, save it with its accuracy and return predictions."""
    tables = Tables(spark, folder)
    result = train_spectral_classifier(
        shapes.compute_spectrum_shapes(tables.saved_spectra), tables.targets
    )
    result.save(output or new_scratch_path(spark, "class-model"))
    return result.predictions


def spectrum_pca(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three principal components of the spectrum shapes."""
    basis = shapes.fit_pca_basis(
        shapes.compute_spectrum_shapes(Tables(spark, folder).saved_spectra)
    )
    return shapes.basis_to_dataframe(spark, basis)


def spectrum_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Score each spectrum by PCA reconstruction error, which highlights fringes and spikes."""
    return shapes.find_anomalies(
        shapes.compute_spectrum_shapes(Tables(spark, folder).saved_spectra)
    )
