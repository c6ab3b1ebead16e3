"""End-to-end jobs that turn raw images into science products."""

from pyspark.sql import DataFrame

from starstreak.operators.calibration import calibrated_samples
from starstreak.operators.dispersers import measure_throughput, rank_dispersers
from starstreak.operators.extinction import fit_extinction, transmission_samples
from starstreak.operators.lines import LINE_FIT_COLUMNS, fit_lines
from starstreak.plans.archive_run import extract_files
from starstreak.plans.reduction import Reduction
from starstreak.sinks.parquet import save_table

_BIN_NM = 50


def measure_atmosphere(
    files: DataFrame,
    reduction: Reduction,
    calibration: DataFrame,
    output_folder: str,
    bin_nm: int = _BIN_NM,
) -> DataFrame:
    """Extract spectra, fit nightly transmission curves, and save them to `transmission`."""
    spectra = extract_files(files, reduction, output_folder).spectra()
    calibrated = calibrated_samples(spectra, calibration)
    samples = transmission_samples(calibrated, reduction.dispersers, bin_nm)
    curves = fit_extinction(samples, n_files="count(DISTINCT path)").drop(
        "intercept", "r2"
    )
    return save_table(curves, output_folder, "transmission")


def compare_dispersers(
    files: DataFrame,
    reduction: Reduction,
    calibration: DataFrame,
    output_folder: str,
    bin_nm: int = _BIN_NM,
) -> DataFrame:
    """Extract spectra, rank dispersers by throughput, and save the result to `disperser_report`."""
    spectra = extract_files(files, reduction, output_folder).spectra()
    throughputs = measure_throughput(calibrated_samples(spectra, calibration), bin_nm)
    throughput_stats = throughputs.withColumnRenamed("n_spectra", "n_files")
    ranking = rank_dispersers(throughput_stats, reduction.dispersers)
    return save_table(ranking, output_folder, "disperser_report")


def measure_lines(
    files: DataFrame,
    reduction: Reduction,
    spectral_lines: DataFrame,
    output_folder: str,
) -> DataFrame:
    """Extract spectra, fit the known spectral lines in each, and save the fits to `line_fits`."""
    spectra = extract_files(files, reduction, output_folder).as_saved_spectra()
    line_fits = fit_lines(spectra, spectral_lines).select(*LINE_FIT_COLUMNS)
    return save_table(line_fits, output_folder, "line_fits")
