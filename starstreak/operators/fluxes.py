"""Correct fluxes for atmospheric extinction and throughput, and coadd each star's spectra."""

from pyspark.sql import DataFrame

from starstreak.functions.numbers import bin_start
from starstreak.operators.dispersers import DISPERSER_BIN_KEY, measure_throughput
from starstreak.operators.extinction import (
    BIN_NM,
    NIGHT_AND_BIN,
    fit_extinction,
    transmission_samples,
)
from starstreak.operators.lookup import broadcast_if_small
from starstreak.operators.quantiles import prepare_median_groups
from starstreak.scratch import checkpoint_to_parquet

# A correction factor outside this range indicates a failed fit.
_CORRECTION_FACTOR_RANGE = (0.001, 1000.0)


def calibrate_fluxes(
    calibrated_samples: DataFrame, dispersers: DataFrame, bin_nm: int = BIN_NM
) -> DataFrame:
    """Compute each sample's `true_flux` and `true_err`; null without a valid correction factor.

    The night's optical depth and the disperser's throughput are measured on the stars that have
    a reference spectrum, and applied to all stars.
    """
    samples = checkpoint_to_parquet(calibrated_samples)
    extinction_fits = fit_extinction(transmission_samples(samples, dispersers, bin_nm))
    optical_depths = extinction_fits.select(*NIGHT_AND_BIN, "tau")
    throughputs = measure_throughput(samples, bin_nm).select(
        *DISPERSER_BIN_KEY, "throughput"
    )
    samples_with_factor = (
        samples.selectExpr("*", f"{bin_start('lambda_nm', bin_nm)} AS bin_nm")
        .join(broadcast_if_small(optical_depths), list(NIGHT_AND_BIN), "left")
        .join(broadcast_if_small(throughputs), list(DISPERSER_BIN_KEY), "left")
        .selectExpr("*", "try_divide(exp(tau * airmass), throughput) AS factor")
    )
    factor_expr = "IF(factor BETWEEN {}D AND {}D, factor, NULL)".format(
        *_CORRECTION_FACTOR_RANGE
    )
    return samples_with_factor.selectExpr(
        "path",
        "d",
        "target",
        "bin_nm",
        f"flux * {factor_expr} AS true_flux",
        f"flux_err * {factor_expr} AS true_err",
    )


def coadd_targets(true_fluxes: DataFrame) -> DataFrame:
    """Coadd each star's spectra, computing the inverse-variance mean and the median per bin."""
    valid_samples = true_fluxes.filter(
        "target IS NOT NULL AND true_flux IS NOT NULL AND true_err > 0"
    )
    weighted_samples = valid_samples.selectExpr(
        "target",
        "bin_nm",
        "path",
        "true_flux",
        "try_divide(1, true_err * true_err) AS w",
    )
    return prepare_median_groups(weighted_samples, ["target", "bin_nm"]).agg(
        {"median_flux": "true_flux"},
        n="count(*)",
        n_spectra="count(DISTINCT path)",
        flux="try_divide(sum(w * true_flux), sum(w))",
        flux_err="try_divide(1, sqrt(sum(w)))",
    )
