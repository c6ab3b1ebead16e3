"""Approximate statistics over saved samples, using fixed-size mergeable sketches."""

from pyspark.sql import DataFrame

from starstreak.functions.numbers import bin_start, is_finite, is_positive
from starstreak.functions.sql import aliased_columns

_HAS_FLUX = f"{is_finite('lambda_nm')} AND {is_finite('flux')}"

# 2**14 HyperLogLog registers give a standard error of 0.8 percent; small counts are nearly exact.
_SKETCH_BITS = 14


def compute_snr_quantiles(
    samples: DataFrame, bin_nm: int = 50, accuracy: int = 1000
) -> DataFrame:
    """Estimate the 10th, 50th and 90th SNR percentiles per disperser and wavelength bin.

    Each is an observed signal-to-noise ratio, with a relative rank error of at most `1 / accuracy`.
    """
    valid_samples = samples.filter(
        f"disperser IS NOT NULL AND {_HAS_FLUX} AND {is_positive('flux_err')}"
    )
    snr_values = valid_samples.selectExpr(
        "path",
        "d",
        "disperser",
        f"{bin_start('lambda_nm', bin_nm)} AS bin_nm",
        "flux / flux_err AS snr",
    ).distinct()
    percentiles = f"percentile_approx(snr, array(0.1D, 0.5D, 0.9D), {accuracy})"
    return snr_values.groupBy("disperser", "bin_nm").agg(
        *aliased_columns(
            n="count(*)",
            snr_p10=f"{percentiles}[0]",
            snr_p50=f"{percentiles}[1]",
            snr_p90=f"{percentiles}[2]",
        )
    )


def estimate_wavelength_coverage(samples: DataFrame, bin_nm: int = 50) -> DataFrame:
    """Estimate distinct spectrum and star counts per wavelength bin, by night and overall.

    Sketches are built once per night, then merged to produce the `all_nights` rows.
    """
    sketch_exprs = {
        name: f"hll_sketch_agg(nvl2({name}, xxhash64({name}), NULL), {_SKETCH_BITS})"
        for name in ("path", "target")
    }
    bins = samples.filter(_HAS_FLUX).groupBy(
        "night", *aliased_columns(bin_nm=bin_start("lambda_nm", bin_nm))
    )
    nightly_sketches = bins.agg(*aliased_columns(**sketch_exprs))
    coverage = nightly_sketches.groupingSets(
        [["night", "bin_nm"], ["bin_nm"]], "night", "bin_nm"
    ).agg(
        *aliased_columns(
            all_nights="grouping(night) = 1",
            n_spectra="hll_sketch_estimate(hll_union_agg(path))",
            n_targets="hll_sketch_estimate(hll_union_agg(target))",
        )
    )
    return coverage.select("all_nights", "night", "bin_nm", "n_spectra", "n_targets")
