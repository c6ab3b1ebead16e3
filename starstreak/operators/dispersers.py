"""Disperser performance metrics: throughput and focus."""

from pyspark.sql import DataFrame

from starstreak.functions.numbers import FWHM_PER_SIGMA, bin_start
from starstreak.functions.optics import grating_wavelength
from starstreak.functions.sql import aliased_columns, named_struct
from starstreak.operators.extinction import BIN_NM, COMPARABLE, if_airmass_varies
from starstreak.operators.extraction import streak_sigma_expr
from starstreak.operators.gratings import with_geometry, with_nominal_throughput
from starstreak.operators.quantiles import prepare_median_groups
from starstreak.operators.sequences import pair_consecutive_rows
from starstreak.operators.spectra import (
    get_exposure_metadata,
    aggregate_spectra,
    resample_expr,
)
from starstreak.scratch import pins_result
from starstreak.settings import DEFAULT_SETTINGS, ExtractionSettings

DISPERSER_BIN_KEY = ("disperser", "bin_nm")


def measure_throughput(calibrated: DataFrame, bin_nm: int = BIN_NM) -> DataFrame:
    """Compute throughput per disperser and wavelength bin, corrected for atmospheric extinction.

    Throughput is the ratio of measured to reference flux, extrapolated to airmass 0.
    """
    valid_samples = calibrated.filter(f"disperser IS NOT NULL AND {COMPARABLE}")
    return valid_samples.groupBy(
        "disperser", *aliased_columns(bin_nm=bin_start("lambda_nm", bin_nm))
    ).agg(
        *aliased_columns(
            n="count(*)",
            n_spectra="count(DISTINCT path)",
            throughput=if_airmass_varies(
                "exp(regr_intercept(ln(flux / ref_flux), airmass))"
            ),
        )
    )


def rank_dispersers(throughputs: DataFrame, dispersers: DataFrame) -> DataFrame:
    """Add each throughput's ratio to nominal (`of_nominal`) and rank within its bin (`place`)."""
    rank_expr = "row_number() OVER (PARTITION BY bin_nm ORDER BY throughput DESC NULLS LAST, disperser)"
    return with_nominal_throughput(throughputs, dispersers).selectExpr(
        *throughputs.columns,
        "throughput / nominal AS of_nominal",
        f"IF(throughput IS NULL, NULL, {rank_expr}) AS place",
    )


@pins_result
def measure_focus(
    traces: DataFrame,
    dispersers: DataFrame,
    settings: ExtractionSettings = DEFAULT_SETTINGS,
    bin_nm: int = 50,
) -> DataFrame:
    """Compute the median streak FWHM, in pixels, per disperser and wavelength bin."""
    resolved_expr = (
        "filter(streak, column -> size(filter(column.light, w -> w > 0)) >= 2)"
    )
    width_expr = named_struct(
        d="column.d",
        fwhm=f"{FWHM_PER_SIGMA}D * {streak_sigma_expr('column', settings)}",
    )
    widths = traces.selectExpr(
        "path",
        "disperser",
        "cx",
        f"inline(transform({resolved_expr}, column -> {width_expr}))",
    )
    binned = with_geometry(widths, dispersers, settings.pixel_mm).selectExpr(
        "disperser",
        f"{bin_start(grating_wavelength('d', 'cx'), bin_nm)} AS bin_nm",
        "path",
        "fwhm",
    )
    return prepare_median_groups(
        binned.filter("bin_nm IS NOT NULL"), DISPERSER_BIN_KEY
    ).agg({"median_width": "fwhm"}, n="count(*)", n_files="count(DISTINCT path)")


def find_consecutive_exposure_pairs(
    exposures: DataFrame, max_gap_minutes: int = 120, max_airmass_ratio: float = 1.25
) -> DataFrame:
    """Pair consecutive exposures per night and target with different dispersers at similar airmass.

    `a` and `b` hold each exposure's disperser and path; `a` has the disperser that sorts first.
    """
    complete_exposures = exposures.dropna(
        subset=["target", "disperser", "observed_at", "airmass"]
    )
    pairs = pair_consecutive_rows(
        complete_exposures, ["night", "target"], ["observed_at", "path"]
    ).filter(
        f"""this.disperser != next.disperser
            AND next.observed_at <= this.observed_at + INTERVAL {max_gap_minutes} MINUTES
            AND greatest(this.airmass, next.airmass)
                <= {max_airmass_ratio}D * least(this.airmass, next.airmass)"""
    )
    pair_structs = (
        "struct(this.disperser, this.path), struct(next.disperser, next.path)"
    )
    return pairs.selectExpr(
        f"least({pair_structs}) AS a", f"greatest({pair_structs}) AS b"
    )


def compute_pair_flux_ratios(saved_samples: DataFrame) -> DataFrame:
    """Compute the median flux ratio per disperser pair and grid wavelength.

    The stellar spectrum and atmospheric extinction cancel within each pair from
    `find_consecutive_exposure_pairs`, so no reference spectrum is needed.
    """
    pair_members = find_consecutive_exposure_pairs(
        get_exposure_metadata(saved_samples)
    ).selectExpr("a", "b", "explode(array(a.path, b.path)) AS path")
    positive_flux_expr = (
        f"map_from_entries(filter({resample_expr()}, node -> node.flux > 0))"
    )
    pairs = (
        pair_members.join(aggregate_spectra(saved_samples), "path")
        .selectExpr("a", "b", "path", f"{positive_flux_expr} AS fluxes")
        .groupBy("a", "b")
        .agg(
            *aliased_columns(
                of_a="first(fluxes) FILTER (WHERE path = a.path)",
                of_b="first(fluxes) FILTER (WHERE path = b.path)",
            )
        )
    )
    ratios = pairs.selectExpr(
        "a.disperser AS disperser_a",
        "b.disperser AS disperser_b",
        "explode(map_zip_with(of_a, of_b, (at, low, high) -> high / low)) AS (grid_nm, ratio)",
    ).filter("ratio IS NOT NULL")
    groups = prepare_median_groups(ratios, ["disperser_a", "disperser_b", "grid_nm"])
    return groups.agg({"median_ratio": "ratio"}, n_pairs="count(*)")
