"""Aggregate, summarise, rank and resample saved spectra.

A samples table may contain duplicate (path, d) keys. Duplicates always have identical values.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starstreak.functions.arrays import array_median, array_sum, inclusive_range
from starstreak.functions.numbers import clamp, finite_or_null
from starstreak.functions.sql import (
    let,
    aliased_columns,
    named_struct,
    with_struct_fields,
)
from starstreak.scratch import checkpoint_df

WAVELENGTH_GRID = range(400, 1001, 10)

# Each exposure metadata field is the minimum over that exposure's samples.
_METADATA_AGGREGATIONS = {
    "night": "min(night)",
    "target": "min(target)",
    "disperser": "min(disperser)",
    "observed_at": "min(observed_at)",
    "airmass": f"min({finite_or_null('airmass')})",
}

# Filters an aggregated spectrum to the samples that have both a wavelength and a flux.
MEASURED_POINTS_EXPR = (
    "filter(samples, item -> item.lambda_nm IS NOT NULL AND item.flux IS NOT NULL)"
)


def deduplicate_samples(samples: DataFrame, *columns: str) -> DataFrame:
    """Return one row per (path, d) with only the given columns. Deduplicates map-side before the shuffle."""
    return samples.select("path", "d", *columns).distinct()


def get_exposure_metadata(samples: DataFrame) -> DataFrame:
    """Return the night, target, disperser, observation time and airmass for each path."""
    return samples.groupBy("path").agg(*aliased_columns(**_METADATA_AGGREGATIONS))


def aggregate_spectra(
    samples: DataFrame, value_columns: Sequence[str] = ("flux",)
) -> DataFrame:
    """Return each path's exposure metadata and distinct `samples`, sorted by wavelength, then d.

    Each sample has `lambda_nm`, `d` and the `value_columns`, with non-finite values set to null.
    Duplicates are removed map-side before the single shuffle. A deduplicated spectrum is bounded
    by the detector width, so group size does not grow with the table.
    """
    value_exprs = {name: finite_or_null(name) for name in value_columns}
    sample = named_struct(lambda_nm=finite_or_null("lambda_nm"), d="d", **value_exprs)
    return samples.groupBy("path").agg(
        *aliased_columns(
            **_METADATA_AGGREGATIONS, samples=f"sort_array(collect_set({sample}))"
        )
    )


def summarize_spectra(samples: DataFrame) -> DataFrame:
    """Return the metadata, sample counts, wavelength range and median SNR for each path."""
    snr_expr = "transform(samples, item -> IF(item.flux_err > 0, item.flux / item.flux_err, NULL))"
    metrics = named_struct(
        n_samples="bigint(size(samples))",
        n_missing="bigint(size(filter(samples.flux, flux -> flux IS NULL)))",
        n_negative="bigint(size(filter(samples.flux, flux -> flux < 0)))",
        lambda_min="array_min(samples.lambda_nm)",
        lambda_max="array_max(samples.lambda_nm)",
        median_snr=array_median(snr_expr),
    )
    return with_struct_fields(
        aggregate_spectra(samples, ["flux", "flux_err"]), metrics
    ).drop("samples")


def select_best_spectra(summaries: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` complete spectra by median SNR for each star and disperser.

    Spark applies the rank limit within each task before the shuffle, and candidates are counted
    separately, so a frequently observed star does not skew the window.
    """
    keys = ["target", "disperser"]
    complete_spectra = summaries.filter("n_missing = 0").dropna(
        subset=[*keys, "median_snr"]
    )
    candidates = checkpoint_df(
        complete_spectra.select(*keys, "path", "night", "median_snr")
    )
    rank_expr = "row_number() OVER (PARTITION BY target, disperser ORDER BY median_snr DESC, path)"
    ranked = candidates.selectExpr(
        *keys, f"{rank_expr} AS place", "path", "night", "median_snr"
    )
    counts = candidates.groupBy(*keys).agg(*aliased_columns(n_candidates="count(*)"))
    return ranked.filter(f"place <= {top_n}").join(counts, keys)


def _mean_per_wavelength_expr(points: str) -> str:
    """Build SQL that averages flux per wavelength, with a fast path for the usual case of no duplicates."""
    last_index = f"coalesce(get(starts, run + 1), size({points})) - 1"
    mean_point = let(
        shared=f"sequence(start, {last_index})",
        result=named_struct(
            lambda_nm="wavelengths[start]",
            flux=f"{array_sum('shared', f'{points}[item].flux')} / size(shared)",
        ),
    )
    merged_points = let(
        starts=f"""filter(sequence(0, size({points}) - 1),
                          at -> at = 0 OR wavelengths[at] != get(wavelengths, at - 1))""",
        result=f"transform(starts, (start, run) -> {mean_point})",
    )
    return let(
        wavelengths=f"{points}.lambda_nm",
        result=f"""IF(size(array_distinct(wavelengths)) = size({points}),
                      arrays_zip({points}.lambda_nm, {points}.flux), {merged_points})""",
    )


def resample_expr(grid: range = WAVELENGTH_GRID) -> str:
    """Build SQL that linearly interpolates an aggregated spectrum to an array of (grid_nm, flux).

    Each point generates the grid wavelengths from itself up to the next point, so gaps of any
    size are interpolated and nothing is extrapolated.
    """

    def grid_index(round_func: str, wavelength: str, low: int, high: int) -> str:
        index = f"{round_func}(({wavelength} - {grid.start}) / {grid.step})"
        return f"int({clamp(index, low, high)})"

    fraction_expr = "(nm - point.lambda_nm) / (after.lambda_nm - point.lambda_nm)"
    interpolated_flux = f"point.flux + (after.flux - point.flux) * {fraction_expr}"
    grid_point = let(
        nm=f"{grid.start} + {grid.step} * node",
        result=named_struct(
            grid_nm="nm",
            flux=f"IF(nm = point.lambda_nm, point.flux, {interpolated_flux})",
        ),
    )
    segment = let(
        after="get(points, place + 1)",
        first_node=grid_index("ceil", "point.lambda_nm", 0, len(grid)),
        last_node=f"""IF(after IS NULL, {grid_index("floor", "point.lambda_nm", -1, len(grid) - 1)},
                         {grid_index("ceil", "after.lambda_nm", 0, len(grid))} - 1)""",
        result=f"transform({inclusive_range('first_node', 'last_node')}, node -> {grid_point})",
    )
    return let(
        measured=MEASURED_POINTS_EXPR,
        points=_mean_per_wavelength_expr("measured"),
        result=f"flatten(transform(points, (point, place) -> {segment}))",
    )


def resample_spectra(samples: DataFrame, grid: range = WAVELENGTH_GRID) -> DataFrame:
    """Resample each spectrum to one row per grid wavelength within its measured range."""
    return aggregate_spectra(samples).selectExpr(
        "path", f"inline({resample_expr(grid)})"
    )
