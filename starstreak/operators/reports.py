"""Run reports aggregated from per-file outcomes."""

from pyspark.sql import DataFrame

from starstreak.functions.arrays import array_sum
from starstreak.functions.outcomes import STATUS_COUNTS, is_skipped
from starstreak.functions.sql import aliased_columns
from starstreak.operators.patches import build_box_reader
from starstreak.operators.stars import locate_valid_stars, locate_stars
from starstreak.settings import DEFAULT_SETTINGS, ExtractionSettings
from starstreak.sources.fits_images import make_settings_reader

_ATTEMPTED_COUNT_EXPR = f"count_if(NOT {is_skipped('status')})"
_FUNNEL_METRICS = {
    "found": "count(*)",
    "attempted": _ATTEMPTED_COUNT_EXPR,
    **STATUS_COUNTS,
    "attempted_ratio": f"try_divide({_ATTEMPTED_COUNT_EXPR}, count(*))",
    "ok_ratio": f"try_divide({STATUS_COUNTS['ok']}, {_ATTEMPTED_COUNT_EXPR})",
}


def build_run_report(outcomes: DataFrame) -> DataFrame:
    """Return one row with counts of found, attempted and successful files, and errors by type.

    Skipped files count as found, but not as attempted or failed.
    """
    return outcomes.agg(*aliased_columns(**_FUNNEL_METRICS))


def build_nightly_report(outcomes: DataFrame, **totals: str) -> DataFrame:
    """Return the `build_run_report` metrics per night, plus a grand total row marked `is_total`.

    `totals` maps additional column names to SQL expressions to sum over the files.
    """
    metrics = aliased_columns(
        **_FUNNEL_METRICS,
        **{name: f"coalesce(sum({sql}), 0)" for name, sql in totals.items()},
    )
    nightly = outcomes.groupBy(*aliased_columns(is_total="false"), "night").agg(
        *metrics
    )
    return nightly.unionByName(
        outcomes.agg(*aliased_columns(is_total="true", night="string(NULL)"), *metrics)
    )


def summarize_folders(files: DataFrame) -> DataFrame:
    """Aggregate file counts and sizes in bytes by folder. The root folder has an empty path."""
    folder = aliased_columns(folder="left(path, length(path) - length(tag) - 1)")
    return files.groupBy(*folder).agg(
        *aliased_columns(
            n_files="count(*)",
            n_fits="count_if(endswith(tag, '.fits'))",
            n_bytes="sum(length)",
            largest="max(length)",
        )
    )


def with_sample_totals(spectra: DataFrame) -> DataFrame:
    """Add `n_samples`, `flux_sum` and `lambda_max`, computed from the `samples` array."""
    flux_sum = array_sum("samples.flux", "coalesce(item, 0D)")
    return spectra.selectExpr(
        "*",
        "bigint(coalesce(array_size(samples.d), 0)) AS n_samples",
        f"IF(array_max(samples.flux) IS NULL, NULL, {flux_sum}) AS flux_sum",
        "array_max(samples.lambda_nm) AS lambda_max",
    )


def summarize_target_yield(
    work_list: DataFrame, settings: ExtractionSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate outcome counts and successful exposure coverage by uppercased logged target."""
    header_reader = make_settings_reader(
        "exptime", "airmass", keywords=settings.keywords
    )
    readers = [build_box_reader(settings.box_radius), header_reader]
    outcomes = locate_stars(work_list.filter("status = 'attempted'"), settings, readers)
    return outcomes.groupBy(*aliased_columns(logged_target="upper(logged_target)")).agg(
        *aliased_columns(
            attempted="count(*)",
            **STATUS_COUNTS,
            ok_nights="count(DISTINCT IF(status = 'ok', night, NULL))",
            ok_seconds="sum(IF(status = 'ok' AND exptime > 0, exptime, 0D))",
            min_airmass="min(airmass) FILTER (WHERE status = 'ok')",
            max_airmass="max(airmass) FILTER (WHERE status = 'ok')",
        )
    )


def measure_pointing_offsets(
    work_list: DataFrame,
    settings: ExtractionSettings = DEFAULT_SETTINGS,
    threshold_pixels: float = 2.5,
) -> DataFrame:
    """Summarise the pixel offsets between measured and logged star positions for each night."""
    offsets = locate_valid_stars(work_list, settings).selectExpr(
        "night", "cx - xpos AS dx", "cy - ypos AS dy"
    )
    return offsets.groupBy("night").agg(
        *aliased_columns(
            n="count(*)",
            mean_dx="avg(dx)",
            mean_dy="avg(dy)",
            rms_distance="sqrt(avg(dx * dx + dy * dy))",
            max_distance="sqrt(max(dx * dx + dy * dy))",
            n_far=f"count_if(sqrt(dx * dx + dy * dy) > {threshold_pixels}D)",
        )
    )
