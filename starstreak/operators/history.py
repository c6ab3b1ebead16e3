"""Reconstruct run history from the outcome labels logged by earlier runs."""

from pyspark.sql import DataFrame

from starstreak.functions.outcomes import (
    STATUS_COUNTS,
    parse_label_path,
    parse_label_status,
)
from starstreak.functions.paths import (
    strip_scheme_and_authority,
    night_from_path,
    tag_from_path,
)
from starstreak.functions.sql import aliased_columns
from starstreak.operators.sequences import pair_consecutive_rows
from starstreak.settings import DEFAULT_SETTINGS

EXPOSURE_KEY = ("night", "tag")

# Sort key for an exposure's reports. Null timestamps sort first.
_REPORT_ORDER = ("logged_at", "run_id", "label")


def classify_labels(labels: DataFrame) -> DataFrame:
    """Return one *report* per run and label, with its `path`, `status` and latest timestamp."""
    reports = (
        labels.filter("label != ''")
        .groupBy("run_id", "label")
        .agg(*aliased_columns(logged_at="max(logged_at)"))
    )
    return reports.selectExpr(
        "run_id",
        "label",
        f"{parse_label_path('label')} AS path",
        f"{parse_label_status('label')} AS status",
        "logged_at",
    )


def with_path_keys(rows: DataFrame) -> DataFrame:
    """Add `local_path`, plus the `night` and `tag` keys that match copies under different roots."""
    with_local_path = rows.selectExpr(
        "*", f"{strip_scheme_and_authority('path')} AS local_path"
    )
    return with_local_path.selectExpr(
        "*",
        f"{night_from_path('local_path')} AS night",
        f"{tag_from_path('local_path')} AS tag",
    )


def build_exposure_reports(labels: DataFrame) -> DataFrame:
    """Return the reports whose path contains a night, keyed by exposure instead of by path."""
    keyed_reports = with_path_keys(classify_labels(labels)).filter("night IS NOT NULL")
    return keyed_reports.select(*EXPOSURE_KEY, *_REPORT_ORDER, "status")


def count_by_run(reports: DataFrame) -> DataFrame:
    """Return each run's file counts by status and its first and last report timestamps."""
    return reports.groupBy("run_id").agg(
        *aliased_columns(
            attempted="count(*)",
            **STATUS_COUNTS,
            ok_ratio=f"{STATUS_COUNTS['ok']} / count(*)",
            first_at="min(logged_at)",
            last_at="max(logged_at)",
        )
    )


def get_latest_outcomes(reports: DataFrame) -> DataFrame:
    """Return each exposure's latest report and history summary from `build_exposure_reports` rows."""
    report_expr = f"struct({', '.join(_REPORT_ORDER)}, status)"
    return reports.groupBy(*EXPOSURE_KEY).agg(
        *aliased_columns(
            **{
                name: f"max({report_expr}).{name}"
                for name in ("status", "run_id", "logged_at")
            },
            first_status=f"min({report_expr}).status",
            n_runs="count(DISTINCT run_id)",
            ever_ok="bool_or(status = 'ok')",
        )
    )


def count_status_transitions(reports: DataFrame) -> DataFrame:
    """Compute counts and shares of status transitions between an exposure's consecutive reports."""
    transitions = pair_consecutive_rows(reports, EXPOSURE_KEY, _REPORT_ORDER)
    counts = transitions.groupBy(
        *aliased_columns(from_status="this.status", to_status="next.status")
    ).agg(*aliased_columns(n="count(*)", n_exposures="count(DISTINCT night, tag)"))
    return counts.selectExpr("*", "n / sum(n) OVER (PARTITION BY from_status) AS share")


def reconcile_output(
    outcomes: DataFrame,
    saved_samples: DataFrame,
    expected_samples: int = DEFAULT_SETTINGS.n_samples,
) -> DataFrame:
    """Return the exposures whose saved spectrum doesn't match their current outcome.

    The `finding` is `lost` or `partial` for a successful exposure with no or too few samples,
    `stale` for a failed one that has samples, and `unreported` for samples with no matching report.
    """
    sample_counts = saved_samples.groupBy(
        "night", *aliased_columns(tag=tag_from_path("path"))
    ).agg(*aliased_columns(n_saved="count(DISTINCT d)"))
    findings = outcomes.join(sample_counts, list(EXPOSURE_KEY), "full").selectExpr(
        *EXPOSURE_KEY,
        f"""CASE WHEN status IS NULL THEN 'unreported'
                 WHEN status != 'ok' THEN IF(n_saved > 0, 'stale', NULL)
                 WHEN n_saved IS NULL THEN 'lost'
                 WHEN n_saved < {expected_samples} THEN 'partial' END AS finding""",
        "status",
        "coalesce(n_saved, 0) AS n_samples",
    )
    return findings.filter("finding IS NOT NULL")
