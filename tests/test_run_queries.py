"""Compare full packed-archive runs with a pure-Python reference on sample and edge-case tables."""

import math
import statistics
from dataclasses import replace

import numpy as np

from starstreak import schemas
from starstreak.queries import runs
from tests.support.brute_force import (
    all_spectra,
    count_outcomes,
    load_exposures,
    group_by,
    is_positive,
    listed_exposures,
    nightly_counts,
    table_rows,
)
from tests.support.builders import write_table
from tests.support.calibration import load_installed_curves
from tests.support.compare import assert_same_rows, run_named_query
from tests.support.corrections import corrected_entries


def test_outcomes_and_labels(spark, folder):
    expected = [exposure.outcome for exposure in listed_exposures(folder)]
    outcomes = runs.exposure_outcomes(spark, folder)
    assert_same_rows(outcomes.drop("message"), expected)
    assert outcomes.filter(
        "endswith(status, '_error') != (message IS NOT NULL)"
    ).isEmpty()
    assert_same_rows(
        runs.status_label(spark, folder), [row for row in expected if row["label"]]
    )


def test_reports(spark, folder):
    totals = count_outcomes(listed_exposures(folder))
    assert_same_rows(runs.run_funnel(spark, folder), [totals])
    assert_same_rows(runs.error_counts(spark, folder), [totals])
    assert_same_rows(runs.nightly_report(spark, folder), nightly_counts(folder))


def test_extract_packed_archive(spark, folder):
    assert_same_rows(runs.extract_packed_archive(spark, folder), all_spectra(folder))


def test_reprocessing_matches_full_run_with_corrected_logbook(spark, folder):
    before = listed_exposures(folder)
    entries = corrected_entries(folder)
    changed_tags = {
        entry["tag"] for entry in entries if entry["change"] in ("inserted", "updated")
    }
    affected_nights = {
        exposure.night
        for exposure in before
        if exposure.path.split("/")[1] in changed_tags
    }
    after = load_exposures(folder, [exposure.path for exposure in before], entries)
    expected = [
        {**new.outcome, "rerun": old.night in affected_nights, "old_status": old.status}
        for old, new in zip(before, after, strict=True)
    ]
    assert_same_rows(runs.reprocess_corrected_nights(spark, folder), expected)


def test_release_changes_match_diff_of_two_full_runs(spark, folder):
    before, expected = listed_exposures(folder), []
    after = load_exposures(
        folder, [exposure.path for exposure in before], corrected_entries(folder)
    )
    for old, new in zip(before, after, strict=True):
        dispersers = table_rows(folder, "dispersers")
        if old.status != new.status or old.spectrum(dispersers) != new.spectrum(
            dispersers
        ):
            change = "spectrum" if old.status == new.status else "outcome"
            row = {"path": old.path, "change": change}
            for prefix, exposure in (("old", old), ("new", new)):
                row |= {
                    f"{prefix}_{name}": value
                    for name, value in exposure.outcome.items()
                }
            expected.append(row)
    assert_same_rows(runs.release_changes(spark, folder), expected)


def test_retry_with_aliases(spark, folder):
    def resolve_alias(name):
        matching_targets = [
            star["target"]
            for star in table_rows(folder, "targets")
            if name.upper()
            in [alias.strip(" ").upper() for alias in star["aliases"] or [] if alias]
        ]
        return min(matching_targets, default=None)

    expected = [
        replace(exposure, target=resolve_alias(exposure.logged_target)).outcome
        for exposure in listed_exposures(folder)
        if exposure.status == "remote_error"
    ]
    assert_same_rows(runs.retry_remote_errors(spark, folder), expected)


def test_line_fits_from_images(spark, folder, tmp_path):
    lines = table_rows(folder, "spectral_lines")
    write_table(tmp_path / "spectral_lines.parquet", schemas.SPECTRAL_LINES, lines)
    write_table(
        tmp_path / "saved_spectra.parquet", schemas.SAVED_SPECTRA, all_spectra(folder)
    )
    expected = run_named_query(str(tmp_path), "line_moments")
    assert_same_rows(runs.archive_to_line_fits(spark, folder), expected)


def comparable_samples(folder):
    """Yield valid samples with their wavelength bin, nominal throughput and reference flux ratio."""
    curves = {
        target: np.array(points).T
        for target, points in load_installed_curves(folder).items()
        if points
    }
    nominal = {
        row["disperser"]: row["throughput"] for row in table_rows(folder, "dispersers")
    }
    for row in all_spectra(folder):
        is_measured = (
            row["lambda_nm"] and is_positive(row["flux"]) and row["airmass"] is not None
        )
        if is_measured and row["target"] in curves:
            ref_flux = float(
                np.interp(row["lambda_nm"], *curves[row["target"]], left=0, right=0)
            )
            if ref_flux > 0:
                bin_nm = 50 * math.floor(row["lambda_nm"] / 50)
                yield {
                    **row,
                    "bin_nm": bin_nm,
                    "ratio": row["flux"] / ref_flux,
                    "nominal": nominal[row["disperser"]],
                }


def fit_on_airmass(samples, ratio_fn):
    """Return the group's counts and a linear fit of log ratio on airmass (None if underdetermined)."""
    counts = {"n": len(samples), "n_files": len({sample["path"] for sample in samples})}
    airmasses = [sample["airmass"] for sample in samples]
    if len(set(airmasses)) < 2:
        return counts, None
    return (
        counts,
        statistics.linear_regression(
            airmasses, [math.log(ratio_fn(sample)) for sample in samples]
        ),
    )


def test_transmission_from_images(spark, folder):
    valid_samples = [
        sample
        for sample in comparable_samples(folder)
        if is_positive(sample["nominal"])
    ]
    expected = []
    for samples in group_by(
        valid_samples, lambda sample: (sample["night"], sample["bin_nm"])
    ).values():
        counts, fit = fit_on_airmass(
            samples, lambda sample: sample["ratio"] / sample["nominal"]
        )
        curve = {"tau": fit and -fit.slope, "transmission": fit and math.exp(fit.slope)}
        expected.append(samples[0] | counts | curve)
    assert_same_rows(runs.archive_to_transmission(spark, folder), expected)


def test_disperser_ranking_from_images(spark, folder):
    expected = []
    for samples in group_by(
        comparable_samples(folder),
        lambda sample: (sample["disperser"], sample["bin_nm"]),
    ).values():
        counts, fit = fit_on_airmass(samples, lambda sample: sample["ratio"])
        throughput = fit and math.exp(fit.intercept)
        nominal = samples[0]["nominal"]
        fraction_of_nominal = (
            throughput / nominal if fit and is_positive(nominal) else None
        )
        expected.append(
            samples[0]
            | counts
            | {
                "throughput": throughput,
                "of_nominal": fraction_of_nominal,
                "place": None,
            }
        )
    measured_rows = [row for row in expected if row["throughput"] is not None]
    for bin_rows in group_by(measured_rows, lambda row: row["bin_nm"]).values():
        for rank, row in enumerate(
            sorted(bin_rows, key=lambda row: (-row["throughput"], row["disperser"])),
            start=1,
        ):
            row["place"] = rank
    assert_same_rows(runs.archive_to_disperser_report(spark, folder), expected)


def test_extraction_diagnostics(spark, folder):
    expected = [
        exposure.diagnostics
        for exposure in listed_exposures(folder)
        if exposure.status == "ok"
    ]
    assert_same_rows(runs.extraction_diagnostics(spark, folder), expected)
