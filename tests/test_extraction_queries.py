"""Compare each extraction step with a pure-Python reference on sample and edge-case tables."""

import math
import statistics

from starstreak.queries import extraction
from tests.support.brute_force import (
    all_spectra,
    count_outcomes,
    successful_exposures,
    group_by,
    is_positive,
    listed_exposures,
    round_half_up,
    table_rows,
)
from tests.support.compare import assert_same_rows, collect_dicts


def attempted_exposures(folder):
    return [
        exposure
        for exposure in listed_exposures(folder)
        if exposure.decision == "attempted"
    ]


def test_guarded_map(spark, folder):
    expected = []
    for exposure in attempted_exposures(folder):
        status = (
            "value_error"
            if not exposure.frame
            else "ok" if exposure.points_at_frame else "index_error"
        )
        adu = (
            exposure.frame.pixels.get((exposure.xpos, exposure.ypos))
            if status == "ok"
            else None
        )
        expected.append(
            {
                "path": exposure.path,
                "status": status,
                "adu": adu,
                "explained": status != "ok",
            }
        )
    actual_df = extraction.guarded_map(spark, folder)
    assert_same_rows(
        actual_df.selectExpr(
            "path", "status", "adu", "message IS NOT NULL AS explained"
        ),
        expected,
    )


def test_cutouts(spark, folder):
    expected = [
        {
            "path": exposure.path,
            "x": x,
            "y": y,
            "adu": exposure.frame.pixels.get((x, y)),
        }
        for exposure in attempted_exposures(folder)
        if exposure.frame
        for x in range(
            max(exposure.xpos - 4, 0), min(exposure.xpos + 5, exposure.frame.size[0])
        )
        for y in range(
            max(exposure.ypos - 4, 0), min(exposure.ypos + 5, exposure.frame.size[1])
        )
    ]
    assert_same_rows(extraction.target_cutouts(spark, folder), expected)


def test_centroids(spark, folder):
    expected = [
        {"path": exposure.path, **exposure.centroid}
        for exposure in successful_exposures(folder)
    ]
    assert_same_rows(extraction.target_centroid(spark, folder), expected)


def test_refined_centroids(spark, folder):
    expected = {}
    for exposure in successful_exposures(folder):
        centre = exposure.xpos, exposure.ypos
        for iteration in range(1, 11):
            if not (centroid := exposure.centroid_at(*centre)):
                break
            prev_centre = centre
            centre = (round_half_up(centroid["cx"]), round_half_up(centroid["cy"]))
            expected[exposure.path] = {
                "path": exposure.path,
                **centroid,
                "rounds": iteration,
                "converged": centre == prev_centre,
            }
            if centre == prev_centre:
                break
    assert_same_rows(extraction.centroid_refine(spark, folder), expected.values())


def test_pointing_offsets(spark, folder):
    expected = []
    for night, exposures in group_by(
        successful_exposures(folder), lambda exposure: exposure.night
    ).items():
        dx = [exposure.centroid["cx"] - exposure.xpos for exposure in exposures]
        dy = [exposure.centroid["cy"] - exposure.ypos for exposure in exposures]
        distances = list(map(math.hypot, dx, dy))
        expected.append(
            {
                "night": night,
                "n": len(exposures),
                "mean_dx": statistics.fmean(dx),
                "mean_dy": statistics.fmean(dy),
                "rms_distance": math.hypot(*distances) / math.sqrt(len(exposures)),
                "max_distance": max(distances),
                "n_far": sum(distance > 2.5 for distance in distances),
            }
        )
    assert_same_rows(extraction.pointing_offsets(spark, folder), expected)


def test_target_yield(spark, folder):
    expected = []
    for target, exposures in group_by(
        attempted_exposures(folder), lambda exposure: exposure.logged_target.upper()
    ).items():
        successful = [exposure for exposure in exposures if exposure.status == "ok"]
        airmasses = {exposure.frame.setting("AIRMASS") for exposure in successful} - {
            None
        }
        expected.append(
            {
                "logged_target": target,
                **count_outcomes(exposures),
                "ok_nights": len({exposure.night for exposure in successful}),
                "ok_seconds": sum(
                    filter(
                        is_positive,
                        (exposure.frame.setting("EXPTIME") for exposure in successful),
                    ),
                    0.0,
                ),
                "min_airmass": min(airmasses, default=None),
                "max_airmass": max(airmasses, default=None),
            }
        )
    assert_same_rows(extraction.target_yield(spark, folder), expected)


def test_sky_background(spark, folder):
    expected = [
        {
            "path": exposure.path,
            "x": x,
            "sky": exposure.sky(x),
            "n_pixels": len(exposure.sky_pixels(x)),
        }
        for exposure in successful_exposures(folder)
        for x in range(exposure.frame.size[0])
    ]
    assert_same_rows(extraction.sky_background(spark, folder), expected)


def test_trace_fit(spark, folder):
    expected = [
        {
            "path": exposure.path,
            "slope": exposure.trace[0],
            "intercept": exposure.trace[1],
            "n_columns": len(exposure.lit_columns),
        }
        for exposure in successful_exposures(folder)
    ]
    assert_same_rows(extraction.trace_fit(spark, folder), expected)


def test_aperture_extraction(spark, folder):
    assert_same_rows(extraction.aperture_extract(spark, folder), all_spectra(folder))


def weighted_sample(exposure, sample):
    d = sample["d"]
    sky = exposure.sky(sample["x"])
    gain = exposure.frame.setting("GAIN")
    widths = [
        column["sigma"]
        for offset, column in exposure.lit_columns.items()
        if abs(offset - d) <= 5
    ]
    sigma = max(statistics.median(widths), 0.5) if widths else 1
    trace_y = exposure.trace[1] + exposure.trace[0] * d
    profile = {
        y: math.exp(-((y - trace_y) ** 2) / (2 * sigma**2))
        for y in exposure.aperture_rows(d)
    }
    pixels = [
        (adu - sky, profile[y] / sum(profile.values()))
        for y, adu in exposure.column(sample["x"], profile).items()
    ]
    counts = sum(net for net, _ in pixels)
    for _ in range(5):
        terms = [
            (net, fraction, max(1, sky + counts * fraction) / gain)
            for net, fraction in pixels
        ]
        inverse_variance = sum(
            fraction**2 / variance for _, fraction, variance in terms
        )
        counts = (
            sum(fraction * net / variance for net, fraction, variance in terms)
            / inverse_variance
        )
    exptime = exposure.frame.setting("EXPTIME")
    return {
        **sample,
        "flux": counts / exptime,
        "flux_err": inverse_variance**-0.5 / exptime,
    }


def test_optimal_extraction(spark, folder):
    expected = [
        weighted_sample(exposure, sample)
        for exposure in successful_exposures(folder)
        for sample in exposure.samples
        if sample["flux_err"] is not None
    ]
    assert_same_rows(extraction.optimal_extract(spark, folder), expected)


def test_disperser_focus(spark, folder):
    measurements = [
        (
            row["disperser"],
            50 * math.floor(row["lambda_nm"] / 50),
            exposure.path,
            2.3548 * column["sigma"],
        )
        for exposure in successful_exposures(folder)
        for row in exposure.spectrum(table_rows(folder, "dispersers"))
        if row["lambda_nm"]
        and (column := exposure.lit_columns.get(row["d"]))
        and column["n_lit"] >= 2
    ]
    expected = [
        {
            "disperser": disperser,
            "bin_nm": bin_nm,
            "n": len(group),
            "n_files": len({path for *_, path, _ in group}),
            "median_width": statistics.median(width for *_, width in group),
        }
        for (disperser, bin_nm), group in group_by(
            measurements, lambda row: row[:2]
        ).items()
    ]
    assert_same_rows(extraction.disperser_focus(spark, folder), expected)


def test_forward_model_matches_aperture_sum_on_high_snr_samples(spark, sample_folder):
    model_samples = {
        (row["path"], row["d"]): row
        for row in collect_dicts(extraction.forward_model_extract(spark, sample_folder))
    }
    aperture_samples = {
        (row["path"], row["d"]): row for row in all_spectra(sample_folder)
    }
    assert model_samples.keys() == aperture_samples.keys()
    ratios = [
        (model_samples[key]["flux"] or 0) / row["flux"]
        for key, row in aperture_samples.items()
        if row["flux_err"] and row["flux"] > 20 * row["flux_err"]
    ]
    assert 0.99 < statistics.median(ratios) < 1.06
    assert sum(0.85 < ratio < 1.25 for ratio in ratios) > 0.95 * len(ratios)
