"""Test spectrum extraction on synthetic frames with known ground truth."""

import numpy as np
import pytest

from starstreak import schemas
from starstreak.models.forward import extract_by_model
from starstreak.operators.catalogue import crossmatch
from starstreak.operators.defects import find_cosmic_rays, hot_pixels
from starstreak.operators.extraction import (
    extract_exposures,
    explode_spectra,
    sum_apertures,
    locate_and_trace_stars,
)
from starstreak.operators.frames import (
    measure_sigma_clipped_sky,
    measure_frame_quality,
    compute_pixel_quantiles,
)
from starstreak.operators.optimal import extract_optimally
from starstreak.operators.scouting import build_streak_patch_reader
from starstreak.operators.stars import locate_stars, refine_centroids
from starstreak.settings import ExtractionSettings
from starstreak.sources.fits_decoding import get_first_image, read_hdus
from tests.support import builders as build
from tests.support.brute_force import Exposure
from tests.support.compare import assert_same_rows, collect_dicts, collect_tuples
from tests.support.odd_tables import edge_case_frames

EDGE_CASE_FILES = {f"n/{name}": content for name, content in edge_case_frames().items()}
WAVELENGTHS = 1e6 * np.sin(np.arctan(np.arange(24, 80) * 0.24 / 55)) / 300


@pytest.fixture
def dispersers(spark):
    return build.table(spark, schemas.DISPERSERS, [build.GRATING])


def collect_fluxes(samples_df, column="flux"):
    return np.array(
        [value for *_, value in collect_tuples(samples_df, "path", "d", column)],
        dtype=float,
    )


def test_first_matching_status_takes_precedence(spark):
    valid = build.exposure()
    flat = build.exposure(np.full((21, 96), 5.0))
    cases = {
        "a_ValueError_BAD": (valid, {"target": " vEGA"}, "ok"),
        "bare_header": (build.image(build.make_scene()), {}, "ok"),
        "flagged": (b"text", {"skip": "y", "xpos": None}, "flagged"),
        "incomplete": (b"text", {"target": None}, "incomplete"),
        "broken": (valid[:3000], {"target": "Nobody"}, "value_error"),
        "unknown": (valid, {"target": "Alpha Lyr", "xpos": "500"}, "remote_error"),
        "beside": (flat, {"xpos": "96"}, "index_error"),
        "negative": (valid, {"ypos": "-1"}, "index_error"),
        "far_out": (
            valid,
            {"xpos": "2147483647", "ypos": "-2147483648"},
            "index_error",
        ),
        "flat": (flat, {}, "value_error"),
        "undefined": (build.exposure(np.full((21, 96), np.nan)), {}, "value_error"),
    }
    files = {f"n/{name}.fits": content for name, (content, _, _) in cases.items()}
    lines = [
        build.logbook_line(f"{name}.fits", **overrides)
        for name, (_, overrides, _) in cases.items()
    ]
    statuses = dict(
        collect_tuples(
            locate_stars(build.work_list(spark, files, lines)), "path", "status"
        )
    )
    assert statuses == {
        f"n/{name}.fits": status for name, (_, _, status) in cases.items()
    }


def test_recovers_injected_star_position_tilt_and_flux(spark, dispersers):
    counts = np.linspace(900, 300, 56)
    work_df = build.work_list(
        spark,
        {"n/a.fits": build.exposure(build.make_scene(counts, (10, 11), tilt=0.01))},
    )
    (trace,) = collect_dicts(
        locate_and_trace_stars(work_df).select("cx", "cy", "slope", "intercept")
    )
    assert trace == pytest.approx(
        {"cx": 10, "cy": 11, "slope": 0.01, "intercept": 11}, abs=0.002
    )
    spectrum_df = explode_spectra(extract_exposures(work_df, dispersers))
    np.testing.assert_allclose(collect_fluxes(spectrum_df), counts / 10, rtol=0.01)
    np.testing.assert_allclose(
        collect_fluxes(spectrum_df, "lambda_nm"), WAVELENGTHS, atol=0.01
    )


def test_edge_case_frames_match_reference_implementation(spark):
    references = [
        Exposure(path, "n", content, "attempted", "Vega", "Vega", 9, 10)
        for path, content in EDGE_CASE_FILES.items()
    ]
    expected = [sample for exposure in references for sample in exposure.samples]
    assert_same_rows(
        sum_apertures(locate_and_trace_stars(build.work_list(spark, EDGE_CASE_FILES))),
        expected,
    )


def test_horizontal_trace_reads_only_nearby_rows_of_full_frame():
    content = build.ReadTrackingBytes(
        build.exposure(build.make_scene(star=(700, 1000), size=(2048, 2048)))
    )
    reader = build_streak_patch_reader(ExtractionSettings(d_max=1000))
    assert reader.read(get_first_image(read_hdus(content)), 700, 1000)[
        "patch"
    ].shape == (1009, 23)
    assert sum(content.reads) < 400_000


def test_apertures_are_not_truncated_when_trace_is_fit_to_few_columns(spark):
    rng, files = np.random.default_rng(4), {}
    for i in range(40):
        pixels = rng.poisson(20, (500, 96)).astype(float)
        pixels[238:263] = 0
        pixels[250 + i % 7 - 3 :][: 1 + i % 2, 9] = 100
        pixels[rng.integers(246, 255, 4), 33 + rng.integers(2 + i, size=4)] = 5
        files[f"n/{i}.fits"] = build.exposure(pixels)
    lines = [build.logbook_line(path[2:], ypos="250") for path in files]
    pointing = "attempted", "Vega", "Vega", 9, 250
    references = [
        Exposure(path, "n", content, *pointing) for path, content in files.items()
    ]
    expected = [sample for exposure in references for sample in exposure.samples]
    assert_same_rows(
        sum_apertures(locate_and_trace_stars(build.work_list(spark, files, lines))),
        expected,
    )


def test_custom_extraction_settings(spark, dispersers):
    wide_settings = ExtractionSettings(
        box_radius=8,
        sky_inner=9,
        sky_outer=14,
        d_min=30,
        d_max=39,
        aperture_half_width=7,
    )
    frame = build.exposure(build.make_scene(star=(12, 20), sigma=2, size=(96, 41)))
    work_df = build.work_list(
        spark, {"n/a.fits": frame}, [build.logbook_line("a.fits", xpos="12", ypos="19")]
    )
    np.testing.assert_allclose(
        collect_fluxes(
            explode_spectra(extract_exposures(work_df, dispersers, wide_settings))
        ),
        [40] * 10,
        rtol=0.01,
    )
    with pytest.raises(ValueError, match="sky bands"):
        ExtractionSettings(sky_inner=8)


def test_centroid_refinement_converges_from_offset_logbook_position(spark):
    work_df = build.work_list(
        spark, {"n/a.fits": build.exposure(build.make_scene(star=(15, 7), sigma=1.2))}
    )
    (centroid,) = collect_dicts(refine_centroids(work_df))
    assert (centroid["cx"], centroid["cy"]) == pytest.approx((15, 7), abs=0.005)
    assert (centroid["rounds"], centroid["converged"]) == (3, True)
    assert collect_tuples(
        refine_centroids(work_df, max_moves=1), "rounds", "converged"
    ) == [(1, False)]


def test_optimal_extraction_reduces_noise_and_compensates_for_undefined_pixels(spark):
    rng = np.random.default_rng(1)
    files = {
        f"n/{i}.fits": build.exposure(rng.poisson(build.make_scene(200, sky=100)))
        for i in range(30)
    }
    traces_df = locate_and_trace_stars(build.work_list(spark, files))
    assert (
        collect_fluxes(extract_optimally(traces_df)).std()
        < 0.95 * collect_fluxes(sum_apertures(traces_df)).std()
    )

    pixels = build.make_scene()
    pixels[10, 50] = np.nan
    nan_trace_df = locate_and_trace_stars(
        build.work_list(spark, {"n/a.fits": build.exposure(pixels)})
    )
    np.testing.assert_allclose(
        collect_fluxes(extract_optimally(nan_trace_df)), 40, rtol=0.01
    )


def test_forward_model_separates_orders_and_is_robust_to_defects(spark, dispersers):
    rng = np.random.default_rng(2)
    first_order = np.linspace(9000, 2000, 56)
    widths = np.gradient(WAVELENGTHS)
    second_order = (
        0.2
        * np.interp(WAVELENGTHS / 2, WAVELENGTHS, first_order / widths, left=0)
        * widths
        / 2
    )
    files = {}
    for i in range(12):
        pixels = rng.poisson(
            build.make_scene(first_order + second_order, tilt=0.012, sigma=1.4)
        ).astype(float)
        pixels[10, 60], pixels[15, 70] = np.nan, 5000
        files[f"n/{i}.fits"] = build.exposure(
            pixels.clip(max=2400), SATURATE=2400, ORDER2=0.2
        )
    model_df = extract_by_model(build.work_list(spark, files), dispersers)
    np.testing.assert_allclose(
        collect_fluxes(model_df).reshape(12, 56).mean(axis=0),
        first_order / 10,
        rtol=0.05,
    )
    np.testing.assert_allclose(
        collect_fluxes(model_df, "fwhm_px"), 2.3548 * 1.4, rtol=0.04
    )
    np.testing.assert_allclose(collect_fluxes(model_df, "star_flux"), 2000, rtol=0.05)
    assert np.median(collect_fluxes(model_df, "reduced_chi2")) == pytest.approx(
        1, abs=0.15
    )


def test_forward_model_uncertainties_match_scatter_with_second_order(spark, dispersers):
    rng = np.random.default_rng(3)
    widths = np.gradient(WAVELENGTHS)
    first_order = np.geomspace(30_000, 300, 56)
    density = np.interp(WAVELENGTHS / 2, WAVELENGTHS, first_order / widths, left=0)
    second_order = density * widths / 2
    scene = build.make_scene(first_order + second_order, tilt=0.01, sigma=1.1)
    files = {
        f"n/{i}.fits": build.exposure(rng.poisson(scene), ORDER2=1.0)
        for i in range(150)
    }
    model_df = extract_by_model(build.work_list(spark, files), dispersers)
    flux, flux_err = (
        collect_fluxes(model_df, name).reshape(150, 56) for name in ("flux", "flux_err")
    )
    pulls = (flux - first_order / 10) / flux_err
    for mask in (second_order == 0, second_order > 0):
        assert pulls[:, mask].mean() == pytest.approx(0, abs=0.06)
        assert pulls[:, mask].std() == pytest.approx(1, abs=0.06)


def test_forward_model_handles_edge_case_frames(spark, dispersers):
    work_df = build.work_list(spark, EDGE_CASE_FILES)
    model_df = extract_by_model(work_df, dispersers)
    aperture_df = sum_apertures(locate_and_trace_stars(work_df))
    assert collect_tuples(model_df, "path", "d") == collect_tuples(
        aperture_df, "path", "d"
    )


def test_constant_and_undefined_frames(spark):
    frames = {
        "a/flat.fits": np.full((7, 9), 0.1),
        "b/void.fits": np.full((2, 2), np.nan),
    }
    files_df = build.make_packed_files(
        spark,
        {path: build.image(pixels, SATURATE=0.1) for path, pixels in frames.items()},
    )
    quality_df = measure_frame_quality(files_df)
    assert collect_tuples(
        quality_df, "path", "n_undefined", "n_saturated", "adu_median", "adu_mad"
    ) == [
        ("a/flat.fits", 0, 63, 0.1, 0.0),
        ("b/void.fits", 4, 0, None, None),
    ]
    assert collect_tuples(measure_sigma_clipped_sky(files_df)) == [
        ("a/flat.fits", 0.1, 0.0, 63, 0)
    ]
    assert collect_tuples(compute_pixel_quantiles(files_df, [0, 1000])) == [
        ("a", 0, 63, 0.1),
        ("a", 1000, 63, 0.1),
    ]


def test_distinguishes_hot_pixels_from_cosmic_rays(spark):
    frames = [build.make_scene(size=(96 + i, 21)) for i in range(12)]
    for pixels in frames:
        pixels[3, 20] = pixels[0, 30] = 1000
    frames[0][2, 19] = np.nan
    frames[1][11, 60] = frames[1][17, 60] = 5000
    files = {f"n/{i}.fits": build.exposure(pixels) for i, pixels in enumerate(frames)}
    files["n/sliver.fits"] = build.image([[1, 900, 1]])
    assert collect_tuples(
        hot_pixels(build.make_packed_files(spark, files)),
        "x",
        "y",
        "n_tested",
        "n_spikes",
    ) == [(20, 3, 11, 11)]
    assert collect_tuples(
        find_cosmic_rays(build.work_list(spark, files)), "path", "x", "y", "spoiled_d"
    ) == [
        ("n/1.fits", 60, 11, 51),
        ("n/1.fits", 60, 17, None),
    ]


def test_crossmatch_handles_ra_wraparound_and_pole(spark):
    schema = "path string, target string, ra_deg double, dec_deg double"

    def make_row(name, ra, dec):
        return {"path": name, "target": name, "ra_deg": ra, "dec_deg": dec}

    stars = [
        make_row("seam b", 359.999, 0.0),
        make_row("seam a", 359.999, 0.0),
        make_row("pole", 0.0, 89.995),
        make_row("lost", np.nan, 0.0),
    ]
    frames = [
        make_row("1", 0.001, 0.0),
        make_row("2", 180.0, 89.995),
        make_row("3", 0.0157, 0.0),
        make_row("4", None, 0.0),
    ]
    matches_df = crossmatch(
        build.table(spark, schema, frames), build.table(spark, schema, stars)
    )
    assert collect_tuples(matches_df) == [
        ("1", "seam a", pytest.approx(7.2), 2),
        ("2", "pole", pytest.approx(36), 1),
        ("3", None, None, 0),
    ]
