"""Tests for header and frame queries against pure-Python results on sample and edge-case tables."""

import bisect
import math
import statistics
from collections import Counter

from starstreak.operators.frames import PERMILLES
from starstreak.queries import archive, logbook
from tests.support.brute_force import (
    group_by,
    listed_exposures,
    table_rows,
    valid_exposures,
)
from tests.support.compare import (
    assert_same_rows,
    collect_dicts,
    run_named_query,
    collect_tuples,
)


def all_hdus(folder):
    for exposure in listed_exposures(folder):
        for index, hdu in enumerate(exposure.hdus):
            yield {"path": exposure.path, "hdu": index}, hdu


def test_validation_and_quarantine(spark, folder, tmp_path):
    expected = []
    for exposure in listed_exposures(folder):
        layout = (
            (
                len(exposure.hdus),
                exposure.hdus.index(exposure.frame),
                *exposure.frame.size,
            )
            if exposure.frame
            else [None] * 4
        )
        columns = ("path", "verdict", "n_hdus", "frame_hdu", "width", "height")
        expected.append(
            dict(zip(columns, (exposure.path, exposure.verdict, *layout), strict=True))
        )
    assert_same_rows(archive.fits_validation(spark, folder, str(tmp_path)), expected)
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "path", "verdict"
    )
    assert_same_rows(
        quarantine_df, [row for row in expected if row["verdict"] != "valid"]
    )


def test_fits_cards(spark, folder):
    expected = [key | card for key, hdu in all_hdus(folder) for card in hdu.cards]
    assert_same_rows(archive.fits_cards(spark, folder), expected)


def test_fits_headers(spark, folder):
    size_keywords = {"bitpix": "BITPIX", "width": "NAXIS1", "height": "NAXIS2"}
    numeric_columns = ("exptime", "airmass", "gain", "saturate", "ra_deg", "dec_deg")
    expected = [
        {
            **key,
            "kind": hdu.own("XTENSION", "value") or "PRIMARY",
            **{name: hdu.own(keyword) for name, keyword in size_keywords.items()},
            **{
                name: hdu.setting(name.removesuffix("_deg").upper())
                for name in numeric_columns
            },
            "disperser": hdu.setting("DISPERSR", "string"),
            "object_name": hdu.setting("OBJECT", "string"),
            "n_cards": len(hdu.cards),
        }
        for key, hdu in all_hdus(folder)
    ]
    assert_same_rows(archive.fits_headers(spark, folder), expected)


def test_reports_header_logbook_mismatches(spark, folder):
    def values_differ(header_value, logbook_value):
        if header_value is None or logbook_value is None:
            return None
        if isinstance(header_value, float):
            return abs(header_value - logbook_value) > 0.125
        return header_value.strip(" ").upper() != logbook_value.upper()

    entries = {
        entry["tag"]: entry for entry in run_named_query(folder, "logbook_entries")
    }
    expected = []
    for exposure in valid_exposures(folder):
        entry, setting = (
            entries.get(exposure.path.split("/")[1], {}),
            exposure.frame.setting,
        )
        differences = {
            "target_differs": values_differ(
                setting("OBJECT", "string"), entry.get("target")
            ),
            "disperser_differs": values_differ(
                setting("DISPERSR", "string"), entry.get("disperser")
            ),
            "airmass_differs": values_differ(setting("AIRMASS"), entry.get("airmass")),
        }
        if any(differences.values()):
            expected.append({"path": exposure.path, **differences})
    assert_same_rows(logbook.header_logbook_check(spark, folder), expected)


def test_pixel_row_statistics(spark, folder):
    expected = []
    for key, hdu in all_hdus(folder):
        width, height = hdu.size if hdu.is_image else (0, 0)
        for y in range(height):
            row = {x: hdu.pixels[x, y] for x in range(width) if (x, y) in hdu.pixels}
            stats = {
                "adu_min": min(row.values(), default=None),
                "adu_max": max(row.values(), default=None),
                "adu_sum": sum(row.values()) if row else None,
                "x_moment": sum(x * adu for x, adu in row.items()) if row else None,
            }
            expected.append(
                {**key, "y": y, "n_pixels": width, "n_defined": len(row), **stats}
            )
    assert_same_rows(archive.fits_pixels(spark, folder), expected)


def haversine_arcsec(ra1, dec1, ra2, dec2):
    ra1, dec1, ra2, dec2 = map(math.radians, (ra1, dec1, ra2, dec2))
    haversine = (
        math.sin((dec2 - dec1) / 2) ** 2
        + math.cos(dec1) * math.cos(dec2) * math.sin((ra2 - ra1) / 2) ** 2
    )
    return 3600 * math.degrees(2 * math.asin(math.sqrt(haversine)))


def test_target_crossmatch(spark, folder):
    stars = [
        (star["target"], star["ra_deg"], star["dec_deg"])
        for star in table_rows(folder, "targets")
        if None not in (star["ra_deg"], star["dec_deg"])
    ]
    expected = []
    for exposure in valid_exposures(folder):
        position = exposure.frame.setting("RA"), exposure.frame.setting("DEC")
        if None not in position:
            distances = [
                (haversine_arcsec(*position, ra, dec), name) for name, ra, dec in stars
            ]
            candidates = [candidate for candidate in distances if candidate[0] <= 60]
            separation, target = min(candidates, default=(None, None))
            expected.append(
                {
                    "path": exposure.path,
                    "target": target,
                    "separation_arcsec": separation,
                    "n_candidates": len(candidates),
                }
            )
    assert_same_rows(archive.target_crossmatch(spark, folder), expected)


def test_frame_quality(spark, folder):
    expected = []
    for exposure in valid_exposures(folder):
        adus, saturate = list(exposure.frame.pixels.values()), exposure.frame.setting(
            "SATURATE"
        )
        median = statistics.median(adus) if adus else None
        expected.append(
            {
                "path": exposure.path,
                "night": exposure.night,
                "n_pixels": math.prod(exposure.frame.size),
                "n_undefined": math.prod(exposure.frame.size) - len(adus),
                "n_saturated": (
                    None if saturate is None else sum(adu >= saturate for adu in adus)
                ),
                "adu_min": min(adus, default=None),
                "adu_max": max(adus, default=None),
                "adu_mean": statistics.fmean(adus) if adus else None,
                "adu_median": median,
                "adu_mad": (
                    statistics.median(abs(adu - median) for adu in adus)
                    if adus
                    else None
                ),
            }
        )
    assert_same_rows(archive.frame_quality(spark, folder), expected)


def population_stddev(values):
    mean = statistics.fmean(values)
    return math.sqrt(statistics.fmean([(value - mean) ** 2 for value in values]))


def test_sigma_clipped_sky_level(spark, folder):
    expected = []
    for exposure in valid_exposures(folder):
        adus, n_iterations = list(exposure.frame.pixels.values()), 0
        while adus and n_iterations < 10:
            median, threshold = statistics.median(adus), 3 * population_stddev(adus)
            inliers = [adu for adu in adus if abs(adu - median) <= threshold]
            if len(inliers) == len(adus):
                break
            adus, n_iterations = inliers, n_iterations + 1
        if adus:
            stats = {
                "sky": statistics.fmean(adus),
                "noise": population_stddev(adus),
                "n_kept": len(adus),
            }
            expected.append({"path": exposure.path, **stats, "rounds": n_iterations})
    assert_same_rows(archive.clipped_sky_level(spark, folder), expected)


def test_approx_quantiles_are_pixel_values_within_rank_tolerance(spark, folder):
    adus_by_night = {
        night: sorted(
            adu for exposure in exposures for adu in exposure.frame.pixels.values()
        )
        for night, exposures in group_by(
            valid_exposures(folder), lambda exposure: exposure.night
        ).items()
    }
    rows = collect_dicts(archive.approx_pixel_quantiles(spark, folder))
    expected_keys = [
        (night, permille)
        for night in adus_by_night
        if adus_by_night[night]
        for permille in PERMILLES
    ]
    assert sorted((row["night"], row["permille"]) for row in rows) == sorted(
        expected_keys
    )
    for row in rows:
        adus = adus_by_night[row["night"]]
        quantile = row["permille"] / 1000
        lower_rank = bisect.bisect_left(adus, row["adu"])
        upper_rank = bisect.bisect_right(adus, row["adu"])
        assert row["n_pixels"] == len(adus)
        assert lower_rank < upper_rank
        assert lower_rank <= (quantile + 0.0005) * len(adus) and upper_rank >= (
            quantile - 0.0005
        ) * len(adus)


def find_spikes(frame):
    """Return the tested pixel positions and each spike's excess over its brightest neighbour."""
    tested, spikes, pixels = [], {}, frame.pixels
    for (x, y), adu in pixels.items():
        neighbours = [
            pixels.get((x + dx, y + dy))
            for dx in (-1, 0, 1)
            for dy in (-1, 0, 1)
            if dx or dy
        ]
        if None not in neighbours:
            tested.append((x, y))
            if adu - max(neighbours) > 100 and adu > 3 * max(neighbours):
                spikes[x, y] = adu - max(neighbours)
    return tested, spikes


def test_hot_pixels_and_cosmic_rays(spark, folder, tmp_path):
    n_tested, hits = Counter(), []
    for exposure in valid_exposures(folder):
        tested, spikes = find_spikes(exposure.frame)
        n_tested.update(tested)
        for (x, y), excess in spikes.items():
            affected_offsets = [
                row["d"]
                for row in exposure.samples
                if row["x"] == x and y in exposure.aperture_rows(row["d"])
            ]
            hit = {
                "path": exposure.path,
                "x": x,
                "y": y,
                "adu": exposure.frame.pixels[x, y],
                "excess": excess,
            }
            hits.append(
                {**hit, "spoiled_d": affected_offsets[0] if affected_offsets else None}
            )
    hot_pixels = {
        (x, y): {
            "x": x,
            "y": y,
            "n_tested": n_tested[x, y],
            "n_spikes": len(spikes),
            "mean_excess": statistics.fmean(spike["excess"] for spike in spikes),
        }
        for (x, y), spikes in group_by(hits, lambda hit: (hit["x"], hit["y"])).items()
        if n_tested[x, y] >= 10 and len(spikes) > n_tested[x, y] / 2
    }
    assert_same_rows(
        archive.hot_pixel_map(spark, folder, str(tmp_path)), hot_pixels.values()
    )
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "hot_pixels")), "x", "y"
    ) == sorted(hot_pixels)
    cosmic_rays = [hit for hit in hits if (hit["x"], hit["y"]) not in hot_pixels]
    assert_same_rows(archive.cosmic_ray_hits(spark, folder), cosmic_rays)
