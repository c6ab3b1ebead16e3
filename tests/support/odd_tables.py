"""A small synthetic observatory dataset in which nearly every row is an edge case."""

import math
from datetime import timedelta
from pathlib import Path

import numpy as np

from starstreak import schemas
from tests.support import builders as build

NIGHTS = ("007", "night two")


def edge_case_frames() -> dict[str, bytes]:
    """Build extraction edge cases, keyed by file name, each with a star at (9, 10)."""
    rng = np.random.default_rng(5)
    with_nans = rng.poisson(build.make_scene()).astype(float)
    with_nans[rng.random(with_nans.shape) < 0.3] = np.nan
    with_nans[:, 40] = with_nans[8:13, 41] = with_nans[:7, 42] = with_nans[14:, 42] = (
        np.nan
    )
    steep_trace = np.zeros((400, 96))
    steep_trace[10, 9], steep_trace[7, 33], steep_trace[13, 34] = 100, 5, 5
    steep_trace[18:] = rng.poisson(20, (382, 96))
    low_signal = np.zeros((21, 96))
    low_signal[10, 9] = low_signal[11, 9] = low_signal[9, 50] = 7
    return {
        "holed.fits": build.exposure(with_nans),
        "steep.fits": build.exposure(steep_trace),
        "dark.fits": build.exposure(low_signal),
        "low.fits": build.exposure(with_nans[:12]),
        "narrow.fits": build.exposure(with_nans[:, :38]),
        "no_room.fits": build.exposure(with_nans[:, :20]),
        "negative.fits": build.exposure(with_nans - 400),
        "untimed.fits": build.exposure(with_nans, EXPTIME=0, AIRMASS="unknown"),
        "no_gain.fits": build.exposure(with_nans, GAIN=None, DISPERSR="unlisted"),
    }


def _ordinary_frames() -> dict[str, bytes]:
    """Build noisy frames with a shared hot pixel, a cosmic ray each and varying star positions."""
    rng, files = np.random.default_rng(6), {}
    for index in range(16):
        airmass = 1 + index / 16
        scene = build.make_scene(
            900 / airmass, (6 + index % 8, 10), tilt=(index % 3 - 1) / 100
        )
        pixels = rng.poisson(scene)
        pixels[2, 20], pixels[4 + index, 60] = 900, 4000
        cards = {
            "OBJECT": ("vega ", "Deneb", None)[index % 3],
            "RA": 10 + index / 500,
            "DEC": 20,
        }
        cards |= {"AIRMASS": airmass, "DISPERSR": f"G{1 + index % 3}", "SATURATE": 3000}
        files[f"{index}.fits"] = build.exposure(
            pixels, bitpix=(16, 32, -32)[index % 3], **cards
        )
    return files


def _images() -> list[dict]:
    unusable_files = {
        "text.fits": b"transfer stopped",
        "cut.fits": build.exposure()[:5000],
        "header_only.fits": build.empty_primary(),
        "flat_ValueError_BAD.fits": build.exposure(np.full((21, 96), 3)),
        "void.fits": build.exposure(np.full((21, 96), np.nan)),
        "empty.fits": b"",
        ".hidden.fits": build.exposure(),
    }
    files = _ordinary_frames() | edge_case_frames() | unusable_files
    files_by_path = {
        f"{NIGHTS[index % 2]}/{name}": files[name] for index, name in enumerate(files)
    }
    return build.image_rows(
        files_by_path | {"cloudy/0.fits": b"another file of the same name"}
    )


def _logbook() -> list[dict]:
    edge_cases = [
        build.logbook_line("1.fits", target=" alpha lyr"),
        build.logbook_line("2.fits ", xpos="-2", ypos="0"),
        build.logbook_line("3.fits", skip="Y"),
        build.logbook_line("4.fits", xpos="9.5"),
        build.logbook_line("5.fits", target="Nobody"),
        build.logbook_line("6.fits", target="VEGA", xpos="98"),
        build.logbook_line(None),
    ]
    tags = [row["path"].split("/")[1] for row in _images() if "/7." not in row["path"]]
    lines = edge_cases + [
        build.logbook_line(tag, disperser="g1", airmass="1.5") for tag in tags
    ]
    return [{"line_no": 10 * index, **cells} for index, cells in enumerate(lines)]


def _sheets() -> list[dict]:
    csv_texts = [
        '\N{BOM}File,Object, X, Y\r\n3.fits,Vega,"9",10\r\n\r\n7.fits,Vega,12,10\r\n"open,1,2,3',
        "skip,tag,target,xpos,ypos\nyes,8.fits,Vega,9,10\n,3.fits,Vega,9,11\n, ,Vega,1,1\nshort",
    ]
    return [
        {"revision_id": revision_id, "received_at": build.NOON, "csv_text": text}
        for revision_id, text in enumerate(csv_texts)
    ]


def _saved_spectra() -> list[dict]:
    rng, rows = np.random.default_rng(7), []
    for index in range(36):
        nm = np.linspace(350, 1060, 56) + rng.uniform(0, 9)
        airmass = 1 + rng.random()
        optical_depth = 0.1 * (nm / 550) ** -4 + 0.3 * np.exp(
            -(((nm - 764.5) / 20) ** 2)
        )
        flux = 400 * np.exp(-airmass * optical_depth) * (nm / 600) ** (index % 3 == 0)
        flux *= rng.normal(0.3 if index == 5 else 1, 0.01, 56)
        metadata = {
            "target": ("Deneb", "Vega", "Vega")[index % 3] if index else None,
            "disperser": ("G1", "G2", "G1", "G3", None)[index % 5],
            "airmass": airmass if index != 1 else math.nan,
            "observed_at": build.NOON + timedelta(minutes=index),
        }
        samples = build.spectrum(
            f"{NIGHTS[index % 2]}/old {index}.fits", nm, flux, **metadata
        )
        for column in ("lambda_nm", "flux", "flux", "flux_err"):
            samples[rng.integers(56)][column] = rng.choice(
                [None, math.nan, math.inf, 0, -1]
            )
        rows += samples[: 4 if index == 2 else 56] * (2 if index % 7 == 0 else 1)
    return rows


def _calibration() -> list[dict]:
    points = [
        (400, 800),
        (400, 800),
        (400, 820),
        (500, None),
        (600, 790),
        (990, 810),
        (1000, 0),
    ]
    return [
        {"target": "Vega", "lambda_nm": nm, "ref_flux": flux} for nm, flux in points
    ]


def _calibration_files() -> list[dict]:
    columns = {
        "FLUX": ("E", np.array([1, 2, np.nan], ">f4")),
        "WAVELENGTH": ("D", np.array([5000, 5000, 6000], ">f8")),
    }
    curve = build.binary_table(columns, TUNIT2="Angstrom")
    files = {
        f"v{n}.fits": build.empty_primary(TARGET="Deneb", VERSION=n) + curve
        for n in (2, 10)
    }
    files["cut.fits"] = (build.empty_primary(TARGET="Vega", VERSION=1) + curve)[
        : 2 * 2880 + 7
    ]
    return build.image_rows(files)


def write_edge_case_tables(folder: Path) -> str:
    """Write all edge-case tables to a folder as Parquet and return its path."""
    band = {"half_width_nm": 35.0, "side_width_nm": 45.0, "origin": "telluric"}
    lines = [
        band | {"line": "O2_A", "lambda_nm": 764.5},
        band | {"line": "far", "lambda_nm": 2e3},
    ]
    gratings = [
        build.GRATING,
        build.GRATING | {"disperser": "G2", "lines_per_mm": 340.0, "throughput": None},
        build.GRATING | {"disperser": "G3", "distance_mm": 0.0},
    ]
    stars = [build.STAR, {"target": "vega", "aliases": []}, {"target": "Deneb"}]
    tables = {
        "images": (schemas.IMAGES, _images()),
        "logbook": (schemas.LOGBOOK_LINES, _logbook()),
        "logbook_revisions": (schemas.LOGBOOK_REVISIONS, _sheets()),
        "saved_spectra": (schemas.SAVED_SPECTRA, _saved_spectra()),
        "targets": (schemas.TARGETS, stars),
        "calibration": (schemas.CALIBRATION, _calibration()),
        "calibration_files": (schemas.CALIBRATION_FILES, _calibration_files()),
        "dispersers": (schemas.DISPERSERS, gratings),
        "spectral_lines": (schemas.SPECTRAL_LINES, lines),
    }
    for name, (schema, rows) in tables.items():
        build.write_table(folder / f"{name}.parquet", schema, rows)
    return str(folder)
