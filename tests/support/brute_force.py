"""Pure-Python, per-pixel reference extraction that shares no code with the library."""

import math
import re
import statistics
import struct
from dataclasses import dataclass, field
from functools import cache, cached_property

import pyarrow.parquet as pq

from tests.support.compare import run_named_query

PIXEL_FORMATS = {8: "B", 16: "h", 32: "i", 64: "q", -32: "f", -64: "d"}
SUFFIXES = {
    "ok": "",
    "value_error": "_ValueError_BAD",
    "remote_error": "_RemoteServiceError_BAD",
    "index_error": "_IndexError_BAD",
}


@cache
def table_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def round_half_up(value: float) -> int:
    return math.floor(value + 0.5)


def is_positive(value: float | None) -> bool:
    return value is not None and 0 < value < math.inf


def parse_card(text: str) -> dict:
    value_field = text[10:].lstrip()
    if value_field.startswith("'"):
        value = (
            value_field[1:]
            .replace("''", "\0")
            .split("'")[0]
            .replace("\0", "'")
            .rstrip()
        )
        return {"kind": "string", "value": value, "number": None}
    value = value_field.split("/")[0].strip()
    if re.fullmatch(r"[-+.0-9]+([DE][-+0-9]+)?", value):
        return {
            "kind": "number",
            "value": value,
            "number": float(value.replace("D", "E")),
        }
    kind = {"": "undefined", "T": "logical", "F": "logical"}.get(value, "other")
    return {"kind": kind, "value": value or None, "number": None}


@dataclass
class Hdu:
    cards: list[dict]
    primary_cards: list[dict]
    data: bytes = b""

    def own(self, keyword: str, field_name: str = "number"):
        return next(
            (card[field_name] for card in self.cards if card["keyword"] == keyword),
            None,
        )

    def setting(self, keyword: str, kind: str = "number"):
        for card in self.cards + self.primary_cards:
            if card["keyword"] == keyword:
                if card["kind"] != kind:
                    return None
                return card["number"] if kind == "number" else card["value"] or None
        return None

    @cached_property
    def size(self) -> tuple[int, int]:
        return int(self.own("NAXIS1")), int(self.own("NAXIS2"))

    @property
    def is_image(self) -> bool:
        return (
            self.own("XTENSION", "value") in (None, "IMAGE")
            and self.own("NAXIS") == 2
            and min(self.size) > 0
        )

    @cached_property
    def pixels(self) -> dict[tuple[int, int], float]:
        """ADU values of the finite, non-BLANK pixels, keyed by (x, y)."""
        width, height = self.size
        raw_values = struct.unpack_from(
            f">{width * height}{PIXEL_FORMATS[self.own('BITPIX')]}", self.data
        )
        bzero = self.own("BZERO") or 0.0
        bscale = self.own("BSCALE") or 1.0
        blank = self.own("BLANK") if self.own("BITPIX") > 0 else None
        return {
            (index % width, index // width): bzero + bscale * value
            for index, value in enumerate(raw_values)
            if math.isfinite(value) and value != blank
        }


def parse_file(content: bytes) -> tuple[str, list[Hdu]]:
    """Return a FITS file's validation status and its HDUs (empty if any HDU is malformed)."""
    if not content.startswith(b"SIMPLE  "):
        return "not_fits", []
    hdus = []
    while content:
        raw_cards = (
            content[offset : offset + 80].decode("latin-1")
            for offset in range(0, len(content), 80)
        )
        cards = []
        for card_no, text in enumerate(raw_cards):
            keyword = text[:8].rstrip()
            if keyword == "END":
                break
            if text[8:10] == "= " and keyword not in ("COMMENT", "HISTORY", ""):
                cards.append(
                    {"card_no": card_no, "keyword": keyword, **parse_card(text)}
                )
        else:
            return "bad_header", []
        hdu = Hdu(cards, hdus[0].cards if hdus else [])
        axes = [hdu.own(f"NAXIS{n + 1}") for n in range(int(hdu.own("NAXIS") or 0))]
        if hdu.own("BITPIX") not in PIXEL_FORMATS or None in [hdu.own("NAXIS"), *axes]:
            return "bad_header", []
        n_bytes = int(
            abs(hdu.own("BITPIX"))
            / 8
            * (math.prod(axes or [0]) + (hdu.own("PCOUNT") or 0))
        )
        content = content[2880 * (card_no // 36 + 1) :]
        if len(content) < n_bytes:
            return "truncated", []
        hdu.data, content = (
            content[:n_bytes],
            content[2880 * math.ceil(n_bytes / 2880) :],
        )
        hdus.append(hdu)
    return ("valid" if any(hdu.is_image for hdu in hdus) else "no_image"), hdus


@dataclass(frozen=True)
class Camera:
    """Camera configuration: image table name, extraction window sizes and header keywords."""

    images: str = "images"
    box: int = 4
    sky: tuple[int, int] = (4, 7)
    trace: int = 3
    aperture: int = 2
    distances: range = range(24, 80)
    pixel_mm: float | None = None
    keywords: tuple[str, ...] = ("EXPTIME", "GAIN", "AIRMASS", "DISPERSR")


WIDE_CAMERA = Camera(
    images="wide_images",
    box=12,
    sky=(14, 22),
    trace=10,
    aperture=7,
    distances=range(200, 800),
    pixel_mm=0.024,
    keywords=("EXPOSURE", "EGAIN", "SECZ", "GRATING"),
)


def centered_range(centre: int, half_width: int) -> range:
    return range(centre - half_width, centre + half_width + 1)


@dataclass
class Exposure:
    """An image file with its triage decision and the measurements derived from its pixels."""

    path: str
    night: str | None
    content: bytes = field(repr=False)
    decision: str
    logged_target: str | None
    target: str | None
    xpos: int | None
    ypos: int | None
    camera: Camera = Camera()

    def __post_init__(self):
        self.verdict, self.hdus = parse_file(self.content)
        self.frame = next((hdu for hdu in self.hdus if hdu.is_image), None)

    def column(self, x: int, rows) -> dict[int, float]:
        return {y: self.frame.pixels[x, y] for y in rows if (x, y) in self.frame.pixels}

    def centroid_at(self, x0: int, y0: int) -> dict | None:
        box_pixels = [
            (x, y, adu)
            for x in centered_range(x0, self.camera.box)
            for y, adu in self.column(x, centered_range(y0, self.camera.box)).items()
        ]
        background = (
            statistics.median(adu for _, _, adu in box_pixels) if box_pixels else 0
        )
        signal_pixels = [
            (x, y, adu - background) for x, y, adu in box_pixels if adu > background
        ]
        if not signal_pixels:
            return None
        weight = sum(w for _, _, w in signal_pixels)
        cx, cy = (
            sum(pixel[axis] * pixel[2] for pixel in signal_pixels) / weight
            for axis in (0, 1)
        )
        return {
            "cx": cx,
            "cy": cy,
            "background": background,
            "weight": weight,
            "n_pixels": len(box_pixels),
        }

    @cached_property
    def centroid(self) -> dict | None:
        return self.centroid_at(self.xpos, self.ypos)

    @property
    def points_at_frame(self) -> bool:
        width, height = self.frame.size
        return 0 <= self.xpos < width and 0 <= self.ypos < height

    @cached_property
    def status(self) -> str:
        if self.decision != "attempted":
            return self.decision
        if self.verdict != "valid":
            return "value_error"
        if self.target is None:
            return "remote_error"
        if not self.points_at_frame:
            return "index_error"
        return "ok" if self.centroid else "value_error"

    def sky_pixels(self, x: int) -> list[float]:
        star_y, (inner, outer) = round_half_up(self.centroid["cy"]), self.camera.sky
        sky_rows = [
            y for y in centered_range(star_y, outer) if abs(y - star_y) >= inner
        ]
        return list(self.column(x, sky_rows).values())

    def sky(self, x: int) -> float | None:
        return statistics.median(self.sky_pixels(x)) if self.sky_pixels(x) else None

    @cached_property
    def streak_x(self) -> dict[int, int]:
        star_x = round_half_up(self.centroid["cx"])
        return {
            d: star_x + d
            for d in self.camera.distances
            if star_x + d < self.frame.size[0]
        }

    @cached_property
    def lit_columns(self) -> dict[int, dict]:
        star_y = round_half_up(self.centroid["cy"])
        profiles = {}
        for d, x in self.streak_x.items():
            sky = self.sky(x)
            band = (
                self.column(x, centered_range(star_y, self.camera.trace))
                if sky is not None
                else {}
            )
            if weights := {y: adu - sky for y, adu in band.items() if adu > sky}:
                total = sum(weights.values())
                centre = sum(y * w for y, w in weights.items()) / total
                sigma = math.sqrt(
                    sum(w * (y - centre) ** 2 for y, w in weights.items()) / total
                )
                profiles[d] = {"centre": centre, "sigma": sigma, "n_lit": len(weights)}
        return profiles

    @cached_property
    def trace(self) -> tuple[float, float]:
        """Slope and intercept of the linear fit to the spectral trace."""
        if len(self.lit_columns) < 2:
            return 0.0, self.centroid["cy"]
        centres = [profile["centre"] for profile in self.lit_columns.values()]
        return statistics.linear_regression(list(self.lit_columns), centres)

    def aperture_rows(self, d: int) -> range:
        return centered_range(
            round_half_up(self.trace[1] + self.trace[0] * d), self.camera.aperture
        )

    @cached_property
    def samples(self) -> list[dict]:
        if self.status != "ok":
            return []
        (exptime, gain), samples = map(self.frame.setting, self.camera.keywords[:2]), []
        for d, x in self.streak_x.items():
            adus, sky = list(self.column(x, self.aperture_rows(d)).values()), self.sky(
                x
            )
            flux = flux_err = None
            if adus and sky is not None and is_positive(exptime):
                flux = sum(adu - sky for adu in adus) / exptime
                if sum(adus) >= 0 and is_positive(gain):
                    flux_err = math.sqrt(sum(adus) / gain) / exptime
            samples.append(
                {
                    "path": self.path,
                    "d": d,
                    "x": x,
                    "n_pixels": len(adus),
                    "flux": flux,
                    "flux_err": flux_err,
                }
            )
        return samples

    def spectrum(self, dispersers: list[dict]) -> list[dict]:
        if not self.samples:
            return []
        name = self.frame.setting(self.camera.keywords[3], "string")
        cx = self.centroid["cx"]
        grating = next((row for row in dispersers if row["disperser"] == name), {})
        lines_per_mm, distance_mm, pixel_mm = (
            grating.get(key) for key in ("lines_per_mm", "distance_mm", "pixel_mm")
        )
        pixel_mm = self.camera.pixel_mm or pixel_mm

        def compute_wavelength(x):
            if all(map(is_positive, (lines_per_mm, distance_mm, pixel_mm))):
                return (
                    1e6
                    * math.sin(math.atan((x - cx) * pixel_mm / distance_mm))
                    / lines_per_mm
                )
            return None

        metadata = {
            "night": self.night,
            "target": self.target,
            "disperser": name,
            "cx": cx,
        }
        metadata["airmass"] = self.frame.setting(self.camera.keywords[2])
        return [
            {**sample, **metadata, "lambda_nm": compute_wavelength(sample["x"])}
            for sample in self.samples
        ]

    @property
    def diagnostics(self) -> dict:
        slope, intercept = self.trace
        residuals = [
            profile["centre"] - intercept - slope * d
            for d, profile in self.lit_columns.items()
        ]
        columns = self.streak_x.items()
        apertures = [self.column(x, self.aperture_rows(d)).values() for d, x in columns]
        sky_levels = [
            sky for x in self.streak_x.values() if (sky := self.sky(x)) is not None
        ]
        saturation_level = self.frame.setting("SATURATE")
        saturated = (
            max(adus, default=-math.inf) >= saturation_level for adus in apertures
        )
        return {
            **self.outcome,
            **self.centroid,
            "miss": math.hypot(
                self.centroid["cx"] - self.xpos, self.centroid["cy"] - self.ypos
            ),
            "intercept": intercept,
            "slope": slope,
            "n_columns": len(residuals),
            "trace_rms": (
                math.hypot(*residuals) / math.sqrt(len(residuals))
                if len(residuals) > 2
                else None
            ),
            "n_no_flux": sum(sample["flux"] is None for sample in self.samples),
            "n_cut": sum(len(adus) < 5 for adus in apertures),
            "n_saturated": None if saturation_level is None else sum(saturated),
            "mean_sky": statistics.mean(sky_levels) if sky_levels else None,
        }

    @property
    def outcome(self) -> dict:
        fluxes = [
            sample["flux"] for sample in self.samples if sample["flux"] is not None
        ]
        return {
            "path": self.path,
            "night": self.night,
            "target": self.target,
            "status": self.status,
            "label": (
                self.path + SUFFIXES[self.status] if self.status in SUFFIXES else None
            ),
            "n_samples": len(self.samples),
            "flux_sum": sum(fluxes) if fluxes else None,
        }


def load_exposures(
    folder: str, paths, entries: list[dict], camera: Camera = Camera()
) -> list[Exposure]:
    """Load the given paths from the images table and match each to its logbook entry."""
    content_by_path = {
        row["path"]: row["content"] for row in table_rows(folder, camera.images)
    }
    target_names = sorted(
        (row["target"] for row in table_rows(folder, "targets")), reverse=True
    )
    catalogue = {name.strip(" ").upper(): name for name in target_names}
    entries_by_tag = {entry["tag"]: entry for entry in entries}
    exposures = []
    for path in paths:
        *folders, tag = path.split("/")
        entry = entries_by_tag.get(tag, {})
        pointing = [entry.get(key) for key in ("target", "xpos", "ypos")]
        if not entry:
            decision = "not_in_logbook"
        elif entry["skip"]:
            decision = "flagged"
        else:
            decision = "incomplete" if None in pointing else "attempted"
        logged_target, xpos, ypos = pointing
        target = catalogue.get((logged_target or "").upper())
        night = folders[-1] if folders else None
        exposures.append(
            Exposure(
                path,
                night,
                content_by_path[path],
                decision,
                logged_target,
                target,
                xpos,
                ypos,
                camera,
            )
        )
    return exposures


@cache
def listed_exposures(folder: str) -> list[Exposure]:
    paths = [row["path"] for row in run_named_query(folder, "listed_files")]
    return load_exposures(folder, paths, run_named_query(folder, "logbook_entries"))


def successful_exposures(folder: str) -> list[Exposure]:
    return [
        exposure for exposure in listed_exposures(folder) if exposure.status == "ok"
    ]


def valid_exposures(folder: str) -> list[Exposure]:
    return [
        exposure for exposure in listed_exposures(folder) if exposure.verdict == "valid"
    ]


def all_spectra(folder: str) -> list[dict]:
    dispersers = table_rows(folder, "dispersers")
    return [
        row
        for exposure in successful_exposures(folder)
        for row in exposure.spectrum(dispersers)
    ]


def count_outcomes(exposures: list[Exposure]) -> dict:
    statuses = [exposure.status for exposure in exposures]
    n_attempted = sum(status in SUFFIXES for status in statuses)
    return {
        "found": len(statuses),
        "attempted": n_attempted,
        "skipped": len(statuses) - n_attempted,
        "ok": statuses.count("ok"),
        **{
            f"{kind}_errors": statuses.count(f"{kind}_error")
            for kind in ("index", "value", "remote")
        },
        "attempted_ratio": n_attempted / len(statuses) if statuses else None,
        "ok_ratio": statuses.count("ok") / n_attempted if n_attempted else None,
        "n_samples": sum(len(exposure.samples) for exposure in exposures),
    }


def group_by(items, key) -> dict:
    groups = {}
    for item in items:
        groups.setdefault(key(item), []).append(item)
    return groups


def nightly_counts(folder: str) -> list[dict]:
    """Return outcome counts per night, followed by a grand total row."""
    exposures = listed_exposures(folder)
    exposures_by_night = group_by(exposures, lambda exposure: exposure.night) | {
        None: exposures
    }
    return [
        {"is_total": night is None, "night": night, **count_outcomes(group)}
        for night, group in exposures_by_night.items()
    ]
