"""Pure-Python reference implementation for parsing calibration files and building curves."""

import math
import statistics
import struct

from tests.support.brute_force import group_by, parse_file, table_rows

FIELD_FORMATS = {"B": "B", "I": "h", "J": "i", "K": "q", "E": "f", "D": "d"}


def finite_or_none(value: float | None) -> float | None:
    return value if value is not None and math.isfinite(value) else None


def parse_calibration_file(path: str, content: bytes) -> list[dict] | None:
    """Parse a calibration file into rows, or return None if it is invalid."""
    _, hdus = parse_file(content)
    if len(hdus) < 2 or hdus[0].own("TARGET", "kind") != "string":
        return None
    primary, table = hdus[:2]
    field_numbers = range(1, int(table.own("TFIELDS")) + 1)
    column_names = [table.own(f"TTYPE{n}", "value") for n in field_numbers]
    if not {"WAVELENGTH", "FLUX"} <= set(column_names):
        return None
    row_format = ">" + "".join(
        FIELD_FORMATS[table.own(f"TFORM{n}", "value")[-1]] for n in field_numbers
    )
    wavelength_index = column_names.index("WAVELENGTH")
    flux_index = column_names.index("FLUX")
    units_per_nm = (
        10 if table.own(f"TUNIT{wavelength_index + 1}", "value") == "Angstrom" else 1
    )
    metadata = {
        "path": path,
        "target": primary.own("TARGET", "value"),
        "version": int(primary.own("VERSION")),
    }
    return [
        {
            **metadata,
            "row_no": row_no,
            "lambda_nm": finite_or_none(row[wavelength_index] / units_per_nm),
            "ref_flux": finite_or_none(row[flux_index]),
        }
        for row_no, row in enumerate(struct.iter_unpack(row_format, table.data))
    ]


def load_delivered_points(folder: str) -> list[dict]:
    return [
        point
        for file in table_rows(folder, "calibration_files")
        for point in parse_calibration_file(**file) or []
    ]


def build_curve(points: list[dict]) -> list[tuple[float, float]]:
    """Return one star's (wavelength, mean flux) pairs, sorted by ascending wavelength."""
    pairs = {
        (finite_or_none(point["lambda_nm"]), finite_or_none(point["ref_flux"]))
        for point in points
    }
    by_wavelength = group_by(
        (pair for pair in pairs if None not in pair), lambda pair: pair[0]
    )
    return sorted(
        (nm, statistics.fmean(flux for _, flux in group))
        for nm, group in by_wavelength.items()
    )


def load_installed_curves(folder: str) -> dict[str, list[tuple[float, float]]]:
    points_by_target = group_by(
        table_rows(folder, "calibration"), lambda point: point["target"]
    )
    return {target: build_curve(points) for target, points in points_by_target.items()}
