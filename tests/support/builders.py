"""Builders for synthetic FITS files and tables, independent of the library's own encoder."""

from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starstreak import schemas
from starstreak.operators.stars import build_work_list
from starstreak.sources.archive import filter_nightly_files
from starstreak.sources.logbook import logbook_entries

STORED_TYPES = {8: "u1", 16: ">i2", 32: ">i4", 64: ">i8", -32: ">f4", -64: ">f8"}
NOON = datetime(2026, 3, 1, 12)
STAR = {
    "target": "Vega",
    "ra_deg": 10.0,
    "dec_deg": 20.0,
    "aliases": ["Alpha Lyr", None],
}
GRATING = {
    "disperser": "G1",
    "lines_per_mm": 300.0,
    "distance_mm": 55.0,
    "pixel_mm": 0.24,
    "throughput": 0.5,
}


class ReadTrackingBytes(bytes):
    """File content that records the length of every read."""

    def __init__(self, _content: bytes):
        self.reads = []

    def __getitem__(self, key: slice) -> bytes:
        self.reads.append(len(data := super().__getitem__(key)))
        return data


def arrow_table(rows: list[dict], schema: str) -> pa.Table:
    """Build an Arrow table from rows and a DDL schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def table(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def write_table(path: Path, schema: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(rows, schema), path)


def card(keyword: str, value) -> str:
    text = (
        "'{}'".format(value.replace("'", "''"))
        if isinstance(value, str)
        else str(value)
    )
    return f"{keyword:8}= {'T' if value is True else text}"


def hdu(cards: list[str], data: bytes = b"") -> bytes:
    header = "".join(text.ljust(80) for text in [*cards, "END"]).encode("latin-1")
    return header + b" " * (-len(header) % 2880) + data + b"\0" * (-len(data) % 2880)


def empty_primary(**keywords) -> bytes:
    return hdu(
        [
            card(*item)
            for item in {"SIMPLE": True, "BITPIX": 8, "NAXIS": 0, **keywords}.items()
        ]
    )


def image(
    pixels, bitpix: int = -64, extension: bool = False, raw_cards=(), **keywords
) -> bytes:
    """Build an image HDU, omitting any keyword set to None."""
    data = np.asarray(pixels).astype(STORED_TYPES[bitpix])
    first_card = {"XTENSION": "IMAGE"} if extension else {"SIMPLE": True}
    header = {
        **first_card,
        "BITPIX": bitpix,
        "NAXIS": 2,
        "NAXIS1": data.shape[1],
        "NAXIS2": data.shape[0],
    }
    cards = [
        card(keyword, value)
        for keyword, value in (header | keywords).items()
        if value is not None
    ]
    return hdu([*cards, *raw_cards], data.tobytes())


def binary_table(columns: dict[str, tuple[str, np.ndarray]], **keywords) -> bytes:
    """Build a binary table extension from each column's FITS format and big-endian values."""
    arrays = [values for _, values in columns.values()]
    rows = [
        b"".join(values[row : row + 1].tobytes() for values in arrays)
        for row in range(len(arrays[0]))
    ]
    header = {
        "XTENSION": "BINTABLE",
        "BITPIX": 8,
        "NAXIS": 2,
        "NAXIS1": len(rows[0]),
        "NAXIS2": len(rows),
    }
    header |= {"PCOUNT": 0, "GCOUNT": 1, "TFIELDS": len(columns)}
    for index, (name, (tform, _)) in enumerate(columns.items(), start=1):
        header |= {f"TTYPE{index}": name, f"TFORM{index}": tform}
    return hdu([card(*item) for item in (header | keywords).items()], b"".join(rows))


def make_scene(
    counts=400.0, star=(9, 10), tilt=0.0, sigma=0.8, sky=50.0, size=(96, 21)
) -> np.ndarray:
    """Simulate a star and its streak, with `counts` per column at offsets of 24 to 79 pixels."""
    y, x = np.indices(size[::-1])
    d = x - star[0]

    def gaussian(offset):
        return np.exp(-0.5 * (offset / sigma) ** 2) / (np.sqrt(2 * np.pi) * sigma)

    streak = np.interp(
        d, np.arange(24, 80), np.broadcast_to(counts, 56), left=0, right=0
    )
    return (
        sky
        + 20000 * gaussian(d) * gaussian(y - star[1])
        + streak * gaussian(y - star[1] - tilt * d)
    )


def exposure(pixels=None, **keywords) -> bytes:
    defaults = {"EXPTIME": 10.0, "GAIN": 1.0, "AIRMASS": 1.2, "DISPERSR": "G1"}
    return image(make_scene() if pixels is None else pixels, **(defaults | keywords))


def image_rows(files: dict[str, bytes]) -> list[dict]:
    return [
        {"path": path, "modified_at": NOON, "length": len(content), "content": content}
        for path, content in files.items()
    ]


def make_packed_files(spark: SparkSession, files: dict[str, bytes]) -> DataFrame:
    """Build a packed archive and return the files that match the nightly layout."""
    return filter_nightly_files(table(spark, schemas.IMAGES, image_rows(files)))


def write_files(root: Path, files: dict[str, bytes]) -> str:
    root.mkdir(parents=True, exist_ok=True)
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def logbook_line(tag: str | None, **cells) -> dict:
    """Build a logbook line that defaults to the star position used by `make_scene`."""
    return {"tag": tag, "target": "Vega", "xpos": "9", "ypos": "10", **cells}


def entries(spark: SparkSession, lines: list[dict]) -> DataFrame:
    rows = [
        {"line_no": line_no, **cells} for line_no, cells in enumerate(lines, start=1)
    ]
    return logbook_entries(table(spark, schemas.LOGBOOK_LINES, rows))


def work_list(
    spark: SparkSession, files: dict[str, bytes], lines: list[dict] | None = None
) -> DataFrame:
    lines = (
        [logbook_line(path.split("/")[1]) for path in files] if lines is None else lines
    )
    return build_work_list(
        make_packed_files(spark, files),
        entries(spark, lines),
        table(spark, schemas.TARGETS, [STAR]),
    )


def spectrum(path: str, wavelengths, fluxes, **overrides) -> list[dict]:
    """Build the saved spectrum rows for one exposure."""
    defaults = {
        "night": path.split("/")[0],
        "target": "Vega",
        "disperser": "G1",
        "observed_at": NOON,
    }
    defaults |= {"airmass": 1.0, "cx": 9.0, "flux_err": 1.0}
    return [
        {
            "path": path,
            "d": d,
            "lambda_nm": wavelength,
            "flux": flux,
            **defaults,
            **overrides,
        }
        for d, (wavelength, flux) in enumerate(
            zip(wavelengths, fluxes, strict=True), start=24
        )
    ]


def make_saved_spectra(spark: SparkSession, *spectra: list[dict]) -> DataFrame:
    return table(
        spark, schemas.SAVED_SPECTRA, [row for rows in spectra for row in rows]
    )


def flat_calibration(spark: SparkSession, ref_flux: float = 1000.0) -> DataFrame:
    endpoints = [
        {"target": "Vega", "lambda_nm": nm, "ref_flux": ref_flux}
        for nm in (300.0, 1200.0)
    ]
    return table(spark, schemas.CALIBRATION, endpoints)
