"""Read FITS image files into DataFrames of validation results, cards, headers and pixels.

Each function takes an archive's files and decodes them in the task that reads them, in one pass
and without shuffling their contents. A file's *frame* is its first two-dimensional image.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from starstreak.settings import HeaderKeywords
from starstreak.sources.archive import map_files
from starstreak.sources.fits_decoding import (
    FitsError,
    HDU,
    get_first_image,
    parse_value,
    read_hdus,
    parse_value_cards,
)

_NUMBER_SETTINGS = ("exptime", "airmass", "gain", "saturate", "ra_deg", "dec_deg")
_TEXT_SETTINGS = ("disperser", "object_name", "date_obs")

_PIXEL_ROW_FIELDS = {
    **dict.fromkeys(["hdu", "y", "n_pixels", "n_defined"], "int"),
    **dict.fromkeys(["adu_min", "adu_max", "adu_sum", "x_moment"], "double"),
}


@dataclass(frozen=True)
class FrameReader:
    """Extracts columns from a frame. `read(frame, *inputs)` returns the fields in `schema`."""

    schema: str
    read: Callable[..., Mapping]
    inputs: tuple[str, ...] = ()


FRAME_SIZE = FrameReader(
    "width int, height int",
    lambda frame: {"width": frame.axes[0], "height": frame.axes[1]},
)


def make_settings_reader(
    *names: str, keywords: HeaderKeywords = HeaderKeywords()
) -> FrameReader:
    """Create a reader for observing settings. Extensions fall back to the primary header."""
    keywords_by_name = {name: getattr(keywords, name) for name in names}

    def read_settings(hdu: HDU) -> dict:
        header = hdu.inherited
        return {
            name: (
                header.text(keyword) or None
                if name in _TEXT_SETTINGS
                else header.number(keyword)
            )
            for name, keyword in keywords_by_name.items()
        }

    fields = [
        f"{name} {'string' if name in _TEXT_SETTINGS else 'double'}" for name in names
    ]
    return FrameReader(", ".join(fields), read_settings)


def read_frames(
    files: DataFrame,
    *readers: FrameReader,
    keep: Sequence[str] = ("path",),
    only: str = "true",
) -> DataFrame:
    """Return one row per file with all readers' columns, or an error in `fault` if invalid."""
    input_cols = list(
        dict.fromkeys(name for reader in readers for name in reader.inputs)
    )

    def decode_file(content, *values):
        try:
            frame = get_first_image(read_hdus(content))
        except FitsError as error:
            return {"fault": str(error)}
        row = dict(zip(input_cols, values, strict=True))
        fields = {}
        for reader in readers:
            fields.update(reader.read(frame, *(row[name] for name in reader.inputs)))
        return fields

    schema = ", ".join(["fault string", *(reader.schema for reader in readers)])
    return map_files(files, decode_file, schema, input_cols, keep, only)


def read_valid_frames(
    files: DataFrame, *readers: FrameReader, keep: Sequence[str] = ("path",)
) -> DataFrame:
    """Like `read_frames`, but return only files with a valid frame."""
    return read_frames(files, *readers, keep=keep).filter("fault IS NULL").drop("fault")


def validate_files(files: DataFrame) -> DataFrame:
    """Classify each file as `not_fits`, `bad_header`, `truncated`, `no_image` or `valid`.

    Valid files include their HDU count and their frame's HDU index and dimensions. Invalid files
    include an error `message`.
    """

    def validate(content):
        try:
            hdus = read_hdus(content)
            frame = get_first_image(hdus)
        except FitsError as error:
            return {"verdict": error.verdict, "message": str(error)}
        hdu_info = {"n_hdus": len(hdus), "frame_hdu": frame.index}
        return {"verdict": "valid", **hdu_info, **FRAME_SIZE.read(frame)}

    schema = f"verdict string, n_hdus int, frame_hdu int, {FRAME_SIZE.schema}, message string"
    return map_files(files, validate, schema)


def _flat_map_hdus(
    files: DataFrame, extract_rows: Callable[[HDU], list], fields: str
) -> DataFrame:
    """Flat-map `extract_rows` over each file's HDUs, skipping files with any invalid HDU."""

    def decode_file(content):
        try:
            hdus = read_hdus(content)
        except FitsError:
            return None
        return {"unit_rows": [row for hdu in hdus for row in extract_rows(hdu)]}

    decoded_df = map_files(files, decode_file, f"unit_rows array<struct<{fields}>>")
    return decoded_df.selectExpr("path", "inline(unit_rows)")


def read_cards(files: DataFrame) -> DataFrame:
    """Return one row per value card in every header, with its kind, text and numeric value."""

    def extract_rows(hdu):
        return [
            (hdu.index, position, keyword, *parse_value(field))
            for position, keyword, field in parse_value_cards(hdu.cards)
        ]

    fields = (
        "hdu int, card_no int, keyword string, kind string, value string, number double"
    )
    return _flat_map_hdus(files, extract_rows, fields)


def read_headers(
    files: DataFrame,
    with_cards: bool = True,
    keywords: HeaderKeywords = HeaderKeywords(),
) -> DataFrame:
    """Return one row per HDU with its kind, size, observing settings and optional `cards` map.

    Duplicate keywords use the first card. Set `with_cards=False` to avoid parsing every value.
    """
    settings_reader = make_settings_reader(
        *_NUMBER_SETTINGS, "disperser", "object_name", keywords=keywords
    )

    def extract_rows(hdu):
        header = hdu.header
        row = {
            "hdu": hdu.index,
            "kind": hdu.kind,
            "bitpix": header.int32("BITPIX"),
            "width": header.int32("NAXIS1"),
            "height": header.int32("NAXIS2"),
            **settings_reader.read(hdu),
            "n_cards": len(parse_value_cards(hdu.cards)),
        }
        if with_cards:
            row["cards"] = [
                (keyword, parse_value(field)[1]) for keyword, field in header.items()
            ]
        return [row]

    fields = [
        "hdu int, kind string, bitpix int",
        FRAME_SIZE.schema,
        settings_reader.schema,
        "n_cards int",
    ]
    if with_cards:
        fields.append("cards map<string, string>")
    return _flat_map_hdus(files, extract_rows, ", ".join(fields))


def _compute_pixel_row_stats(image: HDU) -> dict[str, np.ndarray]:
    adu = image.pixels()
    height, width = adu.shape
    is_defined = ~np.isnan(adu)
    n_defined = is_defined.sum(axis=1)
    filled_adu = np.where(is_defined | (n_defined == 0)[:, None], adu, 0)
    return {
        "hdu": np.full(height, image.index),
        "y": np.arange(height),
        "n_pixels": np.full(height, width),
        "n_defined": n_defined,
        "adu_min": np.fmin.reduce(adu, axis=1),
        "adu_max": np.fmax.reduce(adu, axis=1),
        "adu_sum": filled_adu.sum(axis=1),
        "x_moment": (filled_adu * np.arange(width)).sum(axis=1),
        "adu": adu,
    }


def read_pixel_rows(files: DataFrame, with_adu: bool = True) -> DataFrame:
    """Return one row per pixel row `y` of every image HDU.

    `adu` holds the pixels in x order, null where undefined. Each row also has the count, range,
    sum and first moment in x of its defined pixels. If only these statistics are needed, set
    `with_adu=False` to avoid transferring the pixels out of the decoder.
    """
    column_types = _PIXEL_ROW_FIELDS | ({"adu": "array<double>"} if with_adu else {})

    def decode_file(content):
        try:
            image_stats = [
                _compute_pixel_row_stats(hdu)
                for hdu in read_hdus(content)
                if hdu.is_image
            ]
        except FitsError:
            return None
        if not image_stats:
            return None
        combined_stats = {
            name: np.concatenate([stats[name] for stats in image_stats])
            for name in _PIXEL_ROW_FIELDS
        }
        return {
            **combined_stats,
            "adu": [row for stats in image_stats for row in stats["adu"]],
        }

    decoded_df = map_files(
        files,
        decode_file,
        ", ".join(f"{name} array<{column_types[name]}>" for name in column_types),
    )
    return decoded_df.selectExpr(
        "path", f"inline(arrays_zip({', '.join(column_types)}))"
    )
