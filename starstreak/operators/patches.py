"""Crop a patch around a logged position in a frame, and index its pixels.

A *patch* is an array of image columns, each an array of ADU in ascending y with null for an
undefined pixel. It starts at frame position (`x0`, `y0`) and is clipped to the frame bounds. The
decoder returns only the patch, so downstream processing cost is independent of the frame's size.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame

from starstreak.functions.numbers import nearest_pixel
from starstreak.functions.sql import let
from starstreak.sources.fits_decoding import HDU
from starstreak.sources.fits_images import FrameReader, read_frames

WHOLE_FRAME = 2**32
PATCH_SCHEMA = "x0 int, y0 int, patch array<array<double>>"


def cut_patch(
    frame: HDU, xpos: int | None, ypos: int | None, left: int, right: int, rows: int
) -> dict:
    """Crop up to `left` and `right` columns around (xpos, ypos), and `rows` rows above and below."""
    if xpos is None:
        return {}
    width, height = frame.axes
    x0 = max(xpos - left, 0)
    x_stop = min(xpos + right + 1, width)
    y0 = max(ypos - rows, 0)
    y_stop = min(ypos + rows + 1, height)
    if x0 >= x_stop or y0 >= y_stop:
        return {}
    return {
        "x0": x0,
        "y0": y0,
        "patch": frame.pixels(slice(y0, y_stop), slice(x0, x_stop)).T,
    }


def build_patch_reader(left: int, right: int, rows: int) -> FrameReader:
    """Build a reader for a fixed-size patch around each logged position."""
    read_patch = partial(cut_patch, left=left, right=right, rows=rows)
    return FrameReader(PATCH_SCHEMA, read_patch, ("xpos", "ypos"))


def build_box_reader(radius: int) -> FrameReader:
    """Build a reader for a square patch of the given radius around (xpos, ypos)."""
    return build_patch_reader(radius, radius, radius)


def patch_column_expr(x: str) -> str:
    """Return SQL for the patch column at frame coordinate `x`; null outside the patch."""
    return f"get(patch, {x} - x0)"


def row_indices_expr(row: str, offsets: Iterable[int]) -> str:
    """Return SQL for an array of indices into a patch column, at the given offsets from `row`."""
    return f"transform(array({', '.join(map(str, offsets))}), offset -> {row} + offset)"


def column_pixels_expr(column: str, rows: str, template: str = "{}") -> str:
    """Return SQL that applies `template` to a patch column's ADU at each index in `rows`."""
    return f"transform({rows}, row -> {template.format(f'get({column}, row)')})"


def star_window_expr(first_dx: int, last_dx: int, half_height: int) -> str:
    """Return SQL for a flat, column-major array of pixels near the star; null outside the frame."""
    pixels_expr = f"transform(sequence({-half_height}, {half_height}), dy -> get(pixels, star_row + dy))"
    column_expr = let(pixels=patch_column_expr("star_x + dx"), result=pixels_expr)
    return let(
        star_x=nearest_pixel("cx"),
        star_row=f"{nearest_pixel('cy')} - y0",
        result=f"flatten(transform(sequence({first_dx}, {last_dx}), dx -> {column_expr}))",
    )


def extract_cutouts(files_with_pointing: DataFrame, radius: int = 4) -> DataFrame:
    """Return one row per pixel of the cutout around each logged position, clipped to the frame."""
    return (
        read_frames(files_with_pointing, build_box_reader(radius))
        .selectExpr("path", "x0", "y0", "posexplode(patch) AS (dx, pixels)")
        .selectExpr("path", "x0 + dx AS x", "y0", "posexplode(pixels) AS (dy, adu)")
        .selectExpr("path", "x", "y0 + dy AS y", "adu")
    )
