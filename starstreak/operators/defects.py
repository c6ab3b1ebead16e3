"""Detection of single-pixel defects: persistent hot pixels and transient cosmic rays.

A pixel is *tested* in a frame if it and its eight neighbours are defined. It is a *spike* if it is
also far brighter than all its neighbours. Stars and streaks are blurred, so they never qualify.
"""

import numpy as np
from pyspark.sql import DataFrame

from starstreak.functions.numbers import nearest_pixel
from starstreak.functions.sql import aliased_columns
from starstreak.operators.extraction import (
    aperture_row_expr,
    fit_traces,
    build_streak_readers,
)
from starstreak.operators.lookup import broadcast_if_small
from starstreak.operators.stars import locate_stars
from starstreak.scratch import checkpoint_df
from starstreak.settings import DEFAULT_SETTINGS, ExtractionSettings
from starstreak.sources.fits_decoding import HDU
from starstreak.sources.fits_images import FrameReader, read_valid_frames

SPIKE_EXCESS_ADU = 100
SPIKE_RATIO = 3
MIN_TESTED_FRAMES = 10


def _find_spikes(frame: HDU) -> dict:
    """Return a frame's spikes and its delta-encoded tested mask (+1 starts a run, -1 ends it)."""
    if min(frame.axes) < 3:
        return {}
    pixels = frame.pixels()
    left_right_max = np.maximum(pixels[:, :-2], pixels[:, 2:])
    row_window_max = np.maximum(left_right_max, pixels[:, 1:-1])
    neighbour_max = np.maximum(
        left_right_max[1:-1], np.maximum(row_window_max[:-2], row_window_max[2:])
    )
    adu = pixels[1:-1, 1:-1]
    excess = adu - neighbour_max
    y, x = np.nonzero((excess > SPIKE_EXCESS_ADU) & (adu > SPIKE_RATIO * neighbour_max))
    tested_mask = np.zeros(pixels.shape, np.int8)
    tested_mask[1:-1, 1:-1] = ~np.isnan(excess)
    deltas = tested_mask[:, 1:] - tested_mask[:, :-1]
    step_y, step_x = np.nonzero(deltas)
    return {
        "x": x + 1,
        "y": y + 1,
        "adu": adu[y, x],
        "excess": excess[y, x],
        "step_x": step_x + 1,
        "step_y": step_y,
        "step": deltas[step_y, step_x],
    }


_SPIKE_COLUMNS = ("x", "y", "adu", "excess", "step_x", "step_y", "step")
_SPIKE_READER = FrameReader(
    """x array<int>, y array<int>, adu array<double>, excess array<double>,
       step_x array<int>, step_y array<int>, step array<tinyint>""",
    _find_spikes,
)


def _find_hot_positions(frames: DataFrame) -> DataFrame:
    """Find hot pixels by aggregating frames by position, without exploding to one row per pixel.

    The number of frames in which a position is tested is the running sum of `step` along its
    detector row, so a window partition holds at most one detector row, regardless of frame count.
    """
    events = frames.selectExpr(
        """inline(arrays_zip(concat(x, step_x), concat(y, step_y), excess,
                             concat(array_repeat(0Y, size(x)), step))) AS (x, y, excess, step)"""
    )
    positions = events.groupBy("x", "y").agg(
        *aliased_columns(
            step="sum(step)", n_spikes="count(excess)", mean_excess="avg(excess)"
        )
    )
    pixel_stats = positions.selectExpr(
        "x",
        "y",
        "sum(step) OVER (PARTITION BY y ORDER BY x) AS n_tested",
        "n_spikes",
        "mean_excess",
    )
    return pixel_stats.filter(
        f"n_tested >= {MIN_TESTED_FRAMES} AND 2 * n_spikes > n_tested"
    )


def hot_pixels(files: DataFrame) -> DataFrame:
    """Return detector positions that spike in more than half the frames where they are tested."""
    return _find_hot_positions(read_valid_frames(files, _SPIKE_READER, keep=[]))


def find_cosmic_rays(
    exposures: DataFrame, settings: ExtractionSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the spikes in all valid frames, excluding hot pixels, in one pass over the archive.

    `spoiled_d` identifies the spectrum sample whose aperture contains the hit, if any.
    """
    stars = locate_stars(
        exposures,
        settings,
        [*build_streak_readers(settings), _SPIKE_READER],
        open_all=True,
    )
    traces = fit_traces(stars.filter("fault IS NULL"), settings)
    frames = checkpoint_df(
        traces.select("path", "cx", "intercept", "slope", *_SPIKE_COLUMNS)
    )
    spikes = frames.selectExpr(
        "path", "cx", "intercept", "slope", "inline(arrays_zip(x, y, adu, excess))"
    )
    offset_expr = f"x - {nearest_pixel('cx')}"
    in_aperture = f"""{offset_expr} BETWEEN {settings.d_min} AND {settings.d_max}
                      AND abs(y - {aperture_row_expr(offset_expr)}) <= {settings.aperture_half_width}"""
    hot_pixels = broadcast_if_small(_find_hot_positions(frames).select("x", "y"))
    return spikes.join(hot_pixels, ["x", "y"], "left_anti").selectExpr(
        "path",
        "x",
        "y",
        "adu",
        "excess",
        f"IF({in_aperture}, {offset_expr}, NULL) AS spoiled_d",
    )
