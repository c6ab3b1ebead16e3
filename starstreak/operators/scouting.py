"""Determine which pixel rows the extraction needs while a frame is still open.

Most apertures stay within the narrow band containing the star, trace and sky. However, a trace
fitted to a few illuminated columns can be steep enough to cross the whole frame. The band is read
first, a quick fit estimates the trace, and more rows are read only if the trace leaves the band.
This fit is used only to select rows; all reported values come from `extraction`.
"""

import math
from itertools import product

import numpy as np

from starstreak.operators.patches import PATCH_SCHEMA, cut_patch
from starstreak.settings import ExtractionSettings
from starstreak.sources.fits_decoding import HDU
from starstreak.sources.fits_images import FrameReader

# A centroid this close to the midpoint between two pixels may be rounded either way.
_ROUNDING_TOLERANCE = 1e-6


def _row_medians(values: np.ndarray) -> np.ndarray:
    """Return the median of the non-NaN values in each row, or NaN if there are none."""
    sorted_values = np.sort(values)
    n = (~np.isnan(values)).sum(axis=1, keepdims=True)
    return np.take_along_axis(
        sorted_values, np.hstack([(n - 1) // 2, n // 2]), axis=1
    ).mean(axis=1)


def _find_candidate_centroid_pixels(box: np.ndarray) -> set[tuple[int, int]]:
    """Return the pixels the box's centroid could round to, or an empty set if it has no signal."""
    signal = np.fmax(box - _row_medians(box.reshape(1, -1)), 0)
    if not 0 < signal.sum() < math.inf:
        return set()
    centroid = (np.indices(box.shape) * (signal / signal.sum())).sum(axis=(1, 2))
    rounded = np.floor(
        centroid[:, None] + [0.5 - _ROUNDING_TOLERANCE, 0.5 + _ROUNDING_TOLERANCE]
    ).astype(int)
    return set(product(*rounded.tolist()))


def _compute_max_trace_offset(
    columns: np.ndarray, star_row: int, settings: ExtractionSettings
) -> float:
    """Fit a line through the columns with signal and return its maximum offset from `star_row`."""
    row_offsets = np.arange(-settings.trace_half_width, settings.trace_half_width + 1)
    sky = _row_medians(columns[:, star_row + np.array(settings.sky_offsets)])
    signal = np.fmax(columns[:, star_row + row_offsets] - sky[:, None], 0)
    signal_x = np.flatnonzero(signal.any(axis=1))
    if len(signal_x) < 2:
        return 0.0
    centroids = signal[signal_x] @ row_offsets / signal[signal_x].sum(axis=1)
    dx = signal_x - signal_x.mean()
    endpoint_dx = np.array([0, settings.n_samples - 1]) - signal_x.mean()
    return np.abs(centroids.mean() + endpoint_dx * (dx @ centroids) / (dx @ dx)).max()


def build_streak_patch_reader(settings: ExtractionSettings) -> FrameReader:
    """Build a reader whose patch covers every pixel the extraction needs, for any trace slope."""
    radius = settings.box_radius
    aperture = settings.aperture_half_width
    right_extent = radius + settings.d_max
    half_height = radius + max(
        settings.sky_outer, settings.trace_half_width + aperture + 1
    )

    def read_patch(frame: HDU, xpos: int | None, ypos: int | None) -> dict:
        band = cut_patch(frame, xpos, ypos, radius, right_extent, half_height)
        if not band or band["patch"].shape[1] == frame.axes[1]:
            return band
        pixels = np.full((radius + right_extent + 1, 2 * half_height + 1), np.nan)
        x = band["x0"] - (xpos - radius)
        y = band["y0"] - (ypos - half_height)
        pixels[x : x + len(band["patch"]), y : y + band["patch"].shape[1]] = band[
            "patch"
        ]

        required_half_height = 0.0
        box_start = half_height - radius
        for x, y in _find_candidate_centroid_pixels(
            pixels[: 2 * radius + 1, box_start : half_height + radius + 1]
        ):
            streak = pixels[x + settings.d_min : x + settings.d_max + 1]
            max_offset = np.fmin(
                _compute_max_trace_offset(streak, box_start + y, settings),
                frame.axes[1],
            )
            required_half_height = max(
                required_half_height, abs(y - radius) + max_offset + aperture + 1
            )
        if required_half_height <= half_height:
            return band
        return cut_patch(
            frame, xpos, ypos, radius, right_extent, math.ceil(required_half_height)
        )

    return FrameReader(PATCH_SCHEMA, read_patch, ("xpos", "ypos"))
