"""Compute statistics over all pixels of each frame.

A frame may hold millions of pixels, so each is reduced with NumPy in the task that decodes it,
and only the summary statistics are passed downstream.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starstreak.operators.quantiles import select_order_statistics
from starstreak.scratch import checkpoint_df
from starstreak.sources.fits_decoding import HDU
from starstreak.sources.fits_images import (
    FrameReader,
    read_valid_frames,
    make_settings_reader,
)

PERMILLES = (10, 250, 500, 750, 990, 999)


def _sorted_adu(frame: HDU) -> np.ndarray:
    pixels = frame.pixels().ravel()
    return np.sort(pixels[~np.isnan(pixels)])


def _median_of_sorted(values: np.ndarray) -> float:
    return (values[(len(values) - 1) // 2] + values[len(values) // 2]) / 2


def measure_frame_quality(files: DataFrame) -> DataFrame:
    """Compute each frame's undefined and saturated pixel counts and ADU summary statistics.

    `adu_mad` is the median absolute deviation from the median, unscaled.
    """
    saturation_reader = make_settings_reader("saturate")

    def compute_stats(frame: HDU) -> dict:
        adu = _sorted_adu(frame)
        n_pixels = frame.axes[0] * frame.axes[1]
        stats = {"n_pixels": n_pixels, "n_undefined": n_pixels - len(adu)}
        if (saturation_level := saturation_reader.read(frame)["saturate"]) is not None:
            stats["n_saturated"] = len(adu) - adu.searchsorted(saturation_level)
        if len(adu):
            median = _median_of_sorted(adu)
            stats.update(
                adu_min=adu[0], adu_max=adu[-1], adu_mean=adu.mean(), adu_median=median
            )
            stats["adu_mad"] = _median_of_sorted(np.sort(np.abs(adu - median)))
        return stats

    schema = """n_pixels bigint, n_undefined bigint, n_saturated bigint, adu_min double,
                adu_max double, adu_mean double, adu_median double, adu_mad double"""
    return read_valid_frames(
        files, FrameReader(schema, compute_stats), keep=["path", "night"]
    )


def measure_sigma_clipped_sky(
    files: DataFrame, n_sigma: float = 3.0, max_iterations: int = 10
) -> DataFrame:
    """Estimate each frame's sky level and noise after sigma-clipping stars, streaks and spikes.

    Each iteration drops pixels more than `n_sigma` standard deviations from the median of the
    remaining pixels. `rounds` counts the iterations that dropped at least one pixel.
    """

    def sigma_clip(frame: HDU) -> dict:
        adu, n_iterations = _sorted_adu(frame), 0
        if not len(adu):
            return {}
        while True:
            median = _median_of_sorted(adu)
            offsets = adu - median
            mean_offset = offsets.sum() / len(adu)
            stddev = math.sqrt(max(offsets @ offsets / len(adu) - mean_offset**2, 0))
            inliers = adu[np.abs(offsets) <= n_sigma * stddev]
            if n_iterations == max_iterations or len(inliers) in (0, len(adu)):
                sky = median + mean_offset
                return {
                    "sky": sky,
                    "noise": stddev,
                    "n_kept": len(adu),
                    "rounds": n_iterations,
                }
            adu, n_iterations = inliers, n_iterations + 1

    reader = FrameReader(
        "sky double, noise double, n_kept bigint, rounds int", sigma_clip
    )
    return read_valid_frames(files, reader).filter("n_kept > 0")


def compute_pixel_quantiles(
    files: DataFrame, permilles: Sequence[int] = PERMILLES, rank_error: float = 0.0005
) -> DataFrame:
    """Compute approximate ADU quantiles over all defined pixels of each night.

    Each frame is sorted and split into buckets of at most `rank_error` of its pixels, each
    represented by one pixel. Ranks shift by at most one bucket per frame, so each result is an
    actual pixel value whose rank is off by at most `rank_error` times the night's pixel count.
    """

    def build_histogram(frame: HDU) -> dict:
        adu = _sorted_adu(frame)
        bucket_starts = np.arange(0, len(adu), int(rank_error * len(adu)) + 1)
        bucket_starts = bucket_starts[np.diff(adu[bucket_starts], prepend=-np.inf) > 0]
        return {
            "adu": adu[bucket_starts],
            "weight": np.diff(bucket_starts, append=len(adu)),
        }

    reader = FrameReader("adu array<double>, weight array<bigint>", build_histogram)
    histogram = (
        read_valid_frames(files, reader, keep=["night"])
        .selectExpr("night", "inline(arrays_zip(adu, weight))")
        .groupBy("night", "adu")
        .agg(F.sum("weight").alias("weight"))
    )
    permilles_expr = f"array({', '.join(map(str, permilles))})"
    ranks_expr = f"transform({permilles_expr}, permille -> greatest((n * permille + 999) DIV 1000, 1))"
    quantiles = select_order_statistics(
        checkpoint_df(histogram), ["night"], "adu", ranks_expr, "weight"
    )
    return quantiles.selectExpr(
        "night", f"{permilles_expr}[slot] AS permille", "n AS n_pixels", "value AS adu"
    )
