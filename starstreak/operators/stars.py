"""Locate the star's direct image and determine the outcome of each exposure."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starstreak.functions.arrays import array_median, array_sum, dot_product
from starstreak.functions.numbers import nearest_pixel
from starstreak.functions.outcomes import format_status_label
from starstreak.functions.sql import let, named_struct, with_struct_fields
from starstreak.operators.catalogue import build_main_name_index, resolve_targets
from starstreak.operators.patches import (
    build_box_reader,
    patch_column_expr,
    column_pixels_expr,
)
from starstreak.operators.triage import RejectRule, triage_files
from starstreak.settings import DEFAULT_SETTINGS, ExtractionSettings
from starstreak.sources.fits_images import FRAME_SIZE, FrameReader, read_frames

# (condition, status, message) for each failure mode of an attempted file. The first match applies.
_FAILURE_RULES = (
    ("fault IS NOT NULL", "value_error", "fault"),
    (
        "target IS NULL",
        "remote_error",
        "concat('not in the catalogue: ', logged_target)",
    ),
    (
        "xpos < 0 OR xpos >= width OR ypos < 0 OR ypos >= height",
        "index_error",
        "format_string('(%d, %d) is outside the %d x %d frame', xpos, ypos, width, height)",
    ),
    ("cx IS NULL", "value_error", "format_string('no star near (%d, %d)', xpos, ypos)"),
)


def build_work_list(
    files: DataFrame,
    entries: DataFrame,
    targets: DataFrame,
    reject_rule: RejectRule = "skip",
) -> DataFrame:
    """Build the work list: one row per file with its triage status, pointing and catalogue target."""
    return resolve_targets(
        triage_files(files, entries, reject_rule), build_main_name_index(targets)
    )


def centroid_expr(x: str, y: str, radius: int) -> str:
    """Build SQL for the intensity-weighted centroid of the box around a patch pixel.

    Pixels are weighted by their excess over the box median. `cx` and `cy` are null if none exceeds it.
    """
    box_column = let(
        pixels=patch_column_expr("at"), result=column_pixels_expr("pixels", "box_rows")
    )
    return let(
        box_x=f"sequence({x} - {radius}, {x} + {radius})",
        box_rows=f"sequence({y} - {radius} - y0, {y} + {radius} - y0)",
        box=f"transform(box_x, at -> {box_column})",
        defined="filter(flatten(box), adu -> adu IS NOT NULL)",
        level=array_median("defined"),
        weights="transform(box, pixels -> transform(pixels, adu -> greatest(adu - level, 0D)))",
        by_column=f"transform(weights, column -> {array_sum('column')})",
        light=array_sum("by_column"),
        result=named_struct(
            cx=f"try_divide({dot_product('by_column', 'box_x')}, light)",
            cy=f"try_divide({array_sum('weights', dot_product('item', 'box_rows'))} + y0 * light, light)",
            background="level",
            weight="light",
            n_pixels="size(defined)",
        ),
    )


def _outcome_columns() -> list[str]:
    status_cases = " ".join(
        f"WHEN {condition} THEN '{status}'" for condition, status, _ in _FAILURE_RULES
    )
    message_cases = " ".join(
        f"WHEN {condition} THEN {message}" for condition, _, message in _FAILURE_RULES
    )
    return [
        f"CASE WHEN decision != 'attempted' THEN decision {status_cases} ELSE 'ok' END AS status",
        f"CASE WHEN decision != 'attempted' THEN NULL {message_cases} END AS message",
    ]


def locate_stars(
    work_list: DataFrame,
    settings: ExtractionSettings = DEFAULT_SETTINGS,
    readers: Sequence[FrameReader] = (),
    keep: Sequence[str] = (),
    open_all: bool = False,
) -> DataFrame:
    """Read the attempted files, compute their star centroids and assign an outcome to every file.

    Args:
        work_list: The output of `build_work_list`, batch or streaming.
        settings: The extraction geometry.
        readers: Readers for the data that downstream steps need, so each frame is decoded once.
            One must return a patch containing the star's box. By default only that box is read.
        keep: Additional work list columns to pass through.
        open_all: Also run the readers on skipped files.

    Returns:
        One row per file with `status`, `label`, `message` and the readers' columns. The centroid
        (`cx`, `cy`) is set if and only if the status is `ok`.
    """
    frames = read_frames(
        work_list.withColumnRenamed("status", "decision"),
        FRAME_SIZE,
        *(readers or [build_box_reader(settings.box_radius)]),
        keep=[
            "path",
            "night",
            "decision",
            "logged_target",
            "target",
            "xpos",
            "ypos",
            *keep,
        ],
        only="true" if open_all else "decision = 'attempted'",
    )
    upstream_failure = " OR ".join(condition for condition, _, _ in _FAILURE_RULES[:-1])
    skip_condition = f"decision != 'attempted' OR {upstream_failure}"
    centroid = centroid_expr("xpos", "ypos", settings.box_radius)
    with_centroids = with_struct_fields(
        frames, f"IF({skip_condition}, NULL, {centroid})"
    )
    outcomes = with_centroids.selectExpr("*", *_outcome_columns())
    return outcomes.selectExpr("*", f"{format_status_label('path', 'status')} AS label")


def locate_valid_stars(
    work_list: DataFrame,
    settings: ExtractionSettings = DEFAULT_SETTINGS,
    readers: Sequence[FrameReader] = (),
) -> DataFrame:
    """Return the `ok` rows of `locate_stars`, reading only attempted files with a resolved target."""
    eligible_files = work_list.filter("status = 'attempted' AND target IS NOT NULL")
    return locate_stars(eligible_files, settings, readers).filter("status = 'ok'")


def refine_centroids(
    work_list: DataFrame,
    settings: ExtractionSettings = DEFAULT_SETTINGS,
    max_moves: int = 10,
) -> DataFrame:
    """Recentre each box on its centroid until convergence, to correct inaccurate logged positions.

    `rounds` counts the centroids computed. Iteration stops without converging after `max_moves`
    rounds or if the box has no signal. Each step moves at most one radius, which bounds the patch size.
    """
    radius = settings.box_radius
    rounded_centroid = f"array({nearest_pixel('star.cx')}, {nearest_pixel('star.cy')})"

    def state_expr(rounds: str) -> str:
        return named_struct(
            cx="star.cx",
            cy="star.cy",
            rounds=rounds,
            converged=f"{rounded_centroid} = centre",
        )

    initial_state = let(
        centre="array(xpos, ypos)", star="struct(cx, cy)", result=state_expr("1")
    )
    next_state = let(
        centre=f"array({nearest_pixel('walk.cx')}, {nearest_pixel('walk.cy')})",
        star=centroid_expr("centre[0]", "centre[1]", radius),
        result=f"IF(star.cx IS NULL, walk, {state_expr('walk.rounds + 1')})",
    )
    final_state = f"""aggregate(array_repeat(0, {max_moves - 1}), {initial_state},
                         (walk, unused) -> IF(walk.converged, walk, {next_state}))"""
    stars = locate_valid_stars(
        work_list, settings, [build_box_reader(radius * max_moves)]
    )
    return stars.selectExpr("path", f"inline(array({final_state}))")
