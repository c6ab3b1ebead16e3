"""Star catalogue lookups by name or sky position."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starstreak.functions.cells import normalize_name
from starstreak.functions.numbers import is_finite
from starstreak.functions.optics import separation_arcsec, unit_vector
from starstreak.functions.sql import aliased_columns
from starstreak.operators.lookup import broadcast_if_small
from starstreak.sources.packed import join_to_files

_AXES = ("x", "y", "z")


def _deduplicate_by_name(names: DataFrame) -> DataFrame:
    return names.groupBy(*aliased_columns(name_key=normalize_name("name"))).agg(
        *aliased_columns(
            target="min(target)",
            ra_deg="min_by(ra_deg, target)",
            dec_deg="min_by(dec_deg, target)",
        )
    )


def build_main_name_index(targets: DataFrame) -> DataFrame:
    """Index stars by normalized main name, keeping the minimum `target` for duplicate names."""
    return _deduplicate_by_name(targets.selectExpr("*", "target AS name"))


def build_alias_index(targets: DataFrame) -> DataFrame:
    """Index stars by normalized alias, keeping the minimum `target` for duplicate aliases."""
    return _deduplicate_by_name(targets.selectExpr("*", "explode(aliases) AS name"))


def resolve_targets(rows: DataFrame, name_index: DataFrame) -> DataFrame:
    """Replace `target` with its catalogue name, or null if unmatched, and add its sky position.

    Matching ignores case and surrounding spaces. The hand-entered name is kept as `logged_target`.
    """
    logged = rows.withColumnRenamed("target", "logged_target")
    join_condition = F.expr(f"{normalize_name('logged_target')} = name_key")
    return join_to_files(logged, name_index, join_condition, "left").drop("name_key")


def _to_unit_vectors(rows: DataFrame, key_col: str, prefix: str) -> DataFrame:
    components = zip(_AXES, unit_vector("ra_deg", "dec_deg"), strict=True)
    valid_rows = rows.filter(f"{is_finite('ra_deg')} AND {is_finite('dec_deg')}")
    return valid_rows.selectExpr(
        key_col, *(f"{expr} AS {prefix}_{axis}" for axis, expr in components)
    )


def crossmatch(
    positions: DataFrame, targets: DataFrame, radius_arcsec: float = 60.0
) -> DataFrame:
    """Return the nearest star and match count within the radius for each `path` with a position.

    Unit vectors are bucketed into a 3D grid with cells two search radii wide. Each star is
    replicated to the roughly eight cells that its search radius can overlap, so an equi-join finds
    the candidates with no special handling for the poles or the wraparound at 360 degrees.
    """
    padded_radius = 1.001 * math.radians(radius_arcsec / 3600)

    def cell_expr(coordinate: str) -> str:
        return f"floor(({coordinate}) / {2 * padded_radius}D)"

    stars = _to_unit_vectors(targets, "target", "star")
    for axis in _AXES:
        cell_range = f"sequence({cell_expr(f'star_{axis} - {padded_radius}D')}, {cell_expr(f'star_{axis} + {padded_radius}D')})"
        stars = stars.selectExpr("*", f"explode({cell_range}) AS cube_{axis}")
    separation = separation_arcsec(
        tuple(f"frame_{axis}" for axis in _AXES),
        tuple(f"star_{axis}" for axis in _AXES),
    )
    same_cell = " AND ".join(
        f"{cell_expr(f'frame_{axis}')} = cube_{axis}" for axis in _AXES
    )
    candidates = _to_unit_vectors(positions, "path", "frame").join(
        broadcast_if_small(stars),
        F.expr(f"{same_cell} AND {separation} <= {radius_arcsec}D"),
        "left",
    )
    return candidates.groupBy("path").agg(
        *aliased_columns(
            target=f"min_by(target, struct({separation}, target))",
            separation_arcsec=f"min({separation}) FILTER (WHERE target IS NOT NULL)",
            n_candidates="count(target)",
        )
    )
