"""Solve for star brightness, disperser efficiency and nightly extinction without reference spectra.

The model is `ln(level) = star + disperser - night * airmass`, with a ridge penalty on dispersers
and nights that fixes their common scale (compare Padmanabhan et al. 2008, ApJ 674, 1217).

Spectra are first aggregated by star, disperser and night. A star's optimal value is its mean
residual, so the star parameters are eliminated and the system does not grow with the number of
stars. The reduced system has one parameter per disperser and one per night.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starstreak.functions.arrays import array_sum
from starstreak.functions.sql import (
    let,
    aliased_columns,
    named_struct,
    with_struct_fields,
)
from starstreak.models.linear_solver import solve
from starstreak.operators.lookup import broadcast_if_small
from starstreak.operators.spectra import aggregate_spectra
from starstreak.scratch import checkpoint_df, pins_result, scratch_scope


def _aggregate_cell_sums(saved: DataFrame, band_nm: tuple[int, int]) -> DataFrame:
    """Aggregate moments of airmass (`a`) and log level (`y`) by target, disperser and night."""
    level_expr = let(
        band=f"""filter(samples, item -> item.flux IS NOT NULL
                        AND item.lambda_nm >= {band_nm[0]} AND item.lambda_nm < {band_nm[1]})""",
        result=f"try_divide({array_sum('band.flux')}, size(band))",
    )
    spectra = with_struct_fields(
        aggregate_spectra(saved), named_struct(level=level_expr)
    )
    valid_spectra = spectra.filter("level > 0").dropna(
        subset=["target", "disperser", "airmass"]
    )
    return valid_spectra.groupBy("target", "disperser", "night").agg(
        *aliased_columns(
            n="count(*)",
            a="sum(airmass)",
            aa="sum(airmass * airmass)",
            y="sum(ln(level))",
            ay="sum(airmass * ln(level))",
        )
    )


def _build_parameter_index(cells: DataFrame) -> pa.Table:
    """Return the kind, name, spectrum count and index (`slot`) of each disperser and night."""
    unpivoted = cells.selectExpr(
        "stack(2, 'disperser', disperser, 'night', night) AS (kind, name)", "n"
    )
    params = (
        unpivoted.groupBy("kind", "name").agg(*aliased_columns(n="sum(n)")).toArrow()
    )
    sorted_params = params.sort_by([("kind", "ascending"), ("name", "ascending")])
    return sorted_params.append_column("slot", pa.array(np.arange(len(params))))


def _join_parameters(cells: DataFrame, params: pa.Table, column: str) -> DataFrame:
    """Join `column` from the parameter table to each cell, as `of_disperser` and `of_night`."""
    params_df = cells.sparkSession.createDataFrame(params)
    for kind in ("disperser", "night"):
        lookup = params_df.filter(f"kind = '{kind}'").selectExpr(
            f"name AS {kind}", f"{column} AS of_{kind}"
        )
        cells = cells.join(broadcast_if_small(lookup), kind)
    return cells


def _collect_sum_matrix(entries: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Sum `value` by `slot` (row) and `trial` (column), and collect the sums as a dense matrix."""
    sums = (
        entries.groupBy("slot", "trial")
        .agg(*aliased_columns(value="sum(value)"))
        .toArrow()
    )
    result = np.zeros(shape)
    result[sums["slot"].to_numpy(), sums["trial"].to_numpy()] = sums["value"].to_numpy()
    return result


def _solve(cells: DataFrame, params: pa.Table, ridge: float) -> np.ndarray:
    """Solve the normal equations after eliminating the star parameters.

    The reduced matrix is the Schur complement `gram - coupling.T @ coupling`. Both are sparse
    tables, so a product takes a few joins and aggregations, with no self-join of a star's cells.
    """
    star_stats = cells.groupBy("target").agg(
        *aliased_columns(root="sqrt(sum(n))", mean="sum(y) / sum(n)")
    )
    cells = _join_parameters(cells, params, "slot").join(
        broadcast_if_small(star_stats), "target"
    )
    coupling = cells.selectExpr(
        "target",
        """stack(2, of_disperser, n / root, y - n * mean,
                    of_night, -a / root, a * mean - ay) AS (slot, weight, pull)""",
    )
    coupling = checkpoint_df(
        coupling.groupBy("target", "slot").agg(
            *aliased_columns(weight="sum(weight)", pull="sum(pull)")
        )
    )
    gram = cells.selectExpr("""stack(4, of_disperser, of_disperser, double(n),
                    of_night, of_night, aa,
                    of_disperser, of_night, -a,
                    of_night, of_disperser, -a) AS (row, slot, weight)""")
    gram = checkpoint_df(
        gram.groupBy("row", "slot").agg(*aliased_columns(weight="sum(weight)"))
    )

    @scratch_scope()
    def matmul(directions: np.ndarray) -> np.ndarray:
        row_idx, col_idx = np.nonzero(directions)
        entries = pa.table(
            {"slot": row_idx, "trial": col_idx, "value": directions[row_idx, col_idx]}
        )
        directions_df = broadcast_if_small(cells.sparkSession.createDataFrame(entries))
        by_star = coupling.join(directions_df, "slot").groupBy("target", "trial")
        star_terms = broadcast_if_small(
            by_star.agg(*aliased_columns(value="-sum(weight * value)"))
        )
        corrections = coupling.join(star_terms, "target")
        product_terms = corrections.selectExpr(
            "slot", "trial", "weight * value AS value"
        ).union(
            gram.join(directions_df, "slot").selectExpr(
                "row", "trial", "weight * value"
            )
        )
        return _collect_sum_matrix(product_terms, directions.shape) + ridge * directions

    rhs_terms = coupling.selectExpr("slot", "0 AS trial", "pull AS value")
    rhs = _collect_sum_matrix(rhs_terms, (len(params), 1))[:, 0]
    return solve(matmul, rhs, params["n"].to_numpy() + ridge)


@pins_result
def self_calibrate(
    saved: DataFrame, band_nm: tuple[int, int] = (550, 650), ridge: float = 0.1
) -> DataFrame:
    """Fit a calibration factor for each target, disperser and night.

    Each output row has a `kind`, `name`, spectrum count `n` and `factor`. The factor is a star's
    top-of-atmosphere flux, a disperser's relative efficiency, or a night's zenith transmission.
    A spectrum's level is its mean flux in `band_nm`.
    """
    cells = checkpoint_df(_aggregate_cell_sums(saved, band_nm))
    params = _build_parameter_index(cells)
    fitted_params = params.append_column(
        "value", pa.array(_solve(cells, params, ridge))
    )
    by_star = _join_parameters(cells, fitted_params, "value").groupBy(
        *aliased_columns(kind="'target'", name="target")
    )
    star_factors = by_star.agg(
        *aliased_columns(
            n="sum(n)", factor="exp(sum(y - n * of_disperser + a * of_night) / sum(n))"
        )
    )
    disperser_night_factors = saved.sparkSession.createDataFrame(
        fitted_params
    ).selectExpr(
        "kind", "name", "n", "exp(IF(kind = 'night', -value, value)) AS factor"
    )
    return star_factors.unionByName(disperser_night_factors)
