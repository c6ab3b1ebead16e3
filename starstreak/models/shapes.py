"""Principal component analysis of spectral shapes and anomaly detection by reconstruction error."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starstreak.functions.arrays import array_literal, array_sum, dot_product
from starstreak.functions.sql import let, named_struct, with_struct_fields
from starstreak.operators.batches import to_numpy_matrix, sum_batches
from starstreak.operators.quantiles import compute_global_median
from starstreak.operators.spectra import aggregate_spectra, resample_expr
from starstreak.scratch import checkpoint_df
from starstreak.sources.parquet import empty_dataframe

SHAPE_GRID = range(400, 801, 10)

_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class ShapeBasis:
    """The mean shape, the principal components as rows, and their explained variance ratios."""

    mean: np.ndarray
    components: np.ndarray
    explained: np.ndarray


def compute_spectrum_shapes(spectra: DataFrame) -> DataFrame:
    """Return the metadata and mean-normalised flux (`shape`) of each spectrum covering the grid."""
    shape_expr = let(
        fluxes=f"{resample_expr(SHAPE_GRID)}.flux",
        level=f"{array_sum('fluxes')} / {len(SHAPE_GRID)}",
        result=f"""IF(size(fluxes) = {len(SHAPE_GRID)} AND level > 0,
                      transform(fluxes, flux -> flux / level), NULL)""",
    )
    shapes = with_struct_fields(
        aggregate_spectra(spectra), named_struct(shape=shape_expr)
    )
    return shapes.filter("shape IS NOT NULL").drop("samples")


def _compute_shape_moments(batch: pa.RecordBatch) -> np.ndarray:
    """Compute the count, sums and cross-products, subtracting 1 first for numerical stability."""
    design_matrix = np.column_stack(
        [np.ones(len(batch)), to_numpy_matrix(batch["shape"]) - 1]
    )
    return design_matrix.T @ design_matrix


def _has_distinct_shapes(shapes: DataFrame, min_count: int) -> bool:
    rounded = shapes.selectExpr("transform(shape, value -> rint(value * 1e12) + 0D)")
    return rounded.distinct().limit(min_count).count() == min_count


def fit_pca_basis(shapes: DataFrame, n_components: int = 3) -> ShapeBasis | None:
    """Fit a PCA basis in one pass, or return None if there are too few distinct shapes.

    Each component's sign is chosen so that its largest-magnitude entry is positive.
    """
    size = len(SHAPE_GRID) + 1
    moments = sum_batches(shapes.select("shape"), _compute_shape_moments, (size, size))
    count = moments[0, 0]
    if count <= n_components:
        return None
    mean_offset = moments[0, 1:] / count
    variances, eigenvectors = np.linalg.eigh(
        moments[1:, 1:] / count - np.outer(mean_offset, mean_offset)
    )
    top_variances = variances[::-1][:n_components]
    components = eigenvectors.T[::-1][:n_components]
    if top_variances[-1] < _ROUNDING_TOLERANCE * (1 + top_variances[0]):
        if not _has_distinct_shapes(shapes, n_components + 1):
            return None
    peaks = components[
        np.arange(n_components), np.abs(components).round(12).argmax(axis=1)
    ]
    return ShapeBasis(
        1 + mean_offset,
        components * np.sign(peaks)[:, None],
        top_variances / variances.sum(),
    )


def basis_to_dataframe(spark: SparkSession, basis: ShapeBasis | None) -> DataFrame:
    """Convert a basis to one row per component (numbered from 1) and grid wavelength."""
    schema = "component int, grid_nm int, loading double, mean_shape double, explained double"
    if basis is None:
        return empty_dataframe(spark, schema)
    component_idx, grid_idx = np.indices(basis.components.shape).reshape(2, -1)
    columns = {
        "component": component_idx + 1,
        "grid_nm": np.array(SHAPE_GRID)[grid_idx],
        "loading": basis.components.ravel(),
        "mean_shape": basis.mean[grid_idx],
        "explained": basis.explained[component_idx],
    }
    return spark.createDataFrame(pa.table(columns), schema)


def score_shapes(shapes: DataFrame, basis: ShapeBasis) -> DataFrame:
    """Return each shape's RMS reconstruction error (`score`) and peak-residual wavelength."""
    loadings = [array_literal(component) for component in basis.components]
    projections = {
        f"along_{k}": dot_product("centred", loading)
        for k, loading in enumerate(loadings)
    }
    reconstruction_expr = " + ".join(
        f"along_{k} * {loading}[at]" for k, loading in enumerate(loadings)
    )
    worst_nm_expr = f"{SHAPE_GRID.start} + {SHAPE_GRID.step} * int(array_position(gaps, array_max(gaps)) - 1)"
    score_expr = let(
        centred=f"zip_with(shape, {array_literal(basis.mean)}, (value, mean) -> value - mean)",
        **projections,
        gaps=f"transform(centred, (value, at) -> abs(value - ({reconstruction_expr})))",
        rms=f"sqrt({array_sum('gaps', 'item * item')} / size(gaps))",
        result=named_struct(
            score=f"IF(rms < {_ROUNDING_TOLERANCE}D, 0D, rms)",
            worst_nm=f"IF(rms < {_ROUNDING_TOLERANCE}D, NULL, {worst_nm_expr})",
        ),
    )
    return shapes.selectExpr("path", f"inline(array({score_expr}))")


def find_anomalies(shapes: DataFrame, median_multiplier: float = 5.0) -> DataFrame:
    """Fit a PCA basis, score the spectra, and flag scores above a multiple of the median."""
    shapes = checkpoint_df(shapes.select("path", "shape"))
    basis = fit_pca_basis(shapes)
    if basis is None:
        return empty_dataframe(
            shapes.sparkSession,
            "path string, score double, worst_nm int, anomalous boolean",
        )
    scores = checkpoint_df(score_shapes(shapes, basis))
    threshold = median_multiplier * compute_global_median(scores, "score")
    return scores.withColumn("anomalous", scores["score"] > threshold)
