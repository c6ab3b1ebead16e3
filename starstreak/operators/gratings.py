"""Join disperser properties to samples and exposures."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starstreak.functions.numbers import finite_or_null, positive_or_null
from starstreak.functions.optics import grating_wavelength
from starstreak.operators.lookup import broadcast_if_small


def _join_positive_disperser_values(
    rows: DataFrame, dispersers: DataFrame, **source_columns: str
) -> DataFrame:
    value_exprs = [
        f"{positive_or_null(source)} AS {alias}"
        for alias, source in source_columns.items()
    ]
    return rows.join(
        broadcast_if_small(dispersers.selectExpr("disperser", *value_exprs)),
        "disperser",
        "left",
    )


def with_geometry(
    rows: DataFrame, dispersers: DataFrame, pixel_mm: float | None = None
) -> DataFrame:
    """Add the three grating equation parameters, each null if missing or not positive.

    If given, the camera's `pixel_mm` overrides the value for every disperser.
    """
    if pixel_mm is not None:
        dispersers = dispersers.withColumn("pixel_mm", lit(float(pixel_mm)))
    columns = ("lines_per_mm", "distance_mm", "pixel_mm")
    return _join_positive_disperser_values(
        rows, dispersers, **{name: name for name in columns}
    )


def with_nominal_throughput(rows: DataFrame, dispersers: DataFrame) -> DataFrame:
    """Add `nominal`, the disperser's nominal throughput; null unless it is positive."""
    return _join_positive_disperser_values(rows, dispersers, nominal="throughput")


def recalibrate_wavelengths(samples: DataFrame, dispersers: DataFrame) -> DataFrame:
    """Recompute each sample's wavelength from the current geometry, also keeping the saved value."""
    return with_geometry(samples, dispersers).selectExpr(
        "path",
        "d",
        "disperser",
        f"{finite_or_null('lambda_nm')} AS saved_lambda_nm",
        f"{grating_wavelength('d', finite_or_null('cx'))} AS lambda_nm",
    )
