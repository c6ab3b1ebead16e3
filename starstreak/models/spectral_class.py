"""Stellar classification from spectral shape using linear discriminant analysis (LDA).

The discriminant depends only on sums of cross-products, which are additive across folds. One pass
over the spectra therefore trains both the full model and every cross-validation model.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema

from starstreak.functions.arrays import dot_product
from starstreak.functions.numbers import clamp
from starstreak.functions.sql import aliased_columns, named_struct, with_struct_fields
from starstreak.models.shapes import SHAPE_GRID
from starstreak.operators.batches import to_struct_type, to_numpy_matrix, sum_batches
from starstreak.operators.lookup import broadcast_if_small
from starstreak.scratch import checkpoint_df
from starstreak.sinks.parquet import save_table
from starstreak.sources.parquet import read_parquet

_MODEL_SCHEMA = """fold int, dispersers array<string>,
                   classes array<struct<name: string, bias: double, weights: array<double>>>"""
_ALL_FOLDS = -1
_SHRINKAGE = 1e-4


@dataclass(frozen=True)
class ClassifierTrainingResult:
    """The full and per-fold models, and predictions made with each spectrum's star held out."""

    models: DataFrame
    predictions: DataFrame

    def accuracy(self) -> DataFrame:
        """Return one row with the number of labelled spectra and the out-of-fold accuracy."""
        return self.predictions.agg(
            *aliased_columns(
                n_labelled="count(known_class)",
                accuracy="avg(int(known_class = predicted_class))",
            )
        )

    def save(self, output_dir: str) -> None:
        """Write the tables `class_model` and `class_model_accuracy`."""
        save_table(self.models.where(f"fold = {_ALL_FOLDS}"), output_dir, "class_model")
        save_table(self.accuracy(), output_dir, "class_model_accuracy")


def _with_features(shapes: DataFrame) -> DataFrame:
    """Add `features`: log shape, airmass, a missing-airmass indicator and one-hot disperser.

    Airmass and disperser effects are additive in log space, so a linear model can remove them.
    """
    features_expr = f"""concat(
        transform(shape, value -> ln({clamp("value", "0.02D", "20D")})),
        array({clamp("airmass", "0D", "5D")}, double(airmass IS NULL)),
        transform(dispersers, name -> double(name <=> disperser)))"""
    return with_struct_fields(shapes, named_struct(features=features_expr))


def _fit_linear_discriminant(moments: np.ndarray, class_names: list[str]) -> list[dict]:
    """Fit each class's weights and bias from the cross-products of [features, class indicators]."""
    n_features = len(moments) - len(class_names)
    counts = np.diag(moments)[n_features:]
    present_classes = np.flatnonzero(counts > 0.5)
    if not len(present_classes):
        return []
    counts = counts[present_classes]
    means = moments[n_features + present_classes, :n_features] / counts[:, None]
    within_class_cov = (
        moments[:n_features, :n_features] - (means.T * counts) @ means
    ) / counts.sum()
    weights = np.linalg.solve(
        within_class_cov + _SHRINKAGE * np.eye(n_features), means.T
    ).T
    biases = np.log(counts / counts.sum()) - (weights * means).sum(axis=1) / 2
    return [
        {"name": class_names[index], "bias": bias, "weights": row}
        for index, bias, row in zip(
            present_classes, biases.tolist(), weights.tolist(), strict=True
        )
    ]


def _collect_distinct_values(rows: DataFrame, column: str) -> list[str]:
    return sorted(row[0] for row in rows.select(column).dropna().distinct().collect())


def _assign_stratified_folds(stars: DataFrame, folds: int) -> DataFrame:
    """Assign labelled stars to folds round-robin, stratified by class."""
    class_counts = stars.groupBy("known_class").count()
    offset_expr = "sum(count) OVER (ORDER BY known_class) - count AS start"
    class_offsets = class_counts.selectExpr("known_class", offset_expr)
    rank_expr = "start + row_number() OVER (PARTITION BY known_class ORDER BY xxhash64(target), target)"
    return stars.join(class_offsets, "known_class").selectExpr(
        "target", "known_class", f"int(({rank_expr}) % {folds}) AS fold"
    )


def _train_models(labelled: DataFrame, folds: int) -> DataFrame:
    """Fit the full and per-fold models, with one feature per disperser and one score per class."""
    class_names = _collect_distinct_values(labelled, "known_class")
    dispersers = _collect_distinct_values(labelled, "disperser")
    size = len(SHAPE_GRID) + 2 + len(dispersers) + len(class_names)

    def compute_fold_moments(batch: pa.RecordBatch) -> np.ndarray:
        labels = np.array(batch["known_class"].to_pylist(), dtype=object)
        design_matrix = np.column_stack(
            [
                to_numpy_matrix(batch["features"]),
                *(labels == name for name in class_names),
            ]
        )
        fold_matrices = (
            design_matrix[batch["fold"].to_numpy() == fold] for fold in range(folds)
        )
        return np.stack([matrix.T @ matrix for matrix in fold_matrices])

    examples = _with_features(
        labelled.withColumn("dispersers", lit(dispersers).cast("array<string>"))
    )
    moments = sum_batches(
        examples.select("fold", "known_class", "features"),
        compute_fold_moments,
        (folds, size, size),
    )
    models = [
        {
            "fold": fold,
            "dispersers": dispersers,
            "classes": _fit_linear_discriminant(
                moments[np.arange(folds) != fold].sum(axis=0), class_names
            ),
        }
        for fold in [_ALL_FOLDS, *range(folds)]
    ]
    arrow_schema = to_arrow_schema(to_struct_type(_MODEL_SCHEMA))
    return labelled.sparkSession.createDataFrame(
        pa.Table.from_pylist(models, arrow_schema)
    )


def _predict(shapes_with_folds: DataFrame, models: DataFrame) -> DataFrame:
    score_expr = f"class.bias + {dot_product('features', 'class.weights')}"
    class_scores_expr = f"transform(classes, class -> struct({score_expr}, class.name))"
    features = _with_features(
        shapes_with_folds.join(broadcast_if_small(models), "fold")
    )
    return features.selectExpr(
        *shapes_with_folds.columns,
        f"array_max({class_scores_expr}).name AS predicted_class",
    )


def train_spectral_classifier(
    shapes: DataFrame, targets: DataFrame, folds: int = 10
) -> ClassifierTrainingResult:
    """Train on `compute_spectrum_shapes` output and catalogue labels, then classify every spectrum.

    Folds are grouped by star to prevent leakage between spectra of the same star.
    """
    shapes = checkpoint_df(
        shapes.select("path", "target", "airmass", "disperser", "shape")
    )
    labels = targets.selectExpr("target", "spectral_class AS known_class").dropna()
    observed_stars = labels.join(shapes.select("target").distinct(), "target")
    shapes_with_folds = shapes.join(
        broadcast_if_small(
            checkpoint_df(_assign_stratified_folds(observed_stars, folds))
        ),
        "target",
        "left",
    )
    shapes_with_folds = shapes_with_folds.fillna({"fold": _ALL_FOLDS})
    models = _train_models(shapes_with_folds.where("known_class IS NOT NULL"), folds)
    predictions = _predict(shapes_with_folds, models).select(
        "path", "target", "known_class", "predicted_class"
    )
    return ClassifierTrainingResult(models, checkpoint_df(predictions))


def classify_spectra(
    spark: SparkSession, shapes: DataFrame, model_dir: str
) -> DataFrame:
    """Classify `compute_spectrum_shapes` output with a model saved by `ClassifierTrainingResult`."""
    model = read_parquet(spark, f"{model_dir}/class_model", _MODEL_SCHEMA)
    predictions = _predict(shapes.selectExpr("*", f"{_ALL_FOLDS} AS fold"), model)
    return predictions.select("path", "target", "predicted_class")
