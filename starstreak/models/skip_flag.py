"""Logistic regression that predicts the observers' skip flags from observing conditions."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from starstreak.functions.sql import aliased_columns
from starstreak.scratch import checkpoint_df
from starstreak.sinks.parquet import save_table

# Model features and their valid ranges. Out-of-range values are treated as data entry errors.
FEATURE_RANGES = {
    "airmass": (0, 40),
    "seeing": (0, 30),
    "humidity": (0, 110),
    "pressure": (300, 1100),
    "temperature": (-90, 60),
    "wind": (0, 100),
}

_LABEL_EXPR = "double(skip) AS label"
_UNLABELLED = -1


@dataclass(frozen=True)
class SkipTrainingResult:
    """The model trained on all reviewed entries, and an out-of-sample score for every entry."""

    model: PipelineModel
    scores: DataFrame

    def quality(self) -> DataFrame:
        """Return one row of out-of-fold metrics: count, calibration and ROC AUC."""
        reviewed = self.scores.filter("skip IS NOT NULL").selectExpr(
            _LABEL_EXPR, "p_skip"
        )
        auc = BinaryClassificationEvaluator(rawPredictionCol="p_skip").evaluate(
            reviewed
        )
        return reviewed.agg(
            *aliased_columns(
                n_reviewed="count(*)",
                flagged_share="avg(label)",
                mean_p_skip="avg(p_skip)",
            ),
            when(F.min("label") < F.max("label"), auc).alias("area_under_roc"),
        )

    def save(self, output_dir: str) -> None:
        """Write the model to `skip_model` and its metrics to the `skip_model_quality` table."""
        self.model.write().overwrite().save(f"{output_dir}/skip_model")
        save_table(self.quality(), output_dir, "skip_model_quality")


def _null_if_out_of_range(feature: str) -> str:
    low, high = FEATURE_RANGES[feature]
    return f"IF({feature} BETWEEN {low} AND {high}, {feature}, NULL)"


def _fit_pipeline(reviewed: DataFrame) -> PipelineModel:
    """Fit a logistic regression, imputing missing or out-of-range features with the mean."""
    means = reviewed.agg(
        *aliased_columns(
            **{
                name: f"coalesce(avg({_null_if_out_of_range(name)}), 0D)"
                for name in FEATURE_RANGES
            }
        )
    )
    deviation_exprs = [
        f"coalesce({_null_if_out_of_range(name)} - ({mean:.6f}D), 0D) AS {name}_deviation"
        for name, mean in means.first().asDict().items()
    ]
    feature_stages = [
        SQLTransformer(
            statement=f"SELECT *, {', '.join(deviation_exprs)} FROM __THIS__"
        ),
        VectorAssembler(
            inputCols=[f"{name}_deviation" for name in FEATURE_RANGES],
            outputCol="features",
        ),
    ]
    # Add one pseudo-observation per class (Laplace smoothing) so the fit is defined on any logbook.
    pseudo_observations = reviewed.sparkSession.range(2, numPartitions=1).selectExpr(
        "id = 1 AS skip"
    )
    examples = reviewed.unionByName(pseudo_observations, allowMissingColumns=True)
    training_data = PipelineModel(feature_stages).transform(
        examples.selectExpr("*", _LABEL_EXPR)
    )
    regression = LogisticRegression(family="binomial", regParam=1e-3, tol=1e-5)
    return PipelineModel([*feature_stages, regression.fit(training_data)])


def score_entries(entries: DataFrame, model: PipelineModel) -> DataFrame:
    """Return each entry's tag, flag and `p_skip`, the probability an observer would flag it."""
    p_skip = F.round(vector_to_array("probability")[1], 6).alias("p_skip")
    return model.transform(entries).select("tag", "skip", p_skip)


def load_skip_model(model_dir: str) -> PipelineModel:
    """Load a model written by `SkipTrainingResult.save`, for use with `score_entries`."""
    return PipelineModel.load(f"{model_dir}/skip_model")


def train_skip_model(entries: DataFrame, folds: int = 3) -> SkipTrainingResult:
    """Train the model, scoring reviewed entries out of fold and the rest with the full model."""
    fold_expr = f"IF(skip IS NULL, {_UNLABELLED}, pmod(xxhash64(tag), {folds})) AS fold"
    entries_with_folds = checkpoint_df(
        entries.selectExpr("tag", "skip", *FEATURE_RANGES, fold_expr)
    )
    fold_ids = [_UNLABELLED, *range(folds)]
    training_sets = [
        entries_with_folds.filter(f"fold NOT IN ({_UNLABELLED}, {fold})")
        for fold in fold_ids
    ]
    with ThreadPoolExecutor(len(fold_ids)) as pool:
        fitted = pool.map(
            inheritable_thread_target(entries.sparkSession)(_fit_pipeline),
            training_sets,
        )
        models = dict(zip(fold_ids, fitted, strict=True))
    scores = [
        score_entries(entries_with_folds.filter(f"fold = {fold}"), model)
        for fold, model in models.items()
    ]
    return SkipTrainingResult(
        models[_UNLABELLED], checkpoint_df(reduce(DataFrame.unionByName, scores))
    )
