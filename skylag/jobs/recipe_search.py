"""Tune the recipe's feature selection threshold by cross-validation, refitting every stage in each fold."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.models.estimator import RecipeModel, RecipeRegression
from skylag.models.metrics import error_metrics
from skylag.models.recipe import TrainingDataError
from skylag.models.validation import N_FOLDS, TEST_FOLD, TRAINING_FOLDS, best_candidate
from skylag.operators.sampling import assign_fold
from skylag.sources.tables import create_small_df

DEFAULT_THRESHOLDS = (0.001, 0.05, 0.5)

# Errors within this relative tolerance are treated as a tie, which goes to the stricter threshold.
_TIE_TOLERANCE = 1e-7
_REPORT_DDL = "threshold double, n_scored bigint, cv_rmse double, is_best boolean, test_rmse double"


class TunedRecipe(NamedTuple):
    """The best model, refitted on all training folds, and a report with one row per threshold."""

    model: RecipeModel
    report: DataFrame


def tune_threshold(
    regression: RecipeRegression,
    df: DataFrame,
    split_key: str,
    thresholds: Sequence[float] = DEFAULT_THRESHOLDS,
) -> TunedRecipe:
    """Cross-validate the thresholds on four folds of ``split_key``, and evaluate the best model once on the fifth.

    Test rows are never used for fitting or model selection. ``n_scored`` counts the validation rows the recipe kept.
    Rows with a null key are excluded. Raises an error if any fit or evaluation has no rows.
    """
    label_col = regression.getLabelCol()
    prediction_col = regression.getPredictionCol()
    fold = assign_fold(split_key, N_FOLDS)
    thresholds = sorted(set(map(float, thresholds)))
    train_df = df.where(fold != TEST_FOLD).withColumn(
        "_fold", fold - min(TRAINING_FOLDS)
    )
    cv_model = CrossValidator(
        estimator=regression,
        estimatorParamMaps=ParamGridBuilder()
        .addGrid(regression.selectionThreshold, thresholds)
        .build(),
        evaluator=RegressionEvaluator(
            labelCol=label_col, predictionCol=prediction_col, metricName="rmse"
        ),
        numFolds=len(TRAINING_FOLDS),
        foldCol="_fold",
        parallelism=len(thresholds),
        collectSubModels=True,
    ).fit(train_df)
    cv_rmse = dict(zip(thresholds, map(float, cv_model.avgMetrics)))
    best = best_candidate(cv_rmse, _TIE_TOLERANCE)
    model = cv_model.bestModel
    if model.getSelectionThreshold() != best:
        model = regression.fit(train_df, {regression.selectionThreshold: best})

    (test_rmse,) = (
        model.transform(df.where(fold == TEST_FOLD))
        .agg(*error_metrics(label_col, prediction_col, "rmse"))
        .first()
    )
    if test_rmse is None:
        raise TrainingDataError("There are no rows to test on")
    # The rows a model keeps depend on its vocabularies, not its threshold, so one model per fold is enough.
    scored_dfs = (
        models[0].transform(train_df.where(F.col("_fold") == i))
        for i, models in enumerate(cv_model.subModels)
    )
    n_scored = reduce(DataFrame.unionByName, scored_dfs).count()
    report = [
        (t, n_scored, rmse, t == best, test_rmse if t == best else None)
        for t, rmse in cv_rmse.items()
    ]
    return TunedRecipe(model, create_small_df(df.sparkSession, report, _REPORT_DDL))
