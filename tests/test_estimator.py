"""Tests for the RecipeRegression estimator: pipelines, tuning, persistence and parity with built-in MLlib stages."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import (
    Binarizer,
    Imputer,
    StringIndexer,
    UnivariateFeatureSelector,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder

from skylag.cli import main
from skylag.flights.pipeline import build_delay_pipeline
from skylag.flights.preparation import prepare
from skylag.flights.recipes import CLASSIC_RECIPE, TIMESTAMP_COLUMNS
from skylag.jobs.recipe_search import DEFAULT_THRESHOLDS, tune_threshold
from skylag.models.estimator import RecipeRegression
from skylag.models.recipe import Recipe, TrainingDataError
from skylag.models.selection import correlation_p_value
from skylag.sources.tables import read_table, create_small_df, get_table_path
from skylag.sources.versions import VersionedFolder
from tests.support import assert_same_rows, fit_reference_model, rmse

PRICE_RECIPE = Recipe(
    "price", ("area", "noise", "district"), filled=("area",), categorical=("district",)
)


@pytest.fixture(scope="module")
def houses(spark):
    """Synthetic house sales whose price depends on area and district."""
    rng, rows = np.random.default_rng(3), []
    for house_id in range(400):
        area = rng.normal(80, 20)
        district = int(rng.choice(3, p=[0.5, 0.3, 0.2]))
        price = 3 * area + 40 * district + rng.normal(0, 10)
        rows.append(
            (
                house_id,
                None if house_id % 9 == 0 else area,
                rng.normal(),
                "abc"[district],
                price,
            )
        )
    return create_small_df(
        spark,
        rows,
        "id bigint, area double, noise double, district string, price double",
    )


def collect_predictions(model, df, key="id"):
    return model.transform(df).select(key, "prediction").collect()


def test_predictions_match_equivalent_mllib_pipeline(houses):
    selector = UnivariateFeatureSelector(
        outputCol="selected", labelCol="price", selectionMode="fpr"
    )
    mllib_stages = [
        Imputer(inputCols=["area"], outputCols=["area"]),
        StringIndexer(inputCol="district", outputCol="index"),
        VectorAssembler(inputCols=["area", "noise", "index"], outputCol="features"),
        selector.setFeatureType("continuous")
        .setLabelType("continuous")
        .setSelectionThreshold(0.05),
        LinearRegression(featuresCol="selected", labelCol="price"),
    ]
    regression = RecipeRegression(
        labelCol="price",
        inputCols=["area", "noise", "district"],
        filledCols=["area"],
        categoricalCols=["district"],
    )
    model = regression.fit(houses)
    assert regression.recipe() == PRICE_RECIPE and model.summary.selected == [
        "area",
        "district",
    ]
    assert_same_rows(
        collect_predictions(model, houses),
        collect_predictions(Pipeline(stages=mllib_stages).fit(houses), houses),
    )
    assert_same_rows(
        collect_predictions(model, houses),
        collect_predictions(model.toStandardModel(houses.schema), houses),
    )


def test_flight_pipeline_matches_direct_fit_before_and_after_saving(
    spark, messy_dir, tmp_path
):
    flights = read_table(spark, messy_dir, "flights")
    expected = (
        CLASSIC_RECIPE.fit(prepare(flights))
        .model.predict(prepare(flights))
        .select("flight_id", "prediction")
        .collect()
    )
    binarizer = Binarizer(threshold=15, inputCol="prediction", outputCol="is_late")
    Pipeline(stages=[*build_delay_pipeline().getStages(), binarizer]).save(
        str(tmp_path / "unfitted")
    )
    model = Pipeline.load(str(tmp_path / "unfitted")).fit(flights)
    assert_same_rows(collect_predictions(model, flights, "flight_id"), expected)
    model.save(str(tmp_path / "fitted"))
    loaded_model = PipelineModel.load(str(tmp_path / "fitted"))
    unlabelled_df = flights.drop("arr_delay")
    assert_same_rows(
        collect_predictions(loaded_model, unlabelled_df, "flight_id"), expected
    )
    assert (
        "is_late" in loaded_model.transform(unlabelled_df).columns
        and loaded_model.stages[1].recipe() == CLASSIC_RECIPE
    )


def test_cross_validator_tunes_any_parameter_inside_a_pipeline(houses, tmp_path):
    regression = RecipeRegression.of(
        PRICE_RECIPE, categoricalCols=[], predictionCol="guess", selectionThreshold=None
    )
    grid = (
        ParamGridBuilder().addGrid(regression.inputCols, [["noise"], ["area"]]).build()
    )
    evaluator = RegressionEvaluator(labelCol="price", predictionCol="guess")
    validator = CrossValidator(
        estimator=Pipeline(stages=[regression]),
        estimatorParamMaps=grid,
        evaluator=evaluator,
        numFolds=2,
    )
    validator.fit(houses).save(str(tmp_path / "tuned"))
    (best_model,) = CrossValidatorModel.load(str(tmp_path / "tuned")).bestModel.stages
    assert (
        list(best_model.fitted.linear.weights) == ["area"]
        and best_model.getSelectionThreshold() is None
    )


def test_threshold_grid_fits_once_and_matches_separate_fits(houses, monkeypatch):
    regression = RecipeRegression.of(PRICE_RECIPE)
    grid = [{regression.selectionThreshold: threshold} for threshold in (0, 1)]
    separate_models = [regression.fit(houses, params).fitted.linear for params in grid]
    fit_calls, original_fit = [], Recipe.fit
    monkeypatch.setattr(
        Recipe, "fit", lambda *args: fit_calls.append(1) or original_fit(*args)
    )
    grid_models = [model.fitted.linear for model in regression.fit(houses, grid)]
    assert len(fit_calls) == 1 and [len(linear.weights) for linear in grid_models] == [
        0,
        3,
    ]
    for actual, expected in zip(grid_models, separate_models):
        assert_same_rows(actual.coefficients(), expected.coefficients())


def reference_classic_rmse(train_pdf, test_pdf, threshold):
    """Return the number of test rows retained by the classic recipe and the RMSE on those rows."""
    fill_values = {
        c: (np.float32 if c in TIMESTAMP_COLUMNS else int)(
            train_pdf[c].astype(float).mean()
        )
        for c in CLASSIC_RECIPE.filled
    }
    counts = {
        column: train_pdf[column].value_counts().items()
        for column in CLASSIC_RECIPE.categorical
    }
    rankings = {
        column: sorted(counts[column], key=lambda item: (-item[1], item[0]))
        for column in counts
    }

    def encode_features(pdf):
        indices = {
            c: pdf[c].map({value: i for i, (value, _) in enumerate(rankings[c])})
            for c in rankings
        }
        return (
            pdf.fillna(fill_values)
            .assign(**indices)[[*CLASSIC_RECIPE.features, "arr_delay"]]
            .dropna()
            .astype(float)
        )

    train = encode_features(train_pdf)
    test = encode_features(test_pdf)
    correlations = (
        train[list(CLASSIC_RECIPE.features)].corrwith(train.arr_delay).dropna()
    )
    selected = [
        name
        for name, r in correlations.items()
        if correlation_p_value(r, len(train) - 2) < threshold
    ]
    return len(test), rmse(fit_reference_model(train, selected)(test), test.arr_delay)


def test_empty_or_invalid_inputs_raise(houses):
    regression = RecipeRegression(labelCol="price", inputCols=["noise"])
    with pytest.raises(TrainingDataError, match="no rows to train"):
        regression.fit(houses.limit(0))
    with pytest.raises(TrainingDataError, match="null or NaN"):
        regression.fit(houses, {regression.labelCol: "area"})
    with pytest.raises(ValueError, match="empty"):
        tune_threshold(regression, houses.where("id % 5 != 1"), "id")
    with pytest.raises(TrainingDataError, match="no rows to test"):
        tune_threshold(regression, houses.where("id % 5 != 0"), "id", [0.05])
    with pytest.raises(ValueError, match="between 0 and 1"):
        regression.setParams(selectionThreshold=5)


def test_tune_command_saves_pipeline_that_scores_raw_flights(
    spark, messy_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("skylag.cli.build_session", lambda: spark)
    table_path = get_table_path(messy_dir, "flights")
    model_dir = str(tmp_path)
    main(
        [
            "tune",
            "--table",
            table_path,
            "--model",
            model_dir,
            "--leak-free",
            "--thresholds",
            "0.01",
        ]
    )
    flights = read_table(spark, messy_dir, "flights").drop("arr_delay")
    scored_df = PipelineModel.load(
        VersionedFolder(spark, model_dir).current().path
    ).transform(flights)
    assert (
        scored_df.dropna(subset="prediction").count()
        == flights.where("cancelled != 1").count()
    )
