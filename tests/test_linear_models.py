"""Tests for moments and the models derived from them, compared with reference fits on the raw rows."""

import math
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import UnivariateFeatureSelector, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from skylag.models.effects import fit_effects
from skylag.models.linear import fit_least_squares
from skylag.models.per_group import fit_per_group
from skylag.models.selection import (
    coefficient_tests,
    correlation_p_value,
    f_test,
    forward_selection,
    select_significant_features,
    variance_inflation_factor,
)
from skylag.operators.moments import Moments, moments_by, compute_moments
from skylag.operators.sampling import uniform_draw
from skylag.plans import regression, selection, validation
from skylag.plans.inputs import read_complete_flights
from skylag.schema import CATEGORICAL_FEATURES, CORE_FEATURES, NUMERIC_FEATURES
from tests.support import (
    assert_same_rows,
    fit_reference_model,
    load_complete_cases,
    flight,
    records,
    rmse,
    run_sql,
    write_tables,
)


@pytest.fixture(params=["sample", "messy"])
def filled_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def awkward(spark):
    """Matching pandas and Spark DataFrames with constant, collinear, large-offset and weakly predictive features."""
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(
        {
            "x": rng.normal(size=400),
            "weak": rng.normal(size=400),
            "noise": rng.normal(size=400),
        }
    )
    pdf = pdf.assign(
        constant=0.1,
        twice=2 * pdf.x,
        epoch=1.2e9 + rng.integers(0, 9, 400),
        group=np.arange(400) % 3,
    )
    pdf["y"] = (
        3 * pdf.x + 0.6 * pdf.weak + 0.5 * (pdf.epoch - 1.2e9) + rng.normal(size=400)
    )
    return pdf, spark.createDataFrame(pdf)


def sides(data_dir, features=CORE_FEATURES):
    pdf = load_complete_cases(data_dir, features)
    return pdf[pdf.fold != 0], pdf[pdf.fold == 0]


def test_merged_moments_preserve_precision_with_large_offsets(awkward):
    pdf, df = awkward
    columns = ["x", "constant", "epoch", "y"]
    merged = Moments.merged(columns, moments_by(df, columns, F.col("group")).values())
    assert merged.n == 400 and not merged.varies("constant")
    assert merged.mean == pytest.approx(pdf[columns].mean().to_numpy(), rel=1e-12)
    assert merged.scatter == pytest.approx(
        pdf[columns].cov().to_numpy() * 399, rel=1e-6, abs=1e-9
    )


def test_missing_value_invalidates_only_its_own_column(awkward):
    moments = compute_moments(
        awkward[1].withColumn("gappy", F.when(F.col("x") > -2, F.col("x"))),
        ["gappy", "x", "y"],
    )
    assert not moments.is_complete("gappy") and not moments.varies("gappy")
    assert fit_least_squares(moments, "y", ["gappy", "x"]).weights[
        "x"
    ] == pytest.approx(3, abs=0.3)


def test_singular_fit_is_still_a_least_squares_solution(awkward):
    pdf, df = awkward
    features = ["x", "twice", "constant", "epoch"]
    moments = compute_moments(df, [*features, "y"])
    model = fit_least_squares(moments, "y", features)
    assert model.rmse(moments) == pytest.approx(
        rmse(fit_reference_model(pdf, ["x", "epoch"], "y")(pdf), pdf.y)
    )
    assert variance_inflation_factor(moments, "x", ["twice", "epoch"]) is None
    assert variance_inflation_factor(moments, "constant", ["x"]) is None
    assert f_test(moments, "x", "twice").f_score is None
    assert [
        name for name, _ in forward_selection(moments, "twice", ["y", "x", "epoch"])
    ] == ["x"]


def test_selection_fit_and_metrics_match_mllib(awkward):
    df = awkward[1]
    features = ["noise", "x", "weak", "constant"]
    moments = compute_moments(df, [*features, "y"])
    selected = select_significant_features(moments, "y", features)
    model = fit_least_squares(moments, "y", selected)

    selector = UnivariateFeatureSelector(
        featuresCol="all", outputCol="features", labelCol="y", selectionMode="fpr"
    )
    assembled_df = VectorAssembler(inputCols=features, outputCol="all").transform(df)
    selector_model = (
        selector.setFeatureType("continuous")
        .setLabelType("continuous")
        .fit(assembled_df)
    )
    mllib_model = LinearRegression(labelCol="y").fit(
        selector_model.transform(assembled_df)
    )
    assert (
        selected
        == [features[i] for i in sorted(selector_model.selectedFeatures)]
        == ["x", "weak"]
    )
    assert [model.intercept, *model.weights.values()] == pytest.approx(
        [mllib_model.intercept, *mllib_model.coefficients]
    )
    scored_df = mllib_model.transform(selector_model.transform(assembled_df))
    for metric in ("rmse", "r2"):
        assert getattr(model, metric)(moments) == pytest.approx(
            RegressionEvaluator(labelCol="y", metricName=metric).evaluate(scored_df)
        )


@pytest.mark.parametrize(
    ("degrees", "t", "p_value"),
    [
        (1, 12.706204736, 0.05),
        (2, 4.302652730, 0.05),
        (10, 3.169272673, 0.01),
        (120, 1.979930405, 0.05),
        (10**12, 1.959963985, 0.05),
        (7, 0, 1),
    ],
)
def test_p_values_match_students_t_table(degrees, t, p_value):
    assert correlation_p_value(
        -t / math.sqrt(t * t + degrees), degrees
    ) == pytest.approx(p_value, rel=1e-7)


def test_fit_per_group_supports_multiple_features_and_returns_null_for_singular_groups(
    awkward,
):
    pdf, df = awkward
    features = ["x", "weak", "epoch"]
    df = df.withColumn(
        "weak", F.when(F.col("group") == 2, 3 * F.col("x") + 1).otherwise(F.col("weak"))
    )
    models = {
        row["group"]: row
        for row in records(
            fit_per_group(df, ["group"], "y", features, F.col("noise") > 1)
        )
    }
    assert (
        models[2]["intercept"] is None
        and models[2]["w_x"] is None
        and models[2]["test_rmse"] is None
    )
    train = pdf[(pdf.group == 0) & (pdf.noise <= 1)]
    test = pdf[(pdf.group == 0) & (pdf.noise > 1)]
    assert models[0]["test_rmse"] == pytest.approx(
        rmse(fit_reference_model(train, features, "y")(test), test.y), rel=1e-5
    )


def test_collinearity(spark, filled_dir):
    not_null_filter = " AND ".join(f"{name} IS NOT NULL" for name in NUMERIC_FEATURES)
    pdf = run_sql(
        filled_dir,
        f"SELECT {', '.join(NUMERIC_FEATURES)} FROM flights WHERE cancelled <> 1 AND {not_null_filter}",
    ).to_pandas()
    expected = [
        (name, len(pdf), float(vif))
        for name, vif in zip(NUMERIC_FEATURES, np.diag(np.linalg.inv(pdf.corr())))
    ]
    assert_same_rows(
        selection.feature_collinearity(spark, filled_dir).collect(), expected
    )


def test_principal_components(spark, filled_dir):
    pdf = (
        run_sql(
            filled_dir,
            f"SELECT {', '.join(CORE_FEATURES)} FROM flights WHERE cancelled <> 1",
        )
        .to_pandas()
        .dropna()
    )
    components = sorted(selection.principal_components(spark, filled_dir).collect())
    eigenvalues = np.array([row.eigenvalue for row in components])
    eigenvectors = np.array([row[3:] for row in components])
    assert (
        list(eigenvalues) == sorted(eigenvalues, reverse=True)
        and (eigenvectors[:, 0] > 0).all()
    )
    assert sum(row.variance_share for row in components) == pytest.approx(1)
    assert eigenvectors @ eigenvectors.T == pytest.approx(np.eye(4), abs=1e-9)
    assert eigenvectors.T @ np.diag(eigenvalues) @ eigenvectors == pytest.approx(
        pdf.corr().to_numpy(), abs=1e-9
    )


def test_forward_selection(spark, filled_dir):
    train, test = sides(filled_dir, NUMERIC_FEATURES)
    selected, current_rmse, expected = [], train.arr_delay.std(ddof=0), []
    while len(selected) < len(NUMERIC_FEATURES):
        models = {
            name: fit_reference_model(train, [*selected, name])
            for name in NUMERIC_FEATURES
            if name not in selected
        }
        best_rmse, best_feature = min(
            (rmse(predict(train), train.arr_delay), name)
            for name, predict in models.items()
        )
        if best_rmse >= current_rmse * 0.9999:
            break
        selected, current_rmse = [*selected, best_feature], best_rmse
        expected.append(
            (
                len(selected),
                best_feature,
                current_rmse,
                rmse(models[best_feature](test), test.arr_delay),
            )
        )
    assert_same_rows(
        selection.forward_feature_selection(spark, filled_dir).collect(), expected
    )


def test_drop_column_feature_importance(spark, filled_dir):
    train, test = sides(filled_dir, NUMERIC_FEATURES)

    def rmse_without(name):
        return rmse(
            fit_reference_model(
                train, [other for other in NUMERIC_FEATURES if other != name]
            )(test),
            test.arr_delay,
        )

    ranking = sorted(NUMERIC_FEATURES, key=rmse_without, reverse=True)
    expected = [
        (name, rmse_without(None), rmse_without(name), rank)
        for rank, name in enumerate(ranking, 1)
    ]
    assert_same_rows(
        selection.feature_importance_by_removal(spark, filled_dir).collect(), expected
    )


def test_ridge_grid_search(spark, filled_dir):
    train, test = sides(filled_dir)

    def ridge_rmse(penalty, train_pdf, eval_pdf):
        return rmse(
            fit_reference_model(train_pdf, ridge=penalty)(eval_pdf), eval_pdf.arr_delay
        )

    cv_rmse = {
        penalty: float(
            np.mean(
                [
                    ridge_rmse(
                        penalty, train[train.fold != fold], train[train.fold == fold]
                    )
                    for fold in range(1, 5)
                ]
            )
        )
        for penalty in (0.0, 0.001, 0.01, 0.1, 1.0)
    }
    best = min(cv_rmse, key=cv_rmse.get)
    expected = [
        (
            i,
            penalty,
            cv_rmse[penalty],
            penalty == best,
            ridge_rmse(best, train, test) if penalty == best else None,
        )
        for i, penalty in enumerate(cv_rmse, 1)
    ]
    assert_same_rows(
        validation.tune_ridge_penalty(spark, filled_dir).collect(), expected
    )


def test_backtest_fits_on_earlier_months_only(spark, filled_dir):
    pdf = (
        load_complete_cases(filled_dir)
        .dropna(subset="flight_year")
        .query("1 <= flight_month <= 12")
    )
    expected = []
    for (year, month), test in pdf.groupby(["flight_year", "flight_month"]):
        train = pdf[
            (pdf.flight_year < year)
            | ((pdf.flight_year == year) & (pdf.flight_month < month))
        ]
        if len(train) >= 100:
            errors = fit_reference_model(train)(test) - test.arr_delay
            expected.append(
                (
                    int(year),
                    int(month),
                    len(train),
                    len(test),
                    rmse(errors, 0),
                    float(errors.abs().mean()),
                    float(errors.mean()),
                )
            )
    assert_same_rows(
        validation.walk_forward_backtest(spark, filled_dir).collect(), expected
    )


def test_elastic_net_matches_brute_force_search_over_sign_patterns(spark, filled_dir):
    train, test = sides(filled_dir)
    x = train[list(CORE_FEATURES)]
    y = train.arr_delay.to_numpy(float)
    z = ((x - x.mean()) / x.std()).to_numpy(float)

    def objective(weights):
        return (
            np.mean((y.mean() + z @ weights - y) ** 2) / 2
            + 0.25 * np.abs(weights).sum()
            + 0.01 * weights @ weights
        )

    def solve_stationary_point(signs):
        weights, active = np.zeros(4), z[:, signs != 0]
        hessian = active.T @ active / len(y) + 0.02 * np.eye(active.shape[1])
        weights[signs != 0] = np.linalg.solve(
            hessian, active.T @ y / len(y) - 0.25 * signs[signs != 0]
        )
        return weights

    best_weights = min(
        (
            solve_stationary_point(np.array(signs))
            for signs in product((-1, 0, 1), repeat=4)
        ),
        key=objective,
    )
    predictions = (
        y.mean()
        + ((test[list(CORE_FEATURES)] - x.mean()) / x.std()).to_numpy(float)
        @ best_weights
    )
    expected = (
        len(y),
        y.mean(),
        *best_weights,
        objective(best_weights),
        rmse(predictions, test.arr_delay),
    )
    assert tuple(
        regression.elastic_net_model(spark, filled_dir).first()
    ) == pytest.approx(expected, abs=1e-7)


def fit_dense_ridge(train, categorical_columns):
    """Fit ridge regression on a dense one-hot design matrix; return its prediction function and number of effects."""
    effects = [
        (column, value)
        for column in categorical_columns
        for value in train[column].dropna().unique()
    ]

    def build_design_matrix(pdf):
        indicators = [
            (pdf[column] == value).to_numpy(float) for column, value in effects
        ]
        return np.column_stack(
            [np.ones(len(pdf)), pdf[list(CORE_FEATURES)].to_numpy(float), *indicators]
        )

    x = build_design_matrix(train)
    weights = np.linalg.solve(
        x.T @ x + np.diag([0.0] * 5 + [20.0] * len(effects)),
        x.T @ train.arr_delay.to_numpy(float),
    )
    return (lambda pdf: build_design_matrix(pdf) @ weights), len(effects)


def test_one_hot_ridge_matches_dense_solution(spark, data_dir):
    train, test = sides(data_dir)
    expected = (0, 0, 0, None, None, None)
    if len(train):
        predict, n_effects = fit_dense_ridge(train, CATEGORICAL_FEATURES)
        errors = predict(test) - test.arr_delay
        expected = (
            len(train),
            len(test),
            n_effects,
            rmse(predict(train), train.arr_delay),
            rmse(errors, 0),
            float(errors.abs().mean()),
        )
    assert_same_rows(
        regression.one_hot_ridge_model(spark, data_dir).collect(), [expected]
    )


def test_effects_model_predictions_match_dense_solution(spark, messy_dir):
    pdf = load_complete_cases(messy_dir).sort_values("flight_id")
    flights = read_complete_flights(spark, messy_dir)
    model = fit_effects(flights, "arr_delay", CORE_FEATURES, ["dest"], "tail_num", 20.0)
    predictions = [
        row["prediction"]
        for row in records(model.predict(flights).orderBy("flight_id"))
    ]
    assert predictions == pytest.approx(
        fit_dense_ridge(pdf, ["dest", "tail_num"])[0](pdf), abs=1e-5
    )


def test_reports_handle_empty_input(spark, empty_dir):
    assert regression.elastic_net_model(spark, empty_dir).collect() == [
        (0, *[None] * 7)
    ]
    assert [
        row[2:] for row in validation.tune_ridge_penalty(spark, empty_dir).collect()
    ] == [(None, False, None)] * 5
    assert [
        row[1:] for row in selection.feature_collinearity(spark, empty_dir).collect()
    ] == [(0, None)] * 6
    for query in (
        selection.principal_components,
        selection.forward_feature_selection,
        selection.feature_importance_by_removal,
        selection.select_features_fpr,
        validation.walk_forward_backtest,
    ):
        assert query(spark, empty_dir).collect() == []


def test_coefficient_significance_matches_mllib(spark, filled_dir):
    train = read_complete_flights(spark, filled_dir, NUMERIC_FEATURES).where(
        "flight_id % 5 != 0"
    )
    assembled_df = VectorAssembler(
        inputCols=list(NUMERIC_FEATURES), outputCol="features"
    ).transform(train)
    mllib_model = LinearRegression(labelCol="arr_delay").fit(assembled_df)
    summary = mllib_model.summary
    coefficients = [*mllib_model.coefficients.tolist(), mllib_model.intercept]
    columns = (
        coefficients,
        summary.coefficientStandardErrors,
        summary.tValues,
        summary.pValues,
    )
    expected = zip([*NUMERIC_FEATURES, "intercept"], *columns)
    assert_same_rows(
        selection.coefficient_significance(spark, filled_dir).collect(),
        expected,
        tolerance=1e-6,
    )


def test_coefficient_statistics_are_none_for_singular_fit(awkward):
    moments = compute_moments(awkward[1], ["x", "twice", "y"])
    assert set(
        coefficient_tests(
            moments, fit_least_squares(moments, "y", ["x", "twice"])
        ).values()
    ) == {(None,) * 3}


def test_learning_curve_fits_on_nested_random_subsets(spark, filled_dir):
    draws = dict(
        read_complete_flights(spark, filled_dir)
        .select("flight_id", uniform_draw(["flight_id"], 42))
        .collect()
    )
    train, test = sides(filled_dir)
    for row in validation.learning_curve(spark, filled_dir, n_halvings=5).collect():
        subset = train[train.flight_id.map(draws) <= row.share]
        predict = fit_reference_model(subset)
        assert row[2:] == pytest.approx(
            (
                len(subset),
                rmse(predict(subset), subset.arr_delay),
                rmse(predict(test), test.arr_delay),
            )
        )


def test_backtest_handles_extreme_years_with_constant_and_collinear_features(
    spark, tmp_path
):
    years = [-(2**31), 1, 2008, 2**31 - 1]
    flights = [
        flight(
            i,
            flight_year=years[i % 4],
            dep_delay=i,
            taxi_out=2 * i,
            arr_delay=3 * i + 1,
        )
        for i in range(400)
    ]
    monthly_metrics = validation.walk_forward_backtest(
        spark, write_tables(tmp_path, flights=flights)
    ).collect()
    assert_same_rows(
        monthly_metrics,
        [(year, 1, 100 * i, 100, 0.0, 0.0, 0.0) for i, year in enumerate(years) if i],
        1e-6,
    )


def test_nearly_collinear_timestamps_over_twenty_years_match_reference_fit(spark):
    rng = np.random.default_rng(5)
    scheduled = rng.uniform(5.4e8, 5.4e8 + 20 * 365 * 86_400, 5000)
    departure = scheduled + 60 * rng.exponential(10, 5000)
    arrival = scheduled + 60 * rng.uniform(40, 300, 5000)
    pdf = pd.DataFrame({"left": departure, "scheduled": scheduled, "lands": arrival})
    pdf["arr_delay"] = (departure - scheduled) / 60 + rng.normal(0, 3, 5000)
    features = ["left", "scheduled", "lands"]
    moments = compute_moments(spark.createDataFrame(pdf), list(pdf))
    expected_rmse = rmse(fit_reference_model(pdf, features)(pdf), pdf.arr_delay)
    model = fit_least_squares(moments, "arr_delay", features)
    predictions = model.intercept + pdf[features].to_numpy() @ list(
        model.weights.values()
    )
    assert rmse(predictions, pdf.arr_delay) == pytest.approx(expected_rmse, rel=1e-3)
