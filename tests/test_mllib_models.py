"""Tests for the tree models, the classifier and model selection, evaluated on held-out flights."""

import threading

import numpy as np
import pytest
from skylag.plans import regression, validation
from skylag.schema import CORE_FEATURES
from tests.support import (
    fit_reference_model,
    load_complete_cases,
    flight,
    records,
    rmse,
    run_sql,
    write_tables,
)

TREE_QUERIES = [
    regression.decision_tree_model,
    regression.random_forest_model,
    regression.boosted_trees_model,
]


@pytest.mark.parametrize("query", TREE_QUERIES)
def test_tree_model_error_is_close_to_least_squares(spark, sample_dir, query):
    rows = load_complete_cases(sample_dir).sort_values("flight_id")
    train = rows[rows.fold != 0]
    test = rows[rows.fold == 0]
    scored = query(spark, sample_dir).toArrow().to_pandas().sort_values("flight_id")
    assert list(scored.flight_id) == list(test.flight_id) and list(
        scored.arr_delay
    ) == list(test.arr_delay)
    baseline_mse = rmse(train.arr_delay.mean(), test.arr_delay) ** 2
    reference_mse = rmse(fit_reference_model(train)(test), test.arr_delay) ** 2
    assert baseline_mse - rmse(scored.prediction, test.arr_delay) ** 2 >= 0.9 * (
        baseline_mse - reference_mse
    )
    if query is not regression.boosted_trees_model:
        assert scored.prediction.between(
            train.arr_delay.min(), train.arr_delay.max()
        ).all()
    if query is regression.decision_tree_model:
        assert scored.prediction.nunique() <= 256


def test_held_out_labels_do_not_leak_into_random_forest(spark, messy_dir, tmp_path):
    shift_sql = "SELECT * REPLACE (arr_delay + if(flight_id % 5 = 0, 500, 0) AS arr_delay) FROM flights ORDER BY 1 DESC"
    shifted_dir = write_tables(tmp_path, flights=records(run_sql(messy_dir, shift_sql)))
    original_predictions, shifted_predictions = (
        dict(regression.random_forest_model(spark, path).drop("arr_delay").collect())
        for path in (messy_dir, shifted_dir)
    )
    assert original_predictions == pytest.approx(shifted_predictions)


@pytest.mark.parametrize("query", TREE_QUERIES)
def test_tree_model_trained_on_one_row_predicts_its_label(spark, tmp_path, query):
    data_dir = write_tables(
        tmp_path,
        flights=[
            flight(1, arr_delay=7),
            flight(5, dep_delay=2**31 - 1, taxi_out=-(2**31)),
        ],
    )
    assert query(spark, data_dir).collect() == [(5, 10, 7.0)]


@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir"])
def test_classifier_matches_newtons_method(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = load_complete_cases(data_dir).sort_values("flight_id")
    x = rows[list(CORE_FEATURES)]
    is_train = (rows.fold != 0).to_numpy()
    z = np.column_stack(
        [np.ones(len(rows)), (x - x[is_train].mean()) / x[is_train].std()]
    )
    is_late = (rows.arr_delay >= 15).to_numpy()
    weights = np.zeros(5)
    penalty = np.diag([0.0] + [0.001] * 4)
    for _ in range(30):
        p = 1 / (1 + np.exp(-z[is_train] @ weights))
        gradient = (
            z[is_train].T @ (p - is_late[is_train]) / is_train.sum() + penalty @ weights
        )
        weights -= np.linalg.solve(
            z[is_train].T * (p * (1 - p)) @ z[is_train] / is_train.sum() + penalty,
            gradient,
        )
    scored = (
        regression.late_arrival_classifier(spark, data_dir)
        .toArrow()
        .to_pandas()
        .sort_values("flight_id")
    )
    assert list(scored.is_late) == list(is_late[~is_train])
    assert scored.p_late.to_numpy() == pytest.approx(
        1 / (1 + np.exp(-z[~is_train] @ weights)), abs=5e-4
    )


@pytest.mark.parametrize(("delay", "chance"), [(0, 0.0), (15, 1.0)])
def test_single_class_classifier_predicts_zero_or_one(spark, tmp_path, delay, chance):
    flights = [
        flight(flight_id, arr_delay=delay, dep_delay=flight_id)
        for flight_id in range(1, 6)
    ]
    assert (
        regression.late_arrival_classifier(
            spark, write_tables(tmp_path, flights=flights)
        )
        .first()
        .p_late
        == chance
    )


def test_late_arrival_probabilities_are_calibrated(spark, sample_dir):
    test = load_complete_cases(sample_dir).query("fold == 0")
    bands = validation.late_arrival_calibration(spark, sample_dir).toArrow().to_pandas()
    assert bands.n_flights.sum() == len(test)
    assert bands.n_flights @ bands.late_share == pytest.approx(
        (test.arr_delay >= 15).sum()
    )
    assert list(np.floor(10 * bands.mean_p_late)) == list(bands.band)
    assert (
        np.average(abs(bands.mean_p_late - bands.late_share), weights=bands.n_flights)
        < 0.03
    )
