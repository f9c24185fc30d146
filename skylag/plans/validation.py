"""Model validation queries: cross-validation, backtesting, residual analysis and calibration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.functions.values import total
from skylag.models.backtest import fit_expanding_window
from skylag.models.linear import fit_least_squares
from skylag.models.metrics import error_metrics
from skylag.models.validation import (
    N_FOLDS,
    TEST_FOLD,
    Folds,
    best_candidate,
    predict_by_group,
)
from skylag.operators.counting import aggregate_values, kth_smallest
from skylag.operators.joins import lookup_join
from skylag.operators.moments import Moments, moments_by
from skylag.operators.sampling import assign_fold, uniform_draw
from skylag.plans.inputs import (
    CORE_COLUMNS,
    read_complete_flights,
    fit_core_model,
    compute_core_moments,
    is_test_flight,
    split_by_holdout,
)
from skylag.plans.regression import late_arrival_classifier
from skylag.schema import CORE_FEATURES, LABEL
from skylag.sources.tables import create_small_df

RIDGE_PENALTIES = (0.0, 0.001, 0.01, 0.1, 1.0)
CALIBRATION_FOLD = 1


def cross_validate_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-fold metrics from 5-fold cross-validation, using one pass to fit all models and one to score."""
    flights = read_complete_flights(spark, data_dir).withColumn(
        "fold", assign_fold("flight_id", N_FOLDS)
    )
    folds = Folds.of(flights, CORE_COLUMNS, "flight_id")
    train_by_fold = {fold: folds.without(fold) for fold in range(N_FOLDS)}
    scored = predict_by_group(
        flights,
        "fold",
        {fold: fit_core_model(train) for fold, train in train_by_fold.items()},
    )
    metrics = scored.groupBy("fold").agg(
        *error_metrics(LABEL, "prediction", "rmse", "mae", "r2")
    )
    fold_sizes = [
        (fold, train.n, folds.parts[fold].n) for fold, train in train_by_fold.items()
    ]
    fold_sizes_df = create_small_df(
        spark, fold_sizes, "fold int, n_train bigint, n_test bigint"
    )
    return fold_sizes_df.join(F.broadcast(metrics), "fold", "left")


def tune_ridge_penalty(
    spark: SparkSession, data_dir: str, penalties: tuple[float, ...] = RIDGE_PENALTIES
) -> DataFrame:
    """Grid-search the ridge penalty with cross-validation, then refit and test the best model, all in one pass."""
    folds = Folds.of(read_complete_flights(spark, data_dir), CORE_COLUMNS, "flight_id")
    rmse_by_penalty = folds.ridge_errors(LABEL, CORE_FEATURES, penalties)
    best_penalty = best_candidate(rmse_by_penalty)
    test_rmse = (
        None
        if best_penalty is None
        else fit_least_squares(folds.train, LABEL, CORE_FEATURES, best_penalty).rmse(
            folds.test
        )
    )
    rows = [
        (
            candidate,
            penalty,
            cv_rmse,
            penalty == best_penalty,
            test_rmse if penalty == best_penalty else None,
        )
        for candidate, (penalty, cv_rmse) in enumerate(rmse_by_penalty.items(), 1)
    ]
    return create_small_df(
        spark,
        rows,
        "candidate int, penalty double, cv_rmse double, is_best boolean, test_rmse double",
    )


def walk_forward_backtest(
    spark: SparkSession, data_dir: str, min_training_rows: int = 100
) -> DataFrame:
    """Return each month's error metrics for a model trained on all earlier months, as it would be in production."""
    dated_flights = read_complete_flights(spark, data_dir).where(
        "flight_year IS NOT NULL AND flight_month BETWEEN 1 AND 12"
    )
    flights = dated_flights.withColumn(
        "month", F.expr("12L * flight_year + flight_month")
    )
    models = fit_expanding_window(flights, "month", LABEL, CORE_FEATURES).where(
        F.col("n_train") >= min_training_rows
    )
    prediction = total(
        F.col("intercept"),
        *(F.col(f"w_{feature}") * F.col(feature) for feature in CORE_FEATURES),
    )
    scored = lookup_join(flights, models, ["month"], "inner").withColumn(
        "prediction", prediction
    )
    return scored.groupBy("flight_year", "flight_month", "n_train").agg(
        F.count("*").alias("n_test"),
        *error_metrics(LABEL, "prediction", "rmse", "mae", "bias"),
    )


def residuals_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear model's test error metrics by carrier, origin, destination and weekday."""
    dimensions = ("unique_carrier", "origin", "dest", "day_of_week")
    train, test = split_by_holdout(read_complete_flights(spark, data_dir))
    prediction = (
        fit_core_model(compute_core_moments(train)).prediction().alias("prediction")
    )
    scored = test.select(
        LABEL,
        prediction,
        *(F.col(dimension).cast("string") for dimension in dimensions),
    )
    metrics = aggregate_values(
        scored,
        dimensions,
        *error_metrics(LABEL, "prediction", "n", "bias", "mae", "rmse"),
    )
    return metrics.withColumnsRenamed({"column_name": "dimension", "value": "segment"})


def prediction_intervals(
    spark: SparkSession, data_dir: str, coverage_percent: int = 90
) -> DataFrame:
    """Return each test flight's prediction with a split-conformal interval, calibrated on a separate fold."""
    flights = read_complete_flights(spark, data_dir).withColumn(
        "fold", assign_fold("flight_id", N_FOLDS)
    )
    folds = Folds.of(flights, CORE_COLUMNS, "flight_id")
    model = fit_core_model(folds.without(TEST_FOLD, CALIBRATION_FOLD))
    scored = flights.withColumn("prediction", model.prediction())
    prediction = F.col("prediction")

    n = folds.parts[CALIBRATION_FOLD].n
    k = (coverage_percent * (n + 1) + 99) // 100
    abs_errors = scored.where(F.col("fold") == CALIBRATION_FOLD).select(
        F.abs(prediction - F.col(LABEL)).alias("error")
    )
    margin = F.lit(
        kth_smallest(abs_errors, "error", k, n) if model.is_fitted and k <= n else None
    )
    test = scored.where(F.col("fold") == TEST_FOLD).select(
        "flight_id", LABEL, "prediction"
    )
    return test.withColumns(
        {"lower_bound": prediction - margin, "upper_bound": prediction + margin}
    )


def learning_curve(
    spark: SparkSession, data_dir: str, n_halvings: int = 10, seed: int = 42
) -> DataFrame:
    """Return the linear model's train and test RMSE as the training set is repeatedly halved.

    This shows whether more training data would help. The samples are nested, so one pass covers them all.
    """
    sample_level = F.least(
        F.floor(-F.log2(uniform_draw(["flight_id"], seed))), F.lit(n_halvings)
    )
    moments_by_level = moments_by(
        read_complete_flights(spark, data_dir),
        CORE_COLUMNS,
        F.when(~is_test_flight(), sample_level),
    )
    test = moments_by_level[None]
    train = Moments.empty(CORE_COLUMNS)
    rows = []
    for halvings in range(n_halvings, -1, -1):
        train += moments_by_level[halvings]
        model = fit_core_model(train)
        rows.append(
            (halvings, 0.5**halvings, train.n, model.rmse(train), model.rmse(test))
        )
    return create_small_df(
        spark,
        rows,
        "halvings int, share double, n_train bigint, train_rmse double, test_rmse double",
    )


def late_arrival_calibration(
    spark: SparkSession, data_dir: str, n_bands: int = 10
) -> DataFrame:
    """Compare predicted and observed late-arrival rates for held-out flights, binned by predicted probability."""
    scored = late_arrival_classifier(spark, data_dir).dropna(subset="p_late")
    probability = F.col("p_late")
    outcome = F.col("is_late").cast("double")
    band = F.least(F.floor(probability * n_bands), F.lit(n_bands - 1)).cast("int")
    return scored.groupBy(band.alias("band")).agg(
        F.count("*").alias("n_flights"),
        F.avg(probability).alias("mean_p_late"),
        F.avg(outcome).alias("late_share"),
        F.avg((probability - outcome) ** 2).alias("brier_score"),
    )
