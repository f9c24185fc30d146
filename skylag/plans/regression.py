"""Queries that fit a model on the training split, then summarize it or score the test split."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.functions.values import finite_or_null
from skylag.models.effects import fit_effects
from skylag.models.linear import fit_elastic_net
from skylag.models.logistic import fit_logistic_regression
from skylag.models.metrics import error_metrics
from skylag.models.per_group import fit_per_group
from skylag.models.recipe import Recipe
from skylag.models.trees import predict_with_trees
from skylag.models.validation import Folds
from skylag.operators.sampling import is_held_out
from skylag.plans.inputs import (
    CORE_COLUMNS,
    read_complete_flights,
    fit_core_model,
    compute_core_moments,
    is_test_flight,
    split_by_holdout,
)
from skylag.schema import (
    CATEGORICAL_FEATURES,
    CORE_FEATURES,
    LABEL,
    LATE_THRESHOLD_MINUTES,
)
from skylag.sources.tables import read_table, create_small_df


def fit_linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress arrival delay on the core features and return the least-squares coefficients."""
    train_df, _ = split_by_holdout(read_complete_flights(spark, data_dir))
    moments = compute_core_moments(train_df)
    rows = [
        (term, coefficient, moments.n)
        for term, coefficient in fit_core_model(moments).coefficients()
    ]
    return create_small_df(
        spark, rows, "term string, coefficient double, n_train bigint"
    )


def predict_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the arrival delay of each test flight with the linear model."""
    train_df, test_df = split_by_holdout(read_complete_flights(spark, data_dir))
    return test_df.select(
        "flight_id",
        LABEL,
        fit_core_model(compute_core_moments(train_df)).prediction().alias("prediction"),
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test metrics for three baselines any model should beat: zero delay, departure delay and training mean."""
    train_df, test_df = split_by_holdout(
        read_complete_flights(spark, data_dir, ["dep_delay"])
    )
    baselines = {
        "on_time": F.lit(0),
        "dep_delay": F.col("dep_delay"),
        "train_mean": F.lit(train_df.agg(F.avg(LABEL)).first()[0]),
    }
    metrics = ("n", "rmse", "mse", "mae", "r2", "explained_variance")
    predictions_df = test_df.select(
        LABEL,
        *(
            prediction.cast("double").alias(name)
            for name, prediction in baselines.items()
        ),
    )
    scores = (
        F.struct(F.lit(name).alias("predictor"), *error_metrics(LABEL, name, *metrics))
        for name in baselines
    )
    return predictions_df.agg(F.array(*scores).alias("scores")).select(
        F.inline("scores")
    )


def elastic_net_model(
    spark: SparkSession, data_dir: str, l1: float = 0.25, l2: float = 0.01
) -> DataFrame:
    """Fit an elastic net and return its standardized weights, objective value and test RMSE."""
    folds = Folds.of(read_complete_flights(spark, data_dir), CORE_COLUMNS, "flight_id")
    train_moments = folds.train
    columns = (
        "intercept",
        *(f"w_{feature}" for feature in CORE_FEATURES),
        "objective",
        "test_rmse",
    )
    values = [None] * len(columns)
    if train_moments.n:
        model = fit_elastic_net(train_moments, LABEL, CORE_FEATURES, l1, l2)
        weights = [
            weight * train_moments.sample_deviation(feature)
            for feature, weight in model.weights.items()
        ]
        objective = model.mse(train_moments) / 2 + sum(
            l1 * abs(weight) + l2 * weight**2 for weight in weights
        )
        values = [
            train_moments.mean_of(LABEL),
            *weights,
            objective,
            model.rmse(folds.test),
        ]
    ddl = ", ".join(["n_train bigint", *(f"{column} double" for column in columns)])
    return create_small_df(spark, [(train_moments.n, *values)], ddl)


def one_hot_ridge_model(
    spark: SparkSession, data_dir: str, penalty: float = 20.0
) -> DataFrame:
    """Evaluate a linear model with ridge-penalized one-hot effects for carrier, aircraft, origin and destination."""
    flights = read_complete_flights(spark, data_dir).select(
        "flight_id", *CORE_COLUMNS, *CATEGORICAL_FEATURES
    )
    is_test = is_test_flight()
    low_cardinality_columns = ("unique_carrier", "origin", "dest")
    model = fit_effects(
        flights.where(~is_test),
        LABEL,
        CORE_FEATURES,
        low_cardinality_columns,
        "tail_num",
        penalty,
    )
    scored_df = model.predict(flights).withColumns(
        {
            "on_train": F.when(~is_test, F.col("prediction")),
            "on_test": F.when(is_test, F.col("prediction")),
        }
    )
    (train_rmse,) = error_metrics(LABEL, "on_train", "rmse")
    test_rmse, test_mae = error_metrics(LABEL, "on_test", "rmse", "mae")
    return scored_df.agg(
        F.count_if(~is_test).alias("n_train"),
        F.count_if(is_test).alias("n_test"),
        F.lit(model.n_effects).cast("bigint").alias("n_effects"),
        train_rmse.alias("train_rmse"),
        test_rmse.alias("test_rmse"),
        test_mae.alias("test_mae"),
    )


def decision_tree_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the arrival delay of each test flight with a single regression tree."""
    return _predict_with_tree_model(spark, data_dir, "tree")


def random_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the arrival delay of each test flight with a random forest."""
    return _predict_with_tree_model(spark, data_dir, "forest")


def boosted_trees_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the arrival delay of each test flight with gradient-boosted trees."""
    return _predict_with_tree_model(spark, data_dir, "boosted")


def late_arrival_classifier(
    spark: SparkSession, data_dir: str, penalty: float = 0.0005
) -> DataFrame:
    """Predict each test flight's probability of arriving late, using logistic regression on takeoff features."""
    train_df, test_df = split_by_holdout(
        read_complete_flights(spark, data_dir).withColumn(
            "is_late", F.col(LABEL) >= LATE_THRESHOLD_MINUTES
        )
    )
    probability = fit_logistic_regression(train_df, "is_late", CORE_FEATURES, penalty)
    return test_df.select("flight_id", "is_late", probability.alias("p_late"))


def per_carrier_models(
    spark: SparkSession, data_dir: str, min_training_rows: int = 30
) -> DataFrame:
    """Fit and evaluate a separate linear model for each carrier with at least ``min_training_rows`` training rows."""
    features = ("dep_delay", "taxi_out")
    flights = read_complete_flights(spark, data_dir, ("unique_carrier", *features))
    models = fit_per_group(
        flights, ["unique_carrier"], LABEL, features, is_test_flight()
    )
    return models.where(F.col("n_train") >= min_training_rows)


def regression_on_other_table(
    spark: SparkSession,
    data_dir: str,
    table: str = "lineitem",
    label: str = "l_extendedprice",
    numeric: tuple[str, ...] = ("l_quantity", "l_discount", "l_tax"),
    categorical: tuple[str, ...] = ("l_returnflag", "l_linestatus"),
    split_key: str = "l_orderkey",
) -> DataFrame:
    """Run imputation, indexing, feature selection, training and evaluation on any table (``lineitem`` by default)."""
    recipe = Recipe(
        label=label,
        features=(*numeric, *categorical),
        filled=numeric,
        categorical=categorical,
        required=numeric,
        invalid_categories="skip",
        learn_from_test_rows=True,
    )
    labelled_df = read_table(spark, data_dir, table).where(
        finite_or_null(F.col(label)).isNotNull()
    )
    return recipe.fit(labelled_df, is_held_out(split_key)).report(spark)


def _predict_with_tree_model(
    spark: SparkSession, data_dir: str, family: str
) -> DataFrame:
    train_df, test_df = split_by_holdout(
        read_complete_flights(spark, data_dir).select("flight_id", *CORE_COLUMNS)
    )
    scored_df = predict_with_trees(
        family, train_df, test_df, LABEL, CORE_FEATURES, "flight_id"
    )
    return scored_df.select("flight_id", LABEL, "prediction")
