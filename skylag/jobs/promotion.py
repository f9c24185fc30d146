"""Retraining on new records and promoting the candidate only if it outperforms the deployed model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.flights.preparation import filter_flown
from skylag.flights.recipes import LIVE_RECIPE
from skylag.functions.values import all_not_null
from skylag.models.metrics import error_metrics
from skylag.models.recipe import RegressionModel
from skylag.schema import LABEL
from skylag.sources.csv_folder import read_flights
from skylag.sources.scratch import cached
from skylag.sources.tables import create_small_df

# A candidate must reduce RMSE by more than this fraction, so rounding error alone never triggers a promotion.
_MIN_IMPROVEMENT = 1e-9
_REPORT_DDL = "model_role string, n_train bigint, n_test bigint, test_rmse double, test_mae double, is_deployed boolean"


def is_in_period(start: tuple[int, int], end: tuple[int, int]) -> Column:
    """Check whether a flight is in the inclusive ``(year, month)`` range. Returns false for undated flights."""
    month_index = F.col("flight_year").cast("long") * 12 + F.col("flight_month")
    is_in_range = month_index.between(
        start[0] * 12 + start[1], end[0] * 12 + end[1]
    ) & F.col("flight_month").between(1, 12)
    return is_in_range.eqNullSafe(True)


def retrain_and_promote(
    history: DataFrame, folder: str, is_test: Column, model_folder: str
) -> DataFrame:
    """Train a candidate on ``history`` plus the folder's records and promote it if it beats the model in ``model_folder``.

    Both models are evaluated on the folder's records that match ``is_test``, and neither is trained on them.
    Publishing is atomic, so an interrupted run leaves the deployed model intact.
    """
    spark = history.sparkSession
    columns = (*LIVE_RECIPE.features, LABEL)

    def filter_usable(flights: DataFrame) -> DataFrame:
        return filter_flown(flights).where(all_not_null(*columns))

    with cached(
        filter_usable(read_flights(spark, folder)).select(
            *columns, is_test.alias("is_test")
        )
    ) as new_flights:
        candidate = LIVE_RECIPE.fit(
            filter_usable(history)
            .select(*columns)
            .union(new_flights.where("NOT is_test").select(*columns))
        ).model
        models = {
            "current": RegressionModel.load(spark, model_folder),
            "candidate": candidate,
        }
        predictions = new_flights.where("is_test").select(
            LABEL, *(m.linear.prediction().alias(role) for role, m in models.items())
        )
        metric_exprs = (
            F.struct(*error_metrics(LABEL, role, "rmse", "mae")).alias(role)
            for role in models
        )
        metrics = predictions.agg(F.count("*").alias("n_test"), *metric_exprs).first()

    current_rmse = metrics.current.rmse
    candidate_rmse = metrics.candidate.rmse
    deployed_role = (
        "candidate"
        if None not in (current_rmse, candidate_rmse)
        and candidate_rmse < current_rmse * (1 - _MIN_IMPROVEMENT)
        else "current"
    )
    if deployed_role == "candidate":
        candidate.save(spark, model_folder)
    train_counts = {
        role: model.encoder.imputer.n_rows for role, model in models.items()
    }
    return create_small_df(
        spark,
        [
            (
                role,
                train_counts[role],
                metrics.n_test,
                *metrics[role],
                role == deployed_role,
            )
            for role in models
        ],
        _REPORT_DDL,
    )
