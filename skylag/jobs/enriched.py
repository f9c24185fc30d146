"""Delay model trained on flights enriched with weather, aircraft, airport and schedule data.

Departure delay and taxi time explain most of an arrival delay. A *baseline* model fits that part,
and its residuals are target-encoded by carrier, airport, route and service. The encodings and
the other features feed a ridge regression whose penalty is tuned by cross-validation.

Each cross-validation *split* holds out one fold and has its own baseline and encodings. Within a split,
encodings are computed out-of-fold to avoid target leakage. The split that holds out the test fold
produces the final model.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.concurrency import run_concurrently
from skylag.flights import features, traffic
from skylag.flights.preparation import select_takeoff_features
from skylag.flights.recipes import LEAK_FREE_RECIPE, prepare_leak_free
from skylag.models.linear import LinearModel, fit_least_squares
from skylag.models.recipe import TrainingDataError
from skylag.models.validation import (
    N_FOLDS,
    TEST_FOLD,
    TRAINING_FOLDS,
    Folds,
    best_candidate,
    mean_error,
)
from skylag.operators.counting import aggregate_values
from skylag.operators.imputation import MeanImputer
from skylag.operators.joins import lookup_join
from skylag.operators.measured import Measured, checkpoint_and_measure_by_value
from skylag.operators.moments import Moments, moments_by
from skylag.operators.sampling import assign_fold, is_held_out
from skylag.schema import (
    CATEGORICAL_FEATURES,
    CORE_FEATURES,
    DATE_PART_COLUMNS,
    LABEL,
    WEATHER_COLUMNS,
)
from skylag.sources.filesystem import join_path, without_wildcards
from skylag.sources.partitions import UnpartitionedTable
from skylag.sources.scratch import checkpoint_to_scratch
from skylag.sources.tables import create_small_df
from skylag.sources.versions import VersionedFolder

PENALTIES = (0.0, 0.0001, 0.001, 0.01, 0.1)
SMOOTHING_ROWS = 10

_SPLITS = range(N_FOLDS)
_FLIGHT_INPUTS = (
    *DATE_PART_COLUMNS,
    "crs_dep_time",
    "crs_arr_time",
    "flight_num",
    *CATEGORICAL_FEATURES,
)
# SQL expressions for the target-encoded grouping keys and for the label-independent features.
_GROUPINGS = {
    **{name: name for name in ("unique_carrier", "origin", "dest", "route")},
    "service": "concat(unique_carrier, ' ', flight_num)",
}
_PLAIN_FEATURES = {
    **{
        name: name
        for name in (
            *CORE_FEATURES,
            *WEATHER_COLUMNS,
            "n_nearby",
            "dep_hour",
            "block_minutes",
        )
    },
    **{name: name for name in ("great_circle_miles", "eastward_degrees", "plane_age")},
    "weekend": "int(is_weekend)",
    "known_carrier": "int(carrier_name IS NOT NULL)",
    "no_planned_time": "int(crs_elapsed_time IS NULL OR crs_elapsed_time <= 0)",
    "recoverable_delay": "least(greatest(dep_delay, 0), 45)",
}
_ENCODINGS = tuple(f"{grouping}_enc" for grouping in _GROUPINGS)
_FEATURES = (*_PLAIN_FEATURES, *_ENCODINGS)
_AVERAGES_DDL = "column_name string, value string, average double"
_REPORT_DDL = (
    "model string, n_features int, penalty double, n_train bigint, n_test bigint, "
    "cv_rmse double, test_rmse double, test_r2 double, rmse_gain double"
)


class EnrichmentSources(NamedTuple):
    """The datasets used to enrich flights."""

    weather_reports: DataFrame
    planes: DataFrame
    airports: DataFrame
    carriers: DataFrame


@dataclass(frozen=True)
class EnrichedModel:
    """A fitted model: imputation means, a target-encoding table per grouping, and regression coefficients."""

    imputer: MeanImputer
    averages: dict[str, Measured]
    linear: LinearModel

    def predict(self, flights: DataFrame, sources: EnrichmentSources) -> DataFrame:
        """Return ``flight_id``, the label if present, and a ``prediction`` for every flown flight."""
        passthrough_columns = [
            column for column in ("flight_id", LABEL) if column in flights.columns
        ]
        grouping_keys = features.with_calendar_features(
            select_takeoff_features(flights)
        ).selectExpr(*_to_select_exprs(_GROUPINGS))
        rows = self.imputer.transform(
            build_feature_table(flights, sources, passthrough_columns)
        )
        rows = _join_group_averages(rows, self.averages, grouping_keys)
        return rows.fillna(0.0, list(_FEATURES)).select(
            *passthrough_columns, self.linear.prediction().alias("prediction")
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        def write_averages(path: str) -> None:
            for grouping, table in self.averages.items():
                table.rows.hint("rebalance").write.parquet(join_path(path, grouping))

        sizes = {
            grouping: (table.n_rows, table.n_bytes)
            for grouping, table in self.averages.items()
        }
        metadata = {
            "imputer": self.imputer.to_json(),
            "sizes": sizes,
            "linear": self.linear.to_json(),
        }
        VersionedFolder(spark, folder).publish(metadata, write_averages)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "EnrichedModel":
        path, metadata = VersionedFolder(spark, folder).current()
        averages = {
            grouping: Measured(
                spark.read.schema(_AVERAGES_DDL).parquet(
                    without_wildcards(join_path(path, grouping))
                ),
                *size,
            )
            for grouping, size in metadata["sizes"].items()
        }
        return cls(
            MeanImputer.from_json(metadata["imputer"]),
            averages,
            LinearModel.from_json(metadata["linear"]),
        )


class TuningResult(NamedTuple):
    model: EnrichedModel
    penalty: float
    cv_rmse: float | None
    train: Moments
    test: Moments


def train_enriched(
    flights: DataFrame, sources: EnrichmentSources, output: str
) -> DataFrame:
    """Tune the enriched model, save it to ``output``, and return a report comparing it with the basic leak-free model.

    Both are evaluated on the same test set; ``rmse_gain`` is the relative RMSE reduction over the basic model.
    """
    spark = flights.sparkSession
    basic, tuned = run_concurrently(
        spark,
        lambda: LEAK_FREE_RECIPE.fit(
            prepare_leak_free(flights), is_held_out("flight_id", N_FOLDS)
        ).checked(),
        lambda: tune_enriched(flights, sources, assign_fold("flight_id", N_FOLDS)),
    )
    tuned.model.save(spark, output)

    basic_rmse = basic.model.linear.rmse(basic.test)
    report_rows = []
    for name, model, train, test, penalty, cv_rmse in (
        ("basic", basic.model.linear, basic.train, basic.test, 0.0, None),
        (
            "enriched",
            tuned.model.linear,
            tuned.train,
            tuned.test,
            tuned.penalty,
            tuned.cv_rmse,
        ),
    ):
        rmse = model.rmse(test)
        gain = 1 - rmse / basic_rmse if basic_rmse else None
        report_rows.append(
            (
                name,
                len(model.weights),
                penalty,
                train.n,
                test.n,
                cv_rmse,
                rmse,
                model.r2(test),
                gain,
            )
        )
    return create_small_df(spark, report_rows, _REPORT_DDL)


def save_enriched_model(
    history: DataFrame, sources: EnrichmentSources, model_folder: str
) -> None:
    """Tune and fit the model on all labelled flights in ``history``, without a test holdout, and save it."""
    fold = assign_fold("flight_id", len(TRAINING_FOLDS)) + TRAINING_FOLDS[0]
    tune_enriched(history, sources, fold).model.save(history.sparkSession, model_folder)


def score_with_enriched_model(
    flights: DataFrame, sources: EnrichmentSources, model_folder: str, output: str
) -> DataFrame:
    """Score new flights with the saved model, write the predictions to ``output``, and return the stored table."""
    predictions_table = UnpartitionedTable(flights.sparkSession, output)
    predictions_table.replace(
        EnrichedModel.load(flights.sparkSession, model_folder).predict(flights, sources)
    )
    return predictions_table.read()


def tune_enriched(
    flights: DataFrame, sources: EnrichmentSources, fold: Column
) -> TuningResult:
    """Select the penalty and fit the model. ``fold`` must derive from ``flight_id``; fold 0 is reserved for testing."""
    labelled = build_feature_table(flights, sources, ["flight_id", LABEL]).dropna(
        subset=LABEL
    )
    rows = checkpoint_to_scratch(labelled.withColumn("fold", fold))
    imputer = MeanImputer.fit(
        rows.where(F.col("fold") != TEST_FOLD), list(_PLAIN_FEATURES)
    )
    if not imputer.n_rows:
        raise TrainingDataError("There are no rows to train on")
    rows = imputer.transform(rows)
    averages = _averages_by_split(rows)

    split, row_fold = F.col("split"), F.col("fold")
    encoded = _join_group_averages(
        rows,
        averages,
        rows,
        lambda encodings: F.slice(encodings, row_fold * N_FOLDS + 1, N_FOLDS),
    )
    split_rows = encoded.withColumn("split", F.explode(F.lit(list(_SPLITS))))
    split_encodings = {
        name: F.coalesce(F.col(name)[split], F.lit(0.0)) for name in _ENCODINGS
    }
    split_rows = split_rows.where(
        (row_fold != TEST_FOLD) | (split == TEST_FOLD)
    ).withColumns(split_encodings)
    moments = moments_by(
        split_rows,
        [*_FEATURES, LABEL],
        F.struct(split, (row_fold == split).alias("is_left_out")),
    )

    def fit_split(holdout: int, penalty: float) -> LinearModel:
        return fit_least_squares(moments[holdout, False], LABEL, _FEATURES, penalty)

    cv_errors = {
        penalty: mean_error(
            [
                fit_split(holdout, penalty).rmse(moments[holdout, True])
                for holdout in TRAINING_FOLDS
            ]
        )
        for penalty in PENALTIES
    }
    best_penalty = best_candidate(cv_errors) or 0.0
    final_averages = {
        name: table.select("column_name", "value", "average[0] AS average")
        for name, table in averages.items()
    }
    model = EnrichedModel(imputer, final_averages, fit_split(TEST_FOLD, best_penalty))
    return TuningResult(
        model,
        best_penalty,
        cv_errors[best_penalty],
        moments[TEST_FOLD, False],
        moments[TEST_FOLD, True],
    )


def build_feature_table(
    flights: DataFrame, sources: EnrichmentSources, passthrough_columns: list[str]
) -> DataFrame:
    """Return ``passthrough_columns``, the grouping keys and the label-independent features for each flown flight.

    Flights are shuffled at most twice: once by aircraft, and once by airport and minute for both weather and congestion.
    Skewed aircraft and airport keys are detected on the unjoined flights, so skew detection triggers no joins.
    """

    def with_slot_weather(slots: DataFrame) -> DataFrame:
        minute = F.col(traffic.SLOT_MINUTE_COLUMN)
        slot_weather = features.with_weather(
            slots, sources.weather_reports, schedule=flights, departure=minute
        )
        return slot_weather.select("origin", minute, "n_nearby", *WEATHER_COLUMNS)

    rows = select_takeoff_features(flights).select(
        *passthrough_columns, *_FLIGHT_INPUTS, *CORE_FEATURES
    )
    rows = features.with_registration(rows, sources.planes)
    rows = features.with_calendar_features(
        traffic.with_congestion(rows, schedule=flights, extend=with_slot_weather)
    )
    rows = features.with_reference_data(rows, sources.airports, sources.carriers)
    rows = features.with_utc_schedule(rows, sources.airports)
    return rows.selectExpr(
        *passthrough_columns, *_to_select_exprs(_GROUPINGS | _PLAIN_FEATURES)
    )


def _to_select_exprs(expressions: dict[str, str]) -> list[str]:
    return [f"{sql} AS {name}" for name, sql in expressions.items()]


def _averages_by_split(rows: DataFrame) -> dict[str, Measured]:
    """Compute the smoothed out-of-fold mean residual of each grouping value for every (fold, split) pair."""
    folds = Folds.of(rows, [*CORE_FEATURES, LABEL], "fold")
    baselines = (
        fit_least_squares(folds.without(TEST_FOLD, split), LABEL, CORE_FEATURES)
        for split in _SPLITS
    )
    residual_exprs = (
        f"{LABEL} - ({baseline.prediction_sql()}) AS miss_{split}"
        for split, baseline in enumerate(baselines)
    )
    residuals = rows.where(F.col("fold") != TEST_FOLD).selectExpr(
        "fold", *_GROUPINGS, *residual_exprs
    )
    residual_sums = (F.sum(f"miss_{split}").alias(f"miss_{split}") for split in _SPLITS)
    fold_totals = aggregate_values(
        residuals,
        list(_GROUPINGS),
        F.count("*").alias("n"),
        *residual_sums,
        by=["fold"],
    )

    def smoothed_mean_sql(split: int, fold: int) -> str:
        out_of_fold_filter = f"FILTER (WHERE fold NOT IN ({split}, {fold}))"
        return f"sum(miss_{split}) {out_of_fold_filter} / (sum(n) {out_of_fold_filter} + {SMOOTHING_ROWS})"

    # Use separate columns for an accurate size estimate; an array would be measured by its much longer string form.
    encoding_exprs = {
        f"case_{fold}_{split}": smoothed_mean_sql(split, fold)
        for fold in range(N_FOLDS)
        for split in _SPLITS
    }
    encodings = (
        fold_totals.dropna(subset="value")
        .groupBy("column_name", "value")
        .agg(*map(F.expr, _to_select_exprs(encoding_exprs)))
    )
    return {
        grouping: table.select(
            "column_name", "value", f"array({', '.join(encoding_exprs)}) AS average"
        )
        for grouping, table in checkpoint_and_measure_by_value(
            encodings, "column_name", list(_GROUPINGS)
        ).items()
    }


def _join_group_averages(
    rows: DataFrame,
    averages: dict[str, Measured],
    grouping_keys: DataFrame,
    prune: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Join each grouping's target encoding. Hot keys are detected on ``grouping_keys``, which is cheap to scan.

    The largest tables are joined first and ``prune`` keeps only the values each row needs, so the shuffle
    for a table too large to broadcast does not also carry the other groupings' encodings.
    """
    for grouping, table in sorted(averages.items(), key=lambda item: -item[1].n_bytes):
        encoding_column = f"{grouping}_enc"
        rows = lookup_join(
            rows,
            table.select(f"value AS {grouping}", f"average AS {encoding_column}"),
            [grouping],
            like=grouping_keys,
        )
        rows = (
            rows.withColumn(encoding_column, prune(F.col(encoding_column)))
            if prune
            else rows
        ).drop(grouping)
    return rows
