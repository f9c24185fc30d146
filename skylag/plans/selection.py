"""Feature selection queries. Each computes its moments in a single pass over the data."""

from pyspark.sql import DataFrame, SparkSession

from skylag.flights.preparation import prepare
from skylag.flights.recipes import CLASSIC_RECIPE
from skylag.functions.values import all_not_null
from skylag.models import selection
from skylag.models.linear import fit_least_squares
from skylag.models.validation import Folds
from skylag.operators.moments import compute_moments
from skylag.plans.inputs import read_complete_flights, read_flown_flights
from skylag.schema import CORE_FEATURES, LABEL, NUMERIC_FEATURES
from skylag.sources.tables import read_table, create_small_df


def feature_f_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation with arrival delay and the F statistic for each of the 13 candidate features."""
    train_moments = CLASSIC_RECIPE.fit(
        prepare(read_table(spark, data_dir, "flights"))
    ).train
    scores = [
        (
            index,
            name,
            train_moments.n,
            *selection.f_test(train_moments, LABEL, column)[:2],
        )
        for index, (column, name) in enumerate(CLASSIC_RECIPE.slots.items())
    ]
    return create_small_df(
        spark, scores, "slot int, feature string, n bigint, r double, f_score double"
    )


def select_features_fpr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features whose F-test is significant at 5%, with their indices before and after selection."""
    selected = CLASSIC_RECIPE.fit(
        prepare(read_table(spark, data_dir, "flights"))
    ).selected
    candidates = list(CLASSIC_RECIPE.slots.values())
    rows = [
        (candidates.index(name), name, selected_index)
        for selected_index, name in enumerate(selected)
    ]
    return create_small_df(spark, rows, "slot int, feature string, selected_slot int")


def feature_collinearity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's variance inflation factor (VIF) to measure multicollinearity."""
    moments = compute_moments(
        read_flown_flights(spark, data_dir).where(all_not_null(*NUMERIC_FEATURES)),
        NUMERIC_FEATURES,
    )
    rows = [
        (
            name,
            moments.n,
            selection.variance_inflation_factor(
                moments, name, _other_numeric_features(name)
            ),
        )
        for name in NUMERIC_FEATURES
    ]
    return create_small_df(spark, rows, "feature string, n bigint, vif double")


def principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the principal components of the standardized core features."""
    moments = compute_moments(
        read_flown_flights(spark, data_dir).where(all_not_null(*CORE_FEATURES)),
        CORE_FEATURES,
    )
    components = [
        (component, eigenvalue, eigenvalue / len(CORE_FEATURES), *loadings)
        for component, (eigenvalue, loadings) in enumerate(
            selection.principal_components(moments), 1
        )
    ]
    loadings_ddl = ", ".join(f"w_{feature} double" for feature in CORE_FEATURES)
    return create_small_df(
        spark,
        components,
        f"component int, eigenvalue double, variance_share double, {loadings_ddl}",
    )


def forward_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run greedy forward selection and return the feature added at each step, with train and test RMSE."""
    folds = _build_numeric_folds(spark, data_dir)
    train_moments = folds.train
    steps = [
        (step, feature, model.rmse(train_moments), model.rmse(folds.test))
        for step, (feature, model) in enumerate(
            selection.forward_selection(train_moments, LABEL, NUMERIC_FEATURES), 1
        )
    ]
    return create_small_df(
        spark, steps, "step int, feature string, train_rmse double, test_rmse double"
    )


def feature_importance_by_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by drop-column importance: the test RMSE of the linear model refitted without each one."""
    folds = _build_numeric_folds(spark, data_dir)
    train_moments = folds.train
    rmse_full = fit_least_squares(train_moments, LABEL, NUMERIC_FEATURES).rmse(
        folds.test
    )
    rmse_without = {
        name: fit_least_squares(
            train_moments, LABEL, _other_numeric_features(name)
        ).rmse(folds.test)
        for name in NUMERIC_FEATURES
    }
    # RMSEs that match to 12 significant digits are treated as ties and ordered by feature name.
    ranking = (
        []
        if rmse_full is None
        else sorted(
            rmse_without, key=lambda name: (-float(f"{rmse_without[name]:.12g}"), name)
        )
    )
    rows = [
        (name, rmse_full, rmse_without[name], rank)
        for rank, name in enumerate(ranking, 1)
    ]
    return create_small_df(
        spark,
        rows,
        "feature string, rmse_full double, rmse_without double, importance_rank int",
    )


def coefficient_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear model's coefficients with their standard errors, t statistics and p-values."""
    train_moments = _build_numeric_folds(spark, data_dir).train
    model = fit_least_squares(train_moments, LABEL, NUMERIC_FEATURES)
    t_tests = selection.coefficient_tests(train_moments, model)
    rows = [
        (term, coefficient, *t_tests[term])
        for term, coefficient in model.coefficients()
    ]
    return create_small_df(
        spark,
        rows,
        "term string, coefficient double, std_error double, t_value double, p_value double",
    )


def _build_numeric_folds(spark: SparkSession, data_dir: str) -> Folds:
    return Folds.of(
        read_complete_flights(spark, data_dir, NUMERIC_FEATURES),
        [*NUMERIC_FEATURES, LABEL],
        "flight_id",
    )


def _other_numeric_features(feature: str) -> list[str]:
    return [other for other in NUMERIC_FEATURES if other != feature]
