"""L2-regularised logistic regression, fitted with MLlib."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.models.linear import LinearModel
from skylag.operators.moments import compute_moments
from skylag.operators.scaling import z_score
from skylag.sources.scratch import checkpoint_to_scratch


def fit_logistic_regression(
    train_df: DataFrame, label: str, features: Sequence[str], penalty: float
) -> Column:
    """Fit the model and return a column expression for the probability that the boolean ``label`` is true.

    The fit minimises the mean log loss plus ``penalty`` times the squared weights of the
    standardised features. Duplicate rows are first aggregated into one weighted row, so the
    optimiser iterates over the distinct rows only. The probability is 0 or 1 if there is only
    one class, and null if the input is empty.
    """
    weighted_df = checkpoint_to_scratch(
        train_df.groupBy(
            *features, F.col(label).cast("double").alias("_outcome")
        ).count()
    )
    moments = compute_moments(weighted_df, [*features, "_outcome"], weight="count")
    non_constant = [feature for feature in features if moments.varies(feature)]
    if not (non_constant and moments.varies("_outcome")):
        return F.lit(moments.mean_of("_outcome")).cast("double")

    scales = {
        feature: (moments.mean_of(feature), moments.sample_deviation(feature))
        for feature in non_constant
    }
    standardised_df = weighted_df.withColumns(
        {feature: z_score(feature, *scale) for feature, scale in scales.items()}
    )
    model = LogisticRegression(
        labelCol="_outcome",
        weightCol="count",
        regParam=2 * penalty,
        standardization=False,
        tol=1e-8,
        maxIter=200,
    ).fit(
        VectorAssembler(inputCols=non_constant, outputCol="features").transform(
            standardised_df
        )
    )

    weights = {
        feature: float(w) / scales[feature][1]
        for feature, w in zip(non_constant, model.coefficients)
    }
    intercept = model.intercept - sum(
        weight * scales[feature][0] for feature, weight in weights.items()
    )
    return 1 / (1 + F.exp(-LinearModel(label, intercept, weights).prediction()))
