"""The regression recipe: impute missing values, index categories, select features, fit and evaluate.

It works on any table and makes three passes over it: one for the means, one for the vocabularies, and one for
the moments of the train and test splits. Feature selection, the fit and the test error all derive from those moments.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.concurrency import run_concurrently
from skylag.functions.values import all_not_null
from skylag.models.linear import LinearModel, fit_least_squares
from skylag.models.selection import select_significant_features
from skylag.operators.imputation import MeanImputer
from skylag.operators.moments import Moments, moments_by
from skylag.operators.vocabulary import InvalidPolicy, Vocabulary, index_name
from skylag.sources.filesystem import join_path
from skylag.sources.tables import create_small_df
from skylag.sources.versions import VersionedFolder

REPORT_DDL = "selected string, n_rows bigint, n_train bigint, n_test bigint, rmse double, r2 double"


class TrainingDataError(ValueError):
    """Raised when the data is insufficient to fit or reliably evaluate a model."""


@dataclass(frozen=True)
class Recipe:
    """Preprocessing and training configuration for a regression model.

    :param features: candidate columns, in feature vector order. A column that is not in ``filled``,
        ``categorical`` or ``required`` gets no weight if it has missing values.
    :param filled: columns whose missing values are imputed with the mean; may include the label.
    :param categorical: features that are replaced by their frequency index.
    :param required: rows with a null in any of these columns after imputation are dropped.
    :param keep_types: cast the imputed mean to the column's type instead of using the exact value.
    :param invalid_categories: ``skip`` or ``keep`` rows with a null or unseen category.
    :param significance: the F-test significance level for feature selection; ``None`` keeps all features.
    :param learn_from_test_rows: include the test split when computing means, vocabularies and feature selection.
    :param report_names: display names for derived features in reports.
    """

    label: str
    features: tuple[str, ...]
    filled: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    keep_types: bool = False
    invalid_categories: InvalidPolicy = "keep"
    significance: float | None = 0.05
    learn_from_test_rows: bool = False
    report_names: Mapping[str, str] = field(default_factory=dict)

    @property
    def slots(self) -> dict[str, str]:
        """Mapping from each feature's encoded column to its display name, in feature vector order."""
        return {
            (
                index_name(feature) if feature in self.categorical else feature
            ): self.report_names.get(feature, feature)
            for feature in self.features
        }

    def fit_encoder(self, df: DataFrame) -> "Encoder":
        """Fit the imputer and the vocabularies on all rows of ``df``."""
        imputer, vocabulary = run_concurrently(
            df.sparkSession,
            lambda: MeanImputer.fit(df, self.filled, self.keep_types),
            lambda: Vocabulary.fit(df, self.categorical),
        )
        return Encoder(imputer, vocabulary, self.invalid_categories, self.required)

    def fit(self, df: DataFrame, is_test: Column | None = None) -> "Training":
        """Fit on the rows where ``is_test`` is false or null, or on all rows if it is omitted."""
        flagged_df = df.withColumn(
            "_is_test", F.lit(False) if is_test is None else is_test.eqNullSafe(True)
        )
        encoder = self.fit_encoder(
            flagged_df
            if self.learn_from_test_rows
            else flagged_df.where(~F.col("_is_test"))
        )
        split_moments = moments_by(
            encoder.transform(flagged_df),
            [*self.slots, self.label],
            F.col("_is_test"),
            encoder.centre,
        )
        return self.solve(encoder, split_moments[False], split_moments[True])

    def solve(self, encoder: "Encoder", train: Moments, test: Moments) -> "Training":
        """Select features and fit the model from the moments of the encoded rows."""
        selected = list(self.slots)
        if self.significance is not None:
            selection_moments = train + test if self.learn_from_test_rows else train
            selected = select_significant_features(
                selection_moments, self.label, selected, self.significance
            )
        return Training(
            self,
            RegressionModel(encoder, fit_least_squares(train, self.label, selected)),
            train,
            test,
        )


@dataclass(frozen=True)
class Encoder:
    """A fitted imputer and vocabularies that encode raw rows as numeric features."""

    imputer: MeanImputer
    vocabulary: Vocabulary
    invalid_categories: InvalidPolicy
    required: tuple[str, ...]

    @property
    def centre(self) -> dict[str, float | None]:
        """Means for centring columns that may be far from zero, truncated to integers to keep sums exact."""
        return {
            column: stats.mean and float(int(stats.mean))
            for column, stats in self.imputer.means.items()
        }

    def without(self, label: str) -> "Encoder":
        """Return a copy of this encoder for input that has no label column."""
        means = {
            column: stats
            for column, stats in self.imputer.means.items()
            if column != label
        }
        required = tuple(column for column in self.required if column != label)
        return replace(
            self, imputer=replace(self.imputer, means=means), required=required
        )

    def transform(self, df: DataFrame) -> DataFrame:
        imputed_df = self.imputer.transform(df).where(all_not_null(*self.required))
        return self.vocabulary.encode(imputed_df, self.invalid_categories)


@dataclass(frozen=True)
class RegressionModel:
    """The fitted encoder and linear model needed to score new rows."""

    encoder: Encoder
    linear: LinearModel

    def predict(self, df: DataFrame) -> DataFrame:
        """Encode the rows and add a ``prediction`` column."""
        return self.encoder.transform(df).withColumn(
            "prediction", self.linear.prediction()
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Publish the model as a new version of ``folder``: vocabularies as Parquet, the rest as JSON."""
        vocabulary = self.encoder.vocabulary
        metadata = {
            "imputer": self.encoder.imputer.to_json(),
            "vocabulary": vocabulary.description(),
            "invalid_categories": self.encoder.invalid_categories,
            "required": self.encoder.required,
            "linear": self.linear.to_json(),
        }
        VersionedFolder(spark, folder).publish(
            metadata, lambda path: vocabulary.save(join_path(path, "vocabulary"))
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "RegressionModel":
        path, metadata = VersionedFolder(spark, folder).current()
        encoder = Encoder(
            MeanImputer.from_json(metadata["imputer"]),
            Vocabulary.load(
                spark, join_path(path, "vocabulary"), metadata["vocabulary"]
            ),
            metadata["invalid_categories"],
            tuple(metadata["required"]),
        )
        return cls(encoder, LinearModel.from_json(metadata["linear"]))


@dataclass(frozen=True)
class Training:
    """A fitted model with the moments of its train and test splits."""

    recipe: Recipe
    model: RegressionModel
    train: Moments
    test: Moments

    @property
    def selected(self) -> list[str]:
        """Display names of the selected features, in feature vector order."""
        return [self.recipe.slots[column] for column in self.model.linear.weights]

    def at_significance(self, significance: float | None) -> "Training":
        """Refit at a different significance level from the stored moments, without rereading the data."""
        return replace(self.recipe, significance=significance).solve(
            self.model.encoder, self.train, self.test
        )

    def checked(self, needs_test_rows: bool = True) -> "Training":
        """Raise :class:`TrainingDataError` if a required split is empty or a training label is missing."""
        if not self.train.n:
            raise TrainingDataError("There are no rows to train on")
        if not self.train.is_complete(self.recipe.label):
            raise TrainingDataError(
                f"The label {self.recipe.label} is null or NaN in some training rows"
            )
        if needs_test_rows and not self.test.n:
            raise TrainingDataError("There are no rows to test on")
        return self

    def report(self, spark: SparkSession) -> DataFrame:
        """Return a single row with the selected features, the row counts, and the test RMSE and R-squared."""
        linear = self.model.linear
        counts = (self.train.n + self.test.n, self.train.n, self.test.n)
        row = (
            ",".join(sorted(self.selected)),
            *counts,
            linear.rmse(self.test),
            linear.r2(self.test),
        )
        return create_small_df(spark, [row], REPORT_DDL)
