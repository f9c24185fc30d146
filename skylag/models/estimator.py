"""The regression recipe as an MLlib estimator, for use with ``Pipeline``, ``CrossValidator`` and similar tools.

A single stage replaces the imputer, indexers, assembler, selector and regression. It makes three passes over the
input regardless of the number of columns, and stores vocabularies as tables, so they need not fit in memory.
"""

from collections.abc import Iterator, Sequence
from contextlib import nullcontext
from dataclasses import asdict, replace

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasHandleInvalid,
    HasInputCols,
    HasLabelCol,
    HasPredictionCol,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skylag.models.export import as_pipeline_model
from skylag.models.recipe import Recipe, RegressionModel, Training
from skylag.sources.filesystem import join_path
from skylag.sources.scratch import cached

# Maps each Recipe field to its MLlib param name.
_PARAM_NAMES = {
    "label": "labelCol",
    "features": "inputCols",
    "filled": "filledCols",
    "categorical": "categoricalCols",
    "required": "requiredCols",
    "keep_types": "keepTypes",
    "invalid_categories": "handleInvalid",
    "significance": "selectionThreshold",
    "learn_from_test_rows": "learnFromTestRows",
    "report_names": "reportNames",
}


def _make_param(name: str, doc: str, converter) -> Param:
    return Param(Params._dummy(), name, doc, converter)


def _to_optional_float(value) -> float | None:
    if value is not None and not 0 <= value <= 1:
        raise ValueError(f"A selection threshold must lie between 0 and 1, not {value}")
    return value if value is None else float(value)


class _RecipeParams(HasInputCols, HasLabelCol, HasPredictionCol, HasHandleInvalid):
    """Shared params. ``inputCols`` are the candidate features; ``handleInvalid`` is ``skip`` or ``keep``."""

    filledCols = _make_param(
        "filledCols", "columns whose gaps get the mean", TypeConverters.toListString
    )
    categoricalCols = _make_param(
        "categoricalCols", "features to index by frequency", TypeConverters.toListString
    )
    requiredCols = _make_param(
        "requiredCols",
        "rows with a null in these are dropped",
        TypeConverters.toListString,
    )
    keepTypes = _make_param(
        "keepTypes",
        "fill with the mean in the column's own type",
        TypeConverters.toBoolean,
    )
    selectionThreshold = _make_param(
        "selectionThreshold",
        "p-value that a feature must be below, if any",
        _to_optional_float,
    )
    testCol = _make_param(
        "testCol",
        "boolean column marking rows to test on instead of fit",
        TypeConverters.toString,
    )
    learnFromTestRows = _make_param(
        "learnFromTestRows",
        "let means, vocabularies and selection see the test rows",
        TypeConverters.toBoolean,
    )
    cacheRows = _make_param(
        "cacheRows",
        "compute the input once, which pays for parsed text",
        TypeConverters.toBoolean,
    )
    reportNames = _make_param(
        "reportNames", "names under which derived features are reported", dict
    )

    def __init__(self):
        super().__init__()
        self._setDefault(
            filledCols=[],
            categoricalCols=[],
            requiredCols=[],
            reportNames={},
            handleInvalid="keep",
        )
        self._setDefault(
            selectionThreshold=0.05,
            keepTypes=False,
            learnFromTestRows=False,
            cacheRows=False,
            testCol="",
        )

    def getSelectionThreshold(self) -> float | None:
        return self.getOrDefault(self.selectionThreshold)

    def recipe(self) -> Recipe:
        values = {
            field: self.getOrDefault(name) for field, name in _PARAM_NAMES.items()
        }
        return Recipe(
            **{
                field: tuple(value) if isinstance(value, list) else value
                for field, value in values.items()
            }
        )


class RecipeRegression(
    Estimator, _RecipeParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Imputes missing values, indexes categories, selects features by F-test and fits least squares.

    Every fit reruns all steps, and raises :class:`TrainingDataError` if the training set is empty or has missing labels.
    """

    def __init__(self, **params):
        super().__init__()
        self.setParams(**params)

    @classmethod
    def of(cls, recipe: Recipe, **params) -> "RecipeRegression":
        """Create an estimator from a recipe, with optional additional or overriding params."""
        return cls(
            **{_PARAM_NAMES[field]: value for field, value in asdict(recipe).items()}
            | params
        )

    def setParams(self, **params) -> "RecipeRegression":
        return self._set(**params)

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[dict]
    ) -> Iterator[tuple[int, "RecipeModel"]]:
        """Fit a model per param map. Maps differing only in threshold share passes over ``dataset``, with identical results."""
        training_cache, models = {}, []
        for estimator in map(self.copy, paramMaps):
            recipe = estimator.recipe()
            cache_key = repr(
                (replace(recipe, significance=None), estimator.getOrDefault("testCol"))
            )
            if cache_key not in training_cache:
                training_cache[cache_key] = estimator._train(dataset)
            models.append(
                estimator._model(
                    training_cache[cache_key].at_significance(recipe.significance)
                )
            )
        return enumerate(models)

    def _fit(self, dataset: DataFrame) -> "RecipeModel":
        return self._model(self._train(dataset))

    def _train(self, dataset: DataFrame) -> Training:
        recipe = self.recipe()
        test_col = self.getOrDefault(self.testCol)
        input_cols = (
            recipe.label,
            *recipe.features,
            *recipe.filled,
            *recipe.categorical,
            *recipe.required,
            test_col,
        )
        df = dataset.select(*dict.fromkeys(filter(None, input_cols)))
        with cached(df) if self.getOrDefault(self.cacheRows) else nullcontext():
            if df.is_cached:
                # Materialise the cache first; otherwise each of the recipe's concurrent jobs would compute the input.
                df.count()
            return recipe.fit(df, F.col(test_col) if test_col else None).checked(
                needs_test_rows=False
            )

    def _model(self, training: Training) -> "RecipeModel":
        return self._copyValues(RecipeModel(training.model, training))._resetUid(
            self.uid
        )


class RecipeModel(Model, _RecipeParams, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted recipe. Input rows are imputed, indexed and filtered as in training; the label column is optional.

    ``summary`` holds the selected features and the train and test errors. As in MLlib, a loaded model has no summary.
    """

    def __init__(
        self, fitted: RegressionModel | None = None, summary: Training | None = None
    ):
        super().__init__()
        self.fitted, self.summary = fitted, summary

    def toStandardModel(self, schema: StructType) -> PipelineModel:
        """Convert the model to built-in MLlib stages for the given input schema, loadable without this library."""
        return as_pipeline_model(self.fitted, schema)

    def write(self) -> DefaultParamsWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ModelReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        encoder = self.fitted.encoder
        linear = self.fitted.linear
        if linear.label not in dataset.columns:
            encoder = encoder.without(linear.label)
        return encoder.transform(dataset).withColumn(
            self.getPredictionCol(), linear.prediction()
        )


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.fitted.save(self.sparkSession, join_path(path, "data"))


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> RecipeModel:
        model = super().load(path)
        model.fitted = RegressionModel.load(self.sparkSession, join_path(path, "data"))
        return model
