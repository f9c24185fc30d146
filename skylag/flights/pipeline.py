"""The arrival-delay job as an unfitted MLlib ``Pipeline``, from raw flight records to predictions."""

from pyspark.ml import Pipeline, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from skylag.flights.preparation import prepare
from skylag.flights.recipes import CLASSIC_RECIPE, LEAK_FREE_RECIPE, prepare_leak_free
from skylag.models.estimator import RecipeRegression


class FlightPreprocessor(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Drops cancelled flights and leakage columns, and replaces date parts and HHMM columns with timestamps."""

    leakFree = Param(
        Params._dummy(),
        "leakFree",
        "prepare rows for the leak-free recipe",
        TypeConverters.toBoolean,
    )

    def __init__(self, *, leakFree: bool = False):
        super().__init__()
        self._set(leakFree=leakFree)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return (
            prepare_leak_free(dataset)
            if self.getOrDefault(self.leakFree)
            else prepare(dataset)
        )


def build_delay_pipeline(leak_free: bool = False, **params) -> Pipeline:
    """Chain preprocessing with the classic or leak-free recipe. ``params`` are passed to :class:`RecipeRegression`."""
    regression = RecipeRegression.of(
        LEAK_FREE_RECIPE if leak_free else CLASSIC_RECIPE, **params
    )
    return Pipeline(stages=[FlightPreprocessor(leakFree=leak_free), regression])
