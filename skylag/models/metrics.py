"""Regression metrics as aggregate expressions, so that any number of them can be computed in one pass."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def error_metrics(label: str, prediction: str, *names: str) -> list[Column]:
    """Return the named metrics as columns for use in ``agg``. The error is the prediction minus the label.

    ``n`` counts rows; ``bias``, ``mae``, ``mse`` and ``rmse`` summarise the errors; ``r2`` uses the label mean
    of the evaluated rows as its baseline and is null for a constant label; ``explained_variance`` is the
    mean squared deviation of the predictions from that mean.
    """
    error = F.col(prediction).cast("double") - F.col(label)
    mse = F.avg(error * error)
    metrics = {
        "n": lambda: F.count("*"),
        "bias": lambda: F.avg(error),
        "mae": lambda: F.avg(F.abs(error)),
        "mse": lambda: mse,
        "rmse": lambda: F.sqrt(mse),
        "r2": lambda: 1 - F.try_divide(mse, F.var_pop(label)),
        "explained_variance": lambda: F.var_pop(prediction) + F.avg(error) ** 2,
    }
    return [metrics[name]().alias(name) for name in names]
