"""Registry of named queries for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from skylag.plans import (
    categories,
    exploration,
    features,
    preparation,
    quality,
    regression,
    runs,
    selection,
    validation,
)

_QUERY_MODULES = (
    quality,
    exploration,
    preparation,
    categories,
    features,
    selection,
    regression,
    validation,
    runs,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
