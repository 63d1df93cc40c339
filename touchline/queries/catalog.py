"""Look up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from touchline.queries import (
    leagues,
    loading,
    predictions,
    quality,
    registry,
    responses,
    season,
    squads,
    standings,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    standings,
    responses,
    season,
    registry,
    loading,
    quality,
    leagues,
    squads,
    streams,
    predictions,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
