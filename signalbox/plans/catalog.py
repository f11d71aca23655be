"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from signalbox.plans import (
    feeds,
    history,
    lines,
    live,
    models,
    movement,
    punctuality,
    quality,
    releases,
    stations,
    timetable,
    topic,
)

_QUERY_MODULES = (
    feeds,
    topic,
    live,
    history,
    lines,
    quality,
    releases,
    timetable,
    stations,
    movement,
    punctuality,
    models,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
