"""Registry of named queries, for the CLI and other callers that run queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barkeep.plans import indicators, load_reports, loads, market, models, streams

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return the plan modules' public functions that take `spark` and `data_dir`, keyed by name."""
    return {
        name: function
        for module in (loads, load_reports, indicators, market, models, streams)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
