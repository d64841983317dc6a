"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from thawline.plans import (
    breakups,
    climatology,
    downloads,
    flows,
    live,
    models,
    observations,
    plots,
    quality,
    winters,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        downloads,
        observations,
        quality,
        climatology,
        flows,
        winters,
        plots,
        breakups,
        models,
        live,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
