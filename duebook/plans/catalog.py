"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from duebook.plans import (
    accounting,
    accounts,
    feeds,
    payments,
    portfolio,
    predictions,
    quality,
    scores,
    updates,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        scores,
        payments,
        accounts,
        portfolio,
        quality,
        feeds,
        updates,
        accounting,
        predictions,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
