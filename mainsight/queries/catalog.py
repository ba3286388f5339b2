"""Registry of all public query functions, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from mainsight.queries import (
    balance,
    billing,
    entries,
    figures,
    quality,
    reference_data,
    sensor_feeds,
    sensor_reports,
    warehouse,
)

_MODULES = (
    sensor_feeds,
    sensor_reports,
    billing,
    balance,
    figures,
    reference_data,
    entries,
    quality,
    warehouse,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
