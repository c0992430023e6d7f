"""Discovery of named queries across all domains."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.drones import queries as drones
from tallymill.plans.images import queries as images
from tallymill.plans.logistics import queries as logistics
from tallymill.plans.news import queries as news
from tallymill.plans.phones import queries as phones
from tallymill.plans.students import queries as students

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return the public functions defined in the ``queries`` modules, keyed by name."""
    return {
        name: function
        for module in (logistics, phones, students, news, drones, images)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
