"""Look up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from churnledger.queries import (
    distributions,
    evaluation,
    features,
    modelling,
    quality,
    reporting,
    streams,
    warehouse,
)

_MODULES = (
    distributions,
    evaluation,
    features,
    modelling,
    quality,
    reporting,
    streams,
    warehouse,
)


def queries_by_name() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
