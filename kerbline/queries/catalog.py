"""Registry of queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from kerbline.queries import (
    dashboards,
    feed,
    learning,
    live,
    publishing,
    roads,
    streams,
    vehicles,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        live,
        vehicles,
        roads,
        feed,
        publishing,
        dashboards,
        streams,
        learning,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
