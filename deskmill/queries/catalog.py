"""Registry of queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from deskmill.queries import (
    docs,
    export,
    learning,
    live,
    replies,
    rules,
    runs,
    shards,
    streams,
    tickets,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the query modules' public functions whose first two parameters are ``spark`` and ``tables``, by name."""
    return {
        name: function
        for module in (
            export,
            rules,
            tickets,
            shards,
            docs,
            replies,
            live,
            runs,
            streams,
            learning,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "tables"]
    }
