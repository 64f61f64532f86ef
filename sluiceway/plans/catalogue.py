"""Registry of the predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sluiceway.plans import (
    contracts,
    customers,
    dead_letters,
    estimates,
    feed,
    learning,
    logs,
    payloads,
    raw_zone,
    silver,
    store,
    streams,
    transactions,
    triage,
)

Query = Callable[[SparkSession, str], DataFrame]

_TOPIC_MODULES = (
    triage,
    contracts,
    store,
    dead_letters,
    feed,
    raw_zone,
    silver,
    payloads,
    logs,
    transactions,
    customers,
    streams,
    estimates,
    learning,
)


def get_queries() -> dict[str, Query]:
    """Return the public functions of the topic modules by name, in definition order."""
    return {
        name: member
        for module in _TOPIC_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
