"""Discover the available plans by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from keelstream.plans import (
    archives,
    followers,
    history,
    ingest,
    log_audits,
    lookups,
    offsets,
    postbacks,
    replies,
)

_MODULES = [
    ingest,
    log_audits,
    archives,
    offsets,
    followers,
    postbacks,
    history,
    lookups,
    replies,
]


def discover_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in a plan module, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
