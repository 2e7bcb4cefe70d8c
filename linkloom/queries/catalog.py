"""Registry of built-in queries for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from linkloom.queries import (
    audit,
    clusters,
    deliveries,
    derivation,
    estimates,
    feed,
    households,
    individuals,
    links,
    models,
    optouts,
    snapshots,
    store,
)

QUERY_MODULES = [
    deliveries,
    derivation,
    feed,
    store,
    snapshots,
    links,
    individuals,
    optouts,
    households,
    audit,
]
QUERY_MODULES += [clusters, estimates, models]


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
