"""Registry of the predefined queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from lendhouse.plans import (
    core,
    insights,
    ledger,
    loading,
    marts,
    reports,
    staging,
    streams,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query modules' public functions by name, in pipeline order from sources to models."""
    return {
        name: member
        for module in (
            loading,
            staging,
            core,
            ledger,
            marts,
            reports,
            streams,
            insights,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
