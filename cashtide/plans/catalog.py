"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cashtide.plans import (
    backtests,
    calendars,
    corridors,
    demand,
    funding,
    ledger,
    models,
    sheets,
    stored_runs,
    streams,
)

TOPIC_MODULES = (
    funding,
    ledger,
    demand,
    models,
    calendars,
    backtests,
    corridors,
    stored_runs,
    sheets,
    streams,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the topic modules, keyed by name."""
    return {
        name: member
        for module in TOPIC_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
