"""Helpers for running small queries concurrently, since a single one leaves most cores idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def run_concurrently(
    func: Callable[[str], object], names: Iterable[str]
) -> dict[str, Future]:
    """Run ``func(name)`` for each name in a thread pool and return the completed futures by name.

    An exception is raised only in the test that retrieves that future's result.
    """
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(func, name) for name in names}


def selected_names(request: pytest.FixtureRequest) -> set[str]:
    """Return the ``name`` parameters of the module's selected tests that use this fixture."""
    return {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    }
