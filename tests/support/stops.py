"""Fault injection for simulating job failures around commits."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from cashtide.sources.files import Location


@contextmanager
def stopped_at_write(
    number: int, finished: bool = False, below: str = ""
) -> Iterator[None]:
    """Inject and expect a failure at the enclosed job's n-th write to a path containing ``below``.

    The data is already on disk by then. The manifest that commits it is written only if
    ``finished`` is true.
    """
    original_create_text = Location.create_text
    write_counter = count(1)

    def create_text_or_fail(location: Location, text: str) -> None:
        should_fail = below in location.path and next(write_counter) == number
        if finished or not should_fail:
            original_create_text(location, text)
        if should_fail:
            raise RuntimeError("made-up stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up stop"
    ):
        patch.setattr(Location, "create_text", create_text_or_fail)
        yield
