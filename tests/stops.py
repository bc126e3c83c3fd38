"""Fault injection for simulating a node failure at a chosen step of a job."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager

import pytest

INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopped_after(owner: object, method: str, call: int = 1) -> Iterator[None]:
    """Inject a failure after the given call to ``method`` completes and assert the block raises."""
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def failing_wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(call_counter) == call:
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(owner, method, failing_wrapper)
        yield
