"""Fault injection for simulating a job crash at a chosen point."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

_FAULT_MESSAGE = "stopped on purpose by the test"


@contextmanager
def stopping_at(owner, name: str, call: int = 1, after: bool = False):
    """Patch ``owner.name`` to raise on invocation number ``call``, and assert that the enclosed block fails.

    The error replaces that invocation, or is raised once it completes if ``after`` is true.
    """
    original = getattr(owner, name)
    call_counter = count(1)

    def inject_fault(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError(_FAULT_MESSAGE)

    with patch.object(owner, name, inject_fault), pytest.raises(
        Exception, match=_FAULT_MESSAGE
    ):
        yield
