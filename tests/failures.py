"""Fault injection helpers for crashing a job at a specific point."""

from itertools import count

import pytest


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def fail_once(
    monkeypatch: pytest.MonkeyPatch,
    target_class: type,
    method_name: str,
    after: bool = False,
) -> None:
    """Patch a method to raise on its next call, running the original first if ``after`` is set."""
    original = getattr(target_class, method_name)
    call_counter = count()

    def fail_first_call(*args, **kwargs):
        if next(call_counter) > 0:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash(method_name)

    monkeypatch.setattr(target_class, method_name, fail_first_call)
