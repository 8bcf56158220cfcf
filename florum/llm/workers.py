"""Objects that a Python worker keeps from one task to the next."""

from __future__ import annotations

import sys
from collections.abc import Callable, Hashable
from types import ModuleType


def kept_in_worker(name: str, version: Hashable, make: Callable[[], object]) -> object:
    """``make()``, called once per worker process and version; an older version is let go.

    Functions that travel with a job get new globals in every task, so the objects live in a
    module entry of their own.  They only save work: a new worker builds them again.
    """
    kept = sys.modules.setdefault("florum_kept_in_worker", ModuleType("florum_kept_in_worker")).__dict__
    if name not in kept or kept[name][0] != version:
        kept[name] = version, make()
    return kept[name][1]
