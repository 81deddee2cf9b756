"""Values that a Python worker builds once and keeps for its later tasks."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Hashable

STATE = "rosterlens_worker_state"


def kept(key: Hashable, build: Callable[[], object]) -> object:
    """The value for ``key``, built when first asked for; functions sent by value have no module to keep it in."""
    state = sys.modules.setdefault(STATE, types.ModuleType(STATE)).__dict__.setdefault("values", {})
    if key not in state:
        state[key] = build()
    return state[key]
