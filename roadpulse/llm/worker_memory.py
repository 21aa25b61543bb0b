"""What a Python worker keeps from one task to the next.

Spark uses a worker again for later tasks, also of other jobs.  An operator that
learns while it works (the tokens of words, say) keeps that here; it is let go
when another operator needs the room.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

_kept: dict[Hashable, Any] = {}


def kept(key: Hashable, make: Callable[[], Any]) -> Any:
    """What the worker keeps under ``key``, made if it is not there; all else is let go."""
    if key not in _kept:
        let_go()
        _kept[key] = make()
    return _kept[key]


def let_go() -> None:
    """Free what earlier tasks have kept."""
    _kept.clear()
