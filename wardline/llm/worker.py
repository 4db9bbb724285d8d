"""Large objects that Python workers keep from task to task, such as tokenizers.

Spark runs the tasks of many stages in the same Python workers. What one stage has
kept is dropped when the next begins, or it would take memory for as long as the
session lasts.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable
from functools import wraps
from typing import Any

from pyspark import TaskContext

_kept: dict[tuple, Any] = {}
_stages: list[int | None] = [None]


def forget_earlier_stages() -> None:
    """Drop all that was kept for another stage than the current one, and return its memory to the system."""
    context = TaskContext.get()
    stage = context.stageId() if context else None
    if stage == _stages[0]:
        return
    _stages[0] = stage
    _kept.clear()
    gc.collect()  # tokenizers refer to themselves
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def kept_for_stage(build: Callable) -> Callable:
    """``build``, called once per Python worker and stage for the same arguments."""

    @wraps(build)
    def get(*args):
        forget_earlier_stages()
        key = (build, *args)
        if key not in _kept:
            _kept[key] = build(*args)
        return _kept[key]

    return get
