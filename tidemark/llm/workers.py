"""What Python workers keep between tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Timer
from typing import Any

#: Seconds without a task that uses it after which a worker lets go of what it kept.
IDLE = 5.0
_idle: dict[Callable, Timer] = {}


@contextmanager
def kept(function: Callable, *given: Any) -> Iterator[Any]:
    """What ``function``, which has an ``lru_cache``, returns, kept for the worker's next tasks as long as they follow soon.

    Workers outlive the step that they were started for, and whatever they still held would take room from the next.
    """
    if timer := _idle.pop(function, None):
        timer.cancel()
    try:
        yield function(*given)
    finally:
        timer = _idle[function] = Timer(IDLE, function.cache_clear)
        timer.daemon = True
        timer.start()
