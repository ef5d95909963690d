"""Values that a Python worker keeps between tasks.

Functions of this package travel to the workers by value, so a module-level
cache would start empty in each task, while the worker process itself lives on.
What is costly to build (a tokenizer, an automaton, the tokens of frequent
words) is kept in a module object of the process instead.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable
from types import ModuleType
from typing import Any

import pyarrow as pa

_HOME = "loomstat_worker_values"
#: Values a process keeps; the one unused for longest goes first.
MOST_VALUES = 4


def release_memory() -> None:
    """Give freed memory back to the system, which the allocators would hold for later."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
    if trim:
        trim(0)


def kept(key: str, build: Callable[[], Any], version: str = "") -> Any:
    """The value kept under ``key`` in this process; built on first use and when ``version`` changes.

    When a module builds its first value, those that other modules built go,
    so that the operators of a pipeline don't add up in memory.
    """
    values = vars(sys.modules.setdefault(_HOME, ModuleType(_HOME))).setdefault("values", {})
    owner = build.__module__
    found = values.pop(key, None)
    if found is None or found[0] != version:
        found = None
        for other in [k for k, (_, _, whose) in values.items() if whose != owner]:
            del values[other]
        while len(values) >= MOST_VALUES:
            del values[next(iter(values))]
        release_memory()
        found = (version, build(), owner)
        release_memory()
    values[key] = found
    return found[1]
