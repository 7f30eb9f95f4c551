"""Helpers that reduce per-job overhead for algorithms that make thousands of short passes over cached data."""

from __future__ import annotations

import gc
import pickle
from collections.abc import Callable
from functools import partial
from typing import Any

import numpy as np
from pyspark import cloudpickle

# A task allocates fewer objects than this; the imported libraries hold several times as many.
GC_FREEZE_THRESHOLD = 20_000

# Just under the limit of malloc's dynamic mmap threshold. Freeing a buffer this size makes it retain freed memory.
REUSED_BYTES = 30 * 2**20


class RepeatedTask:
    """Wrapper for a function sent to executors by many jobs. Its code and bound arguments are pickled only once."""

    def __init__(self, function: Callable[..., Any]):
        self._function = function
        self._pickled = cloudpickle.dumps(partial(_run_in_tuned_worker, function))

    def __call__(self, *arguments: Any) -> Any:
        return self._function(*arguments)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def _run_in_tuned_worker(function: Callable[..., Any], *arguments: Any) -> Any:
    """Call ``function`` after tuning a reused Python worker, whose GC and malloc overhead outweighs a short task.

    Freezing existing objects excludes them from the garbage collection that follows every task. Freeing one large
    buffer stops the allocator from returning each smaller block to the OS and page-faulting it back in.
    """
    if len(gc.get_objects()) > GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()
        np.empty(REUSED_BYTES, np.uint8)
    return function(*arguments)
