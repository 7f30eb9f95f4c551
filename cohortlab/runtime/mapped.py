"""Memory-mapped arrays for tasks that make thousands of passes, used when shared storage is a mounted file system.

Spark copies a cached block from the JVM to Python on every pass, which takes longer than a short pass itself.
Memory-mapping avoids that copy: Spark distributes and caches only a handle to the block. Files are written once
with unique names, so a task can be retried on any executor.
"""

from __future__ import annotations

import mmap
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import SparkSession

from cohortlab.runtime.workspace import get_shared_dir

ALIGNMENT = 64

Arrays = tuple[np.ndarray, ...]

# Either a file path with each array's (shape, dtype, offset), or None with the in-memory arrays.
ArraysHandle = tuple[str | None, tuple]


@contextmanager
def mapping_folder(spark: SparkSession) -> Iterator[str | None]:
    """Yield a temporary directory for memory-mapped files, or ``None`` if shared storage is not a ``file:`` path."""
    get_shared_dir(spark)
    scheme, _, parent = spark.sparkContext.getCheckpointDir().partition(":")
    if scheme != "file":
        yield None
        return
    with tempfile.TemporaryDirectory(
        prefix="mapped-", dir=parent, ignore_cleanup_errors=True
    ) as folder:
        shutil.copymode(parent, folder)
        yield folder


def deposit(folder: str | None, arrays: Arrays) -> ArraysHandle:
    """Return a handle to ``arrays``, writing them to ``folder`` if given. At least one array must be non-empty."""
    if folder is None:
        return None, arrays
    path = f"{folder}/{uuid.uuid4().hex}"
    array_specs = []
    with open(path, "xb") as file:
        for array in arrays:
            file.write(bytes(-file.tell() % ALIGNMENT))
            array_specs.append((array.shape, array.dtype.str, file.tell()))
            file.write(array.tobytes())
    return path, tuple(array_specs)


def load_arrays(handle: ArraysHandle) -> Arrays:
    """Load the arrays referenced by ``handle``. Callers must treat them as read-only."""
    path, contents = handle
    if path is None:
        return contents
    with open(path, "rb") as file:
        buffer = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
    return tuple(
        np.ndarray(shape, dtype, buffer, offset) for shape, dtype, offset in contents
    )
