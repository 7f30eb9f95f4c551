"""Checkpointing, caching and scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import atexit
import posixpath
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import TypeVar
from urllib.parse import urlsplit

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

Distributed = TypeVar("Distributed", DataFrame, RDD)

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A single-machine session without the setting gets a temporary folder, which goes when the program
    ends. A cluster without it is an error, because no machine's own disk can stand in for shared storage.
    """
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = sc.getCheckpointDir()
        shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
        if not shared_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
                )
            shared_dir = tempfile.mkdtemp(prefix="cohortlab-")
            atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
        if (
            not checkpoint_dir
            or posixpath.normpath(urlsplit(shared_dir).path) not in checkpoint_dir
        ):
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/cohortlab/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared directory so that downstream steps do not recompute it."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: Distributed) -> Iterator[Distributed]:
    """Persist ``frame`` until the context exits. Lineage is preserved, so lost partitions can be recomputed."""
    frame.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield frame
    finally:
        frame.unpersist()
