"""Distributed sums of per-batch matrix results, each forming one training pass of a numeric model."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlab.functions.vectors import Kernel, from_matrix, to_matrix
from cohortlab.runtime.session import apply_default_settings
from cohortlab.runtime.workspace import cached, materialize

# Approximate maximum number of partial sums merged by a single task or by the driver.
FAN_IN = 128

# Sending packed batches one at a time reuses buffers and overlaps Python processing with the next transfer.
PACKED_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}

# Encoded rows have few distinct values, so they compress well enough to stay in memory.
PACKED_CODEC = "zstd"


@dataclass(frozen=True)
class RowMatrix:
    """A distributed matrix stored as a single column of equal-length double arrays, or as packed batches."""

    rows: DataFrame
    known_partitions: int | None = None
    fan_in: int = FAN_IN

    @classmethod
    @contextmanager
    def packed(cls, df: DataFrame, prepare: Kernel = np.asarray) -> Iterator[RowMatrix]:
        """Apply ``prepare`` to each batch and cache it as a compressed blob, avoiding per-row conversion on each pass."""
        apply_default_settings(df.sparkSession, PACKED_SETTINGS)
        with cached(
            df.mapInArrow(
                partial(_pack, prepare), "doubles binary, rows bigint, size bigint"
            )
        ) as packed_df:
            yield cls(packed_df, packed_df.rdd.getNumPartitions())

    def sum(self, kernel: Kernel, shape: tuple[int, ...]) -> np.ndarray:
        """Apply ``kernel`` to every batch and sum the results, each of which must have the given ``shape``.

        Each task emits one partial sum. These are merged by tree aggregation, so the data collected to the
        driver is bounded regardless of the number of tasks.
        """
        partial_sums_df = _sum_per_partition(self.rows, kernel)
        num_partitions = self.known_partitions
        if num_partitions is None:
            # Getting the partition count of an uncached plan would run its shuffles an extra time.
            partial_sums_df = materialize(partial_sums_df)
            num_partitions = partial_sums_df.rdd.getNumPartitions()
        while num_partitions > self.fan_in:
            num_partitions = math.ceil(num_partitions / self.fan_in)
            partial_sums_df = _sum_per_partition(
                partial_sums_df.repartition(num_partitions),
                lambda sums: sums.sum(axis=0),
            )
        arrow_table = partial_sums_df.toArrow()
        return (
            to_matrix(arrow_table[0]).sum(axis=0).reshape(shape)
            if len(arrow_table)
            else np.zeros(shape)
        )


def _pack(
    prepare: Kernel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for matrix in map(prepare, _iter_matrices(batches)):
        compressed = pa.compress(matrix.tobytes(), PACKED_CODEC, asbytes=True)
        yield pa.record_batch(
            {"doubles": [compressed], "rows": [len(matrix)], "size": [matrix.nbytes]}
        )


def _iter_matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield NumPy matrices from packed or unpacked Arrow batches."""
    for batch in batches:
        if batch.num_columns > 1:
            for compressed, num_rows, num_bytes in zip(
                *batch.to_pydict().values(), strict=True
            ):
                yield np.frombuffer(
                    pa.decompress(compressed, num_bytes, PACKED_CODEC)
                ).reshape(num_rows, -1)
        elif len(batch):
            yield to_matrix(batch[0])


def _sum_per_partition(df: DataFrame, kernel: Kernel) -> DataFrame:
    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(kernel, _iter_matrices(batches)))
        if isinstance(total, np.ndarray):
            yield pa.record_batch({"total": from_matrix(total.reshape(1, -1))})

    return df.mapInArrow(sum_batches, "total array<double>")
