"""Compact encoding of feature vectors, and conversion back to dense vectors.

A dense vector consists mostly of one-hot indicators. The compact encoding (*codes*) stores one value per
feature instead: standardized numeric features, then one-hot category indices, then frequency-encoded features.
Codes are a quarter of the size, so they are cached and sent to Python in place of the dense vectors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlab.functions.columns import array_literal

CODES_COLUMN = "_codes"

# Sentinel category index for a value that has no one-hot indicator.
NO_SLOT = -1

# Sized so that a chunk of dense vectors fits in the CPU cache.
VECTORS_PER_CHUNK = 512


@dataclass(frozen=True)
class VectorLayout:
    """Counts of numeric features (``numbers``), ``indicators`` per one-hot feature and frequency features (``shares``)."""

    numbers: int
    indicators: Sequence[int] = ()
    shares: int = 0

    @property
    def width(self) -> int:
        return self.numbers + sum(self.indicators) + self.shares

    def blocks(self) -> tuple[Column, Column, Column]:
        """Split ``CODES_COLUMN`` into numeric features, category indices and frequency-encoded features."""
        n_one_hot = len(self.indicators)
        return (
            F.slice(CODES_COLUMN, 1, self.numbers),
            F.slice(CODES_COLUMN, self.numbers + 1, n_one_hot),
            F.slice(CODES_COLUMN, self.numbers + n_one_hot + 1, self.shares),
        )

    def vector(self, numeric_override: Column | None = None) -> Column:
        """Expand ``CODES_COLUMN`` into a dense vector, optionally overriding the leading numeric features."""
        numeric, indices, frequencies = self.blocks()
        # One lookup table per feature: an all-zero row for NO_SLOT, then the one-hot row for each category index.
        one_hot_tables = [
            np.eye(count + 1, count, k=-1).tolist() for count in self.indicators
        ]
        indicators = F.zip_with(
            indices,
            array_literal(one_hot_tables, "array<array<double>>"),
            lambda index, table: F.get(table, (index - NO_SLOT).cast("int")),
        )
        return F.concat(
            numeric if numeric_override is None else numeric_override,
            F.flatten(indicators),
            frequencies,
        )

    def unseen(self) -> Column:
        """Count the unseen categories in ``CODES_COLUMN``: values with no one-hot indicator or a zero frequency."""
        _, indices, frequencies = self.blocks()
        n_seen = F.size(F.array_remove(indices, float(NO_SLOT))) + F.size(
            F.array_remove(frequencies, 0.0)
        )
        return len(self.indicators) + self.shares - n_seen

    def expand(self, codes: np.ndarray) -> np.ndarray:
        """Expand a matrix of codes into dense vectors, passing through any extra trailing columns."""
        numeric, indices, trailing = np.split(
            codes, [self.numbers, self.numbers + len(self.indicators)], axis=1
        )
        *starts, end = np.cumsum([self.numbers, *self.indicators])
        vectors = np.zeros((len(codes), end + trailing.shape[1]))
        vectors[:, : self.numbers], vectors[:, end:] = numeric, trailing
        np.put_along_axis(
            vectors,
            (np.maximum(indices, 0) + starts).astype(int),
            indices != NO_SLOT,
            axis=1,
        )
        return vectors

    def expand_in_chunks(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        """Lazily apply ``expand`` to chunks of at most ``VECTORS_PER_CHUNK`` rows."""
        return map(
            self.expand,
            np.split(codes, range(VECTORS_PER_CHUNK, len(codes), VECTORS_PER_CHUNK)),
        )

    def project(
        self, codes: np.ndarray, axes: np.ndarray, origin: np.ndarray
    ) -> np.ndarray:
        """Project the dense vectors onto ``axes`` and subtract ``origin``."""
        return np.vstack(
            [vectors @ axes - origin for vectors in self.expand_in_chunks(codes)]
        )
