"""Pack token pieces into training sequences by vector best-fit (after Panigrahy, Talwar, Uyeda and Wieder, 2011).

A piece consumes three resources of its sequence: tokens, one document slot, and attention cost (the square of
its length). Pieces are placed longest first. Among the sequences with enough capacity in all three, each piece
is assigned to the one left with the smallest weighted norm of residual capacity. A new sequence is opened only
if none fits.

Pieces are hash-partitioned into shards of bounded size that are packed independently. Every shard follows the
corpus's length distribution, so sharding wastes less than one sequence in a few thousand.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.joins import add_copy_index
from cohortlab.llm.tables import checkpoint_to_parquet

PIECES_PER_SHARD = 8192
PIECE_KEY = ("doc_id", "piece", "start", "length", "ids_crc32")


@dataclass(frozen=True)
class SequenceCapacity:
    """Resource limits per sequence, and the weight of each resource's residual capacity in the best-fit score.

    ``attention`` bounds the sum of the squared piece lengths. It defaults to the cost of one full-length piece.
    """

    tokens: int = 4096
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)

    @property
    def limits(self) -> np.ndarray:
        return np.array(
            [
                self.tokens,
                self.documents,
                self.tokens**2 if self.attention is None else self.attention,
            ]
        )


def pack(
    pieces: DataFrame,
    capacity: SequenceCapacity,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign the pieces from ``tokens.tokenize`` to sequences.

    Returns their columns without the token ids, plus ``copy``, ``sequence_id`` and ``offset``. Pieces in a
    sequence are contiguous from offset 0. Duplicate rows are each placed and distinguished by ``copy``; ids may
    be null. Ties in length are broken by piece key, and ties in fit by the earliest opened sequence, so the result
    is deterministic. Empty input gives an empty result. A piece too large for an empty sequence raises an error.
    """
    items = checkpoint_to_parquet(add_copy_index(pieces.select(*PIECE_KEY)), "pieces")
    n_shards = max(1, math.ceil(items.count() / pieces_per_shard))

    def pack_shard(shard: pa.Table) -> pa.Table:
        ordered = shard.sort_by(
            [
                ("length", "descending"),
                *((name, "ascending") for name in shard.column_names),
            ]
        )
        local_ids, offsets = pack_best_fit(ordered["length"].to_numpy(), capacity)
        global_ids = pa.array(local_ids * n_shards + ordered["shard"].to_numpy())
        return (
            ordered.drop_columns("shard")
            .append_column("sequence_id", global_ids)
            .append_column("offset", [offsets])
        )

    sharded = items.withColumn("shard", F.pmod(F.xxhash64(*items.columns), n_shards))
    return sharded.groupBy("shard").applyInArrow(
        pack_shard, f"{items.schema.toDDL()}, sequence_id bigint, offset bigint"
    )


def assemble_sequences(pieces: DataFrame, placements: DataFrame) -> DataFrame:
    """Build the training rows (sequence_id, ids, offsets). The piece offsets define the attention mask."""
    join_key = F.struct(*PIECE_KEY).alias("key")
    piece_tokens = pieces.select(join_key, "ids").distinct()
    joined = placements.select(join_key, "sequence_id", "offset").join(
        piece_tokens, "key"
    )
    grouped = joined.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    )
    return grouped.select(
        "sequence_id",
        F.flatten("parts.ids").alias("ids"),
        F.col("parts.offset").alias("offsets"),
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in the given order and return the sequence index and offset of each."""
    limits = capacity.limits
    demands = np.column_stack([lengths, np.ones_like(lengths), lengths**2])
    if (demands > limits).any():
        raise ValueError(
            f"A piece of {lengths.max()} tokens fits no sequence of {capacity}."
        )
    weights = np.array(capacity.weights) / limits.astype(float) ** 2

    remaining = np.repeat(limits[:, None], len(lengths), axis=1)
    n_open = 0
    sequence_ids = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    for i, demand in enumerate(demands):
        candidates = np.flatnonzero(remaining[0, :n_open] >= demand[0])
        residual = remaining[:, candidates] - demand[:, None]
        norms = np.where(
            (residual[1] >= 0) & (residual[2] >= 0),
            weights @ np.square(residual, dtype=float),
            np.inf,
        )
        if norms.min(initial=np.inf) < np.inf:
            sequence_id = candidates[norms.argmin()]
        else:
            sequence_id, n_open = n_open, n_open + 1
        sequence_ids[i], offsets[i] = sequence_id, limits[0] - remaining[0, sequence_id]
        remaining[:, sequence_id] -= demand
    return sequence_ids, offsets
