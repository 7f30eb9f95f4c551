"""Nearest neighbours by inner product, as a block matrix join on quantised vectors.

Queries and candidates are hash-partitioned into blocks of bounded size, and every pair of blocks is one tile.
A tile multiplies int8 codes to estimate each score within a guaranteed error bound. Only pairs whose upper bound
reaches the query's k-th best lower bound are rescored in double precision, and the per-tile top-k results are
merged with a heap. The bounds never prune a true neighbour, so recall is 1.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.tables import checkpoint_to_parquet
from cohortlab.operators.relational import get_shuffle_partitions

DEFAULT_K = 20
VALUES_PER_BLOCK = 2_000_000
SCORES_PER_BATCH = 1 << 20
MAX_QUANTISED_VALUE = 127
# Widens the error bounds by far more than double-precision rounding can move a score.
ROUNDING_TOLERANCE = 1e-9

TOP_K_ARROW_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_ids": pa.list_(pa.int64()),
        "scores": pa.list_(pa.float64()),
    }
)
TOP_K_SCHEMA = "query_id bigint, vec_ids array<bigint>, scores array<double>"


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = DEFAULT_K,
    values_per_block: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for up to ``k`` candidates per query, ranked by largest inner product.

    Both inputs need ``vec_id`` and ``embedding``. Ties are broken by the smaller id, and self-matches are excluded.
    Rows with a null id, and vectors that are null, empty, zero or contain a null or non-finite value, are dropped.
    Only vectors of the same dimension are compared. Ids are deduplicated, keeping the smallest vector. If either
    input is empty, so is the result. Other columns are ignored.
    """
    queries, candidates = checkpoint_to_parquet(
        _filter_valid_vectors(queries), "query-vectors"
    ), checkpoint_to_parquet(_filter_valid_vectors(candidates), "candidate-vectors")
    # Split even small inputs into at least as many tiles as there are shuffle partitions.
    min_blocks = math.ceil(math.sqrt(get_shuffle_partitions(candidates)))
    n_rows, n_columns = (
        max(
            min_blocks,
            math.ceil((df.agg(F.sum("dimensions")).first()[0] or 0) / values_per_block),
        )
        for df in (queries, candidates)
    )

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            list(_search_tile(query_block, candidate_block, k)), TOP_K_ARROW_SCHEMA
        )

    tile_keys = ["dimensions", "tile_row", "tile_column"]
    query_groups = _replicate_to_tiles(
        queries, "tile_row", n_rows, "tile_column", n_columns
    ).groupBy(*tile_keys)
    candidate_groups = _replicate_to_tiles(
        candidates, "tile_column", n_columns, "tile_row", n_rows
    ).groupBy(*tile_keys)
    tile_top_k = query_groups.cogroup(candidate_groups).applyInArrow(
        search, TOP_K_SCHEMA
    )
    by_query = tile_top_k.repartition("query_id").sortWithinPartitions("query_id")
    top_k = by_query.mapInArrow(lambda batches: _merge_tiles(batches, k), TOP_K_SCHEMA)
    ranked = top_k.select("query_id", F.posexplode(F.arrays_zip("vec_ids", "scores")))
    return ranked.selectExpr(
        "query_id", "pos + 1 as rank", "col.vec_ids as vec_id", "col.scores as score"
    )


@dataclass(frozen=True)
class QuantisedVectors:
    """Int8 codes with a per-vector scale, plus the norms of each approximation and of its quantisation error."""

    codes: np.ndarray
    scales: np.ndarray
    norms: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> QuantisedVectors:
        max_abs = np.abs(vectors).max(axis=1)
        scaled = vectors / max_abs[:, None] * MAX_QUANTISED_VALUE
        scales = max_abs / MAX_QUANTISED_VALUE
        codes = np.rint(scaled)
        norms = np.linalg.norm(codes, axis=1)
        errors = np.linalg.norm(scaled - codes, axis=1) + ROUNDING_TOLERANCE * norms
        return cls(codes.astype(np.int8), scales, norms * scales, errors * scales)

    def bounds(self, other: QuantisedVectors) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on all inner products, applying Cauchy-Schwarz to the quantisation errors."""
        # NumPy has no fast integer matrix multiplication, but floats represent these sums exactly.
        dtype = (
            np.float32
            if self.codes.shape[1] * MAX_QUANTISED_VALUE**2 < 1 << 24
            else np.float64
        )
        estimate = (self.codes.astype(dtype) @ other.codes.astype(dtype).T) * np.outer(
            self.scales, other.scales
        )
        error = np.column_stack([self.norms + self.errors, self.errors]) @ np.vstack(
            [other.errors, other.norms]
        )
        return estimate - error, estimate + error


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    values = F.col("embedding").cast("array<double>")
    is_finite = F.forall(values, lambda value: F.abs(value) < math.inf)
    valid = vectors.filter(
        F.isnotnull("vec_id") & is_finite & F.exists(values, lambda value: value != 0)
    )
    deduplicated = valid.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )
    return deduplicated.withColumn("dimensions", F.size("embedding"))


def _replicate_to_tiles(
    vectors: DataFrame, block_col: str, n_blocks: int, replica_col: str, n_replicas: int
) -> DataFrame:
    blocked = vectors.withColumn(
        block_col, F.pmod(F.xxhash64("vec_id"), n_blocks).cast("int")
    )
    return blocked.withColumn(
        replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
    )


def _to_embedding_matrix(block: pa.Table) -> np.ndarray:
    return (
        block["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(block), -1)
    )


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> Iterator[dict]:
    if not len(queries) or not len(candidates):
        return
    ids = candidates["vec_id"].to_numpy()
    vectors = _to_embedding_matrix(candidates)
    quantised = QuantisedVectors.of(vectors)
    batch_size = max(1, SCORES_PER_BATCH // len(ids))
    for offset in range(0, len(queries), batch_size):
        batch = queries.slice(offset, batch_size)
        query_ids = batch["vec_id"].to_numpy()
        query_vectors = _to_embedding_matrix(batch)
        lower, upper = QuantisedVectors.of(query_vectors).bounds(quantised)
        is_self_match = query_ids[:, None] == ids
        lower[is_self_match] = -np.inf
        kth = max(len(ids) - k, 0)
        prune_mask = is_self_match | (
            upper < np.partition(lower, kth, axis=1)[:, kth, None]
        )
        for query_id, query_vector, is_pruned in zip(
            query_ids, query_vectors, prune_mask, strict=True
        ):
            shortlist = np.flatnonzero(~is_pruned)
            # Sum from left to right so that identical vectors get identical scores in every tile.
            scores = np.cumsum(vectors[shortlist] * query_vector, axis=1)[:, -1]
            top_k = np.lexsort((ids[shortlist], -scores))[:k]
            yield {
                "query_id": query_id,
                "vec_ids": ids[shortlist[top_k]],
                "scores": scores[top_k],
            }


def _merge_tiles(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge each query's per-tile results by streaming them through a heap of size ``k``."""

    def merge_top_k(query_id: int, tiles: Iterable[dict]) -> dict:
        candidates = (
            pair
            for tile in tiles
            for pair in zip(tile["vec_ids"], tile["scores"], strict=True)
        )
        top_k = heapq.nsmallest(k, candidates, key=lambda pair: (-pair[1], pair[0]))
        return {
            "query_id": query_id,
            "vec_ids": [pair[0] for pair in top_k],
            "scores": [pair[1] for pair in top_k],
        }

    rows = (row for batch in batches for row in batch.to_pylist())
    results = (
        merge_top_k(query_id, tiles)
        for query_id, tiles in groupby(rows, key=lambda row: row["query_id"])
    )
    for result_batch in batched(results, 1024):
        yield pa.RecordBatch.from_pylist(list(result_batch), TOP_K_ARROW_SCHEMA)
