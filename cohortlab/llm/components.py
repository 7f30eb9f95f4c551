"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.arrays import mix_hash64
from cohortlab.llm.joins import join_lookup
from cohortlab.llm.tables import checkpoint_to_parquet

EDGES_PER_TASK = 500_000


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return (node, component) for each bigint node in ``edges_df`` (a, b). A component's ID is one of its nodes.

    In each iteration, tasks contract bounded batches of edges into star graphs, each node is assigned to the
    centre with the lowest random rank among its stars, and only edges between different centres are kept. This
    removes a constant fraction of the nodes, so even a path graph takes O(log n) iterations. Each one is checkpointed.
    """
    edges_df = checkpoint_to_parquet(edges_df, "links")
    mappings = []
    while n_edges := edges_df.count():
        to_stars = partial(_contract_to_stars, size=edges_per_task, salt=len(mappings))
        coalesced_df = edges_df.coalesce(math.ceil(n_edges / edges_per_task))
        stars_df = checkpoint_to_parquet(
            coalesced_df.mapInArrow(
                to_stars, "node bigint, centre bigint, rank bigint"
            ),
            "stars",
        )
        mapping_df = checkpoint_to_parquet(
            stars_df.groupBy("node").agg(F.min_by("centre", "rank").alias("component")),
            "moves",
        )
        mappings.append(mapping_df)
        endpoints_df = (
            stars_df.join(mapping_df, "node")
            .select(F.col("component").alias("a"), "centre")
            .distinct()
        )
        remaining_df = endpoints_df.join(
            mapping_df.toDF("centre", "b"), "centre"
        ).filter("a != b")
        edges_df = checkpoint_to_parquet(remaining_df.select("a", "b"), "links")

    labels_df = mappings.pop() if mappings else edges_df.toDF("node", "component")
    for mapping_df in reversed(mappings):
        joined_df = join_lookup(
            mapping_df, labels_df.toDF("component", "final"), "component", "node"
        )
        labels_df = checkpoint_to_parquet(
            joined_df.select(
                "node", F.coalesce("final", "component").alias("component")
            ),
            "components",
        )
    return labels_df


def find_component_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Map nodes 0 to ``n_nodes - 1`` to the smallest node in their component, given edges (``src``, ``dst``)."""
    roots = np.arange(n_nodes)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _contract_to_stars(
    batches: Iterable[pa.RecordBatch], size: int, salt: int
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_edges(batches, size):
        endpoints = np.concatenate([batch["a"].to_numpy(), batch["b"].to_numpy()])
        hashes = mix_hash64(mix_hash64(endpoints) + np.uint64(salt)).view(np.int64)
        ranks, first_idx, local_ids = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        roots = find_component_roots(*np.split(local_ids, 2), len(ranks))
        yield pa.record_batch(
            {
                "node": endpoints[first_idx],
                "centre": endpoints[first_idx[roots]],
                "rank": ranks[roots],
            }
        )


def _rebatch_edges(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) > size:
            yield buffer.slice(0, size)
            buffer = buffer.slice(size)
    if buffer is not None:
        yield buffer
