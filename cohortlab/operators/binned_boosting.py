"""Gradient boosting on large tables, using MLlib's loss, step sizes and split criterion.

Each tree level is one Spark job, in which every task aggregates histograms over its blocks. Only the
lower-weight child of a split is aggregated; its sibling's histogram is derived by subtraction from the parent.
Spark caches each block's handle and the margins of its records.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from cohortlab.functions.codes import CODES_COLUMN, VectorLayout
from cohortlab.functions.vectors import map_rows
from cohortlab.operators.bins import (
    BYTE_VALUES,
    BinLayout,
    Block,
    build_example_blocks,
    coalesce_blocks,
    find_split_thresholds,
    draw_uniform_from_hashes,
)
from cohortlab.operators.matrix import FAN_IN
from cohortlab.operators.training import PROBABILITY, Examples
from cohortlab.operators.tree_nodes import (
    LEAF,
    MAX_DEPTH,
    NODE_DTYPE,
    EPSILON,
    group_byte_columns,
    histogram_offsets,
    compute_feature_importances,
    create_leaves,
    find_leaf_indices,
    reached,
    split,
)
from cohortlab.runtime.mapped import ArraysHandle, deposit, mapping_folder, load_arrays
from cohortlab.runtime.partitions import num_block_partitions
from cohortlab.runtime.passes import RepeatedTask

# Refresh the cached margins after this many trees; in between, each pass applies the newer trees on the fly.
TREES_PER_CACHE = 4
# Recompute the margins from scratch after this many trees to keep the lineage short without a checkpoint.
TREES_PER_CHECKPOINT = 25 * TREES_PER_CACHE

MAX_LEAVES_PER_PASS = 256

# At deep tree levels a pass selects few rows per block, so it batches this many before aggregating them.
ROWS_PER_HISTOGRAM_BATCH = 30_000

# A pass that selects more than this fraction of a block aggregates it in place, with zero weight for the other rows.
IN_PLACE_FRACTION = 0.6

# Joint histograms over a leaf and several byte columns use 16-bit indices, and only pay off with many rows per cell.
MAX_TABLE_CELLS = 2**16
ROWS_PER_TABLE_CELL = 32

# A block's handle and the margins of its records.
ScoredBlock = tuple[ArraysHandle, np.ndarray]


@dataclass(frozen=True)
class BinnedBoostingClassifier:
    """A boosted tree ensemble whose leaf values sum to a record's margin (half its log-odds)."""

    trees: Sequence[np.ndarray]
    cuts: Sequence[Sequence[float]]
    importances: Sequence[float]

    @classmethod
    def fit(
        cls,
        examples: Examples,
        n_trees: int,
        max_depth: int,
        learning_rate: float,
        subsample: float,
        seed: int,
    ) -> BinnedBoostingClassifier:
        """Fit the first tree to -1/+1 labels without shrinkage, and each later tree to the negative gradient."""
        if not (
            n_trees > 0
            and 0 <= max_depth <= MAX_DEPTH
            and 0 < learning_rate <= 1
            and 0 < subsample <= 1
        ):
            raise ValueError(
                f"Boosting needs a tree, a depth of 0 to {MAX_DEPTH}, and rate and subsample in (0, 1]."
            )
        with examples.in_form(_bin_examples, seed) as (thresholds, bins, handles):
            trees = _fit_boosted_trees(
                bins, handles, n_trees, max_depth, learning_rate, subsample
            )
        return cls(
            trees,
            thresholds,
            compute_feature_importances(
                np.concatenate(trees), examples.layout.width
            ).tolist(),
        )

    def score(self, encoded_df: DataFrame, layout: VectorLayout) -> DataFrame:
        bins = BinLayout(layout, self.cuts)
        trees = self.trees

        def predict_proba(codes: np.ndarray) -> np.ndarray:
            _, margins = _update_margins(
                bins, trees, (bins.pack(codes), np.zeros(len(codes)))
            )
            return np.exp(-np.logaddexp(0, -2 * margins))[:, None]

        return encoded_df.withColumn(
            PROBABILITY, map_rows(predict_proba, CODES_COLUMN)[0]
        )

    def save(self, path: str) -> dict:
        """Return the entire model as a parameter dict, whose size does not depend on the data."""
        return {**vars(self), "trees": [tree.tolist() for tree in self.trees]}

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, parameters: dict
    ) -> BinnedBoostingClassifier:
        return cls(
            **{
                **parameters,
                "trees": [
                    np.array(list(map(tuple, tree)), NODE_DTYPE)
                    for tree in parameters["trees"]
                ],
            }
        )


@contextmanager
def _bin_examples(
    examples: Examples, seed: int
) -> Iterator[tuple[list[list[float]], BinLayout, RDD[ArraysHandle]]]:
    """Yield the split thresholds, bin layout and block handles. None depend on depth, learning rate or subsample."""
    spark = examples.frame.sparkSession
    thresholds = find_split_thresholds(examples)
    bins = BinLayout(examples.layout, thresholds)
    n_partitions = num_block_partitions(spark, examples.rows)
    with mapping_folder(spark) as folder:
        yield thresholds, bins, build_example_blocks(
            examples, bins, seed, n_partitions, partial(deposit, folder)
        )


def _fit_boosted_trees(
    bins: BinLayout,
    handles: RDD[ArraysHandle],
    n_trees: int,
    max_depth: int,
    learning_rate: float,
    subsample: float,
) -> list[np.ndarray]:
    unscored = handles.map(
        lambda handle: (handle, np.zeros(len(load_arrays(handle)[-1])))
    )
    rescore_task = RepeatedTask(partial(_rescore_block, bins))
    histogram_task = RepeatedTask(partial(_compute_scored_histograms, bins, subsample))
    trees, cached_rdds = [], []
    try:
        for start in range(0, n_trees, TREES_PER_CACHE):
            source, n_applied = (
                (cached_rdds[-1], start - TREES_PER_CACHE)
                if start % TREES_PER_CHECKPOINT
                else (unscored, 0)
            )
            scored = source.map(partial(rescore_task, trees[n_applied:]))
            cached_rdds.append(scored.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            for tree_index in range(start, min(start + TREES_PER_CACHE, n_trees)):
                tree = _BoostingStep(
                    bins, partial(histogram_task, tree_index, trees[start:])
                ).grow(scored, max_depth)
                tree["value"] *= learning_rate if tree_index else 1.0
                trees.append(tree)
                if len(cached_rdds) > 1:
                    cached_rdds.pop(0).unpersist()
    finally:
        for scored in cached_rdds:
            scored.unpersist()
    return trees


def _rescore_block(
    bins: BinLayout, trees: Sequence[np.ndarray], scored: ScoredBlock
) -> ScoredBlock:
    handle, margins = scored
    return handle, _update_margins(bins, trees, (*load_arrays(handle), margins))[-1]


def _update_margins(
    bins: BinLayout, trees: Sequence[np.ndarray], block: Block
) -> Block:
    """Return the block with the predictions of ``trees`` added to its margins (the last array)."""
    packed, *other_arrays, margins = block
    return (
        packed,
        *other_arrays,
        sum(
            (tree["value"].take(reached(tree, bins, packed)) for tree in trees), margins
        ),
    )


@dataclass(frozen=True)
class _BoostingStep:
    """Fits a single tree. ``tally`` computes the histograms of the given leaves over one partition's blocks."""

    bins: BinLayout
    tally: Callable[
        [np.ndarray, np.ndarray, Iterable[ScoredBlock]], Iterator[np.ndarray]
    ]

    def grow(self, blocks: RDD[ScoredBlock], max_depth: int) -> np.ndarray:
        tree = create_leaves([1])
        features = np.arange(self.bins.layout.width)
        histograms = self._histograms(blocks, tree, np.arange(1))
        for depth in range(1, max(max_depth, 1) + 1):
            upper_nodes, leaves = np.split(tree, [-len(histograms)])
            candidates = np.tile(features, (len(leaves), 1))
            nodes, children, weights = split(
                leaves["id"], self.bins, candidates, histograms.ravel()
            )
            if not max_depth:
                return create_leaves(nodes["id"], nodes["value"])
            tree = np.concatenate([upper_nodes, nodes, children])
            if depth == max_depth or not len(children):
                break
            smaller_indices = np.arange(0, len(children), 2) + weights.reshape(
                -1, 2
            ).argmin(axis=1)
            parent_hists = histograms[nodes["feature"] != LEAF]
            smaller_hists = self._histograms(
                blocks, tree, len(tree) - len(children) + smaller_indices
            )
            sibling_hists = parent_hists - smaller_hists
            histograms = np.empty((len(children), parent_hists.shape[1]), complex)
            histograms[smaller_indices], histograms[smaller_indices ^ 1] = (
                smaller_hists,
                sibling_hists * (sibling_hists.real > EPSILON * parent_hists.real),
            )
        return tree

    def _histograms(
        self, blocks: RDD[ScoredBlock], tree: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return one histogram row for each leaf in ``positions``, summed over all blocks."""
        reduce_depth = max(1, math.ceil(math.log(blocks.getNumPartitions(), FAN_IN)))
        leaf_batches = np.split(
            positions, range(MAX_LEAVES_PER_PASS, len(positions), MAX_LEAVES_PER_PASS)
        )
        return np.vstack(
            [
                blocks.mapPartitions(partial(self.tally, tree, batch)).treeReduce(
                    np.add, reduce_depth
                )
                for batch in leaf_batches
            ]
        )


def _compute_scored_histograms(*arguments: Any) -> Iterator[np.ndarray]:
    """Call ``_compute_histograms``, loading its blocks from the (handle, margins) pairs in the last argument."""
    *histogram_args, scored = arguments
    return _compute_histograms(
        *histogram_args, ((*load_arrays(handle), margins) for handle, margins in scored)
    )


def _compute_histograms(
    bins: BinLayout,
    subsample: float,
    tree_index: int,
    pending_trees: Sequence[np.ndarray],
    tree: np.ndarray,
    positions: np.ndarray,
    blocks: Iterable[Block],
) -> Iterator[np.ndarray]:
    """Yield the histograms of the leaves at ``positions`` in tree ``tree_index``.

    The margins in ``blocks`` do not yet include ``pending_trees``. Records are aggregated by packed byte value,
    several byte columns at a time, because they have far fewer bytes than features.
    """

    def sample_block(block: Block) -> Block:
        packed, labels, weights, hashes, margins = block
        leaf_indices = find_leaf_indices(tree, positions, bins, packed)
        row_mask = (leaf_indices >= 0) & (
            draw_uniform_from_hashes(hashes, tree_index) <= int(subsample * (2**32 - 1))
        )
        if np.count_nonzero(row_mask) > IN_PLACE_FRACTION * len(row_mask):
            return packed, labels, weights * row_mask, leaf_indices * row_mask, margins
        row_indices = np.flatnonzero(row_mask)
        return tuple(
            array.take(row_indices, axis=-1, mode="wrap")
            for array in (packed, labels, weights, leaf_indices, margins)
        )

    blocks, ranges = list(blocks), bins.byte_ranges()
    max_cells = min(
        MAX_TABLE_CELLS, sum(len(block[-1]) for block in blocks) // ROWS_PER_TABLE_CELL
    )
    byte_groups = group_byte_columns(ranges, max_cells // len(positions))
    tables = [
        np.zeros((len(positions), *(ranges[byte] for byte in group)), complex)
        for group in byte_groups
    ]
    for batch in coalesce_blocks(map(sample_block, blocks), ROWS_PER_HISTOGRAM_BATCH):
        packed, labels, weights, leaf_indices, margins = _update_margins(
            bins, pending_trees, batch
        )
        signed_labels = 2.0 * labels - 1
        stats = np.empty(len(weights), complex)
        stats.real, stats.imag = weights, weights * (
            2 * (signed_labels - np.tanh(margins)) if tree_index else signed_labels
        )
        for table, group in zip(tables, byte_groups, strict=True):
            cell_indices = leaf_indices.astype(np.uint16)
            for byte in group:
                cell_indices *= ranges[byte]
                cell_indices += packed[byte]
            np.add.at(table.ravel(), cell_indices.astype(np.intp), stats)

    byte_histograms = np.zeros(
        (len(positions), bins.bytes_per_record, BYTE_VALUES), complex
    )
    for table, group in zip(tables, byte_groups, strict=True):
        for byte in group:
            table = table.reshape(len(positions), ranges[byte], -1)
            byte_histograms[:, byte, : ranges[byte]], table = table.sum(
                axis=2
            ), table.sum(axis=1)

    byte_values = np.arange(BYTE_VALUES, dtype=np.uint8)[:, None]
    bin_indices = histogram_offsets(bins, np.arange(bins.layout.width)) + np.minimum(
        byte_values & bins.mask ^ bins.match, bins.last
    )
    bin_indices = bin_indices.T.ravel()
    histograms = np.zeros((len(positions), bins.sizes.sum()), complex)
    for histogram, totals in zip(histograms, byte_histograms, strict=True):
        np.add.at(histogram, bin_indices, totals[bins.byte].ravel())
    yield histograms
