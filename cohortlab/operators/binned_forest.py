"""Random forests on large tables, trained as in PLANET (Panda et al., 2009) with MLlib's sampling and split rule.

Deep trees have so many nodes that their histograms are larger than the training data. So only large nodes are
split by aggregating histograms across tasks. The records below them are shuffled once, by node, and each subtree
is trained locally in one task. Tree size scales with the data, so the trees stay in a table and are never collected.

During training, a record's last byte is its label, and each histogram bin accumulates a pair of weights, one per class.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Container, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.codes import VectorLayout
from cohortlab.operators.bins import (
    BYTE_VALUES,
    ROWS_PER_BLOCK,
    BinLayout,
    Block,
    build_example_blocks,
    coalesce_blocks,
    find_split_thresholds,
    partition_into_blocks,
    concat_blocks,
    draw_uniform_from_hashes,
)
from cohortlab.operators.relational import hint_sort_merge_join
from cohortlab.operators.training import PROBABILITY, Examples
from cohortlab.operators.tree_nodes import (
    LEAF,
    MAX_DEPTH,
    NODE_DTYPE,
    group_byte_columns,
    histogram_offsets,
    compute_feature_importances,
    create_leaves,
    build_inverse_index,
    find_leaf_indices,
    reached,
    make_split_predicate,
    split,
)
from cohortlab.runtime.bounded import create_local_dataframe
from cohortlab.runtime.partitions import num_block_partitions
from cohortlab.runtime.passes import RepeatedTask
from cohortlab.runtime.workspace import cached, new_scratch_path
from cohortlab.sources.artifacts import write_table

TREE_COLUMNS = "tree int, size bigint, importances array<double>, nodes binary"
PART_COLUMNS = "tree int, nodes binary"
ROW = "_scored_row"

MAX_BRANCH_ROWS = 250_000

# Trees are completed in groups that sample about this many records in total, which bounds the shuffle files on disk.
ROWS_PER_SHUFFLE = 100_000_000
BRANCH_TASKS_PER_CORE = 4

# Sized so that a chunk's histogram indices fit in the CPU cache.
ROWS_PER_CHUNK = 2048
LARGE_LEAF_ROWS = 1500
FEW_LEAVES = 8

# A joint histogram over several features is only faster if it fits in the CPU cache and the leaf has enough records per bin.
MAX_COMBINED_BINS = 2**14
ROWS_PER_COMBINED_BIN = 4

# A child with more than this fraction of the records in its parent's arrays reuses those arrays in place.
IN_PLACE_SHARE = 0.5

# Two indicator rows per bit, least significant first: the byte values with that bit clear, then those with it set.
VALUES_BY_BIT = np.array(
    [
        np.arange(BYTE_VALUES) >> bit & 1 == is_set
        for bit in range(8)
        for is_set in (0, 1)
    ],
    float,
)

NODES_PER_SCORING_TASK = 1_500_000

# The probability that a bootstrap sample contains more copies of a record than this is below 2 ** -32.
MAX_COPIES = 12

# The top levels of a tree, and the positions of its frontier: the leaves to split next.
TreeTop = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class BinnedForestClassifier:
    """A random forest stored as a table of trees whose leaves hold the weighted fraction of class 1."""

    trees: DataFrame
    cuts: Sequence[Sequence[float]]

    @classmethod
    def fit(
        cls,
        examples: Examples,
        num_trees: int,
        max_depth: int,
        subsampling_rate: float,
        seed: int,
    ) -> BinnedForestClassifier:
        """Train each tree on a bootstrap sample of ``subsampling_rate`` times the number of examples."""
        if not (
            num_trees > 0 and 0 <= max_depth <= MAX_DEPTH and 0 < subsampling_rate <= 1
        ):
            raise ValueError(
                f"A forest needs a tree, a depth of 0 to {MAX_DEPTH}, and records for each tree."
            )
        spark = examples.frame.sparkSession
        cuts = find_split_thresholds(examples)
        builder = _TreeBuilder(
            BinLayout(examples.layout, cuts), max_depth, subsampling_rate, seed
        )
        path = new_scratch_path(spark, "forest")
        num_partitions = num_block_partitions(spark, examples.rows, ROWS_PER_BLOCK)
        num_groups = min(
            num_trees,
            math.ceil(num_trees * examples.rows * subsampling_rate / ROWS_PER_SHUFFLE),
        )
        with cached(
            build_example_blocks(
                examples, builder.bins, seed, num_partitions, _with_class_byte
            )
        ) as blocks:
            tops = builder.grow_tops(blocks, num_trees)
            for group in range(num_groups):
                trees = builder.finish(
                    spark,
                    blocks,
                    {
                        tree_id: tops[tree_id]
                        for tree_id in range(group, num_trees, num_groups)
                    },
                )
                spark.createDataFrame(trees, TREE_COLUMNS).write.mode("append").parquet(
                    path
                )
                trees.cleanShuffleDependencies(blocking=True)
        return cls(spark.read.schema(TREE_COLUMNS).parquet(path), cuts)

    @property
    def importances(self) -> list[float]:
        totals = np.sum(
            [
                row.importances
                for row in sorted(self.trees.select("tree", "importances").collect())
            ],
            axis=0,
        )
        return (totals / (totals.sum() or 1.0)).tolist()

    def score(self, encoded_df: DataFrame, layout: VectorLayout) -> DataFrame:
        """Add the predicted probability of class 1, averaged over all trees.

        Each task scores one partition of records with one group of trees. The input is materialized to keep row ids stable.
        """
        spark = encoded_df.sparkSession
        bins = BinLayout(layout, self.cuts)
        indexed_df = write_table(
            encoded_df.withColumn(ROW, F.monotonically_increasing_id()),
            new_scratch_path(spark, "voting"),
        )
        num_trees, num_nodes = self.trees.agg(F.count("*"), F.sum("size")).first()
        trees_df = self.trees.repartitionById(
            min(num_trees, math.ceil(num_nodes / NODES_PER_SCORING_TASK)), "tree"
        )
        num_partitions = num_block_partitions(spark, indexed_df.count(), ROWS_PER_BLOCK)
        partition_pairs = (
            partition_into_blocks(indexed_df, bins, [ROW], num_partitions)
            .glom()
            .cartesian(trees_df.select("nodes").rdd.glom())
        )
        votes = partition_pairs.flatMap(partial(_sum_tree_votes, bins)).reduceByKey(
            lambda a, b: (a[0], a[1] + b[1]), num_partitions
        )
        means = votes.values().map(
            lambda block: (block[0].tolist(), (block[1] / num_trees).tolist())
        )
        block_scores_df = spark.createDataFrame(
            means,
            f"{ROW} array<bigint>, {PROBABILITY} array<double>",
            verifySchema=False,
        )
        return indexed_df.join(
            hint_sort_merge_join(
                block_scores_df.select(F.inline(F.arrays_zip(ROW, PROBABILITY)))
            ),
            ROW,
        ).drop(ROW)

    def save(self, path: str) -> dict:
        write_table(self.trees, f"{path}/forest")
        return {"cuts": self.cuts}

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, parameters: dict
    ) -> BinnedForestClassifier:
        return cls(
            spark.read.schema(TREE_COLUMNS).parquet(f"{path}/forest"), **parameters
        )


def _with_class_byte(block: Block) -> Block:
    packed, labels, *other_columns = block
    return np.vstack([packed, labels.view(np.uint8)]), *other_columns


def _sum_tree_votes(
    bins: BinLayout, meeting: tuple[list[Block], list[tuple[bytes]]]
) -> Iterator[tuple[int, Block]]:
    """Yield each block's row ids and summed tree predictions, keyed by its first row id."""
    blocks, serialized_trees = meeting
    trees = [np.frombuffer(nodes, NODE_DTYPE) for (nodes,) in serialized_trees]
    for packed, row_ids in blocks:
        yield int(row_ids[0]), (
            row_ids,
            sum(tree["value"].take(reached(tree, bins, packed)) for tree in trees),
        )


@dataclass(frozen=True)
class _TreeBuilder:
    """Builds trees with sampling that is deterministic across tasks: records by key, candidate features by node id."""

    bins: BinLayout
    max_depth: int
    rate: float
    seed: int

    def grow_tops(self, blocks: RDD[Block], num_trees: int) -> list[TreeTop]:
        """Grow all trees, one job per level, until no splittable leaf has over ``MAX_BRANCH_ROWS`` records."""
        trees = [create_leaves([1]) for _ in range(num_trees)]
        subtree_roots = [[] for _ in range(num_trees)]
        active_tops = {
            tree_id: (tree, np.arange(1)) for tree_id, tree in enumerate(trees)
        }
        histogram_task = RepeatedTask(self._tally_tops)
        while active_tops:
            histograms = blocks.mapPartitions(partial(histogram_task, active_tops))
            totals = histograms.reduceByKey(
                lambda a, b: (a[0] + b[0], a[1] + b[1]), blocks.getNumPartitions()
            )
            split_results = totals.map(partial(self._split_top, active_tops)).collect()
            active_tops = {}
            for tree_id, tree, large_leaves, small_leaves in split_results:
                trees[tree_id] = tree
                subtree_roots[tree_id] += small_leaves.tolist()
                if len(large_leaves):
                    active_tops[tree_id] = tree, large_leaves
        return [
            (tree, np.array(frontier, int))
            for tree, frontier in zip(trees, subtree_roots, strict=True)
        ]

    def finish(
        self, spark: SparkSession, blocks: RDD[Block], tops: Mapping[int, TreeTop]
    ) -> RDD[tuple]:
        """Train the subtrees below ``tops`` and return one row per complete tree."""
        num_partitions = blocks.getNumPartitions()
        subtree_task = RepeatedTask(self._grow_branch)
        node_blocks = blocks.mapPartitions(partial(RepeatedTask(self._deal), tops))
        subtrees_df = (
            spark.createDataFrame(node_blocks, "tree int, node bigint, records binary")
            .repartition(
                BRANCH_TASKS_PER_CORE
                * max(num_partitions, spark.sparkContext.defaultParallelism),
                "tree",
                "node",
            )
            .groupBy("tree", "node")
            .applyInArrow(lambda group: subtree_task(group), PART_COLUMNS)
        )
        tops_df = create_local_dataframe(
            spark,
            [(tree_id, np.delete(*top).tobytes()) for tree_id, top in tops.items()],
            PART_COLUMNS,
        )
        parts_df = subtrees_df.union(tops_df).repartition(
            min(num_partitions, len(tops)), "tree"
        )
        return (
            parts_df.groupBy("tree")
            .agg(F.collect_list("nodes"))
            .rdd.map(lambda row: self._assemble(*row))
        )

    def _candidates(self, number: int, ids: np.ndarray) -> np.ndarray:
        """Sample ``ceil(sqrt(num_features))`` candidate features for each node of tree ``number``."""
        num_features = self.bins.layout.width
        sort_keys = draw_uniform_from_hashes(
            draw_uniform_from_hashes(
                draw_uniform_from_hashes(ids.copy(), self.seed), number
            )[:, None]
            + np.arange(num_features, dtype=np.uint32),
            0,
        )
        return sort_keys.argsort(axis=1)[:, : math.ceil(math.sqrt(num_features))]

    def _unfinished(self, leaves: np.ndarray) -> np.ndarray:
        return (
            (leaves["id"] < 2**self.max_depth)
            & (leaves["value"] > 0)
            & (leaves["value"] < 1)
        )

    def _sample(
        self, number: int, top: TreeTop, block: Block
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row indices, leaf indices and weights of the bootstrapped records in the tree's frontier."""
        (tree, frontier), (packed, weights, hashes) = top, block
        poisson_pmf = [
            math.exp(-self.rate) * self.rate**copies / math.factorial(copies)
            for copies in range(MAX_COPIES)
        ]
        cdf_thresholds, draws = (np.cumsum(poisson_pmf) * (2**32 - 1)).astype(
            np.uint32
        ), draw_uniform_from_hashes(hashes, number)
        leaf_indices = find_leaf_indices(tree, frontier, self.bins, packed)
        rows = np.flatnonzero((leaf_indices >= 0) & (draws > cdf_thresholds[0]))
        leaf_indices, draws, weights = (
            array.take(rows, mode="wrap") for array in (leaf_indices, draws, weights)
        )
        copies = np.zeros(len(rows), np.uint8)
        for threshold in cdf_thresholds[cdf_thresholds < draws.max(initial=0)]:
            copies += (draws > threshold).view(np.uint8)
        return rows, leaf_indices, weights * copies

    def _tally_tops(
        self, tops: Mapping[int, TreeTop], blocks: Iterable[Block]
    ) -> Iterator[tuple[int, Block]]:
        blocks = list(coalesce_blocks(blocks, ROWS_PER_BLOCK))
        for tree_id, (tree, frontier) in tops.items():
            candidates = self._candidates(tree_id, tree["id"][frontier])
            histogram = 0
            leaf_sizes = 0
            for block in blocks:
                rows, leaf_indices, weights = self._sample(
                    tree_id, (tree, frontier), block
                )
                block_histogram, block_counts = _compute_leaf_histograms(
                    self.bins, candidates, block[0], rows, leaf_indices, weights
                )
                histogram = histogram + block_histogram
                leaf_sizes = leaf_sizes + block_counts
            yield tree_id, (histogram, leaf_sizes)

    def _split_top(
        self, tops: Mapping[int, TreeTop], total: tuple[int, Block]
    ) -> tuple:
        """Add one level and return the tree id, the tree, and its new splittable leaves under large and small parents."""
        tree_id, (histogram, leaf_sizes) = total
        tree, frontier = tops[tree_id]
        ids = tree["id"][frontier]
        nodes, children, _ = split(
            ids, self.bins, self._candidates(tree_id, ids), histogram
        )
        if not self.max_depth:
            nodes = create_leaves(ids, nodes["value"])
            children = children[:0]
        updated_tree = np.concatenate([tree, children])
        splittable = np.flatnonzero(self._unfinished(children))
        updated_tree[frontier] = nodes
        is_large = (
            leaf_sizes[nodes["feature"] != LEAF].repeat(2)[splittable] > MAX_BRANCH_ROWS
        )
        return (
            tree_id,
            updated_tree,
            len(tree) + splittable[is_large],
            len(tree) + splittable[~is_large],
        )

    def _deal(
        self, tops: Mapping[int, TreeTop], blocks: Iterable[Block]
    ) -> Iterator[tuple[int, int, bytes]]:
        for block in coalesce_blocks(blocks, ROWS_PER_BLOCK):
            row_major = block[0].T.copy()
            for tree_id, (tree, frontier) in tops.items():
                rows, leaf_indices, weights = self._sample(
                    tree_id, (tree, frontier), block
                )
                for node_id, indices in zip(
                    tree["id"][frontier].tolist(),
                    _group_indices_by_leaf(leaf_indices, len(frontier)),
                    strict=True,
                ):
                    if len(indices):
                        packed = row_major.take(rows.take(indices), axis=0).T.copy()
                        yield tree_id, node_id, pickle.dumps(
                            (packed, weights.take(indices))
                        )

    def _grow_branch(self, node_blocks: pa.Table) -> pa.Table:
        tree_id = node_blocks["tree"][0].as_py()
        root_id = node_blocks["node"][0].as_py()
        records = concat_blocks(
            [pickle.loads(payload.as_buffer()) for payload in node_blocks["records"]]
        )
        levels, small_leaves = self._split_large(tree_id, root_id, *records)
        if small_leaves:
            levels += self._split_small(tree_id, small_leaves)
        return pa.table(
            {
                "tree": node_blocks["tree"][:1],
                "nodes": [np.concatenate(levels).tobytes()],
            }
        )

    def _split_large(
        self, number: int, root_id: int, packed: np.ndarray, weights: np.ndarray
    ) -> tuple[list[np.ndarray], dict[int, Block]]:
        """Split a subtree's large nodes. Return the finished nodes and the records of the remaining splittable leaves.

        Each large node has its own arrays, so its histogram needs no row lookups. Most splits are highly
        unbalanced, so the larger child reuses the parent's arrays, with its sibling's weights set to zero.
        """
        levels = []
        large_leaves = {root_id: (packed, weights, np.ones(len(weights), bool))}
        small_leaves = {}
        while large_leaves:
            ids, node_blocks, large_leaves = (
                np.array(list(large_leaves), np.uint32),
                list(large_leaves.values()),
                {},
            )
            candidates = self._candidates(number, ids)
            pairs = [
                _count_leaf_pairs(self.bins, features, *block[:2])
                for features, block in zip(candidates, node_blocks, strict=True)
            ]
            nodes, children, _ = split(
                ids, self.bins, candidates, _pairs_to_histogram_cells(np.vstack(pairs))
            )
            splittable = self._unfinished(children)
            levels += [nodes, children[~splittable]]
            splittable_ids = set(children["id"][splittable].tolist())
            for node, block in zip(nodes, node_blocks, strict=True):
                for child_id, records in _split_node_records(
                    self.bins, node, splittable_ids, block
                ):
                    if len(records[1]) >= LARGE_LEAF_ROWS:
                        large_leaves[child_id] = records
                    else:
                        small_leaves[child_id] = records[:2]
        return levels, small_leaves

    def _split_small(
        self, number: int, leaves: Mapping[int, Block]
    ) -> list[np.ndarray]:
        """Return all nodes of the subtrees rooted at ``leaves``, which are small enough to batch their histograms."""
        ids, (packed, weights) = np.array(list(leaves), np.uint32), concat_blocks(
            list(leaves.values())
        )
        leaf_indices = np.arange(len(ids)).repeat(
            [len(leaf_weights) for _, leaf_weights in leaves.values()]
        )
        levels, rows = [], np.arange(len(weights))
        while len(ids):
            candidates = self._candidates(number, ids)
            histogram = _pairs_to_histogram_cells(
                _count_multi_leaf_pairs(
                    self.bins,
                    candidates,
                    packed,
                    rows,
                    leaf_indices,
                    weights.take(rows),
                )
            )
            nodes, children, _ = split(ids, self.bins, candidates, histogram)
            splittable = self._unfinished(children)
            levels += [nodes, children[~splittable]]
            next_leaf_lookup = build_inverse_index(
                np.flatnonzero((nodes["feature"] != LEAF).repeat(2))[splittable],
                2 * len(nodes),
            )
            leaf_indices = next_leaf_lookup.take(
                2 * leaf_indices
                + make_split_predicate(nodes, self.bins, packed)(rows, leaf_indices)
            )
            active_indices = np.flatnonzero(leaf_indices >= 0)
            ids = children["id"][splittable]
            rows = rows.take(active_indices)
            leaf_indices = leaf_indices.take(active_indices)
        return levels

    def _assemble(self, number: int, parts: Sequence[bytes]) -> tuple:
        tree = np.frombuffer(b"".join(parts), NODE_DTYPE)
        tree = _prune_tree(tree.take(tree["id"].argsort()))
        return (
            number,
            len(tree),
            compute_feature_importances(tree, self.bins.layout.width).tolist(),
            tree.tobytes(),
        )


def _split_node_records(
    bins: BinLayout, node: np.void, splittable_ids: Container[int], records: Block
) -> Iterator[tuple[int, Block]]:
    """Yield the id and records (packed bytes, weights, membership mask) of each child in ``splittable_ids``."""
    (packed, weights, in_node), feature, left_id = (
        records,
        node["feature"],
        2 * int(node["id"]),
    )
    goes_right = (
        packed[bins.byte[feature]] & bins.mask[feature] ^ bins.match[feature]
        > node["threshold"]
    )
    child_masks = in_node & ~goes_right, in_node & goes_right
    # Process the smaller child first, because the larger one may zero its sibling's weights in place.
    for count, side in sorted(
        (np.count_nonzero(mask), side)
        for side, mask in enumerate(child_masks)
        if left_id + side in splittable_ids
    ):
        if count > IN_PLACE_SHARE * len(in_node) and count >= LARGE_LEAF_ROWS:
            weights[np.flatnonzero(child_masks[1 - side])] = 0
            yield left_id + side, (packed, weights, child_masks[side])
        else:
            rows = np.flatnonzero(child_masks[side])
            yield left_id + side, (
                packed.take(rows, axis=1, mode="wrap"),
                weights.take(rows),
                np.ones(count, bool),
            )


def _compute_leaf_histograms(
    bins: BinLayout,
    candidates: np.ndarray,
    packed: np.ndarray,
    rows: np.ndarray,
    at: np.ndarray,
    weights: np.ndarray,
) -> Block:
    """Return each leaf's histogram over its ``candidates`` and its record count. ``at`` maps ``rows`` to leaf indices.

    Large leaves are aggregated individually, and all others in a single batch.
    """
    indices_by_leaf = _group_indices_by_leaf(at, len(candidates))
    offsets = histogram_offsets(bins, candidates)
    batched_indices = np.concatenate(
        [
            rows[:0],
            *(indices for indices in indices_by_leaf if len(indices) < LARGE_LEAF_ROWS),
        ]
    )
    pairs = _count_multi_leaf_pairs(
        bins,
        candidates,
        packed,
        *(array.take(batched_indices) for array in (rows, at, weights)),
    )
    for features, indices, start in zip(
        candidates, indices_by_leaf, offsets[:, 0], strict=True
    ):
        if len(indices) >= LARGE_LEAF_ROWS:
            leaf_pairs = _count_leaf_pairs(
                bins,
                features,
                packed,
                weights.take(indices, mode="wrap"),
                rows.take(indices, mode="wrap"),
            )
            pairs[start : start + len(leaf_pairs)] = leaf_pairs
    return _pairs_to_histogram_cells(pairs), np.array(
        [len(indices) for indices in indices_by_leaf]
    )


def _group_indices_by_leaf(at: np.ndarray, num_leaves: int) -> list[np.ndarray]:
    """Group the indices of ``at`` by leaf. With few leaves, one scan per leaf is faster than a sort."""
    if num_leaves <= FEW_LEAVES:
        return [np.flatnonzero(at == leaf) for leaf in range(num_leaves)]
    order = at.astype(np.min_scalar_type(num_leaves)).argsort(kind="stable")
    return np.split(order, np.bincount(at, minlength=num_leaves).cumsum())[:-1]


def _count_multi_leaf_pairs(
    bins: BinLayout,
    candidates: np.ndarray,
    packed: np.ndarray,
    rows: np.ndarray,
    at: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Sum weights by bin and class for many leaves at once, looking up the candidate features of each record's leaf."""
    pairs = np.zeros((bins.sizes[candidates].sum(), 2))
    offsets = bins.byte * packed.shape[1]
    flat_bytes = packed.ravel()
    fields = (
        array[candidates] for array in (offsets, bins.mask, bins.match, bins.last)
    )
    # np.add.at is much slower with an unpickled dtype than with NumPy's built-in one.
    lookup_tables = [2 * histogram_offsets(bins, candidates), *fields]
    weights = weights.view(float)
    for start in range(0, len(rows), ROWS_PER_CHUNK):
        chunk = slice(start, start + ROWS_PER_CHUNK)
        base_indices, byte_indices, mask, match, last_bin = (
            table.take(at[chunk], axis=0) for table in lookup_tables
        )
        byte_indices += (
            rows[chunk].repeat(candidates.shape[1]).reshape(byte_indices.shape)
        )
        # A feature has at most 128 bins, so the bin index and the label fit in one byte.
        bin_offsets = (
            2
            * np.minimum(
                flat_bytes.take(byte_indices, mode="wrap") & mask ^ match, last_bin
            ).ravel()
        )
        bin_offsets += packed[-1].take(rows[chunk]).repeat(candidates.shape[1])
        np.add.at(
            pairs.ravel(),
            base_indices.ravel() + bin_offsets,
            weights[chunk].repeat(candidates.shape[1]),
        )
    return pairs


def _count_leaf_pairs(
    bins: BinLayout,
    features: np.ndarray,
    packed: np.ndarray,
    weights: np.ndarray,
    rows: np.ndarray | None = None,
) -> np.ndarray:
    """Sum weights by bin and class over one leaf's ``rows`` (default: all). Indicators are bundled eight per byte."""
    sizes, byte_indices, masks, matches = (
        array[features].tolist()
        for array in (bins.sizes, bins.byte, bins.mask, bins.match)
    )
    values = {
        byte: packed[byte] if rows is None else packed[byte].take(rows, mode="wrap")
        for byte in {*byte_indices, -1}
    }
    ordinal_indices = [index for index, match in enumerate(matches) if not match]
    bundles = list(batched((index for index, match in enumerate(matches) if match), 8))
    columns = [values[byte_indices[index]] for index in ordinal_indices]
    for bundle in bundles:
        bits = np.zeros(len(weights), np.uint8)
        for index in reversed(bundle):
            bits += bits
            bits += (values[byte_indices[index]] & masks[index] != matches[index]).view(
                np.uint8
            )
        columns.append(bits)

    cardinalities = [sizes[index] for index in ordinal_indices] + [
        2 ** len(bundle) for bundle in bundles
    ]
    column_pairs = _count_pairs_by_value(columns, cardinalities, values[-1], weights)
    pairs = dict(
        zip(ordinal_indices, column_pairs[: len(ordinal_indices)], strict=True)
    )
    for bundle, by_value in zip(
        bundles, column_pairs[len(ordinal_indices) :], strict=True
    ):
        by_bit = VALUES_BY_BIT[: 2 * len(bundle), : len(by_value)] @ by_value
        pairs.update(zip(bundle, by_bit.reshape(-1, 2, 2), strict=True))
    return np.concatenate([pairs[index] for index in range(len(features))])


def _count_pairs_by_value(
    columns: Sequence[np.ndarray],
    cardinalities: Sequence[int],
    labels: np.ndarray,
    weights: np.ndarray,
) -> list[np.ndarray]:
    """Sum weights by value and class for each byte column, using joint histograms to cover several columns per pass."""
    pairs_by_column = {}
    for group in group_byte_columns(
        cardinalities, min(MAX_COMBINED_BINS, len(weights) // ROWS_PER_COMBINED_BIN)
    ):
        indices = labels.astype(np.uint16)
        for column in group:
            indices *= cardinalities[column]
            indices += columns[column]
        histogram = np.bincount(
            indices, weights, 2 * math.prod(cardinalities[column] for column in group)
        )
        for column in group[:-1]:
            histogram = histogram.reshape(2, cardinalities[column], -1)
            pairs_by_column[column], histogram = histogram.sum(axis=2).T, histogram.sum(
                axis=1
            )
        pairs_by_column[group[-1]] = histogram.reshape(2, -1).T
    return [pairs_by_column[column] for column in range(len(columns))]


def _pairs_to_histogram_cells(pairs: np.ndarray) -> np.ndarray:
    """Convert per-class weight pairs in place to complex histogram cells (total weight, class 1 weight)."""
    pairs[:, 0] += pairs[:, 1]
    return pairs.ravel().view(complex)


def _prune_tree(tree: np.ndarray) -> np.ndarray:
    """Merge sibling leaves that predict the same class into their parent, as MLlib does."""
    while True:
        siblings = tree[1:].reshape(-1, 2)
        mergeable = (siblings["feature"] == LEAF).all(axis=1) & (
            (siblings["value"] > 0.5).sum(axis=1) != 1
        )
        if not mergeable.any():
            return tree
        tree["feature"][np.flatnonzero(tree["feature"] != LEAF)[mergeable]] = LEAF
        tree = tree.compress(np.append(True, ~mergeable.repeat(2)))
