"""Decision tree primitives for binned records: leaf lookup and histogram-based split finding.

A tree is a ``NODE_DTYPE`` array sorted by ID. The root is 1 and the children of ``n`` are ``2n`` and ``2n + 1``, so
the children of the ``k``-th split node are at indices ``2k - 1`` and ``2k``.

A histogram has one cell per leaf, candidate feature and bin, in that order. Cells are complex numbers, so a
single addition updates both the weight sum (real part) and the weighted target sum (imaginary part).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np

from cohortlab.operators.bins import BYTE_VALUES, BinLayout

NODE_DTYPE = np.dtype(
    [
        ("id", "<u4"),
        ("feature", "<i4"),
        ("threshold", "u1"),
        ("value", "<f8"),
        ("gain", "<f8"),
    ]
)
LEAF = -1
MAX_DEPTH = 30

# Comparison tolerance (absolute for means, relative for gains), so splits do not depend on summation order.
EPSILON = 1e-9

# Upper bounds on bin count for features evaluated in one batch. Features with fewer bins are zero-padded.
SIZE_CLASSES = np.array([2, 64, BYTE_VALUES])


def create_leaves(
    ids: np.ndarray | list[int], values: np.ndarray | float = 0.0
) -> np.ndarray:
    leaves = np.zeros(len(ids), NODE_DTYPE)
    leaves["id"], leaves["feature"], leaves["value"] = ids, LEAF, values
    return leaves


def make_split_predicate(
    nodes: np.ndarray, bins: BinLayout, packed: np.ndarray
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a predicate that tests whether each record goes to the right child, given its index in ``nodes``."""
    features = nodes["feature"]
    thresholds = nodes["threshold"].copy()
    offsets = bins.byte[features] * packed.shape[1]
    masks = bins.mask[features]
    matches = bins.match[features]
    thresholds[features == LEAF] = BYTE_VALUES - 1
    flat = packed.ravel()
    return lambda rows, idx: flat.take(offsets.take(idx) + rows) & masks.take(
        idx
    ) ^ matches.take(idx) > thresholds.take(idx)


def reached(tree: np.ndarray, bins: BinLayout, packed: np.ndarray) -> np.ndarray:
    """Return the index in ``tree`` of each record's leaf."""
    if len(tree) < BYTE_VALUES:
        return _predict_leaf_labels(tree, np.arange(len(tree)), bins, packed).astype(
            np.intp
        )
    is_split = tree["feature"] != LEAF
    num_rows = packed.shape[1]
    left_child = np.where(is_split, 2 * is_split.cumsum() - 1, np.arange(len(tree)))
    goes_right = make_split_predicate(tree, bins, packed)
    rows = np.arange(num_rows)
    idx = np.zeros(num_rows, np.intp)
    for _ in range(int(tree["id"][-1]).bit_length() - 1):
        idx = left_child.take(idx) + goes_right(rows, idx)
    return idx


def find_leaf_indices(
    tree: np.ndarray, positions: np.ndarray, bins: BinLayout, packed: np.ndarray
) -> np.ndarray:
    """Return the index in ``positions`` of each record's leaf, or -1 if the leaf is not listed."""
    inverse_index = build_inverse_index(positions, len(tree))
    if len(tree) < BYTE_VALUES:
        return _predict_leaf_labels(tree, inverse_index, bins, packed).view(np.int8)
    return inverse_index.take(reached(tree, bins, packed))


def _predict_leaf_labels(
    tree: np.ndarray, labels: np.ndarray, bins: BinLayout, packed: np.ndarray
) -> np.ndarray:
    """Return the label of each record's leaf as a byte.

    For small trees, evaluating every split on whole byte arrays is faster than per-record node lookups.
    Splits are processed bottom-up, each selecting between the results of its two children.
    """
    splits = np.flatnonzero(tree["feature"] != LEAF)[::-1]
    node_labels = list(labels.astype(np.uint8))
    if not len(splits):
        return np.full(packed.shape[1], node_labels[0])
    fields = (
        field[tree["feature"][splits]] for field in (bins.byte, bins.mask, bins.match)
    )
    for position, threshold, byte, mask, match in zip(
        splits.tolist(), tree["threshold"][splits], *fields, strict=True
    ):
        right, left = node_labels.pop(), node_labels.pop()
        selected = (
            packed[byte] & mask != match if match else packed[byte] > threshold
        ).view(np.uint8)
        right ^= left
        selected *= right
        selected ^= left
        node_labels[position] = selected
    return node_labels[0]


def build_inverse_index(positions: np.ndarray, size: int) -> np.ndarray:
    """Map each value in ``range(size)`` to its index in ``positions``, or -1 if absent."""
    inverse_index = np.full(size, -1)
    inverse_index[positions] = np.arange(len(positions))
    return inverse_index


def histogram_offsets(bins: BinLayout, candidates: np.ndarray) -> np.ndarray:
    """Return the histogram offset of each candidate feature's first bin."""
    sizes = bins.sizes[candidates]
    return sizes.cumsum().reshape(sizes.shape) - sizes


def group_byte_columns(
    cardinalities: Sequence[int], max_cardinality: int
) -> list[list[int]]:
    """Group byte columns using first-fit decreasing bin packing.

    Each group is either a single column or has a combined cardinality of at most ``max_cardinality``.
    """
    groups: list[list[int]] = []
    for byte in sorted(
        range(len(cardinalities)), key=lambda byte: -cardinalities[byte]
    ):
        for group in groups:
            if (
                math.prod(cardinalities[member] for member in group)
                * cardinalities[byte]
                <= max_cardinality
            ):
                group.insert(0, byte)
                break
        else:
            groups.append([byte])
    return groups


def split(
    ids: np.ndarray, bins: BinLayout, candidates: np.ndarray, histogram: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the best split for each node in ``ids`` and return the nodes, any new children and the child weights.

    Gain is the reduction in the weighted sum of squares, which for 0/1 targets is half the Gini impurity reduction.
    Ties are broken by the order of the node's ``candidates``, then by the lowest threshold.
    """
    sizes = bins.sizes[candidates].ravel()
    offsets = histogram_offsets(bins, candidates).ravel()
    gains = np.zeros(len(sizes))
    thresholds = np.zeros(len(sizes), int)
    sums = np.zeros((len(sizes), 2), complex)
    size_classes = SIZE_CLASSES.searchsorted(bins.sizes)[candidates].ravel()
    for size_class in np.flatnonzero(np.bincount(size_classes)):
        batch = np.flatnonzero(size_classes == size_class)
        bin_indices = np.arange(sizes[batch].max())[:, None]
        cells = np.where(
            bin_indices < sizes[batch],
            histogram.take(offsets[batch] + bin_indices, mode="clip"),
            0,
        )
        left = cells[:-1].cumsum(axis=0)
        right = cells[:0:-1].cumsum(axis=0)[::-1]
        gain = _split_gain(left, right)
        best = _argmax_with_tolerance(gain), np.arange(len(batch))
        gains[batch], thresholds[batch], sums[batch, 0], sums[batch, 1] = (
            gain[best],
            best[0],
            left[best],
            right[best],
        )

    best_splits = (
        _argmax_with_tolerance(gains.reshape(candidates.shape).T)
        + np.arange(len(ids)) * candidates.shape[1]
    )
    nodes = create_leaves(ids, _weighted_mean(sums[best_splits].sum(axis=1)))
    has_gain = gains[best_splits] > 0
    nodes["feature"] = np.where(has_gain, candidates.ravel()[best_splits], LEAF)
    nodes["threshold"], nodes["gain"] = thresholds[best_splits], gains[best_splits]
    totals = sums[best_splits[has_gain]].ravel()
    return (
        nodes,
        create_leaves(
            (2 * ids[has_gain, None] + np.arange(2)).ravel(), _weighted_mean(totals)
        ),
        totals.real,
    )


def compute_feature_importances(nodes: np.ndarray, num_features: int) -> np.ndarray:
    """Return each feature's share of the total split gain in ``nodes``, or all zeros if there are no splits."""
    splits = nodes[nodes["feature"] != LEAF]
    gains = np.bincount(splits["feature"], splits["gain"], num_features)
    return gains / (gains.sum() or 1.0)


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.where(denominator > 0, denominator, np.inf)


def _weighted_mean(cells: np.ndarray) -> np.ndarray:
    return _safe_divide(cells.imag, cells.real)


def _split_gain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mean_diff = np.abs(_weighted_mean(left) - _weighted_mean(right))
    return (
        left.real
        * _safe_divide(right.real, left.real + right.real)
        * mean_diff**2
        * (mean_diff > EPSILON)
    )


def _argmax_with_tolerance(gains: np.ndarray) -> np.ndarray:
    return (gains >= gains.max(axis=0) * (1 - EPSILON)).argmax(axis=0)
