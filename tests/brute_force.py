"""Brute-force, single-machine reference implementations of the distributed algorithms."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame


def collect_matrix_by_key(df: DataFrame, key: str, column: str) -> np.ndarray:
    return np.array([row[column] for row in sorted(df.select(key, column).collect())])


def auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    margins = scores[labels == 1, None] - scores[None, labels == 0]
    return float((np.sign(margins).mean() + 1) / 2)


def logistic_coefficients(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the coefficients, excluding the intercept, minimizing weighted log loss plus half their squared norm."""
    inputs = np.column_stack([features, np.ones(len(features))])
    coefs = np.zeros(features.shape[1] + 1)
    penalty = np.diag(np.arange(len(coefs)) < features.shape[1])
    for _ in range(40):
        probability = np.exp(-np.logaddexp(0, -inputs @ coefs))
        hessian = (
            penalty + inputs.T * (weights * probability * (1 - probability)) @ inputs
        )
        coefs -= (
            np.linalg.solve(
                hessian, penalty @ coefs + inputs.T @ (weights * (probability - labels))
            )
            / 2
        )
    return coefs[:-1]


def principal_coordinates(
    features: np.ndarray, variance_threshold: float = 0.95
) -> tuple[np.ndarray, np.ndarray]:
    """Run PCA via SVD and return the projection onto the retained components and the variances of all components."""
    centered = features - features.mean(axis=0)
    _, singular_values, components = np.linalg.svd(centered, full_matrices=False)
    variances = singular_values**2 / (len(features) - 1)
    top_components = components[
        : np.argmax(np.cumsum(variances) / variances.sum() > variance_threshold) + 1
    ]
    signs = [
        np.sign(component[np.abs(component).round(9).argmax()])
        for component in top_components
    ]
    return centered @ top_components.T * signs, variances


def squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return np.column_stack([((points - center) ** 2).sum(axis=1) for center in centers])


def lloyd(
    points: np.ndarray, centers: np.ndarray, tolerance: float = 1e-4
) -> tuple[np.ndarray, int]:
    for iteration in range(1, 301):
        labels = squared_distances(points, centers).argmin(axis=1)
        new_centers = np.array(
            [
                points[labels == k].mean(axis=0) if k in labels else c
                for k, c in enumerate(centers)
            ]
        )
        shift, centers = ((new_centers - centers) ** 2).sum(), new_centers
        if shift <= tolerance:
            break
    return centers, iteration


def best_inertia(points: np.ndarray, k: int, n_init: int = 10) -> float:
    rng = np.random.default_rng(5)
    inertias = []
    for _ in range(n_init):
        centers = points[[rng.integers(len(points))]]
        while len(centers) < k:
            min_sq_distances = squared_distances(points, centers).min(axis=1)
            centers = np.vstack(
                [
                    centers,
                    points[
                        rng.choice(
                            len(points), p=min_sq_distances / min_sq_distances.sum()
                        )
                    ],
                ]
            )
        inertias.append(
            squared_distances(points, lloyd(points, centers)[0]).min(axis=1).sum()
        )
    return min(inertias)


def silhouette(points: np.ndarray, labels: np.ndarray) -> float:
    cluster_masks = {label: labels == label for label in set(labels)}
    scores = []
    for point, point_label in zip(points, labels, strict=True):
        distances = np.linalg.norm(points - point, axis=1)
        n_other_members = cluster_masks[point_label].sum() - 1
        intra = distances[cluster_masks[point_label]].sum() / max(n_other_members, 1)
        inter = min(
            distances[mask].mean()
            for label, mask in cluster_masks.items()
            if label != point_label
        )
        scores.append(
            (inter - intra) / max(intra, inter)
            if n_other_members and max(intra, inter)
            else 0.0
        )
    return float(np.mean(scores))
