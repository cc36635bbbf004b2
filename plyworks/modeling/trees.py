"""A tree ensemble stored as flat arrays, with per-batch margins and Shapley values.

This runs on executors. A batch is a (features, rows) matrix with NaN for null.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

CLASS_COUNT = 3
LEAF = -1


class Trees(NamedTuple):
    """The nodes of all trees in round order. Each tree's nodes are contiguous, root first."""

    round_no: np.ndarray
    class_no: np.ndarray
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    missing_left: np.ndarray
    leaf_value: np.ndarray
    cover: np.ndarray


def as_matrix(columns) -> np.ndarray:
    """Stack Arrow columns of doubles into a (features, rows) batch."""
    return np.stack([column.to_numpy(zero_copy_only=False) for column in columns])


def softmax(margins: np.ndarray) -> np.ndarray:
    """Convert a (classes, rows) array of margins to probabilities."""
    exp_margins = np.exp(margins - margins.max(axis=0))
    return exp_margins / exp_margins.sum(axis=0)


def _goes_left(trees: Trees, node: int, batch: np.ndarray) -> np.ndarray:
    values = batch[trees.feature[node]]
    threshold = trees.threshold[node]
    return ~(values >= threshold) if trees.missing_left[node] else values < threshold


def _find_leaf_offsets(trees: Trees, root: int, node: int, batch: np.ndarray):
    """Return each row's leaf offset from the root, using vectorised, branch-free arithmetic."""
    if trees.feature[node] == LEAF:
        return np.int16(node - root)
    left = _find_leaf_offsets(trees, root, trees.left[node], batch)
    right = _find_leaf_offsets(trees, root, trees.right[node], batch)
    return right + (left - right) * _goes_left(trees, node, batch)


def margins_by_round(
    trees: Trees, batch: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each boosting round's number and the cumulative (classes, rows) margins after it."""
    totals = np.zeros((CLASS_COUNT, batch.shape[1]))
    for roots in trees.roots.reshape(-1, CLASS_COUNT):
        for root in roots:
            leaf_values = trees.leaf_value[root:]
            totals[trees.class_no[root]] += leaf_values.take(
                _find_leaf_offsets(trees, root, root, batch)
            )
        yield int(trees.round_no[roots[0]]), totals


def margins(trees: Trees, batch: np.ndarray) -> np.ndarray:
    """Return the (classes, rows) margins of the full ensemble."""
    *_, (_, totals) = margins_by_round(trees, batch)
    return totals


def _iter_leaf_paths(
    trees: Trees, node: int, batch: np.ndarray, path: dict
) -> Iterator[tuple[int, dict]]:
    """Yield each leaf with its path, a mapping of feature to (cover fraction, row mask)."""
    feature = trees.feature[node]
    if feature == LEAF:
        yield node, path
        return
    cover_fraction, row_mask = path.get(feature, (1.0, True))
    goes_left = _goes_left(trees, node, batch)
    for child, branch_mask in (
        (trees.left[node], goes_left),
        (trees.right[node], ~goes_left),
    ):
        path_entry = (
            cover_fraction * trees.cover[child] / trees.cover[node],
            row_mask & branch_mask,
        )
        yield from _iter_leaf_paths(trees, child, batch, {**path, feature: path_entry})


def shapley_values(trees: Trees, batch: np.ndarray) -> np.ndarray:
    """Compute exact path-dependent Shapley values, shaped (classes, features + 1, rows), bias last.

    A leaf's weight is a product with one factor per feature on its path: 0 or 1 if the feature is
    known, otherwise its cover fraction. The Shapley value of a factor in a product is an integral
    of a polynomial, which Gauss-Legendre quadrature evaluates exactly. It is precomputed for every
    pass/fail bitmask over the path's features, and each row then looks up its own bitmask.
    """
    contributions = np.zeros((CLASS_COUNT, len(batch) + 1, batch.shape[1]))
    abscissas, weights = np.polynomial.legendre.leggauss(len(batch) // 2 + 1)
    quadrature_points = (abscissas + 1) / 2
    weights = weights / 2
    for root in trees.roots:
        class_contributions = contributions[trees.class_no[root]]
        for leaf, path in _iter_leaf_paths(trees, root, batch, {}):
            cover_fractions = np.array([fraction for fraction, _ in path.values()])
            class_contributions[-1] += trees.leaf_value[leaf] * cover_fractions.prod()

            indicators = (
                np.arange(1 << len(path)) >> np.arange(len(path))[:, None]
            ) & 1
            deltas = indicators - cover_fractions[:, None]
            factors = (
                cover_fractions[:, None, None] + deltas[:, :, None] * quadrature_points
            )
            leave_one_out_integrals = (factors.prod(axis=0) / factors) @ weights
            lookup_tables = trees.leaf_value[leaf] * deltas * leave_one_out_integrals

            bits = (
                mask * np.uint16(1 << bit)
                for bit, (_, mask) in enumerate(path.values())
            )
            bitmasks = np.asarray(sum(bits), dtype=np.intp)
            for feature, table in zip(path, lookup_tables):
                class_contributions[feature] += table.take(bitmasks)
    return contributions
