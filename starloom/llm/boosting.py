"""Gradient-boosted trees for a bounded training set, small enough for inference in any task.

The trees are oblivious: all nodes at a level share the same split, so evaluating a tree takes a
few comparisons and a table lookup.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_SPLITS_PER_FEATURE = 32
_L2_PENALTY = 1.0


class Tree(NamedTuple):
    """Oblivious tree. Leaf index bit i is set if feature ``features[i]`` exceeds ``cuts[i]``."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        return self.leaves[
            (rows[:, self.features] > self.cuts) @ (1 << np.arange(len(self.cuts)))
        ]


@dataclass(frozen=True)
class BoostedTrees:
    """Binary classifier whose score is the log-odds of the positive class."""

    trees: tuple[Tree, ...]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Return the score for each row of features."""
        return sum(tree.score(rows) for tree in self.trees)


def fit_boosted_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    trees: int = 80,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit the ensemble by minimising logistic loss, with one Newton step per tree."""
    quantiles = np.linspace(0, 1, _SPLITS_PER_FEATURE)
    thresholds = np.array(
        [np.quantile(np.unique(col), quantiles, method="lower") for col in rows.T]
    )
    bins = np.array(
        [np.searchsorted(edges, col) for edges, col in zip(thresholds, rows.T)]
    )
    ensemble, scores = [], np.zeros(len(rows))
    for _ in range(trees):
        probs = 1 / (1 + np.exp(-scores))
        derivatives = labels - probs, probs * (1 - probs)
        leaf_ids, splits = np.zeros(len(rows), np.int64), []
        for level in range(depth):
            gains = np.array(
                [
                    _compute_split_gains(leaf_ids, 1 << level, col, *derivatives)
                    for col in bins
                ]
            )
            feature, split_idx = np.unravel_index(gains.argmax(), gains.shape)
            splits.append((feature, thresholds[feature, split_idx]))
            leaf_ids |= (bins[feature] > split_idx) << level
        neg_grad, hess = (
            np.bincount(leaf_ids, derivative, 1 << depth) for derivative in derivatives
        )
        ensemble.append(
            Tree(
                *map(np.array, zip(*splits)),
                learning_rate * neg_grad / (hess + _L2_PENALTY)
            )
        )
        scores += ensemble[-1].leaves[leaf_ids]
    return BoostedTrees(tuple(ensemble))


def calibrate_threshold(
    scores: np.ndarray, labels: np.ndarray, probability: float
) -> float:
    """Return the score above which held-out labels are positive with at least ``probability``.

    This is where their isotonic regression crosses ``probability``: the threshold that maximises
    the sum of ``label - probability`` over higher scores. With no examples, the scores are assumed
    to be calibrated already.
    """
    default_threshold = np.log(probability / (1 - probability))
    neg_scores, inverse = np.unique(-scores, return_inverse=True)
    best_idx = np.append(
        0, np.cumsum(np.bincount(inverse, labels - probability))
    ).argmax()
    edges = np.concatenate([[np.inf], -neg_scores, [-np.inf]])
    return float(
        np.clip(
            default_threshold,
            edges[best_idx + 1],
            np.nextafter(edges[best_idx], -np.inf),
        )
    )


def _compute_split_gains(
    leaf_ids: np.ndarray, num_leaves: int, bins: np.ndarray, *derivatives: np.ndarray
) -> np.ndarray:
    """Return the gain of each candidate split of one feature, summed over all leaves."""
    histogram_idx = leaf_ids * _SPLITS_PER_FEATURE + bins
    neg_grad, hess = (
        np.bincount(histogram_idx, derivative, num_leaves * _SPLITS_PER_FEATURE)
        .reshape(num_leaves, -1)
        .cumsum(axis=1)
        for derivative in derivatives
    )
    right_gain = (neg_grad[:, -1:] - neg_grad) ** 2 / (
        hess[:, -1:] - hess + _L2_PENALTY
    )
    return (neg_grad**2 / (hess + _L2_PENALTY) + right_gain).sum(axis=0)
