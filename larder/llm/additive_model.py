"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log odds are a sum of lookup tables, each indexed by the bins of one feature or a feature pair. Tables
are trained by cyclic boosting: each in turn gets a small update from a shallow tree fit on its features.
The model is about as accurate as boosted trees, but every table can be plotted and interpreted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

type Term = tuple[int, ...]

_LEAF_PENALTY = 1.0
_EARLY_STOPPING_ROUNDS = 10
_MIN_IMPROVEMENT = 1e-5


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _bin_features(
    edges: Sequence[np.ndarray], features: np.ndarray
) -> list[np.ndarray]:
    return [
        np.searchsorted(feature_edges, values)
        for feature_edges, values in zip(edges, features.T)
    ]


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model with bin `edges` per feature and a log-odds lookup table per feature or feature pair."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def contributions(self, features: np.ndarray) -> np.ndarray:
        """Return each term's contribution to the log odds of each row of `features`."""
        bins = _bin_features(self.edges, features)
        return np.array(
            [
                table[tuple(bins[feature] for feature in term)]
                for term, table in self.tables.items()
            ]
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of `features`."""
        return _sigmoid(self.intercept + self.contributions(features).sum(axis=0))


def _compute_bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Place bin edges midway between adjacent distinct values, at the quantiles and in the widest gaps."""
    distinct = np.unique(values)
    if len(distinct) < 2:
        return np.empty(0)
    quantile_indices = np.searchsorted(
        distinct, np.quantile(values, np.arange(1, bins) / bins, method="lower")
    )
    split_indices = np.union1d(
        np.minimum(quantile_indices, len(distinct) - 2),
        np.argsort(np.diff(distinct))[-(bins // 8 + 1) :],
    )
    return (distinct[split_indices] + distinct[split_indices + 1]) / 2


def _leaf_gain(sums: np.ndarray) -> np.ndarray:
    """Compute a leaf's loss reduction. The first axis holds the gradient and Hessian sums."""
    return sums[0] ** 2 / (sums[1] + _LEAF_PENALTY)


def _split_gains(histogram: np.ndarray) -> np.ndarray:
    """Compute the combined gain of both leaves for a split after each bin along the last axis."""
    left_sums = histogram.cumsum(axis=-1)
    return _leaf_gain(left_sums) + _leaf_gain(left_sums[..., -1:] - left_sums)


def _fit_feature_tree(histogram: np.ndarray) -> list[tuple[slice, ...]]:
    """Greedily fit a depth-two tree on one feature and return its leaves as bin slices."""
    root_split = _split_gains(histogram).argmax() + 1
    left_split = _split_gains(histogram[:, :root_split]).argmax() + 1
    right_split = (
        root_split + _split_gains(histogram[:, root_split:]).argmax() + 1
        if root_split < histogram.shape[1]
        else root_split
    )
    return [
        (slice(left_split),),
        (slice(left_split, root_split),),
        (slice(root_split, right_split),),
        (slice(right_split, None),),
    ]


def _fit_pair_tree(histogram: np.ndarray) -> list[tuple[slice, ...]]:
    """Fit the best tree that splits on one feature at the root and on the other in each child."""
    trees = []
    for axis_step, oriented in ((1, histogram), (-1, histogram.swapaxes(1, 2))):
        left_sums = oriented.cumsum(axis=1)
        child_gains = _split_gains(left_sums), _split_gains(
            left_sums[:, -1:] - left_sums
        )
        total_gains = child_gains[0].max(axis=1) + child_gains[1].max(axis=1)
        root_split, leaves = total_gains.argmax(), []
        for rows, gains in zip(
            (slice(root_split + 1), slice(root_split + 1, None)), child_gains
        ):
            child_split = gains[root_split].argmax() + 1
            leaves += (rows, slice(child_split))[::axis_step], (
                rows,
                slice(child_split, None),
            )[::axis_step]
        trees.append((total_gains[root_split], leaves))
    return max(trees, key=lambda tree: tree[0])[1]


class _Booster:
    """Tracks each example's log odds during boosting. Every fifth example per class is held out for early stopping."""

    def __init__(
        self,
        edges: list[np.ndarray],
        features: np.ndarray,
        labels: np.ndarray,
        intercept: float,
    ) -> None:
        self.sizes = [len(feature_edges) + 1 for feature_edges in edges]
        self.bins = _bin_features(edges, features)
        self.labels = labels
        self.watched = np.where(labels, labels.cumsum(), (~labels).cumsum()) % 5 == 0
        self.log_odds = np.full(len(labels), intercept)

    def tree(self, term: Term) -> tuple[np.ndarray, np.ndarray, float]:
        """Fit a tree and return its table of Newton steps, each example's flat index into it, and the total gain."""
        shape = [self.sizes[feature] for feature in term]
        cell_indices = np.ravel_multi_index(
            [self.bins[feature] for feature in term], shape
        )
        predicted = _sigmoid(self.log_odds)
        derivatives = self.labels - predicted, predicted * (1 - predicted)
        histogram = np.array(
            [
                np.bincount(
                    cell_indices, derivative * ~self.watched, np.prod(shape)
                ).reshape(shape)
                for derivative in derivatives
            ]
        )
        steps, gain = np.zeros(shape), 0.0
        for leaf in (
            _fit_feature_tree(histogram)
            if len(term) == 1
            else _fit_pair_tree(histogram)
        ):
            gradient, hessian = (sums[leaf].sum() for sums in histogram)
            steps[leaf] = gradient / (hessian + _LEAF_PENALTY)
            gain += gradient**2 / (hessian + _LEAF_PENALTY)
        return steps, cell_indices, gain

    def _watched_loss(self) -> float:
        losses = np.logaddexp(
            0, np.where(self.labels, -self.log_odds, self.log_odds)[self.watched]
        )
        return losses.sum() / max(len(losses), 1)

    def boost(
        self, terms: Sequence[Term], cycles: int, learning_rate: float
    ) -> dict[Term, np.ndarray]:
        """Run cyclic boosting on `terms` and return the tables from the cycle with the best validation loss."""
        tables = {
            term: np.zeros([self.sizes[feature] for feature in term]) for term in terms
        }
        best_tables = dict(tables)
        best_log_odds = self.log_odds
        best_loss = self._watched_loss()
        best_cycle = 0
        for cycle in range(1, cycles + 1):
            for term in terms:
                steps, cell_indices, _ = self.tree(term)
                tables[term] = tables[term] + learning_rate * steps
                self.log_odds = (
                    self.log_odds + learning_rate * steps.ravel()[cell_indices]
                )
            if (loss := self._watched_loss()) < best_loss - _MIN_IMPROVEMENT:
                best_tables = dict(tables)
                best_log_odds = self.log_odds
                best_loss = loss
                best_cycle = cycle
            elif cycle - best_cycle >= _EARLY_STOPPING_ROUNDS:
                break
        self.log_odds = best_log_odds
        return best_tables


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    *,
    bins: int = 32,
    pairs: int = 6,
    cycles: int = 100,
    learning_rate: float = 0.1,
) -> AdditiveModel:
    """Fit a main effect for every feature, then the top `pairs` interactions ranked by gain on the residuals.

    `features` has one row per boolean in `labels`. With no training examples, every probability is 0.5.
    """
    edges = [_compute_bin_edges(values, bins) for values in features.T]
    intercept = float(np.log((labels.sum() + 1) / ((~labels).sum() + 1)))
    booster = _Booster(edges, features, labels, intercept)
    tables = booster.boost(
        [(feature,) for feature in range(len(edges))], cycles, learning_rate
    )
    top_pairs = sorted(
        combinations(range(len(edges)), 2), key=lambda pair: -booster.tree(pair)[2]
    )[:pairs]
    return AdditiveModel(
        edges, intercept, tables | booster.boost(top_pairs, cycles, learning_rate)
    )
