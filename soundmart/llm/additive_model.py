"""A generalised additive model with pairwise interactions (Lou et al., 2013).

The log-odds are a sum of lookup tables, one per feature and one per selected feature pair. The tables are fitted by
cyclic gradient boosting of shallow trees, with a low learning rate so that effects are shared among correlated features.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from soundmart.llm.arrays import logistic

Term = tuple[int, ...]

# L2 regularisation of leaf values, which shrinks leaves with few samples.
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model: bin `edges` per feature, an intercept, and a lookup table per term (a tuple of feature indices)."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        """Return the bin index of every row, as one array per feature."""
        return [
            edges.searchsorted(column)
            for edges, column in zip(self.edges, features.T, strict=True)
        ]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of features."""
        bins = self.bins(features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[feature] for feature in term)]
        return logistic(log_odds)


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting settings: at most `bins` bins per feature, and `rounds` trees for each feature and the top `pairs` pairs."""

    bins: int = 64
    rounds: int = 60
    pairs: int = 6
    learning_rate: float = 0.1

    def fit(self, features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
        """Fit a model to boolean labels. With no training rows, the model has no tables and always predicts 0.5."""
        intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        model = AdditiveModel(
            [_compute_bin_edges(column, self.bins) for column in features.T],
            intercept,
            {},
        )
        if not len(labels):
            return model
        state = _TrainingState(model, features, labels)
        feature_indices = range(features.shape[1])
        self._cycle(model, state, [(feature,) for feature in feature_indices])
        ranked_pairs = sorted(
            combinations(feature_indices, 2),
            key=lambda pair: -_interaction_gain(*state.histograms(pair)),
        )
        self._cycle(model, state, ranked_pairs[: self.pairs])
        return model

    def _cycle(
        self, model: AdditiveModel, state: _TrainingState, terms: list[Term]
    ) -> None:
        for term in terms * self.rounds:
            fit_fn = _fit_tree if len(term) == 1 else _fit_pair_tree
            update = self.learning_rate * fit_fn(*state.histograms(term))
            model.tables[term] = model.tables.get(term, 0) + update
            state.add(term, update)


class _TrainingState:
    """The binned training rows and their current log-odds."""

    def __init__(self, model: AdditiveModel, features: np.ndarray, labels: np.ndarray):
        self._sizes = [len(edges) + 1 for edges in model.edges]
        self._bins = model.bins(features)
        self._labels = labels
        self._log_odds = np.full(len(labels), model.intercept)

    def histograms(self, term: Term) -> list[np.ndarray]:
        """Return the residual and curvature (Hessian) sums for each cell of the term's table."""
        shape = [self._sizes[feature] for feature in term]
        predicted = logistic(self._log_odds)
        cell_indices = np.ravel_multi_index(self._cells(term), shape)
        gradient_stats = (self._labels - predicted, predicted * (1 - predicted))
        return [
            np.bincount(cell_indices, values, np.prod(shape)).reshape(shape)
            for values in gradient_stats
        ]

    def add(self, term: Term, table: np.ndarray) -> None:
        self._log_odds += table[self._cells(term)]

    def _cells(self, term: Term) -> tuple[np.ndarray, ...]:
        return tuple(self._bins[feature] for feature in term)


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return edges midway between adjacent values: most at quantiles, some in the widest gaps, where classes separate."""
    distinct, counts = np.unique(values, return_counts=True)
    gap_indices = np.argsort(np.diff(np.arcsinh(distinct)))[::-1][: max_bins // 4]
    quantile_indices = np.cumsum(counts).searchsorted(
        np.linspace(0, len(values), max_bins - max_bins // 4 + 1)[1:-1]
    )
    edge_indices = np.union1d(
        gap_indices, quantile_indices[quantile_indices < len(distinct) - 1]
    )
    return (distinct[edge_indices] + distinct[edge_indices + 1]) / 2


def _fit_tree(
    residual: np.ndarray, curvature: np.ndarray, depth: int = 2
) -> np.ndarray:
    """Fit a greedy regression tree over one feature's bins and return its Newton step as a lookup table."""
    if not depth or len(residual) == 1:
        return np.full(len(residual), residual.sum() / (curvature.sum() + _L2_PENALTY))
    cum_residual = np.cumsum(residual)
    cum_curvature = np.cumsum(curvature)
    split = (
        _gain(cum_residual, cum_curvature)
        + _gain(cum_residual[-1] - cum_residual, cum_curvature[-1] - cum_curvature)
    )[:-1].argmax() + 1
    return np.concatenate(
        [
            _fit_tree(residual[side], curvature[side], depth - 1)
            for side in (np.s_[:split], np.s_[split:])
        ]
    )


def _fit_pair_tree(residual: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    """Return the Newton step of the best tree that splits on one feature of a pair, then splits each child on the other.

    The splits are chosen jointly, because in a pure interaction the first split has no gain on its own.
    """
    row_gains = _first_split_gains(residual, curvature)
    column_gains = _first_split_gains(residual.T, curvature.T)
    if column_gains.max() > row_gains.max():
        return _fit_pair_tree(residual.T, curvature.T).T
    table = np.empty(residual.shape)
    split = row_gains.argmax() + 1
    for side in (np.s_[:split], np.s_[split:]):
        table[side] = _fit_tree(
            residual[side].sum(axis=0), curvature[side].sum(axis=0), depth=1
        )
    return table


def _first_split_gains(residual: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    top_left, top_right, bottom_left, bottom_right = map(
        _gain, _quadrant_sums(residual), _quadrant_sums(curvature)
    )
    return (top_left + top_right).max(axis=1) + (bottom_left + bottom_right).max(axis=1)


def _interaction_gain(residual: np.ndarray, curvature: np.ndarray) -> float:
    """Estimate the loss reduction from the best split of a feature pair's table into four quadrants."""
    return float(
        sum(map(_gain, _quadrant_sums(residual), _quadrant_sums(curvature))).max()
    )


def _quadrant_sums(histogram: np.ndarray) -> list[np.ndarray]:
    top_left = histogram.cumsum(0).cumsum(1)
    top, left = top_left[:, -1:], top_left[-1:, :]
    return [
        top_left,
        top - top_left,
        left - top_left,
        top_left[-1, -1] - top - left + top_left,
    ]


def _gain(residual: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    return residual**2 / (curvature + _L2_PENALTY)
