"""A logistic generalized additive model with one lookup table per feature and per selected pairwise interaction.

The tables are fitted by cyclic boosting: each in turn gets a small update from a shallow tree fitted on its bins
(Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise Interactions", 2013).
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

_SINGLE_BINS, _PAIR_BINS = 128, 16
_RIDGE = 1.0


@dataclass(frozen=True)
class Term:
    """The log-odds contribution of a feature or feature pair. Bins include their upper edge."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return the flat lookup table index for each row of feature values."""
        bins = [
            np.searchsorted(edges, values[:, i])
            for i, edges in zip(self.features, self.edges, strict=True)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of feature values."""
        log_odds = np.full(len(values), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(values))
        return _sigmoid(log_odds)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _derivatives(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    predicted = _sigmoid(log_odds)
    return labels - predicted, predicted * (1 - predicted)


def _histogram(
    cells: np.ndarray, shape: tuple[int, ...], derivatives: tuple
) -> np.ndarray:
    """Sum the gradients and Hessians per cell and stack them along the first axis."""
    return np.array(
        [np.bincount(cells, derivative, np.prod(shape)) for derivative in derivatives]
    ).reshape(2, *shape)


def _newton_step(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + _RIDGE)


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] * _newton_step(sums)


def _fit_univariate_tree(sums: np.ndarray, depth: int = 2) -> np.ndarray:
    """Fit a greedy tree on one feature and return the leaf value for each bin."""
    total = sums.sum(axis=1, keepdims=True)
    if not depth or sums.shape[1] == 1:
        return np.repeat(_newton_step(total), sums.shape[1])
    left_sums = sums.cumsum(axis=1)[:, :-1]
    split = np.argmax(_gain(left_sums) + _gain(total - left_sums)) + 1
    return np.concatenate(
        [
            _fit_univariate_tree(child, depth - 1)
            for child in (sums[:, :split], sums[:, split:])
        ]
    )


def _fit_pairwise_tree(sums: np.ndarray) -> np.ndarray:
    """Fit the best tree with one split on each of two features and return the leaf value for each cell."""
    top_left = sums.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    quadrants = np.stack(
        [top_left, top - top_left, left - top_left, total - top - left + top_left],
        axis=1,
    )
    split_row, split_col = np.unravel_index(
        np.argmax(_gain(quadrants).sum(axis=0)), sums.shape[1:]
    )
    rows, columns = np.indices(sums.shape[1:])
    return _newton_step(quadrants[:, :, split_row, split_col])[
        2 * (rows > split_row) + (columns > split_col)
    ]


def _boost(
    terms: list[Term],
    values: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    num_rounds: int,
    learning_rate: float,
):
    """Run cyclic boosting, updating the lookup tables and ``log_odds`` in place."""
    binned_terms = [(term.table, term.cells(values)) for term in terms]
    for _ in range(num_rounds):
        for table, cells in binned_terms:
            fit_tree = _fit_univariate_tree if table.ndim == 1 else _fit_pairwise_tree
            update = learning_rate * fit_tree(
                _histogram(cells, table.shape, _derivatives(labels, log_odds))
            )
            table += update
            log_odds += update.take(cells)


def _bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute bin edges as the midpoint between each quantile and the next distinct value."""
    distinct = np.unique(column)
    indices = np.unique(
        np.searchsorted(
            distinct,
            np.quantile(column, np.arange(num_bins) / num_bins, method="lower"),
        )
    )
    indices = indices[indices < len(distinct) - 1]
    return (distinct[indices] + distinct[indices + 1]) / 2


def _init_term(features: tuple[int, ...], edges: list[np.ndarray]) -> Term:
    term_edges = tuple(edges[feature] for feature in features)
    return Term(
        features,
        term_edges,
        np.zeros([len(feature_edges) + 1 for feature_edges in term_edges]),
    )


def _select_interactions(
    values: np.ndarray, derivatives: tuple, num_interactions: int
) -> list[Term]:
    """Select the feature pairs for which a single tree best explains the residuals of the main effects."""
    edges = [_bin_edges(column, _PAIR_BINS) for column in values.T]
    bins = [
        np.searchsorted(feature_edges, column)
        for feature_edges, column in zip(edges, values.T, strict=True)
    ]

    def score_interaction(term: Term) -> float:
        cells = np.ravel_multi_index(
            [bins[feature] for feature in term.features], term.table.shape
        )
        sums = _histogram(cells, term.table.shape, derivatives)
        return (sums[0] * _fit_pairwise_tree(sums)).sum()

    candidates = [
        _init_term(pair, edges) for pair in combinations(range(len(edges)), 2)
    ]
    return sorted(candidates, key=score_interaction, reverse=True)[:num_interactions]


def fit_additive_model(
    values: np.ndarray,
    labels: np.ndarray,
    num_interactions: int = 6,
    num_rounds: int = 60,
    learning_rate: float = 0.08,
) -> AdditiveModel:
    """Fit a model on a feature matrix and labels in [0, 1]. With no training rows, the model always predicts 0.5."""
    if not len(labels):
        return AdditiveModel(0.0, ())
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    log_odds = np.full(len(labels), intercept)
    edges = [_bin_edges(column, _SINGLE_BINS) for column in values.T]
    main_effects = [_init_term((feature,), edges) for feature in range(len(edges))]
    _boost(main_effects, values, labels, log_odds, num_rounds, learning_rate)
    interactions = _select_interactions(
        values, _derivatives(labels, log_odds), num_interactions
    )
    _boost(interactions, values, labels, log_odds, num_rounds, learning_rate)
    return AdditiveModel(intercept, (*main_effects, *interactions))
