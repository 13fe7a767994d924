"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum of table lookups: one table per feature, and one per selected feature pair. The tables are
trained by cyclic boosting, which updates each term in turn with a shallow tree fitted on that term's features.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np

from fleetmuster.llm.arrays import sigmoid

BINS = 128
# Number of adjacent bins merged into one in the interaction tables.
PAIR_BIN_FACTOR = 8
LEARNING_RATE = 0.05
# L2 regularization, which shrinks the values of leaves with little data towards zero.
RIDGE = 1.0
# Stop boosting early when a cycle reduces the mean loss by less than this.
TOLERANCE = 1e-5

Term = tuple[int, ...]


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier. `edges[f]` holds feature f's bin edges, and `tables[term]` the term's log-odds per bin."""

    edges: np.ndarray
    intercept: float
    tables: dict[Term, np.ndarray]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
        max_interactions: int = 8,
        max_cycles: int = 200,
    ) -> AdditiveModel:
        """Fit the main effects, then up to `max_interactions` feature pairs that best explain the residuals.

        With no training rows the model predicts 0.5. With a single class it favours that class for every input.
        """
        weights = weights * len(weights) / max(weights.sum(), 1e-12)
        positive_weight = float(weights @ labels)
        model = cls(
            _compute_bin_edges(features),
            float(
                np.log((positive_weight + 0.5) / (len(labels) - positive_weight + 0.5))
            ),
            {},
        )
        if len(labels):
            bins = model._bins(features)
            columns = range(features.shape[1])
            model._boost(
                [(column,) for column in columns], bins, labels, weights, max_cycles
            )
            derivatives = _compute_gradients_and_hessians(
                model._log_odds(bins), labels, weights
            )
            histograms = {
                pair: _build_histograms(
                    pair, _flat_bin_indices(pair, bins), derivatives
                )
                for pair in combinations(columns, 2)
            }
            gains = {
                pair: _fit_interaction_tree(*histograms[pair])[0] for pair in histograms
            }
            model._boost(
                sorted(gains, key=gains.get, reverse=True)[:max_interactions],
                bins,
                labels,
                weights,
                max_cycles,
            )
        return model

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of `features`."""
        return sigmoid(self._log_odds(self._bins(features)))

    def _bins(self, features: np.ndarray) -> list[np.ndarray]:
        return [
            np.searchsorted(edges, values)
            for edges, values in zip(self.edges, features.T, strict=True)
        ]

    def _log_odds(self, bins: list[np.ndarray]) -> np.ndarray:
        baseline = np.full(len(bins[0]), self.intercept)
        return sum(
            (
                table.take(_flat_bin_indices(term, bins))
                for term, table in self.tables.items()
            ),
            baseline,
        )

    def _boost(
        self,
        terms: list[Term],
        bins: list[np.ndarray],
        labels: np.ndarray,
        weights: np.ndarray,
        max_cycles: int,
    ) -> None:
        log_odds, loss = self._log_odds(bins), np.inf
        bin_indices = {term: _flat_bin_indices(term, bins) for term in terms}
        for _ in range(max_cycles):
            for term in terms:
                histograms = _build_histograms(
                    term,
                    bin_indices[term],
                    _compute_gradients_and_hessians(log_odds, labels, weights),
                )
                tree = LEARNING_RATE * (
                    _fit_three_leaf_tree(*histograms)
                    if len(term) == 1
                    else _fit_interaction_tree(*histograms)[1]
                )
                self.tables[term] = self.tables.get(term, 0) + tree
                log_odds += tree.take(bin_indices[term])
            previous_loss = loss
            loss = np.mean(weights * (np.logaddexp(0, log_odds) - labels * log_odds))
            if previous_loss - loss < TOLERANCE:
                break


def _compute_bin_edges(features: np.ndarray) -> np.ndarray:
    """Compute each feature's bin edges: half at quantiles, the rest evenly spaced to resolve sparse tails and gaps."""
    if not len(features):
        return np.zeros((features.shape[1], BINS - 1))
    quantile_edges = np.quantile(
        features, np.linspace(0, 1, BINS // 2, endpoint=False), axis=0
    )
    uniform_edges = np.linspace(
        features.min(axis=0), features.max(axis=0), BINS // 2 + 1
    )[1:-1]
    return np.sort(np.concatenate([quantile_edges, uniform_edges]).T)


def _term_shape(term: Term) -> tuple[int, ...]:
    return (BINS,) if len(term) == 1 else (BINS // PAIR_BIN_FACTOR,) * 2


def _flat_bin_indices(term: Term, bins: list[np.ndarray]) -> np.ndarray:
    """Return each row's index into the flattened lookup table of `term`."""
    if len(term) == 1:
        return bins[term[0]]
    return np.ravel_multi_index(
        [bins[column] // PAIR_BIN_FACTOR for column in term], _term_shape(term)
    )


def _compute_gradients_and_hessians(
    log_odds: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative gradient and the Hessian of the weighted log loss for each row."""
    probabilities = sigmoid(log_odds)
    return weights * (labels - probabilities), weights * probabilities * (
        1 - probabilities
    )


def _build_histograms(
    term: Term, bin_indices: np.ndarray, derivatives: tuple[np.ndarray, np.ndarray]
) -> list[np.ndarray]:
    return [
        np.bincount(bin_indices, values, np.prod(_term_shape(term))).reshape(
            _term_shape(term)
        )
        for values in derivatives
    ]


def _fit_three_leaf_tree(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    """Fit a tree with two greedy splits and return its Newton step for each bin."""
    boundaries = [0, len(gradient)]
    for _ in range(2):
        gains = np.full(len(gradient), -np.inf)
        for low, high in pairwise(boundaries):
            grad_sums = gradient[low:high].cumsum()
            hess_sums = hessian[low:high].cumsum()
            split_scores = grad_sums**2 / (hess_sums + RIDGE) + (
                grad_sums[-1] - grad_sums
            ) ** 2 / (hess_sums[-1] - hess_sums + RIDGE)
            gains[low + 1 : high] = split_scores[:-1] - split_scores[-1]
        # Splits across empty bins have equal gain, so pick the middle one to maximize the margin.
        best_splits = np.flatnonzero(gains == gains.max())
        boundaries = sorted([*boundaries, best_splits[len(best_splits) // 2]])
    leaf_values = np.add.reduceat(gradient, boundaries[:-1]) / (
        np.add.reduceat(hessian, boundaries[:-1]) + RIDGE
    )
    return np.repeat(leaf_values, np.diff(boundaries))


def _fit_interaction_tree(
    gradient: np.ndarray, hessian: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit the best tree with one split on each of two features, and return its gain and Newton step."""

    def compute_quadrant_sums(values: np.ndarray) -> np.ndarray:
        prefix_sums = values.cumsum(axis=0).cumsum(axis=1)
        top_sums = prefix_sums[:, -1:]
        left_sums = prefix_sums[-1:]
        return np.stack(
            [
                prefix_sums,
                top_sums - prefix_sums,
                left_sums - prefix_sums,
                prefix_sums[-1, -1] - top_sums - left_sums + prefix_sums,
            ]
        )

    grad_sums = compute_quadrant_sums(gradient)
    hess_sums = compute_quadrant_sums(hessian) + RIDGE
    gains = (grad_sums**2 / hess_sums).sum(axis=0)
    split_row, split_column = np.unravel_index(gains.argmax(), gains.shape)
    rows, columns = np.indices(gains.shape)
    return (
        float(gains.max()),
        (grad_sums / hess_sums)[
            2 * (rows > split_row) + (columns > split_column), split_row, split_column
        ],
    )
