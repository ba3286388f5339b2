"""Gradient-boosted trees on small integer features, fitted on a bounded sample and applied as a SQL expression."""

from dataclasses import dataclass

import numpy as np

_MAX_FEATURE_VALUE = 63
_L2_REGULARIZATION = 1.0
_MIN_SPLIT_GAIN = 0.5


@dataclass(frozen=True)
class Split:
    """A tree node that sends rows with `feature` <= `limit` to `low` and the rest to `high`. Leaves are floats."""

    feature: int
    limit: int
    low: "Split | float"
    high: "Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    """A binary classifier that predicts `sigmoid(slope * margin + intercept)`, where the margin sums all trees."""

    trees: tuple[Split | float, ...]
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_trees: int,
        depth: int,
        learning_rate: float,
    ) -> "BoostedTrees":
        """Fit trees sequentially, each taking a Newton step on the logistic loss of the ensemble so far."""
        features = features.clip(0, _MAX_FEATURE_VALUE)
        margins, trees = np.zeros(len(labels)), []
        for _ in range(n_trees):
            probs = _sigmoid(margins)
            trees.append(
                _grow_tree(
                    features, labels - probs, probs * (1 - probs), depth, learning_rate
                )
            )
            margins += _predict_tree(trees[-1], features)
        return cls(tuple(trees))

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        """Return a copy calibrated by Platt scaling with smoothed targets. The rows must be held out from training."""
        n_positive = labels.sum()
        targets = np.where(
            labels,
            (n_positive + 1) / (n_positive + 2),
            1 / (len(labels) - n_positive + 2),
        )
        inputs = np.column_stack([self._margins(features), np.ones(len(labels))])
        weights = np.zeros(2)
        for _ in range(25):
            probs = _sigmoid(inputs @ weights)
            hessian = inputs.T @ (inputs * (probs * (1 - probs))[:, None]) + np.eye(2)
            weights += np.linalg.solve(hessian, inputs.T @ (targets - probs))
        return BoostedTrees(self.trees, *weights.tolist())

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.slope * self._margins(features) + self.intercept)

    def sql(self, features: str) -> str:
        """Return a SQL expression equivalent to `probabilities` over the array expression `features`."""

        def node_to_sql(node: Split | float) -> str:
            if not isinstance(node, Split):
                return f"{node!r}D"
            return f"if({features}[{node.feature}] <= {node.limit}, {node_to_sql(node.low)}, {node_to_sql(node.high)})"

        margin = f"aggregate(array({', '.join(map(node_to_sql, self.trees))}), 0D, (total, leaf) -> total + leaf)"
        return f"1 / (1 + exp(-({self.slope!r}D * {margin} + {self.intercept!r}D)))"

    def _margins(self, features: np.ndarray) -> np.ndarray:
        return sum(_predict_tree(tree, features) for tree in self.trees)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _predict_tree(node: Split | float, features: np.ndarray) -> np.ndarray:
    if not isinstance(node, Split):
        return np.full(len(features), node)
    is_low = features[:, node.feature] <= node.limit
    return np.where(
        is_low, _predict_tree(node.low, features), _predict_tree(node.high, features)
    )


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Split | float:
    total_residual = residuals.sum()
    total_hessian = hessians.sum()
    leaf_value = float(
        learning_rate * total_residual / (total_hessian + _L2_REGULARIZATION)
    )
    if depth == 0 or len(features) < 2:
        return leaf_value

    n_features = features.shape[1]
    n_bins = _MAX_FEATURE_VALUE + 1
    bin_indices = (features + np.arange(n_features) * n_bins).ravel()

    def cumulative_histogram(values: np.ndarray) -> np.ndarray:
        sums = np.bincount(
            bin_indices, np.repeat(values, n_features), n_features * n_bins
        )
        return sums.reshape(n_features, n_bins).cumsum(axis=1)

    def score_node(residual_sum, hessian_sum):
        return residual_sum**2 / (hessian_sum + _L2_REGULARIZATION)

    low_residual = cumulative_histogram(residuals)
    low_hessian = cumulative_histogram(hessians)
    split_scores = score_node(low_residual, low_hessian) + score_node(
        total_residual - low_residual, total_hessian - low_hessian
    )
    feature, threshold = map(
        int, np.unravel_index(split_scores.argmax(), split_scores.shape)
    )
    if (
        split_scores[feature, threshold] - score_node(total_residual, total_hessian)
        < _MIN_SPLIT_GAIN
    ):
        return leaf_value
    is_low = features[:, feature] <= threshold
    children = (
        _grow_tree(
            features[mask], residuals[mask], hessians[mask], depth - 1, learning_rate
        )
        for mask in (is_low, ~is_low)
    )
    return Split(feature, threshold, *children)
