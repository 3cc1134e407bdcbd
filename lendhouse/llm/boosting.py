"""Gradient-boosted decision trees for binary classification, with monotonic constraints."""

from dataclasses import dataclass

import numpy as np

BINS = 64
L2_PENALTY = 1.0
MIN_LEAF_ROWS = 2
MIN_GAIN = 0.1

# Among splits with at least this fraction of the best gain, choose the one in the widest gap between training values.
# A narrow-margin threshold may have slightly higher gain, but misclassifies unseen rows just beyond it.
NEAR_BEST_GAIN_RATIO = 0.8

_NODE_DTYPE = np.dtype(
    [
        ("feature", int),
        ("threshold", float),
        ("left", int),
        ("right", int),
        ("value", float),
    ]
)


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble stored as a flat node array. Leaves point to themselves, so every row can take `depth` steps."""

    nodes: np.ndarray
    roots: np.ndarray
    depth: int
    prior: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict each row's positive-class probability. Traversal is level by level, vectorized over rows and trees."""
        node_ids = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            goes_left = (
                np.take_along_axis(features, self.nodes["feature"][node_ids], 1)
                <= self.nodes["threshold"][node_ids]
            )
            node_ids = np.where(
                goes_left, self.nodes["left"][node_ids], self.nodes["right"][node_ids]
            )
        return _sigmoid(self.prior + self.nodes["value"][node_ids].sum(axis=1))


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    monotonic_constraints: np.ndarray,
    num_trees: int = 60,
    max_depth: int = 4,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit gradient-boosted trees with logistic loss.

    `monotonic_constraints` has one value per feature: 1 makes the probability non-decreasing in that feature, -1 makes
    it non-increasing, and 0 leaves it unconstrained. With no training rows, the model always predicts 0.5.
    """
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    grower = _TreeGrower(features, labels, monotonic_constraints, prior, learning_rate)
    roots = [grower.add_tree(max_depth) for _ in range(num_trees)]
    return BoostedTrees(
        np.array(grower.nodes, _NODE_DTYPE), np.array(roots), max_depth, prior
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _cuts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the thresholds midway between adjacent quantiles, and the normalized gap width after each bin."""
    quantiles = np.unique(
        np.quantile(values, np.linspace(0, 1, BINS), method="nearest")
        if len(values)
        else values
    )
    gaps = np.diff(quantiles)
    return quantiles[:-1] + gaps / 2, np.pad(gaps / gaps.sum(), (0, BINS - len(gaps)))


class _TreeGrower:
    """Grows trees on binned features.

    When splitting on a constrained feature, the two child values must satisfy the constraint, and their midpoint
    bounds all leaf values in both subtrees. This makes every tree monotonic, and therefore the ensemble too.
    """

    def __init__(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        monotonic_constraints: np.ndarray,
        prior: float,
        learning_rate: float,
    ):
        self.nodes: list[tuple] = []
        self._cuts, self._gaps = zip(*map(_cuts, features.T))
        self._bins = np.column_stack(
            [
                np.searchsorted(cuts, column)
                for cuts, column in zip(self._cuts, features.T)
            ]
        )
        self._labels = labels
        self._directions = monotonic_constraints
        self._rate = learning_rate
        self._log_odds = np.full(len(labels), prior)

    def add_tree(self, max_depth: int) -> int:
        """Fit a tree to the current residuals and return the index of its root."""
        probs = _sigmoid(self._log_odds)
        grad_stats = np.stack(
            [probs - self._labels, probs * (1 - probs), np.ones_like(probs)]
        )
        return self._grow(
            np.arange(len(probs)), grad_stats, max_depth, (-np.inf, np.inf)
        )

    def _grow(
        self,
        rows: np.ndarray,
        grad_stats: np.ndarray,
        max_depth: int,
        bounds: tuple[float, float],
    ) -> int:
        split = self._best_split(rows, grad_stats, bounds) if max_depth else None
        if split is None:
            value = (
                self._rate
                * _compute_leaf_value_and_gain(grad_stats.sum(axis=1), bounds)[0]
            )
            self._log_odds[rows] += value
            self.nodes.append((0, np.inf, len(self.nodes), len(self.nodes), value))
            return len(self.nodes) - 1
        feature, split_bin, midpoint = split
        lower_range = (bounds[0], midpoint)
        upper_range = (midpoint, bounds[1])
        child_bounds = {
            0: (bounds, bounds),
            1: (lower_range, upper_range),
            -1: (upper_range, lower_range),
        }[self._directions[feature]]
        goes_left = self._bins[rows, feature] <= split_bin
        left = self._grow(
            rows[goes_left], grad_stats[:, goes_left], max_depth - 1, child_bounds[0]
        )
        right = self._grow(
            rows[~goes_left], grad_stats[:, ~goes_left], max_depth - 1, child_bounds[1]
        )
        self.nodes.append((feature, self._cuts[feature][split_bin], left, right, 0.0))
        return len(self.nodes) - 1

    def _best_split(
        self, rows: np.ndarray, grad_stats: np.ndarray, bounds: tuple[float, float]
    ) -> tuple[int, int, float] | None:
        """Return the best split's feature, last left bin and midpoint of child values, or None if no split qualifies."""
        columns = self._bins[rows].T
        left = np.cumsum(
            [
                [np.bincount(bins, stat, BINS) for bins in columns]
                for stat in grad_stats
            ],
            axis=2,
        )
        right = left[:, :, -1:] - left
        (left_value, left_gain), (right_value, right_gain) = (
            _compute_leaf_value_and_gain(left, bounds),
            _compute_leaf_value_and_gain(right, bounds),
        )
        is_monotonic = self._directions[:, None] * (right_value - left_value) >= 0
        is_valid = is_monotonic & (np.minimum(left[2], right[2]) >= MIN_LEAF_ROWS)
        gains = np.where(
            is_valid,
            left_gain
            + right_gain
            - _compute_leaf_value_and_gain(grad_stats.sum(axis=1), bounds)[1],
            0,
        )
        if gains.max() < MIN_GAIN:
            return None
        best = np.unravel_index(
            np.where(
                gains >= NEAR_BEST_GAIN_RATIO * gains.max(), self._gaps, -1
            ).argmax(),
            gains.shape,
        )
        return *best, (left_value[best] + right_value[best]) / 2


def _compute_leaf_value_and_gain(
    sums: np.ndarray, bounds: tuple[float, float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal leaf value within `bounds` and its loss reduction, given the gradient and Hessian sums."""
    gradient, hessian = sums[0], sums[1] + L2_PENALTY
    value = np.clip(-gradient / hessian, *bounds)
    return value, -value * (gradient + value * hessian / 2)
