"""An isolation forest (Liu, Ting and Zhou, 2008): outliers take fewer random splits to isolate.

Each node also stores the bounding box of its training points. Had a point outside that box been
in the sample, it would have been isolated at that node with a probability that grows with its
distance from the box. Path lengths are expected values under these probabilities, so a forest
trained only on inliers can still distinguish distant outliers from points at the edge of the data.
"""

import math
from dataclasses import dataclass

import numpy as np
from numpy.typing import ArrayLike


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees in heap layout, concatenated in arrays whose last axis is the node."""

    trees: int
    feature: np.ndarray
    cut: np.ndarray  # Split threshold; NaN for leaf nodes
    size: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def grow(
        cls, points: ArrayLike, trees: int, tree_rows: int, seed: int
    ) -> "IsolationForest":
        """Fit each tree on its own sample of up to ``tree_rows`` points. Input must be non-empty."""
        points = np.asarray(points, np.float32)
        rng = np.random.default_rng(seed)
        sample_size = min(tree_rows, len(points))
        nodes_per_tree = 2 ** (math.ceil(math.log2(sample_size)) + 1) - 1
        num_nodes = trees * nodes_per_tree
        bounds = np.zeros((2, points.shape[1], num_nodes), np.float32)
        forest = cls(
            trees,
            np.zeros(num_nodes, int),
            np.full(num_nodes, np.nan),
            np.ones(num_nodes),
            *bounds
        )

        def split_node(root: int, offset: int, samples: np.ndarray) -> None:
            node = root + offset
            low = samples.min(axis=0)
            high = samples.max(axis=0)
            forest.low[:, node], forest.high[:, node], forest.size[node] = (
                low,
                high,
                len(samples),
            )
            if 2 * offset + 2 < nodes_per_tree and (high > low).any():
                feature = forest.feature[node] = rng.choice(np.flatnonzero(high > low))
                forest.cut[node] = rng.uniform(low[feature], high[feature])
                right_mask = (samples[:, feature] > forest.cut[node]) | (
                    samples[:, feature] == high[feature]
                )
                split_node(root, 2 * offset + 1, samples[~right_mask])
                split_node(root, 2 * offset + 2, samples[right_mask])

        for root in range(0, num_nodes, nodes_per_tree):
            split_node(
                root, 0, points[rng.choice(len(points), sample_size, replace=False)]
            )
        return forest

    def anomalies(self, points: ArrayLike) -> np.ndarray:
        """Return anomaly scores from 0 to 1: about 0.5 or less for inliers, near 1 for outliers."""
        points = np.asarray(points, np.float32)
        nodes_per_tree = len(self.cut) // self.trees
        offset = np.zeros((len(points), self.trees), int)
        reach_prob = np.ones(offset.shape)
        path_length = 0.0
        for _ in range(nodes_per_tree.bit_length()):
            node = offset + nodes_per_tree * np.arange(self.trees)
            survival_prob = reach_prob * (1 - self._split_off(points, node))
            threshold = self.cut[node]
            path_length += reach_prob + survival_prob * np.isnan(threshold) * (
                _average_path_length(self.size[node]) - 1
            )
            reach_prob = survival_prob * ~np.isnan(threshold)
            offset = (
                2 * offset
                + 1
                + (np.take_along_axis(points, self.feature[node], axis=1) > threshold)
            )
        return 2 ** -(path_length.mean(axis=1) / _average_path_length(self.size[0]))

    def _split_off(self, points: np.ndarray, node: np.ndarray) -> np.ndarray:
        """Return the probability that a random split separates each point from each node's box."""
        prob_sum, num_varying = np.zeros((2, *node.shape), np.float32)
        for value, low, high in zip(points.T[:, :, None], self.low, self.high):
            low, high = low.take(node), high.take(node)
            span = np.maximum(high, value) - np.minimum(low, value)
            prob_sum += (span - (high - low)) / (span + (span == 0))
            num_varying += span > 0
        return prob_sum / np.maximum(num_varying, 1)


def _average_path_length(num_samples: np.ndarray) -> np.ndarray:
    """Return the expected number of splits to isolate a point from ``num_samples`` other points."""
    return 2 * (np.log(num_samples + 1.5) + np.euler_gamma - 1)
