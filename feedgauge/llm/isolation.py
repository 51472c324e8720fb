"""Isolation forest (Liu, Ting and Zhou, 2008), which detects outliers by how few random splits isolate them."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit, xxhash64

from feedgauge.session import add_package_to_workers


@dataclass(frozen=True)
class IsolationForest:
    """A fitted isolation forest, stored as arrays with one row per tree and one column per node.

    The children of node ``i`` are ``2 i + 1`` and ``2 i + 2``. A leaf has an infinite split threshold and stores its
    path length in its leftmost last-level descendant, so traversal can be vectorized across all points.
    """

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray
    usual_length: float

    def score(self, column: str) -> Column:
        """Return the anomaly score for an array column: near 1 for outliers, and 0.5 or less for inliers."""
        add_package_to_workers(SparkSession.active())

        def score_batch(points: pa.Array) -> pa.Array:
            return pa.array(
                self.score_points(points.flatten().to_numpy().reshape(len(points), -1))
            )

        return arrow_udf(score_batch, "double")(column)

    def score_points(self, points: np.ndarray) -> np.ndarray:
        """Return the anomaly score for each row of a feature matrix."""
        trees = np.arange(len(self.cuts))
        nodes = np.zeros((len(points), len(self.cuts)), np.int64)
        for _ in range(self.cuts.shape[1].bit_length() - 1):
            values = np.take_along_axis(points, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.cuts[trees, nodes])
        return 2 ** (-self.path_lengths[trees, nodes].mean(axis=1) / self.usual_length)


def fit_isolation_forest(
    df: DataFrame, column: str, n_trees: int, points_per_tree: int, seed: int
) -> IsolationForest:
    """Fit each tree on its own subsample of up to ``n_trees * points_per_tree`` distinct points from an array column.

    Points are deduplicated so that a frequently repeated outlier does not look like an inlier. With fewer than two
    distinct points, every score is 0.5.
    """
    sample_df = (
        df.select(column)
        .distinct()
        .orderBy(xxhash64(lit(seed), column))
        .limit(n_trees * points_per_tree)
    )
    points = np.array([row[column] for row in sample_df.collect()])
    sample_size = min(points_per_tree, len(points))
    if sample_size < 2:
        return IsolationForest(
            np.zeros((1, 1), np.int64), np.full((1, 1), np.inf), np.ones((1, 1)), 1.0
        )
    rng = np.random.default_rng(seed)
    trees = [
        _build_tree(rng.choice(points, sample_size, replace=False), rng)
        for _ in range(n_trees)
    ]
    return IsolationForest(*map(np.array, zip(*trees)), _mean_path_length(sample_size))


def _build_tree(
    points: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    max_depth = math.ceil(math.log2(len(points)))
    n_nodes = 2 ** (max_depth + 1) - 1
    features = np.zeros(n_nodes, np.int64)
    thresholds = np.full(n_nodes, np.inf)
    path_lengths = np.zeros(n_nodes)
    stack = [(0, 0, points)]
    while stack:
        node, depth, node_points = stack.pop()
        splittable_features = np.flatnonzero(
            (node_points != node_points[:1]).any(axis=0)
        )
        if depth == max_depth or not len(splittable_features):
            path_lengths[((node + 1) << (max_depth - depth)) - 1] = (
                depth + _mean_path_length(len(node_points))
            )
            continue
        features[node] = rng.choice(splittable_features)
        values = node_points[:, features[node]]
        thresholds[node] = rng.uniform(values.min(), values.max())
        is_right = values > thresholds[node]
        stack += [
            (2 * node + 1, depth + 1, node_points[~is_right]),
            (2 * node + 2, depth + 1, node_points[is_right]),
        ]
    return features, thresholds, path_lengths


def _mean_path_length(n_points: int) -> float:
    """Return the expected number of additional splits needed to isolate one of ``n_points`` points."""
    return sum(2 / count for count in range(2, n_points + 1))
