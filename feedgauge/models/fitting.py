"""Fit small models to large tables and return them as column expressions."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    count_if,
    expr,
    lit,
    log,
    log1p,
)

from feedgauge.functions.algebra import (
    cross_products,
    logistic,
    to_symmetric_matrix,
    weighted_sum,
)
from feedgauge.functions.hashing import uniform
from feedgauge.scratch import materialize, release

_LOSS_TOLERANCE = 1e-9
_SEEDING_POINTS = 10_000
_SAME_POINT = 1e-20
# Floating-point sums depend on addition order. Round them so the differences do not reach the next iteration.
_STABLE_DIGITS = 10


def fit_probability(
    examples: DataFrame, features: Sequence[str], label: str, penalty: float = 1e-4
) -> Column:
    """Fit a ridge logistic regression and return the probability that ``label`` is true.

    Features should be roughly unit scale. Each Newton step runs one aggregation over all examples and is halved if
    it overshoots, until the loss converges. Unless both classes are present, the result is a Laplace-smoothed constant.
    """
    train = materialize(
        examples.select(*features, col(label).cast("int").alias("label")), "examples"
    )
    n_rows, n_positives = train.agg(count("*"), count_if(col("label") == 1)).first()
    terms = ["intercept", *features]
    weights = np.zeros(len(features) + 1)
    weights[0] = np.log((n_positives + 1) / (n_rows - n_positives + 1))
    ridge = penalty * n_rows * np.eye(len(terms))
    best_loss, step = np.inf, np.zeros(len(terms))
    while 0 < n_positives < n_rows:
        scored = train.withColumn("intercept", lit(1.0)).withColumn(
            "p", logistic(weighted_sum(terms, weights))
        )
        error = col("p") - col("label")
        agg_exprs = F.sum(-log1p(-F.abs(error))), array(
            *(F.sum(error * col(term)) for term in terms)
        )
        loss, raw_gradient, hessian = scored.agg(
            *agg_exprs, cross_products(terms, "p * (1 - p)")
        ).first()
        loss = loss + weights @ ridge @ weights / 2
        gradient = raw_gradient + ridge @ weights
        if loss > best_loss + _LOSS_TOLERANCE * n_rows:
            step /= 2
            weights += step
            continue
        best_loss = loss
        step = np.linalg.solve(to_symmetric_matrix(hessian) + ridge, gradient)
        weights -= step
        if gradient @ step <= _LOSS_TOLERANCE * n_rows:
            break
    release(train)
    return logistic(weighted_sum(features, weights[1:]) + float(weights[0]))


def fit_clusters(
    points: DataFrame,
    features: Sequence[str],
    k: int,
    restarts: int,
    seed: int,
    tolerance: float = 1e-4,
) -> Column:
    """Fit weighted k-means and return the index of the nearest centre.

    ``points`` must be a materialized table with a unique ``key`` and a ``weight``. Centres are initialized from the
    best of several local runs on a weighted sample drawn by hashing the key. Lloyd's algorithm then runs over all
    points until the relative decrease in cost would be at most ``tolerance``.
    """
    sample_key = (-log(uniform(lit(seed), "key")) / col("weight")).alias("draw")
    sample = (
        points.select(sample_key, "weight", *features)
        .orderBy("draw")
        .limit(_SEEDING_POINTS)
        .toArrow()
        .to_pandas()
    )
    if sample.empty:
        return lit(0)
    # Inverse probability weighting makes the sample representative of all points.
    weights = (sample.weight / -np.expm1(-sample.weight * sample.draw.max())).to_numpy()
    rng = np.random.default_rng(seed)
    runs = (
        _run_local_kmeans(sample[list(features)].to_numpy(), weights, k, rng, tolerance)
        for _ in range(restarts)
    )
    _, centres = min(runs, key=lambda run: run[0])

    weight = col("weight")
    mean = array(*(F.sum(weight * col(name)) / F.sum(weight) for name in features))
    while True:
        by_cluster = points.withColumn(
            "nearest", _nearest_centre(features, centres)
        ).groupBy("nearest.cluster")
        stats = sorted(
            by_cluster.agg(
                F.sum(weight), F.sum(weight * col("nearest.distance")), mean
            ).collect()
        )
        nonempty_ids, sizes, costs, means = map(np.array, zip(*stats))
        if len(nonempty_ids) < len(centres):
            centres = np.vstack(
                [centres[nonempty_ids], _find_farthest_point(points, features, centres)]
            )
        elif (
            sizes @ ((means - centres) ** 2).sum(axis=1)
            <= tolerance * costs.sum() + _SAME_POINT * sizes.sum()
        ):
            return _nearest_centre(features, centres)["cluster"]
        else:
            centres = means.round(_STABLE_DIGITS)


def _run_local_kmeans(
    points: np.ndarray,
    weights: np.ndarray,
    k: int,
    rng: np.random.Generator,
    tolerance: float,
) -> tuple[float, np.ndarray]:
    """Run k-means++ to convergence and return the cost and ``k`` centres, or fewer if too few points are distinct."""
    centres = []
    min_distances = np.full(len(points), np.inf)
    while len(centres) < k and min_distances.max() > _SAME_POINT:
        sampling_weights = weights * min_distances if centres else weights
        centres.append(rng.choice(points, p=sampling_weights / sampling_weights.sum()))
        min_distances = np.minimum(
            min_distances, ((points - centres[-1]) ** 2).sum(axis=1)
        )
    centres, cost = np.array(centres), np.inf
    while True:
        distances = ((points[:, None] - centres) ** 2).sum(axis=2)
        labels = distances.argmin(axis=1)
        prev_cost = cost
        cost = weights @ distances.min(axis=1)
        if prev_cost - cost <= tolerance * cost:
            return cost, centres
        for cluster in set(labels):
            centres[cluster] = np.average(
                points[labels == cluster], axis=0, weights=weights[labels == cluster]
            )


def _nearest_centre(features: Sequence[str], centres: np.ndarray) -> Column:
    """Return a struct with the squared ``distance`` to the nearest centre and its ``cluster`` index."""
    distances = [
        " + ".join(
            f"pow(`{name}` - {float(value)!r}D, 2)"
            for name, value in zip(features, centre)
        )
        for centre in centres
    ]
    candidates = [
        f"named_struct('distance', {sql}, 'cluster', {index})"
        for index, sql in enumerate(distances)
    ]
    return array_min(array(*map(expr, candidates)))


def _find_farthest_point(
    points: DataFrame, features: Sequence[str], centres: np.ndarray
) -> np.ndarray:
    """Find the point farthest from its nearest centre, to reseed an empty cluster.

    The result is empty if every point coincides with a centre.
    """
    distance = _nearest_centre(features, centres)["distance"]
    farthest = (
        points.where(distance > _SAME_POINT)
        .orderBy(distance.desc(), "key")
        .select(*features)
        .take(1)
    )
    return np.array(farthest).reshape(-1, len(features))
