"""Linear algebra as column expressions, so that fitting and applying a small model needs no UDF."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, expr, greatest, least, lit, log

# Log-odds are clipped to this magnitude, beyond which a probability would be indistinguishable from 0 or 1.
_MAX_LOG_ODDS = 30.0


def weighted_sum(columns: Sequence[str], weights: Iterable[float]) -> Column:
    """Return the weighted sum of the columns."""
    terms = [
        f"{float(weight)!r}D * `{name}`"
        for name, weight in zip(columns, weights, strict=True)
    ]
    return expr(" + ".join(terms))


def cross_products(columns: Sequence[str], weight: str = "1") -> Column:
    """Aggregate the upper triangle of the columns' weighted Gram matrix, for use with ``to_symmetric_matrix``."""
    column_pairs = combinations_with_replacement(columns, 2)
    return expr(
        "array("
        + ", ".join(
            f"sum({weight} * `{left}` * `{right}`)" for left, right in column_pairs
        )
        + ")"
    )


def to_symmetric_matrix(upper_triangle: Sequence[float]) -> np.ndarray:
    """Build the full symmetric matrix from the upper triangle returned by ``cross_products``."""
    size = math.isqrt(2 * len(upper_triangle))
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T


def logit(probability: Column) -> Column:
    """Convert a probability to log-odds."""
    return log(probability / (1 - probability))


def logistic(log_odds: Column) -> Column:
    """Convert log-odds to a probability strictly between 0 and 1."""
    return 1 / (
        1 + exp(-greatest(lit(-_MAX_LOG_ODDS), least(lit(_MAX_LOG_ODDS), log_odds)))
    )
