"""Estimate the treatment effect on each user's CTR, to target a rollout.

One regression per group predicts CTR during the experiment from a user's pre-experiment features. The
difference between the treatment and control predictions is the user's uplift: the T-learner of
Kuenzel et al. (2019). All groups are fitted from one aggregation of cross products.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    inline,
    lit,
    log1p,
    sqrt,
    struct,
    try_divide,
    when,
)

from feedgauge.experiments.pairs import Pair, get_distinct_groups
from feedgauge.functions.algebra import (
    cross_products,
    to_symmetric_matrix,
    weighted_sum,
)
from feedgauge.functions.measures import ctr, is_like, is_view
from feedgauge.functions.periods import in_date_range
from feedgauge.models.behaviour import attribute_features
from feedgauge.scratch import materialize

# At this many views, the variance in users' CTRs is assumed to be half signal and half sampling noise.
_HALF_WEIGHT_VIEWS = 20
_RIDGE_PENALTY = 1e-6


@dataclass(frozen=True)
class _RegressionFit:
    coefficients: np.ndarray
    covariance: np.ndarray


def treatment_uplift(
    feed: DataFrame,
    start: date,
    end: date,
    pairs: Sequence[Pair],
    confidence: float = 0.95,
) -> DataFrame:
    """Estimate uplift for each group pair and each user active in the experiment, regardless of their own group.

    Columns: the predicted CTR under each arm, their difference ``uplift`` with its standard error
    ``uplift_se``, and ``roll_out``, true if the uplift is positive at the given one-sided confidence level. Users
    who changed group are scored but excluded from training. A pair with too few users gets null estimates.
    """
    users = materialize(_aggregate_user_history(feed, start, end), "histories")
    baseline_ctr = (
        users.agg(try_divide(F.sum("earlier_likes"), F.sum("earlier_views"))).first()[0]
        or 0.0
    )
    excess_likes = col("earlier_likes") - baseline_ctr * col("earlier_views")
    derived_features = {
        "intercept": lit(1.0),
        "earlier_ctr": excess_likes / (col("earlier_views") + _HALF_WEIGHT_VIEWS),
        "earlier_activity": log1p("earlier_views"),
    }
    features_df = users.withColumns(derived_features)
    features = [*derived_features, *attribute_features()]
    fits = _fit_groups(features_df, features, get_distinct_groups(pairs))
    predictions = array(*(_predict_uplift(pair, fits, features) for pair in pairs))
    is_significant = col("uplift") > NormalDist().inv_cdf(confidence) * col("uplift_se")
    return (
        features_df.select("user_id", inline(predictions))
        .withColumn("uplift", col("ctr_treatment") - col("ctr_control"))
        .withColumn("roll_out", is_significant.eqNullSafe(True))
        .select(
            "group_a",
            "group_b",
            "user_id",
            "ctr_control",
            "ctr_treatment",
            "uplift",
            "uplift_se",
            "roll_out",
        )
    )


def _aggregate_user_history(feed: DataFrame, start: date, end: date) -> DataFrame:
    in_experiment = col("event_date") >= start
    exp_group = when(in_experiment, col("exp_group"))
    return (
        feed.where(in_date_range(None, end))
        .groupBy("user_id")
        .agg(
            bool_or(in_experiment).alias("took_part"),
            when(F.min(exp_group) == F.max(exp_group), F.min(exp_group)).alias(
                "exp_group"
            ),
            count_if(in_experiment & is_like()).alias("likes"),
            count_if(in_experiment & is_view()).alias("views"),
            count_if(~in_experiment & is_like()).alias("earlier_likes"),
            count_if(~in_experiment & is_view()).alias("earlier_views"),
            *(avg(value).alias(name) for name, value in attribute_features().items()),
        )
        .where("took_part")
    )


def _fit_groups(
    users: DataFrame, features: Sequence[str], groups: Sequence[int]
) -> dict[int, _RegressionFit]:
    """Fit weighted least squares per group. Weights saturate with views, so that no single user can dominate."""
    moments = (
        users.where(col("exp_group").isin(*groups) & (col("views") > 0))
        .withColumns(
            {"ctr": ctr(), "weight": col("views") / (col("views") + _HALF_WEIGHT_VIEWS)}
        )
        .groupBy("exp_group")
        .agg(count("*"), cross_products([*features, "ctr"], "weight"))
    )
    fits = {}
    for group, n_users, products in moments.collect():
        if n_users > len(features):
            gram = to_symmetric_matrix(products)
            inverse = np.linalg.inv(
                gram[:-1, :-1] + _RIDGE_PENALTY * np.eye(len(features))
            )
            coefficients = inverse @ gram[:-1, -1]
            residual_ss = max(gram[-1, -1] - coefficients @ gram[:-1, -1], 0.0)
            fits[group] = _RegressionFit(
                coefficients, inverse * residual_ss / (n_users - len(features))
            )
    return fits


def _predict_uplift(
    pair: Pair, fits: dict[int, _RegressionFit], features: Sequence[str]
) -> Column:
    estimates = [lit(None).cast("double")] * 3
    if all(group in fits for group in pair):
        control, treatment = (fits[group] for group in pair)
        eigvals, eigvecs = np.linalg.eigh(control.covariance + treatment.covariance)
        variance = sum(
            weighted_sum(features, loadings) ** 2
            for loadings in (eigvecs * np.sqrt(eigvals.clip(0))).T
        )
        estimates = [
            *(weighted_sum(features, fit.coefficients) for fit in (control, treatment)),
            sqrt(variance),
        ]
    names = ("group_a", "group_b", "ctr_control", "ctr_treatment", "uplift_se")
    return struct(
        *(
            value.alias(name)
            for name, value in zip(names, [*map(lit, pair), *estimates])
        )
    )
