"""Empirical Bayes estimation of the CTR smoothing weight."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, least, lit, struct, when

from feedgauge.functions.distributions import log_gamma
from feedgauge.functions.measures import unpivot_metrics
from feedgauge.scratch import materialize

_GRID_STEPS = 32
_GRID_REFINEMENTS = 4


def fit_smoothing_weight(
    units: DataFrame, min_alpha: float = 0.1, max_alpha: float = 1000.0
) -> DataFrame:
    """Fit the maximum-likelihood ``alpha`` of a beta-binomial model centred on each group's pooled CTR.

    Units with no views or more likes than views are invalid under the model and are excluded, as are groups
    with a pooled CTR of 0 or 1. All groups are fitted together by a log-scale grid search that is iteratively
    refined around each group's best point.
    """
    terms = materialize(_compute_likelihood_terms(units), "likelihood-terms")
    group_columns = ("exp_group", "units", "pooled_ctr")
    pseudo_count = col("alpha") * col("prior_share")
    term = col("weight") * (
        log_gamma(col("value") + pseudo_count) - log_gamma(pseudo_count)
    )

    with_centre = terms.withColumn("centre", lit(math.sqrt(min_alpha * max_alpha)))
    log_step = math.log(max_alpha / min_alpha) / _GRID_STEPS
    for _ in range(_GRID_REFINEMENTS):
        factors = [
            math.exp(log_step * (i - _GRID_STEPS / 2)) for i in range(_GRID_STEPS + 1)
        ]
        candidate_alpha = greatest(
            lit(min_alpha), least(lit(max_alpha), col("centre") * col("factor"))
        )
        best_fits = (
            with_centre.withColumn("factor", explode(lit(factors)))
            .withColumn("alpha", candidate_alpha)
            .withColumn("term", term)
            .groupBy(*group_columns, "factor", "alpha")
            .agg(F.sum("term").alias("log_likelihood"))
            .groupBy(*group_columns)
            .agg(F.max(struct("log_likelihood", "alpha")).alias("best"))
        )
        with_centre = terms.join(
            best_fits.select("exp_group", col("best.alpha").alias("centre")),
            "exp_group",
        )
        log_step *= 2 / _GRID_STEPS
    return best_fits.select(*group_columns, "best.alpha", "best.log_likelihood")


def _compute_likelihood_terms(units: DataFrame) -> DataFrame:
    """Build the histograms that the log-likelihood sums over: likes, views without a like, and views."""
    valid_units = units.where("exp_group IS NOT NULL AND views > 0 AND likes <= views")
    histograms = (
        valid_units.withColumn("misses", col("views") - col("likes"))
        .select(
            "exp_group", unpivot_metrics(["likes", "misses", "views"], data_type="long")
        )
        .groupBy("exp_group", "metric", "value")
        .count()
    )
    window = Window.partitionBy("exp_group")
    is_likes = col("metric") == "likes"
    is_views = col("metric") == "views"
    count = col("count")
    pooled_ctr = col("pooled_ctr")
    likes, views = (
        F.sum(when(condition, col("value") * count)).over(window)
        for condition in (is_likes, is_views)
    )
    return (
        histograms.withColumns(
            {
                "units": F.sum(when(is_views, count)).over(window),
                "pooled_ctr": likes / views,
            }
        )
        .where((pooled_ctr > 0) & (pooled_ctr < 1))
        .withColumn(
            "prior_share",
            when(is_views, 1.0).when(is_likes, pooled_ctr).otherwise(1 - pooled_ctr),
        )
        .withColumn("weight", when(is_views, -count).otherwise(count))
    )
