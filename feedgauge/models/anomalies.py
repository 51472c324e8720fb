"""Multivariate anomaly scores learned from the joint distribution of the six metrics, with no manual threshold.

Each metric is compared with its seasonal baseline after a variance-stabilizing transform. The six residuals are
normally correlated, so a bucket is scored by their Mahalanobis distance: a busy evening raises them all and
scores low, while a drop in likes with steady views scores high.
"""

from __future__ import annotations

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    dayofweek,
    greatest,
    last,
    lit,
    sqrt,
    struct,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from feedgauge.functions.algebra import (
    cross_products,
    to_symmetric_matrix,
    weighted_sum,
)
from feedgauge.functions.distributions import chi_square_p_value
from feedgauge.functions.periods import EPOCH, MICROSECOND
from feedgauge.models.seasonality import daily_levels, slot_counts, slot_shares
from feedgauge.operators.monitoring import (
    COUNT_METRICS,
    METRICS,
    bucket_metrics,
    closed_range,
)
from feedgauge.operators.series import bucket_calendar
from feedgauge.operators.tallies import union_logs
from feedgauge.scratch import materialize

# The 99.9th percentile of chi-square with six degrees of freedom. Buckets above it are excluded from the final fit.
_OUTLIER_SCORE = 22.46
_VARIANCE_FLOOR = 0.01
_ACTIVE_USER_METRICS = ("users_feed", "users_messages")


def learned_anomaly_scores(
    feed: DataFrame, messages: DataFrame, now: datetime, days: int | None = None
) -> DataFrame:
    """Score every closed bucket up to ``now``, including those in past or ongoing outages of any length.

    Scoring starts ``days`` days ago, or at the first activity by default. Pass ``days`` if the logs contain
    erroneous timestamps from years earlier.

    Columns: ``score``, the squared Mahalanobis distance; ``p_value``, its tail probability assuming
    Gaussian residuals; ``z_<metric>``, each metric's z-score; and ``top_metric`` and ``direction``,
    the metric with the largest deviation and its sign.
    """
    observed = materialize(
        bucket_metrics(union_logs(feed, messages), now, days), "buckets"
    )
    start, end = closed_range(now, days)
    if start is None:
        first_micros = observed.agg(unix_micros(F.min("bucket_ts"))).first()[0]
        start = end if first_micros is None else EPOCH + first_micros * MICROSECOND
    buckets = bucket_calendar(feed.sparkSession, start, end).join(
        observed, "bucket_ts", "left"
    )
    residuals = materialize(
        _compute_residuals(slot_counts(buckets.fillna(0), COUNT_METRICS)), "residuals"
    )
    non_outage = residuals.where(~col("in_outage"))
    initial_scores = non_outage.withColumns(_fit_normal(non_outage))
    scored = residuals.withColumns(
        _fit_normal(initial_scores.where(col("score") <= _OUTLIER_SCORE))
    )

    z_columns = [f"z_{metric}" for metric in METRICS]
    top_deviation = greatest(
        *(
            struct(
                F.abs(z).alias("size"),
                lit(metric).alias("metric"),
                (col(z) > 0).alias("up"),
            )
            for metric, z in zip(METRICS, z_columns)
        )
    )
    return scored.select(
        "bucket_ts",
        "score",
        chi_square_p_value(col("score"), len(METRICS)).alias("p_value"),
        top_deviation["metric"].alias("top_metric"),
        when(top_deviation["up"], "up").otherwise("down").alias("direction"),
        *z_columns,
    )


def _add_expected_values(counts: DataFrame) -> DataFrame:
    """Add ``expected``. A metric's all-zero (``silent``) days are excluded from the fit and forward-fill the level."""
    day_keys = ["metric", "event_date"]
    days = counts.groupBy(day_keys).agg((F.sum("value") == 0).alias("silent"))
    active_counts = counts.join(days.where(~col("silent")), day_keys, "left_semi")
    shares = materialize(slot_shares(active_counts), "shares")
    fill_exprs = {
        "level": last("level", ignorenulls=True).over(
            Window.partitionBy("metric").orderBy("event_date")
        ),
        "weekday_factor": F.max("weekday_factor").over(
            Window.partitionBy("metric", dayofweek("event_date"))
        ),
    }
    levels = (
        days.join(daily_levels(active_counts, shares), day_keys, "left")
        .withColumns(fill_exprs)
        .fillna(1.0, "weekday_factor")
    )
    expected = zeroifnull(col("level") * col("weekday_factor") * col("share"))
    return (
        counts.join(levels, day_keys)
        .join(shares, ["metric", "slot"], "left")
        .withColumn("expected", expected)
    )


def _compute_residuals(counts: DataFrame) -> DataFrame:
    """Return one column per metric: observed minus expected, after Anscombe's variance-stabilizing transform."""
    pivoted = (
        _add_expected_values(counts)
        .groupBy("bucket_ts")
        .pivot("metric", list(COUNT_METRICS))
        .agg(
            F.max("value").alias("seen"),
            F.max("expected").alias("expected"),
            F.max("silent").alias("silent"),
        )
    )

    def anscombe_residual(observed_col: str, expected: Column) -> Column:
        return 2 * (sqrt(col(observed_col) + 3 / 8) - sqrt(expected + 3 / 8))

    expected_likes_given_views = col("views_seen") * zeroifnull(
        try_divide("likes_expected", "views_expected")
    )
    return pivoted.select(
        "bucket_ts",
        greatest(
            *(
                col(f"{metric}_silent") & (col(f"{metric}_expected") > 0)
                for metric in _ACTIVE_USER_METRICS
            )
        ).alias("in_outage"),
        *(
            anscombe_residual(f"{metric}_seen", col(f"{metric}_expected")).alias(metric)
            for metric in COUNT_METRICS
        ),
        anscombe_residual("likes_seen", expected_likes_given_views).alias("ctr"),
    )


def _fit_normal(residuals: DataFrame) -> dict[str, Column]:
    """Fit a multivariate normal to the residuals and return the ``score`` and ``z_<metric>`` column expressions."""
    moments = residuals.agg(
        count("*"), array(*map(avg, METRICS)), cross_products(METRICS)
    )
    num_rows, means, products = moments.first()
    mean_vector, covariance = np.zeros(len(METRICS)), _VARIANCE_FLOOR * np.eye(
        len(METRICS)
    )
    if num_rows:
        mean_vector = np.array(means)
        covariance += to_symmetric_matrix(products) / num_rows - np.outer(
            mean_vector, mean_vector
        )
    whitening = np.linalg.inv(np.linalg.cholesky(covariance))
    score = sum(
        (weighted_sum(METRICS, axis) - float(axis @ mean_vector)) ** 2
        for axis in whitening
    )
    stddevs = np.sqrt(covariance.diagonal())
    z_scores = {
        f"z_{metric}": (col(metric) - float(mean)) / float(stddev)
        for metric, mean, stddev in zip(METRICS, mean_vector, stddevs)
    }
    return {"score": score, **z_scores}
