"""Experiment units and their metrics.

A *unit* is a (``user_id``, ``exp_group``) pair. A user whose group changed counts as one unit in each group.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_divide

from feedgauge.experiments.pairs import Pair, get_distinct_groups, expand_by_pair
from feedgauge.functions.measures import ctr, count_likes_and_views, sums
from feedgauge.functions.periods import in_date_range
from feedgauge.relational.skew import join_salted

# Default smoothing strength: the number of pseudo-views at the group CTR added to each user.
SMOOTHING = 5.0
UNIT_METRICS = ("likes", "views", "ctr")


def compute_user_metrics(
    feed: DataFrame, start: date, end: date, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``likes``, ``views`` and ``ctr`` per user and ``by`` columns, from ``start`` through ``end``."""
    by_user = feed.where(in_date_range(start, end)).groupBy(*by, "user_id")
    return by_user.agg(*count_likes_and_views()).withColumn("ctr", ctr())


def experiment_units(
    feed: DataFrame,
    start: date,
    end: date,
    groups: Sequence[int] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``likes``, ``views`` and ``ctr`` per unit from ``start`` through ``end``.

    If ``groups`` is omitted, every group is included, even null. ``by`` adds extra grouping columns.
    """
    events = feed if groups is None else feed.where(col("exp_group").isin(*groups))
    return compute_user_metrics(events, start, end, [*by, "exp_group"])


def filter_assigned_units(units: DataFrame) -> DataFrame:
    """Return the units with a non-null ``exp_group``."""
    return units.where(col("exp_group").isNotNull())


def compute_group_sizes(units: DataFrame) -> DataFrame:
    """Count the non-null values in each column, per group."""
    counts = [count(name).alias(name) for name in units.columns if name != "exp_group"]
    return filter_assigned_units(units).groupBy("exp_group").agg(*counts)


def compute_group_ratio(
    units: DataFrame, numerator: str = "likes", denominator: str = "views"
) -> DataFrame:
    """Compute each group's pooled ``ratio`` as a ratio of sums, which gives active users more weight."""
    pooled_ratio = try_divide(F.sum(numerator), F.sum(denominator))
    return (
        filter_assigned_units(units)
        .groupBy("exp_group")
        .agg(pooled_ratio.alias("ratio"))
    )


def summarize_groups(units: DataFrame) -> DataFrame:
    """Return each group's size, totals, pooled CTR and unweighted mean of per-user CTRs."""
    totals = (
        filter_assigned_units(units)
        .groupBy("exp_group")
        .agg(
            count("*").alias("units"),
            count("ctr").alias("units_with_ctr"),
            *sums("likes", "views"),
            avg("ctr").alias("mean_ctr"),
        )
    )
    return totals.select(*totals.columns[:-1], ctr().alias("pooled_ctr"), "mean_ctr")


def with_group_ctr(units: DataFrame) -> DataFrame:
    """Return the assigned units with their group's pooled CTR added as ``group_ctr``."""
    return join_salted(
        filter_assigned_units(units),
        compute_group_ratio(units).withColumnRenamed("ratio", "group_ctr"),
        ["exp_group"],
    )


def smoothed_ctr(units: DataFrame, alpha: float = SMOOTHING) -> DataFrame:
    """Add ``smoothed_ctr``: the unit's CTR after adding ``alpha`` pseudo-views at its group's CTR.

    Users with few views are shrunk towards the group CTR, which reduces outliers; active users barely change.
    """
    smoothed = try_divide(col("likes") + alpha * col("group_ctr"), col("views") + alpha)
    return with_group_ctr(units).withColumn("smoothed_ctr", smoothed)


def compute_lifetime_ctr(feed: DataFrame, groups: Sequence[int]) -> DataFrame:
    """Compute the pooled CTR like ``compute_group_ratio``, but from the groups' feed rows across all dates."""
    totals = (
        feed.where(col("exp_group").isin(*groups))
        .groupBy("exp_group")
        .agg(*count_likes_and_views())
    )
    return totals.select("exp_group", ctr().alias("ratio"))


def linearize(
    paired_units: DataFrame, ratios: DataFrame, output_col: str = "linearized_likes"
) -> DataFrame:
    """Add each unit's linearized likes, ``likes - control CTR * views``, taking the control CTR from ``ratios``.

    This turns a ratio metric into a per-user one that a t-test can use (Budylin et al., WSDM 2018).
    """
    control_ratios = ratios.select(col("exp_group").alias("group_a"), "ratio")
    linearized = col("likes") - col("ratio") * col("views")
    return (
        join_salted(paired_units, control_ratios, ["group_a"], "left")
        .withColumn(output_col, linearized)
        .drop("ratio")
    )


def linearized_likes(
    feed: DataFrame, start: date, end: date, pairs: Sequence[Pair]
) -> DataFrame:
    """Return the units of each (control, treatment) pair with two linearized metrics.

    ``linearized_likes`` uses the control CTR over all dates. ``linearized_in_window`` uses the control CTR over
    the test window, so it averages exactly 0 in the control group.
    """
    units = experiment_units(feed, start, end, get_distinct_groups(pairs))
    lifetime_linearized = linearize(
        expand_by_pair(units, pairs),
        compute_lifetime_ctr(feed, [control for control, _ in pairs]),
    )
    return linearize(
        lifetime_linearized, compute_group_ratio(units), "linearized_in_window"
    )
