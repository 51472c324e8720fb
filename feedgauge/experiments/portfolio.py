"""Analysis of all planned experiments in a single pass over the feed log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from feedgauge.experiments.inference import adjust_p_values, run_ttest_by_side
from feedgauge.experiments.units import UNIT_METRICS
from feedgauge.functions.distributions import normal_two_sided_p_value
from feedgauge.functions.measures import ctr, unpivot_metrics, count_likes_and_views
from feedgauge.relational.frames import with_blank_rows
from feedgauge.relational.skew import join_lookup

ARMS = ("control", "treatment")


def join_feed_to_plans(feed: DataFrame, plans: DataFrame) -> DataFrame:
    """Join each feed event to every plan and ``arm`` that matches its group and date.

    A null ``end_date`` means the plan is open-ended. Dates outside the plans' overall range are not scanned.
    """
    plans = plans.withColumn("end_date", coalesce("end_date", lit(date.max)))
    arm_array = array(
        *(
            struct(lit(arm).alias("arm"), col(f"{arm}_group").alias("exp_group"))
            for arm in ARMS
        )
    )
    arms = plans.select("experiment_id", "start_date", "end_date", inline(arm_array))
    day = col("event_date")
    pruned_feed = feed.where(
        day.between(*plans.agg(F.min("start_date"), F.max("end_date")).first())
    )
    return join_lookup(pruned_feed, arms, ["exp_group"]).where(
        day.between(col("start_date"), col("end_date"))
    )


def plan_units(feed: DataFrame, plans: DataFrame) -> DataFrame:
    """Count ``likes`` and ``views`` per plan, arm and user."""
    return (
        join_feed_to_plans(feed, plans)
        .groupBy("experiment_id", "arm", "user_id")
        .agg(*count_likes_and_views())
    )


def scorecard(feed: DataFrame, plans: DataFrame) -> DataFrame:
    """Run Welch's t-test on likes, views and CTR for every plan, adjusting p-values across all tests."""
    side = when(col("arm") == "control", "a").otherwise("b")
    units = plan_units(feed, plans).withColumns({"side": side, "ctr": ctr()})
    metric_values = with_blank_rows(units, plans.select("experiment_id")).select(
        "*", unpivot_metrics(UNIT_METRICS)
    )
    return adjust_p_values(
        run_ttest_by_side(metric_values, "value", ["experiment_id", "metric"])
    )


def sample_ratio_check(feed: DataFrame, plans: DataFrame) -> DataFrame:
    """Check each plan for sample ratio mismatch (SRM) with a chi-square test against an even split.

    Also returns the number of users in each arm and the number that appear in both.
    """
    arm_membership = (
        join_feed_to_plans(feed, plans)
        .groupBy("experiment_id", "user_id")
        .agg(*(bool_or(col("arm") == arm).alias(arm) for arm in ARMS))
    )
    n_control = col("users_control")
    n_treatment = col("users_treatment")
    return (
        with_blank_rows(arm_membership, plans.select("experiment_id"))
        .groupBy("experiment_id")
        .agg(
            *(count_if(arm).alias(f"users_{arm}") for arm in ARMS),
            count_if(col("control") & col("treatment")).alias("users_both"),
        )
        .withColumn(
            "chi_square",
            try_divide((n_control - n_treatment) ** 2, n_control + n_treatment),
        )
        .withColumn("p_value", normal_two_sided_p_value(sqrt("chi_square")))
    )
