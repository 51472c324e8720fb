"""Audience growth, retention and segmentation.

A user is active on a day if they have an event in either log. Every operator first aggregates the logs to a few
rows per user and day, so a user's window partition is bounded by the number of days, regardless of event volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    first,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    trunc,
    try_divide,
    when,
)

from feedgauge.functions.measures import gender_label, sums
from feedgauge.functions.periods import DAY, WEEK
from feedgauge.operators.kpis import LOOKBACK_DAYS, new_user_counts
from feedgauge.operators.series import spanning_calendar
from feedgauge.operators.tallies import union_logs, sum_event_counts
from feedgauge.relational.frames import with_blank_rows
from feedgauge.scratch import materialize

# Lookback window, in days, for each rolling active-user metric.
ACTIVE_USER_WINDOW_DAYS = {"dau": 1, "wau": 7, "mau": 30}


def new_users_history(
    feed: DataFrame, messages: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Count new users per day as the next morning's report did, and how many of them had been seen before.

    The report only looks back ``lookback_days`` days, so a long-inactive user is counted as new again;
    ``returning_users`` counts those users.
    """
    user_sources = (
        union_logs(feed, messages).select("user_id", "event_date", "source").distinct()
    )
    user_days = (
        user_sources.repartition("user_id")
        .groupBy("user_id", "event_date")
        .agg(*new_user_counts())
    )
    previous_date = lag("event_date").over(
        Window.partitionBy("user_id").orderBy("event_date")
    )
    return (
        user_days.withColumn("days_away", datediff("event_date", previous_date))
        .where(col("days_away").isNull() | (col("days_away") >= lookback_days))
        .groupBy("event_date")
        .agg(
            *sums("new_users", "new_users_organic", "new_users_ads"),
            count("days_away").alias("returning_users"),
        )
    )


def cohort_retention(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute the share of each cohort that is active ``day_number`` days after its first day.

    Cohorts are defined by a user's first active date and the source of their earliest event.
    """
    daily_first_seen = (
        union_logs(feed, messages)
        .groupBy("user_id", "event_date", "source")
        .agg(F.min("event_time").alias("first_time"))
    )
    user_window = Window.partitionBy("user_id").orderBy(
        "first_time", asc_nulls_last("source")
    )
    user_days = daily_first_seen.select(
        "user_id",
        "event_date",
        first("event_date").over(user_window).alias("cohort_date"),
        first("source").over(user_window).alias("source"),
    ).distinct()
    day_number = datediff("event_date", "cohort_date").alias("day_number")
    active_counts = user_days.groupBy("cohort_date", "source", day_number).agg(
        count("*").alias("active_users")
    )
    # Every member is active on day 0, so the maximum daily count is the cohort size.
    cohort_users = F.max("active_users").over(
        Window.partitionBy("cohort_date", "source")
    )
    return active_counts.select(
        "cohort_date",
        "source",
        "day_number",
        cohort_users.alias("cohort_users"),
        "active_users",
    ).withColumn("retention", col("active_users") / col("cohort_users"))


def weekly_growth(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Count new, retained and returned users per week, and those who ``churned`` since the previous week."""
    week = trunc("event_date", "week").alias("week_start")
    user_weeks = union_logs(feed, messages).select("user_id", week).distinct()
    last_active_week = lag("week_start").over(
        Window.partitionBy("user_id").orderBy("week_start")
    )
    days_away = col("days_away")
    weekly_counts = materialize(
        user_weeks.withColumn("days_away", datediff("week_start", last_active_week))
        .groupBy("week_start")
        .agg(
            count("*").alias("active_users"),
            count_if(days_away.isNull()).alias("new_users"),
            count_if(days_away == 7).alias("retained"),
            count_if(days_away > 7).alias("returned"),
        ),
        "weeks",
    )
    previous_week_counts = weekly_counts.select(
        date_add("week_start", 7).alias("week_start"),
        col("active_users").alias("active_before"),
    )
    return (
        spanning_calendar(weekly_counts, "week_start", WEEK)
        .join(weekly_counts, "week_start", "left")
        .join(previous_week_counts, "week_start", "left")
        .fillna(0)
        .withColumn("churned", col("active_before") - col("retained"))
        .drop("active_before")
    )


def rolling_active_users(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute exact ``dau``, ``wau``, ``mau`` and ``stickiness`` (DAU / MAU) for every calendar day.

    On any day, a user is counted once via their latest active date. It is therefore enough to count users by
    active date and gap to their next activity; user-level rows are never exploded per window.
    """
    max_window_days = max(ACTIVE_USER_WINDOW_DAYS.values())
    user_days = union_logs(feed, messages).select("user_id", "event_date").distinct()
    next_date = lead("event_date").over(
        Window.partitionBy("user_id").orderBy("event_date")
    )
    gap_days = least(datediff(next_date, "event_date"), lit(max_window_days))
    gap_counts = materialize(
        user_days.withColumn("days", gap_days).groupBy("event_date", "days").count(),
        "stays",
    )
    exploded = gap_counts.withColumn("idle", explode(sequence(lit(0), col("days") - 1)))
    calendar = spanning_calendar(gap_counts, "event_date", DAY)
    active_user_exprs = [
        F.sum(when(col("idle") < days, col("count")).otherwise(0)).alias(name)
        for name, days in ACTIVE_USER_WINDOW_DAYS.items()
    ]
    return (
        with_blank_rows(
            exploded.withColumn("event_date", date_add("event_date", "idle")), calendar
        )
        .groupBy("event_date")
        .agg(*active_user_exprs)
        .join(calendar, "event_date", "left_semi")
        .withColumn("stickiness", try_divide("dau", "mau"))
    )


def audience_cube(
    feed: DataFrame,
    messages: DataFrame,
    dimensions: Sequence[str] = ("gender", "os", "source"),
) -> DataFrame:
    """Aggregate daily activity, with exact distinct user counts, for every subset of the dimensions.

    Nearly all users have one profile per day and cannot be double-counted in a cube cell, so they are pre-aggregated
    before rows are exploded per grouping set. Only multi-profile users keep their ID and are deduplicated per cell.
    """
    counters = ("likes", "views", "messages")
    events = union_logs(feed, messages).withColumn("gender", gender_label())
    has_multiple_profiles = (
        count("*").over(Window.partitionBy("event_date", "user_id")) > 1
    )
    pre_aggregated = (
        sum_event_counts(events, "event_date", "user_id", *dimensions)
        .withColumn("switcher", when(has_multiple_profiles, col("user_id")))
        .groupBy("event_date", *dimensions, "switcher")
        .agg(count("*").alias("profiles"), *sums(*counters))
    )
    grouping_sets = [
        subset
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    cube_cells = inline(
        array(*(_cube_cell(dimensions, grouping_set) for grouping_set in grouping_sets))
    )
    cell_key = ("event_date", "dimensions", *dimensions)
    user_count = when(col("switcher").isNull(), col("profiles")).otherwise(1)
    return (
        pre_aggregated.select(
            "event_date", "switcher", "profiles", *counters, cube_cells
        )
        .groupBy(*cell_key, "switcher")
        .agg(*sums("profiles", *counters))
        .groupBy(*cell_key)
        .agg(F.sum(user_count).alias("users"), *sums(*counters))
    )


def _cube_cell(dimensions: Sequence[str], grouping_set: Sequence[str]) -> Column:
    values = [
        (col(name) if name in grouping_set else lit(None)).alias(name)
        for name in dimensions
    ]
    return struct(lit("+".join(grouping_set) or "all").alias("dimensions"), *values)
