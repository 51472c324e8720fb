"""Exact and approximate growth, retention and engagement metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedgauge.functions.periods import in_lookback_window
from feedgauge.jobs.upkeep import store_user_sketches
from feedgauge.operators import audience, engagement, funnel, sketches
from feedgauge.plans import inputs
from feedgauge.plans.settings import RUN_DATE
from feedgauge.scratch import new_scratch_path


def new_users_backfill(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Backfill new user counts for every past day, as that day's report computed them."""
    historical_logs = (
        log.where(in_lookback_window(run_date)) for log in inputs.logs(spark, data_dir)
    )
    return audience.new_users_history(*historical_logs)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention curves by cohort date and acquisition source."""
    return audience.cohort_retention(*inputs.logs(spark, data_dir))


def activation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new users per day and source who viewed, then liked, then sent a message in their first week."""
    return funnel.activation_funnel(*inputs.logs(spark, data_dir))


def weekly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returned and churned users per week."""
    return audience.weekly_growth(*inputs.logs(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active users for every day."""
    return audience.rolling_active_users(*inputs.logs(spark, data_dir))


def audience_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily activity for every combination of gender, platform and source."""
    return audience.audience_cube(*inputs.logs(spark, data_dir))


def top_posts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most viewed posts per day."""
    return engagement.top_posts_daily(inputs.feed(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events across both products."""
    return engagement.user_sessions(*inputs.logs(spark, data_dir))


def like_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily counts of likes with and without a preceding view, and the time from view to like."""
    return engagement.like_attribution(inputs.feed(spark, data_dir))


def message_reply_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily counts of messages answered within 24 hours, and their reply times."""
    return engagement.message_replies(inputs.messages(spark, data_dir))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per day and platform, and estimate rolling active users from the stored sketches."""
    stored_sketches = store_user_sketches(
        spark, *inputs.log_paths(data_dir), new_scratch_path(spark, "sketches")
    )
    return sketches.active_users_from_sketches(stored_sketches)


def approx_post_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who viewed and liked each post."""
    return sketches.post_reach(inputs.feed(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: users and posts that account for about 0.5% or more of a log's rows."""
    feed, messages = inputs.logs(spark, data_dir)
    feed_keys = sketches.heavy_keys(feed, {"feed_user": "user_id", "post": "post_id"})
    message_keys = sketches.heavy_keys(
        messages, {"sender": "user_id", "receiver": "receiver_id"}
    )
    return feed_keys.unionByName(message_keys)
