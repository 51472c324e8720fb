"""Daily activity per user, aggregated by gender, age and platform.

There is no user table: attributes are stored on each event, so the grain is the *profile*, a unique combination
of user, date and attributes. Two counters are easy to confuse: ``users_received`` counts the users who
received this user's messages, and ``users_sent`` counts the users who sent messages to this user.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    posexplode,
    trunc,
    when,
)

from feedgauge.functions.measures import unpivot_dimensions, gender_label, sums
from feedgauge.functions.periods import in_lookback_window
from feedgauge.operators.tallies import to_feed_counts, to_message_counts

DIMENSIONS = ("gender", "age", "os")
PROFILE_KEY = ("event_date", "user_id", "os", "gender", "age")
SLICE_KEY = ("event_date", "dimensions", "dimensions_value")
COUNTERS = (
    "views",
    "likes",
    "messages_received",
    "messages_sent",
    "users_received",
    "users_sent",
)


def feed_user_daily(feed: DataFrame, as_of: date, days: int | None = 1) -> DataFrame:
    """Count ``views`` and ``likes`` per profile over the ``days`` days before ``as_of`` (``None`` for all days)."""
    return _aggregate_feed_counters(
        to_feed_counts(feed.where(in_lookback_window(as_of, days))), PROFILE_KEY
    )


def messages_sent_daily(
    messages: DataFrame, as_of: date, days: int | None = 1
) -> DataFrame:
    """Count ``messages_sent`` and distinct receivers (``users_received``) per sender profile."""
    return _aggregate_sent_counters(
        to_message_counts(messages.where(in_lookback_window(as_of, days)))
    )


def messages_received_daily(
    messages: DataFrame, as_of: date, days: int | None = 1
) -> DataFrame:
    """Count ``messages_received`` and distinct senders (``users_sent``) per day and receiver."""
    return _aggregate_received_counters(
        to_message_counts(messages.where(in_lookback_window(as_of, days)))
    )


def message_profiles(
    sent: DataFrame, received: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a user's received counters to each of their sender profiles for that day.

    The default inner join keeps only users who both sent and received that day, which is what the slice table
    counts. Use ``how="left"`` to also keep users who only sent.
    """
    return sent.join(received, ["event_date", "user_id"], how).fillna(
        0, ["messages_received", "users_sent"]
    )


def user_activity_daily(feed_users: DataFrame, message_users: DataFrame) -> DataFrame:
    """Return one row per feed or messaging profile with all six counters, using 0 for an unused product."""
    return (
        _union_counters(feed_users, message_users)
        .groupBy(*PROFILE_KEY)
        .agg(*sums(*COUNTERS))
    )


def dimension_slices(
    activity: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Sum the counters per day and dimension value in a single pass, returning a long-format table."""
    aggregated = activity.groupBy("event_date", *dimensions).agg(*sums(*COUNTERS))
    unpivoted = aggregated.select(
        "*", unpivot_dimensions(dimensions, "dimensions", "dimensions_value")
    )
    return unpivoted.groupBy(*SLICE_KEY).agg(*sums(*COUNTERS))


def slice_by(activity: DataFrame, dimension: str) -> DataFrame:
    """Return the slices for a single dimension."""
    return dimension_slices(activity, [dimension])


def daily_slices(event_counts: DataFrame) -> DataFrame:
    """Compute slices for every day in ``event_counts``, equivalent to slicing ``user_activity_daily``.

    Views and likes are additive, so the feed, by far the larger log, is never shuffled by user.
    """
    feed_totals = _aggregate_feed_counters(
        event_counts.where("feed_rows > 0"), ["event_date", *DIMENSIONS]
    )
    messages = event_counts.where("messages > 0")
    message_users = message_profiles(
        _aggregate_sent_counters(messages), _aggregate_received_counters(messages)
    )
    return dimension_slices(_union_counters(feed_totals, message_users))


def message_slices(sent: DataFrame, received: DataFrame) -> DataFrame:
    """Compute the slice contribution of a set of users from the counts of all messages they sent and received."""
    profiles = message_profiles(
        _aggregate_sent_counters(sent), _aggregate_received_counters(received)
    )
    return dimension_slices(profiles.withColumns({"views": lit(0), "likes": lit(0)}))


def weekly_slices(slices: DataFrame) -> DataFrame:
    """Roll slices up to weeks starting on Monday; ``days`` counts the days with data for each slice."""
    by_week = slices.groupBy(
        trunc("event_date", "week").alias("week_start"),
        "dimensions",
        "dimensions_value",
    )
    return by_week.agg(count("*").alias("days"), *sums(*COUNTERS))


def message_user_daily(messages: DataFrame) -> DataFrame:
    """Compute the four message counters per day and user, including users who only sent or only received."""
    pair_counts = messages.groupBy("event_date", "user_id", "receiver_id").agg(
        count("*").alias("messages")
    )
    participants = pair_counts.select(
        "*", posexplode(array("user_id", "receiver_id")).alias("end", "member")
    )
    is_sender = col("end") == 0
    is_receiver = col("end") == 1
    return (
        participants.where(col("member").isNotNull())
        .groupBy("event_date", col("member").alias("user_id"))
        .agg(
            F.sum(when(is_sender, col("messages")).otherwise(0)).alias("messages_sent"),
            count_if(is_sender & col("receiver_id").isNotNull()).alias(
                "users_received"
            ),
            F.sum(when(is_receiver, col("messages")).otherwise(0)).alias(
                "messages_received"
            ),
            count_if(is_receiver).alias("users_sent"),
        )
    )


def _aggregate_feed_counters(event_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        event_counts.withColumn("gender", gender_label())
        .groupBy(*keys)
        .agg(*sums("views", "likes"))
    )


def _aggregate_sent_counters(event_counts: DataFrame) -> DataFrame:
    by_profile = event_counts.withColumn("gender", gender_label()).groupBy(*PROFILE_KEY)
    return by_profile.agg(
        F.sum("messages").alias("messages_sent"),
        count_distinct("receiver_id").alias("users_received"),
    )


def _aggregate_received_counters(event_counts: DataFrame) -> DataFrame:
    return (
        event_counts.where(col("receiver_id").isNotNull())
        .groupBy("event_date", "receiver_id")
        .agg(
            F.sum("messages").alias("messages_received"),
            count_distinct("user_id").alias("users_sent"),
        )
        .withColumnRenamed("receiver_id", "user_id")
    )


def _union_counters(feed_counters: DataFrame, message_counters: DataFrame) -> DataFrame:
    return feed_counters.unionByName(message_counters, allowMissingColumns=True).fillna(
        0, COUNTERS
    )
