"""Engagement metrics: sessions, like attribution, message replies and top posts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    greatest,
    inline,
    lag,
    least,
    lit,
    struct,
    to_date,
    try_divide,
    when,
)

from feedgauge.functions.measures import (
    ctr,
    is_like,
    is_view,
    count_likes_and_views,
    sums,
)
from feedgauge.functions.periods import DAY, MICROSECOND, bucket_start
from feedgauge.operators.tallies import union_logs
from feedgauge.relational.asof import time_to_nearest
from feedgauge.relational.ranking import exact_median, top_per_group
from feedgauge.relational.skew import join_lookup
from feedgauge.scratch import materialize

SESSION_GAP = timedelta(minutes=30)


def top_posts_daily(feed: DataFrame, n: int = 10) -> DataFrame:
    """Return each day's ``n`` most viewed posts with their distinct viewer counts.

    Ties are broken by most likes, then lowest ID. Viewers are counted in a second pass over the top posts only,
    which avoids shuffling every (post, user) pair.
    """
    post_events = feed.where(col("post_id").isNotNull())
    totals = (
        post_events.groupBy("event_date", "post_id")
        .agg(*count_likes_and_views())
        .where("views > 0")
    )
    sort_order = [desc("views"), desc("likes"), "post_id"]
    top_posts = materialize(
        top_per_group(totals, ["event_date"], sort_order, n, "post_rank"), "top-posts"
    )
    return (
        join_lookup(post_events.where(is_view()), top_posts, ["event_date", "post_id"])
        .groupBy(*top_posts.columns)
        .agg(count_distinct("user_id").alias("viewers"))
        .select(
            "event_date",
            "post_rank",
            "post_id",
            "views",
            "viewers",
            "likes",
            ctr().alias("ctr"),
        )
    )


def user_sessions(
    feed: DataFrame, messages: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Sessionize each user's events across both products, splitting on inactivity longer than ``gap``.

    Events in the same ``gap``-wide time bucket always share a session, so each bucket is pre-aggregated.
    The window then processes at most one row per bucket, however many events a user has.
    """
    counters = ("views", "likes", "messages")
    buckets = (
        union_logs(feed, messages)
        .groupBy("user_id", bucket_start("event_time", gap).alias("slot"))
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            count("*").alias("row_count"),
            *sums(*counters),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("first_time")
    is_same_session = col("first_time") <= lag("last_time").over(user_window) + gap
    return (
        buckets.withColumn(
            "opens_at", when(is_same_session, None).otherwise(col("first_time"))
        )
        .withColumn("session_start", F.max("opens_at").over(user_window))
        .groupBy("user_id", "session_start")
        .agg(F.max("last_time").alias("session_end"), *sums("row_count", *counters))
    )


def like_attribution(feed: DataFrame) -> DataFrame:
    """Match likes to the user's preceding view of the same post, returning daily counts and view-to-like latency."""
    events = feed.where(is_like() | (is_view() & col("post_id").isNotNull()))
    daily_latency = _aggregate_daily_latency(
        time_to_nearest(events, ["user_id", "post_id"], is_like())
    )
    return daily_latency.select(
        "event_date",
        col("probes").alias("likes"),
        "matched",
        (col("probes") - col("matched")).alias("unmatched"),
        "mean_seconds",
        "median_seconds",
    )


def message_replies(messages: DataFrame, max_latency: timedelta = DAY) -> DataFrame:
    """Compute the daily rate and latency of replies within ``max_latency``, excluding messages to self."""
    sender = col("user_id")
    receiver = col("receiver_id")
    sent = messages.where(sender != receiver)
    # Emit each message twice: once as awaiting a reply, and once as a candidate reply to the receiver's messages.
    roles = array(
        struct(
            sender.alias("asker"), receiver.alias("answerer"), lit(True).alias("asks")
        ),
        struct(
            receiver.alias("asker"), sender.alias("answerer"), lit(False).alias("asks")
        ),
    )
    events = sent.select("event_time", inline(roles))
    replies = time_to_nearest(
        events, ["asker", "answerer"], col("asks"), forward=True, strict=True
    )
    latency_within_limit = when(
        col("micros") <= max_latency // MICROSECOND, col("micros")
    )
    conversations = sent.groupBy("event_date").agg(
        count_distinct(least(sender, receiver), greatest(sender, receiver)).alias(
            "conversations"
        )
    )
    return (
        _aggregate_daily_latency(replies.withColumn("micros", latency_within_limit))
        .join(conversations, "event_date")
        .select(
            "event_date",
            col("probes").alias("messages"),
            "conversations",
            col("matched").alias("answered"),
            (col("matched") / col("probes")).alias("reply_rate"),
            "mean_seconds",
            "median_seconds",
        )
    )


def _aggregate_daily_latency(matches: DataFrame) -> DataFrame:
    """Aggregate ``time_to_nearest`` rows into daily probe and match counts, with mean and median latency."""
    latency_counts = matches.groupBy(
        to_date("event_time").alias("event_date"), "micros"
    ).agg(*sums("probes"))
    latencies = materialize(latency_counts, "waits").withColumn(
        "seconds", col("micros") / 1e6
    )
    totals = latencies.groupBy("event_date").agg(
        F.sum("probes").alias("probes"),
        F.sum(when(col("seconds").isNotNull(), col("probes")).otherwise(0)).alias(
            "matched"
        ),
        F.sum(col("seconds") * col("probes")).alias("total_seconds"),
    )
    return totals.join(
        exact_median(latencies, ["event_date"], "seconds", "probes"),
        "event_date",
        "left",
    ).select(
        "event_date",
        "probes",
        "matched",
        try_divide("total_seconds", "matched").alias("mean_seconds"),
        col("median").alias("median_seconds"),
    )
