"""First-week activation funnel for new users."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, to_date, unix_micros, when

from feedgauge.functions.measures import is_like, is_view
from feedgauge.functions.periods import WEEK
from feedgauge.operators.registry import min_string_by
from feedgauge.operators.tallies import union_logs
from feedgauge.scratch import materialize, supersede


def activation_funnel(
    feed: DataFrame, messages: DataFrame, conversion_window: timedelta = WEEK
) -> DataFrame:
    """Count ``users`` per cohort date and source, and those who ``viewed``, then ``liked``, then ``messaged``.

    Stages must occur within ``conversion_window`` of the user's first event. ``mean_seconds`` is the mean time to
    convert for users who completed the funnel. Each stage is one join and one minimum per user, so a user's events
    are never sorted or collected.
    """
    event_time = col("event_time")
    start = col("start")
    users = materialize(
        union_logs(feed, messages)
        .groupBy("user_id", "source")
        .agg(
            F.min(event_time).alias("start"),
            F.min(when(is_view(), event_time)).alias("viewed"),
        )
        .groupBy("user_id")
        .agg(
            F.min(start).alias("start"),
            F.min("viewed").alias("viewed"),
            min_string_by(start, "source"),
        )
        .withColumn(
            "viewed", when(col("viewed") < start + conversion_window, col("viewed"))
        ),
        "funnel",
    )
    for prev_stage, stage, events in (
        ("viewed", "liked", feed.where(is_like())),
        ("liked", "messaged", messages),
    ):
        in_window = (event_time >= col(prev_stage)) & (
            event_time < start + conversion_window
        )
        stage_events = (
            events.select("user_id", event_time).join(users, "user_id").where(in_window)
        )
        conversions = stage_events.groupBy("user_id").agg(
            F.min(event_time).alias(stage)
        )
        users = supersede(users, users.join(conversions, "user_id", "left"), "funnel")
    return users.groupBy(to_date(start).alias("cohort_date"), "source").agg(
        count("*").alias("users"),
        *(count(stage).alias(stage) for stage in ("viewed", "liked", "messaged")),
        (avg(unix_micros("messaged") - unix_micros(start)) / 1e6).alias("mean_seconds"),
    )
