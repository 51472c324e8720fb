"""The six intraday monitoring metrics, aggregated per time bucket."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, to_date, when

from feedgauge.functions.measures import ctr, unpivot_dimensions, unpivot_metrics, sums
from feedgauge.functions.periods import (
    DAY,
    QUARTER_HOUR,
    as_utc,
    bucket_start,
    in_time_range,
    floor_time,
    start_of_day,
    time_of_day,
)
from feedgauge.operators.series import PERIODS, bucket_calendar
from feedgauge.operators.tallies import (
    union_logs,
    sum_event_counts,
    to_feed_counts,
    to_message_counts,
)

METRICS = ("users_feed", "users_messages", "likes", "views", "ctr", "messages")
COUNT_METRICS = tuple(metric for metric in METRICS if metric != "ctr")
SEGMENT_KEY = ("dimension", "dimension_value")


def closed_range(
    now: datetime, days: int | None, width: timedelta = QUARTER_HOUR
) -> tuple[datetime | None, datetime]:
    """Return the range from midnight ``days`` days ago (``None``: all history) to the start of the open bucket."""
    start = None if days is None else start_of_day(as_utc(now).date() - days * DAY)
    return start, floor_time(now, width)


def aggregate_user_metrics(user_counts: DataFrame, *keys: str | Column) -> DataFrame:
    """Compute the six metrics per key, from one row of event counts per key and user.

    Counting user rows gives exact distinct counts, even on streams, where ``count_distinct`` is unsupported.
    """
    counts = user_counts.groupBy(*keys).agg(
        count_if(col("feed_rows") > 0).alias("users_feed"),
        count_if(col("messages") > 0).alias("users_messages"),
        *sums("likes", "views", "messages"),
    )
    return counts.withColumn("ctr", ctr())


def bucket_metrics(
    event_counts: DataFrame,
    now: datetime,
    days: int | None,
    width: timedelta = QUARTER_HOUR,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the six metrics per segment for each non-empty bucket in the ``closed_range``."""
    closed_counts = event_counts.where(in_time_range(*closed_range(now, days, width)))
    user_counts = sum_event_counts(
        closed_counts,
        *by,
        bucket_start("event_time", width).alias("bucket_ts"),
        "user_id",
    )
    return aggregate_user_metrics(user_counts, *by, "bucket_ts")


def both_products_active() -> Column:
    """Return a predicate for buckets that have rows in both logs."""
    return (col("users_feed") > 0) & (col("users_messages") > 0)


def feed_buckets(
    feed: DataFrame,
    now: datetime,
    days: int | None = 7,
    width: timedelta = QUARTER_HOUR,
) -> DataFrame:
    """Compute the four feed metrics for each closed bucket with feed events."""
    buckets = bucket_metrics(to_feed_counts(feed), now, days, width)
    return _add_time_labels(buckets, ["users_feed", "likes", "views", "ctr"])


def message_buckets(
    messages: DataFrame,
    now: datetime,
    days: int | None = 7,
    width: timedelta = QUARTER_HOUR,
) -> DataFrame:
    """Compute the two messenger metrics for each closed bucket with messages."""
    buckets = bucket_metrics(to_message_counts(messages), now, days, width)
    return _add_time_labels(buckets, ["users_messages", "messages"])


def monitor_metrics(
    feed: DataFrame,
    messages: DataFrame,
    now: datetime,
    days: int | None = 7,
    width: timedelta = QUARTER_HOUR,
    fill_gaps: bool = False,
) -> DataFrame:
    """Compute all six metrics per closed bucket.

    Buckets in which either product has no events are dropped. ``fill_gaps`` keeps them with zero counts,
    so that an outage can raise an alert; this requires ``days`` to be set.
    """
    buckets = bucket_metrics(union_logs(feed, messages), now, days, width)
    if not fill_gaps:
        return _add_time_labels(buckets.where(both_products_active()), METRICS)
    start, end = closed_range(now, days, width)
    if start is None:
        raise ValueError("fill_gaps needs a number of days")
    calendar = bucket_calendar(feed.sparkSession, start, end, width)
    return _add_time_labels(
        calendar.join(buckets, "bucket_ts", "left").fillna(0, COUNT_METRICS), METRICS
    )


def segment_metrics(
    feed: DataFrame,
    messages: DataFrame,
    now: datetime,
    dimensions: Sequence[str],
    days: int | None = None,
) -> DataFrame:
    """Compute ``monitor_metrics`` for each non-null value of each dimension, in one scan of the logs."""
    unpivoted = union_logs(feed, messages).select("*", unpivot_dimensions(dimensions))
    segment_events = unpivoted.where(col("dimension_value").isNotNull())
    buckets = bucket_metrics(segment_events, now, days, QUARTER_HOUR, SEGMENT_KEY)
    return buckets.where(both_products_active()).select(
        *SEGMENT_KEY, "bucket_ts", *METRICS
    )


def overlay_days(today: date) -> dict[str, date]:
    """Return the dates an overlay compares: today and, for each period, the date one period earlier."""
    return {
        "today": today,
        **{period: today - days * DAY for period, days in PERIODS.items()},
    }


def day_overlay(
    buckets: DataFrame, today: date, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Pivot each metric's values for today, yesterday and a week ago into columns, per time of day."""
    days = overlay_days(today)
    values = buckets.where(col("event_date").isin(*days.values())).select(
        "*", unpivot_metrics(metrics)
    )
    return values.groupBy("metric", "hm").agg(
        *(
            F.max(when(col("event_date") == day, col("value"))).alias(f"{name}_value")
            for name, day in days.items()
        )
    )


def _add_time_labels(buckets: DataFrame, metrics: Sequence[str]) -> DataFrame:
    day = to_date("bucket_ts").alias("event_date")
    label = time_of_day("bucket_ts").alias("hm")
    return buckets.select(day, "bucket_ts", label, *metrics)
