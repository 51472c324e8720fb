"""Normalize both logs to a common schema of additive event counts.

The counters are ``feed_rows``, ``views``, ``likes`` and ``messages``. Each is 0 or 1 for a raw log row,
and summing rows yields the same counter columns. Operators written against event counts therefore work on
both raw logs and the partial aggregates stored by streams, and combine the two products with a union and
one aggregation instead of a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from feedgauge.functions.measures import is_like, is_view, sums

EVENT_COUNTERS = ("feed_rows", "views", "likes", "messages")
LOG_NAMES = ("feed", "messages")


def to_feed_counts(feed: DataFrame) -> DataFrame:
    """Add ``log_name`` and the event counters to feed rows."""
    return feed.withColumns(
        {
            "log_name": lit("feed"),
            "feed_rows": lit(1),
            "views": is_view().cast("int"),
            "likes": is_like().cast("int"),
            "messages": lit(0),
        }
    )


def to_message_counts(messages: DataFrame) -> DataFrame:
    """Add ``log_name`` and the event counters to messages, attributing each message to its sender."""
    zero = lit(0)
    return messages.withColumns(
        {
            "log_name": lit("messages"),
            "feed_rows": zero,
            "views": zero,
            "likes": zero,
            "messages": lit(1),
        }
    )


def union_logs(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Union both logs as event counts. Columns missing from one log are null on its rows."""
    return to_feed_counts(feed).unionByName(
        to_message_counts(messages), allowMissingColumns=True
    )


def sum_event_counts(event_counts: DataFrame, *keys: str | Column) -> DataFrame:
    """Sum the event counters, grouped by ``keys``."""
    return event_counts.groupBy(*keys).agg(*sums(*EVENT_COUNTERS))
