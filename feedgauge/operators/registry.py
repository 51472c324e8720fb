"""User registry: one summary row per user, which can be updated incrementally from the logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, unix_micros

from feedgauge.functions.measures import sums


def registry_entries(tallies: DataFrame) -> DataFrame:
    """Return each user's first and last event time, first source, last platform and row counts."""
    # Selecting a string by time requires a sort aggregate, so reduce the raw rows with a hash aggregate first.
    return merge_entries(
        tallies.groupBy(
            "user_id", col("source").alias("first_source"), col("os").alias("last_os")
        ).agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.sum("feed_rows").alias("feed_rows"),
            F.sum("messages").alias("message_rows"),
        )
    )


def merge_entries(entries: DataFrame) -> DataFrame:
    """Merge entries into one per user. Merging is associative, so how the logs are batched does not matter."""
    return entries.groupBy("user_id").agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        min_string_by(unix_micros("first_time"), "first_source"),
        min_string_by(-unix_micros("last_time"), "last_os"),
        *sums("feed_rows", "message_rows"),
    )


def min_string_by(sort_key: Column, column: str) -> Column:
    """Return ``column`` from the row with the smallest ``sort_key``, breaking ties by smallest non-null string."""
    return F.min(struct(sort_key, col(column).isNull(), column))[column].alias(column)
