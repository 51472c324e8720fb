"""Table maintenance jobs for late-arriving data and incremental updates."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc

from feedgauge.functions.periods import in_lookback_window
from feedgauge.operators.attributes import (
    attribute_periods,
    latest_revisions,
    revised_hours,
)
from feedgauge.operators.quality import compare_published_and_restated
from feedgauge.operators.registry import merge_entries, registry_entries
from feedgauge.operators.sketches import daily_user_sketches
from feedgauge.operators.tallies import union_logs
from feedgauge.scratch import materialize
from feedgauge.sources import tables
from feedgauge.sources.increments import IncrementalSummary
from feedgauge.sources.logs import Readable, read_feed, read_messages
from feedgauge.sources.schemas import ATTRIBUTE_CHANGES, USER_REGISTRY

_METRIC_KEY_COLUMNS = ["event_date", "metric"]
_REGISTRY = IncrementalSummary(USER_REGISTRY, merge_entries)
_ATTRIBUTE_HISTORY = IncrementalSummary(ATTRIBUTE_CHANGES, latest_revisions)


def restate_figures(
    spark: SparkSession,
    feed: Readable,
    messages: Readable,
    target: str,
    run_date: date,
    days: int | None = None,
) -> DataFrame:
    """Restate daily metrics affected by late-arriving rows and return all that differ from their published values.

    The table holds each metric's ``published`` and latest ``restated`` value. Missing days are first inserted with
    their published values. Unchanged month partitions are not rewritten, so a second run writes nothing.
    """
    date_filter = in_lookback_window(run_date, days)
    metrics = compare_published_and_restated(
        *(
            df.where(date_filter)
            for df in _read_logs_with_arrivals(spark, feed, messages)
        )
    )
    metrics = materialize(
        metrics.withColumn("month", trunc("event_date", "month")), "figures"
    )

    def read_target() -> DataFrame:
        return tables.read_table(spark, target, metrics.schema)

    unpublished_df = metrics.join(read_target(), _METRIC_KEY_COLUMNS, "left_anti")
    tables.upsert(
        unpublished_df.withColumn("restated", col("published")),
        target,
        _METRIC_KEY_COLUMNS,
        "month",
    )
    current_df = metrics.select(*_METRIC_KEY_COLUMNS, col("restated").alias("current"))
    changed_df = (
        read_target()
        .join(current_df, _METRIC_KEY_COLUMNS)
        .where(col("current") != col("restated"))
    )
    tables.upsert(
        changed_df.withColumn("restated", col("current")).drop("current"),
        target,
        _METRIC_KEY_COLUMNS,
        "month",
    )
    return read_target().where(col("published") != col("restated")).drop("month")


def update_user_registry(
    spark: SparkSession,
    feed: Readable,
    messages: Readable,
    target: str,
    until: datetime | None = None,
) -> DataFrame:
    """Merge rows that arrived since the last update and before ``until`` into the user registry.

    An update writes only the affected users and is safe to retry or interrupt. New rows may have a ``loaded_at``
    equal to the high-water mark, but not earlier. Returns the full registry.
    """
    _REGISTRY.update(
        union_logs(*_read_logs_with_arrivals(spark, feed, messages)),
        registry_entries,
        target,
        until,
    )
    return read_user_registry(spark, target)


def read_user_registry(spark: SparkSession, target: str) -> DataFrame:
    """Return the current user registry, one row per user."""
    return _REGISTRY.read(spark, target)


def update_attribute_history(
    spark: SparkSession,
    feed: Readable,
    messages: Readable,
    target: str,
    until: datetime | None = None,
) -> None:
    """Merge rows that arrived since the last update and before ``until`` into the user attribute history.

    Only the affected user-hours are recomputed, using the events for those days. As with the registry, updates
    are safe to retry or interrupt.
    """
    events = union_logs(*_read_logs_with_arrivals(spark, feed, messages))
    _ATTRIBUTE_HISTORY.update(events, partial(revised_hours, events), target, until)


def read_attribute_history(spark: SparkSession, target: str) -> DataFrame:
    """Return the validity periods of each user's platform, gender, age and source as of the latest update."""
    return attribute_periods(_ATTRIBUTE_HISTORY.read(spark, target))


def store_user_sketches(
    spark: SparkSession,
    feed: Readable,
    messages: Readable,
    target: str,
    first: date | None = None,
) -> DataFrame:
    """Write daily user sketches per platform from ``first`` onwards (default: all) and return the full table."""
    logs = [read_feed(spark, feed), read_messages(spark, messages)]
    if first is not None:
        logs = [df.where(col("event_date") >= first) for df in logs]
    sketches = daily_user_sketches(*logs)
    tables.overwrite_partitions(sketches, target, ["event_date"], summary=True)
    return tables.read_table(spark, target, sketches.schema)


def _read_logs_with_arrivals(
    spark: SparkSession, feed: Readable, messages: Readable
) -> tuple[DataFrame, DataFrame]:
    return read_feed(spark, feed, arrivals=True), read_messages(
        spark, messages, arrivals=True
    )
